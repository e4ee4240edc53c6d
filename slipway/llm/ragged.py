"""Lists of different lengths kept end to end in one array."""

from __future__ import annotations

import numpy as np


class Ragged:
    """Append many lists at once and take any of them, in any order, without a Python loop."""

    def __init__(self, dtype: type):
        self.values, self.n_values = np.zeros(4096, dtype), 0
        self.starts, self.sizes, self.n = np.zeros(1024, np.int64), np.zeros(1024, np.int32), 0

    def append(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        while self.n + len(sizes) > len(self.sizes):
            self.sizes, self.starts = np.resize(self.sizes, 2 * len(self.sizes)), np.resize(self.starts, 2 * len(self.starts))
        while self.n_values + len(flat) > len(self.values):
            self.values = np.resize(self.values, 2 * len(self.values))
        self.sizes[self.n : self.n + len(sizes)] = sizes
        self.starts[self.n : self.n + len(sizes)] = self.n_values + np.cumsum(sizes, dtype=np.int64) - sizes
        self.values[self.n_values : self.n_values + len(flat)] = flat
        self.n, self.n_values = self.n + len(sizes), self.n_values + len(flat)

    def take(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the lists one after another, and where each list ends."""
        sizes = self.sizes[entries].astype(np.int64)
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[entries] - ends + sizes, sizes)
        return self.values[places], ends
