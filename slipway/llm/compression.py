"""Zstandard dictionaries as text classifiers.

A dictionary built from one kind of text makes windows of that kind compress shorter.
:class:`DictionaryPair` measures each window with two dictionaries; the differences,
gathered per text, feed a small logistic model that turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipway.llm.word_pieces import forget_words

#: Bytes of text whose windows are compressed together; bounds the memory of a task.
BLOCK_BYTES = 4_000_000


def windows(text: str | None, size: int) -> list[bytes]:
    """The whole lower-cased text in pieces of ``size`` bytes, each run on to the next space.

    A piece grows by 64 bytes at most, so text without spaces is cut too. Null and empty
    texts have one empty window.
    """
    data = (text or "").lower().encode("utf-8", "replace")
    found, at, end = [], 0, len(data)
    while at < end:
        stop = at + size
        if stop < end:
            space = data.find(b" ", stop, stop + 64)
            stop = space if space >= 0 else stop + 64
        found.append(data[at:stop])
        at = stop
    return found or [b""]


@dataclass
class DictionaryPair:
    """Two raw zstandard dictionaries, the window size they are compared on and the shortest match to look for."""

    first: bytes
    second: bytes
    window: int
    shortest_match: int = 5
    _compressors: list = field(default_factory=list, repr=False, compare=False)

    def __getstate__(self):
        return {"first": self.first, "second": self.second, "window": self.window, "shortest_match": self.shortest_match, "_compressors": []}

    def _lengths(self, which: int, pieces: list[bytes]) -> np.ndarray:
        if not self._compressors:
            for content in (self.first, self.second):
                settings = zstd.ZstdCompressionParameters.from_level(
                    3, source_size=self.window, dict_size=len(content), min_match=self.shortest_match,
                    format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False,
                )
                words = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(compression_params=settings)
                self._compressors.append(zstd.ZstdCompressor(dict_data=words, compression_params=settings))
        compressor = self._compressors[which]
        # An empty piece has no frame in a batch call; it compresses to nothing either way.
        full = [p for p in pieces if p]
        sizes = np.zeros(len(pieces))
        if full:
            packed = compressor.multi_compress_to_buffer(full, threads=1) if len(full) > 1 else [compressor.compress(full[0])]
            sizes[np.fromiter((bool(p) for p in pieces), bool, len(pieces))] = np.fromiter(map(len, packed), float, len(full))
        return sizes

    def gains(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per window: bytes saved by ``first`` over ``second``, and its length; per text: its number of windows."""
        split = [windows(t, self.window) for t in texts]
        pieces = [p for s in split for p in s]
        saved = self._lengths(1, pieces) - self._lengths(0, pieces)
        return saved, np.fromiter(map(len, pieces), float, len(pieces)), np.fromiter(map(len, split), np.int64, len(split))


def train_dictionary(pieces: list[bytes], size: int) -> bytes:
    """Content of a dictionary trained on the pieces; with too few to train on, the pieces themselves."""
    try:
        trained = zstd.train_dictionary(size, pieces, k=32, d=8).as_bytes()
        return trained[-(size * 31 // 32):]
    except (zstd.ZstdError, ValueError):
        return b" ".join(pieces)[-size:].rjust(8)


@dataclass
class Calibration:
    """Logistic regression on standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0) -> Calibration:
        """Newton's method on weighted rows. With one class only (or no rows) every score is that class's smoothed share."""
        centre, scale = (features.mean(0), features.std(0) + 1e-9) if len(features) else (np.zeros(features.shape[1]), np.ones(features.shape[1]))
        x = np.column_stack([np.ones(len(features)), (features - centre) / scale])
        share = (weights @ labels + 0.5) / (weights.sum() + 1)
        w = np.zeros(x.shape[1])
        w[0] = np.log(share / (1 - share))
        if 0 < labels.sum() < len(labels):
            ridge = np.diag([1e-6, *[penalty] * (x.shape[1] - 1)])
            for _ in range(30):
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                step = np.linalg.solve(x.T @ (x * (weights * p * (1 - p) + 1e-9)[:, None]) + ridge, x.T @ (weights * (labels - p)) - ridge @ w)
                w += np.clip(step, -5, 5)
                if np.abs(step).max() < 1e-8:
                    break
        return cls(centre, scale, w)

    def scores(self, features: np.ndarray) -> np.ndarray:
        z = self.weights[0] + ((features - self.centre) / self.scale) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of the list that hold about :data:`BLOCK_BYTES` of text each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= BLOCK_BYTES:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


@dataclass
class Labelled:
    """Labelled texts in a fixed shuffled order. ``weights`` undo the sampling, so that each class has its share of all labelled rows."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray

    def part(self, label: int, step: int = 2) -> list[str]:
        """The texts of one class among every ``step``-th."""
        return [t for t, kind in zip(self.texts[::step], self.labels[::step]) if kind == label]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, max_docs: int, max_chars: int) -> Labelled:
    """At most ``max_docs`` labelled texts of up to ``max_chars`` characters, at most half of them from each class.

    The same rows are drawn each time: those whose id hashes lowest. ``learn_from`` is a
    condition on ``doc_id`` that says which rows may be learned from. Rows without a label
    or a text are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & learn_from).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = dict(known.groupBy("label").count().collect())
    order = F.xxhash64("doc_id")
    drawn = reduce(DataFrame.union, (known.where(F.col("label") == kind).orderBy(order, "doc_id").limit(max_docs // 2) for kind in (0, 1)))
    texts = docs.where(F.length("text").between(1, max_chars)).select("doc_id", "text")
    rows = texts.join(F.broadcast(drawn), "doc_id").select(order.alias("place"), "text", "label").collect()
    rows.sort(key=lambda r: (r.place, r.text, r.label))
    found = np.array([r.label for r in rows], float)
    share = {kind: counts.get(kind, 0) / max((found == kind).sum(), 1) for kind in (0, 1)}
    weights = np.where(found == 1, share[1], share[0])
    return Labelled([r.text for r in rows], found, weights * len(rows) / max(weights.sum(), 1e-9))


def in_blocks(texts: list[str | None], measure: Callable[[list[str | None]], np.ndarray], width: int | None = None) -> np.ndarray:
    """``measure`` over blocks of the texts, joined; without texts, no rows of ``width`` columns."""
    parts = [measure(texts[a:b]) for a, b in blocks(texts)]
    return np.concatenate(parts) if parts else np.zeros(0 if width is None else (0, width))


def score_batches(batches: Iterator[pa.RecordBatch], scorer: Callable[[list[str | None]], np.ndarray]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each Arrow batch with the score of each of its texts. Words that an earlier job of the worker remembered are freed first."""
    forget_words()
    for batch in batches:
        yield batch, in_blocks(batch.column("text").to_pylist(), scorer)
