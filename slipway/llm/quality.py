"""Text quality by compression: good and bad text each train a zstandard dictionary.

The score is the calibrated difference of a text's two compressed sizes over its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from slipway.llm.compression import Calibration, DictionaryPair, in_blocks, labelled_sample, score_batches, train_dictionary, windows


@dataclass
class QualityModel:
    """Dictionaries and calibration; small enough to travel with each task."""

    pair: DictionaryPair
    calibration: Calibration

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: compressed bytes saved by the dictionary of good text, per byte of text."""
        saved, lengths, counts = self.pair.gains(texts)
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
        return (np.add.reduceat(saved, starts) / np.maximum(np.add.reduceat(lengths, starts), 1))[:, None]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return self.calibration.scores(self.features(texts))


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, max_docs: int = 8_000, max_chars: int = 20_000, window: int = 128, dictionary_bytes: int = 65_536, max_windows: int = 200_000) -> QualityModel:
    """Learn from a bounded sample of labelled texts: half of them build the dictionaries, the other half calibrate.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Without labels of both kinds every text gets the same score.
    The dictionaries are trained on at most ``max_windows`` windows of each kind. The bounds
    are on what is learned from; every text is scored whole.
    """
    sample = labelled_sample(docs, labels, "quality", learn_from, max_docs, max_chars)
    good, bad = ([w for t in sample.part(kind) for w in windows(t, window)][:max_windows] for kind in (1, 0))
    model = QualityModel(DictionaryPair(train_dictionary(good, dictionary_bytes), train_dictionary(bad, dictionary_bytes), window), None)
    model.calibration = Calibration.fit(in_blocks(sample.texts[1::2], model.features, 1), sample.labels[1::2], sample.weights[1::2])
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) of each row; null and empty texts are scored as empty.

    Rows are scored one by one, so repeated rows and null ids stay as they are, and other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in score_batches(batches, model.scores):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
