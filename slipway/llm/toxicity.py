"""Toxicity by compression distance.

One dictionary is trained on ordinary text, the other is the same followed by the words that
tell texts labelled toxic from ordinary ones. A window that holds such words compresses
shorter with the second; ordinary windows come out alike. Most of a toxic text is ordinary
wording, which a dictionary trained on whole toxic texts would mostly hold. The largest savings of a text,
weighed by a calibrated logistic model, give its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from slipway.llm.compression import Calibration, DictionaryPair, in_blocks, labelled_sample, score_batches, train_dictionary, windows

#: Chance that any word at all is taken for telling when none is.
CHANCE = 0.01

WORD = re.compile(r"[^\W_]{3,}")


@dataclass
class ToxicityModel:
    """Dictionaries and calibration; small enough to travel with each task."""

    pair: DictionaryPair
    calibration: Calibration

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: the largest saving, the sum of the three largest, and how many windows save three bytes or more (log)."""
        saved, _, counts = self.pair.gains(texts)
        saved = np.maximum(saved, 0)
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
        owner = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((-saved, owner))
        ranked, place = saved[order], np.arange(len(saved)) - starts[owner]
        first_three = np.bincount(owner, np.where(place < 3, ranked, 0), len(counts))
        many = np.bincount(owner, saved >= 3, len(counts))
        return np.column_stack([ranked[starts], first_three, np.log1p(many), np.log1p(many / counts)])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return self.calibration.scores(self.features(texts))


def toxic_wording(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words that far more toxic than ordinary texts hold, most telling first.

    Repeated texts count once. Each word is judged by itself, so the wording of a rare source
    or language counts beside that of a common one: it is telling if chance would hardly put
    so many of its texts among the toxic ones (Chernoff's bound, over all words tried).
    """
    holds = [Counter(w for t in set(texts) for w in set(WORD.findall(t.lower()))) for texts in (toxic, ordinary)]
    n, m = len(set(toxic)), len(set(ordinary))
    score = {}
    for word, count in holds[0].items():
        other = holds[1][word]
        if count * m > other * n:
            held = count + other
            score[word] = count * np.log(count / held * (n + m) / n) + (other * np.log(other / held * (n + m) / m) if other else 0)
    least = np.log(max(len(score), 1) / CHANCE)
    return sorted((w for w in score if score[w] >= least), key=lambda w: (-score[w], w))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, max_docs: int = 8_000, max_chars: int = 20_000, window: int = 48, dictionary_bytes: int = 65_536, max_windows: int = 200_000) -> ToxicityModel:
    """Learn from a bounded sample of labelled texts: half of them build the dictionaries, all of them calibrate.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 ordinary). Without labelled texts
    of both kinds every text gets the same score.
    The dictionaries are trained on at most ``max_windows`` windows of ordinary text. The bounds
    are on what is learned from; every text is scored whole.
    """
    sample = labelled_sample(docs, labels, "toxic", learn_from, max_docs, max_chars)
    toxic, ordinary = sample.part(1), sample.part(0)
    telling = toxic_wording(toxic, ordinary) if toxic and ordinary else []
    plain = train_dictionary([w for t in ordinary for w in windows(t, window)][:max_windows], dictionary_bytes)
    passages = (" " + " ".join(telling) + " ").encode() * 3
    model = ToxicityModel(DictionaryPair(plain + passages, plain, window, 6), None)
    model.calibration = Calibration.fit(in_blocks(sample.texts, model.features, 4), sample.labels, sample.weights)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of each row; null and empty texts are scored as empty.

    Rows are scored one by one, so repeated rows and null ids stay as they are, and other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in score_batches(batches, model.scores):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose score is below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in score_batches(batches, model.scores):
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
