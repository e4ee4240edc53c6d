"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipway.llm import jobs
from slipway.llm.byte_bpe import encode_texts
from slipway.llm.decontaminate import drop_contaminated
from slipway.llm.passages import cut_repeats
from slipway.llm.simhash import keep_one_of_each
from slipway.llm.toxicity import drop_toxic, fit_toxicity
from slipway.session import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not call toxic."""
    model = fit_toxicity(docs, jobs.read(spark, source_dir, "labels"), ~jobs.held_out())
    return drop_toxic(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked within three bits."""
    return keep_one_of_each(docs, shingle=3, max_distance=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document holds."""
    return cut_repeats(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item."""
    return drop_contaminated(docs, jobs.read(spark, source_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, with the text that they decode to."""
    return encode_texts(docs, jobs.byte_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_text),
    ("byte-level BPE", as_token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written under ``spark.checkpoint.dir`` and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = jobs.read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
