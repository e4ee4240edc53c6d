"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds ``<table>.parquet``,
runs one operator over a whole table and returns its result as a digest per row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipway.llm import passages, quality, toxicity
from slipway.llm.byte_bpe import encode_texts
from slipway.llm.cross_tokens import align_tokenizers
from slipway.llm.decontaminate import contamination
from slipway.llm.divergence import source_divergence
from slipway.llm.hilbert import shard_rows
from slipway.llm.main_text import main_texts
from slipway.llm.simhash import near_duplicate_groups
from slipway.llm.token_counts import token_counts
from slipway.llm.token_files import read_token_files, write_token_files
from slipway.llm.vector_file import top_k
from slipway.session import fresh_dir


def held_out() -> Column:
    """The fifth of the documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def toxicity_by_compression(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fifth."""
    docs = read(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, source_dir, "labels"), ~held_out())
    return toxicity.toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_by_compression(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fifth."""
    docs = read(spark, source_dir, "documents")
    model = quality.fit_quality(docs, read(spark, source_dir, "labels"), ~held_out())
    return quality.quality_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def word_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids as Arrow stream files and return what the files hold per document."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(read(spark, source_dir, "documents"), word_tokenizer(), folder, end_id=2)
    return read_token_files(spark, folder)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = token_counts(read(spark, source_dir, "documents"), word_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def byte_ranks() -> str:
    """The multilingual byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return checksums of both."""
    encoded = encode_texts(read(spark, source_dir, "documents"), byte_ranks())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def aligned_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document aligned between a byte-level BPE and a piece model, with how common its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def source_wording(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their wording, and the terms that mark each source."""
    return source_divergence(read(spark, source_dir, "documents"))


def article_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read(spark, source_dir, "pages"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors, by integer inner product, of every twentieth vector."""
    return top_k(read(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def curve_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards along a Hilbert curve through size, language and source."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read(spark, source_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(docs, ["size", "lang", "source"], 40, tie=["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word windows of benchmark items, and whose."""
    found = contamination(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of fingerprints within three bits."""
    groups = near_duplicate_groups(read(spark, source_dir, "documents"), shingle=3, max_distance=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, small edits allowed."""
    return passages.repeated_passages(read(spark, source_dir, "documents"))
