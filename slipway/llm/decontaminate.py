"""Find benchmark text in documents by a prefix-filtered join on word shingles.

A benchmark item is a set of windows of ``window`` consecutive words (all of a shorter
item). A document holds a window only if it holds every shingle of it, so it is enough to
look for one: the window's rarest in the whole corpus. Where that shingle occurs, its
offset in the window tells where the window would start, and the words there are compared.
All of it runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipway.session import ensure_checkpoint_dir

#: Words of a shingle; windows of fewer words are one shingle.
SHINGLE = 3

#: Benchmark rows that are broadcast at a time. A larger benchmark is searched in several passes.
BLOCK_ROWS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; null has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def shingle_at(pos: Column, width: int) -> Column:
    """Hash of the ``width`` words from ``pos`` on."""
    return F.xxhash64(*(F.get("words", pos + i) for i in range(width)))


def shingles(texts: DataFrame, width: int) -> DataFrame:
    """Every position ``at`` of every text with its ``shingle``; the other columns come along.

    The outer form keeps the planner from testing the size of ``words`` before the explode,
    which would split every text once more.
    """
    placed = texts.select("*", F.posexplode_outer("words").alias("at", "word"))
    return placed.where(F.col("at") <= F.size("words") - width).withColumn("shingle", shingle_at(F.col("at"), width))


def blocks(rows: DataFrame, key: str) -> list[DataFrame]:
    """The rows in parts of about :data:`BLOCK_ROWS`, each small enough to broadcast."""
    count = -(-rows.count() // BLOCK_ROWS)
    return [rows] if count == 1 else [rows.where(F.pmod(F.xxhash64(key), F.lit(count)) == i) for i in range(count)]


def benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """The distinct windows: ``window_words``, ``length`` and the ``item_ids`` that hold them. Items without words have none."""
    length = F.least(F.size("words"), F.lit(window))
    return (
        items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
        .select("item_id", "words", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
        .select("item_id", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("window_words"))
        .groupBy("window_words", "length").agg(F.collect_set("item_id").alias("item_ids"))
    )


def rarest_shingles(texts: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Each window with its ``shingle`` that occurs least often in ``texts``, and its ``offset`` in the window."""
    placed = shingles(windows.withColumn("words", F.col("window_words")), width).select("window_words", "length", "item_ids", "shingle", F.col("at").alias("offset"))
    wanted = placed.select("shingle").distinct()
    found = [shingles(texts.select("words"), width).select("shingle").join(F.broadcast(part), "shingle") for part in blocks(wanted, "shingle")]
    if not found:
        return placed
    counts = reduce(DataFrame.union, found).groupBy("shingle").agg(F.count(F.lit(1)).alias("times"))
    rank = F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "shingle")
    return (
        placed.join(counts, "shingle", "left")
        .groupBy("window_words", "length").agg(F.min(rank).alias("rarest"), F.first("item_ids").alias("item_ids"))
        .select("window_words", "length", "item_ids", "rarest.shingle", "rarest.offset")
    )


def occurrences(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every place where a document holds a benchmark window: ``doc_id``, ``text_hash``, ``start`` and ``length`` in words, ``item_ids``.

    ``text_hash`` tells rows apart that share a ``doc_id`` but not a text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    windows = benchmark_windows(items, window).checkpoint()
    width = F.least("length", F.lit(SHINGLE))
    found = []
    for n in sorted(r[0] for r in windows.select(width).distinct().collect()):
        prefixes = rarest_shingles(texts, windows.where(width == n), n).checkpoint()
        for part in blocks(prefixes, "shingle"):
            start = F.col("at") - F.col("offset")
            fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
            same = F.when(fits, F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")) == F.col("window_words"))
            found.append(shingles(texts, n).join(F.broadcast(part), "shingle").where(same).select("doc_id", "text_hash", start.alias("start"), "length", "item_ids"))
    if not found:
        return texts.where(F.lit(False)).select("doc_id", "text_hash", F.lit(0).alias("start"), F.lit(0).alias("length"), F.array().cast(f"array<{items.schema['item_id'].dataType.simpleString()}>").alias("item_ids"))
    return reduce(DataFrame.union, found)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark window) and ``item_ids`` of the windows.

    Null and empty texts have no words, and items without words match nothing. Repeated
    rows get the same result each; a null ``doc_id`` is an id like any other. Other columns
    are not read.
    """
    hits = occurrences(docs, items, window).checkpoint()
    key = ["doc_id", "text_hash"]
    hit_words = hits.select(*key, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_hit"))
    hit_items = hits.select(*key, F.explode("item_ids").alias("item_id")).groupBy(*key).agg(F.collect_set("item_id").alias("item_ids"))
    kind = hits.schema["item_ids"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    for part in (hit_words, hit_items):
        named = part.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), part.columns[-1])
        rows = rows.join(named, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left").drop("hit_id", "hit_hash")
    return rows.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast(kind)).alias("item_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, all columns kept, that hold no benchmark window."""
    hits = occurrences(docs, items, window).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs["text"]) == hits["hit_hash"])
    return docs.join(hits, same, "left_anti")
