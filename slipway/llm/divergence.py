"""How the wording of each source differs from that of the other sources of its language.

Texts become terms by one translation of bytes, which lowers letters and blanks everything
that parts terms, and one split. A counter per document gives the occurrences, and the terms
it holds. Tasks add them up per group before anything is shuffled.

Two sources are compared over all terms of their language, but only terms that occur are
visited: what a pair of sources would get if no term occurred is corrected by the terms of
either source, taken together by their count, and by the terms that both hold.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipway.session import fresh_dir

#: ASCII letters in lower case and all bytes of other characters; the rest parts terms.
LOWERED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

#: Bytes of a text that are split at a time, and groups' terms that a task holds before it passes them on.
PART, MOST_TERMS = 4_000_000, 400_000


def count_terms(text: bytes, part: int = PART) -> Counter:
    """Occurrences of each term of a text, which is split in parts that end between terms."""
    blanked, counts, at = text.translate(LOWERED), Counter(), 0
    while at < len(blanked):
        stop = blanked.find(b" ", at + part)
        stop = len(blanked) if stop < 0 else stop
        counts.update(blanked[at:stop].split())
        at = stop
    return counts


def group_terms(batches: Iterator[pa.RecordBatch], most_terms: int = MOST_TERMS) -> Iterator[pa.RecordBatch]:
    """Rows of lang, source, term, occurrences and documents; one row without a term marks each group."""

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in groups.items():
            terms = pa.array([None, *n], pa.binary()).cast(pa.string())
            numbers = [pa.array([0, *c], pa.int64()) for c in (n.values(), map(n_docs.__getitem__, n))]
            names = [pa.repeat(pa.scalar(v, pa.string()), len(terms)) for v in (lang, source)]
            yield pa.RecordBatch.from_arrays([*names, terms, *numbers], ["lang", "source", "term", "n", "n_docs"])

    groups, held = defaultdict(lambda: (Counter(), Counter())), 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            n, n_docs = groups[lang, source]
            before = len(n)
            found = count_terms(text.as_py())
            for term, count in found.items():
                n[term] += count
            n_docs.update(found.keys())
            held += len(n) - before
            if held > most_terms:
                yield from passed_on()
                groups.clear()
                held = 0
    yield from passed_on()


def _share(count: Column | int, total: str, terms: str) -> Column:
    """One plus the smoothed share of a count in a total, in billionths, rounded down; exact for counts of any size."""
    count = F.lit(count) if isinstance(count, int) else count
    return F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)"), (F.col(total) + 2 * F.col(terms)).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the wording of the sources of each language.

    Each language keeps the terms that at least ``min_docs`` of its documents hold. A term's
    share is its smoothed part of all kept terms, in billionths. Two shares p and q differ by
    (p - q)^2 / (p + q), rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has
    every other source of the language, with the differences of all kept terms added up. Part
    ``term`` has the ``top`` terms that the source uses more than its language does.

    Nulls in ``text``, ``lang`` and ``source`` are empty strings; a source without terms is
    compared too. Repeated rows count twice. Other columns are not read.
    """
    spark: SparkSession = docs.sparkSession
    folder = fresh_dir(spark, "divergence")
    plain = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = plain.mapInArrow(group_terms, "lang string, source string, term string, n long, n_docs long")
    parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    spoken = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("held")).where(F.col("held") >= min_docs)
    counts.join(spoken.drop("held"), ["lang", "term"]).select("lang", "source", "term", "n", "n_lang").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    langs = kept.groupBy("lang", "term").agg(F.first("n_lang").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total_lang"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)

    own = kept.join(sources, ["lang", "source"])
    terms = own.select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _share(F.col("n"), "total", "terms").alias("p"), _share(F.col("n_lang"), "total_lang", "terms").alias("q"),
    ).where("p > q").withColumn("value", _difference(F.col("p"), F.col("q"))).drop("p", "q")

    return _ranked(terms).where(F.col("rank") <= top).unionByName(_ranked(_pairs(own, sources)))


def _ranked(items: DataFrame) -> DataFrame:
    return items.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def _pairs(own: DataFrame, sources: DataFrame) -> DataFrame:
    """The differences of all terms between each source and every other of its language. They are the same both ways, so each pair is added up once."""
    known = sources.where("terms > 0").select("lang", "source", "terms", _share(0, "total", "terms").alias("none"))
    other = known.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    absent = _difference(F.col("none"), F.col("other_none"))

    # Terms that neither source holds, as if there were no others.
    base = known.join(other, "lang").where("source < item").select("lang", "source", "item", (F.col("terms") * absent).alias("value"))

    # Terms of one source, as if the other held none of them.
    shares = own.select("lang", "source", "term", _share(F.col("n"), "total", "terms").alias("p"))
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times")).join(known, ["lang", "source"])
    change = F.col("times") * (_difference(F.col("p"), F.col("other_none")) - absent)
    single = alike.join(other, "lang").where("source <> item").select("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"), change.alias("value"))

    # Terms of both sources: their difference instead of the two assumed above.
    held = shares.join(known.drop("terms"), ["lang", "source"])
    mate = held.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("other_none"))
    both = _difference(F.col("p"), F.col("q")) - _difference(F.col("p"), F.col("other_none")) - _difference(F.col("none"), F.col("q")) + absent
    double = held.join(mate, ["lang", "term"]).where("source < item").select("lang", "source", "item", both.alias("value"))

    summed = base.unionByName(single).unionByName(double).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    without = sources.where("terms = 0").select("lang", "source")
    empty = without.join(without.withColumnRenamed("source", "item"), "lang").where("source < item").withColumn("value", F.lit(0).cast("long"))
    one_way = summed.unionByName(empty)
    both_ways = one_way.unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return both_ways.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
