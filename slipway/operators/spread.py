"""Aggregates attached to rows whose keys may be very uneven."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of one key are dealt to.
PARTS = 32


def with_key_aggregate(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[Column | str], Column], value: Column | str, name: str, spread_by: str
) -> DataFrame:
    """Add ``name``: ``aggregate`` of ``value`` over all rows that share ``keys`` (rows with a NULL key are left out).

    The rows of a key are dealt to :data:`PARTS` parts by the hash of ``spread_by``. Each part
    is aggregated, the results of a key's parts are combined, and rows join those of their own
    part, so a key that holds a large share of the rows is never in one task. ``aggregate``
    must give the same result over partial results (minimum, maximum, sum).
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)))
    parts = dealt.groupBy(*keys, "_part").agg(aggregate(value).alias("_partial"))
    whole = parts.select(*keys, "_part", aggregate("_partial").over(Window.partitionBy(*keys)).alias(name))
    return dealt.join(whole, [*keys, "_part"]).select(*rows.columns, name)
