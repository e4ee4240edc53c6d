"""Top-1-per-group selection as one aggregation.

Picking one row per key by an ordering is written as ``min`` over a struct whose leading
fields encode the ordering. Unlike ``row_number`` over a window this aggregates
map-side, so a key holding a large share of the rows is reduced before the shuffle
instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last(c: Column) -> list[Column]:
    """Struct fields that sort ``c`` ascending with NULLs after every value."""
    return [c.isNull(), c]


def desc_nulls_last(c: Column, numeric: Column | None = None) -> list[Column]:
    """Struct fields that sort ``c`` descending with NULLs last.

    ``numeric`` is a numeric image of ``c`` whose negation reverses the order (for
    timestamps, ``unix_micros``); strings cannot be negated and need ``max`` instead.
    """
    image = c if numeric is None else numeric
    return [c.isNull(), -image]


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], carry: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` fields are smallest.

    ``carry`` names the columns returned from the chosen row. Columns of ``carry`` are
    appended to the ordering struct, so ties are broken deterministically.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in carry]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry])


def latest_event_order(ts: str, *tiebreak: str) -> list[Column]:
    """Ordering of events: greatest ``ts`` first (NULL last), then ``tiebreak`` ascending
    with NULLs last."""
    fields = desc_nulls_last(F.col(ts), F.unix_micros(F.col(ts)))
    for t in tiebreak:
        fields += asc_nulls_last(F.col(t))
    return fields


def longest_text_order(text: str, tiebreak: str) -> list[Column]:
    """Ordering of names: most characters first, NULL names last, ties to smallest ``tiebreak``."""
    name = F.col(text)
    return [name.isNull(), -F.length(name), F.col(tiebreak)]
