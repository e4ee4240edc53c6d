"""Shards along a Hilbert curve, so that each covers a compact range of several columns.

Every ordering column is cut into steps that hold about equal shares of the rows. The
steps of a row name a cell of a grid; the rows are ordered by their cell's place on the
Hilbert curve through the grid and cut into runs of equal length. Files written from such
runs have narrow minima and maxima in every ordering column, so readers can skip them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def curve_place(cell: list[int], bits: int) -> int:
    """Place on the Hilbert curve of the cell with these coordinates, each below ``2 ** bits``.

    Goes down from the largest boxes: the Gray-code rank of the corner that the cell lies
    in is the next digit, and the axes are turned and mirrored as the curve runs there.
    """
    n = len(cell)

    def rotated(corner: int, by: int) -> int:
        by %= n
        return (corner << by | corner >> (n - by)) & ((1 << n) - 1)

    entry = turn = place = 0
    for level in reversed(range(bits)):
        corner = sum(((x >> level) & 1) << i for i, x in enumerate(cell))
        gray = rotated(corner ^ entry, -(turn + 1))
        digit = 0
        while gray:
            digit ^= gray
            gray >>= 1
        place = place << n | digit
        # Where the curve enters this corner's box, and along which axis it crosses it.
        even = 2 * ((digit - 1) // 2) if digit else 0
        entry ^= rotated(even ^ even >> 1, turn + 1)
        odd = digit if digit % 2 else digit - 1
        turn += 1 + (((odd + 1) & -(odd + 1)).bit_length() - 1 if digit else 0)
    return place


def as_number(df: DataFrame, name: str) -> Column:
    """A number that orders the column: strings by their first six bytes, all else by value."""
    if isinstance(df.schema[name].dataType, T.StringType):
        head = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 6)), 12, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.col(name).cast("double")


def lookup(values: list[int], index: Column) -> Column:
    """The value at an index, from a constant array."""
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>"), index)


def curve_order(df: DataFrame, columns: list[str], bits: int = 4) -> Column:
    """The place of each row's cell on the curve. Nulls lie in the lowest step of their column.

    The steps come from approximate quantiles of all rows: at most ``2 ** bits - 1`` numbers
    for each column, which become part of the plan.
    """
    steps = 1 << bits
    shares = [i / steps for i in range(1, steps)]
    cuts = df.agg(*(F.percentile_approx(as_number(df, c), shares, 10_000).alias(f"cut{i}") for i, c in enumerate(columns))).first()
    cell = F.lit(0)
    for column, found in zip(columns, cuts):
        step = sum((F.when(as_number(df, column) > cut, 1).otherwise(0) for cut in sorted(set(found or []))), F.lit(0))
        cell = cell * steps + step
    places = [
        curve_place([(number >> bits * (len(columns) - 1 - i)) & (steps - 1) for i in range(len(columns))], bits)
        for number in range(steps ** len(columns))
    ]
    return lookup(places, cell)


def shard_rows(df: DataFrame, columns: list[str], shards: int, tie: list[str], bits: int = 4) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, from 0).

    Shards are runs along the curve and their row counts differ by one at most; with fewer
    rows than shards some stay empty. Rows of one cell are ordered by ``tie``, which should
    tell different rows apart; equal rows are interchangeable. Columns of ``df`` that are
    named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    ties = [f"tie{i}" for i in range(len(tie))]
    placed = df.select(F.struct(*kept).alias("row"), curve_order(df, columns, bits).alias("curve_place"), *(F.col(c).alias(t) for c, t in zip(tie, ties)))
    cells = {row.curve_place: row["count"] for row in placed.groupBy("curve_place").count().collect()}
    n = sum(cells.values())
    # A crowded cell is split into hashed parts, so that no task sorts much over 1/1000 of the
    # rows. That makes 2000 parts more than there are cells at most.
    parts = lookup([max(1, -(-cells.get(place, 0) * 1000 // max(n, 1))) for place in range(1 << bits * len(columns))], F.col("curve_place"))
    dealt = placed.withColumn("curve_part", F.pmod(F.xxhash64(*ties), parts).cast("int"))
    counts = dealt.groupBy("curve_place", "curve_part").agg(F.count(F.lit(1)).alias("curve_rows"))
    before = F.sum("curve_rows").over(Window.orderBy("curve_place", "curve_part")) - F.col("curve_rows")
    starts = counts.select("curve_place", "curve_part", before.alias("curve_start"))
    within = F.row_number().over(Window.partitionBy("curve_place", "curve_part").orderBy(*ties)) - 1
    shard = F.expr(f"(curve_at * {shards}) div {max(n, 1)}")
    first = F.expr(f"(shard * {n}L + {shards - 1}) div {shards}")
    return (
        dealt.withColumn("curve_within", within)
        .join(F.broadcast(starts), ["curve_place", "curve_part"])
        .withColumn("curve_at", F.col("curve_start") + F.col("curve_within"))
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("curve_at") - first)
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str, shards: int) -> None:
    """Write one Parquet file for each shard, rows in slot order."""
    sharded.repartitionById(shards, "shard").sortWithinPartitions("slot").write.parquet(path)
