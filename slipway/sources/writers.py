"""Layouts for written tables: day partitions clustered by a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_day_partitioned(
    df: DataFrame,
    path: str,
    day_of: Column | str,
    partition_name: str,
    cluster_by: list[str] = (),
) -> None:
    """Write ``df`` under ``path`` partitioned by the UTC date of ``day_of``.

    A ``REBALANCE`` on the day hands each day to one writer task, while adaptive
    execution splits a day that holds many rows (all bookings of one load share a day)
    into tasks of the advisory size and packs small days together, so files stay few
    and large. Within files rows are sorted by the cluster columns, which keeps Parquet
    min/max statistics selective for them.
    """
    day = F.to_date(F.col(day_of) if isinstance(day_of, str) else day_of)
    out = df.withColumn(partition_name, day).hint("rebalance", partition_name)
    out = out.sortWithinPartitions(partition_name, *cluster_by)
    out.write.mode("errorifexists").partitionBy(partition_name).parquet(path)


def write_sorted(df: DataFrame, path: str, sort_by: list[str] = ()) -> None:
    """Write ``df`` as plain Parquet, rows ordered by ``sort_by`` within each file."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
