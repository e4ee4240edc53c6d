"""Data-quality checks as DataFrames, folded into one small report per table.

A report has one row per check: ``(check_name, failures, passed)``. Row checks (NULLs,
conditions) are counted in a single aggregation over the table; each uniqueness or
accepted-values check is one grouped count. Only the finished report, a few rows, is
ever brought to the driver (by the publishing gate).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen more than once, with their row counts."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def unaccepted_values(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``accepted``, with row counts."""
    rows = df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def quality_report(
    df: DataFrame,
    not_null_columns: list[str] = (),
    unique_columns: list[str] = (),
    accepted: dict[str, list[str]] | None = None,
    row_checks: dict[str, Column] | None = None,
) -> DataFrame:
    """The table's checks as rows of ``(check_name, failures, passed)``.

    ``not_null_<col>`` counts NULL rows, ``unique_<col>`` counts distinct values seen
    more than once, ``accepted_values_<col>`` counts distinct non-NULL values outside the
    list, and each named row check counts rows where its condition holds.
    """
    counted = {f"not_null_{c}": F.col(c).isNull() for c in not_null_columns}
    counted.update(row_checks or {})
    parts = []
    if counted:
        agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in counted.items()])
        stack = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failures")) for n in counted])
        parts.append(agg.select(F.inline(stack)))
    for c in unique_columns:
        parts.append(duplicate_values(df, c).agg(F.count(F.lit(1)).alias("failures")).select(F.lit(f"unique_{c}").alias("check_name"), "failures"))
    for c, values in (accepted or {}).items():
        parts.append(
            unaccepted_values(df, c, values)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(f"accepted_values_{c}").alias("check_name"), "failures")
        )
    report = reduce(DataFrame.unionByName, parts)
    return report.select("check_name", "failures", (F.col("failures") == 0).alias("passed"))


def failed_checks(report: DataFrame) -> list[tuple[str, int]]:
    """Collect the (small) report and return the failing checks."""
    return [(r["check_name"], r["failures"]) for r in report.collect() if not r["passed"]]


class QualityGateFailed(Exception):
    """Raised by :func:`publish_if_valid` with the failing checks."""

    def __init__(self, failures: list[tuple[str, int]]):
        super().__init__(", ".join(f"{name}: {n}" for name, n in failures))
        self.failures = failures


def publish_if_valid(df: DataFrame, report, store, writer, progress=None) -> DataFrame:
    """Write ``df`` to a fresh folder of ``store``, run ``report`` (a function from the
    written table to its check report) on the written files, and commit the folder only
    when every check passes. On failure nothing is committed, the stored table keeps its
    previous version, and :class:`QualityGateFailed` lists the failing checks."""
    data_dir = store.new_data_dir()
    writer(df, data_dir)
    written = df.sparkSession.read.parquet(data_dir).select(*df.columns)
    failures = failed_checks(report(written))
    if failures:
        raise QualityGateFailed(failures)
    store.replace(data_dir, progress)
    return store.read().select(*df.columns)
