"""Long-format metric rows: one row per (group, dimension, metric)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipway.functions import surrogate_key

METRIC_COLUMNS = [
    "metric_id",
    "metric_group",
    "dimension_type",
    "dimension_value",
    "metric_name",
    "metric_value",
    "unit",
    "calculated_at",
]


def to_metric_rows(
    df: DataFrame,
    metric_group: str,
    dimension_type: str,
    dimension_value: F.Column,
    measures: dict[str, tuple[str, str]],
) -> DataFrame:
    """Unpivot measure columns of ``df`` into metric rows.

    ``measures`` maps a metric name to ``(column, unit)``. NULL measures are kept as rows
    with a NULL value, so a missing number stays visible to the quality checks.
    """
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("metric_name"), F.col(column).cast("double").alias("metric_value"), F.lit(unit).alias("unit"))
            for name, (column, unit) in measures.items()
        ]
    )
    return df.select(
        F.lit(metric_group).alias("metric_group"),
        F.lit(dimension_type).alias("dimension_type"),
        dimension_value.cast("string").alias("dimension_value"),
        F.inline(rows),
    )


def finish_metrics(rows: DataFrame, calculated_at: F.Column) -> DataFrame:
    """Add the hash key of the four grain columns and the calculation time."""
    key = surrogate_key("metric_group", "dimension_type", "dimension_value", "metric_name")
    return rows.select(
        key.alias("metric_id"),
        "metric_group",
        "dimension_type",
        "dimension_value",
        "metric_name",
        "metric_value",
        "unit",
        calculated_at.alias("calculated_at"),
    )
