"""Approximate and heavy-hitter summaries for dashboards at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipway.functions import normalize_email, normalize_phone, strip


def approx_distinct_customers_by_marina(staged: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per marina code (NULL is a group): exact booking count and a HyperLogLog++
    estimate of distinct contacts (normalized email, else digits-only phone)."""
    contact = F.coalesce(normalize_email("customer_email"), normalize_phone("customer_phone"))
    return staged.groupBy("marina_code").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.approx_count_distinct(contact, relative_error).alias("distinct_contacts"),
    )


def frequent_unmapped_labels(categorized: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Normalized raw labels that fall to ``'Unknown'`` and make up more than
    ``min_share`` of such rows, with their counts.

    Counts are exact (so never over- or undercounted) and aggregate map-side; only the
    one-number total of unmapped rows is brought to the driver to set the threshold.
    """
    unmapped = categorized.where((F.col("service_category") == "Unknown") & F.col("raw_service_type").isNotNull())
    labels = unmapped.select(F.lower(strip("raw_service_type")).alias("label"))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = counts.agg(F.sum("estimated_count")).first()[0] or 0
    return counts.where(F.col("estimated_count") > F.lit(total * min_share))
