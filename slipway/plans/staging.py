"""Staging: typed, cleaned copies of the raw tables.

* bookings: names trimmed, the single contact field split into an email or a phone,
  hull ids normalized, money text parsed exactly (bad money fails the run), marina codes
  standardized;
* work orders: categorized through the lookup, hours read leniently, statuses
  upper-cased, times parsed into UTC instants (a bad creation time fails the run);
* subscription events: exact repeats collapsed, emails and event types normalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipway.functions import (
    coerce_number,
    contact_email,
    contact_phone,
    normalize_email,
    normalize_identifier,
    parse_instant,
    parse_instant_strict,
    parse_money,
    strip,
)
from slipway.plans.common import ENDING_EVENT_TYPES, ts
from slipway.sources.raw import broadcast_if_small

BOOKING_COLUMNS = [
    "booking_id",
    "customer_full_name",
    "customer_email",
    "customer_phone",
    "boat_name",
    "hull_id",
    "slip_fee",
    "marina_code",
]
WORK_ORDER_COLUMNS = [
    "work_order_id",
    "vendor_name",
    "raw_service_type",
    "service_category",
    "hours_spent",
    "status",
    "created_at_utc",
    "completed_at_utc",
]


def clean_bookings(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Cleaned booking columns (without ``_loaded_at``), plus any raw columns in ``keep``."""
    return raw.select(
        F.col("booking_id").cast("string").alias("booking_id"),
        strip("customer_full_name").alias("customer_full_name"),
        contact_email("raw_contact").alias("customer_email"),
        contact_phone("raw_contact").alias("customer_phone"),
        strip("boat_name").alias("boat_name"),
        normalize_identifier("hull_id").alias("hull_id"),
        parse_money("slip_fee", "slip_fee").alias("slip_fee"),
        F.upper(strip("marina_code")).alias("marina_code"),
        *keep,
    )


def stage_bookings(raw: DataFrame, as_of: str) -> DataFrame:
    """One staged row per raw booking row, stamped ``_loaded_at = as_of``."""
    return clean_bookings(raw).withColumn("_loaded_at", ts(as_of))


def categorize(df: DataFrame, mapping: DataFrame, label: str = "raw_service_type") -> DataFrame:
    """Add ``service_category``: the lookup category whose normalized label equals the
    trimmed, lower-cased ``label``; ``'Unknown'`` when none matches or the label is NULL.

    The lookup is validated to have distinct keys, so no row is duplicated; it is
    broadcast only after its row count is checked.
    """
    lookup = broadcast_if_small(mapping.select(F.col("label_key").alias("_label_key"), "standard_category"))
    keyed = df.withColumn("_label", F.lower(strip(label)))
    joined = keyed.join(lookup, F.col("_label") == F.col("_label_key"), "left")
    return joined.withColumn(
        "service_category", F.coalesce(F.col("standard_category"), F.lit("Unknown"))
    ).drop("_label", "_label_key", "standard_category")


def clean_work_orders(raw: DataFrame, mapping: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Cleaned work-order columns (without ``_loaded_at``), plus raw columns in ``keep``."""
    categorized = categorize(raw, mapping)
    return categorized.select(
        "work_order_id",
        "vendor_name",
        "raw_service_type",
        "service_category",
        coerce_number("hours_spent").alias("hours_spent"),
        F.upper("status").alias("status"),
        parse_instant_strict("created_at", "created_at").alias("created_at_utc"),
        parse_instant("completed_at").alias("completed_at_utc"),
        *keep,
    )


def stage_work_orders(raw: DataFrame, mapping: DataFrame, as_of: str) -> DataFrame:
    """One staged row per raw work-order row, stamped ``_loaded_at = as_of``."""
    return clean_work_orders(raw, mapping).withColumn("_loaded_at", ts(as_of))


def distinct_events(raw: DataFrame) -> DataFrame:
    """Subscription events with exact repeats collapsed; ``synced_at`` is the earliest."""
    cols = [c for c in raw.columns if c != "synced_at"]
    return raw.groupBy(*cols).agg(F.min("synced_at").alias("synced_at"))


def stage_subscription_events(raw: DataFrame) -> DataFrame:
    """Typed, normalized subscription events (one row per distinct event)."""
    events = distinct_events(raw)
    event_type = F.lower(strip("event_type"))
    return events.select(
        "sub_id",
        normalize_email("customer_email").alias("customer_email"),
        "plan_name",
        "mrr_amount",
        event_type.alias("event_type"),
        "event_timestamp",
        event_type.isin(ENDING_EVENT_TYPES).alias("is_end"),
        "synced_at",
    )
