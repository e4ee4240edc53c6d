"""Declared schemas of the raw source tables and of the staged tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS = StringType(), TimestampType()

RAW_BOOKINGS = _schema(
    ("booking_id", LongType()),
    ("customer_full_name", S),
    ("raw_contact", S),
    ("boat_name", S),
    ("hull_id", S),
    ("slip_fee", S),
    ("marina_code", S),
    ("synced_at", TS),
)

RAW_WORK_ORDERS = _schema(
    ("work_order_id", S),
    ("vendor_name", S),
    ("raw_service_type", S),
    ("hours_spent", S),
    ("status", S),
    ("created_at", S),
    ("completed_at", S),
    ("synced_at", TS),
)

RAW_SUBSCRIPTION_EVENTS = _schema(
    ("sub_id", S),
    ("customer_email", S),
    ("plan_name", S),
    ("mrr_amount", DecimalType(18, 2)),
    ("event_type", S),
    ("event_timestamp", TS),
    ("synced_at", TS),
)

SERVICE_CATEGORY_MAP = _schema(("raw_service_type", S), ("standard_category", S))

SLIP_STAYS = _schema(("booking_id", LongType()), ("slip_code", S), ("arrival_date", DateType()), ("departure_date", DateType()), ("synced_at", TS))

SERVICE_TARGETS = _schema(("standard_category", S), ("target_hours", DecimalType(8, 2)))

#: Tables that only planning reports read.
PLANNING_TABLES = {"slip_stays": SLIP_STAYS, "service_targets": SERVICE_TARGETS}

#: Raw table name -> declared schema.
RAW_TABLES = {
    "marina_bookings": RAW_BOOKINGS,
    "vendor_work_orders": RAW_WORK_ORDERS,
    "subscription_events": RAW_SUBSCRIPTION_EVENTS,
    "service_category_map": SERVICE_CATEGORY_MAP,
}

STAGED_BOOKINGS = _schema(
    ("booking_id", S),
    ("customer_full_name", S),
    ("customer_email", S),
    ("customer_phone", S),
    ("boat_name", S),
    ("hull_id", S),
    ("slip_fee", DecimalType(32, 2)),
    ("marina_code", S),
    ("_loaded_at", TS),
)

STAGED_WORK_ORDERS = _schema(
    ("work_order_id", S),
    ("vendor_name", S),
    ("raw_service_type", S),
    ("service_category", S),
    ("hours_spent", DoubleType()),
    ("status", S),
    ("created_at_utc", TS),
    ("completed_at_utc", TS),
    ("_loaded_at", TS),
)

STAGED_SUBSCRIPTION_EVENTS = _schema(
    ("sub_id", S),
    ("customer_email", S),
    ("plan_name", S),
    ("mrr_amount", DecimalType(18, 2)),
    ("event_type", S),
    ("event_timestamp", TS),
    ("is_end", BooleanType()),
    ("synced_at", TS),
)
