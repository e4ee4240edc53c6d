"""Quality reports of the warehouse tables and the violation listings behind them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipway.operators.metrics import METRIC_COLUMNS
from slipway.operators.quality import duplicate_values, quality_report, unaccepted_values
from slipway.plans import kpis
from slipway.plans.common import COMPLETED

#: Status values a staged work order may carry.
ACCEPTED_STATUSES = ["COMPLETED", "IN PROGRESS"]


def completed_status() -> F.Column:
    return F.col("status") == F.lit(COMPLETED)


def missing_completion_condition() -> F.Column:
    return completed_status() & F.col("completed_at_utc").isNull()


def invalid_order_condition() -> F.Column:
    return completed_status() & F.coalesce(
        F.col("completed_at_utc") < F.col("created_at_utc"), F.lit(True)
    )


def bookings_quality_report(bookings: DataFrame) -> DataFrame:
    return quality_report(
        bookings,
        not_null_columns=["booking_id", "customer_full_name", "hull_id", "slip_fee"],
        unique_columns=["booking_id"],
    )


def work_orders_quality_report(work_orders: DataFrame) -> DataFrame:
    return quality_report(
        work_orders,
        not_null_columns=["work_order_id", "vendor_name", "hours_spent", "created_at_utc", "service_category"],
        unique_columns=["work_order_id"],
        accepted={"status": ACCEPTED_STATUSES},
        row_checks={
            "completed_has_completion_time": missing_completion_condition(),
            "completed_valid_timestamps": invalid_order_condition(),
        },
    )


def owners_quality_report(owners: DataFrame) -> DataFrame:
    return quality_report(owners, not_null_columns=["owner_id", "owner_name"], unique_columns=["owner_id"])


def boats_quality_report(boats: DataFrame) -> DataFrame:
    return quality_report(boats, not_null_columns=["boat_id", "hull_id"], unique_columns=["boat_id", "hull_id"])


def executive_kpis_quality_report(mart: DataFrame) -> DataFrame:
    return quality_report(
        mart,
        not_null_columns=METRIC_COLUMNS,
        unique_columns=["metric_id"],
        accepted={
            "metric_group": kpis.METRIC_GROUPS,
            "dimension_type": kpis.DIMENSION_TYPES,
            "metric_name": kpis.METRIC_NAMES,
            "unit": kpis.UNITS,
        },
    )


def missing_completion_times(work_orders: DataFrame) -> DataFrame:
    """Completed work orders without a completion time (repeats kept)."""
    return work_orders.where(missing_completion_condition()).select("work_order_id", "vendor_name", "status", "created_at_utc")


def invalid_completion_order(work_orders: DataFrame) -> DataFrame:
    """Completed work orders missing a time or finishing before they start."""
    return work_orders.where(invalid_order_condition()).select("work_order_id", "vendor_name", "created_at_utc", "completed_at_utc")


def duplicate_staged_keys(bookings: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Keys seen more than once in the staged bookings and work orders."""
    parts = [
        duplicate_values(bookings, "booking_id").select(F.lit("bookings").alias("table_name"), F.col("booking_id").alias("key_value"), "occurrences"),
        duplicate_values(work_orders, "work_order_id").select(F.lit("work_orders").alias("table_name"), F.col("work_order_id").alias("key_value"), "occurrences"),
    ]
    return reduce(DataFrame.unionByName, parts)


def unaccepted_status_values(work_orders: DataFrame) -> DataFrame:
    """Distinct statuses outside the accepted list, with row counts."""
    return unaccepted_values(work_orders, "status", ACCEPTED_STATUSES)


def referential_integrity_report(active: DataFrame, raw_bookings: DataFrame, stays: DataFrame, work_orders: DataFrame) -> DataFrame:
    """References between tables that arrive separately, one report row per check.

    * ``active_subscription_without_owner``: active subscriptions whose email no owner has;
    * ``stay_without_booking``: bookings that only the stays know;
    * ``booking_without_stay``: bookings that have no stay;
    * ``service_label_not_in_lookup``: work orders with a label that the lookup lacks.
    """
    booked, stayed = raw_bookings.select("booking_id").distinct(), stays.select("booking_id").distinct()
    checks = {
        "active_subscription_without_owner": active.where(F.col("owner_id").isNull()),
        "stay_without_booking": stayed.join(booked, "booking_id", "left_anti"),
        "booking_without_stay": booked.join(stayed, "booking_id", "left_anti"),
        "service_label_not_in_lookup": work_orders.where(F.col("raw_service_type").isNotNull() & (F.col("service_category") == "Unknown")),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures") for name, df in checks.items()]
    report = reduce(DataFrame.unionByName, parts)
    return report.select("check_name", "failures", (F.col("failures") == 0).alias("passed"))
