"""The executive KPI mart: revenue, vendor utilization and response time in long format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipway.operators.metrics import finish_metrics, to_metric_rows
from slipway.plans import revenue, vendors
from slipway.plans.common import ts

#: Accepted values of the mart's label columns.
METRIC_GROUPS = ["REVENUE", "VENDOR_UTILIZATION", "VENDOR_RESPONSE_TIME"]
DIMENSION_TYPES = ["COMPANY", "VENDOR", "OWNER"]
METRIC_NAMES = [
    "ACTIVE_MRR",
    "ARR",
    "TOTAL_BILLABLE_HOURS",
    "TOTAL_JOBS",
    "UTILIZATION_HOURS_PER_JOB",
    "AVG_RESPONSE_TIME_HOURS",
    "COMPLETED_JOB_COUNT",
]
UNITS = ["USD", "HOURS", "HOURS_PER_JOB", "COUNT"]


def executive_kpis(active: DataFrame, work_orders: DataFrame, as_of: str, ids_unique: bool = False) -> DataFrame:
    """All ten KPI slices stacked: three company rows (present even on empty input),
    two per owner bucket, three per vendor and two per vendor with a completed job."""
    return kpis_from_totals(revenue.owner_totals(active), vendors.vendor_totals(work_orders, ids_unique), as_of)


def kpis_from_totals(owners: DataFrame, totals: DataFrame, as_of: str) -> DataFrame:
    """The mart from one per-owner aggregate and one per-vendor aggregate; the company
    rows are exact sums of those (decimal money and whole minutes). Callers that run
    the mart once may persist the two aggregates, which each slice reads."""
    money = {"ACTIVE_MRR": ("active_mrr", "USD"), "ARR": ("arr", "USD")}
    slices = [
        to_metric_rows(revenue.company_from_owner_totals(owners), "REVENUE", "COMPANY", F.lit("ALL"), money),
        to_metric_rows(revenue.revenue_from_totals(owners), "REVENUE", "OWNER", F.col("owner_key"), money),
        to_metric_rows(
            vendors.utilization_from_totals(totals),
            "VENDOR_UTILIZATION",
            "VENDOR",
            F.col("vendor_name"),
            {
                "TOTAL_BILLABLE_HOURS": ("total_billable_hours", "HOURS"),
                "TOTAL_JOBS": ("total_jobs", "COUNT"),
                "UTILIZATION_HOURS_PER_JOB": ("utilization_hours_per_job", "HOURS_PER_JOB"),
            },
        ),
        to_metric_rows(
            vendors.response_from_totals(totals),
            "VENDOR_RESPONSE_TIME",
            "VENDOR",
            F.col("vendor_name"),
            {
                "AVG_RESPONSE_TIME_HOURS": ("avg_response_hours", "HOURS"),
                "COMPLETED_JOB_COUNT": ("completed_job_count", "COUNT"),
            },
        ),
        to_metric_rows(
            vendors.company_response_from_totals(totals),
            "VENDOR_RESPONSE_TIME",
            "COMPANY",
            F.lit("ALL"),
            {"AVG_RESPONSE_TIME_HOURS": ("avg_response_hours", "HOURS")},
        ),
    ]
    return finish_metrics(reduce(DataFrame.unionByName, slices), ts(as_of))
