"""Shared parameters and helpers of the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default run time of the jobs: the end of the business period the tables cover (UTC).
DEFAULT_AS_OF = "2026-07-01 00:00:00"

#: Lower-cased event types that end a subscription (compared without trimming).
ENDING_EVENT_TYPES = ["canceled", "cancelled", "churn", "churned"]

#: The exact status of a completed work order after staging (upper-cased, not trimmed).
COMPLETED = "COMPLETED"


def ts(value: str) -> Column:
    """A timestamp literal read in the session time zone (UTC)."""
    return F.lit(value).cast("timestamp")


def round2(c: Column) -> Column:
    """Round half away from zero to two places."""
    return F.round(c, 2)


def exact_mean(total: Column, count: Column, scale_divisor: int = 1) -> Column:
    """``total / (count * scale_divisor)`` as an exact decimal with 18 fraction digits.

    Both operands are read as ``decimal(20,0)``, which leaves Spark room to keep 18
    fraction digits, so rounding the result to cents afterwards is exact.
    """
    den = (count * F.lit(scale_divisor)).cast("decimal(20,0)")
    return total.cast("decimal(20,0)") / den
