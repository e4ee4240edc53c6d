"""Subscription revenue: latest events, active subscriptions and MRR over time.

A subscription's state is its latest event: greatest ``event_timestamp`` (NULL last),
ties broken by event type, amount, email and plan ascending (NULL last, binary text
order). It is active when that event type is not NULL and, lower-cased but not
trimmed, is none of the ending types, so ``' canceled'`` and ``'paused'`` stay active.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipway.functions import strip
from slipway.operators.ranking import first_by, latest_event_order
from slipway.plans.common import ENDING_EVENT_TYPES, round2
from slipway.plans.staging import distinct_events

EVENT_COLUMNS = ["customer_email", "plan_name", "mrr_amount", "event_type", "event_timestamp", "synced_at"]
TIEBREAK = ["event_type", "mrr_amount", "customer_email", "plan_name"]

#: First and last month starts of the monthly revenue history.
HISTORY_FIRST_MONTH = "2025-02-01"
HISTORY_LAST_MONTH = "2026-07-01"


def latest_events(events: DataFrame) -> DataFrame:
    """One row per ``sub_id``: its latest event (repeats collapse; earliest ``synced_at``)."""
    order = latest_event_order("event_timestamp", *TIEBREAK) + [F.col("synced_at")]
    return first_by(events, ["sub_id"], order, EVENT_COLUMNS)


def is_active(event_type: F.Column) -> F.Column:
    """Active-subscription rule on the latest event type (NULL type is not active)."""
    return event_type.isNotNull() & ~F.lower(event_type).isin(ENDING_EVENT_TYPES)


def is_ending(event_type: F.Column) -> F.Column:
    return F.lower(event_type).isin(ENDING_EVENT_TYPES)


def active_subscriptions(events: DataFrame, owners: DataFrame) -> DataFrame:
    """Active subscriptions with the owner whose lower-cased email equals the lower-cased,
    untrimmed subscription email (NULL owner when none does)."""
    latest = latest_events(events).where(is_active(F.col("event_type")))
    owner_emails = owners.where(F.col("owner_email").isNotNull()).select(
        F.lower("owner_email").alias("_email"), "owner_id", "owner_name"
    )
    joined = latest.join(owner_emails, F.lower(F.col("customer_email")) == F.col("_email"), "left")
    return joined.select("sub_id", "customer_email", "plan_name", "mrr_amount", "owner_id", "owner_name")


def revenue_measures(total: F.Column) -> list[F.Column]:
    """``active_mrr`` (exact sum, cents) and ``arr`` (unrounded sum times 12, cents)."""
    return [
        round2(total).cast("double").alias("active_mrr"),
        round2(total * F.lit(12)).cast("double").alias("arr"),
    ]


def owner_totals(active: DataFrame) -> DataFrame:
    """Exact MRR sum per owner id; subscriptions without an owner pool as UNMATCHED."""
    keyed = active.withColumn("owner_key", F.coalesce(F.col("owner_id"), F.lit("UNMATCHED")))
    return keyed.groupBy("owner_key").agg(F.sum("mrr_amount").alias("_mrr"))


def revenue_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select("owner_key", *revenue_measures(F.col("_mrr")))


def company_from_owner_totals(totals: DataFrame) -> DataFrame:
    """One row: the exact sum of the owners' sums (NULL when no amount)."""
    return totals.agg(*revenue_measures(F.sum("_mrr")))


def company_revenue(active: DataFrame) -> DataFrame:
    """One row: company active MRR and ARR (NULL when no amount)."""
    return active.agg(*revenue_measures(F.sum("mrr_amount")))


def owner_revenue(active: DataFrame) -> DataFrame:
    """Active MRR and ARR per owner id; subscriptions without an owner pool as UNMATCHED."""
    return revenue_from_totals(owner_totals(active))


def top_owners_by_mrr(revenue: DataFrame, owners: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` owners with the highest active MRR (ties by owner key), ranked from 1."""
    ranked = (
        revenue.where((F.col("owner_key") != "UNMATCHED") & F.col("active_mrr").isNotNull())
        .orderBy(F.col("active_mrr").desc(), F.col("owner_key").asc())
        .limit(limit)
    )
    # At most ``limit`` rows remain, so a single-partition window is cheap here.
    numbered = ranked.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(F.col("active_mrr").desc(), F.col("owner_key").asc()))
    )
    names = owners.select(F.col("owner_id").alias("owner_key"), "owner_name")
    # Every ranked key comes from the owners, so the inner join loses none and can broadcast the few rows.
    return names.join(F.broadcast(numbered), "owner_key").select("rank_no", "owner_key", "owner_name", "active_mrr")


def unmatched_subscription_emails(active: DataFrame, owners: DataFrame) -> DataFrame:
    """Active subscriptions with no owner, with the reason: NULL email, an email that
    would match after trimming, or no owner at all."""
    unmatched = active.where(F.col("owner_id").isNull())
    emails = owners.where(F.col("owner_email").isNotNull()).select(F.lower("owner_email").alias("_email")).distinct()
    trimmed = unmatched.join(emails, F.lower(strip("customer_email")) == F.col("_email"), "left")
    reason = (
        F.when(F.col("customer_email").isNull(), F.lit("null_email"))
        .when(F.col("_email").isNotNull(), F.lit("needs_trim"))
        .otherwise(F.lit("no_owner"))
    )
    return trimmed.select("sub_id", "customer_email", reason.alias("reason"), "mrr_amount")


# ---------------------------------------------------------------------------------------
# Monthly history
# ---------------------------------------------------------------------------------------


def month_starts(spark: SparkSession, first: str, last: str) -> DataFrame:
    """Calendar of month starts from ``first`` to ``last`` (a fixed, small dimension)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )


def monthly_states(events: DataFrame, first: str = HISTORY_FIRST_MONTH, last: str = HISTORY_LAST_MONTH) -> DataFrame:
    """Per subscription and month start ``M`` in ``[first, last]`` at or after its first
    event: the latest event before ``M`` and whether it is active.

    Events are first reduced to the latest per subscription and calendar month (one
    map-side aggregation), so the per-subscription window below sees at most one row per
    month, however many events a subscription has. Each monthly latest event then holds
    from the next month start until the month start after the next monthly latest.
    """
    dated = events.where(F.col("event_timestamp").isNotNull() & (F.col("event_timestamp") < F.lit(last).cast("timestamp")))
    dated = dated.withColumn("_month", F.trunc(F.to_date("event_timestamp"), "month"))
    order = latest_event_order("event_timestamp", *TIEBREAK)
    per_month = first_by(dated, ["sub_id", "_month"], order, ["mrr_amount", "event_type"])
    w = Window.partitionBy("sub_id").orderBy("_month")
    next_month = F.lead("_month").over(w)
    spans = per_month.withColumn("_from", F.greatest(F.add_months("_month", 1), F.lit(first).cast("date"))).withColumn(
        "_to", F.least(F.coalesce(next_month, F.lit(last).cast("date")), F.lit(last).cast("date"))
    )
    spans = spans.where(F.col("_from") <= F.col("_to"))
    # The month of the next monthly event is still governed by this one: that event
    # only counts from the month start after it.
    months = F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))
    exploded = spans.select("sub_id", "mrr_amount", "event_type", F.explode(months).alias("month_start"))
    return exploded.select(
        "sub_id",
        "month_start",
        "mrr_amount",
        is_active(F.col("event_type")).alias("active"),
    )


def monthly_mrr_history(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Active MRR and active subscription count at each month start."""
    states = monthly_states(events).where(F.col("active"))
    per_month = states.groupBy("month_start").agg(
        round2(F.sum("mrr_amount")).cast("double").alias("active_mrr"),
        F.count(F.lit(1)).alias("active_subscriptions"),
    )
    calendar = month_starts(spark, HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH)
    return F.broadcast(calendar).join(per_month, "month_start", "left").select(
        "month_start", "active_mrr", F.coalesce("active_subscriptions", F.lit(0)).cast("bigint").alias("active_subscriptions")
    )


MOVEMENTS = ["new", "expansion", "contraction", "churn", "reactivation"]


def mrr_movements_by_month(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Month-over-month MRR change split into new, expansion, contraction, churn and
    reactivation, with the count of subscriptions contributing a non-zero amount.

    States run from the month before the first history month so the first month has a
    predecessor. Per subscription the window covers one row per month start.
    """
    prior = (dt.date.fromisoformat(HISTORY_FIRST_MONTH).replace(day=1) - dt.timedelta(days=1)).replace(day=1).isoformat()
    states = monthly_states(events, prior, HISTORY_LAST_MONTH)
    amount = F.when(F.col("active"), F.coalesce("mrr_amount", F.lit(0)).cast("decimal(20,2)"))
    states = states.select("sub_id", "month_start", amount.alias("amt"))
    w = Window.partitionBy("sub_id").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_amt = F.lag("amt").over(w)
    ever_before = F.max(F.col("amt").isNotNull().cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    steps = states.select(
        "sub_id",
        "month_start",
        "amt",
        # the predecessor counts only when it is the immediately preceding month
        F.when(prev_month == F.add_months("month_start", -1), prev_amt).alias("prev_amt"),
        F.coalesce(ever_before, F.lit(0)).alias("ever_before"),
    )
    # A subscription's first state row may start after the history begins; months before
    # it were inactive, which the NULL predecessor already expresses.
    cur, prev = F.col("amt"), F.col("prev_amt")
    movement = (
        F.when(cur.isNotNull() & (F.col("ever_before") == 0), F.lit("new"))
        .when(cur.isNotNull() & prev.isNull(), F.lit("reactivation"))
        .when(cur.isNull() & prev.isNotNull(), F.lit("churn"))
        .when(cur > prev, F.lit("expansion"))
        .when(cur < prev, F.lit("contraction"))
    )
    value = (
        F.when(movement.isin("new", "reactivation"), cur)
        .when(movement == "churn", -prev)
        .when(movement.isin("expansion", "contraction"), cur - prev)
    )
    moves = steps.select("month_start", movement.alias("movement"), value.alias("amount")).where(
        F.col("movement").isNotNull() & (F.col("month_start") >= F.lit(HISTORY_FIRST_MONTH).cast("date"))
    )
    totals = moves.groupBy("month_start", "movement").agg(
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
        F.count(F.when(F.col("amount") != 0, F.lit(1))).alias("subscriptions"),
    )
    grid = month_starts(spark, HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH).select(
        "month_start", F.explode(F.array(*[F.lit(m) for m in MOVEMENTS])).alias("movement")
    )
    return F.broadcast(grid).join(totals, ["month_start", "movement"], "left").select(
        "month_start",
        "movement",
        F.coalesce("amount", F.lit(0).cast("decimal(20,2)")).alias("amount"),
        F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
    )


def subscription_churn_by_month(events: DataFrame) -> DataFrame:
    """Per calendar month with an ending event: distinct subscriptions ended and the
    exact revenue those ending events carried."""
    ends = distinct_events(events).where(is_ending(F.col("event_type")) & F.col("event_timestamp").isNotNull())
    ends = ends.withColumn("month_start", F.trunc(F.to_date("event_timestamp"), "month"))
    per_sub = ends.groupBy("month_start", "sub_id").agg(F.sum("mrr_amount").alias("m"))
    return per_sub.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("ended_subscriptions"),
        F.sum("m").cast("decimal(20,2)").alias("ended_mrr"),
    )
