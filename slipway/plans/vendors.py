"""Vendor and work-order measures over the staged work-order table.

A work order is *completed* when its staged status is exactly ``'COMPLETED'`` and it has
a completion time; its turnaround is the whole minutes from creation to completion,
truncated toward zero, divided by 60 (negative when completion precedes creation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipway.functions import whole_minutes_between
from slipway.plans.common import COMPLETED, exact_mean, round2, ts


def completed_flag() -> F.Column:
    """True for completed work orders; false (never NULL) otherwise."""
    return F.col("status").eqNullSafe(F.lit(COMPLETED)) & F.col("completed_at_utc").isNotNull()


def turnaround_minutes() -> F.Column:
    return whole_minutes_between("created_at_utc", "completed_at_utc")


def completed_turnaround(work_orders: DataFrame) -> DataFrame:
    """Completed work orders with their turnaround in hours."""
    done = work_orders.where(completed_flag())
    return done.select(
        "work_order_id",
        "vendor_name",
        "created_at_utc",
        "completed_at_utc",
        (turnaround_minutes() / F.lit(60.0)).alias("turnaround_hours"),
    )


def exact_hours(c: F.Column) -> F.Column:
    """Hours as an exact decimal (the double's shortest decimal text); NULL if they do not fit."""
    return c.try_cast("decimal(28,12)")


def hours_sums(hours: F.Column) -> tuple[F.Column, F.Column]:
    """Two sums that together hold every value: ``h``, exact, and ``large_h``, of values beyond the decimal's range."""
    return F.sum(exact_hours(hours)).alias("h"), F.sum(F.when(exact_hours(hours).isNull(), hours)).alias("large_h")


def hours_measures(jobs: str = "jobs") -> tuple[F.Column, F.Column]:
    """Rounded total hours and rounded hours per job from ``h`` and ``large_h``.

    Both are computed on exact decimals, save where a value was too large for them.
    """
    count = F.col(jobs)
    large = F.coalesce(F.col("h").cast("double"), F.lit(0.0)) + F.col("large_h")
    total = F.when(F.col("large_h").isNull(), round2(F.col("h")).cast("double")).otherwise(round2(large))
    per_job = F.when(F.col("large_h").isNull(), round2(F.col("h") / count.cast("decimal(20,0)")).cast("double")).otherwise(round2(large / count))
    return total, F.when(count > 0, per_job)


def vendor_totals(work_orders: DataFrame, ids_unique: bool = False) -> DataFrame:
    """Per vendor (as stored, NULL a group): exact hours sum, distinct jobs, and over
    completed rows the summed turnaround minutes, row count and rows with an id.

    Distinct jobs need one aggregation per (vendor, job) first, unless the caller
    guarantees one row per work order (``ids_unique``, true of the loaded staging
    table), which saves a shuffle of the whole table.
    """
    done = completed_flag()
    per_job = work_orders.select(
        "vendor_name",
        "work_order_id",
        exact_hours(F.col("hours_spent")).alias("h"),
        F.when(exact_hours(F.col("hours_spent")).isNull(), F.col("hours_spent")).alias("large_h"),
        F.when(done, turnaround_minutes()).alias("m"),
        done.cast("int").alias("c"),
    )
    if not ids_unique:
        per_job = per_job.groupBy("vendor_name", "work_order_id").agg(
            F.sum("h").alias("h"), F.sum("large_h").alias("large_h"), F.sum("m").alias("m"), F.sum("c").alias("c")
        )
    return per_job.groupBy("vendor_name").agg(
        F.sum("h").alias("h"),
        F.sum("large_h").alias("large_h"),
        F.count("work_order_id").alias("jobs"),
        F.sum("m").alias("_minutes"),
        F.sum("c").alias("_rows"),
        F.sum(F.when(F.col("work_order_id").isNotNull(), F.col("c"))).alias("completed_job_count"),
    )


def utilization_from_totals(totals: DataFrame) -> DataFrame:
    total, per_job = hours_measures()
    return totals.select(
        "vendor_name",
        total.alias("total_billable_hours"),
        F.col("jobs").alias("total_jobs"),
        per_job.alias("utilization_hours_per_job"),
    )


def response_from_totals(totals: DataFrame) -> DataFrame:
    done = totals.where(F.col("_rows") > 0)
    return done.select("vendor_name", _avg_hours().alias("avg_response_hours"), F.col("completed_job_count").cast("bigint"))


def company_response_from_totals(totals: DataFrame) -> DataFrame:
    """One row always; NULL when no job is completed."""
    sums = totals.agg(F.sum("_minutes").alias("_minutes"), F.sum("_rows").alias("_rows"))
    return sums.select(F.when(F.col("_rows") > 0, _avg_hours()).alias("avg_response_hours"))


def vendor_utilization(work_orders: DataFrame, ids_unique: bool = False) -> DataFrame:
    """Per vendor (as stored) over all statuses: billable hours, distinct jobs, hours per job."""
    return utilization_from_totals(vendor_totals(work_orders, ids_unique))


def _avg_hours(minutes: str = "_minutes", rows: str = "_rows") -> F.Column:
    """Exact mean of minutes/60 rounded half away from zero to cents, as double."""
    return round2(exact_mean(F.col(minutes), F.col(rows), 60)).cast("double")


def vendor_response_time(work_orders: DataFrame, ids_unique: bool = False) -> DataFrame:
    """Per vendor with a completed job: mean turnaround hours and completed job count."""
    return response_from_totals(vendor_totals(work_orders, ids_unique))


def company_response_time(work_orders: DataFrame, ids_unique: bool = False) -> DataFrame:
    """One row: mean turnaround over all completed jobs (NULL when there are none)."""
    return company_response_from_totals(vendor_totals(work_orders, ids_unique))


def vendor_kpi_cube(work_orders: DataFrame) -> DataFrame:
    """Workload and response time for every combination of vendor, category and creation
    month, totals included, over a table with one row per work order.

    A dimension that a row totals is NULL and flagged by ``all_vendors``, ``all_categories`` or
    ``all_months``, which tells it from a NULL among the work orders. The grand total is there
    even without work orders. Orders are summed per finest combination first, so the cube
    multiplies those sums, not the orders.
    """
    dimensions = {"vendor_name": "all_vendors", "service_category": "all_categories", "month_start": "all_months"}
    done = completed_flag()
    finest = work_orders.groupBy("vendor_name", "service_category", F.trunc(F.to_date("created_at_utc"), "month").alias("month_start")).agg(
        *hours_sums(F.col("hours_spent")),
        F.count("work_order_id").alias("jobs"),
        F.sum(F.when(done, turnaround_minutes())).alias("_minutes"),
        F.count_if(done).alias("_rows"),
    )
    sums = [F.sum(c).alias(c) for c in ("h", "large_h", "jobs", "_minutes", "_rows")]
    flags = [(F.grouping(name) == 1).alias(flag) for name, flag in dimensions.items()]
    parts = finest.cube(*dimensions).agg(*sums, *flags).where("NOT (all_vendors AND all_categories AND all_months)")
    whole = finest.agg(*sums).select("*", *[F.lit(True).alias(flag) for flag in dimensions.values()])
    total, per_job = hours_measures()
    return parts.unionByName(whole, allowMissingColumns=True).select(
        *dimensions,
        *dimensions.values(),
        F.coalesce("jobs", F.lit(0)).alias("total_jobs"),
        total.alias("total_billable_hours"),
        per_job.alias("utilization_hours_per_job"),
        F.coalesce("_rows", F.lit(0)).alias("completed_job_count"),
        F.when(F.col("_rows") > 0, _avg_hours()).alias("avg_response_hours"),
    )


def vendor_sla_breaches(work_orders: DataFrame, targets: DataFrame) -> DataFrame:
    """Per vendor and month of completion: completed jobs whose category has a target, and those that took longer."""
    agreed = targets.where(F.col("target_hours").isNotNull()).select(F.col("standard_category").alias("service_category"), "target_hours")
    late = turnaround_minutes() / F.lit(60.0) > F.col("target_hours").cast("double")
    done = work_orders.where(completed_flag() & turnaround_minutes().isNotNull()).join(agreed, "service_category")
    return done.groupBy("vendor_name", F.trunc(F.to_date("completed_at_utc"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("completed_jobs"), F.count_if(late).alias("breached_jobs")
    )


def vendor_turnaround_percentiles(work_orders: DataFrame) -> DataFrame:
    """Exact median and 90th percentile turnaround per vendor (linear interpolation).

    Turnarounds are whole minutes, so rows are first counted per (vendor, minutes); the
    percentile then runs over distinct values weighted by their counts, which bounds its
    state by the number of distinct turnarounds rather than by the number of jobs.
    """
    done = work_orders.where(completed_flag()).select("vendor_name", turnaround_minutes().alias("m"))
    counts = done.groupBy("vendor_name", "m").agg(F.count(F.lit(1)).alias("n"))
    hours = F.col("m") / F.lit(60.0)
    result = counts.groupBy("vendor_name").agg(
        F.sum("n").alias("jobs"),
        F.percentile(hours, F.array(F.lit(0.5), F.lit(0.9)), F.col("n")).alias("p"),
    )
    return result.select("vendor_name", "jobs", F.col("p")[0].alias("p50_hours"), F.col("p")[1].alias("p90_hours"))


def approx_vendor_turnaround_quantiles(work_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 turnaround per vendor; rank error at most ``1/accuracy`` of n."""
    done = work_orders.where(completed_flag()).select("vendor_name", (turnaround_minutes() / F.lit(60.0)).alias("h"))
    result = done.groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return result.select(
        "vendor_name", "jobs", F.col("p")[0].alias("p50_hours"), F.col("p")[1].alias("p90_hours"), F.col("p")[2].alias("p99_hours")
    )


def vendor_monthly_utilization(work_orders: DataFrame) -> DataFrame:
    """Per vendor and UTC creation month: distinct jobs, billable hours, hours per job."""
    month = F.trunc(F.to_date("created_at_utc"), "month")
    per_job = work_orders.groupBy("vendor_name", month.alias("month_start"), "work_order_id").agg(
        *hours_sums(F.col("hours_spent"))
    )
    per = per_job.groupBy("vendor_name", "month_start").agg(
        F.sum("h").alias("h"), F.sum("large_h").alias("large_h"), F.count("work_order_id").alias("jobs")
    )
    total, per_job_hours = hours_measures()
    return per.select("vendor_name", "month_start", "jobs", total.alias("billable_hours"), per_job_hours.alias("hours_per_job"))


def open_work_order_backlog(work_orders: DataFrame, as_of: str) -> DataFrame:
    """Open work orders (status not exactly COMPLETED, NULL included) created by
    ``as_of``, per vendor and category, with their count, oldest creation and mean age."""
    run = ts(as_of)
    open_rows = work_orders.where(~F.col("status").eqNullSafe(F.lit(COMPLETED)) & (F.col("created_at_utc") <= run))
    age_micros = F.unix_micros(run) - F.unix_micros(F.col("created_at_utc"))
    per = open_rows.groupBy("vendor_name", "service_category").agg(
        F.count(F.lit(1)).alias("open_jobs"),
        F.min("created_at_utc").alias("oldest_created_at"),
        F.sum(age_micros.cast("decimal(38,0)")).alias("_age"),
    )
    mean_hours = F.col("_age").cast("double") / (F.col("open_jobs") * F.lit(3.6e9))
    return per.select("vendor_name", "service_category", "open_jobs", "oldest_created_at", mean_hours.alias("mean_age_hours"))


def vendor_key(name: F.Column) -> F.Column:
    """Lowercase hex MD5 of ``'vendor|' + vendor_name`` (NULL for a NULL name)."""
    return F.md5(F.concat(F.lit("vendor|"), name))


def vendor_dimension(work_orders: DataFrame) -> DataFrame:
    """One row per non-NULL vendor name: surrogate key, first and last job, distinct jobs."""
    named = work_orders.where(F.col("vendor_name").isNotNull())
    per_job = named.groupBy("vendor_name", "work_order_id").agg(
        F.min("created_at_utc").alias("first"), F.max("created_at_utc").alias("last")
    )
    per = per_job.groupBy("vendor_name").agg(
        F.min("first").alias("first_job_at"), F.max("last").alias("last_job_at"), F.count("work_order_id").alias("jobs")
    )
    return per.select(vendor_key(F.col("vendor_name")).alias("vendor_id"), "vendor_name", "first_job_at", "last_job_at", "jobs")


def work_order_fact(work_orders: DataFrame) -> DataFrame:
    """One row per work order: vendor key, category, hours, completion flag, turnaround, date."""
    done = completed_flag()
    return work_orders.select(
        "work_order_id",
        vendor_key(F.col("vendor_name")).alias("vendor_id"),
        "service_category",
        "hours_spent",
        done.alias("is_completed"),
        F.when(done, turnaround_minutes() / F.lit(60.0)).alias("turnaround_hours"),
        F.to_date("created_at_utc").alias("created_date"),
    )


def service_category_mix_by_vendor(work_orders: DataFrame) -> DataFrame:
    """Distinct jobs per vendor and category and their share of the vendor's jobs."""
    per = work_orders.groupBy("vendor_name", "service_category", "work_order_id").agg(F.count(F.lit(1)).alias("_n"))
    mix = per.groupBy("vendor_name", "service_category").agg(F.count("work_order_id").alias("jobs"))
    # One row per vendor and category is left, so the window is small; a work order has one category.
    vendor_jobs = F.sum("jobs").over(Window.partitionBy("vendor_name"))
    return mix.select("vendor_name", "service_category", "jobs", (F.col("jobs") / vendor_jobs).alias("share"))
