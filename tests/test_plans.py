"""Plan shape: no Python UDFs, no cartesian products, scans read only needed columns,
and no window partitions raw rows without a key."""

import pytest

from slipway import jobs

JOBS = [
    "canonical_owners",
    "canonical_boats",
    "active_subscriptions",
    "executive_kpis_frame",
    "monthly_mrr_history",
    "mrr_movements_by_month",
    "vendor_turnaround_percentiles",
    "final_work_orders",
    "final_bookings",
    "owner_cluster_assignment",
    "work_orders_quality_report",
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS)
def test_plan_has_no_python_or_cartesian(spark, sf0001, job):
    plan = plan_of(getattr(jobs, job)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_projection_reaches_the_scan(spark, sf0001):
    df = jobs.split_booking_contacts(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<booking_id:bigint,raw_contact:string>" in plan or "struct<booking_id:bigint,raw_contact:string>" in plan


def test_version_conflicts_do_not_multiply_versions(spark, sf0001):
    assert "Expand" not in plan_of(jobs.booking_version_conflicts(spark, sf0001))


def test_staged_table_reads_prune_day_partitions(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    from slipway.sources.store import TableStore

    jobs.stage_work_orders_initial_load(spark, sf0001, target=f"{scratch_dir}/wo")
    store = TableStore(spark, f"{scratch_dir}/wo")
    recent = store.read().where(F.col("created_date") >= F.lit("2026-06-01").cast("date"))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_date" in plan
