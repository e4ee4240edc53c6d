"""Daily refreshes over a small history; all rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slipway.plans import loads, refresh
from slipway.sources.raw import validated_category_map
from slipway.sources.schemas import RAW_BOOKINGS, RAW_SUBSCRIPTION_EVENTS, RAW_WORK_ORDERS, SERVICE_CATEGORY_MAP
from slipway.sources.store import TableGroup

DAY_3 = dt.date(2026, 3, 3)


def at(day, hour=8):
    return dt.datetime(2026, 3, day, hour)


def booking(number, day, fee="$10"):
    return (number, "Kim Example", f"k{number}@example.com", "Tern", f"h-{number}", fee, "abc", at(day))


def order(number, status, created, synced):
    done = f"2026-03-0{created} 12:00:00" if status == "completed" else None
    return (f"WO{number}", "Acme", "paint", "2", status, f"2026-03-0{created} 08:00:00", done, at(synced))


@pytest.fixture()
def raw(spark):
    bookings = [booking(1, 1), booking(1, 2, "$99"), booking(2, 2), booking(3, 3)]
    orders = [order(1, "in progress", 1, 1), order(1, "completed", 1, 2), order(2, "completed", 2, 2), order(3, "completed", 3, 3)]
    return {
        "marina_bookings": spark.createDataFrame(bookings, RAW_BOOKINGS),
        "vendor_work_orders": spark.createDataFrame(orders, RAW_WORK_ORDERS),
        "subscription_events": spark.createDataFrame(
            [("sub_1", "k1@example.com", "basic", Decimal("20.00"), "created", at(1), at(1))], RAW_SUBSCRIPTION_EVENTS
        ),
    }


@pytest.fixture()
def mapping(spark):
    return validated_category_map(spark.createDataFrame([("paint", "Paint")], SERVICE_CATEGORY_MAP))


def by_table(report):
    return {r.table_name: tuple(r)[2:] for r in report.collect()}


def test_days_follow_each_other(spark, raw, mapping, scratch_dir):
    first = by_table(refresh.refresh_daily(spark, raw, mapping, scratch_dir, dt.date(2026, 3, 2)))
    assert first["bookings"] == ("published", 1, 0, 1, 0)
    assert first["work_orders"] == ("published", 1, 0, 1, 0)
    second = by_table(refresh.refresh_daily(spark, raw, mapping, scratch_dir, DAY_3))
    assert second["bookings"] == ("published", 1, 0, 2, 0)
    assert second["work_orders"] == ("published", 1, 1, 2, 0)
    assert second["owners"] == second["boats"] == ("published", None, None, 2, 0)
    jobs = refresh.published_table(spark, scratch_dir, "executive_kpis").where("metric_name = 'COMPLETED_JOB_COUNT'")
    assert [r.metric_value for r in jobs.collect()] == [2.0]

    # A booking that comes twice on one day fails its layer: nothing changes for readers.
    raw["marina_bookings"] = raw["marina_bookings"].union(spark.createDataFrame([booking(3, 3)], RAW_BOOKINGS))
    third = by_table(refresh.refresh_daily(spark, raw, mapping, scratch_dir, dt.date(2026, 3, 4)))
    assert third["bookings"] == ("failed", 2, 0, 4, 1)
    assert third["work_orders"] == ("failed", 1, 2, 3, 0)
    assert third["boats"] == third["executive_kpis"] == ("skipped", None, None, None, None)
    assert refresh.published_table(spark, scratch_dir, "bookings").count() == 2
    assert refresh.published_table(spark, scratch_dir, "work_orders").count() == 2


def test_stop_between_two_tables_publishes_neither(spark, raw, mapping, scratch_dir, monkeypatch):
    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(loads, "write_staged_work_orders", stop)
        refresh.refresh_daily(spark, raw, mapping, scratch_dir, DAY_3)
    assert refresh.published_table(spark, scratch_dir, "bookings") is None
    resumed = by_table(refresh.refresh_daily(spark, raw, mapping, scratch_dir, DAY_3))
    assert resumed["bookings"] == resumed["work_orders"] == ("published", 2, 0, 2, 0)


def test_gained_column_is_null_in_old_rows(spark, raw, mapping, scratch_dir):
    refresh.refresh_daily(spark, raw, mapping, scratch_dir, DAY_3)
    for name in ("marina_bookings", "vendor_work_orders"):
        raw[name] = raw[name].withColumn("channel", F.lit("web"))
    refresh.refresh_daily(spark, raw, mapping, scratch_dir, dt.date(2026, 3, 4))
    bookings = refresh.published_table(spark, scratch_dir, "bookings")
    assert {r.booking_id: r.channel for r in bookings.collect()} == {"1": None, "2": None, "3": "web"}
    # Every order is inside the lookback, so every order was written again.
    work_orders = refresh.published_table(spark, scratch_dir, "work_orders")
    assert {r.channel for r in work_orders.collect()} == {"web"}


def test_daily_load_shuffles_only_selected_rows(spark, mapping):
    history = spark.range(2000).selectExpr(
        "concat('WO', id) AS work_order_id", "'Acme' AS vendor_name", "'paint' AS raw_service_type", "'1' AS hours_spent", "'completed' AS status",
        "date_format(timestamp '2026-01-01' + make_interval(0, 0, 0, cast(id % 100 AS int)), 'yyyy-MM-dd HH:mm:ss') AS created_at",
        "cast(null AS string) AS completed_at", "timestamp '2026-01-01 01:00:00' + make_interval(0, 0, 0, cast(id % 100 AS int)) AS synced_at",
    )
    run = dt.date(2026, 4, 11)
    chosen = loads.selected_versions(history, dt.date(2026, 1, 2), run, run)
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Filter") > plan.index("Aggregate"), "rows outside the lookback must go before the aggregation"
    assert chosen.count() == 2000 * 3 // 100


def test_empty_tables(spark, raw, mapping, scratch_dir):
    report = by_table(refresh.refresh_daily(spark, {name: df.limit(0) for name, df in raw.items()}, mapping, scratch_dir, DAY_3))
    assert report["bookings"] == report["work_orders"] == ("published", 0, 0, 0, 0)
    # The company's mean response time has no value yet, which the mart's checks refuse.
    assert report["executive_kpis"][0] == "failed"


def test_two_writers_of_a_group(spark, scratch_dir):
    one, other = TableGroup(spark, scratch_dir), TableGroup(spark, scratch_dir)
    one.table("a").commit(["x"])
    other.table("b").commit(["y"])
    one.publish()
    with pytest.raises(RuntimeError):
        other.publish()
    assert TableGroup(spark, scratch_dir).published["tables"].keys() == {"a"}
