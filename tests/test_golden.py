"""Hand-derived golden rows: ten bookings, five work orders, nine subscription events.

All names, emails, phones and hull ids below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slipway.plans import entities, kpis, loads, revenue, staging
from slipway.sources.raw import validated_category_map
from slipway.sources.schemas import RAW_SUBSCRIPTION_EVENTS, SERVICE_CATEGORY_MAP

AS_OF = "2024-03-10 00:00:00"

BOOKINGS = [
    ("B01", " John Doe ", " John.Doe@Example.com ", "Seabreeze", "ab-123", "$1,200.50", " mia "),
    ("B02", "J. Doe", "john.doe@example.com", "Sea Breeze", "AB 123", "950", "MIA"),
    ("B03", "Ana Ruiz", "(555) 010-2000", "Luna", "cd-456", "$2.675", "ftl"),
    ("B04", "Ana M. Ruiz", "555.010.2000", "Sol", "ef-789", "$300", "FTL"),
    ("B05", "Kim Lee", "kim@example.com", "Orca", "gh-1", "$400.00", "key"),
    ("B06", "K. Lee", "555-010-3000", "ORCA", "GH1", "$410.00", "KEY"),
    ("B07", "John Doe", "555-010-4000", "Sea Breeze", "AB123", "$75", "MIA"),
    ("B08", "Pat Roe", "n/a", None, "ij-2", "$0", None),
    ("B09", "Sam Poe", "a.poe@example.com", "Tern", "kl-3", "$10", "MIA"),
    ("B10", "Sue Poe", "z.poe@example.com", "Tern II", "KL3", "$20", "MIA"),
]
BOOKING_SCHEMA = (
    "booking_id string, customer_full_name string, raw_contact string, boat_name string, hull_id string, "
    "slip_fee string, marina_code string"
)

# Two labels share a category; one is stored with a trailing space.
MAPPING = [
    ("Sail patching ", "Canvas"),
    ("awning fit", "Canvas"),
    ("Winter berth", "Storage"),
]

WORK_ORDERS = [
    ("WO1", "Acme", " SAIL PATCHING ", "4.5", "completed", "2024-03-01 08:00:00", "2024-03-01 14:30:00"),
    ("WO2", "Acme", "Awning Fit", " 2 ", "COMPLETED", "2024-03-02 09:00:50", "2024-03-02T06:00:10-05:00"),
    ("WO3", "Acme", None, "1.5", "In Progress", "2024-03-09 10:00:00", ""),
    ("WO4", "Bolt", "winter berth", "3", "Completed", "2024-03-03 00:00:00", "2024-03-04 00:00:00"),
    ("WO5", "Cove", "winter  berth", "0.25", "in progress", "2024-03-04 12:00:00", None),
]
WORK_ORDER_SCHEMA = (
    "work_order_id string, vendor_name string, raw_service_type string, hours_spent string, status string, "
    "created_at string, completed_at string"
)


def ts(s):
    return dt.datetime.fromisoformat(s)


EVENTS = [
    ("sub1", "john.doe@example.com", "basic", Decimal("100.00"), "created", ts("2024-01-01"), ts("2024-01-01")),
    ("sub1", "JOHN.DOE@example.com", "pro", Decimal("150.00"), "upgraded", ts("2024-02-01"), ts("2024-02-01")),
    ("sub2", "kim@example.com", "basic", Decimal("80.00"), "created", ts("2024-01-05"), ts("2024-01-05")),
    ("sub2", "kim@example.com", "basic", Decimal("80.00"), "Canceled", ts("2024-02-05"), ts("2024-02-05")),
    ("sub3", "kim@example.com", "basic", Decimal("60.00"), "churned", ts("2024-01-10"), ts("2024-01-10")),
    ("sub3", "kim@example.com", "basic", Decimal("49.99"), "reactivated", ts("2024-02-10"), ts("2024-02-10")),
    ("sub4", "a.poe@example.com", "basic", Decimal("20.00"), "created", ts("2024-01-15"), ts("2024-01-15")),
    ("sub5", None, "basic", Decimal("5.00"), "paused", ts("2024-01-20"), ts("2024-01-20")),
    ("sub6", "z.poe@example.com", "basic", Decimal("70.00"), None, ts("2024-01-25"), ts("2024-01-25")),
]


@pytest.fixture(scope="module")
def staged(spark):
    return staging.stage_bookings(spark.createDataFrame(BOOKINGS, BOOKING_SCHEMA), AS_OF)


@pytest.fixture(scope="module")
def mapping(spark):
    return validated_category_map(spark.createDataFrame(MAPPING, SERVICE_CATEGORY_MAP))


@pytest.fixture(scope="module")
def work_orders(spark, mapping):
    return staging.stage_work_orders(spark.createDataFrame(WORK_ORDERS, WORK_ORDER_SCHEMA), mapping, AS_OF)


def test_staged_booking_cleaning(staged):
    rows = {r["booking_id"]: r for r in staged.collect()}
    b1 = rows["B01"]
    assert (b1.customer_full_name, b1.customer_email, b1.customer_phone, b1.hull_id, b1.slip_fee, b1.marina_code) == (
        "John Doe", "john.doe@example.com", None, "AB123", Decimal("1200.50"), "MIA"
    )
    assert (rows["B03"].customer_phone, rows["B03"].slip_fee) == ("5550102000", Decimal("2.68"))
    assert (rows["B08"].customer_email, rows["B08"].customer_phone) == (None, "")


def test_golden_boats(staged):
    boats = {r.hull_id: (r.boat_name, r.boat_id) for r in entities.canonical_boats(staged).collect()}
    assert {h: n for h, (n, _) in boats.items()} == {
        "AB123": "Sea Breeze", "CD456": "Luna", "EF789": "Sol", "GH1": "Orca", "IJ2": None, "KL3": "Tern II"
    }
    assert boats["AB123"][1] == "5308ac0f89da7ccb853678ff93b565a3"


GOLDEN_OWNERS = {
    ("23a6b509f8c9523a8ae3772ee4f4302b", "John Doe", "john.doe@example.com", None, "AB123"),
    ("ed73dec91e641fe53ece1391575c6d00", "Ana M. Ruiz", None, "5550102000", "EF789"),
    ("89e9a16f7981ced745605d504124cc0f", "Kim Lee", "kim@example.com", "5550103000", "GH1"),
    ("4d2d3d821a35923efc246c8c7720cd88", "John Doe", None, "5550104000", "AB123"),
    ("84e28939ba04e1935610eab99fd93cff", "Pat Roe", None, None, "IJ2"),
    ("2b6dcca41b1d7757132368267d9231e0", "Sam Poe", "z.poe@example.com", None, "KL3"),
}


def test_golden_owners(staged):
    assert {tuple(r) for r in entities.canonical_owners(staged).collect()} == GOLDEN_OWNERS


def test_golden_work_orders(work_orders):
    rows = {r.work_order_id: r for r in work_orders.collect()}
    assert {k: r.service_category for k, r in rows.items()} == {
        "WO1": "Canvas", "WO2": "Canvas", "WO3": "Unknown", "WO4": "Storage", "WO5": "Unknown"
    }
    assert rows["WO2"].completed_at_utc == ts("2024-03-02 11:00:10")
    assert rows["WO2"].hours_spent == 2.0


def test_golden_kpis(spark, staged, work_orders):
    events = spark.createDataFrame(EVENTS, RAW_SUBSCRIPTION_EVENTS)
    active = revenue.active_subscriptions(events, entities.canonical_owners(staged))
    mart = kpis.executive_kpis(active, work_orders, AS_OF)
    got = {(r.metric_group, r.dimension_type, r.dimension_value, r.metric_name): r.metric_value for r in mart.collect()}
    assert len(got) == 22
    expected = {
        ("REVENUE", "COMPANY", "ALL", "ACTIVE_MRR"): 224.99,
        ("REVENUE", "COMPANY", "ALL", "ARR"): 2699.88,
        ("REVENUE", "OWNER", "23a6b509f8c9523a8ae3772ee4f4302b", "ACTIVE_MRR"): 150.0,
        ("REVENUE", "OWNER", "89e9a16f7981ced745605d504124cc0f", "ARR"): 599.88,
        ("REVENUE", "OWNER", "UNMATCHED", "ACTIVE_MRR"): 25.0,
        ("VENDOR_UTILIZATION", "VENDOR", "Acme", "TOTAL_BILLABLE_HOURS"): 8.0,
        ("VENDOR_UTILIZATION", "VENDOR", "Acme", "TOTAL_JOBS"): 3.0,
        ("VENDOR_UTILIZATION", "VENDOR", "Acme", "UTILIZATION_HOURS_PER_JOB"): 2.67,
        ("VENDOR_UTILIZATION", "VENDOR", "Cove", "UTILIZATION_HOURS_PER_JOB"): 0.25,
        ("VENDOR_RESPONSE_TIME", "VENDOR", "Acme", "AVG_RESPONSE_TIME_HOURS"): 4.24,
        ("VENDOR_RESPONSE_TIME", "VENDOR", "Bolt", "AVG_RESPONSE_TIME_HOURS"): 24.0,
        ("VENDOR_RESPONSE_TIME", "VENDOR", "Acme", "COMPLETED_JOB_COUNT"): 2.0,
        ("VENDOR_RESPONSE_TIME", "COMPANY", "ALL", "AVG_RESPONSE_TIME_HOURS"): 10.83,
    }
    for key, value in expected.items():
        assert got[key] == pytest.approx(value), key
    ids = {r.metric_id for r in mart.collect()}
    assert "423251104450a82ab5352cbdbbf94acd" in ids


def test_empty_inputs_keep_company_rows(spark, mapping):
    events = spark.createDataFrame([], RAW_SUBSCRIPTION_EVENTS)
    owners = spark.createDataFrame([], "owner_id string, owner_name string, owner_email string, owner_phone string, hull_id string")
    wo = staging.stage_work_orders(spark.createDataFrame([], WORK_ORDER_SCHEMA), mapping, AS_OF)
    mart = kpis.executive_kpis(revenue.active_subscriptions(events, owners), wo, AS_OF).collect()
    assert sorted((r.metric_name, r.metric_value) for r in mart) == [
        ("ACTIVE_MRR", None), ("ARR", None), ("AVG_RESPONSE_TIME_HOURS", None)
    ]


@pytest.mark.parametrize("fee", ["", "N/A", "1e3", "12 30"])
def test_bad_money_fails_the_job(spark, fee):
    rows = [("B99", "A B", None, None, "x", fee, None)]
    with pytest.raises(Exception, match="slip_fee is not a number"):
        staging.stage_bookings(spark.createDataFrame(rows, BOOKING_SCHEMA), AS_OF).collect()


def test_bad_creation_time_fails_the_job(spark, mapping):
    rows = [("W9", "V", "x", "1", "completed", "soon", "")]
    with pytest.raises(Exception, match="created_at is not a readable instant"):
        staging.stage_work_orders(spark.createDataFrame(rows, WORK_ORDER_SCHEMA), mapping, AS_OF).collect()


def test_lenient_fields(spark, mapping):
    rows = [
        ("W1", "V", "x", "3 hrs", " completed", "2024-03-01 00:00:00", "soon"),
        ("W2", "V", "x", "1,5", "COMPLETED", "2024-03-01T00:00:00Z", "2024-02-29 23:00:00"),
        ("W3", "V", "x", ".5", "Complete", "2024-03-01 00:00:00+01:00", "TBD"),
    ]
    got = {r.work_order_id: r for r in staging.stage_work_orders(spark.createDataFrame(rows, WORK_ORDER_SCHEMA), mapping, AS_OF).collect()}
    assert got["W1"].hours_spent is None and got["W1"].status == " COMPLETED" and got["W1"].completed_at_utc is None
    assert got["W2"].hours_spent is None and got["W2"].completed_at_utc == ts("2024-02-29 23:00:00")
    assert got["W3"].hours_spent == 0.5 and got["W3"].created_at_utc == ts("2024-02-29 23:00:00")


def test_contact_without_host_dot_is_a_phone(spark):
    rows = [("B1", "Bob", "bob1@x", None, "h", "1", None), ("B2", "", None, None, "h", "1", None)]
    staged = staging.stage_bookings(spark.createDataFrame(rows, BOOKING_SCHEMA), AS_OF)
    got = {r.booking_id: r for r in staged.collect()}
    assert (got["B1"].customer_email, got["B1"].customer_phone) == (None, "1")
    # an empty name gives no fallback key, so the booking yields no owner
    owners = entities.canonical_owners(staged).collect()
    assert [r.owner_name for r in owners] == ["Bob"]


def test_lookup_rejects_duplicate_labels(spark):
    bad = spark.createDataFrame([("Oil Change", "Engine"), (" oil change", "Hull")], SERVICE_CATEGORY_MAP)
    with pytest.raises(Exception, match="duplicate normalized label"):
        validated_category_map(bad).collect()


def test_second_booking_load_keeps_first_version(spark):
    later = BOOKINGS + [("B11", "New Person", "new@example.com", "Skiff", "zz-9", "$5", "MIA")]
    first = [r + (ts("2024-03-09 10:00:00"),) for r in BOOKINGS]
    second = [(r[0], r[1], r[2], r[3], r[4], "$9,999" if r[0] == "B01" else r[5], r[6], ts("2024-03-10 10:00:00")) for r in later]
    raw = spark.createDataFrame(first + second, BOOKING_SCHEMA + ", synced_at timestamp")
    final = {r.booking_id: r for r in loads.final_bookings(raw).collect()}
    assert final["B01"].slip_fee == Decimal("1200.50")
    assert final["B11"]._loaded_at == ts("2024-03-11 00:00:00")
    assert len(final) == 11


def test_failed_gate_keeps_the_published_table(spark, staged, scratch_dir):
    from slipway.operators.quality import QualityGateFailed, publish_if_valid
    from slipway.plans import reports
    from slipway.sources.store import TableStore
    from slipway.sources.writers import write_sorted

    store = TableStore(spark, f"{scratch_dir}/boats")
    boats = entities.canonical_boats(staged)
    publish_if_valid(boats, reports.boats_quality_report, store, write_sorted)
    before = sorted(tuple(r) for r in store.read().collect())
    dirty = boats.unionByName(boats.limit(1))
    with pytest.raises(QualityGateFailed, match="unique_hull_id"):
        publish_if_valid(dirty, reports.boats_quality_report, store, write_sorted)
    assert sorted(tuple(r) for r in store.read().select(*boats.columns).collect()) == before


def test_gated_refresh_publishes_clean_layers(spark, mapping, scratch_dir):
    from pyspark.sql import functions as F

    from slipway.plans.refresh import published_table, refresh_warehouse

    raw = {
        "marina_bookings": spark.createDataFrame(BOOKINGS, BOOKING_SCHEMA),
        "vendor_work_orders": spark.createDataFrame(WORK_ORDERS, WORK_ORDER_SCHEMA),
        "subscription_events": spark.createDataFrame(EVENTS, RAW_SUBSCRIPTION_EVENTS),
    }
    report = refresh_warehouse(spark, raw, mapping, f"{scratch_dir}/wh", AS_OF)
    assert sorted(tuple(r) for r in report.collect()) == [("intermediate", "published", 0), ("marts", "published", 0), ("staging", "published", 0)]
    assert published_table(spark, f"{scratch_dir}/wh", "executive_kpis").count() == 22
    assert published_table(spark, f"{scratch_dir}/wh", "owners").count() == 6

    # a second refresh with a repeated booking fails at staging and keeps every table
    dirty = dict(raw, marina_bookings=raw["marina_bookings"].unionByName(raw["marina_bookings"].where(F.col("booking_id") == "B01")))
    report = refresh_warehouse(spark, dirty, mapping, f"{scratch_dir}/wh", AS_OF)
    assert sorted(tuple(r) for r in report.collect()) == [("intermediate", "skipped", None), ("marts", "skipped", None), ("staging", "failed", 1)]
    assert published_table(spark, f"{scratch_dir}/wh", "bookings").count() == 10


def test_every_hour_counts(spark):
    from slipway.plans.vendors import vendor_utilization

    rows = [("a", "V", 5.0), ("b", "V", 1e23), ("c", "W", 0.0000004), ("d", "W", 1.0), ("e", "W", None)]
    orders = spark.createDataFrame(rows, "work_order_id string, vendor_name string, hours_spent double").selectExpr(
        "*", "'IN PROGRESS' AS status", "timestamp '2026-01-01' AS created_at_utc", "cast(null AS timestamp) AS completed_at_utc"
    )
    found = {r.vendor_name: (r.total_billable_hours, r.total_jobs, r.utilization_hours_per_job) for r in vendor_utilization(orders).collect()}
    assert found == {"V": (1e23, 2, 5e22), "W": (1.0, 3, 0.33)}


def test_interleaved_writers_lose_nothing(spark, scratch_dir):
    import pytest

    from slipway.sources.store import TableStore

    store = TableStore(spark, f"{scratch_dir}/t")
    store.commit(["a"])
    seen = store.latest()
    store.append("b")
    with pytest.raises(RuntimeError):
        store.commit([*seen["paths"], "c"], after=seen["version"])
    assert store.latest()["paths"] == ["a", "b"]


def test_scan_fails_when_a_column_is_gone(spark, scratch_dir):
    import pytest

    from slipway.sources.raw import scan_raw

    spark.range(1).selectExpr("id AS booking_id").write.parquet(f"{scratch_dir}/marina_bookings.parquet")
    with pytest.raises(ValueError, match="slip_fee"):
        scan_raw(spark, scratch_dir, "marina_bookings")
