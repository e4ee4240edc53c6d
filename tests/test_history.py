"""Hand-worked histories; all rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from slipway.plans import vendors
from slipway.sources.schemas import RAW_SUBSCRIPTION_EVENTS


def day(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def events(spark):
    def event(sub, kind, at, amount="10.00"):
        return (sub, "kim@example.com", "Basic", Decimal(amount), kind, at and day(at), day("2026-07-01"))

    rows = [
        event("a", "created", "2026-03-01"), event("a", "canceled", "2026-03-11"), event("a", "reactivated", "2026-05-02", "12.00"),
        event("b", "created", "2026-03-02"), event("b", "churned", "2026-03-22T12:00:00"),
        event("c", "created", "2026-03-20"),
        event("d", "created", "2026-06-26"), event("d", "created", "2026-06-26"),
        event("e", "created", None),
    ]
    return spark.createDataFrame(rows, RAW_SUBSCRIPTION_EVENTS)


def test_each_reference_check_can_fail(spark):
    from slipway.plans.reports import referential_integrity_report

    active = spark.createDataFrame([("s1", "o1"), ("s2", None)], "sub_id string, owner_id string")
    bookings, stays = (spark.createDataFrame([(i,) for i in ids], "booking_id long") for ids in ((1, 1, 2, 3), (1, 4, 4)))
    orders = spark.createDataFrame([("paint", "Paint"), ("pant", "Unknown"), (None, "Unknown")], "raw_service_type string, service_category string")
    report = {r.check_name: (r.failures, r.passed) for r in referential_integrity_report(active, bookings, stays, orders).collect()}
    assert report == {
        "active_subscription_without_owner": (1, False), "stay_without_booking": (1, False),
        "booking_without_stay": (2, False), "service_label_not_in_lookup": (1, False),
    }


def test_cube_tells_missing_values_from_totals(spark):
    schema = "work_order_id string, vendor_name string, service_category string, hours_spent double, status string, created_at_utc timestamp, completed_at_utc timestamp"
    rows = [
        ("1", "Acme", "Paint", 2.0, "COMPLETED", day("2026-01-05"), day("2026-01-05T03:00:00")),
        ("2", None, "Paint", 1.0, "IN PROGRESS", day("2026-01-06"), None),
    ]
    cube = vendors.vendor_kpi_cube(spark.createDataFrame(rows, schema)).collect()
    assert len(cube) == 12
    by_vendor = {(r.vendor_name, r.all_vendors): tuple(r)[6:] for r in cube if r.all_categories and r.all_months}
    assert by_vendor == {("Acme", False): (1, 2.0, 2.0, 1, 3.0), (None, False): (1, 1.0, 1.0, 0, None), (None, True): (2, 3.0, 1.5, 1, 3.0)}
    empty = vendors.vendor_kpi_cube(spark.createDataFrame([], schema)).collect()
    assert [tuple(r)[3:] for r in empty] == [(True, True, True, 0, None, None, 0, None)]
