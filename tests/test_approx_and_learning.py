"""Approximate summaries against exact answers, and learned models against their bars."""

from pyspark.sql import functions as F

from slipway import jobs
from slipway.functions import normalize_email, normalize_phone
from slipway.plans import vendors


def test_distinct_contacts_within_five_percent(spark, sf001):
    got = {r.marina_code: (r.bookings, r.distinct_contacts) for r in jobs.approx_distinct_customers_by_marina(spark, sf001).collect()}
    staged = jobs.staged_bookings(spark, sf001)
    contact = F.coalesce(normalize_email("customer_email"), normalize_phone("customer_phone"))
    exact = {r.marina_code: (r.n, r.d) for r in staged.groupBy("marina_code").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(contact).alias("d")).collect()}
    assert set(got) == set(exact)
    close = [abs(got[k][1] - exact[k][1]) <= 0.05 * exact[k][1] for k in exact]
    assert all(got[k][0] == exact[k][0] for k in exact)
    assert sum(close) >= 0.95 * len(close)


def test_turnaround_quantile_ranks_within_one_percent(spark, sf001):
    wo = jobs.final_work_orders(spark, sf001)
    approx = {r.vendor_name: r for r in vendors.approx_vendor_turnaround_quantiles(wo).collect()}
    values = {}
    for r in vendors.completed_turnaround(wo).select("vendor_name", "turnaround_hours").collect():
        values.setdefault(r.vendor_name, []).append(r.turnaround_hours)
    for name, xs in values.items():
        xs.sort()
        n = len(xs)
        row = approx[name]
        assert row.jobs == n
        for q, v in ((0.5, row.p50_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            # some rank of v lies within 1% of n of the target rank q*n (at least one value of slack)
            assert lo - max(1, 0.01 * n) <= q * n <= hi + max(1, 0.01 * n), (name, q)


def test_frequent_unmapped_labels_are_exact(spark, sf001):
    got = {r.label: r.estimated_count for r in jobs.approx_frequent_unmapped_labels(spark, sf001).collect()}
    cat = jobs.categorized_raw_work_orders(spark, sf001).where((F.col("service_category") == "Unknown") & F.col("raw_service_type").isNotNull())
    total = cat.count()
    counts = {r[0]: r[1] for r in cat.groupBy(F.lower(F.trim("raw_service_type"))).count().collect()}
    assert {k for k, v in counts.items() if v > 0.001 * total} <= set(got)
    for k, v in got.items():
        assert v <= counts[k]


def test_category_predictions_are_lookup_categories(spark, sf001):
    preds = jobs.predict_service_category(spark, sf001)
    cats = {r[0] for r in jobs.category_map(spark, sf001).select("standard_category").distinct().collect()}
    rows = preds.collect()
    assert rows and all(r.predicted_category in cats and 0.0 <= r.confidence <= 1.0 for r in rows)


def test_churn_scores_active_subscriptions(spark, sf001):
    scores = jobs.predict_subscription_churn(spark, sf001)
    rows = scores.collect()
    assert rows and all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert len({r.sub_id for r in rows}) == len(rows)
