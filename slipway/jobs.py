"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every function reads the raw Parquet tables it needs from ``source_dir`` (one file or
folder per table, named ``<table>.parquet``), applies the session settings in
``slipway.session`` and returns the job's result as a DataFrame. Jobs that store a table
write it under ``target`` (default: a fresh folder under ``spark.checkpoint.dir``) and
return what was committed there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipway import session
from slipway.functions import normalize_identifier, parse_instant, parse_instant_strict, parse_money, strip
from slipway.functions.parse import coerce_number
from slipway.functions.text import contact_email, contact_phone, name_key
from slipway.plans import entities, history, kpis, loads, reports, revenue, slips, staging, vendors
from slipway.plans.common import DEFAULT_AS_OF
from slipway.sources.raw import gained_columns, load_category_map, scan_raw
from slipway.sources.store import TableStore
from slipway.sources.writers import write_sorted


def _ready(spark: SparkSession) -> SparkSession:
    return session.configure(spark)


def _store(spark: SparkSession, target: str | None, name: str) -> TableStore:
    return TableStore(spark, target or session.fresh_dir(spark, name))


def raw_bookings(spark, source_dir):
    return scan_raw(_ready(spark), source_dir, "marina_bookings")


def raw_work_orders(spark, source_dir):
    return scan_raw(_ready(spark), source_dir, "vendor_work_orders")


def raw_events(spark, source_dir):
    return scan_raw(_ready(spark), source_dir, "subscription_events")


def category_map(spark, source_dir):
    return load_category_map(_ready(spark), source_dir)


def staged_bookings(spark, source_dir, as_of=DEFAULT_AS_OF):
    return staging.stage_bookings(raw_bookings(spark, source_dir), as_of)


def staged_work_orders(spark, source_dir, as_of=DEFAULT_AS_OF):
    return staging.stage_work_orders(raw_work_orders(spark, source_dir), category_map(spark, source_dir), as_of)


def final_work_orders(spark, source_dir):
    """The work-order staging table after every daily lookback-and-upsert run."""
    return loads.final_work_orders(raw_work_orders(spark, source_dir), category_map(spark, source_dir))


def final_bookings(spark, source_dir):
    """The bookings staging table after every daily insert-only load."""
    return loads.final_bookings(raw_bookings(spark, source_dir))


def owners(spark, source_dir):
    return entities.canonical_owners(staged_bookings(spark, source_dir))


def active(spark, source_dir):
    return revenue.active_subscriptions(raw_events(spark, source_dir), owners(spark, source_dir))


# ---------------------------------------------------------------------------------------
# Cleaning jobs: one output row per raw row
# ---------------------------------------------------------------------------------------


def split_booking_contacts(spark, source_dir):
    """Each booking's contact split into a lower-cased email or a digits-only phone."""
    raw = raw_bookings(spark, source_dir)
    return raw.select("booking_id", contact_email("raw_contact").alias("customer_email"), contact_phone("raw_contact").alias("customer_phone"))


def normalize_hull_ids(spark, source_dir):
    """Hull ids reduced to upper-case ASCII letters and digits."""
    raw = raw_bookings(spark, source_dir)
    return raw.select("booking_id", F.col("hull_id").alias("raw_hull_id"), normalize_identifier("hull_id").alias("hull_id"))


def parse_slip_fees(spark, source_dir):
    """Money text parsed into exact cents; any non-number fails the job."""
    raw = raw_bookings(spark, source_dir)
    return raw.select("booking_id", F.col("slip_fee").alias("raw_slip_fee"), parse_money("slip_fee", "slip_fee").alias("slip_fee"))


def coerce_work_order_hours(spark, source_dir):
    """Hours text read leniently as numbers; junk becomes NULL."""
    raw = raw_work_orders(spark, source_dir)
    return raw.select("work_order_id", F.col("hours_spent").alias("raw_hours"), coerce_number("hours_spent").alias("hours_spent"))


def parse_work_order_times(spark, source_dir):
    """Creation times parsed strictly (failing the job), completion times leniently."""
    raw = raw_work_orders(spark, source_dir)
    return raw.select(
        "work_order_id",
        parse_instant_strict("created_at", "created_at").alias("created_at_utc"),
        parse_instant("completed_at").alias("completed_at_utc"),
    )


def map_service_categories(spark, source_dir):
    """Work orders categorized through the lookup, defaulting to Unknown."""
    raw = raw_work_orders(spark, source_dir).select("work_order_id", "raw_service_type")
    return staging.categorize(raw, category_map(spark, source_dir)).select("work_order_id", "raw_service_type", "service_category")


def standardize_booking_text(spark, source_dir):
    """Names and boat names trimmed, marina codes trimmed and upper-cased."""
    raw = raw_bookings(spark, source_dir)
    return raw.select(
        F.col("booking_id").cast("string").alias("booking_id"),
        strip("customer_full_name").alias("customer_full_name"),
        strip("boat_name").alias("boat_name"),
        F.upper(strip("marina_code")).alias("marina_code"),
    )


def owner_name_keys(spark, source_dir):
    """Per booking row: last word plus first initial of the trimmed name."""
    raw = raw_bookings(spark, source_dir)
    return raw.select(F.col("booking_id").cast("string").alias("booking_id"), name_key("customer_full_name").alias("name_key"))


def boat_ids_from_hulls(spark, source_dir):
    """Surrogate boat ids for every distinct normalized hull id."""
    hulls = raw_bookings(spark, source_dir).select(normalize_identifier("hull_id").alias("hull_id"))
    return entities.boat_ids_from_hulls(hulls)


def work_order_lookback_window(spark, source_dir, as_of=DEFAULT_AS_OF, days=loads.LOOKBACK_DAYS):
    """Raw work orders created at or after ``as_of - days`` (the incremental input)."""
    from slipway.operators.merge import lookback_window

    raw = raw_work_orders(spark, source_dir)
    return lookback_window(raw, parse_instant_strict("created_at", "created_at"), as_of, days)


def stage_subscription_events(spark, source_dir):
    """Distinct subscription events with normalized email and type and an end flag."""
    return staging.stage_subscription_events(raw_events(spark, source_dir))


def load_service_category_map(spark, source_dir, target=None):
    """Validate the category lookup and store it; returns the stored lookup."""
    lookup = category_map(spark, source_dir)
    store = _store(spark, target, "service_category_map")
    data_dir = store.new_data_dir()
    write_sorted(lookup.coalesce(1), data_dir, ["label_key"])
    store.replace(data_dir)
    return store.read().select("label_key", "raw_service_type", "standard_category")


# ---------------------------------------------------------------------------------------
# Staging loads
# ---------------------------------------------------------------------------------------


def stage_bookings_initial_load(spark, source_dir, as_of=DEFAULT_AS_OF, target=None):
    """First load of the bookings staging table; returns the stored rows."""
    staged = staged_bookings(spark, source_dir, as_of)
    store = _store(spark, target, "stg_bookings")
    data_dir = store.new_data_dir()
    loads.write_staged_bookings(staged, data_dir)
    store.replace(data_dir)
    return loads.read_staged_bookings(store)


def stage_work_orders_initial_load(spark, source_dir, as_of=DEFAULT_AS_OF, target=None):
    """First load of the work-order staging table; returns the stored rows."""
    staged = staged_work_orders(spark, source_dir, as_of)
    store = _store(spark, target, "stg_work_orders")
    data_dir = store.new_data_dir()
    loads.write_staged_work_orders(staged, data_dir)
    store.replace(data_dir)
    return loads.read_staged_work_orders(store)


def stage_bookings_incremental_load(spark, source_dir, target=None):
    """Run (or resume) the daily insert-only bookings loads; returns the stored table."""
    store = _store(spark, target, "stg_bookings_incremental")
    loads.load_bookings(spark, raw_bookings(spark, source_dir), store)
    return loads.read_staged_bookings(store)


def stage_work_orders_incremental_load(spark, source_dir, target=None):
    """Run (or resume) the daily lookback-and-upsert work-order loads; returns the table."""
    store = _store(spark, target, "stg_work_orders_incremental")
    loads.load_work_orders(spark, raw_work_orders(spark, source_dir), category_map(spark, source_dir), store)
    return loads.read_staged_work_orders(store)


class _StopWhileWriting(Exception):
    pass


def _write_then_stop(writer):
    def write(df, path):
        writer(df, path)
        raise _StopWhileWriting(path)

    return write


def resume_refresh_after_stop(spark, source_dir, target=None):
    """Stop the daily bookings and work-order loads part way, including once after the
    data of a batch was written but before it was committed, then resume them.

    The stored tables end equal to an uninterrupted run: progress is committed with
    each batch, uncommitted data is never visible, and a resumed load starts at the
    first uncommitted batch. Returns the final staged bookings.
    """
    root = target or session.fresh_dir(spark, "resume_refresh")
    raw_b = raw_bookings(spark, source_dir)
    raw_w = raw_work_orders(spark, source_dir)
    mapping = category_map(spark, source_dir)
    b_store = TableStore(spark, f"{root}/stg_bookings")
    w_store = TableStore(spark, f"{root}/stg_work_orders")
    half_days = max(1, len(loads.bookings_batch_days(raw_b)) // 2)
    first_run, last_run = loads.work_order_run_bounds(raw_w)
    half_runs = max(1, (last_run - first_run).days // 2)
    # first session: half of the batches, then a stop in the middle of writing one
    loads.load_bookings(spark, raw_b, b_store, max_batches=half_days)
    loads.load_work_orders(spark, raw_w, mapping, w_store, max_runs=half_runs)
    for stopped in (
        lambda: loads.load_bookings(spark, raw_b, b_store, max_batches=1, write=_write_then_stop(loads.write_staged_bookings)),
        lambda: loads.load_work_orders(spark, raw_w, mapping, w_store, max_runs=1, write=_write_then_stop(loads.write_staged_work_orders)),
    ):
        try:
            stopped()
        except _StopWhileWriting:
            pass
    # second session: resume both loads to the end
    loads.load_bookings(spark, raw_b, b_store)
    loads.load_work_orders(spark, raw_w, mapping, w_store)
    return loads.read_staged_bookings(b_store)


# ---------------------------------------------------------------------------------------
# Entities
# ---------------------------------------------------------------------------------------


def canonical_owners(spark, source_dir, target=None):
    """Owners resolved from the staged bookings; replaces the stored owners table."""
    result = owners(spark, source_dir)
    return _replace(spark, result, target, "owners", ["owner_id"])


def canonical_boats(spark, source_dir, target=None):
    """Boats resolved from the staged bookings; replaces the stored boats table."""
    result = entities.canonical_boats(staged_bookings(spark, source_dir))
    return _replace(spark, result, target, "boats", ["hull_id"])


def _replace(spark, df: DataFrame, target, name, sort_by):
    store = _store(spark, target, name)
    data_dir = store.new_data_dir()
    write_sorted(df, data_dir, sort_by)
    store.replace(data_dir)
    return store.read().select(*df.columns)


def contact_match_groups(spark, source_dir):
    return entities.contact_match_edges(staged_bookings(spark, source_dir))


def owner_cluster_assignment(spark, source_dir):
    rows = entities.cluster_assignment(staged_bookings(spark, source_dir))
    return rows.select("booking_id", "matched", "owner_cluster_key", "owner_id")


def survive_owner_attributes(spark, source_dir):
    return entities.surviving_attributes(staged_bookings(spark, source_dir))


def hull_name_conflicts(spark, source_dir):
    return entities.hull_name_conflicts(staged_bookings(spark, source_dir))


def merged_owner_name_conflicts(spark, source_dir):
    return entities.merged_name_conflicts(staged_bookings(spark, source_dir))


def owner_boat_portfolio(spark, source_dir):
    return entities.owner_boat_portfolio(staged_bookings(spark, source_dir))


# ---------------------------------------------------------------------------------------
# Revenue
# ---------------------------------------------------------------------------------------


def latest_subscription_event(spark, source_dir):
    events = raw_events(spark, source_dir)
    return revenue.latest_events(events).select("sub_id", *revenue.EVENT_COLUMNS)


def active_subscriptions(spark, source_dir):
    return active(spark, source_dir)


def company_revenue(spark, source_dir):
    return revenue.company_revenue(active(spark, source_dir))


def owner_revenue(spark, source_dir):
    return revenue.owner_revenue(active(spark, source_dir))


def top_owners_by_mrr(spark, source_dir):
    o = owners(spark, source_dir)
    act = revenue.active_subscriptions(raw_events(spark, source_dir), o)
    return revenue.top_owners_by_mrr(revenue.owner_revenue(act), o)


def unmatched_subscription_emails(spark, source_dir):
    o = owners(spark, source_dir)
    act = revenue.active_subscriptions(raw_events(spark, source_dir), o)
    return revenue.unmatched_subscription_emails(act, o)


def monthly_mrr_history(spark, source_dir):
    return revenue.monthly_mrr_history(spark, raw_events(spark, source_dir))


def mrr_movements_by_month(spark, source_dir):
    return revenue.mrr_movements_by_month(spark, raw_events(spark, source_dir))


def subscription_churn_by_month(spark, source_dir):
    return revenue.subscription_churn_by_month(raw_events(spark, source_dir))


def booking_history(spark, source_dir):
    """Every state a booking has had, with the time span in which it applied."""
    return history.booking_history(raw_bookings(spark, source_dir))


def subscription_cohort_retention(spark, source_dir):
    """Subscriptions of each starting month still active in every later month."""
    return history.subscription_cohort_retention(raw_events(spark, source_dir))


def subscription_survival_by_plan(spark, source_dir, as_of=DEFAULT_AS_OF):
    """How long subscriptions of each plan last, counting those still running."""
    return history.subscription_survival_by_plan(raw_events(spark, source_dir), as_of)


# ---------------------------------------------------------------------------------------
# Vendors and work orders
# ---------------------------------------------------------------------------------------


def completed_turnaround(spark, source_dir):
    return vendors.completed_turnaround(final_work_orders(spark, source_dir))


def vendor_utilization(spark, source_dir):
    return vendors.vendor_utilization(final_work_orders(spark, source_dir), ids_unique=True)


def vendor_response_time(spark, source_dir):
    return vendors.vendor_response_time(final_work_orders(spark, source_dir), ids_unique=True)


def company_response_time(spark, source_dir):
    return vendors.company_response_time(final_work_orders(spark, source_dir), ids_unique=True)


def vendor_kpi_cube(spark, source_dir):
    """Vendor KPIs for every combination of vendor, category and month, totals included."""
    return vendors.vendor_kpi_cube(final_work_orders(spark, source_dir))


def vendor_sla_breaches(spark, source_dir):
    """Completed jobs over their category's agreed hours, per vendor and month."""
    return vendors.vendor_sla_breaches(final_work_orders(spark, source_dir), scan_raw(spark, source_dir, "service_targets"))


def slip_occupancy_by_marina(spark, source_dir):
    """Occupied slip-nights and fee per slip-night, per marina and night."""
    from slipway.streaming.jobs import first_booking_versions

    bookings = staging.clean_bookings(first_booking_versions(raw_bookings(spark, source_dir)))
    return slips.slip_occupancy(scan_raw(spark, source_dir, "slip_stays"), bookings)


def double_booked_slips(spark, source_dir):
    """Pairs of bookings that hold the same slip on the same nights."""
    return slips.double_booked(scan_raw(_ready(spark), source_dir, "slip_stays"))


def vendor_turnaround_percentiles(spark, source_dir):
    return vendors.vendor_turnaround_percentiles(final_work_orders(spark, source_dir))


def approx_vendor_turnaround_quantiles(spark, source_dir):
    return vendors.approx_vendor_turnaround_quantiles(final_work_orders(spark, source_dir))


def vendor_monthly_utilization(spark, source_dir):
    return vendors.vendor_monthly_utilization(final_work_orders(spark, source_dir))


def open_work_order_backlog(spark, source_dir, as_of=DEFAULT_AS_OF):
    return vendors.open_work_order_backlog(final_work_orders(spark, source_dir), as_of)


def vendor_dimension(spark, source_dir):
    return vendors.vendor_dimension(final_work_orders(spark, source_dir))


def work_order_fact(spark, source_dir):
    return vendors.work_order_fact(final_work_orders(spark, source_dir))


def service_category_mix_by_vendor(spark, source_dir):
    return vendors.service_category_mix_by_vendor(final_work_orders(spark, source_dir))


def slip_fees_by_marina(spark, source_dir):
    """Fee totals and booking counts per marina and load day of the incremental table."""
    staged = final_bookings(spark, source_dir)
    per = staged.groupBy("marina_code", F.to_date("_loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("slip_fee").cast("decimal(38,2)").alias("total_fees")
    )
    return per


def late_arriving_work_orders(spark, source_dir):
    return loads.late_arriving(raw_work_orders(spark, source_dir))


def lookback_missed_updates(spark, source_dir):
    raw = raw_work_orders(spark, source_dir)
    mapping = category_map(spark, source_dir)
    return loads.missed_updates(raw, mapping)


def booking_version_conflicts(spark, source_dir):
    return loads.booking_version_conflicts(raw_bookings(spark, source_dir))


# ---------------------------------------------------------------------------------------
# KPI mart and quality
# ---------------------------------------------------------------------------------------


def executive_kpis_frame(spark, source_dir, as_of=DEFAULT_AS_OF):
    return kpis.executive_kpis(active(spark, source_dir), final_work_orders(spark, source_dir), as_of, ids_unique=True)


def executive_kpis(spark, source_dir, as_of=DEFAULT_AS_OF, target=None):
    """The KPI mart, replacing the stored mart in full (rows ordered by group and
    dimension type within files); returns the stored mart.

    The per-owner and per-vendor aggregates every slice reads are persisted for the
    write and released after it, so the work-order table is built once."""
    owner_totals = revenue.owner_totals(active(spark, source_dir)).persist()
    vendor_totals = vendors.vendor_totals(final_work_orders(spark, source_dir), ids_unique=True).persist()
    try:
        mart = kpis.kpis_from_totals(owner_totals, vendor_totals, as_of)
        return _replace(spark, mart, target, "executive_kpis", ["metric_group", "dimension_type"])
    finally:
        owner_totals.unpersist()
        vendor_totals.unpersist()


def bookings_quality_report(spark, source_dir):
    return reports.bookings_quality_report(staged_bookings(spark, source_dir))


def work_orders_quality_report(spark, source_dir):
    return reports.work_orders_quality_report(staged_work_orders(spark, source_dir))


def owners_quality_report(spark, source_dir):
    return reports.owners_quality_report(owners(spark, source_dir))


def boats_quality_report(spark, source_dir):
    return reports.boats_quality_report(entities.canonical_boats(staged_bookings(spark, source_dir)))


def executive_kpis_quality_report(spark, source_dir):
    return reports.executive_kpis_quality_report(executive_kpis_frame(spark, source_dir))


def missing_completion_times(spark, source_dir):
    return reports.missing_completion_times(staged_work_orders(spark, source_dir))


def invalid_completion_order(spark, source_dir):
    return reports.invalid_completion_order(staged_work_orders(spark, source_dir))


def duplicate_staged_keys(spark, source_dir):
    return reports.duplicate_staged_keys(staged_bookings(spark, source_dir), staged_work_orders(spark, source_dir))


def unaccepted_status_values(spark, source_dir):
    return reports.unaccepted_status_values(staged_work_orders(spark, source_dir))


# ---------------------------------------------------------------------------------------
# Whole-warehouse jobs
# ---------------------------------------------------------------------------------------


def transitive_owner_resolution(spark, source_dir):
    """Connected components of bookings linked by phone, email or hull and name key."""
    return entities.transitive_owners(staged_bookings(spark, source_dir))


def raw_source_schema_check(spark, source_dir):
    """Missing, extra and mistyped columns of each raw table."""
    from slipway.sources.schema_check import raw_source_schema_check as check

    return check(_ready(spark), source_dir)


def refresh_warehouse_gated(spark, source_dir, as_of=DEFAULT_AS_OF, target=None):
    """Stage, resolve and report, publishing each layer only when its checks pass."""
    from slipway.plans.refresh import refresh_warehouse

    raw = {
        "marina_bookings": raw_bookings(spark, source_dir),
        "vendor_work_orders": raw_work_orders(spark, source_dir),
        "subscription_events": raw_events(spark, source_dir),
    }
    root = target or session.fresh_dir(spark, "warehouse")
    return refresh_warehouse(spark, raw, category_map(spark, source_dir), root, as_of)


def refresh_warehouse_daily(spark, source_dir, as_of=DEFAULT_AS_OF, target=None):
    """One daily refresh: load what is new into the stored staging tables, then rebuild
    owners, boats and KPIs from them, publishing each layer only when its checks pass.

    ``target`` is the warehouse to refresh. A fresh one first gets the staging tables that
    the loads of all earlier days leave.
    """
    from slipway.plans import refresh
    from slipway.sources.store import TableGroup

    _ready(spark)
    raw = {
        name: scan_raw(spark, source_dir, name, gained=gained_columns(spark, source_dir, name))
        for name in ("marina_bookings", "vendor_work_orders", "subscription_events")
    }
    mapping, day = category_map(spark, source_dir), dt.date.fromisoformat(as_of[:10])
    root = target or session.fresh_dir(spark, "warehouse")
    stored = TableGroup(spark, f"{root}/staging")
    if not stored.published["tables"]:
        refresh.load_staging(spark, raw, mapping, stored, day - loads.DAY)
        stored.publish()
    return refresh.refresh_daily(spark, raw, mapping, root, day)


# ---------------------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------------------


def _stream_dirs(spark, name):
    root = session.fresh_dir(spark, name)
    return f"{root}/checkpoint", f"{root}/table"


def _raw_path(source_dir, table):
    from slipway.sources.raw import table_path

    return table_path(source_dir, table)


def stream_work_order_upserts(spark, source_dir):
    from slipway.streaming import jobs as streams

    cp, target = _stream_dirs(spark, "stream_work_orders")
    return streams.stream_work_order_upserts(
        _ready(spark), _raw_path(source_dir, "vendor_work_orders"), category_map(spark, source_dir), cp, target
    )


def stream_booking_appends(spark, source_dir):
    from slipway.streaming import jobs as streams

    cp, target = _stream_dirs(spark, "stream_bookings")
    return streams.stream_booking_appends(_ready(spark), _raw_path(source_dir, "marina_bookings"), cp, target)


def stream_active_mrr(spark, source_dir):
    from slipway.streaming import jobs as streams

    cp, target = _stream_dirs(spark, "stream_active_mrr")
    return streams.stream_active_mrr(_ready(spark), _raw_path(source_dir, "subscription_events"), cp, target)


def stream_vendor_hours_windowed(spark, source_dir):
    from slipway.streaming import jobs as streams

    cp, target = _stream_dirs(spark, "stream_vendor_hours")
    return streams.stream_vendor_hours_windowed(_ready(spark), _raw_path(source_dir, "vendor_work_orders"), cp, target)


def stream_quality_monitor(spark, source_dir):
    from slipway.streaming import jobs as streams

    cp, target = _stream_dirs(spark, "stream_quality")
    return streams.stream_quality_monitor(
        _ready(spark), _raw_path(source_dir, "vendor_work_orders"), category_map(spark, source_dir), cp, target
    )


# ---------------------------------------------------------------------------------------
# Approximate summaries
# ---------------------------------------------------------------------------------------


def approx_distinct_customers_by_marina(spark, source_dir):
    from slipway.plans.approx import approx_distinct_customers_by_marina as estimate

    return estimate(staged_bookings(spark, source_dir))


def approx_frequent_unmapped_labels(spark, source_dir):
    from slipway.plans.approx import frequent_unmapped_labels

    raw = raw_work_orders(spark, source_dir).select("raw_service_type")
    return frequent_unmapped_labels(staging.categorize(raw, category_map(spark, source_dir)))


# ---------------------------------------------------------------------------------------
# Learned predictions
# ---------------------------------------------------------------------------------------


def categorized_raw_work_orders(spark, source_dir):
    raw = raw_work_orders(spark, source_dir).select("work_order_id", "raw_service_type")
    return staging.categorize(raw, category_map(spark, source_dir))


def predict_service_category(spark, source_dir):
    from slipway.plans import learning

    return learning.predict_service_category(categorized_raw_work_orders(spark, source_dir))


def predict_work_order_hours(spark, source_dir):
    from slipway.plans import learning

    return learning.predict_work_order_hours(final_work_orders(spark, source_dir))


def predict_subscription_churn(spark, source_dir):
    from slipway.plans import learning

    return learning.predict_subscription_churn(raw_events(spark, source_dir))


def referential_integrity_report(spark, source_dir):
    """References that lead nowhere: subscriptions to owners, stays to bookings and back,
    and work-order labels to the lookup."""
    return reports.referential_integrity_report(
        active(spark, source_dir),
        raw_bookings(spark, source_dir),
        scan_raw(spark, source_dir, "slip_stays"),
        final_work_orders(spark, source_dir),
    )
