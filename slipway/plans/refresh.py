"""Refreshes of the whole warehouse, gated by quality checks.

A refresh builds three layers in order: staging, then owners and boats, then the KPI mart.
Each layer's tables are written first, checked from the written files, and published in one
step only if every check passes. A failed layer leaves all its published tables untouched
and stops the refresh; later layers are reported as skipped. Only the small check reports
and row counts reach the driver.

:func:`refresh_warehouse` stages all raw rows anew. :func:`refresh_daily` loads only what
is new into the stored staging tables and builds the later layers from those.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipway.plans import entities, kpis, loads, reports, revenue, staging
from slipway.plans.common import ts
from slipway.sources.schemas import RAW_TABLES
from slipway.sources.store import TableGroup, TableStore
from slipway.sources.writers import write_sorted

#: The tables of each layer, with the report that gates them.
LAYERS = {
    "staging": {"bookings": reports.bookings_quality_report, "work_orders": reports.work_orders_quality_report},
    "intermediate": {"owners": reports.owners_quality_report, "boats": reports.boats_quality_report},
    "marts": {"executive_kpis": reports.executive_kpis_quality_report},
}

#: Builds a layer's tables in their group and returns them by name.
Build = Callable[[TableGroup, dict[str, DataFrame]], dict[str, DataFrame]]


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of the warehouse under ``root`` as last published, or None."""
    layer = next(layer for layer, tables in LAYERS.items() if name in tables)
    return TableGroup(spark, f"{root}/{layer}").table(name).read()


def run_layers(spark: SparkSession, root: str, builds: list[Build]) -> list[tuple[str, str, str, int | None]]:
    """Build, check and publish the layers in order; ``(layer, table, status, failed checks)``."""
    results, built, passed = [], {}, True
    for (layer, checks), build in zip(LAYERS.items(), builds, strict=True):
        if not passed:
            results += [(layer, name, "skipped", None) for name in checks]
            continue
        group = TableGroup(spark, f"{root}/{layer}")
        built |= build(group, built)
        found = [report(built[name]).select(F.lit(name).alias("table_name"), "passed") for name, report in checks.items()]
        failures = [row.table_name for row in reduce(DataFrame.unionByName, found).where(~F.col("passed")).collect()]
        passed = not failures
        if passed:
            group.publish()
        results += [(layer, name, "published" if passed else "failed", failures.count(name)) for name in checks]
    return results


def _replace(store: TableStore, df: DataFrame, writer) -> DataFrame:
    data_dir = store.new_data_dir()
    writer(df, data_dir)
    store.replace(data_dir)
    return store.read().select(*df.columns)


def _sorted_writer(*sort_by: str):
    return lambda df, path: write_sorted(df, path, list(sort_by))


def _build_entities(group: TableGroup, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    owners, boats = entities.canonical_owners(built["bookings"]), entities.canonical_boats(built["bookings"])
    return {
        "owners": _replace(group.table("owners"), owners, _sorted_writer("owner_id")),
        "boats": _replace(group.table("boats"), boats, _sorted_writer("hull_id")),
    }


def _build_mart(events: DataFrame, as_of: str, ids_unique: bool) -> Build:
    def build(group: TableGroup, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
        mart = kpis.executive_kpis(revenue.active_subscriptions(events, built["owners"]), built["work_orders"], as_of, ids_unique)
        return {"executive_kpis": _replace(group.table("executive_kpis"), mart, _sorted_writer("metric_group", "dimension_type"))}

    return build


def refresh_warehouse(spark: SparkSession, raw: dict[str, DataFrame], mapping: DataFrame, root: str, as_of: str) -> DataFrame:
    """Stage every raw row anew into ``root``; returns ``(layer, status, failed_checks)``."""

    def stage(group: TableGroup, _: dict[str, DataFrame]) -> dict[str, DataFrame]:
        bookings = staging.stage_bookings(raw["marina_bookings"], as_of)
        work_orders = staging.stage_work_orders(raw["vendor_work_orders"], mapping, as_of)
        return {
            "bookings": _replace(group.table("bookings"), bookings, loads.write_staged_bookings),
            "work_orders": _replace(group.table("work_orders"), work_orders, loads.write_staged_work_orders),
        }

    results = run_layers(spark, root, [stage, _build_entities, _build_mart(raw["subscription_events"], as_of, ids_unique=False)])
    tables = spark.createDataFrame(results, "layer string, table_name string, status string, failed_checks bigint")
    return tables.groupBy("layer", "status").agg(F.sum("failed_checks").alias("failed_checks"))


def load_staging(spark: SparkSession, raw: dict[str, DataFrame], mapping: DataFrame, group: TableGroup, until: dt.date) -> None:
    """Take the staging tables of ``group`` through every daily load up to midnight ``until``.

    Raw columns beyond the declared ones are stored as they are; older rows read NULL.
    """
    seen = {name: df.where(F.col("synced_at") < ts(until.isoformat())) for name, df in raw.items()}
    gained = {name: [c for c in df.columns if c not in RAW_TABLES[name].names] for name, df in raw.items()}
    loads.load_bookings(spark, seen["marina_bookings"], group.table("bookings"), gained=gained["marina_bookings"])
    loads.load_work_orders(
        spark, raw["vendor_work_orders"], mapping, group.table("work_orders"), until=until, gained=gained["vendor_work_orders"]
    )


def refresh_daily(spark: SparkSession, raw: dict[str, DataFrame], mapping: DataFrame, root: str, as_of: dt.date) -> DataFrame:
    """The refresh of midnight ``as_of``, which sees the raw rows synced before it.

    New bookings and work orders are loaded into the stored staging tables under ``root``
    (every pending day, if earlier refreshes failed or were missed), and the owners, boats
    and KPIs are rebuilt from these. Returns one row per table: ``rows_inserted`` counts the
    loaded rows with a new id, ``rows_replaced`` the stored rows written again, both NULL for
    rebuilt tables; ``rows_after`` counts the table as built, published or not. A skipped
    table has no counts. An empty raw table leaves an empty staging table.
    """
    counts: dict[str, tuple[int | None, int | None, int]] = {}

    def stage(group: TableGroup, _: dict[str, DataFrame]) -> dict[str, DataFrame]:
        bookings, work_orders = group.table("bookings"), group.table("work_orders")
        before = {store.name: 0 if store.read() is None else store.read().count() for store in (bookings, work_orders)}
        last_run = work_orders.progress()
        load_staging(spark, raw, mapping, group, as_of)
        empty = {
            "bookings": staging.stage_bookings(raw["marina_bookings"].limit(0), as_of.isoformat()),
            "work_orders": staging.stage_work_orders(raw["vendor_work_orders"].limit(0), mapping, as_of.isoformat()),
        }
        built = {store.name: empty[store.name] if store.read() is None else store.read() for store in (bookings, work_orders)}
        after = {name: df.count() for name, df in built.items()}
        inserted = {name: after[name] - before[name] for name in built}
        written = built["work_orders"].where(F.col("_loaded_at") > ts(last_run)).count() if last_run else inserted["work_orders"]
        counts["bookings"] = inserted["bookings"], 0, after["bookings"]
        counts["work_orders"] = inserted["work_orders"], written - inserted["work_orders"], after["work_orders"]
        return built

    def counted(build: Build) -> Build:
        def build_and_count(group: TableGroup, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
            tables = build(group, built)
            counts.update({name: (None, None, df.count()) for name, df in tables.items()})
            return tables

        return build_and_count

    events = raw["subscription_events"].where(F.col("synced_at") < ts(as_of.isoformat()))
    results = run_layers(spark, root, [stage, counted(_build_entities), counted(_build_mart(events, as_of.isoformat(), ids_unique=True))])
    rows = [(layer, name, status, *counts.get(name, (None, None, None)), failed) for layer, name, status, failed in results]
    return spark.createDataFrame(
        rows,
        "layer string, table_name string, status string, rows_inserted bigint, rows_replaced bigint, rows_after bigint, failed_checks bigint",
    )
