"""Incremental loads of the staging tables.

Both loads run once per UTC day. A run may fall behind (or be started for the first
time on a long history); it then catches up on every pending daily batch in one Spark
job whose result equals running the daily batches one after another, and commits them
atomically together with the new progress marker (see ``slipway.sources.store``).

Bookings are insert-only: a booking is staged from the first daily batch in which its
id appears, and later versions never replace it.

Work orders use a creation-time lookback: the run at midnight ``T`` sees raw rows synced
before ``T``; the very first run loads every id it sees, later runs only rows created at
or after ``T - lookback``. Each id takes its latest-synced selected version, which
replaces the stored row whole. Rows never leave the table. For one raw row the runs
that select it form a contiguous range of midnights, so the run that last writes an id
and the version it writes follow from per-row arithmetic and one aggregation by id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipway.functions import midnight_after, parse_instant_strict
from slipway.plans.staging import BOOKING_COLUMNS, WORK_ORDER_COLUMNS, clean_bookings, clean_work_orders
from slipway.sources.raw import broadcast_if_small
from slipway.sources.store import TableStore
from slipway.sources.writers import write_day_partitioned, write_sorted

DAY = dt.timedelta(days=1)
LOOKBACK_DAYS = 3
#: Folder value Spark's partitioned writer uses for a NULL partition column.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _day_str(d: dt.date) -> str:
    return d.isoformat()


def _midnight(d: dt.date) -> str:
    return f"{d.isoformat()} 00:00:00"


def _lit_ts(d: dt.date):
    return F.lit(_midnight(d)).cast("timestamp")


# ---------------------------------------------------------------------------------------
# Bookings: insert-only by first sync day
# ---------------------------------------------------------------------------------------


def bookings_batch_days(raw: DataFrame) -> list[dt.date]:
    """Distinct UTC sync days of the raw bookings, in order (one entry per daily batch)."""
    rows = raw.select(F.to_date("synced_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows]


def first_version_rows(raw: DataFrame, existing_ids: DataFrame | None = None) -> DataFrame:
    """Raw rows whose sync day is the earliest sync day of their booking id, minus ids
    already stored. Every row of that first day loads, repeats included."""
    day = F.to_date("synced_at")
    first_day = raw.groupBy("booking_id").agg(F.min(day).alias("_first_day"))
    if existing_ids is not None:
        # Probe the stored ids with the batch's ids (broadcast when their count allows),
        # so a daily load scans the stored ids instead of shuffling all of them.
        stored = existing_ids.join(broadcast_if_small(first_day.select("booking_id")), "booking_id", "left_semi")
        first_day = first_day.join(stored, "booking_id", "left_anti")
    return raw.join(first_day, "booking_id").where(day == F.col("_first_day")).drop("_first_day")


def staged_first_versions(raw: DataFrame, existing_ids: DataFrame | None = None, gained: list[str] = ()) -> DataFrame:
    """Cleaned first-version rows, ``_loaded_at`` = the midnight after their sync day."""
    rows = first_version_rows(raw, existing_ids)
    cleaned = clean_bookings(rows, keep=["synced_at", *gained])
    return cleaned.withColumn("_loaded_at", midnight_after("synced_at")).drop("synced_at")


def load_bookings(
    spark: SparkSession,
    raw: DataFrame,
    store: TableStore,
    max_batches: int | None = None,
    write: callable = None,
    gained: list[str] = (),
) -> dict | None:
    """Load every pending daily batch of raw bookings into ``store`` (insert-only).

    ``gained`` names further raw columns to store as they are; rows stored before read
    NULL for them.

    ``max_batches`` limits how many daily batches this call takes (a stopped load);
    the next call resumes at the first uncommitted batch. Returns the new commit record,
    or None when nothing was pending.
    """
    done = store.progress()
    # Sync-time ranges are written as timestamp comparisons so Parquet statistics can
    # skip row groups outside the pending days.
    pending = raw if done is None else raw.where(F.col("synced_at") >= _lit_ts(dt.date.fromisoformat(done) + DAY))
    days = bookings_batch_days(pending)
    if not days:
        return None
    days = days[:max_batches] if max_batches else days
    last = days[-1]
    batch = pending.where(F.col("synced_at") < _lit_ts(last + DAY))
    current = store.read()
    existing_ids = None if current is None else current.select("booking_id").distinct()
    if existing_ids is not None:
        existing_ids = existing_ids.select(F.col("booking_id").cast("bigint").alias("booking_id"))
    staged = staged_first_versions(batch, existing_ids, gained)
    data_dir = store.new_data_dir()
    (write or write_staged_bookings)(staged, data_dir)
    return store.append(data_dir, progress=_day_str(last), mixed=bool(gained))


def write_staged_bookings(staged: DataFrame, path: str) -> None:
    """Bookings layout: day of ``_loaded_at`` partitions, ``marina_code`` order in files."""
    write_day_partitioned(staged, path, "_loaded_at", "load_date", ["marina_code"])


def read_staged_bookings(store: TableStore) -> DataFrame:
    return store.read().select(*BOOKING_COLUMNS, "_loaded_at")


# ---------------------------------------------------------------------------------------
# Work orders: lookback and upsert
# ---------------------------------------------------------------------------------------


def work_order_run_bounds(raw: DataFrame) -> tuple[dt.date, dt.date] | tuple[None, None]:
    """First and last run midnights (as dates): the days after the earliest and latest
    sync. None for both while nothing has been synced."""
    row = raw.agg(F.min(F.to_date("synced_at")).alias("lo"), F.max(F.to_date("synced_at")).alias("hi")).first()
    return (None, None) if row["lo"] is None else (row["lo"] + DAY, row["hi"] + DAY)


def last_writing_run(
    raw: DataFrame, first_run: dt.date, start: dt.date, end: dt.date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Raw rows with ``_run``: the last midnight in ``[start, end]`` whose run selects them.

    The first run ever (``first_run``) selects every row synced before it. A later run
    ``T`` selects rows synced before ``T`` and created at or after ``T - lookback``, so
    the midnights selecting a row run from the one after its sync to the last one not
    later than creation plus the lookback. Rows no run in the range selects get NULL.
    """
    created = parse_instant_strict("created_at", "created_at")
    later_start = start + DAY if start == first_run else start
    lo = F.greatest(midnight_after("synced_at"), _lit_ts(later_start))
    # least() skips NULLs, so a row without a creation time must stay unselected here
    hi = F.when(created.isNotNull(), F.least(F.date_trunc("DAY", created + F.expr(f"INTERVAL {int(lookback_days)} DAYS")), _lit_ts(end)))
    by_first_run = F.when(F.lit(start == first_run) & (F.col("synced_at") < _lit_ts(first_run)), _lit_ts(first_run))
    return raw.withColumn("_run", F.when(lo <= hi, hi).otherwise(by_first_run))


def selected_versions(
    raw: DataFrame, first_run: dt.date, start: dt.date, end: dt.date, lookback_days: int = LOOKBACK_DAYS, gained: list[str] = ()
) -> DataFrame:
    """Per work order written by a run in ``[start, end]``: the raw version the last such
    run writes (latest sync; equal sync times go to the greater status text), with
    ``_run`` = that run's midnight. One aggregation by id, combined map-side."""
    # Rows no run selects carry a NULL run. After the first run these are nearly all rows,
    # so they are dropped before the shuffle. A first load selects nearly all rows; it drops
    # the others after the aggregation, as a filter would parse every time twice.
    runs = last_writing_run(raw, first_run, start, end, lookback_days)
    if start > first_run:
        runs = runs.where(F.col("_run").isNotNull())
    order = F.struct(
        F.col("_run"),
        F.col("synced_at"),
        F.col("status"),
        F.col("completed_at"),
        F.col("hours_spent"),
        F.col("created_at"),
        F.col("vendor_name"),
        F.col("raw_service_type"),
        *gained,
    )
    best = runs.groupBy("work_order_id").agg(F.max(order).alias("_v")).where(F.col("_v._run").isNotNull())
    return best.select("work_order_id", "_v.*").drop("synced_at")


def staged_upsert_batch(
    raw: DataFrame,
    mapping: DataFrame,
    first_run: dt.date,
    start: dt.date,
    end: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    gained: list[str] = (),
) -> DataFrame:
    """Cleaned rows written by the runs in ``[start, end]``, ``_loaded_at`` = writing run."""
    chosen = selected_versions(raw, first_run, start, end, lookback_days, gained)
    cleaned = clean_work_orders(chosen, mapping, keep=["_run", *gained])
    return cleaned.withColumnRenamed("_run", "_loaded_at")


def load_work_orders(
    spark: SparkSession,
    raw: DataFrame,
    mapping: DataFrame,
    store: TableStore,
    max_runs: int | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    write: callable = None,
    until: dt.date | None = None,
    gained: list[str] = (),
) -> dict | None:
    """Run every pending daily work-order load into ``store`` (lookback and upsert).

    Progress is the midnight of the last committed run; ``max_runs`` stops after that
    many runs, and the next call resumes at the following midnight. ``until`` is the
    midnight of the last run, which sees no row synced later (default: the one after the
    latest sync). ``gained`` names further raw columns to store as they are, of types
    that can be ordered; rows stored before read NULL for them.

    The rows that the runs write are stored first, as a batch of their own: finding the
    day partitions to rewrite and rewriting them then read this batch, not the raw table.
    """
    if until:
        raw = raw.where(F.col("synced_at") < _lit_ts(until))
    first_run, last_run = work_order_run_bounds(raw)
    if first_run is None:
        return None
    last_run = until or last_run
    done = store.progress()
    start = first_run if done is None else dt.date.fromisoformat(done) + DAY
    if start > last_run:
        return None
    end = min(last_run, start + DAY * (max_runs - 1)) if max_runs else last_run
    batch = staged_upsert_batch(raw, mapping, first_run, start, end, lookback_days, gained)
    data_dir = store.new_data_dir()
    current = store.read()
    if current is None:
        (write or write_staged_work_orders)(batch, data_dir)
        return store.commit(store.leaf_dirs(data_dir), progress=_day_str(end), mixed=bool(gained))
    batch_dir = store.new_batch_dir()
    write_sorted(batch, batch_dir)
    batch = spark.read.schema(batch.schema).parquet(batch_dir)
    rewrite, touched = rewrite_touched_days(current, batch, "work_order_id", "created_date", "created_at_utc")
    (write or write_staged_work_orders)(rewrite, data_dir)
    return store.replace_partitions(data_dir, touched, progress=_day_str(end), mixed=bool(gained))


def rewrite_touched_days(current: DataFrame, batch: DataFrame, key: str, day_col: str, day_of: str) -> tuple[DataFrame, set[str]]:
    """Rows to write for an upsert that rewrites only the day partitions it touches.

    Touched days are the days of the batch rows and the stored days of the ids the
    batch replaces (an id's day moves when its creation time changes). The stored rows
    are read with partition pruning on those days.
    """
    dated = batch.withColumn(day_col, F.to_date(day_of))
    rewrite, touched = rewrite_touched_partitions(current, dated, key, day_col)
    return rewrite.drop(day_col), touched


def rewrite_touched_partitions(current: DataFrame, batch: DataFrame, key: str, part_col: str) -> tuple[DataFrame, set[str]]:
    """Rows (with ``part_col``) to write for an upsert that rewrites only the partitions
    it touches: those of the batch rows and the stored partitions of the keys it
    replaces. The set of touched values is collected (bounded by the partitioning:
    days of a calendar or a fixed number of buckets)."""
    keys = broadcast_if_small(batch.select(key).distinct())
    replaced = current.join(keys, key, "left_semi").select(part_col)
    values = [r[0] for r in batch.select(part_col).union(replaced).distinct().collect()]
    # rows without a partition value live in the default partition folder
    touched = {NULL_PARTITION if v is None else str(v) for v in values}
    in_touched = F.col(part_col).cast("string").isin(sorted(touched - {NULL_PARTITION}))
    if NULL_PARTITION in touched:
        in_touched = in_touched | F.col(part_col).isNull()
    kept = current.where(in_touched).join(keys, key, "left_anti")
    return batch.unionByName(kept, allowMissingColumns=True), touched


def write_staged_work_orders(staged: DataFrame, path: str) -> None:
    """Work-order layout: day of ``created_at_utc`` partitions, ``vendor_name`` order in files."""
    write_day_partitioned(staged, path, "created_at_utc", "created_date", ["vendor_name"])


def read_staged_work_orders(store: TableStore) -> DataFrame:
    return store.read().select(*WORK_ORDER_COLUMNS, "_loaded_at")


def final_work_orders(raw: DataFrame, mapping: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The work-order table every daily run from the first to the last would leave,
    computed in one pass (no stored state needed)."""
    first_run, last_run = work_order_run_bounds(raw)
    return staged_upsert_batch(raw, mapping, first_run, first_run, last_run, lookback_days)


def final_bookings(raw: DataFrame) -> DataFrame:
    """The bookings table every daily insert-only load would leave, in one pass."""
    return staged_first_versions(raw)


# ---------------------------------------------------------------------------------------
# What the incremental loads miss
# ---------------------------------------------------------------------------------------


def late_arriving(raw: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Work orders first synced after the first run whose lookback had already closed at
    every later run, so no daily load ever sees them."""
    first_run, _ = work_order_run_bounds(raw)
    created = parse_instant_strict("created_at", "created_at")
    first = raw.groupBy("work_order_id").agg(
        F.min(F.struct(F.col("synced_at").alias("s"), created.isNull().alias("n"), created.alias("c"))).alias("_first")
    )
    s, c = F.col("_first.s"), F.col("_first.c")
    # without a creation time no lookback run ever selects the row
    closed = F.coalesce(midnight_after(s) > c + F.expr(f"INTERVAL {int(lookback_days)} DAYS"), F.lit(True))
    late = first.where((s >= _lit_ts(first_run)) & closed)
    return late.select(
        "work_order_id",
        c.alias("created_at_utc"),
        s.alias("first_synced_at"),
        ((F.unix_micros(s) - F.unix_micros(c)) / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )


def latest_synced_versions(raw: DataFrame) -> DataFrame:
    """Per work order, the raw version with the latest sync (equal sync times go to the
    greater status text)."""
    order = F.struct(
        F.col("synced_at"), F.col("status"), F.col("completed_at"), F.col("hours_spent"),
        F.col("created_at"), F.col("vendor_name"), F.col("raw_service_type"),
    )
    best = raw.groupBy("work_order_id").agg(F.max(order).alias("_v"))
    return best.select("work_order_id", "_v.*")


def missed_updates(raw: DataFrame, mapping: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Work orders whose stored state differs from their latest raw version in status,
    completion time or hours (NULL equals NULL)."""
    stored = final_work_orders(raw, mapping, lookback_days).select(
        "work_order_id",
        F.col("status").alias("stored_status"),
        F.col("completed_at_utc").alias("stored_completed_at"),
        F.col("hours_spent").alias("stored_hours"),
    )
    latest = clean_work_orders(latest_synced_versions(raw).drop("synced_at"), mapping).select(
        "work_order_id",
        F.col("status").alias("latest_status"),
        F.col("completed_at_utc").alias("latest_completed_at"),
        F.col("hours_spent").alias("latest_hours"),
    )
    both = stored.join(latest, "work_order_id")
    same = (
        F.col("stored_status").eqNullSafe(F.col("latest_status"))
        & F.col("stored_completed_at").eqNullSafe(F.col("latest_completed_at"))
        & F.col("stored_hours").eqNullSafe(F.col("latest_hours"))
    )
    return both.where(~same).select("work_order_id", "stored_status", "latest_status", "stored_completed_at", "latest_completed_at")


def booking_version_conflicts(raw: DataFrame) -> DataFrame:
    """Bookings with two or more distinct raw versions (all columns but ``synced_at``),
    and whether the cleaned fee or the trimmed contact changed between them."""
    from slipway.functions import parse_money, strip

    cols = [c for c in raw.columns if c != "synced_at"]
    versions = raw.groupBy(*cols).agg(F.min("synced_at").alias("first"), F.max("synced_at").alias("last"))
    versions = versions.select(
        "booking_id",
        "first",
        "last",
        F.struct(parse_money("slip_fee", "slip_fee").alias("v")).alias("fee"),
        F.struct(strip("raw_contact").alias("v")).alias("contact"),
    )
    per = versions.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first_synced_at"),
        F.max("last").alias("last_synced_at"),
        # The structs order NULL like a value, so two different ones have a least and a greatest.
        (F.min("fee") < F.max("fee")).alias("fee_changed"),
        (F.min("contact") < F.max("contact")).alias("contact_changed"),
    )
    return per.where(F.col("versions") >= 2)
