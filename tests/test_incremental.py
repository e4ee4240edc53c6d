"""The one-pass incremental loads must equal running every daily batch in order.

The expected behaviour is written out below in plain Python over a small, randomly
generated history (ids, vendors and labels are made up for the test), including
re-synced versions, exact repeats, late first arrivals and updates after the lookback.
"""

import datetime as dt
import random

import pytest

from slipway.plans import loads
from slipway.sources.raw import validated_category_map
from slipway.sources.schemas import RAW_BOOKINGS, RAW_WORK_ORDERS, SERVICE_CATEGORY_MAP
from slipway.sources.store import TableStore

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 3, 1)
FMT = "%Y-%m-%d %H:%M:%S"


def make_work_orders(seed: int = 3, n: int = 60):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        created = START + dt.timedelta(minutes=rnd.randrange(0, 20 * 24 * 60))
        first_delay = dt.timedelta(hours=rnd.choice([1, 2, 5, 30, 100, 200, 400]))
        versions = rnd.randint(1, 3)
        synced = created + first_delay
        for v in range(versions):
            status = rnd.choice(["in progress", "completed", "Completed", "On Hold"])
            completed = "" if status.startswith("in") else (created + dt.timedelta(hours=rnd.randint(1, 50))).strftime(FMT)
            row = (f"WO-{i:03d}", rnd.choice(["Acme", "Bolt"]), "x", str(rnd.randint(1, 8)), status, created.strftime(FMT), completed, synced)
            rows.append(row)
            if rnd.random() < 0.2:
                rows.append(row)
            synced = synced + dt.timedelta(hours=rnd.choice([3, 20, 60, 150]))
    return rows


def daily_runs(rows, lookback=3):
    """Plain-Python daily lookback-and-upsert loads: id -> (chosen raw row, run)."""
    first = dt.datetime.combine(min(r[7] for r in rows).date(), dt.time()) + DAY
    last = dt.datetime.combine(max(r[7] for r in rows).date(), dt.time()) + DAY
    table, t = {}, first
    while t <= last:
        seen = [r for r in rows if r[7] < t]
        chosen = seen if t == first else [r for r in seen if dt.datetime.strptime(r[5], FMT) >= t - lookback * DAY]
        best = {}
        for r in chosen:
            order = (r[7], r[4], r[6], r[3], r[5], r[1], r[2])
            if r[0] not in best or order > best[r[0]][0]:
                best[r[0]] = (order, r)
        for key, (_, r) in best.items():
            table[key] = (r, t)
        t += DAY
    return table


@pytest.fixture(scope="module")
def mapping(spark):
    return validated_category_map(spark.createDataFrame([("x", "Misc")], SERVICE_CATEGORY_MAP))


def as_result(rows):
    return {r.work_order_id: (r.status, r._loaded_at) for r in rows}


def test_one_pass_equals_daily_runs(spark, mapping):
    rows = make_work_orders()
    expected = {k: (r[4].upper(), t) for k, (r, t) in daily_runs(rows).items()}
    raw = spark.createDataFrame(rows, RAW_WORK_ORDERS)
    assert as_result(loads.final_work_orders(raw, mapping).collect()) == expected


def test_stopped_and_resumed_loads_equal_one_pass(spark, mapping, scratch_dir):
    rows = make_work_orders(seed=11)
    raw = spark.createDataFrame(rows, RAW_WORK_ORDERS)
    store = TableStore(spark, f"{scratch_dir}/wo")
    commits = 0
    while loads.load_work_orders(spark, raw, mapping, store, max_runs=4) is not None:
        commits += 1
    assert commits > 2
    expected = {k: (r[4].upper(), t) for k, (r, t) in daily_runs(rows).items()}
    assert as_result(loads.read_staged_work_orders(store).collect()) == expected


def test_late_arrivals_are_the_ids_no_run_selects(spark):
    rows = make_work_orders(seed=5)
    raw = spark.createDataFrame(rows, RAW_WORK_ORDERS)
    first = dt.datetime.combine(min(r[7] for r in rows).date(), dt.time()) + DAY
    loaded = set(daily_runs(rows))
    never = {r[0] for r in rows} - loaded
    late = {r.work_order_id for r in loads.late_arriving(raw).collect()}
    assert late == never
    assert all(min(x[7] for x in rows if x[0] == k) >= first for k in late)


def make_bookings(seed: int = 2, n: int = 40):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        synced = START + dt.timedelta(hours=rnd.randrange(0, 24 * 12))
        for v in range(rnd.randint(1, 3)):
            fee = f"${rnd.randint(1, 900)}.{rnd.randint(0, 99):02d}"
            rows.append((1000 + i, "Pat Example", f"p{i}@example.com", "Boat", f"h-{i}", fee, "abc", synced))
            synced = synced + dt.timedelta(hours=rnd.choice([2, 30, 200]))
    return rows


def daily_booking_loads(rows):
    days = sorted({r[7].date() for r in rows})
    table = []
    for d in days:
        have = {r[0] for r, _ in table}
        table += [(r, d) for r in rows if r[7].date() == d and r[0] not in have]
    return sorted((str(r[0]), r[5], dt.datetime.combine(d, dt.time()) + DAY) for r, d in table)


def test_bookings_one_pass_and_resumed_equal_daily_loads(spark, scratch_dir):
    rows = make_bookings()
    raw = spark.createDataFrame(rows, RAW_BOOKINGS)
    expected = daily_booking_loads(rows)

    def rows_of(df):
        return sorted((r.booking_id, "$" + format(r.slip_fee, "f"), r._loaded_at) for r in df.collect())

    assert rows_of(loads.final_bookings(raw)) == [(b, f, t) for b, f, t in expected]
    store = TableStore(spark, f"{scratch_dir}/bookings")
    while loads.load_bookings(spark, raw, store, max_batches=3) is not None:
        pass
    assert rows_of(loads.read_staged_bookings(store)) == [(b, f, t) for b, f, t in expected]
    # replaying after the end changes nothing
    assert loads.load_bookings(spark, raw, store) is None


class Stop(Exception):
    pass


def test_half_written_batch_is_invisible(spark, scratch_dir):
    raw = spark.createDataFrame(make_bookings(seed=9), RAW_BOOKINGS)
    store = TableStore(spark, f"{scratch_dir}/bookings")
    loads.load_bookings(spark, raw, store, max_batches=2)
    before = loads.read_staged_bookings(store).count()
    progress = store.progress()

    def write_then_stop(df, path):
        loads.write_staged_bookings(df, path)
        raise Stop()

    with pytest.raises(Stop):
        loads.load_bookings(spark, raw, store, max_batches=1, write=write_then_stop)
    assert loads.read_staged_bookings(store).count() == before
    assert store.progress() == progress
    while loads.load_bookings(spark, raw, store) is not None:
        pass
    assert loads.read_staged_bookings(store).count() == loads.final_bookings(raw).count()


def test_touched_day_upsert_replaces_rows_without_a_day(spark, scratch_dir):
    from pyspark.sql import functions as F

    from slipway.sources.writers import write_day_partitioned

    schema = "work_order_id string, status string, created_at_utc timestamp"
    store = TableStore(spark, f"{scratch_dir}/t")
    first = spark.createDataFrame([("a", "OPEN", None), ("b", "OPEN", dt.datetime(2025, 3, 1, 8)), ("c", "OPEN", dt.datetime(2025, 3, 2, 8))], schema)
    data_dir = store.new_data_dir()
    write_day_partitioned(first, data_dir, "created_at_utc", "created_date")
    store.commit(store.leaf_dirs(data_dir))
    batch = spark.createDataFrame([("a", "DONE", None), ("b", "DONE", dt.datetime(2025, 3, 3, 8))], schema)
    rewrite, touched = loads.rewrite_touched_days(store.read(), batch, "work_order_id", "created_date", "created_at_utc")
    data_dir = store.new_data_dir()
    write_day_partitioned(rewrite, data_dir, "created_at_utc", "created_date")
    store.replace_partitions(data_dir, touched)
    got = sorted((r.work_order_id, r.status) for r in store.read().select("work_order_id", "status").collect())
    assert got == [("a", "DONE"), ("b", "DONE"), ("c", "OPEN")]
    assert store.read().where(F.col("created_date").isNull()).count() == 1
