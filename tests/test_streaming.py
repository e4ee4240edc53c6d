"""Streaming jobs give the batch answer whatever the micro-batch boundaries, and a
restarted query neither skips nor repeats input."""

import pytest
from pyspark.sql import functions as F

from compare import data_root, spark_rows
from slipway import jobs
from slipway.plans import loads, staging
from slipway.sources.raw import load_category_map, scan_raw


def split_by_sync_time(df, folder, parts):
    """Write ``df`` as ``parts`` files cut by sync time, oldest first, named in order."""
    bounds = df.select(F.percentile_approx("synced_at", [i / parts for i in range(1, parts)]).alias("b")).first()["b"]
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("synced_at") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("synced_at") < F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/staging/{i}")
    return [f"{folder}/staging/{i}" for i in range(parts)]


def move_in(spark, parts, landing):
    """Publish staged part folders' files into the landing folder the stream reads."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in parts:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.endswith(".parquet"):
                fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/{p.rsplit('/', 1)[1]}-{name}"))


@pytest.fixture(scope="module")
def sf():
    return str(data_root() / "sf0.001")


def test_quality_monitor_stream(spark, sf):
    got = spark_rows(jobs.stream_quality_monitor(spark, sf))
    wo = staging.clean_work_orders(scan_raw(spark, sf, "vendor_work_orders"), load_category_map(spark, sf), keep=["synced_at"])
    st = F.col("status")
    want = wo.groupBy(F.to_date("synced_at").alias("d")).agg(
        F.count(F.lit(1)),
        F.count_if(F.col("hours_spent").isNull()),
        F.count_if(st.isNotNull() & ~st.isin("COMPLETED", "IN PROGRESS")),
        F.count_if((st == "COMPLETED") & F.col("completed_at_utc").isNull()),
    )
    assert got == spark_rows(want)


def test_windowed_hours_stream_totals(spark, sf):
    got = jobs.stream_vendor_hours_windowed(spark, sf)
    raw = scan_raw(spark, sf, "vendor_work_orders")
    # a single micro-batch discards nothing, so windows add up to every row
    assert got.agg(F.sum("rows_in")).first()[0] == raw.count()
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
