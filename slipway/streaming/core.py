"""Shared plumbing of the streaming jobs: sources, keyed upsert sinks, running."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slipway.operators.merge import upsert_by_key
from slipway.sources.store import TableStore
from slipway.sources.writers import write_sorted


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a
    glob matching only itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def day_partitioned_upsert_sink(
    store: TableStore, key: str, transform: Callable[[DataFrame], DataFrame], day_of: str, day_col: str, writer
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` upsert into a day-partitioned table that rewrites only the day
    partitions the micro-batch touches (see ``loads.rewrite_touched_days``)."""
    return _partition_upsert_sink(
        store, lambda rows: rows.withColumn(day_col, F.to_date(day_of)), key, day_col, transform,
        lambda df, path: writer(df.drop(day_col), path),
    )


def bucketed_upsert_sink(
    store: TableStore, key: str, buckets: int = 64, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` upsert into a table split into ``buckets`` hash buckets of the
    key; a micro-batch rewrites only the buckets holding its keys."""

    def bucket(rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))

    def write(df: DataFrame, path: str) -> None:
        df.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)

    return _partition_upsert_sink(store, bucket, key, "bucket", transform, write)


def _partition_upsert_sink(store, add_partition, key, part_col, transform, write):
    from slipway.plans.loads import rewrite_touched_partitions

    def upsert(batch: DataFrame, batch_id: int) -> None:
        done = store.progress()
        if done is not None and batch_id <= int(done):
            return
        rows = add_partition(transform(batch) if transform else batch)
        data_dir = store.new_data_dir()
        current = store.read()
        if current is None:
            write(rows, data_dir)
            store.commit(store.leaf_dirs(data_dir), progress=str(batch_id))
            return
        rewrite, touched = rewrite_touched_partitions(current, rows, key, part_col)
        write(rewrite, data_dir)
        store.replace_partitions(data_dir, touched, progress=str(batch_id))

    return upsert


def insert_mostly_sink(
    store: TableStore, key: str, transform: Callable[[DataFrame], DataFrame], sort_by: list[str] = ()
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for insert-mostly tables (first version wins).

    Rows of new keys are appended as a new committed folder, after probing the stored
    keys with the batch's keys (broadcast when small) instead of shuffling the table.
    Only when a batch carries a different winner for a stored key (an earlier version
    arriving late) is the table rewritten with the batch's rows replacing those keys.
    """
    from slipway.sources.raw import broadcast_if_small

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = store.progress()
        if done is not None and batch_id <= int(done):
            return
        rows = transform(batch)
        current = store.read()
        data_dir = store.new_data_dir()
        if current is None:
            write_sorted(rows, data_dir, list(sort_by))
            store.commit([data_dir], progress=str(batch_id))
            return
        current = current.select(*rows.columns)
        stored = current.join(broadcast_if_small(rows.select(key).distinct()), key, "left_semi")
        same = reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in rows.columns))
        changed = rows.alias("new").join(stored.alias("old"), F.col(f"new.{key}") == F.col(f"old.{key}")).where(~same)
        if changed.limit(1).count() == 0:
            write_sorted(rows.join(stored.select(key), key, "left_anti"), data_dir, list(sort_by))
            store.append(data_dir, progress=str(batch_id))
            return
        write_sorted(upsert_by_key(current, rows, key), data_dir, list(sort_by))
        store.replace(data_dir, progress=str(batch_id))

    return sink


def keyed_upsert_sink(
    store: TableStore, keys: list[str], transform: Callable[[DataFrame], DataFrame] | None = None, sort_by: list[str] = ()
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing stored rows by key with the batch's rows
    (for small result tables, which are rewritten whole).

    Batches at or below the last committed batch id are skipped, so replays after a
    restart are harmless.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        done = store.progress()
        if done is not None and batch_id <= int(done):
            return
        rows = transform(batch) if transform else batch
        current = store.read()
        if current is not None:
            current = current.select(*rows.columns)
        merged = _upsert_many(current, rows, keys)
        data_dir = store.new_data_dir()
        write_sorted(merged, data_dir, list(sort_by))
        store.replace(data_dir, progress=str(batch_id))

    return upsert


def _upsert_many(existing: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    if len(keys) == 1:
        return upsert_by_key(existing, batch, keys[0])
    if existing is None:
        return batch
    matched = [existing[k].eqNullSafe(batch[k]) for k in keys]
    cond = matched[0]
    for m in matched[1:]:
        cond = cond & m
    kept = existing.join(batch.select(*keys), cond, "left_anti")
    return kept.unionByName(batch)


ADAPTIVE_CONF = "spark.sql.adaptive.enabled"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep keyed state in RocksDB (on executor disk, checkpointed) unless the session
    already chose a state store: the jobs hold one state entry per work order, booking
    or subscription, which outgrows executor memory at scale. The choice is recorded in
    each query's checkpoint, so restarts keep the store they began with."""
    current = spark.conf.get(STATE_STORE_CONF, IN_MEMORY_STATE_STORE)
    if current == IN_MEMORY_STATE_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def adaptively(sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """The sink with adaptive execution on, which Spark switches off for streaming queries.

    Without it the ``REBALANCE`` hint of the writers is ignored, and each state partition writes a
    file of its own into every day or bucket. The micro-batch itself is planned before the
    sink runs, so its state partitions stay as they are."""

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(ADAPTIVE_CONF)
        conf.set(ADAPTIVE_CONF, "true")
        try:
            sink(batch, batch_id)
        finally:
            conf.set(ADAPTIVE_CONF, before)

    return run


def run_to_end(stream: DataFrame, output_mode: str, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, in as many micro-batches as the source
    options give, then stop."""
    use_disk_backed_state(stream.sparkSession)
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(adaptively(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_by_struct(stream: DataFrame, key: str, order: list, carry: list[str], smallest: bool = False) -> DataFrame:
    """Streaming aggregation keeping, per key, the row with the largest (or smallest)
    ordering struct; its state is the current winner of every key."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in carry]
    agg = F.min if smallest else F.max
    best = stream.groupBy(key).agg(agg(F.struct(*fields)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in carry])
