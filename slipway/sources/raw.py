"""Scans of the raw tables with their declared schemas, and the category lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slipway.functions.text import strip
from slipway.sources.schemas import PLANNING_TABLES, RAW_TABLES

#: Lookups at most this many rows are broadcast to the tasks that use them.
BROADCAST_ROW_LIMIT = 100_000


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def gained_columns(spark: SparkSession, source_dir: str, table: str) -> StructType:
    """Columns that the files of a raw table carry beyond its declared ones."""
    declared = {name.lower() for name in (RAW_TABLES | PLANNING_TABLES)[table].names}
    found = spark.read.option("mergeSchema", "true").parquet(table_path(source_dir, table)).schema
    return StructType([field for field in found if field.name.lower() not in declared])


def scan_raw(spark: SparkSession, source_dir: str, table: str, columns: list[str] | None = None, gained: StructType = StructType()) -> DataFrame:
    """Read a raw table with its declared schema, keeping only ``columns`` if given.

    The schema is declared rather than inferred, so a source that changed type fails
    at the scan, and the projection lets Parquet read only the needed columns. A source
    that lost a declared column fails here, before anything is staged from NULLs.
    ``gained`` declares further columns, which files without them read as NULL.
    """
    declared = (RAW_TABLES | PLANNING_TABLES)[table]
    found = {name.lower() for name in read_found(spark, source_dir, table).columns}
    missing = [name for name in declared.names if name.lower() not in found]
    if missing:
        raise ValueError(f"{table} lacks the columns {missing}")
    df = spark.read.schema(StructType(declared.fields + gained.fields)).parquet(table_path(source_dir, table))
    return df.select(*columns) if columns else df


def read_found(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a raw table with whatever schema its files carry (for schema checks)."""
    return spark.read.parquet(table_path(source_dir, table))


def validated_category_map(mapping: DataFrame) -> DataFrame:
    """The lookup with its normalized join key, failing on unusable rows.

    ``label_key`` is the trimmed, lower-cased label. The job fails when a label or
    category is NULL, a key is empty, or two rows share a key (which would duplicate
    every work order that matches it).
    """
    keyed = mapping.select(
        F.lower(strip("raw_service_type")).alias("label_key"),
        "raw_service_type",
        "standard_category",
    )
    per_key = F.count(F.lit(1)).over(Window.partitionBy("label_key"))
    problem = (
        F.when(F.col("raw_service_type").isNull(), F.lit("NULL label"))
        .when(F.col("standard_category").isNull(), F.lit("NULL category"))
        .when(F.col("label_key") == "", F.lit("empty label"))
        .when(per_key > 1, F.lit("duplicate normalized label"))
    )
    message = F.concat(F.lit("service category lookup: "), F.col("_problem"), F.lit(" "), F.coalesce("raw_service_type", F.lit("NULL")))
    checked = F.when(F.col("_problem").isNull(), F.col("label_key")).otherwise(F.raise_error(message))
    return keyed.withColumn("_problem", problem).select(checked.alias("label_key"), "raw_service_type", "standard_category")


def load_category_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and validate the service-category lookup (see :func:`validated_category_map`)."""
    return validated_category_map(scan_raw(spark, source_dir, "service_category_map"))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger tables join by shuffle."""
    return F.broadcast(df) if df.count() <= limit else df
