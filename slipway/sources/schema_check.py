"""Compare raw tables with their declared schemas before staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slipway.sources.raw import read_found
from slipway.sources.schemas import RAW_TABLES


def compare_schema(table: str, declared: StructType, found: StructType) -> list[tuple]:
    """Rows ``(table, column, expected_type, found_type, status)``; names compare
    case-insensitively and types by Spark's simple strings."""
    want = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in declared.fields}
    have = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in found.fields}
    rows = []
    for key, (name, expected) in want.items():
        if key not in have:
            rows.append((table, name, expected, None, "missing"))
        else:
            actual = have[key][1]
            rows.append((table, name, expected, actual, "ok" if actual == expected else "type_mismatch"))
    for key, (name, actual) in have.items():
        if key not in want:
            rows.append((table, name, None, actual, "extra"))
    return rows


def raw_source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per raw table and declared-or-found column, with its status."""
    rows = []
    for table, declared in RAW_TABLES.items():
        rows += compare_schema(table, declared, read_found(spark, source_dir, table).schema)
    schema = "table_name string, column_name string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)
