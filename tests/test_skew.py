"""Owner resolution and its edges stay exact when one contact holds a third of all rows.

The bookings are made up for the test: a third share one email, a sixth share one phone,
the rest are singletons, blanks and odd values, with repeated booking ids.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_rows, spark_rows
from slipway import jobs
from slipway.operators.graph import min_label_components, with_component_size
from slipway.plans import oracles
from slipway.sources.schemas import RAW_BOOKINGS

JOBS = ["canonical_owners", "owner_cluster_assignment", "contact_match_groups", "survive_owner_attributes", "canonical_boats"]


def skewed_bookings(n=3000, seed=4):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        if r < 1 / 3:
            contact = rnd.choice(["shared@example.com", " SHARED@example.com ", "Shared@Example.com"])
        elif r < 0.5:
            contact = rnd.choice(["(555) 000-1111", "555.000.1111", "+1 555 000 1111"])
        elif r < 0.6:
            contact = rnd.choice([None, "", "n/a", "call office"])
        else:
            contact = f"person{i}@example.com"
        name = rnd.choice([f"Pat Example{i % 40}", f"P. Example{i % 40}", "", None, f"  Sam Q{i % 7} "])
        hull = rnd.choice([f"hx-{i % 50}", f"HX {i % 50}", None, "--"])
        booking = 10_000 + rnd.randrange(0, n)  # ids repeat
        rows.append((booking, name, contact, rnd.choice(["Sea Star", "SeaStar", None]), hull, "$1.00", "abc", dt.datetime(2025, 5, 1)))
    return rows


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    spark.createDataFrame(skewed_bookings(), RAW_BOOKINGS).coalesce(1).write.parquet(str(folder / "marina_bookings.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_skewed_contacts_match_oracle(spark, source, job):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW marina_bookings AS SELECT * FROM read_parquet('{source}/marina_bookings.parquet/*.parquet')")
    cols, expected = duck_rows(con, oracles.statement(job))
    df = getattr(jobs, job)(spark, source)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)


def test_rows_of_one_key_are_dealt_to_many_tasks(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(10_000).selectExpr("id AS node", "IF(id % 3 = 0, -1, id) AS label")
        sized = with_component_size(rows)
        assert sized.where("label = -1").select("size").distinct().collect() == [(3334,)]
        assert sized.where("label >= 0 AND size <> 1").isEmpty()
        assert sized.where("label = -1").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_nodes_with_unshared_repeated_and_missing_keys(spark):
    rows = [("b", "x"), ("b", "x"), ("c", "x"), ("c", "y"), ("a", "y"), ("d", "z"), ("d", "z"), ("e", None)]
    edges = spark.createDataFrame(rows, "node string, key string")
    assert dict(min_label_components(edges.select("node"), edges).collect()) == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}
