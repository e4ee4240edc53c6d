import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slipway.llm.vector_file import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("block_rows, block_queries", [(16_384, 4_096), (40, 3)])
def test_top_k_equals_brute_force(spark, block_rows, block_queries):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], "") for i in range(300)]
    rows += [(1000 + i, rows[0][1], "") for i in range(50)]
    odd = [(2000, None, ""), (2020, [], ""), (2040, [None] * 8, ""), (2060, [float("nan")] * 8, ""), (2080, [float("inf")] * 8, ""), (None, rows[1][1], "")]
    ids, vectors = np.array([r[0] for r in rows]), np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float))
    want = set()
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            scores = vectors @ v
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
            want |= {(int(i), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)}
    found = top_k(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 20 == 0, 5, block_rows=block_rows, block_queries=block_queries)
    assert set(map(tuple, found.collect())) == want


def test_fewer_vectors_than_k_and_none(spark):
    few = spark.createDataFrame([(0, [1.0], ""), (1, [2.0], ""), (2, [1.0, 1.0], "")], SCHEMA)
    assert [tuple(r) for r in top_k(few, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 8192)]
    assert top_k(few.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_a_repeated_query_finds_k_different_neighbours(spark):
    rows = [(0, [1.0, 0.0], "")] * 2 + [(i, [float(i), 1.0], "") for i in range(1, 9)]
    found = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, 4).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 8), (2, 7), (3, 6), (4, 5)]
