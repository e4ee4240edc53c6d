"""Exact top-k search with vector-approximation files.

The vectors are dealt into blocks. Each block keeps its vectors twice: as small cells on a
uniform grid, and exactly. The cells of a block are scanned once for all queries and bound
every inner product from both sides; exact vectors are then read by falling upper bound,
until no unread one can enter the k best. The best of all blocks are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class VectorFile:
    """One block: integer vectors, and each component's cell on a grid of ``cells`` steps."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cells: int = 16):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = vectors.min(0)
        self.width = np.maximum(np.ceil((vectors.max(0) - self.low + 1) / cells), 1)
        self.cells = ((self.vectors - self.low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the inner products, a row for each query."""
        floor = (queries @ self.low)[:, None] + (queries * self.width) @ self.cells.T.astype(float)
        slack = queries * (self.width - 1)
        return floor + np.minimum(slack, 0).sum(-1, keepdims=True), floor + np.maximum(slack, 0).sum(-1, keepdims=True)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, rows: int = 64) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each query its ``k`` best (query id, vector id, score), best first, ties to the smaller id."""
        found = []
        for at in range(0, len(queries), rows):
            lower, upper = self.bounds(queries[at : at + rows])
            for i, query, low, high in zip(query_ids[at : at + rows], queries[at : at + rows], lower, upper):
                found.append(self._nearest(i, query, low, high, k))
        return found

    def _nearest(self, query_id: int, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        others = self.ids != query_id
        low, high = np.where(others, low, -np.inf), np.where(others, high, -np.inf)
        # k vectors surely reach the k-th largest lower bound, so smaller upper bounds are out.
        certain = np.partition(low, -k)[-k] if len(low) > k else -np.inf
        left = np.flatnonzero(others & (high >= certain))
        left = left[np.argsort(-high[left], kind="stable")]
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        start, step = 0, 4 * k
        while start < len(left) and (len(best) < k or high[left[start]] >= best[-1]):
            read = left[start : start + step]
            ids, scores = np.concatenate([best_ids, self.ids[read]]), np.concatenate([best, self.vectors[read] @ query])
            keep = np.lexsort((ids, -scores))[:k]
            best_ids, best = ids[keep], scores[keep]
            start, step = start + step, 2 * step
        return np.full(len(best), query_id, np.int64), best_ids, best


def matrix(vectors: pa.ChunkedArray | pa.Array, scale: float) -> np.ndarray:
    """Rows of equal length as integers, ``floor(scale * x)`` of each component, held exactly in doubles."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(scale * values).reshape(len(flat), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: float = 64.0, block_rows: int = 16_384, block_queries: int = 4_096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among them.
    Components count as ``floor(scale * x)``. A vector is no result of its own id. Vectors
    without an id, null, empty or with a null or non-finite component take no part, and
    vectors of different lengths do not meet. Equal rows are all results, ties going to the
    smaller id. A query that is repeated asks once; the different vectors of one id all ask,
    and their results share one ranking. With fewer than ``k`` vectors all are returned. Other columns are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select("vec_id", "embedding", F.size("embedding").alias("dims"))
    n, n_queries = usable.agg(F.count("*"), F.count_if(is_query)).first()
    row_blocks, query_blocks = max(1, -(-n // block_rows)), max(1, -(-n_queries // block_queries))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Every block of rows meets every block of queries once.
    files = usable.select("*", dealt(row_blocks).alias("row_block"), each(query_blocks).alias("query_block"))
    asked = usable.where(is_query).select("*", dealt(query_blocks).alias("query_block"), each(row_blocks).alias("row_block"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(rows):
            file = VectorFile(rows["vec_id"].to_numpy(), matrix(rows["embedding"], scale))
            ids, vectors = queries["vec_id"].to_numpy(), matrix(queries["embedding"], scale) + 0.0
            # Equal queries ask once; adding zero made equal numbers equal bytes.
            once = list({(i, v.tobytes()): n for n, (i, v) in enumerate(zip(ids.tolist(), vectors))}.values())
            found = file.search(ids[once], vectors[once], k)
        parts = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0)] * 3
        return pa.table({name: pa.array(part.astype(np.int64)) for name, part in zip(("query_id", "vec_id", "score"), parts)})

    keys = ("dims", "query_block", "row_block")
    near = asked.groupBy(*keys).cogroup(files.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
