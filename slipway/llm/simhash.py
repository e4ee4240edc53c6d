"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Fingerprints that differ in few bits agree on some blocks of bits: cut into
``max_distance + 2`` blocks, two fingerprints within the distance share two blocks at
least. Every pair of blocks therefore deals the distinct fingerprints into shards, and each
link lies inside one shard. A shard's BK-tree travels to that shard's fingerprints only,
because a tree of all fingerprints grows with the corpus. A search follows the edges whose
distance is within the radius of its own distance to the parent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipway.operators.graph import link_components
from slipway.session import ensure_checkpoint_dir

#: Fingerprints of a tree. A shard with more is cut into slices, and every two slices meet in a task of their own.
TREE_SIZE = 8_192


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, each counted as often as it occurs.

    Words are parted by ASCII white space and A-Z lower-cased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes. Fewer words than a shingle are one
    shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :]
    first = np.concatenate([[0], ends + 1])[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(first.tolist(), last.tolist())), ">u8", len(last))
    ones = sum(np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), 65_536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t, shingle) for t in batch.column("text").to_pylist()), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


class BKTree:
    """Distinct fingerprints in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: list[list[tuple[int, int]]] = [[] for _ in values]
        waiting = [np.arange(len(values))] if len(values) else []
        while waiting:
            node, *_ = members = waiting.pop()
            rest = members[1:]
            distance = np.bitwise_count(values[rest] ^ values[node])
            for edge in np.unique(distance):
                below = rest[distance == edge]
                self.children[node].append((int(edge), int(below[0])))
                waiting.append(below)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place of the query, place in the tree) that differ in ``radius`` bits at most."""
        asked, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        waiting = [(0, np.arange(len(queries)))] if len(self.values) else []
        while waiting:
            node, who = waiting.pop()
            distance = np.bitwise_count(queries[who] ^ self.values[node]).astype(np.int16)
            near = who[distance <= radius]
            asked.append(near)
            found.append(np.full(len(near), node))
            for edge, child in self.children[node]:
                left = who[np.abs(distance - edge) <= radius]
                if len(left):
                    waiting.append((child, left))
        return np.concatenate(asked), np.concatenate(found)


def joined(tree: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints reachable from one another, one fewer than each group has members."""
    values, places = np.unique(np.concatenate([tree, queries]), return_inverse=True)
    root = np.arange(len(values))
    search, at_tree, at_queries = BKTree(tree), places[: len(tree)], places[len(tree) :]
    for start in range(0, len(queries), 512):
        asked, found = search.within(queries[start : start + 512], radius)
        ends = np.stack([root[at_queries[start + asked]], root[at_tree[found]]])
        for a, b in np.unique(ends[:, ends[0] != ends[1]], axis=1).T:
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def near_links(marks: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between the distinct ``fingerprint`` values of ``marks`` that connect all within ``max_distance`` bits."""
    n_blocks = max_distance + 2
    edges = [round(i * 64 / n_blocks) for i in range(n_blocks + 1)]
    masks = [((1 << stop) - 1) ^ ((1 << start) - 1) for start, stop in zip(edges, edges[1:])]
    signed = [np.uint64(masks[i] | masks[j]).astype(np.int64).item() for i, j in combinations(range(n_blocks), 2)]
    shards = F.explode(F.array(*(F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed))))
    dealt = marks.select("fingerprint", shards.alias("shard")).select("fingerprint", "shard.*")
    large = dealt.groupBy("pair", "bits").agg(F.ceil(F.count(F.lit(1)) / TREE_SIZE).cast("int").alias("slices")).where("slices > 1").checkpoint()
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    sliced = (
        dealt.join(large, ["pair", "bits"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("own", own).withColumn("other", meets)
        .select("fingerprint", "pair", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["pair", "bits", "low", "high"]):
            values, own = group["fingerprint"].view(np.uint64), group["own"]
            same = group["low"][0] == group["high"][0]
            tree, queries = (values, values) if same else (values[own == group["low"]], values[own == group["high"]])
            a, b = joined(tree, queries, max_distance)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    keys = ["pair", "bits", "low", "high"]
    return sliced.repartition(*keys).sortWithinPartitions(*keys, "fingerprint").mapInArrow(run, "a long, b long").distinct()


def runs(batches: Iterator[pa.RecordBatch], keys: list[str], least: int = 2) -> Iterator[dict[str, np.ndarray]]:
    """Groups of ``least`` rows or more with equal keys, from batches sorted by them."""
    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        now = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        rows = {name: np.concatenate([rest[name], now[name]]) if rest else now[name] for name in now}
        n = len(batch) + len(next(iter(rest.values()), []))
        starts = group_starts(rows, keys, n)
        for start, stop in zip(starts, starts[1:]):
            if stop - start >= least:
                yield {name: values[start:stop] for name, values in rows.items()}
        rest = {name: values[starts[-1] if n else 0 :] for name, values in rows.items()}
    if rest and len(next(iter(rest.values()))) >= least:
        yield rest


def group_starts(rows: dict[str, np.ndarray], keys: list[str], n: int) -> np.ndarray:
    """Where the key changes in ``n`` sorted rows; the last group's start is the last entry."""
    if not n:
        return np.zeros(0, np.int64)
    changed = np.zeros(n - 1, bool)
    for key in keys:
        changed |= rows[key][1:] != rows[key][:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1])


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id``: the smallest ``doc_id`` reachable over near fingerprints.

    Null, empty and blank texts share the fingerprint zero and are linked like any other.
    Rows with a null ``doc_id`` get a component but never name one, unless all its ids are
    null. Repeated rows stay. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = link_components(near_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint")).checkpoint()
    named = grouped.groupBy("label").agg(F.min("first_id").alias("component_id")).checkpoint()
    by_mark = grouped.join(named, "label").select("fingerprint", "component_id").checkpoint()
    return marked.join(by_mark, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose ``doc_id`` is the smallest of its near-duplicate group.

    Rows that repeat one ``doc_id`` are one document and stay or go together. Rows without
    an id stay, for no decision can name them.
    """
    groups = near_duplicate_groups(docs.where(F.col("doc_id").isNotNull()), shingle, max_distance)
    losers = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(losers, "doc_id", "left_anti").select(*docs.columns)
