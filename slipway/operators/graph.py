"""Connected components by minimum labels and pointer jumping.

Every node starts with its own id as label. In each round it takes the smallest of its
label, its neighbours' labels and its label's own label, so labels travel twice as far each
time and long chains settle in few rounds. The labels of a round are checkpointed to the
shared checkpoint folder: that keeps the lineage short, lets a lost executor be recovered
from the last round, and gives both sides of the next joins their own shuffle, which
adaptive execution can split where one node holds a large share of the links. With
``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark deletes the files of old rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipway.operators.spread import with_key_aggregate
from slipway.session import ensure_checkpoint_dir


def link_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, label)`` for every node in ``links`` of ``(a, b)``; the label is the smallest node reachable.

    Raises if ``max_rounds`` pass without convergence; the rounds needed grow with the
    logarithm of the longest chain.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select("a", "b")
    both = pairs.union(pairs.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")).checkpoint()
    for _ in range(max_rounds):
        offered = both.join(labels, F.col("a") == F.col("node")).groupBy(F.col("b").alias("node")).agg(F.min("label").alias("offered"))
        own = labels.select(F.col("node").alias("label"), F.col("label").alias("jumped"))
        step = (
            labels.join(own, "label").join(offered, "node")
            .select("node", F.least("jumped", "offered").alias("new"), "label")
            .select("node", F.least("new", "label").alias("label"), (F.col("new") < F.col("label")).alias("changed"))
            .checkpoint()
        )
        labels = step.select("node", "label")
        if step.where("changed").isEmpty():
            return labels
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def min_label_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, label)`` for every node of ``nodes`` given ``edges`` of ``(node, key)``.

    Nodes that share a key are linked; each is linked to the smallest node of the key, so a
    key shared by many nodes gives as many links, not all their pairs. Nodes without keys
    are their own component. ``edges`` is read twice.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    held = edges.select("node", "key")
    # Most keys stand at one node alone and link nothing.
    shared = held.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    first = shared.select("key", "b").checkpoint()
    linked = link_components(held.join(first, "key").select(F.col("node").alias("a"), "b"), max_rounds)
    alone = nodes.select("node").distinct().join(linked, "node", "left")
    return alone.select("node", F.coalesce("label", "node").alias("label"))


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes sharing the node's label."""
    return with_key_aggregate(labels, ["label"], F.sum, F.lit(1), "size", spread_by="node")
