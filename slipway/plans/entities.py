"""Entity resolution: canonical boats and owners from staged bookings.

Owners are matched in one hop. A booking row's *label* is the smallest booking id (in
text order) among rows with the same phone, else among rows with the same email, else
its own id; a row is *matched* when at least two rows share its label. Matched rows
cluster by label; the others fall back to ``hull_id|name_key``, and rows whose fallback
key is NULL belong to no owner. Boats are one row per normalized hull id.

The plan never partitions raw rows by a contact value with a window: rows are first
aggregated per contact (combined map-side, so one very common email or phone costs no
more than any other), the label test runs on those per-contact rows, and the owner
attributes are merged from per-contact partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipway.functions import name_key, normalize_email, normalize_phone, surrogate_key, text_key
from slipway.functions.text import squash
from slipway.operators.ranking import first_by, longest_text_order
from slipway.operators.spread import with_key_aggregate


def owner_inputs(staged: DataFrame) -> DataFrame:
    """Per staged row: id, trimmed name, normalized email and phone, hull and name key."""
    return staged.select(
        "booking_id",
        F.col("customer_full_name").alias("name"),
        normalize_email("customer_email").alias("email"),
        normalize_phone("customer_phone").alias("phone"),
        "hull_id",
        name_key("customer_full_name").alias("name_key"),
    )


def _contact_key() -> F.Column:
    """Which rows share a label: same phone, else same email, else same booking id."""
    return (
        F.when(F.col("phone").isNotNull(), F.concat(F.lit("p:"), F.col("phone")))
        .when(F.col("email").isNotNull(), F.concat(F.lit("e:"), F.col("email")))
        .otherwise(F.concat(F.lit("b:"), F.col("booking_id")))
    )


def _best_name_struct() -> F.Column:
    name = F.col("name")
    return F.struct(name.isNull().alias("n0"), (-F.length(name)).alias("n1"), F.col("booking_id").alias("n2"), name.alias("name"))


def contact_groups(inputs: DataFrame) -> DataFrame:
    """One row per contact key with its label, row count and partial owner attributes.

    Adds ``matched`` (at least two rows share the label, across contact keys) and
    ``cluster``: the label when matched, else the single row's ``hull_id|name_key``.
    """
    groups = inputs.groupBy(_contact_key().alias("contact_key")).agg(
        F.min("booking_id").alias("label"),
        F.count(F.lit(1)).alias("rows"),
        F.max("email").alias("email"),
        F.max("phone").alias("phone"),
        F.max("hull_id").alias("hull_id"),
        F.min(_best_name_struct()).alias("best_name"),
    )
    # Only contact keys whose rows share one booking id can share a label, so these
    # partitions hold a handful of rows each.
    label_rows = F.sum("rows").over(Window.partitionBy("label"))
    groups = groups.withColumn("matched", label_rows > 1)
    fallback = F.concat(F.col("hull_id"), F.lit("|"), name_key(F.col("best_name.name")))
    return groups.withColumn("cluster", F.when(F.col("matched"), F.col("label")).otherwise(fallback))


def survive_attributes(groups: DataFrame) -> DataFrame:
    """Per cluster (NULL included): largest email, phone and hull, and the best name."""
    return groups.groupBy("cluster").agg(
        F.max("email").alias("owner_email"),
        F.max("phone").alias("owner_phone"),
        F.max("hull_id").alias("hull_id"),
        F.min("best_name").alias("best_name"),
    )


def canonical_owners(staged: DataFrame) -> DataFrame:
    """One row per owner cluster: id (MD5 of the cluster key), name, email, phone, hull."""
    clusters = survive_attributes(contact_groups(owner_inputs(staged))).where(F.col("cluster").isNotNull())
    return clusters.select(
        text_key("cluster").alias("owner_id"),
        F.col("best_name.name").alias("owner_name"),
        "owner_email",
        "owner_phone",
        "hull_id",
    )


def surviving_attributes(staged: DataFrame) -> DataFrame:
    """Per owner cluster key (NULL is one group): the largest email, phone and hull."""
    clusters = survive_attributes(contact_groups(owner_inputs(staged)))
    return clusters.select(F.col("cluster").alias("owner_cluster_key"), "owner_email", "owner_phone", "hull_id")


def cluster_assignment(staged: DataFrame) -> DataFrame:
    """Every staged row with ``matched``, ``owner_cluster_key``, ``owner_id`` and its
    inputs (name key, hull). Joins rows to their contact group on the contact key."""
    inputs = owner_inputs(staged).withColumn("contact_key", _contact_key())
    groups = contact_groups(owner_inputs(staged)).select("contact_key", "label", "matched")
    rows = inputs.join(groups, "contact_key")
    cluster = F.when(F.col("matched"), F.col("label")).otherwise(
        F.concat(F.col("hull_id"), F.lit("|"), F.col("name_key"))
    )
    return rows.select(
        "booking_id",
        "matched",
        cluster.alias("owner_cluster_key"),
        text_key(cluster).alias("owner_id"),
        "name_key",
        "hull_id",
    )


def contact_match_edges(staged: DataFrame) -> DataFrame:
    """Per staged row with a phone (or an email): an edge to the smallest booking id
    sharing that phone (or email)."""
    inputs = owner_inputs(staged)
    phones = inputs.where(F.col("phone").isNotNull()).select("booking_id", F.lit("phone").alias("match_type"), F.col("phone").alias("value"))
    emails = inputs.where(F.col("email").isNotNull()).select("booking_id", F.lit("email").alias("match_type"), F.col("email").alias("value"))
    edges = with_key_aggregate(phones.unionByName(emails), ["match_type", "value"], F.min, "booking_id", "group_key", spread_by="booking_id")
    return edges.select("booking_id", "match_type", "group_key")


def merged_name_conflicts(staged: DataFrame) -> DataFrame:
    """Owners whose rows carry two or more distinct non-NULL name keys."""
    rows = cluster_assignment(staged).where(F.col("owner_cluster_key").isNotNull())
    per_key = rows.groupBy("owner_id", "name_key").agg(F.count(F.lit(1)).alias("n"))
    per_owner = per_key.groupBy("owner_id").agg(
        F.count("name_key").alias("name_key_count"), F.sum("n").alias("booking_count")
    )
    return per_owner.where(F.col("name_key_count") >= 2)


# ---------------------------------------------------------------------------------------
# Boats
# ---------------------------------------------------------------------------------------


def boat_id(hull: F.Column) -> F.Column:
    """Lowercase hex MD5 of ``'boat|' + hull_id`` with NULL read as ``''``."""
    return surrogate_key(F.lit("boat"), hull)


def canonical_boats(staged: DataFrame) -> DataFrame:
    """One row per staged hull id (NULL included): the longest boat name (ties to the
    smallest booking id, NULL names last) and the hash-based boat id."""
    best = first_by(
        staged.select("hull_id", "boat_name", "booking_id"),
        ["hull_id"],
        longest_text_order("boat_name", "booking_id"),
        ["boat_name"],
    )
    return best.select(boat_id(F.col("hull_id")).alias("boat_id"), "hull_id", "boat_name")


def boat_ids_from_hulls(hulls: DataFrame) -> DataFrame:
    """One row per distinct normalized hull id with its boat id."""
    distinct = hulls.select("hull_id").distinct()
    return distinct.select("hull_id", boat_id(F.col("hull_id")).alias("boat_id"))


def hull_name_conflicts(staged: DataFrame) -> DataFrame:
    """Hulls (not NULL or ``''``) carrying two or more distinct boat names, compared
    lower-cased with all whitespace removed."""
    rows = staged.where(F.col("hull_id").isNotNull() & (F.col("hull_id") != "")).select(
        "hull_id", squash("boat_name").alias("name")
    )
    per_name = rows.groupBy("hull_id", "name").agg(F.count(F.lit(1)).alias("n"))
    per_hull = per_name.groupBy("hull_id").agg(F.count("name").alias("name_count"), F.sum("n").alias("booking_count"))
    return per_hull.where(F.col("name_count") >= 2)


def owner_boat_portfolio(staged: DataFrame) -> DataFrame:
    """Every (owner, hull) pair seen in staged rows, with the canonical boat of the hull."""
    rows = cluster_assignment(staged).where(F.col("owner_id").isNotNull() & F.col("hull_id").isNotNull())
    pairs = rows.groupBy("owner_id", "hull_id").agg(F.count(F.lit(1)).alias("booking_count"))
    boats = canonical_boats(staged)
    return pairs.join(boats, "hull_id", "left").select("owner_id", "hull_id", "boat_id", "boat_name", "booking_count")


# ---------------------------------------------------------------------------------------
# Transitive owners
# ---------------------------------------------------------------------------------------


def transitive_owners(staged: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Connected components of booking ids linked by a shared phone, email, or
    (hull, name key) pair with a non-empty hull: component id is the smallest booking id
    in text order, with the component's number of bookings."""
    from slipway.operators.graph import min_label_components, with_component_size
    from slipway.session import ensure_checkpoint_dir

    rows = owner_inputs(staged)
    hull_name = F.when(
        F.col("hull_id").isNotNull() & (F.col("hull_id") != "") & F.col("name_key").isNotNull(),
        F.concat(F.lit("h:"), F.col("hull_id"), F.lit("|"), F.col("name_key")),
    )
    keys = F.array_compact(
        F.array(
            F.concat(F.lit("p:"), F.col("phone")),
            F.concat(F.lit("e:"), F.lower(F.col("email"))),
            hull_name,
        )
    )
    # the keyed rows are cleaned once and kept in the checkpoint folder; nodes and edges
    # both derive from them
    ensure_checkpoint_dir(staged.sparkSession)
    keyed = rows.select(F.col("booking_id").alias("node"), keys.alias("keys")).checkpoint()
    edges = keyed.select("node", F.explode("keys").alias("key"))
    labels = with_component_size(min_label_components(keyed.select("node"), edges, max_rounds))
    return labels.select(
        F.col("node").alias("booking_id"), F.col("label").alias("component_id"), F.col("size").alias("component_size")
    )
