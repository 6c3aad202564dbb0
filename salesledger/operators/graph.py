"""Connected groups of records that share a key, found by iterative label propagation.

Records are linked through keys (an email address, a postal address).  The
graph is kept bipartite, record to key, so a key shared by very many records
never becomes all pairs of them.  Each round takes, per key, the smallest
label of its records (a partially aggregated minimum) and gives each record
the smallest label among its keys, then the label of its label (pointer
jumping, so a long chain of records converges in few rounds); rounds repeat
until no label changes, and every record then carries the smallest record id
of its group.  Labels are
checkpointed each round so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.operators.dimensions import hot_keys, join_splitting_hot_keys
from salesledger.sources.storage import ensure_checkpoint_dir


def shared_key_memberships(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """Distinct (node, key) pairs restricted to keys held by at least two nodes."""
    ensure_checkpoint_dir(memberships.sparkSession)
    pairs = memberships.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    shared = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("_nodes")).where(F.col("_nodes") >= 2).select("key")
    return join_splitting_hot_keys(pairs, shared, "key")


def connected_labels(memberships: DataFrame) -> DataFrame:
    """For (node, key) pairs, the smallest node id reachable through shared keys.

    Returns one row per node: ``node`` and ``label``.  Runs until a round
    changes no label; each round is a constant number of shuffles.
    """
    spark = memberships.sparkSession
    ensure_checkpoint_dir(spark)
    edges = memberships.select("node", "key").checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    edge_hot = hot_keys(edges, "key")
    while True:
        key_labels = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = join_splitting_hot_keys(edges, key_labels, "key", hot=edge_hot).groupBy("node").agg(
            F.min("key_label").alias("offered")
        )
        proposed = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offered", "label")).alias("label"), F.col("label").alias("previous")
        ).checkpoint()
        # Pointer jumping: a node also takes its label's own label, which is in
        # the same group and no larger, so long chains shrink by halves.
        parents = proposed.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        updated = (
            join_splitting_hot_keys(proposed, parents, "label", "left")
            .select("node", F.least("label", F.coalesce("parent", "label")).alias("label"), "previous")
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("previous")).count()
        labels = updated.select("node", "label")
        if changed == 0:
            return labels


def group_sizes(labels: DataFrame, id_name: str, group_name: str, size_name: str) -> DataFrame:
    """Each node with its group label and the group's number of nodes."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias(size_name))
    return join_splitting_hot_keys(labels, sizes, "label").select(
        F.col("node").alias(id_name), F.col("label").alias(group_name), size_name
    )
