"""Customer identities: records linked by shared phone numbers, transitively.

The graph is built without pairing customers: each normalised phone number
links all its customers to the number's smallest customer id (a star), so a
number shared by a million records adds a million edges, not a trillion.
Connected components are then labelled with the smallest customer id by
minimum-label propagation over customer-phone edges, accelerated by pointer
jumping (a label is replaced by its own label's label each round). Both steps
are grouped minima with map-side partial aggregation, so a very common number
costs its row count and nothing more. Rounds are checkpointed, and the loop
ends when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.privacy import normalize_phone


def phone_edges(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, phone) pairs from both phone columns, normalised."""
    numbers = customers.select(
        "customer_id",
        F.explode(F.array(normalize_phone("customer_phone_number"), normalize_phone("customer_sub_phone_number"))).alias("phone"),
    )
    return numbers.where(F.col("phone").isNotNull()).distinct()


def connected_labels(edges: DataFrame, node: str = "customer_id", via: str = "phone") -> DataFrame:
    """``node, label`` with label = smallest node id of its component; only nodes with an edge."""
    labels = edges.groupBy(node).agg(F.min(node).alias("label"))
    labels = labels.checkpoint()
    while True:
        via_label = edges.join(labels, node).groupBy(via).agg(F.min("label").alias("via_label"))
        pulled = edges.join(via_label, via).groupBy(node).agg(F.min("via_label").alias("pulled"))
        merged = labels.join(pulled, node, "left").select(
            node, F.least("label", F.coalesce("pulled", "label")).alias("label")
        )
        hop = merged.select(F.col(node).alias("hop_node"), F.col("label").alias("hop_label"))
        jumped = merged.join(hop, F.col("label") == F.col("hop_node"), "left").select(
            node, F.least("label", F.coalesce("hop_label", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), node).where(F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            return labels


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    labels = connected_labels(phone_edges(customers).checkpoint())
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "label").where(F.col("cluster_size") >= 2).select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
