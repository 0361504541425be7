"""Resolution of parent links: renewal chains, estimate revisions, code paths.

Chains may be of any length, so following them one link per join would take
as many jobs as the longest chain. Instead each node keeps a pointer to the
farthest ancestor found so far and every round replaces it with that
ancestor's pointer (pointer jumping): the distance covered doubles per round,
so a chain of length d is resolved in about log2(d) rounds. Each round is one
equi-join of the unresolved nodes with the current state; resolved nodes are
set aside. Nodes on a cycle, or leading into one, never reach a root; a round
that resolves no node proves the rest are such nodes, and they get NULL.

Every round's state is checkpointed to the session's checkpoint folder, so
lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_parents(nodes: DataFrame, node: str, parent: str, label: str | None = None,
                    separator: str = "/") -> DataFrame:
    """``node, root, depth`` (and ``path`` with ``label``) for each distinct node.

    ``nodes`` holds one row per node with its parent (NULL for none). A
    parent that is not itself a node ends the chain like NULL. ``path`` joins
    the labels from the root down to the node.
    """
    base = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"),
                        *([F.col(label).cast("string").alias("label")] if label else []))
    known = base.select(F.col("node").alias("known")).distinct()
    base = base.join(known, F.col("parent") == F.col("known"), "left").withColumn(
        "parent", F.col("known")
    ).drop("known")

    is_root = F.col("parent").isNull()
    state = base.select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ptr"),
        F.when(is_root, 0).otherwise(1).cast("long").alias("dist"),
        is_root.alias("done"),
        *([F.col("label").alias("seg")] if label else []),
    ).checkpoint()

    # Resolved nodes stay where their round wrote them; each round writes only the nodes it moved.
    resolved, pending = [state.where("done")], state.where(~F.col("done"))
    remaining = pending.count()
    while remaining:
        target = reduce(DataFrame.unionByName, [*resolved, pending]).select(
            F.col("node").alias("t_node"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"), *([F.col("seg").alias("t_seg")] if label else []),
        )
        stepped = pending.join(target, F.col("ptr") == F.col("t_node"), "inner").select(
            "node",
            F.col("t_ptr").alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"),
            *([F.concat_ws(separator, "t_seg", "seg").alias("seg")] if label else []),
        ).checkpoint()
        resolved.append(stepped.where("done"))
        pending = stepped.where(~F.col("done"))
        left = pending.count()
        if left == remaining:
            break
        remaining = left

    out = reduce(DataFrame.unionByName, [*resolved, pending]).select(
        "node",
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        *([F.when(F.col("done"), F.col("seg")).alias("path")] if label else []),
    )
    return out


def renewal_chains(applications: DataFrame) -> DataFrame:
    nodes = applications.select("counsel_id", "renewal_origin_counsel_id")
    return resolve_parents(nodes, "counsel_id", "renewal_origin_counsel_id").select(
        F.col("node").alias("counsel_id"), F.col("root").alias("root_counsel_id"), "depth"
    )


def estimate_revision_chains(estimates: DataFrame) -> DataFrame:
    nodes = estimates.select("estimate_id", "parent_estimate_id")
    chains = resolve_parents(nodes, "estimate_id", "parent_estimate_id")
    parents = estimates.where(F.col("parent_estimate_id").isNotNull()).select(F.col("parent_estimate_id").alias("node")).distinct()
    named = parents.withColumn("named", F.lit(True))
    return chains.join(named, "node", "left").select(
        F.col("node").alias("estimate_id"),
        F.col("root").alias("root_estimate_id"),
        F.col("depth").alias("revision"),
        F.col("named").isNull().alias("is_latest"),
    )


def code_hierarchy_paths(codes: DataFrame) -> DataFrame:
    """One row per code row with a code id: its path of codes from the top ancestor down.

    Ancestors are resolved over distinct code ids. Should one id appear on
    several rows, the ancestor takes the smallest code and parent of those
    rows, so every row still gets exactly one path.
    """
    rows = codes.where(F.col("code_id").isNotNull())
    ids = rows.groupBy("code_id").agg(F.min("parent_code_id").alias("parent_code_id"), F.min("common_code").alias("common_code"))
    ancestors = resolve_parents(ids, "code_id", "parent_code_id", label="common_code").select(
        F.col("node").alias("parent_id"), F.col("path").alias("parent_path"), F.col("depth").alias("parent_depth")
    )
    known = ids.select(F.col("code_id").alias("parent_id"), F.lit(True).alias("parent_known"))
    linked = rows.select("code_id", "group_code", "common_code", F.col("parent_code_id").alias("parent_id")).join(
        known, "parent_id", "left"
    ).join(ancestors, "parent_id", "left")
    top = F.col("parent_known").isNull()
    return linked.select(
        "code_id",
        "group_code",
        F.when(top, F.col("common_code"))
        .when(F.col("parent_path").isNotNull(), F.concat(F.col("parent_path"), F.lit("/"), F.col("common_code")))
        .alias("path"),
        F.when(top, F.lit(0)).otherwise(F.col("parent_depth") + 1).cast("int").alias("depth"),
    )
