"""Chain resolution and identity clusters against brute-force Python versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quoteline import catalog
from quoteline.functions.privacy import normalize_phone
from quoteline.operators.clusters import customer_identity_clusters
from quoteline.operators.hierarchy import resolve_parents
from quoteline.sources.tables import read_table


def brute_chains(parents: dict):
    out = {}
    for node in parents:
        seen, cur, depth = {node}, node, 0
        while True:
            p = parents[cur]
            if p is None or p not in parents:
                out[node] = (cur, depth)
                break
            if p in seen:
                out[node] = (None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_pointer_jumping_matches_walk_with_long_chains_and_cycles(spark):
    rng = random.Random(3)
    parents = {}
    # One long chain of 300 links, branching trees, a 3-cycle with a tail, a self-loop, dangling parents.
    for i in range(1, 301):
        parents[i] = i - 1 if i > 1 else None
    for i in range(301, 700):
        parents[i] = rng.randint(1, i - 1) if rng.random() < 0.8 else None
    parents.update({900: 901, 901: 902, 902: 900, 903: 900, 904: 903, 905: 905, 906: 99999})
    df = spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")
    got = {r["node"]: (r["root"], r["depth"]) for r in resolve_parents(df, "node", "parent").collect()}
    assert got == brute_chains(parents)


def test_code_paths_name_every_ancestor(spark, data_dir):
    rows = catalog.code_hierarchy_paths(spark, f"{data_dir}/sf0.01").collect()
    for r in rows:
        if r["path"] is not None:
            assert r["depth"] == r["path"].count("/")


def brute_clusters(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = {}
    for cid, phone in pairs:
        by_phone.setdefault(phone, []).append(cid)
        find(cid)
    for ids in by_phone.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_identity_clusters_match_union_find(spark, sf001):
    customers = read_table(spark, sf001, "customers")
    pairs = customers.select(
        "customer_id",
        F.explode(F.array(normalize_phone("customer_phone_number"), normalize_phone("customer_sub_phone_number"))).alias("p"),
    ).where(F.col("p").isNotNull()).collect()
    expected = brute_clusters([(r[0], r[1]) for r in pairs])
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in customer_identity_clusters(customers).collect()}
    assert got == expected


def test_identity_clusters_follow_long_chains(spark):
    # Invented customers: customer i shares a number with customer i + 1, a chain of 200.
    rows = [(i, f"010-0000-{i:04d}", f"010-0000-{i + 1:04d}") for i in range(1, 201)]
    rows.append((500, "+82 10-9999-0000", None))
    rows.append((501, "01099990000", None))
    customers = spark.createDataFrame(rows, "customer_id bigint, customer_phone_number string, customer_sub_phone_number string")
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in customer_identity_clusters(customers).collect()}
    assert all(got[i] == (1, 200) for i in range(1, 201))
    assert got[500] == (500, 2) and got[501] == (500, 2)
