"""Record linkage and the hot-key join against brute-force computations."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from salesledger.operators.dimensions import hot_keys, join_splitting_hot_keys
from salesledger.plans import linkage
from salesledger.sources import Tables


def components(pairs) -> dict:
    """Node to the smallest node of its group, over keys shared by two or more nodes (union-find)."""
    members = defaultdict(set)
    for node, key in pairs:
        members[key].add(node)
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for nodes in members.values():
        if len(nodes) < 2:
            continue
        nodes = sorted(nodes)
        for n in nodes:
            parent.setdefault(n, n)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def expected_groups(pairs) -> set:
    label = components(pairs)
    sizes = Counter(label.values())
    return {(n, g, sizes[g]) for n, g in label.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_contact_clusters_match_union_find(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    keys = linkage.contact_link_keys(Tables(spark, tables_dir).contact).collect()
    found = {tuple(r) for r in linkage.contact_duplicate_clusters(spark, tables_dir).collect()}
    assert found == expected_groups((r.contact_id, r.key) for r in keys)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_households_match_union_find(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    t = Tables(spark, tables_dir)
    memberships = (
        t.customeraddress.select("customer_id", "address_id").join(linkage.address_key(t.address), "address_id").collect()
    )
    found = {tuple(r) for r in linkage.household_groups(spark, tables_dir).collect()}
    assert found == expected_groups((r.customer_id, r.key) for r in memberships)


def test_hot_key_join_equals_plain_join(spark):
    # Made-up rows: key 1 holds most of them, some keys are NULL or have no dimension row.
    fact = spark.createDataFrame(
        [(1, i) for i in range(3000)] + [(k, k) for k in range(2, 400)] + [(None, 7), (None, 8), (999, 1)],
        "k bigint, v bigint",
    )
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(1, 300)], "k bigint, d string")
    assert 1 in hot_keys(fact, "k", sample_fraction=0.2)
    for how in ("inner", "left"):
        split = Counter(tuple(r) for r in join_splitting_hot_keys(fact, dim, "k", how).collect())
        plain = Counter(tuple(r) for r in fact.join(dim, "k", how).collect())
        assert split == plain
        listed = Counter(tuple(r) for r in join_splitting_hot_keys(fact, dim, "k", how, hot=[1, 5, 999]).collect())
        assert listed == plain


def test_long_chain_collapses_to_its_smallest_node(spark):
    from salesledger.operators import graph

    # Made-up links: record i shares key i with record i + 1, so the group is one long chain.
    n = 300
    pairs = [(i, f"k{i}") for i in range(n - 1)] + [(i + 1, f"k{i}") for i in range(n - 1)] + [(n + 5, "alone")]
    memberships = spark.createDataFrame(pairs, "node bigint, key string")
    labels = {r.node: r.label for r in graph.connected_labels(graph.shared_key_memberships(memberships, "node", "key")).collect()}
    assert labels == {i: 0 for i in range(n)}
