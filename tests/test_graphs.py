"""Graph results against brute force: dense power iteration and union-find."""

from __future__ import annotations

import numpy as np

from shoplytics import queries
from shoplytics.plans import recommend

from compare import duck_rows


def _pairs(data_dir):
    return duck_rows(data_dir, recommend.PAIR_COUNTS_SQL)[1]


def test_pagerank_matches_dense_solution(spark, sf_small):
    pairs = _pairs(sf_small)
    ids = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in pairs:
        w[index[a], index[b]] += c
        w[index[b], index[a]] += c
    transition = w / w.sum(axis=1, keepdims=True)
    # Solve r = (1 - d)/N + d * P^T r exactly.
    d = 0.85
    r = np.linalg.solve(np.eye(n) - d * transition.T, np.full(n, (1 - d) / n))
    got = {row["product_id"]: row["pagerank"] for row in queries.co_purchase_pagerank(spark, sf_small).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v, i in index.items():
        assert abs(got[v] - r[i]) <= 1e-4 * r[i]


def test_components_match_union_find(spark, odd_dir):
    pairs = _pairs(odd_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {
        r["product_id"]: (r["component_id"], r["component_size"])
        for r in queries.co_purchase_components(spark, odd_dir).collect()
    }
    assert got == expected
