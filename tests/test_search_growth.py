"""Searches for similar customers must not form many more pairs than they return."""

from __future__ import annotations

import datetime as dt

from shoplytics.plans import recommend
from shoplytics.sources.tables import PURCHASES

DAY = dt.date(2026, 12, 1)


def test_customers_who_share_one_popular_product_are_no_candidates(spark, monkeypatch):
    # Each customer bought one of ten products, one of ten others and one that nobody else has.
    lines = [(c, c, p, DAY, 1) for c in range(100) for p in (c % 10, 10 + c // 10, 100 + c)]
    lines += [(c, c, p, DAY, 1) for c in (200, 201) for p in (300, 301, 302, c)]
    # Two sets too large to be compared by pairs of products.
    lines += [(c, c, p, DAY, 1) for c in (400, 401) for p in (*range(1000, 1090), c)]
    formed = []

    def counted(*args, **kwargs):
        pairs = recommend_pairs(*args, **kwargs)
        formed.append(pairs.select("customer_a", "customer_b").distinct().count())
        return pairs

    recommend_pairs = recommend.pairs_within_groups
    monkeypatch.setattr(recommend, "pairs_within_groups", counted)
    found = recommend.similar_customers(spark.createDataFrame(lines, PURCHASES)).collect()
    assert sorted(map(tuple, found)) == [(200, 201, 3 / 5), (400, 401, 90 / 92)]
    assert formed == [2]


def test_frequent_sets_grow_only_from_frequent_ones(spark, monkeypatch):
    # Six baskets hold 1 to 3, two of them 4 as well; every basket has 20 products that no other one has.
    baskets = [{1, 2, 3} | ({4} if b < 2 else set()) | set(range(100 * b + 100, 100 * b + 120)) for b in range(6)]
    lines = [(b, b, p, DAY, 1) for b, products in enumerate(baskets) for p in products]
    formed = []

    def counted(*args, **kwargs):
        pairs = recommend_pairs(*args, **kwargs)
        formed.append(pairs.count())
        return pairs

    recommend_pairs = recommend.pairs_within_groups
    monkeypatch.setattr(recommend, "pairs_within_groups", counted)
    found = recommend.frequent_itemsets(spark.createDataFrame(lines, PURCHASES), min_count=5).collect()
    want = [[1], [1, 2], [1, 2, 3], [1, 3], [2], [2, 3], [3]]
    assert sorted((r["items"], r["size"], r["basket_count"]) for r in found) == [(s, len(s), 6) for s in want]
    assert formed == [18, 6, 0]
