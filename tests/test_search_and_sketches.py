"""Queries without exact SQL answers, checked against brute force or their bounds:
frequent itemsets, similar customers, sketches and the stratified sample."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

from shoplytics import queries
from shoplytics.plans import sales

from compare import duck_rows

BASKETS_SQL = """
WITH c AS (SELECT DISTINCT * FROM purchases)
SELECT DISTINCT purchase_id, product_id FROM c
WHERE coalesce(quantity, 0) > 0 AND purchase_id IS NOT NULL AND product_id IS NOT NULL"""


def _baskets(data_dir):
    baskets = defaultdict(set)
    for b, p in duck_rows(data_dir, BASKETS_SQL)[1]:
        baskets[b].add(p)
    return baskets


def test_frequent_itemsets_match_levelwise_search(spark, sf_small):
    baskets = _baskets(sf_small)
    min_count = 20
    expected = {}
    level = Counter(p for items in baskets.values() for p in items)
    current = {frozenset([p]): n for p, n in level.items() if n >= min_count}
    size = 1
    while current:
        expected.update(current)
        size += 1
        frequent_items = sorted({p for s in current for p in s})
        counts = Counter()
        for items in baskets.values():
            kept = sorted(items.intersection(frequent_items))
            for combo in combinations(kept, size):
                if all(frozenset(sub) in current for sub in combinations(combo, size - 1)):
                    counts[frozenset(combo)] += 1
        current = {s: n for s, n in counts.items() if n >= min_count}
    got = {
        frozenset(r["items"]): (r["basket_count"], r["size"], list(r["items"]))
        for r in queries.frequent_itemsets(spark, sf_small).collect()
    }
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(v[1] == len(k) and v[2] == sorted(k) for k, v in got.items())


def test_similar_customers_are_exact(spark, sf_small):
    owned = defaultdict(set)
    sql = """
    SELECT DISTINCT customer_id, product_id FROM purchases
    WHERE coalesce(quantity, 0) > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL"""
    for c, p in duck_rows(sf_small, sql)[1]:
        owned[c].add(p)
    people = sorted(c for c, s in owned.items() if len(s) >= 3)
    by_product = defaultdict(list)
    for c in people:
        for p in owned[c]:
            by_product[p].append(c)
    expected = {}
    for a, b in {pair for cs in by_product.values() for pair in combinations(sorted(cs), 2)}:
        j = len(owned[a] & owned[b]) / len(owned[a] | owned[b])
        if j >= 0.5:
            expected[(a, b)] = j
    got = {
        (r["customer_a"], r["customer_b"]): r["jaccard"]
        for r in queries.similar_customers(spark, sf_small).collect()
    }
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_distinct_viewer_estimates_within_bounds(spark, sf_small):
    sql = """
    SELECT product_id, count(DISTINCT customer_id) FROM browsing
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""
    exact = dict(duck_rows(sf_small, sql)[1])
    got = {r[0]: r[1] for r in queries.approx_distinct_viewers(spark, sf_small).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[p] - e) <= 0.05 * e for p, e in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(got[p] - e) <= 0.15 * e + 1 for p, e in exact.items())


def test_heavy_hitters_within_bounds(spark, sf_small):
    sql = "SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM browsing) " \
          "WHERE product_id IS NOT NULL GROUP BY 1"
    exact = dict(duck_rows(sf_small, sql)[1])
    total = sum(exact.values())
    got = {r[0]: r[1] for r in queries.approx_top_viewed_products(spark, sf_small).collect()}
    assert len(got) <= 100
    assert all(p in got for p, n in exact.items() if n >= 0.01 * total)
    assert all(exact[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)


def test_basket_value_quantiles_within_one_percent(spark, sf_small):
    sql = """
    WITH cp AS (SELECT DISTINCT * FROM products),
         p AS (SELECT product_id, coalesce(price, 0) AS price FROM cp),
         l AS (SELECT DISTINCT * FROM purchases)
    SELECT l.purchase_id, sum(p.price * l.quantity) FROM l JOIN p USING (product_id)
    WHERE l.quantity > 0 AND l.purchase_id IS NOT NULL GROUP BY 1"""
    values = sorted(float(v) for _, v in duck_rows(sf_small, sql)[1])
    n = len(values)
    for row in queries.approx_basket_value_quantiles(spark, sf_small).collect():
        q, v = row["quantile"], row["value"]
        assert v in values
        below = sum(x < v for x in values)
        at_most = sum(x <= v for x in values)
        assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_stratified_sample_bounds(spark, sf_small):
    sql = """
    SELECT purchase_id, date_trunc('month', min(purchase_date)) FROM (SELECT DISTINCT * FROM purchases)
    WHERE purchase_id IS NOT NULL GROUP BY 1"""
    stratum = dict(duck_rows(sf_small, sql)[1])
    sample = queries.stratified_basket_sample(spark, sf_small)
    chosen = {r[0] for r in sample.select("purchase_id").distinct().collect()}
    sizes = Counter(stratum.values())
    picked = Counter(stratum[b] for b in chosen)
    for s, n in sizes.items():
        assert abs(picked[s] - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1
    # Whole baskets: every clean line of a chosen basket is in the sample.
    lines = duck_rows(sf_small, "SELECT purchase_id, count(*) FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1")[1]
    per_basket = dict(lines)
    got_lines = Counter(r[0] for r in sample.select("purchase_id").collect())
    assert all(got_lines[b] == per_basket[b] for b in chosen)
    again = {r[0] for r in queries.stratified_basket_sample(spark, sf_small).select("purchase_id").distinct().collect()}
    assert again == chosen


def test_stratified_sample_takes_the_exact_share_of_a_large_month(spark):
    lines = spark.range(400_000).selectExpr(
        "id AS purchase_id", "id AS customer_id", "id AS product_id", "DATE'2026-01-05' AS purchase_date", "1 AS quantity"
    )
    assert sales.stratified_basket_sample(lines).count() == 40_000
