"""Offer lists, the recommenders' backtest and the repeat-purchase model."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import duckdb
import numpy as np
import pytest

from shoplytics import queries
from shoplytics.plans import customer_value, offers, recommend
from shoplytics.plans.cleaning import clean_products, clean_purchases
from shoplytics.sources.tables import Tables

from compare import assert_same_bag, duck_rows

CUTOFF = dt.date(2026, 12, 1)


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_offers_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(queries.customer_offers(spark, data_dir), data_dir, offers.CUSTOMER_OFFERS_SQL)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_ranked_basket_recommendations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    top = queries.basket_recommendations_top(spark, data_dir)
    ranked = top.select("customer_id", "recommended_product", "pair_count", "rank")
    assert_same_bag(ranked, data_dir, recommend.BASKET_RECOMMENDATIONS_TOP_PAIRS_SQL)
    # Name and category come from one catalog row, or are null where there is none.
    catalog = clean_products(Tables(spark, data_dir).products)
    rows = {(r.product_id, r.product_name, r.category) for r in catalog.collect()}
    known = {r[0] for r in rows}
    for r in top.collect():
        named = (r.recommended_product, r.product_name, r.category)
        assert named in rows if r.recommended_product in known else named[1:] == (None, None)


def test_backtest_matches_plain_lists(spark, sf_tiny, tmp_path):
    """Recommenders run in SQL over tables that hold nothing after the cut."""
    con = duckdb.connect()
    for name, day in (("purchases", "purchase_date"), ("browsing", "view_timestamp"), ("products", None), ("customers", None), ("drop_lines", None)):
        seen = f"WHERE CAST({day} AS DATE) <= DATE '{CUTOFF}'" if day else ""
        con.execute(f"COPY (SELECT * FROM '{sf_tiny}/{name}.parquet' {seen}) TO '{tmp_path}/{name}.parquet'")
    bought = duck_rows(sf_tiny, f"""SELECT DISTINCT customer_id, product_id FROM purchases
        WHERE quantity > 0 AND purchase_date > DATE '{CUTOFF}' AND customer_id IS NOT NULL AND product_id IS NOT NULL""")[1]
    owned = set(duck_rows(str(tmp_path), recommend.OWNED_PRODUCTS_SQL)[1])
    tests = {t for t in bought if t not in owned}
    tested = {c for c, _ in tests}
    ranked = {
        "basket": f"SELECT customer_id, recommended_product, max(pair_count) FROM ({recommend.BASKET_RECOMMENDATIONS_SQL}) GROUP BY ALL",
        "browsing": f"SELECT customer_id, product_id, max(times_bought) FROM ({recommend.BROWSING_RECOMMENDATIONS_SQL}) GROUP BY ALL",
    }
    scored = {name: [r for r in duck_rows(str(tmp_path), sql)[1] if r[0] in tested] for name, sql in ranked.items()}
    units = duck_rows(str(tmp_path), """SELECT product_id, sum(quantity) FROM (SELECT DISTINCT * FROM purchases)
        WHERE quantity > 0 AND product_id IS NOT NULL GROUP BY 1""")[1]
    scored["bestseller"] = [(c, p, n) for c in tested for p, n in units if (c, p) not in owned]
    want = {}
    for name, rows in scored.items():
        lists = {}
        for c, p, n in sorted(rows, key=lambda r: (r[0], -r[2], r[1])):
            lists.setdefault(c, []).append(p)
        listed = {(c, p) for c, products in lists.items() for p in products[:10]}
        hits = listed & tests
        rate = len({c for c, _ in hits}) / len(tested)
        want[name] = (len(tested), len(lists), len(hits), rate, len({p for _, p in listed}))
    got = {r[0]: tuple(r)[1:] for r in queries.recommender_backtest(spark, sf_tiny).collect()}
    assert got == want


def test_backtest_without_later_purchases(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    found = offers.recommender_backtest(t.purchases, clean_products(t.products), t.browsing, dt.date(2030, 1, 1)).collect()
    assert {tuple(r) for r in found} == {(name, 0, 0, 0, None, 0) for name in offers.SOURCES}


def test_chances_of_all_histories_sum_to_one():
    weeks = 7
    histories = [(len(c), max(c, default=0)) for k in range(weeks + 1) for c in combinations(range(1, weeks + 1), k)]
    active, last = np.array(histories).T
    model = customer_value.RepeatPurchases(np.array([0.7, 2.0, 0.6, 5.0]), weeks)
    assert model.likelihood(active, last, np.full(len(active), weeks)).sum() == pytest.approx(1)


def test_fit_finds_the_parameters_of_simulated_customers():
    rng, weeks, n = np.random.default_rng(1), 40, 40_000
    buys, leaves = rng.beta(1.2, 4.0, n), rng.beta(0.8, 12.0, n)
    alive = np.cumsum(rng.random((n, weeks)) < leaves[:, None], axis=1) == 0
    active = alive & (rng.random((n, weeks)) < buys[:, None])
    last = np.where(active.any(axis=1), weeks - active[:, ::-1].argmax(axis=1), 0)
    rows, counts = np.unique(np.column_stack([active.sum(axis=1), last, np.full(n, weeks)]), axis=0, return_counts=True)
    a, b, c, d = customer_value.fit(np.column_stack([rows, counts]))
    assert a / (a + b) == pytest.approx(1.2 / 5.2, rel=0.05)
    assert c / (c + d) == pytest.approx(0.8 / 12.8, rel=0.15)


def test_predictions_find_the_best_customers(spark, sf_small):
    """Against the revenue of the following days, which the model doesn't see."""
    as_of = dt.date(2026, 10, 2)
    predicted = {r.customer_id: r.predicted_revenue for r in queries.future_customer_value(spark, sf_small).collect()}
    t = Tables(spark, sf_small)
    value = f"""WITH l AS (SELECT DISTINCT * FROM purchases), p AS (SELECT DISTINCT * FROM products)
        SELECT customer_id, coalesce(sum(price * quantity) FILTER (purchase_date <= DATE '{as_of}'), 0)::DOUBLE,
               coalesce(sum(price * quantity) FILTER (purchase_date > DATE '{as_of}'), 0)::DOUBLE,
               count(*) FILTER (purchase_date <= DATE '{as_of}')
        FROM l JOIN p USING (product_id) WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY customer_id"""
    rows = {c: (old, new) for c, old, new, seen in duck_rows(sf_small, value)[1] if seen}
    assert set(predicted) == set(rows) and min(predicted.values()) >= 0
    top = -(-len(rows) // 10)

    def brings(score):
        return sum(rows[c][1] for c in sorted(rows, key=lambda c: (-score(c), c))[:top])

    assert brings(predicted.get) >= 0.9 * brings(lambda c: rows[c][0])
    actual = sum(new for _, new in rows.values())
    assert actual / 2 <= sum(predicted.values()) <= actual * 2
    past = clean_purchases(t.purchases.filter(t.purchases.purchase_date <= as_of))
    only_past = customer_value.future_customer_value(past, clean_products(t.products), as_of)
    assert {r[0]: pytest.approx(r[1]) for r in only_past.collect()} == predicted
