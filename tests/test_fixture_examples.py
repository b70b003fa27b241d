"""Hand-worked examples on a small made-up shop with duplicates, NULLs, a return,
an unknown product (99), an unsold product (50), a non-buyer (7), bracket and
date bounds, and ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplytics.plans import cleaning, customers, recommend, sales, views
from shoplytics.sources.tables import BROWSING, CUSTOMERS, PRODUCTS, PURCHASES

SIGNUP = dt.date(2024, 1, 1)
BOUGHT = dt.date(2024, 1, 10)


@pytest.fixture(scope="module")
def shop(spark):
    cust = [
        (1, "a", 18, "X"), (1, "a", 18, "X"), (2, "b", 25, "X"), (3, "c", 26, "X"),
        (4, "d", 50, "Y"), (5, "e", 51, "Y"), (6, "f", None, None), (7, "g", 35, "Y"),
    ]
    prod = [
        (10, "p10", "c1", "10.00"), (20, "p20", "c1", "20.00"), (30, "p30", "c2", "5.50"),
        (40, "p40", "c2", None), (50, "p50", "c1", "1.00"),
    ]
    lines = [
        (1, 1, 10, 2), (1, 1, 20, 1), (1, 1, 20, 1), (2, 2, 10, 1), (2, 2, 20, 1), (2, 2, 30, 2),
        (3, 3, 10, 1), (3, 3, 30, None), (4, 4, 40, 4), (5, 5, 20, 2), (5, 5, 99, 1),
        (6, 6, 30, 2), (6, 6, 10, -1),
    ]
    seen = [
        (1, 1, 30, "2024-01-14 23:59:59"), (2, 1, 30, "2024-01-08 00:00:00"),
        (3, 2, 30, "2024-01-07 23:59:59"), (4, 4, 10, "2024-01-01 00:00:00"),
        (5, 7, 20, "2024-01-10 12:00:00"), (6, 3, 40, "2023-12-31 23:59:59"),
        (7, 5, 99, "2024-01-09 08:00:00"), (8, 5, 10, "2024-01-15 00:00:00"),
    ]
    c = spark.createDataFrame([(i, n, a, city, SIGNUP) for i, n, a, city in cust], CUSTOMERS)
    p = spark.createDataFrame(
        [(i, n, k, Decimal(v) if v else None) for i, n, k, v in prod], PRODUCTS
    )
    u = spark.createDataFrame([(b, c_, p_, BOUGHT, q) for b, c_, p_, q in lines], PURCHASES)
    b = spark.createDataFrame(
        [(s, c_, p_, dt.datetime.fromisoformat(t)) for s, c_, p_, t in seen], BROWSING
    )
    return (
        cleaning.clean_customers(c),
        cleaning.clean_products(p),
        cleaning.clean_purchases(u),
        cleaning.clean_browsing(b),
    )


def _text(row):
    return tuple("" if v is None else str(v) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_text)


def test_counts(shop):
    c, p, u, b = shop
    assert u.count() == 12
    assert sales.valued_lines(u, p).count() == 9
    assert recommend.owned_products(u).count() == 12


def test_segments(shop):
    c, p, u, b = shop
    got = rows(
        customers.segment_metrics(c, u, p),
        "city", "age_bracket", "avg_purchase_value", "total_quantity", "num_customers", "num_purchases",
    )
    want = [
        ("X", "18-25", 16.2, 7, 2, 2), ("X", "26-35", 10.0, 1, 1, 1), ("Y", "36-50", 0.0, 4, 1, 1),
        ("Y", "unclassified", 40.0, 2, 1, 1), (None, "unclassified", 11.0, 2, 1, 1),
    ]
    assert sorted(got, key=_text) == sorted(want, key=_text)


def test_best_sellers(shop):
    c, p, u, b = shop
    top = sales.top_products(u, p, top_n=2).collect()
    assert [(r["product_id"], r["total_sold"]) for r in top] == [(10, 4), (20, 4)]
    per_cat = rows(sales.top_products_by_category(u, p, top_n=1), "category", "product_id")
    assert per_cat == [("c1", 10), ("c2", 30)]


def test_trend(shop):
    c, p, u, b = shop
    got = views.trending_products(b, p, as_of="2024-01-14", days=7).collect()
    assert [
        (r["product_id"], r["views_recent"], r["views_past"], r["view_difference"], r["growth_rate"])
        for r in got
    ] == [(20, 1, 0, 1, None), (30, 2, 1, 1, 1.0), (99, 1, 0, 1, None), (10, 0, 1, -1, -1.0)]


def test_lifetime_value_and_ranks(shop):
    c, p, u, b = shop
    ranked = rows(customers.lifetime_value_rank(u, p, c), "customer_id", "revenue_generated", "clv_rank")
    assert ranked == [(1, 40.0, 2), (2, 41.0, 1), (3, 10.0, 5), (4, 0.0, 6), (5, 40.0, 2), (6, 11.0, 4)]
    assert rows(customers.top_value_customers(u, p, c, percent=5), "customer_id") == [(2,)]
    assert rows(customers.top_value_customers(u, p, c, percent=30), "customer_id") == [(1,), (2,), (5,)]


def test_pairs_and_basket_recommendations(shop):
    c, p, u, b = shop
    assert rows(recommend.pair_counts(u), "prod_a", "prod_b", "pair_count") == [
        (10, 20, 2), (10, 30, 1), (20, 30, 1), (20, 99, 1)
    ]
    assert rows(
        recommend.related_products(u, top_k=5), "base_product", "recommended_product", "pair_count", "rank"
    ) == [
        (10, 20, 2, 1), (10, 30, 1, 2), (20, 10, 2, 1), (20, 30, 1, 2), (20, 99, 1, 3),
        (30, 10, 1, 1), (30, 20, 1, 2), (99, 20, 1, 1),
    ]
    assert rows(
        recommend.basket_recommendations(u, p), "customer_id", "recommended_product", "pair_count"
    ) == [
        (1, 30, 1), (1, 30, 1), (1, 99, 1), (2, 99, 1), (3, 20, 1), (3, 20, 2),
        (5, 10, 2), (5, 30, 1), (6, 20, 1), (6, 20, 2),
    ]


def test_browsing_recommendations(shop):
    c, p, u, b = shop
    assert rows(recommend.browsed_categories(b, p), "customer_id", "category") == [
        (1, "c2"), (2, "c2"), (3, "c2"), (4, "c1"), (5, "c1"), (7, "c1")
    ]
    assert rows(recommend.category_popularity(u, p), "category", "product_id", "times_bought") == [
        ("c1", 10, 4), ("c1", 20, 3), ("c2", 30, 3), ("c2", 40, 1)
    ]
    full = recommend.browsing_recommendations(b, p, u)
    assert rows(full, "customer_id", "product_id", "times_bought") == [
        (1, 30, 3), (1, 40, 1), (2, 40, 1), (3, 40, 1), (4, 10, 4), (4, 20, 3),
        (5, 10, 4), (7, 10, 4), (7, 20, 3),
    ]
    assert rows(recommend.new_category_recommendations(b, p, u), "customer_id", "product_id") == [
        (1, 30), (1, 40), (4, 10), (4, 20), (7, 10), (7, 20)
    ]
    top1 = recommend.browsing_recommendations_top(b, p, u, top_n=1)
    assert rows(top1, "customer_id", "product_id", "rank") == [
        (1, 30, 1), (2, 40, 1), (3, 40, 1), (4, 10, 1), (5, 10, 1), (7, 10, 1)
    ]


def test_capped_equals_uncapped_ranked(shop):
    c, p, u, b = shop
    from pyspark.sql import Window

    full = recommend.browsing_recommendations(b, p, u)
    w = Window.partitionBy("customer_id", "category").orderBy(
        F.col("times_bought").desc(), "product_id", F.col("product_name").asc_nulls_first()
    )
    ref = full.withColumn("rank", F.row_number().over(w)).filter("rank <= 1")
    got = recommend.browsing_recommendations_top(b, p, u, top_n=1)
    assert rows(got, "customer_id", "product_id", "rank") == rows(ref, "customer_id", "product_id", "rank")
