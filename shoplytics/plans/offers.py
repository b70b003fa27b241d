"""Offer lists filled from three recommenders in turn, and how well each does on later purchases.

Each recommender ranks products that a customer doesn't own: those bought together
with owned ones (`basket`), those sold in categories the customer viewed (`browsing`),
and those sold most (`bestseller`). None of them forms customers × products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.ranking import top_k_per_group
from shoplytics.plans import cleaning, recommend
from shoplytics.plans.sales import sold_lines
from shoplytics.sources.storage import cut_lineage

SOURCES = ("basket", "browsing", "bestseller")


def _top_basket(purchases: DataFrame, customers: DataFrame, offered: DataFrame | None, top_n: int) -> DataFrame:
    best = recommend.best_unowned_related(purchases).join(customers, "customer_id", "left_semi")
    best = best.withColumnRenamed("recommended_product", "product_id")
    if offered is not None:
        best = best.join(offered, "product_id", "left_semi")
    return top_k_per_group(best, ["customer_id"], [F.desc("pair_count"), F.col("product_id")], top_n)


def _top_browsing(
    purchases: DataFrame, products: DataFrame, browsing: DataFrame, customers: DataFrame, top_n: int
) -> DataFrame:
    # A product under several names or categories counts with its highest number.
    popular = recommend.category_popularity(purchases, products).groupBy("category", "product_id").agg(
        F.max("times_bought").alias("times_bought"), F.lit(None).cast("string").alias("product_name")
    )
    browsed = recommend.browsed_categories(browsing.join(customers, "customer_id", "left_semi"), products)
    found = recommend.top_unbought(browsed, popular, recommend.bought_pairs(purchases, products), top_n)
    best = found.groupBy("customer_id", "product_id").agg(F.max("times_bought").alias("times_bought"))
    return top_k_per_group(best, ["customer_id"], [F.desc("times_bought"), F.col("product_id")], top_n)


def _top_bestsellers(purchases: DataFrame, customers: DataFrame, offered: DataFrame | None, top_n: int) -> DataFrame:
    sold = sold_lines(purchases).filter("product_id is not null").groupBy("product_id").agg(
        F.sum("quantity").alias("times_bought")
    )
    if offered is not None:
        sold = sold.join(offered, "product_id", "left_semi")
    everything = F.lit("all").alias("category")
    popular = sold.select("*", everything, F.lit(None).cast("string").alias("product_name"))
    owned = recommend.owned_products(purchases)
    return recommend.top_unbought(customers.select("customer_id", everything), popular, owned, top_n)


def ranked_sources(
    purchases: DataFrame,
    products: DataFrame,
    browsing: DataFrame,
    customers: DataFrame,
    top_n: int,
    catalog_only: bool,
) -> DataFrame:
    """The first `top_n` products of each recommender for each of `customers` (distinct `customer_id`).

    Returns customer_id, source, rank and product_id. With `catalog_only`, products
    missing from `products` are passed over.
    """
    offered = products.select("product_id").distinct() if catalog_only else None
    ranked = (
        _top_basket(purchases, customers, offered, top_n),
        _top_browsing(purchases, products, browsing, customers, top_n),
        _top_bestsellers(purchases, customers, offered, top_n),
    )
    basket, viewed, sold = (
        rows.select("customer_id", F.lit(name).alias("source"), F.col("rank").cast("int").alias("rank"), "product_id")
        for name, rows in zip(SOURCES, ranked, strict=True)
    )
    return basket.unionByName(viewed).unionByName(sold)


def customer_offers(
    customers: DataFrame, products: DataFrame, purchases: DataFrame, browsing: DataFrame, size: int = 10
) -> DataFrame:
    """`size` unowned catalog products for every customer, taken from the recommenders in turn.

    `size` products of each source are enough: those that an earlier source has
    listed already are replaced by as many others.
    """
    people = customers.select("customer_id").dropna().distinct()
    ranked = ranked_sources(purchases, products, browsing, people, size, catalog_only=True)
    turn = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    first = ranked.groupBy("customer_id", "product_id").agg(F.min(F.struct(turn.alias("turn"), "rank", "source")).alias("_place"))
    offers = top_k_per_group(first, ["customer_id"], [F.col("_place")], size)
    return offers.select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "_place.source")


def recommender_backtest(
    purchases: DataFrame, products: DataFrame, browsing: DataFrame, cutoff: dt.date, top_n: int = 10
) -> DataFrame:
    """How often each recommender's first `top_n` products are bought after `cutoff`.

    Takes the raw tables. Recommenders see only rows dated up to `cutoff`; products
    that a customer then buys for the first time are the tests. One row for each
    recommender: customers with a test, those served with a list, tests hit, the share
    of customers with a hit, and how many products are listed at all.
    """
    seen = cleaning.clean_purchases(purchases.filter(F.col("purchase_date") <= F.lit(cutoff)))
    viewed = cleaning.clean_browsing(browsing.filter(F.to_date("view_timestamp") <= F.lit(cutoff)))
    later = sold_lines(cleaning.clean_purchases(purchases.filter(F.col("purchase_date") > F.lit(cutoff))))
    pair = ["customer_id", "product_id"]
    tests = cut_lineage(
        later.dropna(subset=pair).select(pair).distinct().join(recommend.owned_products(seen), pair, "left_anti"), "tests"
    )
    tested = tests.select("customer_id").distinct()
    listed = ranked_sources(seen, products, viewed, tested, top_n, catalog_only=False)
    hits = listed.join(tests.withColumn("_hit", F.lit(True)), pair, "left")
    hit_customer = F.when(F.col("_hit"), F.col("customer_id"))
    measured = hits.groupBy(F.col("source").alias("recommender")).agg(
        F.count_distinct("customer_id").alias("served"), F.count("_hit").alias("hits"),
        F.count_distinct(hit_customer).alias("_lucky"), F.count_distinct("product_id").alias("products"),
    )
    customers = F.lit(tested.count()).cast("long")
    names = purchases.sparkSession.createDataFrame([(name,) for name in SOURCES], "recommender string")
    return names.join(measured, "recommender", "left").select(
        "recommender", customers.alias("customers"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("served", "hits")],
        F.when(customers > 0, F.coalesce("_lucky", F.lit(0)) / customers).alias("hit_rate"),
        F.coalesce("products", F.lit(0)).cast("long").alias("products"),
    )


# DuckDB SQL, with the tables that recommenders see as views of their own: `customers`,
# `products`, `purchases` and `browsing`. Uses the reference SQL of the recommenders.
_UNITS_SQL = """
units AS (
  SELECT product_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM purchases)
  WHERE quantity > 0 AND product_id IS NOT NULL GROUP BY product_id
)"""

CUSTOMER_OFFERS_SQL = f"""
WITH {_UNITS_SQL.strip()},
offered AS (
  SELECT customer_id, recommended_product AS product_id, 1 AS turn, 'basket' AS source, max(pair_count) AS n
  FROM ({recommend.BASKET_RECOMMENDATIONS_SQL}) GROUP BY ALL
  UNION ALL
  SELECT customer_id, product_id, 2, 'browsing', max(times_bought)
  FROM ({recommend.BROWSING_RECOMMENDATIONS_SQL}) GROUP BY ALL
  UNION ALL
  SELECT c.customer_id, u.product_id, 3, 'bestseller', u.units
  FROM (SELECT DISTINCT customer_id FROM customers) c, units u
  WHERE NOT EXISTS (SELECT 1 FROM purchases o WHERE o.customer_id = c.customer_id AND o.product_id = u.product_id)
),
first_offer AS (
  SELECT customer_id, product_id, min((turn, -n, source)) AS place FROM offered
  WHERE customer_id IN (SELECT customer_id FROM customers) AND product_id IN (SELECT product_id FROM products)
  GROUP BY customer_id, product_id
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, place[3] AS source FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY place, product_id) AS rank FROM first_offer
) WHERE rank <= 10"""
