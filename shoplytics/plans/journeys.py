"""How buyers came to their baskets: the page views of the days before each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.plans.cleaning import CLEAN_TABLES_SQL
from shoplytics.plans.sales import sold_lines

_BASKET = ["purchase_id", "customer_id", "purchase_date"]


def _with_days(rows: DataFrame, days_before: int) -> DataFrame:
    """Each row once for its `purchase_date` and each of the days before, as `day`."""
    first = F.date_sub("purchase_date", days_before)
    return rows.withColumn("day", F.explode(F.sequence(first, F.col("purchase_date"))))


def purchase_journeys(purchases: DataFrame, browsing: DataFrame, days_before: int = 7) -> DataFrame:
    """Per basket, its buyer's views from `days_before` days before the purchase through its date.

    Views are summed per customer, day, session and product first. Purchases then
    meet them by customer and day, so no customer's whole history is compared with
    all of their baskets, and a busy customer is spread over as many tasks as days.
    """
    lines = sold_lines(purchases).dropna(subset=_BASKET)
    viewed = (
        browsing.filter("customer_id is not null and view_timestamp is not null")
        .withColumn("day", F.to_date("view_timestamp"))
        # Dealt as the join with the baskets needs them, so that they move only once.
        .repartition("customer_id", "day")
        .groupBy("customer_id", "day", "session_id", "product_id")
        .agg(F.count("*").alias("n"), F.min("view_timestamp").alias("first"), F.max("view_timestamp").alias("last"))
    )
    # Baskets of one customer and date share their views.
    visits = (
        _with_days(lines.select("customer_id", "purchase_date").distinct(), days_before)
        .join(viewed, ["customer_id", "day"])
        .groupBy("customer_id", "purchase_date")
        .agg(
            F.sum("n").alias("views"), F.count_distinct("session_id").alias("sessions"),
            F.min("first").alias("first_view"), F.max("last").alias("last_view"),
        )
    )
    items = lines.filter("product_id is not null").select(*_BASKET, "product_id").distinct()
    # A customer's views of one product are few: bought products needn't be copied for each day.
    seen = (
        items.join(viewed.select("customer_id", "day", "product_id").distinct(), ["customer_id", "product_id"])
        .filter(F.col("day").between(F.date_sub("purchase_date", days_before), F.col("purchase_date")))
        .groupBy(*_BASKET)
        .agg(F.count_distinct("product_id").alias("products_viewed"))
    )
    baskets = lines.groupBy(*_BASKET).agg(F.count_distinct("product_id").alias("products"))
    joined = baskets.join(seen, _BASKET, "left").join(visits, ["customer_id", "purchase_date"], "left")
    return joined.select(
        *_BASKET, "products",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("products_viewed", "views", "sessions")],
        "first_view", "last_view",
    )


PURCHASE_JOURNEYS_SQL = f"""WITH {CLEAN_TABLES_SQL},
lines AS (
  SELECT * FROM clean_purchases
  WHERE quantity > 0 AND purchase_id IS NOT NULL AND customer_id IS NOT NULL AND purchase_date IS NOT NULL
),
baskets AS (
  SELECT purchase_id, customer_id, purchase_date, count(DISTINCT product_id) AS products,
         list(DISTINCT product_id) AS items
  FROM lines GROUP BY 1, 2, 3
),
before AS (
  SELECT b.purchase_id, b.customer_id, b.purchase_date,
         count(DISTINCT v.product_id) FILTER (WHERE list_contains(b.items, v.product_id)) AS products_viewed,
         count(*) AS views, count(DISTINCT v.session_id) AS sessions,
         min(v.view_timestamp) AS first_view, max(v.view_timestamp) AS last_view
  FROM baskets b JOIN clean_browsing v ON b.customer_id = v.customer_id
   AND CAST(v.view_timestamp AS DATE) BETWEEN b.purchase_date - 7 AND b.purchase_date
  GROUP BY 1, 2, 3
)
SELECT purchase_id, customer_id, purchase_date, products, coalesce(products_viewed, 0) AS products_viewed,
       coalesce(views, 0) AS views, coalesce(sessions, 0) AS sessions, first_view, last_view
FROM baskets LEFT JOIN before USING (purchase_id, customer_id, purchase_date)"""
