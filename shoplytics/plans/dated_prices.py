"""Sales valued at the price that was in force on their date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.pairs import spread_join
from shoplytics.plans.landing import LOADED_PURCHASES_SQL
from shoplytics.plans.sales import sold_lines
from shoplytics.sources.landed import file_date


def price_changes(parsed_products: DataFrame) -> DataFrame:
    """The last price that each day's files give a product: (product_id, price_from, price)."""
    known = parsed_products.filter("product_id is not null and price is not null")
    dated = known.withColumn("price_from", file_date(F.col("file_name"))).filter("price_from is not null")
    last = F.max_by("price", F.struct("file_name", "line_no"))
    return dated.groupBy("product_id", "price_from").agg(last.alias("price"))


def sales_at_dated_prices(purchases: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Each sold line with the latest price change of its product up to its date.

    A line before its product's first change takes the catalog price, once for each
    catalog row, and drops out without one. A later change never alters it.

    A product has at most one change a day, so its whole price history is one row.
    Lines meet that row in a join that spreads a best seller over many tasks.
    """
    dated = F.struct("price_from", F.col("price").alias("unit_price"))
    undated = F.struct(F.lit(None).cast("date").alias("price_from"), F.col("price").alias("unit_price"))
    history = changes.groupBy("product_id").agg(F.collect_list(dated).alias("_changes"))
    listed = products.groupBy("product_id").agg(F.collect_list(undated).alias("_listed"))
    prices = history.join(listed, "product_id", "full")
    lines = sold_lines(purchases).filter("product_id is not null and purchase_date is not null")
    priced = spread_join(lines, prices, ["product_id"], spread_col="purchase_id")
    latest = F.array_max(F.filter("_changes", lambda c: c["price_from"] <= F.col("purchase_date")))
    return priced.select(
        *purchases.columns, F.inline(F.when(latest.isNotNull(), F.array(latest)).otherwise(F.col("_listed")))
    ).withColumn("purchase_value", (F.col("unit_price") * F.col("quantity")).cast("double"))


# DuckDB SQL over purchases, products, customers and drop_lines.
SALES_AT_DATED_PRICES_SQL = f"""{LOADED_PURCHASES_SQL},
changes AS (
  SELECT product_id, price_from, arg_max(price, (file_name, line_no)) AS price
  FROM (SELECT *, TRY_CAST(regexp_extract(file_name, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)
               AS price_from FROM parsed_products)
  WHERE product_id IS NOT NULL AND price IS NOT NULL AND price_from IS NOT NULL
  GROUP BY product_id, price_from
),
sold AS (
  SELECT l.*, c.price_from, c.price FROM lp l ASOF LEFT JOIN changes c
  ON l.product_id = c.product_id AND l.purchase_date >= c.price_from
  WHERE l.quantity > 0 AND l.product_id IS NOT NULL AND l.purchase_date IS NOT NULL
)
SELECT purchase_id, customer_id, product_id, purchase_date, quantity, price_from, price AS unit_price,
       CAST(price * quantity AS DOUBLE) AS purchase_value
FROM sold WHERE price_from IS NOT NULL
UNION ALL
SELECT s.purchase_id, s.customer_id, s.product_id, s.purchase_date, s.quantity, NULL, p.price,
       CAST(p.price * s.quantity AS DOUBLE)
FROM sold s JOIN cp p ON s.product_id = p.product_id WHERE s.price_from IS NULL"""
