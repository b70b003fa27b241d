"""The consistent sales table for reports, and the lines that can't enter it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.text import WHITE_SPACE, text_key
from shoplytics.plans.cleaning import CLEAN_TABLES_SQL
from shoplytics.plans.quality import city_variants
from shoplytics.sources.storage import cut_lineage
from shoplytics.sources.tables import write_parquet

_REQUIRED = ("purchase_id", "customer_id", "product_id", "purchase_date")


def _one_city_per_customer(customers: DataFrame) -> DataFrame:
    """One row for each customer id, with the usual spelling of its city."""
    people = customers.groupBy("customer_id").agg(F.min("city").alias("city"))
    usual = city_variants(customers).select("city_key", "canonical")
    keyed = people.withColumn("city_key", text_key(F.col("city")))
    return keyed.join(usual, "city_key", "left").select("customer_id", F.col("canonical").alias("city"))


def _one_row_per_product(products: DataFrame) -> DataFrame:
    """One row for each product id; category and price come from the same catalog row."""
    picked = products.groupBy("product_id").agg(F.min(F.struct("category", "price")).alias("_row"))
    trimmed = F.lower(F.regexp_replace("_row.category", f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", ""))
    return picked.select(
        "product_id", F.when(trimmed != "", trimmed).alias("category"), F.col("_row.price").alias("unit_price")
    )


def judged_lines(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every cleaned purchase line with its customer's and product's values, and `reason` if it is invalid."""
    people = _one_city_per_customer(customers).withColumn("_person", F.lit(True))
    goods = _one_row_per_product(products).withColumn("_good", F.lit(True))
    reason = F.lit(None).cast("string")
    for column in reversed(_REQUIRED):
        reason = F.when(F.col(column).isNull(), f"no {column}").otherwise(reason)
    reason = (
        F.when(reason.isNotNull(), reason)
        .when(F.col("quantity") == 0, "quantity is 0")
        .when(F.col("_person").isNull(), "unknown customer")
        .when(F.col("_good").isNull(), "unknown product")
    )
    return (
        purchases.join(people, "customer_id", "left")
        .join(goods, "product_id", "left")
        .select(
            *purchases.columns, "city", "category", "unit_price",
            (F.col("unit_price") * F.col("quantity")).cast("double").alias("line_value"), reason.alias("reason"),
        )
    )


def sales_fact_table(
    purchases: DataFrame, customers: DataFrame, products: DataFrame, sales_path: str, invalid_path: str
) -> DataFrame:
    """Write valid purchase lines to `sales_path` and the others, with a reason, to `invalid_path`.

    `purchases` and `products` are cleaned, `customers` is the raw table. Each valid
    line appears once, however many rows its customer or product has, and both tables
    together hold exactly the rows of `purchases`. Returns the sales table.
    """
    judged = cut_lineage(judged_lines(purchases, customers, products), "judged-lines")
    write_parquet(judged.filter("reason is null").drop("reason"), sales_path)
    write_parquet(judged.filter("reason is not null").select(*purchases.columns, "reason"), invalid_path)
    return purchases.sparkSession.read.parquet(sales_path)


# DuckDB SQL: the sales table where every id has a single row; others may take any of theirs.
SALES_FACT_LINES_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT purchase_id, customer_id, product_id, purchase_date, quantity FROM clean_purchases
WHERE purchase_id IS NOT NULL AND purchase_date IS NOT NULL AND quantity <> 0
  AND customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  AND product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)"""
