"""Cleaning of the four shop tables.

Each cleaner removes exact duplicate rows (NULLs count as equal) and only then
fills gaps, so two rows that differ only by NULL versus the fill value both
survive. Nothing else changes: no trimming, case folding, range checks or
removal of NULL keys. Deduplication is one hash aggregate over all columns,
with map-side combining before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.sources.tables import BROWSING, CUSTOMERS, PRODUCTS, PURCHASES, conform

MISSING_AGE = -1


def _as_type(df: DataFrame, column: str, kind: T.DataType) -> DataFrame:
    """Coerce text input to `kind`, NULL where it does not parse; typed input is unchanged."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return df.withColumn(column, F.col(column).try_cast(kind))
    return df


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop exact duplicate customers, then fill a missing age with -1."""
    deduped = conform(customers, CUSTOMERS).dropDuplicates()
    return deduped.withColumn("age", F.coalesce(F.col("age"), F.lit(MISSING_AGE)))


def clean_products(products: DataFrame) -> DataFrame:
    """Drop exact duplicate catalog rows, then fill a missing price with 0.00."""
    deduped = conform(products, PRODUCTS).dropDuplicates()
    zero = F.lit(0).cast(T.DecimalType(12, 2))
    return deduped.withColumn("price", F.coalesce(F.col("price"), zero))


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Drop exact duplicate purchase lines, then fill a missing quantity with 0."""
    typed = _as_type(purchases, "purchase_date", T.DateType())
    deduped = conform(typed, PURCHASES).dropDuplicates()
    return deduped.withColumn("quantity", F.coalesce(F.col("quantity"), F.lit(0)))


def clean_browsing(browsing: DataFrame) -> DataFrame:
    """Drop exact duplicate page views; times keep microseconds and no zone."""
    typed = _as_type(browsing, "view_timestamp", T.TimestampNTZType())
    return conform(typed, BROWSING).dropDuplicates()


class CleanTables:
    """The cleaned tables of one `Tables` source, each cleaned once and shared."""

    def __init__(self, tables):
        self.tables = tables
        self._frames: dict[str, DataFrame] = {}

    _CLEANERS = {
        "customers": clean_customers,
        "products": clean_products,
        "purchases": clean_purchases,
        "browsing": clean_browsing,
    }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._CLEANERS[name](self.tables[name])
        return self._frames[name]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def purchases(self) -> DataFrame:
        return self["purchases"]

    @property
    def browsing(self) -> DataFrame:
        return self["browsing"]


# DuckDB SQL over views named customers, products, purchases and browsing: the
# cleaned tables as common table expressions, shared by the reference SQL of
# every query that reads cleaned input.
CLEAN_TABLES_SQL = """
clean_customers AS (
  SELECT customer_id, name, coalesce(age, -1) AS age, city, signup_date
  FROM (SELECT DISTINCT customer_id, name, age, city, signup_date FROM customers)
),
clean_products AS (
  SELECT product_id, product_name, category,
         coalesce(price, CAST(0 AS DECIMAL(12,2))) AS price
  FROM (SELECT DISTINCT product_id, product_name, category, price FROM products)
),
clean_purchases AS (
  SELECT purchase_id, customer_id, product_id, purchase_date, coalesce(quantity, 0) AS quantity
  FROM (SELECT DISTINCT purchase_id, customer_id, product_id, purchase_date, quantity FROM purchases)
),
clean_browsing AS (
  SELECT DISTINCT session_id, customer_id, product_id, view_timestamp FROM browsing
)"""

CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM clean_customers"
CLEAN_PRODUCTS_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM clean_products"
CLEAN_PURCHASES_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM clean_purchases"
CLEAN_BROWSING_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT * FROM clean_browsing"
