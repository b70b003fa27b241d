"""Data-quality reports: conflicting records, orphan references, column
profiles, duplicate rows, plausibility rules, and look-alike customers and
city spellings.

Reports over raw tables read them as they are, without cleaning. Every report
is a handful of aggregates; wide per-table statistics are computed in one pass
per table and reshaped with `inline` rather than scanned once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.text import text_key
from shoplytics.operators.pairs import pairs_within_groups
from shoplytics.plans.cleaning import CLEAN_TABLES_SQL


def conflicting_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids with two or more cleaned rows: rows, distinct cities and distinct ages."""
    per_id = customers.groupBy("customer_id").agg(
        F.count("*").alias("versions"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("age").alias("ages"),
    )
    return per_id.filter(F.col("versions") >= 2)


def conflicting_product_ids(products: DataFrame) -> DataFrame:
    """Product ids with two or more cleaned catalog rows, with their price range."""
    per_id = products.groupBy("product_id").agg(
        F.count("*").alias("versions"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"),
    )
    return per_id.filter(F.col("versions") >= 2)


def _orphans(facts: DataFrame, column: str, dims: DataFrame, dim_col: str, table: str) -> DataFrame:
    per_id = facts.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_rows"))
    known = dims.select(F.col(dim_col).alias(column)).distinct()
    missing = per_id.join(known, column, "left_anti")
    return missing.agg(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count("*").alias("orphan_ids"),
    )


def orphan_references(
    customers: DataFrame, products: DataFrame, purchases: DataFrame, browsing: DataFrame
) -> DataFrame:
    """Rows and distinct ids of purchases and views that point at no customer or product."""
    parts = [
        _orphans(purchases, "customer_id", customers, "customer_id", "purchases"),
        _orphans(purchases, "product_id", products, "product_id", "purchases"),
        _orphans(browsing, "customer_id", customers, "customer_id", "browsing"),
        _orphans(browsing, "product_id", products, "product_id", "browsing"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _profile(df: DataFrame, table: str) -> DataFrame:
    stats = []
    for name in df.columns:
        stats += [
            F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"),
            F.count_distinct(name).alias(f"{name}__distinct"),
        ]
    wide = df.agg(F.count("*").alias("__rows"), *stats)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.col("__rows").alias("row_count"),
                F.col(f"{name}__nulls").cast("long").alias("null_count"),
                F.col(f"{name}__distinct").cast("long").alias("distinct_count"),
            )
            for name in df.columns
        ]
    )
    return wide.select(F.inline(rows))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of each table."""
    out = None
    for table, df in tables.items():
        part = _profile(df, table)
        out = part if out is None else out.unionByName(part)
    return out


def _duplicates(df: DataFrame, table: str) -> DataFrame:
    key = df.columns[0]
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_c"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_c").alias("_rows"), F.count("*").alias("_variants")
    )
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("_variants") >= 2)).alias("repeated_keys"),
    ).select(
        "table_name",
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
        "repeated_keys",
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, exact duplicates, and first-column keys with several rows."""
    out = None
    for table, df in tables.items():
        part = _duplicates(df, table)
        out = part if out is None else out.unionByName(part)
    return out


def _rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    wide = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    rows = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rules]
    )
    return wide.select(F.inline(rows))


def inconsistent_values(
    customers: DataFrame, products: DataFrame, purchases: DataFrame, browsing: DataFrame
) -> DataFrame:
    """Rows breaking each plausibility rule, one row per rule (zeros included)."""
    age, qty, price = F.col("age"), F.col("quantity"), F.col("price")
    ts = F.col("view_timestamp")
    latest_signup = customers.groupBy("customer_id").agg(F.max("signup_date").alias("_signup"))
    lines = purchases.join(latest_signup, "customer_id", "left")
    parts = [
        _rule_counts(
            customers,
            {"age_missing": age.isNull(), "age_out_of_range": (age < 0) | (age > 120)},
        ),
        _rule_counts(
            lines,
            {
                "quantity_missing": qty.isNull(),
                "quantity_not_positive": qty <= 0,
                "purchase_before_signup": F.col("purchase_date") < F.col("_signup"),
            },
        ),
        _rule_counts(products, {"price_missing": price.isNull(), "price_not_positive": price <= 0}),
        _rule_counts(
            browsing,
            {
                "view_time_missing": ts.isNull(),
                "view_time_before_2000": ts < F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"),
            },
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("rule", F.col("violations").cast("long"))


def duplicate_customer_candidates(customers: DataFrame) -> DataFrame:
    """Pairs of different customer ids whose normalised name and city both match."""
    keyed = customers.select(
        "customer_id",
        text_key(F.col("name")).alias("name_key"),
        text_key(F.col("city")).alias("city_key"),
    ).filter(
        F.col("name_key").isNotNull()
        & F.col("city_key").isNotNull()
        & (F.col("name_key") != "")
        & (F.col("city_key") != "")
    )
    groups = keyed.select(
        F.struct("name_key", "city_key").alias("_grp"), "customer_id"
    ).distinct()
    pairs = pairs_within_groups(groups, "_grp", "customer_id", left="customer_a", right="customer_b")
    return pairs.select(
        "customer_a", "customer_b", F.col("_grp.name_key").alias("name_key"),
        F.col("_grp.city_key").alias("city_key"),
    )


def city_variants(customers: DataFrame) -> DataFrame:
    """Per normalised city: raw spellings, rows, and the most common spelling."""
    keyed = customers.filter(F.col("city").isNotNull()).select(
        text_key(F.col("city")).alias("city_key"), "city"
    ).filter(F.col("city_key") != "")
    spellings = keyed.groupBy("city_key", "city").agg(F.count("*").alias("_n"))
    return spellings.groupBy("city_key").agg(
        F.count("*").alias("variants"),
        F.sum("_n").cast("long").alias("rows"),
        F.min_by("city", F.struct(F.negative("_n"), F.col("city"))).alias("canonical"),
    )


CONFLICTING_CUSTOMER_IDS_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT customer_id, count(*) AS versions, count(DISTINCT city) AS cities, count(DISTINCT age) AS ages
FROM clean_customers GROUP BY customer_id HAVING count(*) >= 2"""

CONFLICTING_PRODUCT_IDS_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT product_id, count(*) AS versions, CAST(min(price) AS DOUBLE) AS min_price,
       CAST(max(price) AS DOUBLE) AS max_price
FROM clean_products GROUP BY product_id HAVING count(*) >= 2"""

ORPHAN_REFERENCES_SQL = """
SELECT 'purchases' AS table_name, 'customer_id' AS column_name, count(*) AS orphan_rows,
       count(DISTINCT customer_id) AS orphan_ids
FROM purchases WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'purchases', 'product_id', count(*), count(DISTINCT product_id)
FROM purchases WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'browsing', 'customer_id', count(*), count(DISTINCT customer_id)
FROM browsing WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'browsing', 'product_id', count(*), count(DISTINCT product_id)
FROM browsing WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)"""

_PROFILE_COLUMNS = {
    "customers": ["customer_id", "name", "age", "city", "signup_date"],
    "products": ["product_id", "product_name", "category", "price"],
    "purchases": ["purchase_id", "customer_id", "product_id", "purchase_date", "quantity"],
    "browsing": ["session_id", "customer_id", "product_id", "view_timestamp"],
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {t}"
    for t, cols in _PROFILE_COLUMNS.items()
    for c in cols
)

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT {cols[0]} FROM (SELECT DISTINCT * FROM {t})
          WHERE {cols[0]} IS NOT NULL GROUP BY {cols[0]} HAVING count(*) >= 2)) AS repeated_keys"""
    for t, cols in _PROFILE_COLUMNS.items()
)

INCONSISTENT_VALUES_SQL = """
SELECT 'age_missing' AS rule, count(*) FILTER (WHERE age IS NULL) AS violations FROM customers
UNION ALL SELECT 'age_out_of_range', count(*) FILTER (WHERE age < 0 OR age > 120) FROM customers
UNION ALL SELECT 'quantity_missing', count(*) FILTER (WHERE quantity IS NULL) FROM purchases
UNION ALL SELECT 'quantity_not_positive', count(*) FILTER (WHERE quantity <= 0) FROM purchases
UNION ALL SELECT 'price_missing', count(*) FILTER (WHERE price IS NULL) FROM products
UNION ALL SELECT 'price_not_positive', count(*) FILTER (WHERE price <= 0) FROM products
UNION ALL SELECT 'purchase_before_signup', count(*) FROM purchases l
  WHERE EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.customer_id
                AND l.purchase_date < c.signup_date)
UNION ALL SELECT 'view_time_missing', count(*) FILTER (WHERE view_timestamp IS NULL) FROM browsing
UNION ALL SELECT 'view_time_before_2000',
  count(*) FILTER (WHERE view_timestamp < TIMESTAMP '2000-01-01 00:00:00') FROM browsing"""

_KEYED = """
keyed AS (
  SELECT customer_id,
         lower(regexp_replace(trim(name, ' \t\n\r\f\v'), '\\s+', ' ', 'g')) AS name_key,
         lower(regexp_replace(trim(city, ' \t\n\r\f\v'), '\\s+', ' ', 'g')) AS city_key
  FROM customers
)"""

DUPLICATE_CUSTOMER_CANDIDATES_SQL = f"""WITH {_KEYED},
ok AS (SELECT DISTINCT * FROM keyed WHERE name_key <> '' AND city_key <> '')
SELECT DISTINCT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name_key, a.city_key
FROM ok a JOIN ok b ON a.name_key = b.name_key AND a.city_key = b.city_key
 AND a.customer_id < b.customer_id"""

CITY_VARIANTS_SQL = f"""WITH {_KEYED.replace("customer_id,", "customer_id, city,", 1)},
sp AS (
  SELECT city_key, city, count(*) AS n FROM keyed
  WHERE city IS NOT NULL AND city_key <> '' GROUP BY city_key, city
)
SELECT city_key, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows,
       arg_min(city, (-n, city)) AS canonical
FROM sp GROUP BY city_key"""
