"""Loading landed CSV files: parsing, quarantine, exactly-once appends,
upserts, a dated customer history, and incrementally maintained results.

Every stateful job keeps its tables in a `VersionedStore` under a folder the
caller names (normally under the cluster's shared checkpoint folder). A run
applies the files that landed since the last one as one committed version that
also records which files it covered. A rerun skips recorded files, and a run stopped half-way leaves an uncommitted version that
the next run rewrites, so every result is applied exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.plans.cleaning import clean_customers, clean_products, clean_purchases
from shoplytics.plans.customers import lifetime_value
from shoplytics.operators.pairs import pairs_within_groups
from shoplytics.plans.recommend import basket_items, pair_counts_from_items
from shoplytics.plans.sales import sold_lines
from shoplytics.sources.landed import bad_lines, file_date, parse_landed
from shoplytics.sources.storage import VersionedStore, cut_lineage
from shoplytics.sources.tables import CUSTOMERS, PRODUCTS, PURCHASES, conform

HISTORY = "__history__"
APPLIED = T.StructType([T.StructField("file_name", T.StringType())])


def parse_customer_files(lines: DataFrame) -> DataFrame:
    """Typed rows of the landed customer files."""
    return parse_landed(lines, "customers")


def parse_product_files(lines: DataFrame) -> DataFrame:
    """Typed rows of the landed product files."""
    return parse_landed(lines, "products")


def parse_purchase_files(lines: DataFrame) -> DataFrame:
    """Typed rows of the landed purchase files."""
    return parse_landed(lines, "purchases")


def parse_browsing_files(lines: DataFrame) -> DataFrame:
    """Typed rows of the landed page-view files (zoneless, microsecond times)."""
    return parse_landed(lines, "browsing")


def quarantine_bad_lines(lines: DataFrame, table_path: str) -> DataFrame:
    """Write the malformed data lines of all landed files, with a reason each, to the
    quarantine table at `table_path`, and return that table."""
    bad_lines(lines).write.mode("overwrite").parquet(table_path)
    return lines.sparkSession.read.parquet(table_path)


# Exactly-once application of landed files


def _applied_files(store: VersionedStore) -> DataFrame:
    return store.read_all(VersionedStore.MARKER_TABLE, APPLIED)


def _file_names(rows: DataFrame) -> DataFrame:
    return rows.select("file_name").distinct()


def apply_landed_files(
    store: VersionedStore,
    parsed: DataFrame,
    initial: Callable[[], dict[str, DataFrame]],
    step: Callable[[DataFrame], dict[str, DataFrame]],
) -> None:
    """Create the store from `initial()` if it is empty, then commit what `step(rows)`
    makes of the files it has not applied yet as one more version.

    Jobs store what new files add, not a new copy of their result, so a run's
    work follows the size of the new files.
    """
    spark = parsed.sparkSession
    if store.latest() is None:
        store.commit(0, initial(), spark.createDataFrame([(HISTORY,)], APPLIED))
    rows = cut_lineage(parsed.join(_applied_files(store), "file_name", "left_anti"), "new-files")
    if not rows.isEmpty():
        store.commit(store.latest() + 1, step(rows), _file_names(rows))


def incremental_purchase_load(
    history: DataFrame, lines: DataFrame, store_path: str
) -> DataFrame:
    """Append each landed purchase file to the purchase history exactly once.

    Each version holds the rows of the files it applied and the bad lines found
    in them; the purchase table is the union of all committed versions' rows.
    """
    spark = history.sparkSession
    store = VersionedStore(spark, store_path)
    parsed = parse_purchase_files(lines)
    bad = bad_lines(lines.filter(F.col("file_name").startswith("purchases/")))

    def initial():
        return {"rows": conform(history, PURCHASES), "quarantine": bad.limit(0)}

    def step(rows):
        files = _file_names(rows)
        return {
            "rows": conform(rows, PURCHASES),
            "quarantine": bad.join(files, "file_name", "left_semi"),
        }

    apply_landed_files(store, parsed, initial, step)
    return store.read_all("rows", PURCHASES)


def with_landed_purchases(history: DataFrame, lines: DataFrame) -> DataFrame:
    """The purchase history and the rows of all landed files, without storing them."""
    return conform(history, PURCHASES).unionByName(conform(parse_purchase_files(lines), PURCHASES))


def _null_safe_anti(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "left_anti")


def _clustered(rows: DataFrame, key: str) -> DataFrame:
    """`rows` in files that each cover a small range of `key`, so that a filter on it skips most of them."""
    order = [c for c in rows.columns if c != key]
    return rows.repartitionByRange(key, *order).sortWithinPartitions(key)


def lifetime_value_incremental(
    history: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    store_path: str,
) -> DataFrame:
    """Lifetime value kept up to date as landed purchase files arrive.

    The store holds the distinct purchase rows seen so far, clustered by date,
    and the units that each run added for a customer and product. New rows are
    compared only with stored rows of their own dates (NULLs equal), and those not
    seen before add to the units. Prices and names are taken when the result is
    read, so it equals a full recomputation also after they have changed.
    """
    spark = history.sparkSession
    store = VersionedStore(spark, store_path)
    parsed = parse_purchase_files(lines)
    cols = [f.name for f in PURCHASES.fields]

    def units_of(distinct_rows):
        known = sold_lines(distinct_rows).filter("customer_id is not null and product_id is not null")
        return known.groupBy("customer_id", "product_id").agg(F.sum("quantity").alias("quantity"))

    def initial():
        rows = cut_lineage(conform(history, PURCHASES).distinct(), "purchase-rows")
        return {"rows": _clustered(rows, "purchase_date"), "units": units_of(rows)}

    def step(rows):
        landed = conform(rows, PURCHASES).distinct()
        # At most one value for each day of the calendar.
        dates = [r[0] for r in landed.select("purchase_date").distinct().collect() if r[0]]
        on_dates = F.col("purchase_date").isNull() | F.col("purchase_date").isin(dates)
        seen = store.read_all("rows", PURCHASES).filter(on_dates)
        fresh = cut_lineage(_null_safe_anti(landed, seen, cols), "purchase-rows")
        return {"rows": _clustered(fresh, "purchase_date"), "units": units_of(fresh)}

    apply_landed_files(store, parsed, initial, step)
    units = store.read_all("units", "customer_id bigint, product_id bigint, quantity bigint")
    totals = units.groupBy("customer_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    lines_ = totals.withColumn("purchase_id", F.lit(None).cast("bigint"))
    return lifetime_value(lines_, clean_products(products), clean_customers(customers))


def pair_counts_incremental(history: DataFrame, lines: DataFrame, store_path: str) -> DataFrame:
    """Basket pair counts kept up to date as landed purchase files arrive.

    The store holds the distinct (basket, product) items seen so far, clustered
    by basket, and the pairs that each run added. New items add every pair that
    involves at least one of them, within baskets old or new, so a basket spread
    over several files is counted once with all its products. Only stored items
    within the range of the new baskets' ids are read.
    """
    spark = history.sparkSession
    store = VersionedStore(spark, store_path)
    parsed = parse_purchase_files(lines)
    item_schema = "purchase_id bigint, product_id bigint"

    def initial():
        items = cut_lineage(basket_items(clean_purchases(history)), "basket-items")
        return {"items": _clustered(items, "purchase_id"), "pairs": pair_counts_from_items(items)}

    def step(rows):
        landed = cut_lineage(basket_items(conform(rows, PURCHASES)), "basket-items")
        first, last = landed.agg(F.min("purchase_id"), F.max("purchase_id")).first()
        seen = store.read_all("items", item_schema).filter(F.col("purchase_id").between(first, last))
        fresh = cut_lineage(landed.join(seen, ["purchase_id", "product_id"], "left_anti"), "basket-items")
        touched = seen.join(fresh.select("purchase_id").distinct(), "purchase_id", "left_semi")
        tagged = fresh.withColumn("_new", F.lit(1)).unionByName(touched.withColumn("_new", F.lit(0)))
        new_pairs = (
            pairs_within_groups(
                tagged, "purchase_id", "product_id", left="prod_a", right="prod_b", extra_cols=("_new",)
            )
            .filter((F.col("_new_a") + F.col("_new_b")) >= 1)
            .groupBy("prod_a", "prod_b")
            .agg(F.count("*").alias("pair_count"))
        )
        return {"items": _clustered(fresh, "purchase_id"), "pairs": new_pairs}

    apply_landed_files(store, parsed, initial, step)
    pairs = store.read_all("pairs", "prod_a bigint, prod_b bigint, pair_count bigint")
    return pairs.groupBy("prod_a", "prod_b").agg(F.sum("pair_count").alias("pair_count"))


def _landed_order() -> Column:
    """When a line landed: the date, file and line number, compared in that order."""
    return F.struct(
        file_date(F.col("file_name")).alias("day"),
        F.col("file_name").alias("file"),
        F.col("line_no").cast("long").alias("line"),
    )


def _latest_lines(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last line per non-NULL `key`, with the time it landed as `_landed`."""
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*columns), "_landed").alias("_row"), F.max("_landed").alias("_landed")
    )
    return latest.filter(F.col(key).isNotNull()).select(key, "_row.*", "_landed")


def key_changes(rows: DataFrame, key: str) -> DataFrame:
    """The latest line of each key in parsed landed `rows`, with the time it landed."""
    columns = [c for c in rows.columns if c not in ("file_name", "line_no", key)]
    return _latest_lines(rows.withColumn("_landed", _landed_order()), key, columns)


def with_changes(table: DataFrame, changes: DataFrame, key: str, fills: dict) -> DataFrame:
    """`table` with all rows of each changed key replaced by its latest line; new keys are added.

    Keys without a line keep all their rows. NULLs in a line overwrite, then `fills`
    replace NULLs of the named columns.
    """
    columns = [c for c in table.columns if c != key]
    latest = _latest_lines(changes, key, columns).drop("_landed").fillna(fills)
    return table.join(latest.select(key), key, "left_anti").unionByName(latest)


def _upsert_job(
    current: DataFrame, parsed: DataFrame, key: str, fills: dict, store_path: str
) -> DataFrame:
    """Keep a table up to date with landed lines; see `with_changes`.

    The store holds the table as it was and, for each run, the latest line of
    each key in the new files with the time it landed. Reading merges them, so a
    run never rewrites the table and files may arrive in any order.
    """
    store = VersionedStore(current.sparkSession, store_path)

    def changes(rows):
        return {"changes": key_changes(rows, key)}

    apply_landed_files(store, parsed, lambda: {"table": current, **changes(parsed.limit(0))}, changes)
    stored = store.read_all("changes", store.read("changes", 0).schema)
    return with_changes(store.read("table", 0), stored, key, fills)


#: What NULLs of an upserted line become.
CUSTOMER_FILLS = {"age": -1}
PRODUCT_FILLS = {"price": 0}


def customer_upsert(customers: DataFrame, lines: DataFrame, store_path: str) -> DataFrame:
    """Merge landed customer lines into the cleaned customer table (missing age → -1)."""
    parsed = parse_customer_files(lines)
    table = conform(clean_customers(customers), CUSTOMERS)
    return _upsert_job(table, parsed, "customer_id", CUSTOMER_FILLS, store_path)


def product_price_upsert(products: DataFrame, lines: DataFrame, store_path: str) -> DataFrame:
    """Merge landed product lines into the cleaned catalog (missing price → 0.00)."""
    parsed = parse_product_files(lines)
    table = conform(clean_products(products), PRODUCTS)
    return _upsert_job(table, parsed, "product_id", PRODUCT_FILLS, store_path)


_ATTRS = ["name", "age", "city", "signup_date"]

def customer_versions(lines: DataFrame) -> DataFrame:
    """The dated versions that the landed lines of each customer make.

    In the order of landing, a line opens a new version unless its attributes
    equal those of the line before it (NULLs equal).
    """
    landed = lines.filter(F.col("customer_id").isNotNull()).withColumn("_landed", _landed_order())
    by_id = Window.partitionBy("customer_id").orderBy("_landed")
    same = F.lag("_landed").over(by_id).isNotNull()
    for a in _ATTRS:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(by_id))
    following = F.lead("_landed.day").over(by_id)
    opened = landed.withColumn("_same", same).filter(~F.col("_same"))
    return opened.select(
        "customer_id",
        F.row_number().over(by_id).cast("int").alias("version"),
        *_ATTRS,
        F.col("_landed.day").alias("valid_from"),
        following.alias("valid_to"),
        F.lead("_landed").over(by_id).isNull().alias("is_current"),
    )


def customer_history_scd2(lines: DataFrame, store_path: str) -> DataFrame:
    """Dated version history of each customer's attributes from the landed customer files.

    The store keeps the lines of the applied files; reading orders each
    customer's lines into versions, so the history is the same in whatever order
    files arrive.
    """
    store = VersionedStore(lines.sparkSession, store_path)
    parsed = parse_customer_files(lines)
    apply_landed_files(store, parsed, lambda: {"lines": parsed.limit(0)}, lambda rows: {"lines": rows})
    return customer_versions(store.read_all("lines", parsed.schema))


# DuckDB SQL over views purchases, customers, products and drop_lines: the
# landed files split and typed by the same rules, as a reference for the
# queries above.
_FIELD_SQL = {
    "bigint": "CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN TRY_CAST(f[{i}] AS BIGINT) END",
    "int": "CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN TRY_CAST(f[{i}] AS INTEGER) END",
    "price": "CASE WHEN regexp_full_match(f[{i}], '[0-9]+([.][0-9]{{1,2}})?') "
    "THEN TRY_CAST(f[{i}] AS DECIMAL(12,2)) END",
    "date": "CASE WHEN regexp_full_match(f[{i}], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN TRY_CAST(f[{i}] AS DATE) END",
    "timestamp": "CASE WHEN regexp_full_match(f[{i}], "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?') "
    "THEN TRY_CAST(replace(f[{i}], 'T', ' ') AS TIMESTAMP) END",
    "string": "NULLIF(f[{i}], '')",
}
_KIND_FIELDS = {
    "customers": [
        ("customer_id", "bigint"), ("name", "string"), ("age", "int"),
        ("city", "string"), ("signup_date", "date"),
    ],
    "products": [
        ("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
        ("price", "price"),
    ],
    "purchases": [
        ("purchase_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
        ("purchase_date", "date"), ("quantity", "int"),
    ],
    "browsing": [
        ("session_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
        ("view_timestamp", "timestamp"),
    ],
}

_SPLIT_SQL = """
split_lines AS (
  SELECT file_name, line_no, line, t,
         list_transform(regexp_extract_all(',' || t, ',("[^"]*(?:"[^,]*)?|[^,]*)', 1),
                        lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS f
  FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                       ELSE line END AS t FROM drop_lines)
  WHERE line_no <> 1 AND t <> ''
)"""


def _parsed_sql(kind: str) -> str:
    cols = ", ".join(
        f"{_FIELD_SQL[kind_type].format(i=i + 1)} AS {name}"
        for i, (name, kind_type) in enumerate(_KIND_FIELDS[kind])
    )
    return (
        f"parsed_{kind} AS (SELECT file_name, line_no, {cols} FROM split_lines "
        f"WHERE starts_with(file_name, '{kind}/'))"
    )


LANDED_SQL = ",".join([_SPLIT_SQL] + [_parsed_sql(k) for k in _KIND_FIELDS])

PARSE_CUSTOMER_FILES_SQL = f"WITH {LANDED_SQL} SELECT * FROM parsed_customers"
PARSE_PRODUCT_FILES_SQL = f"WITH {LANDED_SQL} SELECT * FROM parsed_products"
PARSE_PURCHASE_FILES_SQL = f"WITH {LANDED_SQL} SELECT * FROM parsed_purchases"
PARSE_BROWSING_FILES_SQL = f"WITH {LANDED_SQL} SELECT * FROM parsed_browsing"


def _bad_condition(kind: str) -> str:
    fields = _KIND_FIELDS[kind]
    checks = [f"len(f) <> {len(fields)}"]
    for i, (_, kind_type) in enumerate(fields):
        if kind_type != "string":
            value = _FIELD_SQL[kind_type].format(i=i + 1)
            checks.append(f"(coalesce(f[{i + 1}], '') <> '' AND ({value}) IS NULL)")
    return f"(starts_with(file_name, '{kind}/') AND ({' OR '.join(checks)}))"


# Reasons are free text, so this SQL gives every bad line the same reason;
# compare it with the query on the line columns.
QUARANTINE_BAD_LINES_SQL = f"""WITH {_SPLIT_SQL}
SELECT file_name, line_no, line, 'bad' AS reason FROM split_lines
WHERE {' OR '.join(_bad_condition(k) for k in _KIND_FIELDS)}
   OR split_part(file_name, '/', 1) NOT IN ('customers', 'products', 'purchases', 'browsing')"""

INCREMENTAL_PURCHASE_LOAD_SQL = f"""WITH {LANDED_SQL}
SELECT purchase_id, customer_id, product_id, purchase_date, quantity FROM purchases
UNION ALL
SELECT purchase_id, customer_id, product_id, purchase_date, quantity FROM parsed_purchases"""

_LATEST = """
latest_{kind} AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY
      TRY_CAST(regexp_extract(file_name, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) DESC,
      file_name DESC, line_no DESC) AS r
    FROM parsed_{kind} WHERE {key} IS NOT NULL) WHERE r = 1
)"""

CUSTOMER_UPSERT_SQL = f"""WITH {LANDED_SQL},
clean AS (
  SELECT customer_id, name, coalesce(age, -1) AS age, city, signup_date
  FROM (SELECT DISTINCT customer_id, name, age, city, signup_date FROM customers)
),
{_LATEST.format(kind="customers", key="customer_id")}
SELECT * FROM clean WHERE customer_id NOT IN (SELECT customer_id FROM latest_customers)
UNION ALL
SELECT customer_id, name, coalesce(age, -1), city, signup_date FROM latest_customers"""

PRODUCT_PRICE_UPSERT_SQL = f"""WITH {LANDED_SQL},
clean AS (
  SELECT product_id, product_name, category, coalesce(price, CAST(0 AS DECIMAL(12,2))) AS price
  FROM (SELECT DISTINCT product_id, product_name, category, price FROM products)
),
{_LATEST.format(kind="products", key="product_id")}
SELECT * FROM clean WHERE product_id NOT IN (SELECT product_id FROM latest_products)
UNION ALL
SELECT product_id, product_name, category, coalesce(price, CAST(0 AS DECIMAL(12,2)))
FROM latest_products"""

CUSTOMER_HISTORY_SCD2_SQL = f"""WITH {LANDED_SQL},
ordered AS (
  SELECT customer_id, name, age, city, signup_date,
         TRY_CAST(regexp_extract(file_name, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS d,
         file_name, line_no
  FROM parsed_customers WHERE customer_id IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN lag(line_no) OVER w IS NULL THEN 1
                 WHEN name IS NOT DISTINCT FROM lag(name) OVER w
                  AND age IS NOT DISTINCT FROM lag(age) OVER w
                  AND city IS NOT DISTINCT FROM lag(city) OVER w
                  AND signup_date IS NOT DISTINCT FROM lag(signup_date) OVER w THEN 0
                 ELSE 1 END AS opens
  FROM ordered WINDOW w AS (PARTITION BY customer_id ORDER BY d, file_name, line_no)
),
versions AS (
  SELECT customer_id, name, age, city, signup_date, d AS valid_from,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY d, file_name, line_no) AS INTEGER)
           AS version
  FROM marked WHERE opens = 1
)
SELECT customer_id, version, name, age, city, signup_date, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) IS NULL
         AND version = max(version) OVER (PARTITION BY customer_id) AS is_current
FROM versions"""

LOADED_PURCHASES_SQL = f"""WITH {LANDED_SQL},
loaded AS (
  SELECT purchase_id, customer_id, product_id, purchase_date, quantity FROM purchases
  UNION ALL
  SELECT purchase_id, customer_id, product_id, purchase_date, quantity FROM parsed_purchases
),
lp AS (
  SELECT purchase_id, customer_id, product_id, purchase_date, coalesce(quantity, 0) AS quantity
  FROM (SELECT DISTINCT * FROM loaded)
),
cp AS (
  SELECT product_id, product_name, category, coalesce(price, CAST(0 AS DECIMAL(12,2))) AS price
  FROM (SELECT DISTINCT * FROM products)
),
cc AS (
  SELECT customer_id, name, coalesce(age, -1) AS age, city, signup_date
  FROM (SELECT DISTINCT * FROM customers)
)"""

LIFETIME_VALUE_INCREMENTAL_SQL = f"""{LOADED_PURCHASES_SQL}
SELECT c.customer_id, c.name, CAST(sum(p.price * l.quantity) AS DOUBLE) AS revenue_generated
FROM lp l JOIN cp p ON l.product_id = p.product_id JOIN cc c ON l.customer_id = c.customer_id
WHERE l.quantity > 0
GROUP BY c.customer_id, c.name"""

PAIR_COUNTS_INCREMENTAL_SQL = f"""{LOADED_PURCHASES_SQL},
items AS (
  SELECT DISTINCT purchase_id, product_id FROM lp
  WHERE quantity > 0 AND purchase_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS prod_a, b.product_id AS prod_b, count(*) AS pair_count
FROM items a JOIN items b ON a.purchase_id = b.purchase_id AND a.product_id < b.product_id
GROUP BY 1, 2"""
