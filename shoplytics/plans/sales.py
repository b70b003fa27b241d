"""Sales measures: valued lines, best sellers, revenue by month and category,
basket sizes, basket-value percentiles and basket sampling.

Inputs are cleaned frames (see `shoplytics.plans.cleaning`). A purchase has no
price of its own: a line is valued at the catalog price, and a product id with
k catalog rows pairs each line with all k of them. Money is summed as an exact
decimal and cast to double only in the result.

Line measures are aggregated per product id before they meet the catalog, so
the join works on one row per product instead of one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.ranking import top_k_per_group
from shoplytics.plans.cleaning import CLEAN_TABLES_SQL
from shoplytics.sources.storage import cut_lineage


def sold_lines(purchases: DataFrame) -> DataFrame:
    """Purchase lines that count as sales: a positive quantity."""
    return purchases.filter(F.col("quantity") > 0)


def valued_lines(purchases: DataFrame, products: DataFrame, exact: bool = False) -> DataFrame:
    """Sold lines of known products with `purchase_value` = price × quantity.

    With `exact` the value stays a decimal, for sums that must not round.
    """
    prices = products.select("product_id", "price")
    value = F.col("price") * F.col("quantity")
    return sold_lines(purchases).join(prices, "product_id").select(
        "purchase_id",
        "customer_id",
        "product_id",
        "quantity",
        (value if exact else value.cast("double")).alias("purchase_value"),
    )


def _units_per_product(purchases: DataFrame) -> DataFrame:
    return (
        sold_lines(purchases)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )


def _catalog_units(purchases: DataFrame, products: DataFrame, keys: list[str]) -> DataFrame:
    """Units sold summed over the (line, catalog row) pairs, grouped by `keys`.

    Lines are first summed per product id; each catalog row of the product then
    carries that sum, and equal catalog groups add up.
    """
    units = _units_per_product(purchases)
    return (
        products.select(*keys)
        .join(units, "product_id")
        .groupBy(*keys)
        .agg(F.sum("units").cast("long").alias("total_sold"))
    )


def top_products(purchases: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """The `top_n` products by units sold; ties by product id, then name (NULL first)."""
    totals = _catalog_units(purchases, products, ["product_id", "product_name"])
    order = [
        F.col("total_sold").desc(),
        F.col("product_id").asc(),
        F.col("product_name").asc_nulls_first(),
    ]
    return totals.orderBy(*order).limit(top_n)


def top_products_by_category(
    purchases: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """The `top_n` products by units sold in each category, ranked 1..top_n."""
    totals = _catalog_units(purchases, products, ["category", "product_id", "product_name"])
    order = [
        F.col("total_sold").desc(),
        F.col("product_id").asc(),
        F.col("product_name").asc_nulls_first(),
    ]
    ranked = top_k_per_group(totals, ["category"], order, top_n)
    return ranked.select(
        "category", "product_id", "product_name", "total_sold", F.col("rank").cast("int")
    )


def monthly_category_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and distinct baskets per calendar month and category."""
    lines = sold_lines(purchases).filter(F.col("purchase_date").isNotNull())
    per_basket = lines.groupBy(
        F.trunc("purchase_date", "month").alias("month"), "product_id", "purchase_id"
    ).agg(F.sum("quantity").alias("units"))
    pairs = per_basket.join(products.select("product_id", "category", "price"), "product_id")
    return pairs.groupBy("month", "category").agg(
        F.sum(F.col("price") * F.col("units")).cast("double").alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.count_distinct("purchase_id").alias("baskets"),
    )


def revenue_rollup(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units by (category, month), by category, and overall, in one result."""
    lines = sold_lines(purchases).filter(F.col("purchase_date").isNotNull())
    per_product = lines.groupBy(
        "product_id", F.trunc("purchase_date", "month").alias("month")
    ).agg(F.sum("quantity").alias("units"))
    pairs = per_product.join(products.select("product_id", "category", "price"), "product_id")
    rolled = pairs.rollup("category", "month").agg(
        F.sum(F.col("price") * F.col("units")).cast("double").alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.grouping_id("category", "month").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "category_month")
        .when(F.col("_gid") == 1, "category")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "category", "month", "revenue", "units")


def basket_size_histogram(purchases: DataFrame) -> DataFrame:
    """Number of baskets and units per basket size (distinct products in the basket)."""
    baskets = (
        sold_lines(purchases)
        .filter(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(
            F.count_distinct("product_id").alias("basket_size"),
            F.sum("quantity").alias("units"),
        )
    )
    return baskets.groupBy(F.col("basket_size").cast("long").alias("basket_size")).agg(
        F.count("*").alias("baskets"), F.sum("units").cast("long").alias("units")
    )


def basket_values(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Exact value of each basket with at least one valued line."""
    lines = valued_lines(purchases, products, exact=True).filter(F.col("purchase_id").isNotNull())
    return lines.groupBy("purchase_id").agg(F.sum("purchase_value").alias("value"))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_basket_value_quantiles(
    purchases: DataFrame,
    products: DataFrame,
    quantiles: tuple[float, ...] = QUANTILES,
    relative_error: float = 0.001,
) -> DataFrame:
    """Approximate percentiles of basket value, each an actual basket value.

    Spark's percentile sketch (Greenwald-Khanna) merges per-partition summaries,
    so memory stays bounded; `relative_error` 0.001 keeps every answer within
    0.1% of its rank, well inside a one-percent tolerance.
    """
    accuracy = int(round(1 / relative_error))
    values = basket_values(purchases, products)
    answers = values.agg(
        F.percentile_approx(F.col("value").cast("double"), list(quantiles), accuracy).alias("v")
    )
    levels = F.array(*[F.lit(float(q)) for q in quantiles])
    return answers.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(levels, F.col("i") + 1).alias("quantile"), F.col("value").cast("double")
    )


def stratified_basket_sample(
    purchases: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """A reproducible sample of whole baskets: `fraction` of the baskets of each month.

    A basket's stratum is the month of its earliest date (NULL when it has none).
    Each basket gets a seeded hash of its id, uniform in [0, 1) and blind to its
    contents. Per stratum, a mergeable sketch gives two bounds around the `fraction`
    quantile of those hashes. Counting the baskets below them and ranking the few
    between them finds the exact quantile, and baskets at or below it are kept.
    Every line of a chosen basket is kept.
    """
    lines = purchases.filter(F.col("purchase_id").isNotNull())
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col("purchase_id")), F.lit(1 << 40)) / float(1 << 40)
    baskets = cut_lineage(
        lines.groupBy("purchase_id")
        .agg(F.min("purchase_date").alias("_first"))
        .select("purchase_id", F.trunc("_first", "month").alias("_stratum"), unit.alias("_u")),
        "basket-hashes",
    )
    # Three times the sketch's rank error to each side.
    around = [max(0.0, fraction - 0.0003), min(1.0, fraction + 0.0003)]
    bounds = baskets.groupBy(F.col("_stratum").alias("_b")).agg(
        F.percentile_approx("_u", around, 10_000).alias("_around")
    )
    # Bounds, counts and cuts have one row per month of history: bounded by the time span, not the data volume.
    bounded = baskets.join(F.broadcast(bounds), F.col("_stratum").eqNullSafe(F.col("_b")))
    low, high = F.col("_around")[0], F.col("_around")[1]
    counts = bounded.groupBy(F.col("_stratum").alias("_s")).agg(
        F.count_if(F.col("_u") < low).alias("_below"), F.ceil(F.count("*") * fraction).alias("_wanted")
    )
    place = F.row_number().over(Window.partitionBy("_stratum").orderBy("_u"))
    near = bounded.filter(F.col("_u").between(low, high)).select("_stratum", "_u", place.alias("_place"))
    cuts = near.join(
        F.broadcast(counts),
        F.col("_stratum").eqNullSafe(F.col("_s")) & (F.col("_below") + F.col("_place") == F.col("_wanted")),
    ).select("_s", F.col("_u").alias("_cut"))
    chosen = (
        baskets.join(F.broadcast(cuts), baskets["_stratum"].eqNullSafe(cuts["_s"]))
        .filter(F.col("_u") <= F.col("_cut"))
        .select("purchase_id")
    )
    return lines.join(chosen, "purchase_id").select(
        "purchase_id", "customer_id", "product_id", "purchase_date", "quantity"
    )


VALUED_LINES_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT l.purchase_id, l.customer_id, l.product_id, l.quantity,
       CAST(p.price * l.quantity AS DOUBLE) AS purchase_value
FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
WHERE l.quantity > 0"""

TOP_PRODUCTS_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT p.product_id, p.product_name, CAST(sum(l.quantity) AS BIGINT) AS total_sold
FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
WHERE l.quantity > 0
GROUP BY p.product_id, p.product_name
ORDER BY total_sold DESC, p.product_id ASC, p.product_name ASC NULLS FIRST
LIMIT 10"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""WITH {CLEAN_TABLES_SQL},
totals AS (
  SELECT p.category, p.product_id, p.product_name, CAST(sum(l.quantity) AS BIGINT) AS total_sold
  FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
  WHERE l.quantity > 0
  GROUP BY p.category, p.product_id, p.product_name
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category
      ORDER BY total_sold DESC, product_id ASC, product_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM totals
)
SELECT category, product_id, product_name, total_sold, rank FROM ranked WHERE rank <= 10"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT CAST(date_trunc('month', l.purchase_date) AS DATE) AS month, p.category,
       CAST(sum(p.price * l.quantity) AS DOUBLE) AS revenue,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       count(DISTINCT l.purchase_id) AS baskets
FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
WHERE l.quantity > 0 AND l.purchase_date IS NOT NULL
GROUP BY 1, 2"""

REVENUE_ROLLUP_SQL = f"""WITH {CLEAN_TABLES_SQL},
pairs AS (
  SELECT CAST(date_trunc('month', l.purchase_date) AS DATE) AS month, p.category,
         p.price * l.quantity AS value, l.quantity
  FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
  WHERE l.quantity > 0 AND l.purchase_date IS NOT NULL
)
SELECT 'category_month' AS level, category, month,
       CAST(sum(value) AS DOUBLE) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM pairs GROUP BY category, month
UNION ALL
SELECT 'category', category, NULL, CAST(sum(value) AS DOUBLE), CAST(sum(quantity) AS BIGINT)
FROM pairs GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(value) AS DOUBLE), CAST(sum(quantity) AS BIGINT)
FROM pairs HAVING count(*) > 0"""

BASKET_SIZE_HISTOGRAM_SQL = f"""WITH {CLEAN_TABLES_SQL},
baskets AS (
  SELECT purchase_id, count(DISTINCT product_id) AS basket_size, sum(quantity) AS units
  FROM clean_purchases WHERE quantity > 0 AND purchase_id IS NOT NULL
  GROUP BY purchase_id
)
SELECT CAST(basket_size AS BIGINT) AS basket_size, count(*) AS baskets,
       CAST(sum(units) AS BIGINT) AS units
FROM baskets GROUP BY basket_size"""
