"""Customer measures: age brackets, segments, lifetime value and its ranks,
RFM scores, cohorts, lapsed and returning buyers, and a one-row profile.

Line measures are pre-aggregated per customer (and basket where needed) before
they meet the customer table, which turns a join over purchase lines into a
join over customers. A customer id with k cleaned rows pairs with all k of them,
exactly as a plain equi-join would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.functions.brackets import AGE_BRACKETS, age_bracket
from shoplytics.functions.times import today
from shoplytics.operators.ranking import (
    global_positions,
    global_rank,
    rank_within_groups,
    top_k_per_group,
)
from shoplytics.plans.cleaning import CLEAN_TABLES_SQL
from shoplytics.plans.sales import sold_lines, valued_lines
from shoplytics.sources.storage import cut_lineage


def age_brackets(
    customers: DataFrame, brackets: Sequence[tuple[str, int, int]] = AGE_BRACKETS
) -> DataFrame:
    """Each customer row with `age_bracket` appended."""
    return customers.withColumn("age_bracket", age_bracket(F.col("age"), brackets))


def _basket_sums(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Valued lines summed per (customer, basket): exact value, units and line count."""
    lines = valued_lines(purchases, products, exact=True)
    return lines.groupBy("customer_id", "purchase_id").agg(
        F.sum("purchase_value").alias("value"),
        F.sum("quantity").alias("units"),
        F.count("*").alias("lines"),
    )


def segment_metrics(customers: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Average line value, units, buyers and baskets per (city, age bracket)."""
    sums = _basket_sums(purchases, products)
    people = age_brackets(customers).select("customer_id", "city", "age_bracket")
    pairs = sums.join(people, "customer_id")
    return pairs.groupBy("city", "age_bracket").agg(
        (F.sum("value").cast("double") / F.sum("lines")).alias("avg_purchase_value"),
        F.sum("units").cast("long").alias("total_quantity"),
        F.count_distinct("customer_id").alias("num_customers"),
        F.count_distinct("purchase_id").alias("num_purchases"),
    )


def _revenue_per_customer(purchases: DataFrame, products: DataFrame) -> DataFrame:
    lines = valued_lines(purchases, products, exact=True)
    return lines.groupBy("customer_id").agg(F.sum("purchase_value").alias("revenue"))


def lifetime_value_exact(purchases: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, name, revenue) with revenue an exact decimal."""
    revenue = _revenue_per_customer(purchases, products)
    names = customers.groupBy("customer_id", "name").agg(F.count("*").alias("_rows"))
    return names.join(revenue, "customer_id").select(
        "customer_id", "name", (F.col("revenue") * F.col("_rows")).alias("revenue")
    )


def lifetime_value(purchases: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Total revenue of each (customer_id, name) with at least one valued line."""
    exact = lifetime_value_exact(purchases, products, customers)
    return exact.select("customer_id", "name", F.col("revenue").cast("double").alias("revenue_generated"))


def lifetime_value_rank(purchases: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime value with `clv_rank`, the SQL RANK() by exact revenue, highest first."""
    exact = lifetime_value_exact(purchases, products, customers)
    ranked = global_rank(exact, "revenue", ["customer_id", "name"], rank_col="clv_rank")
    return ranked.select(
        "customer_id",
        "name",
        F.col("revenue").cast("double").alias("revenue_generated"),
        "clv_rank",
    )


def top_value_customers(
    purchases: DataFrame, products: DataFrame, customers: DataFrame, percent: int = 5
) -> DataFrame:
    """Customers whose `clv_rank` is within the top `percent`, ties at the cut kept."""
    # Written once, so counting and filtering read the same ranked rows.
    ranked = cut_lineage(lifetime_value_rank(purchases, products, customers))
    n = ranked.count()
    cut = -((-n * percent) // 100)  # ceil(n * percent / 100) in integers
    return ranked.filter(F.col("clv_rank") <= cut)


def top_value_customers_by_city(
    customers: DataFrame, purchases: DataFrame, products: DataFrame, percent: int = 5
) -> DataFrame:
    """The top `percent` of buyers by revenue within each city, ties at the cut kept."""
    sums = _basket_sums(purchases, products).groupBy("customer_id").agg(F.sum("value").alias("value"))
    cities = customers.groupBy("customer_id", "city").agg(F.count("*").alias("_rows"))
    cand = cities.join(sums, "customer_id").select(
        "city", "customer_id", (F.col("value") * F.col("_rows")).alias("revenue")
    )
    ranked = rank_within_groups(cand, ["city"], "revenue", ["customer_id"], rank_col="city_rank")
    sizes = cand.groupBy(F.col("city").alias("_city")).agg(F.count("*").alias("_n"))
    with_n = ranked.join(sizes, ranked["city"].eqNullSafe(sizes["_city"]))
    cut = -F.floor(-(F.col("_n") * percent) / F.lit(100))  # ceil(n * percent / 100)
    return with_n.filter(F.col("city_rank") <= cut).select(
        "city",
        "customer_id",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("city_rank").cast("int"),
    )


def _units_per_buyer_product(purchases: DataFrame) -> DataFrame:
    return (
        sold_lines(purchases)
        .filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("_units"))
    )


def top_products_by_city(
    customers: DataFrame, purchases: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """The `top_n` products by units sold to customers of each city, ranked 1..top_n."""
    units = _units_per_buyer_product(purchases)
    rows = products.groupBy("product_id").agg(F.count("*").alias("_k"))
    cities = customers.select("customer_id", "city")
    per_city = (
        units.join(rows, "product_id")
        .join(cities, "customer_id")
        .groupBy("city", "product_id")
        .agg(F.sum(F.col("_units") * F.col("_k")).cast("long").alias("units"))
    )
    ranked = top_k_per_group(
        per_city, ["city"], [F.col("units").desc(), F.col("product_id").asc()], top_n
    )
    return ranked.select("city", "product_id", "units", F.col("rank").cast("int"))


def category_revenue_share_by_city(
    customers: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Revenue per (city, category) and its share of the city's revenue."""
    units = _units_per_buyer_product(purchases)
    catalog = products.select("product_id", "category", "price")
    per_buyer = (
        units.join(catalog, "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum(F.col("price") * F.col("_units")).alias("_value"))
    )
    per_city = (
        per_buyer.join(customers.select("customer_id", "city"), "customer_id")
        .groupBy("city", "category")
        .agg(F.sum("_value").alias("_revenue"))
    )
    totals = per_city.groupBy(F.col("city").alias("_city")).agg(F.sum("_revenue").alias("_total"))
    joined = per_city.join(totals, per_city["city"].eqNullSafe(totals["_city"]))
    share = F.when(
        F.col("_total") != 0, F.col("_revenue").cast("double") / F.col("_total").cast("double")
    )
    return joined.select(
        "city",
        "category",
        F.col("_revenue").cast("double").alias("revenue"),
        share.cast("double").alias("share"),
    )


def clv_deciles(purchases: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Ten equal-count deciles of lifetime value, highest first, with their sums and bounds."""
    exact = lifetime_value_exact(purchases, products, customers)
    order = [
        F.col("revenue").desc(),
        F.col("customer_id").asc(),
        F.col("name").asc_nulls_first(),
    ]
    positioned = global_positions(exact, order, pos_col="_pos")
    n = F.lit(positioned.count())
    decile = (F.floor((F.col("_pos") - 1) * 10 / n) + 1).cast("int")
    return positioned.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("customers"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.min("revenue").cast("double").alias("min_revenue"),
        F.max("revenue").cast("double").alias("max_revenue"),
    )


def _quintile_score(pos: str, n) -> F.Column:
    return (5 - F.floor((F.col(pos) - 1) * 5 / n)).cast("int")


def rfm_measures(purchases: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """Recency (days), frequency (baskets) and exact monetary value per buying customer."""
    lines = sold_lines(purchases).filter(
        F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull()
    )
    prices = products.select("product_id", "price")
    valued = lines.join(prices, "product_id").select(
        "customer_id", "purchase_id", "purchase_date", (F.col("price") * F.col("quantity")).alias("value")
    )
    return valued.groupBy("customer_id").agg(
        F.date_diff(F.lit(as_of or today()).cast("date"), F.max("purchase_date")).alias("recency_days"),
        F.count_distinct("purchase_id").alias("frequency"),
        F.sum("value").alias("monetary"),
    )


def rfm_scores(purchases: DataFrame, products: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary value, each scored 5 (best) to 1 by quintile."""
    measures = cut_lineage(rfm_measures(purchases, products, as_of))
    n = F.lit(measures.count())
    cid = F.col("customer_id").asc()
    r = global_positions(measures, [F.col("recency_days").asc(), cid], "_r")
    f = global_positions(r, [F.col("frequency").desc(), cid], "_f")
    m = global_positions(f, [F.col("monetary").desc(), cid], "_m")
    return m.select(
        "customer_id",
        F.col("recency_days").cast("int"),
        F.col("frequency").cast("long"),
        F.col("monetary").cast("double"),
        _quintile_score("_r", n).alias("r_score"),
        _quintile_score("_f", n).alias("f_score"),
        _quintile_score("_m", n).alias("m_score"),
    )


def lapsed_customers(purchases: DataFrame, as_of: str | None = None, gap_days: int = 180) -> DataFrame:
    """Buyers whose latest sold line is more than `gap_days` before `as_of`."""
    lines = sold_lines(purchases).filter(
        F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull()
    )
    last = lines.groupBy("customer_id").agg(
        F.max("purchase_date").alias("last_purchase"),
        F.count_distinct("purchase_id").alias("baskets"),
    )
    since = F.date_diff(F.lit(as_of or today()).cast("date"), F.col("last_purchase"))
    return last.select(
        "customer_id", "last_purchase", since.cast("int").alias("days_since"), "baskets"
    ).filter(F.col("days_since") > gap_days)


def new_and_returning_buyers_daily(purchases: DataFrame) -> DataFrame:
    """Per purchase date: distinct buyers, first-time buyers and returning buyers."""
    lines = sold_lines(purchases).filter(
        F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull()
    )
    days = lines.select("customer_id", "purchase_date").distinct()
    firsts = lines.groupBy("customer_id").agg(F.min("purchase_date").alias("_first"))
    tagged = days.join(firsts, "customer_id")
    is_new = F.col("purchase_date") == F.col("_first")
    return tagged.groupBy("purchase_date").agg(
        F.count("*").alias("buyers"),
        F.count_if(is_new).alias("new_buyers"),
        F.count_if(~is_new).alias("returning_buyers"),
    )


def signup_cohort_retention(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Active buyers per signup-month cohort and months since signup, with retention."""
    cohorts = (
        customers.filter(F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.trunc(F.min("signup_date"), "month").alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = (
        sold_lines(purchases)
        .filter(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
        .select("customer_id", F.trunc("purchase_date", "month").alias("month"))
        .distinct()
    )
    months = F.months_between("month", "cohort_month").cast("int")
    joined = active.join(cohorts, "customer_id").select(
        "cohort_month", months.alias("months_since"), "customer_id"
    ).filter(F.col("months_since") >= 0)
    counts = joined.groupBy("cohort_month", "months_since").agg(
        F.count("*").alias("active_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def repeat_purchase_rate(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: buyers, buyers with two or more baskets in it, and their share."""
    lines = sold_lines(purchases).filter(
        F.col("customer_id").isNotNull() & F.col("purchase_id").isNotNull()
    )
    items = lines.select("customer_id", "purchase_id", "product_id").distinct()
    cats = products.select("product_id", "category").distinct()
    baskets = (
        items.join(cats, "product_id")
        .select("category", "customer_id", "purchase_id")
        .distinct()
        .groupBy("category", "customer_id")
        .agg(F.count("*").alias("_baskets"))
    )
    per_cat = baskets.groupBy("category").agg(
        F.count("*").alias("buyers"), F.count_if(F.col("_baskets") >= 2).alias("repeat_buyers")
    )
    return per_cat.withColumn(
        "repeat_rate", (F.col("repeat_buyers") / F.col("buyers")).cast("double")
    )


def customer_360(
    customers: DataFrame, purchases: DataFrame, products: DataFrame, browsing: DataFrame
) -> DataFrame:
    """One profile row per customer id: revenue, baskets, purchase span, views, favourite category."""
    ids = customers.select("customer_id").distinct()
    revenue = _revenue_per_customer(purchases, products)
    history = purchases.groupBy("customer_id").agg(
        F.count_distinct("purchase_id").alias("baskets"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    # One pass over the views: counts and latest time per (customer, product),
    # written once and read by both the view totals and the category counts.
    per_product = cut_lineage(
        browsing.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("_n"), F.max("view_timestamp").alias("_last"))
    )
    views = per_product.groupBy("customer_id").agg(
        F.sum("_n").alias("views"), F.max("_last").alias("last_view")
    )
    cats = products.select("product_id", "category").filter(F.col("category").isNotNull())
    cat_views = (
        per_product.join(cats, "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("_n").alias("_n"))
    )
    # Most viewed category first, ties to the smallest category text.
    top = cat_views.groupBy("customer_id").agg(
        F.min_by("category", F.struct(F.negative("_n"), F.col("category"))).alias("top_category")
    )
    return (
        ids.join(revenue, "customer_id", "left")
        .join(history, "customer_id", "left")
        .join(views, "customer_id", "left")
        .join(top, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.col("baskets"), F.lit(0)).cast("long").alias("baskets"),
            "first_purchase",
            "last_purchase",
            F.coalesce(F.col("views"), F.lit(0)).cast("long").alias("views"),
            F.col("last_view").cast(T.TimestampNTZType()),
            "top_category",
        )
    )


AGE_BRACKETS_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT *, CASE WHEN age BETWEEN 18 AND 25 THEN '18-25'
               WHEN age BETWEEN 26 AND 35 THEN '26-35'
               WHEN age BETWEEN 36 AND 50 THEN '36-50'
               ELSE 'unclassified' END AS age_bracket
FROM clean_customers"""

_PAIRS_WITH_CUSTOMERS = f"""WITH {CLEAN_TABLES_SQL},
valued AS (
  SELECT l.purchase_id, l.customer_id, l.product_id, l.quantity, p.price * l.quantity AS value
  FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
  WHERE l.quantity > 0
),
bracketed AS (
  SELECT *, CASE WHEN age BETWEEN 18 AND 25 THEN '18-25'
                 WHEN age BETWEEN 26 AND 35 THEN '26-35'
                 WHEN age BETWEEN 36 AND 50 THEN '36-50'
                 ELSE 'unclassified' END AS age_bracket
  FROM clean_customers
),
pairs AS (
  SELECT v.*, c.name, c.city, c.age_bracket
  FROM valued v JOIN bracketed c ON v.customer_id = c.customer_id
)"""

SEGMENT_METRICS_SQL = f"""{_PAIRS_WITH_CUSTOMERS}
SELECT city, age_bracket,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_purchase_value,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT customer_id) AS num_customers,
       count(DISTINCT purchase_id) AS num_purchases
FROM pairs GROUP BY city, age_bracket"""

LIFETIME_VALUE_SQL = f"""{_PAIRS_WITH_CUSTOMERS}
SELECT customer_id, name, CAST(sum(value) AS DOUBLE) AS revenue_generated
FROM pairs GROUP BY customer_id, name"""

_LTV_EXACT = f"""{_PAIRS_WITH_CUSTOMERS},
ltv AS (SELECT customer_id, name, sum(value) AS revenue FROM pairs GROUP BY customer_id, name),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS clv_rank FROM ltv)"""

LIFETIME_VALUE_RANK_SQL = f"""{_LTV_EXACT}
SELECT customer_id, name, CAST(revenue AS DOUBLE) AS revenue_generated, clv_rank FROM ranked"""

TOP_VALUE_CUSTOMERS_SQL = f"""{_LTV_EXACT}
SELECT customer_id, name, CAST(revenue AS DOUBLE) AS revenue_generated, clv_rank FROM ranked
WHERE clv_rank <= (SELECT (count(*) * 5 + 99) // 100 FROM ranked)"""

TOP_VALUE_CUSTOMERS_BY_CITY_SQL = f"""{_PAIRS_WITH_CUSTOMERS},
cand AS (SELECT city, customer_id, sum(value) AS revenue FROM pairs GROUP BY city, customer_id),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY city ORDER BY revenue DESC) AS city_rank,
         count(*) OVER (PARTITION BY city) AS n
  FROM cand
)
SELECT city, customer_id, CAST(revenue AS DOUBLE) AS revenue, CAST(city_rank AS INTEGER) AS city_rank
FROM ranked WHERE city_rank <= (n * 5 + 99) // 100"""

CLV_DECILES_SQL = f"""{_PAIRS_WITH_CUSTOMERS},
ltv AS (SELECT customer_id, name, sum(value) AS revenue FROM pairs GROUP BY customer_id, name),
pos AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id ASC, name ASC NULLS FIRST) AS p,
         count(*) OVER () AS n
  FROM ltv
)
SELECT CAST(1 + floor(10 * (p - 1) / n) AS INTEGER) AS decile, count(*) AS customers,
       CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(min(revenue) AS DOUBLE) AS min_revenue,
       CAST(max(revenue) AS DOUBLE) AS max_revenue
FROM pos GROUP BY 1"""

RFM_SCORES_SQL = f"""WITH {CLEAN_TABLES_SQL},
lines AS (
  SELECT l.customer_id, l.purchase_id, l.purchase_date, p.price * l.quantity AS value
  FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
  WHERE l.quantity > 0 AND l.customer_id IS NOT NULL AND l.purchase_date IS NOT NULL
),
m AS (
  SELECT customer_id, CAST(DATE '2026-12-31' - max(purchase_date) AS INTEGER) AS recency_days,
         count(DISTINCT purchase_id) AS frequency, sum(value) AS monetary
  FROM lines GROUP BY customer_id
),
p AS (
  SELECT *, count(*) OVER () AS n,
    row_number() OVER (ORDER BY recency_days ASC, customer_id) AS pr,
    row_number() OVER (ORDER BY frequency DESC, customer_id) AS pf,
    row_number() OVER (ORDER BY monetary DESC, customer_id) AS pm
  FROM m
)
SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency,
       CAST(monetary AS DOUBLE) AS monetary,
       CAST(5 - floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (pm - 1) / n) AS INTEGER) AS m_score
FROM p"""

LAPSED_CUSTOMERS_SQL = f"""WITH {CLEAN_TABLES_SQL},
last AS (
  SELECT customer_id, max(purchase_date) AS last_purchase, count(DISTINCT purchase_id) AS baskets
  FROM clean_purchases
  WHERE quantity > 0 AND customer_id IS NOT NULL AND purchase_date IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, last_purchase, CAST(DATE '2026-12-31' - last_purchase AS INTEGER) AS days_since,
       baskets
FROM last WHERE DATE '2026-12-31' - last_purchase > 180"""

NEW_AND_RETURNING_BUYERS_DAILY_SQL = f"""WITH {CLEAN_TABLES_SQL},
lines AS (
  SELECT customer_id, purchase_date FROM clean_purchases
  WHERE quantity > 0 AND customer_id IS NOT NULL AND purchase_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(purchase_date) AS first_date FROM lines GROUP BY customer_id)
SELECT l.purchase_date, count(DISTINCT l.customer_id) AS buyers,
       count(DISTINCT CASE WHEN l.purchase_date = f.first_date THEN l.customer_id END) AS new_buyers,
       count(DISTINCT l.customer_id)
         - count(DISTINCT CASE WHEN l.purchase_date = f.first_date THEN l.customer_id END)
         AS returning_buyers
FROM lines l JOIN firsts f USING (customer_id)
GROUP BY l.purchase_date"""

SIGNUP_COHORT_RETENTION_SQL = f"""WITH {CLEAN_TABLES_SQL},
cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', min(signup_date)) AS DATE) AS cohort_month
  FROM customers WHERE signup_date IS NOT NULL GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month
  FROM clean_purchases
  WHERE quantity > 0 AND customer_id IS NOT NULL AND purchase_date IS NOT NULL
),
joined AS (
  SELECT c.cohort_month,
         CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
         a.customer_id
  FROM active a JOIN cohorts c USING (customer_id)
)
SELECT j.cohort_month, j.months_since, count(*) AS active_customers, s.cohort_size,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM joined j JOIN sizes s USING (cohort_month)
WHERE j.months_since >= 0
GROUP BY j.cohort_month, j.months_since, s.cohort_size"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {CLEAN_TABLES_SQL},
pairs AS (
  SELECT p.category, l.customer_id, l.purchase_id
  FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
  WHERE l.quantity > 0 AND l.customer_id IS NOT NULL AND l.purchase_id IS NOT NULL
),
per AS (
  SELECT category, customer_id, count(DISTINCT purchase_id) AS b FROM pairs
  GROUP BY category, customer_id
)
SELECT category, count(*) AS buyers, count(*) FILTER (WHERE b >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE b >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM per GROUP BY category"""

CUSTOMER_360_SQL = f"""WITH {CLEAN_TABLES_SQL},
ids AS (SELECT DISTINCT customer_id FROM customers),
rev AS (
  SELECT l.customer_id, sum(p.price * l.quantity) AS revenue
  FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
  WHERE l.quantity > 0 GROUP BY l.customer_id
),
hist AS (
  SELECT customer_id, count(DISTINCT purchase_id) AS baskets, min(purchase_date) AS first_purchase,
         max(purchase_date) AS last_purchase
  FROM clean_purchases GROUP BY customer_id
),
vw AS (
  SELECT customer_id, count(*) AS views, max(view_timestamp) AS last_view
  FROM clean_browsing GROUP BY customer_id
),
cv AS (
  SELECT b.customer_id, p.category, count(*) AS n
  FROM clean_browsing b JOIN clean_products p ON b.product_id = p.product_id
  WHERE p.category IS NOT NULL GROUP BY b.customer_id, p.category
),
top AS (
  SELECT customer_id, category AS top_category FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, category ASC) AS r
    FROM cv) WHERE r = 1
)
SELECT i.customer_id, coalesce(CAST(r.revenue AS DOUBLE), 0.0) AS revenue,
       coalesce(h.baskets, 0) AS baskets, h.first_purchase, h.last_purchase,
       coalesce(v.views, 0) AS views, v.last_view, t.top_category
FROM ids i LEFT JOIN rev r USING (customer_id) LEFT JOIN hist h USING (customer_id)
LEFT JOIN vw v USING (customer_id) LEFT JOIN top t USING (customer_id)"""

TOP_PRODUCTS_BY_CITY_SQL = f"""{_PAIRS_WITH_CUSTOMERS},
per AS (SELECT city, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM pairs GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY units DESC, product_id ASC) AS INTEGER)
    AS rank FROM per) WHERE rank <= 10"""

CATEGORY_REVENUE_SHARE_BY_CITY_SQL = f"""WITH {CLEAN_TABLES_SQL},
triples AS (
  SELECT c.city, p.category, p.price * l.quantity AS value
  FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
  JOIN clean_customers c ON l.customer_id = c.customer_id
  WHERE l.quantity > 0
),
per AS (SELECT city, category, sum(value) AS revenue FROM triples GROUP BY 1, 2),
tot AS (SELECT city, sum(value) AS total FROM triples GROUP BY 1)
SELECT per.city, per.category, CAST(per.revenue AS DOUBLE) AS revenue,
       CASE WHEN tot.total = 0 THEN NULL
            ELSE CAST(per.revenue AS DOUBLE) / CAST(tot.total AS DOUBLE) END AS share
FROM per JOIN tot ON per.city IS NOT DISTINCT FROM tot.city"""
