"""Page-view analytics: trends, daily and rolling counts, visits, sessions,
conversion and funnels, retargeting, and sketches of viewers and heavy hitters.

Date ranges are written on the raw `view_timestamp` (zoneless), so Parquet
row-group statistics can skip data outside the range; a view's date is the
calendar date of its time, with no time zone applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.times import today, wall_clock
from shoplytics.operators.ranking import range_slices
from shoplytics.plans.cleaning import CLEAN_TABLES_SQL
from shoplytics.plans.sales import sold_lines
from shoplytics.sources.storage import cut_lineage

VISIT_GAP_MINUTES = 30


def _day(value: str | dt.date | None) -> dt.date:
    value = value or today()
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _ranges(as_of: str | dt.date, days: int) -> tuple[dt.datetime, dt.datetime, dt.datetime]:
    """Start of the past range, start of the recent range, end (exclusive) of the recent range."""
    end = _day(as_of) + dt.timedelta(days=1)
    midnight = dt.datetime.combine(end, dt.time())
    return (
        midnight - dt.timedelta(days=2 * days),
        midnight - dt.timedelta(days=days),
        midnight,
    )


def _in_window(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    return (ts >= wall_clock(start)) & (ts < wall_clock(end))


def _growth(recent: str, past: str) -> list[Column]:
    diff = F.col(recent) - F.col(past)
    return [
        diff.cast("long").alias("view_difference"),
        F.when(F.col(past) != 0, diff / F.col(past)).cast("double").alias("growth_rate"),
    ]


def _recent_and_past(views: DataFrame, key: str, as_of, days: int) -> DataFrame:
    past_start, recent_start, end = _ranges(as_of, days)
    ts = F.col("view_timestamp")
    in_range = views.filter(_in_window(ts, past_start, end))
    is_recent = ts >= wall_clock(recent_start)
    return in_range.groupBy(key).agg(
        F.count_if(is_recent).alias("views_recent"), F.count_if(~is_recent).alias("views_past")
    )


def trending_products(
    browsing: DataFrame, products: DataFrame, as_of: str | None = None, days: int = 7
) -> DataFrame:
    """Views in the last `days` days against the `days` before, per product.

    One scan with two conditional counts replaces two scans and an outer join.
    """
    views = browsing.filter(F.col("product_id").isNotNull())
    counts = _recent_and_past(views, "product_id", as_of, days)
    catalog = products.select("product_id", "product_name", "category", "price")
    return (
        counts.join(catalog, "product_id", "left")
        .select(
            "product_id",
            "views_recent",
            "views_past",
            "product_name",
            "category",
            F.col("price").cast("double").alias("price"),
            *_growth("views_recent", "views_past"),
        )
        .orderBy(F.col("view_difference").desc(), F.col("product_id").asc())
    )


def trending_categories(
    browsing: DataFrame, products: DataFrame, as_of: str | None = None, days: int = 7
) -> DataFrame:
    """Views of each category in the last `days` days against the `days` before."""
    per_product = _recent_and_past(
        browsing.filter(F.col("product_id").isNotNull()), "product_id", as_of, days
    )
    cats = products.select("product_id", "category")
    counts = per_product.join(cats, "product_id").groupBy("category").agg(
        F.sum("views_recent").alias("views_recent"), F.sum("views_past").alias("views_past")
    )
    return counts.select(
        "category",
        F.col("views_recent").cast("long"),
        F.col("views_past").cast("long"),
        *_growth("views_recent", "views_past"),
    )


def daily_product_views(browsing: DataFrame) -> DataFrame:
    """Views, distinct viewers and distinct sessions per (view date, product)."""
    views = browsing.filter(F.col("product_id").isNotNull() & F.col("view_timestamp").isNotNull())
    return views.groupBy(F.to_date("view_timestamp").alias("view_date"), "product_id").agg(
        F.count("*").alias("views"),
        F.count_distinct("customer_id").alias("viewers"),
        F.count_distinct("session_id").alias("sessions"),
    )


def rolling_7day_views(browsing: DataFrame, window_days: int = 7) -> DataFrame:
    """Per product and viewing day: that day's views and views over the last `window_days` days.

    Views are first counted per (product, day), so each product's window runs
    over at most one row per calendar day of history.
    """
    views = browsing.filter(F.col("product_id").isNotNull() & F.col("view_timestamp").isNotNull())
    daily = views.groupBy("product_id", F.to_date("view_timestamp").alias("view_date")).agg(
        F.count("*").alias("views_day")
    )
    day_no = F.unix_date("view_date")
    span = (
        Window.partitionBy("product_id")
        .orderBy(day_no)
        .rangeBetween(-(window_days - 1), Window.currentRow)
    )
    return daily.select(
        "product_id", "view_date", "views_day", F.sum("views_day").over(span).alias("views_7d")
    )


def sessionize_views(browsing: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Split each known viewer's views into visits at gaps longer than `gap_minutes`.

    Works for a viewer with any number of views. Views are range-partitioned on
    (customer, time) into balanced slices, so one customer's history may span
    several slices. Inside a slice each view is compared with the one before it;
    the first view of a slice is compared with the last view of the previous
    slice (one row per slice, collected to the driver). Visit starts are then
    counted in order, each slice offset by the starts of the slices before it,
    which numbers every visit without gathering a customer in one task.
    """
    spark = browsing.sparkSession
    views = browsing.filter(
        F.col("customer_id").isNotNull() & F.col("view_timestamp").isNotNull()
    ).select("customer_id", "product_id", "view_timestamp")
    order = [
        F.col("customer_id").asc(),
        F.col("view_timestamp").asc(),
        F.col("product_id").asc_nulls_first(),
    ]
    sliced = range_slices(views, order)
    lasts = sliced.groupBy("_part").agg(
        F.max_by(F.struct("customer_id", "view_timestamp"), "_mono").alias("_last")
    ).collect()
    carry, previous = [], (None, None)
    for row in sorted(lasts, key=lambda r: r["_part"]):
        carry.append((int(row["_part"]), previous[0], previous[1]))
        previous = (row["_last"]["customer_id"], row["_last"]["view_timestamp"])
    # One row per slice: bounded by the partition count.
    carry_rows = spark.createDataFrame(
        carry, "_part long, _carry_customer long, _carry_ts timestamp_ntz"
    )
    in_slice = Window.partitionBy("_part").orderBy("_mono")
    prev_customer = F.coalesce(F.lag("customer_id").over(in_slice), F.col("_carry_customer"))
    prev_ts = F.coalesce(F.lag("view_timestamp").over(in_slice), F.col("_carry_ts"))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    opens = (
        prev_customer.isNull()
        | (prev_customer != F.col("customer_id"))
        | (F.col("view_timestamp") > prev_ts + gap)
    )
    marked = sliced.join(F.broadcast(carry_rows), "_part").withColumn(
        "_start", opens.cast("long")
    )
    marked = cut_lineage(marked.withColumn("_local", F.sum("_start").over(in_slice)))
    totals = marked.groupBy("_part").agg(F.sum("_start").alias("s")).collect()
    offsets, running = [], 0
    for row in sorted(totals, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), running))
        running += int(row["s"] or 0)
    offset_rows = spark.createDataFrame(offsets, "_part long, _offset long")
    visits = marked.join(F.broadcast(offset_rows), "_part").withColumn(
        "_visit", F.col("_offset") + F.col("_local")
    )
    return visits.groupBy("_visit").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("view_timestamp").alias("visit_start"),
        F.max("view_timestamp").alias("visit_end"),
        F.count("*").alias("views"),
        F.count_distinct("product_id").alias("products"),
    ).drop("_visit")


def session_summary(browsing: DataFrame) -> DataFrame:
    """Per recorded session: views, distinct products and viewers, first and last view."""
    summary = browsing.groupBy("session_id").agg(
        F.count("*").alias("views"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("view_timestamp").alias("first_view"),
        F.max("view_timestamp").alias("last_view"),
    )
    seconds = F.expr("timestampdiff(MICROSECOND, first_view, last_view)") / 1_000_000.0
    return summary.withColumn("duration_seconds", seconds.cast("double"))


def view_to_purchase_conversion(
    browsing: DataFrame, purchases: DataFrame, window_days: int = 7
) -> DataFrame:
    """Per product: distinct viewers, those who bought it within `window_days` after a view, and the rate."""
    views = (
        browsing.filter(
            F.col("customer_id").isNotNull()
            & F.col("product_id").isNotNull()
            & F.col("view_timestamp").isNotNull()
        )
        .select("customer_id", "product_id", F.to_date("view_timestamp").alias("view_date"))
        .distinct()
    )
    buys = (
        sold_lines(purchases)
        .filter(
            F.col("customer_id").isNotNull()
            & F.col("product_id").isNotNull()
            & F.col("purchase_date").isNotNull()
        )
        .select("customer_id", "product_id", "purchase_date")
        .distinct()
    )
    hits = (
        views.join(buys, ["customer_id", "product_id"])
        .filter(
            (F.col("purchase_date") >= F.col("view_date"))
            & (F.col("purchase_date") <= F.date_add("view_date", window_days))
        )
        .select("product_id", "customer_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.count("*").alias("converted"))
    )
    viewers = views.select("product_id", "customer_id").distinct().groupBy("product_id").agg(
        F.count("*").alias("viewers")
    )
    joined = viewers.join(hits, "product_id", "left").select(
        "product_id", "viewers", F.coalesce(F.col("converted"), F.lit(0)).alias("converted")
    )
    return joined.withColumn(
        "conversion_rate", (F.col("converted") / F.col("viewers")).cast("double")
    )


def browse_to_buy_funnel(
    browsing: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Per category: customers who viewed it, bought in it, and did both."""
    cats = products.select("product_id", "category").distinct()
    viewed = (
        browsing.filter(F.col("customer_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
        .join(cats, "product_id")
        .select("customer_id", "category", F.lit(1).alias("_v"), F.lit(0).alias("_b"))
    )
    bought = (
        sold_lines(purchases)
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
        .join(cats, "product_id")
        .select("customer_id", "category", F.lit(0).alias("_v"), F.lit(1).alias("_b"))
    )
    both = viewed.unionByName(bought).groupBy("category", "customer_id").agg(
        F.max("_v").alias("_v"), F.max("_b").alias("_b")
    )
    per_cat = both.groupBy("category").agg(
        F.count_if(F.col("_v") == 1).alias("viewers"),
        F.count_if(F.col("_b") == 1).alias("buyers"),
        F.count_if((F.col("_v") == 1) & (F.col("_b") == 1)).alias("viewer_buyers"),
    )
    return per_cat.withColumn(
        "view_to_buy",
        F.when(F.col("viewers") > 0, F.col("viewer_buyers") / F.col("viewers")).cast("double"),
    )


def viewed_not_bought(
    browsing: DataFrame,
    purchases: DataFrame,
    as_of: str | None = None,
    days: int = 14,
    min_views: int = 3,
) -> DataFrame:
    """(customer, product) viewed at least `min_views` times in the last `days` days, never bought."""
    start = dt.datetime.combine(_day(as_of) - dt.timedelta(days=days - 1), dt.time())
    end = dt.datetime.combine(_day(as_of) + dt.timedelta(days=1), dt.time())
    views = browsing.filter(
        F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & _in_window(F.col("view_timestamp"), start, end)
    )
    counts = views.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("views"), F.max("view_timestamp").alias("last_view")
    ).filter(F.col("views") >= min_views)
    owned = purchases.select("customer_id", "product_id").distinct()
    return counts.join(owned, ["customer_id", "product_id"], "left_anti")


def approx_distinct_viewers(browsing: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct known viewers per product (HyperLogLog++, `relative_sd` standard error).

    Each task keeps one fixed-size sketch per product; sketches merge in the shuffle.
    """
    views = browsing.filter(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
    return views.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("long").alias("viewers_estimate")
    )


def approx_top_viewed_products(
    browsing: DataFrame, share: float = 0.01, max_rows: int = 100
) -> DataFrame:
    """Products holding at least `share` of all views, with their view counts.

    Views are counted per product with map-side partial aggregation (each task
    holds one counter per product it sees, spilling if needed), so no task holds
    the data; products are kept from 0.75 × `share` of the total up, which lies
    inside the required band, and at most `max_rows` of the heaviest are returned.
    """
    views = browsing.filter(F.col("product_id").isNotNull())
    counts = cut_lineage(views.groupBy("product_id").agg(F.count("*").alias("views_estimate")))
    total = counts.agg(F.sum("views_estimate")).collect()[0][0] or 0
    floor = 0.75 * share * total
    return (
        counts.filter(F.col("views_estimate") >= F.lit(floor))
        .orderBy(F.col("views_estimate").desc(), F.col("product_id").asc())
        .limit(max_rows)
    )


_TREND = """
  count(*) FILTER (WHERE CAST(view_timestamp AS DATE) BETWEEN DATE '{as_of}' - {recent_lo}
                   AND DATE '{as_of}') AS views_recent,
  count(*) FILTER (WHERE CAST(view_timestamp AS DATE) BETWEEN DATE '{as_of}' - {past_lo}
                   AND DATE '{as_of}' - {past_hi}) AS views_past"""


def _trend_sql(as_of: str, days: int) -> str:
    body = _TREND.format(as_of=as_of, recent_lo=days - 1, past_lo=2 * days - 1, past_hi=days)
    return f"""WITH {CLEAN_TABLES_SQL},
counts AS (
  SELECT product_id, {body}
  FROM clean_browsing WHERE product_id IS NOT NULL AND view_timestamp IS NOT NULL
  GROUP BY product_id
)
SELECT c.product_id, c.views_recent, c.views_past, p.product_name, p.category,
       CAST(p.price AS DOUBLE) AS price,
       c.views_recent - c.views_past AS view_difference,
       CASE WHEN c.views_past = 0 THEN NULL
            ELSE CAST(c.views_recent - c.views_past AS DOUBLE) / c.views_past END AS growth_rate
FROM counts c LEFT JOIN clean_products p ON c.product_id = p.product_id
WHERE c.views_recent + c.views_past > 0"""


TRENDING_PRODUCTS_SQL = _trend_sql("2026-12-31", 7)
TRENDING_PRODUCTS_DAILY_SQL = _trend_sql("2026-12-31", 1)

TRENDING_CATEGORIES_SQL = f"""WITH {CLEAN_TABLES_SQL},
counts AS (
  SELECT p.category, {_TREND.format(as_of="2026-12-31", recent_lo=6, past_lo=13, past_hi=7)}
  FROM clean_browsing b JOIN clean_products p ON b.product_id = p.product_id
  WHERE b.view_timestamp IS NOT NULL
  GROUP BY p.category
)
SELECT category, views_recent, views_past, views_recent - views_past AS view_difference,
       CASE WHEN views_past = 0 THEN NULL
            ELSE CAST(views_recent - views_past AS DOUBLE) / views_past END AS growth_rate
FROM counts WHERE views_recent + views_past > 0"""

DAILY_PRODUCT_VIEWS_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT CAST(view_timestamp AS DATE) AS view_date, product_id, count(*) AS views,
       count(DISTINCT customer_id) AS viewers, count(DISTINCT session_id) AS sessions
FROM clean_browsing WHERE product_id IS NOT NULL AND view_timestamp IS NOT NULL
GROUP BY 1, 2"""

ROLLING_7DAY_VIEWS_SQL = f"""WITH {CLEAN_TABLES_SQL},
daily AS (
  SELECT product_id, CAST(view_timestamp AS DATE) AS view_date, count(*) AS views_day
  FROM clean_browsing WHERE product_id IS NOT NULL AND view_timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT d.product_id, d.view_date, d.views_day,
       (SELECT sum(x.views_day) FROM daily x WHERE x.product_id = d.product_id
          AND x.view_date BETWEEN d.view_date - 6 AND d.view_date) AS views_7d
FROM daily d"""

SESSIONIZE_VIEWS_SQL = f"""WITH {CLEAN_TABLES_SQL},
v AS (
  SELECT customer_id, product_id, view_timestamp FROM clean_browsing
  WHERE customer_id IS NOT NULL AND view_timestamp IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN lag(view_timestamp) OVER w IS NULL
                   OR view_timestamp - lag(view_timestamp) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS s
  FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY view_timestamp)
),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY view_timestamp
                         ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT customer_id, min(view_timestamp) AS visit_start, max(view_timestamp) AS visit_end,
       count(*) AS views, count(DISTINCT product_id) AS products
FROM numbered GROUP BY customer_id, visit"""

SESSION_SUMMARY_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT session_id, count(*) AS views, count(DISTINCT product_id) AS products,
       count(DISTINCT customer_id) AS customers, min(view_timestamp) AS first_view,
       max(view_timestamp) AS last_view,
       (epoch_us(max(view_timestamp)) - epoch_us(min(view_timestamp))) / 1000000.0 AS duration_seconds
FROM clean_browsing GROUP BY session_id"""

VIEW_TO_PURCHASE_CONVERSION_SQL = f"""WITH {CLEAN_TABLES_SQL},
v AS (
  SELECT DISTINCT customer_id, product_id, CAST(view_timestamp AS DATE) AS d FROM clean_browsing
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND view_timestamp IS NOT NULL
),
b AS (
  SELECT DISTINCT customer_id, product_id, purchase_date FROM clean_purchases
  WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND purchase_date IS NOT NULL
),
conv AS (
  SELECT DISTINCT v.product_id, v.customer_id FROM v JOIN b
    ON v.customer_id = b.customer_id AND v.product_id = b.product_id
   AND b.purchase_date BETWEEN v.d AND v.d + 7
),
viewers AS (SELECT product_id, count(DISTINCT customer_id) AS viewers FROM v GROUP BY product_id),
converted AS (SELECT product_id, count(*) AS converted FROM conv GROUP BY product_id)
SELECT x.product_id, x.viewers, coalesce(c.converted, 0) AS converted,
       CAST(coalesce(c.converted, 0) AS DOUBLE) / x.viewers AS conversion_rate
FROM viewers x LEFT JOIN converted c USING (product_id)"""

BROWSE_TO_BUY_FUNNEL_SQL = f"""WITH {CLEAN_TABLES_SQL},
viewed AS (
  SELECT DISTINCT b.customer_id, p.category
  FROM clean_browsing b JOIN clean_products p ON b.product_id = p.product_id
  WHERE b.customer_id IS NOT NULL
),
bought AS (
  SELECT DISTINCT l.customer_id, p.category
  FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
  WHERE l.quantity > 0 AND l.customer_id IS NOT NULL
),
tagged AS (
  SELECT category, customer_id, max(v) AS v, max(b) AS b FROM (
    SELECT category, customer_id, 1 AS v, 0 AS b FROM viewed
    UNION ALL SELECT category, customer_id, 0, 1 FROM bought)
  GROUP BY category, customer_id
)
SELECT category, count(*) FILTER (WHERE v = 1) AS viewers, count(*) FILTER (WHERE b = 1) AS buyers,
       count(*) FILTER (WHERE v = 1 AND b = 1) AS viewer_buyers,
       CASE WHEN count(*) FILTER (WHERE v = 1) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE v = 1 AND b = 1) AS DOUBLE)
                 / count(*) FILTER (WHERE v = 1) END AS view_to_buy
FROM tagged GROUP BY category"""

VIEWED_NOT_BOUGHT_SQL = f"""WITH {CLEAN_TABLES_SQL},
v AS (
  SELECT customer_id, product_id, count(*) AS views, max(view_timestamp) AS last_view
  FROM clean_browsing
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    AND CAST(view_timestamp AS DATE) BETWEEN DATE '2026-12-31' - 13 AND DATE '2026-12-31'
  GROUP BY 1, 2
)
SELECT * FROM v WHERE views >= 3 AND NOT EXISTS (
  SELECT 1 FROM clean_purchases l WHERE l.customer_id = v.customer_id AND l.product_id = v.product_id)"""
