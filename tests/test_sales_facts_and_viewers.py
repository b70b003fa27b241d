"""The consistent sales table and the daily viewer summaries against the whole tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplytics import queries
from shoplytics.plans import cleaning, sales_facts, viewers
from shoplytics.sources.tables import Tables

from compare import assert_same_bag, duck_rows

EXACT_VIEWERS_SQL = """
WITH v AS (
  SELECT DISTINCT p.category, CAST(b.view_timestamp AS DATE) AS d, b.customer_id
  FROM browsing b JOIN products p USING (product_id)
  WHERE b.customer_id IS NOT NULL AND p.category IS NOT NULL
)
SELECT category, f.d, l.d, count(DISTINCT customer_id)
FROM (SELECT unnest(['2026-10-01', '2026-10-31', '2026-12-02'])::DATE AS d) f,
     (SELECT unnest(['2026-10-01', '2026-10-31', '2026-11-05', '2026-12-31'])::DATE AS d) l, v
WHERE v.d BETWEEN f.d AND l.d GROUP BY ALL"""


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_sales_facts_and_invalid_lines_are_all_lines(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    bought, goods = cleaning.clean_purchases(t.purchases), cleaning.clean_products(t.products)
    paths = str(tmp_path / "sales"), str(tmp_path / "invalid")
    facts = sales_facts.sales_fact_table(bought, t.customers, goods, *paths)
    assert_same_bag(facts.select(bought.columns), data_dir, sales_facts.SALES_FACT_LINES_SQL)
    invalid = spark.read.parquet(paths[1])
    assert invalid.filter("reason is null").isEmpty()
    assert_same_bag(facts.select(bought.columns).unionByName(invalid.drop("reason")), data_dir, cleaning.CLEAN_PURCHASES_SQL)
    # Every id has one set of values, and they are its own.
    per_id = facts.groupBy("product_id").agg(F.count_distinct(F.struct("category", "unit_price")).alias("n"))
    assert per_id.filter("n > 1").isEmpty()
    offered = goods.select("product_id", F.col("price").alias("unit_price"))
    assert facts.join(offered, ["product_id", "unit_price"], "left_anti").isEmpty()
    assert facts.filter("line_value != cast(unit_price * quantity as double)").isEmpty()
    assert facts.filter("category != trim(lower(category)) or city = ''").isEmpty()


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_viewers_of_any_period(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = queries.category_viewers_any_period(spark, data_dir).cache()
    estimates = {tuple(r)[:3]: r.viewers_estimate for r in found.collect()}
    assert found.filter("viewers_estimate < 1 or first_day > last_day").isEmpty()
    exact = duck_rows(data_dir, EXACT_VIEWERS_SQL)[1]
    assert exact
    for *period, viewers_ in exact:
        assert abs(estimates[tuple(period)] - viewers_) <= 0.05 * viewers_
    asked = {(f, t) for _, f, t, _ in exact}
    assert sum(key[1:] in asked for key in estimates) == len(exact)


def test_new_day_leaves_earlier_summaries_alone(spark, tmp_path):
    day = dt.datetime(2026, 10, 1)
    views = spark.createDataFrame(
        [(c, 7, day + dt.timedelta(days=d)) for d in range(3) for c in range(d, 10)],
        "customer_id long, product_id long, view_timestamp timestamp_ntz",
    )
    goods = spark.createDataFrame([(7, "toys")], "product_id long, category string")
    store, days = tmp_path / "store", [day.date() + dt.timedelta(days=d) for d in range(3)]
    viewers.store_daily_viewers(views, goods, days[0], days[1], str(store))
    before = {f: f.stat().st_mtime_ns for f in store.rglob("day=*/*.parquet")}
    viewers.store_daily_viewers(views, goods, days[2], days[2], str(store))
    assert before and all(f.stat().st_mtime_ns == t for f, t in before.items())
    found = {tuple(r) for r in viewers.category_viewers(spark, str(store), days[0], days[2]).collect()}
    want = {("toys", days[a], days[b], 10 - a) for a in range(3) for b in range(a, 3)}
    assert found == want
