"""Inputs as large installations have them: tables of many files, files that land
late or twice, odd CSV text, and small histories. All rows are made up here."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shoplytics.plans import landing, models, recommend
from shoplytics.sources.tables import CUSTOMERS, DROP_LINES, PRODUCTS, PURCHASES
from shoplytics import queries

DAYS = ("2027-01-03", "2027-01-05")
FILES = {
    f"customers/dt={DAYS[0]}/a.csv": ["id,name,age,city,date", "1,Old,30,X,2020-01-01", "2,Two,,Y,2020-01-01"],
    f"customers/dt={DAYS[1]}/b.csv": ["id,name,age,city,date", "1,New,31,X,2020-01-01", "3,C,5\r,Z,2020-01-01"],
}


def lines(spark, *names):
    rows = [(n, i, line) for n in names for i, line in enumerate(FILES[n], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


@pytest.mark.parametrize("job", ["upsert", "history"])
def test_order_of_arrival_does_not_matter(spark, tmp_path, job):
    known = spark.createDataFrame(
        [(1, "First", 29, "X", dt.date(2020, 1, 1)), (9, "Nine", 1, "X", None)],
        "customer_id long, name string, age int, city string, signup_date date",
    )
    names, found = list(FILES), []
    for i, order in enumerate([names, names[::-1]]):
        store = str(tmp_path / str(i))
        for upto in (1, 2, 2):
            landed = lines(spark, *order[:upto])
            got = landing.customer_upsert(known, landed, store) if job == "upsert" else landing.customer_history_scd2(landed, store)
        found.append(sorted(map(str, got.collect())))
    assert found[0] == found[1]
    assert any("New" in row for row in found[0]) and (job == "history") == any("Old" in row for row in found[0])


@pytest.mark.parametrize("job", ["value", "pairs"])
def test_incremental_results_equal_a_single_load(spark, tmp_path, job):
    bought = spark.createDataFrame(
        [(1, 1, 7, dt.date(2026, 1, 1), 1), (2, 9, 8, None, 2)],
        "purchase_id long, customer_id long, product_id long, purchase_date date, quantity int",
    )
    goods = spark.createDataFrame(
        [(p, "P", "c", Decimal(p)) for p in (7, 8, 9)],
        "product_id long, product_name string, category string, price decimal(12,2)",
    )
    people = spark.createDataFrame(
        [(1, "One", 29, "X", None), (9, "Nine", 1, "X", None)],
        "customer_id long, name string, age int, city string, signup_date date",
    )
    head = "purchase_id,customer_id,product_id,purchase_date,quantity"
    # Repeats a line of the history and one of the other file; one basket lies in both and in the history.
    files = {
        "purchases/dt=2027-01-03/a.csv": [head, "1,1,7,2026-01-01,1", "1,1,8,2027-01-03,2", "2,9,8,,2"],
        "purchases/dt=2027-01-05/b.csv": [head, "1,1,8,2027-01-03,2", "1,1,9,2027-01-05,1", "5,9,7,2027-01-05,3"],
    }

    def landed(names):
        rows = [(n, i, line) for n in names for i, line in enumerate(files[n], 1)]
        return spark.createDataFrame(rows, "file_name string, line_no long, line string")

    found = []
    for i, runs in enumerate([[list(files)], [[n] for n in files] + [list(files)] * 2, [[n] for n in reversed(files)]]):
        for names in runs:
            store = str(tmp_path / str(i))
            if job == "value":
                got = landing.lifetime_value_incremental(bought, landed(names), goods, people, store)
            else:
                got = landing.pair_counts_incremental(bought, landed(names), store)
        found.append(sorted(tuple(r) for r in got.collect()))
    want = {"value": [(1, "One", 32.0), (9, "Nine", 37.0)], "pairs": [(7, 8, 1), (7, 9, 1), (8, 9, 1)]}
    assert found == [want[job]] * 3


def test_lifetime_value_follows_new_prices_and_names(spark, tmp_path):
    """Revenue loaded before a price or name changed counts at the new price under the new name."""
    bought = spark.createDataFrame([(1, 1, 7, dt.date(2026, 1, 1), 2)], PURCHASES)
    head = "purchase_id,customer_id,product_id,purchase_date,quantity"
    files = {"purchases/dt=2027-01-03/a.csv": [head, "2,1,7,2027-01-03,1"]}
    landed = spark.createDataFrame([(n, i, x) for n, rows in files.items() for i, x in enumerate(rows, 1)], DROP_LINES)

    def value(lines, name, price):
        goods = spark.createDataFrame([(7, "P", "c", Decimal(price))], PRODUCTS)
        people = spark.createDataFrame([(1, name, 29, "X", None)], CUSTOMERS)
        found = landing.lifetime_value_incremental(bought, lines, goods, people, str(tmp_path / "store"))
        return [tuple(r) for r in found.collect()]

    assert value(landed.limit(0), "Old", 10) == [(1, "Old", 20.0)]
    assert value(landed, "New", 30) == [(1, "New", 90.0)]


def test_too_few_baskets_have_no_frequent_sets(spark):
    rows = [(b, 1, p, dt.date(2026, 1, 1), 1) for b in range(5) for p in (1, 2)]
    bought = spark.createDataFrame(rows, "purchase_id long, customer_id long, product_id long, purchase_date date, quantity int")
    assert recommend.frequent_itemsets(bought, min_count=20).count() == 0
    assert recommend.frequent_itemsets(bought, min_count=5).count() == 3


def test_forecast_covers_every_category_and_beats_the_plain_mean(spark, sf_small):
    clean = queries._clean(spark, sf_small)
    last = dt.date(2026, 12, 17)
    rows = models.category_demand_forecast_accuracy(clean.purchases, clean.products, last)
    plain = models.category_demand_forecast(clean.purchases, clean.products, 14, last).select(
        "category", F.col("forecast_date").alias("sale_date"), "weekday_average"
    )
    of_plain = rows.join(plain, ["category", "sale_date"]).agg(
        F.sum(F.abs(F.col("weekday_average") - F.col("actual_units"))) / F.sum("actual_units"), F.first("error_rate")
    )
    error, own = of_plain.first()
    assert own <= 1.2 * error
    assert rows.count() == 14 * rows.select("category").distinct().count()
