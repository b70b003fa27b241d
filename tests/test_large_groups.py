"""Operators whose work must not grow with the square of one large group."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby
from math import sqrt

from pyspark.sql import functions as F

from shoplytics.operators.pairs import spread_join
from shoplytics.plans import recommend
from shoplytics.sources.tables import PURCHASES


def test_spread_join_writes_all_partners_of_a_right_row_together(spark):
    left = spark.range(2_000).select(F.col("id").alias("c"), F.lit(1).alias("k"))
    right = spark.range(1_000).select(F.lit(1).alias("k"), F.col("id").alias("p"))
    made = spread_join(left, right, ["k"], "c", target_rows=500_000)
    rows = made.select(F.spark_partition_id(), "p", "c").collect()
    assert len({(p, c) for _, p, c in rows}) == len(rows) == 2_000_000
    # Each run is a copy of a right row. With 1,000 right rows for each block of 62 left
    # rows there would be 32,000; blocks that cut both sides need a quarter.
    assert len([1 for _ in groupby(rows, key=lambda r: r[:2])]) < 12_000


def test_product_similarity_with_buyers_of_much_of_the_catalog(spark, monkeypatch):
    rng = random.Random(3)
    bought = {(c, p) for c in (1, 2, 3) for p in rng.sample(range(60), 25)}
    bought |= {(c, rng.randrange(70)) for c in range(10, 50) for _ in range(3)}
    rows = [(i, c, p, dt.date(2026, 1, 1), 1) for i, (c, p) in enumerate(sorted(bought))]
    formed = []
    plain = recommend.pairs_within_groups
    monkeypatch.setattr(
        recommend, "pairs_within_groups", lambda items, *a, **k: formed.append(items) or plain(items, *a, **k)
    )
    made = recommend.product_similarity(spark.createDataFrame(rows, PURCHASES), top_k=4, large_products=20)
    buyers = {p: {c for c, q in bought if q == p} for _, p in bought}
    want = set()
    for p, mine in buyers.items():
        near = [(len(mine & b) / sqrt(len(mine) * len(b)), len(mine & b), q) for q, b in buyers.items() if q != p and mine & b]
        near.sort(key=lambda x: (-x[0], -x[1], x[2]))
        want |= {(p, q, n, s, i + 1) for i, (s, n, q) in enumerate(near[:4])}
    got = made.collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert formed[0].agg(F.min("customer_id")).first()[0] >= 10
