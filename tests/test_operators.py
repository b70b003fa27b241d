"""Reusable operators against plain Spark equivalents on small built frames,
with a hot group, NULL keys and ties."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplytics.operators.pairs import pairs_within_groups, spread_join
from shoplytics.operators.ranking import (
    global_positions,
    global_rank,
    rank_within_groups,
    row_number_within_groups,
    top_k_per_group,
)


def _items(spark):
    # Group 1 is hot (40 items); group 2 small; a NULL group and a NULL item are ignored.
    rows = [(1, i) for i in range(40)] + [(2, 5), (2, 7), (2, 9), (None, 3), (3, None), (4, 8)]
    return spark.createDataFrame(rows, "g long, item long")


def test_pairs_within_groups_splits_hot_group_exactly(spark):
    items = _items(spark)
    got = sorted(tuple(r) for r in pairs_within_groups(items, "g", "item", chunk_rows=7).collect())
    want = sorted(
        (g, a, b)
        for g, members in ((1, range(40)), (2, (5, 7, 9)))
        for a, b in combinations(sorted(members), 2)
    )
    assert got == want


def test_spread_join_equals_plain_join(spark):
    left = spark.createDataFrame(
        [(c, k) for c in range(50) for k in ("hot",)] + [(1, "cold"), (2, None)], "c long, k string"
    )
    right = spark.createDataFrame(
        [("hot", p) for p in range(30)] + [("cold", 99), (None, 1)], "k string, p long"
    )
    got = sorted(tuple(r) for r in spread_join(left, right, ["k"], "c", target_rows=100).select("c", "k", "p").collect())
    want = sorted(tuple(r) for r in left.join(right, "k").select("c", "k", "p").collect())
    assert got == want


def test_spread_join_deals_its_output_evenly(spark):
    left = spark.range(20_000).select(F.col("id").alias("c"), F.when(F.col("id") % 10 < 9, 1).otherwise(2).alias("k"))
    right = spark.range(20).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("k"), F.col("id").alias("p"))
    made = spread_join(left, right, ["k"], "c", target_rows=20_000)
    sizes = [r[0] for r in made.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 400_000 and max(sizes) <= 4 * 20_000


def _values(spark):
    # A value shared by many rows, NULL groups and ties across groups.
    rows = [(i, "a" if i % 3 else None, 5 if i < 30 else i % 7) for i in range(60)]
    return spark.createDataFrame(rows, "id long, grp string, v long")


def test_positions_and_ranks_match_windows(spark):
    df = _values(spark)
    pos = global_positions(df, [F.col("v").desc(), F.col("id").asc()], "pos")
    ref = df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")))
    assert sorted(pos.collect()) == sorted(ref.collect())

    ranked = global_rank(df, "v", ["id"], rank_col="r")
    ref = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc())))
    assert sorted(ranked.select("id", "r").collect()) == sorted(ref.select("id", "r").collect())

    grouped = rank_within_groups(df, ["grp"], "v", ["id"], rank_col="r")
    ref = df.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy(F.col("v").desc())))
    assert sorted(grouped.select("id", "r").collect()) == sorted(ref.select("id", "r").collect())

    numbered = row_number_within_groups(df, ["grp"], [F.col("v").asc(), F.col("id").asc()], "n")
    ref = df.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy("v", "id")))
    assert sorted(numbered.select("id", "n").collect()) == sorted(ref.select("id", "n").collect())


def test_top_k(spark):
    df = _values(spark)
    top = top_k_per_group(df, ["grp"], [F.col("v").desc(), F.col("id").asc()], 2, "rank")
    assert top.count() == 4
    assert top.filter(F.col("grp").isNull()).select("id").orderBy("id").collect()[0][0] == 0


def test_visits_of_a_customer_spanning_many_slices(spark):
    import datetime as dt
    import random

    from shoplytics.plans.views import sessionize_views
    from shoplytics.sources.tables import BROWSING

    rng = random.Random(5)
    start = dt.datetime(2026, 12, 1)
    rows, t = [], start
    # Customer 1 is hot: 400 views, gaps of 0 to 45 minutes, some exactly 30.
    for i in range(400):
        t += dt.timedelta(minutes=rng.choice([0, 5, 29, 30, 31, 45]), microseconds=rng.randint(0, 3))
        rows.append((i, 1, rng.randint(1, 5), t))
    rows += [(900, 2, 1, start), (901, 2, 2, start + dt.timedelta(minutes=31)), (902, None, 1, start)]
    views = spark.createDataFrame(rows, BROWSING).repartition(7)
    got = sorted(
        (r["customer_id"], r["visit_start"], r["visit_end"], r["views"], r["products"])
        for r in sessionize_views(views).collect()
    )
    expected = []
    by_customer = {}
    for _, c, p, ts in rows:
        if c is not None:
            by_customer.setdefault(c, []).append((ts, p))
    for c, seen in by_customer.items():
        seen.sort()
        visit = [seen[0]]
        for prev, cur in zip(seen, seen[1:]):
            if cur[0] - prev[0] > dt.timedelta(minutes=30):
                expected.append((c, visit[0][0], visit[-1][0], len(visit), len({p for _, p in visit})))
                visit = []
            visit.append(cur)
        expected.append((c, visit[0][0], visit[-1][0], len(visit), len({p for _, p in visit})))
    assert got == sorted(expected)
