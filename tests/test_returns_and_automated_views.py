"""Returned units and viewers' peaks against plain versions, on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shoplytics.operators import ranking
from shoplytics.operators.ranking import running_total
from shoplytics.plans import automated_views, returns
from shoplytics.sources.storage import cut_lineage
from shoplytics.sources.tables import BROWSING, PURCHASES


def test_running_total_of_a_group_over_many_slices(spark):
    rows = [(None if i % 11 == 0 else i % 20 // 19, i, i % 7 - 3) for i in range(500)]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    want, sums = {}, defaultdict(int)
    for g, i, v in rows:
        sums[g] += v
        want[i] = sums[g]
    got = running_total(df.repartition(5), ["g"], [F.col("i").asc()], "v")
    assert {r.i: r.total for r in got.collect()} == want
    assert running_total(df.limit(0), ["g"], [F.col("i").asc()], "v").count() == 0


def _settled(rows):
    """Take one return after another, and units from the oldest sale left."""
    order = lambda r: (r[3], r[0] is None, r[0] or 0, r[4])
    known = [r for r in rows if None not in r[1:4]]
    left = {r: r[4] for r in sorted((r for r in known if r[4] > 0), key=order)}
    unmatched = {r: -r[4] for r in rows if r[4] < 0}
    for back in sorted((r for r in known if r[4] < 0), key=order):
        for sale in left:
            if sale[1:3] == back[1:3] and sale[3] <= back[3]:
                taken = min(left[sale], unmatched[back])
                left[sale] -= taken
                unmatched[back] -= taken
    kept = {r: left.get(r, r[4]) for r in rows if r[4] > 0}
    return kept, {r: n for r, n in unmatched.items() if n}


def test_returns_take_the_oldest_units_left(spark, tmp_path):
    rng = random.Random(5)
    maybe = lambda value: None if rng.random() < 0.04 else value
    day = lambda: dt.date(2026, 3, rng.randint(1, 9))
    rows = {
        (maybe(rng.randint(1, 40)), maybe(rng.randint(1, 3)), maybe(rng.randint(1, 3)), maybe(day()),
         rng.choice([-4, -2, -1, 0, 1, 2, 3]))
        for _ in range(600)
    }
    net = returns.sales_net_of_returns(spark.createDataFrame(sorted(rows, key=str), PURCHASES), str(tmp_path / "left"))
    kept, unmatched = _settled(rows)
    got = {tuple(r)[:5]: (r.returned_units, r.kept_units) for r in net.collect()}
    assert got == {r: (r[4] - n, n) for r, n in kept.items()}
    assert {tuple(r)[:5]: r[5] for r in spark.read.parquet(str(tmp_path / "left")).collect()} == unmatched
    empty = returns.sales_net_of_returns(spark.createDataFrame([], PURCHASES), str(tmp_path / "none"))
    assert empty.count() == 0


def test_views_of_machines_are_set_aside(spark, tmp_path):
    start = dt.datetime(2026, 10, 1)
    rows = [(1, 7, i, start + dt.timedelta(hours=6 * i)) for i in range(40)]  # four within any day
    rows += [(2, None, i, start + dt.timedelta(minutes=i)) for i in range(5)]
    rows += [(2, None, 9, start + dt.timedelta(days=1)), (2, None, 9, None), (3, 8, 1, None)]
    rows += [(None, None, i, start) for i in range(9)]  # of no known viewer
    views = spark.createDataFrame(rows, BROWSING)
    paths = str(tmp_path / "automated"), str(tmp_path / "kept")
    got = automated_views.separate_automated_views(views, *paths, most_views=4)
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        (7, None, 40, 4, False), (8, None, 1, 0, False), (None, 2, 7, 5, True),
    ]
    aside, kept = (spark.read.parquet(p) for p in paths)
    assert {r.session_id for r in aside.collect()} == {2} and aside.count() == 7
    assert aside.union(kept).exceptAll(views).isEmpty() and aside.count() + kept.count() == len(rows)


def test_peaks_across_weeks_are_found_without_writing_the_views(spark, monkeypatch):
    start = dt.datetime(2026, 12, 1)
    hours = [0, 1, 100, 210, 212, 216, 217, 234, 400, 1000]
    rows = [(1, 7, h, start + dt.timedelta(hours=h)) for h in hours] + [(2, 7, 1, None), (3, None, 1, None), (2, None, 1, None)]
    written = []
    monkeypatch.setattr(ranking, "cut_lineage", lambda df, *a: written.append(a) or cut_lineage(df, *a))
    peaks = automated_views.viewer_peaks(spark.createDataFrame(rows, BROWSING))
    # A new week begins at hour 216; the view of hour 234 comes when that of hour 210 has just ended.
    assert sorted(map(tuple, peaks.collect())) == [(False, 7, 11, 4), (True, 2, 1, 0), (True, 3, 1, 0)]
    assert not written
