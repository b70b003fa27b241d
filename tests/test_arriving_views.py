"""Streams over views that arrive late or beside purchases, also stopped and started again."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from shoplytics import queries
from shoplytics.sources.tables import BROWSING, PURCHASES, Tables
from shoplytics.streaming import deliveries, matches

from compare import normalise

HOUR = dt.timedelta(hours=1)


def counts_between(rows):
    """The least and most views that each window and product may have.

    A view counts if its window ends within two hours of the latest time before its
    delivery. Whether one that is later than that counts is open until another delivery
    has passed.
    """
    rows = [r for r in rows if r.product_id is not None and r.view_timestamp is not None]
    latest, seen = {}, []
    for number in sorted({r.delivery_no for r in rows}):
        latest[number] = seen[-2:]
        seen.append(max([r.view_timestamp for r in rows if r.delivery_no == number] + seen[-1:]))
    least, most = Counter(), Counter()
    for r in rows:
        start = r.view_timestamp.replace(minute=0, second=0, microsecond=0)
        before = latest[r.delivery_no]
        if not before or start + HOUR > before[-1] - 2 * HOUR:
            least[start, r.product_id] += 1
        if len(before) < 2 or start + HOUR > before[0] - 2 * HOUR:
            most[start, r.product_id] += 1
    return least, most


def test_late_views_are_ignored_also_after_a_restart(spark, sf_small, tmp_path):
    views = Tables(spark, sf_small).view_deliveries.filter("view_timestamp is null or view_timestamp > '1971-01-01'")
    dirs = [str(tmp_path / d) for d in ("landed", "sink", "checkpoint")]
    deliveries.run_delivered_product_views(views.filter("delivery_no <= 5"), *dirs)
    found = deliveries.run_delivered_product_views(views, *dirs).collect()
    got = {(r.window_start, r.product_id): r.views for r in found}
    assert all(r.window_end - r.window_start == HOUR for r in found)
    least, most = counts_between(views.collect())
    assert sum(most.values()) < views.filter("product_id is not null and view_timestamp is not null").count()
    assert all(least[key] <= got.get(key, 0) <= most[key] for key in {*most, *got})


def test_matches_across_a_restart(spark, tmp_path):
    """Purchases of one run meet views of the next. All rows are made up here."""
    day = dt.date(2026, 11, 10)
    at = dt.datetime(2026, 11, 9, 12)
    bought = [(1, 5, 7, day, 1), (2, 5, 7, day + dt.timedelta(days=1), 2), (3, 5, 7, day, -1), (4, None, 7, day, 1)]
    later = [(5, 5, 7, day + dt.timedelta(days=40), 1)]
    viewed = [(1, 5, 7, at), (1, 5, 7, at), (2, 5, 7, at - dt.timedelta(days=1)), (3, 5, 8, at), (4, None, 7, at)]
    runs = [(bought, viewed[:1]), (later, viewed[1:]), (later, [(9, 5, 7, at + dt.timedelta(days=40))])]
    for i, (lines, views) in enumerate(runs):
        spark.createDataFrame(lines, PURCHASES).write.parquet(str(tmp_path / f"purchases/run{i}"))
        spark.createDataFrame(views, BROWSING).write.parquet(str(tmp_path / f"views/run{i}"))
        streams = (
            spark.readStream.schema(PURCHASES).parquet(str(tmp_path / "purchases/run*")),
            spark.readStream.schema(BROWSING).parquet(str(tmp_path / "views/run*")),
        )
        found = matches.run_purchases_after_views(*streams, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    want = [
        (*b, s, t) for lines, _ in runs for b in lines for _, views in runs for s, c, p, t in views
        if b[4] > 0 and b[1] == c is not None and b[2] == p and b[3] - dt.timedelta(days=7) <= t.date() <= b[3]
    ]
    assert normalise(found.collect()) == normalise(want)


def test_only_rows_that_can_still_match_are_carried_on(spark, tmp_path):
    """Purchases and views wait in files, not in executors, and leave when both sides have moved on. All rows are made up here."""
    day, noon = dt.date(2026, 11, 10), dt.datetime(2026, 11, 10, 12)
    later = dt.timedelta(days=30)
    lines = [(1, 5, 7, day, 1), (2, 5, 7, day + later, 1)]
    views = [(1, 5, 7, noon), (2, 5, 7, noon + later - dt.timedelta(days=8)), (3, 5, 7, noon + later)]
    spark.createDataFrame(lines, PURCHASES).write.parquet(f"{tmp_path}/purchases")
    spark.createDataFrame(views, BROWSING).write.parquet(f"{tmp_path}/views")
    streams = (
        spark.readStream.schema(PURCHASES).parquet(f"{tmp_path}/purchases"),
        spark.readStream.schema(BROWSING).parquet(f"{tmp_path}/views"),
    )
    query = matches.start_purchases_after_views(*streams, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert not query.recentProgress[0]["stateOperators"]
    waiting = spark.read.parquet(f"{tmp_path}/checkpoint/waiting").collect()
    assert {(r.purchase_id, r.session_id) for r in waiting} == {(2, None), (None, 2), (None, 3)}
