"""Views are moved between tasks once or twice, not once for each window or figure made from them."""

from __future__ import annotations

import datetime as dt

from shoplytics.plans import models

HOUR = dt.timedelta(hours=1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_features_count_days_and_sessions_without_copying_views(spark):
    noon = dt.datetime(2026, 12, 1, 12)
    rows = [(1, 5, 7, noon), (1, 5, 7, noon + HOUR), (2, 5, 7, noon + 24 * HOUR), (3, 5, 8, noon)]
    schema = "session_id long, customer_id long, product_id long, view_timestamp timestamp_ntz"
    found = models._view_features(spark.createDataFrame(rows, schema), dt.date(2026, 12, 1), dt.date(2026, 12, 3))
    got = {r.product_id: (r.views, r.view_days, r.days_since_view, r.sessions) for r in found.collect()}
    assert got == {7: (3, 2, 1, 2), 8: (1, 1, 2, 1)}
    assert "Expand" not in _plan(found)
