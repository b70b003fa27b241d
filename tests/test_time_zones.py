"""View times are wall-clock times: results do not move with the session time zone."""

from __future__ import annotations

import pytest

from shoplytics import queries
from shoplytics.plans import landing, views

from compare import assert_same_bag


@pytest.mark.parametrize(
    "name, sql",
    [
        ("trending_products", views.TRENDING_PRODUCTS_SQL),
        ("viewed_not_bought", views.VIEWED_NOT_BOUGHT_SQL),
        ("session_summary", views.SESSION_SUMMARY_SQL),
        ("parse_browsing_files", landing.PARSE_BROWSING_FILES_SQL),
    ],
)
def test_results_ignore_session_time_zone(spark, sf_tiny, name, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_bag(getattr(queries, name)(spark, sf_tiny), sf_tiny, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
