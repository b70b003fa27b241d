"""Physical plans: no Cartesian products or row-at-a-time Python, filters reach
the Parquet scan, and the trend reads the view table once."""

from __future__ import annotations

import contextlib
import io

import pytest

from shoplytics import queries

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "segment_metrics",
        "top_products_by_category",
        "trending_products",
        "lifetime_value_rank",
        "pair_counts",
        "related_products",
        "basket_recommendations",
        "browsing_recommendations",
        "browsing_recommendations_top",
        "sessionize_views",
        "customer_360",
        "product_similarity",
        "similar_customers",
    ],
)
def test_no_cartesian_product_or_python(spark, sf_tiny, name):
    plan = _plan(getattr(queries, name)(spark, sf_tiny))
    assert not [f for f in FORBIDDEN if f in plan]


def test_trend_scans_views_once_with_pushed_range(spark, sf_tiny):
    df = queries.trending_products(spark, sf_tiny)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert plan.count("browsing.parquet") == 1
    assert "GreaterThanOrEqual(view_timestamp" in plan
    assert "LessThan(view_timestamp" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_tiny):
    plan = _plan(queries.related_products(spark, sf_tiny))
    assert plan.count("WindowGroupLimit") >= 2


def test_bought_products_are_not_copied_for_each_day_of_their_journey(spark, sf_tiny):
    plan = _plan(queries.purchase_journeys(spark, sf_tiny))
    assert plan.count("Generate explode(") == 1
