"""Streaming jobs end with the same rows as their batch definitions, including
after a restart that picks up a file landed after the first run."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shoplytics import queries
from shoplytics.plans import cleaning
from shoplytics.sources.tables import read_table
from shoplytics.streaming import purchases as stream_purchases

from compare import assert_same_bag


@pytest.mark.parametrize(
    "name, sql",
    [
        ("stream_running_revenue", stream_purchases.STREAM_RUNNING_REVENUE_SQL),
    ],
)
def test_stream_matches_batch(spark, odd_dir, name, sql):
    assert_same_bag(getattr(queries, name)(spark, odd_dir), odd_dir, sql)


def _split_views(spark, data_dir):
    """Write the view table as two files in a fresh folder: an early and a late part."""
    views = read_table(spark, data_dir, "browsing")
    folder = tempfile.mkdtemp(prefix="views-")
    cut = F.col("session_id") % 2 == 0
    views.filter(cut).coalesce(1).write.parquet(f"{folder}/first")
    views.filter(~cut | cut.isNull()).coalesce(1).write.parquet(f"{folder}/second")
    return folder


def test_running_revenue_restart(spark, sf_tiny):
    purchases = read_table(spark, sf_tiny, "purchases")
    incoming = tempfile.mkdtemp(prefix="incoming-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    catalog = cleaning.clean_products(read_table(spark, sf_tiny, "products"))
    early = F.coalesce(F.col("purchase_id"), F.lit(0)) % 3 == 0
    purchases.filter(early).coalesce(1).write.mode("append").parquet(incoming)
    lines = stream_purchases.purchase_stream(spark, incoming)
    stream_purchases.run_running_revenue(lines, catalog, f"{work}/sink", f"{work}/ck")
    purchases.filter(~early).coalesce(1).write.mode("append").parquet(incoming)
    lines = stream_purchases.purchase_stream(spark, incoming)
    result = stream_purchases.run_running_revenue(lines, catalog, f"{work}/sink", f"{work}/ck")
    assert_same_bag(result, sf_tiny, stream_purchases.STREAM_RUNNING_REVENUE_SQL)
