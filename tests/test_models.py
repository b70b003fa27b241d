"""Learned models: k-means laws, ALS against a popularity baseline on held-out
purchases, forecast shape, and propensity ranking on a held-out period."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplytics import queries
from shoplytics.plans import models
from shoplytics.plans.cleaning import CleanTables
from shoplytics.sources.storage import cut_lineage
from shoplytics.sources.tables import PRODUCTS, PURCHASES, Tables


@pytest.fixture(scope="module")
def clean(spark, sf_small):
    return CleanTables(Tables(spark, sf_small))


def test_kmeans_laws(spark, sf_small, clean):
    seg = queries.kmeans_customer_segments(spark, sf_small)
    feats = models.rfm_features(clean.purchases, clean.products, "2026-12-31")
    rows = feats.join(seg, "customer_id").toPandas()
    assert len(rows) == feats.count() == seg.count()
    assert sorted(rows["cluster"].unique()) == [0, 1, 2, 3, 4]
    x = rows[list(models.FEATURES)].to_numpy()
    centres = np.stack([x[rows["cluster"] == j].mean(axis=0) for j in range(5)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), rows["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_segments_write_the_customers_once(spark, monkeypatch):
    lines = [(c, c, 1, dt.date(2026, 12, 1) - dt.timedelta(days=c * c % 300), 1 + c % 17) for c in range(200)]
    products = spark.createDataFrame([(1, "cup", "home", Decimal(2))], PRODUCTS)
    written = []
    monkeypatch.setattr(models, "cut_lineage", lambda df, *name: written.append(name) or cut_lineage(df, *name))
    segments = models.kmeans_customer_segments(spark.createDataFrame(lines, PURCHASES), products, "2026-12-31")
    assert segments.count() == 200 and len(written) == 1


def test_als_output_rules(spark, sf_small, clean):
    recs = queries.als_recommendations(spark, sf_small)
    owned = clean.purchases.select("customer_id", "product_id").distinct()
    assert recs.join(owned, ["customer_id", "product_id"]).count() == 0
    assert recs.groupBy("customer_id", "product_id").count().filter("count > 1").count() == 0
    w = Window.partitionBy("customer_id").orderBy("rank")
    worse = recs.withColumn("_prev", F.lag("score").over(w)).filter(F.col("score") > F.col("_prev"))
    assert worse.count() == 0
    buyers = models.implicit_feedback(clean.purchases).select("customer_id").distinct().count()
    assert recs.select("customer_id").distinct().count() == buyers


def test_als_beats_popularity_on_held_out_baskets(spark, clean):
    lines = clean.purchases.filter(
        F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull()
    )
    last = lines.groupBy("customer_id").agg(
        F.max("purchase_date").alias("_last"), F.count_distinct("purchase_date").alias("_days")
    )
    tagged = lines.join(last, "customer_id")
    held = tagged.filter((F.col("_days") >= 2) & (F.col("purchase_date") == F.col("_last")))
    train = tagged.filter(~((F.col("_days") >= 2) & (F.col("purchase_date") == F.col("_last"))))
    train = train.select(*clean.purchases.columns)
    held_items = held.filter(F.col("quantity") > 0).select("customer_id", "product_id").distinct()
    users = held_items.select("customer_id").distinct()
    recs = models.als_recommendations(train, top_n=10)
    owned = train.select("customer_id", "product_id").distinct()
    popular = (
        models.implicit_feedback(train).groupBy("product_id").agg(F.sum("units").alias("u"))
        .orderBy(F.col("u").desc(), "product_id").limit(200)
        .withColumn("_pr", F.row_number().over(Window.orderBy(F.col("u").desc(), "product_id")))
    )
    base = (
        users.crossJoin(popular)
        .join(owned, ["customer_id", "product_id"], "left_anti")
        .withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy("_pr")))
        .filter("rank <= 10")
    )

    def hit_rate(top):
        hits = top.join(held_items, ["customer_id", "product_id"]).select("customer_id").distinct()
        return hits.join(users, "customer_id").count() / users.count()

    assert hit_rate(recs) >= hit_rate(base)


def test_forecast_covers_each_category_for_two_weeks(spark, sf_small):
    fc = queries.category_demand_forecast(spark, sf_small).toPandas()
    days = fc.groupby("category")["forecast_date"].nunique()
    assert (days == 14).all()
    assert (fc["units_forecast"] >= 0).all()


def test_propensity_ranks_held_out_buyers_above_chance(spark, clean):
    scored = models.purchase_propensity_model(
        clean.browsing, clean.purchases, clean.products, as_of="2026-11-30"
    )
    future = (
        clean.purchases.filter(
            (F.col("quantity") > 0)
            & (F.col("purchase_date") > F.lit(dt.date(2026, 11, 30)))
            & (F.col("purchase_date") <= F.lit(dt.date(2026, 12, 31)))
        )
        .select("customer_id", "product_id")
        .distinct()
        .withColumn("label", F.lit(1))
    )
    labelled = scored.join(future, ["customer_id", "product_id"], "left").fillna(0, ["label"])
    assert models.auc(labelled, "propensity", "label") > 0.6


def test_propensity_auc_on_held_out_purchases(spark, clean):
    cutoff, last = dt.date(2026, 12, 1), dt.date(2026, 12, 31)
    rows = models.purchase_propensity_auc(clean.browsing, clean.purchases, clean.products, cutoff, last)
    got = rows.toPandas()
    viewed = clean.browsing.filter("customer_id is not null and product_id is not null")
    viewed = viewed.filter("view_timestamp < timestamp_ntz'2026-12-02'").select("customer_id", "product_id")
    assert len(got) == viewed.distinct().count()
    buys = clean.purchases.filter("quantity > 0 and customer_id is not null").toPandas()
    before, after = buys[buys.purchase_date <= cutoff], buys[buys.purchase_date.between(cutoff, last, "right")]
    later = set(zip(after.customer_id, after.product_id))
    assert list(got.bought) == [pair in later for pair in zip(got.customer_id, got.product_id)]

    def area(score):
        ranks, wins = score.rank(), got.bought.sum()
        return (ranks[got.bought].sum() - wins * (wins + 1) / 2) / (wins * (len(got) - wins))

    assert got.auc.nunique() == 1 and abs(got.auc[0] - area(got.score)) < 1e-9
    buyers = before.groupby("product_id").customer_id.nunique()
    assert got.auc[0] >= area(got.product_id.map(buyers).fillna(0)) - 0.02
