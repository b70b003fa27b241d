"""Learned models: behavioural customer segments (k-means), implicit-feedback
recommendations (ALS), category demand forecasts and purchase propensity.

Training uses Spark ML, which fits on distributed data. Small model state
(k centres, standardisation constants) travels to executors as literals inside
expressions, never as a join.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.times import today, wall_clock
from shoplytics.operators.factor_search import best_items
from shoplytics.operators.ranking import global_positions
from shoplytics.plans.customers import rfm_measures
from shoplytics.plans.recommend import owned_products
from shoplytics.plans.sales import sold_lines
from shoplytics.sources.storage import cut_lineage

FEATURES = ("f_recency", "f_frequency", "f_monetary")


def rfm_features(purchases: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """Standardised log recency, frequency and monetary value per buying customer."""
    measures = rfm_measures(purchases, products, as_of)
    raw = measures.select(
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("f_monetary"),
    )
    raw = cut_lineage(raw)
    stats = raw.agg(
        *[F.avg(f).alias(f"m_{f}") for f in FEATURES],
        *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES],
    ).collect()[0]
    cols = []
    for f in FEATURES:
        mean = stats[f"m_{f}"] or 0.0
        sd = stats[f"s_{f}"] or 0.0
        scaled = F.col(f) - F.lit(mean)
        cols.append((scaled / F.lit(sd) if sd > 0 else scaled).alias(f))
    return raw.select("customer_id", *cols)


def _nearest(centres: list[tuple[float, ...]]) -> Column:
    """Index of the nearest centre (ties to the lower index), as a literal expression."""
    dists = [
        sum((F.col(f) - F.lit(c[i])) * (F.col(f) - F.lit(c[i])) for i, f in enumerate(FEATURES))
        for c in centres
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    choice = None
    for j in reversed(range(len(dists))):
        choice = F.when(dists[j] == best, j) if choice is None else F.when(dists[j] == best, j).otherwise(choice)
    return choice.cast("int")


def kmeans_customer_segments(
    purchases: DataFrame,
    products: DataFrame,
    as_of: str | None = None,
    k: int = 5,
    seed: int = 7,
    max_rounds: int = 1000,
) -> DataFrame:
    """Cluster buying customers into `k` segments of standardised log RFM features.

    Spark ML's k-means (k-means|| seeding) finds the clusters; Lloyd rounds then
    continue until no customer changes cluster, with each centre the exact mean
    of its members, so every customer ends nearest to its own cluster's centre.
    An emptied cluster is reseeded with the customer farthest from its centre.
    Raises if customers still move after `max_rounds`.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = rfm_features(purchases, products, as_of)
    distinct_points = feats.select(*FEATURES).distinct().limit(k).count()
    k_eff = max(1, min(k, distinct_points))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_v").transform(feats)
    model = KMeans(k=k_eff, seed=seed, featuresCol="_v", predictionCol="cluster", maxIter=50).fit(vectors)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    assigned = feats.withColumn("cluster", _nearest(centres)).withColumn("_moved", F.lit(True))
    for _ in range(max_rounds):
        rows = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES], F.max("_moved").alias("_moved")).collect()
        means = {r["cluster"]: tuple(r[f] for f in FEATURES) for r in rows}
        missing = [j for j in range(k_eff) if j not in means]
        if not missing and not any(r["_moved"] for r in rows):
            return assigned.select("customer_id", "cluster")
        if missing:
            means |= dict(zip(missing, _farthest(assigned, means, len(missing))))
        before, centres = centres, [means[j] for j in range(k_eff)]
        # Clusters follow from the centres, so no round writes or shuffles the customers.
        assigned = feats.withColumn("cluster", _nearest(centres))
        assigned = assigned.withColumn("_moved", F.col("cluster") != _nearest(before))
    raise RuntimeError(f"customers still change cluster after {max_rounds} rounds")


def _farthest(assigned: DataFrame, centres: dict, n: int) -> list[tuple[float, ...]]:
    dist = None
    for j, c in centres.items():
        d = sum((F.col(f) - F.lit(c[i])) * (F.col(f) - F.lit(c[i])) for i, f in enumerate(FEATURES))
        term = F.when(F.col("cluster") == j, d)
        dist = term if dist is None else F.coalesce(dist, term)
    rows = (
        assigned.select(*FEATURES, dist.alias("_d"))
        .orderBy(F.col("_d").desc_nulls_first())
        .limit(n)
        .collect()
    )
    return [tuple(r[f] for f in FEATURES) for r in rows]


def implicit_feedback(purchases: DataFrame) -> DataFrame:
    """Units bought per (customer, product) over sold lines with both ids known."""
    return (
        sold_lines(purchases)
        .filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").cast("double").alias("units"))
    )


def _dense_ids(ids: DataFrame, col: str, out: str) -> DataFrame:
    """Map distinct values of `col` to 0-based consecutive ints `out` (ALS needs int ids)."""
    numbered = global_positions(ids.select(col).distinct(), [F.col(col).asc()], pos_col="_p")
    return numbered.select(col, (F.col("_p") - 1).cast("int").alias(out))


# Blend weights of popularity tried on the validation split (0 = ALS alone).
POPULARITY_WEIGHTS = (0.0, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)


class _Recommender:
    """An implicit-feedback ALS model plus item popularity, with exact top-n
    retrieval of the blended score a(u, i) / a_max(u) + w · pop(i) / pop_max."""

    def __init__(self, feedback: DataFrame, rank: int, iterations: int, reg: float, alpha: float, seed: int):
        from pyspark.ml.recommendation import ALS

        feedback = cut_lineage(feedback)
        self.users = _dense_ids(feedback, "customer_id", "_u")
        self.items = _dense_ids(feedback, "product_id", "_i")
        train = cut_lineage(feedback.join(self.users, "customer_id").join(self.items, "product_id"))
        self.model = ALS(
            userCol="_u",
            itemCol="_i",
            ratingCol="units",
            implicitPrefs=True,
            rank=rank,
            maxIter=iterations,
            regParam=reg,
            alpha=alpha,
            seed=seed,
            nonnegative=True,
            coldStartStrategy="drop",
        ).fit(train)
        totals = train.groupBy("_i").agg(F.sum("units").alias("_pop"))
        top = totals.agg(F.max("_pop")).collect()[0][0] or 1.0
        self.popularity = totals.select("_i", (F.col("_pop") / F.lit(top)).alias("_p"))
        self.user_factors = self.model.userFactors.select(F.col("id").alias("_u"), F.col("features").alias("_uf"))
        self.item_factors = self.model.itemFactors.select(F.col("id").alias("_i"), F.col("features").alias("_vf"))

    def top(self, who: DataFrame, owned: DataFrame, weights: Sequence[float], top_n: int) -> DataFrame:
        """Exact top `top_n` items outside `owned` for each user of `who` (`_u`) and each weight, as arrays."""
        lists = owned.groupBy("_u").agg(F.collect_list("_i").alias("_own"))
        users = who.select("_u").join(self.user_factors, "_u").join(lists, "_u", "left")
        return best_items(users, self.item_factors.join(self.popularity, "_i"), weights, top_n)


def _owned_ids(rec: _Recommender, owned: DataFrame) -> DataFrame:
    return owned.join(rec.users, "customer_id").join(rec.items, "product_id").select("_u", "_i")


def _holdout_split(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training lines and held-out (customer, product) pairs: each customer's lines on
    its latest date are held out when it bought on two or more dates."""
    lines = purchases.filter(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
    last = lines.groupBy("customer_id").agg(
        F.max("purchase_date").alias("_last"), F.count_distinct("purchase_date").alias("_days")
    )
    tagged = purchases.join(last, "customer_id", "left")
    held_out = (F.col("_days") >= 2) & (F.col("purchase_date") == F.col("_last"))
    train = tagged.filter(~F.coalesce(held_out, F.lit(False))).select(*purchases.columns)
    held = (
        tagged.filter(F.coalesce(held_out, F.lit(False)) & (F.col("quantity") > 0))
        .select("customer_id", "product_id")
        .distinct()
    )
    return train, held


def choose_popularity_weight(
    purchases: DataFrame, top_n: int, weights=POPULARITY_WEIGHTS, **als_args
) -> float:
    """The blend weight with the best held-out hit rate (share of held-out customers
    with a held-out product among their `top_n`), smaller weights winning ties."""
    train, held = _holdout_split(purchases)
    rec = _Recommender(implicit_feedback(train), **als_args)
    owned = owned_products(train).filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    targets = held.join(rec.users, "customer_id").join(rec.items, "product_id").select("_u", "_i")
    held_items = cut_lineage(targets.groupBy("_u").agg(F.collect_set("_i").alias("_held")))
    top = rec.top(held_items, _owned_ids(rec, owned), weights, top_n)
    hit = F.arrays_overlap("_items", "_held")
    hits = dict(top.join(held_items, "_u").filter(hit).groupBy("_weight").count().collect())
    return max(enumerate(weights), key=lambda w: (hits.get(w[0], 0), -w[1]))[1]


def als_recommendations(
    purchases: DataFrame,
    top_n: int = 10,
    rank: int = 8,
    iterations: int = 12,
    reg: float = 0.1,
    alpha: float = 10.0,
    seed: int = 11,
    popularity_weight: float | None = None,
) -> DataFrame:
    """`top_n` unowned products per buying customer, learned from implicit feedback.

    ALS factorises units per (customer, product); each customer's ALS scores
    (scaled by their best) are blended with product popularity, whose weight is
    chosen on a held-out split of the customers' latest purchases unless given.
    Owned products (any line, returns included) are never recommended, and
    retrieval is exact for the blended score.
    """
    als_args = dict(rank=rank, iterations=iterations, reg=reg, alpha=alpha, seed=seed)
    if popularity_weight is None:
        popularity_weight = choose_popularity_weight(purchases, top_n, **als_args)
    rec = _Recommender(implicit_feedback(purchases), **als_args)
    owned = owned_products(purchases).filter(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    top = rec.top(rec.users, _owned_ids(rec, owned), [popularity_weight], top_n)
    top = top.select("_u", F.posexplode(F.arrays_zip("_items", "_scores")).alias("_at", "_r"))
    top = top.select("_u", F.col("_r._items").alias("_i"), (F.col("_at") + 1).alias("rank"), F.col("_r._scores").alias("score"))
    return top.join(rec.users, "_u").join(rec.items, "_i").select(
        "customer_id", F.col("rank").cast("int"), "product_id", F.col("score").cast("double")
    )


#: Days after which a day of history counts half in a forecast; None counts all days alike.
HALF_LIVES = (14, 28, 56, 112, 224, None)


def _daily_category_units(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per known category and day."""
    lines = sold_lines(purchases).filter(F.col("purchase_date").isNotNull())
    per_product_day = lines.groupBy("product_id", "purchase_date").agg(F.sum("quantity").alias("_q"))
    return (
        per_product_day.join(products.select("product_id", "category"), "product_id")
        .filter(F.col("category").isNotNull())
        .groupBy("category", "purchase_date")
        .agg(F.sum("_q").alias("units"))
    )


def _weekday_means(daily: DataFrame, start: dt.date, last: dt.date) -> DataFrame:
    """Per category and weekday, the mean units from `start` to `last`, one column `m<i>`
    for each of `HALF_LIVES`. Days without sales count as zero."""
    weights = [[0.0] * len(HALF_LIVES) for _ in range(7)]
    for age in range((last - start).days + 1):
        day = (last - dt.timedelta(days=age)).isoweekday() % 7
        for i, half in enumerate(HALF_LIVES):
            weights[day][i] += 0.5 ** (age / half) if half else 1.0
    names = [f"_w{i}" for i in range(len(HALF_LIVES))]
    # One row for each weekday.
    calendar = daily.sparkSession.createDataFrame(
        [(day + 1, *w) for day, w in enumerate(weights) if w[-1]],
        "_dow int, " + ", ".join(f"{n} double" for n in names),
    )
    age = F.date_diff(F.lit(last), F.col("purchase_date"))
    known = daily.filter(F.col("purchase_date").between(F.lit(start), F.lit(last)))
    sums = known.groupBy("category", F.dayofweek("purchase_date").alias("_dow")).agg(
        *[
            F.sum(F.col("units") * (F.pow(F.lit(0.5), age / half) if half else F.lit(1.0))).alias(f"_s{i}")
            for i, half in enumerate(HALF_LIVES)
        ]
    )
    weekdays = F.explode(F.sequence(F.lit(1), F.lit(7))).alias("_dow")
    every = known.select("category").distinct().select("category", weekdays).join(F.broadcast(calendar), "_dow")
    return every.join(sums, ["category", "_dow"], "left").select(
        "category",
        "_dow",
        *[(F.coalesce(f"_s{i}", F.lit(0.0)) / F.col(n)).alias(f"m{i}") for i, n in enumerate(names)],
    )


def _best_half_life(daily: DataFrame, start: dt.date, last: dt.date, days: int) -> int:
    """The place in `HALF_LIVES` that best forecasts the last `days` from those before; a
    plain mean unless another is better."""
    cut = last - dt.timedelta(days=days)
    if (cut - start).days < 7:
        return len(HALF_LIVES) - 1
    means = _weekday_means(daily, start, cut)
    target = _calendar(means, cut, days).join(daily, ["category", "purchase_date"], "left").fillna(0, ["units"])
    errors = target.join(means, ["category", "_dow"]).agg(
        *[F.sum(F.abs(F.col(f"m{i}") - F.col("units"))) for i in range(len(HALF_LIVES))]
    )
    found = list(errors.first())
    return min(range(len(found)), key=lambda i: (found[i] or 0.0, -i))


def _calendar(categories: DataFrame, after: dt.date, days: int) -> DataFrame:
    """Every category on each of the `days` following `after`."""
    first, last = after + dt.timedelta(days=1), after + dt.timedelta(days=days)
    return (
        categories.select("category")
        .distinct()
        .withColumn("purchase_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
        .withColumn("_dow", F.dayofweek("purchase_date"))
    )


def _forecast(daily: DataFrame, start: dt.date, last: dt.date, days: int) -> DataFrame:
    best = _best_half_life(daily, start, last, days)
    means = _weekday_means(daily, start, last)
    return _calendar(means, last, days).join(means, ["category", "_dow"]).select(
        "category",
        F.col("purchase_date").alias("forecast_date"),
        F.greatest(F.lit(0.0), F.col(f"m{best}")).alias("units_forecast"),
        F.col(f"m{len(HALF_LIVES) - 1}").alias("weekday_average"),
    )


def category_demand_forecast(
    purchases: DataFrame, products: DataFrame, horizon_days: int = 14, last: dt.date | None = None
) -> DataFrame:
    """Daily units per category for the `horizon_days` after `last`, the latest sale by default.

    The forecast is the category's mean units on that weekday over its whole
    history, recent days counting more. How much more is chosen by forecasting
    the latest `horizon_days` of the history from what came before. Every
    category that ever sold gets a forecast. `weekday_average` is the plain mean.
    """
    daily = _daily_category_units(purchases, products)
    if last is not None:
        daily = daily.filter(F.col("purchase_date") <= F.lit(last))
    daily = cut_lineage(daily, "daily-units")
    start, latest = daily.agg(F.min("purchase_date"), F.max("purchase_date")).first()
    if latest is None:
        return daily.sparkSession.createDataFrame(
            [], "category string, forecast_date date, units_forecast double, weekday_average double"
        )
    return _forecast(daily, start, last or latest, horizon_days)


def category_demand_forecast_accuracy(
    purchases: DataFrame, products: DataFrame, last: dt.date, days: int = 14
) -> DataFrame:
    """The forecast made on `last` against the sales of the `days` after it.

    `error_rate`, the same on every row, is the sum of absolute errors over the
    sum of units sold; null if nothing was sold.
    """
    forecast = category_demand_forecast(purchases, products, days, last)
    actual = _daily_category_units(purchases, products).withColumnRenamed("purchase_date", "forecast_date")
    rows = cut_lineage(
        forecast.join(actual, ["category", "forecast_date"], "left").select(
            "category",
            F.col("forecast_date").alias("sale_date"),
            F.coalesce("units", F.lit(0)).cast("long").alias("actual_units"),
            F.col("units_forecast").alias("forecast_units"),
        ),
        "forecast-errors",
    )
    wrong, sold = rows.agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))), F.sum("actual_units")
    ).first()
    return rows.withColumn("error_rate", F.lit(wrong / sold if sold else None).cast("double"))


def _view_features(browsing: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per (customer, product) viewed in [start, end]: view counts, days viewed, recency."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    views = browsing.filter(
        F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("view_timestamp") >= wall_clock(lo))
        & (F.col("view_timestamp") < wall_clock(hi))
    )
    return views.groupBy("customer_id", "product_id").agg(
        F.count("*").cast("double").alias("views"),
        # Sets of one customer's views of one product are small, and counting them moves each view once.
        F.size(F.collect_set(F.to_date("view_timestamp"))).cast("double").alias("view_days"),
        F.date_diff(F.lit(end), F.max(F.to_date("view_timestamp"))).cast("double").alias("days_since_view"),
        F.size(F.collect_set("session_id")).cast("double").alias("sessions"),
    )


def _history_features(purchases: DataFrame, products: DataFrame, before: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    lines = sold_lines(purchases).filter(
        F.col("purchase_date").isNotNull() & (F.col("purchase_date") < F.lit(before))
    )
    popularity = lines.groupBy("product_id").agg(F.log1p(F.sum("quantity").cast("double")).alias("popularity"))
    buyer = lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.log1p(F.count_distinct("purchase_id").cast("double")).alias("baskets")
    )
    cats = products.select("product_id", "category").distinct()
    cat_buys = (
        lines.filter(F.col("customer_id").isNotNull())
        .join(cats, "product_id")
        .groupBy("customer_id", "category")
        .agg(F.log1p(F.count("*").cast("double")).alias("category_lines"))
    )
    return popularity, buyer, cat_buys


PROPENSITY_FEATURES = ("views", "view_days", "days_since_view", "sessions", "popularity", "baskets", "category_lines")


def propensity_examples(
    browsing: DataFrame, purchases: DataFrame, products: DataFrame, end: dt.date, window_days: int
) -> DataFrame:
    """Feature rows for (customer, product) pairs viewed in the `window_days` up to `end`."""
    start = end - dt.timedelta(days=window_days - 1)
    base = _view_features(browsing, start, end)
    popularity, buyer, cat_buys = _history_features(purchases, products, end + dt.timedelta(days=1))
    cats = products.groupBy("product_id").agg(F.min("category").alias("category"))
    rows = (
        base.join(popularity, "product_id", "left")
        .join(buyer, "customer_id", "left")
        .join(cats, "product_id", "left")
        .join(cat_buys, ["customer_id", "category"], "left")
    )
    return rows.fillna(0.0, list(PROPENSITY_FEATURES))


def purchase_propensity_model(
    browsing: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    as_of: str | None = None,
    window_days: int = 30,
    horizon_days: int = 30,
) -> DataFrame:
    """Probability that a customer buys a product they viewed in the last `window_days`.

    A logistic regression learns from the window before: pairs viewed in the
    `window_days` ending `horizon_days` before `as_of`, labelled 1 when the
    customer bought the product in the following `horizon_days`. Features are
    view counts, viewing days, sessions and recency, product popularity, the
    customer's basket count and lines in the product's category. The model then
    scores the pairs viewed in the latest window. Output: customer_id,
    product_id, propensity.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    end = dt.date.fromisoformat(as_of or today())
    train_end = end - dt.timedelta(days=horizon_days)
    train = propensity_examples(browsing, purchases, products, train_end, window_days)
    bought = (
        sold_lines(purchases)
        .filter(
            (F.col("purchase_date") > F.lit(train_end))
            & (F.col("purchase_date") <= F.lit(end))
        )
        .select("customer_id", "product_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    # Written once: scaling and every step of the regression read these rows.
    labelled = cut_lineage(
        train.join(bought, ["customer_id", "product_id"], "left")
        .select(*PROPENSITY_FEATURES, "label")
        .fillna(0.0, ["label"]),
        "propensity-examples",
    )
    assembler = VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    assembled = assembler.transform(labelled)
    scaler_model = scaler.fit(assembled)
    model = LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01, maxIter=100).fit(
        scaler_model.transform(assembled)
    )
    current = propensity_examples(browsing, purchases, products, end, window_days)
    scored = model.transform(scaler_model.transform(assembler.transform(current)))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "customer_id",
        "product_id",
        vector_to_array("probability")[1].alias("propensity"),
    )


def auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of `score` against a 0/1 `label` (rank statistic)."""
    ranked = global_positions(scored.select(score, label), [F.col(score).asc(), F.col(label).asc()], "_r")
    # Average ranks over tied scores.
    ties = ranked.groupBy(score).agg(F.avg("_r").alias("_avg"))
    stats = (
        ranked.join(ties, score)
        .agg(
            F.sum(F.when(F.col(label) == 1, F.col("_avg"))).alias("s"),
            F.sum(F.col(label)).alias("p"),
            F.count("*").alias("n"),
        )
        .collect()[0]
    )
    p, n = stats["p"] or 0, stats["n"]
    q = n - p
    if p == 0 or q == 0:
        return math.nan
    return (stats["s"] - p * (p + 1) / 2) / (p * q)


def purchase_propensity_auc(
    browsing: DataFrame, purchases: DataFrame, products: DataFrame, cutoff: dt.date, last: dt.date
) -> DataFrame:
    """Test the propensity model on the purchases after `cutoff`, up to `last`.

    The model sees cleaned views and purchases up to `cutoff` only. Every product that a
    customer had viewed by then gets a `score`, and `bought` tells whether they bought it
    later. `auc`, the same in every row, is the share of pairs of a bought and an unbought
    row in which the bought one scores higher, ties counting half; null without such pairs.
    """
    viewed = browsing.dropna(subset=["customer_id", "product_id", "view_timestamp"])
    # Written once: the first day, the training rows and the scored ones are taken from these views.
    viewed = cut_lineage(viewed.filter(F.to_date("view_timestamp") <= F.lit(cutoff)), "propensity-views")
    buys = sold_lines(purchases).dropna(subset=["customer_id", "product_id", "purchase_date"])
    first = viewed.agg(F.to_date(F.min("view_timestamp"))).first()[0] or cutoff
    scored = purchase_propensity_model(
        viewed,
        buys.filter(F.col("purchase_date") <= F.lit(cutoff)),
        products,
        as_of=cutoff.isoformat(),
        window_days=(cutoff - first).days + 1,
    )
    later = buys.filter((F.col("purchase_date") > F.lit(cutoff)) & (F.col("purchase_date") <= F.lit(last)))
    later = later.select("customer_id", "product_id", F.lit(True).alias("bought")).distinct()
    rows = cut_lineage(
        scored.join(later, ["customer_id", "product_id"], "left").select(
            "customer_id",
            "product_id",
            F.coalesce("bought", F.lit(False)).alias("bought"),
            F.col("propensity").alias("score"),
        ),
        "propensity-test",
    )
    share = auc(rows.withColumn("_label", F.col("bought").cast("int")), "score", "_label")
    return rows.withColumn("auc", F.lit(None if math.isnan(share) else float(share)).cast("double"))
