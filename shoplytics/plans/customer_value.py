"""Each customer's expected revenue, from a repeat-purchase model.

Every week after a first purchase, a customer buys with a chance of their own, until
one day they leave for good; both chances vary over customers by beta distributions
(the beta-geometric/beta-Bernoulli model). What a customer did is summed up by three
numbers of weeks, so the whole table becomes a histogram that the calendar bounds, and
the four parameters are fitted to it by maximum likelihood.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.plans.sales import sold_lines
from shoplytics.sources.storage import cut_lineage

_HISTORY = ["active", "last_active", "weeks"]


def weekly_histories(purchases: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: weeks since the first purchase, those with a later one, the last of them, and revenue.

    Lines after `as_of` are not read. A week's revenue is summed before customers are,
    so `squares` tells how much a customer's weeks differ.
    """
    lines = sold_lines(purchases).filter(F.col("customer_id").isNotNull() & (F.col("purchase_date") <= F.lit(as_of)))
    daily = lines.groupBy("customer_id", "product_id", "purchase_date").agg(F.sum("quantity").alias("units"))
    valued = daily.join(products.select("product_id", "price"), "product_id")
    first = valued.groupBy("customer_id").agg(F.min("purchase_date").alias("first"))
    week = F.ceil(F.datediff("purchase_date", "first") / 7).cast("int")
    weekly = (
        valued.join(first, "customer_id")
        .groupBy("customer_id", "first", week.alias("week"))
        .agg(F.sum(F.col("price") * F.col("units")).cast("double").alias("revenue"))
    )
    return weekly.groupBy("customer_id").agg(
        F.count_if(F.col("week") > 0).cast("int").alias("active"),
        F.max("week").alias("last_active"),
        F.ceil(F.datediff(F.lit(as_of), F.first("first")) / 7).cast("int").alias("weeks"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue") * F.col("revenue")).alias("squares"),
    )


class RepeatPurchases:
    """The model for one set of parameters: a, b for buying in a week, c, d for leaving after one."""

    def __init__(self, parameters: np.ndarray, weeks: int):
        a, b, c, d = parameters
        steps = np.arange(weeks + 2)
        # log((p) (p + 1) ... (p + k - 1)) for each k
        self.a, self.b, self.ab, self.d, self.cd = (
            np.concatenate([[0], np.cumsum(np.log(p + steps))]) for p in (a, b, a + b, d, c + d)
        )
        self.log_c = np.log(c)

    def bought(self, active: np.ndarray, idle: np.ndarray) -> np.ndarray:
        """Log chance of a certain order of active and idle weeks."""
        return self.a[active] + self.b[idle] - self.ab[active + idle]

    def stayed(self, weeks: np.ndarray) -> np.ndarray:
        """Log chance of not leaving for so many weeks."""
        return self.d[weeks] - self.cd[weeks]

    def likelihood(self, active: np.ndarray, last: np.ndarray, weeks: np.ndarray) -> np.ndarray:
        """Chance of each history, over all weeks after the last purchase in which the customer may have left."""
        total = np.exp(self.bought(active, weeks - active) + self.stayed(weeks))
        for gone in range(int((weeks - last).max(initial=0))):
            some = np.flatnonzero(last + gone < weeks)
            at = last[some] + gone
            leaving = self.log_c + self.d[at] - self.cd[at + 1]
            total[some] += np.exp(self.bought(active[some], at - active[some]) + leaving)
        return total

    def expected(self, active: np.ndarray, last: np.ndarray, weeks: np.ndarray, ahead: float) -> np.ndarray:
        """Expected active weeks within the next `ahead` weeks."""
        buys_next = self.bought(active + 1, weeks - active)
        stays = sum(
            min(1.0, ahead - k) * np.exp(buys_next + self.stayed(weeks + k + 1)) for k in range(int(np.ceil(ahead)))
        )
        return stays / self.likelihood(active, last, weeks)


def minimise(cost: Callable[[np.ndarray], float], start: np.ndarray, steps: int = 400) -> np.ndarray:
    """The lowest point that the Nelder-Mead simplex search finds."""
    points = np.vstack([start, start + np.eye(len(start))])
    costs = np.array([cost(p) for p in points])
    for _ in range(steps):
        order = np.argsort(costs)
        points, costs = points[order], costs[order]
        if costs[-1] - costs[0] < 1e-9 * abs(costs[0]):
            break
        centre = points[:-1].mean(axis=0)
        far = 2.0 if (c := cost(centre + (centre - points[-1]))) < costs[0] else 1.0 if c < costs[-2] else -0.5
        moved = centre + far * (centre - points[-1])
        moved_cost = c if far == 1.0 else cost(moved)
        if moved_cost < costs[-1]:
            points[-1], costs[-1] = moved, moved_cost
        else:
            points[1:] = (points[1:] + points[0]) / 2
            costs[1:] = [cost(p) for p in points[1:]]
    return points[costs.argmin()]


def fit(histogram: np.ndarray) -> np.ndarray:
    """Maximum-likelihood parameters for rows of (active, last active, weeks, customers)."""
    active, last, weeks, customers = histogram.T

    def cost(logs: np.ndarray) -> float:
        model = RepeatPurchases(np.exp(np.clip(logs, -8, 8)), int(weeks.max()))
        return -float(customers @ np.log(np.maximum(model.likelihood(active, last, weeks), 1e-300)))

    return np.exp(np.clip(minimise(cost, np.zeros(4)), -8, 8))


def _expected_weeks(spark: SparkSession, histogram: np.ndarray, ahead: float) -> DataFrame:
    active, last, weeks, _ = histogram.T
    model = RepeatPurchases(fit(histogram), int(weeks.max() + np.ceil(ahead)))
    expected = model.expected(active, last, weeks, ahead)
    rows = [(*map(int, h[:3]), float(e)) for h, e in zip(histogram, expected, strict=True)]
    return spark.createDataFrame(rows, "active int, last_active int, weeks int, expected double")


def future_customer_value(
    purchases: DataFrame, products: DataFrame, as_of: dt.date, horizon_days: int = 90
) -> DataFrame:
    """Revenue expected of each past customer within `horizon_days` after `as_of`.

    The expected number of active weeks times what such a week brings: the customer's
    own mean, drawn towards that of all customers the more, the fewer weeks it rests on
    and the more weeks differ.
    """
    spark = purchases.sparkSession
    people = cut_lineage(weekly_histories(purchases, products, as_of), "weekly-histories")
    # At most one row for each way to place two numbers of weeks within the weeks of the calendar.
    rows = people.groupBy(*_HISTORY).count().collect()
    if not rows:
        return people.select("customer_id", F.col("revenue").alias("predicted_revenue"))
    expected = _expected_weeks(spark, np.array(rows, np.int64), horizon_days / 7)
    own_weeks = F.col("active") + 1
    n, weeks, square_weeks, total, squares, means = people.agg(
        F.count("*"), F.sum(own_weeks), F.sum(own_weeks * own_weeks), F.sum("revenue"), F.sum("squares"),
        F.sum(F.col("revenue") * F.col("revenue") / own_weeks),
    ).first()
    within = (squares - means) / max(1, weeks - n)
    between = (means - total * total / weeks - (n - 1) * within) / max(1.0, weeks - square_weeks / weeks)
    prior = min(within / between, 1e6) if between > 0 else 1e6  # weeks that the common mean counts for
    per_week = (F.col("revenue") + F.lit(prior * total / weeks)) / (own_weeks + F.lit(prior))
    return people.join(expected, _HISTORY).select(
        "customer_id", (F.col("expected") * per_week).alias("predicted_revenue")
    )
