"""Distinct viewers of each category for any range of days, from one small summary a day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Registers of a sketch, as a power of two: 0.8% standard error in at most 16 KB.
SKETCH_BITS = 14
DAILY_VIEWERS = "category string, viewers binary, day date"


def store_daily_viewers(
    browsing: DataFrame, products: DataFrame, first: dt.date, last: dt.date, store_path: str
) -> None:
    """Write a sketch of each category's known viewers for every day from `first` to `last`.

    Each day has a folder of its own. Only days within the range are written, so a
    new day leaves the summaries of earlier days alone.
    """
    day = F.to_date("view_timestamp")
    views = browsing.filter(F.col("customer_id").isNotNull() & day.between(F.lit(first), F.lit(last)))
    categories = products.filter("category is not null").select("product_id", "category").distinct()
    sketches = (
        views.select("product_id", "customer_id", day.alias("day"))
        .join(categories, "product_id")
        .groupBy("category", "day")
        .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("viewers"))
    )
    writer = sketches.repartition("day").write.mode("overwrite").partitionBy("day")
    writer.option("partitionOverwriteMode", "dynamic").parquet(store_path)


def _union(a: Column, b: Column) -> Column:
    """The union of two sketches, either of which may be null."""
    return F.coalesce(F.hll_union(a, b), a, b)


def _twice_as_long(days: int) -> Callable[[Column], Column]:
    """The union of the sketches of `days` days from a place on and of as many days after them."""
    sketches = F.col(f"_{days}")
    return lambda start: _union(F.get(sketches, start), F.get(sketches, start + days))


def category_viewers(spark: SparkSession, store_path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct viewers per category for every period within `first` to `last`.

    Reads the stored summaries only. Sketches of 1, 2, 4, 8, … days in a row are built
    once; any period is the union of two of them that overlap, since a viewer in both
    counts once. A category's sketches are bounded by the calendar.
    """
    days = (last - first).days + 1
    stored = spark.read.schema(DAILY_VIEWERS).parquet(store_path)
    place = F.datediff("day", F.lit(first))
    by_category = stored.filter(F.col("day").between(F.lit(first), F.lit(last))).groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct(place, "viewers"))).alias("_daily")
    )
    spans = by_category.select(
        "category", F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.try_element_at("_daily", i)).alias("_1")
    )
    lengths = [1]
    while 2 * lengths[-1] <= days:
        half = lengths[-1]
        starts = F.sequence(F.lit(0), F.lit(days - 2 * half))
        spans = spans.withColumn(f"_{2 * half}", F.transform(starts, _twice_as_long(half)))
        lengths.append(2 * half)

    def periods(length: int) -> Column:
        """All periods of `length` up to twice as many days, as (first, last, viewers)."""

        def from_day(start: Column) -> Column:
            ends = F.sequence(start + length - 1, F.least(start + 2 * length - 2, F.lit(days - 1)))
            return F.transform(ends, lambda end: F.struct(start.alias("from"), end.alias("to"), viewers(start, end).alias("n")))

        def viewers(start: Column, end: Column) -> Column:
            sketches = F.col(f"_{length}")
            return F.hll_sketch_estimate(_union(F.get(sketches, start), F.get(sketches, end - length + 1)))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(days - length)), from_day))

    found = spans.select("category", F.inline(F.concat(*map(periods, lengths)))).filter("n is not null")
    return found.select(
        "category", F.date_add(F.lit(first), F.col("from")).alias("first_day"),
        F.date_add(F.lit(first), F.col("to")).alias("last_day"), F.col("n").cast("long").alias("viewers_estimate"),
    )
