"""Viewers that read pages like machines, and the page views without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.plans.cleaning import CLEAN_TABLES_SQL
from shoplytics.sources.storage import cut_lineage
from shoplytics.sources.tables import write_parquet

_VIEWER = ["_anonymous", "_viewer"]


def _with_viewer(browsing: DataFrame) -> DataFrame:
    """A view belongs to its customer or, without one, to its session."""
    anonymous = F.col("customer_id").isNull().alias("_anonymous")
    return browsing.select("*", anonymous, F.coalesce("customer_id", "session_id").alias("_viewer"))


def viewer_peaks(browsing: DataFrame, hours: int = 24) -> DataFrame:
    """Each viewer's views, and the most of them within any `hours`: (_anonymous, _viewer, views, peak_views).

    A view counts from its time until `hours` later. The running total of what begins and
    ends is the number of views in the period. It is added up for each viewer and week, so
    that the busiest viewer's views can be counted by many tasks, and weeks are then put one
    after another. Views without a time count in `views` only: they begin and end at once.
    """
    weekly = [*_VIEWER, "_week"]
    begin, end = F.col("view_timestamp"), F.col("view_timestamp") + F.make_dt_interval(hours=F.lit(hours))

    def week(at: Column) -> Column:
        return F.floor(F.unix_date(F.to_date(at)) / 7)

    def change(at: Column, by: int, views: int) -> Column:
        return F.struct(at.alias("_time"), F.lit(by).alias("_change"), F.lit(views).alias("_views"))

    # A view goes to the week where it begins and, if that is another one, to the week where it ends.
    weeks = F.explode(F.array_distinct(F.array(week(begin), week(end)))).alias("_week")
    views = _with_viewer(browsing).filter("_viewer is not null").select(*_VIEWER, "view_timestamp", weeks)
    both = F.array(change(begin, 1, 1), change(end, -1, 0))
    of_week = F.filter(both, lambda c: week(c["_time"]).eqNullSafe(F.col("_week")))
    changes = views.repartition(*weekly).select(*weekly, F.inline(of_week))
    so_far = Window.partitionBy(*weekly).orderBy("_time", "_change").rowsBetween(Window.unboundedPreceding, 0)
    weeks = changes.withColumn("_within", F.sum("_change").over(so_far)).groupBy(*weekly).agg(
        F.sum("_views").alias("_views"), F.sum("_change").alias("_left"), F.max("_within").alias("_most")
    )
    earlier = Window.partitionBy(*_VIEWER).orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    most = F.coalesce(F.sum("_left").over(earlier), F.lit(0)) + F.col("_most")
    return weeks.withColumn("_most", most).groupBy(*_VIEWER).agg(
        F.sum("_views").alias("views"), F.max("_most").alias("peak_views")
    )


def separate_automated_views(
    browsing: DataFrame, automated_path: str, kept_path: str, most_views: int = 100
) -> DataFrame:
    """Set aside all views of viewers with more than `most_views` within any 24 hours.

    Writes their views to `automated_path` and all others to `kept_path`, in the columns
    of the cleaned `browsing`; together they are exactly its rows. Returns one row for
    each viewer. Views with neither customer nor session have no viewer and are kept.
    """
    views = cut_lineage(browsing, "views")
    viewers = cut_lineage(
        viewer_peaks(views).withColumn("automated", F.col("peak_views") > most_views), "viewer-peaks"
    )
    # Written, so that their small number is known and they are sent to the views, not the views to them.
    machines = cut_lineage(viewers.filter("automated").select(*_VIEWER), "automated-viewers")
    write_parquet(_with_viewer(views).join(machines, _VIEWER, "left_semi").select(*browsing.columns), automated_path)
    write_parquet(_with_viewer(views).join(machines, _VIEWER, "left_anti").select(*browsing.columns), kept_path)
    return viewers.select(
        F.when(~F.col("_anonymous"), F.col("_viewer")).alias("customer_id"),
        F.when(F.col("_anonymous"), F.col("_viewer")).alias("session_id"),
        "views", "peak_views", "automated",
    )


# DuckDB SQL over browsing.
VIEWER_PEAKS_SQL = f"""WITH {CLEAN_TABLES_SQL},
viewed AS (
  SELECT customer_id, CASE WHEN customer_id IS NULL THEN session_id END AS session_id, view_timestamp
  FROM clean_browsing WHERE customer_id IS NOT NULL OR session_id IS NOT NULL
),
counted AS (
  SELECT *, CASE WHEN view_timestamp IS NULL THEN 0 ELSE count(*) OVER (
    PARTITION BY customer_id, session_id ORDER BY view_timestamp
    RANGE BETWEEN CURRENT ROW AND INTERVAL '23:59:59.999999' FOLLOWING) END AS within_day
  FROM viewed
)
SELECT customer_id, session_id, count(*) AS views, max(within_day) AS peak_views, max(within_day) > 100 AS automated
FROM counted GROUP BY customer_id, session_id"""
