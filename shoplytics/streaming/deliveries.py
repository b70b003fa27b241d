"""Views that arrive in numbered deliveries, counted while older windows close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sources.storage import path_exists
from shoplytics.sources.tables import BROWSING, conform
from shoplytics.streaming.sinks import BatchFolders
from shoplytics.streaming.views import WINDOW_COUNTS, start_hourly_product_views


def run_delivered_product_views(
    deliveries: DataFrame, landing_dir: str, sink_dir: str, checkpoint_dir: str, lateness: str = "2 hours"
) -> DataFrame:
    """Hourly views per product from `deliveries`, taken in the order of their `delivery_no`.

    Each delivery lands in a folder of its own, and the stream reads all of it as one
    batch before the next one lands. So the latest time seen, and with it which windows
    are closed and which views come too late, follows the deliveries. After a restart,
    complete deliveries are not landed again, and the stream goes on from its checkpoint.
    Returns the counts of all windows, closed or still open.
    """
    spark = deliveries.sparkSession
    # One number for each delivery.
    numbers = [r[0] for r in deliveries.select("delivery_no").distinct().orderBy("delivery_no").collect()]
    views = conform(deliveries.limit(0), BROWSING)
    views.write.mode("append").parquet(f"{landing_dir}/delivery=none")
    stream = spark.readStream.schema(BROWSING).parquet(f"{landing_dir}/delivery=*")
    query = start_hourly_product_views(stream, sink_dir, checkpoint_dir, lateness, once=False)
    try:
        query.processAllAvailable()  # what an earlier run landed but didn't count
        for number in numbers:
            folder = f"{landing_dir}/delivery={number}"
            if not path_exists(spark, f"{folder}/_SUCCESS"):
                rows = deliveries.filter(F.col("delivery_no") == number)
                conform(rows, BROWSING).write.mode("overwrite").parquet(folder)
                query.processAllAvailable()
    finally:
        query.stop()
    return BatchFolders(spark, sink_dir).latest(WINDOW_COUNTS, ["window_start", "product_id"])
