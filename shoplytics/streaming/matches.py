"""Purchases matched to the buyer's earlier views of the product while both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplytics.sources.storage import cut_lineage, drop_cut
from shoplytics.sources.tables import BROWSING, PURCHASES
from shoplytics.streaming.sinks import BatchFolders

MATCHES = T.StructType([*PURCHASES.fields, BROWSING["session_id"], BROWSING["view_timestamp"]])


def new_matches(arrived: DataFrame, waiting: DataFrame, days_before: int) -> DataFrame:
    """Matches between purchases and views of which at least one is in `arrived`.

    Both frames have the columns of a match; a purchase has no view_timestamp, a view no purchase_date.
    """
    rows = arrived.withColumn("_new", F.lit(True)).unionByName(waiting.withColumn("_new", F.lit(False)))
    sold = rows.filter("purchase_date is not null").drop("session_id", "view_timestamp")
    seen = rows.filter("view_timestamp is not null").select(
        "customer_id", "product_id", "session_id", "view_timestamp", F.col("_new").alias("_new_view")
    )
    day = F.to_date("view_timestamp")
    in_time = (day <= F.col("purchase_date")) & (day >= F.date_sub("purchase_date", days_before))
    matched = sold.join(seen, ["customer_id", "product_id"]).filter(in_time & (F.col("_new") | F.col("_new_view")))
    return matched.select(*MATCHES.names)


def still_waiting(rows: DataFrame, days_before: int, lateness: str) -> DataFrame:
    """The purchases and views that rows no later than `lateness` can still match.

    Those with the latest times always stay, since they tell how far each side has come.
    """
    latest = rows.agg(F.max("purchase_date").alias("_bought"), F.max("view_timestamp").alias("_seen"))
    late = F.expr(f"interval {lateness}")
    next_view = F.to_date(F.col("_seen") - late)
    next_purchase = F.to_date(F.col("_bought").cast("timestamp_ntz") - late)
    sold = (F.col("purchase_date") >= F.least(next_view, "_bought")) | F.col("_seen").isNull()
    seen = (
        (F.to_date("view_timestamp") >= F.date_sub(next_purchase, days_before))
        | (F.col("view_timestamp") == F.col("_seen"))
        | F.col("_bought").isNull()
    )
    keep = F.when(F.col("view_timestamp").isNull(), sold).otherwise(seen)
    return rows.crossJoin(F.broadcast(latest)).filter(keep).select(*MATCHES.names)


def start_purchases_after_views(
    purchases: DataFrame,
    views: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    days_before: int = 7,
    lateness: str = "2 days",
    once: bool = True,
) -> StreamingQuery:
    """Write each sold line with each view of its product by its buyer in the days before, or on its date.

    Both sides may arrive in any order. Every batch is joined to itself and to the rows
    that wait from earlier ones, in files beside the checkpoint, so no executor holds them
    in memory. The bound on the time between both sides and the `lateness` of each tell
    when a purchase or view can't match any more and isn't carried on; matches of rows
    later than that may be missed. A batch that is repeated after a stop reads what waited
    before it and replaces its own folders, so a restart neither loses nor repeats a match.
    """
    known = "customer_id is not null and product_id is not null"
    sold = purchases.filter(f"{known} and quantity > 0 and purchase_date is not null")
    seen = views.filter(f"{known} and view_timestamp is not null")
    both = sold.unionByName(seen, allowMissingColumns=True).select(*MATCHES.names)

    def match(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table, kept = BatchFolders(spark, table_dir), BatchFolders(spark, f"{checkpoint_dir}/waiting")
        arrived = cut_lineage(batch, "arrived")
        waiting = kept.last_batch(MATCHES, before=batch_id)
        table.writer()(new_matches(arrived, waiting, days_before), batch_id)
        kept.writer()(still_waiting(arrived.unionByName(waiting), days_before, lateness), batch_id)
        drop_cut(arrived)

    writer = both.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if once else writer).start()


def run_purchases_after_views(purchases: DataFrame, views: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Match everything available; return the table of matches."""
    start_purchases_after_views(purchases, views, table_dir, checkpoint_dir).awaitTermination()
    return BatchFolders(purchases.sparkSession, table_dir).read_all(MATCHES).select(*MATCHES.names)


PURCHASES_AFTER_VIEWS_SQL = """
SELECT p.purchase_id, p.customer_id, p.product_id, p.purchase_date, p.quantity, v.session_id, v.view_timestamp
FROM purchases p JOIN browsing v ON p.customer_id = v.customer_id AND p.product_id = v.product_id
 AND CAST(v.view_timestamp AS DATE) BETWEEN p.purchase_date - 7 AND p.purchase_date
WHERE p.quantity > 0"""
