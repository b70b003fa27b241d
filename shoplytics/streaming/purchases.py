"""Streaming revenue: a running total per customer over purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplytics.sources.tables import PURCHASES
from shoplytics.sources.storage import stream_path
from shoplytics.streaming.sinks import BatchFolders

RUNNING_REVENUE = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("lines", T.LongType()),
    ]
)


def purchase_stream(spark: SparkSession, path: str, batch_bytes: int = 16 << 30) -> DataFrame:
    """The purchase table at `path`, one Parquet file or a folder of them, as a stream.

    A batch takes files of about `batch_bytes`, so a long backlog is read in
    several batches and its old windows leave the state.
    """
    files = spark.readStream.schema(PURCHASES).option("maxBytesPerTrigger", batch_bytes)
    return files.parquet(stream_path(spark, path))


def start_running_revenue(
    lines: DataFrame, catalog: DataFrame, sink_dir: str, checkpoint_dir: str, once: bool = True
) -> StreamingQuery:
    """Revenue and valued lines per customer, updated as purchase lines stream in.

    Each sold line of a known customer is joined to the fixed cleaned catalog (a
    stream-static join, no state) and summed exactly per customer; the state
    holds one exact sum per customer and each batch writes the changed totals.
    """
    sold = lines.filter((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
    prices = catalog.select("product_id", "price")
    totals = (
        sold.join(prices, "product_id")
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("price") * F.col("quantity")).alias("_revenue"),
            F.count("*").alias("lines"),
        )
        .select("customer_id", F.col("_revenue").cast("double").alias("revenue"), "lines")
    )
    sink = BatchFolders(lines.sparkSession, sink_dir)
    writer = totals.writeStream.outputMode("update").foreachBatch(sink.writer())
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if once else writer).start()


def run_running_revenue(
    lines: DataFrame, catalog: DataFrame, sink_dir: str, checkpoint_dir: str
) -> DataFrame:
    query = start_running_revenue(lines, catalog, sink_dir, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return BatchFolders(lines.sparkSession, sink_dir).latest(RUNNING_REVENUE, ["customer_id"])


# DuckDB SQL: the running totals once the whole purchase table has streamed in.
STREAM_RUNNING_REVENUE_SQL = """
WITH cp AS (SELECT DISTINCT product_id, product_name, category,
                   coalesce(price, CAST(0 AS DECIMAL(12,2))) AS price FROM products)
SELECT l.customer_id, CAST(sum(p.price * l.quantity) AS DOUBLE) AS revenue, count(*) AS lines
FROM purchases l JOIN cp p ON l.product_id = p.product_id
WHERE l.quantity > 0 AND l.customer_id IS NOT NULL
GROUP BY l.customer_id"""
