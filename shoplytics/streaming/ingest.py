"""Continuous ingestion of landed page-view CSV files.

The landing folder is watched as a stream of lines. A large file is read in
blocks by several tasks; the lines of a batch are numbered from their places in
those blocks, so each file's header line is known. They are parsed by the strict
rules of `shoplytics.sources.landed` and written to the view table, bad lines
also to the quarantine.
Both sinks write one folder per micro-batch, and the checkpoint records which
files each batch covered, so every file is ingested exactly once across
restarts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplytics.sources.landed import bad_lines, parse_landed
from shoplytics.sources.tables import BROWSING
from shoplytics.streaming.sinks import BatchFolders

QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def landed_file_lines(spark: SparkSession, landing_dir: str, max_files_per_batch: int = 100) -> DataFrame:
    """The lines of new files under `landing_dir` as a stream of (file_name, block, line) rows.

    `file_name` is the file's path below `landing_dir`, e.g.
    `browsing/dt=2027-01-03/browsing-000-00.csv`; `block` is where the part of the
    file that a task read begins. Only a line feed ends a line.
    """
    root = landing_dir.rstrip("/")
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .load(root)
        .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("block"), "value")
    )
    # Spark reports paths encoded as in a URL, where a plus sign stands for itself.
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    folder = re.sub(r"^[a-z][a-z0-9+.-]*:(//[^/]*)?", "", root) + "/"
    relative = F.coalesce(
        F.try_element_at(F.split(path, r"\Q" + folder + r"\E", 2), F.lit(2)),
        F.raise_error(F.concat(F.lit("a file outside the landing folder: "), path)),
    )
    return lines.select(relative.alias("file_name"), "block", F.col("value").alias("line"))


def numbered_lines(batch: DataFrame) -> DataFrame:
    """A batch of `landed_file_lines` as (file_name, line_no, line), numbered from 1 in each file.

    One task reads a block from its first line to its last, so a line's number is its
    place in the block after the lines of the file's earlier blocks.
    """
    placed = batch.withColumn("_place", F.monotonically_increasing_id())
    blocks = placed.groupBy("file_name", "block").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    line_no = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return placed.join(starts, ["file_name", "block"]).select("file_name", line_no.alias("line_no"), "line")


def start_view_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    once: bool = True,
) -> StreamingQuery:
    """Start ingesting landed page-view files into the view table and the quarantine."""
    table = BatchFolders(spark, table_dir)
    quarantine = BatchFolders(spark, quarantine_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        views = numbered_lines(batch.filter(F.col("file_name").startswith("browsing/")))
        parse_landed(views, "browsing").select(*BROWSING.names).write.mode("overwrite").parquet(
            table.folder(batch_id)
        )
        bad_lines(views).write.mode("overwrite").parquet(quarantine.folder(batch_id))

    lines = landed_file_lines(spark, landing_dir)
    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if once else writer).start()


def run_view_file_ingest(
    spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Ingest every file available now; return the view table."""
    query = start_view_file_ingest(spark, landing_dir, table_dir, quarantine_dir, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return BatchFolders(spark, table_dir).read_all(BROWSING).drop("batch")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return BatchFolders(spark, quarantine_dir).read_all(QUARANTINE).drop("batch")
