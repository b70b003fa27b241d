"""Idempotent sinks for micro-batches.

`BatchFolders` writes each micro-batch to its own folder named by the batch id.
Structured Streaming replays a batch with the same id after a failure, and the
replay overwrites that folder, so nothing is written twice. Results of update
mode streams are read back as the last value written for each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplytics.sources.storage import list_dirs

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that keeps its state in RocksDB, so that executors need no memory for all of it.

    The session's own choice of state store is put back at once; a checkpoint made with
    another store goes on with that one.
    """
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


class BatchFolders:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def writer(self, transform: Callable[[DataFrame], DataFrame] | None = None):
        """A `foreachBatch` function writing each batch (after `transform`) to its folder."""

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = batch if transform is None else transform(batch)
            rows.write.mode("overwrite").parquet(self.folder(batch_id))

        return write

    def read_all(self, schema) -> DataFrame:
        """All written batches, with their batch id in `batch`."""
        folders = [f"{self.path}/{d}" for d in list_dirs(self.spark, self.path) if d.startswith("batch=")]
        if not folders:
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .withColumn("batch", F.col("batch").cast("long"))
        )

    def latest(self, schema, keys: Sequence[str]) -> DataFrame:
        """For each key, the row from the last batch that wrote it."""
        rows = self.read_all(schema)
        values = [c for c in schema.names if c not in keys]
        last = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch")).alias("_row")
        )
        picked = last.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
        return picked.select(*schema.names)

    def last_batch(self, schema, before: int | None = None) -> DataFrame:
        """The rows of the last written batch (for complete-mode results), or of the last one before batch `before`."""
        names = [d for d in list_dirs(self.spark, self.path) if d.startswith("batch=")]
        if before is not None:
            names = [d for d in names if int(d.removeprefix("batch=")) < before]
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{names[-1]}")
