"""Shared working storage and small file-system helpers.

Jobs that keep state between runs (incremental loads, upserts, streams) or cut
lineage by writing a table put their folders under the cluster's shared
checkpoint folder, named by the `spark.checkpoint.dir` setting. Paths go through
Hadoop's FileSystem API, so they work the same on HDFS, object stores and local
disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, else one in the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_working"
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of job `name`."""
    return f"{shared_root(spark)}/shoplytics/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Write `df` once as Parquet in the shared folder and return a frame reading it.

    The rows are computed once and survive the loss of any executor, and later
    steps still read only the columns they need. The folder is removed when the
    application ends; `drop_cut` removes it sooner.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    fs, jpath = _fs(spark, path)
    fs.deleteOnExit(jpath)
    df.write.parquet(path)
    cut = spark.read.schema(df.schema).parquet(path)
    cut._cut_path = path
    return cut


def drop_cut(cut: DataFrame) -> None:
    """Remove the files of a frame that `cut_lineage` returned and nothing reads any more."""
    fs, jpath = _fs(cut.sparkSession, cut._cut_path)
    fs.delete(jpath, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def stream_path(spark: SparkSession, path: str) -> str:
    """`path` as a file stream takes it: a folder as it is, one file as a pattern that matches only it."""
    fs, jpath = _fs(spark, path)
    return f"{path[:-1]}[{path[-1]}]" if fs.getFileStatus(jpath).isFile() else path


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path`; empty when `path` does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


class VersionedStore:
    """A folder of numbered, immutable versions, each holding named tables.

    A version is written table by table and committed by writing its `applied`
    table (the landed files it covers) last: Spark's committer creates that
    table's `_SUCCESS` marker only after all of its files are in place. Readers
    see only committed versions, so a run stopped half-way leaves nothing
    visible, and a rerun rewrites the unfinished version from scratch.
    """

    MARKER_TABLE = "applied"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_dir(self, version: int) -> str:
        return f"{self.path}/v={version:06d}"

    def committed(self) -> list[int]:
        versions = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and path_exists(
                self.spark, f"{self.path}/{name}/{self.MARKER_TABLE}/_SUCCESS"
            ):
                versions.append(int(name[2:]))
        return sorted(versions)

    def latest(self) -> int | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def read(self, table: str, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(f"{self._version_dir(version)}/{table}")

    def commit(self, version: int, tables: dict[str, DataFrame], applied: DataFrame) -> None:
        """Write `tables` and then the `applied` file list as version `version`."""
        base = self._version_dir(version)
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        applied.write.mode("overwrite").parquet(f"{base}/{self.MARKER_TABLE}")

    def read_all(self, table: str, schema=None) -> DataFrame:
        """Union of `table` over all committed versions (for append-only deltas)."""
        paths = [f"{self._version_dir(v)}/{table}" for v in self.committed()]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*paths)
