"""The four shop tables: declared schemas, typed readers and the Parquet sink.

Readers never infer a schema. A Parquet table is projected onto the declared
columns and types, so any frame with the right column names works downstream.
CSV files bind their fields by position, as Spark does with a declared schema:
header names are ignored, unparsable or missing fields become NULL and the row
survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)
PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)
PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
BROWSING = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("view_timestamp", T.TimestampNTZType()),
    ]
)
DROP_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
VIEW_DELIVERIES = T.StructType([T.StructField("delivery_no", T.LongType()), *BROWSING.fields])

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "browsing": BROWSING,
    "drop_lines": DROP_LINES,
    "view_deliveries": VIEW_DELIVERIES,
}

# Microsecond text form of view times in CSV files, e.g. 2027-01-03T08:15:00.123456.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project `df` onto `schema`, casting each named column to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as Parquet under `data_dir`, with its declared types."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Typed CSV scan of table `name`: header line skipped, fields bound by position."""
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write `df` as headed CSV that `read_csv_table` reads back without loss."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parquet sink; replaces earlier contents by default."""
    df.write.mode(mode).parquet(path)


class Tables:
    """Lazily read tables of one data folder, each read at most once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def purchases(self) -> DataFrame:
        return self["purchases"]

    @property
    def browsing(self) -> DataFrame:
        return self["browsing"]

    @property
    def drop_lines(self) -> DataFrame:
        return self["drop_lines"]

    @property
    def view_deliveries(self) -> DataFrame:
        return self["view_deliveries"]
