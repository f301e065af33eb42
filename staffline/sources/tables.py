"""Readers for the stored tables and landed feeds.

Every table lives as ``<tables_dir>/<name>.parquet``.  Readers select only the
columns a job needs so the Parquet scan prunes the rest, and filters written
on plain columns reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Landed feeds: each row carries its file's name, modification time and line.
FEEDS = ("staff_feed", "tenure_feed", "quota_feed", "holiday_feed", "leave_feed")

FEED_META = ["file_name", "file_time", "line_no"]

SCHEMAS: dict[str, T.StructType] = {
    "staff_feed": T.StructType([
        T.StructField("emp_id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()), T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampType()), T.StructField("line_no", T.IntegerType()),
    ]),
    "staff_master": T.StructType([
        T.StructField("emp_id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]),
    "tenure_feed": T.StructType([
        T.StructField("emp_id", T.LongType()), T.StructField("designation", T.StringType()),
        T.StructField("start_date", T.LongType()), T.StructField("end_date", T.LongType()),
        T.StructField("salary", T.IntegerType()), T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampType()), T.StructField("line_no", T.IntegerType()),
    ]),
    "tenure_history": T.StructType([
        T.StructField("emp_id", T.LongType()), T.StructField("designation", T.StringType()),
        T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
        T.StructField("salary", T.IntegerType()), T.StructField("status", T.StringType()),
    ]),
    "quota_feed": T.StructType([
        T.StructField("emp_id", T.LongType()), T.StructField("leave_quota", T.IntegerType()),
        T.StructField("year", T.IntegerType()), T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampType()), T.StructField("line_no", T.IntegerType()),
    ]),
    "holiday_feed": T.StructType([
        T.StructField("reason", T.StringType()), T.StructField("date", T.DateType()),
        T.StructField("file_name", T.StringType()), T.StructField("file_time", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
    ]),
    "leave_feed": T.StructType([
        T.StructField("emp_id", T.LongType()), T.StructField("date", T.StringType()),
        T.StructField("status", T.StringType()), T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampType()), T.StructField("line_no", T.IntegerType()),
    ]),
    "leave_register": T.StructType([
        T.StructField("emp_id", T.LongType()), T.StructField("date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]),
    "strike_ledger": T.StructType([
        T.StructField("emp_id", T.LongType()), T.StructField("strike_count", T.LongType()),
        T.StructField("last_strike_date", T.DateType()), T.StructField("curr_salary", T.IntegerType()),
    ]),
    "word_lists": T.StructType([
        T.StructField("list_name", T.StringType()), T.StructField("words", T.ArrayType(T.StringType())),
        T.StructField("file_name", T.StringType()), T.StructField("file_time", T.TimestampType()),
    ]),
    "message_log": T.StructType([
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.BinaryType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class Tables:
    """The stored tables and feeds under one directory."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read a table with its declared types, keeping only ``columns`` if given."""
        df = self.spark.read.parquet(self.path(name))
        schema = SCHEMAS.get(name)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if columns:
            df = df.select(*columns)
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
