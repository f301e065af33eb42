"""Landed feed files: header CSV readers and file manifests.

Feeds land as header CSV files whose column order is not fixed, so they are
read as text by header and cast by column name.  A manifest lists files with
their modification time, from a directory listing (``binaryFile`` without
reading contents) or from the file columns that loaded rows carry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.functions.dates import utc_day_of_timestamp


def files_by_header(spark: SparkSession, paths: str | list[str]) -> list[list[str]]:
    """The files under ``paths``, those with the same first line together."""
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file"),
                                          F.col("_metadata.file_block_start").alias("block"),
                                          F.monotonically_increasing_id().alias("line")).where("block = 0")
    headers = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    return [row.files for row in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()]


def read_feed_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                  with_file: bool = True) -> DataFrame:
    """Header CSV files typed by column name, whatever order each file has them in.

    A bad value becomes NULL.  With ``with_file`` each row also carries
    ``file_name``, ``file_time`` (modification time) and ``line_no`` (its data
    line number in the file).
    """
    groups = files_by_header(spark, paths) or [paths]
    return reduce(DataFrame.unionByName, [_read_alike(spark, files, schema, with_file) for files in groups])


def _read_alike(spark: SparkSession, paths: str | list[str], schema: T.StructType, with_file: bool) -> DataFrame:
    """Files that share one header.

    With ``with_file`` each row also carries ``file_name``, ``file_time``
    (modification time) and ``line_no`` (its data line number in the file).
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(paths)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name in ("file_name", "file_time", "line_no"):
            continue
        c = F.col(f"`{f.name}`") if f.name in present else F.lit(None)
        cols.append(c.try_cast(f.dataType).alias(f.name))
    if not with_file:
        return raw.select(*cols)
    meta = raw.select(*cols, F.col("_metadata.file_path").alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("file_time"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_seq"))
    # Rows of one split are read in order and numbered consecutively, so a
    # row's line is the rows of the file's earlier splits plus its place in
    # its own split.  Only a per-split summary meets in one window, so a very
    # large file is still numbered by all of its splits in parallel.
    splits = meta.groupBy("file_name", "_block").agg(F.min("_seq").alias("_first"),
                                                     F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = meta.join(splits.select("file_name", "_block", "_first", "_before"),
                         on=["file_name", "_block"], how="inner")
    line = F.col("_before") + (F.col("_seq") - F.col("_first")) + 1
    return numbered.withColumn("line_no", line.cast("int")).drop("_block", "_seq", "_first", "_before")


def listing(spark: SparkSession, directory: str, pattern: str = "*.csv") -> DataFrame:
    """Files under ``directory`` with their modification time; contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", True).load(directory)
            .select(F.col("path").alias("file_name"), F.col("modificationTime").alias("file_time")))


def feed_files(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, file_name, file_time, rows) from the file columns of loaded feed rows."""
    parts = [df.groupBy("file_name", "file_time").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("feed"), "file_name", "file_time", "rows")
             for name, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def oldest_batch(files: DataFrame) -> DataFrame:
    """Per feed, the files modified on its earliest UTC day."""
    day = utc_day_of_timestamp("file_time")
    first = files.groupBy("feed").agg(F.min(day).alias("file_day"))
    return (files.withColumn("file_day", day).join(first, on=["feed", "file_day"], how="left_semi")
            .select("feed", "file_name", "file_day", "file_time").distinct())


def latest_file(files: DataFrame) -> DataFrame:
    """Per feed, the file with the greatest time, ties to the greatest name."""
    newest = F.max_by(F.struct("file_name", "file_time", "rows"), F.struct("file_time", "file_name"))
    return files.groupBy("feed").agg(newest.alias("f")).select("feed", "f.file_name", "f.file_time", "f.rows")
