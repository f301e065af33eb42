"""Consuming landed feeds and topics.

``ingest_feed`` reads a landing folder of header CSV files once, batch by
batch, each file by its own header.  The checkpoint makes each file load exactly once across restarts;
loaded files are then moved to an archive folder by the file source's
``cleanSource=archive``, which Spark does in the background after a batch
commits.  ``read_word_list`` loads a JSON array of words.  ``read_topic``
subscribes to a Kafka topic; its records have the ``message_log`` shape, so
the message jobs run on it unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.sources.commits import children, committed_folder, write_once


#: Columns that a landed file may have; cells beyond are not read.
WIDEST = 100
#: Quotes inside quoted text are doubled, and text may hold line breaks.  Where columns are chosen, a short record
#: is filled up with NULL; else each cell that it lacks is an error that the reader has to catch.
CSV_OPTIONS = {"header": "false", "multiLine": "true", "columnPruning": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def named(lines: DataFrame, columns: T.StructType) -> DataFrame:
    """Typed columns from the cells of CSV records, each by the header of its own file.

    ``lines`` has the array ``cells``, ``file`` and ``line``, which grows within a file and is
    least for its header.  A missing column, empty text and a value that does not cast give
    NULL; columns that ``columns`` doesn't name are left out.
    """
    headers = lines.groupBy("file").agg(F.min_by("cells", "line").alias("header"), F.min("line").alias("first"))

    def cell(name: str) -> Column:
        return F.nullif(F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1), F.lit(""))

    # One row for each file, so that the lines stay where they were read.
    return (lines.join(F.broadcast(headers), "file").where(F.col("line") > F.col("first"))
            .select(*[cell(f.name).try_cast(f.dataType).alias(f.name) for f in columns], "file_name", "file_time"))


def ingest_feed(spark: SparkSession, landing_dir: str, columns: T.StructType, archive_dir: str,
                checkpoint: str, handle: Callable[[DataFrame, int], None],
                files_per_batch: int | None = None) -> None:
    """Load every CSV file now in or below ``landing_dir`` once, oldest first, then move it to ``archive_dir``.

    ``columns`` names the data columns, whose order may differ from file to file;
    each batch also carries the ``file_name`` below the folder and the ``file_time`` (modification time).
    ``handle(batch, batch_id)`` must be idempotent per batch id.
    """
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(WIDEST)])
    # The column that is left out makes the others a choice.
    every = T.StructType([*cells, T.StructField("beyond", T.StringType())])
    reader = (spark.readStream.options(**CSV_OPTIONS).schema(every).option("recursiveFileLookup", "true")
              .option("cleanSource", "archive").option("sourceArchiveDir", archive_dir))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Metadata write a path as an address.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    # A file with line breaks in its texts is read by one task, so its lines are numbered in order.
    lines = reader.csv(landing_dir).select(
        F.array(*cells.fieldNames()).alias("cells"), F.col("_metadata.file_path").alias("file"), F.substring_index(path, f"{landing_dir.rstrip('/')}/", -1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"))

    def each(batch: DataFrame, batch_id: int) -> None:
        handle(named(batch.withColumn("line", F.monotonically_increasing_id()), columns), batch_id)

    (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
     .trigger(availableNow=True).start().awaitTermination())


def ingest_feeds(spark: SparkSession, landing_dir: str, feeds: dict[str, T.StructType], out_dir: str) -> dict[str, DataFrame]:
    """One typed table for each feed from ``landing_dir/<feed>``, kept under ``out_dir``; a later run adds new files only."""
    tables = {}
    for feed, columns in feeds.items():
        folder = f"{out_dir}/{feed}"

        def store(batch: DataFrame, batch_id: int) -> None:
            write_once(batch, f"{folder}/batch={batch_id}")

        ingest_feed(spark, f"{landing_dir}/{feed}", columns, f"{out_dir}/archive/{feed}", f"{out_dir}/checkpoints/{feed}", store)
        schema = T.StructType([*columns, T.StructField("file_name", T.StringType()), T.StructField("file_time", T.TimestampType())])
        batches = [committed_folder(spark, f"{folder}/{name}") for name in children(spark, folder) if ".attempt-" not in name]
        found = [path for path in batches if path is not None]
        tables[feed] = spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
    return tables


def as_one(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of all feeds, each with the name of its ``feed``; columns that a feed lacks are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [rows.select(F.lit(feed).alias("feed"), "*") for feed, rows in tables.items()])


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Words of a JSON array file, one row each."""
    text = spark.read.text(path, wholetext=True)
    return (text.select(F.explode(F.from_json("value", "array<string>")).alias("word"))
            .where(F.col("word").isNotNull()))


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Kafka records from the earliest offset, tolerating lost data, as message_log rows."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false").load()
            .select(F.col("partition").cast("int"), "offset", "timestamp", "value"))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1) -> DataFrame:
    """A whole table over JDBC, split into ``partitions`` parallel range reads when a column is given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
               truncate: bool = False, batch_size: int = 50_000) -> None:
    """Append to, or replace, a JDBC table; ``truncate`` keeps its definition on replace."""
    (df.write.mode(mode).option("truncate", truncate).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))
