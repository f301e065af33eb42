"""Structured Streaming over message records landed as Parquet files.

Every stream here is a file stream with a checkpoint and a ``foreachBatch``
sink.  A batch writes its outputs once under ``batch=<id>`` folders; a
retried batch reuses what it committed before, so it adds nothing twice.  Redelivered records are removed inside a batch by their
(partition, offset) key and across batches by the ranges of offsets already
passed on (a cumulative snapshot per batch).  Files may arrive in any order, so
an offset is a copy only if it lies in such a range.  Neighbouring ranges are
merged: without gaps there is one for each topic partition.
No watermark is used, so no record is ever dropped for being late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.sources import commits
from staffline.sources.tables import SCHEMAS

#: Offsets whose ranges are joined by one task.
OFFSET_BLOCK = 100_000

BatchHandler = Callable[[DataFrame, int], None]


def _batch_of(name: str) -> int:
    return int(name.split("=", 1)[1].split(".attempt-", 1)[0])


def batch_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Committed ``batch=<id>`` folders under ``path``, by batch id."""
    found: dict[int, str] = {}
    for name in sorted(commits.children(spark, path)):
        if not name.startswith("batch="):
            continue
        batch_id = _batch_of(name)
        folder = f"{path}/{name}"
        if batch_id not in found and commits.is_committed(spark, folder):
            found[batch_id] = folder
    return found


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the committed batch outputs under ``path``."""
    return sorted(batch_folders(spark, path))


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """Folder of the newest committed batch output (with id < ``before`` if given)."""
    names = [n for n in commits.children(spark, path) if n.startswith("batch=")]
    for name in sorted(names, key=_batch_of, reverse=True):
        if (before is None or _batch_of(name) < before) and commits.is_committed(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    return None


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Union of the committed batch outputs under ``path`` (optionally only ids < ``before``)."""
    folders = batch_folders(spark, path)
    chosen = [folders[i] for i in sorted(folders) if before is None or i < before]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen)


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one batch's output once; a retried batch reuses its committed output."""
    return commits.write_once(df, f"{path}/batch={batch_id}")


def _joined(ranges: DataFrame, keys: list[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("low") > reached + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("_begins", begins).withColumn("_range", F.sum("_begins").over(order))
            .groupBy(*keys, "_range").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("_range"))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """``(partition, low, high)`` with overlapping and adjoining ranges joined into one.

    They are joined within blocks of offsets first, so that one task never
    sorts all new records of a topic partition.
    """
    blocks = ranges.withColumn("_block", F.floor(F.col("low") / OFFSET_BLOCK))
    return _joined(_joined(blocks, ["partition", "_block"]).drop("_block"), ["partition"])


class RecordStream:
    """A checkpointed stream of message records with redelivery removed.

    ``source`` is the landing directory; ``pattern`` optionally limits the
    files read (a glob on file names).  ``prepare`` is applied to the records of a batch
    before copies are removed, so that only what the handler needs is moved and kept;
    it works row by row and leaves ``partition`` and ``offset`` in place.
    """

    PASSED = "partition int, low long, high long"

    def __init__(self, spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                 pattern: str | None = None, prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self.pattern = pattern
        self.out_dir = out_dir.rstrip("/")
        self.max_files = max_files_per_trigger
        self.prepare = prepare

    def _passed(self, batch_id: int) -> DataFrame:
        """Ranges of the offsets that batches before ``batch_id`` passed on."""
        folder = latest_batch(self.spark, f"{self.out_dir}/passed", before=batch_id)
        if folder is None:
            return self.spark.createDataFrame([], self.PASSED)
        return self.spark.read.schema(self.PASSED).parquet(folder)

    def _fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        passed = self._passed(batch_id)
        unique = batch.dropDuplicates(["partition", "offset"])
        seen = (unique["partition"] == passed["partition"]) & unique["offset"].between(passed["low"], passed["high"])
        return unique.join(passed, seen, "left_anti")

    def run(self, handler: BatchHandler, name: str, every: str | None = None):
        """Call ``handler(fresh_records, batch_id)`` per micro-batch.

        By default everything available now is read and the call returns when
        it is done.  With ``every`` (such as ``"10 seconds"``) the stream keeps
        running on a processing-time trigger and the running query is returned.
        """
        def each(batch: DataFrame, batch_id: int) -> None:
            fresh = self._fresh(self.prepare(batch) if self.prepare else batch, batch_id).persist()
            try:
                if fresh.isEmpty():
                    return
                handler(fresh, batch_id)
                # Ranges are cumulative, so a batch reads one small snapshot.
                seen = fresh.select("partition", F.col("offset").alias("low"), F.col("offset").alias("high"))
                write_batch(merged_ranges(seen.unionByName(self._passed(batch_id))), f"{self.out_dir}/passed", batch_id)
            finally:
                fresh.unpersist()

        reader = self.spark.readStream.schema(SCHEMAS["message_log"])
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        if self.pattern:
            reader = reader.option("pathGlobFilter", self.pattern)
        writer = (reader.parquet(self.source).writeStream
                  .queryName(f"{name}_{abs(hash(self.out_dir)) % 10**8}")
                  .option("checkpointLocation", f"{self.out_dir}/checkpoint")
                  .foreachBatch(each))
        if every:
            return writer.trigger(processingTime=every).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
