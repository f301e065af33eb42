"""Leave feed files applied as they land, as a checkpointed file stream.

Each micro-batch is validated, reduced to the last change per (emp_id, date)
and upserted into the latest leave table snapshot; the result is written as
the snapshot of that batch.  The stored table remembers when each key's
status arrived, so a batch holding an older change (a file delivered twice,
or late) never overrides a newer one, and a retried batch rewrites only its
own committed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.dedup import keep_first
from staffline.plans import leaves
from staffline.sources.tables import SCHEMAS
from staffline.streaming.records import latest_batch, write_batch

_ARRIVAL = ["file_time", "file_name", "line_no"]


def _newer(a: str, b: str):
    """Arrival of ``a`` strictly after ``b`` (a missing arrival is oldest)."""
    ta, na, la = (F.col(f"{a}.{c}") for c in _ARRIVAL)
    tb, nb, lb = (F.col(f"{b}.{c}") for c in _ARRIVAL)
    return (F.col(f"{b}.file_time").isNull()
            | (ta > tb) | ((ta == tb) & (na > nb)) | ((ta == tb) & (na == nb) & (la > lb)))


def upsert_stream(spark: SparkSession, source: str, register: DataFrame, out_dir: str,
                  max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    path = f"{out_dir}/leaves"

    def previous(batch_id: int) -> DataFrame:
        folder = latest_batch(spark, path, before=batch_id)
        if folder:
            return spark.read.parquet(folder)
        return register.select(*leaves.LEAVE_COLUMNS, F.lit(None).cast("timestamp").alias("file_time"),
                               F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"))

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch(leaves.validate(batch), f"{out_dir}/quarantine", batch_id)
        winners = keep_first(leaves.valid_rows(batch), ["emp_id", "date"], leaves.arrival_order()) \
            .select(*leaves.LEAVE_COLUMNS, *_ARRIVAL)
        t = previous(batch_id).alias("t")
        s = winners.alias("s")
        joined = t.join(s, (F.col("t.emp_id") == F.col("s.emp_id")) & (F.col("t.date") == F.col("s.date")),
                        "full_outer")
        in_t = F.col("t.emp_id").isNotNull()
        in_s = F.col("s.emp_id").isNotNull()
        take_s = in_s & (~in_t | _newer("s", "t"))
        cols = [F.when(take_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                for c in leaves.LEAVE_COLUMNS + _ARRIVAL]
        write_batch(joined.select(*cols), path, batch_id)

    reader = spark.readStream.schema(SCHEMAS["leave_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    (reader.parquet(source).writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
     .foreachBatch(each).trigger(availableNow=True).start().awaitTermination())
    folder = latest_batch(spark, path)
    final = spark.read.parquet(folder) if folder else previous(0)
    return final.select(*leaves.LEAVE_COLUMNS)
