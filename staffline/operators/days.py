"""Applying a feed one UTC day at a time, with a table snapshot per day.

This is the literal daily job: the day list is a small aggregate, and each
day's result is written once to ``<out_dir>/day=<yyyy-MM-dd>`` and read back
before the next day, which keeps plans short and lets a failed run resume from
the last finished day.  The plans also offer one-plan replays that give the same
final table for a backlog of many days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_timestamp
from staffline.sources.commits import write_once


def apply_days(table: DataFrame, feed: DataFrame, out_dir: str,
               step: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``step(table, day_rows)`` for each UTC day of ``file_time``, oldest first."""
    day = utc_day_of_timestamp("file_time")
    days = [r[0] for r in feed.select(day.alias("d")).where(F.col("d").isNotNull()).distinct().orderBy("d").collect()]
    spark = feed.sparkSession
    current = table
    for d in days:
        # A day already committed by an earlier run is reused: the run resumes.
        folder = write_once(step(current, feed.where(day == F.lit(d))), f"{out_dir}/day={d.isoformat()}")
        current = spark.read.parquet(folder)
    return current
