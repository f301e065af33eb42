"""Tables and reports that last between runs.

Each lives in a folder of write-once snapshots (see :mod:`commits`) whose names
sort by age; the newest committed one is current.  A run reads the current
snapshot, adds what is new and writes the next one, so a failed run changes
nothing and can simply start again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_timestamp
from staffline.sources.commits import children, committed_folder
from staffline.sources.sinks import write_snapshot

FILE_KEY = ["file_name", "file_time"]


def snapshots(spark: SparkSession, folder: str) -> list[str]:
    """Names of the snapshots under ``folder``, oldest first, those of failed runs included."""
    return sorted({name.split(".attempt-")[0] for name in children(spark, folder)})


def current(spark: SparkSession, folder: str) -> tuple[str, str] | None:
    """Name and path of the newest committed snapshot, or None."""
    for name in reversed(snapshots(spark, folder)):
        path = committed_folder(spark, f"{folder}/{name}")
        if path is not None:
            return name, path
    return None


def _next_number(newest: tuple[str, str] | None) -> str:
    return f"{int(newest[0].split('=')[1]) + 1 if newest else 1:08d}"


def load_new_days(table: DataFrame, feed: DataFrame, folder: str,
                  load: Callable[[DataFrame, DataFrame], DataFrame],
                  partition_by: list[str] | None = None) -> tuple[str, DataFrame]:
    """Apply the files of ``feed`` that are not loaded yet; returns the snapshot's name and the table.

    The first run starts from ``table``, later ones from the last snapshot.  A
    run after a pause catches up in one plan.  Days build on each other, so a
    file for a day that is loaded already sends the run back to the newest
    snapshot from before that day, and all files since are applied again.

    ``load(table, feed)`` returns the new table, or its row versions: all rows that it
    holds after some day of the feed, with the days ``since`` and ``until`` (in days since 1970).
    Versions are kept too, and :func:`as_of` reads the table of any day from them.
    """
    spark, day = feed.sparkSession, utc_day_of_timestamp("file_time")
    files = feed.where("file_time is not null").select(*FILE_KEY).distinct()
    newest, before = current(spark, folder), "0001-01-01"
    for name in reversed(snapshots(spark, folder)):
        path, listed = committed_folder(spark, f"{folder}/{name}"), committed_folder(spark, f"{folder}_files/{name}")
        if path is None or listed is None:
            continue
        loaded = spark.read.schema(files.schema).parquet(listed).toDF("known_name", "known_time")
        same = files["file_name"].eqNullSafe(loaded["known_name"]) & (files["file_time"] == loaded["known_time"])
        first, last_day = files.join(loaded, same, "left_anti").agg(F.min(day).cast("string")).first()[0], name.split("day=")[1]
        if first is None and name == newest[0]:
            return name, spark.read.parquet(path)
        if first is None or first > last_day:
            table = spark.read.parquet(path).select(*table.columns)
            feed, before = feed.where(day > F.lit(last_day).cast("date")), last_day
            break
    last = files.agg(F.max(day).cast("string")).first()[0] or "0001-01-01"
    number = int(newest[0].split("=")[1].split(".")[0]) + 1 if newest else 1
    name = f"load={number:08d}.day={last}"
    # The list comes first: a file that it lacks is only applied again.
    write_snapshot(files, f"{folder}_files/{name}")
    loaded = load(table, feed)
    if "until" in loaded.columns:
        loaded = write_snapshot(loaded, f"{folder}_days/{name}.after={before}").where("until is null").drop("since", "until")
    return name, write_snapshot(loaded, f"{folder}/{name}", partition_by)


def as_of(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """The table under ``folder`` as it stood after the load of ``day``, by what is loaded now."""
    for name in reversed(snapshots(spark, f"{folder}_days")):
        path = committed_folder(spark, f"{folder}_days/{name}")
        if path is not None and day.isoformat() > name.split("after=")[1]:
            number = (day - dt.date(1970, 1, 1)).days
            held = (F.coalesce(F.col("since") <= number, F.lit(True))) & (F.coalesce(F.col("until") > number, F.lit(True)))
            return spark.read.parquet(path).where(held).drop("since", "until")
    raise LookupError(f"nothing loaded under {folder}")


def append_files(feed: DataFrame, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Append the feed rows that the table does not hold yet; returns the whole table.

    Rows are stored as received, with the name and time of their file.  A file that
    is delivered again counts again, whether a load ran in between or not.
    """
    spark = feed.sparkSession

    def stored() -> DataFrame:
        loads = [committed_folder(spark, f"{folder}/{name}") for name in snapshots(spark, folder)]
        paths = [path for path in loads if path is not None]
        if not paths:
            return spark.createDataFrame([], feed.schema)
        return spark.read.schema(feed.schema).option("basePath", folder).parquet(*paths).select(*feed.columns)

    fresh = feed.exceptAll(stored())
    if not fresh.isEmpty():
        write_snapshot(fresh, f"{folder}/load={_next_number(current(spark, folder))}", partition_by)
    return stored()


def refresh(folder: str, fresh: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> tuple[str, DataFrame]:
    """Store the next version of a report; returns its name and rows.

    ``merge(last, fresh)`` combines it with the last version, which starts
    empty; without it, the fresh report replaces the last one whole.
    """
    spark = fresh.sparkSession
    newest = current(spark, folder)
    if merge is not None:
        last = spark.read.parquet(newest[1]) if newest else spark.createDataFrame([], fresh.schema)
        fresh = merge(last, fresh)
    name = f"version={_next_number(newest)}"
    return name, write_snapshot(fresh, f"{folder}/{name}")
