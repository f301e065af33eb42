"""Write-once outputs: nothing the jobs write ever replaces an existing folder.

A unit of output (a snapshot, a stream batch, an archive run) is written once.
If its folder already holds a committed copy (Spark's ``_SUCCESS`` marker), the
earlier result is reused: the outputs are deterministic for their inputs, so a
retried batch or a rerun day adds nothing twice.  If the folder holds only the
remains of a failed attempt, they are left in place and the unit is written to
a fresh sibling folder ``<name>.attempt-<id>``; readers pick the committed one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def committed_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` or one of its attempt siblings that holds a committed copy."""
    if is_committed(spark, path):
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    for child in sorted(children(spark, parent)):
        if child.startswith(f"{name}.attempt-") and is_committed(spark, f"{parent}/{child}"):
            return f"{parent}/{child}"
    return None


def write_once(df: DataFrame, path: str, fmt: str = "parquet",
               configure=None) -> str:
    """Write ``df`` as one unit at ``path`` unless a committed copy exists; return its folder.

    ``configure(writer)`` may add options or partitioning.  Never deletes.
    """
    spark = df.sparkSession
    done = committed_folder(spark, path)
    if done is not None:
        return done
    target = path if not exists(spark, path) else f"{path}.attempt-{uuid.uuid4().hex}"
    writer: DataFrameWriter = df.write.mode("errorifexists")
    if configure is not None:
        writer = configure(writer)
    writer.format(fmt).save(target)
    return target
