"""Writers: table snapshots, header CSV exports, text exports and partitioned archives.

Every writer is write-once (see :mod:`commits`): stored tables are never
overwritten in place and no existing folder is deleted.  A job writes each
new snapshot to a new folder; the newest committed snapshot is the current
one, and a retried write of the same unit reuses the committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.sources.commits import write_once

CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet snapshot at ``path`` (once) and return it read back."""
    def configure(writer):
        return writer.partitionBy(*partition_by) if partition_by else writer
    folder = write_once(df, path, "parquet", configure)
    return df.sparkSession.read.parquet(folder)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Header CSV snapshot at ``path``; dates as yyyy-MM-dd, NULL as empty.  Returns its folder.

    Each export goes to a new folder; the newest is the current export.
    ``single_file`` writes one part file, for small outputs such as reports.
    """
    if single_file:
        df = df.coalesce(1)
    return write_once(df, path, "csv", lambda w: w.options(**CSV_OPTIONS))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a header CSV export back with its declared schema (quoted line breaks kept)."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", True).schema(schema).csv(path)


def export_text(df: DataFrame, path: str) -> str:
    """One-column text export at ``path`` (once); returns its folder."""
    return write_once(df, path, "text")


def write_archive(df: DataFrame, path: str, partition_by: list[str], writers_per_partition: int | None = None) -> str:
    """Write one archive unit (for instance one run) partitioned by ``partition_by``.

    Rows are first spread over ``writers_per_partition`` tasks per output
    partition (by default one per eight shuffle partitions), so each folder
    gets a few files of useful size instead of one small file per input task,
    and a large day is still written by several tasks.
    """
    spark = df.sparkSession
    if writers_per_partition is None:
        writers_per_partition = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(writers_per_partition))
    spread_df = df.repartition(*partition_by, spread)
    return write_once(spread_df, path, "parquet", lambda w: w.partitionBy(*partition_by))
