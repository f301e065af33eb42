"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.session import run_dir


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives later joins a
    table of known size, so that Spark broadcasts it only if it is small.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named input columns, under the operator's own names.

    Extra input columns, whatever they are called, never meet the operator's
    working columns this way.
    """
    return df.select(*[F.col(f"`{source}`").alias(name) for name, source in columns.items()])


def unused(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores appended until no input column has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def measured(documents: DataFrame, text: str = "text", size: str = "n_chars") -> DataFrame:
    """Brings the column of text lengths, if there is one, in line with changed texts."""
    if size not in documents.columns:
        return documents
    return documents.withColumn(size, F.length(F.col(f"`{text}`")).cast(documents.schema[size].dataType))


def text_key(text: Column) -> Column:
    """128 bits that identify a text; null for a null text."""
    return F.unhex(F.md5(text))
