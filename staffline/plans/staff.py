"""Employee loads: insert-missing merges where the stored row always wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_timestamp
from staffline.operators.days import apply_days
from staffline.operators.dedup import keep_first
from staffline.operators.merge import insert_missing

EMPLOYEE_COLUMNS = ["emp_id", "name", "age"]


def null_reason() -> Column:
    """First not-null rule a feed row breaks, or NULL."""
    return (F.when(F.col("emp_id").isNull(), F.lit("null emp_id"))
            .when(F.col("name").isNull(), F.lit("null name"))
            .when(F.col("age").isNull(), F.lit("null age")))


def validate(feed: DataFrame) -> DataFrame:
    """Feed rows the employee table's not-null rules reject, with a reason each."""
    return (feed.withColumn("reason", null_reason()).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "emp_id", "name", "age", "reason"))


def valid_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("emp_id").isNotNull() & F.col("name").isNotNull() & F.col("age").isNotNull())


def _row_order() -> list[Column]:
    # Least name, then least age, compared as stored (binary string order).
    return [F.col("name").asc(), F.col("age").asc()]


def insert_new(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """One batch: keep one row per new emp_id and append it; stored rows never change."""
    batch = keep_first(valid_rows(feed), ["emp_id"], _row_order()).select(*EMPLOYEE_COLUMNS)
    return insert_missing(stored.select(*EMPLOYEE_COLUMNS), batch, ["emp_id"])


def versions(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """The loaded table with the day (days since 1970) ``since`` which it holds each row; NULL for stored rows.

    An employee is added by the first day that carries a valid row for them;
    later days cannot change that row.  So the winner is the best row of the
    employee's earliest day, which one window finds for all days at once.
    ``until`` is always NULL, since no row ever goes.
    """
    day = F.unix_date(utc_day_of_timestamp("file_time")).cast("long")
    w = Window.partitionBy("emp_id").orderBy(day.asc(), *_row_order())
    first_seen = (valid_rows(feed).withColumn("_rn", F.row_number().over(w))
                  .where(F.col("_rn") == 1).select(*EMPLOYEE_COLUMNS, day.alias("since")))
    known = stored.select(*EMPLOYEE_COLUMNS, F.lit(None).cast("long").alias("since"))
    return insert_missing(known, first_seen, ["emp_id"]).withColumn("until", F.lit(None).cast("long"))


def daily_load(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the feed one UTC day at a time, oldest first, in one plan."""
    return versions(stored, feed).select(*EMPLOYEE_COLUMNS)


def conflicts(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct valid feed rows whose name or age differs from the stored employee."""
    s = stored.select("emp_id", F.col("name").alias("stored_name"), F.col("age").alias("stored_age"))
    return (valid_rows(feed).select(*EMPLOYEE_COLUMNS).distinct()
            .join(s, on="emp_id", how="inner")
            .where((F.col("name") != F.col("stored_name")) | (F.col("age") != F.col("stored_age")))
            .select("emp_id", "name", "age", "stored_name", "stored_age"))


def load_days(stored: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """The daily job: insert each UTC day's new employees in order, one snapshot per day.

    :func:`daily_load` computes the same final table in one plan.
    """
    return apply_days(stored.select(*EMPLOYEE_COLUMNS), feed, out_dir, insert_new)
