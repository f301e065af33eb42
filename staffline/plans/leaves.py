"""Leave loads: last change per employee and day wins, upserted into the register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.dates import iso_date_or_null, utc_day_of_timestamp
from staffline.operators.days import apply_days
from staffline.operators.dedup import keep_first
from staffline.operators.merge import upsert

LEAVE_COLUMNS = ["emp_id", "date", "status"]
ACTIVE = "ACTIVE"
CANCELLED = "CANCELLED"


def _parsed(feed: DataFrame) -> DataFrame:
    return feed.withColumn("_day", iso_date_or_null("date"))


def invalid_reason() -> Column:
    """First rule a parsed feed row breaks: NULL id, a bad date or a NULL status."""
    return (F.when(F.col("emp_id").isNull(), F.lit("null emp_id"))
            .when(F.col("_day").isNull(), F.lit("bad date"))
            .when(F.col("status").isNull(), F.lit("null status")))


def invalid() -> Column:
    """Whether a raw feed row is set aside."""
    return F.col("emp_id").isNull() | iso_date_or_null("date").isNull() | F.col("status").isNull()


def validate(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be keyed or stored, with a reason each."""
    return (_parsed(feed).withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
            .select("file_name", "file_time", "line_no", "emp_id", "date", "status", "reason"))


def valid_rows(feed: DataFrame) -> DataFrame:
    """Valid rows with ``date`` parsed; arrival columns are kept."""
    return (_parsed(feed).where(invalid_reason().isNull())
            .withColumn("date", F.col("_day")).drop("_day"))


def arrival_order() -> list[Column]:
    """Latest arrival first: file time, then file name, then line number."""
    return [F.col("file_time").desc(), F.col("file_name").desc(), F.col("line_no").desc()]


def last_write_wins(feed: DataFrame) -> DataFrame:
    """One row per (emp_id, date): the status of the last valid row to arrive."""
    return keep_first(valid_rows(feed), ["emp_id", "date"], arrival_order()).select(*LEAVE_COLUMNS)


def apply(register: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed's winners into the register; other stored rows stay.

    Loading day by day gives the same table because each (emp_id, date) ends
    with the status of its last arrival whichever day that was, so the whole
    feed is applied in one plan.
    """
    return upsert(register.select(*LEAVE_COLUMNS), last_write_wins(feed), ["emp_id", "date"])


def versions(register: DataFrame, feed: DataFrame) -> DataFrame:
    """Every row that the table holds after some day, from day ``since`` to before ``until`` (days since 1970).

    ``since`` is NULL for stored rows and ``until`` for rows that stay.  Each day
    with valid rows for an (emp_id, date) sets the status of all its stored rows.
    """
    changes = (keep_first(valid_rows(feed).withColumn("since", F.unix_date(utc_day_of_timestamp("file_time")).cast("long")),
                          ["emp_id", "date", "since"], arrival_order())
               .groupBy("emp_id", "date").agg(F.sort_array(F.collect_list(F.struct("since", "status"))).alias("_changes")))
    rows = register.select(*LEAVE_COLUMNS).withColumn("_stored", F.lit(True)).join(changes, ["emp_id", "date"], "full_outer")
    states = F.concat(F.when(F.col("_stored"), F.array(F.struct(F.lit(None).cast("long").alias("since"), "status"))).otherwise(F.array()),
                      F.coalesce("_changes", F.array()))
    return (rows.select("emp_id", "date", states.alias("_states"))
            .select("emp_id", "date", F.inline(F.transform("_states", lambda state, i: F.struct(
                state["status"].alias("status"), state["since"].alias("since"), F.get("_states", i + 1)["since"].alias("until"))))))


def load_days(register: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """The daily job: upsert each UTC day's changes in order, one snapshot per day.

    :func:`apply` computes the same final table in one plan.
    """
    return apply_days(register.select(*LEAVE_COLUMNS), feed, out_dir, apply)
