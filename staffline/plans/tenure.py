"""Type-2 history of designation and salary.

A tenure feed row is a spell: designation and salary from ``start_date`` to
``end_date`` (Unix seconds; a NULL end is an open spell).  Loading a batch:

1. *normalize*: dates become UTC days, status is ACTIVE for open spells and
   INACTIVE otherwise, and of an employee's open rows only the best one stays.
2. *merge*: every stored open row of an employee in the batch is closed at the
   earliest start in the batch, the batch is appended, and one row is kept per
   ``(emp_id, start_date, end_date)``.

Days must be applied one at a time.  :func:`merge_batch` is that single step,
used by the daily job.  :func:`replay` gives the same table for any number of
batches in one plan: an open row is closed by the *next* batch of its
employee, at that batch's earliest start, so a window over each employee's
rows ordered by batch finds every closing date without looping over days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_seconds, utc_day_of_timestamp
from staffline.operators.days import apply_days
from staffline.operators.dedup import keep_first

HISTORY_COLUMNS = ["emp_id", "designation", "start_date", "end_date", "salary", "status"]
ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"

_BATCH = "_batch"
_FROM_FEED = "_from_feed"
# Stored rows sort before every batch.
_STORED_BATCH = -(2**62)
#: Days whose snapshots are written together, and about how many of their rows one task sorts in memory.
RUN_DAYS, TASK_ROWS = 16, 2_000_000


def _status_of(end: Column) -> Column:
    return F.when(end.isNull(), F.lit(ACTIVE)).otherwise(F.lit(INACTIVE))


def dated(feed: DataFrame) -> DataFrame:
    """Feed rows with UTC dates and a status; other columns are kept."""
    return (feed
            .withColumn("start_date", utc_day_of_seconds("start_date"))
            .withColumn("end_date", utc_day_of_seconds("end_date"))
            .withColumn("status", _status_of(F.col("end_date"))))


def _open_row_order() -> list[Column]:
    # Best open row: highest salary, then latest start, then least designation.
    return [F.col("salary").desc_nulls_last(), F.col("start_date").desc_nulls_last(),
            F.col("designation").asc_nulls_last()]


def _keep_one_open(rows: DataFrame, batch_keys: list[str]) -> DataFrame:
    """All closed rows, plus the best open row per employee and batch."""
    is_open = F.col("end_date").isNull()
    w = Window.partitionBy(*batch_keys, "emp_id", is_open).orderBy(*_open_row_order())
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(~is_open | (F.col("_rn") == 1))
            .drop("_rn"))


def normalize(feed: DataFrame) -> DataFrame:
    """One batch of raw feed rows as history rows with a single open row per employee.

    Only open rows are compared; closed ones stay where they are.
    """
    rows = dated(feed).select(*HISTORY_COLUMNS)
    best = keep_first(rows.where(F.col("end_date").isNull()), ["emp_id"], _open_row_order())
    return rows.where(F.col("end_date").isNotNull()).unionByName(best)


def _interval_order() -> list[Column]:
    # Kept row per interval: highest salary, then least designation, then status.
    return [F.col("salary").desc_nulls_last(), F.col("designation").asc_nulls_last(),
            F.col("status").asc_nulls_last()]


def dedupe_intervals(history: DataFrame) -> DataFrame:
    """One row per (emp_id, start_date, end_date), NULLs counting as equal."""
    return keep_first(history, ["emp_id", "start_date", "end_date"], _interval_order())


def merge_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one normalised batch into the stored history (one daily step)."""
    earliest = (batch.where(F.col("emp_id").isNotNull())
                .groupBy("emp_id").agg(F.min("start_date").alias("_close_at"))
                .withColumn("_hit", F.lit(True)))
    joined = history.join(earliest, on="emp_id", how="left")
    closing = F.col("_hit").isNotNull() & F.col("end_date").isNull()
    closed = joined.select(
        "emp_id", "designation", "start_date",
        F.when(closing, F.col("_close_at")).otherwise(F.col("end_date")).alias("end_date"),
        "salary",
        F.when(closing, F.lit(INACTIVE)).otherwise(F.col("status")).alias("status"),
    )
    return dedupe_intervals(closed.unionByName(batch.select(*HISTORY_COLUMNS)))


def replay(history: DataFrame, feed: DataFrame, batch: Column) -> DataFrame:
    """Apply the feed to the history one batch at a time, in ``batch`` order.

    ``batch`` is an integral expression over feed rows (for instance the UTC
    day of ``file_time``).  The result equals merging batch after batch with
    :func:`merge_batch`, computed with one shuffle on ``emp_id``.
    """
    # Exact copies (repeated lines, files delivered again) can never change the
    # result, since one of identical rows is kept per interval anyway; removing
    # them first is a map-side-combined aggregate, so a hot group of copies is
    # collapsed before any per-employee shuffle.
    rows_in = dated(feed).withColumn(_BATCH, batch.cast("long")).select(*HISTORY_COLUMNS, _BATCH).distinct()
    feed_rows = _keep_one_open(rows_in, [_BATCH])
    feed_rows = feed_rows.select(*HISTORY_COLUMNS, _BATCH).withColumn(_FROM_FEED, F.lit(True))
    stored = (history.select(*HISTORY_COLUMNS)
              .withColumn(_BATCH, F.lit(_STORED_BATCH).cast("long"))
              .withColumn(_FROM_FEED, F.lit(False)))
    rows = stored.unionByName(feed_rows)

    # A NULL emp_id never matches a batch, so those rows are never closed;
    # keeping them out of the per-employee windows also keeps that group small.
    keyed = rows.where(F.col("emp_id").isNotNull()).repartition("emp_id")
    unkeyed = rows.where(F.col("emp_id").isNull())

    per_batch = Window.partitionBy("emp_id", _BATCH)
    later = (Window.partitionBy("emp_id").orderBy(_BATCH)
             .rangeBetween(1, Window.unboundedFollowing))
    keyed = (keyed
             .withColumn("_close_at", F.when(F.col(_FROM_FEED), F.min("start_date").over(per_batch)))
             .withColumn("_next_close", F.first("_close_at", ignorenulls=True).over(later))
             .withColumn("_later_batches", F.count(F.when(F.col(_FROM_FEED), 1)).over(later)))
    closing = (F.col("_later_batches") > 0) & F.col("end_date").isNull()
    keyed = keyed.select(
        "emp_id", "designation", "start_date",
        F.when(closing, F.col("_next_close")).otherwise(F.col("end_date")).alias("end_date"),
        "salary",
        F.when(closing, F.lit(INACTIVE)).otherwise(F.col("status")).alias("status"),
    )
    # Deduplicating each side on its own keeps the emp_id partitioning, so the
    # whole replay needs a single exchange; the sides share no key.
    # Hashing the (few) NULL-key rows the same way lets the union report the
    # emp_id partitioning, so per-employee work downstream adds no exchange.
    unkeyed = dedupe_intervals(unkeyed.select(*HISTORY_COLUMNS)).repartition("emp_id")
    return dedupe_intervals(keyed).unionByName(unkeyed)


def versions(history: DataFrame, feed: DataFrame, batch: Column) -> tuple[DataFrame, list[int]]:
    """Every row that the table holds after some batch, from batch ``since`` to before ``until``, and all batches.

    ``since`` is NULL for stored rows and ``until`` for rows that stay, so one pass
    gives the table as of every batch (see :func:`snapshots`).
    """
    rows_in = dated(feed).withColumn(_BATCH, batch.cast("long")).select(*HISTORY_COLUMNS, _BATCH).distinct()
    batches = sorted(row[0] for row in rows_in.where(F.col(_BATCH).isNotNull()).select(_BATCH).distinct().collect())
    loaded = _keep_one_open(rows_in, [_BATCH]).withColumn(_FROM_FEED, F.lit(True))
    rows = loaded.unionByName(history.select(*HISTORY_COLUMNS), allowMissingColumns=True)

    def version(end: Column, status: Column, since: Column, until: Column) -> Column:
        return F.struct(end.alias("end_date"), status.alias("status"), since.alias("since"), until.alias("until"))

    # The next batch of its employee closes an open row, at that batch's earliest start; if none
    # of its rows has a start, the end stays open until a batch has one.  The latest batch is
    # sorted first, so that each row only adds to the minimum of those after it.
    later = Window.partitionBy("emp_id").orderBy(F.col(_BATCH).desc()).rangeBetween(Window.unboundedPreceding, -1)
    loads, is_open = F.col(_FROM_FEED) & F.col("emp_id").isNotNull(), F.col("end_date").isNull()
    # Of a batch, rows with a start come before those without.
    load = F.struct(F.col(_BATCH).alias("batch"), F.col("start_date").isNull().alias("startless"), F.col("start_date").alias("start"))
    rows = (rows.withColumn("_touched", F.min(F.when(loads, load)).over(later))
            .withColumn("_closed", F.min(F.when(loads & F.col("start_date").isNotNull(), load)).over(later)))
    touched, closed = F.when(is_open, F.col("_touched")), F.when(is_open, F.col("_closed"))
    held = F.array_compact(F.array(
        version(F.col("end_date"), F.col("status"), F.col(_BATCH), touched["batch"]),
        F.when(touched.isNotNull() & touched["start"].isNull(),
               version(F.lit(None).cast("date"), F.lit(INACTIVE), touched["batch"], closed["batch"])),
        F.when(closed.isNotNull(), version(closed["start"], F.lit(INACTIVE), closed["batch"], F.lit(None).cast("long")))))
    rows = (rows.select("emp_id", "designation", "start_date", "salary", F.inline(held))
            .withColumn("_same", F.count(F.lit(1)).over(Window.partitionBy("emp_id", "start_date", "end_date"))))
    # The few intervals with several rows keep the best one after each batch.
    spans = F.array(*[F.struct(F.lit(batch).alias("since"), F.lit(following).alias("until"))
                      for batch, following in zip(batches, [*batches[1:], None], strict=True)]).cast("array<struct<since:bigint,until:bigint>>")
    known = (F.when(F.col("_same") == 1, F.array(F.struct("since", "until")))
             .otherwise(F.filter(spans, lambda span: _holds(span["since"]))))
    rows = rows.select(*HISTORY_COLUMNS, F.inline(known))
    return keep_first(rows, ["emp_id", "start_date", "end_date", "since"], _interval_order()), batches


def _holds(batch: Column) -> Column:
    """Whether the table holds a version after ``batch``."""
    return (F.col("since").isNull() | (batch >= F.col("since"))) & (F.col("until").isNull() | (batch < F.col("until")))


def _explode_batches(rows: DataFrame, batches: Column) -> DataFrame:
    """Each row once for every one of ``batches`` after which the table holds it."""
    return rows.withColumn("batch", F.explode(F.filter(batches, _holds)))


def snapshots(history: DataFrame, feed: DataFrame) -> DataFrame:
    """The whole table as it stands after each UTC day with feed rows, with that ``load_day``."""
    rows, days = versions(history, feed, feed_day())
    return _by_day(_explode_batches(rows, F.array(*map(F.lit, days)).cast("array<long>")))


def _by_day(table: DataFrame) -> DataFrame:
    return table.select(F.date_from_unix_date(F.col("batch").cast("int")).alias("load_day"),
                        "emp_id", "designation", "start_date", "end_date", "salary", "status")


def sorted_snapshots(rows: DataFrame, days: list[int]) -> DataFrame:
    """The snapshots of stored :func:`versions`, sorted by day, employee and dates, to be written by ``load_day``.

    A version moves once for each run of days that hold it, and becomes the rows
    of those days where it arrives, so that whole snapshots are never shuffled.
    """
    runs = [days[i:i + RUN_DAYS] for i in range(0, len(days), RUN_DAYS)]
    bounds = F.array(*[F.struct(*map(F.lit, (i, run[0], run[-1]))) for i, run in enumerate(runs)]).cast("array<struct<run:int,first:bigint,last:bigint>>")
    met = F.filter(bounds, lambda run: (F.col("since").isNull() | (run["last"] >= F.col("since")))
                   & (F.col("until").isNull() | (run["first"] < F.col("until"))))
    parts = max(rows.count() * len(days) // TASK_ROWS, rows.sparkSession.sparkContext.defaultParallelism)
    moved = rows.select("*", F.inline(met)).drop("first", "last").repartitionByRange(parts, "run", "emp_id")
    within = F.get(F.array(*[F.array(*map(F.lit, run)) for run in runs]).cast("array<array<bigint>>"), F.col("run"))
    return _by_day(_explode_batches(moved, within)).sortWithinPartitions("load_day", "emp_id", "start_date", "end_date")


def feed_day(file_time: str = "file_time") -> Column:
    """Batch number of a feed row: its file's UTC day as days since 1970-01-01."""
    return F.unix_date(utc_day_of_timestamp(file_time))


def validate(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be placed or describe an impossible interval, with a reason."""
    start_day = utc_day_of_seconds("start_date")
    end_day = utc_day_of_seconds("end_date")
    reason = (F.when(F.col("emp_id").isNull(), F.lit("null emp_id"))
              .when(F.col("start_date").isNull(), F.lit("null start_date"))
              .when(end_day < start_day, F.lit("end before start")))
    return (feed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "emp_id", "start_date", "end_date", "reason"))


def active_headcount(history: DataFrame) -> DataFrame:
    """ACTIVE rows (not distinct people) per designation, as stored."""
    return (history.where(F.col("status") == ACTIVE)
            .groupBy("designation").agg(F.count(F.lit(1)).alias("active_count")))


def best_active(history: DataFrame) -> DataFrame:
    """Per employee, the ACTIVE row with the highest salary (ties: least designation)."""
    active = history.where((F.col("status") == ACTIVE) & F.col("emp_id").isNotNull())
    return keep_first(active, ["emp_id"],
                      [F.col("salary").desc_nulls_last(), F.col("designation").asc_nulls_last()])


def active_salary(history: DataFrame) -> DataFrame:
    """Highest ACTIVE salary per employee, as an aggregate (emp_id, salary)."""
    return (history.where((F.col("status") == ACTIVE) & F.col("emp_id").isNotNull())
            .groupBy("emp_id").agg(F.max("salary").alias("salary")))


def load_days(history: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """The daily job: merge each UTC day of the feed in order, one snapshot per day.

    :func:`replay` computes the same final table in one plan.
    """
    return apply_days(history.select(*HISTORY_COLUMNS), feed, out_dir,
                      lambda table, rows: merge_batch(table, normalize(rows)))
