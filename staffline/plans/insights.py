"""Analytical views over the maintained tables and the message log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import is_weekday, utc_day_of_timestamp
from staffline.operators.calendar import holiday_dates
from staffline.operators.dedup import keep_first
from staffline.plans.leaves import ACTIVE, CANCELLED, valid_rows
from staffline.plans.tenure import ACTIVE as TENURE_ACTIVE


def salary_change_log(history: DataFrame) -> DataFrame:
    """Each history row with the previous salary of the employee and the change in percent."""
    rows = history.where(F.col("emp_id").isNotNull() & F.col("start_date").isNotNull()
                         & F.col("salary").isNotNull())
    w = Window.partitionBy("emp_id").orderBy(
        F.col("start_date").asc(), F.col("end_date").asc_nulls_last(),
        F.col("salary").asc(), F.col("designation").asc_nulls_last())
    prev = F.lag("salary").over(w)
    return (rows.withColumn("prev_salary", prev)
            .withColumn("change_pct",
                        F.when(F.col("prev_salary") != 0,
                               (F.col("salary") - F.col("prev_salary")) / F.col("prev_salary") * 100)
                        .cast("double"))
            .select("emp_id", "start_date", "end_date", "designation", "salary", "prev_salary", "change_pct"))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def headcount_series(history: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Distinct employees per designation covering each month end.

    Each row expands only to the month ends it covers, so no row is paired
    with a calendar it does not touch.
    """
    covers = F.filter(F.array(*[F.lit(d) for d in ends]),
                      lambda m: (F.col("start_date") <= m) & (F.col("end_date").isNull() | (F.col("end_date") > m)))
    return (history.where(F.col("start_date").isNotNull())
            .select("emp_id", "designation", F.explode(covers).alias("month_end"))
            .groupBy("month_end", "designation").agg(F.countDistinct("emp_id").alias("headcount")))


def designation_tenure_stats(history: DataFrame) -> DataFrame:
    """Length in days of closed spells per designation."""
    spells = history.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                           & (F.col("end_date") >= F.col("start_date")))
    length = F.datediff("end_date", "start_date")
    return spells.groupBy("designation").agg(
        F.count(F.lit(1)).alias("spells"), F.avg(length).cast("double").alias("avg_days"),
        F.max(length).cast("int").alias("max_days"))


def daily_absence(leaves: DataFrame) -> DataFrame:
    """Distinct employees on ACTIVE leave per date."""
    return (leaves.where(F.col("status") == ACTIVE)
            .groupBy(F.col("date").alias("day")).agg(F.countDistinct("emp_id").alias("absent")))


def cancellation_rate(last_changes: DataFrame) -> DataFrame:
    """Requested leave days per employee and the share that ended CANCELLED."""
    return (last_changes.groupBy("emp_id")
            .agg(F.count(F.lit(1)).alias("requested"),
                 F.count(F.when(F.col("status") == CANCELLED, 1)).alias("cancelled"))
            .withColumn("rate", (F.col("cancelled") / F.col("requested")).cast("double")))


def bridge_days(holidays: DataFrame) -> DataFrame:
    """Weekdays that are not holidays but sit next to one (bounded by twice the holidays)."""
    h = holiday_dates(holidays)
    around = h.select(F.explode(F.array(F.date_sub("day", 1), F.date_add("day", 1))).alias("day"))
    return around.where(is_weekday("day")).join(h, on="day", how="left_anti").distinct()


def bridge_day_leaves(leaves: DataFrame, holidays: DataFrame) -> DataFrame:
    """ACTIVE leave days per employee that bridge to a holiday."""
    bridges = bridge_days(holidays).withColumnRenamed("day", "date")
    return (leaves.where(F.col("status") == ACTIVE)
            .join(F.broadcast(bridges), on="date", how="left_semi")
            .groupBy("emp_id").agg(F.countDistinct("date").alias("bridge_days")))


def salary_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Designation and salary in force on ``day`` (half-open spells), best row per employee."""
    d = F.lit(day)
    in_force = history.where(F.col("emp_id").isNotNull() & (F.col("start_date") <= d)
                             & (F.col("end_date").isNull() | (F.col("end_date") > d)))
    w = Window.partitionBy("emp_id").orderBy(F.col("salary").desc_nulls_last(),
                                             F.col("designation").asc_nulls_last())
    return (in_force.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("emp_id", "designation", "salary"))


def roles_on(history: DataFrame, days: list[dt.date]) -> DataFrame:
    """:func:`salary_as_of` for several days in one pass, with the ``day`` of each row."""
    in_force = F.filter(F.array(*map(F.lit, days)), lambda d: (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d)))
    spells = history.where(F.col("emp_id").isNotNull()).select(F.explode(in_force).alias("day"), "emp_id", "designation", "salary")
    return keep_first(spells, ["day", "emp_id"], [F.col("salary").desc_nulls_last(), F.col("designation").asc_nulls_last()])


def booking_lead_times(feed: DataFrame, register: DataFrame, history: DataFrame) -> DataFrame:
    """How many days ahead leave is booked, per designation on the booking day.

    A booking is an employee's leave day, made when its first ACTIVE row
    arrived.  Days already in the stored register are left out, since nobody
    knows when they were booked.  ``share_within`` is the share of the
    designation's bookings made at most ``lead_days`` ahead.
    """
    key = ["emp_id", "date"]
    bookings = (valid_rows(feed).where(F.col("status") == ACTIVE)
                .groupBy(*key).agg(F.min(utc_day_of_timestamp("file_time")).alias("_booked"))
                .join(register.select(*key), key, "left_anti"))
    spells = history.select("emp_id", "designation", "salary", "start_date", "end_date").alias("h")
    in_force = ((F.col("b.emp_id") == F.col("h.emp_id")) & (F.col("start_date") <= F.col("_booked"))
                & (F.col("end_date").isNull() | (F.col("end_date") > F.col("_booked"))))
    # The best paid spell counts, then the least designation; a NULL comes last in both.
    rank = F.struct(F.col("salary").isNull(), -F.col("salary").cast("long"), F.col("designation").isNull(), "designation")
    roles = (bookings.alias("b").join(spells, in_force, "left")
             .groupBy("b.emp_id", "b.date", "_booked").agg(F.min_by("designation", rank).alias("designation")))
    counts = (roles.groupBy("designation", F.datediff("date", "_booked").alias("lead_days"))
              .agg(F.count(F.lit(1)).alias("bookings")))
    group = Window.partitionBy("designation")
    return counts.withColumn("share_within", F.sum("bookings").over(group.orderBy("lead_days")) / F.sum("bookings").over(group))


def flagged_pair_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("sender_id", "receiver_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("time_stamp").alias("first_at"),
        F.max("time_stamp").alias("last_at"))


def sender_flag_rate(marked: DataFrame) -> DataFrame:
    """Records and flagged records per sender (``marked`` has ``is_flagged``)."""
    return (marked.where(F.col("sender_id").isNotNull()).groupBy("sender_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("is_flagged"), 1)).alias("flagged"))
            .withColumn("flag_rate", (F.col("flagged") / F.col("messages")).cast("double")))


def approx_distinct_senders_daily(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per UTC day."""
    return (decoded.where(F.col("sender_id").isNotNull())
            .groupBy(utc_day_of_timestamp("time_stamp").alias("day"))
            .agg(F.approx_count_distinct("sender_id", rsd).cast("double").alias("approx_senders")))


def message_lengths(decoded: DataFrame) -> DataFrame:
    """Length in code points of each non-NULL message text, as ``length``."""
    return decoded.where(F.col("msg_text").isNotNull()).select(
        *[c for c in decoded.columns if c in ("partition", "offset")], F.char_length("msg_text").alias("length"))


def approx_message_length_quantiles(lengths: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of message length (Greenwald-Khanna sketch) from :func:`message_lengths`."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (lengths.agg(q.alias("q"))
            .select(F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def approx_salary_quantiles(history: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Quartiles of ACTIVE salaries per designation."""
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    return (history.where((F.col("status") == TENURE_ACTIVE) & F.col("salary").isNotNull())
            .groupBy("designation").agg(q.alias("q"))
            .select("designation", F.col("q")[0].cast("double").alias("p25"),
                    F.col("q")[1].cast("double").alias("p50"), F.col("q")[2].cast("double").alias("p75")))


def word_hit_counts(hits: DataFrame) -> DataFrame:
    """Flagged messages per flag word (``hits`` has one row per message and word)."""
    return hits.groupBy("word").agg(F.count(F.lit(1)).alias("messages"))


def heavy_hitters(hit_counts: DataFrame, total: DataFrame, share: float = 0.01) -> DataFrame:
    """Words in at least ``share`` of the flagged messages.

    Per-word counts are a partial aggregate over a key space bounded by the
    flag word set, so they are counted exactly at no extra cost.
    """
    n = total.agg(F.count(F.lit(1))).scalar()
    return (hit_counts.where(F.col("messages") >= F.lit(share) * n)
            .select("word", F.col("messages").cast("double").alias("approx_messages")))


def review_sample(flagged_with_key: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each flagged record kept independently with probability ``fraction``.

    The draw is a hash of the seed and the record key, so a rerun with the
    same seed picks the same records whatever the partitioning.
    """
    u = (F.xxhash64(F.lit(seed), "partition", "offset") % 1_000_000_007).cast("double")
    u = F.abs(u) / 1_000_000_007
    return flagged_with_key.where(u < fraction).select("sender_id", "receiver_id", "msg_text", "time_stamp")
