"""Reports for every day of a period at once.

The loads keep each row with the days from which and until which its table held
it.  A report's count on any day is then a running sum over marks: one more
where a row comes, one less where it goes.  Between two marks nothing changes, so no
day is computed on its own, and no row is repeated for each day.

Days are numbers since 1970-01-01 inside the plans.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_timestamp
from staffline.plans import reports
from staffline.plans.leaves import ACTIVE, CANCELLED
from staffline.plans.tenure import ACTIVE as IN_OFFICE

_EPOCH = dt.date(1970, 1, 1)


def number_of(day: dt.date) -> int:
    return (day - _EPOCH).days


def holidays_known(feed: DataFrame) -> dict[dt.date, dt.date]:
    """The holidays with the day of their first file; at most one for each day of the calendar."""
    rows = feed.where(reports.holiday_complete()).groupBy("date").agg(F.min(utc_day_of_timestamp("file_time")).alias("known"))
    return {row.date: row.known for row in rows.collect()}


def held_until(rows: DataFrame, day: dt.date) -> DataFrame:
    """The table as of ``day``."""
    number = number_of(day)
    return rows.where((F.col("since").isNull() | (F.col("since") <= number)) & (F.col("until").isNull() | (F.col("until") > number)))


def _stretches(rows: DataFrame, key: str, first: int, last: int) -> DataFrame:
    """``(key, count, day)``: how many of ``rows`` a key has, from ``since`` to before ``until``, up to each last ``day`` of a count."""
    since, until = F.greatest(F.coalesce("since", F.lit(first)), F.lit(first)), F.least(F.coalesce("until", F.lit(last + 1)), F.lit(last + 1))
    marks = (rows.select(key, since.alias("since"), until.alias("until")).where("since < until")
             .select(key, F.inline(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")),
                                           F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))))))
    order = Window.partitionBy(key).orderBy("day")
    return (marks.groupBy(key, "day").agg(F.sum("sign").alias("sign"))
            .select(key, F.sum("sign").over(order).alias("count"), (F.lead("day").over(order) - 1).alias("day")).where("count > 0"))


def _latest(report: str, stretches: DataFrame, key: str) -> DataFrame:
    newest = stretches.groupBy(key).agg(F.max(F.struct("day", "count")).alias("s"))
    return newest.select(F.lit(report).alias("report"), F.col(key).cast("string").alias("item"), F.col("s.count").cast("long").alias("value"),
                         F.date_from_unix_date(F.col("s.day").cast("int")).alias("last_fresh"))


def kept_reports(history: DataFrame, leaves: DataFrame, quotas: DataFrame, holidays: dict[dt.date, dt.date], first: dt.date, last: dt.date,
                 upcoming_pct: float = 8, quota_pct: float = 80) -> tuple[DataFrame, DataFrame]:
    """The reports as they stand after refreshing them on every day from ``first`` to ``last``, and the quota usage in them.

    Headcounts and excessive upcoming leave keep items that a later day no
    longer finds, with the last value and day.  Quota usage is replaced on the first of each
    month.  ``history`` and ``leaves`` are row versions, ``quotas`` is the feed.
    """
    begin, end = number_of(first), number_of(last)
    headcount = _latest("headcount", _stretches(history.where(F.col("status") == IN_OFFICE), "designation", begin, end), "designation")

    # A day of leave counts until it comes, is cancelled or turns out to be a holiday.
    year_end = dt.date(last.year, 12, 31)
    known = F.coalesce(*[F.when(F.col("date") == F.lit(day), F.lit(number_of(since))) for day, since in holidays.items()], F.lit(None))
    booked = (leaves.where((F.col("status") != CANCELLED) & F.dayofweek("date").between(2, 6) & (F.col("date") <= F.lit(year_end)))
              .select("emp_id", "date", "since", F.least("until", F.unix_date("date").cast("long"), known.cast("long")).alias("until")).distinct())

    def days_left(day: dt.date) -> int:
        later = (day + dt.timedelta(days=i) for i in range(1, (year_end - day).days + 1))
        return sum(d.weekday() < 5 and not (d in holidays and holidays[d] <= day) for d in later)

    # The fewer days are left, the larger the share: within a stretch it is largest on the last day.
    left = F.get(F.array(*[F.lit(days_left(first + dt.timedelta(days=i))) for i in range(end - begin + 1)]), (F.col("day") - begin).cast("int"))
    excessive = _stretches(booked, "emp_id", begin, end).where(F.try_divide(F.col("count"), left) * 100 > F.lit(upcoming_pct))

    month = last.replace(day=1)
    usage = reports.quota_usage(reports.quota_rows(quotas.where(utc_day_of_timestamp("file_time") <= F.lit(month))), held_until(leaves, month),
                                month, quota_pct)
    used = usage.select(F.lit("quota_usage").alias("report"), F.col("emp_id").cast("string").alias("item"),
                        F.col("total_leaves_taken").alias("value"), F.lit(month).alias("last_fresh")).distinct()
    return headcount.unionByName(_latest("upcoming_leave", excessive, "emp_id")).unionByName(used if month >= first else used.limit(0)), usage


def absence_rates(history: DataFrame, leaves: DataFrame, holidays: dict[dt.date, dt.date], first: dt.date, last: dt.date) -> DataFrame:
    """Working days of each designation's staff per month, and the share of them on leave.

    Of several spells that an employee is in, the best paid one counts, then
    the least designation, nulls last.  ``history`` and ``leaves`` are tables.
    """
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    works = [int(day.weekday() < 5 and day not in holidays) for day in days]
    # Working days before each day of the period, and after its last one.
    before = F.array(*map(F.lit, accumulate(works, initial=0)))

    def so_far(day: Column) -> Column:
        return F.get(before, F.datediff(day, F.lit(first)))

    after = last + dt.timedelta(days=1)
    rank = F.struct(F.col("salary").isNull().alias("a"), (-F.col("salary").cast("long")).alias("b"), F.col("designation").isNull().alias("c"),
                    F.col("designation").alias("designation"), F.greatest("start_date", F.lit(first)).alias("from"),
                    F.least(F.coalesce("end_date", F.lit(after)), F.lit(after)).alias("to"))
    spells = (history.where(F.col("emp_id").isNotNull() & (F.col("start_date") <= F.lit(last))
                            & (F.col("end_date").isNull() | (F.col("end_date") > F.lit(first))))
              .select("emp_id", rank.alias("s")).where("s.from < s.to").groupBy("emp_id").agg(F.collect_set("s").alias("spells")))
    # Between two neighbouring bounds of an employee's spells the designation is the same.
    bounds = F.array_sort(F.array_distinct(F.concat(F.col("spells.from"), F.col("spells.to"))))
    parts = F.transform("bounds", lambda day, i: F.struct(
        day.alias("from"), F.get("bounds", i + 1).alias("to"),
        F.array_min(F.filter("spells", lambda s: (s["from"] <= day) & (s["to"] > day))).alias("best")))
    roles = (spells.withColumn("bounds", bounds).select("emp_id", F.inline(parts)).where("best is not null and to is not null")
             .select("emp_id", "from", "to", F.col("best.designation").alias("designation")))

    months = [day for day in days if day.day == 1 or day == first]
    limits = [*months[1:], after]
    overlaps = F.array(*[F.struct(F.lit(start.replace(day=1)).alias("month"), (so_far(F.least("to", F.lit(stop))) - so_far(F.greatest(
        "from", F.lit(start)))).alias("staff_days")) for start, stop in zip(months, limits)])
    staff = (roles.select("designation", F.inline(F.filter(overlaps, lambda m: m["staff_days"] > 0)))
             .groupBy("month", "designation").agg(F.sum("staff_days").alias("staff_days")))
    absent = (leaves.where((F.col("status") == ACTIVE) & F.col("date").between(F.lit(first), F.lit(last))
                           & (so_far(F.date_add("date", 1)) > so_far(F.col("date")))).select("emp_id", "date").distinct()
              .join(roles, "emp_id").where((F.col("date") >= F.col("from")) & (F.col("date") < F.col("to")))
              .groupBy(F.trunc("date", "month").alias("month"), F.col("designation").alias("role")).agg(F.count(F.lit(1)).alias("absent_days")))
    same = (staff["month"] == absent["month"]) & staff["designation"].eqNullSafe(absent["role"])
    return (staff.join(absent, same, "left")
            .select(staff["month"], "designation", "staff_days", F.coalesce("absent_days", F.lit(0)).cast("long").alias("absent_days"))
            .withColumn("absence_rate", F.col("absent_days") / F.col("staff_days")))
