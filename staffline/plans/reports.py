"""Daily and monthly reports over the maintained tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.money import cut_salary
from staffline.operators.calendar import working_days_after
from staffline.operators.merge import merge_changed
from staffline.plans.leaves import ACTIVE, CANCELLED
from staffline.plans.tenure import best_active


def quota_complete() -> Column:
    """Condition on quota feed rows: every stored column is present."""
    return F.col("emp_id").isNotNull() & F.col("leave_quota").isNotNull() & F.col("year").isNotNull()


def quota_rows(feed: DataFrame) -> DataFrame:
    """Quota feed rows with every column present, as received (repeats kept)."""
    return feed.where(quota_complete()).select("emp_id", "leave_quota", "year")


def quota_rejects(feed: DataFrame) -> DataFrame:
    """Quota feed rows with a NULL, set aside from the load."""
    return feed.where(~quota_complete())


def holiday_complete() -> Column:
    """Condition on holiday feed rows: reason and date are present."""
    return F.col("reason").isNotNull() & F.col("date").isNotNull()


def holiday_rejects(feed: DataFrame) -> DataFrame:
    """Holiday feed rows with a NULL, set aside from the load."""
    return feed.where(~holiday_complete())


def remaining_working_days(spark: SparkSession, holidays: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: the number of working days left in the year after ``as_of``."""
    return working_days_after(spark, holidays, as_of).agg(F.count(F.lit(1)).alias("working_days"))


def excessive_upcoming_leave(spark: SparkSession, leaves: DataFrame, holidays: DataFrame,
                             as_of: dt.date, pct: float = 8) -> DataFrame:
    """Employees whose booked leave covers more than ``pct``% of the working days left.

    The working-day calendar is at most 366 rows, so it is broadcast to a
    semi join; its size is a scalar subquery, so nothing reaches the driver.
    """
    days = working_days_after(spark, holidays, as_of)
    total = days.agg(F.count(F.lit(1))).scalar()
    booked = (leaves.where((F.col("status") != CANCELLED)
                           & (F.col("date") > F.lit(as_of))
                           & (F.col("date") <= F.lit(dt.date(as_of.year, 12, 31))))
              .join(F.broadcast(days.withColumnRenamed("day", "date")), on="date", how="left_semi")
              .groupBy("emp_id").agg(F.countDistinct("date").alias("upcoming_leaves")))
    return (booked.where(F.try_divide(F.col("upcoming_leaves"), total) * 100 > F.lit(pct))
            .select("emp_id", "upcoming_leaves"))


def _in_year(column: str, year: int):
    return F.col(column).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def leaves_taken(leaves: DataFrame, year: int) -> DataFrame:
    """ACTIVE leave rows per employee in a calendar year (weekends and future days count)."""
    return (leaves.where((F.col("status") == ACTIVE) & _in_year("date", year))
            .groupBy("emp_id").agg(F.count(F.lit(1)).alias("total_leaves_taken")))


def quota_usage(quotas: DataFrame, leaves: DataFrame, as_of: dt.date, pct: float = 80) -> DataFrame:
    """Employees who used more than ``pct``% of this year's quota."""
    y = as_of.year
    year_quotas = quotas.where(F.col("year") == y).select("emp_id", "year", "leave_quota").distinct()
    used = (year_quotas.join(leaves_taken(leaves, y), on="emp_id", how="inner")
            .withColumn("percentage_used",
                        (F.try_divide(F.col("total_leaves_taken"), F.col("leave_quota")) * 100).cast("double")))
    return (used.where(F.col("percentage_used") > F.lit(pct))
            .select("emp_id", "year", "leave_quota", "total_leaves_taken", "percentage_used"))


def quota_alert_lines(usage: DataFrame) -> DataFrame:
    """One text line per quota usage row."""
    return usage.select(F.format_string("emp_id=%d year=%d used=%d quota=%d", "emp_id", "year",
                                        "total_leaves_taken", "leave_quota").alias("line"))


def refresh_report(stored: DataFrame, fresh: DataFrame, key: str, value: str) -> DataFrame:
    """Merge a fresh report into the stored one; stale stored rows stay."""
    return merge_changed(stored, fresh.select(*stored.columns), [key], value)


def leave_balance(quotas: DataFrame, leaves: DataFrame) -> DataFrame:
    """Quota, ACTIVE leave taken and balance per employee and year."""
    q = quotas.groupBy("emp_id", "year").agg(F.max("leave_quota").alias("leave_quota"))
    taken = (leaves.where((F.col("status") == ACTIVE) & F.col("date").isNotNull())
             .groupBy("emp_id", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("taken")))
    return (q.join(taken, on=["emp_id", "year"], how="left")
            .select("emp_id", "year", "leave_quota",
                    F.coalesce(F.col("taken"), F.lit(0)).cast("long").alias("taken"))
            .withColumn("remaining", (F.col("leave_quota") - F.col("taken")).cast("long")))


def employee_year_fact(quotas: DataFrame, leaves: DataFrame, history: DataFrame,
                       ledger: DataFrame, year: int) -> DataFrame:
    """One row per employee with a quota in ``year``: pay, strikes, quota and leave taken.

    Every input is aggregated to one row per employee before the joins, so the
    joins never fan out.
    """
    q = (quotas.where(F.col("year") == year).groupBy("emp_id")
         .agg(F.max("leave_quota").alias("leave_quota")))
    pay = history.where((F.col("status") == ACTIVE) & F.col("emp_id").isNotNull()) \
        .groupBy("emp_id").agg(F.max("salary").alias("salary"))
    strikes = ledger.select("emp_id", "strike_count")
    taken = leaves_taken(leaves, year)
    fact = (q.join(pay, "emp_id", "left").join(strikes, "emp_id", "left").join(taken, "emp_id", "left")
            .withColumn("strike_count", F.coalesce(F.col("strike_count"), F.lit(0)).cast("long"))
            .withColumn("total_leaves_taken", F.coalesce(F.col("total_leaves_taken"), F.lit(0)).cast("long")))
    return fact.select("emp_id", F.lit(year).alias("year"), "salary",
                       cut_salary("salary", "strike_count").alias("current_salary"),
                       "strike_count", "leave_quota", "total_leaves_taken")


def current_roster(employees: DataFrame, history: DataFrame) -> DataFrame:
    """Every employee with current designation, salary and an active flag."""
    best = best_active(history).select("emp_id", "designation", "salary", F.lit(True).alias("_active"))
    return (employees.join(best, on="emp_id", how="left")
            .select("emp_id", "name", "age", "designation", "salary",
                    F.coalesce(F.col("_active"), F.lit(False)).alias("active")))
