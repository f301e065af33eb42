"""Day calendars generated with ``sequence``.

A calendar has one row per day of a bounded range (at most 366 rows for a
year), so broadcasting it is safe whatever the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import is_weekday


def day_range(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive; empty when first > last."""
    if first > last:
        return spark.range(0).select(F.lit(first).alias("day")).where(F.lit(False))
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct non-NULL holiday dates (a date listed twice counts once)."""
    return holidays.where(F.col("date").isNotNull()).select(F.col("date").alias("day")).distinct()


def day_calendar(spark: SparkSession, holidays: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days marked as weekend, holiday and working day."""
    marked = holiday_dates(holidays).withColumn("is_holiday", F.lit(True))
    return (day_range(spark, first, last)
            .join(F.broadcast(marked), on="day", how="left")
            .select("day",
                    (~is_weekday("day")).alias("is_weekend"),
                    F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"))
            .withColumn("is_working_day", ~F.col("is_weekend") & ~F.col("is_holiday")))


def working_days_after(spark: SparkSession, holidays: DataFrame, as_of: dt.date) -> DataFrame:
    """Working days d with as_of < d <= 31 December of as_of's year."""
    year_end = dt.date(as_of.year, 12, 31)
    first = as_of + dt.timedelta(days=1)
    days = day_range(spark, first, year_end).where(is_weekday("day"))
    return days.join(F.broadcast(holiday_dates(holidays)), on="day", how="left_anti")
