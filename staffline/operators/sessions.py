"""Gap-based sessions without putting a whole key in one task.

A session of a key is a maximal run of events each less than ``gap`` after
the previous one.  A plain ``lag`` over ``partitionBy(key)`` sends every event
of a key to one task, which breaks when one key carries a large share of the
data.  Here the per-event windows run per (key, UTC day); what crosses a day
boundary (the last event of the previous active day, and a session start
carried over) comes from a per-(key, day) aggregate whose size is bounded by
the number of days, and the final per-session count is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_timestamp


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """(key, session_start, session_last, events) per session."""
    ev = events.select(key, ts).withColumn("_day", utc_day_of_timestamp(ts))
    day_w = Window.partitionBy(key, "_day").orderBy(ts)

    per_day = ev.groupBy(key, "_day").agg(F.max(ts).alias("_day_last"))
    key_days = Window.partitionBy(key).orderBy("_day")
    per_day = per_day.withColumn("_prev_day_last", F.lag("_day_last").over(key_days))

    ev = ev.join(per_day.select(key, "_day", "_prev_day_last"), on=[key, "_day"], how="inner")
    prev = F.coalesce(F.lag(ts).over(day_w), F.col("_prev_day_last"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    ev = ev.withColumn("_is_start", prev.isNull() | (gap >= F.lit(gap_seconds * 1_000_000)))
    running = day_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_start_in_day", F.max(F.when(F.col("_is_start"), F.col(ts))).over(running))

    starts = ev.groupBy(key, "_day").agg(F.max(F.when(F.col("_is_start"), F.col(ts))).alias("_last_start"))
    earlier = key_days.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carried", F.last("_last_start", ignorenulls=True).over(earlier))

    ev = ev.join(starts.select(key, "_day", "_carried"), on=[key, "_day"], how="inner")
    ev = ev.withColumn("session_start", F.coalesce(F.col("_start_in_day"), F.col("_carried")))
    return ev.groupBy(key, "session_start").agg(F.max(ts).alias("session_last"),
                                                F.count(F.lit(1)).alias("events"))
