"""Strikes: every flagged message is a strike against its sender.

Each strike compounds a 10% pay cut; ten strikes end employment.  The ledger
holds one row per employee: count, date of the last strike and uncut pay.
A daily cycle counts the previous day's strikes, accumulates them, records
the strike history with its pay ladder, ends the tenure of employees at the
limit, purges cleared and terminated ledger rows and applies the cooldown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.functions.dates import utc_day_of_timestamp, utc_midnight
from staffline.functions.money import MONEY, cut_salary, recover_salary, salary_ladder_columns
from staffline.operators.merge import delete_where, merge_additive, update_where, upsert
from staffline.plans.tenure import ACTIVE, INACTIVE, active_salary, best_active

LEDGER_COLUMNS = ["emp_id", "strike_count", "last_strike_date", "curr_salary"]
HISTORY_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("strike_count", T.IntegerType()),
    T.StructField("strike_date", T.DateType()),
    T.StructField("original_salary", T.DecimalType(18, 2)),
    T.StructField("current_salary", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
])
STRIKE_LIMIT = 10
COOLDOWN_DAYS = 30


def strike_counts(flagged: DataFrame, history: DataFrame | None = None, pay: DataFrame | None = None) -> DataFrame:
    """Per sender: strikes, UTC date of the latest, and highest ACTIVE salary (or NULL).

    The salary side is aggregated to one row per employee first, so the left
    join cannot fan out; the count is a partial aggregate, so a sender holding
    a large share of the messages adds no skew.  ``pay`` may pass that
    (emp_id, salary) aggregate in directly, as a stream does once per run.
    """
    counts = (flagged.groupBy(F.col("sender_id").alias("employee_id"))
              .agg(F.count(F.lit(1)).alias("strk_count"), F.max("time_stamp").alias("_last")))
    if pay is None:
        pay = active_salary(history)
    pay = pay.withColumnRenamed("emp_id", "employee_id")
    return (counts.join(pay, on="employee_id", how="left")
            .select("employee_id", "strk_count",
                    utc_day_of_timestamp("_last").alias("lst_strike_date"), "salary"))


def accumulate(ledger: DataFrame, counts: DataFrame) -> DataFrame:
    """Add new strikes to the ledger; refresh the salary (even to NULL); insert first offenders."""
    delta = counts.withColumnRenamed("employee_id", "emp_id")
    return merge_additive(
        ledger.select(*LEDGER_COLUMNS), delta, ["emp_id"],
        counter="strike_count", delta_counter="strk_count",
        assignments={
            "last_strike_date": F.greatest(F.col("t.last_strike_date"), F.col("d.lst_strike_date")),
            "curr_salary": F.col("d.salary"),
        },
        inserts={
            "strike_count": F.col("d.strk_count"),
            "last_strike_date": F.col("d.lst_strike_date"),
            "curr_salary": F.col("d.salary"),
        },
    )


def terminate(history: DataFrame, ledger: DataFrame, as_of: dt.date, limit: int = STRIKE_LIMIT) -> DataFrame:
    """End the ACTIVE tenure rows of employees at ``limit`` strikes or more."""
    at_limit = (ledger.where(F.col("strike_count") >= limit).select("emp_id").distinct()
                .withColumn("_at_limit", F.lit(True)))
    marked = history.join(at_limit, on="emp_id", how="left")
    hit = (F.col("status") == ACTIVE) & F.col("_at_limit").isNotNull()
    return update_where(marked, hit, {"status": F.lit(INACTIVE), "end_date": F.lit(as_of)}) \
        .select(*history.columns)


def purge(ledger: DataFrame, limit: int = STRIKE_LIMIT) -> DataFrame:
    """Drop cleared (0) and terminated (>= limit) ledger rows."""
    return delete_where(ledger, (F.col("strike_count") == 0) | (F.col("strike_count") >= limit))


def history_rows(ledger: DataFrame, limit: int = STRIKE_LIMIT) -> DataFrame:
    """Strike history rows for ledger rows: count, date, pay and cut pay."""
    return ledger.select(
        F.col("emp_id").alias("employee_id"),
        F.col("strike_count").cast("int").alias("strike_count"),
        F.col("last_strike_date").alias("strike_date"),
        F.col("curr_salary").cast(MONEY).alias("original_salary"),
        cut_salary("curr_salary", "strike_count").alias("current_salary"),
        F.when(F.col("strike_count") >= limit, F.lit(INACTIVE)).otherwise(F.lit(ACTIVE)).alias("status"),
    )


def upsert_history(history: DataFrame, ledger: DataFrame, limit: int = STRIKE_LIMIT) -> DataFrame:
    """Upsert the ledger into the strike history; INACTIVE history rows stay frozen."""
    fresh = history_rows(ledger, limit)
    return upsert(history.select(*HISTORY_SCHEMA.fieldNames()), fresh, ["employee_id"],
                  when_matched=F.col("t.status") != INACTIVE)


def salary_ladder(history: DataFrame) -> DataFrame:
    """Pay after each of up to nine strikes for every strike history row."""
    return history.select("employee_id", "strike_count",
                          *salary_ladder_columns("original_salary", "strike_count"))


def cooldown(ledger: DataFrame, as_of: dt.date, days: int = COOLDOWN_DAYS) -> DataFrame:
    """Exactly ``days`` after the last strike, restart its date and state the cut pay."""
    due = F.datediff(F.lit(as_of), F.col("last_strike_date")) == days
    return update_where(ledger, due, {
        "last_strike_date": F.lit(as_of),
        "new_salary": cut_salary("curr_salary", "strike_count"),
    })


def recover_base_salary(ledger: DataFrame) -> DataFrame:
    """Pay before the cuts, from cut pay and the strike count."""
    return ledger.select("emp_id", "strike_count",
                         recover_salary("curr_salary", "strike_count").alias("base_salary"))


def day_window(flagged: DataFrame, day: dt.date) -> DataFrame:
    """Flagged rows with time in [day - 1, day) UTC."""
    lo = utc_midnight(day - dt.timedelta(days=1))
    hi = utc_midnight(day)
    return flagged.where((F.col("time_stamp") >= lo) & (F.col("time_stamp") < hi))


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def cycle(flagged: DataFrame, ledger: DataFrame, tenure: DataFrame, strike_history: DataFrame,
          day: dt.date, limit: int = STRIKE_LIMIT, cool_days: int = COOLDOWN_DAYS) -> dict[str, DataFrame]:
    """One daily cycle for ``day``; returns the next ledger, strike history, ladder and tenure."""
    counts = strike_counts(day_window(flagged, day), tenure)
    accumulated = accumulate(ledger, counts)
    history = upsert_history(strike_history, accumulated, limit)
    next_tenure = terminate(tenure, accumulated, day, limit)
    next_ledger = cooldown(purge(accumulated, limit), day, cool_days).select(*LEDGER_COLUMNS)
    return {"ledger": next_ledger, "history": history, "ladder": salary_ladder(history),
            "tenure": next_tenure, "counts": counts}


# --- many daily cycles ------------------------------------------------------
# A cycle couples an employee only with their own messages, ledger row and tenure, and
# changes nothing but strike dates on days without strikes.  So the state on any day
# follows from a log with one row per employee and cycle that counted strikes.

def daily_strikes(flagged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(emp_id, day, strikes)``: what the cycle of each day from ``first`` to ``last`` counts.

    This is a partial aggregate, so a sender with a huge share of the messages
    still brings at most one row per day.
    """
    lo, hi = utc_midnight(first - dt.timedelta(days=1)), utc_midnight(last)
    return (flagged.where((F.col("time_stamp") >= lo) & (F.col("time_stamp") < hi))
            .groupBy(F.col("sender_id").alias("emp_id"), F.date_add(utc_day_of_timestamp("time_stamp"), 1).alias("day"))
            .agg(F.count(F.lit(1)).alias("strikes")))


def state_log(strikes: DataFrame, ledger: DataFrame, tenure: DataFrame, first: dt.date, limit: int = STRIKE_LIMIT) -> DataFrame:
    """Strike states by cycle day: one row per employee and day with strikes, as accumulated and before purging.

    Each row of the starting ledger also has one on ``first``, with or without
    strikes.  The days of an employee, one row each, are folded in order.
    """
    def follow(state: Column, event: Column) -> Column:
        hit, count = event["strikes"] > 0, state["strike_count"] + event["strikes"]
        last = F.when(hit, F.greatest(state["last_strike_date"], F.date_sub(event["day"], 1))).otherwise(state["last_strike_date"])
        salary = F.when(hit, F.when(~state["ended"], F.col("salary"))).otherwise(state["curr_salary"])
        row = F.struct(event["day"].alias("day"), event["strikes"].alias("strikes"), count.alias("strike_count"),
                       last.alias("last_strike_date"), salary.alias("curr_salary"))
        # Whoever leaves the ledger starts again with the next strike.
        gone = (count == 0) | (count >= limit)
        return F.struct(F.when(gone, F.lit(0)).otherwise(count).cast("long").alias("strike_count"),
                        F.when(~gone, last).alias("last_strike_date"), salary.alias("curr_salary"),
                        (state["ended"] | (count >= limit)).alias("ended"), F.array_append(state["log"], row).alias("log"))

    start = ledger.select("emp_id", F.lit(first).alias("day"), F.lit(0).cast("long").alias("strikes"),
                          F.struct(F.col("strike_count").cast("long").alias("strike_count"), "last_strike_date", "curr_salary").alias("start"))
    days = (start.unionByName(strikes.select("emp_id", "day", "strikes"), allowMissingColumns=True)
            .groupBy("emp_id", "day").agg(F.sum("strikes").alias("strikes"), F.first("start", ignorenulls=True).alias("start"))
            .groupBy("emp_id").agg(F.sort_array(F.collect_list(F.struct("day", "strikes"))).alias("days"),
                                   F.first("start", ignorenulls=True).alias("start"))
            .join(active_salary(tenure), "emp_id", "left"))
    row = "struct<day: date, strikes: bigint, strike_count: bigint, last_strike_date: date, curr_salary: int>"
    begin = F.struct(F.coalesce("start.strike_count", F.lit(0)).cast("long").alias("strike_count"), F.col("start.last_strike_date"),
                     F.col("start.curr_salary"), F.lit(False).alias("ended"), F.array().cast(f"array<{row}>").alias("log"))
    return days.select("emp_id", F.inline(F.aggregate("days", begin, follow)["log"]))


def extended_log(log: DataFrame, strikes: DataFrame, ledger: DataFrame, tenure: DataFrame, first: dt.date,
                 limit: int = STRIKE_LIMIT) -> DataFrame:
    """The log after more strikes became known, on any day: employees whom they touch are worked out anew."""
    touched = strikes.select("emp_id").distinct()
    counted = log.join(touched, "emp_id", "left_semi").where("strikes > 0").select("emp_id", "day", "strikes")
    anew = state_log(counted.unionByName(strikes), ledger.join(touched, "emp_id", "left_semi"), tenure, first, limit)
    return log.join(touched, "emp_id", "left_anti").unionByName(anew)


def _cooled(last: Column, since: Column, day: Column, cool_days: int) -> Column:
    """The strike date after the cooldowns from ``since`` to ``day``: each restarts it exactly ``cool_days`` later."""
    rounds = F.floor(F.datediff(day, last) / cool_days).cast("int")
    return F.when((F.date_add(last, cool_days) >= since) & (rounds > 0), F.date_add(last, rounds * cool_days)).otherwise(last)


def ledger_after(log: DataFrame, days: list[dt.date], limit: int = STRIKE_LIMIT, cool_days: int = COOLDOWN_DAYS) -> DataFrame:
    """The ledger after the cycle of each of ``days``, with that ``day``; one pass over the log serves them all."""
    following = F.lead("day").over(Window.partitionBy("emp_id").orderBy("day"))
    asked = F.filter(F.array(*map(F.lit, days)), lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return (log.withColumn("until", following).withColumnRenamed("day", "since")
            .where((F.col("strike_count") != 0) & (F.col("strike_count") < limit))
            .withColumn("day", F.explode(asked))
            .select("day", "emp_id", "strike_count",
                    _cooled(F.col("last_strike_date"), F.col("since"), F.col("day"), cool_days).alias("last_strike_date"), "curr_salary"))


def history_after(log: DataFrame, day: dt.date, limit: int = STRIKE_LIMIT, cool_days: int = COOLDOWN_DAYS) -> DataFrame:
    """The strike history after the cycle of ``day``, which every cycle since the first wrote its ledger to.

    An employee at the limit keeps the row of the first time.
    """
    state = F.struct("day", "strike_count", "last_strike_date", "curr_salary")
    rows = (log.where(F.col("day") <= F.lit(day)).groupBy("emp_id")
            .agg(F.coalesce(F.min(F.when(F.col("strike_count") >= limit, state)), F.max(state)).alias("s")).select("emp_id", "s.*"))
    # The ledger is written before it cools down on the same day, and not at all once the employee has left it.
    stays = (F.col("strike_count") != 0) & (F.col("strike_count") < limit) & (F.col("day") < F.lit(day))
    cooled = _cooled(F.col("last_strike_date"), F.col("day"), F.lit(day - dt.timedelta(days=1)), cool_days)
    return history_rows(rows.withColumn("last_strike_date", F.when(stays, cooled).otherwise(F.col("last_strike_date"))), limit)


def endings(log: DataFrame, limit: int = STRIKE_LIMIT) -> DataFrame:
    """``(emp_id, ended_on)``: the cycle that first found an employee at the limit."""
    return log.where(F.col("strike_count") >= limit).groupBy("emp_id").agg(F.min("day").alias("ended_on"))


def tenure_after(tenure: DataFrame, log: DataFrame, day: dt.date, limit: int = STRIKE_LIMIT) -> DataFrame:
    """The tenure history after the cycle of ``day``: ACTIVE rows end on the day their employee reached the limit."""
    ended = endings(log, limit).where(F.col("ended_on") <= F.lit(day))
    hit = (F.col("status") == ACTIVE) & F.col("ended_on").isNotNull()
    return update_where(tenure.join(ended, "emp_id", "left"), hit, {"status": F.lit(INACTIVE), "end_date": F.col("ended_on")}) \
        .select(*tenure.columns)


def replay(flagged: DataFrame, ledger: DataFrame, tenure: DataFrame, first: dt.date, last: dt.date, limit: int = STRIKE_LIMIT,
           cool_days: int = COOLDOWN_DAYS) -> DataFrame:
    """The ledger after running :func:`cycle` for every day from ``first`` to ``last``, in one plan."""
    log = state_log(daily_strikes(flagged, first, last), ledger, tenure, first, limit)
    return ledger_after(log, [last], limit, cool_days).select(*LEDGER_COLUMNS)


def payroll(log: DataFrame, roles: DataFrame, month_ends: list[dt.date], limit: int = STRIKE_LIMIT) -> DataFrame:
    """Pay at each month end: the salary in force, cut for the strikes in the ledger after that day's cycle.

    ``roles`` has ``(day, emp_id, designation, salary)`` for the same days.  Employees who
    have reached the limit by then are left out for good.
    """
    strikes = ledger_after(log, month_ends, limit).select("day", "emp_id", "strike_count")
    return (roles.join(strikes, ["day", "emp_id"], "left").join(endings(log, limit), "emp_id", "left")
            .where(F.col("ended_on").isNull() | (F.col("ended_on") > F.col("day")))
            .withColumn("strike_count", F.coalesce("strike_count", F.lit(0)).cast("long"))
            .select(F.col("day").alias("month_end"), "emp_id", "designation", "salary", "strike_count",
                    cut_salary("salary", "strike_count").alias("pay")))


def terminated_list(ledger: DataFrame, history: DataFrame, as_of: dt.date, limit: int = STRIKE_LIMIT) -> DataFrame:
    """Employees at the limit with their best ACTIVE role and pay."""
    role = best_active(history).select("emp_id", "designation", "salary")
    return (ledger.where(F.col("strike_count") >= limit)
            .join(role, on="emp_id", how="left")
            .select("emp_id", "strike_count", "last_strike_date", "designation", "salary",
                    F.lit(as_of).alias("terminated_on")))


def top_offenders(ledger: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` employees with most strikes, ranked (ties by emp_id)."""
    ranked = ledger.orderBy(F.col("strike_count").desc(), F.col("emp_id").asc()).limit(n)
    w = Window.orderBy(F.col("strike_count").desc(), F.col("emp_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "emp_id", "strike_count", "last_strike_date")
