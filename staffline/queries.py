"""Named queries over a directory of stored tables and feeds.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
also write outputs put them under the session's checkpoint directory and return
what they stored.  The daily loads, the yearly appends and the reports keep their
tables there between runs: a later run adds only what is new.
Parameters such as ``as_of`` are module constants for the named queries; the
plans in :mod:`staffline.plans` take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_timestamp
from staffline.functions.money import salary_ladder_columns
from staffline.operators.calendar import day_calendar
from staffline.plans import daily, insights, leaves, messages, reports, staff, strikes, tenure
from staffline.session import fingerprint, run_dir, stable_dir
from staffline.sources import commits, files, sinks, stored
from staffline.sources.tables import FEEDS, Tables

AS_OF = dt.date(2024, 6, 30)
YEAR_START = dt.date(2024, 1, 1)
FIRST_LOAD_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
EARLIER_AS_OF = dt.date(2024, 3, 31)
RETENTION_AS_OF = dt.date(2024, 6, 1)
COOLDOWN_AS_OF = dt.date(2024, 1, 15)
CYCLE_DAY = dt.date(2024, 3, 15)
REPLAY_FIRST = dt.date(2024, 1, 2)
REPLAY_LAST = dt.date(2024, 7, 1)
SALARY_DAY = dt.date(2024, 3, 31)
MONTH_ENDS = [dt.date(2024, month + 1, 1) - dt.timedelta(days=1) for month in range(1, 7)]
UPCOMING_PCT = 8
QUOTA_PCT = 80


# --- shared derived tables --------------------------------------------------

def loaded_history(t: Tables) -> DataFrame:
    """tenure_history after applying the tenure feed day by day."""
    return tenure.replay(t.tenure_history, t.tenure_feed, tenure.feed_day())


def loaded_leaves(t: Tables) -> DataFrame:
    """leave_register after applying the leave feed."""
    return leaves.apply(t.leave_register, t.leave_feed)


def loaded_staff(t: Tables) -> DataFrame:
    """staff_master after loading the employee feed day by day."""
    return staff.daily_load(t.staff_master, t.staff_feed)


_FLAG_WORDS: dict[tuple[str, int, str], messages.FlagWords] = {}


def flag_word_set(t: Tables) -> messages.FlagWords:
    """The flag word set of the stored word lists (size-checked).

    It is built once per session and word-list file version, since every
    message query needs it and it changes only when the lists do.
    """
    key = (t.spark.sparkContext.applicationId, id(t.spark), fingerprint(t.spark, [t.path("word_lists")]))
    if key not in _FLAG_WORDS:
        _FLAG_WORDS[key] = messages.FlagWords(t.word_lists)
    return _FLAG_WORDS[key]


def flagged(t: Tables, keep_key: bool = False) -> DataFrame:
    """Flagged, attributable messages of the whole log, once per record."""
    return messages.flag(t.message_log, flag_word_set(t), keep_key=keep_key)


def decoded(t: Tables) -> DataFrame:
    """One decoded row per record.

    Decoding is row-local and copies decode alike, so copies are removed after
    decoding; the shuffle then carries only the columns a query uses.
    """
    return messages.distinct_records(messages.decode(t.message_log))


def accumulated_ledger(t: Tables, rows: DataFrame | None = None) -> DataFrame:
    """strike_ledger after adding the strikes of all flagged messages (``rows`` if given)."""
    counts = strikes.strike_counts(flagged(t) if rows is None else rows, t.tenure_history)
    return strikes.accumulate(t.strike_ledger, counts)


#: Changes whenever the form of the tables and streams kept between runs does, so that old ones are left alone.
KEPT_FORM = "5"


def kept_dir(spark: SparkSession, name: str, inputs: str) -> str:
    """The folder in which a job keeps its tables or its stream between runs over the same ``inputs``."""
    return stable_dir(spark, name, f"{KEPT_FORM}:{inputs}")


def load_tenure(t: Tables, out: str) -> tuple[str, DataFrame]:
    """The kept history after the tenure days not loaded yet, with the name of its snapshot."""
    return stored.load_new_days(t.tenure_history, t.tenure_feed, f"{out}/history",
                                lambda table, rows: tenure.versions(table, rows, tenure.feed_day())[0])


def load_leaves(t: Tables, out: str) -> tuple[str, DataFrame]:
    """The kept leave table, partitioned by year, after the leave days not loaded yet."""
    return stored.load_new_days(t.leave_register, t.leave_feed, f"{out}/leaves",
                                lambda table, rows: leaves.versions(table, rows).withColumn("year", F.year("date")), ["year"])


# --- tenure -----------------------------------------------------------------

def headcount_after_two_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rows per designation after loading the feed in two batches (before/after April)."""
    t = Tables(spark, tables_dir)
    second = F.unix_seconds("file_time") >= int(FIRST_LOAD_CUTOFF.timestamp())
    history = tenure.replay(t.tenure_history, t.tenure_feed, F.when(second, 2).otherwise(1))
    return tenure.active_headcount(history)


def active_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACTIVE rows per designation in the stored history."""
    return tenure.active_headcount(Tables(spark, tables_dir).tenure_history)


def tenure_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole tenure feed as one batch of dated history rows, one open row per employee."""
    return tenure.normalize(Tables(spark, tables_dir).tenure_feed)


def tenure_scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after merging the whole feed as a single batch."""
    t = Tables(spark, tables_dir)
    return tenure.merge_batch(t.tenure_history, tenure.normalize(t.tenure_feed))


def tenure_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the tenure days not loaded yet; store the history snapshot and its CSV export."""
    t = Tables(spark, tables_dir)
    out = kept_dir(spark, "tenure_daily_load", tables_dir)
    day, history = load_tenure(t, out)
    sinks.write_snapshot(tenure.validate(t.tenure_feed), f"{out}/feed_report/{day}")
    sinks.export_csv(history, f"{out}/history_csv/{day}")
    return history


def tenure_replay_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The designation and salary history as of each load day, stored with a sorted partition for each day."""
    t = Tables(spark, tables_dir)
    key = fingerprint(spark, [t.path("tenure_feed"), t.path("tenure_history")])
    out = kept_dir(spark, "tenure_replay_snapshots", key)
    rows, days = tenure.versions(t.tenure_history, t.tenure_feed, tenure.feed_day())
    rows = spark.read.schema(rows.schema).parquet(commits.write_once(rows, f"{out}/versions"))
    table = tenure.sorted_snapshots(rows, days)
    # Days that are stored already are left alone; changed feeds get a folder of their own.
    folder = commits.write_once(table, f"{out}/history", configure=lambda w: w.partitionBy("load_day"))
    return spark.read.schema(table.schema).parquet(folder).select(*table.columns)


def tenure_feed_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure feed rows without an employee or start, or ending before they start."""
    return tenure.validate(Tables(spark, tables_dir).tenure_feed)


def headcount_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load tenure, count active rows, merge them into the stored report and export it."""
    t = Tables(spark, tables_dir)
    out = kept_dir(spark, "headcount_report_job", tables_dir)
    _, history = load_tenure(t, out)
    version, report = stored.refresh(f"{out}/report", tenure.active_headcount(history),
                                     lambda last, fresh: reports.refresh_report(last, fresh, "designation", "active_count"))
    sinks.export_csv(report, f"{out}/report_csv/{version}", single_file=True)
    return report


def report_merge_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored headcount report refreshed with the counts after the tenure load."""
    t = Tables(spark, tables_dir)
    stored = tenure.active_headcount(t.tenure_history)
    fresh = tenure.active_headcount(loaded_history(t))
    return reports.refresh_report(stored, fresh, "designation", "active_count")


def salary_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history row with the employee's previous salary and the change in percent."""
    return insights.salary_change_log(loaded_history(Tables(spark, tables_dir)))


def monthly_headcount_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct employees per designation at each month end of January to June 2024."""
    ends = insights.month_ends(dt.date(2024, 1, 1), dt.date(2024, 6, 30))
    return insights.headcount_series(loaded_history(Tables(spark, tables_dir)), ends)


def designation_tenure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and longest length of closed spells per designation."""
    return insights.designation_tenure_stats(loaded_history(Tables(spark, tables_dir)))


def salary_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designation and salary in force on 2024-03-31 per employee."""
    return insights.salary_as_of(loaded_history(Tables(spark, tables_dir)), SALARY_DAY)


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated salary quartiles of ACTIVE rows per designation."""
    return insights.approx_salary_quantiles(loaded_history(Tables(spark, tables_dir)))


# --- staff --------------------------------------------------------------------

def staff_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the employee days not loaded yet; store quarantine, conflicts, the snapshot and its CSV."""
    t = Tables(spark, tables_dir)
    out = kept_dir(spark, "staff_daily_load", tables_dir)
    day, employees = stored.load_new_days(t.staff_master, t.staff_feed, f"{out}/employees", staff.versions)
    sinks.write_snapshot(staff.validate(t.staff_feed), f"{out}/quarantine/{day}")
    sinks.write_snapshot(staff.conflicts(t.staff_master, t.staff_feed), f"{out}/conflicts/{day}")
    sinks.export_csv(employees, f"{out}/employees_csv/{day}")
    return employees


def staff_insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored employees plus one row for each new employee of the feed taken as one batch."""
    t = Tables(spark, tables_dir)
    return staff.insert_new(t.staff_master, t.staff_feed)


def staff_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that disagree with the stored employee of the same id, for review."""
    t = Tables(spark, tables_dir)
    return staff.conflicts(t.staff_master, t.staff_feed)


def staff_feed_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee feed rows rejected by the not-null rules, with the reason."""
    return staff.validate(Tables(spark, tables_dir).staff_feed)


def current_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded employee with current designation, salary and an active flag."""
    t = Tables(spark, tables_dir)
    return reports.current_roster(loaded_staff(t), loaded_history(t))


# --- quotas and holidays ------------------------------------------------------

def load_quotas(t: Tables, out: str) -> DataFrame:
    """The kept quota table after appending the feed files that it does not hold yet."""
    rows = t.quota_feed.where(reports.quota_complete())
    return stored.append_files(rows, f"{out}/quotas", ["year"]).select("emp_id", "leave_quota", "year")


def quota_yearly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new quota files to the table, partitioned by year; rows with a NULL are quarantined."""
    t = Tables(spark, tables_dir)
    out = kept_dir(spark, "quota_yearly_load", tables_dir)
    stored.append_files(reports.quota_rejects(t.quota_feed), f"{out}/quarantine")
    return load_quotas(t, out)


def holiday_yearly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new holiday files to the table; rows with a NULL are quarantined."""
    t = Tables(spark, tables_dir)
    out = kept_dir(spark, "holiday_yearly_load", tables_dir)
    stored.append_files(reports.holiday_rejects(t.holiday_feed), f"{out}/quarantine")
    return stored.append_files(t.holiday_feed.where(reports.holiday_complete()), f"{out}/holidays").select("reason", "date")


# --- leaves -------------------------------------------------------------------

def leave_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the leave days not loaded yet; store quarantine, snapshot and CSV."""
    t = Tables(spark, tables_dir)
    out = kept_dir(spark, "leave_daily_load", tables_dir)
    day, table = load_leaves(t, out)
    table = table.select(*leaves.LEAVE_COLUMNS)
    sinks.write_snapshot(leaves.validate(t.leave_feed), f"{out}/quarantine/{day}")
    sinks.export_csv(table, f"{out}/leaves_csv/{day}")
    return table


def leave_feed_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave feed rows that cannot be keyed or stored, with the reason."""
    return leaves.validate(Tables(spark, tables_dir).leave_feed)


def leave_last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last valid change per employee and day of the whole leave feed."""
    return leaves.last_write_wins(Tables(spark, tables_dir).leave_feed)


def working_day_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of 2024 marked weekend, holiday and working day."""
    t = Tables(spark, tables_dir)
    return day_calendar(spark, t.holiday_feed, dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def remaining_working_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working days left in the year after 2024-06-30."""
    return reports.remaining_working_days(spark, Tables(spark, tables_dir).holiday_feed, AS_OF)


def excessive_upcoming_leave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose booked leave covers more than 8% of the working days left."""
    t = Tables(spark, tables_dir)
    return reports.excessive_upcoming_leave(spark, loaded_leaves(t), t.holiday_feed, AS_OF, UPCOMING_PCT)


def upcoming_leave_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load leaves, merge excessive upcoming leave into the stored report and export it."""
    t = Tables(spark, tables_dir)
    out = kept_dir(spark, "upcoming_leave_report_job", tables_dir)
    _, booked = load_leaves(t, out)
    # Upcoming leave lies in as_of's year: only that partition is read.
    table = booked.where(F.col("year") == AS_OF.year).drop("year")
    current = reports.excessive_upcoming_leave(spark, table, t.holiday_feed, AS_OF, UPCOMING_PCT)
    version, report = stored.refresh(f"{out}/report", current,
                                     lambda last, fresh: reports.refresh_report(last, fresh, "emp_id", "upcoming_leaves"))
    sinks.export_csv(report, f"{out}/report_csv/{version}")
    return report


def monthly_absence_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which share of its working days each designation's staff was on leave, January to June 2024."""
    t = Tables(spark, tables_dir)
    return daily.absence_rates(loaded_history(t), loaded_leaves(t), dict.fromkeys(daily.holidays_known(t.holiday_feed)), YEAR_START, AS_OF)


def daily_workforce_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all feeds and refreshes the headcount, upcoming-leave and quota reports for every day of the half year.

    The tables are stored with the days that they held each row, so that every day's state
    can be read; rows that can't be loaded are set aside.  The same feed files are
    loaded once, and changed feeds get a folder of their own.
    """
    t = Tables(spark, tables_dir)
    inputs = [*FEEDS, "staff_master", "tenure_history", "leave_register"]
    out = kept_dir(spark, "daily_workforce_run", fingerprint(spark, [t.path(name) for name in inputs]))
    due = utc_day_of_timestamp("file_time") <= F.lit(AS_OF)
    staff_feed, tenure_feed, leave_feed, quota_feed, holiday_feed = (
        df.where(due) for df in (t.staff_feed, t.tenure_feed, t.leave_feed, t.quota_feed, t.holiday_feed))
    sinks.write_snapshot(staff.versions(t.staff_master, staff_feed), f"{out}/employees")
    history = sinks.write_snapshot(tenure.versions(t.tenure_history, tenure_feed, tenure.feed_day())[0], f"{out}/timeframes")
    booked = sinks.write_snapshot(leaves.versions(t.leave_register, leave_feed), f"{out}/leaves")
    for name, rejected in (("employees", staff.validate(staff_feed)), ("leaves", leaves.validate(leave_feed)),
                           ("quotas", reports.quota_rejects(quota_feed)), ("holidays", reports.holiday_rejects(holiday_feed))):
        sinks.write_snapshot(rejected, f"{out}/quarantine/{name}")
    report, usage = daily.kept_reports(history, booked, quota_feed, daily.holidays_known(holiday_feed), YEAR_START, AS_OF, UPCOMING_PCT, QUOTA_PCT)
    report = sinks.write_snapshot(report, f"{out}/reports")
    sinks.export_csv(report, f"{out}/reports_csv")
    sinks.export_text(reports.quota_alert_lines(usage), f"{out}/quota_alerts")
    return report


def report_merge_upcoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-of-March excessive-leave list refreshed with the end-of-June one."""
    t = Tables(spark, tables_dir)
    early_feed = t.leave_feed.where(F.unix_seconds("file_time") < int(FIRST_LOAD_CUTOFF.timestamp()))
    early = leaves.apply(t.leave_register, early_feed)
    stored = reports.excessive_upcoming_leave(spark, early, t.holiday_feed, EARLIER_AS_OF, UPCOMING_PCT)
    fresh = reports.excessive_upcoming_leave(spark, loaded_leaves(t), t.holiday_feed, AS_OF, UPCOMING_PCT)
    return reports.refresh_report(stored, fresh, "emp_id", "upcoming_leaves")


def quota_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees who used more than 80% of their 2024 leave quota."""
    t = Tables(spark, tables_dir)
    return reports.quota_usage(reports.quota_rows(t.quota_feed), loaded_leaves(t), AS_OF, QUOTA_PCT)


def quota_alert_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert lines, written as a text export and returned as stored."""
    out = run_dir(spark, "quota_alert_lines")
    folder = sinks.export_text(reports.quota_alert_lines(quota_usage(spark, tables_dir)), f"{out}/alerts")
    return spark.read.text(folder).withColumnRenamed("value", "line")


def quota_usage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load quotas and leaves, replace the stored report whole, write alerts and the CSV export."""
    t = Tables(spark, tables_dir)
    out = kept_dir(spark, "quota_usage_report_job", tables_dir)
    quotas = load_quotas(t, out)
    _, taken = load_leaves(t, out)
    # Quota use counts leave of as_of's year only: that partition is read.
    table = taken.where(F.col("year") == AS_OF.year).drop("year")
    version, report = stored.refresh(f"{out}/report", reports.quota_usage(quotas, table, AS_OF, QUOTA_PCT))
    sinks.export_text(reports.quota_alert_lines(report), f"{out}/alerts/{version}")
    sinks.export_csv(report, f"{out}/report_csv/{version}")
    return report


def leave_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quota, ACTIVE leave taken and the balance per employee and year."""
    t = Tables(spark, tables_dir)
    return reports.leave_balance(reports.quota_rows(t.quota_feed), loaded_leaves(t))


def daily_absence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees on ACTIVE leave per date."""
    return insights.daily_absence(loaded_leaves(Tables(spark, tables_dir)))


def cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested leave days per employee and the share that ended cancelled."""
    return insights.cancellation_rate(leaves.last_write_wins(Tables(spark, tables_dir).leave_feed))


def leave_booking_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days ahead employees book leave, per designation."""
    t = Tables(spark, tables_dir)
    return insights.booking_lead_times(t.leave_feed, t.leave_register, loaded_history(t))


def bridge_day_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACTIVE leave days per employee that sit next to a holiday."""
    t = Tables(spark, tables_dir)
    return insights.bridge_day_leaves(loaded_leaves(t), t.holiday_feed)


def employee_year_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay, strikes, quota and leave taken per employee with a 2024 quota."""
    t = Tables(spark, tables_dir)
    return reports.employee_year_fact(reports.quota_rows(t.quota_feed), loaded_leaves(t), loaded_history(t),
                                      accumulated_ledger(t), AS_OF.year)


# --- feeds and files ------------------------------------------------------------

def _feed_tables(t: Tables) -> dict[str, DataFrame]:
    """File columns of the five feeds, by feed name."""
    return {name: t.read(name, "file_name", "file_time") for name in FEEDS}


def oldest_batch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the files landed on its earliest day."""
    return files.oldest_batch(files.feed_files(_feed_tables(Tables(spark, tables_dir))))


def latest_file_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the newest file and its row count."""
    return files.latest_file(files.feed_files(_feed_tables(Tables(spark, tables_dir))))


def silver_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export employees, timeframes and leaves as header CSV; count the data lines written."""
    t = Tables(spark, tables_dir)
    out = run_dir(spark, "silver_csv_export")
    tables = {"employees": loaded_staff(t), "timeframes": loaded_history(t), "leaves": loaded_leaves(t)}
    counts = []
    for name, df in tables.items():
        folder = sinks.export_csv(df, f"{out}/{name}")
        # Parsed back as CSV (quoted values may hold line breaks), header skipped.
        lines = (spark.read.option("header", True).option("multiLine", True).csv(folder)
                 .agg(F.count(F.lit(1)).alias("rows")))
        counts.append(lines.select(F.lit(name).alias("table_name"), "rows"))
    result = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return sinks.write_snapshot(result, f"{out}/counts")


# --- quality --------------------------------------------------------------------


# --- messages -------------------------------------------------------------------

def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message records decoded into sender, receiver, text and time, once per record."""
    return decoded(Tables(spark, tables_dir))


def message_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be decoded or attributed, with the reason."""
    t = Tables(spark, tables_dir)
    # Few records are bad, so the copies are removed after the search.
    return messages.distinct_records(messages.decode_problems(t.message_log))


def flag_word_set_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserved words that also occur in the vocabulary."""
    return messages.flag_words(Tables(spark, tables_dir).word_lists)


def flag_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged messages between two different, readable employee ids."""
    return flagged(Tables(spark, tables_dir))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys delivered more than once, with the number of copies."""
    return messages.redelivered(Tables(spark, tables_dir).read("message_log", "partition", "offset"))


def _flag_word_hits(t: Tables, words: messages.FlagWords) -> DataFrame:
    """(partition, offset, word) for every flag word of every flagged, attributable record."""
    return words.record_hits(messages.attributable(messages.decode(t.message_log)))


def flagged_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged messages per flag word."""
    t = Tables(spark, tables_dir)
    return insights.word_hit_counts(_flag_word_hits(t, flag_word_set(t)))


def missed_reserved_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserved words that slip past the filter through case, punctuation or a gap in the vocabulary."""
    t = Tables(spark, tables_dir)
    return messages.missed_words(t.message_log, t.word_lists, flag_word_set(t))


def sender_flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and flagged records per sender."""
    t = Tables(spark, tables_dir)
    # Marking is row-local, so it runs before copies are removed and the
    # dedupe shuffle carries only the sender and the flag, not the text.
    marked = flag_word_set(t).mark(messages.decode(t.message_log), messages.RECORD_KEY)
    return insights.sender_flag_rate(messages.distinct_records(marked))


def flagged_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged messages per sender and receiver, with first and last times."""
    return insights.flagged_pair_counts(flagged(Tables(spark, tables_dir)))


def message_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagged-message table after dropping days before 2024-06-01."""
    t = Tables(spark, tables_dir)
    recent = t.message_log.where(~F.coalesce(messages.sent_before(RETENTION_AS_OF), F.lit(False)))
    return messages.flag(recent, flag_word_set(t))


def message_archive_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Archive the rows retention drops, partitioned by day and run; return this run's rows."""
    # One archive per input fingerprint with a folder per run: a rerun of a run
    # reuses its committed rows, and other runs' rows of the same day are untouched.
    out = kept_dir(spark, "message_archive",
                   fingerprint(spark, [Tables(spark, tables_dir).path(n) for n in ("message_log", "word_lists")]))
    run = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    t = Tables(spark, tables_dir)
    old = t.message_log.where(messages.sent_before(RETENTION_AS_OF))
    rows = messages.expiring(messages.flag(old, flag_word_set(t)), RETENTION_AS_OF)
    folder = sinks.write_archive(rows, f"{out}/archive/run={run}", ["date"])
    # Partition values are read as text, not re-typed by inference.
    layout = "sender_id long, receiver_id long, msg_text string, time_stamp timestamp, date string"
    return spark.read.schema(layout).parquet(folder).select(*messages.MESSAGE_COLUMNS, "date")


def approx_distinct_senders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct senders per UTC day."""
    # A redelivered copy has the sender and day of its original, so it cannot
    # change a distinct count; no dedupe shuffle is needed.
    return insights.approx_distinct_senders_daily(messages.decode(Tables(spark, tables_dir).message_log))


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of message length."""
    # Lengths are taken before copies are removed, so the text is not shuffled.
    lengths = insights.message_lengths(messages.decode(Tables(spark, tables_dir).message_log))
    return insights.approx_message_length_quantiles(messages.distinct_records(lengths))


def approx_flagged_word_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag words found in at least 1% of flagged messages."""
    t = Tables(spark, tables_dir)
    words = flag_word_set(t)
    hits = _flag_word_hits(t, words)
    flagged_records = hits.select(*messages.RECORD_KEY).distinct()
    return insights.heavy_hitters(insights.word_hit_counts(hits), flagged_records)


def flagged_review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded one-percent sample of flagged messages for review."""
    return insights.review_sample(flagged(Tables(spark, tables_dir), keep_key=True))


# --- strikes --------------------------------------------------------------------

def strike_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strikes per sender with the date of the last one and current salary."""
    t = Tables(spark, tables_dir)
    return strikes.strike_counts(flagged(t), t.tenure_history)


def strike_accumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strike ledger after adding every flagged message's strike."""
    return accumulated_ledger(Tables(spark, tables_dir))


def strike_terminate_timeframes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history with the ACTIVE rows of employees at ten strikes ended."""
    t = Tables(spark, tables_dir)
    return strikes.terminate(t.tenure_history, accumulated_ledger(t), AS_OF)


def strike_ledger_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accumulated ledger without cleared or terminated employees."""
    return strikes.purge(accumulated_ledger(Tables(spark, tables_dir)))


def strike_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strike history rows with count, date, pay and cut pay per offender."""
    t = Tables(spark, tables_dir)
    return strikes.upsert_history(strikes.empty_history(spark), accumulated_ledger(t))


def salary_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay after each of up to nine strikes per strike history row."""
    return strikes.salary_ladder(strike_history_upsert(spark, tables_dir))


def strike_cooldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger after the 30-day cooldown on 2024-01-15."""
    return strikes.cooldown(Tables(spark, tables_dir).strike_ledger, COOLDOWN_AS_OF)


def recover_base_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay before the strike cuts for every ledger row."""
    return strikes.recover_base_salary(Tables(spark, tables_dir).strike_ledger)


def top_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty employees with the most strikes, ranked."""
    return strikes.top_offenders(accumulated_ledger(Tables(spark, tables_dir)))


def strike_termination_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees at ten strikes or more with their last role and pay."""
    t = Tables(spark, tables_dir)
    return strikes.terminated_list(accumulated_ledger(t), t.tenure_history, AS_OF)


def daily_strike_cycle(spark: SparkSession, tables_dir: str, day: dt.date = CYCLE_DAY) -> DataFrame:
    """One cycle for ``day``: count, accumulate, record history and ladder, end tenure, purge, cool down.

    The flagged messages are stored once and every output is built from that
    snapshot; the rows dated before ``day`` are archived, then dropped.
    Each output is a snapshot in the run folder, so a retried cycle rewrites
    its own outputs and adds nothing twice.
    """
    t = Tables(spark, tables_dir)
    # Outputs are addressed by the input files' fingerprint and the day and
    # written once, so a retried cycle reuses what it committed and adds
    # nothing twice, while changed inputs get a folder of their own.
    inputs = [t.path(n) for n in ("message_log", "word_lists", "strike_ledger", "tenure_history")]
    base = kept_dir(spark, "daily_strike_cycle", fingerprint(spark, inputs))
    out = f"{base}/day={day.isoformat()}"
    rows = sinks.write_snapshot(flagged(t), f"{out}/flagged_in")
    state = strikes.cycle(rows, t.strike_ledger, t.tenure_history, strikes.empty_history(spark), day)
    sinks.write_snapshot(state["history"], f"{out}/strike_history")
    sinks.write_snapshot(state["ladder"], f"{out}/salary_ladder")
    sinks.write_snapshot(state["tenure"], f"{out}/tenure")
    ledger = sinks.write_snapshot(state["ledger"], f"{out}/ledger")
    sinks.write_archive(messages.expiring(rows, day), f"{base}/archive/run={day.isoformat()}", ["date"])
    sinks.write_snapshot(messages.retention(rows, day), f"{out}/flagged")
    return ledger


def kept_strike_log(t: Tables) -> DataFrame:
    """The strike states of every cycle day, stored once for the same inputs with a partition for each day."""
    inputs = [t.path(n) for n in ("message_log", "word_lists", "strike_ledger", "tenure_history")]
    log = strikes.state_log(strikes.daily_strikes(flagged(t), REPLAY_FIRST, REPLAY_LAST), t.strike_ledger, t.tenure_history, REPLAY_FIRST)
    folder = commits.write_once(log.repartition("day"), f"{kept_dir(t.spark, 'strike_log', fingerprint(t.spark, inputs))}/log",
                                configure=lambda w: w.partitionBy("day"))
    return t.spark.read.schema(log.schema).parquet(folder)


def strike_cycle_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after every daily strike cycle from 2024-01-02 to 2024-07-01."""
    return strikes.ledger_after(kept_strike_log(Tables(spark, tables_dir)), [REPLAY_LAST]).select(*strikes.LEDGER_COLUMNS)


def monthly_payroll_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay of every employee at the month ends of January to June 2024, after strike cuts; stored by month end."""
    t = Tables(spark, tables_dir)
    pay = strikes.payroll(kept_strike_log(t), insights.roles_on(loaded_history(t), MONTH_ENDS), MONTH_ENDS)
    folder = f"{run_dir(spark, 'monthly_payroll_run')}/payroll"
    commits.write_once(pay, folder, configure=lambda w: w.partitionBy("month_end"))
    return spark.read.schema(pay.schema).parquet(folder).select(*pay.columns)


def message_monitoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screens new messages as a stream, runs the strike cycles and returns each offender's strike and salary history.

    The stream, its quarantine, the archive of flagged messages and the log of strike
    states are kept between runs.  A message that arrives late changes the states from
    its own day on.
    """
    from staffline.streaming import messages as streams
    t = Tables(spark, tables_dir)
    out = kept_dir(spark, "message_monitoring_job", tables_dir)
    # The stream stops when it has read everything; taken up again, it reads what has landed in the meantime.
    for _ in range(2):
        streams.flag_stream(spark, _stream_source(tables_dir, "message_log"), t.word_lists, f"{out}/stream")
    log = streams.kept_strike_states(spark, f"{out}/stream", t.strike_ledger, t.tenure_history, REPLAY_FIRST, REPLAY_LAST, out)
    history = strikes.history_after(log, REPLAY_LAST)
    return history.select("*", *salary_ladder_columns("original_salary", "strike_count"))


# --- streams ----------------------------------------------------------------------
# The streams read a table, one file or a folder of part files, as their source,
# and resume from their own folder: a second call applies only what is new.

def _stream_source(tables_dir: str, table: str) -> str:
    """The trailing ``*`` lets a file stream start from a single file as well."""
    return f"{tables_dir}/{table}.parquet*"


def message_flag_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged messages as maintained by the screening stream over the whole log."""
    from staffline.streaming import messages as streams
    t = Tables(spark, tables_dir)
    rows = streams.flag_stream(spark, _stream_source(tables_dir, "message_log"), t.word_lists,
                               kept_dir(spark, "message_flag_stream", tables_dir))
    return rows.select(*messages.MESSAGE_COLUMNS)


def message_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message stream with redelivered records passed on once."""
    from staffline.streaming import messages as streams
    t = Tables(spark, tables_dir)
    return streams.dedup_stream(spark, _stream_source(tables_dir, "message_log"),
                                kept_dir(spark, "message_dedup_stream", tables_dir))


def strike_ledger_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strike ledger as maintained batch by batch from the message stream."""
    from staffline.streaming import messages as streams
    t = Tables(spark, tables_dir)
    return streams.ledger_stream(spark, _stream_source(tables_dir, "message_log"), t.word_lists, t.tenure_history, t.strike_ledger,
                                 kept_dir(spark, "strike_ledger_stream", tables_dir))


def daily_flag_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged messages and distinct offending senders per day, from the stream."""
    from staffline.streaming import messages as streams
    t = Tables(spark, tables_dir)
    return streams.daily_flag_counts_stream(spark, _stream_source(tables_dir, "message_log"), t.word_lists,
                                            kept_dir(spark, "daily_flag_counts_stream", tables_dir))


def hourly_message_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All and flagged records per UTC hour, from the stream."""
    from staffline.streaming import messages as streams
    t = Tables(spark, tables_dir)
    return streams.hourly_windows_stream(spark, _stream_source(tables_dir, "message_log"), t.word_lists,
                                         kept_dir(spark, "hourly_message_windows_stream", tables_dir))


def sender_burst_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender bursts: sessions with gaps under 30 minutes holding at least 5 messages."""
    from staffline.streaming import messages as streams
    t = Tables(spark, tables_dir)
    return streams.burst_sessions_stream(spark, _stream_source(tables_dir, "message_log"),
                                         kept_dir(spark, "sender_burst_sessions_stream", tables_dir))


def leave_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leave table as maintained by applying leave files as they land."""
    from staffline.streaming import leaves as leave_streams
    t = Tables(spark, tables_dir)
    return leave_streams.upsert_stream(spark, _stream_source(tables_dir, "leave_feed"), t.leave_register,
                                       kept_dir(spark, "leave_upsert_stream", tables_dir))


# --- open-ended analytics ---------------------------------------------------------

def leave_pattern_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of employees by leave pattern, with unusual members marked."""
    from staffline.plans import patterns
    t = Tables(spark, tables_dir)
    return patterns.leave_pattern_clusters(loaded_leaves(t), t.holiday_feed)


def absence_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected absences per remaining working day of 2024."""
    from staffline.plans import patterns
    t = Tables(spark, tables_dir)
    return patterns.absence_forecast(spark, loaded_leaves(t), t.leave_feed, t.holiday_feed, AS_OF)


def strike_escalation_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance per ledger employee of reaching ten strikes within 30 days."""
    from staffline.plans import patterns
    t = Tables(spark, tables_dir)
    rows = flagged(t)
    # Both branches start from the same flagged rows, so Spark reuses one scan.
    return patterns.strike_escalation_risk(accumulated_ledger(t, rows), patterns.recent_strikes(rows, AS_OF))
