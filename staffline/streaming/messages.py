"""Streaming message jobs: screening, dedupe, strike ledger and dashboards.

Each job reads message records as a file stream (see :mod:`records`), writes
per-batch outputs that a retry replaces, and returns the table it maintains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_timestamp, utc_hour_start
from staffline.operators.sessions import sessions
from staffline.plans import messages, strikes
from staffline.session import run_dir
from staffline.sources import commits, sinks, stored
from staffline.streaming.records import RecordStream, batch_folders, latest_batch, read_batches, write_batch

FLAGGED = "partition int, offset long, sender_id long, receiver_id long, msg_text string, time_stamp timestamp"
RECORDS = "partition int, offset long, timestamp timestamp, value binary"
LEDGER = "emp_id long, strike_count long, last_strike_date date, curr_salary int"


def _flag_handler(words: messages.FlagWords, out_dir: str):
    def handle(fresh: DataFrame, batch_id: int) -> None:
        write_batch(messages.decode_problems(fresh), f"{out_dir}/quarantine", batch_id)
        write_batch(messages.flag(fresh, words, keep_key=True), f"{out_dir}/flagged", batch_id)
    return handle


def flag_stream(spark: SparkSession, source: str, word_lists: DataFrame, out_dir: str,
                max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Append flagged messages batch by batch; undecodable records go to a quarantine table."""
    handle = _flag_handler(messages.FlagWords(word_lists), out_dir)
    RecordStream(spark, source, out_dir, max_files_per_trigger, pattern, messages.parsed).run(handle, "flag")
    return read_batches(spark, f"{out_dir}/flagged", FLAGGED)


def start_flag_screen(spark: SparkSession, source: str, word_lists: DataFrame, out_dir: str,
                      every: str = "10 seconds", pattern: str | None = None) -> StreamingQuery:
    """Screen the topic continuously on a processing-time trigger; returns the running query.

    Its output folders are the same as :func:`flag_stream`'s, so
    :func:`flagged_so_far` reads the table it maintains at any time.
    """
    handle = _flag_handler(messages.FlagWords(word_lists), out_dir)
    return RecordStream(spark, source, out_dir, pattern=pattern, prepare=messages.parsed).run(handle, "flag_screen", every)


def flagged_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/flagged", FLAGGED)


def kept_strike_states(spark: SparkSession, screen_dir: str, ledger: DataFrame, tenure: DataFrame, first: dt.date,
                       last: dt.date, out_dir: str) -> DataFrame:
    """The log of strike states (see :func:`strikes.state_log`) over everything that a screening stream has flagged.

    Each call adds the batches since the last one and archives their messages by
    day; the name of a log tells the last batch in it, so a retry adds nothing twice.
    """
    batches = batch_folders(spark, f"{screen_dir}/flagged")
    newest = stored.current(spark, f"{out_dir}/strike_log")
    known = int(newest[0].split("=")[1]) if newest else -1
    fresh = [folder for batch, folder in sorted(batches.items()) if batch > known]
    if newest and not fresh:
        return spark.read.parquet(newest[1])
    flagged = spark.read.schema(FLAGGED).parquet(*fresh) if fresh else spark.createDataFrame([], FLAGGED)
    strike_days = strikes.daily_strikes(flagged, first, last)
    if newest:
        log = strikes.extended_log(spark.read.parquet(newest[1]), strike_days, ledger, tenure, first)
    else:
        log = strikes.state_log(strike_days, ledger, tenure, first)
    number = f"{max(batches, default=0):08d}"
    sinks.write_archive(messages.expiring(flagged, last), f"{out_dir}/archive/run={number}", ["date"])
    return sinks.write_snapshot(log, f"{out_dir}/strike_log/batch={number}")


def dedup_stream(spark: SparkSession, source: str, out_dir: str,
                 max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Pass each record on once per (partition, offset)."""
    def handle(fresh: DataFrame, batch_id: int) -> None:
        write_batch(fresh.select("partition", "offset", "timestamp", "value"), f"{out_dir}/records", batch_id)

    RecordStream(spark, source, out_dir, max_files_per_trigger, pattern).run(handle, "dedup")
    return read_batches(spark, f"{out_dir}/records", RECORDS)


def ledger_stream(spark: SparkSession, source: str, word_lists: DataFrame, tenure: DataFrame,
                  ledger: DataFrame, out_dir: str, max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Accumulate each batch's strikes into the ledger, one ledger snapshot per batch."""
    words = messages.FlagWords(word_lists)
    path = f"{out_dir}/ledger"
    # Salaries come from the stored tenure, aggregated once for each run of the stream.
    pay = spark.read.parquet(commits.write_once(strikes.active_salary(tenure), run_dir(spark, "ledger_pay")))

    def previous(batch_id: int) -> DataFrame:
        folder = latest_batch(spark, path, before=batch_id)
        return spark.read.parquet(folder) if folder else ledger

    def handle(fresh: DataFrame, batch_id: int) -> None:
        counts = strikes.strike_counts(messages.flag(fresh, words), pay=pay)
        write_batch(strikes.accumulate(previous(batch_id), counts), path, batch_id)

    RecordStream(spark, source, out_dir, max_files_per_trigger, pattern).run(handle, "ledger")
    folder = latest_batch(spark, path)
    return spark.read.parquet(folder) if folder else ledger


def daily_flag_counts_stream(spark: SparkSession, source: str, word_lists: DataFrame, out_dir: str,
                             max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Flagged messages and distinct offending senders per UTC day, late records included.

    Each batch stores (day, sender, flagged) partials; the distinct count is
    exact because senders are counted over the union of the partials.
    """
    words = messages.FlagWords(word_lists)

    def handle(fresh: DataFrame, batch_id: int) -> None:
        partial = (messages.flag(fresh, words).groupBy(utc_day_of_timestamp("time_stamp").alias("day"), "sender_id")
                   .agg(F.count(F.lit(1)).alias("flagged")))
        write_batch(partial, f"{out_dir}/partials", batch_id)

    RecordStream(spark, source, out_dir, max_files_per_trigger, pattern).run(handle, "daily_flags")
    partials = read_batches(spark, f"{out_dir}/partials", "day date, sender_id long, flagged long")
    return partials.groupBy("day").agg(F.sum("flagged").cast("long").alias("flagged"),
                                       F.countDistinct("sender_id").alias("senders"))


def hourly_windows_stream(spark: SparkSession, source: str, word_lists: DataFrame, out_dir: str,
                          max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """All and flagged records per UTC hour of record time."""
    words = messages.FlagWords(word_lists)

    def handle(fresh: DataFrame, batch_id: int) -> None:
        decoded = messages.decode(fresh)
        counts = F.col("is_flagged") & F.coalesce(F.col("sender_id") != F.col("receiver_id"), F.lit(False))
        partial = (words.mark(decoded, messages.RECORD_KEY)
                   .groupBy(utc_hour_start("time_stamp").alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("messages"), F.count_if(counts).alias("flagged")))
        write_batch(partial, f"{out_dir}/partials", batch_id)

    RecordStream(spark, source, out_dir, max_files_per_trigger, pattern).run(handle, "hourly")
    partials = read_batches(spark, f"{out_dir}/partials", "window_start timestamp, messages long, flagged long")
    return partials.groupBy("window_start").agg(F.sum("messages").cast("long").alias("messages"),
                                                F.sum("flagged").cast("long").alias("flagged"))


def burst_sessions_stream(spark: SparkSession, source: str, out_dir: str, gap_minutes: int = 30,
                          min_messages: int = 5, max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Sender sessions with gaps under ``gap_minutes`` holding at least ``min_messages``.

    The stream keeps the decoded (sender, time) events; late events can join
    or split sessions of any earlier day, so sessions are computed over the
    kept events, not frozen per batch.
    """
    def handle(fresh: DataFrame, batch_id: int) -> None:
        events = messages.decode(fresh).where(F.col("sender_id").isNotNull()).select("sender_id", "time_stamp")
        write_batch(events, f"{out_dir}/events", batch_id)

    RecordStream(spark, source, out_dir, max_files_per_trigger, pattern).run(handle, "sessions")
    events = read_batches(spark, f"{out_dir}/events", "sender_id long, time_stamp timestamp")
    s = sessions(events, "sender_id", "time_stamp", gap_minutes * 60)
    return (s.where(F.col("events") >= min_messages)
            .select("sender_id", "session_start",
                    (F.col("session_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                    F.col("events").alias("messages")))
