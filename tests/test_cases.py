"""Small hand-worked cases for the loads, reports, flagging and strikes."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffline.operators.calendar import working_days_after
from staffline.plans import leaves, messages, reports, staff, strikes, tenure

D = dt.date


def _feed(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


STAFF_FEED = "emp_id long, name string, age int, file_name string, file_time timestamp, line_no int"


def test_staff_stored_row_wins_and_conflicts_listed(spark):
    stored = spark.createDataFrame([(1, "Ann", 30)], "emp_id long, name string, age int")
    t = dt.datetime(2024, 1, 1, 6)
    feed = _feed(spark, [(1, "Ann", 31, "f", t, 1), (2, "Bo", 41, "f", t, 2), (2, "Bo", 41, "f", t, 3),
                         (3, "Cy", 25, "f", t, 4), (None, "Nul", 20, "f", t, 5)], STAFF_FEED)
    got = sorted(tuple(r) for r in staff.insert_new(stored, feed).collect())
    assert got == [(1, "Ann", 30), (2, "Bo", 41), (3, "Cy", 25)]
    assert [tuple(r) for r in staff.conflicts(stored, feed).collect()] == [(1, "Ann", 31, "Ann", 30)]
    assert [r.reason for r in staff.validate(feed).collect()] == ["null emp_id"]


def test_staff_daily_load_takes_first_day(spark):
    stored = spark.createDataFrame([], "emp_id long, name string, age int")
    feed = _feed(spark, [(5, "Zed", 40, "a", dt.datetime(2024, 1, 1), 1),
                         (5, "Amy", 20, "b", dt.datetime(2024, 1, 2), 1)], STAFF_FEED)
    assert [tuple(r) for r in staff.daily_load(stored, feed).collect()] == [(5, "Zed", 40)]


TENURE_FEED = ("emp_id long, designation string, start_date long, end_date long, salary int, "
               "file_name string, file_time timestamp, line_no int")
HISTORY = "emp_id long, designation string, start_date date, end_date date, salary int, status string"


def _history(spark):
    return spark.createDataFrame([(1, "Dev", D(2023, 1, 1), None, 100, "ACTIVE"),
                                  (2, "QA", D(2023, 1, 1), None, 80, "ACTIVE"),
                                  (4, "Ops", D(2023, 1, 1), None, 60, "ACTIVE")], HISTORY)


def test_scd2_merge_closes_open_rows(spark):
    t = dt.datetime(2024, 1, 1, 7)
    feed = _feed(spark, [(1, "Lead", 1704067200, None, 150, "f", t, 1),
                         (1, "Lead", 1704067200, None, 140, "f", t, 2),
                         (3, "Dev", 1704067200, 1706745600, 90, "f", t, 3),
                         (3, "Dev", 1704067200, 1706745600, 95, "f", t, 4),
                         (4, "Ops", 1672531200, 1706745600, 60, "f", t, 5)], TENURE_FEED)
    merged = tenure.merge_batch(_history(spark), tenure.normalize(feed))
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [
        (1, "Dev", D(2023, 1, 1), D(2024, 1, 1), 100, "INACTIVE"),
        (1, "Lead", D(2024, 1, 1), None, 150, "ACTIVE"),
        (2, "QA", D(2023, 1, 1), None, 80, "ACTIVE"),
        (3, "Dev", D(2024, 1, 1), D(2024, 2, 1), 95, "INACTIVE"),
        (4, "Ops", D(2023, 1, 1), D(2023, 1, 1), 60, "INACTIVE"),
        (4, "Ops", D(2023, 1, 1), D(2024, 2, 1), 60, "INACTIVE"),
    ]
    again = tenure.merge_batch(merged, tenure.normalize(feed))
    assert (1, "Lead", D(2024, 1, 1), D(2024, 1, 1), 150, "INACTIVE") in [tuple(r) for r in again.collect()]
    counts = dict(tuple(r) for r in tenure.active_headcount(merged).collect())
    assert counts == {"Lead": 1, "QA": 1}
    # The one-plan replay with a single batch gives the same table.
    replayed = tenure.replay(_history(spark), feed, F.lit(1))
    assert sorted(tuple(r) for r in replayed.collect()) == got


def test_replay_equals_day_by_day_merges(spark):
    rows = [
        (1, "A", 1704067200, None, 10, "d1", dt.datetime(2024, 1, 1, 6), 1),
        (1, "B", None, None, 11, "d2", dt.datetime(2024, 1, 2, 6), 1),
        (1, "C", 1706745600, None, 12, "d3", dt.datetime(2024, 1, 3, 6), 1),
        (2, "X", 1704067200, 1704153600, 5, "d2", dt.datetime(2024, 1, 2, 6), 2),
        (None, "N", 1704067200, None, 1, "d1", dt.datetime(2024, 1, 1, 6), 2),
        (4, "Ops", 1704240000, None, 70, "d3", dt.datetime(2024, 1, 3, 9), 3),
        (4, "Ops", 1704240000, None, 70, "d3", dt.datetime(2024, 1, 3, 9), 3),
    ]
    feed = _feed(spark, rows, TENURE_FEED)
    loop = tenure.load_days(_history(spark), feed, tempfile.mkdtemp(prefix="tenure-days-"))
    replayed = tenure.replay(_history(spark), feed, tenure.feed_day())
    assert sorted(map(repr, replayed.collect())) == sorted(map(repr, loop.collect()))


LEAVE_FEED = "emp_id long, date string, status string, file_name string, file_time timestamp, line_no int"


def test_leave_last_write_wins_by_arrival(spark):
    register = spark.createDataFrame([(1, D(2024, 3, 4), "ACTIVE")], "emp_id long, date date, status string")
    t1, t2 = dt.datetime(2024, 3, 1, 6), dt.datetime(2024, 3, 2, 6)
    feed = _feed(spark, [(1, "2024-03-04", "CANCELLED", "big", t1, 1),
                         (2, "2024-03-05", "CANCELLED", "small", t2, 1),
                         (2, "2024-03-05", "ACTIVE", "small", t2, 2),
                         (2, "2024-02-30", "ACTIVE", "small", t2, 3),
                         (3, " 2024-03-05", "ACTIVE", "small", t2, 4)], LEAVE_FEED)
    got = sorted(tuple(r) for r in leaves.apply(register, feed).collect())
    assert got == [(1, D(2024, 3, 4), "CANCELLED"), (2, D(2024, 3, 5), "ACTIVE")]
    assert [r.reason for r in leaves.validate(feed).collect()] == ["bad date", "bad date"]


def test_upcoming_leave_threshold(spark):
    holidays = spark.createDataFrame([("Xmas", D(2024, 12, 25)), ("Sat", D(2024, 12, 28))], "reason string, date date")
    assert working_days_after(spark, holidays, D(2024, 11, 25)).count() == 25
    rows = [(1, D(2024, 12, d), "ACTIVE") for d in (2, 3, 4)] + \
           [(2, D(2024, 12, 2), "ACTIVE"), (2, D(2024, 12, 3), "ACTIVE"), (2, D(2024, 12, 3), "ACTIVE")] + \
           [(3, D(2024, 11, 25), "ACTIVE"), (3, D(2024, 12, 7), "ACTIVE"), (3, D(2024, 12, 25), "ACTIVE"),
            (3, D(2024, 12, 5), "CANCELLED")]
    lv = spark.createDataFrame(rows, "emp_id long, date date, status string")
    got = [tuple(r) for r in reports.excessive_upcoming_leave(spark, lv, holidays, D(2024, 11, 25)).collect()]
    assert got == [(1, 3)]
    assert reports.excessive_upcoming_leave(spark, lv, holidays, D(2024, 12, 31)).count() == 0


def test_quota_usage_strictly_above(spark):
    quotas = spark.createDataFrame([(1, 10, 2024), (2, 10, 2024), (3, 0, 2024), (4, 10, 2024)],
                                   "emp_id long, leave_quota int, year int")
    rows = [(1, D(2024, 1, d), "ACTIVE") for d in range(1, 10)] + \
           [(2, D(2024, 1, d), "ACTIVE") for d in range(1, 9)] + [(3, D(2024, 1, 1), "ACTIVE"),
                                                                   (5, D(2024, 1, 1), "ACTIVE")]
    lv = spark.createDataFrame(rows, "emp_id long, date date, status string")
    got = [tuple(r) for r in reports.quota_usage(quotas, lv, D(2024, 6, 30)).collect()]
    assert got == [(1, 2024, 10, 9, 90.0)]
    line = reports.quota_alert_lines(reports.quota_usage(quotas, lv, D(2024, 6, 30))).first()[0]
    assert line == "emp_id=1 year=2024 used=9 quota=10"


def test_report_merge_keeps_stale_rows(spark):
    stored = spark.createDataFrame([("Dev", 2), ("QA", 1)], "designation string, active_count long")
    fresh = spark.createDataFrame([("Dev", 3), ("Ops", 1)], "designation string, active_count long")
    got = sorted(tuple(r) for r in reports.refresh_report(stored, fresh, "designation", "active_count").collect())
    assert got == [("Dev", 3), ("Ops", 1), ("QA", 1)]
    # A NULL designation is one group: the fresh count replaces the stored one.
    stored = spark.createDataFrame([(None, 2)], "designation string, active_count long")
    fresh = spark.createDataFrame([(None, 5)], "designation string, active_count long")
    got = [tuple(r) for r in reports.refresh_report(stored, fresh, "designation", "active_count").collect()]
    assert got == [(None, 5)]


def _records(spark, payloads):
    t = dt.datetime(2024, 1, 1, 12)
    rows = [(0, i, t, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")


def test_only_whole_json_objects_decode(spark):
    # Damaged records, made up for the test.
    good = '{"sender": "1", "receiver": 2, "message": "x"}'
    bad = [good + " junk}", f"{good} {good}", f"{good}, {good}", good + "] x", good + ",", "", "5", "null", "[]", f"[{good}]", good[:-2]]
    records = _records(spark, [good, f" {good} \n", *bad])
    got = {r.offset: r for r in messages.decode(records).collect()}
    assert all((got[i].sender_id, got[i].receiver_id, got[i].msg_text) == (1, 2, "x") for i in (0, 1))
    assert all(got[i + 2].sender_id is None and got[i + 2].msg_text is None for i in range(len(bad)))
    problems = messages.decode_problems(records).collect()
    assert sorted(r.offset for r in problems) == list(range(2, len(bad) + 2))
    assert {r.reason for r in problems} == {"bad json"}


def test_flagging(spark):
    words = spark.createDataFrame([("marked", ["BAD", "RARE", "", None]), ("vocab", ["BAD", "OK", "bad"])],
                                  "list_name string, words array<string>")
    fw = messages.FlagWords(words)
    assert fw.size == 1
    # Message texts below are made up for the test.
    texts = ["OK BAD", "OK\tBAD", "OK\u00a0BAD", "OK\u3000BAD", "BAD BAD", "bad", "BAD!", "BADLY", "RARE", "", None]
    payloads = [json.dumps({"sender": "1", "receiver": 2, "message": m}) for m in texts]
    payloads += ['{"sender": "3", "receiver": "3", "message": "BAD"}',
                 '{"sender": "EMP1", "receiver": "2", "message": "BAD"}',
                 '{"sender": "1", "message": "BAD"}',
                 '{"sender": "1", "receiver": "2", "mess', None]
    recs = _records(spark, payloads)
    got = messages.flag(recs, fw).collect()
    assert sorted(r.msg_text for r in got) == sorted(["BAD BAD", "OK BAD", "OK\tBAD", "OK\u00a0BAD", "OK\u3000BAD"])
    reasons = sorted(r.reason for r in messages.decode_problems(recs).collect())
    assert reasons == ["bad json", "bad receiver", "bad sender", "null value"]
    # The join form used for large word sets gives the same rows.
    big = messages.FlagWords(words, inline_limit=0)
    assert sorted(r.msg_text for r in messages.flag(recs, big).collect()) == sorted(r.msg_text for r in got)


def test_parsed_records_serve_every_step(spark):
    # Damaged and odd records, made up for the test; the first one is delivered twice.
    good = '{"sender": "1", "receiver": 2, "message": "OK BAD"}'
    records = _records(spark, [good, good + "}", None, "", '{"sender": "x", "receiver": 2, "message": "BAD"}', '{"sender": 1, "message": null}'])
    records = records.unionByName(records.where("offset = 0"))
    rows = messages.parsed(records)
    assert "value" not in rows.columns
    once = spark.createDataFrame(rows.collect(), rows.schema)
    words = messages.FlagWords(spark.createDataFrame([("marked", ["BAD"]), ("vocab", ["BAD"])], "list_name string, words array<string>"))
    steps = [messages.decode, messages.decode_problems, lambda df: messages.flag(df, words, keep_key=True)]
    for step, number in zip(steps, [7, 5, 1], strict=True):
        found = sorted(map(repr, step(once).collect()))
        assert found == sorted(map(repr, step(records).collect())) and len(found) == number


LEDGER = "emp_id long, strike_count long, last_strike_date date, curr_salary int"


def test_strike_ladder_termination_and_cooldown(spark):
    ledger = spark.createDataFrame([(1, 2, D(2024, 5, 1), 100000), (2, 9, D(2024, 5, 1), 100000),
                                    (3, 0, D(2024, 5, 1), 500)], LEDGER)
    counts = spark.createDataFrame([(1, 1, D(2024, 5, 31), 100000), (2, 1, D(2024, 5, 2), 100000),
                                    (7, 2, D(2024, 5, 3), None)],
                                   "employee_id long, strk_count long, lst_strike_date date, salary int")
    acc = strikes.accumulate(ledger, counts)
    rows = {r.emp_id: tuple(r) for r in acc.collect()}
    assert rows[1] == (1, 3, D(2024, 5, 31), 100000)
    assert rows[2] == (2, 10, D(2024, 5, 2), 100000)
    assert rows[7] == (7, 2, D(2024, 5, 3), None)
    hist = strikes.upsert_history(strikes.empty_history(spark), acc)
    ladder = {r.employee_id: r for r in strikes.salary_ladder(hist).collect()}
    assert [ladder[1][f"sc_{k}"] for k in range(1, 5)] == [Decimal("90000.00"), Decimal("81000.00"),
                                                         Decimal("72900.00"), Decimal("0.00")]
    assert {r.employee_id: r.status for r in hist.collect()}[2] == "INACTIVE"
    assert sorted(r.emp_id for r in strikes.purge(acc).collect()) == [1, 7]
    tenure_rows = spark.createDataFrame([(2, "Dev", D(2023, 1, 1), None, 100000, "ACTIVE")], HISTORY)
    ended = strikes.terminate(tenure_rows, acc, D(2024, 6, 30)).first()
    assert (ended.status, ended.end_date) == ("INACTIVE", D(2024, 6, 30))
    cool = {r.emp_id: r for r in strikes.cooldown(strikes.purge(acc), D(2024, 6, 30)).collect()}
    assert (cool[1].last_strike_date, cool[1].new_salary, cool[1].strike_count) == \
        (D(2024, 6, 30), Decimal("72900.00"), 3)
    for day in (D(2024, 6, 29), D(2024, 7, 1)):
        c = {r.emp_id: r for r in strikes.cooldown(strikes.purge(acc), day).collect()}
        assert c[1].last_strike_date == D(2024, 5, 31) and c[1].new_salary is None
    frozen = strikes.upsert_history(hist, acc.withColumn("strike_count", F.lit(12).cast("long")))
    assert {r.employee_id: r.strike_count for r in frozen.collect()}[2] == 10


@pytest.mark.parametrize("cool_days", [30, 2])
def test_strike_replay_equals_daily_cycles(spark, cool_days):
    # Flagged messages below are made up for the test.
    t = dt.datetime
    flagged = spark.createDataFrame(
        [(1, 2, "X", t(2024, 1, 1, 10)), (1, 2, "X", t(2024, 1, 1, 11)), (1, 3, "X", t(2024, 1, 2, 9))]
        + [(5, 2, "X", t(2024, 1, 1, h)) for h in range(12)] + [(5, 2, "X", t(2024, 1, 3, 1))]
        + [(6, 2, "X", t(2024, 1, 4, 1))],
        "sender_id long, receiver_id long, msg_text string, time_stamp timestamp")
    ledger = spark.createDataFrame([(1, 1, D(2023, 12, 5), 900), (9, 0, D(2023, 12, 1), 100),
                                    (8, 4, D(2023, 12, 4), 300)], LEDGER)
    tenure_rows = spark.createDataFrame([(1, "Dev", D(2023, 1, 1), None, 1000, "ACTIVE"),
                                         (5, "QA", D(2023, 1, 1), None, 2000, "ACTIVE")], HISTORY)
    first, last = D(2024, 1, 2), D(2024, 1, 8)
    cur_ledger, cur_tenure, hist = ledger, tenure_rows, strikes.empty_history(spark)
    day = first
    while day <= last:
        state = strikes.cycle(flagged, cur_ledger, cur_tenure, hist, day, cool_days=cool_days)
        cur_ledger = spark.createDataFrame(state["ledger"].collect(), LEDGER)
        cur_tenure = spark.createDataFrame(state["tenure"].collect(), HISTORY)
        hist = spark.createDataFrame(state["history"].collect(), strikes.HISTORY_SCHEMA)
        day += dt.timedelta(days=1)
    replayed = strikes.replay(flagged, ledger, tenure_rows, first, last, cool_days=cool_days)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, cur_ledger.collect()))
    # The log also gives the history and the tenure, and takes late messages into account.
    known = strikes.daily_strikes(flagged, first, last)
    odd = F.day("day") % 2 == 1
    log = strikes.state_log(known.where(odd), ledger, tenure_rows, first)
    log = strikes.extended_log(log, known.where(~odd), ledger, tenure_rows, first)
    assert set(map(tuple, strikes.history_after(log, last, cool_days=cool_days).collect())) == set(map(tuple, hist.collect()))
    assert set(map(tuple, strikes.tenure_after(tenure_rows, log, last).select(cur_tenure.columns).collect())) == set(map(tuple, cur_tenure.collect()))
    if cool_days == 30:
        got = {r.emp_id: r for r in replayed.collect()}
        # Employee 5 reached ten on the first cycle, was purged and restarts without pay.
        assert tuple(got[5]) == (5, 1, D(2024, 1, 3), None)
        assert got[6].curr_salary is None and 9 not in got
        assert got[8].last_strike_date == D(2024, 1, 3)


def test_daily_jobs_equal_one_plan_loads_on_tables(spark, data_root):
    import os

    from staffline.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "odd"))
    out = tempfile.mkdtemp(prefix="days-")
    early = F.col("file_time") < F.lit(dt.datetime(2024, 1, 20))
    staff_feed = t.staff_feed.where(early)
    staff_days = staff.load_days(t.staff_master, staff_feed, f"{out}/staff")
    assert sorted(map(tuple, staff_days.collect())) == sorted(map(tuple, staff.daily_load(t.staff_master, staff_feed).collect()))
    first_days = t.leave_feed.where(early)
    leave_days = leaves.load_days(t.leave_register, first_days, f"{out}/leaves")
    assert sorted(map(tuple, leave_days.collect())) == sorted(map(tuple, leaves.apply(t.leave_register, first_days).collect()))


def test_archive_runs_replace_themselves_and_keep_others(spark, data_root):
    import os

    from staffline import queries
    tables_dir = os.path.join(data_root, "sf0.001")
    first = queries.message_archive_job(spark, tables_dir, run_id="r1").count()
    again = queries.message_archive_job(spark, tables_dir, run_id="r1").count()
    other = queries.message_archive_job(spark, tables_dir, run_id="r2").count()
    assert first == again == other > 0
    from staffline.session import fingerprint
    from staffline.sources.tables import Tables
    key = fingerprint(spark, [Tables(spark, tables_dir).path(n) for n in ("message_log", "word_lists")])
    stored = spark.read.schema("date string, run string").parquet(f"{queries.kept_dir(spark, 'message_archive', key)}/archive")
    runs = {r.run: r.n for r in stored.groupBy("run").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert runs["r1"] == first and runs["r2"] == first
