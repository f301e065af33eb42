"""Random small feeds: the one-plan loads equal applying the feed day by day."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from staffline.plans import leaves, tenure

HISTORY = "emp_id long, designation string, start_date date, end_date date, salary int, status string"
FEED = ("emp_id long, designation string, start_date long, end_date long, salary int, "
        "file_name string, file_time timestamp, line_no int")
COLUMNS = ["emp_id", "designation", "start_date", "end_date", "salary", "status"]
DAY = 86400
BASE = 1704067200  # 2024-01-01 00:00 UTC

emp = st.one_of(st.none(), st.integers(1, 3))
feed_row = st.tuples(
    emp, st.sampled_from(["Dev", "QA", None]),
    st.one_of(st.none(), st.integers(-5, 20).map(lambda d: BASE + d * DAY + 66600)),
    st.one_of(st.none(), st.integers(-5, 25).map(lambda d: BASE + d * DAY)),
    st.one_of(st.none(), st.integers(1, 4).map(lambda x: x * 10)),
    st.integers(0, 3))
history_row = st.tuples(
    st.integers(1, 3), st.sampled_from(["Dev", "QA"]), st.integers(-30, 0),
    st.one_of(st.none(), st.integers(-10, 5)), st.integers(1, 4).map(lambda x: x * 10))


def _history(spark, rows):
    out = []
    for e, d, s, end, pay in rows:
        start = dt.date(2024, 1, 1) + dt.timedelta(days=s)
        stop = None if end is None else start + dt.timedelta(days=abs(end))
        out.append((e, d, start, stop, pay, "ACTIVE" if stop is None else "INACTIVE"))
    return spark.createDataFrame(out, HISTORY)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(history_row, max_size=5), st.lists(feed_row, min_size=1, max_size=10))
def test_tenure_replay_equals_daily_merges(spark, history_rows, feed_rows):
    feed = spark.createDataFrame(
        [(e, d, s, en, p, f"f{day}", dt.datetime(2024, 1, 1 + day, 6), i)
         for i, (e, d, s, en, p, day) in enumerate(feed_rows)], FEED)
    history = _history(spark, history_rows)
    loop, by_day = history, {}
    for day in sorted({r[5] for r in feed_rows}):
        batch = feed.where(F.col("file_name") == f"f{day}")
        loop = spark.createDataFrame(tenure.merge_batch(loop, tenure.normalize(batch)).collect(), HISTORY)
        by_day[dt.date(2024, 1, 1 + day)] = sorted(map(repr, loop.select(COLUMNS).collect()))
    replayed = tenure.replay(history, feed, tenure.feed_day())
    assert sorted(map(repr, replayed.collect())) == sorted(map(repr, loop.collect()))
    snapshots = {}
    for row in tenure.snapshots(history, feed).select("load_day", *COLUMNS).collect():
        snapshots.setdefault(row.load_day, []).append(repr(Row(**{c: row[c] for c in COLUMNS})))
    assert {day: sorted(rows) for day, rows in snapshots.items()} == by_day


leave_row = st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.sampled_from(["2024-03-04", "2024-03-05", "bad"]),
                      st.sampled_from(["ACTIVE", "CANCELLED", None]), st.integers(0, 2), st.integers(0, 3))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(leave_row, min_size=1, max_size=12))
def test_leave_load_is_last_arrival_and_idempotent(spark, rows):
    schema = "emp_id long, date string, status string, file_name string, file_time timestamp, line_no int"
    # Rows sharing file and line would be copies, so each row gets its own line.
    feed_rows = [(e, d, s, f"f{f}", dt.datetime(2024, 3, 1 + f), i * 4 + line)
                 for i, (e, d, s, f, line) in enumerate(rows)]
    feed = spark.createDataFrame(feed_rows, schema)
    register = spark.createDataFrame([(1, dt.date(2024, 3, 4), "ACTIVE")], "emp_id long, date date, status string")
    once = leaves.apply(register, feed)
    twice = leaves.apply(spark.createDataFrame(once.collect(), once.schema), feed)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    # Brute force: the last valid arrival per key, over the stored row.
    state = {(1, dt.date(2024, 3, 4)): "ACTIVE"}
    for e, d, s, f, t, line in sorted(feed_rows, key=lambda r: (r[4], r[3], r[5])):
        if e is not None and s is not None and d != "bad":
            state[(e, dt.date.fromisoformat(d))] = s
    assert sorted(map(tuple, once.collect())) == sorted((k[0], k[1], v) for k, v in state.items())


LEDGER = "emp_id long, strike_count long, last_strike_date date, curr_salary int"
FLAGGED = "sender_id long, receiver_id long, msg_text string, time_stamp timestamp"

message = st.tuples(st.integers(1, 4), st.integers(0, 4), st.integers(0, 23))
ledger_row = st.tuples(st.integers(0, 9), st.integers(0, 6), st.one_of(st.none(), st.integers(100, 900)))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message, max_size=30), st.dictionaries(st.integers(1, 5), ledger_row, max_size=4),
       st.dictionaries(st.integers(1, 4), st.integers(1, 9).map(lambda x: x * 100), max_size=3))
def test_strike_replay_equals_daily_cycles(spark, msgs, ledger_rows, pays):
    from staffline.plans import strikes
    # Messages below are made up for the test: sender, day offset and hour.
    flagged = spark.createDataFrame(
        [(s, 99, "X", dt.datetime(2024, 1, 1 + d, h)) for s, d, h in msgs], FLAGGED)
    ledger = spark.createDataFrame(
        [(e, c, dt.date(2023, 12, 3) + dt.timedelta(days=o), p) for e, (c, o, p) in ledger_rows.items()], LEDGER)
    tenure_rows = spark.createDataFrame(
        [(e, "Dev", dt.date(2023, 1, 1), None, p, "ACTIVE") for e, p in pays.items()], HISTORY)
    first, last = dt.date(2024, 1, 2), dt.date(2024, 1, 7)
    cur_ledger, cur_tenure, hist = ledger, tenure_rows, strikes.empty_history(spark)
    day = first
    while day <= last:
        state = strikes.cycle(flagged, cur_ledger, cur_tenure, hist, day)
        cur_ledger = spark.createDataFrame(state["ledger"].collect(), LEDGER)
        cur_tenure = spark.createDataFrame(state["tenure"].collect(), HISTORY)
        hist = spark.createDataFrame(state["history"].collect(), strikes.HISTORY_SCHEMA)
        day += dt.timedelta(days=1)
    replayed = strikes.replay(flagged, ledger, tenure_rows, first, last)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, cur_ledger.collect()))
    # The log also gives the history and the tenure, and takes late messages into account.
    known = strikes.daily_strikes(flagged, first, last)
    odd = F.day("day") % 2 == 1
    log = strikes.state_log(known.where(odd), ledger, tenure_rows, first)
    log = strikes.extended_log(log, known.where(~odd), ledger, tenure_rows, first)
    assert set(map(tuple, strikes.history_after(log, last).collect())) == set(map(tuple, hist.collect()))
    assert set(map(tuple, strikes.tenure_after(tenure_rows, log, last).select(cur_tenure.columns).collect())) == set(map(tuple, cur_tenure.collect()))
