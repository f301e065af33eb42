"""Open-ended analytics: features and scores against brute-force Python on built rows."""

import datetime as dt
import math
import os

from staffline import queries
from staffline.plans import patterns

D = dt.date


def test_leave_features_brute_force(spark):
    holidays = spark.createDataFrame([("H", D(2024, 3, 6))], "reason string, date date")
    rows = [(1, D(2024, 3, 4), "ACTIVE"), (1, D(2024, 3, 5), "ACTIVE"), (1, D(2024, 3, 7), "ACTIVE"),
            (1, D(2024, 3, 11), "CANCELLED"), (2, D(2024, 3, 8), "ACTIVE"), (2, D(2024, 3, 8), "ACTIVE")]
    leaves = spark.createDataFrame(rows, "emp_id long, date date, status string")
    got = {r.emp_id: r for r in patterns.leave_features(leaves, holidays).collect()}
    one = got[1]
    assert one.leave_days == 3
    assert (one.mon_share, one.tue_share, one.wed_share, one.thu_share, one.fri_share) == (1 / 3, 1 / 3, 0, 1 / 3, 0)
    assert one.avg_run_days == 1.5          # runs 4-5 March and 7 March
    assert one.cancel_rate == 0.25
    assert one.bridge_share == 2 / 3        # 5 and 7 March sit next to the holiday
    assert got[2].leave_days == 1 and got[2].fri_share == 1.0


def test_escalation_risk_is_poisson_tail(spark):
    ledger = spark.createDataFrame([(1, 8, D(2024, 6, 1), 10), (2, 10, D(2024, 6, 1), 10), (3, 0, D(2024, 1, 1), 1)],
                                   "emp_id long, strike_count long, last_strike_date date, curr_salary int")
    # Flagged messages below are made up for the test.
    flagged = spark.createDataFrame([(1, 9, "X", dt.datetime(2024, 6, d, 9)) for d in range(1, 16)],
                                    "sender_id long, receiver_id long, msg_text string, time_stamp timestamp")
    recent = patterns.recent_strikes(flagged, D(2024, 6, 30))
    got = {r.emp_id: r for r in patterns.strike_escalation_risk(ledger, recent).collect()}
    lam = 15 / 30 * 30
    want = 1 - sum(math.exp(-lam) * lam**i / math.factorial(i) for i in range(2))
    assert abs(got[1].risk - want) < 1e-6 and got[1].band == "high"
    assert got[2].risk == 1.0
    assert got[3].risk == 0.0 and got[3].band == "low"


def test_forecast_adds_bookings_at_short_notice(spark):
    # Two past days of absence: four booked 1, 3, 3 and 10 days ahead, one before the feed began.
    made = [(1, D(2024, 6, 10), 1), (2, D(2024, 6, 10), 3), (3, D(2024, 6, 11), 3), (4, D(2024, 6, 11), 10), (6, D(2024, 7, 2), 20)]
    feed = spark.createDataFrame([(e, str(d), "ACTIVE", "f", dt.datetime.combine(d, dt.time(6)) - dt.timedelta(days=n), 1) for e, d, n in made],
                                 "emp_id long, date string, status string, file_name string, file_time timestamp, line_no int")
    leaves = spark.createDataFrame([(e, d, "ACTIVE") for e, d, _ in made] + [(5, D(2024, 6, 11), "ACTIVE")], "emp_id long, date date, status string")
    holidays = spark.createDataFrame([("H", D(2024, 7, 4))], "reason string, date date")
    got = {r.day: (r.booked, r.late_bookings) for r in patterns.absence_forecast(spark, leaves, feed, holidays, D(2024, 6, 30)).collect()}
    assert got[D(2024, 7, 1)] == (0, 0.0) and got[D(2024, 7, 2)] == (1, 0.5)
    assert got[D(2024, 7, 5)] == (0, 1.5) and got[D(2024, 7, 12)] == (0, 2.0) and D(2024, 7, 4) not in got


def test_forecast_and_clusters_on_tables(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    fc = queries.absence_forecast(spark, tables_dir).collect()
    assert fc and all(r.expected_absent == r.booked + r.late_bookings for r in fc)
    assert all(r.day > queries.AS_OF for r in fc)
    cl = queries.leave_pattern_clusters(spark, tables_dir).collect()
    assert cl and len({r.emp_id for r in cl}) == len(cl)
    assert all(0 <= r.cluster < 4 and r.distance >= 0 for r in cl)
