"""Strike states over time: late messages, restarts and pay at month ends."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

from staffline.plans import insights, messages, strikes
from staffline.streaming import messages as streams

D = dt.date
FIRST, LAST = D(2024, 1, 2), D(2024, 7, 1)
RECORDS = "partition int, offset long, timestamp timestamp, value binary"
LEDGER = "emp_id long, strike_count long, last_strike_date date, curr_salary int"
HISTORY = "emp_id long, designation string, start_date date, end_date date, salary int, status string"


def _records(spark, start, sent):
    # Made-up messages: sender and day.
    return spark.createDataFrame(
        [(0, start + i, dt.datetime.combine(day, dt.time(9)), json.dumps({"sender": who, "receiver": 99, "message": "BAD"}).encode())
         for i, (who, day) in enumerate(sent)], RECORDS)


def _tables(spark):
    ledger = spark.createDataFrame([(1, 9, D(2023, 12, 20), 500), (2, 0, D(2023, 12, 1), 800), (3, 2, D(2023, 12, 10), 700)], LEDGER)
    tenure = spark.createDataFrame(
        [(1, "Dev", D(2020, 1, 1), None, 1000, "ACTIVE"), (2, "QA", D(2020, 1, 1), None, 2001, "ACTIVE"),
         (3, "QA", D(2020, 1, 1), D(2024, 3, 10), 900, "INACTIVE"), (3, "Lead", D(2024, 3, 10), None, 1500, "ACTIVE"),
         (4, None, D(2020, 1, 1), None, None, "ACTIVE"), (None, "QA", D(2020, 1, 1), None, 1, "ACTIVE")], HISTORY)
    return ledger, tenure


def test_late_messages_change_the_states_from_their_own_day(spark):
    words = spark.createDataFrame([("marked", ["BAD"]), ("vocab", ["BAD"])], "list_name string, words array<string>")
    ledger, tenure = _tables(spark)
    landing, out = tempfile.mkdtemp() + "/log", tempfile.mkdtemp()
    landed = [[(2, D(2024, 1, 5)), (3, D(2024, 2, 1)), (2, D(2024, 4, 1))],
              # One message is weeks late and costs its sender the job before later ones; one is a copy.
              [(1, D(2024, 1, 3)), (2, D(2024, 1, 9)), (1, D(2024, 5, 5))]]
    everything = None
    for number, sent in enumerate(landed):
        records = _records(spark, 10 * number, sent)
        everything = records if everything is None else everything.unionByName(records)
        records.unionByName(records).write.mode("append").parquet(landing)
        for _ in range(2):
            streams.flag_stream(spark, landing + "*", words, f"{out}/stream")
            log = streams.kept_strike_states(spark, f"{out}/stream", ledger, tenure, FIRST, LAST, out)
        flagged = messages.flag(everything, messages.FlagWords(words))
        whole = strikes.state_log(strikes.daily_strikes(flagged, FIRST, LAST), ledger, tenure, FIRST)
        assert sorted(map(tuple, log.collect())) == sorted(map(tuple, whole.collect()))
    history = {r.employee_id: r for r in strikes.history_after(log, LAST).collect()}
    assert (history[1].status, history[1].strike_count, history[1].strike_date) == ("INACTIVE", 10, D(2024, 1, 3))
    assert history[2].strike_count == 3 and history[2].current_salary == Decimal("1458.73")
    assert spark.read.parquet(f"{out}/archive").count() == 6


def test_pay_at_month_ends(spark):
    ledger, tenure = _tables(spark)
    sent = [(1, D(2024, 2, 10), 1), (2, D(2024, 1, 31), 2), (2, D(2024, 3, 5), 1), (1, D(2024, 3, 1), 1)]
    flagged = spark.createDataFrame([(who, 99, "BAD", dt.datetime.combine(day, dt.time(5))) for who, day, n in sent for _ in range(n)],
                                    "sender_id long, receiver_id long, msg_text string, time_stamp timestamp")
    log = strikes.state_log(strikes.daily_strikes(flagged, FIRST, LAST), ledger, tenure, FIRST)
    ends = [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)]
    found = {(r.month_end.month, r.emp_id): (r.designation, r.salary, r.strike_count, r.pay)
             for r in strikes.payroll(log, insights.roles_on(tenure, ends), ends).collect()}
    assert found == {
        # Nine strikes from before; the tenth ends the employment.
        (1, 1): ("Dev", 1000, 9, Decimal("387.42")),
        # Messages of the last day of a month count from the next month on.
        (1, 2): ("QA", 2001, 0, Decimal("2001.00")), (2, 2): ("QA", 2001, 2, Decimal("1620.81")), (3, 2): ("QA", 2001, 3, Decimal("1458.73")),
        (1, 3): ("QA", 900, 2, Decimal("729.00")), (2, 3): ("QA", 900, 2, Decimal("729.00")), (3, 3): ("Lead", 1500, 2, Decimal("1215.00")),
        (1, 4): (None, None, 0, None), (2, 4): (None, None, 0, None), (3, 4): (None, None, 0, None)}
