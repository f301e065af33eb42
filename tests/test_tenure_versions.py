"""Versions of the designation and salary history: how often they read their input, and odd rows."""

import datetime as dt

from staffline.plans import tenure
from staffline.sources.tables import Tables

HISTORY = "emp_id long, designation string, start_date date, end_date date, salary int, status string"
FEED = "emp_id long, designation string, start_date long, end_date long, salary int, file_time timestamp"


def _day(number):
    return dt.date(2024, 1, number)


def _seconds(number):
    return int(dt.datetime(2024, 1, number, tzinfo=dt.timezone.utc).timestamp())


def test_versions_read_each_table_once(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    versions, days = tenure.versions(t.tenure_history, t.tenure_feed, tenure.feed_day())
    assert versions._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2


def test_versions_of_odd_rows(spark):
    history = spark.createDataFrame([
        (1, "Cook", _day(1), None, 10, "ACTIVE"), (None, "Cook", _day(1), None, 10, "ACTIVE"),
        (2, "Cook", _day(1), None, 10, "ACTIVE"), (2, "Clerk", _day(1), None, 20, "ACTIVE")], HISTORY)
    times = [dt.datetime(2024, 1, number, 6, tzinfo=dt.timezone.utc) for number in (10, 11, 12)]
    feed = spark.createDataFrame([
        # The first batch of employee 1 has no start, so their open row gets its end from the next one.
        (1, "Chef", None, _seconds(9), 20, times[0]), (1, "Chef", _seconds(5), None, 30, times[1]), (1, "Chef", _seconds(5), None, 30, times[1]),
        (None, "Chef", _seconds(5), None, 30, times[0]), (3, "Chef", _seconds(5), None, None, times[2])], FEED)
    versions, days = tenure.versions(history, feed, tenure.feed_day())
    first, second, third = days
    assert sorted(map(tuple, versions.collect()), key=repr) == sorted([
        (1, "Cook", _day(1), None, 10, "INACTIVE", first, second), (1, "Cook", _day(1), _day(5), 10, "INACTIVE", second, None),
        (1, "Chef", None, _day(9), 20, "INACTIVE", first, None),
        (1, "Chef", _day(5), None, 30, "ACTIVE", second, None), (3, "Chef", _day(5), None, None, "ACTIVE", third, None),
        # Of two open rows with the same start, the better paid one stays; it is given after each batch.
        (2, "Clerk", _day(1), None, 20, "ACTIVE", first, second), (2, "Clerk", _day(1), None, 20, "ACTIVE", second, third),
        (2, "Clerk", _day(1), None, 20, "ACTIVE", third, None),
        (None, "Cook", _day(1), None, 10, "ACTIVE", None, None), (None, "Chef", _day(5), None, 30, "ACTIVE", first, None)], key=repr)
