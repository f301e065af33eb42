"""Reports of all days at once, against reports computed on one day after another."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_timestamp
from staffline.plans import daily, insights, leaves, reports, tenure
from staffline.sources.tables import Tables

D = dt.date


def _few(spark, data_root):
    """The odd tables, with their nulls and repeated rows, for a few employees."""
    t = Tables(spark, os.path.join(data_root, "odd"))
    few = F.col("emp_id").isNull() | (F.col("emp_id") % 11 == 0)
    return {name: spark.createDataFrame(getattr(t, name).where(few).collect(), getattr(t, name).schema)
            for name in ("tenure_history", "tenure_feed", "leave_register", "leave_feed", "quota_feed")} | {"holiday_feed": t.holiday_feed}


def test_reports_equal_single_days(spark, data_root):
    t, first, last = _few(spark, data_root), D(2024, 5, 28), D(2024, 6, 4)
    history, _ = tenure.versions(t["tenure_history"], t["tenure_feed"], tenure.feed_day())
    booked = leaves.versions(t["leave_register"], t["leave_feed"])
    # One holiday only becomes known within the period.
    holidays = daily.holidays_known(t["holiday_feed"]) | {D(2024, 9, 2): D(2024, 6, 2)}
    found, _ = daily.kept_reports(history, booked, t["quota_feed"], holidays, first, last, upcoming_pct=1)
    kept = {}
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(days=i)
        landed = utc_day_of_timestamp("file_time") <= F.lit(day)
        known = spark.createDataFrame([("x", h) for h, since in holidays.items() if since <= day], "reason string, date date")
        role = tenure.replay(t["tenure_history"], t["tenure_feed"].where(landed), tenure.feed_day())
        leave = leaves.apply(t["leave_register"], t["leave_feed"].where(landed))
        for row in tenure.active_headcount(role).collect():
            kept["headcount", row.designation] = row.active_count, day
        for row in reports.excessive_upcoming_leave(spark, leave, known, day, 1).collect():
            kept["upcoming_leave", str(row.emp_id)] = row.upcoming_leaves, day
        if day.day == 1:
            kept = {key: value for key, value in kept.items() if key[0] != "quota_usage"}
            for row in reports.quota_usage(reports.quota_rows(t["quota_feed"].where(landed)), leave, day, 80).collect():
                kept["quota_usage", str(row.emp_id)] = row.total_leaves_taken, day
    rows = found.collect()
    assert {(r.report, r.item): (r.value, r.last_fresh) for r in rows} == kept and len(rows) == len(kept)
    assert {report for report, _ in kept} >= {"headcount", "upcoming_leave"}


def test_absence_rates_equal_a_count_by_person_and_day(spark, data_root):
    t, first, last = _few(spark, data_root), D(2024, 2, 26), D(2024, 3, 8)
    history = tenure.replay(t["tenure_history"], t["tenure_feed"], tenure.feed_day())
    leave = leaves.apply(t["leave_register"], t["leave_feed"])
    holidays = daily.holidays_known(t["holiday_feed"]) | {D(2024, 3, 5): D(2024, 1, 1)}
    found = daily.absence_rates(history, leave, holidays, first, last).collect()
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    off = {(r.emp_id, r.date) for r in leave.where("status = 'ACTIVE'").collect()}
    staff, absent = Counter(), Counter()
    for row in insights.roles_on(history, [day for day in days if day.weekday() < 5 and day not in holidays]).collect():
        key = row.day.replace(day=1), row.designation
        staff[key] += 1
        absent[key] += (row.emp_id, row.day) in off
    assert {(r.month, r.designation): (r.staff_days, r.absent_days) for r in found} == {key: (n, absent[key]) for key, n in staff.items()}
    assert len(found) == len(staff) > 4 and all(r.absence_rate == r.absent_days / r.staff_days for r in found)
