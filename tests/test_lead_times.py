"""Booking lead times against a plain loop over the same rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staffline import queries
from staffline.functions.dates import utc_day_of_timestamp
from staffline.plans.leaves import valid_rows
from staffline.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lead_times_equal_a_plain_loop(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    t = Tables(spark, folder)
    known = {(r.emp_id, r.date) for r in t.leave_register.collect()}
    spells = {}
    for r in queries.loaded_history(t).collect():
        spells.setdefault(r.emp_id, []).append(r)
    booked = {}
    for r in valid_rows(t.leave_feed).where("status = 'ACTIVE'").withColumn("day", utc_day_of_timestamp(F.col("file_time"))).collect():
        key = (r.emp_id, r.date)
        if key not in known:
            booked[key] = min(r.day, booked.get(key, r.day))
    counts = Counter()
    for (emp, date), day in booked.items():
        held = [s for s in spells.get(emp, []) if s.start_date and s.start_date <= day and (s.end_date is None or s.end_date > day)]
        best = min(held, key=lambda s: (s.salary is None, -(s.salary or 0), s.designation is None, s.designation or ""), default=None)
        counts[best.designation if best else None, (date - day).days] += 1
    want = {}
    for (role, lead), n in counts.items():
        same = [(d, m) for (other, d), m in counts.items() if other == role]
        want[role, lead] = (n, sum(m for d, m in same if d <= lead) / sum(m for _, m in same))
    got = queries.leave_booking_lead_times(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {(r.designation, r.lead_days): (r.bookings, r.share_within) for r in got} == want
