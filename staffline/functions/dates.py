"""Date and time expressions that do not depend on the session time zone.

Every day boundary in the workforce data is a UTC day.  Spark's ``to_date``
on a timestamp uses the session zone, so these helpers go through epoch
seconds instead; the results are the same whatever the session is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A leave date must be written exactly as four, two and two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_of_seconds(seconds: Column | str) -> Column:
    """Calendar day (UTC) of a Unix-seconds value; NULL stays NULL."""
    s = _col(seconds)
    return F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))


def utc_day_of_timestamp(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp instant."""
    return utc_day_of_seconds(F.unix_seconds(_col(ts)))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_midnight(day: Column | str | dt.date) -> Column:
    """Timestamp instant of 00:00 UTC on a date."""
    d = F.lit(day) if isinstance(day, dt.date) else _col(day)
    return F.timestamp_seconds(F.unix_date(d).cast("long") * SECONDS_PER_DAY)


def iso_date_or_null(text: Column | str) -> Column:
    """Parse text written exactly as yyyy-MM-dd naming a real day, else NULL.

    '2024/03/05', '05-03-2024', '2024-02-30', '' and ' 2024-03-05' all give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_weekday(day: Column | str) -> Column:
    """Monday to Friday (``dayofweek`` is 1 for Sunday and 7 for Saturday)."""
    return F.dayofweek(_col(day)).between(2, 6)


def year_end(day: dt.date) -> dt.date:
    return dt.date(day.year, 12, 31)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO string for date parameters."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
