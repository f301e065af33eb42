"""Column-level helpers built only from Spark's JVM-side functions."""

from staffline.functions.dates import (
    iso_date_or_null,
    is_weekday,
    utc_day_of_seconds,
    utc_day_of_timestamp,
    utc_hour_start,
    utc_midnight,
)
from staffline.functions.money import cut_salary, recover_salary, salary_ladder_columns
from staffline.functions.text import parse_id, tokens

__all__ = [
    "cut_salary",
    "iso_date_or_null",
    "is_weekday",
    "parse_id",
    "recover_salary",
    "salary_ladder_columns",
    "tokens",
    "utc_day_of_seconds",
    "utc_day_of_timestamp",
    "utc_hour_start",
    "utc_midnight",
]
