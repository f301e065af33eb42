"""Top-1-per-group, the one window shape the jobs need.

``row_number() == 1`` over a partition is planned by Catalyst as a
``WindowGroupLimit`` before the shuffle, so each task drops losers early and
the sort after the exchange only sees candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_rank"


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``.  NULL keys form their own group.

    ``order`` must be total on the rows that matter, otherwise the winner is
    arbitrary; callers end it with the remaining columns as tie-breaks.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
