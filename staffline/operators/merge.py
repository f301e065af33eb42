"""Table mutations as functions returning the next state of a table.

Stored tables are Parquet snapshots, which cannot be updated in place, so an
UPDATE, MERGE or DELETE becomes a DataFrame that the caller writes to a new
snapshot.  All joins here are equi-joins on the table keys, so Spark plans a
sort-merge join (or a broadcast one when AQE sees a small side) and never a
nested loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IN_SOURCE = "__in_source"
_IN_TARGET = "__in_target"


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append the ``source`` rows whose key is not in ``target``; stored rows stay."""
    fresh = source.join(target.select(*keys), on=list(keys), how="left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           when_matched: Column | None = None, null_safe: bool = False) -> DataFrame:
    """Update matched rows from ``source`` (a NULL in the source does overwrite), insert the rest.

    ``source`` must hold at most one row per key.  ``when_matched``, written
    over ``t.<col>`` and ``s.<col>``, limits which matches take the new values.
    Rows of ``target`` are kept with their multiplicity.  With ``null_safe``
    a NULL key matches a NULL key (a NULL group of a report is one row).
    """
    values = [c for c in target.columns if c not in keys]
    t = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    s = source.select(*keys, *values).withColumn(_IN_SOURCE, F.lit(True)).alias("s")
    if null_safe:
        cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    else:
        cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, on=cond, how="full_outer")
    matched = F.col(f"t.{_IN_TARGET}").isNotNull() & F.col(f"s.{_IN_SOURCE}").isNotNull()
    take_source = F.col(f"t.{_IN_TARGET}").isNull() | (
        matched & (F.coalesce(when_matched, F.lit(False)) if when_matched is not None else F.lit(True))
    )
    out = []
    for c in target.columns:
        out.append(F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return joined.select(*out)


def merge_changed(target: DataFrame, source: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Report refresh: take the source value where it differs, insert new keys, never delete.

    Stored rows missing from ``source`` keep their old value, which is how the
    daily reports keep stale rows.  Keys and values compare NULL-safely, so a
    NULL group is one row and a NULL value can be replaced too.
    """
    cond = ~F.col(f"t.{value}").eqNullSafe(F.col(f"s.{value}"))
    return upsert(target, source, keys, when_matched=cond, null_safe=True)


def merge_additive(target: DataFrame, delta: DataFrame, keys: Sequence[str],
                   counter: str, delta_counter: str,
                   assignments: Mapping[str, Column] | None = None,
                   inserts: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``delta_counter`` to the stored ``counter`` or insert a new row.

    ``assignments`` give other columns of matched rows (over ``t.`` and ``d.``);
    ``inserts`` give the columns of new rows (over ``d.``).  Unmatched stored
    rows are unchanged.
    """
    assignments = dict(assignments or {})
    inserts = dict(inserts or {})
    t = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    d = delta.withColumn(_IN_SOURCE, F.lit(True)).alias("d")
    cond = [F.col(f"t.{k}") == F.col(f"d.{k}") for k in keys]
    joined = t.join(d, on=cond, how="full_outer")
    in_t = F.col(f"t.{_IN_TARGET}").isNotNull()
    in_d = F.col(f"d.{_IN_SOURCE}").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            expr = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"d.{c}"))
        elif c == counter:
            expr = (F.when(in_t & in_d, F.col(f"t.{c}") + F.col(f"d.{delta_counter}"))
                    .when(in_t, F.col(f"t.{c}"))
                    .otherwise(inserts.get(c, F.col(f"d.{delta_counter}"))))
        else:
            matched_value = assignments.get(c, F.col(f"t.{c}"))
            expr = (F.when(in_t & in_d, matched_value)
                    .when(in_t, F.col(f"t.{c}"))
                    .otherwise(inserts.get(c, F.lit(None))))
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Conditional UPDATE: every right-hand side sees the old row.

    An assignment to a column the table lacks adds it, NULL on rows not hit.
    """
    hit = F.coalesce(cond, F.lit(False))
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    extra = [F.when(hit, v).alias(k) for k, v in assignments.items() if k not in df.columns]
    return df.select(*cols, *extra)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """DELETE WHERE: rows where ``cond`` is true go; NULL keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))
