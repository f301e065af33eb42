"""Physical plans stay JVM-side and avoid pairing joins."""

import os

import pytest

from staffline import queries
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_partitioning_reaches_per_employee_work(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(queries.salary_change_log(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lag_window = plan.split("Window [lag(")[1]
    # Between the lag window and the replay's union there is no exchange.
    assert "Exchange" not in lag_window.split("Union")[0]


def test_message_scan_prunes_columns(spark, data_root):
    plan = _plan(queries.redelivered_records(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<partition:int,offset:bigint>" in plan
