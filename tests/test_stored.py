"""Jobs that keep their tables between runs: a second run, with new input and without."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staffline import queries
from staffline.plans import reports, tenure
from staffline.sources import stored
from staffline.sources.tables import FEEDS, Tables

TABLES = [*FEEDS, "staff_master", "tenure_history", "leave_register"]
JOBS = ["staff_daily_load", "tenure_daily_load", "leave_daily_load", "quota_yearly_load", "holiday_yearly_load",
        "quota_usage_report_job"]


def rows(df):
    return Counter(map(repr, df.collect()))


@pytest.fixture(scope="module")
def growing(spark, data_root, tmp_path_factory):
    """A copy of the tables whose feeds first end in March, and a function that lands the other files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    whole = {name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in TABLES}
    early = F.col("file_time") < F.lit(dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
    for name, df in whole.items():
        (df.where(early) if name in FEEDS else df).write.parquet(f"{folder}/{name}.parquet")

    def land():
        for name in FEEDS:
            whole[name].where(~early).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder, land


def test_second_run_adds_only_what_is_new(spark, data_root, growing):
    folder, land = growing
    first = {job: rows(getattr(queries, job)(spark, folder)) for job in JOBS}
    again = {job: rows(getattr(queries, job)(spark, folder)) for job in JOBS}
    assert first == again
    land()
    for job in JOBS:
        grown = rows(getattr(queries, job)(spark, folder))
        assert grown == rows(getattr(queries, job)(spark, f"{data_root}/sf0.001")), job
    kept = f"{queries.kept_dir(spark, 'tenure_daily_load', folder)}/history"
    assert len(stored.snapshots(spark, kept)) == 2
    # The state of every day can still be read, of those of the first run and of later ones.
    t = Tables(spark, f"{data_root}/sf0.001")
    by_day = tenure.snapshots(t.tenure_history, t.tenure_feed)
    for day in (dt.date(2024, 2, 1), dt.date(2024, 5, 3)):
        then = by_day.agg(F.max(F.when(F.col("load_day") <= F.lit(day), F.col("load_day")))).first()[0]
        expected = by_day.where(F.col("load_day") == F.lit(then)).drop("load_day")
        assert rows(stored.as_of(spark, kept, day).select(expected.columns)) == rows(expected)


def test_report_keeps_items_that_are_no_longer_fresh(spark, tmp_path):
    def merge(last, fresh):
        return reports.refresh_report(last, fresh, "designation", "active_count")
    schema = "designation string, active_count long"
    stored.refresh(str(tmp_path), spark.createDataFrame([("Clerk", 2), (None, 1)], schema), merge)
    name, report = stored.refresh(str(tmp_path), spark.createDataFrame([(None, 4), ("Cook", 1)], schema), merge)
    assert name == "version=00000002"
    assert set(map(tuple, report.collect())) == {("Clerk", 2), (None, 4), ("Cook", 1)}
    _, report = stored.refresh(str(tmp_path), spark.createDataFrame([("Cook", 3)], schema))
    assert list(map(tuple, report.collect())) == [("Cook", 3)]


def test_empty_feed_gives_the_stored_table(spark, tmp_path):
    feed = spark.createDataFrame([], "emp_id long, year int, file_name string, file_time timestamp")
    assert stored.append_files(feed, f"{tmp_path}/a", ["year"]).count() == 0
    table = spark.createDataFrame([(1,)], "emp_id long")
    for _ in range(2):
        _, kept = stored.load_new_days(table, feed, f"{tmp_path}/b", lambda old, new: old.unionByName(new.select("emp_id")))
        assert kept.collect() == table.collect()


def test_later_files_of_a_loaded_day_are_applied_in_order(spark, tmp_path):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    def load(old, new):
        return old.unionByName(new.select("emp_id"))

    schema = "emp_id long, file_name string, file_time timestamp"
    landed, table = [], spark.createDataFrame([], "emp_id long")
    # A second file of the last day, a late file of an earlier day, and a new day.
    for number, (day, hour) in enumerate([(2, 6), (3, 6), (3, 8), (2, 9), (4, 6)]):
        landed.append((number, f"file {number}", at(day, hour)))
        for _ in range(2):
            name, kept = stored.load_new_days(table, spark.createDataFrame(landed, schema), f"{tmp_path}/late", load)
            assert sorted(r.emp_id for r in kept.collect()) == list(range(number + 1))
    assert name.endswith("day=2024-01-04") and len(stored.snapshots(spark, f"{tmp_path}/late")) == 5


def test_stored_snapshots_are_whole_and_sorted(spark, data_root, tmp_path):
    t = Tables(spark, f"{data_root}/sf0.001")
    versions, days = tenure.versions(t.tenure_history, t.tenure_feed, tenure.feed_day())
    versions.write.parquet(f"{tmp_path}/versions")
    found = tenure.sorted_snapshots(spark.read.parquet(f"{tmp_path}/versions"), days)
    # Only versions are shuffled: rows of single days come after the last exchange.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(filter(") < plan.index("RepartitionByExpression")
    assert rows(found) == rows(tenure.snapshots(t.tenure_history, t.tenure_feed))
    order = found.select(F.spark_partition_id().alias("part"), "load_day", "emp_id", "start_date", "end_date").collect()
    keys = [tuple((v is not None, v) for v in row) for row in order]
    assert all((a[0] != b[0]) or a <= b for a, b in zip(keys, keys[1:], strict=False))
