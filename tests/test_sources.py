"""Sources and sinks keep values and types through a round trip."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.sources import files, ingest, sinks
from staffline.sources.tables import SCHEMAS


def test_feed_csv_is_typed_by_name(spark):
    landing = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(landing, "leave.csv")
    with open(path, "w") as fh:
        # Columns in another order than the schema, with a bad id.
        fh.write("status,date,emp_id\nACTIVE,2024-03-04,11\nCANCELLED,2024-03-05,x12\n")
    got = files.read_feed_csv(spark, path, SCHEMAS["leave_feed"]).orderBy("line_no").collect()
    assert [(r.emp_id, r.date, r.status, r.line_no) for r in got] == [
        (11, "2024-03-04", "ACTIVE", 1), (None, "2024-03-05", "CANCELLED", 2)]
    assert got[0].file_name.endswith("leave.csv") and got[0].file_time is not None


def test_csv_export_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "history")
    schema = SCHEMAS["tenure_history"]
    rows = [(1, "Dev", dt.date(2024, 1, 1), None, 10, "ACTIVE"), (2, None, dt.date(2023, 5, 6), dt.date(2024, 2, 1), None, "INACTIVE")]
    df = spark.createDataFrame(rows, schema)
    sinks.export_csv(df, out)
    back = sinks.read_csv_export(spark, out, schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_ingest_loads_each_file_once_and_archives_it(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    landing, archive = os.path.join(base, "landing"), os.path.join(base, "archive")
    os.makedirs(landing)
    for i in range(2):
        with open(os.path.join(landing, f"staff_{i}.csv"), "w") as fh:
            fh.write(f"name,emp_id,age\nP{i},{i},{30 + i}\n")
    seen = []

    def handle(batch, batch_id):
        seen.extend(tuple(r) for r in batch.select("emp_id", "name", "age").collect())

    columns = SCHEMAS["staff_master"]
    ingest.ingest_feed(spark, landing, columns, archive, os.path.join(base, "cp"), handle, files_per_batch=1)
    ingest.ingest_feed(spark, landing, columns, archive, os.path.join(base, "cp"), handle, files_per_batch=1)
    assert sorted(seen) == [(0, "P0", 30), (1, "P1", 31)]
    # Spark moves completed files aside in the background, so by now some or
    # all of them are archived, and only files that were loaded.
    archived = [f for _, _, fs in os.walk(archive) for f in fs if f.endswith(".csv")]
    assert archived and set(archived) <= {"staff_0.csv", "staff_1.csv"}


def test_each_file_is_read_by_its_own_header(spark):
    base = tempfile.mkdtemp(prefix="mixed-")
    os.makedirs(f"{base}/landing/staff_master/later")
    # Made-up names that need quoting.
    with open(f"{base}/landing/staff_master/a.csv", "w", newline="") as fh:
        fh.write('emp_id,name,age\n1," Ann, ""A""\r\nB ",30\n2,"",x\n')
    with open(f"{base}/landing/staff_master/later/b c.csv", "w", newline="") as fh:
        fh.write("note,age,name,emp_id\nn,41,Bo,3\nn,41,Bo,3\nn,5\n")
    open(f"{base}/landing/staff_master/empty.csv", "w").close()
    feeds = {"staff_master": SCHEMAS["staff_master"]}
    for _ in range(2):
        got = ingest.as_one(ingest.ingest_feeds(spark, f"{base}/landing", feeds, f"{base}/out"))
        assert sorted(map(repr, got.select("feed", "file_name", "emp_id", "name", "age").collect())) == sorted(
            repr(Row(feed="staff_master", file_name=f, emp_id=i, name=n, age=a)) for f, i, n, a in [
                ("a.csv", 1, ' Ann, "A"\r\nB ', 30), ("a.csv", 2, None, None), ("later/b c.csv", 3, "Bo", 41), ("later/b c.csv", 3, "Bo", 41),
                ("later/b c.csv", None, None, 5)])


def test_word_list_json(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="words-"), "words.json")
    with open(path, "w") as fh:
        json.dump(["BAD", "RARE", None, "OK"], fh)
    assert sorted(r.word for r in ingest.read_word_list(spark, path).collect()) == ["BAD", "OK", "RARE"]


def test_oldest_batch_from_listing(spark):
    base = tempfile.mkdtemp(prefix="listing-")
    for name, day in (("a.csv", 1), ("b.csv", 1), ("c.csv", 3)):
        p = os.path.join(base, name)
        with open(p, "w") as fh:
            fh.write("x\n1\n")
        t = dt.datetime(2024, 1, day, 6, tzinfo=dt.timezone.utc).timestamp()
        os.utime(p, (t, t))
    listing = files.listing(spark, base).withColumn("feed", F.lit("f")).withColumn("rows", F.lit(1))
    oldest = sorted(os.path.basename(r.file_name) for r in files.oldest_batch(listing).collect())
    assert oldest == ["a.csv", "b.csv"]
    latest = files.latest_file(listing).first()
    assert os.path.basename(latest.file_name) == "c.csv"


def test_write_once_never_deletes(spark):
    from staffline.sources import commits
    base = tempfile.mkdtemp(prefix="once-")
    df = spark.createDataFrame([(1,)], "x int")
    first = commits.write_once(df, f"{base}/unit")
    assert first == f"{base}/unit"
    # A committed unit is reused, not rewritten.
    again = commits.write_once(spark.createDataFrame([(2,)], "x int"), f"{base}/unit")
    assert again == first and [r.x for r in spark.read.parquet(again).collect()] == [1]
    # Remains of a failed attempt stay; the unit goes to a fresh sibling.
    os.makedirs(f"{base}/broken")
    with open(f"{base}/broken/part-0", "w") as fh:
        fh.write("partial")
    folder = commits.write_once(df, f"{base}/broken")
    assert folder.startswith(f"{base}/broken.attempt-") and os.path.exists(f"{base}/broken/part-0")
    assert commits.committed_folder(spark, f"{base}/broken") == folder


def test_csv_export_keeps_line_breaks_in_values(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "staff")
    schema = SCHEMAS["staff_master"]
    # Names below are made up for the test, one with a line break and a comma.
    df = spark.createDataFrame([(1, "Ann\nLee", 30), (2, "Bo, Jr", 41)], schema)
    folder = sinks.export_csv(df, out)
    back = spark.read.option("header", True).option("multiLine", True).schema(schema).csv(folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_line_numbers_span_splits(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="big-"), "leave.csv")
    with open(path, "w") as fh:
        fh.write("emp_id,date,status\n")
        for i in range(1, 20001):
            fh.write(f"{i},2024-03-04,ACTIVE\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = files.read_feed_csv(spark, path, SCHEMAS["leave_feed"]).select("emp_id", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 20000 and all(r.emp_id == r.line_no for r in got)


def test_text_snapshot_and_archive_round_trips(spark):
    base = tempfile.mkdtemp(prefix="sinks-")
    lines = spark.createDataFrame([("emp_id=1 year=2024 used=9 quota=10",), ("x y",)], "line string")
    folder = sinks.export_text(lines, f"{base}/alerts")
    assert sorted(r.value for r in spark.read.text(folder).collect()) == sorted(r.line for r in lines.collect())
    quotas = spark.createDataFrame([(1, 10, 2023), (1, 12, 2024), (2, 0, 2024)], "emp_id long, leave_quota int, year int")
    back = sinks.write_snapshot(quotas, f"{base}/quotas", partition_by=["year"])
    assert sorted(map(tuple, back.select(*quotas.columns).collect())) == sorted(map(tuple, quotas.collect()))
    assert sorted(n for n in os.listdir(f"{base}/quotas") if not n.startswith(".")) == ["_SUCCESS", "year=2023", "year=2024"]
    rows = spark.createDataFrame([(1, "2024-01-02"), (2, "2024-01-03")], "x int, date string")
    arch = sinks.write_archive(rows, f"{base}/archive/run=r1", ["date"])
    again = sinks.write_archive(rows, f"{base}/archive/run=r1", ["date"])
    assert arch == again
    stored = spark.read.schema("x int, date string, run string").parquet(f"{base}/archive")
    got = stored.select("x", "date", "run").collect()
    assert sorted(map(tuple, got)) == [(1, "2024-01-02", "r1"), (2, "2024-01-03", "r1")]


def test_feed_files_with_different_column_orders(spark, tmp_path):
    from pyspark.sql import types as T

    from staffline.sources.files import read_feed_csv
    (tmp_path / "a.csv").write_text("emp_id,name,age\n1,Ann,30\n")
    (tmp_path / "b.csv").write_text("age,emp_id,name\n41,2,Bob\n")
    schema = T.StructType.fromDDL("emp_id bigint, name string, age int")
    rows = read_feed_csv(spark, str(tmp_path), schema, with_file=False).collect()
    assert sorted(map(tuple, rows)) == [(1, "Ann", 30), (2, "Bob", 41)]


def test_csv_export_keeps_padding(spark, tmp_path):
    from staffline.sources import sinks
    df = spark.createDataFrame([(1, "  padded name ")], "emp_id long, name string")
    folder = sinks.export_csv(df, str(tmp_path / "export"))
    assert sinks.read_csv_export(spark, folder, df.schema).collect() == df.collect()


def test_lines_of_landed_files_stay_where_they_were_read(spark):
    rows = [(["id", "name"], "a", 0, "a", None), (["1", "Ada", None], "a", 1, "a", None),
            (["name", "id"], "b", 2, "b", None), (["Bo"], "b", 3, "b", None)]
    lines = spark.createDataFrame(rows, "cells array<string>, file string, line long, file_name string, file_time timestamp")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ingest.named(lines, T.StructType.fromDDL("id int, name string"))
        assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
        assert sorted(map(tuple, found.drop("file_time").collect()), key=str) == [(1, "Ada", "a"), (None, "Bo", "b")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
