"""Streams: micro-batches, a restart from the checkpoint and redelivered records."""

import datetime as dt
import json
import os
import tempfile

from staffline.plans import leaves, messages
from staffline.streaming import leaves as leave_streams
from staffline.streaming import messages as streams

SCHEMA = "partition int, offset long, timestamp timestamp, value binary"


def _record(p, o, sender, receiver, text, hour):
    # Message payloads below are made up for the test.
    body = json.dumps({"sender": sender, "receiver": receiver, "message": text}).encode()
    return (p, o, dt.datetime(2024, 1, 1, hour), body)


def test_flag_stream_restart_and_redelivery(spark):
    words = spark.createDataFrame([("marked", ["BAD"]), ("vocab", ["BAD", "OK"])],
                                  "list_name string, words array<string>")
    files = [
        [_record(0, 1, "1", "2", "OK BAD", 1), _record(1, 1, "3", "4", "OK", 1), _record(0, 1, "1", "2", "OK BAD", 1)],
        [_record(0, 2, "1", "5", "BAD", 2), _record(1, 2, "3", "3", "BAD", 2)],
        [_record(0, 1, "1", "2", "OK BAD", 1), _record(1, 3, "4", "1", "BAD BAD", 0), _record(0, 3, "x", "1", "BAD", 3)],
    ]
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i, rows in enumerate(files[:2]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    src = os.path.join(landing, "*")
    first = streams.flag_stream(spark, src, words, out, max_files_per_trigger=1).count()
    assert first == 2
    spark.createDataFrame(files[2], SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "f2"))
    final = streams.flag_stream(spark, src, words, out, max_files_per_trigger=1)
    every = spark.createDataFrame([r for f in files for r in f], SCHEMA)
    batch = messages.flag(every, messages.FlagWords(words), keep_key=True)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))
    assert final.count() == 3


def test_leave_stream_equals_batch_load(spark):
    register = spark.createDataFrame([(1, dt.date(2024, 3, 4), "ACTIVE"), (1, dt.date(2024, 3, 4), "ACTIVE")],
                                     "emp_id long, date date, status string")
    t1, t2 = dt.datetime(2024, 3, 1, 6), dt.datetime(2024, 3, 2, 6)
    schema = "emp_id long, date string, status string, file_name string, file_time timestamp, line_no int"
    day1 = [(1, "2024-03-04", "CANCELLED", "a", t1, 1), (2, "2024-03-05", "ACTIVE", "a", t1, 2)]
    day2 = [(2, "2024-03-05", "CANCELLED", "b", t2, 1), (2, "2024-03-05", "ACTIVE", "b", t2, 2),
            (3, "2024-13-01", "ACTIVE", "b", t2, 3)]
    landing = tempfile.mkdtemp(prefix="leave-landing-")
    out = tempfile.mkdtemp(prefix="leave-out-")
    # The second day's file lands first, and the first day's file is delivered twice.
    spark.createDataFrame(day2, schema).coalesce(1).write.parquet(os.path.join(landing, "d2"))
    streamed = leave_streams.upsert_stream(spark, os.path.join(landing, "*"), register, out, 1)
    for name in ("d1", "d1again"):
        spark.createDataFrame(day1, schema).coalesce(1).write.parquet(os.path.join(landing, name))
    streamed = leave_streams.upsert_stream(spark, os.path.join(landing, "*"), register, out, 1)
    whole = leaves.apply(register, spark.createDataFrame(day1 + day2, schema))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, whole.collect()))


def test_continuous_screen_processes_new_files(spark):
    import time

    words = spark.createDataFrame([("marked", ["BAD"]), ("vocab", ["BAD"])], "list_name string, words array<string>")
    landing = tempfile.mkdtemp(prefix="screen-")
    out = tempfile.mkdtemp(prefix="screen-out-")
    spark.createDataFrame([_record(0, 1, "1", "2", "BAD", 1)], SCHEMA).write.parquet(os.path.join(landing, "f0"))
    query = streams.start_flag_screen(spark, os.path.join(landing, "*"), words, out, every="1 second")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and streams.flagged_so_far(spark, out).count() < 1:
            time.sleep(1)
        spark.createDataFrame([_record(0, 2, "3", "2", "x BAD", 2)], SCHEMA).write.parquet(os.path.join(landing, "f1"))
        while time.time() < deadline and streams.flagged_so_far(spark, out).count() < 2:
            time.sleep(1)
    finally:
        query.stop()
    assert sorted(r.sender_id for r in streams.flagged_so_far(spark, out).collect()) == [1, 3]


def test_later_files_with_lower_offsets_are_passed_on(spark):
    files = [[5, 6], [1, 2], [2, 5, 3]]
    landing, out = tempfile.mkdtemp(prefix="order-"), tempfile.mkdtemp(prefix="order-out-")
    for i, offsets in enumerate(files):
        rows = [_record(0, o, "1", "2", f"made up {o}", 1) for o in offsets]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
        streams.dedup_stream(spark, os.path.join(landing, "*"), out, max_files_per_trigger=1)
    passed = streams.dedup_stream(spark, os.path.join(landing, "*"), out, max_files_per_trigger=1)
    assert sorted(r.offset for r in passed.collect()) == [1, 2, 3, 5, 6]


def test_named_streams_read_folders_of_part_files_and_resume(spark, data_root):
    from staffline import queries

    tables = tempfile.mkdtemp(prefix="tables-")
    small = os.path.join(data_root, "sf0.001")
    for name in ("message_log", "leave_feed", "leave_register"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    for _ in range(2):
        assert (queries.message_dedup_stream(spark, tables).count()
                == queries.message_decode(spark, small).count() > 0)
        assert queries.leave_upsert_stream(spark, tables).count() == queries.loaded_leaves(
            queries.Tables(spark, small)).count() > 0
