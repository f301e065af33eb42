"""Estimating and sampling queries checked against exact answers within their allowed error."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staffline import queries
from staffline.functions.dates import utc_day_of_timestamp
from staffline.plans import messages
from staffline.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_senders_within_five_percent(spark, tables_dir):
    got = {r.day: r.approx_senders for r in queries.approx_distinct_senders_daily(spark, tables_dir).collect()}
    decoded = queries.decoded(Tables(spark, tables_dir)).where(F.col("sender_id").isNotNull())
    exact = {r.day: r.n for r in decoded.groupBy(utc_day_of_timestamp("time_stamp").alias("day"))
             .agg(F.countDistinct("sender_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _exact_quantile(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_message_length_quantiles_within_five_percent(spark, tables_dir):
    got = queries.approx_message_length_quantiles(spark, tables_dir).first()
    lengths = [len(r.msg_text) for r in queries.decoded(Tables(spark, tables_dir))
               .where(F.col("msg_text").isNotNull()).select("msg_text").collect()]
    for q, est in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        exact = _exact_quantile(lengths, q)
        assert abs(est - exact) <= 0.05 * exact


def test_salary_quartiles_within_two_percent(spark, tables_dir):
    got = {r.designation: r for r in queries.approx_salary_quantiles(spark, tables_dir).collect()}
    hist = queries.loaded_history(Tables(spark, tables_dir))
    rows = hist.where((F.col("status") == "ACTIVE") & F.col("salary").isNotNull()).select("designation", "salary")
    by = {}
    for r in rows.collect():
        by.setdefault(r.designation, []).append(r.salary)
    assert set(got) == set(by)
    for d, values in by.items():
        for q, est in ((0.25, got[d].p25), (0.5, got[d].p50), (0.75, got[d].p75)):
            exact = _exact_quantile(values, q)
            assert abs(est - exact) <= 0.02 * abs(exact)


def test_heavy_hitters_cover_frequent_words(spark, tables_dir):
    got = {r.word: r.approx_messages for r in queries.approx_flagged_word_heavy_hitters(spark, tables_dir).collect()}
    exact = {r.word: r.messages for r in queries.flagged_word_hits(spark, tables_dir).collect()}
    n = queries.flag_messages(spark, tables_dir).count()
    assert all(w in got for w, c in exact.items() if c >= 0.012 * n)
    assert all(exact.get(w, 0) >= 0.008 * n for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.02 * exact[w] for w in got)


def test_review_sample_is_seeded_subset(spark, tables_dir):
    sample = queries.flagged_review_sample(spark, tables_dir)
    first = Counter(map(tuple, sample.collect()))
    again = Counter(map(tuple, queries.flagged_review_sample(spark, tables_dir).collect()))
    assert first == again
    whole = Counter(map(tuple, queries.flag_messages(spark, tables_dir).collect()))
    assert not first - whole
    n = sum(whole.values())
    k = sum(first.values())
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n)


def test_word_join_path_equals_inline_path(spark, tables_dir):
    t = Tables(spark, tables_dir)
    inline = messages.flag(t.message_log, messages.FlagWords(t.word_lists))
    joined = messages.flag(t.message_log, messages.FlagWords(t.word_lists, inline_limit=0))
    assert Counter(map(tuple, inline.collect())) == Counter(map(tuple, joined.collect()))


def test_word_hits_join_path_equals_inline_path(spark, tables_dir):
    t = Tables(spark, tables_dir)
    decoded = messages.attributable(messages.decode(t.message_log))
    inline = messages.FlagWords(t.word_lists).record_hits(decoded)
    joined = messages.FlagWords(t.word_lists, inline_limit=0).record_hits(decoded)
    assert Counter(map(tuple, inline.collect())) == Counter(map(tuple, joined.collect()))
