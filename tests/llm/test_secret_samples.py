"""Random strings are found in a corpus that also holds encoded data."""

import random
import string

from staffline.llm import secret_scan

NAMES = "request response channel session account message handler manager service factory".split()


def test_encoded_data_does_not_hide_random_strings(spark):
    # Keys and encoded data here are made up for the test.
    draw = random.Random(3)
    signs = string.ascii_letters + string.digits
    made_up = lambda size: "".join(draw.choice(signs) for _ in range(size))
    rows = [(i, " ".join(f"{draw.choice(NAMES)}_{draw.choice(NAMES)}_{draw.choice(NAMES)}" for _ in range(20))
             + (f" {made_up(800)}" if i % 5 == 0 else "")) for i in range(200)]
    rows += [(1000 + i, f"the value {made_up(32)} opens it") for i in range(100)]
    found = secret_scan.secret_report(spark.createDataFrame(rows, "doc_id long, text string"), text="text").collect()
    assert sum(r.spans.startswith("random:10:") for r in found if r.doc_id >= 1000) >= 95
    assert not any(r.spans for r in found if r.doc_id < 1000 and r.doc_id % 5)


def test_a_key_is_replaced_whole_if_a_pattern_only_fits_its_middle(spark):
    # The keys are made up for the test.
    draw = random.Random(8)
    part = lambda signs, size: "".join(draw.choice(signs) for _ in range(size))
    signs = string.ascii_letters + string.digits
    keys = [part(signs, 20) + "Z" + part("0123456789abcdef", 24) + "Q" + part(signs, 18) for _ in range(40)]
    rows = [(i, f"use {key} now") for i, key in enumerate(keys)]
    rows += [(100 + i, " ".join(f"{draw.choice(NAMES)}_{draw.choice(NAMES)}" for _ in range(20))) for i in range(100)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = secret_scan.train(secret_scan.labelled_samples(texts))
    clean = {r.doc_id: r.text for r in secret_scan.redact(texts, model).collect()}
    assert sum(clean[i] == "use [secret] now" for i in range(40)) >= 38
    assert all(clean[i] == text for i, text in rows if i >= 100)
