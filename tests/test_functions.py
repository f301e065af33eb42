import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from staffline.functions import cut_salary, iso_date_or_null, parse_id, recover_salary, tokens, utc_day_of_seconds


def test_tokens_split_on_unicode_white_space(spark):
    texts = ["OK BAD", "OK\tBAD", "OK\u00a0BAD", "OK\u3000BAD", "OK\x1cBAD", " lead  double ", "BAD! bad,", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got[:5] == [["OK", "BAD"]] * 5
    assert got[5] == ["lead", "double"]
    assert got[6] == ["BAD!", "bad,"]
    assert got[7] is None
    assert got[8] == []


def test_parse_id_accepts_whole_integers_only(spark):
    texts = ["9900000017", " 42 ", "12.5", "EMP123", "", None, "99999999999999999999", "-7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_id("t")).collect()]
    assert got == [9900000017, 42, None, None, None, None, None, -7]


def test_iso_date_is_strict(spark):
    texts = ["2024-03-05", "2024/03/05", "05-03-2024", "2024-02-30", "", " 2024-03-05", "2024-2-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_date_or_null("t")).collect()]
    assert got == [dt.date(2024, 3, 5)] + [None] * 7


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1704047400,), (-1,), (None,)], "s long")
        got = [r[0] for r in df.select(utc_day_of_seconds("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 1704047400 is 2023-12-31 18:30 UTC, midnight in India.
    assert got == [dt.date(2023, 12, 31), dt.date(1969, 12, 31), None]


def test_salary_cuts_are_exact(spark):
    ladder = ["90000.00", "81000.00", "72900.00", "65610.00", "59049.00", "53144.10", "47829.69",
              "43046.72", "38742.05"]
    df = spark.createDataFrame([(100000, k) for k in range(1, 10)], "s int, k long")
    got = [r[0] for r in df.select(cut_salary("s", "k")).collect()]
    assert got == [Decimal(v) for v in ladder]
    df = spark.createDataFrame([(72900, 3), (5, 0), (None, 2), (123457, 40)], "s int, k long")
    got = [r[0] for r in df.select(recover_salary("s", "k")).collect()]
    expect_40 = (Decimal(123457) / Decimal("0.9") ** 40).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert got[:3] == [Decimal("100000.00"), Decimal("5.00"), None]
    assert abs(got[3] - expect_40) <= Decimal("0.01")


def test_cut_rounds_half_away_from_zero(spark):
    # 12345 * 0.9 = 11110.5; 101 * 0.81 = 81.81; 5 * 0.729 = 3.645 -> 3.65
    df = spark.createDataFrame([(12345, 1), (101, 2), (5, 3)], "s int, k long")
    got = [r[0] for r in df.select(cut_salary("s", "k")).collect()]
    assert got == [Decimal("11110.50"), Decimal("81.81"), Decimal("3.65")]
    assert df.select(F.lit(1)).count() == 3


def test_tokens_match_python_split_for_every_code_point(spark):
    chars = [chr(c) for c in range(1, 0x3100) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(f"A{c}B",) for c in chars], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    want = [f"A{c}B".split() for c in chars]
    assert got == want


def test_pay_cuts_equal_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Context, Decimal

    from staffline.functions.money import cut_salary
    pairs = [(s, k) for s in (1, 15, 99_995, 1_234_567, 2**31 - 1) for k in range(0, 201, 1)]
    exact = Context(prec=300, rounding=ROUND_HALF_UP)
    rows = spark.createDataFrame(pairs, "s int, k long").select("s", "k", cut_salary("s", "k").alias("cut")).collect()
    for s, k, cut in rows:
        assert cut == exact.quantize(exact.multiply(Decimal(s), exact.power(Decimal("0.9"), k)), Decimal("0.01")), (s, k)


def test_strict_decoding(spark):
    # Message payloads below are made up for the test.
    from staffline.plans.messages import decode
    values = [b"{'sender': '1', 'receiver': '2', 'message': 'x'}", b'{"sender": "1\\n", "receiver": "2", "message": "x"}',
              b'{"sender": "1", "receiver": "2", "message": "x"} tail', b' {"sender": " 1 ", "receiver": "2", "message": "x"} ']
    records = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                    "partition int, offset long, timestamp timestamp, value binary")
    found = {r.offset: (r.sender_id, r.msg_text) for r in decode(records).collect()}
    assert found == {0: (None, None), 1: (None, "x"), 2: (None, None), 3: (1, "x")}
