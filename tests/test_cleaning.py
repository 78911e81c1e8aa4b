import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelflow.functions.cleaning import (
    id_text,
    lenient_int,
    lenient_number,
    null_if_sentinel,
    parse_instant,
    utc_day,
    utc_month,
    utc_year,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def values(spark, expr, inputs, schema="v string"):
    df = spark.createDataFrame([(v,) for v in inputs], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int_reads_numbers_and_nothing_else(spark, ansi):
    assert values(spark, lenient_int, ["17.0", "", "seventeen", "3.75"]) == [17, None, None, 3]


def test_lenient_int_edge_cases(spark, ansi):
    got = values(spark, lenient_int, ["-2.9", " 7 ", "+5", "007", ".5", "5.", ".", "2147483647.9", "0.99999999999999999999"])
    assert got == [-2, 7, 5, 7, 0, 5, 0, 2147483647, 0]
    bad = ["2147483648", "1e2", "1d", "0x10", "1,000", "1.2.3", "NaN", "-", "n/a", "#N/A", "tt0007", " ", None, "1 "]
    assert values(spark, lenient_int, bad) == [None] * len(bad)


def test_lenient_int_matches_legacy_cast(spark):
    # Spark's non-ANSI string-to-int cast is the behaviour the staging jobs were built on.
    samples = ["12", " 12", "12 ", "\t12\n", "+0", "-0.", "00012.500", "99999999999", "1 2", "", "abc", "-.7", "3.1e1"]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(v,) for v in samples], "v string")
        rows = df.select(lenient_int(F.col("v")).alias("ours"), F.col("v").cast("int").alias("legacy")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [r.ours for r in rows] == [r.legacy for r in rows]


def test_sentinels(spark, ansi):
    assert values(spark, null_if_sentinel, ["Heat (1995)", " ", "Up", ""]) == ["Heat (1995)", None, "Up", None]
    assert values(spark, null_if_sentinel, ["null", None, "NULL", "  ", " a "]) == [None, None, "NULL", "  ", " a "]
    assert values(spark, null_if_sentinel, [7], "v int") == ["7"]


def test_float_cleaning(spark, ansi):
    got = values(spark, lambda c: lenient_number(c, "float"), ["1e2", ".5", "NaN", "1,000"])
    assert got[0] == 100.0 and got[1] == 0.5 and got[2] != got[2] and got[3] is None


def test_id_text(spark, ansi):
    assert values(spark, id_text, [7, None, 12345678901], "v bigint") == ["7", None, "12345678901"]


def test_parse_instant(spark, ansi):
    utc = dt.timezone.utc
    inputs = [
        "1445714994", " 1445714994 ", "1445714994.5", "1.4457149945e9", "-1",
        "2015-10-24 19:29:54", "2015-10-24", "2015-10-24T19:29:54Z", "2015-10-24T21:29:54+02:00",
        "0000-00-00", "1.2.3", "unknown", "", "null", None,
    ]
    df = spark.createDataFrame([(v,) for v in inputs], "v string")
    got = [r[0] for r in df.select(F.unix_micros(parse_instant(F.col("v")))).collect()]
    expect = [
        dt.datetime(2015, 10, 24, 19, 29, 54, tzinfo=utc),
        dt.datetime(2015, 10, 24, 19, 29, 54, tzinfo=utc),
        dt.datetime(2015, 10, 24, 19, 29, 54, 500000, tzinfo=utc),
        dt.datetime(2015, 10, 24, 19, 29, 54, 500000, tzinfo=utc),
        dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=utc),
        dt.datetime(2015, 10, 24, 19, 29, 54, tzinfo=utc),
        dt.datetime(2015, 10, 24, tzinfo=utc),
        dt.datetime(2015, 10, 24, 19, 29, 54, tzinfo=utc),
        dt.datetime(2015, 10, 24, 19, 29, 54, tzinfo=utc),
    ]
    epoch = dt.datetime(1970, 1, 1, tzinfo=utc)
    assert got[: len(expect)] == [int((e - epoch).total_seconds() * 1_000_000) for e in expect]
    assert got[len(expect):] == [None] * (len(inputs) - len(expect))


def test_parse_instant_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = values(spark, lambda c: F.unix_seconds(parse_instant(c)), ["2015-10-24 19:29:54", "1445714994"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1445714994, 1445714994]


def test_calendar_in_utc(spark):
    df = spark.createDataFrame([(1445714994,), (-1,), (None,)], "v bigint")
    rows = df.select(utc_day("v"), utc_month("v"), utc_year("v")).collect()
    assert rows[0] == (dt.date(2015, 10, 24), dt.date(2015, 10, 1), 2015)
    assert rows[1] == (dt.date(1969, 12, 31), dt.date(1969, 12, 1), 1969)
    assert rows[2] == (None, None, None)
