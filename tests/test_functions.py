from datetime import datetime, timezone

from pyspark.sql import functions as F

from sectorscope.functions.casts import stringify
from sectorscope.functions.text import (
    email_domain,
    email_problem,
    is_blank,
    is_placeholder,
    tokens,
    us_keyword_country,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_tokens_unicode_and_underscore(spark):
    got = one_col(spark, ["  São Paulo,BRASIL ", "nation_10", "東京 / Tokyo", "", None], tokens)
    assert got == [["são", "paulo", "brasil"], ["nation_10"], ["東京", "tokyo"], [], None]


def test_email_domain_rules(spark):
    got = one_col(spark, [" A@CS.Uni.EDU. ", "not-an-email", "x@", "@@", "", None, "a@b@c.org"], email_domain)
    assert got == ["cs.uni.edu", None, None, None, None, None, "c.org"]


def test_email_problem_order(spark):
    got = one_col(spark, ["  ", "plain", "x@", "@host", "a@b@c", "ok@host", None], email_problem)
    assert got == ["empty", "no_at", "no_domain", "no_local_part", "several_at", None, None]


def test_us_keywords_whole_words(spark):
    values = ["usa!", "NYC area", "Atlanta / ATL", "causal", "usability lab", "houston", "U.S.A.",
              "Newark, New Jersey", "Santa Fe, NEW MEXICO", "ausa", "usaé", None]
    got = one_col(spark, values, us_keyword_country)
    us = "United States"
    assert got == [us, us, us, None, None, None, None, us, us, None, None, None]


def test_placeholders(spark):
    values = ["NA", "NA|NA", "|", "NA|NA|NA", "NA\n", "NA | NA", "", "na", "NAB", "NA\n\n", None]
    got = one_col(spark, values, is_placeholder)
    assert got == [True, True, True, True, True, False, False, False, False, False, None]


def test_blank_is_never_null(spark):
    got = one_col(spark, [None, "", "Nothing", "NOTHING", "  ", "N/A"], is_blank)
    assert got == [True, True, True, True, False, False]


def test_stringify_r_notation(spark):
    ts = datetime(2024, 3, 5, 7, 8, 9, tzinfo=timezone.utc)
    ts_micro = datetime(2024, 3, 5, 7, 8, 9, 120, tzinfo=timezone.utc)
    df = spark.createDataFrame(
        [(True, 10**12, ["a", 'b"q'], ts, 1.0), (False, -3, [], ts_micro, 0.1), (None, None, None, None, None)],
        "b boolean, n bigint, l array<string>, t timestamp, d double",
    )
    rows = [tuple(r) for r in stringify(df).collect()]
    assert rows[0] == ("TRUE", "1000000000000", 'c("a", "b\\"q")', "2024-03-05 07:08:09", "1")
    assert rows[1] == ("FALSE", "-3", "character(0)", "2024-03-05 07:08:09.000120", "0.1")
    assert rows[2] == (None, None, None, None, None)


def test_stringify_ignores_session_zone(spark):
    ts = datetime(2024, 12, 31, 23, 30, 0, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert stringify(df).first()[0] == "2024-12-31 23:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
