"""Column functions: time text, exact rounding and calendar units."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftlab.functions import ratios, times

# Made-up time texts covering accepted shapes and typical corruptions.
TIME_CASES = [
    ("2026-03-14T09:12:03-05:00", dt.datetime(2026, 3, 14, 14, 12, 3)),
    ("2026-03-14 09:12:03Z", dt.datetime(2026, 3, 14, 9, 12, 3)),
    ("2026-03-14T09:12:03.5Z", dt.datetime(2026, 3, 14, 9, 12, 3, 500000)),
    ("2026-03-14T09:12:03.123456789+05:30", dt.datetime(2026, 3, 14, 3, 42, 3, 123456)),
    ("2026-03-14T23:30:00-05:00", dt.datetime(2026, 3, 15, 4, 30)),
    ("1970-01-01T00:00:00Z", dt.datetime(1970, 1, 1)),
    ("2026-02-30T10:00:00Z", None),
    ("2026-13-01T25:61:00Z", None),
    ("2026-03-14T24:00:00Z", None),
    ("03/14/2026 09:12", None),
    ("2026-03-14T09:12:03", None),
    ("2026-03-14T09:12Z", None),
    (" 2026-03-14T09:12:03Z", None),
    ("unknown", None),
    ("", None),
    (None, None),
]


def test_parse_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = [r.ts for r in df.select(times.parse_time("t").alias("ts")).collect()]
    assert got == [want for _, want in TIME_CASES]


def test_unreadable_and_plausible(spark):
    df = spark.createDataFrame([("",), (None,), ("1970-01-01T00:00:00Z",), ("2026-03-01T00:00:00Z",)], "t string")
    rows = df.select(times.is_unreadable("t").alias("bad"), times.parse_plausible_time("t").alias("ok")).collect()
    assert [r.bad for r in rows] == [True, False, False, False]
    assert [r.ok for r in rows] == [None, None, None, dt.datetime(2026, 3, 1)]


def test_calendar_units_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-03-15T04:30:00Z",), ("2026-03-16T00:00:00Z",)], "t string")
        rows = df.select(times.utc_date(times.parse_time("t")).alias("d"),
                         F.date_format(times.utc_hour(times.parse_time("t")), "HH").alias("h"),
                         times.week_monday(times.utc_date(times.parse_time("t"))).alias("w")).collect()
        assert [r.d for r in rows] == [dt.date(2026, 3, 15), dt.date(2026, 3, 16)]
        assert [r.w for r in rows] == [dt.date(2026, 3, 9), dt.date(2026, 3, 16)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    hours = df.select(F.unix_micros(times.utc_hour(times.parse_time("t"))).alias("m")).collect()
    assert [r.m % 3_600_000_000 for r in hours] == [0, 0]


@pytest.mark.parametrize("n,d,dp,want", [
    (1, 8, 2, 0.13), (1, 200, 2, 0.01), (1, 3, 4, 0.3333), (2, 3, 4, 0.6667), (3001, 200, 2, 15.01),
    (1005, 1000, 2, 1.01), (5, 0, 2, None), (0, 7, 2, 0.0), (-3001, 200, 2, -15.01), (1, 2, 0, 1.0),
])
def test_rounded_ratio_is_half_up_from_exact(spark, n, d, dp, want):
    r = spark.range(1).select(ratios.rounded_ratio(F.lit(n), F.lit(d), dp).alias("r")).collect()[0]
    assert r.r == want


def test_money_ratio_rounds_cents(spark):
    df = spark.createDataFrame([(30.01, 2), (30.01, 3), (0.0, 5), (5.0, 0)], "a double, n long")
    got = [r.m for r in df.select(ratios.money_ratio(F.col("a").cast("decimal(18,2)"), "n").alias("m")).collect()]
    assert got == [15.01, 10.0, 0.0, None]


def test_percent(spark):
    r = spark.range(1).select(ratios.percent(F.lit(1069), F.lit(5989)).alias("p")).collect()[0]
    assert r.p == 17.85


def test_plausibility_cutoff_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("1999-12-31T23:30:00Z",), ("2000-01-01T00:00:00Z",)], "t string")
        got = [r.ok is not None for r in df.select(times.parse_plausible_time("t").alias("ok")).collect()]
        assert got == [False, True]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_jobs_do_not_depend_on_session_zone(spark, data_root):
    from liftlab.plans import jobs
    from tests.compare import assert_same_rows, rows_of
    d = f"{data_root}/odd"
    names = ("daily_experiment_results", "late_arrivals", "effect_consistency", "weekly_cohort_lift")
    utc = {n: rows_of(getattr(jobs, n)(spark, d)) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for n in names:
            assert_same_rows(rows_of(getattr(jobs, n)(spark, d)), utc[n], n)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
