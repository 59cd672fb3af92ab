"""Property checks over generated inputs (evaluated in batches, one Spark job per property)."""

from __future__ import annotations

import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from liftlab.functions import ratios, stats


def _half_up(n: int, d: int, dp: int) -> float:
    q = Fraction(abs(n), d) * 10**dp
    r = math.floor(q + Fraction(1, 2))
    return math.copysign(r / 10**dp, n) if n else 0.0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**7), st.integers(0, 4)),
                min_size=50, max_size=200))
def test_rounded_ratio_matches_fractions(spark, cases):
    df = spark.createDataFrame(cases, "n long, d long, dp int")
    got = df.select("n", "d", "dp", *[ratios.rounded_ratio("n", "d", k).alias(f"r{k}") for k in range(5)]).collect()
    for r in got:
        assert getattr(r, f"r{r.dp}") == _half_up(r.n, r.d, r.dp)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10**6), st.integers(1, 10**6), st.floats(0, 1), st.floats(0, 1)),
                min_size=20, max_size=100))
def test_swapping_arms_negates_z(spark, cases):
    rows = [(nc, int(fc * nc), nt, int(ft * nt)) for nc, nt, fc, ft in cases]
    df = spark.createDataFrame(rows, "nc long, xc long, nt long, xt long")
    a = stats.two_proportion(F.col("nc"), F.col("xc"), F.col("nt"), F.col("xt"))
    b = stats.two_proportion(F.col("nt"), F.col("xt"), F.col("nc"), F.col("xc"))
    for r in df.select(a["z_score"].alias("za"), b["z_score"].alias("zb"),
                       a["p_value"].alias("pa"), b["p_value"].alias("pb")).collect():
        assert math.isclose(r.za, -r.zb, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(r.pa, r.pb, rel_tol=1e-12, abs_tol=1e-300)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(0, 26, allow_nan=False), min_size=50, max_size=200))
def test_erfc_relative_error(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for r in df.select("x", stats.erfc("x").alias("e")).collect():
        want = math.erfc(r.x)
        assert math.isclose(r.e, want, rel_tol=1e-12, abs_tol=1e-300)
