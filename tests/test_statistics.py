"""Statistical vectors and a full worked decision, through the real aggregations."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from liftlab.functions import stats
from liftlab.operators import inference
from tests.builders import catalog, outcome_rows

REL = 1e-9


def _decision(spark, arms, plan=("control", "treatment"), shares=(0.5, 0.5), mde=0.025, alpha=0.05, power=0.8):
    uf = outcome_rows(spark, {"e1": arms})
    cat = catalog(spark, [("e1", list(plan), list(shares), mde, alpha, power)])
    return inference.decision(inference.arm_counts(uf), cat).collect()[0]


def test_clear_lift_is_significant(spark):
    r = _decision(spark, {"control": (100, 1000), "treatment": (140, 1000)})
    assert r.absolute_lift > 0 and r.significant
    assert r.z_score == pytest.approx(2.752409412816, rel=REL)
    assert r.p_value == pytest.approx(0.005915851074, rel=1e-9)
    assert r.ci_low == pytest.approx(0.011569863877, rel=1e-9)
    assert r.ci_high == pytest.approx(0.068430136123, rel=1e-9)


def test_equal_rates_give_zero_z(spark):
    r = _decision(spark, {"control": (100, 1000), "treatment": (100, 1000)})
    assert r.z_score == 0.0 and r.p_value == 1.0 and not r.significant
    assert r.ci_high == pytest.approx(0.026296159415, rel=1e-9)
    assert r.ci_low == pytest.approx(-0.026296159415, rel=1e-9)


def test_empty_arm_gives_null_statistics(spark):
    r = _decision(spark, {"control": (0, 0), "treatment": (10, 100)})
    assert r.status == "missing_arm"
    assert r.z_score is None and r.p_value is None and r.srm_chi_square is None
    assert not r.significant and not r.srm_passed and not r.adequately_powered
    assert r.recommendation == inference.HOLD


def test_zero_control_conversions(spark):
    r = _decision(spark, {"control": (0, 100), "treatment": (5, 100)})
    assert r.z_score == pytest.approx(2.264554068289, rel=REL)
    assert r.p_value == pytest.approx(0.023540058261, rel=1e-9)
    assert r.relative_lift == 0.0
    assert r.required_users_per_variant is None and r.recommendation == inference.HOLD


def test_no_conversions_anywhere(spark):
    r = _decision(spark, {"control": (0, 100), "treatment": (0, 100)})
    assert r.z_score == 0.0 and r.p_value == 1.0 and r.ci_low == 0.0 and r.ci_high == 0.0


def test_sample_ratio(spark):
    uf = outcome_rows(spark, {"bal": {"control": (0, 5000), "treatment": (0, 5000)},
                              "imb": {"control": (0, 4000), "treatment": (0, 6000)}})
    cat = catalog(spark, [(e, ["control", "treatment"], [0.5, 0.5], 0.025, 0.05, 0.8) for e in ("bal", "imb")])
    rows = {r.experiment_id: r for r in inference.sample_ratio_mismatch(inference.arm_counts(uf), cat).collect()}
    assert rows["bal"].chi_square == 0.0 and rows["bal"].p_value == 1.0 and rows["bal"].passed
    assert rows["imb"].chi_square == pytest.approx(400.0, rel=REL)
    assert rows["imb"].p_value == pytest.approx(5.507248e-89, rel=1e-6)
    assert not rows["imb"].passed


def test_sample_size_from_baseline(spark):
    df = spark.range(1).select(stats.required_sample_size(F.lit(0.18), F.lit(0.025), F.lit(0.05), F.lit(0.8)).alias("n"))
    assert df.collect()[0].n == 3904


def test_worked_example_decision(spark):
    """A worked example: 1069 of 5989 against 1321 of 6011 ships."""
    r = _decision(spark, {"control": (1069, 5989), "treatment": (1321, 6011)})
    assert r.absolute_lift == pytest.approx(0.04126986093481036, rel=1e-12)
    assert r.relative_lift == pytest.approx(0.2312115969490919, rel=1e-12)
    assert r.z_score == pytest.approx(5.659961860274877, rel=1e-12)
    assert r.p_value == pytest.approx(1.5140664018031848e-08, rel=1e-10)
    assert r.ci_low == pytest.approx(0.02699956622278757, rel=1e-12)
    assert r.ci_high == pytest.approx(0.05554015564683315, rel=1e-12)
    assert r.srm_chi_square == pytest.approx(0.04033333333333333, rel=1e-12)
    assert r.srm_p_value == pytest.approx(0.8408302496157976, rel=1e-10)
    assert r.required_users_per_variant == 3880
    assert r.significant and r.srm_passed and r.adequately_powered
    assert r.recommendation == inference.SHIP


def test_swapping_arms_negates_z(spark):
    a = _decision(spark, {"control": (100, 1000), "treatment": (140, 1000)})
    b = _decision(spark, {"control": (140, 1000), "treatment": (100, 1000)})
    assert b.z_score == pytest.approx(-a.z_score, rel=REL)
    assert b.p_value == pytest.approx(a.p_value, rel=REL)


def test_second_experiment_does_not_affect_first(spark):
    one = _decision(spark, {"control": (100, 1000), "treatment": (140, 1000)})
    uf = outcome_rows(spark, {"e1": {"control": (100, 1000), "treatment": (140, 1000)},
                              "e2": {"control": (3, 10), "treatment": (0, 7)}})
    cat = catalog(spark, [(e, ["control", "treatment"], [0.5, 0.5], 0.025, 0.05, 0.8) for e in ("e1", "e2")])
    rows = {r.experiment_id: r for r in inference.decision(inference.arm_counts(uf), cat).collect()}
    assert rows["e1"].asDict() == one.asDict()


def test_erfc_matches_math(spark):
    xs = [0.0, 0.01, 0.3, 1.0, 1.9999, 2.0, 2.0001, 3.3, 5.0, 9.0, 20.0]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select("x", stats.erfc("x").alias("e")).collect()
    for r in got:
        assert r.e == pytest.approx(math.erfc(r.x), rel=1e-13, abs=0.0)


def test_normal_quantile_matches_statistics(spark):
    ps = [0.001, 0.01, 0.025, 0.3, 0.5, 0.8, 0.9, 0.975, 0.995, 0.9999]
    got = spark.createDataFrame([(p,) for p in ps], "p double").select("p", stats.normal_quantile("p").alias("q")).collect()
    for r in got:
        assert r.q == pytest.approx(statistics.NormalDist().inv_cdf(r.p), rel=1e-12, abs=1e-15)


def _chi2_sf(x: float, k: int) -> float:
    """Upper chi-square tail by direct numerical integration of the density."""
    if x == 0:
        return 1.0
    a = k / 2.0
    n = 200_000
    hi = x + 200.0
    h = (hi - x) / n
    total = 0.0
    for i in range(n + 1):
        t = x + i * h
        w = 1 if i in (0, n) else (4 if i % 2 else 2)
        total += w * math.exp((a - 1) * math.log(t) - t / 2 - a * math.log(2) - math.lgamma(a))
    return total * h / 3


@pytest.mark.parametrize("k", [1, 2, 3, 6, 9])
def test_chi_square_tail(spark, k):
    xs = [0.5, 3.0, 11.0]
    got = spark.createDataFrame([(x, k) for x in xs], "x double, k int").select(
        "x", stats.chi_square_sf("x", "k").alias("q")).collect()
    for r in got:
        assert r.q == pytest.approx(_chi2_sf(r.x, k), rel=1e-6)
