"""Jobs without reference SQL, checked against brute-force Python over collected rows."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from liftlab.functions import stats
from liftlab.functions.times import parse_plausible_time, parse_time, utc_date
from liftlab.operators import inference, model, resampling, sessions
from liftlab.operators.versions import first_receipts
from liftlab.plans import jobs
from liftlab.sources.tables import load_raw_tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    t = load_raw_tables(spark, f"{data_root}/odd")
    return t, model.user_funnel_of(t).cache()


def _nearest_rank(values: list[float], p: float) -> float:
    v = sorted(values)
    return v[max(0, math.ceil(p * len(v)) - 1)]


def test_ordered_session_funnel_matches_sequential_walk(odd):
    t, uf = odd
    timed = sessions.timed_first_receipts(t.funnel_events)
    got = {(r.experiment_id, r.variant, r.step): r.visits
           for r in sessions.ordered_session_funnel(uf, timed).collect()}
    by_session = defaultdict(list)
    for r in timed.collect():
        by_session[r.session_id].append(r)
    depth_by_user = defaultdict(lambda: defaultdict(int))
    for sid, evs in by_session.items():
        users = [e.user_id for e in evs if e.user_id is not None]
        if not users:
            continue
        t_prev, depth = None, 0
        for k, name in enumerate(sessions.ORDERED_STEPS, start=1):
            times = [e.ts for e in evs if e.event_name == name and (t_prev is None or e.ts > t_prev)]
            if not times:
                break
            t_prev, depth = min(times), k
        depth_by_user[min(users)][depth] += 1
    exact = defaultdict(int)
    groups = set()
    for r in uf.select("experiment_id", "variant", "user_id").collect():
        for depth, n in depth_by_user.get(r.user_id, {}).items():
            groups.add((r.experiment_id, r.variant))
            for step in range(0, depth + 1):
                exact[(r.experiment_id, r.variant, step)] += n
    want = {(e, v, s): exact.get((e, v, s), 0) for e, v in groups for s in range(5)}
    assert got == want


def test_covariate_balance_matches_pearson(odd):
    _, uf = odd
    got = {(r.experiment_id, r.covariate): r for r in inference.covariate_balance(uf).collect()}
    rows = uf.where(F.col("variant").isin("control", "treatment")).collect()
    for cov in inference.BALANCE_COVARIATES:
        table = defaultdict(lambda: defaultdict(int))
        for r in rows:
            table[r.experiment_id][(getattr(r, cov), r.variant)] += 1
        for exp, cells in table.items():
            levels = {lv for lv, _ in cells}
            nc = sum(n for (lv, v), n in cells.items() if v == "control")
            nt = sum(n for (lv, v), n in cells.items() if v == "treatment")
            g = got[(exp, cov)]
            assert g.levels == len(levels)
            if nc == 0 or nt == 0 or len(levels) < 2:
                assert g.chi_square is None
                continue
            chi = 0.0
            for lv in levels:
                r_tot = cells[(lv, "control")] + cells[(lv, "treatment")]
                for arm, n_arm in (("control", nc), ("treatment", nt)):
                    e = r_tot * n_arm / (nc + nt)
                    chi += (cells[(lv, arm)] - e) ** 2 / e
            assert g.chi_square == pytest.approx(chi, rel=1e-9)
            assert g.df == len(levels) - 1


def test_detectable_effect_is_smallest_grid_point(spark, odd):
    t, uf = odd
    counts = inference.arm_counts(uf)
    got = {r.experiment_id: r for r in inference.detectable_effect(counts, t.experiment_catalog).collect()}
    plans = {r.experiment_id: r for r in t.experiment_catalog.collect()}
    from statistics import NormalDist
    for c in counts.collect():
        g = got[c.experiment_id]
        n = min(c.control_users, c.treatment_users)
        if not c.control_users or not c.treatment_users:
            assert g.detectable_mde is None
            continue
        b = c.control_conversions / c.control_users
        if not 0 < b < 1:
            assert g.detectable_mde is None
            continue
        p = plans[c.experiment_id]
        za, zb = NormalDist().inv_cdf(1 - p.alpha / 2), NormalDist().inv_cdf(p.power)
        best = None
        for k in range(1, 10000):
            mde = k / 10000.0
            if mde >= 1 - b:
                break
            q = b + mde
            m = (b + q) / 2
            req = math.ceil((za * math.sqrt(2 * m * (1 - m)) + zb * math.sqrt(b * (1 - b) + q * (1 - q))) ** 2 / mde ** 2)
            if req <= n:
                best = mde
                break
        assert g.detectable_mde == (pytest.approx(best) if best is not None else None)


def test_assign_variants_matches_md5(spark, data_root):
    got = jobs.assign_variants(spark, f"{data_root}/odd").collect()
    assert len({r.user_id for r in got}) == len(got)
    for r in got[:500]:
        bucket = int(hashlib.md5(f"chk_progress_bar_v3:{r.user_id}".encode()).hexdigest()[:8], 16)
        assert r.bucket == bucket
        assert r.variant == ("control" if bucket < 0.5 * 2**32 else "treatment")


def test_bootstrap_is_deterministic_and_covers_observed(odd):
    _, uf = odd
    a = {r.experiment_id: r for r in resampling.bootstrap_lift_interval(uf, replicates=200).collect()}
    b = {r.experiment_id: r for r in resampling.bootstrap_lift_interval(uf.repartition(7), replicates=200).collect()}
    assert a == b
    for r in a.values():
        if r.control_users > 20 and r.treatment_users > 20:
            assert r.ci_low <= r.observed_diff <= r.ci_high


def test_poisson_weights_have_unit_mean(spark):
    df = spark.range(200_000).select(resampling.poisson_weight(
        F.pmod(F.xxhash64("id"), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))).alias("w"))
    r = df.agg(F.avg("w").alias("m"), F.var_samp("w").alias("v")).collect()[0]
    assert r.m == pytest.approx(1.0, abs=0.01) and r.v == pytest.approx(1.0, abs=0.02)


def test_session_funnel_counts_each_event_once(odd):
    t, _ = odd
    got = {r.session_id: r.events for r in sessions.session_funnel(t.funnel_events).collect()}
    per = defaultdict(set)
    for r in first_receipts(t.funnel_events).select("session_id", "event_id").collect():
        per[r.session_id].add(r.event_id)
    assert got == {s: len(ids) for s, ids in per.items()}


def test_normal_tail_helper(spark):
    r = spark.range(1).select(stats.normal_two_sided_p(F.lit(1.959963984540054)).alias("p")).collect()[0]
    assert r.p == pytest.approx(0.05, rel=1e-12)


def test_runtime_estimate_definitions(spark):
    from tests.builders import catalog, outcome_rows
    import datetime as dt
    uf = outcome_rows(spark, {"ok": {"control": (30, 100), "treatment": (35, 100)},
                              "zero": {"control": (0, 50), "treatment": (5, 50)}})
    uf = uf.withColumn("assigned_at", F.lit(dt.datetime(2026, 3, 2, 12, 0)))
    cat = catalog(spark, [(e, ["control", "treatment"], [0.5, 0.5], 0.05, 0.05, 0.8) for e in ("ok", "zero")])
    got = {r.experiment_id: r for r in
           inference.experiment_runtime_estimate(uf, cat).collect()}
    ok = got["ok"]
    req = inference.power_check(inference.arm_counts(uf), cat).where("experiment_id = 'ok'").collect()[0]
    assert ok.days_observed == 1 and ok.daily_pace == 100.0
    assert ok.remaining_users == max(0, req.required_users_per_variant - 100)
    assert ok.days_needed == math.ceil(ok.remaining_users / 100.0)
    zero = got["zero"]
    assert zero.remaining_users is None and zero.days_needed is None and zero.daily_pace == 50.0


def test_novelty_decay_matches_weighted_least_squares(odd):
    import numpy as np
    _, uf = odd
    got = {r.experiment_id: r for r in inference.novelty_decay_test(uf).collect()}
    by_exp: dict = defaultdict(list)
    for r in inference.weekly_cohort_lift(uf).where(F.col("absolute_lift").isNotNull()).collect():
        variance = (r.control_rate * (1 - r.control_rate) / r.control_users
                    + r.treatment_rate * (1 - r.treatment_rate) / r.treatment_users)
        if variance > 0:
            by_exp[r.experiment_id].append((r.cohort_week.toordinal() / 7, r.absolute_lift, 1 / variance))
    assert set(got) == set(by_exp)
    for e, pts in by_exp.items():
        x, y, w = np.array(pts).T
        assert got[e].cohorts == len(pts)
        if len(pts) >= 2:
            design = np.stack([np.ones_like(x), x - x.mean()], axis=1)
            covariance = np.linalg.inv(design.T @ (w[:, None] * design))
            assert got[e].slope_per_week == pytest.approx((covariance @ design.T @ (w * y))[1], rel=1e-6, abs=1e-12)
            assert got[e].slope_se == pytest.approx(math.sqrt(covariance[1, 1]), rel=1e-6)
        else:
            assert got[e].slope_per_week is None


def test_bucket_bootstrap_has_the_spread_of_the_mean(spark):
    """The made-up shoppers' bootstrap error must be near the textbook error of a difference of means."""
    uf = spark.range(20_000).selectExpr(
        "'e' AS experiment_id", "cast(id AS string) AS user_id", "if(id % 2 = 0, 'control', 'treatment') AS variant",
        "id % 10 < 3 AS purchased", "cast(id % 7 AS decimal(18,2)) AS revenue")
    row = resampling.revenue_bootstrap_interval(uf).first()
    assert row.bootstrap_se == pytest.approx(math.sqrt(2 * 4 / 10_000), rel=0.15)
