"""Reference SQL (DuckDB dialect) for the reports made before a launch and for visit paths.

Like those in duckdb_sql, these are independent statements of what the jobs
return, written for plainness: every event meets every assignment of its
shopper, and every order all earlier visits.
"""

from __future__ import annotations

from liftlab.plans.duckdb_sql import (_FIRST_RECEIPTS, _UF_CTE, _erfc, _pct, _plausible, _ts,
                                      SESSION_FUNNEL_SQL)

_TIMED = f"""timed AS (
  SELECT user_id, session_id, event_id, event_name, received_at, {_plausible('event_at')} AS ts FROM funnel_events)"""

_OBSERVED = f"""{_TIMED}, finish AS (SELECT max(ts) AS until FROM timed WHERE ts <= received_at),
rows AS (SELECT * FROM uf WHERE assigned_at >= TIMESTAMP '2000-01-01')"""


def _z_test(table: str, diff: str, error: str) -> str:
    """z_score and p_value of a difference over its standard error (0 without an error)."""
    return f"""zt AS (SELECT *, CASE WHEN {error} = 0 THEN 0.0 ELSE {diff} / {error} END AS z_score FROM {table}),
x AS (SELECT *, abs(z_score) / sqrt(2) AS x FROM zt)"""


CONVERSION_CURVE_SQL = f"""WITH {_UF_CTE}, {_OBSERVED},
b AS (SELECT experiment_id, variant, user_id, assigned_at,
        (SELECT min(ts) FROM timed t WHERE t.user_id = r.user_id AND event_name = 'purchase' AND ts >= assigned_at) AS bought_at
      FROM rows r),
d AS (SELECT *, CAST(range AS INTEGER) AS day, assigned_at + to_days(CAST(range AS INTEGER)) AS starts
      FROM b, range(0, 3000) WHERE assigned_at + to_days(CAST(range + 1 AS INTEGER)) <= (SELECT until FROM finish)),
g AS (SELECT experiment_id, variant, day, count(*) AS at_risk, count(*) FILTER (WHERE bought_at < starts + to_days(1)) AS buyers
      FROM d WHERE bought_at IS NULL OR bought_at >= starts GROUP BY ALL)
SELECT experiment_id, variant, day, at_risk, buyers,
  1 - (SELECT product(1 - h.buyers / h.at_risk) FROM g h WHERE h.experiment_id = g.experiment_id
       AND h.variant IS NOT DISTINCT FROM g.variant AND h.day <= g.day) AS converted_share
FROM g"""

WEEKLY_RETENTION_SQL = f"""WITH {_UF_CTE}, {_OBSERVED},
w AS (SELECT *, CAST(range AS INTEGER) AS week, assigned_at + to_days(CAST(7 * range AS INTEGER)) AS starts
      FROM rows, range(0, 400) WHERE assigned_at + to_days(CAST(7 * range + 7 AS INTEGER)) <= (SELECT until FROM finish)),
a AS (SELECT *, EXISTS (SELECT 1 FROM timed t WHERE t.user_id = w.user_id AND ts >= starts AND ts < starts + to_days(7)) AS back FROM w)
SELECT experiment_id, variant, week, count(*) AS observed, count(*) FILTER (WHERE back) AS active,
  count(*) FILTER (WHERE back) / count(*) AS active_share
FROM a GROUP BY experiment_id, variant, week"""


def _two_arm_test(prefix: str, nc: str, xc: str, nt: str, xt: str) -> str:
    """Pooled z of two rates as {prefix}z; null when an arm is empty."""
    pool = f"(({xc} + {xt}) / ({nc} + {nt}))"
    error = f"sqrt({pool} * (1 - {pool}) * (1 / {nc} + 1 / {nt}))"
    return (f"CASE WHEN {nc} = 0 OR {nt} = 0 THEN NULL WHEN {error} = 0 THEN 0.0 "
            f"ELSE ({xt} / {nt} - {xc} / {nc}) / {error} END AS {prefix}z")


EXPOSED_LIFT_SQL = f"""WITH {_UF_CTE}, {_TIMED},
s AS (SELECT unnest(['session_start', 'product_view', 'add_to_cart', 'begin_checkout']) AS stage),
e AS (SELECT experiment_id, variant, stage, user_id,
        (SELECT min(ts) FROM timed t WHERE t.user_id = uf.user_id AND event_name = stage AND ts >= assigned_at) AS exposed_at
      FROM uf, s WHERE variant IN ('control', 'treatment') AND assigned_at IS NOT NULL),
c AS (SELECT *, EXISTS (SELECT 1 FROM timed t WHERE t.user_id = e.user_id AND event_name = 'purchase' AND ts >= exposed_at) AS converts
      FROM e),
g AS (SELECT x.experiment_id, s.stage,
    count(*) FILTER (WHERE variant = 'control') AS nc, count(*) FILTER (WHERE variant = 'treatment') AS nt,
    count(exposed_at) FILTER (WHERE variant = 'control') AS control_exposed,
    count(*) FILTER (WHERE variant = 'control' AND converts) AS control_conversions,
    count(exposed_at) FILTER (WHERE variant = 'treatment') AS treatment_exposed,
    count(*) FILTER (WHERE variant = 'treatment' AND converts) AS treatment_conversions
  FROM (SELECT DISTINCT experiment_id FROM uf) x CROSS JOIN s
  LEFT JOIN c ON c.experiment_id = x.experiment_id AND c.stage = s.stage GROUP BY ALL),
z AS (SELECT *, CASE WHEN control_exposed > 0 AND treatment_exposed > 0 THEN control_conversions / control_exposed END AS pc,
    CASE WHEN control_exposed > 0 AND treatment_exposed > 0 THEN treatment_conversions / treatment_exposed END AS pt,
    {_two_arm_test('', 'control_exposed', 'control_conversions', 'treatment_exposed', 'treatment_conversions')},
    {_two_arm_test('reach_', 'nc', 'control_exposed', 'nt', 'treatment_exposed')} FROM g),
x AS (SELECT *, abs(z) / sqrt(2) AS x, abs(reach_z) / sqrt(2) AS reach_x,
        1.96 * sqrt(pc * (1 - pc) / control_exposed + pt * (1 - pt) / treatment_exposed) AS margin FROM z)
SELECT experiment_id, stage, control_exposed, control_conversions, treatment_exposed, treatment_conversions,
  pt - pc AS absolute_lift, z AS z_score, {_erfc('x')} AS p_value, pt - pc - margin AS ci_low, pt - pc + margin AS ci_high,
  {_erfc('reach_x')} AS reach_p_value
FROM x"""

ACTIVITY_ADJUSTED_LIFT_SQL = f"""WITH {_UF_CTE}, f AS (
  SELECT user_id, {_plausible('event_at')} AS ts FROM ({_FIRST_RECEIPTS})),
r AS (SELECT experiment_id, variant, purchased::DOUBLE AS y,
        (SELECT count(*) FROM f WHERE f.user_id = uf.user_id AND ts < assigned_at)::DOUBLE AS x FROM uf),
m AS (SELECT experiment_id, variant, count(*) AS n, avg(x) AS ax, avg(y) AS ay, var_pop(x) AS vx, covar_pop(x, y) AS cxy
      FROM r WHERE variant IN ('control', 'treatment') GROUP BY ALL),
t AS (SELECT c.experiment_id, coalesce((c.cxy / c.n + t.cxy / t.n) / nullif(c.vx / c.n + t.vx / t.n, 0), 0) AS theta,
        t.ay - c.ay AS absolute_lift
      FROM m c JOIN m t ON c.experiment_id = t.experiment_id AND c.variant = 'control' AND t.variant = 'treatment'),
a AS (SELECT experiment_id, variant, avg(y - theta * x) AS mean, var_pop(y - theta * x) / count(*) AS error
      FROM r JOIN t USING (experiment_id) WHERE variant IN ('control', 'treatment') GROUP BY ALL),
s AS (SELECT t.experiment_id, absolute_lift, theta, b.mean - c.mean AS adjusted_lift, sqrt(b.error + c.error) AS standard_error
      FROM t JOIN a b ON t.experiment_id = b.experiment_id AND b.variant = 'treatment'
      JOIN a c ON t.experiment_id = c.experiment_id AND c.variant = 'control')
SELECT e.experiment_id, absolute_lift, theta, adjusted_lift, standard_error,
  adjusted_lift - 1.96 * standard_error AS ci_low, adjusted_lift + 1.96 * standard_error AS ci_high
FROM (SELECT DISTINCT experiment_id FROM uf) e LEFT JOIN s USING (experiment_id)"""

EXPERIMENT_INTERACTION_SQL = f"""WITH {_UF_CTE}, r AS (SELECT * FROM uf WHERE variant IN ('control', 'treatment')),
p AS (SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, a.variant || b.variant AS cell, a.purchased AS y
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.experiment_id < b.experiment_id),
g AS (SELECT experiment_a, experiment_b, count(*) AS users,
  avg(y) FILTER (WHERE cell = 'controlcontrol') AS cc, count(*) FILTER (WHERE cell = 'controlcontrol') AS ncc,
  avg(y) FILTER (WHERE cell = 'controltreatment') AS ct, count(*) FILTER (WHERE cell = 'controltreatment') AS nct,
  avg(y) FILTER (WHERE cell = 'treatmentcontrol') AS tc, count(*) FILTER (WHERE cell = 'treatmentcontrol') AS ntc,
  avg(y) FILTER (WHERE cell = 'treatmenttreatment') AS tt, count(*) FILTER (WHERE cell = 'treatmenttreatment') AS ntt
  FROM p GROUP BY ALL),
i AS (SELECT experiment_a, experiment_b, users, tc - cc AS lift_in_control, tt - ct AS lift_in_treatment,
  (tt - ct) - (tc - cc) AS interaction,
  sqrt(cc * (1 - cc) / ncc + ct * (1 - ct) / nct + tc * (1 - tc) / ntc + tt * (1 - tt) / ntt) AS standard_error FROM g),
{_z_test('i', 'interaction', 'standard_error')}
SELECT experiment_a, experiment_b, users, lift_in_control, lift_in_treatment, interaction, standard_error, z_score,
  {_erfc('x')} AS p_value FROM x"""

ORDER_VALUE_TEST_SQL = f"""WITH {_UF_CTE}, a AS (
  SELECT experiment_id, variant, sum(revenue)::DOUBLE / nullif(sum(purchased), 0) AS v, sum(purchased) AS p FROM uf GROUP BY ALL),
e AS (SELECT a.experiment_id, a.variant, v, sum((revenue::DOUBLE - v * purchased) ** 2) / nullif(p, 0) ** 2 AS error
      FROM uf JOIN a ON uf.experiment_id = a.experiment_id AND uf.variant = a.variant GROUP BY a.experiment_id, a.variant, v, p),
d AS (SELECT x.experiment_id, c.v AS control_value, t.v AS treatment_value, t.v - c.v AS diff,
        CASE WHEN t.v - c.v IS NOT NULL THEN sqrt(c.error + t.error) END AS standard_error
      FROM (SELECT DISTINCT experiment_id FROM uf) x
      LEFT JOIN e c ON c.experiment_id = x.experiment_id AND c.variant = 'control'
      LEFT JOIN e t ON t.experiment_id = x.experiment_id AND t.variant = 'treatment'),
{_z_test('d', 'diff', 'standard_error')}
SELECT experiment_id, control_value, treatment_value, diff, standard_error, z_score, {_erfc('x')} AS p_value,
  diff - 1.96 * standard_error AS ci_low, diff + 1.96 * standard_error AS ci_high FROM x"""

TRACKING_GAPS_SQL = f"""WITH {_UF_CTE}, v AS ({SESSION_FUNNEL_SQL}),
r AS (SELECT experiment_id, variant, CAST(first_event_at AS DATE) AS visit_date,
        [v.started_session, v.viewed_product, v.added_to_cart, v.began_checkout, v.purchased] AS reached
      FROM v JOIN uf USING (user_id) WHERE first_event_at IS NOT NULL),
s AS (SELECT *, unnest([1, 2, 3, 4]) AS i FROM r),
g AS (SELECT experiment_id, variant, visit_date, i, count(*) AS later_visits, count(*) FILTER (WHERE reached[i] = 0) AS missing
      FROM s WHERE list_sum(reached[i + 1:]) > 0 GROUP BY ALL)
SELECT experiment_id, variant, visit_date, ['session_start', 'product_view', 'add_to_cart', 'begin_checkout'][i] AS stage,
  later_visits, missing, {_pct('missing', 'later_visits')} AS missing_pct FROM g"""

ORDER_VISIT_CREDIT_SQL = f"""WITH v AS ({SESSION_FUNNEL_SQL}),
o AS (SELECT order_id, user_id, {_ts('ordered_at')} AS ordered_at, revenue::DECIMAL(18,2) AS revenue,
        row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS version FROM checkout_orders),
c AS (SELECT o.*, v.session_id, v.first_event_at, v.purchased,
        row_number() OVER (PARTITION BY order_id ORDER BY first_event_at DESC NULLS LAST, session_id DESC) AS place
      FROM o LEFT JOIN v ON v.user_id = o.user_id AND v.first_event_at <= o.ordered_at WHERE version = 1)
SELECT order_id, user_id, ordered_at, revenue, session_id, first_event_at AS visit_started_at, purchased AS visit_purchased
FROM c WHERE place = 1"""

VISIT_NEXT_STEPS_SQL = f"""WITH {_UF_CTE}, f AS (
  SELECT event_id, session_id, user_id, event_name, {_plausible('event_at')} AS ts FROM ({_FIRST_RECEIPTS})),
w AS (SELECT session_id, min(user_id) AS user_id FROM f GROUP BY session_id),
n AS (SELECT session_id, event_name, lead(event_name) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS next_event_name
      FROM f WHERE ts IS NOT NULL AND event_name IS NOT NULL),
g AS (SELECT experiment_id, variant, event_name, next_event_name, count(*) AS times
      FROM n JOIN w USING (session_id) JOIN uf USING (user_id) GROUP BY ALL),
t AS (SELECT *, sum(times) OVER (PARTITION BY experiment_id, variant, event_name) AS total FROM g)
SELECT experiment_id, variant, event_name, next_event_name, times, {_pct('times', 'total')} AS share_pct FROM t"""

_ID = "nullif(upper(trim(user_id, ' ')), '')"

VISIT_OWNER_SQL = f"""WITH RECURSIVE known AS (SELECT DISTINCT {_ID} AS id FROM shoppers),
n AS (SELECT DISTINCT session_id, {_ID} AS id FROM funnel_events),
o AS (SELECT session_id, count(known.id) AS named, min(known.id) AS id FROM n LEFT JOIN known USING (id) GROUP BY session_id),
g AS (SELECT session_id, id FROM n WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM known WHERE id IS NOT NULL)),
reach(session_id, other) AS (
  SELECT session_id, session_id FROM o UNION
  SELECT r.session_id, b.session_id FROM reach r JOIN g a ON a.session_id = r.other JOIN g b ON b.id = a.id),
l AS (SELECT r.session_id, count(DISTINCT known.id) AS named, min(known.id) AS id
      FROM reach r JOIN n ON n.session_id = r.other JOIN known ON known.id = n.id GROUP BY r.session_id)
SELECT session_id, CASE WHEN o.named = 1 THEN o.id WHEN o.named = 0 AND l.named = 1 THEN l.id END AS user_id,
  CASE WHEN o.named = 1 THEN 'direct' WHEN o.named > 1 THEN 'several' WHEN l.named = 1 THEN 'linked' ELSE 'unknown' END AS basis
FROM o LEFT JOIN l USING (session_id)"""


def _conformed(table: str, key: str, texts: dict[str, str]) -> str:
    fixed = {c: f"nullif({case}(trim({c}, ' ')), '')" for c, case in texts.items()}
    changed = " OR ".join(f"{c} IS DISTINCT FROM {value}" for c, value in fixed.items())
    planned = ("" if table != "arm_assignments" else
               " OR NOT EXISTS (SELECT 1 FROM experiment_catalog c WHERE c.experiment_id = t.experiment_id AND "
               f"list_contains(list_transform(c.arms, lambda a: lower(trim(a, ' '))), {fixed['variant']}))")
    return f"""SELECT '{table}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE changed) AS repaired,
  count(*) FILTER (WHERE lost) AS quarantined, count(*) FILTER (WHERE NOT lost) - count(DISTINCT k) FILTER (WHERE NOT lost) AS duplicates,
  count(DISTINCT k) FILTER (WHERE NOT lost) AS kept
FROM (SELECT ({changed}) AS changed, {key} AS k,
  ({_ID} IS NULL OR {_ID} NOT IN (SELECT {_ID} FROM shoppers WHERE {_ID} IS NOT NULL){planned}) AS lost FROM {table} t)"""


CONFORM_TABLES_SQL = " UNION ALL ".join([
    _conformed("shoppers", _ID, {"user_id": "upper", "country": "upper", "acquisition_channel": "lower", "device": "lower"}),
    _conformed("arm_assignments", f"(experiment_id, {_ID})", {"user_id": "upper", "variant": "lower"}),
    _conformed("funnel_events", "event_id", {"user_id": "upper", "event_name": "lower"}),
    _conformed("checkout_orders", "order_id", {"user_id": "upper", "status": "lower"})])

# Query name -> reference SQL.
LAUNCH_SQL: dict[str, str] = {
    "conversion_curve": CONVERSION_CURVE_SQL,
    "weekly_retention": WEEKLY_RETENTION_SQL,
    "exposed_lift": EXPOSED_LIFT_SQL,
    "activity_adjusted_lift": ACTIVITY_ADJUSTED_LIFT_SQL,
    "experiment_interaction": EXPERIMENT_INTERACTION_SQL,
    "order_value_test": ORDER_VALUE_TEST_SQL,
    "tracking_gaps": TRACKING_GAPS_SQL,
    "order_visit_credit": ORDER_VISIT_CREDIT_SQL,
    "visit_next_steps": VISIT_NEXT_STEPS_SQL,
    "visit_owner": VISIT_OWNER_SQL,
    "conform_tables": CONFORM_TABLES_SQL,
}
