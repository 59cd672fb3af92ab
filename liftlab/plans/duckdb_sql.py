"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names. They are independent statements of the same rules
(first assignment, current versions, exact names, exact half-up rounding,
erfc tails) used to test the Spark jobs; they share text fragments only.
"""

from __future__ import annotations

# Readable time text (same shape as liftlab.functions.times, with the hour,
# minute and offset ranges DuckDB would otherwise accept).
_TIME_SHAPE = (r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
               r"(Z|[+-](0\d|1[0-8]):[0-5]\d)$")


def _ts(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{_TIME_SHAPE}') "
            f"THEN try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)")


def _plausible(col: str) -> str:
    return f"(CASE WHEN {_ts(col)} >= TIMESTAMP '2000-01-01 00:00:00' THEN {_ts(col)} END)"


def _ratio(n: str, d: str, dp: int) -> str:
    s = 10**dp
    return (f"(CASE WHEN ({d}) > 0 THEN sign({n}) * ((abs(({n})::BIGINT) * {2 * s} + ({d})::BIGINT) "
            f"// (2 * ({d})::BIGINT)) / {float(s)} END)")


def _pct(n: str, d: str) -> str:
    return _ratio(f"(100 * ({n})::BIGINT)", d, 2)


def _money(amount: str, d: str) -> str:
    return _ratio(f"CAST(({amount}) * 100 AS BIGINT)", f"(100 * ({d})::BIGINT)", 2)


def _erfc(x: str) -> str:
    return (f"(CASE WHEN {x} < 2 THEN 1 - 2 * {x} * exp(-{x} * {x}) * "
            f"list_reduce(range(40, 0, -1), lambda a, k: 1 + 2 * {x} * {x} * a / (2 * k + 1), 1.0::DOUBLE) / sqrt(pi()) "
            f"ELSE exp(-{x} * {x}) / (list_reduce(range(60, 0, -1), lambda a, k: {x} + (k / 2) / a, {x}) * sqrt(pi())) END)")


def _utc_date(ts: str) -> str:
    return f"CAST({ts} AS DATE)"


_FLAGS = (("session_start", "started_session"), ("product_view", "viewed_product"),
          ("add_to_cart", "added_to_cart"), ("purchase", "purchased"))

_EVENT_FLAGS = ("SELECT user_id, " + ", ".join(
    f"max(CASE WHEN event_name = '{n}' THEN 1 ELSE 0 END)::INTEGER AS {f}" for n, f in _FLAGS)
    + " FROM funnel_events WHERE user_id IS NOT NULL GROUP BY user_id")

_CURRENT_ORDERS = ("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id "
                   "ORDER BY updated_at DESC) AS rn FROM checkout_orders) WHERE rn = 1")

_USER_REVENUE = (f"SELECT user_id, count(*)::BIGINT AS orders, "
                 f"coalesce(sum(CAST(revenue AS DECIMAL(18,2))), 0)::DECIMAL(18,2) AS revenue "
                 f"FROM ({_CURRENT_ORDERS}) GROUP BY user_id")

_FIRST_ASSIGNMENTS = (
    "SELECT experiment_id, user_id, variant, assigned_at FROM ("
    f"SELECT experiment_id, user_id, variant, {_ts('assigned_at')} AS assigned_at, "
    f"row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY {_ts('assigned_at')} ASC NULLS LAST, "
    "variant ASC NULLS LAST) AS rn FROM arm_assignments) WHERE rn = 1")

_CURRENT_SHOPPERS = ("SELECT user_id, acquisition_channel, device, country FROM (SELECT *, row_number() "
                     "OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM shoppers) WHERE rn = 1")

_UF_CTE = f"""uf AS (
  SELECT fa.experiment_id, fa.user_id, cs.acquisition_channel, cs.device, cs.country, fa.variant,
         fa.assigned_at, ef.started_session, ef.viewed_product, ef.added_to_cart, ef.purchased,
         coalesce(ur.revenue, 0)::DECIMAL(18,2) AS revenue
  FROM ({_FIRST_ASSIGNMENTS}) fa
  JOIN ({_CURRENT_SHOPPERS}) cs ON fa.user_id = cs.user_id
  JOIN ({_EVENT_FLAGS}) ef ON fa.user_id = ef.user_id
  LEFT JOIN ({_USER_REVENUE}) ur ON fa.user_id = ur.user_id)"""

_ARM_COUNTS_CTE = """ac AS (
  SELECT experiment_id,
         count(*) FILTER (WHERE variant = 'control')::BIGINT AS control_users,
         coalesce(sum(purchased) FILTER (WHERE variant = 'control'), 0)::BIGINT AS control_conversions,
         count(*) FILTER (WHERE variant = 'treatment')::BIGINT AS treatment_users,
         coalesce(sum(purchased) FILTER (WHERE variant = 'treatment'), 0)::BIGINT AS treatment_conversions
  FROM uf GROUP BY experiment_id)"""

_RATES_CTE = """r AS (
  SELECT *,
         CASE WHEN control_users > 0 AND treatment_users > 0 THEN control_conversions / control_users END AS pc,
         CASE WHEN control_users > 0 AND treatment_users > 0 THEN treatment_conversions / treatment_users END AS pt,
         (control_conversions + treatment_conversions) / nullif(control_users + treatment_users, 0) AS pool
  FROM ac)"""

_PLAN_CTE = """plan AS (
  SELECT experiment_id, alpha, power, planned_mde,
         arm_shares[list_position(arms, 'control')] / (arm_shares[list_position(arms, 'control')]
           + arm_shares[list_position(arms, 'treatment')]) AS control_share
  FROM experiment_catalog)"""

EVENT_FLAGS_SQL = _EVENT_FLAGS

USER_REVENUE_SQL = _USER_REVENUE

USER_FUNNEL_SQL = f"WITH {_UF_CTE} SELECT * FROM uf"

FUNNEL_SUMMARY_SQL = f"""WITH {_UF_CTE}, g AS (
  SELECT experiment_id, variant, count(*)::BIGINT AS sessions, sum(viewed_product)::BIGINT AS product_views,
         sum(added_to_cart)::BIGINT AS carts, sum(purchased)::BIGINT AS purchases
  FROM uf GROUP BY experiment_id, variant)
SELECT experiment_id, variant, sessions, product_views, carts, purchases,
       {_pct('product_views', 'sessions')} AS session_to_view_pct,
       {_pct('carts', 'product_views')} AS view_to_cart_pct,
       {_pct('purchases', 'carts')} AS cart_to_purchase_pct
FROM g"""

EXPERIMENT_SUMMARY_SQL = f"""WITH {_UF_CTE}, g AS (
  SELECT experiment_id, variant, count(*)::BIGINT AS users, sum(purchased)::BIGINT AS purchasers,
         sum(revenue)::DECIMAL(18,2) AS revenue
  FROM uf GROUP BY experiment_id, variant)
SELECT experiment_id, variant, users, purchasers, {_ratio('purchasers', 'users', 4)} AS conversion_rate,
       revenue, {_money('revenue', 'users')} AS revenue_per_user,
       {_money('revenue', 'purchasers')} AS average_order_value
FROM g"""


def _segment_sql(col: str | None, date: bool = False, users: str = "users") -> str:
    key = "experiment_date" if date else col
    expr = _utc_date("assigned_at") + " AS experiment_date" if date else col
    return f"""WITH {_UF_CTE}, g AS (
  SELECT experiment_id, {expr}, variant, count(*)::BIGINT AS users, sum(purchased)::BIGINT AS purchasers,
         sum(revenue) AS revenue
  FROM uf GROUP BY ALL)
SELECT experiment_id, {key}, variant, users AS {users}, purchasers, {_pct('purchasers', 'users')} AS conversion_pct,
       {_money('revenue', 'users')} AS revenue_per_user
FROM g ORDER BY experiment_id NULLS FIRST, {key} NULLS FIRST, variant NULLS FIRST"""


SEGMENT_RESULTS_SQL = _segment_sql("device")
ACQUISITION_RESULTS_SQL = _segment_sql("acquisition_channel")
COUNTRY_RESULTS_SQL = _segment_sql("country")
DAILY_EXPERIMENT_RESULTS_SQL = _segment_sql(None, date=True, users="assigned_users")

ARM_COUNTS_SQL = f"WITH {_UF_CTE}, {_ARM_COUNTS_CTE} SELECT * FROM ac"

CONVERSION_LIFT_SQL = f"""WITH {_UF_CTE}, {_ARM_COUNTS_CTE}, {_RATES_CTE}
SELECT experiment_id, pc AS control_rate, pt AS treatment_rate, pt - pc AS absolute_lift,
       CASE WHEN pc = 0 THEN 0.0 ELSE (pt - pc) / pc END AS relative_lift
FROM r"""

TWO_PROPORTION_TEST_SQL = f"""WITH {_UF_CTE}, {_ARM_COUNTS_CTE}, {_RATES_CTE}, {_PLAN_CTE}, z AS (
  SELECT r.experiment_id, coalesce(plan.alpha, 0.05) AS alpha,
         CASE WHEN pc IS NULL THEN NULL
              WHEN sqrt(pool * (1 - pool) * (1 / control_users + 1 / treatment_users)) = 0 THEN 0.0
              ELSE (pt - pc) / sqrt(pool * (1 - pool) * (1 / control_users + 1 / treatment_users)) END AS z_score
  FROM r LEFT JOIN plan USING (experiment_id)),
p AS (SELECT *, abs(z_score) / sqrt(2) AS x FROM z)
SELECT experiment_id, z_score, {_erfc('x')} AS p_value, coalesce({_erfc('x')} < alpha, false) AS significant
FROM p"""

LIFT_CONFIDENCE_INTERVAL_SQL = f"""WITH {_UF_CTE}, {_ARM_COUNTS_CTE}, {_RATES_CTE}, s AS (
  SELECT experiment_id, pt - pc AS d,
         sqrt(pc * (1 - pc) / control_users + pt * (1 - pt) / treatment_users) AS se FROM r)
SELECT experiment_id, d AS absolute_lift, d - 1.96 * se AS ci_low, d + 1.96 * se AS ci_high FROM s"""

SAMPLE_RATIO_MISMATCH_SQL = f"""WITH {_UF_CTE}, {_ARM_COUNTS_CTE}, {_PLAN_CTE}, c AS (
  SELECT ac.experiment_id, control_users, treatment_users, coalesce(control_share, 0.5) AS s,
         (control_users + treatment_users)::DOUBLE AS n
  FROM ac LEFT JOIN plan USING (experiment_id)),
chi AS (
  SELECT *, CASE WHEN n > 0 THEN (control_users - s * n) ** 2 / (s * n)
                 + (treatment_users - (1 - s) * n) ** 2 / ((1 - s) * n) END AS chi_square FROM c),
x AS (SELECT *, sqrt(chi_square / 2) AS x FROM chi)
SELECT experiment_id, control_users, treatment_users, s AS expected_control_share, chi_square,
       {_erfc('x')} AS p_value, coalesce({_erfc('x')} >= 0.01, false) AS passed
FROM x"""


def _quantile_steps(p: str, out: str) -> str:
    """SELECT-list fragments computing the normal quantile of column p into column out."""
    a = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
    b = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01)
    c = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
    d = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)

    def horner(coefs, v):
        acc = repr(coefs[0])
        for k in coefs[1:]:
            acc = f"(({acc}) * {v} + {k!r})"
        return acc
    ql = f"sqrt(-2 * ln({p}))"
    qh = f"sqrt(-2 * ln(1 - {p}))"
    r = f"(({p} - 0.5) * ({p} - 0.5))"
    low = f"({horner(c, ql)}) / (({horner(d, ql)}) * {ql} + 1)"
    mid = f"({horner(a, r)}) * ({p} - 0.5) / (({horner(b, r)}) * {r} + 1)"
    high = f"-({horner(c, qh)}) / (({horner(d, qh)}) * {qh} + 1)"
    return (f"CASE WHEN {p} < 0.02425 THEN {low} WHEN {p} <= 1 - 0.02425 THEN {mid} ELSE {high} END AS {out}")


def _halley(x0: str, p: str, out: str) -> str:
    """SELECT-list fragment refining quantile x0 of p by one Halley step."""
    t = f"(abs({x0}) / sqrt(2))"
    cdf = f"(CASE WHEN {x0} >= 0 THEN 1 - 0.5 * {_erfc(t)} ELSE 0.5 * {_erfc(t)} END)"
    u = f"(({cdf} - {p}) * sqrt(2 * pi()) * exp({x0} * {x0} / 2))"
    return f"{x0} - {u} / (1 + {x0} * {u} / 2) AS {out}"


REQUIRED_SAMPLE_SIZE_SQL = f"""WITH {_UF_CTE}, {_ARM_COUNTS_CTE}, {_RATES_CTE}, {_PLAN_CTE}, q0 AS (
  SELECT r.experiment_id, pc AS b, coalesce(plan.planned_mde, 0.025) AS mde,
         1 - coalesce(plan.alpha, 0.05) / 2 AS pa, coalesce(plan.power, 0.8) AS pb
  FROM r LEFT JOIN plan USING (experiment_id)),
q1 AS (SELECT *, {_quantile_steps('pa', 'za0')}, {_quantile_steps('pb', 'zb0')} FROM q0),
q2 AS (SELECT *, {_halley('za0', 'pa', 'za')}, {_halley('zb0', 'pb', 'zb')} FROM q1),
n AS (
  SELECT *, b + mde AS q, (b + b + mde) / 2 AS m FROM q2)
SELECT experiment_id, b AS baseline_rate, mde AS planned_mde,
       CASE WHEN b > 0 AND b < 1 AND mde > 0 AND q < 1 THEN
         CAST(ceil((za * sqrt(2 * m * (1 - m)) + zb * sqrt(b * (1 - b) + q * (1 - q))) ** 2 / (mde * mde)) AS BIGINT)
       END AS required_users_per_variant
FROM n"""

POWER_CHECK_SQL = f"""WITH rs AS ({REQUIRED_SAMPLE_SIZE_SQL}),
{_UF_CTE}, {_ARM_COUNTS_CTE}
SELECT ac.experiment_id, least(control_users, treatment_users) AS smaller_arm, required_users_per_variant,
       coalesce(required_users_per_variant IS NOT NULL AND least(control_users, treatment_users) >= required_users_per_variant, false) AS adequately_powered
FROM ac JOIN rs USING (experiment_id)"""

CHECK_VARIANT_DOMAIN_SQL = """SELECT a.user_id, a.experiment_id, a.variant, a.assigned_at,
  CASE WHEN a.variant IS NULL THEN 'null_variant'
       WHEN c.experiment_id IS NULL THEN 'unknown_experiment'
       ELSE 'unplanned_variant' END AS reason
FROM arm_assignments a LEFT JOIN experiment_catalog c ON a.experiment_id = c.experiment_id
WHERE a.variant IS NULL OR c.experiment_id IS NULL OR NOT list_contains(c.arms, a.variant)"""


def _dup_keys(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value,
  sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {key} HAVING sum(n) > 1"""


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join([
    _dup_keys("experiment_catalog", "experiment_id"), _dup_keys("shoppers", "user_id"),
    _dup_keys("funnel_events", "event_id"), _dup_keys("checkout_orders", "order_id")])

CHECK_SINGLE_ASSIGNMENT_SQL = """SELECT experiment_id, user_id, count(*)::BIGINT AS rows,
  count(DISTINCT variant)::BIGINT AS variants, count(DISTINCT variant) > 1 AS conflicting
FROM arm_assignments GROUP BY experiment_id, user_id HAVING count(*) > 1"""

CHECK_BOTH_VARIANTS_SQL = f"""WITH {_UF_CTE}, p AS (
  SELECT experiment_id, count(*) FILTER (WHERE variant = 'control')::BIGINT AS cu,
         count(*) FILTER (WHERE variant = 'treatment')::BIGINT AS tu,
         list(DISTINCT variant) FILTER (WHERE variant IS NOT NULL) AS present
  FROM uf GROUP BY experiment_id)
SELECT c.experiment_id, coalesce(cu, 0) AS control_users, coalesce(tu, 0) AS treatment_users,
       list_filter(c.arms, lambda a: NOT list_contains(coalesce(present, []::VARCHAR[]), a)) AS missing_arms,
       coalesce(cu, 0) > 0 AND coalesce(tu, 0) > 0 AS passed
FROM experiment_catalog c LEFT JOIN p USING (experiment_id)"""


def _quarantine(table: str, col: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS raw_value,
  CASE WHEN {_ts(col)} IS NULL THEN 'unreadable' ELSE 'too_early' END AS reason
FROM {table} WHERE {col} IS NOT NULL AND {_plausible(col)} IS NULL"""


TIME_QUARANTINE_SQL = ("SELECT table_name, column_name, raw_value, reason, count(*)::BIGINT AS rows FROM ("
                       + " UNION ALL ".join([_quarantine("shoppers", "signup_at"),
                                            _quarantine("arm_assignments", "assigned_at"),
                                            _quarantine("funnel_events", "event_at"),
                                            _quarantine("checkout_orders", "ordered_at")])
                       + ") GROUP BY ALL")


def _orphans(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE t.user_id IS NULL)::BIGINT AS null_user_rows,
  count(*) FILTER (WHERE t.user_id IS NOT NULL AND s.user_id IS NULL)::BIGINT AS orphan_rows,
  count(DISTINCT t.user_id) FILTER (WHERE t.user_id IS NOT NULL AND s.user_id IS NULL)::BIGINT AS orphan_users
FROM {table} t LEFT JOIN (SELECT DISTINCT user_id FROM shoppers) s ON t.user_id = s.user_id"""


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(_orphans(t) for t in ("arm_assignments", "funnel_events", "checkout_orders"))

_FIRST_RECEIPTS = ("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id "
                   "ORDER BY received_at) AS rn FROM funnel_events) WHERE rn = 1")

LATE_ARRIVALS_SQL = f"""WITH f AS ({_FIRST_RECEIPTS}), l AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date,
         {_plausible('event_at')} AS ts, received_at AT TIME ZONE 'UTC' AS rcv FROM f)
SELECT received_date,
  CASE WHEN ts IS NULL THEN 'unknown'
       WHEN rcv < ts THEN 'clock_ahead'
       WHEN rcv - ts < INTERVAL 1 HOUR THEN 'under_1h'
       WHEN rcv - ts < INTERVAL 24 HOUR THEN '1h_to_24h'
       ELSE 'over_24h' END AS lateness,
  count(*)::BIGINT AS events
FROM l GROUP BY ALL"""

DUPLICATE_DELIVERIES_SQL = """WITH w AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n FROM funnel_events GROUP BY ALL),
days AS (SELECT CAST(d AS DATE) AS received_date, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
         FROM (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n FROM funnel_events GROUP BY ALL)
         GROUP BY d),
firsts AS (SELECT CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) AS received_date FROM funnel_events GROUP BY event_id),
nf AS (SELECT received_date, count(*)::BIGINT AS new_events FROM firsts GROUP BY received_date)
SELECT days.received_date, rows, coalesce(new_events, 0) AS new_events, rows - coalesce(new_events, 0) AS redeliveries,
       rows - distinct_rows AS exact_copies
FROM days LEFT JOIN nf USING (received_date)"""

SESSION_FUNNEL_SQL = f"""WITH f AS ({_FIRST_RECEIPTS})
SELECT session_id, min(user_id) AS user_id, count(*)::BIGINT AS events,
  max(CASE WHEN event_name = 'session_start' THEN 1 ELSE 0 END)::INTEGER AS started_session,
  max(CASE WHEN event_name = 'product_view' THEN 1 ELSE 0 END)::INTEGER AS viewed_product,
  max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END)::INTEGER AS added_to_cart,
  max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END)::INTEGER AS began_checkout,
  max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END)::INTEGER AS purchased,
  min({_plausible('event_at')}) AS first_event_at, max({_plausible('event_at')}) AS last_event_at
FROM f GROUP BY session_id"""

HEADLINE_KPIS_SQL = f"""WITH {_UF_CTE}, g AS (
  SELECT experiment_id,
    count(*) FILTER (WHERE variant = 'control') AS nc, count(*) FILTER (WHERE variant = 'treatment') AS nt,
    coalesce(sum(purchased) FILTER (WHERE variant = 'control'), 0) AS xc,
    coalesce(sum(purchased) FILTER (WHERE variant = 'treatment'), 0) AS xt,
    coalesce(sum(revenue) FILTER (WHERE variant = 'control'), 0) AS rc,
    coalesce(sum(revenue) FILTER (WHERE variant = 'treatment'), 0) AS rt
  FROM uf GROUP BY experiment_id),
r AS (SELECT *, CASE WHEN nc > 0 THEN xc / nc END AS pc, CASE WHEN nt > 0 THEN xt / nt END AS pt FROM g)
SELECT experiment_id, (nc + nt)::BIGINT AS total_users, pc AS control_rate, pt AS treatment_rate,
  CASE WHEN pc IS NULL OR pt IS NULL THEN NULL WHEN pc = 0 THEN 0.0 ELSE (pt - pc) / pc END AS relative_lift,
  (rt - rc)::DECIMAL(18,2) AS revenue_impact,
  CASE WHEN nt > 0 THEN rt::DOUBLE / nt END - CASE WHEN nc > 0 THEN rc::DOUBLE / nc END AS revenue_per_user_diff,
  least(nc, nt)::BIGINT AS smaller_arm
FROM r"""

FUNNEL_STAGE_REACH_SQL = f"""WITH fs AS ({FUNNEL_SUMMARY_SQL}), s AS (
  SELECT experiment_id, variant, sessions, 'sessions' AS stage, 1 AS stage_no, sessions AS users FROM fs
  UNION ALL SELECT experiment_id, variant, sessions, 'product_views', 2, product_views FROM fs
  UNION ALL SELECT experiment_id, variant, sessions, 'carts', 3, carts FROM fs
  UNION ALL SELECT experiment_id, variant, sessions, 'purchases', 4, purchases FROM fs)
SELECT experiment_id, variant, stage, stage_no::INTEGER AS stage_no, users::BIGINT AS users,
       {_pct('users', 'sessions')} AS share_pct
FROM s"""

FUNNEL_STEP_LIFT_SQL = f"""WITH fs AS ({FUNNEL_SUMMARY_SQL}), g AS (
  SELECT experiment_id,
    max(session_to_view_pct) FILTER (WHERE variant = 'control') AS c1, max(session_to_view_pct) FILTER (WHERE variant = 'treatment') AS t1,
    max(view_to_cart_pct) FILTER (WHERE variant = 'control') AS c2, max(view_to_cart_pct) FILTER (WHERE variant = 'treatment') AS t2,
    max(cart_to_purchase_pct) FILTER (WHERE variant = 'control') AS c3, max(cart_to_purchase_pct) FILTER (WHERE variant = 'treatment') AS t3
  FROM fs WHERE variant IN ('control', 'treatment') GROUP BY experiment_id),
s AS (
  SELECT experiment_id, 'session_to_view' AS step, 1 AS step_no, c1 AS c, t1 AS t FROM g
  UNION ALL SELECT experiment_id, 'view_to_cart', 2, c2, t2 FROM g
  UNION ALL SELECT experiment_id, 'cart_to_purchase', 3, c3, t3 FROM g)
SELECT experiment_id, step, step_no::INTEGER AS step_no, c AS control_pct, t AS treatment_pct,
       (round(t * 100) - round(c * 100)) / 100.0 AS lift_points
FROM s"""

DAILY_TREND_SQL = f"""WITH d AS ({DAILY_EXPERIMENT_RESULTS_SQL}), g AS (
  SELECT experiment_id, experiment_date,
    max(conversion_pct) FILTER (WHERE variant = 'control') AS control_pct,
    max(conversion_pct) FILTER (WHERE variant = 'treatment') AS treatment_pct
  FROM d GROUP BY experiment_id, experiment_date)
SELECT experiment_id, experiment_date, control_pct, treatment_pct,
       (round(treatment_pct * 100) - round(control_pct * 100)) / 100.0 AS diff_points
FROM g"""

LARGEST_FUNNEL_DROP_SQL = f"""WITH fs AS ({FUNNEL_SUMMARY_SQL}), s AS (
  SELECT experiment_id, variant, 'session_to_view' AS step, 1 AS no, session_to_view_pct AS rate FROM fs
  UNION ALL SELECT experiment_id, variant, 'view_to_cart', 2, view_to_cart_pct FROM fs
  UNION ALL SELECT experiment_id, variant, 'cart_to_purchase', 3, cart_to_purchase_pct FROM fs),
k AS (SELECT *, row_number() OVER (PARTITION BY experiment_id, variant ORDER BY rate ASC NULLS LAST, no) AS rn FROM s)
SELECT experiment_id, variant, CASE WHEN rate IS NOT NULL THEN step END AS worst_step, rate AS worst_rate_pct
FROM k WHERE rn = 1"""

EXPERIMENT_OVERLAP_SQL = f"""WITH a AS ({_FIRST_ASSIGNMENTS})
SELECT x.experiment_id AS experiment_a, x.variant AS variant_a, y.experiment_id AS experiment_b,
       y.variant AS variant_b, count(*)::BIGINT AS users
FROM a x JOIN a y ON x.user_id = y.user_id AND x.experiment_id < y.experiment_id
GROUP BY ALL"""

TOP_EVENT_USERS_SQL = """WITH u AS (
  SELECT user_id, count(DISTINCT event_id)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS sessions
  FROM funnel_events WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT count(DISTINCT event_id) AS total FROM funnel_events)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id ASC) AS INTEGER) AS rank, user_id, events, sessions,
       events / total AS share
FROM u, t ORDER BY events DESC, user_id ASC LIMIT 20"""

PRE_ASSIGNMENT_ACTIVITY_SQL = f"""WITH {_UF_CTE}, e AS (
  SELECT user_id, min({_plausible('event_at')}) AS fe,
         min(CASE WHEN event_name = 'purchase' THEN {_plausible('event_at')} END) AS fp
  FROM funnel_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT experiment_id, variant, count(*)::BIGINT AS users,
  count(*) FILTER (WHERE assigned_at IS NOT NULL AND fe < assigned_at)::BIGINT AS active_before,
  count(*) FILTER (WHERE assigned_at IS NOT NULL AND fp < assigned_at)::BIGINT AS purchased_before
FROM uf LEFT JOIN e USING (user_id) GROUP BY experiment_id, variant"""

PURCHASE_ORDER_RECONCILIATION_SQL = f"""WITH {_UF_CTE}, o AS (SELECT user_id FROM ({_USER_REVENUE}))
SELECT experiment_id, variant, count(*)::BIGINT AS users,
  count(*) FILTER (WHERE purchased = 1 AND o.user_id IS NOT NULL)::BIGINT AS event_and_order,
  count(*) FILTER (WHERE purchased = 1 AND o.user_id IS NULL)::BIGINT AS event_only,
  count(*) FILTER (WHERE purchased = 0 AND o.user_id IS NOT NULL)::BIGINT AS order_only,
  count(*) FILTER (WHERE purchased = 0 AND o.user_id IS NULL)::BIGINT AS neither
FROM uf LEFT JOIN o USING (user_id) GROUP BY experiment_id, variant"""

WEEKLY_COHORT_LIFT_SQL = f"""WITH {_UF_CTE}, w AS (
  SELECT experiment_id, variant, purchased,
         date_trunc('week', {_utc_date('assigned_at')})::DATE AS cohort_week
  FROM uf WHERE variant IN ('control', 'treatment') AND assigned_at IS NOT NULL),
g AS (SELECT experiment_id, cohort_week,
  count(*) FILTER (WHERE variant = 'control')::BIGINT AS control_users,
  count(*) FILTER (WHERE variant = 'treatment')::BIGINT AS treatment_users,
  sum(purchased) FILTER (WHERE variant = 'control') AS xc, sum(purchased) FILTER (WHERE variant = 'treatment') AS xt
  FROM w GROUP BY ALL)
SELECT experiment_id, cohort_week, control_users, treatment_users,
  CASE WHEN control_users > 0 THEN xc / control_users END AS control_rate,
  CASE WHEN treatment_users > 0 THEN xt / treatment_users END AS treatment_rate,
  CASE WHEN treatment_users > 0 THEN xt / treatment_users END - CASE WHEN control_users > 0 THEN xc / control_users END AS absolute_lift
FROM g"""

SEGMENT_EXPLORER_SQL = f"""WITH {_UF_CTE}, cuts AS (
  SELECT experiment_id, 'device' AS dimension, device AS segment, variant, purchased, revenue FROM uf
  UNION ALL SELECT experiment_id, 'acquisition_channel', acquisition_channel, variant, purchased, revenue FROM uf
  UNION ALL SELECT experiment_id, 'all', 'All users', variant, purchased, revenue FROM uf),
g AS (SELECT experiment_id, dimension, segment, variant, count(*)::BIGINT AS users,
             sum(purchased)::BIGINT AS purchasers, sum(revenue) AS revenue FROM cuts GROUP BY ALL)
SELECT experiment_id, dimension, segment, variant, users, purchasers, {_pct('purchasers', 'users')} AS conversion_pct,
       {_money('revenue', 'users')} AS revenue_per_user
FROM g"""

MULTI_ARM_COMPARISONS_SQL = f"""WITH {_UF_CTE}, {_PLAN_CTE}, a AS (
  SELECT experiment_id, variant, count(*)::BIGINT AS n, sum(purchased)::BIGINT AS x FROM uf GROUP BY ALL),
j AS (
  SELECT t.experiment_id, t.variant, coalesce(c.n, 0) AS nc, coalesce(c.x, 0) AS xc, t.n AS nt, t.x AS xt
  FROM a t LEFT JOIN a c ON c.experiment_id = t.experiment_id AND c.variant = 'control'
  WHERE t.variant IS NOT NULL AND t.variant <> 'control'),
r AS (SELECT j.*, coalesce(plan.alpha, 0.05) AS alpha,
        CASE WHEN nc > 0 THEN xc / nc END AS pc, CASE WHEN nc > 0 THEN xt / nt END AS pt,
        (xc + xt) / (nc + nt) AS pool FROM j LEFT JOIN plan USING (experiment_id)),
z AS (SELECT *, CASE WHEN pc IS NULL THEN NULL WHEN sqrt(pool * (1 - pool) * (1 / nc + 1 / nt)) = 0 THEN 0.0
                     ELSE (pt - pc) / sqrt(pool * (1 - pool) * (1 / nc + 1 / nt)) END AS z_score,
             sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) AS se FROM r),
x AS (SELECT *, abs(z_score) / sqrt(2) AS x FROM z)
SELECT experiment_id, variant, nc AS control_users, nt AS arm_users, pc AS control_rate, pt AS arm_rate,
  pt - pc AS absolute_lift, CASE WHEN pc = 0 THEN 0.0 ELSE (pt - pc) / pc END AS relative_lift,
  z_score, {_erfc('x')} AS p_value, pt - pc - 1.96 * se AS ci_low, pt - pc + 1.96 * se AS ci_high,
  coalesce({_erfc('x')} < alpha, false) AS significant
FROM x"""

REVENUE_WELCH_TEST_SQL = f"""WITH {_UF_CTE}, g AS (
  SELECT experiment_id,
    count(*) FILTER (WHERE variant = 'control') AS nc, count(*) FILTER (WHERE variant = 'treatment') AS nt,
    avg(revenue::DOUBLE) FILTER (WHERE variant = 'control') AS mc, avg(revenue::DOUBLE) FILTER (WHERE variant = 'treatment') AS mt,
    var_samp(revenue::DOUBLE) FILTER (WHERE variant = 'control') AS vc, var_samp(revenue::DOUBLE) FILTER (WHERE variant = 'treatment') AS vt
  FROM uf GROUP BY experiment_id),
s AS (SELECT *, CASE WHEN nc > 0 AND nt > 0 THEN mt - mc END AS diff,
             CASE WHEN nc >= 2 AND nt >= 2 THEN sqrt(vc / nc + vt / nt) END AS se FROM g),
t AS (SELECT *, CASE WHEN se > 0 THEN diff / se END AS t_stat FROM s),
x AS (SELECT *, abs(t_stat) / sqrt(2) AS x FROM t)
SELECT experiment_id, mc AS control_mean, mt AS treatment_mean, diff, se, t_stat, {_erfc('x')} AS p_value,
       diff - 1.96 * se AS ci_low, diff + 1.96 * se AS ci_high
FROM x"""

GUARDRAIL_REFUND_RATE_SQL = f"""WITH {_UF_CTE}, o AS (
  SELECT user_id, count(*) AS orders, count(*) FILTER (WHERE status = 'refunded') AS refunds
  FROM ({_CURRENT_ORDERS}) GROUP BY user_id),
g AS (SELECT experiment_id,
    coalesce(sum(orders) FILTER (WHERE variant = 'control'), 0)::BIGINT AS control_orders,
    coalesce(sum(refunds) FILTER (WHERE variant = 'control'), 0)::BIGINT AS control_refunds,
    coalesce(sum(orders) FILTER (WHERE variant = 'treatment'), 0)::BIGINT AS treatment_orders,
    coalesce(sum(refunds) FILTER (WHERE variant = 'treatment'), 0)::BIGINT AS treatment_refunds
  FROM uf LEFT JOIN o USING (user_id) GROUP BY experiment_id),
r AS (SELECT *, CASE WHEN control_orders > 0 THEN control_refunds / control_orders END AS rc,
             CASE WHEN treatment_orders > 0 THEN treatment_refunds / treatment_orders END AS rt,
             (control_refunds + treatment_refunds) / nullif(control_orders + treatment_orders, 0) AS pool FROM g),
z AS (SELECT *, CASE WHEN control_orders = 0 OR treatment_orders = 0 THEN NULL
                     WHEN sqrt(pool * (1 - pool) * (1 / control_orders + 1 / treatment_orders)) = 0 THEN 0.0
                     ELSE (rt - rc) / sqrt(pool * (1 - pool) * (1 / control_orders + 1 / treatment_orders)) END AS z_score FROM r),
x AS (SELECT *, abs(z_score) / sqrt(2) AS x FROM z)
SELECT experiment_id, control_orders, control_refunds, treatment_orders, treatment_refunds,
       rc AS control_refund_rate, rt AS treatment_refund_rate, rt - rc AS rate_diff, z_score, {_erfc('x')} AS p_value
FROM x"""

ASSIGN_VARIANTS_SQL = """WITH u AS (SELECT DISTINCT user_id FROM shoppers WHERE user_id IS NOT NULL),
b AS (SELECT user_id, CAST(('0x' || substr(md5('chk_progress_bar_v3:' || user_id), 1, 8))::UBIGINT AS BIGINT) AS bucket FROM u)
SELECT 'chk_progress_bar_v3' AS experiment_id, user_id, bucket,
       CASE WHEN bucket < 0.5 * 4294967296 THEN 'control' ELSE 'treatment' END AS variant
FROM b"""

# Query name -> reference SQL.
ORACLE_SQL: dict[str, str] = {
    "event_flags": EVENT_FLAGS_SQL,
    "user_revenue": USER_REVENUE_SQL,
    "user_funnel": USER_FUNNEL_SQL,
    "funnel_summary": FUNNEL_SUMMARY_SQL,
    "experiment_summary": EXPERIMENT_SUMMARY_SQL,
    "segment_results": SEGMENT_RESULTS_SQL,
    "acquisition_results": ACQUISITION_RESULTS_SQL,
    "country_results": COUNTRY_RESULTS_SQL,
    "daily_experiment_results": DAILY_EXPERIMENT_RESULTS_SQL,
    "arm_counts": ARM_COUNTS_SQL,
    "conversion_lift": CONVERSION_LIFT_SQL,
    "two_proportion_test": TWO_PROPORTION_TEST_SQL,
    "lift_confidence_interval": LIFT_CONFIDENCE_INTERVAL_SQL,
    "sample_ratio_mismatch": SAMPLE_RATIO_MISMATCH_SQL,
    "required_sample_size": REQUIRED_SAMPLE_SIZE_SQL,
    "power_check": POWER_CHECK_SQL,
    "check_variant_domain": CHECK_VARIANT_DOMAIN_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_single_assignment": CHECK_SINGLE_ASSIGNMENT_SQL,
    "check_both_variants": CHECK_BOTH_VARIANTS_SQL,
    "time_quarantine": TIME_QUARANTINE_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "session_funnel": SESSION_FUNNEL_SQL,
    "headline_kpis": HEADLINE_KPIS_SQL,
    "funnel_stage_reach": FUNNEL_STAGE_REACH_SQL,
    "funnel_step_lift": FUNNEL_STEP_LIFT_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "largest_funnel_drop": LARGEST_FUNNEL_DROP_SQL,
    "experiment_overlap": EXPERIMENT_OVERLAP_SQL,
    "top_event_users": TOP_EVENT_USERS_SQL,
    "pre_assignment_activity": PRE_ASSIGNMENT_ACTIVITY_SQL,
    "purchase_order_reconciliation": PURCHASE_ORDER_RECONCILIATION_SQL,
    "weekly_cohort_lift": WEEKLY_COHORT_LIFT_SQL,
    "segment_explorer": SEGMENT_EXPLORER_SQL,
    "multi_arm_comparisons": MULTI_ARM_COMPARISONS_SQL,
    "revenue_welch_test": REVENUE_WELCH_TEST_SQL,
    "guardrail_refund_rate": GUARDRAIL_REFUND_RATE_SQL,
    "assign_variants": ASSIGN_VARIANTS_SQL,
}
