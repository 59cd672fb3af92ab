"""Statistical column expressions: normal and chi-square tails, quantiles, tests.

Spark has no erfc, chi-square or normal-quantile function, so they are built
from arithmetic and the `aggregate` higher-order function. They run once per
output group (experiment, segment, day), never per raw row.

erfc(x) for x >= 0 uses the Taylor series of erf in nested form below 2 and the
Laplace continued fraction from 2 up; the relative error is below 1e-13 and
erfc(0) is exactly 1. The normal quantile is Wichura's rational approximation
AS241, accurate to double precision. The chi-square upper tail uses the closed
forms for integer degrees of freedom.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_PI = math.sqrt(math.pi)
SQRT_2 = math.sqrt(2.0)

# Number of nested terms of the erf series (x < 2) and of the continued
# fraction (x >= 2).
ERF_SERIES_TERMS = 40
ERFC_FRACTION_TERMS = 60

# Fixed multiplier of the Wald interval for the lift.
WALD_MULTIPLIER = 1.96

# Coefficients of Wichura's algorithm AS241 (Applied Statistics 37, 1988) for
# the normal quantile, in the paper's order: numerator a0..a7 and denominator
# b1..b7 for |p - 0.5| <= 0.425; c0..c7 / d1..d7 for r = sqrt(-log(min(p, 1-p)))
# up to 5; e0..e7 / f1..f7 beyond.
AS241_A = (3.3871328727963666080e0, 1.3314166789178437745e+2, 1.9715909503065514427e+3,
           1.3731693765509461125e+4, 4.5921953931549871457e+4, 6.7265770927008700853e+4,
           3.3430575583588128105e+4, 2.5090809287301226727e+3)
AS241_B = (1.0, 4.2313330701600911252e+1, 6.8718700749205790830e+2, 5.3941960214247511077e+3,
           2.1213794301586595867e+4, 3.9307895800092710610e+4, 2.8729085735721942674e+4,
           5.2264952788528545610e+3)
AS241_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
           3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
           2.27238449892691845833e-2, 7.74545014278341407640e-4)
AS241_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
           1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
           1.05075007164441684324e-9)
AS241_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
           2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
           2.71155556874348757815e-5, 2.01033439929228813265e-7)
AS241_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
           7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
           2.04426310338993978564e-15)


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def let(value: Column, body) -> Column:
    """body(v) with v bound once to value.

    Composing column expressions copies shared subtrees; binding a value to a
    lambda variable keeps the expression tree linear in the formula size.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def erfc(x: Column | str) -> Column:
    """Complementary error function for x >= 0 (null in, null out)."""
    return let(_col(x).cast("double"), _erfc)


def _erfc(x: Column) -> Column:
    x2 = x * x
    series = F.aggregate(
        F.sequence(F.lit(ERF_SERIES_TERMS), F.lit(1), F.lit(-1)),
        F.lit(1.0),
        lambda acc, k: F.lit(1.0) + F.lit(2.0) * x2 * acc / (F.lit(2) * k + F.lit(1)),
    )
    small = F.lit(1.0) - F.lit(2.0) * x * F.exp(-x2) * series / F.lit(SQRT_PI)
    fraction = F.aggregate(
        F.sequence(F.lit(ERFC_FRACTION_TERMS), F.lit(1), F.lit(-1)),
        x,
        lambda acc, k: x + (k / F.lit(2.0)) / acc,
    )
    large = F.exp(-x2) / (fraction * F.lit(SQRT_PI))
    return F.when(x < 2, small).otherwise(large)


def normal_two_sided_p(z: Column | str) -> Column:
    """Two-sided standard normal tail probability erfc(|z| / sqrt 2)."""
    return erfc(F.abs(_col(z)) / F.lit(SQRT_2))


def normal_cdf(x: Column | str) -> Column:
    """Standard normal distribution function."""
    return let(_col(x).cast("double"), _normal_cdf)


def _normal_cdf(x: Column) -> Column:
    tail = F.lit(0.5) * erfc(F.abs(x) / F.lit(SQRT_2))
    return F.when(x >= 0, F.lit(1.0) - tail).otherwise(tail)


def _poly(coefs: tuple[float, ...], v: Column) -> Column:
    """coefs[0] + coefs[1] v + ... evaluated in nested (Horner) form."""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * v + F.lit(c)
    return acc


def normal_quantile(p: Column | str) -> Column:
    """Standard normal quantile for 0 < p < 1 (null outside), by AS241 to double precision."""
    return let(_col(p).cast("double"), _normal_quantile)


def _normal_quantile(p: Column) -> Column:
    q = p - F.lit(0.5)
    r_mid = F.lit(0.180625) - q * q
    mid = q * _poly(AS241_A, r_mid) / _poly(AS241_B, r_mid)

    def tail(r: Column) -> Column:
        near = _poly(AS241_C, r - F.lit(1.6)) / _poly(AS241_D, r - F.lit(1.6))
        far = _poly(AS241_E, r - F.lit(5.0)) / _poly(AS241_F, r - F.lit(5.0))
        x = F.when(r <= 5.0, near).otherwise(far)
        return F.when(q < 0, -x).otherwise(x)

    r_tail = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    value = F.when(F.abs(q) <= 0.425, mid).otherwise(let(r_tail, tail))
    return F.when((p > 0) & (p < 1), value)


def chi_square_sf(x: Column | str, df: Column | str) -> Column:
    """Upper tail P(X >= x) of a chi-square variable with integer df >= 1."""
    pair = F.struct(_col(x).cast("double").alias("x"), _col(df).cast("int").alias("k"))
    return let(pair, lambda v: _chi_square_sf(v["x"], v["k"]))


def _chi_square_sf(x: Column, k: Column) -> Column:
    y = x / F.lit(2.0)
    # Even df = 2m: exp(-y) * sum_{j<m} y^j / j!
    m_even = (k / F.lit(2)).cast("int")
    even_sum = F.aggregate(
        F.sequence(F.lit(0), m_even - F.lit(1)),
        F.struct(F.lit(1.0).alias("t"), F.lit(0.0).alias("s")),
        lambda acc, j: F.struct(
            F.when(j == 0, acc["t"]).otherwise(acc["t"] * y / j).alias("t"),
            (acc["s"] + F.when(j == 0, acc["t"]).otherwise(acc["t"] * y / j)).alias("s"),
        ),
    )["s"]
    even = F.exp(-y) * even_sum
    # Odd df = 2m + 1: erfc(sqrt y) + exp(-y) * sum_{j=1..m} y^(j-1/2) / Gamma(j+1/2)
    m_odd = ((k - F.lit(1)) / F.lit(2)).cast("int")
    first = F.lit(2.0) * F.sqrt(y / F.lit(math.pi))
    odd_sum = F.aggregate(
        F.sequence(F.lit(0), m_odd),
        F.struct(F.lit(0.0).alias("t"), F.lit(0.0).alias("s")),
        lambda acc, j: F.struct(
            F.when(j == 0, F.lit(0.0)).when(j == 1, first)
            .otherwise(acc["t"] * y / (j - F.lit(0.5))).alias("t"),
            (acc["s"] + F.when(j == 0, F.lit(0.0)).when(j == 1, first)
             .otherwise(acc["t"] * y / (j - F.lit(0.5)))).alias("s"),
        ),
    )["s"]
    odd = erfc(F.sqrt(y)) + F.exp(-y) * odd_sum
    return F.when((k >= 1) & (x >= 0), F.when(F.pmod(k, F.lit(2)) == 0, even).otherwise(odd))


def two_proportion(nc: Column, xc: Column, nt: Column, xt: Column) -> dict[str, Column]:
    """Rates, lifts, pooled z-test and unpooled Wald interval from arm counts.

    All outputs are null when either arm is empty. relative_lift is 0 when the
    control rate is 0; z is 0 when the pooled standard error is 0.
    """
    nc, xc, nt, xt = (c.cast("double") for c in (nc, xc, nt, xt))
    ok = (nc > 0) & (nt > 0)
    pc = F.when(ok, xc / nc)
    pt = F.when(ok, xt / nt)
    d = pt - pc
    pooled = (xc + xt) / (nc + nt)
    se_pooled = let(pooled, lambda p: F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / nc + F.lit(1.0) / nt)))
    z = F.when(ok, let(se_pooled, lambda se: F.when(se == 0, F.lit(0.0)).otherwise(d / se)))
    se_wald = F.sqrt(pc * (F.lit(1.0) - pc) / nc + pt * (F.lit(1.0) - pt) / nt)
    return {
        "control_rate": pc,
        "treatment_rate": pt,
        "absolute_lift": d,
        "relative_lift": F.when(pc == 0, F.lit(0.0)).otherwise(d / pc),
        "z_score": z,
        "p_value": normal_two_sided_p(z),
        "ci_low": d - F.lit(WALD_MULTIPLIER) * se_wald,
        "ci_high": d + F.lit(WALD_MULTIPLIER) * se_wald,
    }


def srm_chi_square(nc: Column, nt: Column, control_share: Column) -> Column:
    """Pearson chi-square of two arm counts against a planned control share; null unless both shares are above 0."""
    nc, nt, s = nc.cast("double"), nt.cast("double"), control_share.cast("double")
    n = nc + nt
    ec = s * n
    et = (F.lit(1.0) - s) * n
    return F.when((n > 0) & (s > 0) & (s < 1), (nc - ec) * (nc - ec) / ec + (nt - et) * (nt - et) / et)


def srm_p_value(chi: Column) -> Column:
    """Upper tail of a chi-square variable with one degree of freedom."""
    return erfc(F.sqrt(chi / F.lit(2.0)))


def required_sample_size(baseline: Column, mde: Column, alpha: Column, power: Column) -> Column:
    """Users per arm to detect an absolute lift mde from a baseline rate.

    ceil((za sqrt(2m(1-m)) + zb sqrt(b(1-b) + q(1-q)))^2 / mde^2), q = b + mde,
    m = (b + q) / 2, za the quantile at 1 - alpha/2 and zb at power. Null for a
    baseline outside (0, 1), q >= 1 or mde <= 0.
    """
    za = normal_quantile(F.lit(1.0) - alpha.cast("double") / F.lit(2.0))
    zb = normal_quantile(power.cast("double"))
    return required_from_quantiles(baseline, mde, za, zb)


def required_from_quantiles(baseline: Column, mde: Column, za: Column, zb: Column) -> Column:
    """required_sample_size with the two normal quantiles already computed."""
    pack = F.struct(baseline.cast("double").alias("b"), mde.cast("double").alias("mde"),
                    za.alias("za"), zb.alias("zb"))

    return let(pack, lambda v: required_formula(v["b"], v["mde"], v["za"], v["zb"]))


def required_formula(b: Column, mde: Column, za: Column, zb: Column) -> Column:
    """The sample-size formula over plain column references (no binding)."""
    q = b + mde
    m = (b + q) / F.lit(2.0)
    root = (za * F.sqrt(F.lit(2.0) * m * (F.lit(1.0) - m))
            + zb * F.sqrt(b * (F.lit(1.0) - b) + q * (F.lit(1.0) - q)))
    n = F.ceil(root * root / (mde * mde)).cast("long")
    valid = b.isNotNull() & (b > 0) & (b < 1) & (mde > 0) & (q < 1)
    return F.when(valid, n)
