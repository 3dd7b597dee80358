"""Distribution functions for inference.

``norm_ppf`` is a pure Column expression (Wichura's algorithm AS 241, 1988),
so it stays in generated code when applied to every row.  Student-t and F
tail probabilities need the regularized incomplete beta function; it is
evaluated with NumPy inside Arrow-batched pandas UDFs, which only ever see
coefficient-sized inputs (one row per model term or per group).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Coefficients of Wichura's AS 241 (PPND16) rational approximations, highest power first.
_A = [2.5090809287301226727e3, 3.3430575583588128105e4, 6.7265770927008700853e4,
      4.5921953931549871457e4, 1.3731693765509461125e4, 1.9715909503065514427e3,
      1.3314166789178437745e2, 3.3871328727963666080e0]
_B = [5.2264952788528545610e3, 2.8729085735721942674e4, 3.9307895800092710610e4,
      2.1213794301586595867e4, 5.3941960214247511077e3, 6.8718700749205790830e2,
      4.2313330701600911252e1, 1.0]
_C = [7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1,
      1.27045825245236838258e0, 3.64784832476320460504e0, 5.76949722146069140550e0,
      4.63033784615654529590e0, 1.42343711074968357734e0]
_D = [1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2,
      1.48103976427480074590e-1, 6.89767334985100004550e-1, 1.67638483018380384940e0,
      2.05319162663775882187e0, 1.0]
_E = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3,
      2.65321895265761230930e-2, 2.96560571828504891230e-1, 1.78482653991729133580e0,
      5.46378491116411436990e0, 6.65790464350110377720e0]
_F = [2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5,
      7.86869131145613259100e-4, 1.48753612908506148525e-2, 1.36929880922735805310e-1,
      5.99832206555887937690e-1, 1.0]


def _horner(coefs, r: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * r + F.lit(c)
    return acc


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1); NULL outside."""
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = q * _horner(_A, r_central) / _horner(_B, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, 1 - p)))
    near = _horner(_C, r_tail - 1.6) / _horner(_D, r_tail - 1.6)
    far = _horner(_E, r_tail - 5.0) / _horner(_F, r_tail - 5.0)
    tail = F.when(r_tail <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when((p > 0) & (p < 1), F.when(F.abs(q) <= 0.425, central).otherwise(tail))


# ---- incomplete beta and the t / F distributions (NumPy, vectorised) ----

_lgamma = np.vectorize(math.lgamma, otypes=[float])


# The steps of the continued fraction grow with the larger shape; from here on the density is integrated instead.
_LARGE_SHAPE = 3000.0
_MOST_STEPS = 100_000


def _betacf(a, b, x):
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, _MOST_STEPS + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            return h
    raise ArithmeticError(f"incomplete beta function: no convergence in {_MOST_STEPS} steps")


def _beta_share_below(a, b, x):
    """I_x(a, b) for large a and b: the density on either side of x, relative to its peak, by Gauss-Legendre sums.

    Beyond 40 standard deviations from the peak the density is zero in floating point.
    """
    peak = (a - 1.0) / (a + b - 2.0)
    reach = 40.0 * np.sqrt(peak * (1.0 - peak) / (a + b))
    first, last = np.maximum(-reach, -peak), np.minimum(reach, 1.0 - peak)
    cut = np.clip(x - peak, first, last)
    nodes, weights = np.polynomial.legendre.leggauss(16)

    def area(low, high, panels: int = 128):
        half, total = (high - low) / (2 * panels), np.zeros_like(low)
        for k in range(panels):
            u = (low + half * (2 * k + 1))[:, None] + half[:, None] * nodes
            log_density = (a - 1.0)[:, None] * np.log1p(u / peak[:, None]) + (b - 1.0)[:, None] * np.log1p(-u / (1.0 - peak)[:, None])
            total += np.exp(log_density) @ weights * half
        return total

    below, above = area(first, cut), area(cut, last)
    return below / (below + above)


def _beta_shares_one_large(a, b, rest):
    """I_x(a, b) and its complement for large ``a`` and any smaller ``b``, from ``rest`` = 1 - x.

    With s the root of 1 - x, the density s^(2b - 1) (1 - s^2)^(a - 1) is one smooth hump of a
    width near a^(-1/2), also where b is below 1.  It is integrated on both sides of the
    cut by Gauss-Legendre sums, relative to its peak; the side above reaches as far as the
    density at the cut needs to fade, so small tails keep their digits.
    """
    power, cut, width = 2.0 * b - 1.0, np.sqrt(rest), 1.0 / np.sqrt(a)
    peak = np.sqrt(np.maximum(power, 0.0) / (np.maximum(power, 0.0) + 2.0 * (a - 1.0)))
    nodes, weights = np.polynomial.legendre.leggauss(16)

    top = power * np.log(np.maximum(peak, width)) + (a - 1.0) * np.log1p(-np.maximum(peak, width) ** 2)

    panels = 24
    spots = ((2.0 * np.arange(panels)[:, None] + 1.0 + nodes) / (2 * panels)).ravel()

    def area(low, high):
        length = np.maximum(high - low, 0.0)
        at = np.clip(low[:, None] + length[:, None] * spots, 1e-300, 1.0 - 1e-16)
        density = np.exp(power[:, None] * np.log(at) + (a - 1.0)[:, None] * np.log1p(-at * at) - top[:, None])
        return density @ np.tile(weights, panels) * length / (2 * panels)

    fading = 2.0 * (a - 1.0) * cut / np.maximum(1.0 - rest, 1e-16) - power / cut
    reach = np.where(fading > 0, np.minimum(40.0 * width, 45.0 / np.maximum(fading, 1e-300)), np.maximum(peak - cut, 0.0) + 20.0 * width)
    above = area(cut, np.minimum(cut + reach, 1.0))
    below = area(np.maximum(peak - 20.0 * width, 0.0), np.minimum(cut, peak + 20.0 * width))
    return above / (above + below), below / (above + below)


def betainc(a, b, x, rest=None):
    """Regularized incomplete beta I_x(a, b), element-wise; NaN where undefined.

    ``rest`` is 1 - x, for callers that know it to more digits than ``x`` has.
    """
    rest = 1.0 - np.asarray(x, dtype=float) if rest is None else np.asarray(rest, dtype=float)
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    a, b, x, rest = np.broadcast_arrays(a, b, x, rest)
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (rest == 0)] = 1.0
    mid = ok & (x > 0) & (rest > 0)
    large = mid & (np.minimum(a, b) > _LARGE_SHAPE)
    if large.any():
        out[large] = _beta_share_below(a[large], b[large], x[large])
    mid &= ~large
    for one, other, near, side in ((a, b, rest, 0), (b, a, x, 1)):
        large = mid & (one > _LARGE_SHAPE) & (other >= 0.5)
        if large.any():
            out[large] = _beta_shares_one_large(one[large], other[large], near[large])[side]
            mid &= ~large
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        lbt = _lgamma(am + bm) - _lgamma(am) - _lgamma(bm) + am * np.log(xm) + bm * np.log1p(-xm)
        bt = np.exp(lbt)
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = bt[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
        if (~direct).any():
            nd = ~direct
            res[nd] = 1.0 - bt[nd] * _betacf(bm[nd], am[nd], 1.0 - xm[nd]) / bm[nd]
        out[mid] = res
    return out


def t_two_sided_p(t, df):
    """Two-sided tail probability of Student's t."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    return betainc(df / 2.0, 0.5, df / (df + t * t), t * t / (df + t * t))


def t_cdf(t, df):
    """Cumulative distribution function of Student's t."""
    t = np.asarray(t, dtype=float)
    tail = 0.5 * t_two_sided_p(t, df)
    return np.where(t >= 0, 1.0 - tail, tail)


def t_ppf(p, df):
    """Quantile of Student's t by bisection on the CDF (vectorised)."""
    p = np.asarray(p, dtype=float)
    df = np.asarray(df, dtype=float)
    p, df = np.broadcast_arrays(p, df)
    lo = np.full(p.shape, -1e6)
    hi = np.full(p.shape, 1e6)
    for _ in range(100):
        mid = 0.5 * (lo + hi)
        below = t_cdf(mid, df) < p
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    out = 0.5 * (lo + hi)
    return np.where((p > 0) & (p < 1) & (df > 0), out, np.nan)


def f_sf(f, d1, d2):
    """Upper tail probability of the F distribution."""
    f = np.asarray(f, dtype=float)
    d1 = np.asarray(d1, dtype=float)
    d2 = np.asarray(d2, dtype=float)
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f), d1 * f / (d2 + d1 * f))


def _nan_to_none(values: np.ndarray) -> pd.Series:
    s = pd.Series(values, dtype="float64")
    return s.where(np.isfinite(s), None)


@F.pandas_udf(DoubleType())
def t_p_value_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Arrow-batched two-sided Student-t p-values."""
    return _nan_to_none(t_two_sided_p(t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)))


@F.pandas_udf(DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    """Arrow-batched Student-t quantiles."""
    return _nan_to_none(t_ppf(p.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)))


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value as a Column (NULL where undefined)."""
    return t_p_value_udf(t.cast("double"), df.cast("double"))


def t_quantile(p: Column, df: Column) -> Column:
    """Student-t quantile of ``p`` with ``df`` degrees of freedom as a Column."""
    return t_quantile_udf(p.cast("double"), df.cast("double"))
