"""Student's t distribution for the lift estimators.

Spark SQL has no t distribution, so the tail probability and the quantile are computed here, in
vectorised numpy, and exposed as pandas UDFs. They run once per result row (one per campaign or
group), after all aggregation, never per event.

The tail uses the regularised incomplete beta function, I_x(a, b), evaluated by its continued
fraction (modified Lentz method). For very large degrees of freedom, where the continued fraction
needs many terms, the t distribution is replaced by its asymptotic expansion around the normal,
whose error there is far below double precision.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300
_MAX_TERMS = 200_000
# Above this many degrees of freedom the asymptotic expansion is used.
_LARGE_DF = 1e6

_lgamma = np.vectorize(math.lgamma, otypes=[float])

# Functions here run inside Python workers; they travel by value, so executors need only
# numpy and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of I_x(a, b), converging fast for x < (a + 1) / (a + b + 2)."""
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    active = np.ones_like(x, dtype=bool)
    for m in range(1, _MAX_TERMS + 1):
        m2 = 2.0 * m
        # even step
        num = m * (b - m) * x / ((qam + m2) * (a + m2))
        d_new = 1.0 + num * d
        d_new = np.where(np.abs(d_new) < _TINY, _TINY, d_new)
        c_new = 1.0 + num / c
        c_new = np.where(np.abs(c_new) < _TINY, _TINY, c_new)
        d_new = 1.0 / d_new
        h_new = h * d_new * c_new
        # odd step
        num = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d2 = 1.0 + num * d_new
        d2 = np.where(np.abs(d2) < _TINY, _TINY, d2)
        c2 = 1.0 + num / c_new
        c2 = np.where(np.abs(c2) < _TINY, _TINY, c2)
        d2 = 1.0 / d2
        delta = d2 * c2
        h_new = h_new * delta
        h = np.where(active, h_new, h)
        c = np.where(active, c2, c)
        d = np.where(active, d2, d)
        active = active & (np.abs(delta - 1.0) > _EPS)
        if not active.any():
            break
    return h


def regularized_incomplete_beta(a, b, x) -> np.ndarray:
    """I_x(a, b) for arrays of a > 0, b > 0 and 0 <= x <= 1."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    out = np.where(x <= 0.0, 0.0, 1.0)
    inner = (x > 0.0) & (x < 1.0)
    if not inner.any():
        return out
    ai, bi, xi = a[inner], b[inner], x[inner]
    log_front = ai * np.log(xi) + bi * np.log1p(-xi) - (_lgamma(ai) + _lgamma(bi) - _lgamma(ai + bi))
    direct = xi < (ai + 1.0) / (ai + bi + 2.0)
    res = np.empty_like(xi)
    if direct.any():
        res[direct] = np.exp(log_front[direct]) * _beta_continued_fraction(
            ai[direct], bi[direct], xi[direct]
        ) / ai[direct]
    flip = ~direct
    if flip.any():
        res[flip] = 1.0 - np.exp(log_front[flip]) * _beta_continued_fraction(
            bi[flip], ai[flip], 1.0 - xi[flip]
        ) / bi[flip]
    out[inner] = res
    return out


def _normal_pdf(z):
    return np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)


def _upper_tail_large_df(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """P(T > t) for large df from the expansion of the t distribution around the normal."""
    t = np.abs(t)
    phi = _normal_pdf(t)
    normal_tail = 0.5 * np.vectorize(math.erfc, otypes=[float])(t / math.sqrt(2.0))
    first = (t**3 + t) / (4.0 * df)
    second = (3 * t**7 - 7 * t**5 - 5 * t**3 - 3 * t) / (96.0 * df**2)
    return normal_tail + phi * (first + second)


def t_two_sided_p_values(t, df) -> np.ndarray:
    """Two-sided p-value P(|T| >= |t|) for Student's t with df degrees of freedom."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    out = np.full(t.shape, np.nan)
    ok = np.isfinite(t) & np.isfinite(df) & (df > 0)
    large = ok & (df > _LARGE_DF)
    small = ok & ~large
    if small.any():
        ts, ds = t[small], df[small]
        out[small] = regularized_incomplete_beta(ds / 2.0, np.full_like(ds, 0.5), ds / (ds + ts * ts))
    if large.any():
        out[large] = 2.0 * _upper_tail_large_df(t[large], df[large])
    return np.clip(out, 0.0, 1.0)


def _t_cdf(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    p = t_two_sided_p_values(t, df)
    return np.where(t >= 0, 1.0 - 0.5 * p, 0.5 * p)


def _t_pdf(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    log_c = _lgamma((df + 1.0) / 2.0) - _lgamma(df / 2.0) - 0.5 * np.log(df * math.pi)
    return np.exp(log_c - (df + 1.0) / 2.0 * np.log1p(t * t / df))


def _normal_quantile(p: np.ndarray) -> np.ndarray:
    from statistics import NormalDist

    nd = NormalDist()
    return np.array([nd.inv_cdf(float(v)) for v in p], dtype=float)


def t_quantiles(p, df) -> np.ndarray:
    """The p-quantile of Student's t with df degrees of freedom, for 0 < p < 1."""
    p = np.asarray(p, dtype=float)
    df = np.asarray(df, dtype=float)
    out = np.full(p.shape, np.nan)
    ok = np.isfinite(p) & np.isfinite(df) & (df > 0) & (p > 0) & (p < 1)
    if not ok.any():
        return out
    pp, dd = p[ok], df[ok]
    z = _normal_quantile(pp)
    # Cornish-Fisher start, then Newton steps on the exact distribution function.
    t = z + (z**3 + z) / (4 * dd) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dd**2)
    one = dd == 1.0
    two = dd == 2.0
    t = np.where(one, np.tan(math.pi * (pp - 0.5)), t)
    t = np.where(two, (2 * pp - 1) / np.sqrt(np.maximum(2 * pp * (1 - pp), _TINY)), t)
    newton = ~(one | two)
    for _ in range(60):
        if not newton.any():
            break
        step = (_t_cdf(t, dd) - pp) / np.maximum(_t_pdf(t, dd), _TINY)
        step = np.where(newton, step, 0.0)
        t = t - step
        if np.all(np.abs(step) <= 1e-13 * np.maximum(1.0, np.abs(t))):
            break
    out[ok] = t
    return out


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Column function: two-sided Student's t p-value."""
    return pd.Series(t_two_sided_p_values(t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)))


@F.pandas_udf(T.DoubleType())
def t_quantile(p: pd.Series, df: pd.Series) -> pd.Series:
    """Column function: Student's t quantile."""
    return pd.Series(t_quantiles(p.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)))
