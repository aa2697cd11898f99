"""Truncated GEV distribution as Spark column expressions.

Parameters are ``loc``, ``scale`` and shape ``c`` with the sign convention in
which negative ``c`` gives a heavy upper tail (the negative of the textbook
xi; ``c = 0`` is the Gumbel case).  With ``z = (r - loc) / scale`` and
``u = 1 - c z``::

    c != 0:  G = exp(-u^(1/c))     g = u^(1/c - 1) G / scale   Q(p) = loc + scale (1 - (-ln p)^c) / c
    c == 0:  G = exp(-exp(-z))     g = exp(-z) G / scale       Q(p) = loc - scale ln(-ln p)
    u <= 0:  g = 0; G = 0 when c < 0 and 1 when c > 0

The distribution is truncated at the probable maximum ``pmp`` by the
constant ``K = 1 / G(pmp)`` (``K = 1`` without a pmp).  Truncation only
rescales, so above the pmp ``F = K G`` exceeds 1 and the return period
turns negative; both are kept as they are.

Every expression guards its domain, so ANSI mode never sees a division by
zero or a logarithm of a non-positive number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def gev_cdf(r, loc, scale, c) -> Column:
    """Untruncated G(r)."""
    r, loc, scale, c = map(_c, (r, loc, scale, c))
    z = (r - loc) / scale
    u = F.lit(1.0) - c * z
    safe_c = F.when(c != 0, c).otherwise(F.lit(1.0))
    nonzero = F.when(u > 0, F.exp(-F.pow(F.when(u > 0, u).otherwise(F.lit(1.0)), F.lit(1.0) / safe_c))).otherwise(
        F.when(c < 0, F.lit(0.0)).otherwise(F.lit(1.0))
    )
    return F.when(c == 0, F.exp(-F.exp(-z))).otherwise(nonzero)


def gev_pdf(r, loc, scale, c) -> Column:
    """Untruncated g(r)."""
    r, loc, scale, c = map(_c, (r, loc, scale, c))
    z = (r - loc) / scale
    u = F.lit(1.0) - c * z
    g = gev_cdf(r, loc, scale, c)
    safe_c = F.when(c != 0, c).otherwise(F.lit(1.0))
    safe_u = F.when(u > 0, u).otherwise(F.lit(1.0))
    nonzero = F.when(u > 0, F.pow(safe_u, F.lit(1.0) / safe_c - 1) * g / scale).otherwise(F.lit(0.0))
    return F.when(c == 0, F.exp(-z) * g / scale).otherwise(nonzero)


def gev_ppf(q, loc, scale, c) -> Column:
    """Untruncated quantile Q(q) for 0 < q < 1; NULL outside."""
    q, loc, scale, c = map(_c, (q, loc, scale, c))
    inside = (q > 0) & (q < 1)
    safe_q = F.when(inside, q).otherwise(F.lit(0.5))
    t = -F.log(safe_q)
    safe_c = F.when(c != 0, c).otherwise(F.lit(1.0))
    value = F.when(c == 0, loc - scale * F.log(t)).otherwise(loc + scale * (F.lit(1.0) - F.pow(t, c)) / safe_c)
    return F.when(inside, value)


def truncation_k(pmp, loc, scale, c) -> Column:
    """K = 1 / G(pmp); 1 when pmp is NULL; NULL when G(pmp) = 0."""
    pmp = _c(pmp)
    g = gev_cdf(pmp, loc, scale, c)
    return F.when(pmp.isNull(), F.lit(1.0)).when(g > 0, F.lit(1.0) / g)


def truncated_cdf(r, loc, scale, c, k) -> Column:
    """F(r) = K G(r)."""
    return _c(k) * gev_cdf(r, loc, scale, c)


def truncated_pdf(r, loc, scale, c, k) -> Column:
    """K g(r)."""
    return _c(k) * gev_pdf(r, loc, scale, c)


def truncated_ppf(p, loc, scale, c, k) -> Column:
    """Depth with truncated probability ``p``: Q(p / K); NULL when p/K is outside (0, 1)."""
    p, k = _c(p), _c(k)
    return gev_ppf(F.try_divide(p, k), loc, scale, c)


def return_period(prob, atom_prob) -> Column:
    """T = 1 / ((1 - a)(1 - F)); NULL when |1 - F| < 1e-12."""
    prob, atom_prob = _c(prob), _c(atom_prob)
    denom = (F.lit(1.0) - atom_prob) * (F.lit(1.0) - prob)
    return F.when(F.abs(F.lit(1.0) - prob) >= 1e-12, F.try_divide(F.lit(1.0), denom))


def interval_probability(return_interval, atom_prob) -> Column:
    """Non-exceedance probability of a return interval: 1 - 1 / (RI (1 - a))."""
    ri, a = _c(return_interval), _c(atom_prob)
    return F.lit(1.0) - F.try_divide(F.lit(1.0), ri * (F.lit(1.0) - a))
