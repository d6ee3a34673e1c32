"""Tail probabilities used to finish small aggregates on the driver.

Only scalars pass through here (a t statistic, an F statistic, a KS
distance), never rows. Implemented from the standard series and continued
fractions so no extra scientific library is needed.
"""

from __future__ import annotations

import math


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta (Lentz's method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    bt = math.exp(lbt)
    if x < (a + 1.0) / (a + b + 2.0):
        return bt * _betacf(a, b, x) / a
    return 1.0 - bt * _betacf(b, a, 1.0 - x) / b


def t_two_sided(t: float | None, df: float) -> float | None:
    """Two-sided p-value of a t statistic with df degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper(f: float | None, d1: float, d2: float) -> float | None:
    """Upper tail P(F > f) of the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def normal_two_sided(z: float | None) -> float | None:
    """Two-sided p-value of a standard normal statistic."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def kolmogorov_upper(x: float) -> float:
    """Asymptotic P(K > x) of the Kolmogorov distribution."""
    if x <= 0:
        return 1.0
    if x < 1.0:
        # Alternate form converges faster for small x.
        k = math.sqrt(2 * math.pi) / x
        s = sum(math.exp(-((2 * i - 1) ** 2) * math.pi ** 2 / (8 * x * x)) for i in range(1, 60))
        return max(0.0, min(1.0, 1.0 - k * s))
    s = 0.0
    for i in range(1, 200):
        term = (-1) ** (i - 1) * math.exp(-2.0 * i * i * x * x)
        s += term
        if abs(term) < 1e-18:
            break
    return max(0.0, min(1.0, 2.0 * s))


def smirnov_exact_upper(d: float, m: int, n: int) -> float:
    """Exact P(D >= d) of the two-sided two-sample Smirnov statistic
    (continuous data), by counting monotone lattice paths from (0, 0) to
    (m, n) that stay strictly inside |i/m - j/n| < d."""
    if m <= 0 or n <= 0:
        return 1.0
    eps = 1e-7
    q = d - eps
    # u[j]: scaled number of admissible paths to (i, j).
    u = [0.0] * (n + 1)
    for j in range(n + 1):
        u[j] = 0.0 if abs(j / n) >= q else 1.0
        if j > 0 and u[j] == 0.0:
            # once a path is cut along the first row, later cells are unreachable
            for jj in range(j, n + 1):
                u[jj] = 0.0
            break
    for i in range(1, m + 1):
        w = i / (i + n)
        u[0] = 0.0 if abs(i / m) >= q else w * u[0]
        for j in range(1, n + 1):
            if abs(i / m - j / n) >= q:
                u[j] = 0.0
            else:
                u[j] = w * u[j] + u[j - 1]
    # u[n] = paths / C(m+n, n) after the running scaling by i/(i+n).
    return max(0.0, min(1.0, 1.0 - u[n]))
