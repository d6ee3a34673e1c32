"""Feature steps learned on training rows and applied to all rows as column
expressions: normalisation, indicator columns, orthogonal polynomials,
natural cubic splines and a correlation filter."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.metrics import safe_corr


# ---------------------------------------------------------------- normalisation

@dataclass
class Scaler:
    """(x - mean) / sd per column; a column with sd 0 or undefined maps to NULL."""

    columns: list[str]
    means: dict[str, float | None]
    sds: dict[str, float | None]

    def expr(self, c: str, source: Column | None = None) -> Column:
        x = source if source is not None else F.col(c)
        m, s = self.means[c], self.sds[c]
        if m is None or s is None or not s > 0:
            return F.lit(None).cast("double")
        return (x.cast("double") - F.lit(m)) / F.lit(s)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[self.expr(c).alias(c) if c in self.columns else F.col(c) for c in df.columns])


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> Scaler:
    """Means and sample standard deviations over non-NULL training values (one aggregate)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    row = train.agg(*aggs).collect()[0]
    return Scaler(list(cols), {c: row[f"m{i}"] for i, c in enumerate(cols)},
                  {c: row[f"s{i}"] for i, c in enumerate(cols)})


# ---------------------------------------------------------------- orthogonal polynomials

@dataclass
class OrthoPoly:
    """Polynomials p_1..p_d in x orthonormal over the fit rows: p_k(x) = sum_j
    coef[k, j] * z^j with z = (x - center) / scale."""

    center: float
    scale: float
    coef: np.ndarray  # (degree, degree + 1)

    def exprs(self, x: Column, names: Sequence[str]) -> list[Column]:
        z = (x.cast("double") - F.lit(self.center)) / F.lit(self.scale)
        out = []
        for k, nm in enumerate(names):
            e = F.lit(0.0)
            for j in range(self.coef.shape[1] - 1, -1, -1):  # Horner
                e = e * z + F.lit(float(self.coef[k, j]))
            out.append(e.alias(nm))
        return out


def fit_orthogonal_poly(train: DataFrame, col: str, degree: int) -> OrthoPoly:
    """Power sums of the standardised variable up to 2 * degree (one
    aggregate) give the Gram matrix of 1, z, ..., z^d; its Cholesky factor
    turns the monomials into orthonormal polynomials (mean 0 follows from
    orthogonality to the constant), each with a positive leading coefficient."""
    st = train.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s"), F.count(col).alias("n")).collect()[0]
    center, scale = float(st["m"]), float(st["s"] or 1.0) or 1.0
    z = (F.col(col).cast("double") - F.lit(center)) / F.lit(scale)
    sums = train.filter(F.col(col).isNotNull()).agg(*[F.sum(F.pow(z, k)).alias(f"z{k}") for k in range(2 * degree + 1)]).collect()[0]
    s = [float(sums[f"z{k}"]) for k in range(2 * degree + 1)]
    gram = np.array([[s[i + j] for j in range(degree + 1)] for i in range(degree + 1)])
    L = np.linalg.cholesky(gram)
    Linv = np.linalg.inv(L)  # rows: orthonormal basis coefficients on monomials
    coef = Linv[1:, :]  # drop the constant polynomial
    for k in range(degree):
        if coef[k, k + 1] < 0:
            coef[k] = -coef[k]
    return OrthoPoly(center, scale, coef)


# ---------------------------------------------------------------- natural splines

@dataclass
class NaturalSpline:
    """Natural cubic spline basis with boundary knots lo, hi and interior knots;
    df = number of interior knots + 1 columns, linear beyond the boundary."""

    knots: list[float]  # boundary and interior, sorted, distinct

    @property
    def df(self) -> int:
        return len(self.knots) - 1

    def exprs(self, x: Column, names: Sequence[str]) -> list[Column]:
        """Truncated-power form: x and d_j - d_(K-1) for j = 1..K-2, with
        d_j = ((x - k_j)+^3 - (x - k_K)+^3) / (k_K - k_j). Computed on x
        rescaled to the boundary range for conditioning; any basis of the same
        span gives the same least-squares fit."""
        k = self.knots
        lo, hi = k[0], k[-1]
        width = (hi - lo) if hi > lo else 1.0
        t = (x.cast("double") - F.lit(lo)) / F.lit(width)
        kk = [(v - lo) / width for v in k]
        K = len(kk)

        def pos3(e: Column) -> Column:
            return F.pow(F.greatest(e, F.lit(0.0)), 3)

        def d(j: int) -> Column:
            return (pos3(t - F.lit(kk[j])) - pos3(t - F.lit(kk[K - 1]))) / F.lit(kk[K - 1] - kk[j])

        cols = [t]
        if K > 2:
            dlast = d(K - 2)
            for j in range(0, K - 2):
                cols.append(d(j) - dlast)
        return [c.alias(n) for c, n in zip(cols, names)]

    def values(self, x: np.ndarray) -> np.ndarray:
        """The same basis for an array, a column each."""
        width = self.knots[-1] - self.knots[0] or 1.0
        t, k = (x - self.knots[0]) / width, (np.array(self.knots) - self.knots[0]) / width
        cube = np.maximum(t[:, None] - k, 0) ** 3
        d = (cube[:, :-1] - cube[:, -1:]) / (k[-1] - k[:-1])
        return np.column_stack([t, d[:, :-1] - d[:, -1:]]) if len(k) > 2 else t[:, None]


def spline_knots(boundary: tuple[float, float], interior: Sequence[float]) -> list[float]:
    ks = sorted(set([float(boundary[0]), *[float(v) for v in interior], float(boundary[1])]))
    return ks


# ---------------------------------------------------------------- correlation filter

def correlation_filter_plan(corr: np.ndarray, names: Sequence[str], threshold: float = 0.9) -> tuple[list[bool], list[float | None]]:
    """Greedy removal: while a pair has |r| above the threshold, take the pair
    with the largest |r| and drop the member with the larger mean |r| to the
    remaining columns (the later one on a tie). Returns kept flags and each
    column's largest |r| to the others. NaN correlations count as 0."""
    a = np.abs(np.nan_to_num(corr, nan=0.0))
    p = len(names)
    keep = [True] * p
    while True:
        idx = [i for i in range(p) if keep[i]]
        best = None
        for ii, i in enumerate(idx):
            for j in idx[ii + 1:]:
                if a[i, j] > threshold and (best is None or a[i, j] > best[0]):
                    best = (a[i, j], i, j)
        if best is None:
            break
        _, i, j = best

        def mean_abs(c):
            others = [o for o in idx if o != c]
            return float(np.mean(a[c, others])) if others else 0.0

        mi, mj = mean_abs(i), mean_abs(j)
        keep[i if mi > mj else j] = False
    max_r = []
    for i in range(p):
        others = [a[i, j] for j in range(p) if j != i and not np.isnan(corr[i, j])]
        max_r.append(float(max(others)) if others else None)
    return keep, max_r


def pairwise_correlations(train: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Pearson correlations over pairwise-complete rows, one aggregate."""
    aggs = []
    p = len(cols)
    for i in range(p):
        for j in range(i + 1, p):
            aggs.append(safe_corr(F.col(cols[i]), F.col(cols[j])).alias(f"r{i}_{j}"))
    row = train.agg(*aggs).collect()[0] if aggs else None
    out = np.eye(p)
    for i in range(p):
        for j in range(i + 1, p):
            v = row[f"r{i}_{j}"]
            v = float("nan") if v is None or (isinstance(v, float) and math.isnan(v)) else v
            out[i, j] = out[j, i] = v
    return out
