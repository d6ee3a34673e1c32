"""Least squares from moments: fit, coefficient table, training summary,
predictions as column expressions, leave-one-out residuals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.distributions import f_upper, t_two_sided
from strata.operators.moments import Moments

# A predictor counts as a linear combination of earlier ones when its residual
# sum of squares on them is below ALIAS_TOL times its own (on the unit-diagonal
# scaled matrix). QR fits usually test the norm ratio against 1e-7, i.e. 1e-14
# on sums of squares; the moments are accurate to a few units of 1e-15, so the
# test sits at 1e-13: exact duplicates fall far below it, while valid but
# ill-conditioned spline columns (ratios near 1e-10) are kept.
ALIAS_TOL = 1e-13

COEF_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def independent_columns(cross: np.ndarray, tol: float = ALIAS_TOL) -> list[int]:
    """Indices of columns kept in order: a column is dropped when its residual
    sum of squares on the kept earlier columns is at most ``tol`` times its own."""
    kept: list[int] = []
    for j in range(cross.shape[0]):
        cjj = cross[j, j]
        if cjj <= 0:
            continue
        if kept:
            ck = cross[np.ix_(kept, kept)]
            cj = cross[kept, j]
            resid = cjj - cj @ np.linalg.solve(ck, cj)
        else:
            resid = cjj
        if resid > tol * cjj:
            kept.append(j)
    return kept


@dataclass
class LinearFit:
    """A fitted least-squares model with intercept."""

    terms: list[str]
    coef: np.ndarray  # NaN for aliased terms
    intercept: float
    n: float
    rss: float
    tss: float
    kept: list[int]
    x_mean: np.ndarray
    inv_kept: np.ndarray  # inverse centred cross-product of kept predictors
    extra: dict = field(default_factory=dict)

    @property
    def p(self) -> int:
        return len(self.kept)

    @property
    def df_residual(self) -> float:
        return self.n - self.p - 1

    @property
    def sigma2(self) -> float | None:
        return self.rss / self.df_residual if self.df_residual > 0 else None

    def prediction(self, columns: Sequence[str | Column] | None = None) -> Column:
        """Fitted equation as a column expression (NULL if an input is NULL)."""
        cols = columns if columns is not None else self.terms
        expr = F.lit(float(self.intercept))
        for j in self.kept:
            c = cols[j]
            c = F.col(c) if isinstance(c, str) else c
            expr = expr + F.lit(float(self.coef[j])) * c.cast("double")
        return expr

    def coefficient_rows(self) -> list[tuple]:
        s2 = self.sigma2
        rows = []
        se_i = None
        if s2 is not None:
            xm = self.x_mean[self.kept]
            se_i = math.sqrt(s2 * (1.0 / self.n + xm @ self.inv_kept @ xm)) if self.p else math.sqrt(s2 / self.n)
        rows.append(_coef_row("(Intercept)", self.intercept, se_i, self.df_residual))
        pos = {j: i for i, j in enumerate(self.kept)}
        for j, name in enumerate(self.terms):
            if j in pos and s2 is not None:
                se = math.sqrt(s2 * self.inv_kept[pos[j], pos[j]])
                rows.append(_coef_row(name, self.coef[j], se, self.df_residual))
            elif j in pos:
                rows.append((name, float(self.coef[j]), None, None, None))
            else:
                rows.append((name, None, None, None, None))
        return rows

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.coefficient_rows(), COEF_SCHEMA)

    def summary(self) -> dict:
        n, p = self.n, self.p
        dfr = self.df_residual
        r2 = 1.0 - self.rss / self.tss if self.tss > 0 else None
        adj = 1.0 - (1.0 - r2) * (n - 1) / dfr if (r2 is not None and dfr > 0) else None
        sigma = math.sqrt(self.rss / dfr) if dfr > 0 else None
        fstat = pval = None
        if p > 0 and dfr > 0 and self.rss > 0:
            fstat = ((self.tss - self.rss) / p) / (self.rss / dfr)
            pval = f_upper(fstat, p, dfr)
        loglik = -n / 2.0 * (math.log(2 * math.pi * self.rss / n) + 1.0) if self.rss > 0 else None
        aic = -2 * loglik + 2 * (p + 2) if loglik is not None else None
        bic = -2 * loglik + math.log(n) * (p + 2) if loglik is not None else None
        return dict(
            r_squared=r2, adj_r_squared=adj, sigma=sigma, statistic=fstat, p_value=pval, df=int(p),
            loglik=loglik, aic=aic, bic=bic, deviance=float(self.rss), df_residual=int(dfr), nobs=int(n),
        )


def _coef_row(name, est, se, dfr):
    if se is None or se == 0 or est is None:
        return (name, float(est) if est is not None else None, se, None, None)
    t = est / se
    return (name, float(est), float(se), float(t), t_two_sided(t, dfr))


def ols_from_moments(m: Moments, terms: Sequence[str], y_index: int = 0) -> LinearFit:
    """Least squares with intercept of column ``y_index`` on the other columns of
    ``m`` (given in ``terms`` order).

    The centred cross-product matrix is first scaled to unit diagonal, so the
    solve only meets the collinearity of the predictors, not their units
    (spline and polynomial columns can differ in scale by many orders).
    """
    p_all = len(m.mean)
    xi = [i for i in range(p_all) if i != y_index]
    cxx = m.cross[np.ix_(xi, xi)]
    cxy = m.cross[xi, y_index]
    tss = float(m.cross[y_index, y_index])
    sc = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
    sc = np.where(sc > 0, sc, 1.0)
    rxx = cxx / np.outer(sc, sc)
    rxy = cxy / sc
    kept = independent_columns(rxx)
    coef = np.full(len(xi), np.nan)
    if kept:
        rk = rxx[np.ix_(kept, kept)]
        inv_r = np.linalg.inv(rk)
        b = (inv_r @ rxy[kept]) / sc[kept]
        coef[kept] = b
        inv = inv_r / np.outer(sc[kept], sc[kept])
        rss = max(tss - float(cxy[kept] @ b), 0.0)
    else:
        inv = np.zeros((0, 0))
        b = np.zeros(0)
        rss = tss
    x_mean = m.mean[xi]
    intercept = float(m.mean[y_index] - (x_mean[kept] @ b if kept else 0.0))
    return LinearFit(list(terms), coef, intercept, m.n, rss, tss, kept, x_mean, inv)


def ols_fit(df: DataFrame, outcome: str, predictors: Sequence[str]) -> LinearFit:
    """Fit on complete rows of ``df`` (one aggregate job)."""
    from strata.operators.moments import collect_moments

    cols = [outcome, *predictors]
    m = collect_moments(df, cols)[()]
    return ols_from_moments(m, predictors, 0)


def leverage(fit: LinearFit, columns: Sequence[str] | None = None) -> Column:
    """Hat value of a training row: 1/n + (x - mean)' C^-1 (x - mean)."""
    cols = columns if columns is not None else fit.terms
    d = [F.col(cols[j]).cast("double") - F.lit(float(fit.x_mean[j])) for j in fit.kept]
    expr = F.lit(1.0 / fit.n)
    for a in range(len(d)):
        for b in range(len(d)):
            v = float(fit.inv_kept[a, b])
            if v != 0.0:
                expr = expr + F.lit(v) * d[a] * d[b]
    return expr


def grouped_ols(df: DataFrame, outcome: str, predictors: Sequence[str], group_col: str,
                term_names: Sequence[str] | None = None, min_rows: int = 0) -> DataFrame:
    """One least-squares fit per group, solved on the executors.

    A grouped moments aggregate reduces every group to one row of sufficient
    statistics; ``applyInPandas`` then solves each group's small system where
    that row lives, so the number of groups never matters to the driver.
    Returns (group, term, estimate, n, r_squared); estimates are NULL for
    aliased terms and for groups with fewer than ``min_rows`` rows.
    """
    import pandas as pd

    from strata.operators.moments import _to_moments, moments_frame

    cols = [outcome, *predictors]
    names = list(term_names) if term_names is not None else ["(Intercept)", *predictors]
    from strata.session import ship_package

    ship_package(df.sparkSession)
    mom = moments_frame(df, cols, [group_col])
    p = len(cols)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            m = _to_moments(r, p)
            n = int(m.n)
            if n < min_rows or n == 0:
                est = [None] * len(names)
                r2 = None
            else:
                fit = ols_from_moments(m, predictors, 0)
                est = [fit.intercept] + [None if np.isnan(b) else float(b) for b in fit.coef]
                r2 = 1.0 - fit.rss / fit.tss if fit.tss > 0 else None
            for nm, e in zip(names, est):
                out.append((r[group_col], nm, e, n, r2))
        return pd.DataFrame(out, columns=[group_col, "term", "estimate", "n", "r_squared"])

    gtype = dict(df.dtypes)[group_col]
    schema_str = f"{group_col} {gtype}, term string, estimate double, n bigint, r_squared double"
    return mom.groupBy(group_col).applyInPandas(solve, schema_str)


def fit_linear_cols(df: DataFrame, outcome: str, predictors: Sequence[str]) -> LinearFit:
    """``ols_fit`` over rows where the outcome and every predictor are present."""
    cond = F.col(outcome).isNotNull()
    for c in predictors:
        cond = cond & F.col(c).isNotNull()
    return ols_fit(df.filter(cond), outcome, predictors)
