"""Single-response partial least squares from moments.

With predictors standardised (sample sd) and the outcome centred, PLS1 needs
only S = X'X and s = X'y: each component's direction is w = s/|s|, and
deflating X by its score t = Xw maps to S <- S - (Sw)(Sw)'/(w'Sw) and
s <- s - Sw (w's)/(w'Sw), which gives the same components as row-wise
NIPALS. Scores of any row are X_std R with R = W (P'W)^-1, so scoring is a
column expression. Every score has positive covariance with the outcome on
the fitting rows (t'y = |s| > 0).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.operators.moments import Moments


@dataclass
class PLSFit:
    terms: list[str]
    x_mean: np.ndarray
    x_sd: np.ndarray
    y_mean: float
    weights: np.ndarray  # W: p x a, unit columns
    rotations: np.ndarray  # R: p x a
    y_loadings: np.ndarray  # q: a

    @property
    def n_components(self) -> int:
        return self.weights.shape[1]

    def coefficients(self, k: int) -> tuple[float, np.ndarray]:
        """Intercept and raw-scale slopes of the k-component regression."""
        b_std = self.rotations[:, :k] @ self.y_loadings[:k]
        beta = b_std / self.x_sd
        return float(self.y_mean - self.x_mean @ beta), beta

    def score_exprs(self, k: int, names: list[str]) -> list[Column]:
        out = []
        for a in range(k):
            e = F.lit(0.0)
            for j, c in enumerate(self.terms):
                e = e + F.lit(float(self.rotations[j, a] / self.x_sd[j])) * (F.col(c).cast("double") - F.lit(float(self.x_mean[j])))
            out.append(e.alias(names[a]))
        return out

    def prediction(self, k: int) -> Column:
        b0, beta = self.coefficients(k)
        e = F.lit(b0)
        for b, c in zip(beta, self.terms):
            e = e + F.lit(float(b)) * F.col(c).cast("double")
        return e


def fit_pls(m: Moments, terms: list[str], max_components: int, y_index: int = 0, tol: float = 1e-12) -> PLSFit:
    """Fit up to ``max_components`` components from moments over [y, x...]."""
    p_all = len(m.mean)
    xi = [i for i in range(p_all) if i != y_index]
    sd = np.sqrt(np.diag(m.cross)[xi] / (m.n - 1))
    sd = np.where(sd > 0, sd, 1.0)
    S = m.cross[np.ix_(xi, xi)] / np.outer(sd, sd)
    s = m.cross[xi, y_index] / sd
    scale = max(np.linalg.norm(s), 1e-300)
    W, P, Q = [], [], []
    for _ in range(max_components):
        ns = np.linalg.norm(s)
        if ns <= tol * scale:
            break
        w = s / ns
        Sw = S @ w
        tt = float(w @ Sw)
        if tt <= tol * np.trace(m.cross[np.ix_(xi, xi)] / np.outer(sd, sd)):
            break
        ws = float(w @ s)
        W.append(w)
        P.append(Sw / tt)
        Q.append(ws / tt)
        S = S - np.outer(Sw, Sw) / tt
        s = s - Sw * ws / tt
    Wm = np.array(W).T if W else np.zeros((len(xi), 0))
    Pm = np.array(P).T if P else np.zeros((len(xi), 0))
    R = Wm @ np.linalg.inv(Pm.T @ Wm) if W else Wm
    return PLSFit(list(terms), m.mean[xi], sd, float(m.mean[y_index]), Wm, R, np.array(Q))


def held_out_fit(m: Moments, intercept: float, beta: np.ndarray, y_index: int = 0) -> tuple[float | None, float | None]:
    """rsq (squared correlation) and rmse of a linear predictor on rows
    summarised by ``m`` (moments over [y, x...]), without touching the rows."""
    xi = [i for i in range(len(m.mean)) if i != y_index]
    cxx = m.cross[np.ix_(xi, xi)]
    cxy = m.cross[xi, y_index]
    cyy = m.cross[y_index, y_index]
    vp = float(beta @ cxx @ beta)
    cov = float(beta @ cxy)
    mean_pred = intercept + float(m.mean[xi] @ beta)
    mse = (cyy - 2 * cov + vp) / m.n + (m.mean[y_index] - mean_pred) ** 2
    rmse = float(np.sqrt(max(mse, 0.0)))
    # Predictions are constant when every slope is zero (a fully penalised
    # fit) or the held-out rows do not vary along the fitted direction.
    if m.n < 2 or cyy <= 0 or not np.any(beta != 0) or vp <= 1e-24 * cyy:
        return None, rmse
    return float(cov * cov / (vp * cyy)), rmse
