"""Elastic-net least squares from moments by coordinate descent.

On predictors standardised with the fitting rows' mean and sample sd, the
objective RSS/(2n) + penalty * (mixture * |b|_1 + (1 - mixture) * |b|^2 / 2)
with an unpenalised intercept depends on the rows only through the Gram
matrix X'X/n and X'y/n, so every fit (and every cross-validation fold) is
solved on the driver from a p x p matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from strata.operators.moments import Moments


@dataclass
class ElasticNetFit:
    terms: list[str]
    intercept: float
    coef: np.ndarray  # raw scale
    penalty: float
    mixture: float


def _soft(z: float, g: float) -> float:
    if z > g:
        return z - g
    if z < -g:
        return z + g
    return 0.0


def fit_elastic_net(m: Moments, terms: list[str], penalty: float, mixture: float, y_index: int = 0,
                    tol: float = 1e-13, max_sweeps: int = 100000) -> ElasticNetFit:
    xi = [i for i in range(len(m.mean)) if i != y_index]
    n = m.n
    sd = np.sqrt(np.diag(m.cross)[xi] / (n - 1))
    ok = sd > 0
    sdd = np.where(ok, sd, 1.0)
    G = m.cross[np.ix_(xi, xi)] / np.outer(sdd, sdd) / n
    c = m.cross[xi, y_index] / sdd / n
    p = len(xi)
    b = np.zeros(p)
    tol *= max(1.0, float(np.sqrt(m.cross[y_index, y_index] / n)))
    l1 = penalty * mixture
    l2 = penalty * (1.0 - mixture)
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            if not ok[j]:
                continue
            r = c[j] - G[j] @ b + G[j, j] * b[j]
            new = _soft(r, l1) / (G[j, j] + l2)
            delta = max(delta, abs(new - b[j]) * np.sqrt(G[j, j]))
            b[j] = new
        if delta < tol:
            break
    else:
        raise RuntimeError(f"no convergence in {max_sweeps} sweeps")
    beta = np.where(ok, b / sdd, 0.0)
    beta = np.where(beta == 0.0, 0.0, beta)
    intercept = float(m.mean[y_index] - m.mean[xi] @ beta)
    return ElasticNetFit(list(terms), intercept, beta, penalty, mixture)
