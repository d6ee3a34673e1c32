"""Model operators checked against NumPy computations from the raw rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.functions.hashing import keyed_hash_py
from strata.operators.features import fit_orthogonal_poly, spline_knots, NaturalSpline
from strata.operators.linear import leverage, ols_fit, ols_from_moments
from strata.operators.moments import collect_moments
from strata.operators.penalized import fit_elastic_net
from strata.operators.pls import fit_pls
from strata.plans import happiness
from strata.sources.wellbeing import PREDICTORS


def _frame(spark, rng, n=200, p=4):
    x = rng.normal(size=(n, p))
    y = 1.5 + x @ np.arange(1, p + 1) + rng.normal(scale=0.5, size=n)
    pdf = pd.DataFrame(x, columns=[f"x{i}" for i in range(p)])
    pdf["y"] = y
    pdf["k"] = np.arange(n)
    return spark.createDataFrame(pdf), pdf


def test_ols_matches_numpy_and_flags_duplicate(spark):
    rng = np.random.default_rng(1)
    df, pdf = _frame(spark, rng)
    df = df.withColumn("x_dup", F.col("x1") * 2.0)
    names = ["x0", "x1", "x2", "x3", "x_dup"]
    fit = ols_fit(df, "y", names)
    X = np.c_[np.ones(len(pdf)), pdf[["x0", "x1", "x2", "x3"]].to_numpy()]
    b, rss, *_ = np.linalg.lstsq(X, pdf.y.to_numpy(), rcond=None)
    rows = {r[0]: r for r in fit.coefficient_rows()}
    assert rows["(Intercept)"][1] == pytest.approx(b[0], abs=1e-10)
    for j, c in enumerate(names[:4]):
        assert rows[c][1] == pytest.approx(b[j + 1], abs=1e-10)
    assert rows["x_dup"][1:] == (None, None, None, None)
    s2 = rss[0] / (len(pdf) - 5)
    se = np.sqrt(s2 * np.diag(np.linalg.inv(X.T @ X)))
    assert [rows[c][2] for c in ["(Intercept)", *names[:4]]] == pytest.approx(list(se), rel=1e-8)
    summ = fit.summary()
    tss = ((pdf.y - pdf.y.mean()) ** 2).sum()
    assert summ["r_squared"] == pytest.approx(1 - rss[0] / tss, rel=1e-10)
    assert summ["df"] == 4 and summ["df_residual"] == len(pdf) - 5


def test_leave_one_out_equals_refits(spark):
    rng = np.random.default_rng(2)
    df, pdf = _frame(spark, rng, n=40, p=2)
    fit = ols_fit(df, "y", ["x0", "x1"])
    got = df.select("k", ((F.col("y") - fit.prediction()) / (F.lit(1.0) - leverage(fit))).alias("r")).toPandas()
    X = np.c_[np.ones(40), pdf[["x0", "x1"]].to_numpy()]
    for i in range(40):
        keep = np.arange(40) != i
        b = np.linalg.lstsq(X[keep], pdf.y.to_numpy()[keep], rcond=None)[0]
        assert got.set_index("k").r[i] == pytest.approx(pdf.y[i] - X[i] @ b, abs=1e-9)


def test_pls_full_rank_equals_ols_and_weights(spark):
    rng = np.random.default_rng(3)
    df, pdf = _frame(spark, rng, n=150, p=4)
    cols = ["y", "x0", "x1", "x2", "x3"]
    m = collect_moments(df, cols)[()]
    pls = fit_pls(m, cols[1:], 4)
    ols = ols_from_moments(m, cols[1:])
    b0, beta = pls.coefficients(4)
    assert b0 == pytest.approx(ols.intercept, abs=1e-9)
    assert list(beta) == pytest.approx(list(ols.coef), abs=1e-9)
    X = pdf[cols[1:]].to_numpy()
    Z = (X - X.mean(0)) / X.std(0, ddof=1)
    yc = pdf.y.to_numpy() - pdf.y.mean()
    w1 = Z.T @ yc
    assert list(pls.weights[:, 0]) == pytest.approx(list(w1 / np.linalg.norm(w1)), abs=1e-10)
    T = Z @ pls.rotations
    gram = T.T @ T
    assert np.allclose(gram - np.diag(np.diag(gram)), 0, atol=1e-8)
    assert (T.T @ yc > 0).all()


def test_elastic_net_kkt_and_zero_penalty(spark):
    rng = np.random.default_rng(4)
    df, pdf = _frame(spark, rng, n=120, p=4)
    cols = ["y", "x0", "x1", "x2", "x3"]
    m = collect_moments(df, cols)[()]
    ols = ols_from_moments(m, cols[1:])
    e0 = fit_elastic_net(m, cols[1:], 1e-12, 1.0)
    assert list(e0.coef) == pytest.approx(list(ols.coef), abs=1e-8)
    lam, alpha = 0.3, 0.5
    e = fit_elastic_net(m, cols[1:], lam, alpha)
    X = pdf[cols[1:]].to_numpy()
    sd = X.std(0, ddof=1)
    Z = (X - X.mean(0)) / sd
    b = e.coef * sd
    r = pdf.y.to_numpy() - pdf.y.mean() - Z @ b
    grad = Z.T @ r / len(r) - lam * (1 - alpha) * b
    for j in range(4):
        if b[j] != 0:
            assert grad[j] == pytest.approx(lam * alpha * np.sign(b[j]), abs=1e-7)
        else:
            assert abs(grad[j]) <= lam * alpha + 1e-9


def test_orthogonal_polynomials_are_orthonormal(spark):
    ages = [18, 25, 25, 33, 40, 41, 52, 60, 60, 61, 70, 79, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    poly = fit_orthogonal_poly(df.filter(F.col("age").isNotNull()), "age", 3)
    out = df.select(*poly.exprs(F.col("age"), ["p1", "p2", "p3"])).toPandas().dropna().to_numpy()
    assert np.allclose(out.T @ out, np.eye(3), atol=1e-10)
    assert np.allclose(out.sum(0), 0, atol=1e-10)


def test_natural_spline_is_linear_outside_and_df1_is_linear(spark):
    ns = NaturalSpline(spline_knots((20.0, 80.0), [35.0, 50.0, 65.0]))
    pts = [0.0, 5.0, 10.0, 90.0, 100.0, 110.0, 30.0, 40.0]
    df = spark.createDataFrame([(p,) for p in pts], "x double")
    b = df.select(*ns.exprs(F.col("x"), ["b1", "b2", "b3", "b4"])).toPandas().to_numpy()
    for a, c in [(0, 3)]:
        # second differences vanish on each side beyond the boundary knots
        assert np.allclose(b[a] - 2 * b[a + 1] + b[a + 2], 0, atol=1e-12)
        assert np.allclose(b[c] - 2 * b[c + 1] + b[c + 2], 0, atol=1e-12)
    one = NaturalSpline(spline_knots((20.0, 80.0), []))
    v = df.select(*one.exprs(F.col("x"), ["b1"])).toPandas().b1.to_numpy()
    assert np.allclose(v, (np.array(pts) - 20) / 60)


def _pandas_complete(d):
    w = pd.read_parquet(f"{d}/wellbeing.parquet").drop_duplicates("unit_id")
    return w.dropna(subset=["happiness", *PREDICTORS])


def test_entry_job_matches_numpy(spark, small_dir):
    cc = _pandas_complete(small_dir).copy()
    cuts = np.quantile(cc.happiness, [0.25, 0.5, 0.75])
    cc["stratum"] = sum((cc.happiness > c).astype(int) for c in cuts)
    cc["h"] = [keyed_hash_py(2922, u) for u in cc.unit_id]
    cc = cc.sort_values(["stratum", "h", "unit_id"])
    cc["rk"] = cc.groupby("stratum").cumcount() + 1
    cc["train"] = cc.rk <= np.floor(0.6 * cc.groupby("stratum").unit_id.transform("count"))
    tr, te = cc[cc.train], cc[~cc.train]
    X = np.c_[np.ones(len(tr)), tr[PREDICTORS].to_numpy()]
    b = np.linalg.lstsq(X, tr.happiness.to_numpy(), rcond=None)[0]
    pred = np.c_[np.ones(len(te)), te[PREDICTORS].to_numpy()] @ b
    y = te.happiness.to_numpy()
    got = {r["metric"]: r for r in happiness.happiness_ols_holdout(spark, small_dir).collect()}
    assert got["rmse"]["estimate"] == pytest.approx(math.sqrt(np.mean((y - pred) ** 2)), rel=1e-9)
    assert got["rsq"]["estimate"] == pytest.approx(np.corrcoef(y, pred)[0, 1] ** 2, rel=1e-9)
    assert got["mae"]["estimate"] == pytest.approx(np.mean(np.abs(y - pred)), rel=1e-9)
    assert got["rmse"]["n_train"] == len(tr) and got["rmse"]["n_test"] == len(te)


def test_bootstrap_coefficients_match_numpy(spark, small_dir):
    cc = _pandas_complete(small_dir)
    tr = cc[[keyed_hash_py(2922, u) % 5 >= 2 for u in cc.unit_id]].sort_values("unit_id").reset_index(drop=True)
    n = len(tr)
    X = np.c_[np.ones(n), tr[PREDICTORS].to_numpy()]
    y = tr.happiness.to_numpy()
    draws = []
    for r in range(1, 101):
        idx = [keyed_hash_py(f"1923-{r}", j) % n for j in range(n)]
        draws.append(np.linalg.lstsq(X[idx], y[idx], rcond=None)[0])
    draws = np.array(draws)
    got = {r["term"]: r for r in happiness.bootstrap_coefficients(spark, small_dir).collect()}
    for j, t in enumerate(["(Intercept)", *PREDICTORS]):
        assert got[t]["lower"] == pytest.approx(np.quantile(draws[:, j], 0.025), rel=1e-6, abs=1e-9)
        assert got[t]["upper"] == pytest.approx(np.quantile(draws[:, j], 0.975), rel=1e-6, abs=1e-9)
