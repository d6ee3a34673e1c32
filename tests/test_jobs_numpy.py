"""Jobs without a SQL statement, checked against NumPy computed from the raw
tables (splits, refits per fold and brute-force neighbour searches)."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.functions.hashing import keyed_hash_py as H
from strata.plans import happiness, neighbours, wage

P = ["logpercapgdp", "socialsupport", "healthylifeexpectancy", "freedom", "generosity", "perceptionsofcorruption"]
R3 = ["stability", "goveff", "ruleoflaw"]


def _wellbeing(d):
    w = pd.read_parquet(f"{d}/wellbeing.parquet").drop_duplicates("unit_id")
    return w, w.dropna(subset=["happiness", *P]).copy()


def _governance(d):
    g = pd.read_parquet(f"{d}/governance.parquet")
    for c in g.columns:
        if g[c].dtype == float:
            g[c] = g[c].where(~np.isnan(g[c]))
    g["label"] = np.where(g.regime.isin(["Full Democracy", "Flawed Democracy"]), "Democracy",
                          np.where(g.regime.notna(), "Other", None))
    return g


def _current_wage(d):
    ws = pd.read_parquet(f"{d}/wage_survey.parquet")
    ws["wage"] = ws.wage.where(~np.isnan(ws.wage))
    ws["wk"] = ws.wage.fillna(-np.inf)
    return ws.sort_values(["resp_id", "received_ts", "wk", "interview_ts"]).groupby("resp_id").tail(1)


def _ranked_split(df, seed, prop, by, key="unit_id"):
    df = df.copy()
    df["h"] = [H(seed, u) for u in df[key]]
    df = df.sort_values([by, "h", key])
    df["rk"] = df.groupby(by).cumcount() + 1
    df["train"] = df.rk <= np.floor(prop * df.groupby(by)[key].transform("count"))
    return df


def _quartiles(df, col):
    df = df.copy()
    cuts = np.quantile(df[col], [0.25, 0.5, 0.75])
    df["st"] = sum((df[col] > c).astype(int) for c in cuts)
    return df


def _ols(X, y):
    return np.linalg.lstsq(np.c_[np.ones(len(X)), X], y, rcond=None)[0]


def _folds(train, salt, key="unit_id"):
    t = train.copy()
    t["hh"] = [H(salt, u) for u in t[key]]
    t = t.sort_values(["hh", key])
    t["fold"] = np.arange(len(t)) % 10
    return t


def test_regression_metrics_by_continent(spark, small_dir):
    _, cc = _wellbeing(small_dir)
    lab = dict(pd.read_parquet(f"{small_dir}/territories.parquet")[["continent", "continent_name"]].values)
    cc["tr"] = [H(2922, u) % 5 >= 2 for u in cc.unit_id]
    tr, te = cc[cc.tr], cc[~cc.tr].copy()
    b = _ols(tr[P].to_numpy(), tr.happiness.to_numpy())
    te["pred"] = np.c_[np.ones(len(te)), te[P].to_numpy()] @ b
    te["c"] = te.continent.map(lab)
    got = happiness.regression_metrics(spark, small_dir).toPandas()
    for c, g in list(te.groupby(te.c.fillna("~"))) + [("ALL", te)]:
        r = got[got.continent.isna() if c == "~" else got.continent == c].set_index("metric")
        assert r.loc["rmse", "estimate"] == pytest.approx(np.sqrt(np.mean((g.happiness - g.pred) ** 2)), rel=1e-9)
        assert r.loc["mae", "n"] == len(g)


def test_ks_loo_and_dummies(spark, small_dir):
    _, cc = _wellbeing(small_dir)
    s = _ranked_split(_quartiles(cc, "happiness"), 2922, 0.6, "st")
    a, b = np.sort(s[s.train].happiness), np.sort(s[~s.train].happiness)
    v = np.unique(np.r_[a, b])
    D = np.max(np.abs(np.searchsorted(a, v, "right") / len(a) - np.searchsorted(b, v, "right") / len(b)))
    assert happiness.ks_two_sample(spark, small_dir).collect()[0]["statistic"] == pytest.approx(D, abs=1e-12)
    s = _ranked_split(_quartiles(cc, "happiness"), 10, 0.8, "st")
    s = s[s.train]
    X1 = np.c_[np.ones(len(s)), s[P].to_numpy()]
    hat = X1 @ np.linalg.pinv(X1)
    e = s.happiness.to_numpy() - hat @ s.happiness.to_numpy()
    loo = happiness.loo_ols_residuals(spark, small_dir).toPandas().set_index("unit_id").loc[s.unit_id]
    assert np.allclose(loo.loo_resid, e / (1 - np.diag(hat)), atol=1e-9)


def test_pls_tuning_equals_refits(spark, small_dir):
    _, cc = _wellbeing(small_dir)
    s = _ranked_split(_quartiles(cc, "happiness"), 10, 0.8, "st")
    trn = s[s.train]
    scores = {k: [] for k in range(1, 7)}
    for r in range(1, 4):
        t = _folds(trn, f"20-{r}")
        for f in range(10):
            A, B = t[t.fold != f], t[t.fold == f]
            m, sd = A[P].mean().to_numpy(), A[P].std(ddof=1).to_numpy()
            E, y = (A[P].to_numpy() - m) / sd, A.happiness.to_numpy() - A.happiness.mean()
            W, Pm, q = [], [], []
            for k in range(1, 7):
                w = E.T @ y
                w /= np.linalg.norm(w)
                tt = E @ w
                W.append(w); Pm.append(E.T @ tt / (tt @ tt)); q.append(y @ tt / (tt @ tt))
                E = E - np.outer(tt, Pm[-1]); y = y - q[-1] * tt
                Wm, Pmm = np.array(W).T, np.array(Pm).T
                pred = A.happiness.mean() + ((B[P].to_numpy() - m) / sd) @ (Wm @ np.linalg.inv(Pmm.T @ Wm)) @ np.array(q)
                scores[k].append(np.corrcoef(pred, B.happiness)[0, 1] ** 2)
    got = happiness.happiness_pls_tuned(spark, small_dir).toPandas().set_index("num_comp")
    assert np.allclose(got.mean_rsq, [np.mean(scores[k]) for k in range(1, 7)], atol=1e-9)
    assert got.is_best.sum() == 1


def _ns_basis(x, knots):
    """Natural cubic spline basis built independently of the library: x and the
    combinations sum e_k (x - k)^3_+ with sum e_k = sum e_k k = 0."""
    k = np.array(sorted(set(knots)))
    cols = [x]
    if len(k) > 2:
        null = np.linalg.svd(np.vstack([np.ones(len(k)), k]))[2][2:].T
        cols += list((np.maximum(x[:, None] - k[None, :], 0) ** 3 @ null).T)
    return np.column_stack(cols)


def _wage_edu_split(d):
    m = _current_wage(d).dropna(subset=["wage", "age"]).copy()
    m["edu"] = m.education.str.strip().str.extract(r"^([1-5])\.")[0].astype(float)
    return _ranked_split(_quartiles(m.dropna(subset=["edu"]), "wage"), 1671, 0.75, "st", key="resp_id")


def _wage_design(df, ak, yk):
    E = np.column_stack([(df.edu == v).astype(float) for v in (2, 3, 4, 5)])
    return np.c_[np.ones(len(df)), E, _ns_basis(df.age.to_numpy(float), ak), _ns_basis(df.year.to_numpy(float), yk)]


def test_spline_tuning_equals_refits(spark, small_dir):
    m = _wage_edu_split(small_dir)
    tr = m[m.train]
    scores = {}
    for r in range(1, 4):
        t = _folds(tr, f"20-{r}", key="resp_id")
        for f in range(10):
            A, B = t[t.fold != f], t[t.fold == f]
            for da in range(1, 6):
                for dy in range(1, 6):
                    ak = np.quantile(A.age, np.arange(da + 1) / da)
                    yk = np.quantile(A.year, np.arange(dy + 1) / dy)
                    b = np.linalg.lstsq(_wage_design(A, ak, yk), A.wage.to_numpy(), rcond=None)[0]
                    scores.setdefault((da, dy), []).append(np.corrcoef(_wage_design(B, ak, yk) @ b, B.wage)[0, 1] ** 2)
    got = wage.wage_spline_tuned(spark, small_dir).toPandas().set_index(["df_age", "df_year"])
    for key, v in scores.items():
        assert got.loc[key, "mean_rsq"] == pytest.approx(np.mean(v), abs=1e-7)


def test_additive_model_effects(spark, small_dir):
    m = _wage_edu_split(small_dir)
    tr = m[m.train]
    ak = np.quantile(tr.age, [0, 0.2, 0.4, 0.6, 0.8, 1])
    yk = np.quantile(tr.year, [0, 1])
    X = _wage_design(tr, ak, yk)
    b = np.linalg.lstsq(X, tr.wage.to_numpy(), rcond=None)[0]
    na = _ns_basis(tr.age.to_numpy(float), ak).shape[1]
    ca = _ns_basis(tr.age.to_numpy(float), ak) @ b[5:5 + na]
    want = pd.Series(ca - ca.mean(), index=tr.age.to_numpy(float)).groupby(level=0).first()
    got = wage.wage_additive_model(spark, small_dir).toPandas()
    ga = got[got.term == "age"].set_index("x").effect
    assert np.allclose(ga.loc[want.index], want, atol=1e-6)
    assert set(got.term) == {"education", "age", "year"}


def test_approximate_quantiles_and_density_meet_their_bounds(spark, small_dir):
    cur = _current_wage(small_dir)
    groups = {"ALL": cur.wage.dropna().to_numpy(), **{k: v.wage.dropna().to_numpy() for k, v in cur.groupby("area_code")}}
    for _, r in wage.approx_wage_quantiles(spark, small_dir).toPandas().iterrows():
        v = np.sort(groups[r.area_code])
        assert abs(np.searchsorted(v, r.wage_q, "right") - math.ceil(r.p / 100 * len(v))) <= 0.001 * len(v) + 1e-9
    v = groups["ALL"]
    q1, q3 = np.quantile(v, [0.25, 0.75])
    bw = 0.9 * min(v.std(ddof=1), (q3 - q1) / 1.34) * len(v) ** -0.2
    dens = wage.approx_wage_density(spark, small_dir).toPandas().sort_values("x")
    exact = np.array([np.mean(np.exp(-0.5 * ((x - v) / bw) ** 2)) / (bw * math.sqrt(2 * math.pi)) for x in dens.x])
    assert np.max(np.abs(dens.density - exact)) <= 0.01 * exact.max()


def test_learned_models_reach_their_quality(spark, mid_dir):
    _, cc = _wellbeing(mid_dir)
    te = cc[[H(2922, u) % 5 < 2 for u in cc.unit_id]]
    hr = happiness.happiness_regressor(spark, mid_dir).toPandas().merge(te[["unit_id", "happiness"]], on="unit_id")
    assert len(hr) == len(te) and hr.pred.notna().all()
    assert np.corrcoef(hr.pred, hr.happiness)[0, 1] ** 2 >= 0.70
    assert np.sqrt(np.mean((hr.pred - hr.happiness) ** 2)) <= 0.60
    g = _governance(mid_dir)
    t = g[g.label.notna()]
    te = t[[H(1561, u) % 4 == 0 for u in t.unit_id]]
    dc = neighbours.democracy_classifier(spark, mid_dir).toPandas().merge(te[["unit_id", "label"]], on="unit_id")
    assert len(dc) == len(te) and np.mean(dc.pred_class == dc.label) >= 0.74
    pos = dc[dc.label == "Democracy"].pred_Democracy.to_numpy()
    neg = dc[dc.label == "Other"].pred_Democracy.to_numpy()
    assert np.mean((pos[:, None] > neg[None, :]) + 0.5 * (pos[:, None] == neg[None, :])) >= 0.80


def test_pls_fold_scores_average_to_tuning_means(spark, small_dir):
    folds = happiness.happiness_pls_fold_scores(spark, small_dir).toPandas()
    tuned = happiness.happiness_pls_tuned(spark, small_dir).toPandas().set_index("num_comp")
    assert len(folds) == 6 * 30 and folds.groupby("num_comp").size().eq(30).all()
    means = folds.dropna(subset=["rsq"]).groupby("num_comp").rsq.mean()
    assert np.allclose(means.loc[tuned.index], tuned.mean_rsq, atol=1e-12)
    assert folds.groupby(["repeat"]).n_assessment.sum().nunique() == 1


def test_indicators_of_many_levels(spark, mid_dir, tmp_path):
    survey = spark.read.parquet(f"{mid_dir}/wage_survey.parquet")
    level = F.concat(F.lpad((F.col("resp_id") % 2000).cast("string"), 4, "0"), F.lit(". made up"))
    survey.withColumn("education", level).write.parquet(str(tmp_path / "wage_survey.parquet"))
    got = wage.dummy_encode(spark, str(tmp_path)).toPandas()
    known = got.dropna()
    assert known.level.nunique() > 1000
    levels = sorted(known.level.unique())
    for k in range(1, 5):
        assert ((known.level == levels[k]) == (known[f"edu_{k}"] == 1)).all()
