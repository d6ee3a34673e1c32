"""Keyed hash, exact ranks, quantiles, running sums and metrics on small
hand-built rows, including NULLs, ties, repeated values and single rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions.distributions import f_upper, kolmogorov_upper, smirnov_exact_upper, t_two_sided
from strata.functions.hashing import keyed_hash, keyed_hash_py
from strata.operators import metrics as M
from strata.operators.quantiles import exact_quantiles
from strata.operators.rank import hash_rank, running_sums, value_rank
from strata.operators.splits import bootstrap_weights, hash_split, monte_carlo, repeated_vfold, vfold


def test_hash_vector(spark):
    row = spark.range(1, 2).select(keyed_hash(2922, "id").alias("h")).collect()[0]
    assert row["h"] == 3778581747212413 == keyed_hash_py(2922, 1)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 57), ("d", 400)]:
        vals = np.round(rng.normal(size=n), 1)  # rounding makes ties
        rows += [(g, float(v)) for v in vals]
    rows += [("c", None), ("e", None), (None, 3.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in ["a", "b", "c", "d", None]:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
    assert not any(k[0] == "e" for k in got)


def test_hash_rank_is_a_permutation_within_strata(spark):
    df = spark.range(0, 500).select(F.col("id").alias("k"), (F.col("id") % 3).alias("s"))
    r = hash_rank(df, "x", "k", ["s"]).toPandas()
    for s, part in r.groupby("s"):
        assert sorted(part.rk) == list(range(1, len(part) + 1))
        expected = sorted(part.k, key=lambda k: (keyed_hash_py("x", k), k))
        assert list(part.sort_values("rk").k) == expected


def test_value_rank_and_partition_independence(spark):
    df = spark.range(0, 300).select((F.col("id") * 7 % 300).alias("k"))
    a = value_rank(df, "k").toPandas().sort_values("k")
    assert list(a.rk) == list(range(1, 301))
    s1 = {r["k"]: r["is_train"] for r in hash_split(df, 5, "k", 0.3).collect()}
    s2 = {r["k"]: r["is_train"] for r in hash_split(df.repartition(7), 5, "k", 0.3).collect()}
    assert s1 == s2 and sum(s1.values()) == 90


def test_running_sums_exclusive_and_inclusive(spark):
    df = spark.createDataFrame([(1, 1.0, 2), (1, 2.0, 3), (1, 5.0, 1), (2, 0.5, 4)], "g int, x double, c int")
    inc = {(r["g"], r["x"]): r["cum_c"] for r in running_sums(df, "x", ["c"], ["g"]).collect()}
    exc = {(r["g"], r["x"]): r["cum_c"] for r in running_sums(df, "x", ["c"], ["g"], inclusive=False).collect()}
    assert inc == {(1, 1.0): 2, (1, 2.0): 5, (1, 5.0): 6, (2, 0.5): 4}
    assert exc == {(1, 1.0): 0, (1, 2.0): 2, (1, 5.0): 5, (2, 0.5): 0}


def test_folds_resamples_and_bootstrap(spark):
    df = spark.range(0, 103).select(F.col("id").alias("k"))
    f = vfold(df, 1923, "k", 10).toPandas()
    sizes = f.fold.value_counts()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 10
    rf = repeated_vfold(df, 1923, "k", 10, 3).toPandas()
    assert len(rf) == 309 and rf.groupby("repeat").fold.nunique().eq(10).all()
    mc = monte_carlo(df, 1923, "k", 0.9, 4).toPandas()
    assert mc.groupby("resample_id").in_analysis.sum().eq(math.floor(0.9 * 103)).all()
    bw = bootstrap_weights(df, 1923, "k", 5).toPandas()
    assert bw.groupby("resample_id").weight.sum().eq(103).all()
    assert (bw.weight == 0).any()


def test_auc_ties_and_all_equal(spark):
    df = spark.createDataFrame([(1.0, "D"), (1.0, "O"), (2.0, "D"), (0.5, "O"), (None, "D")], "s double, t string")
    got = M.roc_auc(df, "s", "t", "D").collect()[0]
    # pairs: (1 vs 1) 0.5, (1 vs 0.5) 1, (2 vs 1) 1, (2 vs 0.5) 1 -> 3.5 / 4
    assert got["auc"] == pytest.approx(3.5 / 4) and got["n_event"] == 2 and got["n_other"] == 2
    same = spark.createDataFrame([(1.0, "D"), (1.0, "O"), (1.0, "O")], "s double, t string")
    assert M.roc_auc(same, "s", "t", "D").collect()[0]["auc"] == pytest.approx(0.5)


def test_confusion_zero_cells_and_null_ratios(spark):
    df = spark.createDataFrame([("Other", "Democracy"), ("Other", "Other")], "p string, t string")
    cm = {(r["prediction"], r["truth"]): r["n"] for r in M.confusion_matrix(df, "p", "t", ["Democracy", "Other"]).collect()}
    assert cm == {("Democracy", "Democracy"): 0, ("Democracy", "Other"): 0, ("Other", "Democracy"): 1, ("Other", "Other"): 1}
    cells = M.confusion_cells(df, "p", "t", "Democracy")
    s = {r["metric"]: r["estimate"] for r in M.classification_summary(cells, ["ppv", "sens", "f_meas"]).collect()}
    assert s["ppv"] is None and s["sens"] == 0.0 and s["f_meas"] is None


def test_constant_predictions_give_null_rsq(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "y double, p double")
    m = {r["metric"]: r["estimate"] for r in M.regression_metrics(df, "y", "p").collect()}
    assert m["rsq"] is None and m["rmse"] == pytest.approx(math.sqrt(2 / 3))


def test_distribution_tails():
    assert t_two_sided(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-9)
    assert f_upper(3.0, 3, 20) == pytest.approx(0.0548586186683, rel=1e-6)
    assert kolmogorov_upper(1.0) == pytest.approx(0.26999967, rel=1e-6)
    assert smirnov_exact_upper(0.5, 5, 5) == pytest.approx(90 / 252)


def test_spline_columns_stay_natural_when_knots_meet_the_boundary(spark):
    """A third of the rows in the last year puts the last inner knot on the boundary."""
    from pyspark.sql import functions as F

    from strata.operators.features import NaturalSpline, spline_knots

    spline = NaturalSpline(spline_knots((0.0, 1.0), [0.3, 0.6, 1.0]))
    rows = spark.createDataFrame([(float(x) / 20,) for x in range(41)], ["v"])
    columns = spline.exprs(F.col("v"), [f"v{i}" for i in range(spline.df)])
    got = np.array(rows.select("v", *columns).orderBy(F.col("v")).collect())
    assert np.allclose(spline.values(got[:, 0]), got[:, 1:], atol=1e-9)
    beyond = got[got[:, 0] >= 1.0][:, 1:]
    assert np.allclose(np.diff(beyond, 2, axis=0), 0, atol=1e-9)
    assert np.linalg.matrix_rank(np.c_[np.ones(len(got)), got[:, 1:]]) == 4
