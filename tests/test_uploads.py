"""Workbook jobs against DuckDB and NumPy from raw rows."""

from itertools import combinations

import numpy as np
import pytest
from strata.plans import uploads
from strata.sources.workbooks import WORKBOOK_ROWS_SQL
from tests.sqlcheck import assert_same, duckdb_result
from tests.test_jobs_numpy import _governance

RANKS = ["stability", "goveff", "ruleoflaw"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_country_rows_and_quarantine(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    out = uploads.country_governance_outputs(spark, path)
    result = out["result"].toPandas()
    assert_same(result, duckdb_result(path, uploads.COUNTRY_GOVERNANCE_SQL))
    rows = duckdb_result(path, WORKBOOK_ROWS_SQL)
    assert_same(out["quarantine"].toPandas(), rows[~rows.country.isin(result.country_name)])
    assert result.n_rows.sum() + out["quarantine"].count() == len(rows)


def test_most_frequent_breaks_ties_by_code_point(spark):
    rows = [("a", "b"), ("a", "B"), ("a", None), ("a", None), ("a", None), ("b", "z"), ("b", "z"), ("b", "a"), ("c", None)]
    got = uploads.most_frequent(spark.createDataFrame(rows, "k string, v string"), "k", "v")
    assert {(r.k, r.v) for r in got.collect()} == {("a", "B"), ("b", "z")}


def _newton(x, y):
    x = np.c_[np.ones(len(x)), x]
    b = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_use_the_ranks_a_row_has(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    units = _governance(path)
    units = units[units.label.notna()]
    rows = duckdb_result(path, WORKBOOK_ROWS_SQL).set_index(["workbook_id", "row_num"])
    out = uploads.workbook_democracy_scores_outputs(spark, path)
    got = out["result"].toPandas().set_index(["workbook_id", "row_num"])
    assert got.index.is_unique and set(got.index) == set(rows.index)
    rows = rows.loc[got.index]
    has = rows[RANKS].notna()
    assert (got.n_ranks == has.sum(axis=1)).all()
    want = np.full(len(rows), np.nan)
    for size in (1, 2, 3):
        for ranks in map(list, combinations(RANKS, size)):
            own = (has[ranks].all(axis=1) & (has.sum(axis=1) == size)).to_numpy()
            train = units.dropna(subset=ranks)
            b = _newton(train[ranks].to_numpy(), (train.label == "Democracy").to_numpy(float))
            want[own] = 1 / (1 + np.exp(-(b[0] + rows.loc[own, ranks].to_numpy() @ b[1:])))
    assert got.pred_Democracy.to_numpy(float) == pytest.approx(want, nan_ok=True, abs=1e-7)
    assert got.pred_class.isna().equals(got.pred_Democracy.isna())
    democratic = rows.regime.isin(["Full Democracy", "Flawed Democracy"])
    assert (got.truth.isna() == rows.regime.isna()).all() and ((got.truth == "Democracy") == democratic).all()
    judged = got[got.truth.notna() & got.pred_class.notna()]
    yes, no = (judged.pred_Democracy[judged.truth == t].to_numpy(float)[:, None] for t in ("Democracy", "Other"))
    report = out["report"].first()
    assert report.n == len(judged) and report.accuracy == pytest.approx((judged.truth == judged.pred_class).mean())
    assert report.auc == pytest.approx(((yes > no.T) + (yes == no.T) / 2).mean())
