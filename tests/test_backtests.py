"""Backtests and the shared tuning run against NumPy from raw rows."""

import numpy as np
import pandas as pd
import pytest
from strata.plans import backtests, neighbours
from tests.test_jobs_numpy import P, _ns_basis, _wellbeing


def _newest(rows):
    r = rows.assign(wk=rows.wage.fillna(-np.inf), ak=rows.age.fillna(-1), ek=rows.education.fillna(""))
    return r.sort_values(["resp_id", "received_ts", "wk", "ak", "year", "ek"]).groupby("resp_id").tail(1)


def _usable(rows):
    rows = rows.assign(edu=rows.education.str.strip().str.extract(r"^([1-5])")[0].astype(float))
    return rows[rows.wage.notna() & rows.edu.notna() & rows.age.between(15, 99)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_asof_backtest(spark, data_root, folder):
    ws = pd.read_parquet(f"{data_root}/{folder}/wage_survey.parquet")
    stamp = ws.received_ts.dt.tz_localize(None) if ws.received_ts.dt.tz else ws.received_ts
    current = _usable(_newest(ws))
    got = backtests.wage_asof_backtest(spark, f"{data_root}/{folder}").toPandas().set_index("year")
    assert sorted(got.index) == sorted(ws.year.unique())[1:]
    for year, row in got.iterrows():
        tr = _usable(_newest(ws[(ws.year < year) & (stamp < pd.Timestamp(year, 1, 1))]))
        te = current[(current.year == year) & current.edu.isin(tr.edu)]
        assert (row.n_train, row.n_test) == (len(tr), len(te))
        if not len(tr):
            continue
        knots = np.quantile(tr.age, np.arange(6) / 5)
        levels = sorted(tr.edu.unique())[1:]
        design = lambda d: np.column_stack([np.ones(len(d)), *[(d.edu == v).astype(float) for v in levels], *([d.year] if tr.year.nunique() > 1 else []),
                                            _ns_basis(d.age.to_numpy(float) / 50, knots / 50)])
        x = design(tr)
        if np.linalg.matrix_rank(x) < x.shape[1] or not len(te):
            assert np.isnan(row.rmse) and np.isnan(row.mean_error)
            continue
        e = design(te) @ np.linalg.lstsq(x, tr.wage.to_numpy(), rcond=None)[0] - te.wage
        assert [row.rmse, row.mae, row.mean_error] == pytest.approx([np.sqrt(np.mean(e ** 2)), np.abs(e).mean(), e.mean()], rel=1e-6, abs=1e-6)


def test_leave_country_out(spark, small_dir):
    _, rows = _wellbeing(small_dir)
    rows = rows.dropna(subset=["country_code"])
    out = backtests.happiness_leave_country_out_outputs(spark, small_dir)
    got, errors = out["result"].toPandas().set_index("country_code"), []
    assert set(got.index) == set(rows.country_code) and got.n.sum() == len(rows)
    for country, own in rows.groupby("country_code"):
        rest = rows[rows.country_code != country]
        b = np.linalg.lstsq(np.c_[np.ones(len(rest)), rest[P]], rest.happiness, rcond=None)[0]
        e = np.c_[np.ones(len(own)), own[P]] @ b - own.happiness
        errors += list(e)
        assert got.loc[country, ["n", "rmse", "mae", "mean_error"]].tolist() == pytest.approx([len(own), np.sqrt(np.mean(e ** 2)), np.abs(e).mean(), e.mean()])
    assert out["overall"].first().rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))
