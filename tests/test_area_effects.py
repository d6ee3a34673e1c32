"""Age profiles of wage per survey area against NumPy from raw rows."""

import numpy as np
import pandas as pd
import pytest
from strata.plans import wage
from tests.test_backtests import _newest, _usable
from tests.test_jobs_numpy import _ns_basis, _quartiles, _ranked_split


def _spline_effect(rows, at, knots):
    """Effect at the rows of ``at``, centred over them; None unless the spline's columns are free of all others."""
    levels = sorted(rows.edu.unique())[1:]
    others = np.column_stack([np.ones(len(rows)), (rows.year - 2000) / 10, *[(rows.edu == v).astype(float) for v in levels]])
    curve = _ns_basis(rows.age.to_numpy(float) / 50, knots)
    whole = np.c_[others, curve]
    if np.linalg.matrix_rank(whole) < np.linalg.matrix_rank(others) + curve.shape[1]:
        return None
    b = np.linalg.lstsq(whole, rows.wage.to_numpy(), rcond=None)[0][others.shape[1]:]
    effect = _ns_basis(at.age.to_numpy(float) / 50, knots) @ b
    return pd.Series(effect - effect.mean(), index=at.age.astype(float)).groupby(level=0).first()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_area_effects(spark, data_root, folder):
    rows = _usable(_newest(pd.read_parquet(f"{data_root}/{folder}/wage_survey.parquet")))
    split = _ranked_split(_quartiles(rows.copy(), "wage"), 1671, 0.75, "st", key="resp_id")
    train = split[split.train]
    knots = np.quantile(train.age, np.arange(6) / 5) / 50
    got = wage.wage_area_spline_effects(spark, f"{data_root}/{folder}").toPandas().set_index(["area_code", "x"]).sort_index()
    assert got.index.is_unique and set(got.index.get_level_values(0)) == set(train.area_code)
    for area, own in train.groupby("area_code"):
        part = got.loc[area]
        assert (part.n == len(own)).all() and sorted(part.index) == sorted(own.age.unique())
        for column, fitted in (("effect", own), ("pooled_effect", train)):
            want = _spline_effect(fitted, own, knots)
            if want is None:
                assert part[column].isna().all()
            else:
                assert part[column].to_numpy(float) == pytest.approx(want.loc[part.index].to_numpy(), abs=1e-5, rel=1e-6)
    assert got.effect.notna().any() and got.effect.isna().any()
