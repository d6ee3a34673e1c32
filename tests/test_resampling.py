"""Bootstrap moments, summed in several parts, against NumPy."""

import numpy as np

from strata.functions.hashing import keyed_hash_py
from strata.operators.moments import resampled_moments


def test_resampled_moments_over_several_blocks(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(23, 2)) + 5
    ids = draw.permutation(23) * 4
    df = spark.createDataFrame([(int(i), *map(float, r)) for i, r in zip(ids, x)], "k long, a double, b double")
    got = resampled_moments(df, ["a", "b"], 77, "k", 3, x.mean(0), block_rows=7)
    ordered = x[np.argsort(ids)]
    for r in (1, 2, 3):
        picked = ordered[[keyed_hash_py(f"77-{r}", j) % 23 for j in range(23)]]
        assert got[r].n == 23 and np.allclose(got[r].mean, picked.mean(0))
        assert np.allclose(got[r].cross, np.cov(picked.T) * 22)
