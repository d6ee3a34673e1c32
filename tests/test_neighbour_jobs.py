"""Steps of the nearest-neighbour jobs that add up or merge what blocks of rows give."""

import numpy as np
import pyarrow as pa
from strata.plans.neighbours import _neighbours


def test_neighbours_of_crowded_and_far_rows(spark):
    x = np.concatenate([np.zeros((300, 2)), np.random.default_rng(4).normal(size=(100, 2)) * 30])
    ids = np.random.default_rng(5).permutation(400)
    train = spark.createDataFrame([(int(i), *map(float, p)) for i, p in zip(ids, x)], "unit_id long, a double, b double")
    test = spark.createDataFrame([(1000, 0.0, 0.0), (1001, 500.0, 1.0)], "unit_id long, a double, b double")
    got = {(r.unit_id, r.power, r.rank): r.neighbour_id for r in _neighbours(test, train, ["a", "b"], 6, [1, 2]).collect()}
    for unit, p in ((1000, [0, 0]), (1001, [500, 1])):
        for power in (1, 2):
            order = np.lexsort((ids, (np.abs(x - p) ** power).sum(1)))[:6]
            assert [got[unit, power, r] for r in range(1, 7)] == ids[order].tolist()
