"""Grouped first and second moments: the sufficient statistics of every
linear method here (least squares, VIF, PLS, elastic net, normalisation).

Two aggregates compute, per group, the count and means, then the population
co-moments of the listed columns as sums of products of group-centred values,
with partial aggregation map-side; only a p x p matrix per group reaches the
driver. Groups combine exactly (``merge``), which
is how cross-validation gets every analysis set from per-fold moments without
touching the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.hashing import keyed_hash
from strata.operators.rank import value_rank
from strata.session import saved, ship_package


@dataclass
class Moments:
    """n, column means and the centred cross-product matrix sum((x-m)(x-m)')."""

    n: float
    mean: np.ndarray
    cross: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        if n == 0:
            return Moments(0.0, self.mean.copy(), self.cross.copy())
        d = other.mean - self.mean
        mean = self.mean + d * (other.n / n)
        cross = self.cross + other.cross + np.outer(d, d) * (self.n * other.n / n)
        return Moments(n, mean, cross)

    @staticmethod
    def combine(parts: Sequence["Moments"]) -> "Moments":
        it = iter(parts)
        acc = next(it)
        for m in it:
            acc = acc.merge(m)
        return acc

    def cov(self) -> np.ndarray:
        """Sample covariance matrix (divisor n - 1)."""
        return self.cross / (self.n - 1)

    def subset(self, idx: Sequence[int]) -> "Moments":
        idx = list(idx)
        return Moments(self.n, self.mean[idx], self.cross[np.ix_(idx, idx)])


# Up to this many columns the single-pass co-moment aggregates are used; wider
# designs switch to two passes, whose one-buffer sums keep generated code small.
NARROW = 8


def moments_frame(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate of n, means and population co-moments per group (rows must
    be complete), in two passes: the group means, then plain sums of products
    of values centred on their group's means. Centring keeps the sums as
    accurate as stable co-moment updates, while each pair needs a single sum
    buffer, so wide designs stay cheap to generate code for and to run."""
    g = list(group_cols)
    x = [F.col(c).cast("double") for c in cols]
    p = len(cols)
    if p <= NARROW:
        # few columns: one pass of the stable co-moment aggregates is cheaper
        return df.groupBy(*g).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(x)],
            *[F.covar_pop(x[i], x[j]).alias(f"_c{i}_{j}") for i in range(p) for j in range(i, p)],
        )
    means = df.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(x)]
    )
    if g:
        centred = df.join(means, g)
    else:
        row = means.collect()[0]
        centred = df.select(
            "*", F.lit(row["_n"]).alias("_n"),
            *[F.lit(row[f"_m{i}"]).cast("double").alias(f"_m{i}") for i in range(len(cols))],
        )
    d = [(F.col(c).cast("double") - F.col(f"_m{i}")) for i, c in enumerate(cols)]
    keys = [*g, "_n", *[f"_m{i}" for i in range(p)]]
    agg = centred.groupBy(*keys).agg(*[F.sum(d[i] * d[j]).alias(f"_s{i}_{j}") for i in range(p) for j in range(i, p)])
    return agg.select(*keys, *[(F.col(f"_s{i}_{j}") / F.col("_n")).alias(f"_c{i}_{j}") for i in range(p) for j in range(i, p)])


def _to_moments(row, p: int) -> Moments:
    n = float(row["_n"])
    mean = np.array([row[f"_m{i}"] if row[f"_m{i}"] is not None else 0.0 for i in range(p)], dtype=float)
    cross = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"_c{i}_{j}"]
            v = 0.0 if v is None else v * n
            cross[i, j] = cross[j, i] = v
    return Moments(n, mean, cross)


def collect_moments(
    df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Moments per group, keyed by the tuple of group values (``()`` when
    ungrouped). Use only where the number of groups is bounded by parameters
    (folds, resamples, levels)."""
    rows = moments_frame(df, cols, group_cols).collect()
    out = {}
    for r in rows:
        key = tuple(r[g] for g in group_cols)
        out[key] = _to_moments(r, len(cols))
    return out


def resampled_moments(
    df: DataFrame,
    cols: Sequence[str],
    seed,
    key: str,
    times: int,
    shift: Sequence[float],
    block_rows: int = 50_000,
) -> dict[int, Moments]:
    """Moments of ``times`` bootstrap resamples, keyed 1..times, about a fixed shift (the full-data means).

    Rows get an index 0..n-1 by ascending ``key``. Resample r makes n draws j = 0..n-1, each
    picking index h('<seed>-<r>', j) mod n. Draws meet the rows block by block, where they are
    counted and summed; no row is copied for a resample.
    """
    p = len(cols)
    shift = np.asarray(shift, dtype=float)
    ship_package(df.sparkSession)
    index = F.col("rk") - 1
    rows = saved(value_rank(df, key, size_col=None).select(
        F.floor(index / block_rows).cast("int").alias("block"), F.pmod(index, F.lit(block_rows)).cast("int").alias("place"),
        *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)]))
    n = rows.count()
    resample = F.floor(F.col("id") / n).cast("int")
    picked = F.pmod(keyed_hash(F.concat(F.lit(f"{seed}-"), (resample + 1).cast("string")), F.pmod(F.col("id"), F.lit(n))), F.lit(n))
    draws = df.sparkSession.range(0, n * times).select(resample.alias("resample"), picked.alias("picked")).select(
        F.floor(F.col("picked") / block_rows).cast("int").alias("block"),
        (F.col("resample") * block_rows + F.pmod("picked", F.lit(block_rows))).cast("int").alias("cell"))
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    names = ["w", *[f"s{i}" for i in range(p)], *[f"q{i}_{j}" for i, j in pairs]]

    def sums(drawn: pa.Table, block: pa.Table) -> pa.Table:
        times_drawn = np.bincount(np.asarray(drawn["cell"]), minlength=times * block_rows).reshape(times, block_rows)
        x = np.stack([np.asarray(block[f"x{i}"]) for i in range(p)], 1) - shift
        parts = np.column_stack([np.ones(len(x)), x, *[x[:, i] * x[:, j] for i, j in pairs]])
        total = times_drawn[:, np.asarray(block["place"])].astype(float) @ parts
        return pa.table([pa.array(np.arange(1, times + 1, dtype=np.int32)), *[pa.array(np.ascontiguousarray(c)) for c in total.T]], ["resample", *names])

    found = draws.groupBy("block").cogroup(rows.groupBy("block")).applyInArrow(sums, "resample int, " + ", ".join(f"{c} double" for c in names))
    out = {}
    for r in found.groupBy("resample").agg(*[F.sum(c).alias(c) for c in names]).collect():
        s = np.array([r[f"s{i}"] for i in range(p)])
        q = np.zeros((p, p))
        for i, j in pairs:
            q[i, j] = q[j, i] = r[f"q{i}_{j}"]
        out[r["resample"]] = Moments(r["w"], shift + s / r["w"], q - np.outer(s, s) / r["w"])
    return out
