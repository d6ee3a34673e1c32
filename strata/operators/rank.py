"""Exact ranks over the whole table without a single-task window.

A window ordered over a whole stratum runs in one task per stratum, which
does not scale when a stratum holds a third of the rows. Here rows are first
cut into ordered buckets (a monotone function of the sort key), bucket sizes
are totalled into a table of (stratum, bucket) counts whose size is fixed by
the bucket count, running offsets are computed on that small table and
broadcast back, and the final ``row_number`` runs per (stratum, bucket).
The result is identical to a global ``row_number`` and independent of the
input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.hashing import HASH_BITS, keyed_hash

DEFAULT_BUCKET_BITS = 10


def ranked_by_buckets(
    df: DataFrame,
    order_cols: Sequence[str],
    bucket: Column,
    strata: Sequence[str] = (),
    rank_col: str = "rk",
    size_col: str | None = "n_stratum",
) -> DataFrame:
    """Add ``rank_col``: 1-based row number by ``order_cols`` within ``strata``.

    ``bucket`` must be non-decreasing in ``order_cols`` and take few distinct
    values (it bounds the size of the broadcast offsets table). Strata columns
    must be non-NULL.
    """
    strata = list(strata)
    b = df.withColumn("_bkt", bucket)
    counts = b.groupBy(*strata, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    run = Window.partitionBy(*strata).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*strata)
    offsets = counts.select(
        *strata,
        "_bkt",
        F.coalesce(F.sum("_cnt").over(run), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(whole).alias("_size"),
    )
    joined = b.join(F.broadcast(offsets), [*strata, "_bkt"])
    w = Window.partitionBy(*strata, "_bkt").orderBy(*order_cols)
    out = joined.withColumn(rank_col, (F.row_number().over(w) + F.col("_off")).cast("long"))
    if size_col:
        out = out.withColumn(size_col, F.col("_size").cast("long"))
    return out.drop("_bkt", "_off", "_size", "_cnt")


def hash_rank(
    df: DataFrame,
    salt,
    key: str,
    strata: Sequence[str] = (),
    rank_col: str = "rk",
    size_col: str | None = "n_stratum",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Rank rows by (h(salt, key), key) within strata.

    The hash is uniform, so its leading bits cut every stratum into equally
    sized buckets whatever the key distribution.
    """
    h = keyed_hash(salt, key)
    withh = df.withColumn("_h", h)
    bucket = F.shiftright(F.col("_h"), HASH_BITS - bucket_bits)
    out = ranked_by_buckets(withh, ["_h", key], bucket, strata, rank_col, size_col)
    return out.drop("_h")


def value_rank(
    df: DataFrame,
    key: str,
    strata: Sequence[str] = (),
    rank_col: str = "rk",
    size_col: str | None = "n_stratum",
    n_buckets: int = 256,
) -> DataFrame:
    """Rank rows by a numeric key within strata, using approximate quantiles of
    the key as bucket boundaries (a few hundred numbers reach the driver)."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * n_buckets))))
    if bounds:
        arr = F.array(*[F.lit(float(x)) for x in bounds])
        bucket = F.size(F.filter(arr, lambda x: x < F.col(key).cast("double")))
    else:
        bucket = F.lit(0)
    return ranked_by_buckets(df, [key], bucket, strata, rank_col, size_col)


def running_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    inclusive: bool = True,
    n_buckets: int = 64,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<c>`` = running sum of each column in ``sum_cols`` ordered by
    ``order_col`` within each group (inclusive or exclusive of the row).

    ``df`` should already be reduced to one row per (group, order value). The
    ordering is split into value-range buckets from an approximate sketch, so
    the final window runs per (group, bucket) rather than in one task per
    group; bucket totals are offset with a window over a table sized by
    groups x buckets.
    """
    g = list(group_cols)
    gkey = F.struct(*[F.col(c) for c in g]) if g else F.lit(0)
    base = df.withColumn("_gk", gkey)
    step = [i / n_buckets for i in range(1, n_buckets)]
    sketch = F.percentile_approx(F.col(order_col).cast("double"), step, 4 * n_buckets)
    if g:
        bounds = base.groupBy("_gk").agg(sketch.alias("_bounds"))
        b = base.join(bounds, "_gk")
    else:
        # one group: the bucket bounds are a short list, applied as a literal
        row = base.agg(sketch.alias("_bounds")).collect()[0]
        b = base.withColumn("_bounds", F.array(*[F.lit(float(x)) for x in (row["_bounds"] or [])]).cast("array<double>"))
    b = b.withColumn("_bkt", F.size(F.filter("_bounds", lambda x: x < F.col(order_col).cast("double")))).drop("_bounds")
    tot = b.groupBy("_gk", "_bkt").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    run = Window.partitionBy("_gk").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select("_gk", "_bkt", *[F.coalesce(F.sum(f"_t_{c}").over(run), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    b = b.join(offs, ["_gk", "_bkt"])
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("_gk", "_bkt").orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    for c in sum_cols:
        b = b.withColumn(f"{prefix}{c}", F.coalesce(F.sum(c).over(w), F.lit(0)) + F.col(f"_o_{c}"))
    return b.drop("_gk", "_bkt", *[f"_o_{c}" for c in sum_cols])
