"""Exact quantiles with linear interpolation, computed without holding a
column in one buffer.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which fails for large groups. Here values are first reduced to
(value, count) pairs with map-side combining, cut into value-range buckets
taken from an approximate sketch, and given a running count with a window per
(group, bucket) plus broadcast bucket offsets. The order statistics at
positions floor(pos) and ceil(pos), pos = 1 + (n - 1) p, are then picked by
an equi-join and interpolated. Matches ``quantile_cont`` / R type 7.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 64


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    n_buckets: int = _BUCKETS,
) -> DataFrame:
    """One row per (group, p): ``q`` and the group's non-NULL count ``n``.

    NULL values are ignored; a NULL group value forms a group of its own.
    """
    g = list(group_cols)
    # One struct key carries the group (NULL fields compare equal inside it);
    # with no grouping it is a constant, so every join below is an equi-join.
    gkey = F.struct(*[F.col(c) for c in g]) if g else F.lit(0)
    v = F.col(value_col).cast("double")
    vals = df.select(gkey.alias("_gk"), v.alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy("_gk", "_v").agg(F.count(F.lit(1)).alias("_c"))

    step = [i / n_buckets for i in range(1, n_buckets)]
    bounds = counts.groupBy("_gk").agg(
        F.percentile_approx("_v", step, 4 * n_buckets).alias("_bounds"),
        F.sum("_c").alias("_n"),
    )
    if g:
        c2 = counts.join(bounds, "_gk")
    else:
        # one group: its bounds and size are a few numbers, applied as literals
        row = bounds.collect()
        if not row:
            return df.sparkSession.createDataFrame([], "p double, q double, n bigint")
        row = row[0]
        bounds = bounds.sparkSession.createDataFrame(
            [(0, [float(x) for x in row["_bounds"]], int(row["_n"]))], "_gk int, _bounds array<double>, _n bigint")
        c2 = counts.withColumn("_bounds", F.array(*[F.lit(float(x)) for x in row["_bounds"]]).cast("array<double>")) \
            .withColumn("_n", F.lit(int(row["_n"])))
    c2 = c2.select(
        "_gk", "_v", "_c", "_n", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))).alias("_bkt")
    )
    tot = c2.groupBy("_gk", "_bkt").agg(F.sum("_c").alias("_bc"))
    run = Window.partitionBy("_gk").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select("_gk", "_bkt", F.coalesce(F.sum("_bc").over(run), F.lit(0)).alias("_off"))
    c3 = c2.join(offs, ["_gk", "_bkt"])
    w = Window.partitionBy("_gk", "_bkt").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = c3.withColumn("_cum", F.sum("_c").over(w) + F.col("_off"))

    # Ranks wanted per group: floor(pos) and ceil(pos) for every p.
    plist = [float(p) for p in probs]
    pos = [F.lit(1.0) + (F.col("_n") - 1) * F.lit(p) for p in plist]
    ranks = F.array_distinct(
        F.array(*[F.floor(x).cast("long") for x in pos], *[F.ceil(x).cast("long") for x in pos])
    )
    hit = F.filter(ranks, lambda r: (r > F.col("_cum") - F.col("_c")) & (r <= F.col("_cum")))
    picked = cum.select("_gk", "_v", F.explode(hit).alias("_r"))

    targets = bounds.select(
        "_gk", "_n", F.explode(F.array(*[F.lit(p) for p in plist])).alias("p")
    )
    targets = targets.withColumn("_pos", F.lit(1.0) + (F.col("_n") - 1) * F.col("p"))
    targets = targets.withColumn("_lo", F.floor("_pos").cast("long")).withColumn("_hi", F.ceil("_pos").cast("long"))
    lo = picked.select("_gk", F.col("_r").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select("_gk", F.col("_r").alias("_hi"), F.col("_v").alias("_vhi"))
    t = targets.join(lo, ["_gk", "_lo"]).join(hi, ["_gk", "_hi"])
    q = F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    out_groups = [F.col(f"_gk.{c}").alias(c) for c in g]
    return t.select(*out_groups, "p", q.alias("q"), F.col("_n").alias("n"))


def quantile_values(df: DataFrame, value_col: str, probs: Sequence[float]) -> list[float | None]:
    """Ungrouped exact quantiles collected to the driver, in the order of probs
    (a list as long as ``probs``; NULLs when the column has no value)."""
    rows = exact_quantiles(df, value_col, probs).collect()
    by_p = {round(r["p"], 12): r["q"] for r in rows}
    return [by_p.get(round(float(p), 12)) for p in probs]
