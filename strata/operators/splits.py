"""Reproducible splits and resamples with exact sizes.

Randomness is the keyed hash h(seed, key): a row's fate depends only on the
seed and its key, never on partitioning, and sizes are exact because rows are
ranked (see ``rank``), unlike ``randomSplit`` / ``sampleBy``. Resample sets
are long tables of (key, resample_id, ...) with indicator or weight columns,
never copies of the analysis rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.hashing import keyed_hash
from strata.operators.quantiles import quantile_values
from strata.operators.rank import hash_rank, value_rank


def train_size(prop: float, n: Column) -> Column:
    """floor(prop * n) evaluated in double arithmetic."""
    return F.floor(F.lit(float(prop)) * n.cast("double")).cast("long")


def quartile_strata(df: DataFrame, col: str, stratum_col: str = "stratum",
                    probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """stratum = number of cut points (exact quantiles of ``col``) strictly
    below the value, so tied values share a stratum."""
    cuts = quantile_values(df, col, probs)
    s = F.lit(0)
    for c in cuts:
        if c is not None:
            s = s + (F.col(col) > F.lit(float(c))).cast("int")
    return df.withColumn(stratum_col, s.cast("int"))


def hash_split(df: DataFrame, seed, key: str, prop: float, strata: Sequence[str] = (),
               flag: str = "is_train") -> DataFrame:
    """First floor(prop * n_stratum) rows by (h(seed, key), key) of every stratum
    get ``flag`` true, the rest false."""
    ranked = hash_rank(df, seed, key, strata)
    out = ranked.withColumn(flag, F.col("rk") <= train_size(prop, F.col("n_stratum")))
    return out.drop("rk", "n_stratum")


def modulo_split(df: DataFrame, seed, key: str, modulus: int, test_residues: Sequence[int],
                 flag: str = "is_train") -> DataFrame:
    """Training rows are those whose h(seed, key) mod ``modulus`` is not in
    ``test_residues`` (a per-row rule, no shuffle)."""
    r = F.pmod(keyed_hash(seed, key), F.lit(modulus))
    return df.withColumn(flag, ~r.isin(*test_residues))


def vfold(df: DataFrame, seed, key: str, v: int, fold_col: str = "fold") -> DataFrame:
    """fold 1..v = ((rank by (h(seed, key), key)) - 1) mod v + 1: sizes differ by
    at most one."""
    ranked = hash_rank(df, seed, key)
    return ranked.withColumn(fold_col, (F.pmod(F.col("rk") - 1, F.lit(v)) + 1).cast("int")).drop("rk", "n_stratum")


def repeated_vfold(df: DataFrame, seed, key: str, v: int, repeats: int,
                   repeat_col: str = "repeat", fold_col: str = "fold") -> DataFrame:
    """v folds repeated ``repeats`` times with salt '<seed>-<r>' per repeat.

    Rows are replicated once per repeat (the resample table is inherently
    n x repeats) and ranked within each repeat in one distributed pass.
    """
    rep = df.withColumn(repeat_col, F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    salt = F.concat(F.lit(f"{seed}-"), F.col(repeat_col).cast("string"))
    rep = rep.withColumn("_salt", salt)
    ranked = _salted_rank(rep, "_salt", key, [repeat_col])
    out = ranked.withColumn(fold_col, (F.pmod(F.col("rk") - 1, F.lit(v)) + 1).cast("int"))
    return out.drop("rk", "n_stratum", "_salt")


def monte_carlo(df: DataFrame, seed, key: str, prop: float, times: int,
                id_col: str = "resample_id", flag: str = "in_analysis") -> DataFrame:
    """``times`` independent splits without replacement: in resample r the first
    floor(prop * n) rows by h('<seed>-<r>', key) are analysis rows."""
    rep = df.withColumn(id_col, F.explode(F.sequence(F.lit(1), F.lit(times))))
    rep = rep.withColumn("_salt", F.concat(F.lit(f"{seed}-"), F.col(id_col).cast("string")))
    ranked = _salted_rank(rep, "_salt", key, [id_col])
    out = ranked.withColumn(flag, F.col("rk") <= train_size(prop, F.col("n_stratum")))
    return out.drop("rk", "n_stratum", "_salt")


def _salted_rank(df: DataFrame, salt_col: str, key: str, strata: Sequence[str]) -> DataFrame:
    from strata.functions.hashing import HASH_BITS
    from strata.operators.rank import DEFAULT_BUCKET_BITS, ranked_by_buckets

    withh = df.withColumn("_h", keyed_hash(F.col(salt_col), key))
    bucket = F.shiftright(F.col("_h"), HASH_BITS - DEFAULT_BUCKET_BITS)
    return ranked_by_buckets(withh, ["_h", key], bucket, strata).drop("_h")


def bootstrap_weights(df: DataFrame, seed, key: str, times: int, index_by: str = "hash",
                      id_col: str = "resample_id", weight_col: str = "weight") -> DataFrame:
    """``times`` bootstrap resamples as draw counts per (key, resample).

    Rows get an index 0..n-1 (by hash rank, or by ascending key when
    ``index_by='key'``). Resample r makes n draws j = 0..n-1, each picking
    index h('<seed>-<r>', j) mod n; draws are generated with ``range`` on the
    executors and counted per (resample, index), then joined back. Weight 0
    marks out-of-bag (assessment) rows; weights sum to n per resample.
    """
    spark = df.sparkSession
    if index_by == "key":
        ranked = value_rank(df, key, size_col=None)
    else:
        ranked = hash_rank(df, seed, key, size_col=None)
    ranked = ranked.withColumn("_idx", F.col("rk") - 1).drop("rk")
    n = ranked.count()
    if n == 0:
        return ranked.select(key).withColumn(id_col, F.lit(1)).withColumn(weight_col, F.lit(0)).limit(0)
    draws = spark.range(0, n * times).select(
        (F.col("id") / F.lit(n)).cast("long").alias("_r0"), F.pmod(F.col("id"), F.lit(n)).alias("_j")
    )
    draws = draws.withColumn(id_col, (F.col("_r0") + 1).cast("int"))
    draws = draws.withColumn(
        "_idx", F.pmod(keyed_hash(F.concat(F.lit(f"{seed}-"), F.col(id_col).cast("string")), "_j"), F.lit(n))
    )
    counts = draws.groupBy(id_col, "_idx").agg(F.count(F.lit(1)).cast("int").alias("_w"))
    rows = ranked.withColumn(id_col, F.explode(F.sequence(F.lit(1), F.lit(times))))
    out = rows.join(counts, [id_col, "_idx"], "left")
    return out.withColumn(weight_col, F.coalesce(F.col("_w"), F.lit(0))).drop("_w", "_idx")
