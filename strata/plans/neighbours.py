"""Nearest-neighbour jobs on the governance ranks: neighbour lists, kNN
classification and regression, tuned kNN models, pairwise distances, and
Gower imputation with a logistic model on the imputed indicators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import DEMOCRACY_LEVELS
from strata.functions.kernels import KERNELS, U_MAX, U_MIN, clamp_u, kernel_weight, kernel_weight_np, optimal_weights
from strata.operators import metrics as M
from strata.operators.features import correlation_filter_plan, fit_scaler, pairwise_correlations
from strata.operators.logistic import fit_logistic
from strata.operators.moments import Moments, collect_moments
from strata.operators.neighbors import gower_impute, pairs_within
from strata.operators.splits import hash_split, modulo_split, repeated_vfold
from strata.operators.tiles import nearest_by_fold
from strata.plans.common import B, D, I, L, S, schema, small_frame
from strata.session import checkpoint_dir, saved
from strata.sources.governance import INDICATORS, LOGISTIC_PREDICTORS, RANKS, governance_rows

SEED = 1561
EVENT = DEMOCRACY_LEVELS[0]


def _rank_rows(spark, data_dir, extra_filter=None) -> DataFrame:
    rows = governance_rows(spark, data_dir)
    cond = F.lit(True)
    for c in RANKS:
        cond = cond & F.col(c).isNotNull()
    if extra_filter is not None:
        cond = cond & extra_filter
    return rows.filter(cond)


def _scaled_sides(rows: DataFrame):
    """Modulo split (seed 1561), ranks standardised on the training side."""
    rows = modulo_split(rows, SEED, "unit_id", 4, [0])
    scaler = fit_scaler(rows.filter("is_train"), RANKS)
    scaled = rows.select("*", *[scaler.expr(c).alias(f"z_{c}") for c in RANKS]).persist()
    feats = [f"z_{c}" for c in RANKS]
    return scaled.filter("is_train"), scaled.filter(~F.col("is_train")), feats


def _neighbours(test: DataFrame, train: DataFrame, feats: Sequence[str], k: int, powers: Sequence[int], value: Column | None = None) -> DataFrame:
    """The ``k`` nearest rows of ``train`` for each row of ``test`` and power: unit_id, power, rank, neighbour_id, distance, and the neighbour's ``value``."""
    value = F.lit(0.0) if value is None else value
    ref = train.select(F.col("unit_id").alias("id"), F.array(F.lit(-1)).alias("folds"), value.alias("value"), *feats)
    query = test.select(F.col("unit_id").alias("id"), F.lit(0).alias("repeat"), F.lit(0).alias("fold"), F.explode(F.array(*map(F.lit, powers))).alias("power"), *feats)
    near = nearest_by_fold(query, ref, feats, k, {(0, 0): (np.zeros(len(feats)), np.ones(len(feats)))})
    each = near.select(F.col("id").alias("unit_id"), "power", F.posexplode("near").alias("place", "n"))
    return each.select("unit_id", "power", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("neighbour_id"), "n.distance", "n.value")


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6 nearest training units of every test unit, for powers 1 and 2."""
    train, test, feats = _scaled_sides(_rank_rows(spark, data_dir))
    return _neighbours(test, train, feats, 6, POWERS).drop("value")


def approx_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """6 nearest training units per test unit (Euclidean). The search is
    exact, which satisfies any allowed miss rate."""
    train, test, feats = _scaled_sides(_rank_rows(spark, data_dir))
    return _neighbours(test, train, feats, 6, [2]).drop("power", "value")


def _vote(nb: DataFrame, k: int, dim: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Optimal-weight vote over the first k neighbours: pred_Democracy share,
    pred_class (ties to Democracy)."""
    w = optimal_weights(k, dim)
    wexpr = F.element_at(F.array(*[F.lit(x) for x in w]), F.col("rank"))
    s = nb.filter(F.col("rank") <= k).groupBy(*group_cols, "unit_id").agg(
        F.sum(F.when(F.col("label") == EVENT, wexpr).otherwise(0.0)).alias("_wd"),
        F.sum(wexpr).alias("_wt"),
    )
    share = F.col("_wd") / F.col("_wt")
    return s.select(
        *group_cols, "unit_id",
        F.when(F.col("_wd") >= F.col("_wt") - F.col("_wd"), F.lit("Democracy")).otherwise(F.lit("Other")).alias("pred_class"),
        share.alias("pred_Democracy"), (F.lit(1.0) - share).alias("pred_Other"),
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Democracy label of test units by an optimally weighted 5-nearest vote."""
    train, test, feats = _scaled_sides(_rank_rows(spark, data_dir, F.col("label").isNotNull()))
    nb = _neighbours(test, train, feats, 5, [2], (F.col("label") == EVENT).cast("double"))
    return _vote(nb.withColumn("label", F.when(F.col("value") == 1, DEMOCRACY_LEVELS[0]).otherwise(DEMOCRACY_LEVELS[1])), 5, len(feats))


def _kernel_predict(nb: DataFrame, k: int, kernel: str, target: str) -> DataFrame:
    w = Window.partitionBy("unit_id")
    d_next = F.max(F.when(F.col("rank") == k + 1, F.col("distance"))).over(w)
    x = nb.withColumn("_dn", F.coalesce(d_next, F.max("distance").over(w)))
    x = x.filter(F.col("rank") <= k).withColumn("_w", kernel_weight(kernel, clamp_u(F.col("distance"), F.col("_dn")), k))
    return x.groupBy("unit_id").agg((F.sum(F.col("_w") * F.col(target)) / F.sum("_w")).alias("pred"))


def knn_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Democracy index of test units: Epanechnikov-weighted mean of the 10 nearest."""
    train, test, feats = _scaled_sides(_rank_rows(spark, data_dir, F.col("demindx22").isNotNull()))
    return _kernel_predict(_neighbours(test, train, feats, 11, [2], F.col("demindx22")), 10, "epanechnikov", "value")


def unit_distances(spark: SparkSession, data_dir: str, max_distance: float = 1.0) -> DataFrame:
    """Unit pairs within ``max_distance`` on the raw ranks, for powers 1 and 2."""
    rows = _rank_rows(spark, data_dir)
    return pairs_within(rows, RANKS, max_distance, [1, 2]).select(
        "unit_a", "unit_b", F.col("power").cast("int"), "distance"
    )


# ---------------------------------------------------------------- tuned classification

K_GRID = list(range(1, 22, 2))
POWERS = [1, 2]
FOLD_SEED = 1891


def _label_split(spark, data_dir, seed=SEED) -> DataFrame:
    rows = _rank_rows(spark, data_dir, F.col("label").isNotNull())
    return hash_split(rows, seed, "unit_id", 0.75, ["label"])


def _fold_table(train: DataFrame, seed) -> DataFrame:
    """(unit_id, resample_id 1..30, fold): 3 repeats of 10 folds, salt '<seed>-r'."""
    f = repeated_vfold(train.select("unit_id"), seed, "unit_id", 10, 3)
    return f.select("unit_id", "repeat", "fold")


def _analysis_scales(parts: dict, cols: Sequence[str]) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """Mean and deviation of the analysis rows of each (repeat, fold), from the moments of all folds."""
    scales = {}
    for repeat, fold in parts:
        rest = Moments.combine([m for (r, f), m in parts.items() if r == repeat and f != fold])
        scales[repeat, fold] = rest.mean, np.sqrt(np.diag(rest.cross) / max(rest.n - 1, 1))
    return {key: (mean, np.where(sd > 0, sd, 1.0)) for key, (mean, sd) in scales.items()}


def _votes(ks: Sequence[int], dim: int):
    """For each query with its neighbours ``near`` (value 1: Democracy) the weighted share of Democracy for every k in ``ks``, as an array. Other columns stay."""
    table = np.zeros((max(ks), len(ks)))
    for j, k in enumerate(ks):
        table[:k, j] = optimal_weights(k, dim)

    def run(batches):
        for batch in batches:
            near = batch["near"]
            size = pc.list_value_length(near).to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            label = np.zeros((len(size), len(table)))
            label[row, place] = np.asarray(pc.struct_field(pc.list_flatten(near), "value"))
            there = np.zeros_like(label)
            there[row, place] = 1
            share = np.round(label @ table / np.maximum(there @ table, 1e-300), 12)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, share.size + 1, len(ks), dtype=np.int32)), pa.array(share.ravel()))
            names = [c for c in batch.schema.names if c != "near"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), lists], [*names, "shares"])

    return run


VOTES = "id long, repeat int, fold int, power int, label string, shares array<double>"


def _tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every (k, power) on every fold of the training rows, in one neighbour search."""
    train = saved(_label_split(spark, data_dir).filter("is_train").select("unit_id", "label", *RANKS))
    folds = _fold_table(train, FOLD_SEED).select("unit_id", (F.col("repeat") - 1).alias("repeat"), (F.col("fold") - 1).alias("fold"))
    base = saved(train.join(folds, "unit_id"))
    scales = _analysis_scales(collect_moments(base, RANKS, ["repeat", "fold"]), RANKS)
    is_event = (F.col("label") == EVENT).cast("double")
    ref = base.groupBy("unit_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("repeat", "fold"))), lambda x: x["fold"]).alias("folds"))
    ref = train.join(ref, "unit_id").select(F.col("unit_id").alias("id"), "folds", is_event.alias("value"), *RANKS)
    query = base.select(F.col("unit_id").alias("id"), "repeat", "fold", F.explode(F.array(*map(F.lit, POWERS))).alias("power"), "label", *RANKS)
    shares = nearest_by_fold(query, ref, RANKS, max(K_GRID), scales, keep=["label"]).mapInArrow(_votes(K_GRID, len(RANKS)), VOTES)
    each = shares.select("repeat", "fold", "power", "label", F.posexplode("shares").alias("i", "share"))
    each = each.withColumn("said", F.when(F.col("share") >= 0.5, DEMOCRACY_LEVELS[0]).otherwise(DEMOCRACY_LEVELS[1]))
    cells = M.confusion_cells(each, "said", "label", EVENT, ["repeat", "fold", "power", "i"])
    cols = M.class_metric_columns()
    return cells.select(F.get(F.array(*map(F.lit, K_GRID)), F.col("i")).alias("k"), "power", (F.col("repeat") + 1).alias("repeat"), "fold",
                        F.col("n").cast("long"), cols["accuracy"].alias("accuracy"), cols["kap"].alias("kappa"))


def democracy_knn_tuning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and kappa of every candidate (k, power) on each held-out fold.

    The run is kept as a table in the shared checkpoint folder, under a name made from the input's
    files, sizes and times. Curve, choice, refit and calibration all read it, so the
    classifier is tuned once for each state of the input.
    """
    files = spark.read.parquet(f"{data_dir.rstrip('/')}/governance.parquet").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state = files.distinct().agg(F.md5(F.to_json(F.array_sort(F.collect_list(F.struct("*"))))).alias("state")).first().state
    path = f"{checkpoint_dir(spark)}/democracy-knn-run-{state}"
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # not tuned yet
        _tune(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _curve(per_fold: DataFrame, params: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    long = M.long_format(per_fold, [*params, "resample_id"], list(metrics), "metric", "value")
    agg = long.filter(F.col("value").isNotNull()).groupBy(*params, "metric").agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n_folds"), F.stddev_samp("value").alias("_sd")
    )
    return agg.select(*params, "metric", "mean", F.col("n_folds").cast("long"),
                      F.when(F.col("n_folds") >= 2, F.col("_sd") / F.sqrt("n_folds")).alias("std_err"))


def tuning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated accuracy and kappa per (k, power)."""
    run = democracy_knn_tuning_run(spark, data_dir).withColumn("resample_id", F.col("repeat") * 10 + F.col("fold")).withColumnRenamed("kappa", "kap")
    out = _curve(run, ["k", "power"], ["accuracy", "kap"])
    return out.select(F.col("k").cast("int"), F.col("power").cast("int"), "metric", "mean", "n_folds", "std_err")


def _best(curve: DataFrame) -> tuple[int, int, float]:
    # equal means can differ in the last digits, by the order in which they were summed
    mean = F.round("mean", 12).desc_nulls_last()
    row = curve.filter(F.col("metric") == "accuracy").orderBy(mean, "k", "power").limit(1).collect()[0]
    return int(row["k"]), int(row["power"]), row["mean"]


def select_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (k, power) with the highest mean accuracy (ties: smaller k, power)."""
    k, p, m = _best(tuning_curve(spark, data_dir))
    return small_frame(spark, [(k, p, m)], schema(("k", I), ("power", I), ("mean", D)))


def _refit(spark: SparkSession, data_dir: str, k: int, power: int) -> DataFrame:
    """Test rows with their label and the weighted share of Democracy among their k nearest training rows."""
    split = saved(_label_split(spark, data_dir).select(F.col("unit_id").alias("id"), "label", "is_train", *RANKS))
    train, test = split.filter("is_train"), split.filter(~F.col("is_train"))
    all_rows = collect_moments(train, RANKS)[()]
    sd = np.sqrt(np.diag(all_rows.cross) / max(all_rows.n - 1, 1))
    scales = {(0, 0): (all_rows.mean, np.where(sd > 0, sd, 1.0))}
    ref = train.select("id", F.array(F.lit(-1)).alias("folds"), (F.col("label") == EVENT).cast("double").alias("value"), *RANKS)
    query = test.select("id", F.lit(0).alias("repeat"), F.lit(0).alias("fold"), F.lit(power).alias("power"), "label", *RANKS)
    shares = nearest_by_fold(query, ref, RANKS, k, scales, keep=["label"]).mapInArrow(_votes([k], len(RANKS)), VOTES)
    return shares.select("id", F.get("shares", F.lit(0)).alias("share"), F.col("label").alias("truth"))


def democracy_knn_tuned_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    curve = tuning_curve(spark, data_dir)
    k, p, _ = _best(curve)
    pred = _refit(spark, data_dir, k, p).withColumn("pred_class", F.when(F.col("share") >= 0.5, DEMOCRACY_LEVELS[0]).otherwise(DEMOCRACY_LEVELS[1]))
    cm = M.confusion_matrix(pred, "pred_class", "truth", DEMOCRACY_LEVELS)
    cells = M.confusion_cells(pred, "pred_class", "truth", EVENT)
    summary = M.classification_summary(cells, ["accuracy", "kap", "sens", "spec", "ppv", "npv", "mcc", "j_index",
                                               "bal_accuracy", "detection_prevalence", "precision", "recall", "f_meas"])
    result = cm.select("prediction", "truth", "n", F.lit(k).alias("best_k"), F.lit(p).alias("best_power"))
    return {"result": result, "tuning": curve, "summary": summary}


def democracy_knn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often test rows are democracies, by ten bins of the share that the tuned classifier predicts."""
    k, p, _ = _best(tuning_curve(spark, data_dir))
    rows = _refit(spark, data_dir, k, p)
    bin_of = F.least(F.floor(F.round("share", 9) * 10) + 1, F.lit(10)).cast("int")
    found = rows.groupBy(bin_of.alias("bin")).agg(F.count("*").alias("n"), F.avg("share").alias("mean_predicted"),
                                                  F.avg((F.col("truth") == EVENT).cast("double")).alias("observed_share"))
    bins = spark.range(1, 11).select(F.col("id").cast("int").alias("bin"))
    return bins.join(found, "bin", "left").select("bin", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_predicted", "observed_share",
                                                  F.lit(k).alias("best_k"), F.lit(p).alias("best_power"))


def democracy_knn_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion matrix of the tuned weighted kNN democracy classifier."""
    return democracy_knn_tuned_outputs(spark, data_dir)["result"]


# ---------------------------------------------------------------- tuned regression (1,200 candidates)

REG_K = list(range(1, 76))


def _lists(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distance and value of the neighbours ``near`` of each query, NaN where it has fewer than ``width``."""
    near = batch["near"]
    size = pc.list_value_length(near).to_numpy()
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    flat, out = pc.list_flatten(near), np.full((2, len(size), width), np.nan)
    for a, name in zip(out, ("distance", "value")):
        a[row, place] = np.asarray(pc.struct_field(flat, name))
    return out[0], out[1]


def _predicted(distance: np.ndarray, value: np.ndarray, k: int, kernel: str, dim: int) -> np.ndarray:
    """Kernel-weighted mean of the first ``k`` neighbours' values; the next one's distance sets the width of the kernel."""
    d = distance[:, :k]
    if kernel == "optimal":
        w = np.tile(optimal_weights(k, dim), (len(d), 1))
    else:
        width = np.where(np.isnan(distance[:, k]), np.fmax.reduce(distance, axis=1), distance[:, k])
        w = kernel_weight_np(kernel, np.clip(d / np.maximum(width, 1e-6)[:, None], U_MIN, U_MAX), k)
    w = np.where(np.isnan(d), 0.0, w)
    return np.nansum(w * value[:, :k], axis=1) / w.sum(axis=1)


SUMS = ["n", "sse", "sy", "sp", "syy", "spp", "syp"]


def _candidate_sums(kmax: int, dim: int):
    """For each (repeat, fold, power) the sums behind rmse and rsq of every (k, kernel), added up within a task."""

    def run(batches):
        total: dict[tuple, np.ndarray] = {}
        for batch in batches:
            distance, value = _lists(batch, kmax + 1)
            truth = np.asarray(batch["truth"])
            groups, of = np.unique(np.stack([np.asarray(batch[c]) for c in ("repeat", "fold", "power")], 1), axis=0, return_inverse=True)
            part = np.zeros((len(groups), len(KERNELS), kmax, len(SUMS)))
            for i, kernel in enumerate(KERNELS):
                for k in range(1, kmax + 1):
                    said = _predicted(distance, value, k, kernel, dim)
                    for j, x in enumerate((np.ones_like(said), (truth - said) ** 2, truth, said, truth * truth, said * said, truth * said)):
                        part[:, i, k - 1, j] = np.bincount(of.ravel(), x, len(groups))
            for group, sums in zip(map(tuple, groups.tolist()), part):
                total[group] = total.get(group, 0) + sums
        for (repeat, fold, power), sums in total.items():
            yield pa.RecordBatch.from_pandas(pd.DataFrame(sums.reshape(-1, len(SUMS)), columns=SUMS).assign(
                repeat=np.int32(repeat), fold=np.int32(fold), power=np.int32(power), kernel=np.repeat(KERNELS, kmax),
                k=np.tile(np.arange(1, kmax + 1, dtype=np.int32), len(KERNELS)))[["repeat", "fold", "power", "k", "kernel", *SUMS]], preserve_index=False)

    return run


def _kept_scales(m: Moments) -> tuple[tuple[str, ...], np.ndarray, np.ndarray]:
    """The ranks that the correlation filter keeps, with their means and deviations."""
    keep, _ = correlation_filter_plan(m.cross / np.sqrt(np.outer(np.diag(m.cross), np.diag(m.cross))), RANKS, 0.9)
    keep = np.array(keep, bool)
    sd = np.sqrt(np.diag(m.cross) / (m.n - 1))
    keep &= sd > 0
    return tuple(np.array(RANKS)[keep].tolist()), m.mean[keep], sd[keep]


def democracy_index_knn_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best of 1,200 (k, kernel, power) kNN regressors of the democracy index
    by mean held-out rsq over 30 folds, refit and tested."""
    from strata.operators.splits import quartile_strata

    rows = _rank_rows(spark, data_dir, F.col("demindx22").isNotNull())
    split = hash_split(quartile_strata(rows, "demindx22"), SEED, "unit_id", 0.75, ["stratum"])
    split = saved(split.select(F.col("unit_id").alias("id"), F.col("demindx22").alias("value"), "is_train", *RANKS))
    train = split.filter("is_train")
    folds = _fold_table(train.select(F.col("id").alias("unit_id")), FOLD_SEED).groupBy(F.col("unit_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("repeat", "fold"))), lambda x: x["fold"] - 1).alias("folds"))
    ref = saved(train.join(folds, "id").select("id", "folds", "value", *RANKS))
    base = ref.select("id", F.posexplode("folds").alias("repeat", "fold"), F.col("value").alias("truth"), *RANKS)
    parts = collect_moments(base, RANKS, ["repeat", "fold"])
    # one search for each set of ranks that the filter keeps
    searches: dict[tuple[str, ...], dict] = {}
    for repeat, fold in parts:
        names, mean, sd = _kept_scales(Moments.combine([m for (r, f), m in parts.items() if r == repeat and f != fold]))
        searches.setdefault(names, {})[repeat, fold] = mean, sd
    kmax, sums = max(REG_K), []
    for names, scales in searches.items():
        here = F.array("repeat", "fold").isin([F.array(F.lit(r), F.lit(f)) for r, f in scales])
        query = base.filter(here).withColumn("power", F.explode(F.array(*map(F.lit, POWERS))))
        near = nearest_by_fold(query, ref, names, kmax + 1, scales, keep=["truth"])
        sums.append(near.mapInArrow(_candidate_sums(kmax, len(names)), "repeat int, fold int, power int, k int, kernel string, " + ", ".join(f"{c} double" for c in SUMS)))
    cand = reduce(DataFrame.unionByName, sums).groupBy("repeat", "fold", "power", "k", "kernel").agg(*[F.sum(c).alias(c) for c in SUMS])
    n = F.col("n")
    cov = F.col("syp") - F.col("sy") * F.col("sp") / n
    vy = F.col("syy") - F.col("sy") ** 2 / n
    vp = F.col("spp") - F.col("sp") ** 2 / n
    rsq = F.when((vy > 1e-12 * F.col("syy")) & (vp > 1e-12 * F.greatest(F.col("spp"), F.lit(1e-300))), cov * cov / (vy * vp))
    per = cand.withColumn("rsq", rsq)
    curve = per.filter(F.col("rsq").isNotNull()).groupBy("k", "kernel", "power").agg(F.avg("rsq").alias("mean_rsq"))
    best = curve.orderBy(F.desc("mean_rsq"), "k", "kernel", "power").limit(1).collect()[0]
    k, kernel, p, mean_rsq = int(best["k"]), best["kernel"], int(best["power"]), best["mean_rsq"]
    # Refit: scaling and filter on the whole training side.
    names, mean, sd = _kept_scales(collect_moments(train, RANKS)[()])
    query = split.filter(~F.col("is_train")).select("id", F.lit(0).alias("repeat"), F.lit(0).alias("fold"), F.lit(p).alias("power"), F.col("value").alias("truth"), *RANKS)
    near = nearest_by_fold(query, ref.withColumn("folds", F.array(F.lit(-1))), names, k + 1, {(0, 0): (mean, sd)}, keep=["truth"])

    def predict(batches):
        for batch in batches:
            said = _predicted(*_lists(batch, k + 1), k, kernel, len(names))
            yield pa.RecordBatch.from_arrays([batch["truth"], pa.array(said)], ["truth", "pred"])

    m = near.mapInArrow(predict, "truth double, pred double").agg(*M.regression_aggregates("truth", "pred")).collect()[0]
    return small_frame(
        spark, [(k, kernel, p, mean_rsq, m["rmse"], m["rsq"])],
        schema(("k", I), ("kernel", S), ("power", I), ("mean_rsq", D), ("test_rmse", D), ("test_rsq", D)),
    )


# ---------------------------------------------------------------- Gower imputation and logistic AUC

def _ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    row = df.agg(*[(F.max(c) - F.min(c)).alias(c) for c in cols]).collect()[0]
    return {c: float(row[c]) if row[c] is not None else 0.0 for c in cols}


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in eight indicators filled from the 3 nearest training donors by Gower distance."""
    rows = modulo_split(governance_rows(spark, data_dir), SEED, "unit_id", 4, [0]).persist()
    train = rows.filter("is_train")
    filled = gower_impute(rows, train, INDICATORS, _ranges(train, INDICATORS), k=3)
    return filled.select("unit_id", *INDICATORS)


def democracy_logistic_auc_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    rows = governance_rows(spark, data_dir).filter(F.col("label").isNotNull())
    split = hash_split(rows, 10, "unit_id", 0.75, ["label"]).persist()
    scaler = fit_scaler(split.filter("is_train"), LOGISTIC_PREDICTORS)
    scaled = split.select("unit_id", "label", "is_train", *[scaler.expr(c).alias(c) for c in LOGISTIC_PREDICTORS]).persist()
    train = scaled.filter("is_train")
    filled = gower_impute(scaled, train, LOGISTIC_PREDICTORS, _ranges(train, LOGISTIC_PREDICTORS), k=3)
    imputed = scaled.select("unit_id", "label", "is_train").join(filled, "unit_id").persist()
    cond = F.lit(True)
    for c in LOGISTIC_PREDICTORS:
        cond = cond & F.col(c).isNotNull()
    fit_rows = imputed.filter(F.col("is_train") & cond).select(
        *LOGISTIC_PREDICTORS, (F.col("label") == "Other").cast("double").alias("y")).persist()
    fit = fit_logistic(fit_rows, "y", LOGISTIC_PREDICTORS)
    test = imputed.filter(~F.col("is_train")).withColumn("pred_Democracy", F.lit(1.0) - fit.probability())
    auc = M.roc_auc(test, "pred_Democracy", "label", EVENT)
    n_test = test.count()
    result = auc.select("auc", F.lit(n_test).cast("long").alias("n_test"))
    return {
        "result": result,
        "imputed_train": imputed.filter("is_train"),
        "imputed_test": imputed.filter(~F.col("is_train")),
        "coefficients": fit.coefficient_table(spark),
    }


def democracy_logistic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of a logistic democracy model on ten imputed indicators."""
    return democracy_logistic_auc_outputs(spark, data_dir)["result"]


def democracy_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out democracy predictions from a logistic model on the three
    ranks and the human-development index (gaps imputed by training means)."""
    feats = ["stability", "goveff", "ruleoflaw", "hdi21", "efidx"]
    rows = modulo_split(governance_rows(spark, data_dir).filter(F.col("label").isNotNull()), SEED, "unit_id", 4, [0])
    scaler = fit_scaler(rows.filter("is_train"), feats)
    z = rows.select("unit_id", "label", "is_train",
                    *[F.coalesce(scaler.expr(c), F.lit(0.0)).alias(c) for c in feats]).persist()
    fit_rows = z.filter("is_train").select(*feats, (F.col("label") == "Democracy").cast("double").alias("y")).persist()
    fit = fit_logistic(fit_rows, "y", feats)
    p = fit.probability()
    test = z.filter(~F.col("is_train"))
    return test.select(
        "unit_id", F.when(p >= 0.5, F.lit("Democracy")).otherwise(F.lit("Other")).alias("pred_class"),
        p.alias("pred_Democracy"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SCALED_RANKS = """
WITH g AS (
  SELECT unit_id, CASE WHEN isnan(stability) OR lower(stability::VARCHAR) LIKE '%nan%' THEN NULL ELSE stability END AS stability,
    CASE WHEN isnan(goveff) OR lower(goveff::VARCHAR) LIKE '%nan%' THEN NULL ELSE goveff END AS goveff,
    CASE WHEN isnan(ruleoflaw) OR lower(ruleoflaw::VARCHAR) LIKE '%nan%' THEN NULL ELSE ruleoflaw END AS ruleoflaw FROM governance
), r AS (
  SELECT *, ('0x' || substr(md5(concat_ws(':', '1561', unit_id)), 1, 13))::BIGINT % 4 <> 0 AS is_train
  FROM g WHERE stability IS NOT NULL AND goveff IS NOT NULL AND ruleoflaw IS NOT NULL
), m AS (SELECT avg(stability) AS ms, stddev_samp(stability) AS ss, avg(goveff) AS mg, stddev_samp(goveff) AS sg,
         avg(ruleoflaw) AS mr, stddev_samp(ruleoflaw) AS sr FROM r WHERE is_train)
, z AS (SELECT unit_id, is_train, (stability - ms) / ss AS a, (goveff - mg) / sg AS b, (ruleoflaw - mr) / sr AS c
        FROM r, m)
"""

NEAREST_TRAINING_UNITS_SQL = _SCALED_RANKS + """
, pairs AS (
  SELECT q.unit_id, p.power, t.unit_id AS neighbour_id,
    CASE WHEN p.power = 1 THEN abs(q.a - t.a) + abs(q.b - t.b) + abs(q.c - t.c)
         ELSE sqrt(pow(q.a - t.a, 2) + pow(q.b - t.b, 2) + pow(q.c - t.c, 2)) END AS distance
  FROM z q JOIN z t ON NOT q.is_train AND t.is_train, (VALUES (1), (2)) p(power)
)
SELECT unit_id, power, rank, neighbour_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id, power ORDER BY distance, neighbour_id) AS rank FROM pairs)
WHERE rank <= 6
"""

CLOSE_UNIT_PAIRS_SQL = """
WITH g AS (
  SELECT unit_id, CASE WHEN isnan(stability) OR lower(stability::VARCHAR) LIKE '%nan%' THEN NULL ELSE stability END AS a,
    CASE WHEN isnan(goveff) OR lower(goveff::VARCHAR) LIKE '%nan%' THEN NULL ELSE goveff END AS b,
    CASE WHEN isnan(ruleoflaw) OR lower(ruleoflaw::VARCHAR) LIKE '%nan%' THEN NULL ELSE ruleoflaw END AS c FROM governance
), r AS (SELECT * FROM g WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL)
SELECT * FROM (
  SELECT x.unit_id AS unit_a, y.unit_id AS unit_b, p.power,
    CASE WHEN p.power = 1 THEN abs(x.a - y.a) + abs(x.b - y.b) + abs(x.c - y.c)
         ELSE sqrt(pow(x.a - y.a, 2) + pow(x.b - y.b, 2) + pow(x.c - y.c, 2)) END AS distance
  FROM r x JOIN r y ON x.unit_id < y.unit_id AND abs(x.a - y.a) <= 1 AND abs(x.b - y.b) <= 1
    AND abs(x.c - y.c) <= 1, (VALUES (1), (2)) p(power)
) WHERE distance <= 1.0
"""
