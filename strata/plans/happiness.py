"""Happiness models on the wellbeing table: least squares with held-out
evaluation, coefficient tables, training summaries, predictions,
resampling-based error estimates and partial dependence."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.distributions import kolmogorov_upper, smirnov_exact_upper
from strata.operators.linear import COEF_SCHEMA, leverage, ols_fit as fit_ols, ols_from_moments
from strata.operators.metrics import long_format, regression_aggregates, regression_metrics as metric_table
from strata.operators.moments import Moments, collect_moments, resampled_moments
from strata.operators.rank import running_sums
from strata.operators.splits import (
    bootstrap_weights, hash_split, modulo_split, monte_carlo, quartile_strata, repeated_vfold, vfold,
)
from strata.plans.common import B, D, I, L, S, linear_quantile, schema, small_frame
from strata.sources.wellbeing import (
    MODEL_COLUMNS, OUTCOME, PREDICTORS, continent_lookup, wellbeing_complete_cases, wellbeing_rows,
    with_continent_label,
)

# Seeds and proportions of the standard happiness splits.
HOLDOUT_SEED, HOLDOUT_PROP = 2922, 0.6
TUNING_SEED, TUNING_PROP = 10, 0.8
RESAMPLE_SEED = 1923
RANDOM_SPLIT_SEED = 1560


# ---------------------------------------------------------------- splits

def stratified_split(spark: SparkSession, data_dir: str, seed=HOLDOUT_SEED, prop=HOLDOUT_PROP) -> DataFrame:
    """Complete units split within happiness quartile strata: columns of the
    complete-case table plus stratum and is_train."""
    cc = wellbeing_complete_cases(spark, data_dir)
    return hash_split(quartile_strata(cc, OUTCOME), seed, "unit_id", prop, ["stratum"])


def modulo_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete units; training where h(2922, unit_id) mod 5 >= 2."""
    return modulo_split(wellbeing_complete_cases(spark, data_dir), HOLDOUT_SEED, "unit_id", 5, [0, 1])


def tuning_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training side of the 80/20 stratified split (seed 10)."""
    return stratified_split(spark, data_dir, TUNING_SEED, TUNING_PROP).filter("is_train").drop("is_train")


# ---------------------------------------------------------------- entry job

def happiness_ols_holdout_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Fit least squares of happiness on six indicators on a stratified 60/40
    split and score the held-out side."""
    split = stratified_split(spark, data_dir).persist()
    train = split.filter("is_train")
    fit = fit_ols(train, OUTCOME, PREDICTORS)
    test = split.filter(~F.col("is_train"))
    preds = test.select("unit_id", OUTCOME, fit.prediction().alias("pred"))
    agg = preds.agg(*regression_aggregates(OUTCOME, "pred"))
    metrics = long_format(agg, ["n"], ["rmse", "rsq", "mae"]).select(
        "metric", "estimate", F.lit(int(fit.n)).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test")
    )
    return {
        "result": metrics,
        "split": split.select("unit_id", "stratum", "is_train"),
        "predictions": preds,
    }


def happiness_ols_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rmse, rsq and mae of the six-indicator happiness model."""
    return happiness_ols_holdout_outputs(spark, data_dir)["result"]


# ---------------------------------------------------------------- model on the modulo split

def _modulo_fit(spark, data_dir):
    rows = modulo_train(spark, data_dir)
    return rows, fit_ols(rows.filter("is_train"), OUTCOME, PREDICTORS)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of happiness on the six predictors over training units."""
    _, fit = _modulo_fit(spark, data_dir)
    return small_frame(spark, fit.coefficient_rows(), COEF_SCHEMA)


SUMMARY_SCHEMA = schema(
    ("r_squared", D), ("adj_r_squared", D), ("sigma", D), ("statistic", D), ("p_value", D), ("df", I),
    ("loglik", D), ("aic", D), ("bic", D), ("deviance", D), ("df_residual", I), ("nobs", L),
)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-fit summary (R-squared, F test, likelihood, AIC, BIC)."""
    _, fit = _modulo_fit(spark, data_dir)
    s = fit.summary()
    return small_frame(spark, [tuple(s[f.name] for f in SUMMARY_SCHEMA.fields)], SUMMARY_SCHEMA)


def predict_happiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every distinct unit; NULL where an input is missing."""
    _, fit = _modulo_fit(spark, data_dir)
    rows = wellbeing_rows(spark, data_dir)
    complete = F.lit(True)
    for c in MODEL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    r = F.pmod(F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(HOLDOUT_SEED)), F.col("unit_id").cast("string"))), 1, 13), 16, 10).cast("bigint"), F.lit(5))
    return rows.select(
        "unit_id", OUTCOME, fit.prediction().alias("pred"), (complete & (r >= 2)).alias("is_train")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rmse, rsq and mae per continent (NULL continent its own group)
    and overall ('ALL'), in one grouping-sets aggregate."""
    rows, fit = _modulo_fit(spark, data_dir)
    cont = with_continent_label(
        wellbeing_rows(spark, data_dir).select("unit_id", "continent"), continent_lookup(spark, data_dir)
    )
    test = rows.filter(~F.col("is_train")).join(cont, "unit_id", "left")
    test = test.withColumn("pred", fit.prediction())
    agg = test.rollup("continent").agg(*regression_aggregates(OUTCOME, "pred"), F.grouping_id().alias("_gid"))
    agg = agg.withColumn("continent", F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("continent")))
    return long_format(agg, ["continent", "n"], ["rmse", "rsq", "mae"]).select(
        "continent", "metric", "estimate", F.col("n").cast("long")
    )


# ---------------------------------------------------------------- split jobs

def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size random 60/40 split of complete units (seed 1560)."""
    cc = wellbeing_complete_cases(spark, data_dir)
    return hash_split(cc, RANDOM_SPLIT_SEED, "unit_id", 0.6).select("unit_id", "is_train")


def split_stratified_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """60/40 split within happiness quartile strata (seed 2922)."""
    return stratified_split(spark, data_dir).select("unit_id", "stratum", "is_train")


def split_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test sizes per stratum, plus a total row (stratum NULL)."""
    s = stratified_split(spark, data_dir)
    agg = s.rollup("stratum").agg(
        F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")
    )
    return agg.select(F.col("stratum").cast("int"), F.col("n_train").cast("long"), F.col("n_test").cast("long"))


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 75/25 analysis/assessment split inside the 80% training side."""
    train = tuning_train(spark, data_dir)
    v = hash_split(train, f"{TUNING_SEED}-validation", "unit_id", 0.75, flag="in_analysis")
    return v.select("unit_id", F.lit(1).alias("resample_id"), "in_analysis")


def vfold_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 folds of near-equal size over the training units (seed 1923)."""
    return vfold(tuning_train(spark, data_dir), RESAMPLE_SEED, "unit_id", 10).select("unit_id", "fold")


def repeated_vfold_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five independent repeats of 10-fold assignment."""
    out = repeated_vfold(tuning_train(spark, data_dir), RESAMPLE_SEED, "unit_id", 10, 5)
    return out.select("unit_id", F.col("repeat").cast("int"), "fold")


def monte_carlo_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty 90/10 resamples without replacement."""
    out = monte_carlo(tuning_train(spark, data_dir), RESAMPLE_SEED, "unit_id", 0.9, 20)
    return out.select("unit_id", "resample_id", "in_analysis")


def bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hundred bootstrap resamples as draw counts per unit."""
    out = bootstrap_weights(tuning_train(spark, data_dir).select("unit_id"), RESAMPLE_SEED, "unit_id", 100)
    return out.select("unit_id", "resample_id", "weight")


# ---------------------------------------------------------------- resampled error estimates

def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov distance of happiness between the two sides of the
    entry job's split, with an exact or asymptotic p-value."""
    split = stratified_split(spark, data_dir)
    per = split.groupBy(OUTCOME).agg(
        F.count_if("is_train").alias("_a"), F.count_if(~F.col("is_train")).alias("_b")
    )
    cum = running_sums(per, OUTCOME, ["_a", "_b"])
    totals = per.agg(F.sum("_a").alias("na"), F.sum("_b").alias("nb")).collect()[0]
    na, nb = int(totals["na"] or 0), int(totals["nb"] or 0)
    if na == 0 or nb == 0:
        row = (None, None, na, nb)
    else:
        d = cum.agg(F.max(F.abs(F.col("cum__a") / na - F.col("cum__b") / nb))).collect()[0][0]
        if na * nb < 10000:
            p = smirnov_exact_upper(d, na, nb)
        else:
            p = kolmogorov_upper(math.sqrt(na * nb / (na + nb)) * d)
        row = (float(d), float(p), na, nb)
    return small_frame(spark, [row], schema(("statistic", D), ("p_value", D), ("n_train", L), ("n_test", L)))


def loo_ols_residuals_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Leave-one-out residuals from one fit: e / (1 - leverage)."""
    train = tuning_train(spark, data_dir).persist()
    fit = fit_ols(train, OUTCOME, PREDICTORS)
    resid = (F.col(OUTCOME) - fit.prediction()) / (F.lit(1.0) - leverage(fit))
    out = train.select("unit_id", resid.alias("loo_resid"), F.col(OUTCOME))
    out = out.select("unit_id", (F.col(OUTCOME) - F.col("loo_resid")).alias("loo_pred"), "loo_resid")
    rmse = out.agg(F.sqrt(F.avg(F.col("loo_resid") ** 2)).alias("loo_rmse"), F.count(F.lit(1)).alias("n"))
    return {"result": out, "rmse": rmse}


def loo_ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out predictions and residuals of the training units."""
    return loo_ols_residuals_outputs(spark, data_dir)["result"]


def bootstrap_coefficients(spark: SparkSession, data_dir: str, times: int = 100) -> DataFrame:
    """Percentile intervals of the least-squares coefficients over bootstrap
    resamples: moments per resample from counted draws, one small
    solve per resample on the driver."""
    train = modulo_train(spark, data_dir).filter("is_train").drop("is_train").persist()
    cols = [OUTCOME, *PREDICTORS]
    full = collect_moments(train, cols)[()]
    fit = ols_from_moments(full, PREDICTORS)
    parts = resampled_moments(train, cols, RESAMPLE_SEED, "unit_id", times, full.mean)
    terms = ["(Intercept)", *PREDICTORS]
    draws: dict[str, list[float]] = {t: [] for t in terms}
    for m in parts.values():
        f = ols_from_moments(m, PREDICTORS)
        draws["(Intercept)"].append(f.intercept)
        for j, name in enumerate(PREDICTORS):
            if not np.isnan(f.coef[j]):
                draws[name].append(float(f.coef[j]))
    est = {"(Intercept)": fit.intercept, **{n: float(fit.coef[j]) for j, n in enumerate(PREDICTORS)}}
    rows = [(t, est[t], linear_quantile(draws[t], 0.025), linear_quantile(draws[t], 0.975), len(draws[t])) for t in terms]
    return small_frame(spark, rows, schema(("term", S), ("estimate", D), ("lower", D), ("upper", D), ("n_resamples", L)))


def monte_carlo_ols_error(spark: SparkSession, data_dir: str, times: int = 20) -> DataFrame:
    """Held-out rmse, rsq and mae over repeated 90/10 resamples: analysis
    moments per resample in one aggregate, coefficients broadcast as a table
    of one row per resample, assessment rows scored in one grouped aggregate."""
    train = modulo_train(spark, data_dir).filter("is_train").drop("is_train")
    mc = monte_carlo(train, RESAMPLE_SEED, "unit_id", 0.9, times).persist()
    cols = [OUTCOME, *PREDICTORS]
    parts = collect_moments(mc.filter("in_analysis"), cols, ["resample_id"])
    coef_rows = []
    for (r,), m in parts.items():
        f = ols_from_moments(m, PREDICTORS)
        coef_rows.append((int(r), float(f.intercept), *[0.0 if np.isnan(b) else float(b) for b in f.coef]))
    coef_schema = schema(("resample_id", I), ("_b0", D), *[(f"_b{j+1}", D) for j in range(len(PREDICTORS))])
    coefs = small_frame(spark, coef_rows, coef_schema)
    scored = mc.filter(~F.col("in_analysis")).join(F.broadcast(coefs), "resample_id")
    pred = F.col("_b0")
    for j, c in enumerate(PREDICTORS):
        pred = pred + F.col(f"_b{j+1}") * F.col(c)
    agg = scored.withColumn("pred", pred).groupBy("resample_id").agg(*regression_aggregates(OUTCOME, "pred"))
    return agg.select(
        F.col("resample_id").cast("int"), "rmse", "rsq", "mae", F.col("n").cast("long").alias("n_assessment")
    )


# ---------------------------------------------------------------- continent model

CONTINENT_DUMMIES = ["Americas", "Asia", "Europe", "Oceania"]


def _continent_rows(spark, data_dir) -> DataFrame:
    cc = wellbeing_complete_cases(spark, data_dir)
    labels = with_continent_label(
        wellbeing_rows(spark, data_dir).select("unit_id", "continent"), continent_lookup(spark, data_dir)
    )
    return cc.join(labels, "unit_id").filter(F.col("continent").isNotNull())


def _continent_model(spark, data_dir):
    rows = hash_split(_continent_rows(spark, data_dir), RANDOM_SPLIT_SEED, "unit_id", 0.6).persist()
    train = rows.filter("is_train")
    present = {r[0] for r in train.select("continent").distinct().collect()}
    dummies = [c for c in CONTINENT_DUMMIES if c in present]
    names = [f"continent_{c}" for c in dummies]
    for c, nm in zip(dummies, names):
        rows = rows.withColumn(nm, (F.col("continent") == c).cast("double"))
    train = rows.filter("is_train")
    fit = fit_ols(train, OUTCOME, [*PREDICTORS, *names])
    return rows, fit, present


def happiness_ols_dummies_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    rows, fit, present = _continent_model(spark, data_dir)
    s = fit.summary()
    glance = small_frame(
        spark, [(s["r_squared"], s["adj_r_squared"], s["sigma"], s["nobs"])],
        schema(("r_squared", D), ("adj_r_squared", D), ("sigma", D), ("nobs", L)),
    )
    test = rows.filter(~F.col("is_train")).filter(F.col("continent").isin(*present))
    preds = test.select("unit_id", OUTCOME, fit.prediction().alias("pred"))
    return {"result": small_frame(spark, fit.coefficient_rows(), COEF_SCHEMA), "glance": glance, "predictions": preds}


def happiness_ols_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of happiness on six indicators and continent
    indicators (Africa baseline) over a random 60% training split."""
    return happiness_ols_dummies_outputs(spark, data_dir)["result"]


def happiness_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial dependence of predicted happiness on logpercapgdp over the test
    units. The model is linear, so the mean prediction with one column fixed
    at x is the prediction at the test-row column means with that column at
    x: one aggregate gives the means, and the quantile grid (at most 101
    points) is scored directly, with no rows x grid expansion."""
    from strata.operators.quantiles import exact_quantiles

    rows, fit, present = _continent_model(spark, data_dir)
    test = rows.filter(~F.col("is_train"))
    probs = [i / 100 for i in range(101)]
    grid = exact_quantiles(test, "logpercapgdp", probs).select("q").distinct()
    scored = test.filter(F.col("continent").isin(*present))
    means = scored.agg(*[F.avg(c).alias(c) for c in fit.terms]).collect()[0]
    base = fit.intercept
    j_var = fit.terms.index("logpercapgdp")
    for j in fit.kept:
        if j != j_var and means[fit.terms[j]] is not None:
            base += float(fit.coef[j]) * means[fit.terms[j]]
    slope = float(fit.coef[j_var]) if j_var in fit.kept else 0.0
    has_rows = means[fit.terms[0]] is not None
    yhat = F.lit(base) + F.lit(slope) * F.col("q") if has_rows else F.lit(None).cast("double")
    return grid.select(F.lit("logpercapgdp").alias("variable"), F.col("q").alias("x"), yhat.alias("yhat"))


def happiness_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out happiness predictions from least squares on the six indicators
    and continent indicators (a missing continent counts as the baseline)."""
    rows = modulo_train(spark, data_dir)
    labels = with_continent_label(
        wellbeing_rows(spark, data_dir).select("unit_id", "continent"), continent_lookup(spark, data_dir)
    )
    rows = rows.join(labels, "unit_id", "left")
    names = []
    for c in CONTINENT_DUMMIES:
        nm = f"continent_{c}"
        rows = rows.withColumn(nm, F.coalesce((F.col("continent") == c).cast("double"), F.lit(0.0)))
        names.append(nm)
    rows = rows.persist()
    fit = fit_ols(rows.filter("is_train"), OUTCOME, [*PREDICTORS, *names])
    return rows.filter(~F.col("is_train")).select("unit_id", fit.prediction().alias("pred"))


# ---------------------------------------------------------------- partial least squares

def _pls_rows(spark, data_dir):
    """Complete units with training flag h(10, unit_id) mod 5 <> 0."""
    return modulo_split(wellbeing_complete_cases(spark, data_dir), TUNING_SEED, "unit_id", 5, [0])


def _pls_fit(spark, data_dir, comps):
    from strata.operators.pls import fit_pls

    rows = _pls_rows(spark, data_dir).persist()
    m = collect_moments(rows.filter("is_train"), [OUTCOME, *PREDICTORS])[()]
    return rows, fit_pls(m, PREDICTORS, comps)


def pls_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the first two PLS components for every complete unit."""
    rows, fit = _pls_fit(spark, data_dir, 2)
    names = ["pls1", "pls2"]
    cols = fit.score_exprs(min(2, fit.n_components), names)
    cols += [F.lit(None).cast("double").alias(nm) for nm in names[len(cols):]]
    return rows.select("unit_id", *cols)


def _loadings_frame(spark, fit) -> DataFrame:
    rows = [(a + 1, t, float(fit.weights[j, a])) for a in range(fit.n_components) for j, t in enumerate(fit.terms)]
    return small_frame(spark, rows, schema(("component", I), ("term", S), ("value", D)))


def top_k_per_group(df: DataFrame, group: str, value: str, k: int, rank_col: str = "rank_in_component") -> DataFrame:
    """Rows whose |value| ranks within the top k of their group, ties kept
    (``rank`` gives tied rows the same rank)."""
    from pyspark.sql import Window

    w = Window.partitionBy(group).orderBy(F.abs(F.col(value)).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).filter(F.col(rank_col) <= k)


def pls_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, the predictors with the 5 largest |weights|, ties kept."""
    _, fit = _pls_fit(spark, data_dir, len(PREDICTORS))
    return top_k_per_group(_loadings_frame(spark, fit), "component", "value", 5)


def _tuning_folds(spark, data_dir):
    train = tuning_train(spark, data_dir)
    folds = repeated_vfold(train, 20, "unit_id", 10, 3).persist()
    return folds


def _fold_moments(folds: DataFrame):
    cols = [OUTCOME, *PREDICTORS]
    parts = collect_moments(folds, cols, ["repeat", "fold"])
    sets = []
    for (r, f), held in parts.items():
        others = [m for (rr, ff), m in parts.items() if rr == r and ff != f]
        sets.append(((r, f), Moments.combine(others), held))
    return sets


def happiness_pls_tuned_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Component count chosen by 3 x 10-fold CV from per-fold moments (one
    aggregate for all 30 resamples and 6 candidates), refit, tested."""
    from strata.operators.pls import fit_pls, held_out_fit

    folds = _tuning_folds(spark, data_dir)
    sets = _fold_moments(folds)
    scores: dict[int, list[float]] = {k: [] for k in range(1, 7)}
    for _, ana, held in sets:
        fit = fit_pls(ana, PREDICTORS, 6)
        for k in range(1, 7):
            if k <= fit.n_components:
                b0, beta = fit.coefficients(k)
                rsq, _ = held_out_fit(held, b0, beta)
                if rsq is not None:
                    scores[k].append(rsq)
    stats = {}
    for k, v in scores.items():
        if v:
            arr = np.array(v)
            se = float(arr.std(ddof=1) / math.sqrt(len(v))) if len(v) > 1 else None
            stats[k] = (float(arr.mean()), len(v), se)
        else:
            stats[k] = (None, 0, None)
    best = max((k for k in stats if stats[k][0] is not None), key=lambda k: (stats[k][0], -k), default=None)
    split = stratified_split(spark, data_dir, TUNING_SEED, TUNING_PROP).persist()
    full = collect_moments(split.filter("is_train"), [OUTCOME, *PREDICTORS])[()]
    final = fit_pls(full, PREDICTORS, 6)
    test_rsq = test_rmse = None
    if best is not None:
        test = split.filter(~F.col("is_train")).withColumn("pred", final.prediction(min(best, final.n_components)))
        mrow = test.agg(*regression_aggregates(OUTCOME, "pred")).collect()[0]
        test_rsq, test_rmse = mrow["rsq"], mrow["rmse"]
    rows = []
    for k in range(1, 7):
        mean, n, se = stats[k]
        is_best = k == best
        rows.append((k, mean, n, se, is_best, test_rsq if is_best else None, test_rmse if is_best else None))
    result = small_frame(spark, rows, schema(("num_comp", I), ("mean_rsq", D), ("n_folds", L), ("std_err", D),
                                             ("is_best", B), ("test_rsq", D), ("test_rmse", D)))
    return {
        "result": result,
        "folds": folds.select("unit_id", "repeat", "fold"),
        "loadings": _loadings_frame(spark, final),
    }


def happiness_pls_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated choice of the PLS component count for happiness."""
    return happiness_pls_tuned_outputs(spark, data_dir)["result"]


# ---------------------------------------------------------------- elastic net

def elastic_net(spark: SparkSession, data_dir: str, penalty: float = 0.01, mixture: float = 1.0) -> DataFrame:
    """Penalised coefficients on the original scale at a given penalty and mixture."""
    from strata.operators.penalized import fit_elastic_net

    rows = modulo_train(spark, data_dir)
    m = collect_moments(rows.filter("is_train"), [OUTCOME, *PREDICTORS])[()]
    fit = fit_elastic_net(m, PREDICTORS, penalty, mixture)
    out = [("(Intercept)", fit.intercept, penalty)] + [(t, float(b), penalty) for t, b in zip(PREDICTORS, fit.coef)]
    return small_frame(spark, out, schema(("term", S), ("estimate", D), ("penalty", D)))


PENALTIES = [1e-10, 10 ** -7.5, 1e-5, 10 ** -2.5, 1.0]
MIXTURES = [0.05, 0.2875, 0.525, 0.7625, 1.0]


def happiness_elastic_net_tuned_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """25 (penalty, mixture) candidates scored on 30 resamples from one
    per-fold moments aggregate, best refit and tested."""
    from strata.operators.penalized import fit_elastic_net
    from strata.operators.pls import held_out_fit

    folds = _tuning_folds(spark, data_dir)
    sets = _fold_moments(folds)
    grid = [(pen, mix) for pen in PENALTIES for mix in MIXTURES]
    stats = {}
    for pen, mix in grid:
        vals = []
        for _, ana, held in sets:
            f = fit_elastic_net(ana, PREDICTORS, pen, mix)
            rsq, _ = held_out_fit(held, f.intercept, f.coef)
            if rsq is not None:
                vals.append(rsq)
        if vals:
            arr = np.array(vals)
            se = float(arr.std(ddof=1) / math.sqrt(len(vals))) if len(vals) > 1 else None
            stats[(pen, mix)] = (float(arr.mean()), len(vals), se)
        else:
            stats[(pen, mix)] = (None, 0, None)
    valid = [c for c in grid if stats[c][0] is not None]
    best = max(valid, key=lambda c: (stats[c][0], c[0], c[1])) if valid else None
    split = stratified_split(spark, data_dir, TUNING_SEED, TUNING_PROP).persist()
    test_rsq = test_rmse = None
    coef_rows = []
    if best is not None:
        full = collect_moments(split.filter("is_train"), [OUTCOME, *PREDICTORS])[()]
        f = fit_elastic_net(full, PREDICTORS, *best)
        pred = F.lit(f.intercept)
        for b, c in zip(f.coef, PREDICTORS):
            pred = pred + F.lit(float(b)) * F.col(c)
        mrow = split.filter(~F.col("is_train")).withColumn("pred", pred).agg(*regression_aggregates(OUTCOME, "pred")).collect()[0]
        test_rsq, test_rmse = mrow["rsq"], mrow["rmse"]
        coef_rows = [("(Intercept)", f.intercept, best[0])] + [(t, float(b), best[0]) for t, b in zip(PREDICTORS, f.coef)]
    rows = []
    for c in grid:
        mean, n, se = stats[c]
        isb = c == best
        rows.append((c[0], c[1], mean, n, se, isb, test_rsq if isb else None, test_rmse if isb else None))
    result = small_frame(spark, rows, schema(("penalty", D), ("mixture", D), ("mean_rsq", D), ("n_folds", L),
                                             ("std_err", D), ("is_best", B), ("test_rsq", D), ("test_rmse", D)))
    coefs = small_frame(spark, coef_rows, schema(("term", S), ("estimate", D), ("penalty", D)))
    return {"result": result, "coefficients": coefs, "folds": folds.select("unit_id", "repeat", "fold")}


def happiness_elastic_net_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated penalty and mixture of the penalised happiness model."""
    return happiness_elastic_net_tuned_outputs(spark, data_dir)["result"]


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COMPLETE_UNITS = """
WITH wb AS (
  SELECT DISTINCT unit_id,
    CASE WHEN isnan(happiness) OR lower(happiness::VARCHAR) LIKE '%nan%' THEN NULL ELSE happiness END AS happiness,
    CASE WHEN isnan(logpercapgdp) OR lower(logpercapgdp::VARCHAR) LIKE '%nan%' THEN NULL ELSE logpercapgdp END AS logpercapgdp,
    CASE WHEN isnan(socialsupport) OR lower(socialsupport::VARCHAR) LIKE '%nan%' THEN NULL ELSE socialsupport END AS socialsupport,
    CASE WHEN isnan(healthylifeexpectancy) OR lower(healthylifeexpectancy::VARCHAR) LIKE '%nan%' THEN NULL ELSE healthylifeexpectancy END AS healthylifeexpectancy,
    CASE WHEN isnan(freedom) OR lower(freedom::VARCHAR) LIKE '%nan%' THEN NULL ELSE freedom END AS freedom,
    CASE WHEN isnan(generosity) OR lower(generosity::VARCHAR) LIKE '%nan%' THEN NULL ELSE generosity END AS generosity,
    CASE WHEN isnan(perceptionsofcorruption) OR lower(perceptionsofcorruption::VARCHAR) LIKE '%nan%' THEN NULL ELSE perceptionsofcorruption END AS perceptionsofcorruption
  FROM wellbeing
), cc AS (
  SELECT *, ('0x' || substr(md5(concat_ws(':', '2922', unit_id)), 1, 13))::BIGINT AS h
  FROM wb WHERE happiness IS NOT NULL AND logpercapgdp IS NOT NULL AND socialsupport IS NOT NULL
    AND healthylifeexpectancy IS NOT NULL AND freedom IS NOT NULL AND generosity IS NOT NULL
    AND perceptionsofcorruption IS NOT NULL
), q AS (SELECT quantile_cont(happiness, [0.25, 0.5, 0.75]) AS b FROM cc)
, st AS (SELECT cc.*, ((happiness > b[1])::INT + (happiness > b[2])::INT + (happiness > b[3])::INT) AS stratum
         FROM cc, q)
, sp AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, unit_id)
                   <= floor(0.6 * count(*) OVER (PARTITION BY stratum)) AS is_train FROM st)
"""

HAPPINESS_STRATIFIED_SPLIT_SQL = _COMPLETE_UNITS + "SELECT unit_id, stratum, is_train FROM sp"

HAPPINESS_SPLIT_SIZES_SQL = _COMPLETE_UNITS + """
SELECT stratum, count(*) FILTER (WHERE is_train) AS n_train, count(*) FILTER (WHERE NOT is_train) AS n_test
FROM sp GROUP BY ROLLUP (stratum)
"""

HAPPINESS_RANDOM_SPLIT_SQL = _COMPLETE_UNITS + """
, r AS (SELECT unit_id, ('0x' || substr(md5(concat_ws(':', '1560', unit_id)), 1, 13))::BIGINT AS h1 FROM cc)
SELECT unit_id, row_number() OVER (ORDER BY h1, unit_id) <= floor(0.6 * count(*) OVER ()) AS is_train FROM r
"""


def happiness_pls_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rsq and rmse of every PLS component count on every one of the
    30 resamples of the PLS tuning job: the table behind its tuning curve,
    from the same per-fold moments (one aggregate over the rows)."""
    from strata.operators.pls import fit_pls, held_out_fit

    sets = _fold_moments(_tuning_folds(spark, data_dir))
    rows = []
    for (r, f), ana, held in sorted(sets, key=lambda t: t[0]):
        fit = fit_pls(ana, PREDICTORS, 6)
        for k in range(1, min(6, fit.n_components) + 1):
            b0, beta = fit.coefficients(k)
            rsq, rmse = held_out_fit(held, b0, beta)
            rows.append((k, int(r), int(f), rsq, rmse, int(held.n)))
    return small_frame(spark, rows, schema(("num_comp", I), ("repeat", I), ("fold", I), ("rsq", D), ("rmse", D),
                                           ("n_assessment", L)))
