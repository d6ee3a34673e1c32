"""Earnings-survey jobs: the current table, key checks, level ordering,
education indicators, polynomial and spline features of age, per-area
models and profiles, approximate quantiles and densities, and the cubic,
spline and additive wage models."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import education_digit
from strata.operators.cells import counted_cells, counted_moments, counted_spline, own_coefficients
from strata.operators.features import NaturalSpline, fit_orthogonal_poly, spline_knots
from strata.operators.linear import COEF_SCHEMA, fit_linear_cols, grouped_ols, ols_from_moments
from strata.operators.metrics import long_format, regression_aggregates
from strata.operators.pls import held_out_fit
from strata.operators.profile import _grid_density, silverman_bandwidth
from strata.operators.quantiles import exact_quantiles, quantile_values
from strata.operators.splits import hash_split, modulo_split, quartile_strata, repeated_vfold
from strata.plans.common import B, D, I, L, S, schema, small_frame
from strata.session import saved, ship_package
from strata.sources.tables import read_table
from strata.sources.wage import current_wage_rows, load_wage_survey as _load_wage, newest_first, raw_deliveries, write_current_table
from strata.sources.wellbeing import wellbeing_rows

WAGE_SEED = 1671
EDU_NAMES = ["edu_1", "edu_2", "edu_3", "edu_4"]


# Columns the modelling and profiling jobs read from the current rows.
MODEL_FIELDS = ["area_code", "year", "age", "education", "wage"]


def current_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = MODEL_FIELDS) -> DataFrame:
    """Current delivery per respondent with values as stored (NaN wage as NULL)."""
    return current_wage_rows(spark, data_dir, columns)


def _with_train(df: DataFrame) -> DataFrame:
    return modulo_split(df, WAGE_SEED, "resp_id", 4, [0])


# ---------------------------------------------------------------- loading and keys

def load_wage_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current earnings table, one cleaned row per respondent."""
    return _load_wage(spark, data_dir)


def load_wage_survey_write(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the current table keyed by resp_id (overwrite: reruns leave it unchanged)."""
    write_current_table(_load_wage(spark, data_dir), out_path)


def _key_report(df: DataFrame, table: str, key: str) -> DataFrame:
    # whole rows, long comments included, are compared only where a key repeats or is missing
    suspects = df.groupBy(F.col(key).alias("_key")).count().filter("count >= 2 OR _key IS NULL")
    rows = df.join(suspects, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    per_row = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    bad = per_key.filter((F.col("n_rows") >= 2) | F.col(key).isNull())
    return bad.select(
        F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"),
        F.col("n_rows").cast("long"), F.col("n_distinct").cast("long"),
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by several rows, and NULL keys, in the three keyed tables.
    Aggregating distinct rows, then keys, reduces hot keys map-side."""
    parts = [
        _key_report(read_table(spark, data_dir, "wellbeing"), "wellbeing", "unit_id"),
        _key_report(read_table(spark, data_dir, "governance"), "governance", "unit_id"),
        _key_report(read_table(spark, data_dir, "wage_survey"), "wage_survey", "resp_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- levels and indicators

def reorder_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education levels (trimmed, case kept) ordered by median wage."""
    rows = current_rows(spark, data_dir).filter(F.col("wage").isNotNull() & F.col("education").isNotNull())
    rows = rows.withColumn("level", F.trim("education"))
    med = exact_quantiles(rows, "wage", [0.5], ["level"])
    w = Window.orderBy("q", "level")  # over the level table only
    return med.select(
        "level", F.col("q").alias("median_wage"), F.col("n").cast("long"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """edu_1..edu_4: indicators of the 2nd..5th training education level."""
    rows = _with_train(current_rows(spark, data_dir)).withColumn("level", F.trim("education"))
    seen = rows.filter("is_train AND level IS NOT NULL").select("level").distinct()
    levels = [r.level for r in seen.orderBy("level").limit(len(EDU_NAMES) + 1).collect()][1:]
    levels += [None] * (len(EDU_NAMES) - len(levels))
    rows = rows.join(seen.withColumn("is_seen", F.lit(True)), "level", "left")
    return rows.select("resp_id", "level", *[F.when(F.col("is_seen"), (F.col("level") == F.lit(level)).cast("double")).alias(name)
                                             for name, level in zip(EDU_NAMES, levels)])


def orthogonal_poly(spark: SparkSession, data_dir: str) -> DataFrame:
    """p1..p3: cubic polynomials of age orthonormal over training respondents."""
    rows = _with_train(current_rows(spark, data_dir))
    poly = fit_orthogonal_poly(rows.filter(F.col("is_train") & F.col("age").isNotNull()), "age", 3)
    return rows.select("resp_id", *poly.exprs(F.col("age"), ["p1", "p2", "p3"]))


def fit_natural_spline(train: DataFrame, col: str, df: int) -> NaturalSpline:
    """Boundary knots at the training min and max, df - 1 interior knots at
    quantiles j/df (exact, linear interpolation), repeats dropped."""
    probs = [0.0, *[j / df for j in range(1, df)], 1.0]
    qs = quantile_values(train, col, probs)
    return NaturalSpline(spline_knots((qs[0], qs[-1]), qs[1:-1]))


def natural_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """b1..b5: natural cubic spline basis of age (5 df) learned on training rows."""
    rows = _with_train(current_rows(spark, data_dir)).filter(F.col("age").isNotNull())
    ns = fit_natural_spline(rows.filter("is_train"), "age", 5)
    names = [f"b{i}" for i in range(1, 6)]
    cols = ns.exprs(F.col("age"), names[: ns.df])
    cols += [F.lit(None).cast("double").alias(n) for n in names[ns.df:]]
    return rows.select("resp_id", *cols)


# ---------------------------------------------------------------- per-area models and profiles

def _modelling_rows(spark, data_dir) -> DataFrame:
    return current_rows(spark, data_dir).filter(F.col("wage").isNotNull() & F.col("age").isNotNull())


def wage_ols_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: wage on age, age^2, year and education digit."""
    rows = _modelling_rows(spark, data_dir).withColumn("edu", education_digit("education"))
    rows = rows.filter(F.col("edu").isNotNull()).select(
        "area_code", "wage", F.col("age").cast("double").alias("age"),
        (F.col("age").cast("double") ** 2).alias("age2"), F.col("year").cast("double").alias("year"),
        F.col("edu").cast("double").alias("edu"),
    )
    return grouped_ols(rows, "wage", ["age", "age2", "year", "edu"], "area_code",
                       ["(Intercept)", "age", "age^2", "year", "edu"], min_rows=6)


def wage_profile_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact wage and age summary per area over current respondents."""
    rows = current_rows(spark, data_dir)
    stats = rows.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("wage").isNull()).alias("n_missing_wage"),
        F.avg("wage").alias("mean_wage"),
        F.stddev_samp("wage").alias("sd_wage"),
        F.avg("age").alias("mean_age"),
    )
    q = exact_quantiles(rows, "wage", [0.25, 0.5, 0.75], ["area_code"])
    wide = q.groupBy("area_code").agg(
        *[F.first(F.when(F.col("p") == p, F.col("q")), ignorenulls=True).alias(nm)
          for p, nm in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]]
    )
    out = stats.join(wide, stats["area_code"].eqNullSafe(wide["area_code"]), "left").select(
        stats["area_code"], F.col("n").cast("long"), F.col("n_missing_wage").cast("long"), "mean_wage", "sd_wage",
        "p25", "p50", "p75", "mean_age",
    )
    return out


def approx_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 1..99 per area and overall from the bounded-memory
    percentile sketch (rank error 1e-4 n, inside the required 1e-3 n), in one
    grouping-sets aggregate."""
    rows = current_rows(spark, data_dir).filter(F.col("wage").isNotNull())
    probs = [p / 100 for p in range(1, 100)]
    agg = rows.rollup("area_code").agg(
        F.percentile_approx("wage", probs, 10000).alias("_q"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g")
    )
    agg = agg.withColumn("area_code", F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("area_code")))
    return agg.select("area_code", "n", F.posexplode("_q").alias("_i", "wage_q")).select(
        "area_code", (F.col("_i") + 1).cast("int").alias("p"), "wage_q", F.col("n").cast("long")
    )


def approx_wage_density(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Gaussian KDE of wage with an exact bandwidth and grid, evaluated from
    values merged into bins of a twentieth of the bandwidth, each bin placed
    at the mean of its values (a second-order error far below 1% of the
    peak). Work after the scan is bounded by the number of bins."""
    rows = current_rows(spark, data_dir).filter(F.col("wage").isNotNull()).select(F.col("wage").alias("v"))
    bw, n = silverman_bandwidth(rows, "v")
    if not n or not bw or bw <= 0:
        return spark.createDataFrame([], "x double, density double, bandwidth double")
    lo, hi = rows.agg(F.min("v"), F.max("v")).collect()[0]
    h = bw / 20.0
    bins = rows.groupBy(F.floor((F.col("v") - F.lit(lo)) / F.lit(h)).alias("_b")).agg(
        F.avg("v").alias("v"), F.count(F.lit(1)).alias("_c")
    )
    dens = _grid_density(bins.select("v", "_c"), lo, hi, n, bw, points, "_c")
    return dens.withColumn("bandwidth", F.lit(bw))


# ---------------------------------------------------------------- cubic age model

def _raw_cubic(df: DataFrame) -> DataFrame:
    a = F.col("age").cast("double")
    return df.withColumn("a1", a).withColumn("a2", a * a).withColumn("a3", a * a * a)


def wage_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial dependence of the cubic wage model on age. The model depends
    on age only, so the mean prediction at x is the prediction at x; the grid
    is the distinct age quantiles at p = 0, 0.01, ..., 1."""
    rows = _raw_cubic(_with_train(_modelling_rows(spark, data_dir))).persist()
    fit = fit_linear_cols(rows.filter("is_train"), "wage", ["a1", "a2", "a3"])
    grid = exact_quantiles(rows, "age", [i / 100 for i in range(101)]).select("q", "n").distinct()
    x = F.col("q")
    pred = fit.prediction([x, x * x, x * x * x])
    return grid.select(x.alias("x"), pred.alias("yhat"), F.col("n").cast("long"))


def wage_metrics_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rmse, rsq and mae of the pooled cubic model per area."""
    rows = _raw_cubic(_with_train(_modelling_rows(spark, data_dir))).persist()
    fit = fit_linear_cols(rows.filter("is_train"), "wage", ["a1", "a2", "a3"])
    test = rows.filter(~F.col("is_train")).withColumn("pred", fit.prediction(["a1", "a2", "a3"]))
    agg = test.groupBy("area_code").agg(*regression_aggregates("wage", "pred"))
    return long_format(agg, ["area_code", "n"], ["rmse", "rsq", "mae"]).select(
        "area_code", "metric", "estimate", F.col("n").cast("long")
    )


def wage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows split 75/25 within wage quartile strata (seed 1671)."""
    rows = _modelling_rows(spark, data_dir)
    return hash_split(quartile_strata(rows, "wage"), WAGE_SEED, "resp_id", 0.75, ["stratum"])


def wage_cubic_polynomial_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    split = wage_split(spark, data_dir).persist()
    train = split.filter("is_train")
    poly = fit_orthogonal_poly(train, "age", 3)
    names = ["poly1", "poly2", "poly3"]
    feats = split.select("resp_id", "wage", "is_train", *poly.exprs(F.col("age"), names)).persist()
    fit = fit_linear_cols(feats.filter("is_train"), "wage", names)
    test = feats.filter(~F.col("is_train")).withColumn("pred", fit.prediction())
    agg = test.agg(*regression_aggregates("wage", "pred"))
    result = long_format(agg, ["n"], ["rmse", "rsq", "mae"]).select(
        "metric", "estimate", F.lit(int(fit.n)).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test")
    )
    coef = small_frame(spark, fit.coefficient_rows(), COEF_SCHEMA)
    return {"result": result, "coefficients": coef}


def wage_cubic_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of wage as a cubic polynomial of age."""
    return wage_cubic_polynomial_outputs(spark, data_dir)["result"]


# ---------------------------------------------------------------- education + spline models

EDU_DIGITS = [2, 3, 4, 5]
EDU_TERMS = [f"edu{d}" for d in EDU_DIGITS]
# What the models with education see of a respondent.
MODEL_CELL = ["edu", "age", "year"]


def _edu_rows(spark, data_dir, *carried: str) -> DataFrame:
    """Modelling rows with the education digit (rows without one dropped),
    its indicators (digit 1 is the baseline) and the columns ``carried`` along."""
    rows = raw_deliveries(spark, data_dir).groupBy("resp_id").agg(F.max(newest_first(*carried)).alias("row")).select("resp_id", "row.*")
    rows = rows.filter("wage is not null and age is not null").withColumn("edu", education_digit("education"))
    rows = rows.filter(F.col("edu").isNotNull())
    return rows.select("*", *[(F.col("edu") == d).cast("double").alias(n) for d, n in zip(EDU_DIGITS, EDU_TERMS)])


def _edu_split(rows: DataFrame) -> DataFrame:
    return hash_split(quartile_strata(rows, "wage"), WAGE_SEED, "resp_id", 0.75, ["stratum"])


def _spline_design(train: DataFrame, df_age: int, df_year: int):
    age = fit_natural_spline(train, "age", df_age)
    year = fit_natural_spline(train, "year", df_year)
    an = [f"age_ns{i}" for i in range(1, age.df + 1)]
    yn = [f"year_ns{i}" for i in range(1, year.df + 1)]
    return age, year, an, yn


def wage_additive_model_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    split = _edu_split(_edu_rows(spark, data_dir)).persist()
    train = split.filter("is_train")
    age, year, an, yn = _spline_design(train, 5, 1)
    feats = split.select("*", *age.exprs(F.col("age"), an), *year.exprs(F.col("year"), yn)).persist()
    terms = [*EDU_TERMS, *an, *yn]
    fit = fit_linear_cols(feats.filter("is_train"), "wage", terms)

    def contribution(names):
        e = F.lit(0.0)
        for nm in names:
            j = terms.index(nm)
            if j in fit.kept:
                e = e + F.lit(float(fit.coef[j])) * F.col(nm)
        return e

    parts = []
    tr = feats.filter("is_train")
    for term, var, names in [("education", "edu", EDU_TERMS), ("age", "age", an), ("year", "year", yn)]:
        c = contribution(names)
        mean_c = tr.agg(F.avg(c)).collect()[0][0]
        per_value = tr.groupBy(var).agg(F.first(c).alias("_c"))
        parts.append(per_value.select(F.lit(term).alias("term"), F.col(var).cast("double").alias("x"),
                                      (F.col("_c") - F.lit(mean_c)).alias("effect")))
    effects = parts[0].unionByName(parts[1]).unionByName(parts[2])
    test = feats.filter(~F.col("is_train")).withColumn("pred", fit.prediction())
    agg = test.agg(*regression_aggregates("wage", "pred"))
    metrics = long_format(agg, ["n"], ["rmse", "rsq", "mae"]).select("metric", "estimate", F.col("n").cast("long"))
    return {"result": effects, "test_metrics": metrics}


def wage_additive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred effect of each term (education, age spline, linear year) at
    every distinct training value of its variable."""
    return wage_additive_model_outputs(spark, data_dir)["result"]


SPLINE_DFS = [1, 2, 3, 4, 5]


def _rsq_on_held_out(fitted: pd.DataFrame, held: pd.DataFrame, candidates: list[tuple[int, int]]) -> list[float | None]:
    """For each (df of age, df of year), rsq on the rows behind ``held`` of the model learned from those behind ``fitted``."""
    both = pd.concat([fitted, held])
    columns = [both.wage, *[(both.edu == d).astype(float) for d in EDU_DIGITS]]
    places = {}
    for var, dfs in zip(["age", "year"], zip(*candidates)):
        for df in sorted(set(dfs)):
            basis = counted_spline(fitted[var], fitted.n, df).values(both[var].to_numpy(float))
            places[var, df] = range(len(columns), len(columns) + basis.shape[1])
            columns += list(basis.T)
    x, size = np.column_stack(columns), len(fitted)
    learned = counted_moments(x[:size], fitted.n.to_numpy(float), fitted.within.sum())
    judged = counted_moments(x[size:], held.n.to_numpy(float), held.within.sum())
    out = []
    for df_age, df_year in candidates:
        used = [*range(len(EDU_DIGITS) + 1), *places["age", df_age], *places["year", df_year]]
        fit = ols_from_moments(learned.subset(used), [str(i) for i in used[1:]])
        out.append(held_out_fit(judged.subset(used), fit.intercept, np.nan_to_num(fit.coef))[0])
    return out


def wage_spline_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of freedom of age and year splines chosen by 3 x 10-fold CV.

    Rows are counted by repeat, fold, education, age and year. All candidates are fitted to all
    resamples from these cells, so no training row is copied for a resample.
    """
    split = saved(_edu_split(_edu_rows(spark, data_dir)).select("resp_id", "wage", "is_train", *MODEL_CELL))
    folds = repeated_vfold(split.filter("is_train").drop("is_train"), 20, "resp_id", 10, 3)
    cells = counted_cells(folds, ["repeat", "fold", *MODEL_CELL], "wage").toPandas()
    candidates = [(a, y) for a in SPLINE_DFS for y in SPLINE_DFS]
    scores = []
    for (repeat, fold), held in cells.groupby(["repeat", "fold"]):
        fitted = cells[(cells.repeat == repeat) & (cells.fold != fold)]
        if len(fitted):
            scores.append(_rsq_on_held_out(fitted, held, candidates))
    found = [[s for s in own if s is not None] for own in zip(*scores)] or [[] for _ in candidates]
    means = {c: float(np.mean(own)) if own else None for c, own in zip(candidates, found)}
    # models that are the same up to repeated knots can differ in the last digits
    best = max((c for c in candidates if means[c] is not None), key=lambda c: (round(means[c], 12), -c[0], -c[1]), default=None)
    test = counted_cells(split.filter("not is_train"), MODEL_CELL, "wage").toPandas()
    test_rsq = _rsq_on_held_out(cells[cells.repeat == 1], test, [best])[0] if best and len(test) else None
    rows = [(*c, means[c], len(own), c == best, test_rsq if c == best else None) for c, own in zip(candidates, found)]
    return small_frame(spark, rows, schema(("df_age", I), ("df_year", I), ("mean_rsq", D), ("n_folds", L),
                                           ("is_best", B), ("test_rsq", D)))


def _age_coefficients(cells: pd.DataFrame, spline: NaturalSpline) -> np.ndarray | None:
    """The age spline's coefficients beside education and linear year; None if they are not unique."""
    others = np.column_stack([cells.year, *[cells.edu == d for d in sorted(cells.edu.unique())[1:]]]).astype(float)
    return own_coefficients(spline.values(cells.age.to_numpy(float)), others, cells.wage.to_numpy(), cells.n.to_numpy())


def wage_area_spline_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wage depends on age in each survey area, next to the profile of all areas together.

    Each area has its own additive model (education, linear year, age spline) with knots common to all. Both effects
    are centred over the area's training rows. Where the data do not determine the spline, for instance with fewer
    different ages than it needs, the effect is NULL. An area's rows are counted by education, age and year before
    they meet in one task.
    """
    train = _edu_split(_edu_rows(spark, data_dir, "area_code").filter(F.col("age").between(15, 99))).filter("is_train")
    cells = saved(counted_cells(train, ["area_code", *MODEL_CELL], "wage"))
    total = F.sum("n").alias("n")
    pooled = cells.groupBy(*MODEL_CELL).agg(total, (F.sum(F.col("n") * F.col("wage")) / F.sum("n")).alias("wage")).toPandas()
    result = "area_code string, x double, effect double, pooled_effect double, n long"
    if pooled.empty:
        return spark.createDataFrame([], result)
    spline = counted_spline(pooled.age, pooled.n, 5)
    overall = _age_coefficients(pooled, spline)
    ship_package(spark)

    def effects(area: pd.DataFrame) -> pd.DataFrame:
        own = _age_coefficients(area, spline)
        ages = area.groupby("age", as_index=False).n.sum()
        curve, n = spline.values(ages.age.to_numpy(float)), ages.n.sum()
        curve = curve - ages.n.to_numpy() @ curve / n
        values = [[None] * len(ages) if b is None else curve @ b for b in (own, overall)]
        return pd.DataFrame({"area_code": area.area_code.iloc[0], "x": ages.age.astype(float), "effect": values[0], "pooled_effect": values[1], "n": n})

    return cells.groupBy("area_code").applyInPandas(effects, result)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURRENT_RESPONDENTS = """
WITH raw AS (
  SELECT resp_id, area_code, interview_ts, received_ts, year, age, maritl, education, jobclass, health, health_ins,
    CASE WHEN isnan(wage) OR lower(wage::VARCHAR) LIKE '%nan%' THEN NULL ELSE wage END AS wage,
    CASE WHEN isnan(logwage) OR lower(logwage::VARCHAR) LIKE '%nan%' THEN NULL ELSE logwage END AS logwage
  FROM wage_survey
), cur AS (
  SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY resp_id ORDER BY received_ts DESC, wage DESC NULLS LAST,
    interview_ts DESC, area_code DESC NULLS LAST, year DESC NULLS LAST, age DESC NULLS LAST,
    maritl DESC NULLS LAST, education DESC NULLS LAST, jobclass DESC NULLS LAST, health DESC NULLS LAST,
    health_ins DESC NULLS LAST, logwage DESC NULLS LAST) = 1
)
"""

CURRENT_WAGE_TABLE_SQL = _CURRENT_RESPONDENTS + """
SELECT resp_id, area_code, interview_ts, received_ts, year,
  CASE WHEN age BETWEEN 15 AND 99 THEN age END AS age, trim(maritl) AS maritl,
  CASE lower(trim(education)) WHEN '1. no diploma' THEN '1. No Diploma' WHEN '2. secondary' THEN '2. Secondary'
    WHEN '3. some tertiary' THEN '3. Some Tertiary' WHEN '4. bachelor' THEN '4. Bachelor'
    WHEN '5. postgraduate' THEN '5. Postgraduate' ELSE trim(education) END AS education,
  trim(jobclass) AS jobclass, trim(health) AS health, trim(health_ins) AS health_ins, wage,
  CASE WHEN wage > 0 THEN ln(wage) END AS logwage
FROM cur
"""

CURRENT_WAGE_ROWS_SQL = _CURRENT_RESPONDENTS + "SELECT * FROM cur"

def _nan_free_rows(table: str, columns: list[tuple[str, bool]]) -> str:
    """SELECT of a table with NaN doubles read as NULL (so exact copies compare equal)."""
    cols = [f"CASE WHEN isnan({c}) OR lower({c}::VARCHAR) LIKE '%nan%' THEN NULL ELSE {c} END AS {c}" if is_double else c
            for c, is_double in columns]
    return f"SELECT {', '.join(cols)} FROM {table}"


def _table_columns(name: str) -> list[tuple[str, bool]]:
    from strata.sources.tables import SCHEMAS

    return [(f.name, f.dataType.typeName() == "double") for f in SCHEMAS[name].fields]


KEY_VIOLATIONS_SQL = f"""
WITH w AS (SELECT unit_id AS k, c FROM (SELECT *, count(*) AS c FROM ({_nan_free_rows('wellbeing', _table_columns('wellbeing'))}) GROUP BY ALL)),
g AS (SELECT unit_id AS k, c FROM (SELECT *, count(*) AS c FROM ({_nan_free_rows('governance', _table_columns('governance'))}) GROUP BY ALL)),
s AS (SELECT resp_id AS k, c FROM (SELECT *, count(*) AS c FROM ({_nan_free_rows('wage_survey', _table_columns('wage_survey'))}) GROUP BY ALL)),
u AS (SELECT 'wellbeing' AS table_name, k, c FROM w UNION ALL SELECT 'governance', k, c FROM g
      UNION ALL SELECT 'wage_survey', k, c FROM s)
SELECT table_name, k AS key_value, sum(c) AS n_rows, count(*) AS n_distinct FROM u
GROUP BY table_name, k HAVING sum(c) >= 2 OR k IS NULL
"""

EDUCATION_MEDIAN_ORDER_SQL = _CURRENT_RESPONDENTS + """
, l AS (SELECT trim(education) AS level, median(wage) AS median_wage, count(*) AS n FROM cur
        WHERE wage IS NOT NULL AND education IS NOT NULL GROUP BY 1)
SELECT level, median_wage, n, row_number() OVER (ORDER BY median_wage, level) AS position FROM l
"""

WAGE_AREA_PROFILE_SQL = _CURRENT_RESPONDENTS + """
SELECT area_code, count(*) AS n, count(*) - count(wage) AS n_missing_wage, avg(wage) AS mean_wage,
  stddev_samp(wage) AS sd_wage, quantile_cont(wage, 0.25) AS p25, quantile_cont(wage, 0.5) AS p50,
  quantile_cont(wage, 0.75) AS p75, avg(age) AS mean_age
FROM cur GROUP BY area_code
"""

EDUCATION_INDICATORS_SQL = _CURRENT_RESPONDENTS + """
, t AS (SELECT resp_id, trim(education) AS level,
        ('0x' || substr(md5(concat_ws(':', '1671', resp_id)), 1, 13))::BIGINT % 4 <> 0 AS is_train FROM cur)
, lv AS (SELECT level, row_number() OVER (ORDER BY level) AS i FROM (SELECT DISTINCT level FROM t
         WHERE is_train AND level IS NOT NULL))
SELECT t.resp_id, t.level,
  CASE WHEN lv.i IS NOT NULL AND (SELECT count(*) FROM lv) >= 2 THEN (lv.i = 2)::DOUBLE END AS edu_1,
  CASE WHEN lv.i IS NOT NULL AND (SELECT count(*) FROM lv) >= 3 THEN (lv.i = 3)::DOUBLE END AS edu_2,
  CASE WHEN lv.i IS NOT NULL AND (SELECT count(*) FROM lv) >= 4 THEN (lv.i = 4)::DOUBLE END AS edu_3,
  CASE WHEN lv.i IS NOT NULL AND (SELECT count(*) FROM lv) >= 5 THEN (lv.i = 5)::DOUBLE END AS edu_4
FROM t LEFT JOIN lv ON t.level = lv.level
"""

STREAM_AREA_YEAR_SUMMARY_SQL = _CURRENT_RESPONDENTS + """
SELECT area_code, year, count(*) AS n, count(wage) AS n_wage, avg(wage) AS mean_wage, stddev_samp(wage) AS sd_wage
FROM cur GROUP BY area_code, year
"""

DELIVERED_MISSING_COUNTS_SQL = """
WITH c AS (SELECT count(*) AS n_rows,
  count(*) - count(resp_id) AS resp_id, count(*) - count(area_code) AS area_code,
  count(*) - count(interview_ts) AS interview_ts, count(*) - count(received_ts) AS received_ts,
  count(*) - count(year) AS year, count(*) - count(age) AS age, count(*) - count(maritl) AS maritl,
  count(*) - count(education) AS education, count(*) - count(jobclass) AS jobclass,
  count(*) - count(health) AS health, count(*) - count(health_ins) AS health_ins,
  count(*) FILTER (WHERE wage IS NULL OR isnan(wage) OR lower(wage::VARCHAR) LIKE '%nan%') AS wage,
  count(*) FILTER (WHERE logwage IS NULL OR isnan(logwage) OR lower(logwage::VARCHAR) LIKE '%nan%') AS logwage, count(*) - count(comment) AS comment
  FROM wage_survey)
SELECT column_name, n_rows, n_missing, 100.0 * n_missing / n_rows AS pct_missing
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_missing)
"""
