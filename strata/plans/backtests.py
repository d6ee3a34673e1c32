"""How well models carry over: to the coming year, and to a country they have never seen."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import education_digit
from strata.operators.cells import counted_moments, counted_spline
from strata.operators.linear import ols_from_moments
from strata.operators.metrics import regression_aggregates
from strata.operators.moments import Moments, collect_moments
from strata.plans.common import D, I, L, S, schema, small_frame
from strata.session import saved
from strata.sources.wage import newest_first, raw_deliveries
from strata.sources.wellbeing import MODEL_COLUMNS, OUTCOME, PREDICTORS, wellbeing_rows

AGES = range(15, 100)
EDUCATION = range(1, 6)


def respondent_states(deliveries: DataFrame) -> DataFrame:
    """Which delivery of each respondent was the latest known, from the beginning of which year on.

    A delivery is known at the beginning of a year if it was received before and is about an earlier year.
    Returns resp_id, ``since`` and ``until`` (years; the first beginning at which it held and no longer held),
    ``last`` (whether it is the latest of all) and the delivery's fields. However many
    deliveries a respondent has, at most one a year is left before they are put in order.
    """
    utc = F.to_utc_timestamp("received_ts", F.current_timezone())
    rows = deliveries.select("resp_id", (F.greatest("year", F.year(utc)) + 1).alias("since"), newest_first().alias("row"))
    rows = rows.groupBy("resp_id", "since").agg(F.max("row").alias("row"))
    order = Window.partitionBy("resp_id").orderBy("since")
    after = F.lead("since").over(order)
    return rows.select("resp_id", "since", F.coalesce(after, F.lit(10_000)).alias("until"), after.isNull().alias("last"), F.max("row").over(order).alias("row")).select(
        "resp_id", "since", "until", "last", "row.*")


def _year_model(cells: pd.DataFrame, year: int) -> dict[tuple[int, int], float | None]:
    """Predicted wage in ``year`` for each education level of ``cells`` (edu, age, year, n, wage) and each age; None without a unique fit."""
    levels = sorted(cells.edu.unique())
    spline = counted_spline(cells.age, cells.n, 5)

    def design(edu: np.ndarray, age: np.ndarray, when: np.ndarray) -> np.ndarray:
        linear = [when.astype(float)] if cells.year.nunique() > 1 else []
        return np.column_stack([*[(edu == level).astype(float) for level in levels[1:]], *linear, spline.values(age.astype(float))])

    x = np.column_stack([cells.wage, design(cells.edu.to_numpy(), cells.age.to_numpy(), cells.year.to_numpy())])
    fit = ols_from_moments(counted_moments(x, cells.n.to_numpy(float)), [str(i) for i in range(x.shape[1] - 1)])
    edu, age = (a.ravel() for a in np.meshgrid(levels, AGES))
    unique = len(fit.kept) == x.shape[1] - 1
    wage = fit.intercept + design(edu, age, np.full(len(age), year)) @ np.nan_to_num(fit.coef)
    return {(int(e), int(a)): float(w) if unique else None for e, a, w in zip(edu, age, wage)}


def wage_asof_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each survey year, errors of the additive wage model that was possible when the year began.

    Respondents' states carry the years in which they held, so no year needs a copy of the table. Training rows
    are counted by state, education, age and year; every year's model comes from that small table.
    """
    deliveries = raw_deliveries(spark, data_dir)
    years = sorted(r.year for r in deliveries.select("year").distinct().collect() if r.year is not None)[1:]
    states = respondent_states(deliveries).withColumn("edu", education_digit("education"))
    usable = F.col("wage").isNotNull() & F.col("age").between(AGES[0], AGES[-1]) & F.col("edu").between(EDUCATION[0], EDUCATION[-1])
    states = saved(states.filter(usable).select("since", "until", "last", "edu", "age", "year", "wage"))
    cells = states.groupBy("since", "until", "edu", "age", "year").agg(F.count("*").alias("n"), F.avg("wage").alias("wage")).toPandas()
    sizes, predicted = [], []
    for year in years:
        known = cells[(cells.since <= year) & (cells.until > year)]
        sizes.append((year, int(known.n.sum())))
        predicted += [(year, *cell, wage) for cell, wage in (_year_model(known, year) if len(known) else {}).items()]
    model = small_frame(spark, predicted, schema(("year", I), ("edu", I), ("age", I), ("pred", D)))
    test = states.filter("last").join(F.broadcast(model), ["year", "edu", "age"])
    errors = test.groupBy("year").agg(*regression_aggregates("wage", "pred"), F.avg(F.col("pred") - F.col("wage")).alias("mean_error"))
    return small_frame(spark, sizes, schema(("year", I), ("n_train", L))).join(errors, "year", "left").select(
        "year", "n_train", F.coalesce("n", F.lit(0)).cast("long").alias("n_test"), "rmse", "rsq", "mae", "mean_error")


def all_but_one(parts: dict[tuple, Moments]) -> dict[tuple, Moments | None]:
    """For each group the moments of all others together, by merging from both ends; nothing is ever subtracted."""
    keys = sorted(parts)
    merged = lambda a, b: b if a is None else a if b is None else a.merge(b)
    after: list[Moments | None] = [None]
    for key in reversed(keys[1:]):
        after.append(merged(parts[key], after[-1]))
    out, before = {}, None
    for key, rest in zip(keys, reversed(after)):
        out[key] = merged(before, rest)
        before = merged(before, parts[key])
    return out


def happiness_leave_country_out_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    rows = wellbeing_rows(spark, data_dir).select("country_code", *MODEL_COLUMNS).dropna()
    rows = saved(rows)
    models = []
    for (country,), rest in all_but_one(collect_moments(rows, [OUTCOME, *PREDICTORS], ["country_code"])).items():
        fit = ols_from_moments(rest, PREDICTORS) if rest else None
        unique = fit is not None and len(fit.kept) == len(PREDICTORS)
        models.append((country, *([fit.intercept, *fit.coef] if unique else [None] * (len(PREDICTORS) + 1))))
    model = small_frame(spark, models, schema(("country_code", S), ("b", D), *[(f"b_{p}", D) for p in PREDICTORS]))
    pred = F.col("b")
    for p in PREDICTORS:
        pred = pred + F.col(f"b_{p}") * F.col(p)
    error = pred - F.col(OUTCOME)
    scored = rows.join(model, "country_code").select("country_code", error.alias("error"))
    rmse = F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse")
    result = scored.groupBy("country_code").agg(F.count("*").alias("n"), rmse, F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("mean_error"))
    return {"result": result, "overall": scored.agg(rmse, F.count("error").alias("n"))}


def happiness_leave_country_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the happiness model in each country, learned from all other countries."""
    return happiness_leave_country_out_outputs(spark, data_dir)["result"]
