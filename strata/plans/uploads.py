"""Jobs on uploaded workbooks: one governance row per country, and democracy scores for every uploaded row."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import DEMOCRACY_LEVELS, democracy_label
from strata.operators import metrics as M
from strata.operators.logistic import fit_logistics
from strata.operators.quantiles import exact_quantiles
from strata.session import saved
from strata.sources.governance import RANKS, governance_rows
from strata.sources.tables import read_table
from strata.sources.workbooks import NUMERIC_COLUMNS, WORKBOOK_ROWS_SQL, ingest_workbooks

INDICATORS = [c.lower() for c in NUMERIC_COLUMNS]
EVENT, OTHER = DEMOCRACY_LEVELS


def most_frequent(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key the most frequent non-NULL text of ``value``; of equally frequent ones the first by code point."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n"))
    return counts.groupBy(key).agg(F.min(F.struct(-F.col("n"), F.col(value)))[value].alias(value))


def country_governance_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """``result`` and ``quarantine``, the uploaded rows whose country is missing or not a territory's name."""
    countries = read_table(spark, data_dir, "territories").select("country_code", "country_name")
    uploaded = ingest_workbooks(spark, data_dir)
    rows = saved(uploaded.join(countries, F.col("country") == F.col("country_name"), "left"))
    known = rows.filter(F.col("country_code").isNotNull())
    sizes = known.groupBy("country_code", "workbook_id").agg(F.count("*").alias("n")).groupBy("country_code").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_workbooks"))
    # all indicators go through one search for medians, which never holds a country in one task
    values = known.unpivot("country_code", INDICATORS, "indicator", "value")
    medians = exact_quantiles(values, "value", [0.5], ["country_code", "indicator"]).groupBy("country_code").agg(
        *[F.max(F.when(F.col("indicator") == c, F.col("q"))).alias(c) for c in INDICATORS])
    result = countries.join(sizes, "country_code", "left").join(most_frequent(known, "country_code", "regime"), "country_code", "left").join(
        medians, "country_code", "left").fillna(0, ["n_rows", "n_workbooks"])
    return {"result": result.select("country_code", "country_name", "n_rows", "n_workbooks", "regime", *INDICATORS),
            "quarantine": rows.filter(F.col("country_code").isNull()).select(uploaded.columns)}


def country_governance(spark: SparkSession, data_dir: str) -> DataFrame:
    """All uploaded workbooks as one row per territory: usual regime and median indicators."""
    return country_governance_outputs(spark, data_dir)["result"]


def workbook_democracy_scores_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """``result`` and ``report``: accuracy and AUC over the scored rows whose own regime is known."""
    units = governance_rows(spark, data_dir).filter(F.col("label").isNotNull())
    units = units.select(*RANKS, (F.col("label") == EVENT).cast("double").alias("y")).persist()
    models = [list(c) for size in range(1, len(RANKS) + 1) for c in combinations(RANKS, size)]
    fits = fit_logistics(units, "y", models)
    units.unpersist()
    share = F.lit(None).cast("double")
    for ranks, fit in zip(models, fits):  # larger sets come later and are asked first
        complete = F.lit(True)
        for c in ranks:
            complete = complete & F.col(c).isNotNull()
        share = F.when(complete, fit.probability()).otherwise(share)
    scored = ingest_workbooks(spark, data_dir).select(
        "workbook_id", "row_num", "country", sum(F.col(c).isNotNull().cast("int") for c in RANKS).alias("n_ranks"),
        share.alias("pred_Democracy"), democracy_label("regime").alias("truth"))
    said = F.when(F.col("pred_Democracy") >= 0.5, EVENT).when(F.col("pred_Democracy") < 0.5, OTHER)
    result = scored.withColumn("pred_class", said).select(
        "workbook_id", "row_num", "country", "n_ranks", "pred_Democracy", "pred_class", "truth")
    judged = result.filter(F.col("pred_class").isNotNull() & F.col("truth").isNotNull())
    accuracy = judged.agg(F.avg((F.col("pred_class") == F.col("truth")).cast("double")).alias("accuracy"), F.count("*").alias("n"))
    return {"result": result, "report": accuracy.join(M.roc_auc(judged, "pred_Democracy", "truth", EVENT).select("auc"))}


def workbook_democracy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each uploaded row's country is a democracy, from whichever ranks the row has.

    Every set of ranks has its own model, learned from all governance units that have them.
    """
    return workbook_democracy_scores_outputs(spark, data_dir)["result"]


# Reference statement (DuckDB) for the rows per country, used by the tests.
COUNTRY_GOVERNANCE_SQL = f"""
WITH u AS ({WORKBOOK_ROWS_SQL}),
r AS (SELECT country, regime FROM u WHERE regime IS NOT NULL GROUP BY country, regime
      QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, regime) = 1)
SELECT country_code, country_name, count(u.workbook_id) AS n_rows, count(DISTINCT u.workbook_id) AS n_workbooks, any_value(r.regime) AS regime,
  {", ".join(f"median(u.{c}) AS {c}" for c in INDICATORS)}
FROM territories t LEFT JOIN u ON u.country = t.country_name LEFT JOIN r ON r.country = t.country_name
GROUP BY country_code, country_name
"""
