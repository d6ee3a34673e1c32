"""Wellbeing extract: de-duplication, NaN handling, continent labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import nans_to_nulls
from strata.sources.tables import read_table

PREDICTORS = [
    "logpercapgdp",
    "socialsupport",
    "healthylifeexpectancy",
    "freedom",
    "generosity",
    "perceptionsofcorruption",
]
OUTCOME = "happiness"
MODEL_COLUMNS = [OUTCOME, *PREDICTORS]


def wellbeing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct wellbeing rows with NaN read as NULL.

    Rows that share a unit_id are exact repeated deliveries, so one row per
    unit_id is kept. The de-duplication is a hash aggregate with map-side
    partial aggregation, so a heavily repeated unit collapses before the
    shuffle.
    """
    df = nans_to_nulls(read_table(spark, data_dir, "wellbeing"))
    return df.dropDuplicates(["unit_id"])


def continent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, label) pairs from the territories reference list (at most a few
    rows: one per distinct continent code)."""
    t = read_table(spark, data_dir, "territories")
    return t.select(F.col("continent").alias("_code"), F.col("continent_name").alias("_label")).distinct()


def with_continent_label(df: DataFrame, lookup: DataFrame, code_col: str = "continent") -> DataFrame:
    """Replace a continent code by its label; NULL or unknown codes give NULL.

    The lookup holds one row per continent code of a fixed reference list,
    so it is broadcast.
    """
    joined = df.join(F.broadcast(lookup), df[code_col] == lookup["_code"], "left")
    cols = [F.col("_label").alias(code_col) if c == code_col else F.col(c) for c in df.columns]
    return joined.select(*cols)


def load_wellbeing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned modelling table: one row per unit, trimmed name, continent label,
    stderr dropped, NaN as NULL; no row is dropped for gaps."""
    rows = wellbeing_rows(spark, data_dir).withColumn("unit_name", F.trim("unit_name"))
    labelled = with_continent_label(rows, continent_lookup(spark, data_dir))
    return labelled.select("unit_id", "unit_name", "country_code", "continent", *MODEL_COLUMNS)


def load_wellbeing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of repeated rows removed by the load (input rows minus units)."""
    raw = read_table(spark, data_dir, "wellbeing")
    return raw.agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_distinct("unit_id").alias("n_units"),
    ).select("n_input", "n_units", (F.col("n_input") - F.col("n_units")).alias("n_repeats_removed"))


def wellbeing_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with happiness and all six predictors present: the modelling input."""
    rows = wellbeing_rows(spark, data_dir)
    cond = F.lit(True)
    for c in MODEL_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return rows.filter(cond).select("unit_id", *MODEL_COLUMNS)
