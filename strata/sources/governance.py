"""Governance indicators per unit, with the two-class democracy label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import democracy_label, nans_to_nulls, positive_log10
from strata.sources.tables import read_table

RANKS = ["stability", "goveff", "ruleoflaw"]
INDICATORS = ["literacy", "gini", "efidx", "gdpgrowth", "hdi21", "stability", "goveff", "ruleoflaw"]
LOGISTIC_PREDICTORS = [
    "pop21", "literacy", "hdi21", "logpcgdp", "gdpgrowth", "gini", "efidx", "stability", "goveff", "ruleoflaw",
]


def governance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governance units with NaN read as NULL, label and log10 income added."""
    df = nans_to_nulls(read_table(spark, data_dir, "governance"))
    return df.withColumn("label", democracy_label("regime")).withColumn("logpcgdp", positive_log10("gdppercap"))
