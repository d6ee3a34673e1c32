"""Earnings survey: current row per respondent and label cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import canonical_education, nan_to_null
from strata.sources.tables import read_table

LABEL_COLUMNS = ["maritl", "education", "jobclass", "health", "health_ins"]
OUTPUT_COLUMNS = [
    "resp_id", "area_code", "interview_ts", "received_ts", "year", "age", "maritl",
    "education", "jobclass", "health", "health_ins", "wage", "logwage",
]
# Ordering of deliveries of one respondent: latest receipt, then the larger
# wage (NULL lowest), then the later interview.
_ORDER_FIELDS = ["received_ts", "wage", "interview_ts"]


def newest_first(*carried: str) -> Column:
    """A modelling row's fields, comparing greater for the delivery that is current: the latest
    receipt, then the larger wage, age, year and education text (NULL lowest), then the columns ``carried`` along."""
    return F.struct("received_ts", "wage", "age", "year", "education", *carried)


def latest_per_respondent(df: DataFrame) -> DataFrame:
    """Keep, per resp_id, the delivery that is current.

    Implemented as one grouped ``max`` over a struct whose leading fields are
    the ordering keys: struct comparison is field by field with NULL lowest,
    which is exactly the tie rule. Unlike a window per respondent this is a
    partially aggregated hash/sort aggregate, so a respondent with a huge
    number of repeated deliveries is reduced map-side before the shuffle.
    Exact repeats collapse because they compare equal.
    """
    rest = [c for c in df.columns if c not in _ORDER_FIELDS and c != "resp_id"]
    packed = F.struct(*[F.col(c) for c in _ORDER_FIELDS], *[F.col(c) for c in rest])
    best = df.groupBy("resp_id").agg(F.max(packed).alias("_row"))
    return best.select("resp_id", *[F.col(f"_row.{c}").alias(c) for c in _ORDER_FIELDS + rest])


def raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows without the free-text comment, NaN wage read as NULL."""
    df = read_table(spark, data_dir, "wage_survey").drop("comment")
    return df.withColumn("wage", nan_to_null("wage")).withColumn("logwage", nan_to_null("logwage"))


def current_wage_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current delivery per respondent, values as stored (no label cleaning).

    ``columns`` narrows the carried columns to what a job needs, so the
    grouped maximum shuffles only those (the ordering keys are always used).
    """
    raw = raw_deliveries(spark, data_dir)
    if columns is not None:
        keep = ["resp_id", *_ORDER_FIELDS, *[c for c in columns if c not in _ORDER_FIELDS and c != "resp_id"]]
        raw = raw.select(*keep)
        return latest_per_respondent(raw).select(*[c for c in OUTPUT_COLUMNS if c in keep])
    return latest_per_respondent(raw).select(*OUTPUT_COLUMNS)


def clean_wage_labels(df: DataFrame) -> DataFrame:
    """Trim label columns, canonical case for education levels, impossible ages
    to NULL, logwage recomputed as ln(wage)."""
    out = df
    for c in LABEL_COLUMNS:
        out = out.withColumn(c, F.trim(F.col(c)))
    out = out.withColumn("education", canonical_education("education"))
    out = out.withColumn("age", F.when(F.col("age").between(15, 99), F.col("age")))
    out = out.withColumn("logwage", F.when(F.col("wage") > 0, F.log(F.col("wage"))))
    return out.select(*OUTPUT_COLUMNS)


def load_wage_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current earnings table: one cleaned row per respondent."""
    return clean_wage_labels(current_wage_rows(spark, data_dir))


def load_wage_survey_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of exact repeated deliveries and of superseded revisions, from one
    grouped pass over distinct rows."""
    raw = read_table(spark, data_dir, "wage_survey")
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    totals = per_row.agg(
        F.sum("_copies").alias("n_input"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("resp_id").alias("n_current"),
    )
    return totals.select(
        "n_input",
        (F.col("n_input") - F.col("n_distinct")).alias("n_exact_repeats"),
        (F.col("n_distinct") - F.col("n_current")).alias("n_superseded"),
        "n_current",
    )


def write_current_table(df: DataFrame, path: str) -> None:
    """Write the current table keyed by resp_id.

    Overwrite semantics make a re-run on the same input leave the table
    unchanged; rows are hash-partitioned by resp_id and sorted within files so
    later key lookups and joins read co-located data.
    """
    (
        df.repartition("resp_id")
        .sortWithinPartitions("resp_id")
        .write.mode("overwrite")
        .parquet(path)
    )
