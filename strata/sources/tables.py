"""Declared schemas and scans of the input tables.

Every scan uses a declared schema so that no inference pass runs over the
data, and column pruning / filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "territories": _schema(
        ("country_code", S), ("country_name", S), ("continent", I), ("continent_name", S)
    ),
    "wellbeing": _schema(
        ("unit_id", L), ("unit_name", S), ("country_code", S), ("continent", I), ("stderr", D),
        ("happiness", D), ("logpercapgdp", D), ("socialsupport", D), ("healthylifeexpectancy", D),
        ("freedom", D), ("generosity", D), ("perceptionsofcorruption", D),
    ),
    "governance": _schema(
        ("unit_id", L), ("country_code", S), ("regime", S), ("demindx22", D), ("stability", D),
        ("goveff", D), ("ruleoflaw", D), ("pop21", D), ("literacy", D), ("hdi21", D),
        ("gdppercap", D), ("gdpgrowth", D), ("gini", D), ("efidx", D),
    ),
    "wage_survey": _schema(
        ("resp_id", L), ("area_code", S), ("interview_ts", TS), ("received_ts", TS), ("year", I),
        ("age", I), ("maritl", S), ("education", S), ("jobclass", S), ("health", S),
        ("health_ins", S), ("wage", D), ("logwage", D), ("comment", S),
    ),
    "sheet_cells": _schema(
        ("workbook_id", L), ("sheet", S), ("sheet_pos", I), ("row_num", I), ("col_num", I),
        ("cell_text", S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
