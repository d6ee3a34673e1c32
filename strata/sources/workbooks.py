"""Uploaded spreadsheets stored one row per cell, turned into typed
governance rows: the first sheet's row 1 names the columns, every later row
is one record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

TEXT_COLUMNS = ["COUNTRY", "REGIME"]
NUMERIC_COLUMNS = ["DEMINDX22", "STABILITY", "GOVEFF", "RULEOFLAW", "GDPPERCAP", "GINI", "POP21", "LITERACY"]
KNOWN = TEXT_COLUMNS + NUMERIC_COLUMNS
# Cell texts that mean "no value" (compared after trimming, in lower case).
MISSING_TOKENS = ["", "n/a", "..", "na", "-"]
# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def cell_value(text: Column) -> Column:
    t = F.trim(text)
    return F.when(~F.lower(t).isin(*MISSING_TOKENS), t)


def parse_number(value: Column) -> Column:
    return F.when(value.rlike(NUMBER_PATTERN), value.cast("double"))


def first_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of each workbook's first sheet, repeated deliveries of a cell once."""
    cells = read_table(spark, data_dir, "sheet_cells").filter(F.col("sheet_pos") == 1)
    return cells.dropDuplicates(["workbook_id", "sheet", "row_num", "col_num"])


def _headers(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("row_num") == 1).select(
        "workbook_id", "col_num", F.upper(F.trim("cell_text")).alias("name")
    )


def ingest_workbooks_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    cells = first_sheet_cells(spark, data_dir).persist()
    heads = _headers(cells)
    known = heads.filter(F.col("name").isin(*KNOWN))
    # the first column carrying a name wins if a header repeats
    known = known.groupBy("workbook_id", "name").agg(F.min("col_num").alias("col_num"))
    data = cells.filter(F.col("row_num") > 1).join(known, ["workbook_id", "col_num"], "left")
    data = data.withColumn("value", cell_value(F.col("cell_text")))
    aggs = []
    for c in TEXT_COLUMNS:
        aggs.append(F.max(F.when(F.col("name") == c, F.col("value"))).alias(c.lower()))
    for c in NUMERIC_COLUMNS:
        aggs.append(F.max(F.when(F.col("name") == c, parse_number(F.col("value")))).alias(c.lower()))
    typed = data.groupBy("workbook_id", "row_num").agg(*aggs)
    typed = typed.select(
        "workbook_id", F.col("row_num").cast("int"), "country", "regime", "demindx22", "stability", "goveff",
        "ruleoflaw", "gdppercap", "gini", "pop21", "literacy",
    )
    unknown = heads.filter(~F.col("name").isin(*KNOWN) | F.col("name").isNull()).select(
        "workbook_id", "col_num", "name")
    failed = data.filter(F.col("name").isin(*NUMERIC_COLUMNS) & F.col("value").isNotNull()
                         & parse_number(F.col("value")).isNull())
    failures = failed.groupBy("workbook_id", F.lower("name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("n_failed"))
    return {"result": typed, "unknown_headers": unknown, "parse_failures": failures}


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed governance row per data row of each workbook's first sheet."""
    return ingest_workbooks_outputs(spark, data_dir)["result"]


def write_workbook_rows(df: DataFrame, path: str) -> None:
    """Write typed rows partitioned by workbook (reruns replace the same workbooks)."""
    (df.repartition("workbook_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("workbook_id").parquet(path))


# Reference statement (DuckDB) for the typed rows, used by the tests.
WORKBOOK_ROWS_SQL = """
WITH c AS (SELECT DISTINCT ON (workbook_id, sheet, row_num, col_num) * FROM sheet_cells WHERE sheet_pos = 1),
h AS (SELECT workbook_id, upper(trim(cell_text)) AS name, min(col_num) AS col_num FROM c WHERE row_num = 1
      GROUP BY 1, 2),
d AS (SELECT c.workbook_id, c.row_num, h.name,
        CASE WHEN lower(trim(c.cell_text)) IN ('', 'n/a', '..', 'na', '-') THEN NULL ELSE trim(c.cell_text) END AS v
      FROM c LEFT JOIN h ON c.workbook_id = h.workbook_id AND c.col_num = h.col_num WHERE c.row_num > 1),
n AS (SELECT *, CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN v::DOUBLE END AS x FROM d)
SELECT workbook_id, row_num,
  max(v) FILTER (WHERE name = 'COUNTRY') AS country, max(v) FILTER (WHERE name = 'REGIME') AS regime,
  max(x) FILTER (WHERE name = 'DEMINDX22') AS demindx22, max(x) FILTER (WHERE name = 'STABILITY') AS stability,
  max(x) FILTER (WHERE name = 'GOVEFF') AS goveff, max(x) FILTER (WHERE name = 'RULEOFLAW') AS ruleoflaw,
  max(x) FILTER (WHERE name = 'GDPPERCAP') AS gdppercap, max(x) FILTER (WHERE name = 'GINI') AS gini,
  max(x) FILTER (WHERE name = 'POP21') AS pop21, max(x) FILTER (WHERE name = 'LITERACY') AS literacy
FROM n GROUP BY workbook_id, row_num
"""
