"""Written tables: reruns leave them unchanged and they read back whole."""

import os
import tempfile

from strata.plans import happiness, wage
from strata.plans.common import write_outputs
from strata.sources import workbooks
from strata.sources.wage import load_wage_survey_report
from tests.sqlcheck import assert_same


def test_current_table_rerun_is_unchanged(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="strata-out-"), "current")
    wage.load_wage_survey_write(spark, small_dir, out)
    first = spark.read.parquet(out).toPandas()
    wage.load_wage_survey_write(spark, small_dir, out)
    second = spark.read.parquet(out).toPandas()
    assert_same(first, second)
    assert first.resp_id.is_unique
    rep = load_wage_survey_report(spark, small_dir).collect()[0]
    assert rep["n_current"] == len(first)
    assert rep["n_input"] == rep["n_exact_repeats"] + rep["n_superseded"] + rep["n_current"]


def test_entry_outputs_and_workbooks_round_trip(spark, small_dir):
    base = tempfile.mkdtemp(prefix="strata-out-")
    outs = happiness.happiness_ols_holdout_outputs(spark, small_dir)
    write_outputs(outs, base)
    split = spark.read.parquet(os.path.join(base, "split")).toPandas()
    preds = spark.read.parquet(os.path.join(base, "predictions")).toPandas()
    assert split.unit_id.is_unique and len(preds) == (~split.is_train).sum()
    rows = workbooks.ingest_workbooks(spark, small_dir)
    path = os.path.join(base, "workbooks")
    workbooks.write_workbook_rows(rows, path)
    back = spark.read.parquet(path).select(*rows.columns)
    assert_same(back.toPandas(), rows.toPandas())
