"""Streaming jobs: any batching, any arrival order and a restart give the
batch result."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from strata.sources.wage import latest_per_respondent, raw_deliveries
from strata.streaming.wage_stream import (
    WageUpsertJob, read_missing_profile, run_missing_profile, wage_stream,
)
from tests.sqlcheck import assert_same


def _write_parts(src: str, out: str, n_parts: int, order: np.ndarray, which=None) -> list[str]:
    table = pq.read_table(os.path.join(src, "wage_survey.parquet"))
    table = table.take(pa.array(order))
    paths = []
    for i, idx in enumerate(np.array_split(np.arange(table.num_rows), n_parts)):
        if which is not None and i not in which:
            continue
        path = os.path.join(out, f"wage_survey_part{i}.parquet")
        pq.write_table(table.take(pa.array(idx)), path)
        paths.append(path)
    return paths


def test_upsert_survives_restart_and_reordering(spark, small_dir):
    work = tempfile.mkdtemp(prefix="strata-stream-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    n = pq.read_metadata(os.path.join(small_dir, "wage_survey.parquet")).num_rows
    # newest deliveries first, so older revisions arrive after newer ones
    received = pq.read_table(os.path.join(small_dir, "wage_survey.parquet"), columns=["received_ts"]).column(0).to_numpy()
    order = np.argsort(received)[::-1]
    _write_parts(small_dir, incoming, 4, order, which={0, 1})
    job = WageUpsertJob(spark, os.path.join(work, "out"), buckets=8)
    ckpt = os.path.join(work, "ckpt")
    job.run(wage_stream(spark, incoming, max_files_per_trigger=1), ckpt)
    # restart on the same checkpoint after more files arrive
    _write_parts(small_dir, incoming, 4, order, which={2, 3})
    job2 = WageUpsertJob(spark, os.path.join(work, "out"), buckets=8)
    job2.run(wage_stream(spark, incoming, max_files_per_trigger=1), ckpt)
    expected = latest_per_respondent(raw_deliveries(spark, small_dir)).select(*job2.current().columns)
    assert_same(job2.current().toPandas(), expected.toPandas())
    # the running summary equals the summary of the final table
    cur = expected.toPandas()
    g = cur.groupby(["area_code", "year"])
    summ = job2.summary().toPandas().sort_values(["area_code", "year"]).reset_index(drop=True)
    want = pd.DataFrame({
        "n": g.size(), "n_wage": g.wage.count(), "mean_wage": g.wage.mean(), "sd_wage": g.wage.std(ddof=1),
    }).reset_index().sort_values(["area_code", "year"]).reset_index(drop=True)
    assert list(summ.n) == list(want.n) and list(summ.n_wage) == list(want.n_wage)
    assert np.allclose(summ.mean_wage, want.mean_wage, equal_nan=True)
    assert np.allclose(summ.sd_wage.astype(float), want.sd_wage.astype(float), equal_nan=True)
    assert n > 0


def test_missing_profile_counts_every_delivery_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="strata-stream-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    n = pq.read_metadata(os.path.join(small_dir, "wage_survey.parquet")).num_rows
    parts = _write_parts(small_dir, incoming, 3, np.arange(n)[::-1])
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    run_missing_profile(spark, wage_stream(spark, incoming, max_files_per_trigger=1), out, ckpt)
    # a second run on the same checkpoint finds nothing new and must not recount
    run_missing_profile(spark, wage_stream(spark, incoming, max_files_per_trigger=1), out, ckpt)
    prof = read_missing_profile(spark, out).toPandas().set_index("column_name")
    raw = pd.read_parquet(os.path.join(small_dir, "wage_survey.parquet"))
    assert (prof.n_rows == n).all()
    for c in raw.columns:
        assert prof.loc[c, "n_missing"] == int(raw[c].isna().sum())
    assert len(parts) == 3


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    from strata.streaming.wage_stream import stream_wage_missing_profile, stream_wage_upsert

    table = spark.read.parquet(f"{small_dir}/wage_survey.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "wage_survey.parquet"))
    assert stream_wage_upsert(spark, str(tmp_path)).count() == stream_wage_upsert(spark, small_dir).count() > 0
    assert {r.n_rows for r in stream_wage_missing_profile(spark, str(tmp_path)).collect()} == {table.count()}


def test_summary_of_equal_wages_has_no_spread(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    rows = spark.read.parquet(f"{small_dir}/wage_survey.parquet")
    rows = rows.withColumn("wage", F.when(F.col("wage").isNotNull(), F.lit(104.1)))
    rows.repartition(3).write.parquet(str(tmp_path / "in" / "wage_survey.parquet"))
    job = WageUpsertJob(spark, str(tmp_path / "out"), buckets=8)
    job.run(wage_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), str(tmp_path / "ckpt"))
    got = job.summary().toPandas()
    several = got.n_wage > 1
    assert several.any() and (got.sd_wage[several] == 0).all() and got.sd_wage[~several].isna().all()
    assert (got.mean_wage[got.n_wage > 0] == 104.1).all()
