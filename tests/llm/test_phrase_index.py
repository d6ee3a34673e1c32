import glob
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.llm import phrase_index
from strata.llm.words import ALNUM, split_words


def test_index_is_stored_and_read_a_few_segments_at_a_time(spark, tmp_path):
    """Nine long texts in one task: neither writing nor reading may hold all their segments at once."""
    docs = spark.range(9).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("some words "), "id", F.lit(" ")), 350_000).alias("text"))
    index = phrase_index.build_index(docs, str(tmp_path / "index"))
    files = [pq.ParquetFile(f).metadata for f in glob.glob(str(tmp_path / "index" / "*.parquet"))]
    assert sum(f.num_rows for f in files) == index.count() == 9
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 4


def test_search_hands_tasks_a_few_segments_at_a_time(spark, tmp_path, monkeypatch):
    """Spark's own batches of 10,000 rows would be all segments of a task."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, rows = spark.conf.get(key), []
    written = phrase_index.written
    monkeypatch.setattr(phrase_index, "written", lambda df: rows.append(int(spark.conf.get(key))) or written(df))
    index = phrase_index.build_index(spark.createDataFrame([(1, "a b c"), (2, "b c d")], "doc_id long, text string"), str(tmp_path / "index"))
    found = phrase_index.search(index, spark.createDataFrame([(1, "a b")], "item_id int, text string"))
    assert sorted((r.doc_id, len(r.matches)) for r in found.collect()) == [(1, 1), (2, 0)]
    assert rows == [phrase_index.SEGMENT_ROWS]
    assert spark.conf.get(key) == before


def test_splitting_takes_little_more_memory_than_the_text():
    text = pa.array([("x" * 99 + " ") * 20_000])
    tracemalloc.start()
    words, starts = split_words(text, ALNUM, lower=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words) == starts[-1] == 20_000
    assert peak < 7 * text.nbytes
