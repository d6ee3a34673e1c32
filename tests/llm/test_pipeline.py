"""The corpus pipeline on texts made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies string, score string"


def sentence(r, n=40):
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(2)
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: sentence(r) for i in range(60)}
    for i in range(0, 60, 6):
        texts[i] += " zzzhateful qqqslur" * 4
    texts[31] = texts[1] + " end"
    question = sentence(r, 15)
    texts[32] += " " + question
    rows = [(i, t, "en", ["a", "b", None][i % 3], 1, "x", "y") for i, t in texts.items()]
    rows += [(None, sentence(r), "en", "a", 1, "x", "y"), (None, sentence(r), "en", "b", 1, "x", "y"), (70, None, None, None, None, None, None), (71, "", "", "", 0, "", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(0, 60)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    toxic, near, leaks, mix = kept
    assert not {i for i in toxic if i is not None and i < 60 and i % 6 == 0} and len(toxic) == 54
    assert set(toxic) - set(near) == {31, 71} or set(toxic) - set(near) == {31}
    assert set(near) - set(leaks) == {32} and leaks.count(None) == 2
    assert set(mix) <= set(leaks) and len(mix) > len(leaks)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_mixing_takes_rows_without_ids(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id is null or doc_id = 1")
    taken = corpus_pipeline.mix_sources(spark, docs, folder)
    assert taken.filter(F.col("doc_id").isNull()).count() >= 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_run(spark, folder):
    assert corpus_pipeline.run(spark, folder).filter("n_tokens > 1").count() > 40
