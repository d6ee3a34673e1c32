"""From raw documents to token files: drop toxic texts, near duplicates and benchmark
leaks, mix the sources to their target weights, and write token ids.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before
it kept. All but the last return the columns of ``docs``, whatever further ones there are. Stages
judge documents by their id: rows with the same id share their fate, and rows without one are
never dropped as toxic, repeated or leaked. Empty tables stay empty.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixing, ngram_join, phrase_index, token_files, toxicity
from strata.llm.common import TEXT_ROWS, documents, release_memory, rows_at_once, small_side, stored
from strata.session import checkpoint_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is in ``ids``."""
    return docs.join(small_side(stored(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half."""
    with rows_at_once(spark, TEXT_ROWS):
        model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
        toxic = stored(toxicity.score(docs.select("doc_id", "text"), model).filter(F.col("score") >= 0.5).select("doc_id"))
    del model
    release_memory()
    return _without(docs, toxic)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id."""
    with rows_at_once(spark, TEXT_ROWS):
        return _without(docs, ngram_join.near_duplicates(docs).filter("component_id <> doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = phrase_index.leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, found.filter("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    copies = mixing.mix(docs.select("doc_id", "source", "text")).filter("copies > 0").select("doc_id", "source", "copies").distinct()
    each = stored(copies.select("doc_id", "source", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc_id", "source"))
    same = [F.col(f"d.{name}").eqNullSafe(F.col(f"c.{name}")) for name in ("doc_id", "source")]
    return docs.alias("d").join(small_side(each).alias("c"), same).select("d.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files, and what they hold of each document."""
    return token_files.token_checksums(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, data_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
