"""Steps that several corpus operators share."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

#: A word for counting and matching: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Texts that a task takes at once.
TEXT_ROWS = 2000
#: A table of up to so many rows (ids and a few numbers each) may be broadcast.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into Spark's shared checkpoint folder, so that later
    steps and lost executors read it back instead of computing it again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """The stored table ``df`` with a broadcast hint if it has at most
    ``BROADCAST_ROWS`` rows; a larger one is left to a shuffled join."""
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= BROADCAST_ROWS else df


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, for large tables: a compressed table in the shared checkpoint folder."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """What is computed inside hands Python at most ``rows`` rows at a time.

    Spark counts rows, 10,000 by default, whatever their size; of long texts or index
    segments that is more than a task can hold. Steps must be stored inside to profit.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= rows:
        spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def release_memory() -> None:
    """Give freed memory back to the system. Arrow and the C library keep what large arrays
    held, which a process that goes on for hours would carry along."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
