"""A keyed table kept current by micro-batches, without a table format.

Rows live under ``<path>/bucket=<b>/v=<epoch>/`` where b is a hash bucket of
the key. A micro-batch rewrites only the buckets it touches, as a new
version named by the batch id, with dynamic partition overwrite: re-running a
batch after a failure rewrites exactly the same directories, so the merge is
idempotent, and readers take, per bucket, the newest version. Combined with
the stream's checkpoint this gives exactly-once results.

The merge itself is ``latest_per_respondent`` over (current rows of the
touched buckets) union (batch rows): a grouped max over the ordering keys,
which is associative and commutative, so the final table is the same for
any batching, arrival order and number of restarts, and late rows win or
lose on their own timestamps, never on arrival time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def newest(spark: SparkSession, path: str, before_epoch: int | None = None,
           buckets: list[int] | None = None) -> DataFrame | None:
    """Newest version of every (or the listed) bucket under ``path``, older
    than ``before_epoch`` when given; None before anything is written."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if buckets is not None:
        df = df.filter(F.col("bucket").isin(*buckets))
    if before_epoch is not None:
        df = df.filter(F.col("v") < before_epoch)
    latest = df.groupBy("bucket").agg(F.max("v").alias("v"))
    return df.join(latest, ["bucket", "v"]).drop("v")


def write_version(df: DataFrame, path: str, epoch: int) -> None:
    """Write the buckets in ``df`` as version ``epoch``; writing them again replaces them."""
    (df.withColumn("v", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "v").parquet(path))


class KeyedVersionedTable:
    def __init__(self, spark: SparkSession, path: str, key: str, reduce: Callable[[DataFrame], DataFrame],
                 buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.reduce = reduce
        self.buckets = buckets

    def bucket_of(self, key_col) -> F.Column:
        return F.pmod(F.xxhash64(key_col), F.lit(self.buckets)).cast("int")

    def current(self, before_epoch: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        return newest(self.spark, self.path, before_epoch, buckets)

    def merge(self, batch: DataFrame, epoch: int) -> list[int]:
        """Merge one micro-batch; returns the buckets it touched."""
        b = self.reduce(batch).withColumn("bucket", self.bucket_of(F.col(self.key))).persist()
        try:
            touched = [r[0] for r in b.select("bucket").distinct().collect()]
            if touched:
                prev = self.current(before_epoch=epoch, buckets=touched)
                merged = b if prev is None else self.reduce(prev.unionByName(b.select(*prev.columns)))
                if "bucket" not in merged.columns:
                    merged = merged.withColumn("bucket", self.bucket_of(F.col(self.key)))
                write_version(merged, self.path, epoch)
        finally:
            b.unpersist()
        return touched
