"""Streaming jobs over survey deliveries: the current table by upsert, a
per-(area, year) summary of its rows, and a running missing-value profile of
every delivered row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.tables import SCHEMAS
from strata.sources.wage import OUTPUT_COLUMNS, latest_per_respondent
from strata.streaming.keyed_table import KeyedVersionedTable, newest, write_version

WAGE_COLUMNS = [f.name for f in SCHEMAS["wage_survey"].fields]


def wage_stream(spark: SparkSession, source_dir: str, table_glob: str = "wage_survey*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Survey deliveries read as a stream with the declared schema. Each path
    that matches ``table_glob`` may be one file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS["wage_survey"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table_glob}")


def _clean(df: DataFrame) -> DataFrame:
    out = df.drop("comment")
    for c in ("wage", "logwage"):
        out = out.withColumn(c, F.when(~F.isnan(c), F.col(c)))
    return out


def _reduce(df: DataFrame) -> DataFrame:
    return latest_per_respondent(df.select(*OUTPUT_COLUMNS)).select(*OUTPUT_COLUMNS)


SUMMARY_KEYS = ["area_code", "year"]


def _bucket_moments(rows: DataFrame) -> DataFrame:
    """Counts, least wage, mean wage above it and sum of squares about the mean,
    per bucket, area and year. Equal wages give exactly 0 for the last two."""
    keys = ["bucket", *SUMMARY_KEYS]
    least = rows.groupBy(*keys).agg(F.min("wage").alias("least"))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys]
    above = F.col("r.wage") - F.col("l.least")
    return (rows.alias("r").join(least.alias("l"), same).groupBy(*[F.col(f"r.{k}") for k in keys], "l.least")
            .agg(F.count(F.lit(1)).alias("n"), F.count(above).alias("n_wage"), F.avg(above).alias("above"),
                 (F.var_pop(above) * F.count(above)).alias("m2")))


class WageUpsertJob:
    """Keeps ``<out>/current`` (one row per respondent) and ``<out>/summary``
    (moments per bucket, area and year) up to date from a stream of deliveries."""

    def __init__(self, spark: SparkSession, out_dir: str, buckets: int = 64):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.table = KeyedVersionedTable(spark, f"{self.out}/current", "resp_id", _reduce, buckets)
        self.summary_path = f"{self.out}/summary"

    def process(self, batch: DataFrame, epoch: int) -> None:
        touched = self.table.merge(_clean(batch), epoch)
        if touched:
            write_version(_bucket_moments(self.table.current(buckets=touched)), self.summary_path, epoch)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Consume everything available, then stop (restartable from ``checkpoint``)."""
        q = (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def current(self) -> DataFrame:
        cur = self.table.current()
        if cur is None:
            return self.spark.createDataFrame([], SCHEMAS["wage_survey"]).drop("comment")
        return cur.select(*OUTPUT_COLUMNS)

    def summary(self) -> DataFrame:
        parts = newest(self.spark, self.summary_path)
        if parts is None:
            return self.spark.createDataFrame([], "area_code string, year int, n bigint, n_wage bigint, mean_wage double, sd_wage double")
        # one row per bucket and group: the groups' moments combine about their common mean
        group = Window.partitionBy(*SUMMARY_KEYS)
        parts = parts.withColumn("floor", F.min("least").over(group))
        parts = parts.withColumn("up", F.col("least") - F.col("floor") + F.col("above"))
        parts = parts.withColumn("mean_up", F.sum(F.col("n_wage") * F.col("up")).over(group) / F.nullif(F.sum("n_wage").over(group), F.lit(0)))
        off = F.col("up") - F.col("mean_up")
        n_wage = F.sum("n_wage")
        return parts.groupBy(*SUMMARY_KEYS).agg(
            F.sum("n").alias("n"), n_wage.alias("n_wage"), F.max(F.col("floor") + F.col("mean_up")).alias("mean_wage"),
            F.when(n_wage > 1, F.sqrt(F.sum(F.col("m2") + F.col("n_wage") * off * off) / F.nullif(n_wage - 1, F.lit(0)))).alias("sd_wage"))


def missing_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of delivered rows and NULL (or NaN) counts per column;
    Spark keeps the running totals in its checkpointed state store."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    dtypes = dict(stream.dtypes)
    for i, c in enumerate(WAGE_COLUMNS):
        cond = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        aggs.append(F.count_if(cond).alias(f"m{i}"))
    return stream.agg(*aggs)


def run_missing_profile(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str) -> None:
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("v", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("v").parquet(out_path)

    q = (missing_counts_stream(stream).writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_missing_profile(spark: SparkSession, out_path: str) -> DataFrame:
    df = spark.read.parquet(out_path)
    last = df.agg(F.max("v")).collect()[0][0]
    row = df.filter(F.col("v") == last)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("long").alias("n_missing"))
               for i, c in enumerate(WAGE_COLUMNS)]
    long = row.select(F.col("n_rows").cast("long"), F.inline(F.array(*structs)))
    return long.select("column_name", "n_rows", "n_missing",
                       F.when(F.col("n_rows") > 0, F.lit(100.0) * F.col("n_missing") / F.col("n_rows")).alias("pct_missing"))


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def stream_wage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current earnings table maintained from the delivery stream."""
    base = _scratch(spark, "wage-upsert")
    job = WageUpsertJob(spark, f"{base}/out")
    job.run(wage_stream(spark, data_dir), f"{base}/checkpoint")
    return job.current()


def stream_wage_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean and sd of wage per (area, year) over current rows, from the stream."""
    base = _scratch(spark, "wage-summary")
    job = WageUpsertJob(spark, f"{base}/out")
    job.run(wage_stream(spark, data_dir), f"{base}/checkpoint")
    return job.summary()


def stream_wage_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column over every delivered row, from the stream."""
    base = _scratch(spark, "wage-missing")
    run_missing_profile(spark, wage_stream(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return read_missing_profile(spark, f"{base}/out")
