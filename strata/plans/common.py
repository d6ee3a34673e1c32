"""Helpers shared by the job modules."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_outputs(outputs: Mapping[str, DataFrame], out_dir: str) -> None:
    """Write every output of a job as Parquet under ``out_dir/<name>``."""
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


def small_frame(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    """DataFrame from a handful of driver-side result rows (model summaries,
    coefficient tables), with NaN/inf turned into NULL."""
    clean = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "item") and not isinstance(v, (str, bytes)):
                v = v.item()
            if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
                v = None
            vals.append(v)
        clean.append(tuple(vals))
    return spark.createDataFrame(clean, schema)


def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


D, L, I, S, B = T.DoubleType(), T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()


def linear_quantile(values: Sequence[float], p: float) -> float | None:
    """Quantile with linear interpolation (position 1 + (n-1)p) of a short
    driver-side list, such as one estimate per resample."""
    v = sorted(values)
    if not v:
        return None
    pos = (len(v) - 1) * p
    lo = math.floor(pos)
    hi = math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])
