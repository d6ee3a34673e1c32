"""Mix sources to target weights by thresholds on a hash of the document id.

A document is taken when its hash lies below its source's threshold, so no sort
is needed, any larger budget keeps all that a smaller one took, and reruns agree.
Thresholds come from histograms: words summed by source and hash range give the
range in which the budget ends; only that range is summed again, more finely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import documents, small_side, stored, word_count

HASH_BITS = 60
#: Each refinement splits a hash range into 2 ** STEP_BITS ranges.
STEP_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most_copies: float = 2.0) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size).

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most_copies`` times its source;
    what is left over goes to the others by weight. In order of cap / weight the
    capped sources come first, so running sums find the common level at once.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    t = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1).alias("w"))
    t = t.withColumn("cap", most_copies * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    capped_before = F.sum("cap").over(by_ratio) - F.col("cap")
    weight_left = F.sum("w").over(every) - F.sum("w").over(by_ratio) + F.col("w")
    level = (share * F.sum("source_size").over(every) - capped_before) / weight_left
    t = t.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("level") * F.col("w"))
    common = F.max(F.when(~F.col("capped"), F.col("level"))).over(every)
    return t.select("source", "source_size",
                    F.when(F.col("capped"), F.col("cap")).otherwise(common * F.col("w")).alias("target"))


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each row of ``budgets`` (source, budget) the threshold below which the
    hashes of ``sized`` (source, size, h) hold nearly ``budget`` words: at most
    half of the document at the boundary is missing or too much."""
    edge = budgets.select("source", "budget", F.col("budget").alias("left"), F.lit(0).cast("long").alias("prefix"))
    shift = HASH_BITS
    while True:
        step = shift - STEP_BITS
        inside = sized.alias("d").join(
            small_side(edge).alias("e"),
            F.col("d.source").eqNullSafe(F.col("e.source")) & (F.shiftright("d.h", shift) == F.col("e.prefix")))
        sums = (inside.groupBy("d.source", "e.budget", "e.left", F.shiftright("d.h", step).alias("prefix"))
                .agg(F.sum("size").alias("words"), F.count("*").alias("docs")))
        run = Window.partitionBy("source", "budget").orderBy("prefix")
        sums = sums.withColumn("until", F.sum("words").over(run))
        edge = stored(sums.filter((F.col("until") > F.col("left")) & (F.col("until") - F.col("words") <= F.col("left")))
                      .withColumn("left", F.col("left") - F.col("until") + F.col("words")))
        shift = step
        if not shift or (edge.agg(F.max("docs")).first()[0] or 1) == 1:
            break
    upper = (F.col("words") - F.col("left") < F.col("left")).cast("long")
    return edge.select("source", "budget", F.shiftleft(F.col("prefix") + upper, shift).alias("threshold"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
        most_copies: float = 2.0) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size (words), source_size, target and copies. A source whose
    target exceeds its size gives every document once (or more) and the rest by
    threshold. Null and empty texts have size 0; a null source is a source of its
    own; rows with the same id and source share their fate, also those without an id; an empty
    table gives no rows; further columns play no part.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS).alias("h")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = stored(targets.withColumn("whole", whole)
                     .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    limits = hash_thresholds(sized, targets.filter("budget > 0"))
    plan = stored(targets.alias("t").join(limits.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
                  .select("t.source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")))
    return (sized.alias("d").join(small_side(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "d.source", "size", "source_size", "target",
                    (F.col("whole") + (F.col("h") < F.col("threshold")).cast("long")).alias("copies")))


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    return mix(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
