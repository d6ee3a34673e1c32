"""Text quality from a sparse ensemble of rules over text statistics.

Shallow trees, grown on labelled documents, suggest conditions that tell good texts from
junk: each way from a root to a node is a rule. A logistic model with a lasso penalty
gives every rule a weight, most of them 0. What remains is compiled into one Spark
column expression, so scoring a corpus needs neither Python nor a model on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import WORD, documents, stored, written


@dataclass(frozen=True)
class Settings:
    """``examples``: labelled rows learned from, at most so many, those with the smallest
    hashes of their id. ``trees`` of ``depth`` suggest rules; ``penalty`` is that of the lasso."""

    examples: int = 50_000
    trees: int = 24
    depth: int = 3
    penalty: float = 5e-4
    seed: int = 11


#: How often these occur per word.
PER_WORD = {
    "symbol_runs": r"[^\p{L}\p{N}\s.,;:!?'()-]+",
    "capital_runs": r"\p{Lu}{2,}",
    "mark_runs": r"[!?.,]{2,}",
    "numbers": r"[0-9]+",
    "sentence_ends": r"[.!?](?=\s|$)",
    "line_breaks": r"\n",
    "same_word_again": r"(?<!\S)(\S+)(?=\s+\1(?!\S))",
}


def statistics(text: Column) -> dict[str, Column]:
    """Numbers about a text that the rules look at; null is like an empty text, whose numbers are all 0."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"))
    n = F.greatest(F.size(words), F.lit(1))
    lines = F.split(text, "\n")
    return {"words": F.size(words), "word_length": F.length(text) / n, "different_words": F.size(F.array_distinct(words)) / F.sqrt(n),
            "different_lines": F.size(F.array_distinct(lines)) / F.size(lines)} | {
                name: F.regexp_count(text, F.lit(pattern)) / n for name, pattern in PER_WORD.items()}


#: A statistic lies above the first and at most at the second number.
Condition = tuple[str, float, float]


@dataclass(frozen=True)
class Rules:
    """Rules that hold where all their conditions do, what each adds to the log odds of a good text, and the log odds without any."""

    rules: list[tuple[Condition, ...]]
    weights: list[float]
    base: float

    def score(self) -> Column:
        """Probability of a good text, from columns named like the statistics."""
        odds = F.lit(self.base)
        for rule, weight in zip(self.rules, self.weights):
            odds = odds + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    def describe(self) -> list[str]:
        """The rules in words, the weightiest first."""
        told = lambda name, low, high: (f"{low:.4g} < " if low > -math.inf else "") + name + (f" <= {high:.4g}" if high < math.inf else "")
        order = sorted(zip(self.rules, self.weights), key=lambda r: -abs(r[1]))
        return [f"{weight:+.3f} if " + " and ".join(told(*c) for c in rule) for rule, weight in order]


def holds(rule: tuple[Condition, ...]) -> Column:
    every = F.lit(True)
    for name, low, high in rule:
        if low > -math.inf:
            every = every & (F.col(name) > low)
        if high < math.inf:
            every = every & (F.col(name) <= high)
    return every


def tree_paths(forest, names: list[str]) -> list[tuple[Condition, ...]]:
    """The different ways from a root to any other node of a ``forest``, as rules."""
    found = set()

    def walk(node, box: dict[str, tuple[float, float]]) -> None:
        if box:
            found.add(tuple(sorted((name, *limits) for name, limits in box.items())))
        if node.subtreeDepth():
            name, at = names[node.split().featureIndex()], node.split().threshold()
            low, high = box.get(name, (-math.inf, math.inf))
            walk(node.leftChild(), box | {name: (low, min(high, at))})
            walk(node.rightChild(), box | {name: (max(low, at), high)})

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), {})
    return sorted(found)


def train(examples: DataFrame, settings: Settings = Settings()) -> Rules:
    """Learn rules from ``examples`` (doc_id, quality, statistics). Rows with another quality than 0
    or 1 don't count; without examples of both, every text scores the share of good ones."""
    names = [c for c in examples.columns if c not in ("doc_id", "quality")]
    usable = examples.filter(F.col("quality").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(settings.examples)
    rows = stored(usable.select(F.col("quality").cast("double").alias("label"), *names))
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not good or good == n:
        share = ((good or 0) + 0.5) / (n + 1)
        return Rules([], [], math.log(share / (1 - share)))
    forest = RandomForestClassifier(numTrees=settings.trees, maxDepth=settings.depth, minInstancesPerNode=5, featureSubsetStrategy="onethird",
                                    subsamplingRate=0.7, seed=settings.seed)
    table = rows.select("label", array_to_vector(F.array(*[F.col(c).cast("double") for c in names])).alias("features"))
    rules = tree_paths(forest.fit(table), names)
    if not rules:
        return Rules([], [], math.log(good / (n - good)))
    met = stored(rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features")))
    lasso = LogisticRegression(regParam=settings.penalty, elasticNetParam=1.0, standardization=False, maxIter=100).fit(met)
    kept = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w]
    return Rules([r for r, _ in kept], [w for _, w in kept], float(lasso.intercept))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for tests: one in four, by its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The quality of every row of ``docs`` (doc_id, text): doc_id, held_out and score, 0 to 1.

    ``labels`` (doc_id, quality) teach it, but for those held out. Null and empty texts have
    statistics of their own and score like other texts; repeated rows score alike, and teach as often as they
    occur; texts without an id are scored too; an empty table gives no rows. Further columns play no part.
    """
    numbers = written(docs.select("doc_id", *[c.cast("double").alias(name) for name, c in statistics(F.col("text")).items()]))
    known = labels.select("doc_id", "quality").filter(~held_out(F.col("doc_id")))
    model = train(numbers.join(known, "doc_id"), settings)
    return numbers.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), model.score().alias("score"))


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the corpus; good ones reach 0.7."""
    scored = quality_scores(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
