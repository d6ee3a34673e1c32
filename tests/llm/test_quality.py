"""The rule ensemble on texts made up for the tests: rules against plain Python, and accuracy on texts it has not seen."""

import math
import random

import pytest
from pyspark.sql import functions as F

from strata.llm import quality

SCHEMA = "doc_id long, text string, score string"


def made_up(n=600):
    """Plain sentences, and junk: one word again and again, or symbols in between."""
    r = random.Random(4)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(r.choices("abcdefgé", k=r.randint(2, 9))) for _ in range(r.randint(20, 90))]
        junk = i % 4 == 0
        if junk:
            words = [w + "%%%" for w in words] if i % 8 else words[:1] * len(words)
        docs.append((i, " ".join(words) + ".", "other"))
        labels.append((i, 0 if junk else 1))
    return docs, labels


@pytest.fixture(scope="module")
def tables(spark):
    docs, labels = made_up()
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([*labels, (3, None), (5, 7), (None, 0)], "doc_id long, quality int")


def test_held_out_accuracy(tables):
    docs, labels = tables
    scores = {r.doc_id: r for r in quality.quality_scores(docs, labels).collect()}
    truth = dict(made_up()[1])
    unseen = [d for d, r in scores.items() if r.held_out]
    assert len(scores) == len(truth) and len(unseen) > 100
    assert sum((scores[d].score >= 0.7) == truth[d] for d in unseen) >= 0.97 * len(unseen)


def test_rules_hold_as_described(tables):
    docs, labels = tables
    numbers = docs.select("doc_id", *[c.cast("double").alias(n) for n, c in quality.statistics(F.col("text")).items()])
    model = quality.train(numbers.join(labels, "doc_id"))
    assert 0 < len(model.rules) == len(model.describe())
    for row in numbers.select("*", model.score().alias("score")).limit(50).collect():
        odds = model.base + sum(w for rule, w in zip(model.rules, model.weights) if all(low < row[name] <= high for name, low, high in rule))
        assert row.score == pytest.approx(1 / (1 + math.exp(-odds)))


def test_odd_texts(spark, tables):
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, " \n\t", "x"), (3, "word " * 200_000, "x"), (4, "w" * 500_000, "x")], SCHEMA)
    docs, labels = tables
    got = quality.quality_scores(docs.filter("doc_id > 9").unionByName(odd), labels).filter("doc_id is null or doc_id < 9").collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1
    assert quality.quality_scores(odd.limit(0), labels).count() == 0


def test_without_both_labels(spark, tables):
    docs = tables[0].limit(5)
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.quality_scores(docs, nothing).collect()} == {0.5}
