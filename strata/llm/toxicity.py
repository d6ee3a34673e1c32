"""Toxicity by the nearest labelled examples, with exact TF-IDF cosine.

Terms are words and, for longer words, their first four and six letters, which also
catches inflected abuse. Every term of the examples counts, and the more the better it
tells the labels apart. The examples form an inverted index in blocks; each block keeps
the largest weight of each of its terms. These give an upper bound for a text's similarity
with a block, and blocks that can't hold one of its nearest examples are never looked
into. Terms that many examples have are kept apart as a plain matrix, which is faster for
them than long lists. Nearer examples weigh more in the vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, release_memory, stored
from strata.llm.words import ALNUM, ranges, slices, split_words
from strata.session import ship_package

#: Lengths of the stems that a longer word also counts for.
STEMS = (4, 6)
BLOCK = 64
#: A term that more than one in so many examples has is kept in the matrix.
COMMON = 16
#: Entries of the index that are looked at in one go.
PIECE = 500_000


@dataclass(frozen=True)
class Settings:
    """``examples``: labelled rows learned from, at most so many for each label, those with
    the smallest hashes of their id. ``neighbours``: examples that vote."""

    examples: int = 3000
    neighbours: int = 15


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for tests: one in five, by its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _terms(texts: pa.Array) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """Distinct words of ``texts``, and their stems of each length (null for shorter words);
    then for each word in order its number among them, and its text."""
    words, starts = split_words(texts, ALNUM, lower=True)
    coded = words.dictionary_encode()
    known = coded.dictionary
    star, nothing = (pa.scalar(x, known.type) for x in ("*", ""))
    stems = [pc.if_else(pc.greater(pc.utf8_length(known), n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(known, 0, n), star, nothing),
                        pa.scalar(None, known.type)) for n in STEMS]
    return [known, *stems], coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(starts))


@dataclass(frozen=True)
class Rows:
    """Sparse rows, one after the other: where each starts (one more entry: the end), its terms and their values."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def numbers(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self), dtype=np.int32), np.diff(self.starts))

    def take(self, order: np.ndarray) -> Rows:
        size = np.diff(self.starts)[order]
        at = ranges(self.starts[:-1][order], size)
        return Rows(np.append(0, np.cumsum(size)), self.terms[at], self.values[at])


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> Rows:
    """How often each text has each term of ``vocabulary`` that it has."""
    kinds, code, text = _terms(texts)
    width, found = max(1, len(vocabulary)), []
    for names in kinds:
        at = pc.index_in(names, vocabulary.cast(names.type), skip_nulls=True).fill_null(-1).to_numpy().astype(np.int64)[code]
        found.append(text[at >= 0] * width + at[at >= 0])
    cell, n = np.unique(np.concatenate(found), return_counts=True)
    return Rows(np.searchsorted(cell, np.arange(len(texts) + 1) * width), cell % width, n)


def unit_rows(counts: Rows, weight: np.ndarray) -> Rows:
    """Term counts as weighted vectors of length 1; terms without weight are left out."""
    some = weight[counts.terms] > 0
    row, terms = counts.numbers()[some], counts.terms[some]
    x = (1 + np.log(counts.values[some].astype(np.float32))) * weight.astype(np.float32)[terms]
    length = np.sqrt(np.bincount(row, x * x, len(counts)))
    return Rows(np.searchsorted(row, np.arange(len(counts) + 1)), terms, (x / length[row]).astype(np.float32))


def tell_apart(examples: DataFrame) -> tuple[pa.Array, np.ndarray] | None:
    """All terms of ``examples`` (text, toxic), and how well each tells the labels apart; None unless both labels occur.

    That is the squared logarithm of the ratio between a term's shares of the toxic and of
    the clean examples. One further example, split between the labels like the others, draws
    the ratio of rare terms towards 1. It doesn't grow with the number of examples."""

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kinds, code, text = _terms(batch["text"])
            for toxic in (0, 1):
                of = (batch["toxic"].to_numpy() == toxic)[text]
                for names in kinds:
                    names = names.dictionary_encode()
                    number = names.indices.fill_null(-1).to_numpy().astype(np.int64)[code]
                    some = of & (number >= 0)
                    once = np.unique(number[some] * len(batch["text"]) + text[some]) // max(1, len(batch["text"]))
                    n = np.bincount(once, minlength=len(names.dictionary))
                    yield pa.RecordBatch.from_arrays([names.dictionary.filter(pa.array(n > 0)).cast(pa.string()), pa.array(n[n > 0] * toxic),
                                                      pa.array(n[n > 0] * (1 - toxic))], ["term", "toxic", "clean"])

    total = examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not total[0] or not total[1]:
        return None
    found = (examples.select("text", F.col("toxic").cast("long")).mapInArrow(presence, "term string, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow().sort_by("term"))
    toxic, clean = (found[name].to_numpy() / n + 1 / sum(total) for name, n in zip(("toxic", "clean"), total))
    return found["term"].combine_chunks(), np.log(toxic / clean) ** 2


@dataclass
class Model:
    """Labelled examples as unit vectors, in an inverted index of blocks with their largest weights."""

    vocabulary: pa.Array
    weight: np.ndarray
    vectors: Rows
    labels: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    neighbours: int
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        # examples with the same main term side by side: tight bounds
        row, size = self.vectors.numbers(), np.diff(self.vectors.starts)
        main = np.full(len(self.ids), len(self.weight))
        main[size > 0] = self.vectors.terms[np.lexsort((-self.vectors.values, row))[self.vectors.starts[:-1][size > 0]]]
        order = np.lexsort((self.ids, main))
        self.vectors = self.vectors.take(order)
        self.labels, self.weights, self.ids = (x[order] for x in (self.labels, self.weights, self.ids))
        blank = np.diff(self.vectors.starts) == 0
        share = (self.weights * self.labels)[blank].sum() + 1e-3, self.weights[blank].sum() + 1.0
        self.blank = share[0] / share[1]
        example = self.vectors.numbers()
        common = np.bincount(self.vectors.terms, minlength=len(self.weight)) * COMMON > len(self.ids)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.matrix = np.zeros((int(common.sum()), -(-len(self.ids) // BLOCK) * BLOCK), np.float32)
        listed = ~common[self.vectors.terms]
        self.matrix[self.column[self.vectors.terms[~listed]], example[~listed]] = self.vectors.values[~listed]
        # postings by term and example; an entry stands for a term's postings in one block
        order = np.flatnonzero(listed)
        order = order[np.lexsort((example[order], self.vectors.terms[order]))]
        term, example, self.posting = self.vectors.terms[order], example[order], self.vectors.values[order]
        self.place = (example % BLOCK).astype(np.int8)
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (example[1:] // BLOCK != example[:-1] // BLOCK)
        first = np.flatnonzero(new)
        self.postings_at = np.append(first, len(term)).astype(np.int32)
        self.block = (example[first] // BLOCK).astype(np.int32)
        self.largest = np.maximum.reduceat(self.posting, first) if len(first) else self.posting
        self.entries_at = np.searchsorted(term[first], np.arange(len(self.weight) + 1))

    def __getstate__(self) -> dict:
        """What tasks need for scoring: all but the vectors that the index was made from."""
        return {name: value for name, value in vars(self).items() if name != "vectors"}

    def nearest(self, x: Rows, skip: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Similarity and number of each row's nearest examples; ties go to the smaller number. ``skip``: an example that a row can't have."""
        best, which = np.zeros((len(x), self.neighbours), np.float64), np.full((len(x), self.neighbours), -1)
        entries = np.append(0, np.cumsum(np.diff(self.entries_at)[x.terms]))[x.starts[1:]] + np.arange(1, len(x) + 1) * self.matrix.shape[1]
        start = 0
        while start < len(x):
            until = max(start + 1, int(np.searchsorted(entries, (entries[start - 1] if start else 0) + PIECE, "right")))
            rows = np.arange(start, until)
            best[rows], which[rows] = self._nearest(x.take(rows), None if skip is None else skip[rows])
            start = until
        return best, which

    def _nearest(self, x: Rows, skip: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        blocks, column = self.matrix.shape[1] // BLOCK, self.column[x.terms]
        common = np.zeros((len(x), len(self.matrix)), np.float32)
        common[x.numbers()[column >= 0], column[column >= 0]] = x.values[column >= 0]
        base = (common @ self.matrix).reshape(-1, BLOCK)
        n = np.diff(self.entries_at)[x.terms]
        entry = ranges(self.entries_at[x.terms], n)
        value = np.repeat(x.values, n)
        cell = np.repeat(x.numbers() * blocks, n) + self.block[entry]
        upper = (np.bincount(cell, value * self.largest[entry], len(base)) + base.max(1)).reshape(len(x), blocks)
        # the most promising blocks first: what they hold rules out most others
        seen = np.zeros(upper.shape, bool)
        np.put_along_axis(seen, np.argsort(-upper, axis=1, kind="stable")[:, :2], True, 1)
        seen &= upper > 0
        best, which = self._best(len(x), *self._similar(seen, base, cell, entry, value), skip)
        rest = ~seen & (upper > 0) & (upper + 1e-5 >= best[:, -1:])
        row, number, near = self._similar(rest, base, cell, entry, value)
        row, number, near = (a[near >= best[row, -1]] for a in (row, number, near))
        had = which >= 0
        return self._best(len(x), np.append(np.nonzero(had)[0], row), np.append(which[had], number), np.append(best[had], near), skip)

    def _similar(self, wanted: np.ndarray, base: np.ndarray, cell: np.ndarray, entry: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, example and similarity of all pairs above 0 in the ``wanted`` blocks of each row; ``base`` is what common terms add."""
        used = wanted.ravel()[cell]
        slot, entry, value = (np.cumsum(wanted) - 1)[cell[used]] * BLOCK, entry[used], value[used]
        n = self.postings_at[entry + 1] - self.postings_at[entry]
        near, total = base[wanted.ravel()].ravel().astype(np.float64), np.cumsum(n)
        borders = np.searchsorted(total, np.arange(0, total[-1] + PIECE if len(n) else 0, PIECE), "right")
        for i, j in zip(borders[:-1], borders[1:]):
            at = ranges(self.postings_at[entry[i:j]], n[i:j])
            near += np.bincount(np.repeat(slot[i:j], n[i:j]) + self.place[at], np.repeat(value[i:j], n[i:j]) * self.posting[at], len(near))
        near = np.round(near, 5)
        some = np.flatnonzero(near > 0)
        row, block = np.nonzero(wanted)
        return row[some // BLOCK], block[some // BLOCK] * BLOCK + some % BLOCK, near[some]

    def _best(self, rows: int, row: np.ndarray, number: np.ndarray, near: np.ndarray, skip: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of the given pairs for each row, filled up with similarity 0 and number -1."""
        if skip is not None:
            row, number, near = (a[number != skip[row]] for a in (row, number, near))
        order = np.lexsort((number, -near, row))
        row, number, near = row[order], number[order], near[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = rank < self.neighbours
        best, which = np.zeros((rows, self.neighbours)), np.full((rows, self.neighbours), -1)
        best[row[kept], rank[kept]], which[row[kept], rank[kept]] = near[kept], number[kept]
        return best, which

    def vote(self, near: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Share of toxic neighbours, by similarity; texts without any are like the examples without terms."""
        w = np.where(which >= 0, self.weights[which] * near / (1.05 - near), 0)
        prior = 1e-3
        return ((w * self.labels[which]).sum(1) + prior * self.blank) / (w.sum(1) + prior)

    def calibrate(self) -> None:
        """Fit a logistic curve from votes to labels; each example votes not for itself."""
        v = self.vote(*self.nearest(self.vectors, np.arange(len(self.ids)))) - 0.5
        beta = np.array([4.0, 0.0])
        design = np.stack([v, np.ones_like(v)], 1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-design @ beta))
            w = self.weights * p * (1 - p)
            beta += np.linalg.solve((design * w[:, None]).T @ design + 1e-2 * np.eye(2), design.T @ (self.weights * (self.labels - p)) - 1e-2 * beta)
        self.slope, self.offset = beta.tolist()

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        near, which = self.nearest(unit_rows(term_counts(texts, self.vocabulary), self.weight))
        return 1 / (1 + np.exp(-self.slope * (self.vote(near, which) - 0.5) - self.offset)), near, which


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model | None:
    """Learn from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text), held-out rows aside.
    Document frequencies are those of all ``docs``. None unless both labels occur."""
    ship_package(docs.sparkSession)
    usable = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    usable = stored(usable)
    sizes = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    pick = [usable.filter(F.col("toxic") == x).orderBy(order, "doc_id").limit(settings.examples) for x in (0, 1)]
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(stored(pick[0].unionByName(pick[1]))), "doc_id"))
    told = tell_apart(examples)
    if told is None:
        return None
    vocabulary, telling = told
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(sent.value), np.int64), 0
        for batch in slices(batches):
            total += np.bincount(term_counts(batch["text"], sent.value).terms, minlength=len(total))
            n += batch.num_rows
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, some)), pa.array(np.append(n, total[some]))], ["term", "n"])

    seen = docs.select("text").mapInArrow(frequency, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(vocabulary) + 1)
    n[seen["term"].to_numpy() + 1] = seen["n"].to_numpy()
    weight = telling * (np.log((1 + n[0]) / (1 + n[1:])) + 1e-6)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = term_counts(batch["text"], sent.value)
            at = pa.array(counts.starts.astype(np.int32))
            lists = [pa.ListArray.from_arrays(at, pa.array(x.astype(np.int32))) for x in (counts.terms, counts.values)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], *lists], ["doc_id", "toxic", "terms", "counts"])

    rows = (examples.select(F.col("doc_id").cast("long"), "toxic", "text")
            .mapInArrow(counted, "doc_id long, toxic int, terms array<int>, counts array<int>").toArrow())
    starts = np.append(0, np.cumsum(pc.list_value_length(rows["terms"]).to_numpy(), dtype=np.int64))
    vectors = unit_rows(Rows(starts, *(pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "counts"))), weight)
    rows = rows.select(["doc_id", "toxic"])
    release_memory()
    label = rows["toxic"].to_numpy().astype(float)
    taken = np.bincount(label.astype(int), minlength=2)
    share = np.array([sizes.get(i, 0) / max(1, taken[i]) for i in (0, 1)])[label.astype(int)]
    model = Model(vocabulary, weight, vectors, label, share, rows["doc_id"].to_numpy(), settings.neighbours)
    model.calibrate()
    sent.destroy()
    release_memory()
    return model


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``evidence``, the nearest
    examples as (doc_id, similarity, toxic).

    Null and empty texts, and texts without any term of the examples, score like the
    examples without terms. Without a model every score is 0. Columns of ``docs`` named score or
    evidence are replaced; all others stay.
    """
    kind = "array<struct<doc_id:long,similarity:double,toxic:int>>"
    kept = docs.drop("score", "evidence")
    if model is None:
        return kept.withColumn("score", F.lit(0.0)).withColumn("evidence", F.array().cast(kind))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=4 << 20):
            value, near, which = sent.value.score(batch["text"])
            some = which >= 0
            at = pa.array(np.append(0, np.cumsum(some.sum(1))).astype(np.int32))
            which = which[some]
            parts = [pa.array(sent.value.ids[which]), pa.array(near[some]), pa.array(sent.value.labels[which].astype(np.int32))]
            evidence = pa.ListArray.from_arrays(at, pa.StructArray.from_arrays(parts, ["doc_id", "similarity", "toxic"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value), evidence], [*batch.schema.names, "score", "evidence"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, score double, evidence {kind}")


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus, learned from the labels that aren't held out."""
    docs = documents(spark, data_dir)
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
