"""Phrases whose words stand together more often than apart, by set-oriented mining (SETM).

The corpus becomes a stored relation of occurrences: which phrase starts at which
position, sorted by piece and position. Merging it with itself at adjacent positions gives
the phrases that are one word longer. They are grouped and counted over the whole corpus,
and a semi-join with the frequent groups leaves the relation for the next length.

The relation is kept in blocks of a few megabytes of text. Every block counts its own
phrases before anything is shuffled, so a phrase makes at most one row in each block.
A frequent phrase is known by its first place in a block, which no other phrase can have;
so counts are exact, without hashes of texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import documents, written
from strata.llm.words import NOT_SPACE, slices, split_words
from strata.session import ship_package

#: What ends a piece. No phrase goes beyond it.
ENDS = r"[.,;:!?\n-\r]+"
#: An id is made of the task that cut a block, the block's number there (these two are the
#: block's id) and, in the lowest bits, the phrase's number in the block.
BLOCK_BITS, PHRASE_BITS = 14, 28


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(numbers.tobytes())


def _unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data.as_py()), kind)


def word_relation(docs: DataFrame) -> DataFrame:
    """Blocks of ``docs`` (lang, text): rows (block, codes), the number of the word at each
    position, -1 where a piece ends; and rows (id, lang, word, n), how often a block has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = itertools.count(TaskContext.get().partitionId() << BLOCK_BITS)
        for batch, block in zip(slices(batches), numbers):
            texts = pc.fill_null(batch["text"], "").cast(pa.large_string())
            texts = pc.binary_join_element_wise(pc.replace_substring_regex(texts, ENDS, " . "), pa.scalar(".", pa.large_string()), pa.scalar(" ", pa.large_string()))
            words, starts = split_words(texts, NOT_SPACE, lower=True)
            coded, lang = words.dictionary_encode(), batch["lang"].dictionary_encode()
            end = pc.index(coded.dictionary, pa.scalar(".", coded.dictionary.type)).as_py()
            key = np.repeat(lang.indices.to_numpy().astype(np.int64), np.diff(starts)) * len(coded.dictionary) + coded.indices.to_numpy()
            inside = coded.indices.to_numpy() != end
            found, code, n = np.unique(key[inside], return_inverse=True, return_counts=True)
            codes = np.full(len(key), -1, np.int32)
            codes[inside] = code
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([_packed(codes)], pa.binary()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), pa.nulls(1, pa.string()),
                 pa.nulls(1, pa.int64())], ["block", "codes", "id", "lang", "word", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(found), pa.int64()), pa.nulls(len(found), pa.binary()), pa.array((block << PHRASE_BITS) + np.arange(len(found))),
                 lang.dictionary.take(pa.array(found // len(coded.dictionary))).cast(pa.string()),
                 coded.dictionary.take(pa.array(found % len(coded.dictionary))).cast(pa.string()), pa.array(n)],
                ["block", "codes", "id", "lang", "word", "n"])

    return docs.mapInArrow(run, "block long, codes binary, id long, lang string, word string, n long")


def frequent(counted: DataFrame, by: list[str], least: int) -> DataFrame:
    """Those of a block's phrases (id, n, ``by``) that all blocks together have ``least`` times:
    with ``phrase``, the same id in every block, and ``total``."""
    same = Window.partitionBy(*by)
    return written(counted.select("id", *by, F.min("id").over(same).alias("phrase"), F.sum("n").over(same).alias("total"))
                   .filter(F.col("total") >= least))


def _neighbours(codes: np.ndarray, ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a phrase starts with another one at the next position, and a number for both."""
    at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    return at, codes[at].astype(np.int64) * ids + codes[at + 1]


def longer_phrases(relation: DataFrame) -> DataFrame:
    """What phrases of a ``relation`` (block, codes, ids) at adjacent positions make together:
    (id, left, right, n) for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes, ids in zip(batch["block"].to_pylist(), batch["codes"], batch["ids"]):
                ids = _unpacked(ids, np.int64)
                found, n = np.unique(_neighbours(_unpacked(codes, np.int32), len(ids))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((block << PHRASE_BITS) + np.arange(len(found))), *(pa.array(ids[x]) for x in (found // max(1, len(ids)), found % max(1, len(ids)))),
                     pa.array(n)], ["id", "left", "right", "n"])

    return relation.mapInArrow(run, "id long, left long, right long, n long")


def semi_join(relation: DataFrame, kept: DataFrame, words: bool) -> DataFrame:
    """The occurrences of frequent phrases: ``relation`` with codes for the phrases in ``kept``
    (id, phrase) and their ``ids``. ``words``: the relation is that of single words."""

    def run(blocks: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        number, phrase = (found[name].to_numpy() for name in ("number", "phrase"))
        for block, codes, ids in zip(blocks["block"].to_pylist(), blocks["codes"], blocks["ids"]):
            old = _unpacked(codes, np.int32)
            if words:
                at, code = np.flatnonzero(old >= 0), old[old >= 0]
            else:
                at, code = _neighbours(old, len(_unpacked(ids, np.int64)))
                code = np.unique(code, return_inverse=True)[1]
            new = np.full(code.max(initial=-1) + 1, -1, np.int32)
            new[number] = np.arange(len(number))
            codes = np.full(len(old), -1, np.int32)
            codes[at] = new[code]
            out.append((block, _packed(codes), _packed(phrase.astype(np.int64))))
        return pa.table([pa.array(x, k) for x, k in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary()))] if out else
                        [pa.array([], k) for k in (pa.int64(), pa.binary(), pa.binary())], ["block", "codes", "ids"])

    found = kept.select(F.shiftright("id", PHRASE_BITS).alias("block"), F.col("id").bitwiseAND(F.lit((1 << PHRASE_BITS) - 1)).alias("number"), "phrase")
    return written(relation.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(run, "block long, codes binary, ids binary"))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times in a language's ``docs``
    (lang, text), and the number ``n`` of all words of each ``lang``.

    A phrase has its id (``phrase``, unique among those of its length), ``lang``, ``words``, ``total``, the ids of its ``left`` and
    ``right`` part without the last and the first word, and how often its first 1, 2, ... words
    (``firsts``) and its last 1, 2, ... words (``lasts``) occur, itself included.
    """
    ship_package(docs.sparkSession)
    blocks = written(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").transform(word_relation))
    counted = blocks.filter("id is not null").select("id", "lang", "word", "n")
    kept = frequent(counted, ["lang", "word"], least)
    total = F.array("total")
    level = kept.filter("id = phrase").select("phrase", "lang", F.array("word").alias("words"), "total", F.lit(None).cast("long").alias("left"),
                                              F.lit(None).cast("long").alias("right"), total.alias("firsts"), total.alias("lasts"))
    phrases, relation = level, blocks.filter("block is not null").select("block", "codes", F.lit(None).cast("binary").alias("ids"))
    for length in range(2, longest + 1):
        relation = semi_join(relation, kept, words=length == 2)
        kept = frequent(longer_phrases(relation), ["left", "right"], least)
        left = level.select(F.col("phrase").alias("left"), "lang", F.col("words").alias("begin"), "firsts")
        right = level.select(F.col("phrase").alias("right"), F.element_at("words", -1).alias("last"), "lasts")
        level = written(kept.filter("id = phrase").drop("id").join(left, "left").join(right, "right")
                        .select("phrase", "lang", F.concat("begin", F.array("last")).alias("words"), "total", "left", "right",
                                F.concat("firsts", total).alias("firsts"), F.concat("lasts", total).alias("lasts")))
        phrases = phrases.unionByName(level)
    return phrases, counted.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language of ``docs`` (lang, text).

    Texts are lower-cased in ASCII. A phrase counts all its occurrences that no punctuation
    or line break interrupts, overlaps included, and needs ``least`` of them. It is cut into two parts
    at the place where floor(2,000,000 * a / (l + r)) is least, a, l and r being the counts of
    phrase and parts; the earliest such place counts. That is its score, and together the score,
    ``a`` and the phrase decide its rank. Phrases that stand inside a longer one in 80% of cases or
    more are left out. Null languages are ``und``; null and empty texts have no words; repeated
    rows count each time; further columns play no part; an empty table gives no rows.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    phrases, words = frequent_phrases(docs, longest, least)
    a = F.col("total")
    several = phrases.filter("left is not null").withColumn("size", F.size("words"))
    # a phrase inside one two words longer is at least as often inside the one between them
    around = (several.select(F.explode(F.array("left", "right")).alias("phrase"), (F.col("size") - 1).alias("size"), "total")
              .groupBy("phrase", "size").agg(F.max("total").alias("around")))
    wide = lambda c: c.cast("decimal(19,0)")
    free = several.join(around, ["phrase", "size"], "left").filter(F.col("around").isNull() | (wide(F.col("around")) * 100 < wide(a) * 80))
    size = F.col("size")

    def cut(k):
        l, r = F.get("firsts", k - 1), F.get("lasts", size - k - 1)
        above, below = wide(a) * F.lit(2_000_000).cast("decimal(7,0)"), wide(l) + wide(r)
        return F.struct(((above - above % below) / below).cast("long").alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    cuts = F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut))
    scored = free.select("lang", F.array_join("words", " ").alias("phrase"), a.alias("a"), cuts.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    return collocations(documents(spark, data_dir))
