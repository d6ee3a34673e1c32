"""Benchmark passages in training text, found through a positional inverted index.

The index is a table of segments. Each covers some documents, laid end to end, and
lists for every term the positions where it stands. To find a phrase, the postings of
its rarest term give candidates; each further term, rarest first, must have a posting
at its own offset. Phrases are looked up many at once, by binary search in the lists.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import TEXT_ROWS, documents, rows_at_once, written
from strata.llm.words import ALNUM, ranges, slices, split_words
from strata.session import checkpoint_dir, ship_package

SEGMENT_SCHEMA = "segment string, doc_ids array<long>, starts array<long>, terms array<string>, counts array<int>, positions binary"
MATCH = "array<struct<item_id:string,start:long,end:long,exact:boolean>>"
#: Phrases looked up in one pass over the index.
BLOCK_PHRASES = 200_000
#: Segments are large rows. Parquet would gather a hundred before it first looks at their size, and
#: its reader takes up to 4096 rows of a row group at once; so row groups end after a few.
FEW_ROWS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.row.count.limit": 4}
#: Segments that a task takes at once.
SEGMENT_ROWS = 2


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of ``docs`` (doc_id, text) to ``path`` and return it.

    A segment holds up to 4 MB of text, or one longer document. ``starts`` has each
    document's first position and, last, the number of words. ``positions`` holds the
    terms' ascending positions, one term after the other, as little-endian int32.
    """
    ship_package(docs.sparkSession)

    def segment(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, starts = split_words(batch["text"], ALNUM, lower=True)
        coded = words.dictionary_encode()
        del words
        codes = coded.indices.to_numpy()
        counts = np.bincount(codes, minlength=len(coded.dictionary)).astype(np.int32)
        lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (batch["doc_id"], pa.array(starts), coded.dictionary.cast(pa.string()), pa.array(counts))]
        order = np.argsort(codes, kind="stable").astype("<i4")
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), *lists, pa.array([order.tobytes()], pa.binary())],
                                          ["segment", "doc_ids", "starts", "terms", "counts", "positions"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # nothing of one segment but its row is held while the next is made
        yield from map(segment, slices(batches, most_bytes=4 << 20))

    with rows_at_once(docs.sparkSession, TEXT_ROWS):
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, SEGMENT_SCHEMA).write.options(**FEW_ROWS).parquet(path)
    return docs.sparkSession.read.parquet(path)


def phrases(items: Iterator[tuple[object, str | None]], length: int) -> Iterator[tuple[list[str], np.ndarray, list[str]]]:
    """Blocks of phrases: (terms, matrix of term numbers, item ids). Each ``length`` neighbouring
    words of an item are one; an item of fewer words is one phrase, filled up with -1."""
    terms: dict[str, int] = {}
    rows, ids = [], []
    for item_id, text in items:
        words = split_words(pa.array([text], pa.string()), ALNUM, lower=True)[0].to_pylist()
        codes = [terms.setdefault(w, len(terms)) for w in words]
        found = {tuple(codes[i:i + length]) for i in range(max(1, len(codes) - length + 1))} if codes else set()
        rows += [p + (-1,) * (length - len(p)) for p in found]
        ids += [str(item_id)] * len(found)
        if len(rows) >= BLOCK_PHRASES:
            yield list(terms), np.array(rows), ids
            terms, rows, ids = {}, [], []
    if rows:
        yield list(terms), np.array(rows), ids


def find_in_segment(segment: dict, terms: pa.Array, frequency: np.ndarray, block: np.ndarray, slack: int) -> pd.DataFrame:
    """Where phrases of ``block`` stand in one segment: phrase, start, exact.

    Exact: each term at its offset. Near: each within ``slack`` words of its place as
    seen from the phrase's rarest term, and all in one document.
    """
    here = pc.index_in(terms, segment["terms"]).fill_null(-1).to_numpy().astype(np.int64)
    used = block >= 0
    local = np.where(used, here[block], -1)
    phrase = np.flatnonzero((local >= 0).sum(1) == used.sum(1))
    nothing = pd.DataFrame({"phrase": [], "start": [], "exact": []}).astype({"phrase": int, "start": int, "exact": bool})
    if not len(phrase):
        return nothing
    counts, starts = segment["counts"].astype(np.int64), segment["starts"]
    width = np.int64(starts[-1] + 2 * slack + 2)
    listed = np.repeat(np.arange(len(counts)) * width, counts) + segment["positions"] + slack
    local, used = local[phrase], used[phrase]
    rarity = np.argsort(np.where(used, frequency[block[phrase]], np.iinfo(np.int64).max), axis=1, kind="stable")
    first, found = np.cumsum(counts) - counts, []
    rarest = local[np.arange(len(phrase)), rarity[:, 0]]
    # groups of phrases with a bounded number of candidates
    group = np.cumsum(counts[rarest]) // 4_000_000
    for g in np.unique(group):
        rows = np.flatnonzero(group == g)
        n = counts[rarest[rows]]
        row = np.repeat(rows, n)
        anchor = segment["positions"][ranges(first[rarest[rows]], n)].astype(np.int64)
        start = anchor - rarity[row, 0]
        exact = np.ones(len(row), bool)
        doc = np.searchsorted(starts, anchor, "right")
        low, high = starts[doc - 1], starts[doc]
        for k in range(1, block.shape[1]):
            column = rarity[row, k]
            wanted = used[row, column]
            base = local[row, column] * width + slack
            place = start + column
            at = np.minimum(np.searchsorted(listed, base + np.maximum(place - slack, low)), len(listed) - 1)
            near = (listed[at] <= base + np.minimum(place + slack, high - 1)) & (place + slack >= low)
            hit = near if not slack else listed[np.minimum(np.searchsorted(listed, base + place), len(listed) - 1)] == base + place
            exact &= hit | ~wanted
            keep = near | ~wanted
            row, start, exact, low, high = row[keep], start[keep], exact[keep], low[keep], high[keep]
            if not len(row):
                break
        exact &= (start >= low) & (start + used[row].sum(1) <= high)
        keep = exact if not slack else np.ones(len(row), bool)
        found.append(pd.DataFrame({"phrase": phrase[row[keep]], "start": start[keep], "exact": exact[keep]}))
    return pd.concat([nothing, *found])


def search(index: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """Every document of ``index`` with its number of words and its matches.

    ``items`` (item_id, text) are the query set, taken in blocks of BLOCK_PHRASES
    phrases, so what is sent to executors has a bound. Returns doc_id, n_words and
    ``matches``: item_id, start and end (words, end exclusive) and exact. Overlapping
    phrases of one item are one match. With ``slack``, near matches are listed too.
    """
    spark = index.sparkSession
    texts = ((r.item_id, r.text) for r in items.select("item_id", "text").toLocalIterator())
    parts = []
    for terms, block, ids in phrases(texts, length):
        wanted = pa.array(terms)

        def count(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(wanted), np.int64)
            for batch in batches:
                for known, counts in zip(batch["terms"], batch["counts"]):
                    at = pc.index_in(wanted, known.values).fill_null(-1).to_numpy()
                    total += np.where(at >= 0, counts.values.to_numpy()[at] if len(counts.values) else 0, 0)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

        frequency = np.zeros(len(terms), np.int64)
        with rows_at_once(spark, SEGMENT_ROWS):
            counted = index.select("terms", "counts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
        for term, n in counted:
            frequency[term] = n
        sent = spark.sparkContext.broadcast((wanted, frequency, block, np.array(ids, object)))

        def find(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            wanted, frequency, block, ids = sent.value
            size = (block >= 0).sum(1)
            for batch in batches:
                for i in range(batch.num_rows):
                    segment = {k: batch[k][i].values for k in ("terms", "counts", "starts", "doc_ids")}
                    segment |= {k: segment[k].to_numpy() for k in ("counts", "starts")}
                    segment["positions"] = np.frombuffer(batch["positions"][i].as_py(), "<i4")
                    found = _matches(segment, find_in_segment(segment, wanted, frequency, block, slack), size, ids)
                    place = pa.array(np.arange(found.num_rows))
                    yield found.append_column("segment", pa.repeat(batch["segment"][i], found.num_rows)).append_column("place", place)

        with rows_at_once(spark, SEGMENT_ROWS):
            parts.append(written(index.mapInArrow(find, f"doc_id long, n_words long, matches {MATCH}, segment string, place long")))
        sent.destroy()
    if not parts:
        one = index.select(F.explode(F.arrays_zip("doc_ids", "starts", F.slice("starts", 2, F.size("doc_ids")).alias("ends"))).alias("d"))
        return one.filter("d.doc_ids is not null").select(
            F.col("d.doc_ids").alias("doc_id"), (F.col("d.ends") - F.col("d.starts")).alias("n_words"), F.array().cast(MATCH).alias("matches"))
    if len(parts) == 1:
        return parts[0].drop("segment", "place")
    # a row is known by its place in the index: equal rows stay apart
    return (reduce(DataFrame.unionByName, parts).groupBy("segment", "place", "doc_id", "n_words")
            .agg(F.flatten(F.collect_list("matches")).alias("matches")).drop("segment", "place"))


def _matches(segment: dict, found: pd.DataFrame, size: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One row for each document of a segment; overlapping or touching phrases of an item are joined."""
    starts = segment["starts"]
    found["item"], found["end"] = ids[found["phrase"]], found["start"] + size[found["phrase"]]
    found["doc"] = np.searchsorted(starts, np.maximum(found["start"], 0), "right") - 1
    found = found.sort_values(["doc", "item", "exact", "start", "end"])
    same = found[["doc", "item", "exact"]].eq(found[["doc", "item", "exact"]].shift()).all(axis=1)
    new = ~same | (found["start"] > found["end"].shift())
    joined = found.groupby(new.cumsum()).agg({"doc": "first", "item": "first", "exact": "first", "start": "min", "end": "max"})
    doc = joined["doc"].to_numpy(np.int64)
    offsets = np.searchsorted(doc, np.arange(len(segment["doc_ids"]) + 1)).astype(np.int32)
    parts = [pa.array(joined["item"], pa.string()), pa.array(joined["start"].to_numpy(np.int64) - starts[doc]),
             pa.array(joined["end"].to_numpy(np.int64) - starts[doc]), pa.array(joined["exact"].to_numpy(bool))]
    matches = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(parts, ["item_id", "start", "end", "exact"]))
    return pa.RecordBatch.from_arrays([segment["doc_ids"], pa.array(np.diff(starts)), matches], ["doc_id", "n_words", "matches"])


def leaks(docs: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """Words of each document of ``docs`` (doc_id, text) that stand in a passage of ``items`` (item_id, text).

    Returns doc_id, n_words, n_hit, items, the sorted ids of the items found, and near_items, those
    found only with words up to ``slack`` places off (never counted as hit). Null
    and empty texts have no words; repeated rows are repeated in the result; without
    items nothing is hit; further columns of either table play no part.
    """
    index = build_index(docs, f"{checkpoint_dir(docs.sparkSession)}/phrases-{uuid.uuid4().hex}")
    spans = F.array_sort(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["until"], s["end"]).alias("until"),
        (a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(a["until"], s["start"]))).alias("n")))["n"]
    exact = F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: m["item_id"])
    near = F.transform(F.filter("matches", lambda m: ~m["exact"]), lambda m: m["item_id"])
    return search(index, items, length, slack).select(
        "doc_id", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct(exact)).alias("items"),
        F.array_sort(F.array_except(near, exact)).alias("near_items"))


def corpus_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in the corpus, per document, and items that are there but for a word put in or left out."""
    found = leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), slack=1)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_items")
