"""Remove passages that an earlier document has too, by compacted token k-mers.

Each run of k words is an edge of a De Bruijn graph. As in genome assembly, edges are
dealt out by their minimizer, the smallest hash of the shorter runs within, so that
neighbouring edges mostly meet in one task. There, repeated edges that follow each other
both here and in the earliest document that has them form one path with coordinates in
both. Paths are then gathered per document and their words leave the text.

A first pass over minimizers alone marks those in more than one document on a bitmap of
fixed size. Only edges with a marked minimizer are dealt out. A crowded bitmap lets more
edges through; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents
from strata.llm.words import NOT_SPACE, STEP, ranges, run_hashes, slices, split_words, word_hashes
from strata.session import ship_package

#: Words of the runs from which minimizers are taken.
SEED_WORDS = 7
BITMAP_BITS = 28

SEED = np.dtype([("seed", "<u8"), ("doc", "<i8")])
EDGE = np.dtype([("edge", "<u8"), ("check", "<u4"), ("at", "<i4"), ("doc", "<i8")])
PATH = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("n", "<i4"), ("source_id", "<i8"), ("source_start", "<i4")])
PATHS = "doc_id long, start int, n int, source_id long, source_start int"


def _edges(batch: pa.RecordBatch, k: int) -> tuple[np.ndarray, ...]:
    """Of each run of ``k`` words: document, place in it, minimizer, and the words' hashes."""
    words, starts = split_words(batch["text"], NOT_SPACE)
    hashes = word_hashes(words)
    count = np.maximum(np.diff(starts) - k + 1, 0)
    start = ranges(starts[:-1], count)
    width = min(SEED_WORDS, k)
    short = run_hashes(hashes, width)
    least = short[: max(0, len(hashes) - k + 1)].copy()
    for i in range(1, k - width + 1):
        np.minimum(least, short[i:i + len(least)], out=least)
    least *= STEP
    least ^= least >> np.uint64(32)
    least *= STEP
    doc = np.repeat(batch["doc_id"].to_numpy(), count)
    return doc, ranges(np.zeros(len(count), np.int64), count), least[start], start, hashes


def _dealt(part: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """``rows`` packed by ``part``."""
    order = np.argsort(part, kind="stable")
    part, first = np.unique(part[order], return_index=True)
    packed = [x.tobytes() for x in np.split(rows[order], first[1:])] if len(part) else []
    return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(packed, pa.binary())], ["part", "rows"])


def shared_seeds(docs: DataFrame, k: int, part_bits: int) -> np.ndarray:
    """The bitmap of minimizers that several documents have."""
    slice_bits = BITMAP_BITS - part_bits

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, _, least, _, _ = _edges(batch, k)
            new = np.ones(len(doc), bool)
            new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
            rows = np.empty(new.sum(), SEED)
            rows["seed"], rows["doc"] = least[new], doc[new]
            rows = rows[np.lexsort((rows["doc"], rows["seed"]))]
            # two documents are enough to show that a seed is shared
            edge = np.append(True, rows["seed"][1:] != rows["seed"][:-1]) if len(rows) else np.zeros(0, bool)
            rows = rows[edge | np.append(edge[1:], True)[:len(edge)]]
            yield _dealt(rows["seed"] >> np.uint64(64 - part_bits), rows)

    def mark(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["rows"].to_pylist()), SEED)
        rows = rows[np.lexsort((rows["doc"], rows["seed"]))]
        shared = rows["seed"][1:][(rows["seed"][1:] == rows["seed"][:-1]) & (rows["doc"][1:] != rows["doc"][:-1])]
        bits = np.zeros(1 << slice_bits, np.uint8)
        bits[(shared >> np.uint64(64 - BITMAP_BITS)) & np.uint64((1 << slice_bits) - 1)] = 1
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    bitmap = np.zeros((1 << part_bits, (1 << slice_bits) // 8), np.uint8)
    found = docs.mapInArrow(seeds, "part int, rows binary").groupBy("part").applyInArrow(mark, "part int, bits binary")
    for part, bits in found.toLocalIterator():
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def repeated_paths(docs: DataFrame, k: int = 13) -> DataFrame:
    """Paths of edges in ``docs`` (doc_id, text) that start in a document with a smaller id too:
    doc_id, start, n (edges), and source_id and source_start, where an earlier document has them.

    A passage that many documents of one batch share is settled there but for the earliest
    of them, so no task gets more than a few entries of it from each batch.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    bitmap = spark.sparkContext.broadcast(shared_seeds(docs, k, min(12, parts.bit_length())))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, at, least, start, hashes = _edges(batch, k)
            bit = least >> np.uint64(64 - BITMAP_BITS)
            marked = np.flatnonzero((bitmap.value[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8))) & 1)
            start = start[marked]
            rows = np.empty(len(marked), EDGE)
            rows["edge"] = run_hashes(hashes, k)[start]
            rows["check"] = run_hashes(hashes ^ (hashes >> np.uint64(17)), k)[start] & np.uint64(0xFFFFFFFF)
            rows["at"], rows["doc"] = at[marked], doc[marked]
            paths, first = _paths(rows)
            yield _both(_dealt(least[marked][first] % np.uint64(parts), rows[first]), paths, parts)

    def compact(table: pa.Table) -> pa.Table:
        paths, _ = _paths(np.frombuffer(b"".join(x for x in table["rows"].to_pylist() if x), EDGE))
        done = np.frombuffer(b"".join(x for x in table["paths"].to_pylist() if x), PATH)
        paths = np.concatenate([paths, done])
        return pa.table({n: pa.array(np.ascontiguousarray(paths[n])) for n in PATH.names})

    return docs.mapInArrow(deal, "part int, rows binary, paths binary").groupBy("part").applyInArrow(compact, PATHS)


def _both(dealt: pa.RecordBatch, paths: np.ndarray, parts: int) -> pa.RecordBatch:
    """Edges still to compare, and paths that are settled already."""
    settled = _dealt(paths["doc_id"] % parts, paths)
    part = settled["part"]
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([dealt["part"], part]), pa.concat_arrays([dealt["rows"], pa.nulls(len(part), pa.binary())]),
        pa.concat_arrays([pa.nulls(len(dealt), pa.binary()), settled["rows"]])], ["part", "rows", "paths"])


def _paths(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compacted paths of the edges in ``rows`` that an earlier document has; and which rows are of the earliest document."""
    order = np.lexsort((rows["at"], rows["doc"], rows["check"], rows["edge"]))
    r = rows[order]
    new = np.ones(len(r), bool)
    new[1:] = (r["edge"][1:] != r["edge"][:-1]) | (r["check"][1:] != r["check"][:-1])
    source = r[np.flatnonzero(new)][np.cumsum(new) - 1] if len(r) else r
    later = r["doc"] > source["doc"]
    first = order[~later]
    r, source = r[later], source[later]
    order = np.lexsort((r["at"], r["doc"]))
    r, source = r[order], source[order]
    new = np.ones(len(r), bool)
    new[1:] = ((r["doc"][1:] != r["doc"][:-1]) | (r["at"][1:] != r["at"][:-1] + 1)
               | (source["doc"][1:] != source["doc"][:-1]) | (source["at"][1:] != source["at"][:-1] + 1))
    at = np.flatnonzero(new)
    out = np.empty(len(at), PATH)
    out["doc_id"], out["start"], out["n"] = r["doc"][at], r["at"][at], np.diff(np.append(at, len(r)))
    out["source_id"], out["source_start"] = source["doc"][at], source["at"][at]
    return out, first


def remove_repeats(docs: DataFrame, k: int = 13) -> DataFrame:
    """``docs`` (doc_id, text) without the words of any ``k``-word run that also starts in a
    document with a smaller id.

    Returns doc_id, text (kept words, joined by one space), n_words and n_removed. Runs are
    judged on the input. Null texts have no words and come back empty; a document without
    an id is compared with nothing and keeps its words; rows with the same id are one source.
    """
    paths = repeated_paths(docs, k).groupBy("doc_id").agg(F.collect_list("start").alias("start"), F.collect_list("n").alias("n"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, starts = split_words(batch["text"], NOT_SPACE)
            begin, n = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("start", "n"))
            size = pc.fill_null(pc.list_value_length(batch["start"]), 0).to_numpy()
            begin = begin + np.repeat(starts[:-1], size)
            change = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + n + k - 1, minlength=len(words) + 1)
            kept = np.cumsum(change[:-1]) == 0
            at = np.append(0, np.cumsum(kept))[starts]
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(at, pa.int32()), words.filter(pa.array(kept)).cast(pa.string())), " ")
            total = np.diff(starts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], text, pa.array(total), pa.array(total - np.diff(at))],
                                             ["doc_id", "text", "n_words", "n_removed"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(paths, "doc_id", "left").select("doc_id", "text", "start", "n")
            .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))


def corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document of the corpus without repeated passages."""
    return remove_repeats(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
