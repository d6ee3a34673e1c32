"""Near duplicates by n-gram Jaccard similarity, as a T-occurrence search.

Two sets of a similarity of 3/4 share at least T shingles. Of a document's shingles,
the T - 1 with the longest inverted lists are set aside; a partner must then stand in
one of the short lists. These are merged to find candidates. Whether a candidate is in
the long lists too is found by binary search in its sorted set (DivideSkip).

Equal sets are one node from the start, so copies cost nothing more. What follows
joins only different sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, small_side, stored
from strata.llm.components import components
from strata.llm.words import ranges, shingle_sets, slices
from strata.session import ship_package

#: Similarity of linked sets, as a fraction.
NEAR = (3, 4)
#: Of the shingles with long lists, the commonest are known to all tasks, for the order of lists.
COMMON_SHINGLES = 500_000
#: Lists of up to so many entries give all their pairs at once.
SHORT_LIST = 8


def _enough(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least overlap of sets of ``a`` and ``b`` shingles that links them."""
    up, down = NEAR
    return -(-(a + b) * up // (up + down))


def sketches(flat: np.ndarray, size: np.ndarray) -> pa.Array:
    """For each set, whether an odd number of its shingles falls on each of some bits,
    two to four bits a shingle.

    Sets that differ in d shingles differ in at most d bits, so sketches can rule a pair
    out without the sets, and never rule out a link.
    """
    bits = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(2 * size, 1))).astype(np.int64))
    until = np.cumsum(bits)
    at = np.repeat(until - bits, size) + (flat & np.repeat(bits - 1, size).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(at, minlength=bits.sum()).astype(np.uint8) & 1
    ends = np.append(0, until // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(np.packbits(odd))])


def bits_apart(x: bytes, y: bytes) -> int:
    """In how many bits two sketches differ, the longer one folded to the length of the other."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    n = min(len(x), len(y))
    return int(np.bitwise_count(np.bitwise_xor.reduce(np.concatenate([x, y]).reshape(-1, n), 0)).sum())


def shingle_keys(flat: np.ndarray, parts: int) -> np.ndarray:
    """Short names of shingles for counting them: the part that a shingle is dealt to, and half of its bits.
    Shingles that share a name only share their place in the order of lists."""
    return (flat >> np.uint64(32)).astype(np.int64) * parts + (flat % np.uint64(parts)).astype(np.int64)


def survey(docs: DataFrame, n: int, parts: int) -> DataFrame:
    """One row per document (doc_id, n_shingles, node: hash of its set, sketch), and rows (part, halves)
    with the shingles of the different texts of a batch, dealt to ``parts``: the half of each that names it there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "node", "sketch", "part", "halves"]
        kinds = [pa.int64()] * 3 + [pa.binary(), pa.int32(), pa.binary()]
        for batch in slices(batches, most_bytes=4 << 20):
            flat, at, node = shingle_sets(batch["text"], n)
            size = np.diff(at)
            _, first = np.unique(node, return_index=True)
            dealt = flat[ranges(at[first], size[first])]
            dealt = np.sort((dealt % np.uint64(parts) << np.uint64(32)) | (dealt >> np.uint64(32)))
            part = (dealt >> np.uint64(32)).astype(np.int32)
            which = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
            packed = [zstandard.compress(np.diff(x.astype(np.uint32), prepend=np.uint32(0)).tobytes(), 1) for x in np.split(dealt, which[1:])][:len(which)]
            part = part[which]
            for columns in ([batch["doc_id"], size, node.view(np.int64), sketches(flat, size), None, None], [None, None, None, None, part, packed]):
                rows = len(size) if columns[0] is not None else len(part)
                yield pa.RecordBatch.from_arrays([pa.nulls(rows, k) if c is None else pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.mapInArrow(run, "doc_id long, n_shingles long, node long, sketch binary, part int, halves binary")


def long_lists(seen: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the shingles that more different texts have than a short list holds, ascending, and how many have them."""

    def run(table: pa.Table) -> pa.Table:
        halves = [np.cumsum(np.frombuffer(zstandard.decompress(x.as_py()), np.uint32), dtype=np.int64) for x in table["halves"]]
        half, n = np.unique(np.concatenate(halves), return_counts=True)
        some = n > SHORT_LIST
        return pa.table({"key": half[some] * parts + table["part"][0].as_py(), "seen": n[some]})

    found = seen.filter("part is not null").select("part", "halves").groupBy("part").applyInArrow(run, "key long, seen long")
    common = found.orderBy(F.desc("seen"), "key").limit(COMMON_SHINGLES).toArrow().sort_by("key")
    return common["key"].to_numpy(), common["seen"].to_numpy()


def short_lists(docs: DataFrame, n: int, common: np.ndarray, seen: np.ndarray, parts: int) -> DataFrame:
    """Entries of the short inverted lists: packed arrays of (shingle, node, size, place),
    dealt to ``parts`` by shingle. ``place`` counts from the rarest shingle of a set, as far as
    ``seen``, the lengths of the lists of ``common`` shingles, tells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=4 << 20):
            flat, at, node = shingle_sets(batch["text"], n)
            size = np.diff(at)
            _, first = np.unique(node, return_index=True)
            flat, node, size = flat[ranges(at[first], size[first])], node[first], size[first]
            owner = np.repeat(np.arange(len(size)), size)
            length = np.zeros(len(flat), np.int64)
            if len(common):
                key = shingle_keys(flat, parts)
                known = np.minimum(np.searchsorted(common, key), len(common) - 1)
                length = np.where(common[known] == key, seen[known], 0)
            order = np.lexsort((flat, length, owner))
            place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
            short = place < np.repeat(size - _enough(size, -(-size * NEAR[0] // NEAR[1])) + 1, size)
            flat, owner, place = flat[order][short], owner[short], place[short]
            part = (flat % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, which = np.unique(part[order], return_index=True)
            entries = np.rec.fromarrays([flat[order], place[order].astype(np.int32), node[owner[order]], size[owner[order]].astype(np.int32)], ENTRY)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array([e.tobytes() for e in np.split(entries, which[1:])][:len(part)], pa.binary())], ["part", "entries"])

    return docs.mapInArrow(run, "part int, entries binary")


ENTRY = np.dtype([("shingle", "<u8"), ("place", "<i4"), ("node", "<u8"), ("size", "<i4")])


def _may_link(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets may reach the overlap if these are their first common shingles."""
    return np.minimum(a["size"] - a["place"], b["size"] - b["place"]) >= _enough(a["size"].astype(np.int64), b["size"])


def merge_lists(table: pa.Table) -> pa.Table:
    """Candidates from the lists of one part: pairs (a, b), and the entries (shingle, a,
    size, place) of longer lists. Of those only pairs with the first entry are given, with
    its ``place``. First is the set with the fewest rarer shingles, likely the original."""
    entries = np.unique(np.frombuffer(b"".join(table["entries"].to_pylist()), ENTRY))
    shingle = entries["shingle"]
    new = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])) if len(entries) else np.zeros(0, np.int64)
    length = np.diff(np.append(new, len(entries)))
    long = np.repeat(length > SHORT_LIST, length)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, SHORT_LIST):
        i = np.flatnonzero((shingle[step:] == shingle[:-step]) & ~long[step:])
        left.append(i)
        right.append(i + step)
    left, right = entries[np.concatenate(left)], entries[np.concatenate(right)]
    fit = (left["node"] != right["node"]) & _may_link(left, right)
    pairs = np.stack([left["node"][fit], right["node"][fit]], 1)
    pairs = np.unique(np.sort(pairs, 1), axis=0).view(np.int64)
    rest, first = entries[long], entries[np.repeat(new, length)[long]]
    fit = (first["node"] != rest["node"]) & _may_link(first, rest)
    star, other = first[fit], rest["node"][fit]
    columns = {"shingle": (len(pairs), len(star), rest["shingle"]), "a": (pairs[:, 0], star["node"], rest["node"]),
               "b": (pairs[:, 1], other, len(rest)), "size": (len(pairs), len(star), rest["size"]), "place": (len(pairs), star["place"], rest["place"])}
    kinds = {"size": np.int32, "place": np.int32}
    return pa.table({k: pa.chunked_array([pa.nulls(x, pa.from_numpy_dtype(kinds.get(k, np.int64))) if isinstance(x, int)
                                          else pa.array(np.ascontiguousarray(x).view(kinds.get(k, np.int64))) for x in v]) for k, v in columns.items()})


def linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets reach the overlap. ``nodes`` has one document for each node.
    Only the sets of pairs that their sketches allow are looked at."""

    def allowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch[c].to_numpy() for c in ("size_a", "size_b"))
            apart = np.array([bits_apart(x.as_buffer(), y.as_buffer()) for x, y in zip(batch["sketch_a"], batch["sketch_b"])], np.int64)
            yield batch.filter(pa.array(apart <= a + b - 2 * _enough(a, b))).select(["a", "b"])

    sketched = pairs
    for side in ("a", "b"):
        sketched = sketched.join(nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = stored(sketched.mapInArrow(allowed, "a long, b long"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("doc_id")
    wanted = stored(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat, at, node = shingle_sets(batch["text"], n)
            packed = [flat[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(packed, pa.binary())], ["node", "shingles"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                x, y = (x, y) if len(x) < len(y) else (y, x)
                both = (y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()
                keep.append(both >= _enough(len(x), len(y)))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    found = stored(docs.join(small_side(wanted), "doc_id", "left_semi").select("text").mapInArrow(sets, "node long, shingles binary"))
    both = (pairs.join(found.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .join(found.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a"))
    return both.select("a", "b", "x", "y").mapInArrow(probe, "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 5) -> DataFrame:
    """Groups of near duplicates in ``docs`` (doc_id, text; ids are unique).

    Returns doc_id, n_shingles and component_id, the smallest id that links reach.
    Texts link at a Jaccard similarity of 3/4 or more of their distinct ``n``-word
    shingles. Null texts and texts without words have no shingles and link with
    nothing. Rows without an id link no others; they belong to the group of a row with the same
    set, if there is one, and else have no component_id. Further columns play no part.

    A set in long lists is first compared with one of the lists' first entries. Only
    entries that this leaves in different groups are then compared with each other, so a
    large group of near copies takes one comparison each, and no link is lost.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    seen = stored(survey(docs, n, parts))
    info = seen.filter("node is not null").select("doc_id", "n_shingles", "node", "sketch")
    docs = docs.filter("doc_id is not null")
    lists = short_lists(docs, n, *long_lists(seen, parts), parts)
    found = stored(lists.groupBy("part").applyInArrow(merge_lists, "shingle long, a long, b long, size int, place int"))
    nodes = stored(info.filter("n_shingles > 0 and doc_id is not null").groupBy("node").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first")).select("node", "first.*"))

    # of the first entries that a set meets in long lists, the likeliest original is enough to begin with
    star = found.filter("b is not null and place is not null").groupBy("b").agg(F.min(F.struct("place", "a"))["a"].alias("a"))
    pairs = found.filter("b is not null and place is null").select("a", "b").unionByName(star).distinct()
    links = stored(linked(pairs, docs, nodes, n))
    roots = stored(components(links))
    long = found.filter("shingle is not null").select("shingle", F.col("a").alias("node"), "size", "place")
    if long.limit(1).count():
        long = long.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        split = long.groupBy("shingle").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo < hi").select("shingle")
        long = stored(long.join(split, "shingle"))
        most = lambda s: F.col(f"{s}.size") - F.col(f"{s}.place")
        least = F.ceil((F.col("x.size") + F.col("y.size")) * NEAR[0] / sum(NEAR))
        rest = (long.alias("x").join(long.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root"))
                                     & (F.least(most("x"), most("y")) >= least))
                .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
        rest = stored(rest)
        if rest.limit(1).count():
            links = stored(links.unionByName(linked(rest, docs, nodes, n)))
            roots = stored(components(links))
    groups = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = stored(groups.join(least, "root").select("node", "component_id"))
    return info.join(small_side(groups), "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicates(documents(spark, data_dir))
