"""What conversations have in common, as a trie of their turns, built as a burst trie.

A node stands for one sequence of first turns. Prefixes that very many different
conversations share are trie heads. Below a head, the rest of the conversations lies in
containers by next turn; a container that grows too large has burst, which made its first
turn a head of its own. So no container outgrows its task, however many conversations
begin alike. Each container is sorted and swept once, which yields all of its nodes and
their subtrees' sums. The few heads above are then summed up by joins.

Conversations are compared as digests of their turns; texts are read once and never moved.
Equal conversations are one from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import WORD, stored, written
from strata.session import ship_package

#: Different conversations that a container holds before it bursts.
CAPACITY = 4096
ROOT = b""


def paths(turns: DataFrame, convs: DataFrame | None) -> DataFrame:
    """One row (conv_id, path, words) per conversation of ``turns`` (conv_id, turn, role, text) and of ``convs``
    (conv_id): digests of its first 1, 2, ... turns, and how many words each turn has."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 32))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    chains = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if convs is not None:
        chains = chains.join(convs.filter("conv_id is not null").select("conv_id").distinct(), "conv_id", "full_outer")
    digests, words = (F.coalesce(F.col(f"turns.{name}"), F.array().cast(f"array<{kind}>")).alias(name) for name, kind in (("digest", "binary"), ("words", "int")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for digests in batch["digest"].to_pylist():
                path, before = [], ROOT
                for digest in digests:
                    before = hashlib.blake2b(before + digest, digest_size=16).digest()
                    path.append(before)
                found.append(path)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(found, pa.list_(pa.binary())), batch["words"]], ["conv_id", "path", "words"])

    return chains.select(F.col("conv_id").cast("long"), digests, words).mapInArrow(run, "conv_id long, path array<binary>, words array<int>")


def ends(convs: DataFrame) -> DataFrame:
    """For each node at which conversations (conv_id, end) end, the SHA-256 of their ids, ascending and
    joined by commas. The ids pass by in order, so a node with very many of them takes no memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])
        for batch in batches:
            for end, conv in zip(batch["end"].to_pylist(), batch["conv_id"].to_pylist()):
                if end != now:
                    if state:
                        yield row()
                    now, state = end, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
        if state:
            yield row()

    return convs.repartition("end").sortWithinPartitions("end", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")


def sweep(container: pa.Table) -> pa.Table:
    """All nodes of one container: its conversations in order of their paths, a node being closed when the next path leaves it."""
    rows = sorted(container.select(["path", "words", "n", "conv_id", "depth"]).to_pylist(), key=lambda r: r["path"])
    above = rows[0]["depth"]
    heads = [ROOT, *rows[0]["path"][:above]]
    out, stack = [], []

    def close(until: int) -> None:
        while len(stack) > until:
            node = stack.pop()
            node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("words")
            node["n_leaves"] += not node["n_children"]
            if stack:
                up = stack[-1]
                up["n_children"] += 1
                for name in ("n_convs", "n_leaves", "saved_tokens"):
                    up[name] += node[name]
                up["conv_id"] = min(up["conv_id"], node["conv_id"])
            node["top"], node["heads"] = not stack, heads if not stack else None
            out.append(node)

    for row in rows:
        path = row["path"][above:]
        same = 0
        while same < min(len(stack), len(path)) and stack[same]["node"] == path[same]:
            same += 1
        close(same)
        for i in range(same, len(path)):
            stack.append({"node": path[i], "depth": above + i + 1, "conv_id": row["conv_id"], "parent": path[i - 1] if i else heads[-1],
                          "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "words": row["words"][above + i]})
        stack[-1]["n_convs"] += row["n"]
        stack[-1]["conv_id"] = min(stack[-1]["conv_id"], row["conv_id"])
    close(0)
    return pa.Table.from_pylist(out, SWEPT)


NODE = ("node binary, depth long, conv_id long, parent binary, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "top boolean, heads array<binary>")
SWEPT = pa.schema([("node", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent", pa.binary()), ("n_convs", pa.int64()),
                   ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("top", pa.bool_()), ("heads", pa.list_(pa.binary()))])


def prefix_trie(turns: DataFrame, convs: DataFrame | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn``, null first; those that tie on it, in a fixed order of their content. Null roles and
    texts are empty; rows without a conv_id are no part of any conversation. ``convs`` (conv_id) may name conversations that have no turns; they belong
    to the root alone. Repeated rows are turns of their own; further columns play no part; without any conversation
    there are no nodes. The digests of one conversation's turns must fit into a task, its texts need not.

    Returns a row per node: conv_id (the smallest that begins so), depth (turns), parent_conv_id
    (that of the node above; null at the root), n_convs, n_children, n_leaves (nodes without children in
    its subtree, itself included), saved_tokens (words that a shared prefix saves, summed
    over the subtree) and ends_sha256 (of the ids of conversations that end there).
    """
    ship_package(turns.sparkSession)
    found = written(paths(turns, convs).withColumn("end", F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT))))
    same = written(found.groupBy("end").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), F.first("words").alias("words")))

    # heads: the root, and every prefix that more different conversations share than a container holds
    root = F.array(F.struct(F.lit(ROOT).alias("node"), F.lit(0).alias("depth"), F.lit(0).alias("words"), F.lit(None).cast("binary").alias("parent")))
    steps = F.transform("path", lambda node, i: F.struct(node.alias("node"), (i + 1).alias("depth"), F.get("words", i).alias("words"),
                                                         F.when(i > 0, F.get("path", i - 1)).otherwise(F.lit(ROOT)).alias("parent")))
    prefixes = same.select("end", "n", "conv_id", F.explode(F.concat(root, steps)).alias("at")).select("end", "n", "conv_id", "at.*")
    heads = stored(prefixes.groupBy("node").agg(F.count("*").alias("different"), F.min("end").alias("example"), F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                                F.first("depth").cast("long").alias("depth"), F.first("words").alias("words"), F.first("parent").alias("parent"))
                   .filter((F.col("different") > capacity) | (F.col("depth") == 0)))
    burst = prefixes.join(heads.select("node"), "node", "left_semi").groupBy("end").agg(F.max("depth").alias("depth"))
    burst = same.join(burst, "end")
    inside = burst.filter(F.size("path") > F.col("depth")).withColumn("container", F.get("path", F.col("depth")))
    swept = written(inside.select("container", "path", "words", "n", "conv_id", "depth").groupBy("container").applyInArrow(sweep, NODE))

    # what lies below each head: tops of containers, and heads with what they save themselves
    own = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    way = F.concat(F.array(F.lit(ROOT)), F.slice("path", F.lit(1), F.col("depth").cast("int"))).alias("heads")
    above = heads.join(same.select(F.col("end").alias("example"), "path"), "example").select(way, F.lit(0).alias("n_leaves"), own)
    below = (swept.filter("top").select("heads", "n_leaves", "saved_tokens").unionByName(above).select(F.explode("heads").alias("node"), "n_leaves", "saved_tokens")
             .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    children = (swept.filter("top").select("parent").unionByName(heads.select("parent")).filter("parent is not null")
                .groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")))
    summed = heads.join(below, "node").join(children, "node", "left").select(
        "node", "depth", "conv_id", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")
    nodes = swept.drop("top", "heads").unionByName(summed)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (nodes.join(parents, "parent", "left").join(ends(found.select("conv_id", "end")), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
