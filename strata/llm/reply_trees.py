"""Turn reply trees into training conversations.

Messages point to the one they answer. Self-joins that double their reach each
time follow these pointers, so a thread of n messages takes log2(n) joins on ids.
They give each leaf the total score of its branch; the best branches of a tree are
kept, and each becomes one formatted conversation with a loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

OPEN, CLOSE, END = "<|turn:", "|>", "<|done|>"


def escape(text: Column) -> Column:
    """``text`` without ``<|`` and ``|>``, the parts of every control string."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("|\\>"), F.lit("|>")), F.lit("<\\|"), F.lit("<|"))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def _ancestors(messages: DataFrame) -> list[DataFrame]:
    """Tables of (tree, node, up, total, depth): table k reaches 2 ** k messages up,
    or to the root, where ``up`` is null. ``total`` sums the scores on the way. In the last
    table only messages on or below a circle still have ``up``: no way to a root is longer than its tree."""
    longest = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    known = messages.select("tree", F.col("node").alias("up"), F.lit(True).alias("known"))
    start = messages.select("tree", "node", F.col("parent").alias("up"), F.col("score").alias("total"), F.lit(1).alias("depth"))
    start = start.join(known, ["tree", "up"], "left").withColumn("up", F.when(F.col("known"), F.col("up"))).drop("known")
    tables = [stored(start.select("tree", "node", "up", "total", "depth"))]
    while 2 ** (len(tables) - 1) < longest and tables[-1].filter("up is not null").limit(1).count():
        low = tables[-1]
        high = low.select("tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("total").alias("total2"),
                          F.col("depth").alias("depth2"))
        # messages that have reached their root stay as they are
        further = low.filter("up is not null").join(high, ["tree", "up"]).select(
            "tree", "node", F.col("up2").alias("up"), (F.col("total") + F.col("total2")).alias("total"),
            (F.col("depth") + F.col("depth2")).alias("depth"))
        tables.append(stored(low.filter("up is null").unionByName(further)))
    return tables


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, branch, node, back) of the ``branches`` root-to-leaf paths with the
    highest mean score in each tree; ties go to the smaller leaf. ``back`` counts
    the messages between node and leaf."""
    reach = _ancestors(messages)
    parents = reach[0].filter("up is not null").select("tree", F.col("up").alias("node")).distinct()
    leaves = reach[-1].filter("up is null").join(parents, ["tree", "node"], "left_anti")
    by_score = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "node")
    paths = (leaves.withColumn("branch", F.row_number().over(by_score)).filter(F.col("branch") <= branches)
             .select("tree", "branch", "node", F.lit(0).cast("long").alias("back")))
    for k, table in reversed(list(enumerate(reach[:-1]))):
        up = table.filter("up is not null").select("tree", "node", "up")
        paths = stored(paths)
        paths = paths.unionByName(paths.join(up, ["tree", "node"]).select(
            "tree", "branch", F.col("up").alias("node"), (F.col("back") + 2**k).alias("back")))
    return paths


def format_trees(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One formatted conversation for each chosen branch of ``messages`` (tree, node,
    parent, role, text, score).

    Returns tree, branch, formatted and loss_spans, the (start, length) in code points
    of each escaped text of role ``learn``. Null texts and roles are empty, a null score
    is 0, a parent that isn't in the tree counts as none. Node ids are unique in a tree.
    Messages that answer each other in a circle, and replies to them, have no beginning and are in no
    branch. Messages without tree or node belong to no tree.
    """
    known = messages.filter("tree is not null and node is not null")
    ids = known.select("tree", "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE))
    turns = known.select("tree", "node", head.alias("head"), escape(F.col("text")).alias("body"),
                         F.coalesce(F.col("role") == learn, F.lit(False)).alias("learn"))
    turn = F.struct((-F.col("back")).alias("place"), "head", "body", "learn")
    talks = (best_branches(ids, branches).join(turns, ["tree", "node"]).groupBy("tree", "branch")
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    piece = lambda t: F.concat(t["head"], t["body"], F.lit(END))
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + F.length(piece(t))).alias("at"),
            F.when(t["learn"], F.concat(a["spans"], F.array(F.struct((a["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))))
            .otherwise(a["spans"]).alias("spans")))
    return talks.select("tree", "branch", F.array_join(F.transform("turns", piece), "").alias("formatted"),
                        spans["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation."""
    pieces = F.split(formatted, r"<\|done\|>", -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(p: Column) -> Column:
        cut = F.instr(p, CLOSE)
        return F.struct(unescape(F.substring(p, len(OPEN) + 1, cut - len(OPEN) - 1)).alias("role"),
                        unescape(F.substring(p, cut + len(CLOSE), F.length(p))).alias("text"))

    return F.transform(pieces, turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
