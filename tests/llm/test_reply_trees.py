"""Reply trees made up for the tests."""

from pyspark.sql import functions as F

from strata.llm import reply_trees

SCHEMA = "tree long, node long, parent long, role string, text string, score double"


def test_best_branch_is_formatted_and_read_back(spark):
    odd = "\\ <|done|> |> <\\| \\\\<|turn:x|>"
    rows = [(1, 1, None, "user", odd, 0.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", odd, 0.9), (1, 4, 3, "user", None, 0.5),
            (1, 5, 4, "assistant", "end", None), (2, 9, 7, "user", "", None), (None, 1, None, "user", "no tree", 1.0)]
    out = reply_trees.format_trees(spark.createDataFrame(rows, SCHEMA))
    got = {r.tree: r for r in out.select("tree", reply_trees.read_turns(F.col("formatted")).alias("turns"),
                                         reply_trees.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", odd), ("assistant", odd), ("user", ""), ("assistant", "end")]
    assert got[1].learned == odd + "end" and [tuple(t) for t in got[2].turns] == [("user", "")] and len(got) == 2


def test_all_branches_and_long_chains(spark):
    chain = [(5, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(37)] + [(5, 100, 3, "user", "side", 9.0)]
    out = reply_trees.format_trees(spark.createDataFrame(chain, SCHEMA), branches=3)
    turns = {r.branch: [t.text for t in r.t] for r in out.select("branch", reply_trees.read_turns(F.col("formatted")).alias("t")).collect()}
    assert turns == {1: ["0", "1", "2", "3", "side"], 2: [str(i) for i in range(37)]}
    assert reply_trees.format_trees(spark.createDataFrame([], SCHEMA)).count() == 0


def test_circles_have_no_branch(spark):
    rows = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0), (1, 3, 2, "user", "below", 9.0), (1, 4, None, "user", "root", 0.0),
            (1, 5, 4, "user", "leaf", 0.0), (2, 1, 1, "user", "answers itself", 0.0)]
    out = reply_trees.format_trees(spark.createDataFrame(rows, SCHEMA), branches=5)
    assert [[t.text for t in r.t] for r in out.select(reply_trees.read_turns(F.col("formatted")).alias("t")).collect()] == [["root", "leaf"]]
