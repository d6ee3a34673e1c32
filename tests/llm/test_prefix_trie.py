"""The conversation trie against brute force on turns made up for the tests."""

import hashlib
import random

import pytest

from strata.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def made_up():
    r = random.Random(8)
    rows = []
    for conv in r.sample(range(500), 150):
        for turn in range(r.choice([1, 2, 3, 3, 4, 9])):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], r.choice(["hi", "hi", "hi", "a  b c", "ñ " * 500]), "other"))
    rows += [(700 + i, t, "user", "the same twice", "other") for i in range(9) for t in range(12)]
    rows += [(800, None, None, None, "x"), (800, 1, "user", None, "x"), (801, None, "", "", "x"), (801, 0, "user", "", "x"), (802, 3, "use", "r", "x")]
    return rows


def brute_force(rows, blank):
    convs = {c: [] for c in blank}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = lambda n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n]
        ending = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children(node)), sum(not children(m) for m in below),
                 sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m), hashlib.sha256(ending.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("capacity", [4096, 7, 1])
def test_nodes(spark, capacity):
    rows, blank = made_up(), [800, 900, 901]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    convs = spark.createDataFrame([(c,) for c in [*blank, None]], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, convs, capacity).collect()]
    want = brute_force(rows, blank)
    assert len(got) == len(want) and set(got) == want


def test_few_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    only = prefix_trie(none, spark.createDataFrame([(5,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
    lost = spark.createDataFrame([(None, 1, "user", "of no conversation", "")], SCHEMA)
    assert prefix_trie(lost).count() == 0
    twice = spark.createDataFrame([(1, 1, "user", "a b", "")] * 2, SCHEMA)
    assert sorted((r.depth, r.n_convs) for r in prefix_trie(twice).collect()) == [(0, 1), (1, 1), (2, 1)]
