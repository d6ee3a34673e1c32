"""Phrase mining against brute force on small texts made up for the tests."""

import collections
import random
import re

import pytest

from strata.llm.collocations import collocations, frequent_phrases

SCHEMA = "lang string, text string, phrase string"


def made_up():
    r = random.Random(3)
    rows = [("en", None), ("en", ""), (None, " \t\n"), (None, "Only here"), ("de", "x" * 30 + " ñ" * 3000), ("en", "!?.")]
    for i in range(160):
        words = r.choices(["a", "b", "C", "d", "New", "york", "é", "x y", "\x00"], [9, 5, 3, 2, 1, 1, 1, 1, 1], k=r.randint(0, 60))
        marks = r.choices([" ", "  ", "\t", ", ", ".", "\r\n", " : "], [60, 5, 5, 3, 2, 2, 1], k=len(words))
        text = "".join(w + m for w, m in zip(words, marks)).replace("New ", "new york city ")
        rows += [(r.choice(["en", "en", "und", None]), text)] * (1 + (i % 20 == 0))
    return rows


def brute_force(rows, longest, least, top):
    count, n = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = tuple(re.findall(r"[^ \t]+", piece))
            n[lang] += len(words)
            count.update((lang, words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    want = {}
    candidates = {p: a for p, a in count.items() if a >= least and len(p[1]) > 1}
    for (lang, words), a in candidates.items():
        inside = lambda other: any(other[i:i + len(words)] == words for i in range(len(other) - len(words) + 1))
        if any(m == lang and len(other) > len(words) and inside(other) and 100 * f >= 80 * a for (m, other), f in candidates.items()):
            continue
        cuts = [(2_000_000 * a // (count[lang, words[:k]] + count[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        want.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, found in want.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize("longest, least, top", [(4, 30, 2000), (3, 5, 7), (5, 3, 2000)])
def test_phrases(spark, longest, least, top):
    rows = made_up()
    docs = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA).repartition(3)
    want = brute_force(rows, longest, least, top)
    got = [tuple(row) for row in collocations(docs, longest, least, top).collect()]
    assert len(want) > 10 and len(got) == len(set(got)) and set(got) == want


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert frequent_phrases(spark.createDataFrame([("en", None, None)], SCHEMA), 2, 1)[0].count() == 0
