"""Corpus operators against brute force on small texts made up for the tests."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import mixing, ngram_join, phrase_index, repeated_spans, secrets, spot_signatures, token_files, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(900, None), (901, ""), (902, "a b"), (903, "A b"), (904, " \n\t"), (905, "ñ 漢字 " * 4000)]


def made_up(n=120, vocabulary="abcdefghijklmnopqr", length=40, seed=1):
    """Random texts, many of them near copies of a few."""
    r = random.Random(seed)
    base = [[r.choice(vocabulary) * 2 + str(r.randint(0, 9)) for _ in range(length)] for _ in range(5)]
    rows = []
    for i in range(n):
        words = list(r.choice(base))
        for _ in range(r.randint(0, 3)):
            words[r.randrange(length)] = f"x{r.randint(0, 99)}"
        rows.append((i * 7 % 127, "\n".join(" ".join(words[a:a + 10]) for a in range(0, length, 10))))
    return [*rows, *ODD]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame([(d, t, "other") for d, t in made_up()], "doc_id long, text string, score string")
    return frame.repartition(3)


def shingles(words, n=5):
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_sketches_bound_the_difference():
    draw = np.random.default_rng(5)
    pool = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [np.unique(draw.choice(pool, n)) for n in (1, 2, 31, 33, 400, 700, 2500)] + [pool[:0], np.unique(pool), np.unique(pool)[5:]]
    sketches = ngram_join.sketches(np.concatenate(sets), np.array([len(s) for s in sets])).to_pylist()
    for x, a in zip(sets, sketches):
        for y, b in zip(sets, sketches):
            assert ngram_join.bits_apart(a, b) <= len(np.setxor1d(x, y))
    assert ngram_join.bits_apart(sketches[5], sketches[6]) > (len(sets[5]) + len(sets[6])) / 7


def test_near_duplicate_groups(docs):
    sets = {d: shingles(WORD.findall((t or "").lower())) for d, t in made_up()}
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 75 * max(1, len(sets[a] | sets[b])):
                    root[b], changed = root[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {d: (len(sets[d]), root[d]) for d in sets}
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (5, text), (6, text), (7, text + " end"), (None, "all alone here"), (None, None), (8, "")]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 0), (0, 5), (5, 5), (6, 5), (7, 5), (8, 8)]


def test_passages_that_many_texts_share(spark):
    """Texts that share most of a passage, but never enough to link."""
    passage = [f"p{i}" for i in range(70)]
    texts = [" ".join(passage + [f"own{d}x{i}" for i in range(30)]) for d in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    seen = ngram_join.survey(frame, 5, 16)
    key, n = ngram_join.long_lists(seen, 16)
    assert len(key) == 66 and set(n) == {300}
    assert all(r.component_id == r.doc_id for r in ngram_join.near_duplicates(frame).collect())


def test_repeated_spans(docs):
    k, first = 13, {}
    words = {d: WORD.findall(t or "") for d, t in made_up()}
    for d in sorted(words):
        for i in range(len(words[d]) - k + 1):
            first.setdefault(tuple(words[d][i:i + k]), d)
    want = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - k + 1) if first[tuple(w[i:i + k])] < d for j in range(i, i + k)}
        want[d] = (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeated_spans.remove_repeats(docs, k).collect()}
    assert got == want
    assert repeated_spans.remove_repeats(docs.limit(0), k).count() == 0


def test_phrases_of_a_benchmark(spark, docs):
    texts = dict(made_up())
    items = {1: texts[7].replace("\n", " ! "), 2: "nowhere to be found", 3: "A b", 4: None, 5: "", 6: texts[7].upper()}
    frame = spark.createDataFrame(list(items.items()), "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in phrase_index.leaks(docs, frame).collect()}
    for d, t in texts.items():
        w, hit, found = split(t), set(), set()
        for item, text in items.items():
            v = split(text)
            n = min(10, len(v))
            windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if v else set()
            at = [i for i in range(len(w) - n + 1) if tuple(w[i:i + n]) in windows]
            hit |= {j for i in at for j in range(i, i + n)}
            found |= {str(item)} if at else set()
        assert got[d] == (len(w), len(hit), sorted(found))
    assert {r.n_hit for r in phrase_index.leaks(docs, frame.limit(0)).collect()} == {0}


def test_near_phrases(spark, tmp_path):
    rows = [(1, "x a b c d y"), (2, "a b q c d"), (3, "a q q q b c d"), (4, "c d a b")]
    index = phrase_index.build_index(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "index"))
    found = phrase_index.search(index, spark.createDataFrame([(1, "a b c d")], "item_id int, text string"), slack=1)
    assert {r.doc_id: [m.exact for m in r.matches] for r in found.collect()} == {1: [True], 2: [False], 3: [], 4: []}


def test_repeated_rows_keep_their_own_matches(spark, monkeypatch):
    rows = [(1, "one two three"), (1, "one two three"), (1, "one two four"), (None, "four"), (2, None), (2, None)]
    items = spark.createDataFrame([(1, "one two"), (2, "three"), (3, "four")], "item_id int, text string")
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(map(str, phrase_index.leaks(frame, items).collect()))
    monkeypatch.setattr(phrase_index, "BLOCK_PHRASES", 1)
    assert sorted(map(str, phrase_index.leaks(frame, items).collect())) == whole and len(whole) == len(rows)


def test_near_items_against_all_windows(spark):
    """Passages with words put in, left out or exchanged, made up for the test."""
    rng = random.Random(5)
    item = [f"w{i}" for i in range(14)]
    texts = {}
    for d in range(60):
        words = list(item)
        for _ in range(d % 4):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = [f"z{rng.randrange(3)}"] * rng.randrange(2)
        texts[d] = ["z0"] * rng.randrange(4) + words + ["z1"] * rng.randrange(3)
    frame = spark.createDataFrame([(d, " ".join(w)) for d, w in texts.items()], "doc_id long, text string")
    found = phrase_index.leaks(frame, spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"), slack=1)
    got = {r.doc_id: (r["items"], r.near_items) for r in found.collect()}
    everywhere = collections.Counter(w for words in texts.values() for w in words)
    for d, words in texts.items():
        exact = near = False
        for i in range(len(item) - 9):
            phrase = item[i:i + 10]
            rarest = min(range(10), key=lambda k: everywhere[phrase[k]])
            for start in [at - rarest for at, w in enumerate(words) if w == phrase[rarest]]:
                exact |= start >= 0 and words[start:start + 10] == phrase
                near |= all(w in words[max(0, start + k - 1):max(0, start + k + 2)] for k, w in enumerate(phrase))
        assert got[d] == (["1"] if exact else [], ["1"] if near and not exact else []), words
    assert {bool(n) for _, n in got.values()} == {True, False}


def test_token_files_give_back_what_the_tokenizer_says(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_files.token_checksums(docs, path).collect()}
    for d, t in sorted(made_up()):
        ids = plain.encode(t or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (got[d].start, got[d].n_tokens, got[d].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.token_checksums(docs.limit(0), path).count() == 0
    odd = ["It's o'clock İstanbul, ΣΑΣ x́ don't 'Sabc <|endoftext|>x 12,5 ½ a b c ...,., word., ñandú,. ǅ ﬁ", None, "", " \n"]
    ids, at = token_files.TextEncoder(path).encode(pa.array(odd))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [plain.encode(x or "", add_special_tokens=False).ids for x in odd]


def test_mix_comes_near_its_targets(spark):
    r = random.Random(2)
    rows = [(i, "w " * r.randint(0, 50), r.choice(["a", "b", "b", "b", "c", None])) for i in range(900)] + [(1000, None, "a")]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {d: s for d, _, s in rows}
    taken, target = collections.Counter(), {}
    for row in got:
        taken[source[row.doc_id]] += row["size"] * row.copies
        target[source[row.doc_id]] = row.target
        assert 0 <= row.copies <= 2
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 25 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(row["size"] for row in got))
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_secrets_and_their_owners(spark):
    # all of these credentials are made up for the test
    shared, own = "AKIA" + "Q7" * 9, "4f9c" * 8
    rows = [(1, "r1", "ann", f"é key {shared} and password = 'hunter22x'"), (2, "r2", "bob", f"{shared} token: abc"),
            (3, "r3", "cat", f"hash {own}, again {own}"), (4, None, None, None), (5, "r5", "cat", "")]
    got = {r.doc_id: r.secrets for r in secrets.scan(spark.createDataFrame(rows, "doc_id long, repository string, owner string, text string")).collect()}
    flat = {d: [(s.kind, s.start, s.end, s.live) for s in x if s.kind != "opaque"] for d, x in got.items()}
    assert flat[1] == [("access", 6, 28, False), ("assign", 33, 54, True)]
    assert flat[2] == [("access", 0, 22, False)] and flat[4] == flat[5] == []
    assert flat[3] == [("hex", 5, 37, True), ("hex", 45, 77, True)]


def test_fingerprints(spark, docs):
    text = "The red house of my old friend and the blue car is here. " * 2
    rows = spark.createDataFrame([(1, text), (2, text.replace("car", "bus")), (3, text), (4, "nothing alike"), (5, None)], "doc_id long, text string")
    sets = {r.doc_id: r.s for r in rows.select("doc_id", spot_signatures.signatures(rows.text).alias("s")).collect()}
    assert sets[1] == sets[3] != sets[2] and sets[5] == []
    pairs = spot_signatures.near_duplicates(docs, 0.5).collect()
    own = {r.doc_id: set(r.s) for r in docs.select("doc_id", spot_signatures.signatures(docs.text).alias("s")).collect() if r.s}
    first = {}
    for d in sorted(own):
        first.setdefault(frozenset(own[d]), d)
    want = {(a, b) for s, a in first.items() for t, b in first.items() if a < b and len(s & t) >= 0.5 * len(s | t)}
    assert {(p.a, p.b) for p in pairs} == want


def test_toxicity_learns_words_and_stems(spark):
    r = random.Random(4)
    # "blargh" stands for abuse
    rows = [(i, " ".join(r.choice(["sun", "moon", "tree", "river", "stone"]) for _ in range(30)) + (f" blargh{r.choice('xyz')}" * 2 if i % 4 == 0 else ""),
             int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(d, t) for d, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(d, x) for d, _, x in rows] + [(1001, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all((got[d].score >= 0.5) == bool(x) for d, _, x in rows) and got[1000].score < 0.5 and got[1001].score < 0.5
    assert all(e.toxic == 1 for e in got[0].evidence) and len(got[0].evidence) == toxicity.Settings().neighbours
    assert toxicity.train(docs, labels.limit(0)) is None
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}


@pytest.mark.parametrize("size", [40, 1200])
def test_toxicity_learns_from_few_examples_in_any_table(spark, size):
    r = random.Random(5)
    # made-up words stand for abuse; each is in six documents, whatever the size of the table
    abuse = {i: ("blargh", "zounk")[i % 2] for i in range(12)}
    rows = [(i, " ".join([*(r.choice(["sun", "moon", "tree", "river", "stone"]) for _ in range(30)), abuse.get(i, "")])) for i in range(size)]
    docs = spark.createDataFrame([*rows, (5000, "sun zounk moon"), (5001, "river blargh"), (5002, "sun moon")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in abuse)) for i in range(size)], "doc_id long, toxic int")
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert {i for i, toxic in got.items() if toxic} == {*abuse, 5000, 5001}


def test_nearest_examples_are_exact():
    r = np.random.default_rng(0)
    x = r.random((500, 12)) * (r.random((500, 12)) < 0.3)
    x = (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)).astype(np.float32)
    row, term = np.nonzero(x)
    rows = toxicity.Rows(np.searchsorted(row, np.arange(501)), term, x[row, term])
    model = toxicity.Model(pa.array([str(i) for i in range(12)]), np.ones(12), rows, r.integers(0, 2, 500).astype(float), np.ones(500), np.arange(500), 7)
    near, _ = model.nearest(rows.take(np.arange(50)))
    want = -np.sort(-np.round((x[:50] @ x.T).astype(float), 5), axis=1)[:, :7]
    assert np.allclose(near, want, atol=2e-5)

