"""Whole Arrow batches of texts split into words and hashed, without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.common import release_memory

#: Which UTF-8 bytes belong to a word: all but ASCII white space ...
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ... or digits, small ASCII letters and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` again, in pieces whose texts hold about ``most_bytes``; a longer text stands alone.
    Before and after, free memory goes back to the system: a Python worker lives on for the next stages."""
    release_memory()
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            until = int(np.searchsorted(size, (size[at - 1] if at else 0) + most_bytes, "right"))
            until = max(until, at + 1)
            yield batch.slice(at, until - at)
            at = until
    release_memory()


def split_words(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words start (one more entry: their number). Null has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = (texts.buffers()[2] or pa.py_buffer(b""))[ends[0]:ends[-1]].to_pybytes()
    data = data.translate(LOWER.tobytes()) if lower else data
    ends = ends - ends[0]
    # an array of bytes as an index would take eight times its memory
    in_word = np.frombuffer(data.translate(inside.tobytes()), bool)
    data = np.frombuffer(data, np.uint8)
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    edges = ends[:-1][ends[:-1] < len(data)]
    first[edges] = in_word[edges]
    last = in_word.copy()
    last[:-1] &= first[1:] | ~in_word[1:]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    kept = data[in_word]
    offsets = np.append(0, np.cumsum(last - first + 1))
    words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(kept))
    return words, np.searchsorted(first, ends)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    coded = words.dictionary_encode()
    if not len(coded.dictionary):
        return np.zeros(0, np.uint64)
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return known[coded.indices.to_numpy()]


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each ``n`` neighbouring entries of ``hashes``."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for i in range(1, n):
        out *= STEP
        out += hashes[i: len(hashes) - n + 1 + i]
    out ^= out >> np.uint64(29)
    out *= STEP
    return out ^ (out >> np.uint64(32))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``counts`` numbers each, in one array."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total) - np.repeat(before - starts, counts)


def shingle_sets(texts: pa.Array, n: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``n``-word shingles of each text, lower-cased in ASCII, as hashes.

    Returns all sets one after the other, each ascending; where each starts (one more
    entry: the end); and a hash of each whole set. A text of fewer words is one shingle.
    """
    words, starts = split_words(texts, NOT_SPACE, lower=True)
    hashes = word_hashes(words)
    count = np.diff(starts)
    own = np.maximum(count - n + 1, 0)
    runs = run_hashes(hashes, n)
    flat, doc = [runs[ranges(starts[:-1], own)]], [np.repeat(np.arange(len(count)), own)]
    for short in range(1, n):
        which = np.flatnonzero(count == short)
        if len(which):
            flat.append(run_hashes(hashes, short)[starts[which]] + np.uint64(short))
            doc.append(which)
    flat, doc = np.concatenate(flat), np.concatenate(doc)
    order = np.lexsort((flat, doc))
    flat, doc = flat[order], doc[order]
    new = np.ones(len(flat), bool)
    new[1:] = (flat[1:] != flat[:-1]) | (doc[1:] != doc[:-1])
    flat, doc = flat[new], doc[new]
    at = np.searchsorted(doc, np.arange(len(count) + 1))
    mixed = flat * STEP
    mixed ^= mixed >> np.uint64(31)
    total = np.append(np.uint64(0), np.cumsum(mixed * (flat | np.uint64(1)), dtype=np.uint64))
    return flat, at, total[at[1:]] - total[at[:-1]]
