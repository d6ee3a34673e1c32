"""Token files: one compressed frame per document, readable one by one.

A folder holds data files and the index, a table. A data file starts with MAGIC and
the SHA-256 of the shared zstandard dictionary; then come the documents' frames in
ascending id order, each the ids as little-endian unsigned 32-bit integers. The
index has each document's file, offset and length, so a short document costs one
small read. The dictionary, trained on serialized id arrays, makes short frames small.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import documents, small_side, stored
from strata.llm.words import NOT_SPACE, ranges, slices, split_words
from strata.session import checkpoint_dir, ship_package

MAGIC = b"STRATOK1"
END_ID = 2
INDEX_SCHEMA = "doc_id long, part int, file string, offset long, n_bytes long, n_tokens long, before long"


class TextEncoder:
    """Ids of whole texts as the tokenizer gives them, at the cost of its distinct words.

    The tokenizer must treat stretches between white space alone. Each is encoded
    once and remembered. Words of letters, the bulk, are encoded many at a time;
    each must then give exactly one token that ends a word, or it is done alone.
    """

    MOST_REMEMBERED = 1_500_000
    _of: dict[str, "TextEncoder"] = {}

    @classmethod
    def at(cls, path: str) -> "TextEncoder":
        """The encoder of a file, kept for the later tasks of this Python worker."""
        if path not in cls._of:
            cls._of[path] = cls(path)
        return cls._of[path]

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) > self.MOST_REMEMBERED:
            self.known = {}
        known, stops = self.known, {}
        for piece in pieces:
            # a word and the stops after it are separate for the tokenizer
            word = piece.rstrip(".,")
            if word.isalpha():
                stops[piece] = word, piece[len(word):]
        words = list({w for w, _ in stops.values()} - known.keys())
        alone = list({p for p in pieces if p not in stops} | {s for _, s in stops.values() if s} - known.keys())
        groups = [words[i:i + 500] for i in range(0, len(words), 500)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(group):
                data, at = ids.tobytes(), 0
                for word, end in zip(group, (ends * 4).tolist()):
                    known[word] = data[at:end]
                    at = end
            else:
                alone += group
        for piece, ids in zip(alone, self._encode(alone)):
            known[piece] = ids.tobytes()
        for piece, (word, stop) in stops.items():
            if stop:
                known[piece] = known[word] + known[stop]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, and where each text's ids start (one more entry: their number)."""
        pieces, starts = split_words(texts, NOT_SPACE)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        new = [i for i, x in enumerate(ids) if x is None]
        if new:
            self._learn([distinct[i] for i in new])
            for i in new:
                ids[i] = self.known[distinct[i]]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, at = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        counts = sizes[codes]
        return flat[ranges(at[codes], counts)], np.append(0, np.cumsum(counts))[starts]


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder)


def train_dictionary(docs: DataFrame, tokenizer: str, sample_docs: int = 1000, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary from the id arrays of ``sample_docs`` documents, those with
    the smallest hashes of their id. It changes only the size of the files."""
    sample = docs.filter("text is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).select("text").toArrow()
    ids, starts = TextEncoder.at(tokenizer).encode(sample["text"].combine_chunks())
    arrays = [a.tobytes() for a in np.split(ids, starts[1:-1]) if len(a)]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:  # too few documents to learn from
        return b"".join(arrays)[:size]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, dictionary: bytes) -> DataFrame:
    """Encode ``docs`` (doc_id, text), write data files to ``folder``, a URI that all
    executors reach, and return the index, with ``start``, the ids of all documents before.

    END_ID closes each document, so null and empty texts have one id. A task that
    runs again writes a new file, and the index names only files of finished tasks.
    Repeated ids are repeated documents. An empty table gives an empty index.
    """
    spark = docs.sparkSession
    ship_package(spark)
    digest = hashlib.sha256(dictionary).digest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.at(tokenizer)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        fs, path = _open(folder)
        name, part, out, before = f"{uuid.uuid4().hex}.tokens", TaskContext.get().partitionId(), None, 0
        try:
            for batch in slices(batches, most_bytes=4 << 20):
                if out is None:
                    out = fs.open_output_stream(f"{path}/{name}")
                    out.write(MAGIC + digest)
                ids, starts = encoder.encode(batch["text"])
                at, rows = out.tell(), []
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    frame = packer.compress(ids[a:b].tobytes() + END_ID.to_bytes(4, "little"))
                    out.write(frame)
                    rows.append((at, len(frame), b - a + 1, before))
                    at += len(frame)
                    before += b - a + 1
                n = len(rows)
                numbers = np.array(rows, np.int64).reshape(n, 4).T
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(np.full(n, part, np.int32)), pa.array([name] * n, pa.string()), *map(pa.array, numbers)],
                    ["doc_id", "part", "file", "offset", "n_bytes", "n_tokens", "before"])
        finally:
            if out is not None:
                out.close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    index = stored(rows.mapInArrow(write, INDEX_SCHEMA))
    files = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("n"))
    files = stored(files.select("file", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first")))
    return (index.join(small_side(files), "file")
            .select("doc_id", "file", "offset", "n_bytes", "n_tokens", (F.col("first") + F.col("before")).alias("start"),
                    F.lit(digest.hex()).alias("dictionary_sha256")))


def read_ids(folder: str, dictionary: bytes, files: list[str], offsets: list[int], sizes: list[int]) -> Iterator[bytes]:
    """The serialized ids of single documents, by their entries in the index."""
    fs, path = _open(folder)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    name, source = None, None
    for file, offset, size in zip(files, offsets, sizes):
        if file != name:
            if source:
                source.close()
            name, source = file, fs.open_input_file(f"{path}/{file}")
            if source.read(len(MAGIC) + 32) != MAGIC + hashlib.sha256(dictionary).digest():
                raise ValueError(f"{file} is no token file of this dictionary")
        yield unpacker.decompress(source.read_at(size, offset))
    if source:
        source.close()


def read_checksums(index: DataFrame, folder: str, dictionary: bytes) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read back from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(x) // 4, zlib.crc32(x)) for x in read_ids(folder, dictionary, *(batch[c].to_pylist() for c in ("file", "offset", "n_bytes")))]
            numbers = np.array(found, np.int64).reshape(len(found), 2).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], *map(pa.array, numbers)],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.select("doc_id", "start", "file", "offset", "n_bytes").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_checksums(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` to new token files in the shared checkpoint folder and return what they hold per document."""
    folder = f"{checkpoint_dir(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
    fs, path = _open(folder)
    fs.create_dir(path)
    dictionary = train_dictionary(docs, tokenizer)
    with fs.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)
    return read_checksums(write_token_files(docs, folder, tokenizer, dictionary), folder, dictionary)


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the whole corpus, checked document by document."""
    return token_checksums(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
