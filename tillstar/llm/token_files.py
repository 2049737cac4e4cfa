"""Token ids in bit-packed binary files.

Every id takes the fewest bits that hold the vocabulary. Ids are packed in
blocks of ``BLOCK_IDS`` that start at byte boundaries, so any range of ids can
be read by seeking to its first block and unpacking with numpy.

File layout (all numbers little-endian)::

    block 0 | block 1 | ...            packed ids, lowest bit first
    doc ids        int64  x documents  (the smallest int64 marks a missing id)
    document ends  uint64 x documents  ids in the file up to each document's end
    block offsets  uint64 x blocks     first byte of each block
    tail           magic, bits per id, documents, blocks, ids
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import cut_lineage, storage_root

BLOCK_IDS = 1 << 14
_TAIL = struct.Struct("<8sQQQQ")
_MAGIC = b"TOKNBITS"
_NO_ID = np.iinfo(np.int64).min
#: Words whose ids a worker remembers before it starts afresh.
_KNOWN_WORDS = 600_000
#: Texts whose new words are encoded together.
_TEXTS = 500
_BATCH_IDS = 1 << 21


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    planes = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(planes[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    planes = np.zeros((count, 32), np.uint8)
    flat = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little")
    planes[:, :bits] = flat.reshape(count, bits)
    return np.packbits(planes, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes documents one after the other; holds one block and the index."""

    def __init__(self, out, bits: int):
        self.out, self.bits, self.at, self.ids = out, bits, 0, 0
        self.doc_ids: list[int] = []
        self.ends: list[int] = []
        self.offsets: list[int] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids += len(ids)
        self.doc_ids.append(_NO_ID if doc_id is None else doc_id)
        self.ends.append(self.ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ready = np.concatenate(self.waiting)
            full = len(ready) // BLOCK_IDS * BLOCK_IDS
            for start in range(0, full, BLOCK_IDS):
                self._block(ready[start:start + BLOCK_IDS])
            self.waiting, self.n_waiting = [ready[full:]], len(ready) - full

    def _block(self, ids: np.ndarray) -> None:
        packed = pack_ids(ids, self.bits)
        self.offsets.append(self.at)
        self.out.write(packed)
        self.at += len(packed)

    def finish(self) -> None:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        for values, kind in ((self.doc_ids, "<i8"), (self.ends, "<u8"), (self.offsets, "<u8")):
            self.out.write(np.array(values, kind).tobytes())
        self.out.write(_TAIL.pack(_MAGIC, self.bits, len(self.doc_ids), len(self.offsets), self.ids))


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        where, name = fs.FileSystem.from_uri(path)
        self.file = where.open_input_file(name)
        size = self.file.size()
        magic, self.bits, docs, blocks, self.n_ids = _TAIL.unpack(self.file.read_at(_TAIL.size, size - _TAIL.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        index = self.file.read_at(8 * (2 * docs + blocks), size - _TAIL.size - 8 * (2 * docs + blocks))
        self.doc_ids = np.frombuffer(index, "<i8", docs)
        self.ends = np.frombuffer(index, "<u8", docs, 8 * docs).astype(np.int64)
        self.offsets = np.frombuffer(index, "<u8", blocks, 16 * docs).astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (excluded), counted from the file's first."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        count = min((last + 1) * BLOCK_IDS, self.n_ids) - first * BLOCK_IDS
        # Full blocks end at a byte boundary, so neighbours unpack in one go.
        packed = self.file.read_at(-(-count * self.bits // 8), int(self.offsets[first]))
        return unpack_ids(packed, self.bits, count)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def close(self) -> None:
        self.file.close()


class WordEncoder:
    """Encodes texts word by word and remembers the words it has seen.

    Gives the same ids as encoding whole texts for tokenizers that drop white
    space, ignore the case of words made of A to Z, and never merge letters with
    other characters. It breaks at blanks and line feeds only. Other words are
    encoded as they stand, since special tokens and composed characters depend
    on case. A full stop or comma after a plain letter does not make a new word
    to encode.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self._learn([".", ","])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for start in range(0, len(texts), _TEXTS):
            split = [text.replace("\n", " ").split(" ") for text in texts[start:start + _TEXTS]]
            if len(self.known) > _KNOWN_WORDS:
                self._forget()
            fresh = set().union(*split).difference(self.known)
            # Other letters, such as İ, may end in a sign that goes with the mark.
            marked = [w for w in fresh if w[-1:] in (".", ",") and w[:-1].isalpha() and w[-2].isascii()]
            stems = {w[:-1] for w in marked}
            new = fresh.difference(marked).union(stems).difference(self.known)
            plain = {w: w.lower() for w in new if w.isascii() and w.isalpha()}
            self._learn(list(new.difference(plain).union(plain.values()).difference(self.known)))
            self.known.update((w, self.known[low]) for w, low in plain.items())
            self._join(marked)
            for words in split:
                yield self._gather(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))[0]

    def _gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known words one after the other, and how many each has."""
        starts, sizes = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())], sizes

    def _learn(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self._add(words, np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64))

    def _join(self, marked: list[str]) -> None:
        """Learn words that are a known word and a mark."""
        rows = np.array([(self.known[w[:-1]], self.known[w[-1]]) for w in marked], np.int64).reshape(-1, 2)
        ids, sizes = self._gather(rows.ravel())
        self._add(marked, ids, sizes.reshape(-1, 2).sum(axis=1))

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])


@cache
def _word_encoder(tokenizer_file: str) -> WordEncoder:
    """One for each Python worker, so that its next task knows the words too."""
    return WordEncoder(_tokenizer(tokenizer_file))


def _tokenizer(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def _encode_whole(tokenizer, texts: list[str]) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                      by_word: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode texts and write their ids in ascending order of document id.

    Documents are range-partitioned by id; each partition writes one file into
    ``folder``, a new folder in the session's shared storage unless given. A
    repeated attempt of a task writes a file of its own, and only the attempt
    that Spark accepted is listed. ``end_id`` follows every document. NULL
    texts count as empty. NULL ids come first. Rows with equal ids are ordered
    by a hash of their text. ``by_word`` remembers encoded words (see
    ``WordEncoder``). The tokenizer file must exist on every machine.

    Returns one row per file: ``part, path, n_docs, n_ids`` and ``start``, the
    ids in all files before it.
    """
    folder = folder or f"{storage_root(docs.sparkSession)}/token-ids-{uuid.uuid4().hex}"
    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = ("doc_id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_encoder(tokenizer_file) if by_word else None
        tokenizer = encoder.tokenizer if by_word else _tokenizer(tokenizer_file)
        encode = encoder.encode if by_word else lambda texts: _encode_whole(tokenizer, texts)
        bits = max(tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        part = TaskContext.get().partitionId()
        where, root = fs.FileSystem.from_uri(folder)
        out = None
        for batch in batches:
            if out is None:
                where.create_dir(root)
                name = f"part-{part:06d}-{uuid.uuid4().hex}.ids"
                out = where.open_output_stream(f"{root}/{name}")
                writer = TokenFileWriter(out, bits)
            for doc_id, found in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                writer.add(doc_id, np.append(found, np.uint32(end_id)))
        if out is not None:
            writer.finish()
            out.close()
            yield pa.record_batch([[part], [f"{folder}/{name}"], [len(writer.ends)], [writer.ids]],
                                  schema=pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                    ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    files = cut_lineage(ids.repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(write, "part int, path string, n_docs long, n_ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (ids before it
    in all files), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path)
                starts = np.r_[0, file.ends[:-1]]
                at = 0
                while at < len(starts):
                    to = max(at + 1, int(np.searchsorted(file.ends, starts[at] + _BATCH_IDS)))
                    ids = file.read(int(starts[at]), int(file.ends[to - 1]))
                    raw, shift = ids.astype("<u4").tobytes(), starts[at]
                    yield pa.record_batch({
                        "doc_id": pa.array(file.doc_ids[at:to], mask=file.doc_ids[at:to] == _NO_ID),
                        "start": pa.array(starts[at:to] + base),
                        "n_tokens": pa.array(file.ends[at:to] - starts[at:to]),
                        "ids": pa.array([raw[4 * (a - shift):4 * (b - shift)] for a, b in
                                         zip(starts[at:to].tolist(), file.ends[at:to].tolist())], pa.binary())})
                    at = to
                file.close()

    return (files.select("path", "start").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
