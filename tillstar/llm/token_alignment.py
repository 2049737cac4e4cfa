"""Which tokens of two tokenizers stand for the same text.

Both tokenizers encode every text. Where a token of each ends at the same
byte, the two are linked, and these common ends cut the text into groups. How
often a pair of token ids is linked in the whole corpus tells how well the two
vocabularies agree, in each document and overall.

The counts come from an inverted index. Documents are numbered within blocks
of up to ``BLOCK_DOCS``. For every pair of ids a block keeps one compressed
bitmap per bit of the pair's link count: bitmap k holds the documents whose
count has bit k set. A pair's documents are the union of its bitmaps, its links
the sum of their sizes, each times 2**k. Counts add up over the blocks, and the
same bitmaps then carry the corpus-wide counts back to the documents, so no row
per document and pair is ever shuffled.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

BLOCK_DOCS = 4096
BLOCK_CHARS = 8_000_000
_BITMAP_BYTES = BLOCK_DOCS // 8
#: Stretches of text whose tokens a worker remembers before it starts afresh.
_KNOWN = 500_000
#: Stretches that are encoded as one text.
_JOINED = 200
#: No token of either kind reaches over a space that follows another character.
_GAP = re.compile(r"(?<=\S) (?=[\s\S])")
#: Texts in which some spaces are no such gaps.
_ODD = r"^ | $|[\s\p{Z}\x0b\x1c-\x1f\x{85}] "
#: How byte-level tokenizers cut texts before they merge bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_COMMA, _BAR, _SEMICOLON = range(3)

_DOC = "n_a long, n_b long, n_groups long, n_links long"
_INDEX = (f"block long, slot int, doc_id long, {_DOC}, groups_sha256 string, "
          "a int, b int, docs long, links long, planes array<binary>")


def _byte_level() -> dict[str, int]:
    """Byte for each character of byte-level vocabularies: printable Latin-1
    stands for itself, the other bytes for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _byte_tokens(vocabulary_file: str) -> list[bytes]:
    """Bytes of each ordinary id of a byte-level tokenizer."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = json.load(file)
    table, special = _byte_level(), {t["content"] for t in vocabulary["added_tokens"]}
    tokens = {i: bytes(map(table.__getitem__, t)) for t, i in vocabulary["model"]["vocab"].items() if t not in special}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def _piece_tokens(pieces) -> list[bytes]:
    """Bytes of each id of a sentencepiece model."""
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(pieces.id_to_piece, range(len(pieces))))]


class Aligner:
    """Tokens, links and groups of texts, remembered for each stretch of text.

    A stretch is a word with the blanks before it. Its tokens do not depend on
    its neighbours as long as no piece holds a space after another character;
    with other models whole texts are the stretches.
    """

    def __init__(self, byte_file: str, piece_file: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_file=piece_file)
        self.a_bytes, self.b_bytes = _byte_tokens(byte_file), _piece_tokens(self.pieces)
        # Ids of byte-level vocabularies follow the order of their merges.
        self.bytewise = tiktoken.Encoding("bytes", pat_str=_PATTERN, special_tokens={},
                                          mergeable_ranks={t: i for i, t in enumerate(self.a_bytes) if t})
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        self.written = [f"{i}{mark}".encode() for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]
        self.widths = np.array([len(w) for w in self.written])
        self.by_word = not any(re.search("[^ ] ", t.decode(errors="replace")) for t in self.b_bytes)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens = np.empty((0, 2), np.int64)  # of each kind; -1 if the tokens do not spell the text
        self.pairs, self.pair_ends = np.empty(0, np.int64), np.zeros(1, np.int64)
        self.groups, self.group_ends = np.empty(0, np.uint8), np.zeros(1, np.int64)

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Stretches of all texts, and the numbers of the texts in that order with their sizes."""
        column = pa.array(texts, pa.string())
        odd = np.asarray(pc.match_substring_regex(column, _ODD)) if self.by_word else np.ones(len(texts), bool)
        plain = pc.split_pattern(column.filter(pa.array(~odd)), " ")
        others = [_GAP.split(texts[i]) if self.by_word else [texts[i]] for i in np.flatnonzero(odd)]
        stretches = pa.concat_arrays([plain.flatten(), pa.array(list(chain.from_iterable(others)), pa.string())])
        sizes = np.r_[np.asarray(pc.list_value_length(plain)), np.array([len(o) for o in others], int)].astype(np.int64)
        return stretches, np.r_[np.flatnonzero(~odd), np.flatnonzero(odd)], sizes

    def find(self, stretches: list[str]) -> np.ndarray:
        """Numbers of the stretches; new ones are encoded first."""
        if fresh := [s for s in stretches if s not in self.known]:
            # What ends in white space may share a token with a space that follows.
            alone = [s for s in fresh if s[-1].isspace()] if self.by_word else fresh
            joined = [s for s in fresh if not s[-1].isspace()] if self.by_word else []
            self._learn([joined[i:i + _JOINED] for i in range(0, len(joined), _JOINED)] + [[s] for s in alone])
        return np.fromiter(map(self.known.__getitem__, stretches), np.int64, len(stretches))

    def _learn(self, parts: list[list[str]]) -> None:
        texts = [" ".join(part) for part in parts]
        a = [self.bytewise.encode_ordinary(" " + text) for text in texts]
        b = self.pieces.encode(texts, num_threads=1)
        spelled = [b"".join(map(self.b_bytes.__getitem__, y)) == (raw := f" {text}".encode())
                   and b"".join(map(self.a_bytes.__getitem__, x)) == raw for text, x, y in zip(texts, a, b)]
        if all(spelled):
            self._align([s for part in parts for s in part], a, b)
            return
        good = [i for i, ok in enumerate(spelled) if ok]
        if good:
            self._align([s for i in good for s in parts[i]], [a[i] for i in good], [b[i] for i in good])
        bad = [part for part, ok in zip(parts, spelled) if not ok]
        wrong = [part[0] for part in bad if len(part) == 1]
        self._add(wrong, np.full((len(wrong), 2), -1), self.pairs[:0], np.zeros(len(wrong), int), self.groups[:0],
                  np.zeros(len(wrong), int))
        if again := [[s] for part in bad if len(part) > 1 for s in part]:
            self._learn(again)

    def _align(self, stretches: list[str], a: list[list[int]], b: list[list[int]]) -> None:
        a_ids, b_ids = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        ends = np.cumsum(np.asarray(pc.binary_length(pa.array(stretches, pa.string()))) + 1)
        a_last = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends
        b_last = a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
        a_stop, b_stop = np.searchsorted(a_ends, ends) + 1, np.searchsorted(b_ends, ends) + 1
        # Write the groups in one go: tokens of both kinds by group, each with the mark that follows it.
        b_before, a_until = np.r_[0, np.flatnonzero(b_last) + 1], np.flatnonzero(a_last) + 1
        code = np.empty(len(a_ids) + len(b_ids), np.int64)
        code[np.arange(len(a_ids)) + b_before[np.cumsum(a_last) - a_last]] = a_ids * 3 + np.where(a_last, _BAR, _COMMA)
        code[np.arange(len(b_ids)) + a_until[np.cumsum(b_last) - b_last]] = b_ids * 3 + np.where(b_last, _SEMICOLON, _COMMA)
        groups = np.frombuffer(b"".join(map(self.written.__getitem__, code.tolist())), np.uint8)
        width = np.cumsum(self.widths[code])[a_stop + b_stop - 1]
        links = np.cumsum(a_last)[a_stop - 1]
        self._add(stretches, np.diff(np.c_[a_stop, b_stop], axis=0, prepend=0), a_ids[a_last] << 24 | b_ids[b_last],
                  np.diff(links, prepend=0), groups, np.diff(width, prepend=0))

    def _add(self, stretches: list[str], tokens: np.ndarray, pairs: np.ndarray, n_pairs: np.ndarray,
             groups: np.ndarray, widths: np.ndarray) -> None:
        self.known.update(zip(stretches, range(len(self.tokens), len(self.tokens) + len(stretches))))
        self.tokens = np.concatenate([self.tokens, tokens])
        self.pairs, self.groups = np.concatenate([self.pairs, pairs]), np.concatenate([self.groups, groups])
        self.pair_ends = np.r_[self.pair_ends, self.pair_ends[-1] + np.cumsum(n_pairs)]
        self.group_ends = np.r_[self.group_ends, self.group_ends[-1] + np.cumsum(widths)]


def _gather(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the given rows one after the other, and how many each has."""
    sizes = ends[rows + 1] - ends[rows]
    stops = np.cumsum(sizes)
    return values[np.repeat(ends[rows + 1] - stops, sizes) + np.arange(stops[-1] if len(stops) else 0)], sizes


@cache
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """One for each Python worker, so that its next task knows the words too."""
    return Aligner(byte_file, piece_file)


def _compress(docs: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Bitmaps of the next ``counts`` sorted document numbers each: the numbers in
    two bytes each while that is shorter, else a bit per document of the block."""
    full = counts * 2 >= _BITMAP_BYTES
    sizes, stops = np.where(full, _BITMAP_BYTES, counts * 2), np.cumsum(counts)
    offsets = np.r_[0, np.cumsum(sizes)]
    out = np.zeros(offsets[-1], np.uint8)
    for i in np.flatnonzero(full):
        bits = np.zeros(BLOCK_DOCS, np.uint8)
        bits[docs[stops[i] - counts[i]:stops[i]]] = 1
        out[offsets[i]:offsets[i + 1]] = np.packbits(bits)
    out[np.repeat(~full, sizes)] = docs[np.repeat(~full, counts)].astype("<u2").view(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(out)])


def _expand(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Documents of all bitmaps, and the number of the bitmap each is from."""
    sizes = np.diff(np.frombuffer(bitmaps.buffers()[1], "<i4", len(bitmaps) + 1, 4 * bitmaps.offset))
    first = int(np.frombuffer(bitmaps.buffers()[1], "<i4", 1, 4 * bitmaps.offset)[0])
    data = np.frombuffer(bitmaps.buffers()[2], np.uint8, int(sizes.sum()), first) if sizes.sum() else np.empty(0, np.uint8)
    full = sizes == _BITMAP_BYTES
    which = np.flatnonzero(full)
    row, doc = np.nonzero(np.unpackbits(data[np.repeat(full, sizes)].reshape(-1, _BITMAP_BYTES), axis=1))
    short = data[np.repeat(~full, sizes)].view("<u2").astype(np.int64)
    return np.r_[short, doc], np.r_[np.repeat(np.flatnonzero(~full), sizes[~full] // 2), which[row]]


def _postings(pairs: np.ndarray, docs: np.ndarray) -> dict[str, pa.Array]:
    """The inverted index of one block from its links."""
    cell, count = np.unique(pairs * BLOCK_DOCS + docs, return_counts=True)
    pair, doc = cell // BLOCK_DOCS, cell % BLOCK_DOCS
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    ids, row = pair[first], np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(pair)]))
    # A pair has a bitmap for every bit up to its highest count's, be it empty, so that its place tells the bit.
    planes = np.frexp(np.maximum.reduceat(count, first).astype(float))[1].astype(np.int64)
    lists = np.r_[0, np.cumsum(planes)]
    parts = [(lists[row[has]] + k, doc[has]) for k in range(planes.max()) if (has := (count >> k & 1).astype(bool)).any()]
    bitmap = np.concatenate([p[0] for p in parts])
    order = np.argsort(bitmap, kind="stable")
    bitmaps = _compress(np.concatenate([p[1] for p in parts])[order], np.bincount(bitmap, minlength=lists[-1]))
    return {"a": pa.array((ids >> 24).astype(np.int32)), "b": pa.array((ids & 0xFFFFFF).astype(np.int32)),
            "docs": pa.array(np.diff(np.r_[first, len(cell)])), "links": pa.array(np.add.reduceat(count, first)),
            "planes": pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), bitmaps)}


def _index_block(aligner: Aligner, block: int, doc_ids: list, texts: list[str | None]) -> Iterator[dict[str, pa.Array]]:
    """Columns of the rows for a block: its documents, then its pairs."""
    if len(aligner.known) > _KNOWN:
        aligner.forget()
    empty = [i for i, text in enumerate(texts) if not text]
    filled = np.array([i for i, text in enumerate(texts) if text], int)
    stretches, order, sizes = aligner.split([texts[i] for i in filled])
    coded = stretches.dictionary_encode()
    stretch = aligner.find(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
    order, sizes = np.r_[filled[order], empty].astype(int), np.r_[sizes, np.zeros(len(empty), np.int64)]
    doc = np.repeat(np.arange(len(order)), sizes)
    wrong = np.bincount(doc, aligner.tokens[stretch, 0] < 0, len(order)) > 0
    stretch, doc, sizes = stretch[~wrong[doc]], doc[~wrong[doc]], np.where(wrong, 0, sizes)

    pairs, n_pairs = _gather(aligner.pairs, aligner.pair_ends, stretch)
    digests, start = [], 0
    for size in sizes.tolist():
        # The last group has no mark after it.
        written = _gather(aligner.groups, aligner.group_ends, stretch[start:start + size])[0][:-1]
        digests.append(hashlib.sha256(written).hexdigest() if size else "")
        start += size
    n_a, n_b, links = (pa.array(np.bincount(doc, v, len(order)).astype(np.int64)) for v in (*aligner.tokens[stretch].T, n_pairs))
    yield {"block": pa.array(np.full(len(order), block)), "slot": pa.array(np.arange(len(order), dtype=np.int32)),
           "doc_id": pa.array([doc_ids[i] for i in order], pa.int64()), "n_a": n_a, "n_b": n_b,
           "n_groups": links, "n_links": links, "groups_sha256": pa.array(digests, pa.string())}
    if len(pairs):
        columns = _postings(pairs, np.repeat(doc, n_pairs))
        yield {"block": pa.array(np.full(len(columns["a"]), block))} | columns


def _with_all_columns(columns: dict[str, pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    rows = len(columns["block"])
    return pa.record_batch([columns.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)


def _index(docs: DataFrame, byte_file: str, piece_file: str, id_col: str, text_col: str) -> DataFrame:
    schema = pa.schema([("block", pa.int64()), ("slot", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
                        ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                        ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64()),
                        ("links", pa.int64()), ("planes", pa.list_(pa.binary()))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            start = chars = 0
            for i, text in enumerate(texts):
                chars += len(text or "")
                if i + 1 == len(texts) or i + 1 - start == BLOCK_DOCS or chars >= BLOCK_CHARS:
                    for columns in _index_block(_aligner(byte_file, piece_file), block, doc_ids[start:i + 1], texts[start:i + 1]):
                        yield _with_all_columns(columns, schema)
                    block, start, chars = block + 1, i + 1, 0

    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return stored(ids.mapInArrow(index, _INDEX))


def _pair_counts(index: DataFrame) -> DataFrame:
    return (index.where("a is not null").groupBy("a", "b")
            .agg(F.sum("docs").alias("docs"), F.sum("links").alias("links")))


def linked_pairs(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``a, b, docs, links``: how many documents link two token ids, and how often."""
    return _pair_counts(_index(docs, byte_file, piece_file, id_col, text_col))


def _return_scores(rows: pa.Table) -> pa.Table:
    """Add a block's pair counts to the documents in their bitmaps."""
    docs = rows.filter(rows["slot"].is_valid()).sort_by("slot")
    pairs = rows.filter(rows["slot"].is_null()).combine_chunks()
    best, total = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    if len(pairs):
        planes = pairs["planes"].combine_chunks()
        planes = planes.chunk(0) if isinstance(planes, pa.ChunkedArray) else planes
        starts = np.diff(planes.offsets.to_numpy())
        pair = np.repeat(np.arange(len(pairs)), starts)
        bit = np.arange(len(pair)) - np.repeat(np.cumsum(starts) - starts, starts)
        doc, bitmap = _expand(planes.flatten())
        times = np.int64(1) << bit[bitmap]
        np.add.at(total, doc, times * pairs["links"].to_numpy()[pair[bitmap]])
        np.add.at(best, doc, times * pairs["best"].to_numpy()[pair[bitmap]])
    return pa.table({**{c: docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
                     "n_best": best, "count_sum": total, "groups_sha256": docs["groups_sha256"]})


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """How the tokens of each text agree between two tokenizers.

    ``byte_file`` is a byte-level tokenizer of the tokenizers library, which
    encodes a space and the text; ``piece_file`` is a sentencepiece model that
    adds this space itself. Both files must exist on every machine. Special
    tokens inside texts are plain text.

    Returns a row per document: ``doc_id``; tokens of each kind ``n_a, n_b``;
    ``n_groups`` between common ends; ``n_links``; ``n_best``, the links whose
    count in the corpus is the highest of their piece; ``count_sum``, the sum of
    these counts; and ``groups_sha256``, the checksum of the groups written as
    ``a1,a2|b1;a3|b2``. A NULL or empty text, and one that the tokens do not
    spell byte for byte, has zeros and an empty checksum. Rows with equal or
    NULL ids are documents of their own. Other columns are ignored.
    """
    index = _index(docs, byte_file, piece_file, id_col, text_col)
    top = F.max("links").over(Window.partitionBy("b"))  # at most one row for each id of the other vocabulary
    scores = _pair_counts(index).select("a", "b", "links", (F.col("links") == top).cast("long").alias("best"))
    scored = index.where("a is not null").select("a", "b", "block", "planes").join(scores, ["a", "b"])
    rows = (index.where("slot is not null").select("block", "slot", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
            .unionByName(scored.select("block", "planes", "links", "best"), allowMissingColumns=True))
    return rows.groupBy("block").applyInArrow(
        _return_scores, f"doc_id long, {_DOC}, n_best long, count_sum long, groups_sha256 string")
