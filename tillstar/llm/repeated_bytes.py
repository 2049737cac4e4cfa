"""Removal of long byte strings that occur more than once in a corpus.

Positions are named by the text that follows them, as in prefix doubling:
Spark sorts positions by pairs of names, positions with a pair of their own
drop out, and the others get names for longer stretches, until the stretch
reaches the threshold. Names are 64-bit hashes of the text, so the name at an
offset needs no lookup.

Most positions are settled without being sorted themselves:

1. *Anchors* are positions whose eight bytes hash lowest in some window of
   ``reach`` positions. Every position is assigned to the first anchor at
   least ``reach - 1`` bytes on. Equal strings of the threshold's length have
   that anchor in the same place, followed by equal bytes.
2. Spark sorts anchors by the name of those bytes and the name of the whole
   stretch that any string of their positions can touch. With a unique first
   name, no string repeats. With a repeated pair, all of them do.
3. What remains lies near the ends of matches. These positions are sorted by
   the names of the first and second half of their string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import maybe_in, stored

_GRAM = 8
#: Long texts are named in stretches of this many bytes, with some overlap.
_STEP = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of the 256 bytes, powers of an odd base, and their inverses mod 2**64."""
    base = 0xD1342543DE82EF95
    values = _mix(_mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)))
    both = []
    for factor in (base, pow(base, -1, 2**64)):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return values, *both


class Names:
    """Hashes of any stretches of one text, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = 1 << 16
        while size <= len(data):
            size *= 2
        values, powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts]).view(np.int64)


def _extreme(x: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest value of each window of ``size``."""
    width = 1
    while width < size:
        step = min(width, size - width)
        x = pick(x[:-step], x[step:])
        width += step
    return x


def anchors(names: Names, size: int, reach: int) -> np.ndarray:
    """Positions that hold the smallest hash of some window of ``reach`` positions."""
    at = np.arange(size - _GRAM + 1)
    ranks = (names.of(at, at + _GRAM).view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    lowest = np.pad(_extreme(ranks, reach, np.minimum), reach - 1)
    return np.flatnonzero(_extreme(lowest, reach, np.maximum) == ranks)


def _reach(threshold: int) -> int:
    return threshold // 4 - 4


def anchor_names(data: np.ndarray, threshold: int) -> np.ndarray:
    """Rows ``name of what follows, name of the whole stretch, first, last``:
    an anchor and the positions assigned to it."""
    reach, size = _reach(threshold), len(data)
    if size < threshold:
        return np.empty((4, 0), np.int64)
    found, pad = [], 4 * threshold
    for start in range(0, size, _STEP):
        low, high = max(0, start - pad), min(size, start + _STEP + pad)
        names = Names(data[low:high])
        at = anchors(names, high - low, reach)
        before = np.r_[-reach, at[:-1]] if low == 0 else np.r_[at[0], at[:-1]]
        first = np.maximum(before - reach + 2, 0)
        last = np.minimum(at - reach + 1, high - low - threshold)
        own = (at + low >= start) & (at + low < start + _STEP) & (first <= last)
        at, first, last = at[own], first[own], last[own]
        follows = np.minimum(at + threshold + 2 - 2 * reach, high - low)
        found.append(np.vstack([names.of(at, follows), names.of(first, last + threshold), first + low, last + low]))
    return np.hstack(found)


def _name_anchors(threshold: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, docs, waiting = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append(anchor_names(np.frombuffer(text.as_buffer(), np.uint8), threshold))
                docs.append(np.full(rows[-1].shape[1], doc))
                waiting += len(docs[-1])
                if waiting > 100_000:
                    yield _batch(["follows", "stretch", "first", "last", "doc"], [*np.hstack(rows), np.concatenate(docs)])
                    rows, docs, waiting = [], [], 0
            if rows:
                yield _batch(["follows", "stretch", "first", "last", "doc"], [*np.hstack(rows), np.concatenate(docs)])
    return run


def _batch(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns], names=names)


def _together(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The number columns of a whole partition."""
    table = list(batches)
    return [np.concatenate([b.column(i).to_numpy() for b in table]) for i in range(table[0].num_columns)] if table else []


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: whether a row begins a group, and each row's group."""
    begins = np.ones(len(keys[0]), bool)
    begins[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return begins, np.cumsum(begins) - 1


def _settle_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep repeats and open questions.

    A group at the partition's edge may go on next door, so its stretches are
    asked about as well. Of equal stretches one is asked about, for the others
    in its group to meet it.
    """
    columns = _together(batches)
    if not columns:
        return
    follows, stretch, first, last, doc = columns
    _, group = _groups(follows)
    begins, inner = _groups(follows, stretch)
    repeats = np.bincount(inner)[inner] > 1
    varied = np.bincount(group[begins])[group] > 1
    edge = (group == 0) | (group == group[-1])
    ask = begins & (varied | edge)
    keep = repeats | ask
    yield _batch(["doc", "first", "last", "repeats", "ask"], [x[keep] for x in (doc, first, last, repeats, ask)])


def _name_halves(threshold: int) -> Callable:
    """Names of both halves of every string that starts in the ranges asked about."""
    half = threshold // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                ranges = sorted((r["first"], r["last"], r["repeats"]) for r in ranges)
                at = 0
                while at < len(ranges):
                    low = ranges[at][0]
                    to = at + 1
                    while to < len(ranges) and ranges[to][1] < low + _STEP:
                        to += 1
                    start = np.concatenate([np.arange(a, b + 1) for a, b, _ in ranges[at:to]]) - low
                    settled = np.concatenate([np.full(b + 1 - a, r) for a, b, r in ranges[at:to]])
                    names = Names(data[low:ranges[to - 1][1] + threshold])
                    yield _batch(["left", "right", "doc", "place"], [
                        names.of(start, start + half), names.of(start + half, start + threshold),
                        np.full(len(start), doc), (start + low) * 2 + settled])
                    at = to
    return run


def _settle_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = _together(batches)
    if columns:
        left, right, doc, place = columns
        _, group = _groups(left, right)
        repeats = (np.bincount(group)[group] > 1) & (place % 2 == 0)
        yield _batch(["doc", "first", "last"], [doc[repeats], place[repeats] // 2, place[repeats] // 2])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
            raw, spans = text.as_buffer(), []
            for first, end in sorted((r["first"], r["end"]) for r in ranges or ()):
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([first, end])
            cuts = [0, *(x for span in spans for x in span), len(raw)]
            out.append((len(raw), [{"start": a, "stop": b} for a, b in spans],
                        b"".join(raw[a:b].to_pybytes() for a, b in zip(cuts[::2], cuts[1::2]))))
        n_bytes, spans, kept = zip(*out) if out else ((), (), ())
        yield pa.record_batch({
            "doc_id": batch.column(0), "n_bytes": pa.array(n_bytes, pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            "kept": pa.array(kept, pa.binary())})


def remove_repeated_bytes(docs: DataFrame, threshold: int = 400, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Each text without the bytes of strings that also start elsewhere.

    A byte goes when some ``threshold`` bytes around it (24 at least) occur a
    second time, in another document or the same one, overlaps included. Strings
    are judged on the input, so every copy goes. A NULL text counts as empty. A
    row that repeats id and text is another document. NULL ids are treated like
    others. Other columns are ignored.

    Returns ``doc_id, n_bytes, spans`` (removed runs, by byte) and ``kept``, the
    remaining bytes, which may break a character.
    """
    if threshold < 24:
        raise ValueError("threshold must be at least 24 bytes")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    order = ("follows", "stretch", "doc", "first")
    found = stored(texts.select("doc", "text")
                   .mapInArrow(_name_anchors(threshold), "follows long, stretch long, first long, last long, doc long")
                   .repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_settle_anchors, "doc long, first long, last long, repeats boolean, ask boolean"))

    asked = found.where("ask").groupBy("doc").agg(F.collect_list(F.struct("first", "last", "repeats")).alias("ranges"))
    strings = (maybe_in(texts.select("doc", "text"), found.where("ask")).where("maybe")
               .join(asked, "doc").select("doc", "text", "ranges")
               .mapInArrow(_name_halves(threshold), "left long, right long, doc long, place long"))
    settled = (strings.repartition("left", "right").sortWithinPartitions("left", "right")
               .mapInArrow(_settle_strings, "doc long, first long, last long"))
    repeats = stored(found.where("repeats").select("doc", "first", "last").union(settled))

    spans = repeats.groupBy("doc").agg(
        F.collect_list(F.struct("first", (F.col("last") + threshold).alias("end"))).alias("ranges"))
    split = maybe_in(texts, repeats)
    schema = "doc_id {}, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary".format(
        texts.schema["doc_id"].dataType.simpleString())
    touched = split.where("maybe").join(spans, "doc", "left").select("doc_id", "text", "ranges").mapInArrow(_kept, schema)
    whole = split.where("not maybe").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start: bigint, stop: bigint>>").alias("spans"), F.col("text").alias("kept"))
    return touched.union(whole)
