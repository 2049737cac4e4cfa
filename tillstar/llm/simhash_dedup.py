"""Near-duplicate groups from SimHash fingerprints and covering anchors.

Anchors are the code words of the perfect Hamming code over the low 63 bits:
every 63-bit word lies within one bit of exactly one anchor. Two fingerprints
that differ in ``max_bits`` bits meet halfway, so both lie within
``1 + ceil(max_bits / 2)`` bits of a common anchor. Each distinct fingerprint
is copied to all anchors in that radius (32 for two bits), and only
fingerprints at the same anchor are compared. No link is missed, and an
anchor never gathers more fingerprints than fit in its ball, however many
documents there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.storage import drop_listed, stored
from tillstar.session import cut_lineage

SEED = 42
_CODE_BITS = 63
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    stops = (ends[size - 1:] - 1).tolist()
    starts = [0, *ends[:len(stops) - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + _CHUNK], stops[at:at + _CHUNK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def anchor_flips(radius: int) -> np.ndarray:
    """Row s: the bit masks that lead from a word with syndrome s to its anchors.

    The syndrome is the xor of the positions (1 to 63) of the set bits; it is
    zero for anchors. Shorter rows repeat their last mask.
    """
    masks: list[list[int]] = [[] for _ in range(_CODE_BITS + 1)]
    for weight in range(radius + 1):
        for places in combinations(range(1, _CODE_BITS + 1), weight):
            syndrome = mask = 0
            for p in places:
                syndrome ^= p
                mask |= 1 << (p - 1)
            masks[syndrome].append(mask)
    width = max(map(len, masks))
    return np.array([m + m[-1:] * (width - len(m)) for m in masks], np.uint64)


def _to_anchors(flips: np.ndarray) -> Callable:
    low = np.uint64((1 << _CODE_BITS) - 1)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            syndrome = np.zeros(len(prints), np.int64)
            for p in range(1, _CODE_BITS + 1):
                syndrome ^= p * ((prints >> np.uint64(p - 1)) & np.uint64(1)).astype(np.int64)
            anchors = (prints & low)[:, None] ^ flips[syndrome]
            fresh = np.ones(anchors.shape, bool)
            fresh[:, 1:] = flips[syndrome][:, 1:] != flips[syndrome][:, :-1]
            yield pa.record_batch({
                "anchor": pa.array(anchors[fresh].view(np.int64)),
                "fp": pa.array(np.repeat(prints, fresh.sum(axis=1)).view(np.int64))})
    return spread


def _linked(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint at one anchor, the first member of its connected part."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    part = near.argmax(axis=1)
    while True:
        lower = np.where(near, part[None, :], len(prints)).min(axis=1)
        if (lower == part).all():
            return part
        part = lower


def _compare(max_bits: int) -> Callable:
    """Compare fingerprints that share an anchor; rows arrive sorted by anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            anchors, prints = rows[0], rows[1].view(np.uint64)
            starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else np.empty(0, int)
            sizes = np.diff(np.r_[starts, len(anchors)])
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
            a, b = [prints[pairs + 1]], [prints[pairs]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                group = prints[start:start + size]
                part = _linked(group, max_bits)
                moved = part != np.arange(size)
                a.append(group[moved])
                b.append(group[part[moved]])
            return pa.record_batch({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

        for batch in batches:
            rows = np.hstack([rest, np.vstack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])])
            if not rows.shape[1]:
                continue
            cut = np.searchsorted(rows[0], rows[0, -1])  # the last anchor may go on
            yield links(rows[:, :cut])
            rest = rows[:, cut:]
        yield links(rest)
    return run


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Fingerprints link when they differ in at most ``max_bits`` bits (0 to 4);
    a group is everything reachable over links and is named by its smallest
    document id. Documents without a word (NULL, empty, white space) have
    fingerprint zero and link like any other. Rows with a NULL id get a group
    too but never name one, unless no member has an id. Repeated rows stay
    repeated. An empty table gives an empty result. Other columns are ignored.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    ids = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "fp": pa.array(found, pa.int64())})

    id_type = ids.schema["doc_id"].dataType.simpleString()
    marked = cut_lineage(ids.mapInArrow(prints, f"doc_id {id_type}, fp long"))
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    flips = anchor_flips(1 + (max_bits + 1) // 2)
    at_anchor = (distinct.select("fp").mapInArrow(_to_anchors(flips), "anchor long, fp long")
                 .repartition("anchor").sortWithinPartitions("anchor"))
    parts = connected_components(at_anchor.mapInArrow(_compare(max_bits), "a long, b long"))
    named = distinct.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(names, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with only one row of each near-duplicate group.

    The row with the smallest id stays, or any one of those that share it. A
    row without an id stays only if no row of its group has one.
    """
    # Numbers are stored with the rows, as a second run could deal them otherwise.
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    doc_id = F.col("row").getField(id_col)
    rank = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "number")
    groups = simhash_groups(rows.select(rank.alias("rank"), F.col("row").getField(text_col).alias("text")),
                            "rank", "text", shingle, max_bits)
    copies = stored(groups.where("doc_id.number <> component_id.number").select(F.xxhash64("doc_id.number").alias("doc")))
    return drop_listed(rows, F.xxhash64("number"), copies).select("row.*")
