"""Best-fit packing of documents into training sequences of fixed size.

Documents are dealt by hash into shards of a few thousand rows, which Spark
packs side by side. Within a shard the longest pieces go first. Open sequences
are ordered by the room they have left; the search starts at the first one
with enough room and moves on to the next until it finds the tightest one
that holds neither the piece's source nor its duplicate cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that one task packs together.
SHARD_ROWS = 2_000


def best_fit(pieces: list[tuple[int, object, object]], capacity: int) -> list[list[int]]:
    """Sequences as lists of piece numbers, for pieces ``(size, source, cluster)``.

    A source or cluster of None conflicts with nothing.
    """
    bits: dict[tuple[int, object], int] = {}
    members: list[list[int]] = []
    taken: list[int] = []
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        size, *groups = pieces[i]
        own = 0
        for kind, group in enumerate(groups):
            if group is not None:
                own |= 1 << bits.setdefault((kind, group), len(bits))
        at = bisect_left(room, (size, -1))
        while at < len(room) and taken[room[at][1]] & own:
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence = capacity, len(members)
            members.append([])
            taken.append(0)
        members[sequence].append(i)
        taken[sequence] |= own
        if left > size:
            insort(room, (left - size, sequence))
    return members


def _pack_shard(capacity: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        cuts, pieces = [], []
        for doc_id, text, source, cluster in sorted(
                zip(*(table[c].to_pylist() for c in ("doc_id", "text", "source", "cluster"))),
                key=lambda row: (row[0] is None, row[0] or 0, row[3])):
            for start in range(0, max(len(text), 1), capacity - 1):
                piece = text[start:start + capacity - 1]
                cuts.append((doc_id, start, piece))
                pieces.append((len(piece) + 1, source, cluster))
        out = []
        for n, members in enumerate(best_fit(pieces, capacity)):
            ids, starts, texts = zip(*(cuts[i] for i in members))
            out.append(((key[0].as_py() << 32) + n, ids, starts, texts, sum(pieces[i][0] for i in members)))
        names = ["sequence_id", "doc_ids", "starts", "texts", "used"]
        kinds = [pa.int64(), pa.list_(table["doc_id"].type), pa.list_(pa.int64()), pa.list_(pa.string()), pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
    return run


def pack_documents(docs: DataFrame, capacity: int = 8192, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", cluster: Column | None = None) -> DataFrame:
    """One row per training sequence of at most ``capacity`` characters.

    Each piece takes its length plus one for an end mark. Longer texts are cut
    into full pieces and a rest; joined in order of ``starts``, the pieces of a
    document give its text again. No two documents in a sequence share a source
    or a duplicate ``cluster`` (by default, texts equal but for case). A NULL
    source conflicts with nothing; NULL and empty texts become an empty piece.
    Repeated rows are packed as often as they occur. An empty table gives no
    sequence. Other columns are ignored.

    Returns ``sequence_id, doc_ids, starts`` (character at which each piece
    begins in its text), ``texts`` and ``used``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    cluster = F.xxhash64(F.lower(text)) if cluster is None else cluster
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.col(source_col).alias("source"), cluster.alias("cluster"))
    shards = -(-docs.count() // SHARD_ROWS)
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, shards)))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.groupBy(shard.alias("shard")).applyInArrow(
        _pack_shard(capacity), f"sequence_id long, doc_ids array<{id_type}>, starts array<long>, "
                               "texts array<string>, used long")
