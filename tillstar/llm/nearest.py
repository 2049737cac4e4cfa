"""Exact nearest neighbours by block matrix products in eight bits.

Vectors are dealt into blocks, and every block of queries meets every block
of candidates in a tile. A tile multiplies the vectors rounded to eight bits.
The rounding of each vector is known, which bounds the error of each product:
pairs that cannot reach a query's ``k`` best are dropped. The others are
computed again from the original numbers, in double precision, and heaps merge
the best of all tiles. Nothing is lost to the rounding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

#: Bytes of the vectors in a block, at most about; a task holds two blocks.
BLOCK_BYTES = 1 << 24
#: Blocks of candidates into which small tables are dealt too, so that several tasks share the work.
LEAST_BLOCKS = 12
#: Products that are held at once.
_PRODUCTS = 1 << 22

_BLOCK = "block long, dim long, ids binary, vectors binary"
_FOUND = "queries long, ids binary, found binary, scores binary"


def _usable(vector: Column) -> Column:
    """True if all numbers are finite and one of them is not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pack(rows: pa.Table) -> pa.Table:
    """One row for a block of vectors, in ascending order of their ids."""
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    return pa.table({"block": rows["block"][:1], "dim": rows["dim"][:1], "ids": [rows["vec_id"].to_numpy().astype("<i8").tobytes()],
                     "vectors": pa.array([vectors.flatten().to_numpy().astype("<f8").tobytes()], pa.binary())})


def _blocks(vectors: DataFrame, count: int) -> DataFrame:
    """Vectors of equal length in packed blocks, ``count`` for each length."""
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    return dealt.groupBy("dim", "block").applyInArrow(_pack, _BLOCK)


class RoundedVectors:
    """Vectors as whole numbers from -127 to 127 times a scale, with the length of
    what the rounding took away."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
        self.codes = np.rint(vectors / self.scale).astype(np.int8)
        rounded = self.codes * self.scale
        self.length = np.linalg.norm(rounded, axis=1)
        self.lost = np.linalg.norm(vectors - rounded, axis=1)

    def products(self, other: RoundedVectors) -> tuple[np.ndarray, np.ndarray]:
        """All inner products and how far the exact ones may be from them."""
        # Sums of up to 1,040 products of eight-bit numbers are exact in single precision.
        exact = np.float32 if self.codes.shape[1] <= 1040 else np.float64
        near = (self.codes.astype(exact) @ other.codes.T.astype(exact)) * (self.scale * other.scale.T)
        off = np.outer(self.length, other.lost) + np.outer(self.lost, other.length + other.lost)
        return near, off + 1e-12 * np.outer(self.length + self.lost, other.length + other.lost)

    def part(self, rows: slice) -> RoundedVectors:
        out = object.__new__(RoundedVectors)
        out.scale, out.codes, out.length, out.lost = self.scale[rows], self.codes[rows], self.length[rows], self.lost[rows]
        return out


def _few_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows without the copies of a vector that have ``k + 1`` with smaller ids:
    these come before them for every query, one of them being the query at most."""
    _, same = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    starts = np.searchsorted(same[order], same[order])
    return np.sort(order[np.arange(len(order)) - starts <= k])


def tile_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query row, vec_id, score`` of the k best candidates in a tile, best first."""
    few = _few_copies(ids, vectors, k)
    ids, vectors = ids[few], vectors[few]
    left, right = RoundedVectors(queries), RoundedVectors(vectors)
    out = []
    step = max(1, _PRODUCTS // len(ids))
    for start in range(0, len(queries), step):
        near, off = left.part(slice(start, start + step)).products(right)
        own = query_ids[start:start + step, None] == ids
        lowest = np.where(own, -np.inf, near - off)
        # The k-th best lower bound is a score that k candidates reach.
        reach = np.partition(lowest, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
        row, column = np.nonzero((near + off >= reach) & ~own)
        for at in range(0, len(row), _PRODUCTS // 64):
            r, c = row[at:at + _PRODUCTS // 64], column[at:at + _PRODUCTS // 64]
            out.append((r + start, ids[c], (queries[r + start] * vectors[c]).sum(axis=1)))
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    row, found, score = (np.concatenate(column) for column in zip(*out))
    order = np.lexsort((found, -score, row))
    order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
    return row[order], found[order], score[order]


def _tiles(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(batch.num_rows):
                number, dim, *packed = (c[tile].as_py() for c in batch.columns)
                query_ids, ids = (np.frombuffer(packed[i], "<i8") for i in (0, 2))
                queries, vectors = (np.frombuffer(packed[i], "<f8").reshape(-1, dim) for i in (1, 3))
                row, found, score = tile_nearest(query_ids, queries, ids, vectors, k)
                # Every query has k places; those left over hold no number.
                place = np.arange(len(row)) - np.searchsorted(row, row)
                all_found, all_scores = np.zeros((len(query_ids), k), "<i8"), np.full((len(query_ids), k), np.nan, "<f8")
                all_found[row, place], all_scores[row, place] = found, score
                yield pa.record_batch([[number], [packed[0]], [all_found.tobytes()], [all_scores.tobytes()]],
                                      names=["queries", "ids", "found", "scores"])

    return search


def _merge(k: int):
    """Merge the tiles of each block of queries, which come one after the other."""
    def rows(ids: bytes, best: list[list[tuple[float, int]]]) -> pa.RecordBatch:
        sizes = [len(b) for b in best]
        flat = [pair for b in best for pair in b]
        return pa.record_batch({
            "query_id": np.repeat(np.frombuffer(ids, "<i8"), sizes),
            "rank": pa.array([i + 1 for n in sizes for i in range(n)], pa.int32()),
            "vec_id": pa.array([i for _, i in flat], pa.int64()), "score": pa.array([-s for s, _ in flat], pa.float64())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best = None, []
        for batch in batches:
            for _, ids, found, scores in zip(*(c.to_pylist() for c in batch.columns)):
                if ids != current:
                    if current is not None:
                        yield rows(current, best)
                    current, best = ids, [[]] * (len(ids) // 8)
                found, scores = (np.frombuffer(raw, kind).reshape(-1, k) for raw, kind in ((found, "<i8"), (scores, "<f8")))
                more = [list(zip(s[:n], f)) for s, f, n in zip((-scores).tolist(), found.tolist(), (~np.isnan(scores)).sum(axis=1))]
                best = [list(islice(heapq.merge(a, b), k)) if a and b else a or b for a, b in zip(best, more)]
        if current is not None:
            yield rows(current, best)

    return merge


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each query.

    ``queries`` is a condition that picks the query rows. Returns ``query_id,
    rank`` (from 1), ``vec_id, score``, nearest first; ties go to the smaller id.
    A query with fewer candidates gets them all.

    Vectors that are NULL, empty, zero, or hold a NULL or a number that is not
    finite take no part, and neither do rows without an id. Vectors are compared
    with those of equal length. Of rows with the same id the smallest vector
    counts. Other columns are ignored.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                            F.coalesce(queries, F.lit(False)).alias("asked")).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    single = stored(usable.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
                    .withColumn("dim", F.size("vector").cast("long")))
    size, asked = single.agg(F.sum("dim"), F.sum(F.when(F.col("asked"), F.col("dim")))).first()
    blocks, query_blocks = (8 * (n or 0) // BLOCK_BYTES + 1 for n in (size, asked))
    blocks = max(blocks, LEAST_BLOCKS)

    candidates = stored(_blocks(single, blocks))
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block")
    asking = stored(_blocks(single.where("asked"), query_blocks)).select(
        "dim", F.col("block").alias("queries"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), each)
    tiles = (asking.join(candidates, ["dim", "block"])
             .select("queries", "dim", "query_ids", "query_vectors", "ids", "vectors").mapInArrow(_tiles(k), _FOUND))
    return (stored(tiles).repartition("queries", "ids").sortWithinPartitions("queries", "ids")
            .mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double"))
