"""Exact dedup by content sort.

Normalised texts are range-partitioned by sampled splitters and sorted on
disk, so equal texts end up next to each other and one pass comparing
neighbours finds every group. The document id is part of the sort key:
a text with very many copies is spread over several partitions, and the runs
that touch a partition's edge are stitched together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import cut_lineage

#: Bytes of a text that order it before its digest does.
HEAD_BYTES = 32
_BATCH_ROWS = 10_000


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # bytes.lower() changes A-Z only
        content = [(t or "").encode().lower() for t in batch.column(1).to_pylist()]
        yield pa.record_batch({
            "doc_id": batch.column(0),
            "head": pa.array([c[:HEAD_BYTES] for c in content], pa.binary()),
            "digest": pa.array([hashlib.sha256(c).digest() for c in content], pa.binary()),
            "content": pa.array(content, pa.binary()),
        })


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted neighbours; a run is a stretch of equal texts."""
    part = TaskContext.get().partitionId()
    out: list[tuple] = []
    run_ids: list = []
    run_text, run_digest, at_start = None, None, True

    def close(at_end: bool) -> None:
        edge = at_start or at_end
        for i, doc_id in enumerate(run_ids):
            out.append((doc_id, run_digest, run_ids[0], len(run_ids), i == 0, part, edge))

    def flush() -> pa.RecordBatch:
        names = ["doc_id", "digest", "run_keep", "run_rows", "first", "part", "edge"]
        kinds = [id_type, pa.binary(), id_type, pa.int64(), pa.bool_(), pa.int32(), pa.bool_()]
        batch = pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
        out.clear()
        return batch

    for batch in batches:
        id_type = batch.column(0).type
        for doc_id, digest, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if run_ids and (digest != run_digest or text != run_text):
                close(at_end=False)
                run_ids, at_start = [], False
            if not run_ids:
                run_text, run_digest = text, digest
            run_ids.append(doc_id)
        if len(out) >= _BATCH_ROWS:
            yield flush()
    if run_ids:
        close(at_end=True)
        yield flush()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document with the copy that stays for its text.

    Texts are equal when identical after lower-casing A-Z. Of each group the
    row with the ``smallest`` or ``largest`` id stays. A NULL text counts as
    empty. A NULL id loses to any other id. Where rows share text and id,
    exactly one of them is kept. An empty table gives an empty result. Other
    columns are ignored.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    ids = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = ids.schema["doc_id"].dataType.simpleString()
    order = F.desc_nulls_last("doc_id") if keep == "largest" else F.asc_nulls_last("doc_id")
    content = ids.mapInArrow(_normalise, f"doc_id {id_type}, head binary, digest binary, content binary")
    ranged = (content.repartitionByRange("head", "digest", order)
              .sortWithinPartitions("head", "digest", "content", order)
              .select("doc_id", "digest", "content"))
    runs = cut_lineage(ranged.mapInArrow(
        _mark_runs, f"doc_id {id_type}, digest binary, run_keep {id_type}, run_rows long, "
                    "first boolean, part int, edge boolean"))
    # At most two runs of a partition touch its edges, so this list is short.
    edges = (runs.where("edge and first").groupBy("digest")
             .agg(F.min_by("run_keep", "part").alias("all_keep"), F.min("part").alias("all_part"),
                  F.sum("run_rows").alias("all_rows")))
    return runs.join(F.broadcast(edges), "digest", "left").select(
        "doc_id",
        F.when(F.col("all_part").isNull(), F.col("run_keep")).otherwise(F.col("all_keep")).alias("keep_id"),
        F.coalesce("all_rows", "run_rows").alias("group_size"),
        (F.col("first") & (F.col("part") == F.coalesce("all_part", "part"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
