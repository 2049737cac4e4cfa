"""Removal of repeated runs of lines, found by winnowing.

A run counts as repeated when it holds at least ``min_words`` words and
stands earlier in the corpus, by document id and line. Every shortest stretch
of lines with that many words is a window; its fingerprint is the smallest
line hash in it. Equal stretches choose equal fingerprints, so joining
positions by fingerprint meets every repeat. Windows are taken up to each line
and from each line on, which extends a match both ways to its first and last
whole line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BATCH_ROWS = 50_000


def windows(text: str | None, min_words: int) -> list[tuple[int, int, int, int]]:
    """``(fingerprint, digest, first line, last line)`` of each window.

    Lines are compared in lower case with white space collapsed; blank lines
    belong to the line above.
    """
    every = (text or "").split("\n")
    lines = [(i, words) for i, line in enumerate(every) if (words := line.lower().split())]
    if not lines:
        return []
    upto = [i - 1 for i, _ in lines[1:]] + [len(every) - 1]
    ends = np.cumsum([len(words) for _, words in lines])
    if ends[-1] < min_words:
        return []
    begins = np.r_[0, ends[:-1]]
    stops = np.searchsorted(ends, begins + min_words)          # shortest window from each line on
    starts = np.searchsorted(begins, ends - min_words, "right") - 1  # and up to each line
    n = len(lines)
    spans = {(a, b) for a, b in enumerate(stops.tolist()) if b < n}
    spans |= {(a, b) for b, a in enumerate(starts.tolist()) if a >= 0}
    hashes = np.array([xxhash.xxh3_64_intdigest(" ".join(words)) for _, words in lines], np.uint64).view(np.int64)
    return [(int(hashes[a:b + 1].min()), xxhash.xxh3_64_intdigest(hashes[a:b + 1].tobytes()) - 2**63,
             lines[a][0], upto[b]) for a, b in sorted(spans)]


def _windows_of(min_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []

            def flush() -> pa.RecordBatch:
                rows = np.array(found, np.int64).reshape(-1, 4)
                out = {name: batch.column(name).take(pa.array(at, pa.int64())) for name in ("doc_id", "key")}
                out |= {name: pa.array(rows[:, i]) for i, name in enumerate(("fp", "digest", "first", "last"))}
                return pa.record_batch(out)

            for i, text in enumerate(batch.column("text")):
                new = windows(text.as_py(), min_words)
                found += new
                at += [i] * len(new)
                if len(found) >= _BATCH_ROWS:
                    yield flush()
                    at, found = [], []
            yield flush()
    return run


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, key, runs`` for ``docs(doc_id, key, text)`` with lines to delete.

    ``runs`` lists first and last lines; they may overlap. Lines that belong to
    the first occurrence itself are never listed.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "key", "text").mapInArrow(
        _windows_of(min_words), f"doc_id {id_type}, key long, fp long, digest long, first long, last long")
    place = F.struct("doc_id", "key", "first", "last")
    origin = (found.groupBy("fp", "digest").agg(F.min(place).alias("origin"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    same_doc = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("key") == F.col("origin.key"))
    later = F.when(same_doc, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return (found.join(origin, ["fp", "digest"]).withColumn("first", later)
            .where(~(same_doc & (F.col("first") > F.col("last"))))
            .groupBy("doc_id", "key").agg(F.collect_set(F.struct("first", "last")).alias("runs")))


def _without(text: str, runs) -> str:
    lines = text.split("\n")
    gone = np.zeros(len(lines) + 1, np.int64)
    for run in runs:
        gone[run["first"]] += 1
        gone[run["last"] + 1] -= 1
    return "\n".join(line for line, g in zip(lines, np.cumsum(gone)) if not g)


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                        removed: str | None = None) -> DataFrame:
    """``docs`` without the runs of lines that stand earlier in the corpus.

    All rows and columns stay; only ``text_col`` changes, possibly to an empty
    text. ``removed`` names an added column with the number of deleted
    characters, line ends included. NULL texts stay NULL. NULL ids count as
    the earliest. Rows with equal id and text count as one document, so they
    do not delete each other's lines. Very long texts are read whole.
    """
    @F.pandas_udf("string")
    def cut(text: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else _without(t, r) for t, r in zip(text, runs)], dtype=object)

    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                        F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    runs = repeated_runs(keyed, min_words).select(F.col("doc_id").alias("id"), F.col("key").alias("id_key"), "runs")
    joined = keyed.drop("text").join(
        runs, keyed["doc_id"].eqNullSafe(F.col("id")) & (F.col("key") == F.col("id_key")), "left")
    text: Column = F.col("row").getField(text_col)
    changed = joined.withColumn("new", cut(text, F.col("runs")))
    columns = [F.col("new").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    if removed:
        columns.append((F.coalesce(F.length(text), F.lit(0)) - F.coalesce(F.length("new"), F.lit(0))).alias(removed))
    return changed.select(*columns)
