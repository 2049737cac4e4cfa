"""Keep one whole row per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Drop rows with a NULL key, then keep one whole row per key.

    The survivor is the smallest row by ``order_by`` followed by every column
    in table order (NULLs first), so reruns pick the same row. The choice is a
    grouped ``min`` over a struct of the row: partial aggregation collapses
    repeats on the map side before the shuffle, so a key that holds a third of
    all rows costs one row per map task, not one huge sort in one task.

    ``keys`` may be expressions (for example a case-folded id); the output
    keeps the original columns only.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    order = list(order_by or [])
    filtered = df
    for k in key_cols:
        filtered = filtered.where(k.isNotNull())
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"c{i}") for i, c in enumerate(df.columns)]
    grouped = filtered.groupBy(*[k.alias(f"k{i}") for i, k in enumerate(key_cols)]).agg(
        F.min(F.struct(*fields)).alias("row")
    )
    # A plain key column is read from the grouping key, not the struct: a
    # consumer that needs only the key then prunes the struct away and the
    # plan becomes a distinct over one column.
    plain = {k: f"k{i}" for i, k in enumerate(keys) if isinstance(k, str)}
    return grouped.select(*[
        F.col(plain[c]).alias(c) if c in plain else F.col(f"row.c{i}").alias(c)
        for i, c in enumerate(df.columns)
    ])
