"""Consecutive surrogate keys 1..n.

Keys follow the order of the business key, so the same data gets the same keys
whatever the table's size, its partitions or the session's settings.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import storage_root

_POSITION_BITS = 33


def list_keys(df: DataFrame, order_by: Sequence[str], name: str, key_type: str = "int",
              fail_on_repeat: str | None = None) -> DataFrame:
    """Number a reference list, which does not grow with the business, in one
    ordered window. ``fail_on_repeat`` fails the query with that text when two
    rows share ``order_by``."""
    w = Window.orderBy(*order_by)
    key = F.row_number().over(w)
    if fail_on_repeat is not None:
        same = F.lit(True)
        for c in order_by:
            same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
        key = F.when(same, F.raise_error(F.lit(f"{fail_on_repeat}: repeated key"))).otherwise(key)
    return df.select(key.cast(key_type).alias(name), *df.columns)


def surrogate_keys(df: DataFrame, order_by: Sequence[str], name: str, key_type: str = "int",
                   fail_on_repeat: str | None = None) -> DataFrame:
    """Number a table of any size like ``list_keys``.

    Rows are range-partitioned and sorted by ``order_by``, stored once, and
    numbered by partition and position. Equal keys share a partition, where a
    repeat is counted together with the rows."""
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return number_rows(ranged, name, key_type, order_by if fail_on_repeat else None, fail_on_repeat)


def number_rows(df: DataFrame, name: str, key_type: str = "bigint", unique: Sequence[str] | None = None,
                what: str | None = None) -> DataFrame:
    """Number the rows of a table as they lie.

    They are stored once in the shared folder, each with its place, so every later
    read gives the same numbers. Parquet holds them in a fraction of a checkpoint's
    size. Only the row totals of the partitions are brought together, one row each."""
    path = f"{storage_root(df.sparkSession)}/tillstar/numbered-{uuid4().hex}"
    df.withColumn("_place", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    placed = df.sparkSession.read.parquet(path)
    part = F.shiftright("_place", _POSITION_BITS)
    found = [F.count(F.lit(1)).alias("_n")]
    if unique:
        found.append(F.count_distinct(F.struct(*unique)).alias("_distinct"))
    totals = placed.groupBy(part.alias("_part")).agg(*found)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0))
    if unique:
        offset = F.when(F.col("_n") != F.col("_distinct"), F.raise_error(F.lit(f"{what}: repeated key"))).otherwise(offset)
    totals = totals.select("_part", offset.alias("_offset"))
    position = F.col("_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)) + 1
    return (placed.withColumn("_part", part).join(F.broadcast(totals), "_part")
            .select((F.col("_offset") + position).cast(key_type).alias(name), *df.columns))
