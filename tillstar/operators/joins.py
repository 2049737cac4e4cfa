"""Join building blocks.

The planner and adaptive execution choose each join's strategy from the sizes
of its sides in bytes, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_with_default(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Column | Sequence[str],
    defaults: Mapping[str, Column | object],
) -> DataFrame:
    """Left join to a lookup; a miss gets the default of each looked-up column.

    ``lookup`` must carry the join key(s) and the columns named in
    ``defaults``.
    """
    joined = df.join(lookup, on, "left")
    for col_name, default in defaults.items():
        fill = default if isinstance(default, Column) else F.lit(default)
        joined = joined.withColumn(col_name, F.coalesce(F.col(col_name), fill))
    return joined


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is NULL or matches no parent key."""
    pk = parent_key or child_key
    keys = parent.select(F.col(pk).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.join(keys, child[child_key] == keys["_parent_key"], "left_anti")


def spread_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` shuffled by ``key`` into the session's full number of shuffle partitions.

    Adaptive execution merges shuffle partitions by their compressed size. Where one
    task then joins, sorts and groups them, their rows take many times that size in
    memory; partitions shuffled here are not merged."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
