"""Aggregation building blocks; all but ``repeated_groups`` use partial (map-side) aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import spread_by


def duplicate_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Key values held by more than one row, with their row count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def repeated_groups(df: DataFrame, key: Column, *others: Column) -> DataFrame:
    """How many groups hold more than one row, as ``duplicate_count``.

    Made for groups that hardly ever repeat: rows go to their groups by ``key`` at once,
    as counting them before the shuffle would keep nearly every row in memory."""
    keys = [k.alias(f"k{i}") for i, k in enumerate((key, *others))]
    groups = spread_by(df.select(*keys), "k0").groupBy(*(f"k{i}" for i in range(len(keys))))
    return groups.agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).alias("duplicate_count"))


def conditional_count(predicate: Column) -> Column:
    """Rows where ``predicate`` holds. NULL (not 0) over an empty input."""
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def string_agg_by(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ", alias: str = "joined") -> DataFrame:
    """Distinct non-NULL values joined by ``sep`` in sorted order."""
    return df.groupBy(*keys).agg(F.array_join(F.array_sort(F.collect_set(col)), sep).alias(alias))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, alias: str = "total") -> DataFrame:
    """Sum per group with NULL reported as 0."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(col), F.lit(0)).alias(alias))
