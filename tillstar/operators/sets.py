"""Set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union without duplicates (one distinct; partial aggregation per side)."""
    return a.unionByName(b).distinct()


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda x, y: x.unionByName(y), dfs)


def add_default_member(dim: DataFrame, member: Mapping[str, object]) -> DataFrame:
    """Put one literal row (e.g. 'No Promotion') ahead of a dimension's rows.

    Columns missing from ``member`` are NULL; types follow ``dim``.
    """
    spark = dim.sparkSession
    cols = [F.lit(member.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    return spark.range(1).select(*cols).unionByName(dim)
