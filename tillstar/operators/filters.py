"""Row filters used by the cleaning rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL."""
    return df.dropna(subset=list(cols))


def require_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed values are above zero (NULL, zero and negative go)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def require_timestamp(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose parsed time is NULL."""
    return df.where(F.col(col).isNotNull())
