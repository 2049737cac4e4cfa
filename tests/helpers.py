from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.contracts import BRONZE, CORE_SOURCES
from tillstar.sources.raw import SourceSet


def bronze_frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BRONZE[table].schema())


def source_set(spark: SparkSession, tables: dict[str, list[tuple]]) -> SourceSet:
    """A source set of small hand-made tables; missing core tables are empty."""
    frames = {t: bronze_frame(spark, t, tables.get(t, [])) for t in CORE_SOURCES}
    for t, rows in tables.items():
        frames[t] = bronze_frame(spark, t, rows)
    return SourceSet(spark, "/nonexistent", frames)


def _key(t: tuple) -> tuple:
    return tuple((1, "") if v is None else (0, v) for v in t)


def rows(df: DataFrame) -> list[tuple]:
    """Rows as tuples in a fixed order (NULLs last per column)."""
    return sorted((tuple(r) for r in df.collect()), key=_key)


def same(df: DataFrame, expected: list[tuple]) -> bool:
    """Order-insensitive comparison of a frame's rows with ``expected``."""
    got = rows(df)
    want = sorted((tuple(e) for e in expected), key=_key)
    if got != want:
        print("got ", got)
        print("want", want)
    return got == want
