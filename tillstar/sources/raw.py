"""Reading raw source tables under their declared bronze schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.operators.checks import conform
from tillstar.sources.contracts import BRONZE


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet.
    Any other fault is raised."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class SourceSet:
    """The raw extracts in one folder, one Parquet file (or folder) per table,
    named ``<table>.parquet``.

    ``raw(name)`` returns the table under its declared schema: columns in
    declared order, cast with ANSI semantics.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def with_table(self, name: str, df: DataFrame) -> SourceSet:
        """A copy of this set where ``name`` is served by ``df``."""
        out = SourceSet(self.spark, self.root, {**self._overrides, name: df})
        return out

    def exists(self, name: str) -> bool:
        if name in self._overrides:
            return True
        return read_if_exists(self.spark, self.path(name)) is not None

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self._overrides.get(name)
            if df is None:
                df = self.spark.read.parquet(self.path(name))
            self._cache[name] = conform(df, BRONZE[name])
        return self._cache[name]

    @cached_property
    def available(self) -> list[str]:
        return [n for n in BRONZE if self.exists(n)]
