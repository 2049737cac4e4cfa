"""CSV ingestion as the extracts arrive.

Source files are UTF-8 (a byte-order mark is tolerated), CRLF line ends,
one header line per file, comma separated, no quoting, NULL as an empty
field. Fields bind by position to the declared schema; padding is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.session import cut_lineage
from tillstar.sources.contracts import TableContract

# Reader options matching how the extracts are delivered.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "sep": ",",
    "quote": "",
    "escape": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}

CORRUPT = "_corrupt_record"


class TooManyRejects(RuntimeError):
    """More rows failed to convert than the load allows."""


def csv_ingest(spark: SparkSession, paths: str | Sequence[str], contract: TableContract) -> DataFrame:
    """Read CSV files with the declared schema, binding fields by position.
    A value that does not convert fails the read."""
    reader = spark.read.schema(contract.schema()).options(**CSV_OPTIONS).option("mode", "FAILFAST")
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def csv_with_rejects(
    spark: SparkSession,
    paths: str | Sequence[str],
    contract: TableContract,
    max_errors: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """Split a CSV load into converted rows and rejected raw lines.

    The full parse is materialised once (reliable checkpoint) before it is
    split, so the corrupt-record column can be queried and both outputs
    come from the same parse. More than ``max_errors`` rejects fail the
    load with :class:`TooManyRejects`."""
    schema = StructType(contract.schema().fields + [StructField(CORRUPT, StringType(), True)])
    parsed = (
        spark.read.schema(schema).options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    parsed = cut_lineage(parsed)
    rejected = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"))
    good = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    n_rejected = rejected.count()
    if n_rejected > max_errors:
        raise TooManyRejects(f"{n_rejected} rows did not convert (limit {max_errors})")
    return good, rejected


def split_csv(spark: SparkSession, paths: str | Sequence[str], contract: TableContract) -> tuple[DataFrame, DataFrame]:
    """Lines that fit the declared schema, converted, and the others whole
    (``table_name, raw_line``).

    A line fits if it has all its fields, every field converts and no text is
    over its limit. Each side reads the files on its own, so nothing is stored."""
    fields = [StructField(c.name, StringType(), True) for c in contract.columns]
    lines = (spark.read.schema(StructType([*fields, StructField(CORRUPT, StringType(), True)])).options(**CSV_OPTIONS)
             .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
             .csv(paths if isinstance(paths, str) else list(paths)))
    bad = F.col(CORRUPT).isNotNull()
    for c in contract.columns:
        if c.type != "string":
            bad |= F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.type).isNull()
        elif c.max_length is not None:
            bad |= F.coalesce(F.length(c.name) > c.max_length, F.lit(False))
    # Fields are not quoted, so joining them gives the line back.
    line = F.concat_ws(",", *(F.coalesce(c.name, F.lit("")) for c in contract.columns))
    rejected = lines.where(bad).select(F.lit(contract.name).alias("table_name"), F.coalesce(CORRUPT, line).alias("raw_line"))
    return lines.where(~bad).select(*(F.col(c.name).cast(c.type) for c in contract.columns)), rejected


def reject_summary(good: DataFrame, rejected: DataFrame) -> DataFrame:
    """(outcome, rows): converted and rejected row counts of one load."""
    a = good.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("converted").alias("outcome"), "rows")
    b = rejected.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("rejected").alias("outcome"), "rows")
    return a.unionByName(b)
