"""Contract checks as one-pass aggregates.

Spark's Parquet tables accept NULL in a NOT NULL column and do not enforce
text lengths, so the contract becomes data checks. All checks of a table are
conditional counts computed in a single aggregation (or as observed metrics
on the write itself), never one pass per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.aggregates import conditional_count
from tillstar.sources.contracts import TableContract


def contract_rules(df: DataFrame, contract: TableContract) -> dict[tuple[str, str], Column]:
    """(column, rule) -> predicate that is true on a breaching row."""
    rules: dict[tuple[str, str], Column] = {}
    present = set(df.columns)
    for col in contract.columns:
        if col.name not in present:
            continue
        if col.required:
            rules[(col.name, "required")] = F.col(col.name).isNull()
        if col.max_length is not None:
            rules[(col.name, "max_length")] = F.length(F.col(col.name)) > col.max_length
    return rules


def violation_metrics(df: DataFrame, contract: TableContract) -> list[Column]:
    """Aggregate columns counting breaches, named ``<column>|<rule>``."""
    return [
        F.coalesce(conditional_count(pred), F.lit(0)).alias(f"{c}|{r}")
        for (c, r), pred in contract_rules(df, contract).items()
    ]


def contract_violations(df: DataFrame, contract: TableContract, table_name: str) -> DataFrame:
    """(table_name, column_name, rule, violations) for every rule breached at least once."""
    metrics = violation_metrics(df, contract)
    if not metrics:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, rule string, violations bigint"
        )
    wide = df.agg(*metrics)
    stack = F.stack(
        F.lit(len(metrics)),
        *[x for m in wide.columns for x in (F.lit(m), F.col(f"`{m}`"))],
    ).alias("check", "violations")
    return (
        wide.select(stack)
        .where(F.col("violations") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            F.split("check", r"\|").getItem(0).alias("column_name"),
            F.split("check", r"\|").getItem(1).alias("rule"),
            F.col("violations").cast("bigint").alias("violations"),
        )
    )


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the contract's columns in order, cast to their declared types
    (ANSI casts: a value the type cannot hold fails the query)."""
    return df.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in contract.columns])


def require_contract(df: DataFrame, contract: TableContract, table_name: str) -> DataFrame:
    """``df`` as it is, failing the query on a row that breaks the contract.

    The check is a filter, so it also holds for columns that the query does
    not read."""
    good = F.lit(True)
    for (column, rule), broken in contract_rules(df, contract).items():
        message = F.lit(f"{table_name}.{column} breaks its contract ({rule})")
        good = F.when(broken, F.raise_error(message).cast("boolean")).otherwise(good)
    return df.where(good)


def enforce_contract(df: DataFrame, contract: TableContract, table_name: str) -> DataFrame:
    """Conform ``df`` to the contract and fail the query on a NULL in a
    required column or text over its limit. Each guard wraps its own column,
    so it runs inside the same scan and cannot be optimised away while the
    column is read."""
    out = []
    for c in contract.columns:
        col = F.col(c.name).cast(c.type)
        bad = None
        if c.required:
            bad = col.isNull()
        if c.max_length is not None:
            too_long = F.length(col) > c.max_length
            bad = too_long if bad is None else (bad | too_long)
        if bad is not None:
            col = F.when(bad, F.raise_error(F.lit(f"{table_name}.{c.name} breaks its contract"))).otherwise(col)
        out.append(col.cast(c.type).alias(c.name))
    return df.select(*out)
