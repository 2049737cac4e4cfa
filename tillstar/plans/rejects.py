"""Accounting for every raw row that does not reach silver or the fact.

Both jobs avoid per-row windows over a key. Identical raw rows are first
folded into (row, copies) variants by a partial-aggregated group-by, and
the survivor of a key is the smallest variant, found by a second grouped
aggregate. A key that holds a third of all rows therefore costs a few
variant rows, never one task sorting all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import id_match_key, parse_timestamp, receipt_key
from tillstar.operators.sets import union_all
from tillstar.session import cut_lineage


def dedup_variants(raw: DataFrame, key: Column) -> DataFrame:
    """Distinct raw rows of a deduplicated table with their copy count and
    how many of those copies survive dedup (1 for one copy of the smallest
    row of each key, else 0). Columns: ``_key``, ``row`` (struct), ``n``,
    ``kept``. NULL keys have ``kept`` 0."""
    cols = raw.columns
    row = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)])
    variants = raw.groupBy(key.alias("_key"), row.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    survivors = variants.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("row").alias("_best"))
    joined = variants.join(survivors, "_key", "left")
    return joined.select(
        "_key", "row", "n",
        F.when(F.col("_key").isNotNull() & (F.col("row") == F.col("_best")), F.lit(1)).otherwise(F.lit(0)).alias("kept"),
    )


def rejected_rows(raw: DataFrame, table: str, key: Column | None, time_col: str | None = None,
                  positive: Sequence[str] = ()) -> DataFrame:
    """Raw rows a silver transform drops: (table_name, reason, row_json).

    Reasons, first that applies: ``null_id``, ``duplicate`` (deduplicated
    tables), ``bad_time``, ``bad_quantity``, ``bad_price``.

    Rows are judged as they are read. Only those whose key occurs more than once
    are stored and compared with each other."""
    bad = F.lit(None).cast("string")
    if time_col is not None:
        bad = F.when(parse_timestamp(F.col(time_col)).isNull(), F.lit("bad_time"))
    for col, name in zip(positive, ("bad_quantity", "bad_price")):
        bad = F.when(bad.isNotNull(), bad).when(F.col(col).isNull() | (F.col(col) <= 0), F.lit(name))
    missing = (F.col(raw.columns[0]) if key is None else key).isNull()
    without_id = raw.where(missing).withColumn("_reason", F.lit("null_id"))
    unfit = raw.where(~missing).withColumn("_reason", bad).where(F.col("_reason").isNotNull())
    parts = [without_id, unfit]
    if key is not None:
        ids = raw.where(~missing).groupBy(key.alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id")
        variants = dedup_variants(cut_lineage(raw.join(ids, key == F.col("_id"), "left_semi")), key)
        repeated = variants.select("n", "kept", "row.*").toDF("n", "kept", *raw.columns)
        copies = F.explode(F.sequence(F.lit(1), (F.col("n") - F.col("kept")).cast("int")))
        parts = [
            without_id, unfit.join(ids, key == F.col("_id"), "left_anti"),
            repeated.where("n > kept").select(*raw.columns, F.lit("duplicate").alias("_reason"), copies).drop("col"),
            repeated.where("kept = 1").select(*raw.columns, bad.alias("_reason")).where(F.col("_reason").isNotNull()),
        ]
    return union_all(parts).select(
        F.lit(table).alias("table_name"), F.col("_reason").alias("reason"), F.to_json(F.struct(*raw.columns)).alias("row_json"))


def silver_rejected_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Quarantine rows of the six sales and master tables."""
    return union_all([
        rejected_rows(raw["pos_transactions"], "pos_transactions", receipt_key("Transaction_ID"),
                      time_col="Transaction_Time"),
        rejected_rows(raw["transaction_items"], "transaction_items", None, positive=("Quantity", "Unit_Price")),
        rejected_rows(raw["online_orders"], "online_orders", F.col("Order_ID"), time_col="Order_Time"),
        rejected_rows(raw["online_order_items"], "online_order_items", None, positive=("Quantity", "Unit_Price")),
        rejected_rows(raw["customers"], "customers", F.col("Customer_ID")),
        rejected_rows(raw["products"], "products", F.col("Product_ID")),
    ])


def reject_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


def dropped_line_reasons(m) -> DataFrame:
    """Why each raw receipt line is or is not a row of the store sales fact.

    Reasons in order: null_line_id, bad_quantity, bad_price, no_receipt,
    walk_in, unknown_customer/product/store/register/employee/promotion,
    repeat (an exact copy of a line already counted), kept."""
    raw = m.raw("transaction_items")

    def known(df: DataFrame, dim: DataFrame, col: str) -> DataFrame:
        """``df`` with a flag that is true where ``col`` names a member."""
        ids = dim.select(F.col(col).alias("_id")).distinct().withColumn(f"_in_{col}", F.lit(True))
        return df.join(ids, df[col] == ids["_id"], "left").drop("_id")

    people = ("Customer_ID", "Store_ID", "Register_ID", "Employee_ID")
    receipts = m.pos_transactions.select(id_match_key("Transaction_ID").alias("_rk"), *people)
    for dim, col in zip((m.customers, m.stores, m.registers, m.employees), people):
        receipts = known(receipts, dim, col)
    # Of receipts whose ids differ in case only, a line counts with one that has all its members.
    missing = F.coalesce(F.greatest(*(F.when(F.col(f"_in_{c}").isNull(), 1).otherwise(0) for c in people)), F.lit(1))
    receipts = receipts.groupBy("_rk").agg(
        F.min(F.struct(missing, *people, *(f"_in_{c}" for c in people))).alias("_r")
    ).withColumn("_has_receipt", F.lit(True))

    line = raw.select(
        "Line_ID", F.trim(F.col("Transaction_ID")).alias("Transaction_ID"), "Product_ID",
        F.coalesce(F.col("Promotion_ID"), F.lit(0).cast("bigint")).alias("Promotion_ID"),
        "Quantity", "Unit_Price",
    )
    gross = F.col("Quantity").cast("decimal(10,0)") * F.col("Unit_Price")
    # Fold identical lines first: the rest of the plan works on distinct lines.
    folded = line.groupBy(*line.columns).agg(F.count(F.lit(1)).alias("n"))
    j = folded.withColumn("_rk", id_match_key("Transaction_ID")).join(receipts, "_rk", "left")
    j = j.select("*", *(F.col(f"_r.{c}") for p in people for c in (p, f"_in_{p}")))
    j = known(known(j, m.products, "Product_ID"), m.dim_promotion, "Promotion_ID")
    reason = (
        F.when(F.col("Line_ID").isNull(), "null_line_id")
        .when(F.col("Quantity").isNull() | (F.col("Quantity") <= 0), "bad_quantity")
        .when(F.col("Unit_Price").isNull() | (F.col("Unit_Price") <= 0), "bad_price")
        .when(F.col("_has_receipt").isNull(), "no_receipt")
        .when(F.col("Customer_ID").isNull(), "walk_in")
        .when(F.col("_in_Customer_ID").isNull(), "unknown_customer")
        .when(F.col("_in_Product_ID").isNull(), "unknown_product")
        .when(F.col("_in_Store_ID").isNull(), "unknown_store")
        .when(F.col("_in_Register_ID").isNull(), "unknown_register")
        .when(F.col("_in_Employee_ID").isNull(), "unknown_employee")
        .when(F.col("_in_Promotion_ID").isNull(), "unknown_promotion")
        .otherwise("kept")
    )
    g = F.when(F.col("Quantity").isNotNull() & F.col("Unit_Price").isNotNull(), gross)
    classified = j.select(reason.alias("reason"), "n", g.alias("g"))
    # A kept distinct line stands for one fact row; its other copies are repeats.
    expanded = classified.select(
        F.explode(F.when(F.col("reason") == "kept", F.array(
            F.struct(F.lit("kept").alias("reason"), F.lit(1).cast("bigint").alias("n")),
            F.struct(F.lit("repeat").alias("reason"), (F.col("n") - 1).alias("n")),
        )).otherwise(F.array(F.struct(F.col("reason").alias("reason"), F.col("n").alias("n"))))).alias("x"), "g",
    ).select("x.reason", "x.n", "g").where(F.col("n") > 0)
    return expanded.groupBy("reason").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.col("g") * F.col("n")).cast("decimal(22,2)").alias("gross_sales"),
    )
