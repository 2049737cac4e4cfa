"""Merging batches of receipts and lines into the store sales fact.

Batch ``b`` lands its raw rows in bronze under ``batch_id=b`` (overwrite, so
a rerun lands them once). It can only change lines of receipts that it holds a
copy or a line of, so only those are resolved again. The fact is stored as
one part per batch. Part ``b`` holds the resolved lines over bronze batches up
to ``b`` whose grain (receipt id ignoring case, line number) no earlier part
holds: new lines, and lines whose receipt has only now arrived. The union of
all parts is the store sales fact.

The dimensions are stored beside the fact. A member keeps the key it got
first; new members get the next free keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.keys import surrogate_keys
from tillstar.plans import gold
from tillstar.plans.model import RetailModel
from tillstar.session import cut_lineage
from tillstar.sources.contracts import BRONZE
from tillstar.sources.raw import SourceSet, read_if_exists


def keep_keys(members: DataFrame, business_id: str, key: str, path: str) -> DataFrame:
    """``members`` with the keys stored at ``path``, to which new ids are added."""
    ids = members.select(business_id)
    known = read_if_exists(members.sparkSession, path)
    if known is not None:
        ids = ids.join(known, business_id, "left_anti")
    if known is None or not ids.isEmpty():
        last = 0 if known is None else known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        fresh = surrogate_keys(ids, [business_id], key)
        fresh.select(business_id, (F.col(key) + F.lit(last)).cast("int").alias(key)).write.mode("append").parquet(path)
    known = members.sparkSession.read.parquet(path)
    return members.join(known, business_id).select(key, *members.columns)


def merge_store_sales_batch(spark: SparkSession, batch_id: int, receipts: DataFrame, lines: DataFrame,
                            reference_dir: str, work_dir: str) -> DataFrame:
    """Merge one batch; returns the rows this batch added to the fact."""
    bronze, fact_dir = f"{work_dir}/bronze", f"{work_dir}/fact_store_sales"
    for table, df in (("pos_transactions", receipts), ("transaction_items", lines)):
        df.select(*BRONZE[table].column_names).write.mode("overwrite").parquet(
            f"{bronze}/{table}/batch_id={batch_id}")

    landed = {t: spark.read.parquet(f"{bronze}/{t}").where(F.col("batch_id") <= batch_id)
              for t in ("pos_transactions", "transaction_items")}
    fresh = {t: df.where(F.col("batch_id") == batch_id) for t, df in landed.items()}
    earlier_batches = {t: df.where(F.col("batch_id") < batch_id) for t, df in landed.items()}
    sources = SourceSet(spark, reference_dir)
    if all(df.isEmpty() for df in earlier_batches.values()):
        rows = fresh
    else:
        ids = [df.select(F.upper(F.trim("Transaction_ID")).alias("_own")) for df in fresh.values()]
        own = cut_lineage(ids[0].union(ids[1]).distinct())
        rows = {t: fresh[t].union(df.join(own, F.upper(F.trim(df["Transaction_ID"])) == own["_own"], "left_semi"))
                for t, df in earlier_batches.items()}
    for table, df in rows.items():
        sources = sources.with_table(table, df.select(*BRONZE[table].column_names))
    m = RetailModel(sources)

    dims = {}
    for name, (business_id, key) in gold.STORE_MEMBERS.items():
        # Customers are many, and numbering them anew each time would sort them all.
        members = m.customers if name == "dim_customer" else m.gold_table(name).drop(key)
        dim = keep_keys(members, business_id, key, f"{work_dir}/keys/{name}")
        dim.write.mode("overwrite").parquet(f"{work_dir}/{name}/batch_id={batch_id}")
        dims[name] = spark.read.parquet(f"{work_dir}/{name}/batch_id={batch_id}")

    resolved = gold.resolved_store_lines(m.transaction_items, m.pos_transactions, gold.keyed_members(dims))
    offset = 0
    earlier = read_if_exists(spark, fact_dir)
    if earlier is not None:
        earlier = earlier.where(F.col("batch_id") < batch_id)
        seen = earlier.select(F.upper("Transaction_Number").alias("_tn"), F.col("Transaction_Line_No").alias("_ln"))
        resolved = resolved.join(
            seen, (resolved["Receipt"] == seen["_tn"])
            & (resolved["Transaction_Line_No"] == seen["_ln"]), "left_anti")
        offset = earlier.agg(F.coalesce(F.max("Store_Sales_SK"), F.lit(0))).first()[0]
    part = gold.fact_store_sales(resolved)
    part = part.withColumn("Store_Sales_SK", F.col("Store_Sales_SK") + F.lit(offset))
    part.write.mode("overwrite").parquet(f"{fact_dir}/batch_id={batch_id}")
    return spark.read.parquet(f"{fact_dir}/batch_id={batch_id}")


def read_fact(spark: SparkSession, work_dir: str) -> DataFrame:
    """The merged fact: every part, in the fact's column order."""
    return spark.read.parquet(f"{work_dir}/fact_store_sales").select("Store_Sales_SK", *gold.STORE_FACT_COLUMNS)


def read_dimension(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """A dimension as the newest batch left it."""
    parts = spark.read.parquet(f"{work_dir}/{name}")
    newest = parts.agg(F.max("batch_id")).first()[0]
    return parts.where(F.col("batch_id") == newest).drop("batch_id")
