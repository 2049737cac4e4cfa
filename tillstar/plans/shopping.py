"""Reports on what customers buy together and when they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import id_match_key, money_sum
from tillstar.operators.keys import surrogate_keys
from tillstar.plans.model import RetailModel
from tillstar.session import cut_lineage


def products_bought_together(m: RetailModel) -> DataFrame:
    """How often two products share a store receipt, and how far that exceeds chance.

    Receipts with the same products are counted as one basket first, and pairs
    leave a basket one at a time, so a receipt with the whole range on it needs no
    more memory than its list of products."""
    lines = m.transaction_items.where("Transaction_ID is not null and Product_ID is not null")
    baskets = (lines.groupBy(id_match_key("Transaction_ID").alias("receipt"))
               .agg(F.array_sort(F.collect_set("Product_ID")).alias("products"))
               .groupBy("products").agg(F.count(F.lit(1)).alias("receipts")))
    single = baskets.select("receipts", F.explode("products").alias("product")).groupBy("product").agg(
        F.sum("receipts").alias("receipts"))
    total = baskets.agg(F.sum("receipts").alias("all_receipts"))
    first = baskets.select("receipts", "products", F.posexplode("products").alias("at", "product_a"))
    pairs = (first.select("receipts", "product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("receipts").alias("receipts_together")))
    a = single.select(F.col("product").alias("product_a"), F.col("receipts").alias("receipts_a"))
    b = single.select(F.col("product").alias("product_b"), F.col("receipts").alias("receipts_b"))
    lift = (F.col("receipts_together").cast("double") * F.col("all_receipts")
            / (F.col("receipts_a").cast("double") * F.col("receipts_b")))
    return pairs.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "receipts_together", "receipts_a", "receipts_b", lift.alias("lift"))


def customer_retention_by_cohort(m: RetailModel) -> DataFrame:
    """Customers who buy again in later months, by the month of their first purchase
    in either channel. Unlisted customers are left out."""
    def months(purchases: DataFrame, date: str) -> DataFrame:
        return purchases.select("Customer_ID", F.trunc(date, "month").alias("month")).distinct()

    bought = months(m.pos_transactions, "Transaction_Date").union(months(m.online_orders, "Order_Date"))
    per_customer = (bought.join(m.customers.select("Customer_ID"), "Customer_ID", "left_semi")
                    .groupBy("Customer_ID").agg(F.collect_set("month").alias("months")))  # one entry a month at most
    cohort = F.array_min("months")
    visits = per_customer.select(cohort.alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = visits.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("customers").alias("size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", (F.col("customers") / F.col("size")).alias("retention_rate"))


def fifths(df: DataFrame, scores: dict[str, str]) -> DataFrame:
    """``df`` with a score from 1 to 5 for each column in ``scores`` (value column to score column).

    A score is 1 plus the whole part of 5 x L / N for the L of N rows with a lower value. It
    rises where a value passes one of four others in sorted order. Only those four are
    looked up, so no sort runs in one task and no row is ranked twice."""
    for value, score in scores.items():
        ranked = surrogate_keys(df.select(value), [value], "place", "bigint")
        size = df.agg(F.count(F.lit(1)).alias("size"))
        marks = ranked.crossJoin(F.broadcast(size)).agg(*(
            F.max(F.when(F.col("place") == F.expr(f"({k} * size + 4) div 5"), F.col(value))).alias(f"mark{k}") for k in range(1, 5)))
        passed = sum((F.col(value) > F.col(f"mark{k}")).cast("int") for k in range(1, 5))
        df = df.crossJoin(F.broadcast(marks)).select(*df.columns, (passed + 1).alias(score))
    return df


def customer_value_scores(m: RetailModel) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they bought in either channel."""
    def purchases(lines: DataFrame, date: str, purchase: str) -> DataFrame:
        return (lines.groupBy("Customer_ID", purchase).agg(F.max(date).alias("last"), F.sum("Net_Sales_Amount").alias("net"))
                .drop(purchase))

    both = purchases(m.store_lines, "Transaction_Date", "Receipt").union(purchases(m.online_lines, "Order_Date", "Order_Number"))
    customers = both.groupBy("Customer_ID").agg(
        F.max("last").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"), money_sum("net").alias("net_sales"))
    return fifths(cut_lineage(customers), {
        "last_purchase": "recency_score", "purchases": "frequency_score", "net_sales": "monetary_score"})
