"""Plan shape: no Python evaluation, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tillstar.plans import gold, queries


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["daily_store_sales", "net_store_sales_by_month_department", "top_customers_by_net_sales",
                                  "fact_store_sales", "dim_customer", "channel_sales_by_month", "dropped_line_reasons"])
def test_no_python_or_cartesian_operators(spark, small_dir, name):
    text = plan_text(getattr(queries, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_reports_read_only_needed_tables(spark, small_dir):
    """Reports on the sales star read whole dimensions, whose contracts they hold; others leave customers alone."""
    text = plan_text(queries.channel_sales_by_month(spark, small_dir))
    assert [line for line in text.splitlines() if "ReadSchema" in line and "Email" in line] == []


@pytest.mark.parametrize("name", ["daily_store_sales", "basket_stats_by_store", "weekly_sales"])
def test_lines_are_shuffled_by_receipt_once(spark, small_dir, name):
    """Lines and receipts each move once for their join; repeats and baskets are folded where they lie."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        text = plan_text(getattr(queries, name)(spark, small_dir))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    moves = [line for line in text.splitlines() if "Arguments: hashpartitioning(" in line and "Receipt" in line]
    assert len(moves) == 2, moves


def test_lines_carry_only_what_does_not_follow(spark):
    """Gross, net and the receipt's spelling are left out of the shuffle, and come back exactly where they
    do not follow from the rest. The lines are made up."""
    d = Decimal
    lines = [("TX1", 1, 2, d("1.50"), d("3.00"), d("0.30"), d("2.70")), ("tx1", 2, 1, d("0.05"), d("0.05"), d("0.03"), d("0.03")),
             ("TX1", 3, 1, d("2.00"), d("9.00"), None, None), ("TX1", 4, 2_000_000_000, d("99999999.99"), d("1.00"), d("0.00"), d("1.00")),
             ("TX1", 5, 1, d("1.00"), None, None, None)]
    items = spark.createDataFrame([(n, i, 1, 1, *rest) for n, i, *rest in [*lines, lines[0]]], (
        "Transaction_ID string, Line_ID long, Product_ID long, Promotion_ID long, Quantity int, Unit_Price decimal(10,2), "
        "Sales_Amount decimal(12,2), Discount_Amount decimal(12,2), Net_Sales_Amount decimal(12,2)"))
    people = ("Customer_ID", "Store_ID", "Register_ID", "Employee_ID")
    pos = spark.createDataFrame([("Tx1", date(2024, 1, 1), 1, 1, 1, 1)], (
        "Transaction_ID string, Transaction_Date date, " + ", ".join(f"{c} long" for c in people)))
    members = {c: spark.createDataFrame([(1,)], f"{c} long") for c in (*people, "Product_ID", "Promotion_ID")}
    want = sorted((n, i, q, p, g, x or d(0), g if net is None else net) for n, i, q, p, g, x, net in lines)
    for checked in (True, False):
        found = gold.resolved_store_lines(items, pos, members, checked)
        assert tuple(found.columns) == gold.STORE_LINE_COLUMNS
        assert sorted(rows(found.select(*gold.STORE_LINE_COLUMNS[8:]))) == want
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(gold.resolved_store_lines(items, pos, members))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [part for part in text.split("\n\n") if "hashpartitioning(Receipt" in part]
    assert len(moved) == 2
    assert not [part for part in moved if "Gross_Sales_Amount" in part or "Transaction_Number" in part]


def test_joined_lines_keep_to_all_partitions(spark):
    """Partitions of lines are small in bytes and large once joined and sorted, so they are not merged.
    The lines are made up."""
    items = spark.range(40).selectExpr("'T' || id as Transaction_ID", "id as Line_ID", "1L as Product_ID", "1L as Promotion_ID",
                                       "1 as Quantity", *(f"cast(1 as decimal({n},2)) as {c}" for n, c in (
                                           (10, "Unit_Price"), (12, "Sales_Amount"), (12, "Discount_Amount"), (12, "Net_Sales_Amount"))))
    people = ("Customer_ID", "Store_ID", "Register_ID", "Employee_ID")
    pos = items.selectExpr("Transaction_ID", "date'2024-01-01' as Transaction_Date", *(f"1L as {c}" for c in people))
    members = {c: spark.range(1, 2).toDF(c) for c in (*people, "Product_ID", "Promotion_ID")}
    for checked in (True, False):
        lines = gold.resolved_store_lines(items, pos, members, checked)
        assert lines.select(F.spark_partition_id()).distinct().count() == 4
    lines = items.selectExpr("Line_ID as Order_ID", "Line_ID as Order_Item_ID", *items.columns[2:])
    orders = items.selectExpr("Line_ID as Order_ID", "date'2024-01-01' as Order_Date", "'x' as Order_Status", "1L as Customer_ID", "1L as Warehouse_ID")
    found = gold.resolved_online_lines(lines, orders, members | {"Warehouse_ID": spark.range(1, 2).toDF("Warehouse_ID")})
    assert found.select(F.spark_partition_id()).distinct().count() == 4
