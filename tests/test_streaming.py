"""Streaming and incremental jobs survive restarts without loss or repeats."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from tests.helpers import bronze_frame, rows
from tillstar.plans import gold
from tillstar.plans.silver import silver_pos_transactions
from tillstar.streaming import (
    daily_store_sales_stream,
    dedup_receipts,
    ingest_lines,
    merge_store_sales_batch,
    read_daily_store_sales,
    read_dimension,
    read_fact,
)


def test_line_ingest_exactly_once_across_restarts(spark, scratch):
    lines = [(i, f"TX{i % 3}", 5, None, 1, Decimal("1.00")) for i in range(6)] + [(1, "TX1", 5, None, 1, Decimal("1.00"))]
    for part in (lines[:3], lines[3:]):
        bronze_frame(spark, "transaction_items", part).write.mode("append").parquet(scratch + "/src")
        ingest_lines(spark, scratch + "/src", scratch + "/bronze", scratch + "/ckpt")
        ingest_lines(spark, scratch + "/src", scratch + "/bronze", scratch + "/ckpt")
    assert rows(spark.read.parquet(scratch + "/bronze")) == sorted(lines, key=lambda t: tuple((v is None, v) for v in t))


def test_receipt_dedup_stream_keeps_one_copy_per_id(spark, scratch):
    t = "2024-01-01 10:00:00"
    # Re-sent copies differ only in the spelling of the id, as in the extracts.
    batches = [[("TX1", 1, None, None, None, t), ("TX2", 1, None, None, None, "bad")],
               [("tx1 ", 1, None, None, None, t), (" TX3", 1, None, None, None, t), ("TX2 ", 1, None, None, None, "bad")],
               [("TX3", 1, None, None, None, t), ("TX1", 1, None, None, None, t)]]
    for b in batches:
        bronze_frame(spark, "pos_transactions", b).write.mode("append").parquet(scratch + "/src")
        dedup_receipts(spark, scratch + "/src", scratch + "/silver", scratch + "/ckpt")
    got = sorted(r.Transaction_ID.upper() for r in spark.read.parquet(scratch + "/silver").collect())
    batch = silver_pos_transactions(bronze_frame(spark, "pos_transactions", [r for b in batches for r in b]))
    assert got == ["TX1", "TX3", "TX3"]
    assert got == sorted(r.Transaction_ID.upper() for r in batch.collect())


def test_receipt_dedup_keeps_ids_on_disk_in_any_session(spark, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    usual = spark.conf.get(key)
    spark.conf.unset(key)
    try:
        bronze_frame(spark, "pos_transactions", [("TX1", 1, None, None, None, "2024-01-01 10:00:00")] * 2).write.parquet(scratch + "/src")
        dedup_receipts(spark, scratch + "/src", scratch + "/silver", scratch + "/ckpt")
        assert spark.conf.get(key, None) is None
    finally:
        spark.conf.set(key, usual)
    assert spark.read.parquet(scratch + "/silver").count() == 1
    assert "RocksDB" in Path(scratch, "ckpt/offsets/0").read_text()


def test_fact_merge_is_idempotent_and_waits_for_receipts(spark, small_dir, scratch):
    from tillstar.plans.model import RetailModel
    from tillstar.sources.raw import SourceSet

    src = SourceSet(spark, small_dir)
    receipts, lines = src.raw("pos_transactions"), src.raw("transaction_items")
    r_ids = [r.Transaction_ID for r in receipts.select("Transaction_ID").collect() if r.Transaction_ID is not None]
    half = set(r_ids[: len(r_ids) // 2])
    first_r = receipts.where(receipts.Transaction_ID.isin(half))
    second_r = receipts.where(~receipts.Transaction_ID.isin(half) | receipts.Transaction_ID.isNull())
    merge_store_sales_batch(spark, 0, first_r, lines, small_dir, scratch)
    merge_store_sales_batch(spark, 1, second_r, lines.limit(0), small_dir, scratch)
    merge_store_sales_batch(spark, 1, second_r, lines.limit(0), small_dir, scratch)
    merged = read_fact(spark, scratch)
    full = RetailModel(src).fact_store_sales
    cols = ["Transaction_Number", "Transaction_Line_No", "Quantity", "Net_Sales_Amount"]
    assert merged.count() == full.count()
    assert merged.select(cols).exceptAll(full.select(cols)).count() == 0
    assert merged.select("Store_Sales_SK").distinct().count() == merged.count()


def _small_chain(spark, folder: str, customers: list[int]) -> None:
    """One store, till, employee and product, and the given customers."""
    tables = {
        "customers": [(c, "Ann", "Lee", "F", "Ulm", "Gold", "a@b.c") for c in customers],
        "products": [(7, "S7", "Tea", 1, 1, "1 kg")], "brands": [(1, "Own")], "departments": [(1, "Food")],
        "stores": [(1, "Main", "Ulm", "BW", "South", "2020-01-01")], "registers": [(1, 1, 1)],
        "employees": [(1, "Bo Ek", "M", "Clerk", 1, "2020-01-01")], "promotions": [],
    }
    for table, data in tables.items():
        bronze_frame(spark, table, data).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def test_resent_receipt_with_another_date_counts_once(spark, scratch):
    _small_chain(spark, scratch + "/lists", [1])
    bronze_frame(spark, "transaction_items", [
        (1, "TX1", 7, None, 2, Decimal("3.00")), (2, "TX2", 7, None, 1, Decimal("5.00"))]).write.parquet(scratch + "/lines")
    for batch in ([("TX1", 1, 1, 1, 1, "2024-01-02 10:00:00"), ("TX2", 1, 1, 1, 1, "2024-01-03 10:00:00")],
                  [("tx1", 1, 1, 1, 1, "2024-01-01 10:00:00")]):
        bronze_frame(spark, "pos_transactions", batch).write.mode("append").parquet(scratch + "/receipts")
        daily_store_sales_stream(spark, scratch + "/receipts", scratch + "/lines", scratch + "/lists", scratch + "/work")
        daily_store_sales_stream(spark, scratch + "/receipts", scratch + "/lines", scratch + "/lists", scratch + "/work")
    got = sorted((r.receipts, r.lines, r.net_sales) for r in read_daily_store_sales(spark, scratch + "/work").collect())
    assert got == [(1, 1, Decimal("5.00")), (1, 1, Decimal("6.00"))]


def test_new_files_of_both_streams_are_counted_in_one_run(spark, scratch):
    _small_chain(spark, scratch + "/lists", [1])
    for day, chunk in ((1, "TX1"), (2, "TX2")):
        bronze_frame(spark, "pos_transactions", [(chunk, 1, 1, 1, 1, f"2024-01-0{day} 10:00:00")]).write.mode("append").parquet(
            scratch + "/receipts")
        bronze_frame(spark, "transaction_items", [(day, chunk, 7, None, 1, Decimal("3.00")), (9, "TX1", 7, None, 1, Decimal("1.00"))][
            :day]).write.mode("append").parquet(scratch + "/lines")
        daily_store_sales_stream(spark, scratch + "/receipts", scratch + "/lines", scratch + "/lists", scratch + "/work")
    got = sorted((r.sale_date.day, r.receipts, r.lines, r.net_sales) for r in read_daily_store_sales(spark, scratch + "/work").collect())
    assert got == [(1, 1, 2, Decimal("4.00")), (2, 1, 1, Decimal("3.00"))]
    assert spark.read.parquet(scratch + "/work/progress").count() == 2


def test_dimension_keys_survive_new_members(spark, scratch):
    def merge(batch: int, customer: int) -> None:
        merge_store_sales_batch(
            spark, batch, bronze_frame(spark, "pos_transactions", [(f"TX{batch}", 1, 1, 1, customer, "2024-01-02 10:00:00")]),
            bronze_frame(spark, "transaction_items", [(batch, f"TX{batch}", 7, None, 1, Decimal("3.00"))]),
            scratch + "/lists", scratch + "/work")

    _small_chain(spark, scratch + "/lists", [50, 60])
    merge(0, 60)
    _small_chain(spark, scratch + "/lists", [10, 50, 55, 60])
    merge(1, 10)
    merge(0, 60)
    keys = {r.Customer_ID: r.Customer_Key for r in read_dimension(spark, scratch + "/work", "dim_customer").collect()}
    assert keys == {50: 1, 60: 2, 10: 3, 55: 4}
    assert sorted((r.Transaction_Number, r.Customer_Key) for r in read_fact(spark, scratch + "/work").collect()) == [
        ("TX0", 2), ("TX1", 3)]


def test_a_merge_does_not_number_all_customers(spark, scratch, monkeypatch):
    monkeypatch.setattr(gold, "dim_customer", None)
    _small_chain(spark, scratch + "/lists", [50, 60])
    added = merge_store_sales_batch(
        spark, 0, bronze_frame(spark, "pos_transactions", [("TX1", 1, 1, 1, 60, "2024-01-02 10:00:00")]),
        bronze_frame(spark, "transaction_items", [(1, "TX1", 7, None, 1, Decimal("3.00"))]), scratch + "/lists", scratch + "/work")
    assert [(r.Store_Sales_SK, r.Customer_Key) for r in added.collect()] == [(1, 2)]
