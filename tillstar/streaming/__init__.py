"""Incremental and streaming jobs: continuous ingestion, receipt dedup, live daily sales and fact merges."""

from tillstar.streaming.incremental import merge_store_sales_batch, read_dimension, read_fact
from tillstar.streaming.jobs import daily_store_sales_stream, dedup_receipts, ingest_lines, read_daily_store_sales

__all__ = ["merge_store_sales_batch", "read_fact", "daily_store_sales_stream", "dedup_receipts", "ingest_lines",
           "read_daily_store_sales", "read_dimension"]
