"""Continuous and incremental loads.

Sources arrive as Parquet files dropped into a folder, in arrival order.
Every job keeps its progress in a checkpoint folder on shared storage, so it
can be stopped at any point and restarted any number of times:

* ``ingest_lines`` appends each arriving receipt line to bronze exactly once
  (file sink with a commit log: a replayed micro-batch rewrites nothing).
* ``dedup_receipts`` keeps one receipt per id, ignoring case and trailing
  blanks, however late a copy arrives. The ids already seen live in a
  RocksDB state store on disk, not in memory.
* ``daily_store_sales_stream`` lands both raw streams in bronze and keeps the
  daily store sales table current; each run recomputes only the receipts that
  new rows belong to and adds the difference to the days they fall on.
* ``merge_store_sales_batch`` merges one batch of receipts and lines into
  the store sales fact, keyed by the fact's grain.

The jobs run with ``trigger(availableNow=True)``: they process what has
arrived and stop, which is also how a scheduler would run them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import receipt_key
from tillstar.plans.model import RetailModel
from tillstar.plans.silver import clean_receipts
from tillstar.session import SESSION_DEFAULTS, cut_lineage
from tillstar.sources.contracts import BRONZE
from tillstar.sources.raw import SourceSet, read_if_exists


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, unless the session names a
    state store of its own. Spark's default store holds every key on the heap."""
    chosen = spark.conf.get(STATE_STORE, None)
    if chosen is None:
        spark.conf.set(STATE_STORE, SESSION_DEFAULTS[STATE_STORE])
    try:
        yield
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE)


def _stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BRONZE[table].schema())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def ingest_lines(spark: SparkSession, source_dir: str, bronze_dir: str, checkpoint_dir: str,
                 max_files: int | None = None) -> None:
    """Append arriving receipt lines to bronze unchanged, exactly once."""
    q = (
        _stream(spark, source_dir, "transaction_items", max_files)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(bronze_dir)
    )
    q.awaitTermination()


def dedup_receipts(spark: SparkSession, source_dir: str, silver_dir: str, checkpoint_dir: str,
                   max_files: int | None = None) -> None:
    """Keep the first arriving copy of each receipt id (compared ignoring
    case and trailing blanks), then clean it as the batch transform does.

    The time filter runs after dedup, as in batch: a kept copy with bad time
    drops the receipt and later copies stay out."""
    raw = _stream(spark, source_dir, "pos_transactions", max_files)
    first = raw.where(F.col("Transaction_ID").isNotNull()).withColumn("_k", receipt_key("Transaction_ID"))
    first = first.dropDuplicates(["_k"]).drop("_k")
    cleaned = clean_receipts(first)
    with _state_on_disk(spark):
        q = (
            cleaned.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start(silver_dir)
        )
    q.awaitTermination()


def _landing(spark: SparkSession, bronze_root: str, table: str) -> DataFrame:
    """Everything landed so far for ``table``: its declared columns plus
    ``batch_id`` (empty before anything has landed)."""
    # A batch without rows leaves a folder without files, so the schema is given.
    schema = BRONZE[table].schema().add("batch_id", "long")
    landed = read_if_exists(spark, f"{bronze_root}/{table}", schema)
    return spark.createDataFrame([], schema) if landed is None else landed


#: What is added up for each receipt and each day of a store.
TOTALS = {"receipts": "bigint", "lines": "bigint", "quantity": "bigint", "gross_sales": "decimal(22,2)",
          "discount": "decimal(22,2)", "net_sales": "decimal(22,2)"}
DAY = ("sale_date", "Store_ID")


def _summed(df: DataFrame, *keys: str) -> DataFrame:
    """Totals by ``keys``, without groups that hold no receipt any more."""
    sums = df.groupBy(*keys).agg(*(F.sum(c).cast(kind).alias(c) for c, kind in TOTALS.items()))
    return sums.where(F.col("receipts") != 0)


PROGRESS_SCHEMA = "run bigint, pos_transactions bigint, transaction_items bigint"


def _progress(spark: SparkSession, work_dir: str) -> tuple[int, int, int]:
    """The newest finished run and the last batch of receipts and of lines in it."""
    done = read_if_exists(spark, f"{work_dir}/progress", PROGRESS_SCHEMA)
    newest = None if done is None else done.agg(F.max(F.struct("*")).alias("at")).first().at
    return (-1, -1, -1) if newest is None else tuple(newest)


def daily_store_sales_stream(spark: SparkSession, receipts_dir: str, lines_dir: str, reference_dir: str,
                             work_dir: str, max_files: int | None = None) -> None:
    """Keep the daily store sales under ``work_dir`` equal to those of
    everything that has arrived (see ``read_daily_store_sales``).

    State, all under ``work_dir``:

    * ``bronze/<table>``: landed rows by micro-batch;
    * ``per_receipt``: a ledger of each receipt's day, store and totals. A run adds
      what its receipts come to now and takes back what they came to before;
    * ``daily_store_sales``: the whole table as each run left it;
    * ``progress``: the finished runs and the batches they hold.

    Both streams land first. New rows change only receipts that they are a copy or a
    line of. Everything that has landed for those is recomputed with the batch
    rules: receipt dedup over all copies, the line join, dimension checks, repeat
    collapse. A run counts once its progress is written; one that was stopped
    earlier is done again from what has landed.
    Reference lists are read from ``reference_dir``."""
    bronze = f"{work_dir}/bronze"
    tables = {"pos_transactions": receipts_dir, "transaction_items": lines_dir}
    for table, src in tables.items():
        q = (
            _stream(spark, src, table, max_files)
            .writeStream.option("checkpointLocation", f"{work_dir}/_checkpoints/{table}")
            .trigger(availableNow=True)
            .foreachBatch(lambda df, bid, t=table: df.write.mode("overwrite").parquet(f"{bronze}/{t}/batch_id={bid}"))
            .start()
        )
        q.awaitTermination()

    finished, *done = _progress(spark, work_dir)
    landed = {t: _landing(spark, bronze, t) for t in tables}
    last = [df.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0] for df in landed.values()]
    if last == done:
        return
    run, ledger = finished + 1, f"{work_dir}/per_receipt"
    fresh = {t: df.where(F.col("batch_id") > upto) for (t, df), upto in zip(landed.items(), done)}
    rows = fresh
    if finished >= 0:
        ids = [df.select(F.upper(F.trim("Transaction_ID")).alias("_own")) for df in fresh.values()]
        own = cut_lineage(ids[0].union(ids[1]).distinct())
        rows = {t: fresh[t].union(_of_receipts(df.where(F.col("batch_id") <= upto), "Transaction_ID", own))
                for (t, df), upto in zip(landed.items(), done)}
    sources = SourceSet(spark, reference_dir)
    for table, df in rows.items():
        sources = sources.with_table(table, df)
    now = RetailModel(sources).store_lines.groupBy(
        F.col("Transaction_Date").alias("sale_date"), "Store_ID", F.col("Receipt").alias("_receipt"),
    ).agg(
        F.lit(1).cast("bigint").alias("receipts"), F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.sum("Gross_Sales_Amount").cast("decimal(22,2)").alias("gross_sales"),
        F.sum("Discount_Amount").cast("decimal(22,2)").alias("discount"),
        F.sum("Net_Sales_Amount").cast("decimal(22,2)").alias("net_sales"),
    )
    if finished >= 0:
        earlier = spark.read.parquet(*(f"{ledger}/run={i}" for i in range(run)))
        before = _summed(_of_receipts(earlier, "_receipt", own), *DAY, "_receipt")
        now = now.unionByName(before.select(*DAY, "_receipt", *((-F.col(c)).cast(kind).alias(c) for c, kind in TOTALS.items())))
    now.write.mode("overwrite").parquet(f"{ledger}/run={run}")
    days = spark.read.parquet(f"{ledger}/run={run}").select(*DAY, *TOTALS)
    if finished >= 0:
        days = days.union(spark.read.parquet(f"{work_dir}/daily_store_sales/run={finished}"))
    _summed(days, *DAY).write.mode("overwrite").parquet(f"{work_dir}/daily_store_sales/run={run}")
    at = [F.lit(n).cast("bigint").alias(c) for c, n in zip(("run", *tables), (run, *last))]
    spark.range(0, 1, numPartitions=1).select(*at).write.mode("append").parquet(f"{work_dir}/progress")


def _of_receipts(df: DataFrame, id_col: str, own: DataFrame) -> DataFrame:
    """Rows whose receipt id, in upper case and trimmed, is among ``own``."""
    return df.join(own, F.upper(F.trim(df[id_col])) == own["_own"], "left_semi")


def read_daily_store_sales(spark: SparkSession, work_dir: str) -> DataFrame:
    """Daily store sales as the newest finished run left them."""
    return spark.read.parquet(f"{work_dir}/daily_store_sales/run={_progress(spark, work_dir)[0]}")
