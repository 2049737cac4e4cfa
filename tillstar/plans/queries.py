"""Runnable queries: each takes (spark, source folder) and returns a DataFrame.

Tables and reports are built lazily from the source folder through a
:class:`RetailModel`; nothing is collected. Jobs whose result is the effect
of a load (bronze, silver and gold loads, reruns, load-log reports, the
quarantine of rejected rows) write to a fresh warehouse under the session's
shared storage (``spark.checkpoint.dir``) and report on what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.checks import enforce_contract
from tillstar.plans import forecast, quality, rejects, reports, shopping, supply
from tillstar.plans.loads import Interrupted, load_all, load_bronze, load_gold, load_log_report, load_silver, load_supply, stored_layers
from tillstar.plans.model import RetailModel
from tillstar.session import storage_root
from tillstar.sources.contracts import CORE_SOURCES, GOLD_STORE_STAR, SILVER
from tillstar.sources.raw import SourceSet
from tillstar.sources.warehouse import Warehouse, new_run_id


def model(spark: SparkSession, sf_dir: str) -> RetailModel:
    return RetailModel.open(spark, sf_dir)


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty warehouse folder under the shared storage root."""
    return Warehouse(spark, f"{storage_root(spark)}/tillstar/{purpose}-{new_run_id()}")


def _silver(name: str):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return enforce_contract(model(spark, sf_dir).silver_table(name), SILVER[name], f"silver.{name}")
    run.__name__ = f"silver_{name}"
    run.__doc__ = f"The cleaned {name} table, failing on a broken contract."
    return run


silver_brands = _silver("brands")
silver_departments = _silver("departments")
silver_customers = _silver("customers")
silver_employees = _silver("employees")
silver_stores = _silver("stores")
silver_registers = _silver("registers")
silver_products = _silver("products")
silver_promotions = _silver("promotions")
silver_pos_transactions = _silver("pos_transactions")
silver_transaction_items = _silver("transaction_items")
silver_online_orders = _silver("online_orders")
silver_online_order_items = _silver("online_order_items")
silver_payments = _silver("payments")
silver_inventory = _silver("inventory")
silver_product_suppliers = _silver("product_suppliers")
silver_deliveries = _silver("deliveries")


def _gold(name: str):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return model(spark, sf_dir).gold_table(name)
    run.__name__ = name
    run.__doc__ = f"The {name} table of the store sales star."
    return run


dim_date = _gold("dim_date")
dim_customer = _gold("dim_customer")
dim_product = _gold("dim_product")
dim_promotion = _gold("dim_promotion")
dim_store = _gold("dim_store")
dim_register = _gold("dim_register")
dim_employee = _gold("dim_employee")
fact_store_sales = _gold("fact_store_sales")


def _report(fn):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return fn(model(spark, sf_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


delivery_sla_by_provider = _report(supply.delivery_sla_by_provider)
inventory_reorder_list = _report(supply.inventory_reorder_list)
payment_reconciliation = _report(supply.payment_reconciliation)
supplier_cost_coverage = _report(supply.supplier_cost_coverage)
net_store_sales_by_month_department = _report(reports.net_store_sales_by_month_department)
daily_store_sales = _report(reports.daily_store_sales)
employee_sales = _report(reports.employee_sales)
basket_stats_by_store = _report(reports.basket_stats_by_store)
weekend_sales_by_region = _report(reports.weekend_sales_by_region)
weekly_sales = _report(reports.weekly_sales)
top_customers_by_net_sales = _report(reports.top_customers_by_net_sales)
top_products_by_department = _report(reports.top_products_by_department)
channel_sales_by_month = _report(reports.channel_sales_by_month)
promotion_performance = _report(reports.promotion_performance)
online_sales_by_month_warehouse = _report(reports.online_sales_by_month_warehouse)
customer_channel_overlap = _report(reports.customer_channel_overlap)
register_activity = _report(reports.register_activity)
online_lines_with_orders = _report(reports.online_lines_with_orders)
expired_promotion_lines = _report(reports.expired_promotion_lines)
approx_distinct_customers_by_store_month = _report(reports.approx_distinct_customers_by_store_month)
approx_basket_value_percentiles = _report(reports.approx_basket_value_percentiles)
dropped_line_reasons = _report(rejects.dropped_line_reasons)
loyalty_tier_sales = _report(reports.loyalty_tier_sales)
products_bought_together = _report(shopping.products_bought_together)
customer_retention_by_cohort = _report(shopping.customer_retention_by_cohort)
customer_value_scores = _report(shopping.customer_value_scores)
stock_reconciliation = _report(supply.stock_reconciliation)
store_sales_forecast = _report(forecast.store_sales_forecast)


def _layers(spark: SparkSession, sf_dir: str):
    m = model(spark, sf_dir)
    return m, quality.model_layers(m)


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of every bronze, silver and gold table (built from the sources)."""
    return quality.row_counts(_layers(spark, sf_dir)[1])


def bronze_silver_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.bronze_silver_counts(_layers(spark, sf_dir)[1])


def silver_gold_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.silver_gold_trace(_layers(spark, sf_dir)[1])


def empty_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.empty_tables(_layers(spark, sf_dir)[1])


def key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.key_profile(_layers(spark, sf_dir)[1])


def fk_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.fk_orphans(_layers(spark, sf_dir)[1])


def star_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.star_coverage(_layers(spark, sf_dir)[1])


def conformed_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.conformed_dimensions(_layers(spark, sf_dir)[1])


def fact_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.fact_reconciliation(_layers(spark, sf_dir)[1])


def grain_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.grain_duplicates(_layers(spark, sf_dir)[1])


def fact_key_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.fact_key_nulls(_layers(spark, sf_dir)[1])


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.null_profile(_layers(spark, sf_dir)[1])


def table_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.table_samples(_layers(spark, sf_dir)[1])


def contract_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = RetailModel(SourceSet(spark, sf_dir), checked=False)
    return quality.contract_violations({t: m.silver_table(t) for t in CORE_SOURCES})


def transaction_id_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.transaction_id_variants(model(spark, sf_dir).raw("pos_transactions"))


def unparseable_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = model(spark, sf_dir)
    return quality.unparseable_times({t: m.raw(t) for t in ("pos_transactions", "online_orders", "employees",
                                                          "stores", "promotions")})


def conflicting_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = model(spark, sf_dir)
    return quality.conflicting_repeats({t: m.raw(t) for t, _ in quality.REPEAT_KEYS})


def unknown_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = model(spark, sf_dir)
    return quality.unknown_references({t: m.silver_table(t) for t in CORE_SOURCES})


def silver_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes every dropped raw row, whole, to a quarantine table, then
    counts it by table and reason."""
    m = model(spark, sf_dir)
    raw = {t: m.raw(t) for t in ("pos_transactions", "transaction_items", "online_orders",
                                 "online_order_items", "customers", "products")}
    path = f"{storage_root(spark)}/tillstar/quarantine-{new_run_id()}"
    rejects.silver_rejected_rows(raw).write.mode("overwrite").parquet(path)
    return rejects.reject_counts(spark.read.parquet(path))


def bronze_silver_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze and silver audit as (section, table_name, item, value) rows:
    layer totals, row counts, NULL profiles, empty tables and the
    bronze-to-silver comparison."""
    _, layers = _layers(spark, sf_dir)
    bs = quality.in_layers(layers, "bronze", "silver")
    summary = quality.layer_summary(bs).select(
        F.lit("layer_summary").alias("section"), F.col("layer").alias("table_name"),
        F.col("table_type").alias("item"), F.col("total_rows").cast("string").alias("value"))
    counts = quality.row_counts(bs).select(
        F.lit("row_count").alias("section"), F.concat_ws(".", "layer", "table_name").alias("table_name"),
        F.lit("rows").alias("item"), F.col("row_count").cast("string").alias("value"))
    nulls = quality.null_profile(bs).select(
        F.lit("null_profile").alias("section"), F.concat_ws(".", "layer", "table_name").alias("table_name"),
        F.col("column_name").alias("item"), F.col("null_count").cast("string").alias("value"))
    empty = union_empty(bs)
    compare = quality.bronze_silver_counts(layers).select(
        F.lit("bronze_silver_counts").alias("section"), "table_name",
        F.col("assessment").alias("item"), F.col("difference").cast("string").alias("value"))
    samples = quality.table_samples(layers).select(
        F.lit("sample").alias("section"), "table_name", F.lit("row").alias("item"), F.col("row_text").alias("value"))
    return summary.unionByName(counts).unionByName(nulls).unionByName(empty).unionByName(compare).unionByName(samples)


def union_empty(layers) -> DataFrame:
    parts = [quality.empty_tables(layers, lay).select(
        F.lit("empty_tables").alias("section"), F.concat_ws(".", F.lit(lay), "table_name").alias("table_name"),
        F.col("status").alias("item"), F.col("total_rows").cast("string").alias("value"))
        for lay in ("bronze", "silver")]
    return parts[0].unionByName(parts[1])


def gold_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold audit as (section, subject, item, value) rows: table classes,
    surrogate keys, relationships, conformed dimensions, star validity and
    NULL fact keys."""
    _, layers = _layers(spark, sf_dir)
    classes = quality.empty_tables(layers).select(
        F.lit("table_class").alias("section"), F.col("table_name").alias("subject"),
        F.col("table_type").alias("item"), F.col("total_rows").cast("string").alias("value"))
    keys = quality.key_profile(layers).select(
        F.lit("key_profile").alias("section"), F.col("table_name").alias("subject"),
        F.col("key_column").alias("item"), F.col("valid").cast("string").alias("value"))
    orphans = quality.fk_orphans(layers).select(
        F.lit("relationship").alias("section"), F.col("relationship_name").alias("subject"),
        F.lit("orphans").alias("item"), F.col("orphan_count").cast("string").alias("value"))
    conformed = quality.conformed_dimensions(layers).select(
        F.lit("conformed_dimension").alias("section"), F.col("dimension_table").alias("subject"),
        F.col("fact_tables").alias("item"), F.col("conformed_status").alias("value"))
    star = quality.star_coverage(layers).select(
        F.lit("star").alias("section"), F.col("fact_table").alias("subject"),
        F.col("dimensions_linked").alias("item"), F.col("star_status").alias("value"))
    nulls = quality.fact_key_nulls(layers).select(
        F.lit("fact_key_nulls").alias("section"), F.lit("fact_store_sales").alias("subject"),
        F.col("column_name").alias("item"), F.col("null_count").cast("string").alias("value"))
    return classes.unionByName(keys).unionByName(orphans).unionByName(conformed).unionByName(star).unionByName(nulls)


# ---- jobs that write layers --------------------------------------------

def bronze_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the twelve sources into a fresh bronze layer; one row per table."""
    wh = fresh_warehouse(spark, "bronze-load")
    return load_bronze(SourceSet(spark, sf_dir), wh)


def silver_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load bronze, then rebuild silver from it; one row per silver table."""
    wh = fresh_warehouse(spark, "silver-load")
    load_bronze(SourceSet(spark, sf_dir), wh)
    return load_silver(wh)


def gold_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load bronze and silver, then build and publish the store star."""
    wh = fresh_warehouse(spark, "gold-load")
    load_bronze(SourceSet(spark, sf_dir), wh)
    load_silver(wh)
    return load_gold(wh)


def _clean_run(spark: SparkSession, sf_dir: str, purpose: str) -> Warehouse:
    wh = fresh_warehouse(spark, purpose)
    load_all(SourceSet(spark, sf_dir), wh)
    return wh


def load_log_report_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The load logs of one clean run of all three loads on empty storage."""
    return load_log_report(_clean_run(spark, sf_dir, "log-report"))


def layer_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tables and rows per layer and class after one clean run, load logs included."""
    wh = _clean_run(spark, sf_dir, "layer-summary")
    log_rows = {layer: wh.read_log(layer).count() for layer in ("bronze", "silver", "gold")}
    return quality.layer_summary(stored_layers(wh), log_rows)


def gold_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Post-load checks over the gold tables a clean run published."""
    wh = _clean_run(spark, sf_dir, "gold-validation")
    return quality.gold_validation(stored_layers(wh))


def full_refresh_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A run stopped partway (silver, before the receipt lines), then a full
    rerun on the same storage; reports what every layer table holds."""
    wh = fresh_warehouse(spark, "rerun")
    sources = SourceSet(spark, sf_dir)
    try:
        load_all(sources, wh, stop_before=("silver", "transaction_items"))
    except Interrupted:
        pass
    load_all(sources, wh)
    counts = quality.row_counts(stored_layers(wh))
    return counts.select("layer", "table_name", "row_count")


STORE_STAR_TABLES = tuple(t for t, _ in GOLD_STORE_STAR)


def supply_silver_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_supply(SourceSet(spark, sf_dir), fresh_warehouse(spark, "supply-load"))
