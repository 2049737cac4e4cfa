"""Reports against their plain-SQL statements on DuckDB, over the same tables."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from tillstar.plans import quality, queries, reports, star_sql
from tillstar.sources.contracts import CORE_SOURCES

ORACLES = {
    "net_store_sales_by_month_department": reports.NET_STORE_SALES_BY_MONTH_DEPARTMENT_SQL,
    "daily_store_sales": reports.DAILY_STORE_SALES_SQL,
    "employee_sales": reports.EMPLOYEE_SALES_SQL,
    "basket_stats_by_store": reports.BASKET_STATS_BY_STORE_SQL,
    "weekend_sales_by_region": reports.WEEKEND_SALES_BY_REGION_SQL,
    "weekly_sales": reports.WEEKLY_SALES_SQL,
    "top_customers_by_net_sales": reports.TOP_CUSTOMERS_BY_NET_SALES_SQL,
    "top_products_by_department": reports.TOP_PRODUCTS_BY_DEPARTMENT_SQL,
    "channel_sales_by_month": reports.CHANNEL_SALES_BY_MONTH_SQL,
    "promotion_performance": reports.PROMOTION_PERFORMANCE_SQL,
    "online_sales_by_month_warehouse": reports.ONLINE_SALES_BY_MONTH_WAREHOUSE_SQL,
    "customer_channel_overlap": reports.CUSTOMER_CHANNEL_OVERLAP_SQL,
    "register_activity": reports.REGISTER_ACTIVITY_SQL,
    "online_lines_with_orders": reports.ONLINE_LINES_WITH_ORDERS_SQL,
    "expired_promotion_lines": reports.EXPIRED_PROMOTION_LINES_SQL,
    "loyalty_tier_sales": reports.LOYALTY_TIER_SALES_SQL,
    "silver_brands": star_sql.SILVER_BRANDS_SQL,
    "silver_departments": star_sql.SILVER_DEPARTMENTS_SQL,
    "silver_customers": star_sql.SILVER_CUSTOMERS_SQL,
    "silver_employees": star_sql.SILVER_EMPLOYEES_SQL,
    "silver_stores": star_sql.SILVER_STORES_SQL,
    "silver_registers": star_sql.SILVER_REGISTERS_SQL,
    "silver_products": star_sql.SILVER_PRODUCTS_SQL,
    "silver_promotions": star_sql.SILVER_PROMOTIONS_SQL,
    "silver_pos_transactions": star_sql.SILVER_POS_TRANSACTIONS_SQL,
    "silver_transaction_items": star_sql.SILVER_TRANSACTION_ITEMS_SQL,
    "silver_online_orders": star_sql.SILVER_ONLINE_ORDERS_SQL,
    "silver_online_order_items": star_sql.SILVER_ONLINE_ORDER_ITEMS_SQL,
    "dim_product": star_sql.DIM_PRODUCT_SQL,
    "dim_store": star_sql.DIM_STORE_SQL,
    "dim_register": star_sql.DIM_REGISTER_SQL,
    "dim_employee": star_sql.DIM_EMPLOYEE_SQL,
    "dim_promotion": star_sql.DIM_PROMOTION_SQL,
    "dim_date": star_sql.DIM_DATE_SQL,
    "transaction_id_variants": quality.TRANSACTION_ID_VARIANTS_SQL,
    "bronze_silver_counts": quality.BRONZE_SILVER_COUNTS_SQL,
    "fact_reconciliation": quality.FACT_RECONCILIATION_SQL,
    "grain_duplicates": quality.GRAIN_DUPLICATES_SQL,
    "unknown_references": quality.UNKNOWN_REFERENCES_SQL,
    "conflicting_repeats": quality.CONFLICTING_REPEATS_SQL,
    "unparseable_times": quality.UNPARSEABLE_TIMES_SQL,
    "dropped_line_reasons": quality.DROPPED_LINE_REASONS_SQL,
    "row_counts": quality.ROW_COUNTS_SQL,
    "silver_gold_trace": quality.SILVER_GOLD_TRACE_SQL,
    "empty_tables": quality.EMPTY_TABLES_SQL,
}


def _norm(row) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 6)
        elif isinstance(v, decimal.Decimal):
            v = round(float(v), 6)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in CORE_SOURCES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_sql(spark, small_dir, duck, name):
    got = getattr(queries, name)(spark, small_dir)
    expected = duck.sql(ORACLES[name]).fetchall()
    assert len(got.columns) == len(duck.sql(ORACLES[name]).columns)
    assert sorted(map(_norm, got.collect()), key=repr) == sorted(map(_norm, expected), key=repr)


def test_approximate_reports_stay_within_bounds(spark, small_dir, duck):
    from tests.helpers import rows

    exact = dict(duck.sql(reports.STAR_CTES + """
        SELECT Store_ID || '-' || year(Transaction_Date) || '-' || month(Transaction_Date),
               count(DISTINCT Customer_ID) FROM s_pos_transactions WHERE Customer_ID IS NOT NULL GROUP BY 1""").fetchall())
    for r in queries.approx_distinct_customers_by_store_month(spark, small_dir).collect():
        true = exact[f"{r.Store_ID}-{r.year}-{r.month}"]
        assert abs(r.distinct_customers - true) <= 0.1 * true
    baskets = duck.sql(reports.STAR_CTES + """
        SELECT Store_ID, sum(Net_Sales_Amount) v FROM fact GROUP BY Store_ID, upper(Transaction_Number)""").fetchall()
    by_store: dict = {}
    for store, v in baskets:
        by_store.setdefault(store, []).append(float(v))
    for r in rows(queries.approx_basket_value_percentiles(spark, small_dir)):
        values = sorted(by_store[r[0]])
        assert r[1] == len(values)
        for q, got in ((0.5, r[2]), (0.9, r[3])):
            true = next(v for i, v in enumerate(values) if (i + 1) / len(values) >= q)
            assert abs(got - true) <= 0.05 * abs(true)
