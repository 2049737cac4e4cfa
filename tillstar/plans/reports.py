"""Analytic reports over the store sales star and the cleaned sales lines.

Store reports run over the resolved store lines (``RetailModel.store_lines``):
exactly the rows of the store sales fact, carrying business ids instead of
surrogate keys. Joining a fact row to a dimension by key and reading the
member's attributes gives the same answer as reading the attributes by
business id, so the reports skip the key swap and go straight to the
cleaned reference lists.

Plan shape shared by the reports: bounded reference lists are joined
map-side (broadcast); aggregates run in two levels, first per receipt (which
folds a receipt's lines map-side and makes the distinct receipt count an
ordinary count), then per report group. Customers, which grow with the
data, are joined only after aggregation, and only for the rows reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import id_match_key, is_weekend, money_sum, us_week
from tillstar.plans.model import RetailModel
from tillstar.plans.star_sql import STAR_CTES


def _sums(net_only: bool = False) -> list[Column]:
    if net_only:
        return [F.count(F.lit(1)).alias("lines"), F.sum("Net_Sales_Amount").alias("net_sales")]
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("quantity"),
        F.sum("Gross_Sales_Amount").alias("gross_sales"),
        F.sum("Discount_Amount").alias("discount"),
        F.sum("Net_Sales_Amount").alias("net_sales"),
    ]


def _resum(net_only: bool = False) -> list[Column]:
    out = [F.count(F.lit(1)).alias("receipts"), F.sum("lines").cast("bigint").alias("lines")]
    if not net_only:
        out += [
            F.sum("quantity").cast("bigint").alias("quantity"),
            money_sum("gross_sales").alias("gross_sales"),
            money_sum("discount").alias("discount"),
        ]
    out.append(money_sum("net_sales").alias("net_sales"))
    return out


def net_store_sales_by_month_department(m: RetailModel) -> DataFrame:
    """Net store sales per month and product department."""
    by_product = m.store_lines.groupBy(
        F.year("Transaction_Date").cast("int").alias("year"),
        F.month("Transaction_Date").cast("int").alias("month"),
        "Product_ID",
    ).agg(*_sums())
    prod = m.products.select("Product_ID", F.col("Department_Name").alias("department_name"))
    return by_product.join(prod, "Product_ID").groupBy("year", "month", "department_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("gross_sales").alias("gross_sales"),
        money_sum("discount").alias("discount"),
        money_sum("net_sales").alias("net_sales"),
    )


def daily_store_sales(m: RetailModel) -> DataFrame:
    """Receipts, lines, quantity and amounts per day and store."""
    per_receipt = m.store_lines.groupBy("Transaction_Date", "Store_ID", "Receipt").agg(*_sums())
    out = per_receipt.groupBy("Transaction_Date", "Store_ID").agg(*_resum())
    return out.select(
        F.col("Transaction_Date").alias("sale_date"), "Store_ID", "receipts", "lines", "quantity",
        "gross_sales", "discount", "net_sales",
    )


def employee_sales(m: RetailModel) -> DataFrame:
    """Receipts and net sales per employee and the store of the receipt."""
    per_receipt = m.store_lines.groupBy("Employee_ID", "Store_ID", "Receipt").agg(*_sums(net_only=True))
    out = per_receipt.groupBy("Employee_ID", "Store_ID").agg(*_resum(net_only=True))
    names = m.employees.select("Employee_ID", F.col("Name").alias("Employee_Name"))
    return out.join(names, "Employee_ID").select(
        "Employee_ID", "Store_ID", "Employee_Name", "receipts", "lines", "net_sales"
    )


def _baskets(m: RetailModel) -> DataFrame:
    return m.store_lines.groupBy("Store_ID", "Receipt").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Net_Sales_Amount").alias("net")
    )


def basket_stats_by_store(m: RetailModel) -> DataFrame:
    """Baskets (receipts), lines and net value per basket, per store."""
    out = _baskets(m).groupBy("Store_ID").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("net").alias("_net"),
        F.max("net").cast("decimal(22,2)").alias("max_net"),
    )
    return out.select(
        "Store_ID", "baskets", "lines",
        (F.col("lines") / F.col("baskets")).cast("double").alias("avg_lines"),
        (F.col("_net").cast("double") / F.col("baskets")).alias("avg_net"),
        "max_net",
    )


def weekend_sales_by_region(m: RetailModel) -> DataFrame:
    """Receipts and net sales per store region, weekend against weekday."""
    regions = m.stores.select("Store_ID", "Region")
    per_receipt = (
        m.store_lines.join(regions, "Store_ID")
        .groupBy("Region", is_weekend("Transaction_Date").alias("Is_Weekend"), "Receipt")
        .agg(*_sums(net_only=True))
    )
    return per_receipt.groupBy("Region", "Is_Weekend").agg(
        F.count(F.lit(1)).alias("receipts"), money_sum("net_sales").alias("net_sales")
    )


def weekly_sales(m: RetailModel) -> DataFrame:
    """Receipts and net sales per Sunday-start calendar week."""
    per_receipt = m.store_lines.groupBy("Transaction_Date", "Receipt").agg(*_sums(net_only=True))
    d = F.col("Transaction_Date")
    out = per_receipt.groupBy(
        F.year(d).cast("int").alias("Year_Number"), us_week(d).cast("int").alias("Week_Number_Of_Year")
    ).agg(
        F.min(d).alias("first_day"),
        F.max(d).alias("last_day"),
        F.count_distinct("Receipt").alias("receipts"),
        money_sum("net_sales").alias("net_sales"),
    )
    return out


def top_customers_by_net_sales(m: RetailModel, top: int = 100) -> DataFrame:
    """The ``top`` customers by net store sales, ties to the smaller id."""
    per_receipt = m.store_lines.groupBy("Customer_ID", "Receipt").agg(F.sum("Net_Sales_Amount").alias("net"))
    per_customer = per_receipt.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("receipts"), money_sum("net").alias("net_sales")
    )
    # Top-k: each partition keeps its best `top` rows before the merge.
    best = per_customer.orderBy(F.col("net_sales").desc(), F.col("Customer_ID").asc()).limit(top)
    names = m.customers.select("Customer_ID", "Full_Name")
    # At most `top` rows reach this join and window.
    w = Window.orderBy(F.col("net_sales").desc(), F.col("Customer_ID").asc())
    return best.join(F.broadcast(best.select("Customer_ID")).join(names, "Customer_ID"), "Customer_ID").select(
        F.row_number().over(w).cast("int").alias("rank"), "Customer_ID", "Full_Name", "receipts", "net_sales"
    )


def top_products_by_department(m: RetailModel, top: int = 5) -> DataFrame:
    """The ``top`` products of each department by net store sales."""
    per_product = m.store_lines.groupBy("Product_ID").agg(
        F.sum("Quantity").cast("bigint").alias("quantity"), money_sum("Net_Sales_Amount").alias("net_sales")
    )
    prod = m.products.select("Product_ID", "Product_Name", "Department_Name")
    joined = per_product.join(prod, "Product_ID")
    w = Window.partitionBy("Department_Name").orderBy(F.col("net_sales").desc(), F.col("Product_ID").asc())
    ranked = joined.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("Department_Name", "rank", "Product_ID", "Product_Name", "quantity", "net_sales")


def loyalty_tier_sales(m: RetailModel) -> DataFrame:
    """Customers, receipts and net store sales per loyalty tier and month.

    Lines fold to one row per (customer, month, receipt) before the
    customer join, so the join meets one row per receipt, and customers
    (which grow with the business) are joined by a shuffle, not broadcast."""
    per_receipt = m.store_lines.groupBy(
        "Customer_ID", F.year("Transaction_Date").cast("int").alias("year"),
        F.month("Transaction_Date").cast("int").alias("month"), "Receipt",
    ).agg(F.sum("Net_Sales_Amount").alias("net"))
    per_customer = per_receipt.groupBy("Customer_ID", "year", "month").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("net").alias("net"))
    tiers = m.customers.select("Customer_ID", "Loyalty_Level")
    return per_customer.join(tiers, "Customer_ID").groupBy("year", "month", "Loyalty_Level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("receipts").cast("bigint").alias("receipts"),
        money_sum("net").alias("net_sales"),
    )


# ---- reports over cleaned lines with their headers ----------------------

def store_lines_with_receipts(m: RetailModel) -> DataFrame:
    """Silver receipt lines joined to silver receipts on the id ignoring case."""
    pos = m.pos_transactions.select(
        id_match_key("Transaction_ID").alias("_rk"), "Transaction_Date", "Store_ID", "Customer_ID"
    )
    lines = m.transaction_items.withColumn("_rk", id_match_key("Transaction_ID"))
    return lines.join(pos, "_rk")


def online_lines_with_headers(m: RetailModel) -> DataFrame:
    orders = m.online_orders.select("Order_ID", "Order_Date", "Order_Status", "Warehouse_ID", "Customer_ID")
    return m.online_order_items.join(orders, "Order_ID")


def _line_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("quantity"),
        F.sum("Sales_Amount").alias("gross_sales"),
        F.sum("Discount_Amount").alias("discount"),
        F.sum("Net_Sales_Amount").alias("net_sales"),
    ]


def channel_sales_by_month(m: RetailModel) -> DataFrame:
    """Monthly headers, lines and amounts of the store and web channels."""
    store = store_lines_with_receipts(m).groupBy(
        F.year("Transaction_Date").alias("year"), F.month("Transaction_Date").alias("month"),
        F.col("_rk").alias("_header"),
    ).agg(*_line_sums()).withColumn("channel", F.lit("store"))
    online = online_lines_with_headers(m).groupBy(
        F.year("Order_Date").alias("year"), F.month("Order_Date").alias("month"),
        F.col("Order_ID").cast("string").alias("_header"),
    ).agg(*_line_sums()).withColumn("channel", F.lit("online"))
    per_header = store.unionByName(online)
    out = per_header.groupBy("year", "month", "channel").agg(
        F.count(F.lit(1)).alias("headers"),
        F.sum("lines").cast("bigint").alias("lines"),
        money_sum("gross_sales").alias("gross_sales"),
        money_sum("discount").alias("discount"),
        money_sum("net_sales").alias("net_sales"),
    )
    return out.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "channel", "headers", "lines",
        "gross_sales", "discount", "net_sales",
    )


def promotion_performance(m: RetailModel) -> DataFrame:
    """Lines, quantity and amounts per channel and promotion (0 = none)."""
    def per_promo(df: DataFrame, channel: str) -> DataFrame:
        return df.groupBy("Promotion_ID").agg(
            *_line_sums(), F.max("Discount_Percent").alias("Discount_Percent")
        ).withColumn("channel", F.lit(channel))

    both = per_promo(store_lines_with_receipts(m), "store").unionByName(
        per_promo(online_lines_with_headers(m), "online")
    )
    promos = m.promotions.select(F.col("Promotion_ID").alias("_pid"), F.col("Promo_Type").alias("_type"))
    joined = both.join(promos, both["Promotion_ID"] == promos["_pid"], "left")
    return joined.select(
        "channel", "Promotion_ID",
        F.when(F.col("Promotion_ID") == 0, F.lit("No Promotion")).otherwise(F.col("_type")).alias("Promo_Type"),
        "Discount_Percent",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("gross_sales").cast("decimal(22,2)").alias("gross_sales"),
        F.col("discount").cast("decimal(22,2)").alias("discount"),
        F.col("net_sales").cast("decimal(22,2)").alias("net_sales"),
    )


def online_sales_by_month_warehouse(m: RetailModel) -> DataFrame:
    """Orders, order totals, lines and line net sales per month and warehouse."""
    per_order = m.online_order_items.groupBy("Order_ID").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("Net_Sales_Amount").alias("_net")
    )
    orders = m.online_orders.select("Order_ID", "Order_Date", "Warehouse_ID", "Order_Total")
    joined = orders.join(per_order, "Order_ID", "left")
    out = joined.groupBy(
        F.year("Order_Date").cast("int").alias("year"), F.month("Order_Date").cast("int").alias("month"),
        "Warehouse_ID",
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("Order_Total").alias("order_total"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(money_sum("_net"), F.lit(0).cast("decimal(22,2)")).alias("net_sales"),
    )
    return out


def customer_channel_overlap(m: RetailModel) -> DataFrame:
    """Known customers per year buying only in stores, only online, or both.

    Activity from both channels is stacked as (customer, year, channel bit)
    and folded with one grouped ``bit_or`` (no full outer join)."""
    store = m.pos_transactions.where(F.col("Customer_ID").isNotNull()).select(
        "Customer_ID", F.year("Transaction_Date").alias("year"), F.lit(1).alias("bit")
    )
    online = m.online_orders.where(F.col("Customer_ID").isNotNull()).select(
        "Customer_ID", F.year("Order_Date").alias("year"), F.lit(2).alias("bit")
    )
    active = store.unionByName(online).groupBy("Customer_ID", "year").agg(F.bit_or("bit").alias("mask"))
    known = active.join(m.customers.select("Customer_ID"), "Customer_ID", "left_semi")
    out = known.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.when(F.col("mask") == 1, 1)).alias("store_only"),
        F.count(F.when(F.col("mask") == 2, 1)).alias("online_only"),
        F.count(F.when(F.col("mask") == 3, 1)).alias("both"),
        F.count(F.lit(1)).alias("customers"),
    )
    return out


def register_activity(m: RetailModel) -> DataFrame:
    """Days active, receipts and first/last sale of each till seen on receipts."""
    per_day = m.pos_transactions.where(F.col("Register_ID").isNotNull()).groupBy(
        "Store_ID", "Register_ID", "Transaction_Date"
    ).agg(
        F.count(F.lit(1)).alias("n"), F.min("Transaction_Time").alias("lo"), F.max("Transaction_Time").alias("hi")
    )
    usage = per_day.groupBy("Store_ID", "Register_ID").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").cast("bigint").alias("receipts"),
        F.min("lo").alias("first_sale"),
        F.max("hi").alias("last_sale"),
    )
    regs = m.registers.select(
            F.col("Register_ID").alias("_rid"), F.col("Store_ID").alias("_sid"), "Register_Number"
        )
    joined = usage.join(regs, usage["Register_ID"] == regs["_rid"], "left")
    return joined.select(
        "Store_ID", "Register_ID", "Register_Number",
        (F.col("_rid").isNotNull() & F.col("_sid").eqNullSafe(F.col("Store_ID"))).alias("known_register"),
        "active_days", "receipts", "first_sale", "last_sale",
    )


def online_lines_with_orders(m: RetailModel) -> DataFrame:
    """Every cleaned web order line with its cleaned order, if any (left join)."""
    orders = m.online_orders.select(
        F.col("Order_ID").alias("_oid"), "Customer_ID", "Warehouse_ID", "Order_Date", "Order_Status"
    )
    lines = m.online_order_items.select("Order_Item_ID", "Order_ID", "Product_ID", "Net_Sales_Amount")
    joined = lines.join(orders, lines["Order_ID"] == orders["_oid"], "left")
    return joined.select(
        "Order_Item_ID", "Order_ID", "Product_ID", "Net_Sales_Amount", "Customer_ID", "Warehouse_ID",
        "Order_Date", "Order_Status",
    )


def expired_promotion_lines(m: RetailModel) -> DataFrame:
    """Lines carrying a promotion that was not running on the sale date."""
    promos = m.promotions.where(F.col("Promotion_ID") != 0).select(
            F.col("Promotion_ID").alias("_pid"), "Start_Date", "End_Date"
        )

    def out_of_range(df: DataFrame, date_col: str, channel: str) -> DataFrame:
        j = df.join(promos, df["Promotion_ID"] == promos["_pid"])
        d = F.col(date_col)
        bad = (
            F.col("Start_Date").isNull() | F.col("End_Date").isNull()
            | (d < F.col("Start_Date")) | (d > F.col("End_Date"))
        )
        return j.where(bad).groupBy("Promotion_ID").agg(
            F.count(F.lit(1)).alias("lines"), money_sum("Discount_Amount").alias("discount_given")
        ).withColumn("channel", F.lit(channel))

    store = out_of_range(store_lines_with_receipts(m), "Transaction_Date", "store")
    online = out_of_range(online_lines_with_headers(m), "Order_Date", "online")
    return store.unionByName(online).select("channel", "Promotion_ID", "lines", "discount_given")


def approx_distinct_customers_by_store_month(m: RetailModel, lg_k: int = 12) -> DataFrame:
    """Receipts (exact) and distinct known customers (HLL sketch estimate).

    DataSketches HLL keeps small groups exact (list and set modes) and large
    ones within about 1.04 / sqrt(2^lg_k) (1.6% at lg_k 12); sketches are a
    few KB per group and merge, so partial aggregation stays map-side."""
    pos = m.pos_transactions.where(F.col("Customer_ID").isNotNull())
    out = pos.groupBy(
        "Store_ID", F.year("Transaction_Date").cast("int").alias("year"),
        F.month("Transaction_Date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.hll_sketch_agg("Customer_ID", lg_k).alias("_sketch"),
    )
    return out.select("Store_ID", "year", "month", "receipts",
                      F.hll_sketch_estimate("_sketch").cast("double").alias("distinct_customers"))


def approx_basket_value_percentiles(m: RetailModel, accuracy: int = 10000) -> DataFrame:
    """Baskets (exact) and approximate median / 90th percentile basket value per store."""
    out = _baskets(m).groupBy("Store_ID").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.percentile_approx(F.col("net").cast("double"), [0.5, 0.9], accuracy).alias("_p"),
    )
    return out.select("Store_ID", "baskets", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


# ---- the same reports in plain SQL over the raw tables (test oracles) ----

_MONEY = "CAST(sum({c}) AS DECIMAL(22,2))"

NET_STORE_SALES_BY_MONTH_DEPARTMENT_SQL = STAR_CTES + f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       Department_Name AS department_name, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS quantity,
       {_MONEY.format(c='Gross_Sales_Amount')} AS gross_sales, {_MONEY.format(c='Discount_Amount')} AS discount,
       {_MONEY.format(c='Net_Sales_Amount')} AS net_sales
FROM fact GROUP BY 1, 2, 3"""

DAILY_STORE_SALES_SQL = STAR_CTES + f"""
SELECT sale_date, Store_ID, count(DISTINCT upper(Transaction_Number)) AS receipts, count(*) AS lines,
       CAST(sum(Quantity) AS BIGINT) AS quantity, {_MONEY.format(c='Gross_Sales_Amount')} AS gross_sales,
       {_MONEY.format(c='Discount_Amount')} AS discount, {_MONEY.format(c='Net_Sales_Amount')} AS net_sales
FROM fact GROUP BY 1, 2"""

EMPLOYEE_SALES_SQL = STAR_CTES + f"""
SELECT Employee_ID, Store_ID, Employee_Name, count(DISTINCT upper(Transaction_Number)) AS receipts,
       count(*) AS lines, {_MONEY.format(c='Net_Sales_Amount')} AS net_sales
FROM fact GROUP BY 1, 2, 3"""

BASKET_STATS_BY_STORE_SQL = STAR_CTES + """
, baskets AS (SELECT Store_ID, upper(Transaction_Number) AS r, count(*) AS n, sum(Net_Sales_Amount) AS v
              FROM fact GROUP BY 1, 2)
SELECT Store_ID, count(*) AS baskets, CAST(sum(n) AS BIGINT) AS lines, sum(n) / count(*) AS avg_lines,
       CAST(sum(v) AS DOUBLE) / count(*) AS avg_net, CAST(max(v) AS DECIMAL(22,2)) AS max_net
FROM baskets GROUP BY 1"""

WEEKEND_SALES_BY_REGION_SQL = STAR_CTES + f"""
SELECT Region, dayofweek(sale_date) IN (0, 6) AS Is_Weekend, count(DISTINCT upper(Transaction_Number)) AS receipts,
       {_MONEY.format(c='Net_Sales_Amount')} AS net_sales
FROM fact GROUP BY 1, 2"""

WEEKLY_SALES_SQL = STAR_CTES + f"""
SELECT CAST(year(sale_date) AS INTEGER) AS Year_Number,
       CAST((dayofyear(sale_date) + dayofweek(date_trunc('year', sale_date)) - 1) // 7 + 1 AS INTEGER) AS Week_Number_Of_Year,
       min(sale_date) AS first_day, max(sale_date) AS last_day,
       count(DISTINCT upper(Transaction_Number)) AS receipts, {_MONEY.format(c='Net_Sales_Amount')} AS net_sales
FROM fact GROUP BY 1, 2"""

TOP_CUSTOMERS_BY_NET_SALES_SQL = STAR_CTES + f"""
, per AS (SELECT Customer_ID, Full_Name, count(DISTINCT upper(Transaction_Number)) AS receipts,
                 {_MONEY.format(c='Net_Sales_Amount')} AS net_sales FROM fact GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, Customer_ID) AS INTEGER) AS rank, Customer_ID, Full_Name,
       receipts, net_sales
FROM per QUALIFY rank <= 100"""

TOP_PRODUCTS_BY_DEPARTMENT_SQL = STAR_CTES + f"""
, per AS (SELECT Department_Name, Product_ID, Product_Name, CAST(sum(Quantity) AS BIGINT) AS quantity,
                 {_MONEY.format(c='Net_Sales_Amount')} AS net_sales FROM fact GROUP BY 1, 2, 3)
SELECT Department_Name,
       CAST(row_number() OVER (PARTITION BY Department_Name ORDER BY net_sales DESC, Product_ID) AS INTEGER) AS rank,
       Product_ID, Product_Name, quantity, net_sales
FROM per QUALIFY rank <= 5"""

_STORE_LINES = """store_lines AS (SELECT l.*, r.Transaction_Date FROM s_transaction_items l
                 JOIN s_pos_transactions r ON upper(l.Transaction_ID) = upper(r.Transaction_ID)),
online_lines AS (SELECT l.*, o.Order_Date, o.Warehouse_ID FROM s_online_order_items l
                 JOIN s_online_orders o ON l.Order_ID = o.Order_ID)"""

CHANNEL_SALES_BY_MONTH_SQL = STAR_CTES + f""", {_STORE_LINES}
SELECT CAST(year(Transaction_Date) AS INTEGER) AS year, CAST(month(Transaction_Date) AS INTEGER) AS month,
       'store' AS channel, count(DISTINCT upper(Transaction_ID)) AS headers, count(*) AS lines,
       {_MONEY.format(c='Sales_Amount')} AS gross_sales, {_MONEY.format(c='Discount_Amount')} AS discount,
       {_MONEY.format(c='Net_Sales_Amount')} AS net_sales
FROM store_lines GROUP BY 1, 2
UNION ALL
SELECT CAST(year(Order_Date) AS INTEGER), CAST(month(Order_Date) AS INTEGER), 'online', count(DISTINCT Order_ID),
       count(*), {_MONEY.format(c='Sales_Amount')}, {_MONEY.format(c='Discount_Amount')},
       {_MONEY.format(c='Net_Sales_Amount')}
FROM online_lines GROUP BY 1, 2"""

PROMOTION_PERFORMANCE_SQL = STAR_CTES + f""", {_STORE_LINES},
both_lines AS (SELECT 'store' AS channel, Promotion_ID, Discount_Percent, Quantity, Sales_Amount, Discount_Amount,
                      Net_Sales_Amount FROM store_lines
               UNION ALL
               SELECT 'online', Promotion_ID, Discount_Percent, Quantity, Sales_Amount, Discount_Amount,
                      Net_Sales_Amount FROM online_lines)
SELECT b.channel, b.Promotion_ID,
       CASE WHEN b.Promotion_ID = 0 THEN 'No Promotion' ELSE any_value(p.Promo_Type) END AS Promo_Type,
       max(b.Discount_Percent) AS Discount_Percent, count(*) AS lines, CAST(sum(b.Quantity) AS BIGINT) AS quantity,
       {_MONEY.format(c='b.Sales_Amount')} AS gross_sales, {_MONEY.format(c='b.Discount_Amount')} AS discount,
       {_MONEY.format(c='b.Net_Sales_Amount')} AS net_sales
FROM both_lines b LEFT JOIN s_promotions p ON b.Promotion_ID = p.Promotion_ID
GROUP BY 1, 2"""

ONLINE_SALES_BY_MONTH_WAREHOUSE_SQL = STAR_CTES + f"""
, per_order AS (SELECT Order_ID, count(*) AS n, sum(Net_Sales_Amount) AS v FROM s_online_order_items GROUP BY 1)
SELECT CAST(year(o.Order_Date) AS INTEGER) AS year, CAST(month(o.Order_Date) AS INTEGER) AS month, o.Warehouse_ID,
       count(*) AS orders, {_MONEY.format(c='o.Order_Total')} AS order_total,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS lines, CAST(coalesce(sum(p.v), 0) AS DECIMAL(22,2)) AS net_sales
FROM s_online_orders o LEFT JOIN per_order p ON o.Order_ID = p.Order_ID GROUP BY 1, 2, 3"""

CUSTOMER_CHANNEL_OVERLAP_SQL = STAR_CTES + """
, act AS (SELECT Customer_ID, CAST(year(Transaction_Date) AS INTEGER) AS year, 1 AS bit FROM s_pos_transactions
          UNION ALL SELECT Customer_ID, CAST(year(Order_Date) AS INTEGER), 2 FROM s_online_orders),
m AS (SELECT Customer_ID, year, bit_or(bit) AS mask FROM act
      WHERE Customer_ID IN (SELECT Customer_ID FROM s_customers) GROUP BY 1, 2)
SELECT year, count(*) FILTER (WHERE mask = 1) AS store_only, count(*) FILTER (WHERE mask = 2) AS online_only,
       count(*) FILTER (WHERE mask = 3) AS both, count(*) AS customers
FROM m GROUP BY 1"""

REGISTER_ACTIVITY_SQL = STAR_CTES + """
, u AS (SELECT Store_ID, Register_ID, count(DISTINCT Transaction_Date) AS active_days, count(*) AS receipts,
               min(Transaction_Time) AS first_sale, max(Transaction_Time) AS last_sale
        FROM s_pos_transactions WHERE Register_ID IS NOT NULL GROUP BY 1, 2)
SELECT u.Store_ID, u.Register_ID, r.Register_Number,
       (r.Register_ID IS NOT NULL AND r.Store_ID IS NOT DISTINCT FROM u.Store_ID) AS known_register,
       u.active_days, u.receipts, u.first_sale, u.last_sale
FROM u LEFT JOIN s_registers r ON u.Register_ID = r.Register_ID"""

ONLINE_LINES_WITH_ORDERS_SQL = STAR_CTES + """
SELECT l.Order_Item_ID, l.Order_ID, l.Product_ID, l.Net_Sales_Amount, o.Customer_ID, o.Warehouse_ID, o.Order_Date,
       o.Order_Status
FROM s_online_order_items l LEFT JOIN s_online_orders o ON l.Order_ID = o.Order_ID"""

EXPIRED_PROMOTION_LINES_SQL = STAR_CTES + f""", {_STORE_LINES},
both_lines AS (SELECT 'store' AS channel, Promotion_ID, Transaction_Date AS d, Discount_Amount FROM store_lines
               UNION ALL SELECT 'online', Promotion_ID, Order_Date, Discount_Amount FROM online_lines)
SELECT b.channel, b.Promotion_ID, count(*) AS lines, {_MONEY.format(c='b.Discount_Amount')} AS discount_given
FROM both_lines b JOIN s_promotions p ON b.Promotion_ID = p.Promotion_ID
WHERE b.Promotion_ID <> 0 AND (p.Start_Date IS NULL OR p.End_Date IS NULL OR b.d < p.Start_Date OR b.d > p.End_Date)
GROUP BY 1, 2"""

LOYALTY_TIER_SALES_SQL = STAR_CTES + f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, c.Loyalty_Level,
       count(DISTINCT f.Customer_ID) AS customers, count(DISTINCT upper(f.Transaction_Number)) AS receipts,
       {_MONEY.format(c='f.Net_Sales_Amount')} AS net_sales
FROM fact f JOIN s_customers c ON f.Customer_ID = c.Customer_ID GROUP BY 1, 2, 3"""
