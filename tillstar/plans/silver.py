"""Silver transforms: raw bronze rows to cleaned, typed tables.

Each transform is a pure function from DataFrames to a DataFrame. Tables
with a business key are deduplicated first (NULL keys dropped, one whole row
kept per key); text is trimmed of spaces; dates and times are parsed
strictly; codes are standardised; sales lines are priced exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import (
    date_of,
    days_between,
    full_name,
    line_amounts,
    parse_date,
    parse_timestamp,
    receipt_key,
    standard_delivery_status,
    standard_gender,
    standard_loyalty,
    standard_order_status,
    tenure_years,
    threshold_flag,
    trim_spaces,
)
from tillstar.operators.dedup import dedup_by_key
from tillstar.operators.filters import require_keys, require_positive, require_timestamp
from tillstar.operators.joins import lookup_with_default

# Tenure is counted in New Years crossed up to this day unless a run date is given:
# the first day after the two years of activity the extracts cover.
DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Stock below this many units raises the reorder flag.
REORDER_BELOW = 50

# A delivery within this many days of the order is on time.
ON_TIME_DAYS = 7


def silver_brands(raw: DataFrame) -> DataFrame:
    d = dedup_by_key(raw, ["Brand_ID"])
    return d.select("Brand_ID", trim_spaces("Brand_Name").alias("Brand_Name"))


def silver_departments(raw: DataFrame) -> DataFrame:
    d = dedup_by_key(raw, ["Department_ID"])
    return d.select("Department_ID", trim_spaces("Department_Name").alias("Department_Name"))


def silver_customers(raw: DataFrame) -> DataFrame:
    d = dedup_by_key(raw, ["Customer_ID"])
    return d.select(
        "Customer_ID",
        trim_spaces("First_Name").alias("First_Name"),
        trim_spaces("Last_Name").alias("Last_Name"),
        full_name("First_Name", "Last_Name").alias("Full_Name"),
        standard_gender("Gender").alias("Gender"),
        trim_spaces("City").alias("City"),
        standard_loyalty("Loyalty_Level").alias("Loyalty_Level"),
        trim_spaces("Email").alias("Email"),
    )


def silver_employees(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    d = dedup_by_key(raw, ["Employee_ID"])
    hire = parse_date("Hire_Date")
    return d.select(
        "Employee_ID",
        trim_spaces("Name").alias("Name"),
        standard_gender("Gender").alias("Gender"),
        trim_spaces("Position").alias("Position"),
        "Store_ID",
        hire.alias("Hire_Date"),
        tenure_years(hire, F.lit(as_of)).cast("int").alias("Tenure_Years"),
    )


def silver_stores(raw: DataFrame) -> DataFrame:
    d = dedup_by_key(raw, ["Store_ID"])
    return d.select(
        "Store_ID",
        trim_spaces("Store_Name").alias("Store_Name"),
        trim_spaces("City").alias("City"),
        trim_spaces("State").alias("State"),
        trim_spaces("Region").alias("Region"),
        parse_date("Opening_Date").alias("Opening_Date"),
    )


def silver_registers(raw: DataFrame) -> DataFrame:
    return dedup_by_key(raw, ["Register_ID"]).select("Register_ID", "Store_ID", "Register_Number")


def silver_products(raw: DataFrame, brands: DataFrame, departments: DataFrame) -> DataFrame:
    """``brands`` and ``departments`` are the silver lists."""
    d = dedup_by_key(raw, ["Product_ID"]).select(
        "Product_ID",
        trim_spaces("SKU").alias("SKU"),
        trim_spaces("Product_Name").alias("Product_Name"),
        "Brand_ID",
        "Department_ID",
        F.coalesce(trim_spaces("Package_Size"), F.lit("N/A")).alias("Package_Size"),
    )
    b = brands.select(F.col("Brand_ID").alias("_brand_id"), "Brand_Name")
    dp = departments.select(F.col("Department_ID").alias("_dept_id"), "Department_Name")
    out = lookup_with_default(d, b, d["Brand_ID"] == b["_brand_id"], {"Brand_Name": "Unknown"})
    out = lookup_with_default(out, dp, out["Department_ID"] == dp["_dept_id"], {"Department_Name": "Unknown"})
    return out.select(
        "Product_ID", "SKU", "Product_Name", "Brand_ID", "Brand_Name", "Department_ID",
        "Department_Name", "Package_Size",
    )


def silver_promotions(raw: DataFrame) -> DataFrame:
    d = dedup_by_key(raw, ["Promotion_ID"])
    start, end = parse_date("Start_Date"), parse_date("End_Date")
    return d.select(
        "Promotion_ID",
        trim_spaces("Promo_Type").alias("Promo_Type"),
        F.coalesce(F.col("Discount_Percent"), F.lit(0).cast("decimal(5,2)")).alias("Discount_Percent"),
        start.alias("Start_Date"),
        end.alias("End_Date"),
        days_between(start, end).cast("int").alias("Promo_Duration_Days"),
    )


def silver_pos_transactions(raw: DataFrame) -> DataFrame:
    """One receipt per id compared ignoring case and trailing spaces; the time
    filter runs after deduplication, so a kept copy with bad time drops the
    receipt."""
    return clean_receipts(dedup_by_key(raw, [receipt_key("Transaction_ID")]))


def clean_receipts(kept: DataFrame) -> DataFrame:
    """Row-level cleaning of receipts already reduced to one per id: trim
    the id, parse the time, drop rows whose time does not parse."""
    parsed = kept.select(
        trim_spaces("Transaction_ID").alias("Transaction_ID"),
        "Store_ID", "Register_ID", "Employee_ID", "Customer_ID",
        parse_timestamp("Transaction_Time").alias("Transaction_Time"),
    )
    return require_timestamp(parsed, "Transaction_Time").withColumn(
        "Transaction_Date", date_of("Transaction_Time")
    )


def _priced_lines(raw: DataFrame, id_col: str, parent_cols: list[str], promotions: DataFrame) -> DataFrame:
    kept = require_positive(require_keys(raw, [id_col]), ["Quantity", "Unit_Price"])
    kept = kept.withColumn("Promotion_ID", F.coalesce(F.col("Promotion_ID"), F.lit(0).cast("bigint")))
    pct = promotions.select(F.col("Promotion_ID").alias("_promo_id"), F.col("Discount_Percent"))
    priced = lookup_with_default(
        kept, pct, kept["Promotion_ID"] == pct["_promo_id"],
        {"Discount_Percent": F.lit(0).cast("decimal(5,2)")},
    )
    gross, discount, net = line_amounts("Quantity", "Unit_Price", "Discount_Percent")
    return priced.select(
        id_col, *parent_cols, "Product_ID", "Promotion_ID", "Quantity", "Unit_Price",
        gross.alias("Sales_Amount"), "Discount_Percent",
        discount.alias("Discount_Amount"), net.alias("Net_Sales_Amount"),
    )


def silver_transaction_items(raw: DataFrame, promotions: DataFrame) -> DataFrame:
    """Receipt lines: no dedup, Transaction_ID trimmed (case kept)."""
    trimmed = raw.withColumn("Transaction_ID", trim_spaces("Transaction_ID"))
    return _priced_lines(trimmed, "Line_ID", ["Transaction_ID"], promotions)


def silver_online_order_items(raw: DataFrame, promotions: DataFrame) -> DataFrame:
    return _priced_lines(raw, "Order_Item_ID", ["Order_ID"], promotions)


def silver_online_orders(raw: DataFrame) -> DataFrame:
    d = dedup_by_key(raw, ["Order_ID"])
    parsed = d.select(
        "Order_ID", "Customer_ID", "Warehouse_ID",
        parse_timestamp("Order_Time").alias("Order_Time"),
        standard_order_status("Order_Status").alias("Order_Status"),
        F.coalesce(F.col("Order_Total"), F.lit(0).cast("decimal(10,2)")).alias("Order_Total"),
    )
    kept = require_timestamp(parsed, "Order_Time")
    return kept.select(
        "Order_ID", "Customer_ID", "Warehouse_ID", "Order_Time",
        date_of("Order_Time").alias("Order_Date"), "Order_Status", "Order_Total",
    )


def silver_warehouses(raw: DataFrame) -> DataFrame:
    d = dedup_by_key(raw, ["Warehouse_ID"])
    return d.select(
        "Warehouse_ID",
        trim_spaces("Warehouse_Name").alias("Warehouse_Name"),
        trim_spaces("City").alias("City"),
        trim_spaces("State").alias("State"),
    )


def silver_suppliers(raw: DataFrame) -> DataFrame:
    d = dedup_by_key(raw, ["Supplier_ID"])
    return d.select(
        "Supplier_ID",
        trim_spaces("Supplier_Name").alias("Supplier_Name"),
        trim_spaces("Country").alias("Country"),
        trim_spaces("Phone").alias("Phone"),
    )


def silver_delivery_providers(raw: DataFrame) -> DataFrame:
    d = dedup_by_key(raw, ["Provider_ID"])
    return d.select(
        "Provider_ID",
        trim_spaces("Provider_Name").alias("Provider_Name"),
        trim_spaces("Phone").alias("Phone"),
    )


def silver_product_suppliers(raw: DataFrame) -> DataFrame:
    """Both ids required and a positive price; no dedup."""
    kept = require_positive(require_keys(raw, ["Product_ID", "Supplier_ID"]), ["Supply_Price"])
    return kept.select("Product_ID", "Supplier_ID", "Supply_Price")


def silver_inventory(raw: DataFrame, reorder_below: int = REORDER_BELOW) -> DataFrame:
    kept = require_keys(raw, ["Inventory_ID", "Store_ID", "Product_ID"])
    stock = F.coalesce(F.col("Stock_Level"), F.lit(0))
    return kept.select(
        "Inventory_ID", "Store_ID", "Product_ID",
        stock.alias("Stock_Level"),
        parse_timestamp("Last_Updated").alias("Last_Updated"),
        threshold_flag(stock < reorder_below).alias("Reorder_Flag"),
    )


def silver_deliveries(raw: DataFrame, orders: DataFrame, on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """Deliveries with day counts from the cleaned order's time; the order
    join is a left join of two tables that grow with the data."""
    kept = require_keys(raw, ["Delivery_ID"])
    o = orders.select(F.col("Order_ID").alias("_order_id"), F.col("Order_Time").alias("_order_time"))
    joined = kept.join(o, kept["Order_ID"] == o["_order_id"], "left")
    ship, arrive = parse_timestamp("Ship_Date"), parse_timestamp("Delivery_Date")
    total = days_between("_order_time", arrive)
    return joined.select(
        "Delivery_ID", "Order_ID", "Provider_ID",
        ship.alias("Ship_Date"), arrive.alias("Delivery_Date"),
        standard_delivery_status("Delivery_Status").alias("Delivery_Status"),
        days_between("_order_time", ship).alias("Days_to_Ship"),
        days_between(ship, arrive).alias("Days_to_Deliver"),
        total.alias("Total_Delivery_Days"),
        threshold_flag(total <= on_time_days).alias("On_Time_Flag"),
    )


def silver_payments(raw: DataFrame) -> DataFrame:
    kept = require_positive(require_keys(raw, ["Payment_ID"]), ["Payment_Amount"])
    return kept.select(
        "Payment_ID", "Order_ID",
        trim_spaces("Payment_Method").alias("Payment_Method"),
        "Payment_Amount",
        parse_timestamp("Payment_Time").alias("Payment_Time"),
    )
