"""Reports on deliveries, stock, payments and supply prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import date_of, id_match_key, parse_timestamp
from tillstar.plans.model import RetailModel
from tillstar.plans.silver import ON_TIME_DAYS, REORDER_BELOW


def stock_reconciliation(m: RetailModel) -> DataFrame:
    """Units missing or added between stock counts per store and product, after what the tills sold.

    Sales are summed within their day first, then over days, so a product on
    every receipt leaves one row a day for the sort of its counts."""
    pair = ["Store_ID", "Product_ID"]
    receipts = m.pos_transactions.select(id_match_key("Transaction_ID").alias("receipt"), "Store_ID", F.col("Transaction_Time").alias("at"))
    sold = (m.transaction_items.withColumn("receipt", id_match_key("Transaction_ID")).join(receipts, "receipt").distinct()
            .groupBy(*pair, "at").agg(F.sum("Quantity").alias("sold")))
    # Of counts at one time the highest id counts, then the lowest stock.
    newest = F.max(F.struct("Inventory_ID", (-F.col("Stock_Level")).alias("less")))
    counts = (m.inventory.where("Last_Updated is not null").groupBy(*pair, F.col("Last_Updated").alias("at"))
              .agg(newest.alias("found")).select(*pair, "at", (-F.col("found.less")).alias("stock")))
    events = sold.unionByName(counts, allowMissingColumns=True).withColumn("day", F.datediff("at", F.lit("1970-01-01")))
    in_day = Window.partitionBy(*pair, "day")
    placed = events.select(
        *pair, "day", "at", "stock", F.coalesce(F.sum("sold").over(in_day.orderBy("at")), F.lit(0)).alias("today"),
        F.when(F.row_number().over(in_day.orderBy("at")) == 1, F.sum("sold").over(in_day)).alias("whole_day"))
    placed = placed.where("stock is not null or whole_day is not null")
    earlier = Window.partitionBy(*pair).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    until = placed.withColumn("until", F.col("today") + F.coalesce(F.sum("whole_day").over(earlier), F.lit(0)))
    by_time = Window.partitionBy(*pair).orderBy("at")
    steps = until.where("stock is not null").select(
        *pair, "at", "stock", (F.col("until") - F.lag("until").over(by_time)).alias("sold"), F.lag("stock").over(by_time).alias("before"))
    gap = F.col("stock") - F.col("before") + F.col("sold")
    return steps.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("counts"), F.min_by("stock", "at").alias("first_stock"), F.max_by("stock", "at").alias("last_stock"),
        F.sum("sold").alias("units_sold"), F.sum(F.greatest(gap, F.lit(0))).alias("units_added"),
        F.sum(F.greatest(-gap, F.lit(0))).alias("units_missing")).where("counts > 1")


def _money(c: Column) -> Column:
    return c.cast("decimal(22,2)")


def cheapest_supplier(product_suppliers: DataFrame) -> DataFrame:
    """``Product_ID, Supplier_ID, Supply_Price`` of each product's lowest price
    above 0; the lowest supplier id on a tie."""
    offers = product_suppliers.where("Product_ID is not null and Supplier_ID is not null and Supply_Price > 0")
    best = offers.groupBy("Product_ID").agg(F.min(F.struct("Supply_Price", "Supplier_ID")).alias("offer"))
    return best.select("Product_ID", "offer.Supplier_ID", "offer.Supply_Price")


def delivery_sla_by_provider(m: RetailModel) -> DataFrame:
    """On-time rate, late deliveries and mean days to deliver per carrier and
    month of the order. Deliveries of unknown orders have no month."""
    orders = m.online_orders.select("Order_ID", "Order_Date")
    sent = m.raw("deliveries").where("Delivery_ID is not null").select(
        "Order_ID", "Provider_ID", date_of(parse_timestamp("Ship_Date")).alias("shipped"),
        date_of(parse_timestamp("Delivery_Date")).alias("arrived"))
    days = F.datediff("arrived", "Order_Date")
    on_time, late = F.count_if(days <= ON_TIME_DAYS), F.count_if(days > ON_TIME_DAYS)
    return sent.join(orders, "Order_ID", "left").groupBy(
        F.year("Order_Date").alias("year"), F.month("Order_Date").alias("month"), "Provider_ID",
    ).agg(
        F.count(F.lit(1)).alias("deliveries"), on_time.alias("on_time_deliveries"), late.alias("late_deliveries"),
        F.try_divide(on_time, on_time + late).cast("double").alias("on_time_rate"),
        F.avg(F.datediff("arrived", "shipped")).alias("mean_days_to_deliver"),
    )


def inventory_reorder_list(m: RetailModel) -> DataFrame:
    """Products whose latest stock count in a store is below the reorder
    level, with their cheapest supplier. Of counts with the same time the
    highest id is the latest."""
    stock = F.coalesce("Stock_Level", F.lit(0))
    counts = m.raw("inventory").where("Inventory_ID is not null and Store_ID is not null and Product_ID is not null")
    latest = counts.select(
        "Store_ID", "Product_ID",
        F.struct(parse_timestamp("Last_Updated").alias("at"), "Inventory_ID", (-stock).alias("less")).alias("count"),
    ).groupBy("Store_ID", "Product_ID").agg(F.max("count").alias("count"))
    low = latest.select("Store_ID", "Product_ID", (-F.col("count.less")).alias("Stock_Level"),
                        F.col("count.at").alias("Last_Updated")).where(F.col("Stock_Level") < REORDER_BELOW)
    return low.join(cheapest_supplier(m.raw("product_suppliers")), "Product_ID", "left").select(
        "Store_ID", "Product_ID", "Stock_Level", "Last_Updated", "Supplier_ID", "Supply_Price")


def payment_reconciliation(m: RetailModel) -> DataFrame:
    """Web orders whose payments do not add up to the order total, by month and status."""
    paid = (m.raw("payments").where("Payment_ID is not null and Payment_Amount > 0")
            .groupBy("Order_ID").agg(F.sum("Payment_Amount").alias("paid")))
    orders = m.online_orders.join(paid, "Order_ID", "left").withColumn("paid", F.coalesce("paid", F.lit(0)))
    total, got = F.sum("Order_Total"), F.sum("paid")
    return orders.where(F.col("paid") != F.col("Order_Total")).groupBy(
        F.year("Order_Date").alias("year"), F.month("Order_Date").alias("month"), "Order_Status",
    ).agg(
        F.count(F.lit(1)).alias("unbalanced_orders"),
        F.count_if(F.col("paid") < F.col("Order_Total")).alias("underpaid_orders"),
        F.count_if(F.col("paid") > F.col("Order_Total")).alias("overpaid_orders"),
        _money(total).alias("order_total"), _money(got).alias("paid_total"), _money(got - total).alias("difference"),
    )


def supplier_cost_coverage(m: RetailModel) -> DataFrame:
    """Store sales, their share of the month and their margin per supplier.

    Products without a supply price come under a NULL supplier."""
    by_product = m.store_lines.groupBy(
        F.year("Transaction_Date").alias("year"), F.month("Transaction_Date").alias("month"), "Product_ID",
    ).agg(F.sum("Net_Sales_Amount").alias("net"), F.sum("Quantity").cast("decimal(18,0)").alias("units"))
    priced = by_product.join(cheapest_supplier(m.raw("product_suppliers")), "Product_ID", "left")
    cost = F.sum(F.col("units") * F.col("Supply_Price"))
    sums = priced.groupBy("year", "month", "Supplier_ID").agg(
        _money(F.sum("net")).alias("net_sales"), _money(cost).alias("supply_cost"))
    month = F.sum("net_sales").over(Window.partitionBy("year", "month"))
    return sums.select(
        "year", "month", "Supplier_ID", "net_sales",
        F.try_divide(F.col("net_sales").cast("double"), month.cast("double")).alias("sales_share"),
        "supply_cost", _money(F.col("net_sales") - F.col("supply_cost")).alias("gross_margin"))
