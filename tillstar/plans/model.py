"""The retail model: silver tables and the gold stars over one set of sources.

``RetailModel`` builds every table lazily from a :class:`SourceSet` and keeps
each DataFrame once, so a report that needs the fact and two dimensions
shares one plan for them. Spark chooses every join's strategy from the sizes
of its sides and splits hot keys at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.checks import require_contract
from tillstar.plans import gold, silver
from tillstar.plans.silver import DEFAULT_AS_OF
from tillstar.sources.contracts import SILVER
from tillstar.sources.raw import SourceSet


def _silver_table(build: Callable[[RetailModel], DataFrame]) -> cached_property:
    """A silver table of the model, built once and held to its contract."""
    name = build.__name__

    def checked(self: RetailModel) -> DataFrame:
        table = build(self)
        return require_contract(table, SILVER[name], f"silver.{name}") if self.checked else table

    return cached_property(checked)


class RetailModel:
    """``checked`` off gives silver tables as cleaned, whatever their contract says."""

    def __init__(self, sources: SourceSet, as_of: dt.date = DEFAULT_AS_OF, checked: bool = True):
        self.checked = checked
        self.sources = sources
        self.spark: SparkSession = sources.spark
        self.as_of = as_of

    @classmethod
    def open(cls, spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> RetailModel:
        return cls(SourceSet(spark, root), as_of)

    def raw(self, name: str) -> DataFrame:
        return self.sources.raw(name)

    # ---- silver -------------------------------------------------------
    @_silver_table
    def brands(self) -> DataFrame:
        return silver.silver_brands(self.raw("brands"))

    @_silver_table
    def departments(self) -> DataFrame:
        return silver.silver_departments(self.raw("departments"))

    @_silver_table
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.raw("customers"))

    @_silver_table
    def employees(self) -> DataFrame:
        return silver.silver_employees(self.raw("employees"), self.as_of)

    @_silver_table
    def stores(self) -> DataFrame:
        return silver.silver_stores(self.raw("stores"))

    @_silver_table
    def registers(self) -> DataFrame:
        return silver.silver_registers(self.raw("registers"))

    @_silver_table
    def products(self) -> DataFrame:
        return silver.silver_products(
            self.raw("products"),
            self.brands,
            self.departments,
        )

    @_silver_table
    def promotions(self) -> DataFrame:
        return silver.silver_promotions(self.raw("promotions"))

    @_silver_table
    def pos_transactions(self) -> DataFrame:
        return silver.silver_pos_transactions(self.raw("pos_transactions"))

    @_silver_table
    def transaction_items(self) -> DataFrame:
        return silver.silver_transaction_items(
            self.raw("transaction_items"), self.promotions
        )

    @_silver_table
    def online_orders(self) -> DataFrame:
        return silver.silver_online_orders(self.raw("online_orders"))

    @_silver_table
    def online_order_items(self) -> DataFrame:
        return silver.silver_online_order_items(
            self.raw("online_order_items"), self.promotions
        )

    @_silver_table
    def warehouses(self) -> DataFrame:
        return silver.silver_warehouses(self.raw("warehouses"))

    @_silver_table
    def suppliers(self) -> DataFrame:
        return silver.silver_suppliers(self.raw("suppliers"))

    @_silver_table
    def delivery_providers(self) -> DataFrame:
        return silver.silver_delivery_providers(self.raw("delivery_providers"))

    @_silver_table
    def product_suppliers(self) -> DataFrame:
        return silver.silver_product_suppliers(self.raw("product_suppliers"))

    @_silver_table
    def inventory(self) -> DataFrame:
        return silver.silver_inventory(self.raw("inventory"))

    @_silver_table
    def deliveries(self) -> DataFrame:
        return silver.silver_deliveries(self.raw("deliveries"), self.online_orders)

    @_silver_table
    def payments(self) -> DataFrame:
        return silver.silver_payments(self.raw("payments"))

    def silver_table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # ---- gold ---------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.pos_transactions, self.online_orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.products)

    @cached_property
    def dim_promotion(self) -> DataFrame:
        return gold.dim_promotion(self.promotions)

    @cached_property
    def dim_store(self) -> DataFrame:
        return gold.dim_store(self.stores)

    @cached_property
    def dim_register(self) -> DataFrame:
        return gold.dim_register(self.registers)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return gold.dim_employee(self.employees)

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return gold.dim_warehouse(self.warehouses)

    def member_ids(self, table: str, col: str) -> DataFrame:
        """Ids that have a member in the table's dimension, for semi joins.

        They come from the cleaned table: a table that breaks its contract fails
        every report on sales, as it fails the dimension."""
        ids = self.silver_table(table).select(col)
        if table == "promotions":
            ids = ids.unionByName(self.spark.range(1).select(F.lit(0).cast("bigint").alias(col)))
        return ids

    @cached_property
    def store_lines(self) -> DataFrame:
        """Resolved store sales lines: the fact's rows with business ids."""
        tables = {"Customer_ID": "customers", "Product_ID": "products", "Store_ID": "stores",
                  "Register_ID": "registers", "Employee_ID": "employees", "Promotion_ID": "promotions"}
        members = {col: self.member_ids(table, col) for col, table in tables.items()}
        return gold.resolved_store_lines(self.transaction_items, self.pos_transactions, members)

    def _fact_store_sales(self, checked: bool) -> DataFrame:
        members = gold.keyed_members({name: self.gold_table(name) for name in gold.STORE_MEMBERS})
        return gold.fact_store_sales(
            gold.resolved_store_lines(self.transaction_items, self.pos_transactions, members, checked))

    @cached_property
    def fact_store_sales(self) -> DataFrame:
        return self._fact_store_sales(checked=True)

    @cached_property
    def fact_store_sales_unchecked(self) -> DataFrame:
        """The fact as audits see it: exact repeats collapse, but lines that
        share a grain and differ stay, so grain checks can count them."""
        return self._fact_store_sales(checked=False)

    @cached_property
    def online_lines(self) -> DataFrame:
        """Resolved web order lines with business ids. A warehouse that an order names counts as listed."""
        members = {col: self.member_ids(table, col) for col, table in (
            ("Customer_ID", "customers"), ("Product_ID", "products"), ("Promotion_ID", "promotions"))}
        members["Warehouse_ID"] = self.online_orders.select("Warehouse_ID").distinct()
        return gold.resolved_online_lines(self.online_order_items, self.online_orders, members)

    @cached_property
    def fact_online_sales(self) -> DataFrame:
        members = gold.keyed_members({name: self.gold_table(name) for name in gold.ONLINE_MEMBERS}, gold.ONLINE_MEMBERS)
        return gold.fact_online_sales(gold.resolved_online_lines(self.online_order_items, self.online_orders, members))

    def gold_table(self, name: str) -> DataFrame:
        return getattr(self, name)
