"""Declared table contracts.

Each source lands in bronze under a declared schema: ids are 64-bit, money
is ``decimal(10,2)``, dates and times stay text, and text columns carry a
length limit in characters. Silver tables tighten this with required
(non-NULL) columns and retyped or derived columns. The limits below are the
declared ones of the retail model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class Column_:
    name: str
    type: str
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[Column_, ...]
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}

    def schema(self) -> StructType:
        return StructType([StructField(c.name, _parse_datatype_string(c.type), True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


def _t(name: str, *cols: tuple, key: tuple[str, ...] = ()) -> TableContract:
    parsed = []
    for spec in cols:
        col_name, typ = spec[0], spec[1]
        max_len = spec[2] if len(spec) > 2 else None
        required = bool(spec[3]) if len(spec) > 3 else False
        parsed.append(Column_(col_name, typ, max_len, required))
    return TableContract(name, tuple(parsed), key)


S = "string"
ID = "bigint"
MONEY = "decimal(10,2)"

# Bronze: one table per source file, every column nullable, in file order.
BRONZE: dict[str, TableContract] = {
    t.name: t
    for t in [
        _t("customers", ("Customer_ID", ID), ("First_Name", S, 100), ("Last_Name", S, 100), ("Gender", S, 20),
           ("City", S, 100), ("Loyalty_Level", S, 50), ("Email", S, 200)),
        _t("employees", ("Employee_ID", ID), ("Name", S, 150), ("Gender", S, 20), ("Position", S, 100),
           ("Store_ID", ID), ("Hire_Date", S, 50)),
        _t("stores", ("Store_ID", ID), ("Store_Name", S, 150), ("City", S, 100), ("State", S, 50),
           ("Region", S, 100), ("Opening_Date", S, 50)),
        _t("registers", ("Register_ID", ID), ("Store_ID", ID), ("Register_Number", "int")),
        _t("products", ("Product_ID", ID), ("SKU", S, 50), ("Product_Name", S, 200), ("Brand_ID", ID),
           ("Department_ID", ID), ("Package_Size", S, 100)),
        _t("brands", ("Brand_ID", ID), ("Brand_Name", S, 100)),
        _t("departments", ("Department_ID", ID), ("Department_Name", S, 100)),
        _t("promotions", ("Promotion_ID", ID), ("Promo_Type", S, 100), ("Discount_Percent", "decimal(5,2)"),
           ("Start_Date", S, 50), ("End_Date", S, 50)),
        _t("pos_transactions", ("Transaction_ID", S, 50), ("Store_ID", ID), ("Register_ID", ID),
           ("Employee_ID", ID), ("Customer_ID", ID), ("Transaction_Time", S, 50)),
        _t("transaction_items", ("Line_ID", ID), ("Transaction_ID", S, 50), ("Product_ID", ID),
           ("Promotion_ID", ID), ("Quantity", "int"), ("Unit_Price", MONEY)),
        _t("online_orders", ("Order_ID", ID), ("Customer_ID", ID), ("Warehouse_ID", ID), ("Order_Time", S, 50),
           ("Order_Status", S, 50), ("Order_Total", MONEY)),
        _t("online_order_items", ("Order_Item_ID", ID), ("Order_ID", ID), ("Product_ID", ID),
           ("Promotion_ID", ID), ("Quantity", "int"), ("Unit_Price", MONEY)),
        _t("warehouses", ("Warehouse_ID", ID), ("Warehouse_Name", S, 150), ("City", S, 100), ("State", S, 50)),
        _t("payments", ("Payment_ID", ID), ("Order_ID", ID), ("Payment_Method", S, 100),
           ("Payment_Amount", MONEY), ("Payment_Time", S, 50)),
        _t("inventory", ("Inventory_ID", ID), ("Store_ID", ID), ("Product_ID", ID), ("Stock_Level", "int"),
           ("Last_Updated", S, 50)),
        _t("suppliers", ("Supplier_ID", ID), ("Supplier_Name", S, 150), ("Country", S, 100), ("Phone", S, 50)),
        _t("product_suppliers", ("Product_ID", ID), ("Supplier_ID", ID), ("Supply_Price", MONEY)),
        _t("deliveries", ("Delivery_ID", ID), ("Order_ID", ID), ("Provider_ID", ID), ("Ship_Date", S, 50),
           ("Delivery_Date", S, 50), ("Delivery_Status", S, 50)),
        _t("delivery_providers", ("Provider_ID", ID), ("Provider_Name", S, 100), ("Phone", S, 50)),
        _t("data_quality_report", ("Table_Name", S, 100), ("Row_Count", ID)),
    ]
}

# The twelve sources of the store and web sales stars, in load order.
CORE_SOURCES = (
    "customers", "employees", "stores", "registers", "products", "brands", "departments",
    "promotions", "pos_transactions", "transaction_items", "online_orders", "online_order_items",
)

# Silver load order: lookups (brands, departments) before products, and
# promotions before the sales lines that look them up.
SILVER_ORDER = (
    "brands", "departments", "customers", "employees", "stores", "registers", "products",
    "promotions", "pos_transactions", "transaction_items", "online_orders", "online_order_items",
)

# The remaining supply-chain sources, loaded after the core ones.
SUPPLY_SOURCES = (
    "warehouses", "payments", "inventory", "suppliers", "product_suppliers", "deliveries",
    "delivery_providers",
)

R = True
AMT = "decimal(12,2)"

# Silver: cleaned tables. (name, type, max length, required)
SILVER: dict[str, TableContract] = {
    t.name: t
    for t in [
        _t("brands", ("Brand_ID", ID, None, R), ("Brand_Name", S, 100, R), key=("Brand_ID",)),
        _t("departments", ("Department_ID", ID, None, R), ("Department_Name", S, 100, R), key=("Department_ID",)),
        _t("customers", ("Customer_ID", ID, None, R), ("First_Name", S, 100, R), ("Last_Name", S, 100, R),
           ("Full_Name", S, 200, R), ("Gender", S, 10, R), ("City", S, 100), ("Loyalty_Level", S, 20),
           ("Email", S, 200), key=("Customer_ID",)),
        _t("employees", ("Employee_ID", ID, None, R), ("Name", S, 150, R), ("Gender", S, 10, R),
           ("Position", S, 100), ("Store_ID", ID), ("Hire_Date", "date"), ("Tenure_Years", "int"),
           key=("Employee_ID",)),
        _t("stores", ("Store_ID", ID, None, R), ("Store_Name", S, 150, R), ("City", S, 100), ("State", S, 50),
           ("Region", S, 100), ("Opening_Date", "date"), key=("Store_ID",)),
        _t("registers", ("Register_ID", ID, None, R), ("Store_ID", ID, None, R), ("Register_Number", "int"),
           key=("Register_ID",)),
        _t("products", ("Product_ID", ID, None, R), ("SKU", S, 50, R), ("Product_Name", S, 200, R),
           ("Brand_ID", ID), ("Brand_Name", S, 100), ("Department_ID", ID), ("Department_Name", S, 100),
           ("Package_Size", S, 100), key=("Product_ID",)),
        _t("promotions", ("Promotion_ID", ID, None, R), ("Promo_Type", S, 100, R),
           ("Discount_Percent", "decimal(5,2)", None, R), ("Start_Date", "date"), ("End_Date", "date"),
           ("Promo_Duration_Days", "int"), key=("Promotion_ID",)),
        _t("pos_transactions", ("Transaction_ID", S, 50, R), ("Store_ID", ID, None, R), ("Register_ID", ID),
           ("Employee_ID", ID), ("Customer_ID", ID), ("Transaction_Time", "timestamp_ntz", None, R),
           ("Transaction_Date", "date", None, R), key=("Transaction_ID",)),
        _t("transaction_items", ("Line_ID", ID, None, R), ("Transaction_ID", S, 50, R), ("Product_ID", ID, None, R),
           ("Promotion_ID", ID, None, R), ("Quantity", "int", None, R), ("Unit_Price", MONEY, None, R),
           ("Sales_Amount", AMT, None, R), ("Discount_Percent", "decimal(5,2)"), ("Discount_Amount", AMT),
           ("Net_Sales_Amount", AMT)),
        _t("online_orders", ("Order_ID", ID, None, R), ("Customer_ID", ID, None, R), ("Warehouse_ID", ID, None, R),
           ("Order_Time", "timestamp_ntz", None, R), ("Order_Date", "date", None, R),
           ("Order_Status", S, 50, R), ("Order_Total", MONEY, None, R), key=("Order_ID",)),
        _t("online_order_items", ("Order_Item_ID", ID, None, R), ("Order_ID", ID, None, R),
           ("Product_ID", ID, None, R), ("Promotion_ID", ID, None, R), ("Quantity", "int", None, R),
           ("Unit_Price", MONEY, None, R), ("Sales_Amount", AMT, None, R), ("Discount_Percent", "decimal(5,2)"),
           ("Discount_Amount", AMT), ("Net_Sales_Amount", AMT)),
        _t("inventory", ("Inventory_ID", ID, None, R), ("Store_ID", ID, None, R), ("Product_ID", ID, None, R),
           ("Stock_Level", "int", None, R), ("Last_Updated", "timestamp_ntz"), ("Reorder_Flag", "tinyint", None, R)),
        _t("suppliers", ("Supplier_ID", ID, None, R), ("Supplier_Name", S, 150, R), ("Country", S, 100),
           ("Phone", S, 50), key=("Supplier_ID",)),
        _t("product_suppliers", ("Product_ID", ID, None, R), ("Supplier_ID", ID, None, R),
           ("Supply_Price", MONEY, None, R)),
        _t("warehouses", ("Warehouse_ID", ID, None, R), ("Warehouse_Name", S, 150, R), ("City", S, 100),
           ("State", S, 50), key=("Warehouse_ID",)),
        _t("deliveries", ("Delivery_ID", ID, None, R), ("Order_ID", ID, None, R), ("Provider_ID", ID, None, R),
           ("Ship_Date", "timestamp_ntz"), ("Delivery_Date", "timestamp_ntz"), ("Delivery_Status", S, 50),
           ("Days_to_Ship", "int"), ("Days_to_Deliver", "int"), ("Total_Delivery_Days", "int"),
           ("On_Time_Flag", "tinyint")),
        _t("delivery_providers", ("Provider_ID", ID, None, R), ("Provider_Name", S, 100, R), ("Phone", S, 50),
           key=("Provider_ID",)),
        _t("payments", ("Payment_ID", ID, None, R), ("Order_ID", ID, None, R), ("Payment_Method", S, 100, R),
           ("Payment_Amount", MONEY, None, R), ("Payment_Time", "timestamp_ntz")),
    ]
}

# Gold tables of the store sales star, in build order, with their key column.
GOLD_STORE_STAR = (
    ("dim_date", "Date_Key"),
    ("dim_customer", "Customer_Key"),
    ("dim_product", "Product_Key"),
    ("dim_promotion", "Promotion_Key"),
    ("dim_store", "Store_Key"),
    ("dim_register", "Register_Key"),
    ("dim_employee", "Employee_Key"),
    ("fact_store_sales", "Store_Sales_SK"),
)

# Columns that number a fact's rows as they lie; they tell nothing about the rows.
ROW_NUMBERS = ("Store_Sales_SK", "Online_Sales_SK")

# Both stars on shared dimensions.
GOLD_BOTH_STARS = (*GOLD_STORE_STAR, ("dim_warehouse", "Warehouse_Key"), ("fact_online_sales", "Online_Sales_SK"))

# Foreign keys of the store sales fact: (key column, dimension).
STORE_FACT_KEYS = (
    ("Date_Key", "dim_date"),
    ("Customer_Key", "dim_customer"),
    ("Product_Key", "dim_product"),
    ("Store_Key", "dim_store"),
    ("Register_Key", "dim_register"),
    ("Employee_Key", "dim_employee"),
    ("Promotion_Key", "dim_promotion"),
)

# Foreign keys of the online sales fact.
ONLINE_FACT_KEYS = (
    ("Date_Key", "dim_date"),
    ("Customer_Key", "dim_customer"),
    ("Product_Key", "dim_product"),
    ("Warehouse_Key", "dim_warehouse"),
    ("Promotion_Key", "dim_promotion"),
)

# Key columns and grain of each fact; grains compare without case.
FACT_KEYS = {"fact_store_sales": STORE_FACT_KEYS, "fact_online_sales": ONLINE_FACT_KEYS}
FACT_GRAINS = {
    "fact_store_sales": ("Transaction_Number", "Transaction_Line_No"),
    "fact_online_sales": ("Order_Number", "Order_Item_Number"),
}
