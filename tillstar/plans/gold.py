"""Gold star schemas: dimensions with surrogate keys and the two sales facts.

Dimension keys are consecutive ints 1..n in business-key order and therefore
repeatable: the fact and a report built in another query from the same silver
data see the same keys. A repeated business key fails the dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar_columns, date_key, id_match_key
from tillstar.functions.money import AMOUNT
from tillstar.operators.joins import spread_by
from tillstar.operators.keys import list_keys, number_rows, surrogate_keys
from tillstar.operators.sets import add_default_member, union_distinct

# The dimension member that stands for "no promotion" on a sales line.
NO_PROMOTION = {
    "Promotion_ID": 0,
    "Promo_Type": "No Promotion",
    "Discount_Percent": 0,
    "Start_Date": None,
    "End_Date": None,
    "Promo_Duration_Days": 0,
}


def keyed_dimension(silver: DataFrame, business_key: str, key_name: str, rename: dict[str, str] | None = None,
                    number: Callable = list_keys) -> DataFrame:
    """Silver columns plus a surrogate key column in front. ``number`` is
    ``surrogate_keys`` for tables that grow with the business."""
    keyed = number(silver, [business_key], key_name, fail_on_repeat=f"{key_name} of {business_key}")
    for old, new in (rename or {}).items():
        keyed = keyed.withColumnRenamed(old, new)
    return keyed


def dim_date(pos: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per date seen on a receipt or an order (the calendar has gaps)."""
    dates = union_distinct(
        pos.select(F.col("Transaction_Date").alias("d")).where(F.col("d").isNotNull()),
        orders.select(F.col("Order_Date").alias("d")).where(F.col("d").isNotNull()),
    )
    return dates.select(*calendar_columns("d"))


def dim_customer(customers: DataFrame) -> DataFrame:
    return keyed_dimension(customers, "Customer_ID", "Customer_Key", number=surrogate_keys)


def dim_product(products: DataFrame) -> DataFrame:
    return keyed_dimension(products, "Product_ID", "Product_Key")


def dim_store(stores: DataFrame) -> DataFrame:
    return keyed_dimension(stores, "Store_ID", "Store_Key")


def dim_register(registers: DataFrame) -> DataFrame:
    return keyed_dimension(registers, "Register_ID", "Register_Key")


def dim_employee(employees: DataFrame) -> DataFrame:
    return keyed_dimension(employees, "Employee_ID", "Employee_Key", {"Name": "Employee_Name"})


def dim_warehouse(warehouses: DataFrame) -> DataFrame:
    return keyed_dimension(warehouses, "Warehouse_ID", "Warehouse_Key")


def dim_promotion(promotions: DataFrame) -> DataFrame:
    """The 'No Promotion' member (id 0) first, then the silver promotions. A
    source promotion with id 0 repeats the business key and fails."""
    return keyed_dimension(add_default_member(promotions, NO_PROMOTION), "Promotion_ID", "Promotion_Key")


def collapse_repeats(fact: DataFrame, grain: Sequence[Column | str], what: str) -> DataFrame:
    """Keep exact repeats once; fail when rows sharing the grain differ.

    One grouped aggregate by the grain does both: map-side partial
    aggregation folds repeats before the shuffle (a line repeated a million
    times costs one row per map task), and a group whose smallest and
    largest rows differ is a conflict. Grain columns given by name pass through
    untouched, so rows that lie together by one of them stay so for later groupings.
    """
    by_name = [g for g in grain if isinstance(g, str)]
    row = F.struct(*[F.col(c) for c in fact.columns if c not in by_name])
    groups = [g if isinstance(g, str) else g.alias(f"_g{i}") for i, g in enumerate(grain)]
    grouped = fact.groupBy(*groups).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    # The check wraps the row itself, so no output column can be pruned away from it.
    checked = grouped.select(
        *by_name,
        F.when(F.col("_lo") != F.col("_hi"), F.raise_error(F.lit(f"{what}: rows sharing the grain differ")))
        .otherwise(F.col("_lo"))
        .alias("_row"),
    )
    return checked.select(*[F.col(c if c in by_name else f"_row.{c}").alias(c) for c in fact.columns])


STORE_FACT_COLUMNS = (
    "Date_Key", "Customer_Key", "Product_Key", "Store_Key", "Register_Key", "Employee_Key",
    "Promotion_Key", "Transaction_Number", "Transaction_Line_No", "Quantity", "Unit_Price",
    "Gross_Sales_Amount", "Discount_Amount", "Net_Sales_Amount",
)

# Resolved store sales lines: the fact's grain and measures with business ids.
# ``Receipt`` is the receipt's id in one spelling; all lines of a receipt lie together.
STORE_LINE_COLUMNS = (
    "Receipt", "Transaction_Date", "Customer_ID", "Product_ID", "Store_ID", "Register_ID", "Employee_ID",
    "Promotion_ID", "Transaction_Number", "Transaction_Line_No", "Quantity", "Unit_Price",
    "Gross_Sales_Amount", "Discount_Amount", "Net_Sales_Amount",
)

# Dimensions of a store sales line besides its date: business id and key column.
STORE_MEMBERS = {
    "dim_customer": ("Customer_ID", "Customer_Key"),
    "dim_product": ("Product_ID", "Product_Key"),
    "dim_store": ("Store_ID", "Store_Key"),
    "dim_register": ("Register_ID", "Register_Key"),
    "dim_employee": ("Employee_ID", "Employee_Key"),
    "dim_promotion": ("Promotion_ID", "Promotion_Key"),
}


# The same for a web order line.
ONLINE_MEMBERS = {name: STORE_MEMBERS[name] for name in ("dim_customer", "dim_product", "dim_promotion")} | {
    "dim_warehouse": ("Warehouse_ID", "Warehouse_Key")}


def keyed_members(dims: Mapping[str, DataFrame], of: Mapping[str, tuple[str, str]] = STORE_MEMBERS) -> dict[str, DataFrame]:
    """Id and key of each dimension's members, by id column, for resolving sales lines."""
    return {col: dims[name].select(col, key) for name, (col, key) in of.items()}


def _resolve(rows: DataFrame, members: Mapping[str, DataFrame], *ids: str) -> DataFrame:
    """Rows whose ids all have a member. Members that carry a key give it in place of the id."""
    for col in ids:
        keyed = len(members[col].columns) > 1
        rows = rows.join(members[col], col, "inner" if keyed else "left_semi")
        rows = rows.drop(col) if keyed else rows
    return rows


def _carried(columns: Sequence[str], members: Mapping[str, DataFrame]) -> list[str]:
    """``columns`` with each id replaced by the key that its members carry."""
    keys = {col: key for col, found in members.items() for key in found.columns if key != col}
    return [keys.get(c, c) for c in columns]


def resolved_store_lines(items: DataFrame, pos: DataFrame, members: Mapping[str, DataFrame],
                         checked: bool = True) -> DataFrame:
    """Silver lines whose receipt and every dimension member exist, one row
    per distinct line (exact repeats collapse; lines sharing a grain but
    differing fail the query, unless ``checked`` is off: audits then see
    the conflicting rows and count them).

    ``members`` has a frame for each id column: the ids alone, or ids with the
    key that then takes the id's place. Receipts meet their dimensions before
    the lines do (fewer rows), so each dimension is joined once. Lines are
    shuffled once, by receipt, and repeats collapse where they lie. What follows from
    a line's other columns is left out of the shuffle and worked out again after it.
    A NULL or unknown id drops the line, as the star's inner joins do.
    """
    receipts = _resolve(
        pos.select(id_match_key("Transaction_ID").alias("Receipt"), "Transaction_Date",
                   "Customer_ID", "Store_ID", "Register_ID", "Employee_ID"),
        members, "Store_ID", "Register_ID", "Employee_ID", "Customer_ID")
    lines = _resolve(
        items.select(
            id_match_key("Transaction_ID").alias("Receipt"),
            F.nullif("Transaction_ID", id_match_key("Transaction_ID")).alias("_spelling"),
            F.col("Line_ID").alias("Transaction_Line_No"), "Product_ID", "Promotion_ID", "Quantity", "Unit_Price",
            *_line_amounts()),
        members, "Product_ID", "Promotion_ID")
    joined = spread_by(lines, "Receipt").join(receipts, "Receipt")
    kept = joined.distinct() if not checked else collapse_repeats(
        joined, ["Receipt", "Transaction_Line_No"], "fact_store_sales")
    number = F.coalesce("_spelling", "Receipt").alias("Transaction_Number")
    return _with_amounts(kept.select("*", number)).select(*_carried(STORE_LINE_COLUMNS, members))


def _line_amounts() -> list[Column]:
    """What a line has to carry of its amounts while it is shuffled: the discount, and
    gross and net only where they do not follow from quantity, price and discount."""
    gross, net = F.col("Sales_Amount"), F.coalesce("Net_Sales_Amount", "Sales_Amount")
    discount = F.coalesce("Discount_Amount", F.lit(0).cast(AMOUNT))
    follow = gross.eqNullSafe(_gross("Quantity", "Unit_Price")) & net.eqNullSafe(gross - discount)
    return [discount.alias("Discount_Amount"), F.when(~follow, F.struct(gross.alias("gross"), net.alias("net"))).alias("_amounts")]


def _gross(quantity: str, price: str) -> Column:
    return F.col(quantity).cast("decimal(10,0)") * F.col(price)


def _with_amounts(lines: DataFrame) -> DataFrame:
    """Lines with the gross and net amounts that ``_line_amounts`` left out."""
    follow, gross = F.col("_amounts").isNull(), _gross("Quantity", "Unit_Price").cast(AMOUNT)
    return lines.select(
        "*", F.when(follow, gross).otherwise(F.col("_amounts.gross")).alias("Gross_Sales_Amount"),
        F.when(follow, (gross - F.col("Discount_Amount")).cast(AMOUNT)).otherwise(F.col("_amounts.net")).alias("Net_Sales_Amount"))


def fact_store_sales(lines: DataFrame) -> DataFrame:
    """The fact from resolved store lines that carry the dimensions' keys.

    The rows are stored once and numbered as they lie."""
    keyed = lines.select(date_key("Transaction_Date").alias("Date_Key"), *STORE_FACT_COLUMNS[1:])
    return number_rows(keyed, "Store_Sales_SK").select("Store_Sales_SK", *STORE_FACT_COLUMNS)


ONLINE_FACT_COLUMNS = (
    "Date_Key", "Customer_Key", "Product_Key", "Warehouse_Key", "Promotion_Key", "Order_Number",
    "Order_Item_Number", "Order_Status", "Quantity", "Unit_Price", "Gross_Sales_Amount",
    "Discount_Amount", "Net_Sales_Amount",
)


# Resolved web order lines, with business ids.
ONLINE_LINE_COLUMNS = (
    "Order_Date", "Customer_ID", "Product_ID", "Warehouse_ID", "Promotion_ID", *ONLINE_FACT_COLUMNS[5:],
)


def resolved_online_lines(items: DataFrame, orders: DataFrame, members: Mapping[str, DataFrame]) -> DataFrame:
    """Silver web order lines whose order and every dimension member exist, as
    ``resolved_store_lines`` gives those of the tills."""
    heads = _resolve(orders.select(F.col("Order_ID").alias("Order_Number"), "Order_Date", "Order_Status", "Customer_ID",
                                   "Warehouse_ID"), members, "Warehouse_ID", "Customer_ID")
    lines = _resolve(
        items.select(F.col("Order_ID").alias("Order_Number"), F.col("Order_Item_ID").alias("Order_Item_Number"),
                     "Product_ID", "Promotion_ID", "Quantity", "Unit_Price", *_line_amounts()),
        members, "Product_ID", "Promotion_ID")
    joined = spread_by(lines, "Order_Number").join(heads, "Order_Number")
    kept = collapse_repeats(joined, ["Order_Number", "Order_Item_Number"], "fact_online_sales")
    return _with_amounts(kept).select(*_carried(ONLINE_LINE_COLUMNS, members))


def fact_online_sales(lines: DataFrame) -> DataFrame:
    """The fact from resolved web order lines that carry the dimensions' keys."""
    keyed = lines.select(date_key("Order_Date").alias("Date_Key"), *ONLINE_FACT_COLUMNS[1:])
    return number_rows(keyed, "Online_Sales_SK").select("Online_Sales_SK", *ONLINE_FACT_COLUMNS)
