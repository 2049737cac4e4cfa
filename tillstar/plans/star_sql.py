"""The cleaning rules and the store sales fact restated in plain SQL.

These statements run on DuckDB over the raw tables registered as views under
their own names (customers, pos_transactions, ...). They are an independent
statement of what the Spark plans compute and serve as test oracles: a
report's SQL is ``STAR_CTES`` followed by its final SELECT. Dedup keeps the
smallest whole row (columns in table order, NULLs first), the same choice
the Spark plans make. Money stays decimal; ``* 0.01`` is used instead of
``/ 100`` because DuckDB's decimal division yields a double.
"""

from __future__ import annotations

_TIME_RE_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2}))?)?$"
_TIME_RE_COMPACT = r"^(\d{4})(\d{2})(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$"
_TIME_RE_US = r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$"


def parse_time_sql(expr: str) -> str:
    """SQL turning time text into a timestamp, NULL when not strictly valid."""
    t = f"trim({expr}, ' ')"

    def build(rx: str, y: int, mo: int, d: int) -> str:
        def g(i: int) -> str:
            return f"regexp_extract({t}, '{rx}', {i})"

        clock = (
            f"CASE WHEN {g(4)} = '' THEN '00:00:00' ELSE {g(4)} || ':' || {g(5)} || ':' || "
            f"CASE WHEN {g(6)} = '' THEN '00' ELSE {g(6)} END END"
        )
        return f"try_strptime({g(y)} || '-' || {g(mo)} || '-' || {g(d)} || ' ' || {clock}, '%Y-%m-%d %H:%M:%S')"

    return (
        f"CASE WHEN regexp_full_match({t}, '{_TIME_RE_ISO}') THEN {build(_TIME_RE_ISO, 1, 2, 3)} "
        f"WHEN regexp_full_match({t}, '{_TIME_RE_COMPACT}') THEN {build(_TIME_RE_COMPACT, 1, 2, 3)} "
        f"WHEN regexp_full_match({t}, '{_TIME_RE_US}') THEN {build(_TIME_RE_US, 3, 1, 2)} END"
    )


def parse_date_sql(expr: str) -> str:
    """SQL turning date text into a date, NULL when not strictly valid."""
    t = f"trim({expr}, ' ')"
    iso, compact, us = r"^(\d{4})-(\d{2})-(\d{2})$", r"^(\d{4})(\d{2})(\d{2})$", r"^(\d{2})/(\d{2})/(\d{4})$"

    def build(rx: str, y: int, mo: int, d: int) -> str:
        def g(i: int) -> str:
            return f"regexp_extract({t}, '{rx}', {i})"

        return f"CAST(try_strptime({g(y)} || '-' || {g(mo)} || '-' || {g(d)}, '%Y-%m-%d') AS DATE)"

    return (
        f"CASE WHEN regexp_full_match({t}, '{iso}') THEN {build(iso, 1, 2, 3)} "
        f"WHEN regexp_full_match({t}, '{compact}') THEN {build(compact, 1, 2, 3)} "
        f"WHEN regexp_full_match({t}, '{us}') THEN {build(us, 3, 1, 2)} END"
    )


def _first_row(table: str, key: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn "
        f"FROM {table} WHERE {key} IS NOT NULL) WHERE _rn = 1)"
    )


def _gender(c: str) -> str:
    return (f"CASE WHEN upper(trim({c}, ' ')) IN ('M', 'MALE') THEN 'Male' "
            f"WHEN upper(trim({c}, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END")


_TX_COLS = ["Transaction_ID", "Store_ID", "Register_ID", "Employee_ID", "Customer_ID", "Transaction_Time"]
_ORDER_COLS = ["Order_ID", "Customer_ID", "Warehouse_ID", "Order_Time", "Order_Status", "Order_Total"]


def _lines(table: str, id_col: str, parent: str) -> str:
    parent_expr = "trim(l.Transaction_ID, ' ') AS Transaction_ID" if parent == "Transaction_ID" else "l.Order_ID"
    return f"""
  SELECT l.{id_col}, {parent_expr}, l.Product_ID, coalesce(l.Promotion_ID, 0) AS Promotion_ID,
         l.Quantity, l.Unit_Price,
         CAST(round(CAST(l.Quantity AS DECIMAL(10,0)) * l.Unit_Price, 2) AS DECIMAL(12,2)) AS Sales_Amount,
         coalesce(p.Discount_Percent, CAST(0 AS DECIMAL(5,2))) AS Discount_Percent,
         CAST(round(CAST(l.Quantity AS DECIMAL(10,0)) * l.Unit_Price * coalesce(p.Discount_Percent, 0) * 0.01, 2) AS DECIMAL(12,2)) AS Discount_Amount,
         CAST(round(CAST(l.Quantity AS DECIMAL(10,0)) * l.Unit_Price
              - CAST(l.Quantity AS DECIMAL(10,0)) * l.Unit_Price * coalesce(p.Discount_Percent, 0) * 0.01, 2) AS DECIMAL(12,2)) AS Net_Sales_Amount
  FROM {table} l LEFT JOIN s_promotions p ON coalesce(l.Promotion_ID, 0) = p.Promotion_ID
  WHERE l.{id_col} IS NOT NULL AND l.Quantity > 0 AND l.Unit_Price > 0"""


def _keyed(table: str, key: str, name: str) -> str:
    return f"SELECT CAST(row_number() OVER (ORDER BY {key}) AS INTEGER) AS {name}, * FROM {table}"


# Silver tables and the gold store star as DuckDB CTEs (a WITH list without
# its final SELECT). Tenure uses 2025-01-01 as the run date.
STAR_CTES = f"""
WITH
s_brands AS (SELECT Brand_ID, trim(Brand_Name, ' ') AS Brand_Name FROM {_first_row('brands', 'Brand_ID', ['Brand_ID', 'Brand_Name'])}),
s_departments AS (SELECT Department_ID, trim(Department_Name, ' ') AS Department_Name
  FROM {_first_row('departments', 'Department_ID', ['Department_ID', 'Department_Name'])}),
s_customers AS (
  SELECT Customer_ID, trim(First_Name, ' ') AS First_Name, trim(Last_Name, ' ') AS Last_Name,
         trim(First_Name, ' ') || ' ' || trim(Last_Name, ' ') AS Full_Name, {_gender('Gender')} AS Gender,
         trim(City, ' ') AS City,
         CASE upper(trim(Loyalty_Level, ' ')) WHEN 'BRONZE' THEN 'Bronze' WHEN 'SILVER' THEN 'Silver'
              WHEN 'GOLD' THEN 'Gold' WHEN 'PLATINUM' THEN 'Platinum' ELSE 'Bronze' END AS Loyalty_Level,
         trim(Email, ' ') AS Email
  FROM {_first_row('customers', 'Customer_ID', ['Customer_ID', 'First_Name', 'Last_Name', 'Gender', 'City', 'Loyalty_Level', 'Email'])}),
s_employees AS (
  SELECT Employee_ID, trim(Name, ' ') AS Name, {_gender('Gender')} AS Gender, trim(Position, ' ') AS Position,
         Store_ID, {parse_date_sql('Hire_Date')} AS Hire_Date,
         CAST(2025 - year({parse_date_sql('Hire_Date')}) AS INTEGER) AS Tenure_Years
  FROM {_first_row('employees', 'Employee_ID', ['Employee_ID', 'Name', 'Gender', 'Position', 'Store_ID', 'Hire_Date'])}),
s_stores AS (
  SELECT Store_ID, trim(Store_Name, ' ') AS Store_Name, trim(City, ' ') AS City, trim(State, ' ') AS State,
         trim(Region, ' ') AS Region, {parse_date_sql('Opening_Date')} AS Opening_Date
  FROM {_first_row('stores', 'Store_ID', ['Store_ID', 'Store_Name', 'City', 'State', 'Region', 'Opening_Date'])}),
s_registers AS (SELECT Register_ID, Store_ID, Register_Number
  FROM {_first_row('registers', 'Register_ID', ['Register_ID', 'Store_ID', 'Register_Number'])}),
s_products AS (
  SELECT p.Product_ID, trim(p.SKU, ' ') AS SKU, trim(p.Product_Name, ' ') AS Product_Name, p.Brand_ID,
         coalesce(b.Brand_Name, 'Unknown') AS Brand_Name, p.Department_ID,
         coalesce(d.Department_Name, 'Unknown') AS Department_Name,
         coalesce(trim(p.Package_Size, ' '), 'N/A') AS Package_Size
  FROM {_first_row('products', 'Product_ID', ['Product_ID', 'SKU', 'Product_Name', 'Brand_ID', 'Department_ID', 'Package_Size'])} p
  LEFT JOIN s_brands b ON p.Brand_ID = b.Brand_ID LEFT JOIN s_departments d ON p.Department_ID = d.Department_ID),
s_promotions AS (
  SELECT Promotion_ID, trim(Promo_Type, ' ') AS Promo_Type,
         coalesce(Discount_Percent, CAST(0 AS DECIMAL(5,2))) AS Discount_Percent,
         {parse_date_sql('Start_Date')} AS Start_Date, {parse_date_sql('End_Date')} AS End_Date,
         CAST({parse_date_sql('End_Date')} - {parse_date_sql('Start_Date')} AS INTEGER) AS Promo_Duration_Days
  FROM {_first_row('promotions', 'Promotion_ID', ['Promotion_ID', 'Promo_Type', 'Discount_Percent', 'Start_Date', 'End_Date'])}),
s_pos_transactions AS (
  SELECT trim(Transaction_ID, ' ') AS Transaction_ID, Store_ID, Register_ID, Employee_ID, Customer_ID,
         {parse_time_sql('Transaction_Time')} AS Transaction_Time,
         CAST({parse_time_sql('Transaction_Time')} AS DATE) AS Transaction_Date
  FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY upper(rtrim(Transaction_ID, ' '))
        ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _TX_COLS)}) AS _rn
        FROM pos_transactions WHERE Transaction_ID IS NOT NULL) WHERE _rn = 1)
  WHERE {parse_time_sql('Transaction_Time')} IS NOT NULL),
s_transaction_items AS ({_lines('transaction_items', 'Line_ID', 'Transaction_ID')}),
s_online_orders AS (
  SELECT Order_ID, Customer_ID, Warehouse_ID, {parse_time_sql('Order_Time')} AS Order_Time,
         CAST({parse_time_sql('Order_Time')} AS DATE) AS Order_Date,
         CASE WHEN upper(trim(Order_Status, ' ')) = 'DELIVERED' THEN 'Delivered'
              WHEN upper(trim(Order_Status, ' ')) = 'PENDING' THEN 'Pending'
              WHEN upper(trim(Order_Status, ' ')) = 'SHIPPED' THEN 'Shipped'
              WHEN upper(trim(Order_Status, ' ')) IN ('CANCELLED', 'CANCELED') THEN 'Cancelled'
              ELSE trim(Order_Status, ' ') END AS Order_Status,
         coalesce(Order_Total, CAST(0 AS DECIMAL(10,2))) AS Order_Total
  FROM {_first_row('online_orders', 'Order_ID', _ORDER_COLS)}
  WHERE {parse_time_sql('Order_Time')} IS NOT NULL),
s_online_order_items AS ({_lines('online_order_items', 'Order_Item_ID', 'Order_ID')}),
dim_customer AS ({_keyed('s_customers', 'Customer_ID', 'Customer_Key')}),
dim_product AS ({_keyed('s_products', 'Product_ID', 'Product_Key')}),
dim_store AS ({_keyed('s_stores', 'Store_ID', 'Store_Key')}),
dim_register AS ({_keyed('s_registers', 'Register_ID', 'Register_Key')}),
dim_employee AS ({_keyed('s_employees', 'Employee_ID', 'Employee_Key')}),
dim_promotion AS (SELECT CAST(row_number() OVER (ORDER BY Promotion_ID) AS INTEGER) AS Promotion_Key, * FROM (
  SELECT CAST(0 AS BIGINT) AS Promotion_ID, 'No Promotion' AS Promo_Type, CAST(0 AS DECIMAL(5,2)) AS Discount_Percent,
         CAST(NULL AS DATE) AS Start_Date, CAST(NULL AS DATE) AS End_Date, 0 AS Promo_Duration_Days
  UNION ALL SELECT * FROM s_promotions)),
fact_store_sales AS (
  SELECT DISTINCT CAST(year(r.Transaction_Date) * 10000 + month(r.Transaction_Date) * 100 + day(r.Transaction_Date) AS INTEGER) AS Date_Key,
         c.Customer_Key, p.Product_Key, s.Store_Key, g.Register_Key, e.Employee_Key, pr.Promotion_Key,
         l.Transaction_ID AS Transaction_Number, l.Line_ID AS Transaction_Line_No, l.Quantity, l.Unit_Price,
         l.Sales_Amount AS Gross_Sales_Amount, coalesce(l.Discount_Amount, 0) AS Discount_Amount,
         coalesce(l.Net_Sales_Amount, l.Sales_Amount) AS Net_Sales_Amount
  FROM s_transaction_items l
  JOIN s_pos_transactions r ON upper(l.Transaction_ID) = upper(r.Transaction_ID)
  JOIN dim_customer c ON r.Customer_ID = c.Customer_ID
  JOIN dim_store s ON r.Store_ID = s.Store_ID
  JOIN dim_register g ON r.Register_ID = g.Register_ID
  JOIN dim_employee e ON r.Employee_ID = e.Employee_ID
  JOIN dim_product p ON l.Product_ID = p.Product_ID
  JOIN dim_promotion pr ON l.Promotion_ID = pr.Promotion_ID),
fact AS (
  SELECT f.*, CAST(strptime(CAST(f.Date_Key AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date,
         s.Store_ID, s.Region, p.Department_Name, p.Product_ID, p.Product_Name,
         c.Customer_ID, c.Full_Name, e.Employee_ID, e.Name AS Employee_Name
  FROM fact_store_sales f
  JOIN dim_store s ON f.Store_Key = s.Store_Key
  JOIN dim_product p ON f.Product_Key = p.Product_Key
  JOIN dim_customer c ON f.Customer_Key = c.Customer_Key
  JOIN dim_employee e ON f.Employee_Key = e.Employee_Key)
"""


def _select(cte: str) -> str:
    return STAR_CTES + f"SELECT * FROM {cte}"


# The cleaned tables and the reference-list dimensions, as oracles.
SILVER_BRANDS_SQL = _select("s_brands")
SILVER_DEPARTMENTS_SQL = _select("s_departments")
SILVER_CUSTOMERS_SQL = _select("s_customers")
SILVER_EMPLOYEES_SQL = _select("s_employees")
SILVER_STORES_SQL = _select("s_stores")
SILVER_REGISTERS_SQL = _select("s_registers")
SILVER_PRODUCTS_SQL = _select("s_products")
SILVER_PROMOTIONS_SQL = _select("s_promotions")
SILVER_POS_TRANSACTIONS_SQL = _select("s_pos_transactions")
SILVER_TRANSACTION_ITEMS_SQL = _select("s_transaction_items")
SILVER_ONLINE_ORDERS_SQL = _select("s_online_orders")
SILVER_ONLINE_ORDER_ITEMS_SQL = _select("s_online_order_items")
DIM_PRODUCT_SQL = _select("dim_product")
DIM_STORE_SQL = _select("dim_store")
DIM_REGISTER_SQL = _select("dim_register")
DIM_EMPLOYEE_SQL = STAR_CTES + "SELECT Employee_Key, Employee_ID, Name AS Employee_Name, Gender, Position, Store_ID, Hire_Date, Tenure_Years FROM dim_employee"
DIM_PROMOTION_SQL = _select("dim_promotion")
DIM_DATE_SQL = STAR_CTES + """
, d AS (SELECT Transaction_Date AS x FROM s_pos_transactions UNION SELECT Order_Date FROM s_online_orders)
SELECT CAST(year(x) * 10000 + month(x) * 100 + day(x) AS INTEGER) AS Date_Key, x AS Full_Date,
       CAST(dayofweek(x) + 1 AS TINYINT) AS Day_Number_Of_Week, dayname(x) AS Day_Name,
       CAST(day(x) AS TINYINT) AS Day_Number_Of_Month, CAST(dayofyear(x) AS SMALLINT) AS Day_Number_Of_Year,
       CAST((dayofyear(x) + dayofweek(date_trunc('year', x)) - 1) // 7 + 1 AS TINYINT) AS Week_Number_Of_Year,
       CAST(month(x) AS TINYINT) AS Month_Number, monthname(x) AS Month_Name, CAST(quarter(x) AS TINYINT) AS Quarter_Number,
       CAST(year(x) AS SMALLINT) AS Year_Number, dayofweek(x) IN (0, 6) AS Is_Weekend
FROM d WHERE x IS NOT NULL"""
