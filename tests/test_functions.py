"""Column functions and silver cleaning rules on small hand-computed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import bronze_frame, rows, same
from tillstar.functions import (
    calendar_columns,
    line_amounts,
    parse_date,
    parse_timestamp,
    standard_gender,
    standard_loyalty,
    standard_order_status,
    threshold_flag,
    us_week,
)
from tillstar.plans import silver


def test_gender_and_loyalty_spellings(spark):
    df = spark.createDataFrame([(" m ", " gOLD"), ("FEMALE", "Diamond"), ("x", None), (None, "  ")], "g string, l string")
    out = df.select(standard_gender("g").alias("g"), standard_loyalty("l").alias("l")).collect()
    assert [(r.g, r.l) for r in out] == [("Male", "Gold"), ("Female", "Bronze"), ("Unknown", "Bronze"),
                                         ("Unknown", "Bronze")]


def test_order_status_keeps_unknown_spellings_trimmed(spark):
    df = spark.createDataFrame([("canceled",), (" On hold ",), (" PENDING",), (None,)], "s string")
    got = [r[0] for r in df.select(standard_order_status("s")).collect()]
    assert got == ["Cancelled", "On hold", "Pending", None]


def test_trim_keeps_tabs(spark):
    raw = bronze_frame(spark, "departments", [(5, "Frozen\t"), (12, "  Seasonal"), (12, "  Seasonal")])
    assert same(silver.silver_departments(raw), [(5, "Frozen\t"), (12, "Seasonal")])


def test_strict_time_parsing(spark):
    cases = [
        ("2024-03-05 10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
        ("2024-03-05T10:11", dt.datetime(2024, 3, 5, 10, 11)),
        (" 20240305 10:11:12 ", dt.datetime(2024, 3, 5, 10, 11, 12)),
        ("03/05/2024 10:11", dt.datetime(2024, 3, 5, 10, 11)),
        ("2024-03-05", dt.datetime(2024, 3, 5)),
        ("2024-02-30 10:00:00", None),
        ("2024-13-01 10:00:00", None),
        ("31/12/2024", None),
        ("10:00:00", None),
        ("N/A", None),
        ("", None),
        ("20240305T10:11:12", None),
        ("2024-03-05 10:11:12\n", None),
        ("2024-03-05 24:00:00", None),
        ("2024-3-5", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [e for _, e in cases]


def test_strict_date_parsing(spark):
    cases = [("2024-03-05", dt.date(2024, 3, 5)), ("20240305", dt.date(2024, 3, 5)), ("03/05/2024", dt.date(2024, 3, 5)),
             ("2024-02-30", None), ("2024-03-05 10:00", None), ("", None), ("2024-03", None),
             ("2024-03-05\n", None), ("03/05/2024\n", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    assert [r[0] for r in df.select(parse_date("t")).collect()] == [e for _, e in cases]


def test_line_amounts_round_each_amount_on_its_own(spark):
    df = spark.createDataFrame([(1, Decimal("10.05"), Decimal("10.00")), (3, Decimal("0.15"), Decimal("0.00"))],
                               "q int, p decimal(10,2), pct decimal(5,2)")
    g, d, n = line_amounts("q", "p", "pct")
    got = [tuple(r) for r in df.select(g, d, n).collect()]
    assert got == [(Decimal("10.05"), Decimal("1.01"), Decimal("9.05")), (Decimal("0.45"), Decimal("0.00"), Decimal("0.45"))]


def test_us_week_and_weekday(spark):
    dates = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2023, 1, 1), dt.date(2024, 12, 31), dt.date(2000, 12, 31)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [(r.w, r.wd) for r in df.select(us_week("d").alias("w"), F.dayofweek("d").alias("wd")).collect()]
    assert got == [(1, 7), (2, 1), (1, 1), (53, 3), (54, 1)]


def test_calendar_columns_names(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),)], "d date").select(*calendar_columns("d"))
    r = df.first()
    assert (r.Date_Key, r.Day_Name, r.Month_Name, r.Quarter_Number, r.Is_Weekend) == (20230101, "Sunday", "January", 1, True)


def test_threshold_flag_unknown_is_zero(spark):
    df = spark.createDataFrame([(49,), (50,), (None,), (-3,)], "s int")
    assert [r[0] for r in df.select(threshold_flag(F.col("s") < 50)).collect()] == [1, 0, 0, 1]


def test_inventory_defaults_and_flags(spark):
    raw = bronze_frame(spark, "inventory", [(1, 1, 1, 49, None), (2, 1, 1, 50, "x"), (3, 1, 1, None, None),
                                            (4, 1, 1, -3, "2024-01-01 10:00"), (None, 1, 1, 0, None)])
    got = [(r.Stock_Level, r.Reorder_Flag) for r in silver.silver_inventory(raw).orderBy("Inventory_ID").collect()]
    assert got == [(49, 1), (50, 0), (0, 1), (-3, 1)]


def test_tenure_counts_new_years_crossed(spark):
    raw = bronze_frame(spark, "employees", [(1, "A", "f", " Clerk ", 3, "2023-12-31"), (2, "B", None, None, 3, "bad")])
    got = rows(silver.silver_employees(raw, dt.date(2024, 1, 1)).select("Employee_ID", "Gender", "Hire_Date", "Tenure_Years"))
    assert got == [(1, "Female", dt.date(2023, 12, 31), 1), (2, "Unknown", None, None)]


def test_products_lookup_defaults(spark):
    raw = bronze_frame(spark, "products", [(1, " S1 ", "P", 999, 1, None), (2, "S2", "Q", 1, None, "  ")])
    brands = silver.silver_brands(bronze_frame(spark, "brands", [(1, " B ")]))
    depts = silver.silver_departments(bronze_frame(spark, "departments", [(1, "D")]))
    got = rows(silver.silver_products(raw, brands, depts))
    assert got == [(1, "S1", "P", 999, "Unknown", 1, "D", "N/A"), (2, "S2", "Q", 1, "B", None, "Unknown", "")]


def test_promotion_duration_and_defaults(spark):
    raw = bronze_frame(spark, "promotions", [(1, " BOGO ", None, "2024-03-10", "2024-03-01"),
                                             (2, "x", Decimal("5"), "2024-01-01", "2024-02-30")])
    got = rows(silver.silver_promotions(raw))
    assert got == [(1, "BOGO", Decimal("0.00"), dt.date(2024, 3, 10), dt.date(2024, 3, 1), -9),
                   (2, "x", Decimal("5.00"), dt.date(2024, 1, 1), None, None)]


def test_receipt_ids_fold_case_and_trailing_blanks_only(spark):
    raw = bronze_frame(spark, "pos_transactions", [
        ("T1", 1, None, None, None, "2024-01-01 10:00:00"),
        ("t1 ", 1, None, None, None, "2024-01-01 10:00:00"),
        ("T2", 1, None, None, None, "2024-01-01 10:00:00"),
        (" T2", 1, None, None, None, "2024-01-01 10:00:00"),
        (None, 1, None, None, None, "2024-01-01 10:00:00"),
        ("T3", 1, None, None, None, "2024-02-30 10:00:00"),
    ])
    got = sorted(r.Transaction_ID.upper() for r in silver.silver_pos_transactions(raw).collect())
    assert got == ["T1", "T2", "T2"]


def test_lines_drop_unusable_and_default_promotion(spark):
    promos = silver.silver_promotions(bronze_frame(spark, "promotions", [(7, "P", Decimal("10"), None, None)]))
    raw = bronze_frame(spark, "transaction_items", [
        (1, " TX1 ", 5, None, 1, Decimal("10.05")),
        (2, "TX1", 5, 7, 1, Decimal("10.05")),
        (3, "TX1", 5, 777, 1, Decimal("10.05")),
        (4, "TX1", 5, None, 0, Decimal("1")),
        (5, "TX1", 5, None, -1, Decimal("1")),
        (6, "TX1", 5, None, None, Decimal("1")),
        (7, "TX1", 5, None, 1, Decimal("0")),
        (None, "TX1", 5, None, 1, Decimal("1")),
        (2, "TX1", 5, 7, 1, Decimal("10.05")),
    ])
    out = silver.silver_transaction_items(raw, promos)
    got = rows(out.select("Line_ID", "Transaction_ID", "Promotion_ID", "Discount_Percent", "Discount_Amount",
                          "Net_Sales_Amount"))
    assert got == [
        (1, "TX1", 0, Decimal("0.00"), Decimal("0.00"), Decimal("10.05")),
        (2, "TX1", 7, Decimal("10.00"), Decimal("1.01"), Decimal("9.05")),
        (2, "TX1", 7, Decimal("10.00"), Decimal("1.01"), Decimal("9.05")),
        (3, "TX1", 777, Decimal("0.00"), Decimal("0.00"), Decimal("10.05")),
    ]


def test_deliveries_days_and_on_time(spark):
    orders = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 23, 59)), (2, dt.datetime(2024, 1, 1, 10)), (3, dt.datetime(2024, 1, 1, 10)),
         (4, dt.datetime(2024, 1, 10, 10)), (5, dt.datetime(2024, 1, 1, 10))],
        "Order_ID bigint, Order_Time timestamp_ntz")
    raw = bronze_frame(spark, "deliveries", [
        (1, 1, 1, "2024-01-02 00:01", "2024-01-08 00:00", "delivered "),
        (2, 2, 1, "2024-01-02 10:00", "2024-01-09 10:00", "FAILED"),
        (3, 3, 1, "2024-01-02 10:00", "2024-01-01 09:00", " Pending"),
        (4, 4, 1, "2024-01-11 10:00", None, "lost"),
        (5, 9, 1, "2024-01-02 10:00", "2024-01-03 10:00", None),
    ])
    got = rows(silver.silver_deliveries(raw, orders).select(
        "Delivery_ID", "Delivery_Status", "Days_to_Ship", "Total_Delivery_Days", "On_Time_Flag"))
    assert got == [(1, "Delivered", 1, 7, 1), (2, "Failed", 1, 8, 0), (3, "Pending", 1, 0, 1),
                   (4, "lost", 1, None, 0), (5, None, None, None, 0)]
