"""Each data-quality job finds a defect planted in small hand-made tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import bronze_frame, rows, same, source_set
from tillstar.plans import quality, rejects
from tillstar.plans.model import RetailModel
from tillstar.sources.contracts import SILVER

T = "2024-01-01 10:00:00"


def small_model(spark, **extra) -> RetailModel:
    tables = {
        "customers": [(1, "Ann", "Lee", "F", "X", "gold", "a@x"), (2, "Bo", "Ray", "m", "Y", None, None)],
        "employees": [(10, "Eve", "F", "Clerk", 100, "2020-01-01")],
        "stores": [(100, "S", "C", "ST", "North", "2020-01-01")],
        "registers": [(1000, 100, 1)],
        "products": [(5, "K5", "P5", 1, 1, "1 kg"), (6, "K6", "P6", 1, 2, None)],
        "brands": [(1, "B")],
        "departments": [(1, "Dairy"), (2, "Bakery")],
        "promotions": [(7, "P", Decimal("10"), "2024-01-01", "2024-01-31")],
        "pos_transactions": [
            ("TX1", 100, 1000, 10, 1, T),
            ("tx1 ", 100, 1000, 10, 1, T),
            ("TX2", 100, 1000, 10, None, T),
            ("TX3", 100, 1000, 10, 2, "junk"),
            ("TX4", 100, 9999, 10, 2, T),
        ],
        "transaction_items": [
            (1, "TX1", 5, None, 2, Decimal("1.50")),
            (1, "TX1", 5, None, 2, Decimal("1.50")),
            (2, "tx1", 6, 7, 1, Decimal("10.05")),
            (3, "TX2", 5, None, 1, Decimal("1.00")),
            (4, "TX9", 5, None, 1, Decimal("1.00")),
            (5, "TX1", 99999, None, 1, Decimal("1.00")),
            (6, "TX1", 5, None, 0, Decimal("1.00")),
            (7, "TX4", 5, None, 1, Decimal("1.00")),
            (None, "TX1", 5, None, 1, Decimal("1.00")),
        ],
    }
    tables.update(extra)
    return RetailModel(source_set(spark, tables))


def test_dropped_line_reasons_account_for_every_raw_line(spark):
    m = small_model(spark)
    got = {r.reason: (r.lines, r.gross_sales) for r in rejects.dropped_line_reasons(m).collect()}
    assert got == {
        "kept": (2, Decimal("13.05")), "repeat": (1, Decimal("3.00")), "walk_in": (1, Decimal("1.00")),
        "no_receipt": (1, Decimal("1.00")), "unknown_product": (1, Decimal("1.00")),
        "bad_quantity": (1, Decimal("0.00")), "unknown_register": (1, Decimal("1.00")),
        "null_line_id": (1, Decimal("1.00")),
    }
    assert sum(v[0] for v in got.values()) == 9
    assert m.fact_store_sales.count() == got["kept"][0]


def test_fact_grain_and_reconciliation(spark):
    m = small_model(spark)
    layers = quality.model_layers(m)
    assert same(quality.fact_reconciliation(layers), [("fact_store_sales", 6, 2)])
    assert same(quality.grain_duplicates(layers), [("fact_store_sales", 0), ("silver.transaction_items", 1)])
    assert all(r.orphan_count == 0 for r in quality.fk_orphans(layers).collect())
    assert all(r.valid for r in quality.key_profile(layers).collect())
    assert rows(quality.star_coverage(layers))[0][1] == 7


def test_orphans_and_key_profile_find_planted_defects(spark):
    m = small_model(spark)
    layers = dict(quality.model_layers(m))
    fact = layers[("gold", "fact_store_sales")]
    layers[("gold", "fact_store_sales")] = fact.unionByName(
        fact.limit(1).withColumn("Customer_Key", F.lit(999)).withColumn("Store_Sales_SK", F.lit(1).cast("bigint")))
    orphans = {r.relationship_name: r.orphan_count for r in quality.fk_orphans(layers).collect()}
    assert orphans["fact_store_sales.Customer_Key -> dim_customer"] == 1
    profile = {r.table_name: r.valid for r in quality.key_profile(layers).collect()}
    assert profile["fact_store_sales"] is False
    star = rows(quality.star_coverage(layers))[0]
    assert star[1] == 6 and "dim_customer" not in star[2]


def test_links_of_two_facts(spark):
    """Made-up keys: both facts use dim_a, one names a member that dim_b lacks, and dim_c is not used."""
    def table(name, *keys):
        return spark.createDataFrame([(k,) for k in keys], f"{name} int")

    layers = {("gold", "fact_x"): spark.createDataFrame([(1, 7), (1, None), (2, 8)], "A int, B int"),
              ("gold", "fact_y"): spark.createDataFrame([(2, None)], "A int, C int"),
              ("gold", "dim_a"): table("A", 1, 2, 3), ("gold", "dim_b"): table("B", 7, None), ("gold", "dim_c"): table("C")}
    facts = {"fact_x": (("A", "dim_a"), ("B", "dim_b")), "fact_y": (("A", "dim_a"), ("C", "dim_c"))}
    assert rows(quality.star_links(layers, facts)) == [
        ("fact_x", "A", "dim_a", 3, 0, 0), ("fact_x", "B", "dim_b", 1, 1, 1),
        ("fact_y", "A", "dim_a", 1, 0, 0), ("fact_y", "C", "dim_c", 0, 0, 1)]
    assert rows(quality.conformed_dimensions(layers, facts)) == [
        ("dim_a", 2, "fact_x, fact_y", "Conformed Dimension  ✓"), ("dim_b", 1, "fact_x", "Used by single fact table")]
    assert rows(quality.star_coverage(layers, facts)) == [
        ("fact_x", 1, "dim_a", "WARNING – fewer than 2 dimensions linked"), ("fact_y", 2, "dim_a, dim_c", "Valid Star Schema  ✓")]
    nothing = {name: df.limit(0) for name, df in layers.items()}
    assert [r.orphan_count for r in quality.fk_orphans(nothing, facts).collect()] == [0] * 4


def test_fact_key_nulls(spark):
    fact = spark.createDataFrame([(1, None, None), (2, None, 5)], "Sales_SK int, Store_Key int, Line_ID int")
    assert rows(quality.fact_key_nulls({("gold", "fact_store_sales"): fact})) == [("Line_ID", 1), ("Store_Key", 2)]


def test_grain_duplicates_count_groups_not_rows(spark):
    df = spark.createDataFrame([("A", 1)] * 3 + [("b", 2)], "Transaction_Number string, Transaction_Line_No bigint")
    layers = {("gold", "fact_store_sales"): df,
              ("silver", "transaction_items"): spark.createDataFrame([], "Transaction_ID string, Line_ID bigint"),
              ("silver", "pos_transactions"): spark.createDataFrame([], "Transaction_ID string")}
    assert same(quality.grain_duplicates(layers), [("fact_store_sales", 1), ("silver.transaction_items", 0)])


def test_null_profile_is_null_on_empty_table(spark):
    empty = bronze_frame(spark, "brands", [])
    full = bronze_frame(spark, "brands", [(1, None), (None, "x")])
    got = rows(quality.null_profile({("bronze", "ret_brands"): empty, ("silver", "brands"): full}))
    assert got == [("bronze", "ret_brands", "Brand_ID", None), ("bronze", "ret_brands", "Brand_Name", None),
                   ("silver", "brands", "Brand_ID", 1), ("silver", "brands", "Brand_Name", 1)]


def test_contract_violations_report_nulls_and_lengths(spark):
    df = spark.createDataFrame([(1, None), (2, "x" * 101), (None, "ok")], "Brand_ID bigint, Brand_Name string")
    got = rows(quality.contract_violations({"brands": df}))
    assert got == [("brands", "Brand_ID", "required", 1), ("brands", "Brand_Name", "max_length", 1),
                   ("brands", "Brand_Name", "required", 1)]
    assert SILVER["brands"].required == ["Brand_ID", "Brand_Name"]


def test_silver_rejects_balance_raw_against_silver(spark):
    m = small_model(spark)
    raw = {t: m.raw(t) for t in ("pos_transactions", "transaction_items", "online_orders", "online_order_items",
                                 "customers", "products")}
    rejected = rejects.silver_rejected_rows(raw)
    counts = {(r.table_name, r.reason): r.rejected_rows for r in rejects.reject_counts(rejected).collect()}
    assert counts == {("pos_transactions", "duplicate"): 1, ("pos_transactions", "bad_time"): 1,
                      ("transaction_items", "bad_quantity"): 1, ("transaction_items", "null_id"): 1}
    for t in raw:
        lost = sum(v for (tt, _), v in counts.items() if tt == t)
        assert raw[t].count() - lost == m.silver_table(t).count()
    assert rejected.where("reason = 'bad_time'").first().row_json.startswith('{"Transaction_ID":"TX3"')


def test_rejects_compare_only_repeated_rows(spark):
    lines = bronze_frame(spark, "transaction_items", [(1, "a", 5, None, 0, Decimal("1.00")), (1, "a", 5, None, 0, Decimal("1.00")),
                                                      (None, "a", 5, None, 1, Decimal("1.00")), (2, "a", 5, None, 1, None)])
    lost = rejects.rejected_rows(lines, "transaction_items", None, positive=("Quantity", "Unit_Price"))
    assert "Exchange" not in lost._jdf.queryExecution().toString()
    assert sorted(r.reason for r in lost.collect()) == ["bad_price", "bad_quantity", "bad_quantity", "null_id"]

    orders = [(1, 3, 1, "junk", "x", None), (1, 3, 1, "junk", "x", None), (1, 4, 1, T, "x", None),  # the smallest row stays
              (2, 3, 1, "junk", "x", None), (3, 3, 1, T, "x", None), (None, 3, 1, T, "x", None), (None, 3, 1, T, "x", None)]
    lost = rejects.rejected_rows(bronze_frame(spark, "online_orders", orders), "online_orders", F.col("Order_ID"), "Order_Time")
    got = sorted((r.reason, r.row_json[:28]) for r in lost.collect())
    assert got == [("bad_time", '{"Order_ID":1,"Customer_ID":'), ("bad_time", '{"Order_ID":2,"Customer_ID":'),
                   ("duplicate", '{"Order_ID":1,"Customer_ID":'), ("duplicate", '{"Order_ID":1,"Customer_ID":'),
                   ("null_id", '{"Customer_ID":3,"Warehouse_'), ("null_id", '{"Customer_ID":3,"Warehouse_')]


def test_transaction_id_variants_and_conflicting_repeats(spark):
    m = small_model(spark)
    assert same(quality.transaction_id_variants(m.raw("pos_transactions")), [("TX1", 2, 2, 1)])
    cust = bronze_frame(spark, "customers", [(1, "A", "B", None, None, None, "x"), (1, "A", "B", None, None, None, "y"),
                                             (2, "C", "D", None, None, None, None), (2, "C", "D", None, None, None, None),
                                             (None, "Z", "Z", None, None, None, None)])
    got = rows(quality.conflicting_repeats({"customers": cust}, (("customers", "Customer_ID"),)))
    assert got == [("customers", 2, 2, 1, 2)]


def test_unparseable_times_profile(spark):
    pos = bronze_frame(spark, "pos_transactions", [("a", 1, None, None, None, T), ("b", 1, None, None, None, "20240101 10:00"),
                                                   ("c", 1, None, None, None, ""), ("d", 1, None, None, None, None),
                                                   ("e", 1, None, None, None, "2024-02-30 10:00")])
    got = rows(quality.unparseable_times({"pos_transactions": pos}, (("pos_transactions", "Transaction_Time", True),)))
    assert got == [("pos_transactions", "Transaction_Time", 5, 1, 2, 2)]


def test_unknown_references(spark):
    m = small_model(spark)
    from tillstar.sources.contracts import CORE_SOURCES
    got = {r.relationship_name: (r.child_rows, r.null_refs, r.orphans)
           for r in quality.unknown_references({t: m.silver_table(t) for t in CORE_SOURCES}).collect()}
    assert got["pos_transactions.Customer_ID -> customers"] == (3, 1, 0)
    assert got["pos_transactions.Register_ID -> registers"] == (3, 0, 1)
    assert got["transaction_items.Product_ID -> products"] == (7, 0, 1)
    assert got["transaction_items.Promotion_ID -> promotions"] == (7, 0, 0)
