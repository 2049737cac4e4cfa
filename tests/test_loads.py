"""Layer loads: logs, idempotent reruns, failures that keep the old tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import bronze_frame, rows, source_set
from tillstar.plans import gold, quality
from tillstar.plans.loads import (
    Interrupted,
    load_all,
    load_both_stars,
    load_bronze,
    load_bronze_csv,
    load_gold,
    load_log_report,
    load_silver,
    rejected_lines,
    stored_layers,
    validate_star,
)
from tillstar.sources.contracts import CORE_SOURCES, GOLD_BOTH_STARS, SILVER_ORDER
from tillstar.sources.raw import SourceSet
from tillstar.sources.warehouse import LoadFailed, Warehouse


def counts(wh: Warehouse) -> dict:
    return {(r.layer, r.table_name): r.row_count for r in quality.row_counts(stored_layers(wh)).collect()}


def test_clean_run_then_rerun_is_idempotent(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch)
    src = SourceSet(spark, small_dir)
    result = load_bronze(src, wh).collect()
    assert [r.table_name for r in result] == [f"bronze.ret_{t}" for t in CORE_SOURCES]
    assert all(r.status == "SUCCESS" for r in result)
    assert [r.table_name for r in load_silver(wh).collect()] == [f"silver.{t}" for t in SILVER_ORDER]
    load_gold(wh)
    first = counts(wh)
    assert first[("bronze", "ret_pos_transactions")] == src.raw("pos_transactions").count()
    load_all(src, wh)
    assert counts(wh) == first
    log = load_log_report(wh).collect()
    assert len(log) == 2 * (12 + 12 + 8)
    assert [r.log_table for r in log[:12]] == ["bronze.load_log"] * 12


def test_interrupted_run_then_rerun_equals_clean_run(spark, small_dir, scratch):
    src = SourceSet(spark, small_dir)
    clean = Warehouse(spark, scratch + "/clean")
    load_all(src, clean)
    wh = Warehouse(spark, scratch + "/restart")
    with pytest.raises(Interrupted):
        load_all(src, wh, stop_before=("gold", "dim_store"))
    assert ("gold", "dim_date") not in stored_layers(wh)
    load_all(src, wh)
    assert counts(wh) == counts(clean)
    a = stored_layers(wh)[("gold", "fact_store_sales")].drop("Store_Sales_SK")
    b = stored_layers(clean)[("gold", "fact_store_sales")].drop("Store_Sales_SK")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_contract_breach_logs_failed_and_stops(spark, small_dir, scratch):
    src = SourceSet(spark, small_dir)
    # Made-up customer rows for the test: one has no first name.
    bad = bronze_frame(spark, "customers", [(1, None, "Lee", "F", None, None, None), (2, "Bo", "Ray", "M", None, None, None)])
    wh = Warehouse(spark, scratch)
    load_bronze(src.with_table("customers", bad), wh)
    with pytest.raises(LoadFailed, match="First_Name"):
        load_silver(wh)
    log = wh.read_log("silver").orderBy("log_id").collect()
    assert [r.status for r in log] == ["SUCCESS", "SUCCESS", "FAILED"]
    assert log[-1].table_name == "silver.customers" and "First_Name" in log[-1].error_message
    assert "silver.employees" not in wh.current_runs("silver")


def test_failed_gold_keeps_previous_star(spark, small_dir, scratch):
    src = SourceSet(spark, small_dir)
    wh = Warehouse(spark, scratch)
    load_all(src, wh)
    before = stored_layers(wh)[("gold", "dim_promotion")].count()
    # A made-up source promotion with id 0 clashes with the 'No Promotion' member.
    clash = src.raw("promotions").unionByName(
        src.raw("promotions").limit(1).withColumn("Promotion_ID", F.lit(0).cast("bigint")))
    load_bronze(src.with_table("promotions", clash), wh)
    load_silver(wh)
    with pytest.raises(LoadFailed):
        load_gold(wh)
    assert stored_layers(wh)[("gold", "dim_promotion")].count() == before
    assert wh.read_log("gold").where("status = 'FAILED'").count() == 1


def test_reruns_store_only_what_changed(spark, small_dir, scratch):
    wh, src = Warehouse(spark, scratch), SourceSet(spark, small_dir)

    def versions() -> set[str]:
        return {str(p) for layer in ("bronze", "silver", "gold") for p in Path(scratch, layer).glob("*/run=*")}

    load_all(src, wh)
    first, reader = versions(), wh.read("silver", "brands")
    brands = rows(reader)
    load_all(src, Warehouse(spark, scratch))
    assert versions() == first
    assert wh.read_log("gold").where("status = 'SUCCESS'").count() == 16

    # A made-up brand: its tables are written anew, and the open reader keeps the old one.
    more = src.raw("brands").union(bronze_frame(spark, "brands", [(500, "New")]))
    load_all(src.with_table("brands", more), wh)
    assert {Path(v).parent.name for v in versions() - first} == {"ret_brands", "brands"}
    assert first <= versions() and rows(reader) == brands
    assert wh.read("silver", "brands").count() == len(brands) + 1


def test_content_tells_null_places_and_repeats_apart(spark, scratch):
    wh = Warehouse(spark, scratch)
    tables = [[("a", None)], [(None, "a")], [("a", None)] * 2, []]
    found = [wh.write_version(spark.createDataFrame(t, "x string, y string"), "bronze", "t", str(i))[2] for i, t in enumerate(tables)]
    assert len(set(found)) == 4


def test_digest_is_the_exact_sum_of_the_rows(spark, scratch):
    """Their sum passes 64 bits, and is still worked out in whole numbers of the machine."""
    numbers = spark.range(1000).toDF("x")
    exact = sum(r[0] for r in numbers.select(F.xxhash64(F.lit(False), "x")).collect())
    wh = Warehouse(spark, scratch)
    assert wh.write_version(numbers, "bronze", "t", "1")[2].startswith(f"1000 rows, digest {exact}, ")
    assert wh.write_version(numbers.limit(0), "bronze", "t", "2")[2].startswith("0 rows, digest None, ")


def with_warehouses(src: SourceSet) -> SourceSet:
    """A made-up name for each warehouse that ships orders."""
    ids = src.raw("online_orders").where("Warehouse_ID is not null").select("Warehouse_ID").distinct()
    return src.with_table("warehouses", ids.selectExpr("Warehouse_ID", "'W' as Warehouse_Name", "'C' as City", "'S' as State"))


def test_both_stars_publish_together_or_not_at_all(spark, small_dir, scratch, monkeypatch):
    wh, src = Warehouse(spark, scratch), with_warehouses(SourceSet(spark, small_dir))
    loaded = {r.table_name: r.rows_inserted for r in load_both_stars(src, wh).collect()}
    assert len(loaded) == 10 and min(loaded.values()) > 0
    tables = wh.layer_tables("gold")
    checks = {(r.check_name, r.subject): r.value for r in quality.online_star_validation(
        tables, wh.read("silver", "online_order_items"), wh.read("silver", "online_orders")).collect()}
    assert len(checks) == 17 and checks["row_count", "fact_online_sales"] == loaded["gold.fact_online_sales"]
    assert {s for (c, s), v in checks.items() if c == "facts_using" and v == 2} == {
        "dim_date", "dim_customer", "dim_product", "dim_promotion"}
    assert all(v == 0 for (c, _), v in checks.items() if c in ("orphans", "grain_duplicates"))

    # Planted faults: a warehouse key that no warehouse has, and a line that stands twice.
    online = tables["fact_online_sales"]
    lost = online.withColumn("Warehouse_Key", F.when(F.col("Online_Sales_SK") == 1, 99).otherwise(F.col("Warehouse_Key")))
    assert validate_star(tables) == []
    assert validate_star(tables | {"fact_online_sales": lost}) == ["fact_online_sales.Warehouse_Key -> dim_warehouse missing: 1"]
    assert validate_star(tables | {"fact_online_sales": online.union(online.where("Online_Sales_SK = 1"))}) == [
        "fact_online_sales grain repeated: 1"]
    before = wh.current_runs("gold")
    monkeypatch.setattr(gold, "fact_online_sales", lambda rows: lost)
    with pytest.raises(LoadFailed, match="Warehouse_Key"):
        load_gold(wh, star=GOLD_BOTH_STARS)
    assert wh.current_runs("gold") == before


def test_killed_run_leaves_a_row_for_each_table_it_began(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    src = source_set(spark, {"brands": [(1, "A")], "departments": [(1, "D")]})
    with monkeypatch.context() as killed:
        killed.setattr(Warehouse, "append_log", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            load_bronze(src, wh, ("brands", "departments"))
    load_bronze(src, wh, ("brands",))
    assert [(r.table_name, r.status) for r in load_log_report(wh).collect()] == [
        ("bronze.ret_brands", "STARTED"), ("bronze.ret_departments", "STARTED"), ("bronze.ret_brands", "SUCCESS")]


def test_csv_load_sets_bad_lines_aside(spark, scratch):
    """Made-up extracts; four lines of the first do not fit."""
    lines = ["﻿Brand_ID,Brand_Name", "1, Acme ", "x,Bad id", "2,", "3," + "n" * 101, "4,one,too many", "5"]
    for name, text in {"brands": lines, "departments": ["Department_ID,Department_Name", *["bad,bad"] * 11], "stores": ["a"]}.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write("\r\n".join(text) + "\r\n")
    manifest = spark.createDataFrame([("BRANDS", 6), ("Departments ", 11)], "Table_Name string, Row_Count bigint")
    wh = Warehouse(spark, scratch + "/wh")
    assert list(map(tuple, load_bronze_csv({"brands": f"{scratch}/brands.csv"}, manifest, wh).collect())) == [
        ("bronze.ret_brands", 2, 4, 6, "SUCCESS")]
    assert rows(wh.read("bronze", "ret_brands")) == [(1, " Acme "), (2, None)]
    assert rows(rejected_lines(wh, "brands")) == sorted(("brands", line) for line in lines[2:] if line != "2,")
    with pytest.raises(LoadFailed, match="11 lines"):
        load_bronze_csv({t: f"{scratch}/{t}.csv" for t in ("departments", "stores")}, manifest, wh)
    assert [r.status for r in wh.read_log("bronze").orderBy("log_id").collect()] == ["SUCCESS", "FAILED"]
