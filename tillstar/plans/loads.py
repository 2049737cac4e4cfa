"""The three layer loads: bronze, silver and gold.

Each load is an ordinary function over a :class:`SourceSet` and a
:class:`Warehouse`. A table load writes a new version, checks the contract
on the same pass, and logs one row. A failure logs FAILED with the message,
touches no later table and raises :class:`LoadFailed`. Gold writes all its
tables, validates keys, grain and references on what it wrote, and only
then publishes the whole star at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.aggregates import repeated_groups
from tillstar.operators.ordering import sort_rows
from tillstar.operators.sets import union_all
from tillstar.plans import gold, silver
from tillstar.plans.silver import DEFAULT_AS_OF
from tillstar.sources.contracts import (
    BRONZE,
    CORE_SOURCES,
    FACT_GRAINS,
    FACT_KEYS,
    GOLD_BOTH_STARS,
    GOLD_STORE_STAR,
    SILVER,
    SILVER_ORDER,
    SUPPLY_SOURCES,
)
from tillstar.sources.csv import split_csv
from tillstar.sources.raw import SourceSet
from tillstar.sources.warehouse import LoadFailed, LogEntry, Warehouse, new_run_id

RESULT_SCHEMA = "table_name string, rows_inserted bigint, status string"

# Independent tables of one layer written at the same time.
LOAD_PARALLELISM = 4


class Interrupted(RuntimeError):
    """Raised by ``stop_before`` to model a run that stops partway."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class _Attempt:
    table: str
    start: dt.datetime
    end: dt.datetime
    rows: int | None = None
    error: str | None = None
    content: str | None = None


def _write(wh: Warehouse, layer: str, table: str, run_id: str, build: Callable[[], DataFrame],
           contract=None) -> _Attempt:
    """Write one table version (unpublished) and check its contract on the
    same pass. Never raises: the outcome is returned for publishing."""
    start = _now()
    try:
        rows, breaches, content = wh.write_version(build(), layer, table, run_id, contract)
    except Exception as exc:
        return _Attempt(table, start, _now(), error=str(exc).strip())
    if breaches:
        detail = ", ".join(f"{k}: {v} rows" for k, v in sorted(breaches.items()))
        return _Attempt(table, start, _now(), error=f"contract broken ({detail})")
    return _Attempt(table, start, _now(), rows=rows, content=content)


def _write_all(wh: Warehouse, layer: str, run_id: str, jobs: list[tuple[str, Callable[[], DataFrame], object]],
               parallel: int) -> dict[str, _Attempt]:
    """Write independent tables at the same time; Spark schedules their jobs
    side by side, so small tables do not wait for large ones. Their starts are
    logged first."""
    wh.log_starts(layer, run_id, f"{layer}.load_{layer}", [t for t, _, _ in jobs], _now())
    if parallel <= 1 or len(jobs) <= 1:
        return {t: _write(wh, layer, t, run_id, b, c) for t, b, c in jobs}
    with ThreadPoolExecutor(max_workers=min(parallel, len(jobs))) as pool:
        futures = {t: pool.submit(_write, wh, layer, t, run_id, b, c) for t, b, c in jobs}
        return {t: f.result() for t, f in futures.items()}


def _publish(wh: Warehouse, layer: str, procedure: str, run_id: str, order: list[str],
             attempts: dict[str, _Attempt]) -> list[LogEntry]:
    """Log the tables in load order up to the first failure, in one append.

    Versions written after a failed table stay unpublished, so readers see
    exactly what a load that stopped at the failure would leave."""
    entries: list[LogEntry] = []
    for table in order:
        a = attempts[table]
        full = f"{layer}.{table}"
        if a.error is not None:
            entries.append(LogEntry(procedure, full, a.start, a.end, None, "FAILED", a.error))
            wh.append_log(layer, run_id, entries)
            raise LoadFailed(f"{full}: {a.error}")
        entries.append(LogEntry(procedure, full, a.start, a.end, a.rows, "SUCCESS", content=a.content))
    wh.append_log(layer, run_id, entries)
    return entries


def _result(wh: Warehouse, entries: list[LogEntry]) -> DataFrame:
    return wh.spark.createDataFrame([(e.table_name, e.rows, e.status) for e in entries], RESULT_SCHEMA)


def load_bronze(sources: SourceSet, wh: Warehouse, tables=CORE_SOURCES,
                stop_before: str | None = None, parallel: int = LOAD_PARALLELISM) -> DataFrame:
    """Copy each source into bronze (``ret_<source>``) under its declared
    schema; values pass unchanged, lengths and types are enforced. By
    default the twelve sales sources; ``SUPPLY_SOURCES`` names the others."""
    run_id = new_run_id()
    order = list(tables)
    if stop_before in order:
        order = order[:order.index(stop_before)]
    jobs = [(f"ret_{name}", (lambda n=name: sources.raw(n)), BRONZE[name]) for name in order]
    attempts = _write_all(wh, "bronze", run_id, jobs, parallel)
    entries = _publish(wh, "bronze", "bronze.load_bronze", run_id, [j[0] for j in jobs], attempts)
    if stop_before is not None and stop_before in tables:
        raise Interrupted(f"bronze stopped before {stop_before}")
    return _result(wh, entries)


def bronze_sources(spark, wh: Warehouse, tables=CORE_SOURCES) -> SourceSet:
    """The published bronze tables as a source set for silver."""
    runs = wh.current_runs("bronze")
    return SourceSet(spark, wh.root + "/bronze",
                     {t: wh.read("bronze", f"ret_{t}", runs) for t in tables if f"bronze.ret_{t}" in runs})


def load_silver(wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF, tables=None,
                stop_before: str | None = None, parallel: int = LOAD_PARALLELISM) -> DataFrame:
    """Rebuild the silver tables from bronze in dependency order. Products
    look up the freshly written brands and departments; sales lines look up
    the freshly written promotions; deliveries look up the freshly written
    web orders. Supply-chain tables load when their bronze tables exist."""
    spark = wh.spark
    if tables is None:
        runs = wh.current_runs("bronze")
        tables = list(SILVER_ORDER) + [t for t in SUPPLY_SOURCES if f"bronze.ret_{t}" in runs]
    src = bronze_sources(spark, wh, list(CORE_SOURCES) + list(SUPPLY_SOURCES))
    run_id = new_run_id()
    written: dict[str, DataFrame] = {}

    builders: dict[str, Callable[[], DataFrame]] = {
        "brands": lambda: silver.silver_brands(src.raw("brands")),
        "departments": lambda: silver.silver_departments(src.raw("departments")),
        "customers": lambda: silver.silver_customers(src.raw("customers")),
        "employees": lambda: silver.silver_employees(src.raw("employees"), as_of),
        "stores": lambda: silver.silver_stores(src.raw("stores")),
        "registers": lambda: silver.silver_registers(src.raw("registers")),
        "products": lambda: silver.silver_products(src.raw("products"), written["brands"], written["departments"]),
        "promotions": lambda: silver.silver_promotions(src.raw("promotions")),
        "pos_transactions": lambda: silver.silver_pos_transactions(src.raw("pos_transactions")),
        "transaction_items": lambda: silver.silver_transaction_items(src.raw("transaction_items"), written["promotions"]),
        "online_orders": lambda: silver.silver_online_orders(src.raw("online_orders")),
        "online_order_items": lambda: silver.silver_online_order_items(src.raw("online_order_items"), written["promotions"]),
        "warehouses": lambda: silver.silver_warehouses(src.raw("warehouses")),
        "payments": lambda: silver.silver_payments(src.raw("payments")),
        "inventory": lambda: silver.silver_inventory(src.raw("inventory")),
        "suppliers": lambda: silver.silver_suppliers(src.raw("suppliers")),
        "product_suppliers": lambda: silver.silver_product_suppliers(src.raw("product_suppliers")),
        "deliveries": lambda: silver.silver_deliveries(src.raw("deliveries"), written["online_orders"]),
        "delivery_providers": lambda: silver.silver_delivery_providers(src.raw("delivery_providers")),
    }
    order = list(tables)
    if stop_before in order:
        order = order[:order.index(stop_before)]
    # Wave one has no silver inputs; wave two looks up tables of wave one.
    later = {"products", "transaction_items", "online_order_items", "deliveries"}
    needs = {"products": ("brands", "departments"), "deliveries": ("online_orders",)}
    attempts = _write_all(wh, "silver", run_id,
                          [(t, builders[t], SILVER[t]) for t in order if t not in later], parallel)
    for t, a in attempts.items():
        if a.error is None:
            written[t] = wh.read_version("silver", t, run_id)
    ready = [t for t in order if t in later and all(d in written for d in needs.get(t, ("promotions",)))]
    attempts.update(_write_all(wh, "silver", run_id, [(t, builders[t], SILVER[t]) for t in ready], parallel))
    for t in order:
        attempts.setdefault(t, _Attempt(t, _now(), _now(), error="not loaded: a table it reads failed"))
    entries = _publish(wh, "silver", "silver.load_silver", run_id, order, attempts)
    if stop_before is not None and stop_before in tables:
        raise Interrupted(f"silver stopped before {stop_before}")
    return _result(wh, entries)


def _dimensions(s: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    return {
        "dim_date": lambda: gold.dim_date(s["pos_transactions"], s["online_orders"]),
        "dim_customer": lambda: gold.dim_customer(s["customers"]),
        "dim_product": lambda: gold.dim_product(s["products"]),
        "dim_promotion": lambda: gold.dim_promotion(s["promotions"]),
        "dim_store": lambda: gold.dim_store(s["stores"]),
        "dim_register": lambda: gold.dim_register(s["registers"]),
        "dim_employee": lambda: gold.dim_employee(s["employees"]),
        "dim_warehouse": lambda: gold.dim_warehouse(s["warehouses"]),
    }


def _facts(s: dict[str, DataFrame], d: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Fact builders over silver tables and the written dimensions."""
    def store() -> DataFrame:
        return gold.fact_store_sales(gold.resolved_store_lines(
            s["transaction_items"], s["pos_transactions"], gold.keyed_members(d)))

    def online() -> DataFrame:
        return gold.fact_online_sales(gold.resolved_online_lines(
            s["online_order_items"], s["online_orders"], gold.keyed_members(d, gold.ONLINE_MEMBERS)))

    return {"fact_store_sales": store, "fact_online_sales": online}


BUSINESS_KEYS = {"dim_date": "Date_Key", "dim_customer": "Customer_ID", "dim_product": "Product_ID",
                 "dim_promotion": "Promotion_ID", "dim_store": "Store_ID", "dim_register": "Register_ID",
                 "dim_employee": "Employee_ID", "dim_warehouse": "Warehouse_ID"}


def validate_star(tables: dict[str, DataFrame]) -> list[str]:
    """Problems that stop a gold publish: repeated or NULL dimension keys, a
    repeated fact grain, a fact key missing from its dimension.

    Surrogate keys run from 1 to the dimension's row count. Once that is checked,
    a fact key is known if it lies in this range, so one pass over each fact
    checks all its keys without a join; only its dates are looked up."""
    problems, sizes = [], {}
    for name, business in BUSINESS_KEYS.items():
        if name not in tables:
            continue
        key = name.removeprefix("dim_").capitalize() + "_Key"
        found = tables[name].agg(F.count(F.lit(1)).alias("n"), F.count_distinct(business).alias("members"),
                                 F.count_distinct(key).alias("keys"), F.min(key).alias("low"), F.max(key).alias("high")).first()
        sizes[name] = found.n
        if found.members != found.n:
            problems.append(f"{name}.{business} repeated or NULL: {found.n - found.members}")
        if found.keys != found.n or (business != key and found.n and (found.low, found.high) != (1, found.n)):
            problems.append(f"{name}.{key} does not number the rows")
    dates = tables["dim_date"].select(F.col("Date_Key").alias("_date"))
    for name, keys in FACT_KEYS.items():
        if name not in tables:
            continue
        fact = tables[name]
        grain = [F.upper(c) if dict(fact.dtypes)[c] == "string" else F.col(c) for c in FACT_GRAINS[name]]
        repeated = repeated_groups(fact, *grain).first()[0]
        if repeated:
            problems.append(f"{name} grain repeated: {repeated}")
        known = {k: F.col("_date").isNotNull() if k == "Date_Key" else F.col(k).between(1, sizes[dim]) for k, dim in keys}
        lost = (fact.join(dates, fact["Date_Key"] == dates["_date"], "left")
                .agg(*(F.count_if(~F.coalesce(ok, F.lit(False))).alias(k) for k, ok in known.items())).first())
        problems += [f"{name}.{k} -> {dim} missing: {lost[k]}" for k, dim in keys if lost[k]]
    return problems


def load_gold(wh: Warehouse, stop_before: str | None = None, parallel: int = LOAD_PARALLELISM,
              star=GOLD_STORE_STAR) -> DataFrame:
    """Build the store star, or both with ``star=GOLD_BOTH_STARS``; validate what
    was written and publish all tables at once."""
    spark = wh.spark
    runs = wh.current_runs("silver")
    order = [t for t, _ in star]
    needed = [*CORE_SOURCES, *(["warehouses"] if "dim_warehouse" in order else [])]
    s = {t: wh.read("silver", t, runs) for t in needed}
    dims = {t: build for t, build in _dimensions(s).items() if t in order}
    run_id = new_run_id()
    if stop_before in order:
        for t in order[:order.index(stop_before)]:
            if t in dims:
                wh.write_version(dims[t](), "gold", t, run_id)
        raise Interrupted(f"gold stopped before {stop_before}")
    attempts = _write_all(wh, "gold", run_id, [(t, b, None) for t, b in dims.items()], parallel)
    written = {t: wh.read_version("gold", t, run_id) for t, a in attempts.items() if a.error is None}
    if len(written) == len(dims):
        facts = [(t, build, None) for t, build in _facts(s, written).items() if t in order]
        attempts |= _write_all(wh, "gold", run_id, facts, parallel)
        written |= {t: wh.read_version("gold", t, run_id) for t, _, _ in facts if attempts[t].error is None}
    failed = [a for a in attempts.values() if a.error is not None]
    problems = [f"gold.{a.table}: {a.error}" for a in failed] or validate_star(written)
    if problems:
        now = _now()
        wh.append_log("gold", run_id, [LogEntry("gold.load_gold", "gold.*", now, now, None, "FAILED",
                                                "; ".join(problems))])
        raise LoadFailed("gold not published: " + "; ".join(problems))
    entries = [LogEntry("gold.load_gold", f"gold.{t}", attempts[t].start, attempts[t].end, attempts[t].rows, "SUCCESS",
                        content=attempts[t].content)
               for t in order]
    wh.append_log("gold", run_id, entries)
    return _result(wh, entries)


def load_all(sources: SourceSet, wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF,
             stop_before: tuple[str, str] | None = None) -> None:
    """Bronze, then silver, then gold. ``stop_before`` = (layer, table)
    interrupts the run there, as a crash would."""
    layer, table = stop_before or (None, None)
    load_bronze(sources, wh, stop_before=table if layer == "bronze" else None)
    load_silver(wh, as_of, stop_before=table if layer == "silver" else None)
    load_gold(wh, stop_before=table if layer == "gold" else None)


def stored_layers(wh: Warehouse) -> dict[tuple[str, str], DataFrame]:
    """(layer, table) -> published table, in load order."""
    out: dict[tuple[str, str], DataFrame] = {}
    for layer, names in (
        ("bronze", [f"ret_{t}" for t in CORE_SOURCES]),
        ("silver", list(SILVER_ORDER)),
        ("gold", [t for t, _ in GOLD_STORE_STAR]),
    ):
        runs = wh.current_runs(layer)
        for n in names:
            if f"{layer}.{n}" in runs:
                out[(layer, n)] = wh.read(layer, n, runs)
    return out


def load_log_report(wh: Warehouse) -> DataFrame:
    """The three load logs in the order of their runs: bronze, silver, gold.

    Tables of a run that was killed have the status STARTED."""
    parts = []
    for i, layer in enumerate(("bronze", "silver", "gold")):
        parts.append(wh.read_history(layer).select(
            F.lit(f"{layer}.load_log").alias("log_table"), "table_name", "rows_inserted", "status",
            "error_message", F.lit(i).alias("_layer"), "run_id", "log_id"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return sort_rows(out, ["_layer", "run_id", "log_id"]).drop("_layer", "run_id", "log_id")


def load_source_manifest(manifest: DataFrame, wh: Warehouse) -> DataFrame:
    """Load the declared row count of each source into bronze
    (``ret_data_quality_report``) and return the loaded table."""
    run_id = new_run_id()
    contract = BRONZE["data_quality_report"]

    def build() -> DataFrame:
        return manifest.select(*[F.col(c.name).cast(c.type) for c in contract.columns])

    attempts = {"ret_data_quality_report": _write(wh, "bronze", "ret_data_quality_report", run_id, build, contract)}
    _publish(wh, "bronze", "bronze.load_bronze", run_id, ["ret_data_quality_report"], attempts)
    return wh.read("bronze", "ret_data_quality_report")


def load_both_stars(sources: SourceSet, wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Load what both stars need through all layers and publish their ten gold tables together."""
    load_bronze(sources, wh, (*CORE_SOURCES, "warehouses"))
    load_silver(wh, as_of, (*SILVER_ORDER, "warehouses"))
    return load_gold(wh, star=GOLD_BOTH_STARS)


def load_warehouse(sources: SourceSet, wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Load all twenty sources through bronze and silver into both stars.

    Returns ``layer, table_name, rows_inserted, status`` for each table. A table that
    breaks its contract stops the run; later tables and the published gold stay as they were."""
    loaded = {"bronze": load_bronze(sources, wh, tuple(BRONZE)), "silver": load_silver(wh, as_of),
              "gold": load_gold(wh, star=GOLD_BOTH_STARS)}
    return union_all([tables.select(F.lit(layer).alias("layer"), "*") for layer, tables in loaded.items()])


#: Cleaned supply tables; deliveries count their days from the web order.
SUPPLY_FACTS = ("product_suppliers", "inventory", "deliveries", "payments")


def load_supply(sources: SourceSet, wh: Warehouse) -> DataFrame:
    """Rebuild the silver tables of supply prices, stock, deliveries and payments."""
    tables = ("online_orders", *SUPPLY_FACTS)
    load_bronze(sources, wh, tables)
    loaded = load_silver(wh, tables=tables)
    return loaded.where(F.col("table_name").isin([f"silver.{t}" for t in SUPPLY_FACTS]))


def load_bronze_csv(files: dict[str, str], manifest: DataFrame, wh: Warehouse, max_rejects: int = 10) -> DataFrame:
    """Load sources into bronze from CSV, one after the other.

    ``files`` gives the path of each source's files. A line that does not fit the
    declared schema is set aside whole (see ``rejected_lines``); a source with more
    than ``max_rejects`` of them fails, and no later one loads. ``manifest`` holds
    the lines each sender declares (``Table_Name, Row_Count``; any case).

    Returns ``table_name, rows_inserted, rejected_rows, declared_rows, status``.
    """
    run_id = new_run_id()
    declared = {r[0]: r[1] for r in manifest.groupBy(F.lower(F.trim("Table_Name"))).agg(F.sum("Row_Count")).collect()}
    out = []
    for name, path in files.items():
        table = f"ret_{name}"
        fit, rejected = split_csv(wh.spark, path, BRONZE[name])
        wh.log_starts("bronze", run_id, "bronze.load_bronze", [table], _now())
        aside = _write(wh, "bronze", f"rejected_{name}", run_id, lambda r=rejected: r)
        if aside.error is None and aside.rows > max_rejects:
            aside.error = f"{aside.rows} lines do not fit the declared schema (limit {max_rejects})"
        attempt = aside if aside.error else _write(wh, "bronze", table, run_id, lambda f=fit: f, BRONZE[name])
        entry = LogEntry("bronze.load_bronze", f"bronze.{table}", aside.start, attempt.end, attempt.rows, "SUCCESS")
        if attempt.error is not None:
            entry.rows, entry.status, entry.error = None, "FAILED", attempt.error
        wh.append_log("bronze", run_id, [entry])
        if attempt.error is not None:
            raise LoadFailed(f"bronze.{table}: {attempt.error}")
        out.append((f"bronze.{table}", attempt.rows, aside.rows, declared.get(name), "SUCCESS"))
    return wh.spark.createDataFrame(out, "table_name string, rows_inserted bigint, rejected_rows bigint, "
                                         "declared_rows bigint, status string")


def rejected_lines(wh: Warehouse, source: str) -> DataFrame:
    """``table_name, raw_line`` of the lines set aside by the newest CSV load of a source."""
    run_id = wh.current_runs("bronze")[f"bronze.ret_{source}"]
    return wh.read_version("bronze", f"rejected_{source}", run_id)
