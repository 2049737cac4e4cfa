"""Data-quality, reconciliation and audit jobs.

Every job takes its tables as DataFrames, so it runs the same over the
lazily built model (``model_layers``) or over the tables a load stored
(``stored_layers`` of a warehouse). Checks that a database would answer from
its catalog are computed here from the data: counts, NULLs, key
uniqueness, orphans and repeats. Each job is a handful of grouped aggregates and
semi/anti joins; no rows pass through Python.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import id_match_key, receipt_key, render_value, time_shape
from tillstar.functions.dates import parse_date, parse_timestamp
from tillstar.operators.aggregates import conditional_count, repeated_groups
from tillstar.operators.checks import contract_violations as _table_violations
from tillstar.operators.joins import spread_by
from tillstar.operators.ordering import sample_rows
from tillstar.operators.sets import union_all
from tillstar.plans.star_sql import STAR_CTES, parse_date_sql, parse_time_sql
from tillstar.sources.contracts import (
    BRONZE,
    CORE_SOURCES,
    FACT_GRAINS,
    FACT_KEYS,
    GOLD_STORE_STAR,
    SILVER,
    STORE_FACT_KEYS,
)

Layers = Mapping[tuple[str, str], DataFrame]

BRONZE_PREFIX = "ret_"


def bronze_name(source: str) -> str:
    return f"{BRONZE_PREFIX}{source}"


class LazyLayers(Mapping):
    """(layer, table) -> DataFrame, each built on first access, so a job that
    reads only bronze and silver never plans (or checkpoints) the fact."""

    def __init__(self, builders: dict[tuple[str, str], Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[tuple[str, str], DataFrame] = {}

    def __getitem__(self, key: tuple[str, str]) -> DataFrame:
        if key not in self._built:
            self._built[key] = self._builders[key]()
        return self._built[key]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def in_layers(layers: Layers, *names: str) -> dict[tuple[str, str], DataFrame]:
    """The tables of the named layers, touching no other table."""
    return {k: layers[k] for k in layers if k[0] in names}


def model_layers(m, sources: Sequence[str] = CORE_SOURCES, gold: Sequence[str] | None = None) -> LazyLayers:
    """(layer, table) -> DataFrame for a :class:`RetailModel`, built lazily.

    The fact is the audit view: a conflicting grain that would stop a gold
    load is kept, so the checks can report it instead of failing."""
    out: dict[tuple[str, str], Callable[[], DataFrame]] = {}
    for s in sources:
        out[("bronze", bronze_name(s))] = lambda s=s: m.raw(s)
    for s in sources:
        out[("silver", s)] = lambda s=s: m.silver_table(s)
    for g in gold if gold is not None else [t for t, _ in GOLD_STORE_STAR]:
        if g == "fact_store_sales":
            out[("gold", g)] = lambda: m.fact_store_sales_unchecked
        else:
            out[("gold", g)] = lambda g=g: m.gold_table(g)
    return LazyLayers(out)


def table_type(name: str) -> str:
    if name.startswith("dim_"):
        return "Dimension"
    if name.startswith("fact_"):
        return "Fact"
    return "Unclassified"


def _count_row(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


def row_counts(layers: Layers) -> DataFrame:
    """(layer, table_name, row_count) for every table."""
    return union_all([_count_row(df, layer=layer, table_name=name) for (layer, name), df in layers.items()])


OK_MATCH = "OK  – counts match"


def bronze_silver_counts(layers: Layers, sources: Sequence[str] = CORE_SOURCES) -> DataFrame:
    """Each bronze table's rows beside its silver table's, with a label."""
    parts = []
    for s in sources:
        b = layers[("bronze", bronze_name(s))].agg(F.count(F.lit(1)).alias("bronze_rows"))
        v = layers[("silver", s)].agg(F.count(F.lit(1)).alias("silver_rows"))
        parts.append(b.crossJoin(v).select(F.lit(s).alias("table_name"), "bronze_rows", "silver_rows"))
    counts = union_all(parts)
    diff = F.col("silver_rows") - F.col("bronze_rows")
    return counts.select(
        "table_name", "bronze_rows", "silver_rows", diff.alias("difference"),
        F.when(diff == 0, F.lit(OK_MATCH))
        .when(diff < 0, F.lit("NOTE – rows removed (dedup/filter)"))
        .otherwise(F.lit("CHECK – silver has MORE rows than bronze")).alias("assessment"),
    )


# Silver tables and the gold table built from each.
SILVER_GOLD_PAIRS = (
    ("customers", "dim_customer"),
    ("products", "dim_product"),
    ("promotions", "dim_promotion"),
    ("stores", "dim_store"),
    ("registers", "dim_register"),
    ("employees", "dim_employee"),
    ("transaction_items", "fact_store_sales"),
)


def silver_gold_trace(layers: Layers, pairs: Sequence[tuple[str, str]] = SILVER_GOLD_PAIRS) -> DataFrame:
    parts = []
    for s, g in pairs:
        a = layers[("silver", s)].agg(F.count(F.lit(1)).alias("silver_rows"))
        b = layers[("gold", g)].agg(F.count(F.lit(1)).alias("gold_rows"))
        parts.append(a.crossJoin(b).select(F.lit(s).alias("silver_table"), F.lit(g).alias("gold_table"),
                                           "silver_rows", "gold_rows"))
    d = F.col("gold_rows") - F.col("silver_rows")
    return union_all(parts).select(
        "silver_table", "gold_table", "silver_rows", "gold_rows",
        F.when(d == 0, F.lit(OK_MATCH))
        .when(d < 0, F.lit("NOTE – rows reduced (aggregation/filter expected)"))
        .otherwise(F.lit("CHECK – gold has more rows than silver")).alias("assessment"),
    )


def empty_tables(layers: Layers, layer: str = "gold") -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(name).alias("table_name"), F.lit(table_type(name)).alias("table_type"), "total_rows")
        for (lay, name), df in in_layers(layers, layer).items()
    ]
    return union_all(parts).withColumn(
        "status", F.when(F.col("total_rows") == 0, F.lit("WARNING – table is empty")).otherwise(F.lit("OK"))
    )


def key_profile(layers: Layers, keys: Sequence[tuple[str, str]] = GOLD_STORE_STAR) -> DataFrame:
    """Rows, NULL keys and distinct keys of each gold table's integer key."""
    parts = []
    for name, key in keys:
        df = layers[("gold", name)]
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(conditional_count(F.col(key).isNull()), F.lit(0)).cast("bigint").alias("nulls"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "rows", "nulls", "distinct_keys"))
    return union_all(parts).withColumn(
        "valid", (F.col("nulls") == 0) & (F.col("distinct_keys") == F.col("rows"))
    )


def star_links(layers: Layers, facts: Mapping[str, Sequence[tuple[str, str]]] | None = None) -> DataFrame:
    """How the keys of facts meet their dimensions, one row per relationship:
    ``fact_table, key_column, dimension_table`` and the fact's rows whose key is
    ``matched``, ``unknown`` to the dimension or ``missing`` (NULL).

    Each fact and dimension is read once. Their keys go through one grouping,
    counted before the shuffle, in which every key learns whether its dimension
    lists it and how many rows of each fact carry it. No fact is joined."""
    facts = facts or {"fact_store_sales": STORE_FACT_KEYS}
    links = [(fact, key, dim) for fact, keys in facts.items() for key, dim in keys]

    def keys_of(table: str, keys: Sequence[tuple[str, str]], fact: Column) -> DataFrame:
        pairs = [x for key, dim in keys for x in (F.lit(dim), F.col(key).cast("bigint"))]
        return layers[("gold", table)].select(F.stack(F.lit(len(keys)), *pairs).alias("dim", "key"), fact.alias("fact"))

    used = [keys_of(fact, keys, F.lit(fact)) for fact, keys in facts.items()]
    listed = [keys_of(dim, [(key, dim)], F.lit(None).cast("string")).where("key is not null")
              for dim, key in {dim: key for _, key, dim in links}.items()]
    by_key = union_all(used + listed).groupBy("dim", "key").agg(
        F.bool_or(F.col("fact").isNull()).alias("listed"), *(F.count_if(F.col("fact") == fact).alias(fact) for fact in facts))
    kinds = {"matched": F.col("listed"), "unknown": ~F.col("listed") & F.col("key").isNotNull(), "missing": F.col("key").isNull()}
    sums = [F.coalesce(F.sum(F.when((F.col("dim") == dim) & is_kind, F.col(fact))), F.lit(0)).alias(f"{i}_{kind}")
            for i, (fact, _, dim) in enumerate(links) for kind, is_kind in kinds.items()]
    cells = [x for i, link in enumerate(links)
             for x in (*map(F.lit, link), *(F.col(f"{i}_{kind}") for kind in kinds))]
    return by_key.agg(*sums).select(
        F.stack(F.lit(len(links)), *cells).alias("fact_table", "key_column", "dimension_table", *kinds))


def online_star_validation(tables: Mapping[str, DataFrame], items: DataFrame, orders: DataFrame) -> DataFrame:
    """Checks of the published online star as ``check_name, subject, value``.

    ``tables`` are the gold tables of both stars, ``items`` and ``orders`` the silver
    web order lines and orders. ``facts_using`` counts the facts with a row in a
    dimension. Each fact is read once for all its keys."""
    layers = {("gold", t): df for t, df in tables.items()}
    online = tables["fact_online_sales"]

    def rows(check: str, values: DataFrame) -> DataFrame:
        """A row for each column of the single row in ``values``."""
        names = values.columns
        each = F.stack(F.lit(len(names)), *(x for n in names for x in (F.lit(n), F.col(f"`{n}`").cast("bigint"))))
        return values.select(each.alias("subject", "value")).select(F.lit(check).alias("check_name"), "subject", "value")

    size = online.agg(F.count(F.lit(1)).alias("fact_online_sales"))
    matched = items.join(orders.select("Order_ID"), "Order_ID").agg(F.count(F.lit(1)).alias("matched"))
    links = star_links(layers, FACT_KEYS)
    uses = links.groupBy(F.lit("facts_using").alias("check_name"), F.col("dimension_table").alias("subject")).agg(
        F.count_if(F.col("matched") > 0).alias("value"))
    orphans = links.where(F.col("fact_table") == "fact_online_sales").select(
        F.lit("orphans").alias("check_name"), F.concat_ws(" -> ", "key_column", "dimension_table").alias("subject"),
        (F.col("unknown") + F.col("missing")).alias("value"))
    return union_all([
        rows("row_count", tables["dim_warehouse"].agg(F.count(F.lit(1)).alias("dim_warehouse"))), rows("row_count", size),
        rows("reconciliation", matched.crossJoin(size).select((F.col("matched") - F.col("fact_online_sales")).alias("fact_online_sales"))),
        rows("grain_duplicates", repeated_groups(online, *map(F.col, FACT_GRAINS["fact_online_sales"]))
             .toDF("fact_online_sales")),
        orphans, uses,
    ])


def fk_orphans(layers: Layers, facts: Mapping[str, Sequence[tuple[str, str]]] | None = None) -> DataFrame:
    """Fact rows whose key is NULL or missing from its dimension, per relationship."""
    name = F.concat("fact_table", F.lit("."), "key_column", F.lit(" -> "), "dimension_table")
    return star_links(layers, facts).select(
        name.alias("relationship_name"), (F.col("unknown") + F.col("missing")).alias("orphan_count"))


def star_coverage(layers: Layers, facts: Mapping[str, Sequence[tuple[str, str]]] | None = None) -> DataFrame:
    """Dimensions each fact links to (every non-NULL key resolves)."""
    linked = F.when(F.col("unknown") == 0, F.col("dimension_table"))
    out = star_links(layers, facts).groupBy("fact_table").agg(F.array_sort(F.collect_set(linked)).alias("_dims"))
    n = F.size("_dims").cast("bigint")
    return out.select(
        "fact_table", n.alias("dimension_count"), F.array_join("_dims", ", ").alias("dimensions_linked"),
        F.when(n >= 2, F.lit("Valid Star Schema  ✓"))
        .otherwise(F.lit("WARNING – fewer than 2 dimensions linked")).alias("star_status"),
    )


def conformed_dimensions(layers: Layers, facts: Mapping[str, Sequence[tuple[str, str]]] | None = None) -> DataFrame:
    """Dimensions used (at least one matching key) by more than one fact."""
    uses = star_links(layers, facts).where(F.col("matched") > 0)
    out = uses.groupBy("dimension_table").agg(
        F.count(F.lit(1)).alias("fact_count"),
        F.array_join(F.array_sort(F.collect_set("fact_table")), ", ").alias("fact_tables"),
    )
    return out.withColumn(
        "conformed_status",
        F.when(F.col("fact_count") > 1, F.lit("Conformed Dimension  ✓")).otherwise(F.lit("Used by single fact table")),
    )


def store_lines_matched(silver_items: DataFrame, silver_pos: DataFrame) -> DataFrame:
    """Silver receipt lines joined to silver receipts on the id ignoring case."""
    r = silver_pos.select(id_match_key("Transaction_ID").alias("_rk"))
    return spread_by(silver_items.withColumn("_rk", id_match_key("Transaction_ID")), "_rk").join(r, "_rk")


def fact_reconciliation(layers: Layers) -> DataFrame:
    src = store_lines_matched(layers[("silver", "transaction_items")], layers[("silver", "pos_transactions")])
    a = src.agg(F.count(F.lit(1)).alias("silver_source_rows"))
    b = layers[("gold", "fact_store_sales")].agg(F.count(F.lit(1)).alias("gold_fact_rows"))
    return a.crossJoin(b).select(F.lit("fact_store_sales").alias("fact_name"), "silver_source_rows", "gold_fact_rows")


def grain_duplicates(layers: Layers) -> DataFrame:
    fact = layers[("gold", "fact_store_sales")]
    a = repeated_groups(fact, F.upper("Transaction_Number"), F.col("Transaction_Line_No")).select(
        F.lit("fact_store_sales").alias("table_name"), "duplicate_count")
    lines = store_lines_matched(layers[("silver", "transaction_items")], layers[("silver", "pos_transactions")])
    b = repeated_groups(lines, F.col("_rk"), F.col("Line_ID")).select(
        F.lit("silver.transaction_items").alias("table_name"), "duplicate_count")
    return a.unionByName(b)


def fact_key_nulls(layers: Layers, fact: str = "fact_store_sales") -> DataFrame:
    """NULL count of each column whose name ends in 'key' or 'id' (any case)."""
    df = layers[("gold", fact)]
    cols = [c for c in df.columns if c.lower().endswith("key") or c.lower().endswith("id")]
    wide = df.agg(*[conditional_count(F.col(c).isNull()).alias(c) for c in cols])
    return wide.select(F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))])
                       .alias("column_name", "null_count"))


def null_profile(layers: Layers, layer_names: Sequence[str] = ("bronze", "silver")) -> DataFrame:
    """NULL count of every column (NULL, not 0, on an empty table)."""
    parts = []
    for (layer, name), df in in_layers(layers, *layer_names).items():
        cols = df.columns
        wide = df.agg(*[conditional_count(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        parts.append(wide.select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
            F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"c{i}"))])
            .alias("column_name", "null_count"),
        ))
    return union_all(parts)


def table_samples(layers: Layers, rows: int = 10, layer: str = "silver") -> DataFrame:
    """Up to ``rows`` rows of each table as one line of text each."""
    parts = []
    for (lay, name), df in in_layers(layers, layer).items():
        text = F.concat_ws(" | ", *[render_value(F.col(f.name), f.dataType.simpleString().split("(")[0])
                                    for f in df.schema.fields])
        parts.append(sample_rows(df, rows).select(F.lit(name).alias("table_name"), text.alias("row_text")))
    return union_all(parts)


def layer_summary(layers: Layers, log_rows: Mapping[str, int] | None = None) -> DataFrame:
    """Tables and rows per layer and table class. ``log_rows`` gives each
    layer's load-log row count, counted as an Unclassified table."""
    counts = row_counts(layers)
    if log_rows:
        spark = next(iter(layers.values())).sparkSession
        logs = spark.createDataFrame([(k, "load_log", int(v)) for k, v in log_rows.items()],
                                     "layer string, table_name string, row_count bigint")
        counts = counts.unionByName(logs)
    typed = counts.withColumn(
        "table_type",
        F.when(F.col("table_name").startswith("dim_"), F.lit("Dimension"))
        .when(F.col("table_name").startswith("fact_"), F.lit("Fact"))
        .otherwise(F.lit("Unclassified")),
    )
    return typed.groupBy("layer", "table_type").agg(
        F.count(F.lit(1)).alias("tables"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def gold_validation(layers: Layers) -> DataFrame:
    """Post-load checks of the store star as (check_name, subject, value)."""
    counts = row_counts(in_layers(layers, "gold")).select(
        F.lit("row_count").alias("check_name"), F.col("table_name").alias("subject"), F.col("row_count").alias("value"))
    rec = fact_reconciliation(layers).select(
        F.lit("reconciliation").alias("check_name"), F.col("fact_name").alias("subject"),
        (F.col("silver_source_rows") - F.col("gold_fact_rows")).alias("value"))
    dup = grain_duplicates(layers).where(F.col("table_name") == "fact_store_sales").select(
        F.lit("grain_duplicates").alias("check_name"), F.col("table_name").alias("subject"),
        F.col("duplicate_count").alias("value"))
    orph = fk_orphans(layers).select(
        F.lit("orphans").alias("check_name"),
        F.regexp_replace("relationship_name", r"^fact_store_sales\.", "").alias("subject"),
        F.col("orphan_count").alias("value"))
    return union_all([counts, rec, dup, orph]).select("check_name", "subject", F.col("value").cast("bigint"))


def contract_violations(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Required columns holding NULL and text over its limit, per silver table."""
    return union_all([_table_violations(df, SILVER[name], name) for name, df in silver_tables.items()])


# ---- raw-data profiles ---------------------------------------------------

def transaction_id_variants(raw_pos: DataFrame) -> DataFrame:
    """Receipt ids arriving in more than one spelling."""
    ids = raw_pos.where(F.col("Transaction_ID").isNotNull())
    per_spelling = ids.groupBy(
        F.upper(F.trim("Transaction_ID")).alias("canonical_id"), F.col("Transaction_ID").alias("spelling")
    ).agg(F.count(F.lit(1)).alias("n"))
    out = per_spelling.groupBy("canonical_id").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.count_distinct(receipt_key("spelling")).alias("silver_ids"),
    )
    return out.where(F.col("spellings") > 1)


# Raw date and time text columns: (table, column, has a time of day).
TEXT_TIME_COLUMNS = (
    ("pos_transactions", "Transaction_Time", True),
    ("online_orders", "Order_Time", True),
    ("employees", "Hire_Date", False),
    ("stores", "Opening_Date", False),
    ("promotions", "Start_Date", False),
    ("promotions", "End_Date", False),
)


def unparseable_times(raw: Mapping[str, DataFrame], columns=TEXT_TIME_COLUMNS) -> DataFrame:
    """Rows, NULL text, unparseable text and accepted shapes seen per column."""
    parts = []
    for table, col, timed in columns:
        c = F.col(col)
        parsed = parse_timestamp(c) if timed else parse_date(c)
        shape = F.when(parsed.isNotNull(), time_shape(c, timed))
        parts.append(raw[table].agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(c.isNull(), 1)).alias("null_text"),
            F.count(F.when(c.isNotNull() & parsed.isNull(), 1)).alias("unparseable"),
            F.count_distinct(shape).alias("shapes"),
        ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                 "rows", "null_text", "unparseable", "shapes"))
    return union_all(parts)


# Raw tables checked for repeated ids: table -> id column.
REPEAT_KEYS = (
    ("customers", "Customer_ID"), ("employees", "Employee_ID"), ("stores", "Store_ID"),
    ("registers", "Register_ID"), ("products", "Product_ID"), ("brands", "Brand_ID"),
    ("departments", "Department_ID"), ("promotions", "Promotion_ID"),
    ("pos_transactions", "Transaction_ID"), ("online_orders", "Order_ID"),
)


def conflicting_repeats(raw: Mapping[str, DataFrame], tables=REPEAT_KEYS) -> DataFrame:
    """Ids sent more than once: exact repeats against repeats that disagree.

    Two partial-aggregated passes: rows fold into (id, other columns)
    variants with a count, then variants fold per id. NULLs compare equal
    because grouping treats them as one value."""
    parts = []
    for table, key in tables:
        df = raw[table]
        k = receipt_key(key) if table == "pos_transactions" else F.col(key)
        others = [c for c in df.columns if c != key]
        variants = df.where(F.col(key).isNotNull()).groupBy(k.alias("_id"), *others).agg(
            F.count(F.lit(1)).alias("n"))
        per_id = variants.groupBy("_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"))
        parts.append(per_id.agg(
            F.count(F.lit(1)).alias("ids"),
            F.count(F.when(F.col("rows") > 1, 1)).alias("repeated_ids"),
            F.count(F.when(F.col("variants") > 1, 1)).alias("conflicting_ids"),
            (F.coalesce(F.sum("rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
        ).select(F.lit(table).alias("table_name"), "ids", "repeated_ids", "conflicting_ids", "surplus_rows"))
    return union_all(parts)


def unknown_references(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows with a NULL reference or one pointing at no parent id.

    Rows are counted per reference before the join, so a frequent or missing
    reference is one row there."""
    rels = (
        ("products", "Brand_ID", "brands", "Brand_ID"),
        ("products", "Department_ID", "departments", "Department_ID"),
        ("registers", "Store_ID", "stores", "Store_ID"),
        ("employees", "Store_ID", "stores", "Store_ID"),
        ("pos_transactions", "Store_ID", "stores", "Store_ID"),
        ("pos_transactions", "Register_ID", "registers", "Register_ID"),
        ("pos_transactions", "Employee_ID", "employees", "Employee_ID"),
        ("pos_transactions", "Customer_ID", "customers", "Customer_ID"),
        ("transaction_items", "Product_ID", "products", "Product_ID"),
        ("transaction_items", "Promotion_ID", "promotions", "Promotion_ID"),
        ("online_orders", "Customer_ID", "customers", "Customer_ID"),
        ("online_order_items", "Order_ID", "online_orders", "Order_ID"),
        ("online_order_items", "Product_ID", "products", "Product_ID"),
        ("online_order_items", "Promotion_ID", "promotions", "Promotion_ID"),
    )
    parts = []
    for child, ref, parent, pk in rels:
        ids = silver_tables[parent].select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
        if parent == "promotions":
            ids = ids.unionByName(ids.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("_pk")))
        ids = ids.distinct().withColumn("_present", F.lit(True))
        c = silver_tables[child].groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        j = c.join(ids, c["_ref"] == ids["_pk"], "left")
        parts.append(j.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).alias("null_refs"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNotNull() & F.col("_present").isNull(), F.col("_n"))),
                       F.lit(0)).alias("orphans"),
        ).select(F.lit(f"{child}.{ref} -> {parent}").alias("relationship_name"), "child_rows", "null_refs", "orphans"))
    return union_all(parts)


# ---- the same checks in plain SQL over the raw tables (test oracles) ----

TRANSACTION_ID_VARIANTS_SQL = """
SELECT upper(trim(Transaction_ID, ' ')) AS canonical_id, count(DISTINCT Transaction_ID) AS spellings,
       count(*) AS raw_rows, count(DISTINCT upper(rtrim(Transaction_ID, ' '))) AS silver_ids
FROM pos_transactions WHERE Transaction_ID IS NOT NULL GROUP BY 1 HAVING count(DISTINCT Transaction_ID) > 1"""

BRONZE_SILVER_COUNTS_SQL = STAR_CTES + ", c AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS bronze_rows, "
    f"(SELECT count(*) FROM s_{t}) AS silver_rows" for t in CORE_SOURCES) + """)
SELECT table_name, bronze_rows, silver_rows, silver_rows - bronze_rows AS difference,
       CASE WHEN silver_rows = bronze_rows THEN 'OK  – counts match'
            WHEN silver_rows < bronze_rows THEN 'NOTE – rows removed (dedup/filter)'
            ELSE 'CHECK – silver has MORE rows than bronze' END AS assessment
FROM c"""

FACT_RECONCILIATION_SQL = STAR_CTES + """
SELECT 'fact_store_sales' AS fact_name,
       (SELECT count(*) FROM s_transaction_items l JOIN s_pos_transactions r
          ON upper(l.Transaction_ID) = upper(r.Transaction_ID)) AS silver_source_rows,
       (SELECT count(*) FROM fact_store_sales) AS gold_fact_rows"""

GRAIN_DUPLICATES_SQL = STAR_CTES + """
SELECT 'fact_store_sales' AS table_name, (SELECT count(*) FROM (SELECT 1 FROM fact_store_sales
         GROUP BY upper(Transaction_Number), Transaction_Line_No HAVING count(*) > 1)) AS duplicate_count
UNION ALL
SELECT 'silver.transaction_items', (SELECT count(*) FROM (SELECT 1 FROM s_transaction_items l
         JOIN s_pos_transactions r ON upper(l.Transaction_ID) = upper(r.Transaction_ID)
         GROUP BY upper(l.Transaction_ID), l.Line_ID HAVING count(*) > 1))"""

_UNKNOWN_REFERENCE_RELATIONSHIPS = (
    ("products", "Brand_ID", "brands", "Brand_ID"),
    ("products", "Department_ID", "departments", "Department_ID"),
    ("registers", "Store_ID", "stores", "Store_ID"),
    ("employees", "Store_ID", "stores", "Store_ID"),
    ("pos_transactions", "Store_ID", "stores", "Store_ID"),
    ("pos_transactions", "Register_ID", "registers", "Register_ID"),
    ("pos_transactions", "Employee_ID", "employees", "Employee_ID"),
    ("pos_transactions", "Customer_ID", "customers", "Customer_ID"),
    ("transaction_items", "Product_ID", "products", "Product_ID"),
    ("transaction_items", "Promotion_ID", "promotions", "Promotion_ID"),
    ("online_orders", "Customer_ID", "customers", "Customer_ID"),
    ("online_order_items", "Order_ID", "online_orders", "Order_ID"),
    ("online_order_items", "Product_ID", "products", "Product_ID"),
    ("online_order_items", "Promotion_ID", "promotions", "Promotion_ID"),
)

UNKNOWN_REFERENCES_SQL = STAR_CTES + " " + " UNION ALL ".join(
    f"SELECT '{c}.{ref} -> {p}' AS relationship_name, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE x.{ref} IS NULL) AS null_refs, "
    f"count(*) FILTER (WHERE x.{ref} IS NOT NULL AND x.{ref} NOT IN (SELECT {pk} FROM s_{p} WHERE {pk} IS NOT NULL)"
    + (" AND x.{0} <> 0".format(ref) if p == "promotions" else "") + ") AS orphans "
    f"FROM s_{c} x"
    for c, ref, p, pk in _UNKNOWN_REFERENCE_RELATIONSHIPS)

CONFLICTING_REPEATS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS ids, count(*) FILTER (WHERE n > 1) AS repeated_ids,
       count(*) FILTER (WHERE v > 1) AS conflicting_ids, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows
FROM (SELECT k, sum(c) AS n, count(*) AS v FROM (
        SELECT {'upper(rtrim(' + key + ", ' '))" if t == 'pos_transactions' else key} AS k,
               {', '.join(c for c in BRONZE[t].column_names if c != key)}, count(*) AS c
        FROM {t} WHERE {key} IS NOT NULL GROUP BY ALL) GROUP BY k)"""
    for t, key in REPEAT_KEYS)


def _shape_sql(expr: str, timed: bool) -> str:
    t = f"trim({expr}, ' ')"
    if timed:
        return (f"CASE WHEN regexp_full_match({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T.*') THEN 'T' "
                f"WHEN regexp_full_match({t}, '^\\d{{4}}-.*') THEN 'iso' "
                f"WHEN regexp_full_match({t}, '^\\d{{8}}.*') THEN 'compact' ELSE 'us' END")
    return (f"CASE WHEN regexp_full_match({t}, '^\\d{{4}}-.*') THEN 'iso' "
            f"WHEN regexp_full_match({t}, '^\\d{{8}}$') THEN 'compact' ELSE 'us' END")


UNPARSEABLE_TIMES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_text,
       count(*) FILTER (WHERE {c} IS NOT NULL AND ({parse_time_sql(c) if timed else parse_date_sql(c)}) IS NULL) AS unparseable,
       count(DISTINCT CASE WHEN ({parse_time_sql(c) if timed else parse_date_sql(c)}) IS NOT NULL
                           THEN {_shape_sql(c, timed)} END) AS shapes
FROM {t}"""
    for t, c, timed in TEXT_TIME_COLUMNS)

DROPPED_LINE_REASONS_SQL = STAR_CTES + """
, raw AS (SELECT Line_ID, trim(Transaction_ID, ' ') AS Transaction_ID, Product_ID,
                 coalesce(Promotion_ID, 0) AS Promotion_ID, Quantity, Unit_Price FROM transaction_items),
found AS (SELECT *, Customer_ID IN (SELECT Customer_ID FROM s_customers)
                    AND Store_ID IN (SELECT Store_ID FROM s_stores)
                    AND Register_ID IN (SELECT Register_ID FROM s_registers)
                    AND Employee_ID IN (SELECT Employee_ID FROM s_employees) AS whole FROM s_pos_transactions),
rec AS (SELECT upper(Transaction_ID) AS rk,
               min({'m': CASE WHEN whole THEN 0 ELSE 1 END,
                    'c': Customer_ID, 's': Store_ID, 'g': Register_ID, 'e': Employee_ID}) AS r
        FROM found GROUP BY 1),
j AS (SELECT raw.*, rec.rk IS NOT NULL AS has_r, rec.r.c AS c, rec.r.s AS s, rec.r.g AS g, rec.r.e AS e
      FROM raw LEFT JOIN rec ON upper(raw.Transaction_ID) = rec.rk),
cls AS (SELECT *, CASE
          WHEN Line_ID IS NULL THEN 'null_line_id'
          WHEN Quantity IS NULL OR Quantity <= 0 THEN 'bad_quantity'
          WHEN Unit_Price IS NULL OR Unit_Price <= 0 THEN 'bad_price'
          WHEN NOT has_r THEN 'no_receipt'
          WHEN c IS NULL THEN 'walk_in'
          WHEN c NOT IN (SELECT Customer_ID FROM s_customers) THEN 'unknown_customer'
          WHEN Product_ID IS NULL OR Product_ID NOT IN (SELECT Product_ID FROM s_products) THEN 'unknown_product'
          WHEN s IS NULL OR s NOT IN (SELECT Store_ID FROM s_stores) THEN 'unknown_store'
          WHEN g IS NULL OR g NOT IN (SELECT Register_ID FROM s_registers) THEN 'unknown_register'
          WHEN e IS NULL OR e NOT IN (SELECT Employee_ID FROM s_employees) THEN 'unknown_employee'
          WHEN Promotion_ID NOT IN (SELECT Promotion_ID FROM dim_promotion) THEN 'unknown_promotion'
          ELSE 'kept' END AS reason FROM j),
kept AS (SELECT Line_ID, Transaction_ID, Product_ID, Promotion_ID, Quantity, Unit_Price, count(*) AS n
         FROM cls WHERE reason = 'kept' GROUP BY ALL)
SELECT reason, count(*) AS lines, CAST(sum(Quantity * Unit_Price) AS DECIMAL(22,2)) AS gross_sales
FROM cls WHERE reason <> 'kept' GROUP BY 1
UNION ALL SELECT 'kept', count(*), CAST(sum(Quantity * Unit_Price) AS DECIMAL(22,2)) FROM kept
UNION ALL SELECT 'repeat', CAST(sum(n - 1) AS BIGINT), CAST(sum((n - 1) * Quantity * Unit_Price) AS DECIMAL(22,2))
          FROM kept HAVING sum(n - 1) > 0"""

_GOLD_COUNT_SQL = {
    "dim_date": "(SELECT count(*) FROM _dates WHERE x IS NOT NULL)",
    **{t: f"(SELECT count(*) FROM {t})" for t, _ in GOLD_STORE_STAR if t != "dim_date"},
}
_DATES_CTE = ", _dates AS (SELECT Transaction_Date AS x FROM s_pos_transactions UNION SELECT Order_Date FROM s_online_orders)"

ROW_COUNTS_SQL = STAR_CTES + _DATES_CTE + " " + " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, 'ret_{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count" for t in CORE_SOURCES]
    + [f"SELECT 'silver', '{t}', (SELECT count(*) FROM s_{t})" for t in CORE_SOURCES]
    + [f"SELECT 'gold', '{t}', {q}" for t, q in _GOLD_COUNT_SQL.items()])

SILVER_GOLD_TRACE_SQL = STAR_CTES + _DATES_CTE + ", c AS (" + " UNION ALL ".join(
    f"SELECT '{sv}' AS silver_table, '{g}' AS gold_table, (SELECT count(*) FROM s_{sv}) AS silver_rows, "
    f"{_GOLD_COUNT_SQL[g]} AS gold_rows" for sv, g in SILVER_GOLD_PAIRS) + """)
SELECT silver_table, gold_table, silver_rows, gold_rows,
       CASE WHEN gold_rows = silver_rows THEN 'OK  – counts match'
            WHEN gold_rows < silver_rows THEN 'NOTE – rows reduced (aggregation/filter expected)'
            ELSE 'CHECK – gold has more rows than silver' END AS assessment
FROM c"""

EMPTY_TABLES_SQL = STAR_CTES + _DATES_CTE + ", c AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{table_type(t)}' AS table_type, {q} AS total_rows"
    for t, q in _GOLD_COUNT_SQL.items()) + """)
SELECT table_name, table_type, total_rows,
       CASE WHEN total_rows = 0 THEN 'WARNING – table is empty' ELSE 'OK' END AS status
FROM c"""
