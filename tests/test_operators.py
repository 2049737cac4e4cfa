"""Operator properties: dedup, surrogate keys, repeat collapse, joins."""

from __future__ import annotations

import contextlib
import io
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.helpers import bronze_frame, rows, same
from tillstar.operators.aggregates import conditional_count, duplicate_keys, string_agg_by, sum_by
from tillstar.operators.dedup import dedup_by_key
from tillstar.operators.joins import orphans
from tillstar.operators.keys import list_keys, number_rows, surrogate_keys
from tillstar.operators.sets import add_default_member, union_distinct
from tillstar.plans import gold, silver


def test_dedup_keeps_one_whole_row_regardless_of_order(spark):
    data = [(1, "b"), (1, "a"), (1, None), (2, "z"), (None, "q"), (2, "z")]
    df = spark.createDataFrame(data, "k bigint, v string")
    first = rows(dedup_by_key(df, ["k"]))
    again = rows(dedup_by_key(df.repartition(3).orderBy(F.rand(7)), ["k"]))
    assert first == again == [(1, None), (2, "z")]


def test_keys_follow_key_order_whatever_the_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"), F.lit("x").alias("v"))
    want = {k: i + 1 for i, k in enumerate(sorted(r.k for r in df.collect()))}
    assert {r.k: r.sk for r in list_keys(df, ["k"], "sk").collect()} == want
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (4, 8):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            keyed = surrogate_keys(df.repartition(partitions + 3), ["k"], "sk")
            assert {r.k: r.sk for r in keyed.collect()} == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_surrogate_keys_fail_on_repeated_key(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "k bigint")
    for number in (list_keys, surrogate_keys):
        with pytest.raises(Exception, match="repeated key"):
            number(df, ["k"], "sk", fail_on_repeat="test").collect()


def test_collapse_repeats_keeps_exact_copies_once_and_fails_on_conflict(spark):
    df = spark.createDataFrame([("T1", 1, 5), ("t1", 2, 5), ("T1", 1, 5), ("T1", 1, 5)], "tn string, ln int, q int")
    grain = [F.upper("tn"), F.col("ln")]
    assert same(gold.collapse_repeats(df, grain, "x"), [("T1", 1, 5), ("t1", 2, 5)])
    bad = df.union(spark.createDataFrame([("t1", 1, 5)], df.schema))
    with pytest.raises(Exception, match="rows sharing the grain differ"):
        gold.collapse_repeats(bad, grain, "x").collect()


def test_promotion_dimension_default_member_and_id_zero(spark):
    promos = silver.silver_promotions(bronze_frame(spark, "promotions", [(3, "A", None, None, None)]))
    dim = gold.dim_promotion(promos)
    assert same(dim.select("Promotion_Key", "Promotion_ID", "Promo_Type"), [(1, 0, "No Promotion"), (2, 3, "A")])
    clash = silver.silver_promotions(bronze_frame(spark, "promotions", [(0, "Real zero", None, None, None)]))
    with pytest.raises(Exception, match="repeated key"):
        gold.dim_promotion(clash).collect()


def test_conditional_count_is_null_on_empty_input(spark):
    empty = spark.createDataFrame([], "x int")
    assert empty.agg(conditional_count(F.col("x").isNull())).first()[0] is None


def test_duplicates_orphans_sets_and_strings(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    assert same(orphans(child, parent, "k"), [(None,), (2,), (2,)])
    assert same(duplicate_keys(child, ["k"]), [(2, 2)])
    assert same(union_distinct(child, parent), [(None,), (1,), (2,)])
    named = spark.createDataFrame([("d", "f2"), ("d", "f1"), ("d", "f1"), ("e", None)], "g string, f string")
    assert same(string_agg_by(named, ["g"], "f"), [("d", "f1, f2"), ("e", "")])
    assert same(sum_by(spark.createDataFrame([("a", None)], "g string, v int"), ["g"], "v"), [("a", 0)])


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_add_default_member(spark):
    dim = spark.createDataFrame([(5, "x")], "id bigint, name string")
    assert same(add_default_member(dim, {"id": 0, "name": "none"}), [(0, "none"), (5, "x")])


def test_hot_key_holding_a_third_of_rows(spark):
    # One key takes every third row; dedup must still keep one whole row and
    # fold the copies map-side (partial aggregation before the shuffle).
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 7).alias("v"),
    )
    out = dedup_by_key(df, ["k"])
    assert out.count() == df.select("k").distinct().count()
    assert [tuple(r) for r in out.where("k = 1").collect()] == [(1, 0)]
    text = _plan(out)
    assert "partial_min" in text
    lines = spark.range(0, 9000).select(F.lit("T1").alias("tn"), F.lit(1).alias("ln"), F.lit(5).alias("q"))
    lines = lines.unionByName(spark.createDataFrame([("T2", 1, 3)], lines.schema))
    collapsed = gold.collapse_repeats(lines, [F.upper("tn"), F.col("ln")], "x")
    assert same(collapsed, [("T1", 1, 5), ("T2", 1, 3)])


def test_numbered_rows_are_stored_once(spark):
    anew = F.udf(lambda: str(uuid4())).asNondeterministic()
    numbered = number_rows(spark.range(0, 20, numPartitions=3).select(anew().alias("text")), "n")
    assert rows(numbered) == rows(numbered)
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 21))
