from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import rows, source_set
from tillstar.plans import reports, shopping
from tillstar.plans.model import RetailModel

PRICE = Decimal(5)

# Made-up receipts: t1 and t2 hold products 1 and 2, t3 product 1 alone, t4 products 2 and 3; its header never arrived.
LINES = [(1, "t1", 1, None, 1, PRICE), (2, "T1 ", 2, None, 1, PRICE), (2, "T1 ", 2, None, 1, PRICE), (3, "t1", 1, 7, 3, PRICE),
         (4, "t2", 2, None, 1, PRICE), (5, "t2", 1, None, 1, PRICE), (6, "t3", 1, None, 1, PRICE), (7, "t4", 3, None, 1, PRICE),
         (8, "t4", 2, None, 1, PRICE), (9, "t3", 2, None, 0, PRICE), (10, "t3", None, None, 1, PRICE)]


def test_pairs_on_receipts(spark):
    m = RetailModel(source_set(spark, {"transaction_items": LINES}))
    assert rows(shopping.products_bought_together(m)) == [
        (1, 2, 2, 3, 3, pytest.approx(2 * 4 / 9)), (2, 3, 1, 3, 1, pytest.approx(4 / 3))]


def test_a_receipt_with_the_whole_range(spark):
    m = RetailModel(source_set(spark, {"transaction_items": [(i, "t", i, None, 1, PRICE) for i in range(600)]}))
    pairs = shopping.products_bought_together(m)
    assert pairs.count() == 600 * 599 // 2
    assert pairs.where("lift = 1 and receipts_together = 1").count() == 600 * 599 // 2


def test_cohorts_span_both_channels(spark):
    def receipt(i, customer, day):
        return (f"t{i}", 1, 1, 1, customer, f"{day} 10:00:00")

    m = RetailModel(source_set(spark, {
        "customers": [(c, "A", "B", "F", "X", "Gold", "e") for c in (1, 2, 3)],
        "pos_transactions": [receipt(1, 1, "2023-01-31"), receipt(2, 1, "2023-03-01"), receipt(3, 1, "2023-03-02"),
                             receipt(4, 2, "2023-02-28"), receipt(5, 9, "2023-01-01"), receipt(6, None, "2023-01-01")],
        "online_orders": [(1, 2, 1, "2023-01-02 00:00:00", "Returned", PRICE), (2, 3, 1, "2024-01-05 00:00:00", "Pending", PRICE)]}))
    first, other = dt.date(2023, 1, 1), dt.date(2024, 1, 1)
    assert rows(shopping.customer_retention_by_cohort(m)) == [(first, 0, 2, 1.0), (first, 1, 1, 0.5), (first, 2, 1, 0.5), (other, 0, 1, 1.0)]


@pytest.mark.parametrize("values", [[5], [1, 1, 1], [3, 1, 2], [1] * 7 + [2, 3, 4], list(range(20))])
def test_fifths_follow_the_rank(spark, values):
    scored = shopping.fifths(spark.createDataFrame([(v,) for v in values], "v int"), {"v": "score"})
    assert rows(scored) == sorted((v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values)


def test_customer_values_over_both_channels(spark):
    """Made-up purchases: customer 1 has a receipt of two lines and a web order, customer 2 one order."""
    when = "2023-01-31 10:00:00"
    m = RetailModel(source_set(spark, {
        "customers": [(c, "A", "B", "F", "X", "Gold", "e") for c in (1, 2, 3)], "stores": [(1, "S", "X", "Y", "Z", None)],
        "registers": [(1, 1, 1)], "employees": [(1, "E", "F", "Clerk", 1, None)],
        "products": [(p, "s", "P", None, None, None) for p in (1, 2)], "pos_transactions": [("t1", 1, 1, 1, 1, when)],
        "transaction_items": [line for line in LINES if line[0] in (1, 2)],
        "online_orders": [(1, 1, 4, "2023-03-01 00:00:00", "Returned", PRICE), (2, 2, 4, when, "Pending", PRICE)],
        "online_order_items": [(1, 1, 1, None, 1, PRICE), (2, 2, 2, None, 3, PRICE), (2, 2, 2, None, 3, PRICE), (3, 2, 9, None, 3, PRICE)]}))
    assert rows(shopping.customer_value_scores(m)) == [
        (1, dt.date(2023, 3, 1), 2, Decimal(15), 3, 3, 1), (2, dt.date(2023, 1, 31), 1, Decimal(15), 1, 1, 1)]


@pytest.mark.parametrize("table, broken", [
    ("customers", (1, None, "B", "F", "X", "Gold", "e")), ("stores", (1, None, "X", "Y", "Z", None))])
def test_sales_reports_fail_with_their_dimensions(spark, table, broken):
    """A made-up row without its required name stops each report, as it stops the fact."""
    tables = {"customers": [(1, "A", "B", "F", "X", "Gold", "e")], "stores": [(1, "S", "X", "Y", "Z", None)],
              "registers": [(1, 1, 1)], "employees": [(1, "E", "F", "Clerk", 1, None)],
              "products": [(1, "s", "P", None, None, None)], "transaction_items": LINES,
              "pos_transactions": [("t1", 1, 1, 1, 1, "2023-01-31 10:00:00")]}
    m = RetailModel(source_set(spark, tables | {table: [broken]}))
    for report in (reports.daily_store_sales, reports.basket_stats_by_store):
        with pytest.raises(Exception, match="_Name"):
            report(m).collect()
