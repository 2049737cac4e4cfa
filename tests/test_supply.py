"""Supply-chain reports and tables on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.helpers import same, source_set
from tillstar.plans import supply
from tillstar.plans.model import RetailModel

ORDERS = [(1, 5, 1, "2024-03-01 23:00:00", "Delivered", Decimal("10.00")),
          (2, 5, 1, "2024-03-02 10:00:00", "cancelled", Decimal("20.00")),
          (3, 5, 1, "2024-04-01 10:00:00", "Delivered", None)]
PRICES = [(7, 2, Decimal("1.50")), (7, 1, Decimal("1.50")), (7, 3, Decimal("0.00")), (7, None, Decimal("0.50")),
          (8, 4, None), (7, 1, Decimal("1.50"))]


def model(spark, **tables) -> RetailModel:
    return RetailModel(source_set(spark, tables))


def test_delivery_sla(spark):
    m = model(spark, online_orders=ORDERS, deliveries=[
        (1, 1, 9, "2024-03-02 08:00:00", "2024-03-08 09:00:00", "x"),       # 7 days: on time
        (2, 1, 9, "2024-03-02 08:00:00", "2024-03-09 00:00:00", None),      # 8 days: late
        (2, 1, 9, "2024-03-02 08:00:00", "2024-03-09 00:00:00", None),      # counts again
        (3, 2, 9, "N/A", None, "Pending"), (None, 2, 9, None, None, None),
        (4, 77, 9, "2024-03-02 08:00:00", "2024-03-03 08:00:00", "x")])     # unknown order
    assert same(supply.delivery_sla_by_provider(m), [
        (2024, 3, 9, 4, 1, 2, 1 / 3, 20 / 3), (None, None, 9, 1, 0, 0, None, 1.0)])


def test_reorder_list(spark):
    m = model(spark, product_suppliers=PRICES, inventory=[
        (1, 1, 7, 90, "2024-01-01 10:00:00"), (2, 1, 7, 49, "2024-01-02 10:00:00"), (3, 1, 7, 99, "bad"),
        (4, 1, 8, 10, "2024-01-02 10:00:00"), (5, 1, 8, 50, "2024-01-02 10:00:00"),
        (6, 2, 8, None, None), (None, 3, 8, 1, None)])
    assert same(supply.inventory_reorder_list(m), [
        (1, 7, 49, dt.datetime(2024, 1, 2, 10), 1, Decimal("1.50")), (2, 8, 0, None, None, None)])


def test_payment_reconciliation(spark):
    time = "2024-03-02 10:00:00"
    m = model(spark, online_orders=ORDERS, payments=[
        (1, 1, "Card", Decimal("4.00"), time), (2, 1, "Card", Decimal("7.00"), time),
        (3, 1, "Card", Decimal("-5.00"), time), (None, 2, "Card", Decimal("20.00"), time)])
    assert same(supply.payment_reconciliation(m), [
        (2024, 3, "Cancelled", 1, 1, 0, Decimal("20.00"), Decimal("0.00"), Decimal("-20.00")),
        (2024, 3, "Delivered", 1, 0, 1, Decimal("10.00"), Decimal("11.00"), Decimal("1.00"))])


def test_supplier_cost_coverage(spark):
    m = model(
        spark, product_suppliers=PRICES, customers=[(5, "A", "B", "F", "C", "Gold", "e")],
        products=[(7, "S7", "Tea", 1, 1, "1"), (8, "S8", "Nut", 1, 1, "1")], stores=[(1, "M", "C", "S", "R", None)],
        registers=[(1, 1, 1)], employees=[(1, "E", "M", "P", 1, None)],
        pos_transactions=[("T1", 1, 1, 1, 5, "2024-03-02 10:00:00")],
        transaction_items=[(1, "T1", 7, None, 2, Decimal("3.00")), (2, "T1", 8, None, 1, Decimal("2.00"))])
    assert same(supply.supplier_cost_coverage(m), [
        (2024, 3, 1, Decimal("6.00"), 0.75, Decimal("3.00"), Decimal("3.00")),
        (2024, 3, None, Decimal("2.00"), 0.25, None, None)])


def test_cleaned_supply_tables(spark):
    m = model(spark, payments=[(1, 1, " Card ", Decimal("4.00"), "2024-03-02T10:00:00"), (2, 1, "Card", Decimal("0.00"), None)],
              product_suppliers=PRICES,
              suppliers=[(1, " Acme ", "DE ", None), (1, " Acme ", "DE ", None)], warehouses=[(3, "North ", " Ulm", None)],
              delivery_providers=[(9, " Fast", "1 "), (None, "x", "y")])
    assert same(m.payments, [(1, 1, "Card", Decimal("4.00"), dt.datetime(2024, 3, 2, 10))])
    assert same(m.product_suppliers, [(7, 1, Decimal("1.50")), (7, 1, Decimal("1.50")), (7, 2, Decimal("1.50"))])
    assert same(m.suppliers, [(1, "Acme", "DE", None)])
    assert same(m.warehouses, [(3, "North", "Ulm", None)])
    assert same(m.dim_warehouse, [(1, 3, "North", "Ulm", None)])
    assert same(m.delivery_providers, [(9, "Fast", "1")])


def test_stock_between_counts(spark):
    """Made-up counts of product 7 in store 1: 10, then 4 after 5 sales (1 missing), then 9 after 2 (7 added)."""
    price = Decimal(1)
    m = model(
        spark,
        inventory=[(1, 1, 7, 10, "2024-01-01 10:00:00"), (2, 1, 7, 99, "2024-01-03 10:00:00"), (3, 1, 7, 4, "2024-01-03 10:00:00"),
                   (4, 1, 7, 9, "2024-01-03 12:00:00"), (5, 1, 7, 50, "bad"), (6, 2, 7, 3, "2024-01-01 10:00:00"),
                   (7, 3, 8, 5, "2024-01-01 10:00:00"), (8, 3, 8, None, "2024-02-01 10:00:00")],
        pos_transactions=[("a", 1, 1, 1, None, "2024-01-01 10:00:00"), ("b", 1, 1, 1, None, "2024-01-01 11:00:00"),
                          ("c", 1, 1, 1, 5, "2024-01-02 09:00:00"), ("d", 1, 1, 1, 5, "2024-01-03 10:00:00"),
                          ("e", 1, 1, 1, 5, "2024-01-03 11:00:00"), ("f", 1, 1, 1, 5, "2024-01-03 13:00:00")],
        transaction_items=[(1, "A", 7, None, 90, price), (2, "b", 7, None, 2, price), (2, "b", 7, None, 2, price),
                           (3, "C", 7, None, 2, price), (4, "d", 7, None, 1, price), (5, "e", 7, None, 2, price),
                           (6, "f", 7, None, 70, price), (7, "c", 8, None, 9, price), (8, "gone", 7, None, 9, price)])
    assert same(supply.stock_reconciliation(m), [(1, 7, 3, 10, 9, 7, 7, 1), (3, 8, 2, 5, 0, 0, 0, 5)])
