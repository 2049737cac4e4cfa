"""Exact money arithmetic for sales lines.

Amounts stay decimal end to end; each stored amount is rounded half up to
cents on its own. The net amount subtracts the *unrounded* discount, so
discount plus net may differ from the gross by a cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import ColumnOrName, _col

AMOUNT = "decimal(12,2)"
PERCENT = "decimal(5,2)"
TOTAL = "decimal(22,2)"


def line_amounts(qty: ColumnOrName, price: ColumnOrName, pct: ColumnOrName) -> tuple[Column, Column, Column]:
    """(gross, discount, net) of a line as ``decimal(12,2)`` columns.

    gross = qty x price; discount = gross x pct / 100; net = gross - discount,
    with the discount unrounded in the subtraction.
    """
    gross_exact = _col(qty).cast("decimal(10,0)") * _col(price)
    discount_exact = gross_exact * _col(pct) * F.lit(Decimal("0.01"))
    net_exact = gross_exact - discount_exact
    return (
        F.round(gross_exact, 2).cast(AMOUNT),
        F.round(discount_exact, 2).cast(AMOUNT),
        F.round(net_exact, 2).cast(AMOUNT),
    )


def money_sum(c: ColumnOrName) -> Column:
    """Exact sum of an amount column as ``decimal(22,2)``."""
    return F.sum(_col(c)).cast(TOTAL)
