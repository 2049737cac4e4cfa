"""Text cleaning expressions.

Every function returns a native Column expression, so it runs inside
whole-stage code generation with no Python on the executors.

Trimming removes the space character (U+0020) only: tabs and other
whitespace survive, exactly like Spark's ``trim``/``rtrim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip spaces (not tabs) at both ends; blank text stays ''."""
    return F.trim(_col(c))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Trimmed first and last name joined by one space; NULL if either is NULL."""
    return F.concat(F.trim(_col(first)), F.lit(" "), F.trim(_col(last)))


def receipt_key(c: ColumnOrName) -> Column:
    """Grouping key of a receipt id: case and trailing spaces are ignored,
    a leading space still makes a different id."""
    return F.upper(F.rtrim(_col(c)))


def id_match_key(c: ColumnOrName) -> Column:
    """Key used to match an (already trimmed) receipt id ignoring case."""
    return F.upper(_col(c))


def standardize_with_default(c: ColumnOrName, mapping: dict[str, str], default: str) -> Column:
    """Upper-case and trim, then map; anything unmapped (NULL included) gets ``default``."""
    key = F.upper(F.trim(_col(c)))
    expr = None
    for raw, clean in mapping.items():
        expr = (F.when(key == raw, F.lit(clean)) if expr is None
                else expr.when(key == raw, F.lit(clean)))
    return expr.otherwise(F.lit(default))


def standardize_or_keep(c: ColumnOrName, mapping: dict[str, str]) -> Column:
    """As ``standardize_with_default`` but an unmapped value passes through
    trimmed, in its own case; NULL stays NULL."""
    key = F.upper(F.trim(_col(c)))
    expr = None
    for raw, clean in mapping.items():
        expr = (F.when(key == raw, F.lit(clean)) if expr is None
                else expr.when(key == raw, F.lit(clean)))
    return expr.otherwise(F.trim(_col(c)))


# Gender spellings accepted for people (customers, staff); the rest is Unknown.
GENDER_MAP = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

# Loyalty tiers; anything else (NULL, blank, unknown tiers) becomes Bronze.
LOYALTY_MAP = {"BRONZE": "Bronze", "SILVER": "Silver", "GOLD": "Gold", "PLATINUM": "Platinum"}

# Web order statuses; unmapped spellings are kept, trimmed.
ORDER_STATUS_MAP = {
    "DELIVERED": "Delivered",
    "PENDING": "Pending",
    "SHIPPED": "Shipped",
    "CANCELLED": "Cancelled",
    "CANCELED": "Cancelled",
}

# Delivery statuses; unmapped spellings are kept, trimmed.
DELIVERY_STATUS_MAP = {"DELIVERED": "Delivered", "PENDING": "Pending", "FAILED": "Failed"}


def standard_gender(c: ColumnOrName) -> Column:
    return standardize_with_default(c, GENDER_MAP, "Unknown")


def standard_loyalty(c: ColumnOrName) -> Column:
    return standardize_with_default(c, LOYALTY_MAP, "Bronze")


def standard_order_status(c: ColumnOrName) -> Column:
    return standardize_or_keep(c, ORDER_STATUS_MAP)


def standard_delivery_status(c: ColumnOrName) -> Column:
    return standardize_or_keep(c, DELIVERY_STATUS_MAP)


def threshold_flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or unknown (tinyint)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def render_value(c: ColumnOrName, data_type: str) -> Column:
    """Render one value as report text: NULL as 'NULL', dates as yyyy-MM-dd,
    times as yyyy-MM-dd HH:mm:ss, decimals at their scale."""
    col = _col(c)
    if data_type == "timestamp_ntz" or data_type == "timestamp":
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif data_type == "date":
        text = F.date_format(col, "yyyy-MM-dd")
    elif data_type == "boolean":
        text = F.when(col, F.lit("true")).when(~col, F.lit("false"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("NULL"))
