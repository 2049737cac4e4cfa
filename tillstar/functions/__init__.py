"""Column expressions: text cleaning, strict date parsing, calendar parts and
exact line amounts. All of them are built-in Spark expressions."""

from tillstar.functions.dates import (
    calendar_columns,
    date_key,
    date_of,
    days_between,
    is_weekend,
    parse_date,
    parse_timestamp,
    tenure_years,
    time_shape,
    us_week,
)
from tillstar.functions.money import line_amounts, money_sum
from tillstar.functions.text import (
    full_name,
    id_match_key,
    receipt_key,
    render_value,
    standard_delivery_status,
    standard_gender,
    standard_loyalty,
    standard_order_status,
    standardize_or_keep,
    standardize_with_default,
    threshold_flag,
    trim_spaces,
)

__all__ = [
    "calendar_columns", "date_key", "date_of", "days_between", "is_weekend",
    "parse_date", "parse_timestamp", "tenure_years", "time_shape", "us_week",
    "line_amounts", "money_sum", "full_name", "id_match_key", "receipt_key",
    "render_value", "standard_delivery_status", "standard_gender", "standard_loyalty",
    "standard_order_status", "standardize_or_keep", "standardize_with_default",
    "threshold_flag", "trim_spaces",
]
