"""Date and time expressions.

Raw extracts carry dates and times as text in a handful of shapes. Parsing
is strict: a regular expression fixes the shape, the value is rewritten to
ISO form and ``try_cast`` then rejects impossible dates and times
(2024-02-30, 24:00, minute 61) by returning NULL. Nothing leaves the JVM.

Accepted date shapes: ``yyyy-MM-dd``, ``yyyyMMdd``, ``MM/dd/yyyy``.
Accepted time shapes: one of those dates, optionally followed by a space
(or ``T`` after ``yyyy-MM-dd``) and ``HH:mm`` or ``HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import ColumnOrName, _col

# Shapes of date text, as (name, pattern of the date part).
ISO_DATE = r"(\d{4})-(\d{2})-(\d{2})"
COMPACT_DATE = r"(\d{4})(\d{2})(\d{2})"
US_DATE = r"(\d{2})/(\d{2})/(\d{4})"
CLOCK = r"(\d{2}):(\d{2})(?::(\d{2}))?"

_ISO_TIME_RE = rf"^{ISO_DATE}(?:[ T]{CLOCK})?\z"
_COMPACT_TIME_RE = rf"^{COMPACT_DATE}(?: {CLOCK})?\z"
_US_TIME_RE = rf"^{US_DATE}(?: {CLOCK})?\z"
_ISO_DATE_RE = rf"^{ISO_DATE}\z"
_COMPACT_DATE_RE = rf"^{COMPACT_DATE}\z"
_US_DATE_RE = rf"^{US_DATE}\z"

# Names of the accepted shapes, used by the text profile.
TIME_SHAPES = ("yyyy-MM-dd", "yyyy-MM-ddT", "yyyyMMdd", "MM/dd/yyyy")


def parse_timestamp(c: ColumnOrName) -> Column:
    """Strictly parse time text (trimmed) to ``timestamp_ntz``; NULL when it
    does not have an accepted shape or names no real date and time.

    One shape test picks the rewrite; one ``regexp_replace`` turns the date
    part into ISO order; ``try_cast`` validates the calendar and the clock."""
    t = F.trim(_col(c))
    iso = (
        F.when(t.rlike(_ISO_TIME_RE), F.regexp_replace(t, "T", " "))
        .when(t.rlike(_COMPACT_TIME_RE), F.regexp_replace(t, r"^(\d{4})(\d{2})(\d{2})", "$1-$2-$3"))
        .when(t.rlike(_US_TIME_RE), F.regexp_replace(t, r"^(\d{2})/(\d{2})/(\d{4})", "$3-$1-$2"))
    )
    return iso.try_cast("timestamp_ntz")


def parse_date(c: ColumnOrName) -> Column:
    """Strictly parse date text (trimmed) to ``date``; NULL otherwise."""
    t = F.trim(_col(c))
    iso = (
        F.when(t.rlike(_ISO_DATE_RE), t)
        .when(t.rlike(_COMPACT_DATE_RE), F.regexp_replace(t, r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3"))
        .when(t.rlike(_US_DATE_RE), F.regexp_replace(t, r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$1-$2"))
    )
    return iso.try_cast("date")


def time_shape(c: ColumnOrName, with_clock: bool = True) -> Column:
    """Name of the accepted shape the text has (see ``TIME_SHAPES``), or NULL."""
    t = F.trim(_col(c))
    if with_clock:
        return (
            F.when(t.rlike(rf"^{ISO_DATE}T{CLOCK}$"), F.lit("yyyy-MM-ddT"))
            .when(t.rlike(_ISO_TIME_RE), F.lit("yyyy-MM-dd"))
            .when(t.rlike(_COMPACT_TIME_RE), F.lit("yyyyMMdd"))
            .when(t.rlike(_US_TIME_RE), F.lit("MM/dd/yyyy"))
        )
    return (
        F.when(t.rlike(_ISO_DATE_RE), F.lit("yyyy-MM-dd"))
        .when(t.rlike(_COMPACT_DATE_RE), F.lit("yyyyMMdd"))
        .when(t.rlike(_US_DATE_RE), F.lit("MM/dd/yyyy"))
    )


def date_of(ts: ColumnOrName) -> Column:
    """Drop the time of day."""
    return _col(ts).cast("date")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Midnights crossed from ``start`` to ``end``; negative when reversed."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def tenure_years(hire: ColumnOrName, as_of: ColumnOrName) -> Column:
    """New Years crossed between hire and ``as_of`` (not completed years)."""
    return F.year(_col(as_of)) - F.year(_col(hire))


def date_key(d: ColumnOrName) -> Column:
    """``yyyyMMdd`` of a date as an int."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def us_week(d: ColumnOrName) -> Column:
    """Week of year where week 1 holds 1 January and weeks start on Sunday (1..54)."""
    d = _col(d)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def is_weekend(d: ColumnOrName) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def calendar_columns(d: ColumnOrName) -> list[Column]:
    """The date dimension's attribute columns of a date, in table order."""
    d = _col(d)
    return [
        date_key(d).alias("Date_Key"),
        d.alias("Full_Date"),
        F.dayofweek(d).cast("tinyint").alias("Day_Number_Of_Week"),
        F.date_format(d, "EEEE").alias("Day_Name"),
        F.dayofmonth(d).cast("tinyint").alias("Day_Number_Of_Month"),
        F.dayofyear(d).cast("smallint").alias("Day_Number_Of_Year"),
        us_week(d).cast("tinyint").alias("Week_Number_Of_Year"),
        F.month(d).cast("tinyint").alias("Month_Number"),
        F.date_format(d, "MMMM").alias("Month_Name"),
        F.quarter(d).cast("tinyint").alias("Quarter_Number"),
        F.year(d).cast("smallint").alias("Year_Number"),
        is_weekend(d).alias("Is_Weekend"),
    ]
