"""Parsing of raw sheet cells into periods and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"
# A finite decimal number: sign, digits, optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The accepted period layouts, tried in this order: regex guard, then format.
PERIOD_FORMATS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}$", "yyyy-MM"),
)


def trimmed(cell: Column) -> Column:
    return F.regexp_replace(cell, _EDGE_SPACE, "")


def parse_number(cell: Column) -> Column:
    """Finite double from decimal text; empty, NA, NaN, junk or overflow give null."""
    text = trimmed(cell)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_period(cell: Column, formats=PERIOD_FORMATS) -> Column:
    """timestamp_ntz from one of the accepted layouts; anything else gives null.

    The wall time is read directly as timestamp_ntz, so the session time zone
    (and its daylight-saving gaps) cannot shift it; the lenient parse only
    decides whether the text is a real date (2020-02-30 is not).
    """
    text = trimmed(cell)
    expr = None
    for pattern, fmt in formats:
        valid = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
        parsed = F.when(valid, F.to_timestamp_ntz(text, F.lit(fmt)))
        expr = (F.when(text.rlike(pattern), parsed) if expr is None
                else expr.when(text.rlike(pattern), parsed))
    return expr


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)
