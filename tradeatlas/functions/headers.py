"""Decoding of wide-sheet headers into series keys.

A series header reads ``Exports, Autos, <type>, <country>, <measure>``.  The
match is case-sensitive and anchored at the first character; the type is one
word of Unicode letters, digits or underscores; the country is the shortest
text after which the measure follows, so it may contain commas, and anything
may follow the measure (``USD mn`` and ``USD m, YoY`` decode as ``USD m``).
The ``USD m`` reading is tried first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USD_M = "USD m"
PCT_OF_TOTAL = "% of total"
DEFAULT_EXPORT_TYPE = "Total"
DEFAULT_VALUE_TYPE = USD_M
WORLD = "World"
MEASURES = (USD_M, PCT_OF_TOTAL)

# Java regular expressions.  [^\n] mirrors a dot that stops at line breaks only.
_WORD = r"[\p{L}\p{N}_]+"
USD_PATTERN = r"^Exports, Autos, (" + _WORD + r"), ([^\n]*?), USD m"
PCT_PATTERN = r"^Exports, Autos, (" + _WORD + r"), ([^\n]*?), % of total"
DATE_HEADER_PATTERN = r"(?i)date"


def decoded_header_columns(header: Column) -> dict[str, Column]:
    """export_type, country and value_type of a header; all null when it fails."""
    is_usd = header.rlike(USD_PATTERN)
    is_pct = ~is_usd & header.rlike(PCT_PATTERN)
    export_type = (F.when(is_usd, F.regexp_extract(header, USD_PATTERN, 1))
                   .when(is_pct, F.regexp_extract(header, PCT_PATTERN, 1)))
    country = (F.when(is_usd, F.regexp_extract(header, USD_PATTERN, 2))
               .when(is_pct, F.regexp_extract(header, PCT_PATTERN, 2)))
    value_type = F.when(is_usd, F.lit(USD_M)).when(is_pct, F.lit(PCT_OF_TOTAL))
    return {"export_type": export_type, "country": country, "value_type": value_type}


def is_date_header(header: Column) -> Column:
    """True when the header names a date column ('date' in any letter case)."""
    return header.rlike(DATE_HEADER_PATTERN)
