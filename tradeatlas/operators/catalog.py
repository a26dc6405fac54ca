"""Series catalog: which header of which sheet holds which series.

A sheet's series key is (country, export_type, value_type).  When several
headers of one sheet decode to the same key, the rightmost one wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeatlas.functions.headers import (DEFAULT_EXPORT_TYPE, DEFAULT_VALUE_TYPE,
                                          decoded_header_columns, is_date_header)

SERIES_KEY = ["country", "export_type", "value_type"]


def decode_headers(sheet_columns: DataFrame) -> DataFrame:
    """Every header that decodes, with its series key (shadowed ones included)."""
    cols = decoded_header_columns(F.col("header"))
    return (sheet_columns
            .select("sheet_id", "col_no", "header",
                    *[expr.alias(name) for name, expr in cols.items()])
            .filter(F.col("value_type").isNotNull())
            .select("sheet_id", "col_no", "header", *SERIES_KEY))


def series_catalog(sheet_columns: DataFrame) -> DataFrame:
    """One row per kept header: the greatest col_no per sheet and series key."""
    winners = (decode_headers(sheet_columns)
               .groupBy("sheet_id", *SERIES_KEY)
               .agg(F.max(F.struct("col_no", "header")).alias("w")))
    return winners.select("sheet_id", F.col("w.col_no").alias("col_no"),
                          F.col("w.header").alias("header"), *SERIES_KEY)


def shadowed_headers(sheet_columns: DataFrame) -> DataFrame:
    """Decoded headers that lose to a later header with the same key in the same sheet."""
    key = Window.partitionBy("sheet_id", *SERIES_KEY)
    decoded = decode_headers(sheet_columns).withColumn(
        "w", F.max(F.struct("col_no", "header")).over(key))
    return (decoded.filter(F.col("col_no") < F.col("w.col_no"))
            .select("sheet_id", "col_no", "header", *SERIES_KEY,
                    F.col("w.col_no").alias("winner_col_no"),
                    F.col("w.header").alias("winner_header")))


def date_columns(sheet_columns: DataFrame) -> DataFrame:
    """The date column of each sheet that has one: the lowest col_no naming 'date'."""
    first = (sheet_columns.filter(is_date_header(F.col("header")))
             .groupBy("sheet_id")
             .agg(F.min(F.struct("col_no", "header")).alias("d")))
    return first.select("sheet_id", F.col("d.col_no").alias("date_col_no"),
                        F.col("d.header").alias("date_header"))


def ignored_headers(sheet_columns: DataFrame) -> DataFrame:
    """Headers that decode to no series and are not the sheet's date column."""
    cols = decoded_header_columns(F.col("header"))
    undecoded = sheet_columns.filter(cols["value_type"].isNull())
    dates = date_columns(sheet_columns)
    return (undecoded.join(dates, "sheet_id", "left")
            .filter(F.col("date_col_no").isNull() | (F.col("col_no") != F.col("date_col_no")))
            .select("sheet_id", "col_no", "header"))


def dimension_options(decoded: DataFrame, owners: DataFrame, key: str = "sheet_id",
                      default_type: str = DEFAULT_EXPORT_TYPE,
                      default_value_type: str = DEFAULT_VALUE_TYPE) -> DataFrame:
    """Selector options of every ``key`` in ``owners``, from decoded headers (shadowed ones too).

    country: distinct countries by first col_no.  export_type and value_type:
    distinct values sorted by code point, the default put first only if absent; a sheet
    without series headers has just the defaults.
    Returns (key, dimension, position, value).
    """
    countries = (decoded.groupBy(key, "country").agg(F.min("col_no").alias("ord"))
                 .select(key, F.lit("country").alias("dimension"),
                         F.col("country").alias("value"), F.lit(1).alias("pri"),
                         F.lpad(F.col("ord").cast("string"), 12, "0").alias("sort_key")))
    parts = [countries]
    for dim, default in (("export_type", default_type), ("value_type", default_value_type)):
        present = decoded.select(key, F.col(dim).alias("value")).distinct()
        keys = owners.select(key).distinct()
        missing_default = keys.withColumn("value", F.lit(default)).join(
            present, [key, "value"], "left_anti")
        parts.append(present.select(key, F.lit(dim).alias("dimension"), "value",
                                    F.lit(1).alias("pri"), F.col("value").alias("sort_key")))
        parts.append(missing_default.select(key, F.lit(dim).alias("dimension"), "value",
                                            F.lit(0).alias("pri"), F.col("value").alias("sort_key")))
    options = parts[0]
    for p in parts[1:]:
        options = options.unionByName(p)
    order = Window.partitionBy(key, "dimension").orderBy("pri", "sort_key")
    return options.select(key, "dimension", (F.row_number().over(order) - 1).alias("position"),
                          "value")
