"""Dense long observations from wide sheets, and the current delivery per panel.

A wide sheet has one column per series and one line per period.  Unpivoting
is a join of the sheet's data lines with its series catalog on ``sheet_id``:
every (line, kept series) pair becomes one row, even when the cell is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeatlas.functions.parsing import parse_number, parse_period
from tradeatlas.operators.catalog import SERIES_KEY, date_columns, series_catalog
from tradeatlas.session import default_parallelism

OBS_COLUMNS = ["sheet_id", "panel_id", "country", "export_type", "value_type",
               "row_ord", "period", "value"]


def dated_rows(sheet_rows: DataFrame, sheet_columns: DataFrame) -> DataFrame:
    """Sheet lines with their parsed period (null without a date column or when unreadable).

    Adds ``date_col_no``, ``date_header`` and ``raw_date`` (the cell as given).
    """
    dates = date_columns(sheet_columns)
    rows = sheet_rows.join(dates, "sheet_id", "left")
    raw = F.try_element_at(F.col("cells"), F.col("date_col_no") + 1)
    return (rows.withColumn("raw_date", raw)
            .withColumn("period", parse_period(F.col("raw_date"))))


def unpivot_sheets(sheets: DataFrame, sheet_columns: DataFrame, sheet_rows: DataFrame,
                   catalog: DataFrame | None = None) -> DataFrame:
    """One row per sheet, kept series and data line, in the observations layout.

    A few bytes of lines and headers become very many rows, so both sides are dealt over a
    fixed number of tasks, which Spark does not merge by the little that they read.
    """
    catalog = series_catalog(sheet_columns) if catalog is None else catalog
    series = catalog.join(sheets.select("sheet_id", "panel_id"), "sheet_id")
    lines = dated_rows(sheet_rows, sheet_columns).select("sheet_id", "row_no", "period", "cells")
    cell = F.try_element_at(F.col("cells"), F.col("col_no") + 1)
    n_tasks = default_parallelism(sheet_rows.sparkSession)
    return (lines.repartition(n_tasks, "sheet_id").join(series.repartition(n_tasks, "sheet_id"), "sheet_id")
            .select("sheet_id", "panel_id", *SERIES_KEY,
                    F.col("row_no").alias("row_ord"), "period",
                    parse_number(cell).alias("value")))


def current_sheets(sheets: DataFrame) -> DataFrame:
    """The current delivery of each panel: greatest received_at, then sheet_id.

    Returns (panel_id, sheet_id, received_at, n_sheets).
    """
    agg = (sheets.groupBy("panel_id")
           .agg(F.max(F.struct("received_at", "sheet_id")).alias("cur"),
                F.count(F.lit(1)).alias("n_sheets")))
    return agg.select("panel_id", F.col("cur.sheet_id").alias("sheet_id"),
                      F.col("cur.received_at").alias("received_at"), "n_sheets")


def current_only(df: DataFrame, sheets: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` that belong to their panel's current sheet."""
    return df.join(current_sheets(sheets).select("sheet_id"), "sheet_id", "left_semi")


def latest_by_row(obs: DataFrame, key=("panel_id", *SERIES_KEY)) -> DataFrame:
    """Per series, the row with the greatest row_ord (its value may be null)."""
    return obs.groupBy(*key).agg(F.max("row_ord").alias("row_ord"),
                                 F.max_by("period", "row_ord").alias("period"),
                                 F.max_by("value", "row_ord").alias("value"))


def trailing_rows(obs: DataFrame, n: int = 24, key=("panel_id", *SERIES_KEY)) -> DataFrame:
    """The last ``n`` rows of each series, oldest first, numbered from 0 as ``index``.

    Uses a per-series top-n over a window partitioned by the series key, which
    Spark plans as a group limit before the shuffle.
    """
    newest_first = Window.partitionBy(*key).orderBy(F.col("row_ord").desc())
    tail = obs.withColumn("_rn", F.row_number().over(newest_first)).filter(F.col("_rn") <= n)
    oldest_first = Window.partitionBy(*key).orderBy("row_ord")
    return (tail.withColumn("index", (F.row_number().over(oldest_first) - 1).cast("int"))
            .drop("_rn"))


def month_of(period: F.Column) -> F.Column:
    return F.trunc(F.to_date(period), "month")


def monthly_values(obs: DataFrame, key=("country", "export_type", "value_type")) -> DataFrame:
    """Per sheet, series and month, the value of the greatest row_ord in that month."""
    dated = obs.filter(F.col("period").isNotNull()).withColumn("month", month_of(F.col("period")))
    return dated.groupBy("sheet_id", *key, "month").agg(
        F.max_by("value", "row_ord").alias("value"))


def prior_running_max(rows: DataFrame, key: str, order: str, value: str,
                      bucket_rows: int = 4096) -> DataFrame:
    """Adds ``prior_max``: the greatest ``value`` of the rows before each row of its key.

    A two-level prefix scan, so one very long key is not scanned by one task:
    rows are cut into buckets of ``bucket_rows`` consecutive positions; bucket
    maxima are a partial aggregate; the maximum over earlier buckets is a
    window over that small table; and the running maximum inside a bucket is
    a window over at most ``bucket_rows`` rows.
    """
    rows = rows.withColumn("_b", F.floor(F.col(order) / bucket_rows))
    buckets = rows.groupBy(key, "_b").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = buckets.select(key, "_b", F.max("_bmax").over(earlier).alias("_prefix"))
    inside = (Window.partitionBy(key, "_b").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_in", F.max(value).over(inside)).join(prefix, [key, "_b"])
    return rows.withColumn("prior_max", F.greatest("_in", "_prefix")).drop("_b", "_in", "_prefix")


def previous_in_order(df: DataFrame, key: str, order: list[str], value: str,
                      n_ranges: int | None = None) -> DataFrame:
    """Adds ``previous``: ``value`` of the row just before each row of its key in ``order``.

    A plain lag over a window partitioned by ``key`` orders a hot key in one
    task.  Here rows are range partitioned on (key, order...), which splits a
    large key over several ranges; the lag is taken inside each (key, range);
    and the first row of a range takes the last row of the key's previous
    range, found in a small table of range tails.
    """
    spark = df.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id())
    inside = Window.partitionBy(key, "_part").orderBy(*order)
    ranged = ranged.withColumn("_prev", F.lag(value).over(inside))
    tails = (ranged.groupBy(key, "_part")
             .agg(F.max_by(F.col(value), F.struct(*order)).alias("_tail")))
    before = Window.partitionBy(key).orderBy("_part")
    tails = tails.select(key, "_part", F.lag("_tail").over(before).alias("_tail_before"))
    return (ranged.join(tails, [key, "_part"])
            .withColumn("previous", F.coalesce("_prev", "_tail_before"))
            .drop("_part", "_prev", "_tail_before"))


def carried_forward(rows: DataFrame, keys: list[str], time: str, order: list[str], value: str) -> DataFrame:
    """Fills nulls of ``value`` with the last one before in its ``keys``, by ``time``, then ``order``.

    An as-of join is this over the union of both sides.  Rows are first compared within
    a day, so a key with many rows is spread over its days; a table with one row per key
    and day then carries the last value on to later days.
    """
    rows = rows.withColumn("_day", F.to_date(time))
    so_far = (Window.partitionBy(*keys, "_day").orderBy(time, *order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.when(F.col(value).isNotNull(), F.struct(time, *order, F.col(value).alias("_value")))
    days = rows.groupBy(*keys, "_day").agg(F.max(known)["_value"].alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    return (rows.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).join(days, [*keys, "_day"])
            .withColumn(value, F.coalesce(value, "_before")).drop("_day", "_before"))
