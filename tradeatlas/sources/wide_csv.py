"""Wide CSV deliveries read into the sheet layout (header cells and data lines).

Each file is one sheet.  Files of any width and column order are read as they are (a CSV
reader would force one schema on all of them).  Quoted cells may hold commas, doubled
quotes and line breaks.

File order matters downstream (the last line is the latest), and whether a line break
ends a line depends on all quotes before it.  Both are found without one task reading a
whole file.  A file is read in splits.  Inside each split, lines are counted twice: as if
the split began outside quotes, and as if it began inside.  A small table of the splits
then tells which count holds for each, and how many lines come before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# One field after its comma: quoted (quotes inside are doubled) or plain.  Nothing is
# given back once matched, so a line of any width takes one pass.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: split outside quotes, then unquoted."""
    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), unquote)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, split, place, line): text up to each line feed, in the splits Spark reads."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def csv_records(lines: DataFrame) -> DataFrame:
    """(file, record_no, line): the CSV lines of every file, numbered from 0 in file order.

    ``lines`` has the text between line feeds, as ``text_lines`` gives it.  Line feeds
    inside quotes belong to the line.  Lines outside quotes with only white space are
    skipped.  A file that ends inside quotes gives one row with nulls.
    """
    split = Window.partitionBy("file", "split").orderBy("place")
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2
    blank = ~F.col("line").rlike(r"\S")
    before = split.rowsBetween(Window.unboundedPreceding, -1)
    rows = (lines.withColumn("odd", odd).withColumn("blank", blank)
            .withColumn("quotes", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2))
    # quotes says whether the line begins inside, were the split to begin outside.
    for state in (0, 1):
        begins = (F.col("quotes") == state) & ~F.col("blank")
        rows = rows.withColumn(f"n{state}", F.sum(begins.cast("int")).over(split))

    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (rows.groupBy("file", "split").agg(F.sum("odd").alias("odd"), F.max("n0").alias("n0"), F.max("n1").alias("n1"))
              .withColumn("state", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
              .withColumn("open", F.sum("odd").over(Window.partitionBy("file")) % 2 == 1))
    counted = F.when(F.col("state") == 0, F.col("n0")).otherwise(F.col("n1"))
    splits = splits.select("file", "split", "state", "open",
                           F.coalesce(F.sum(counted).over(earlier), F.lit(0)).alias("offset"))

    rows = rows.join(splits, ["file", "split"]).filter(~F.col("open"))
    outside = F.col("quotes") == F.col("state")
    rows = rows.filter(~(outside & F.col("blank"))).select(
        "file", (F.col("offset") + counted - 1).cast("int").alias("record_no"), "split", "place", "line",
        (outside & (F.col("odd") == 0)).alias("whole"))
    parts = F.array_sort(F.collect_list(F.struct("split", "place", "line")))
    joined = rows.filter(~F.col("whole")).groupBy("file", "record_no").agg(
        F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line"))
    records = rows.filter("whole").select("file", "record_no", "line").unionByName(joined)
    line = F.regexp_replace("line", r"\r\z", "")
    line = F.when(F.col("record_no") == 0, F.regexp_replace(line, r"^\x{FEFF}", "")).otherwise(line)
    failed = splits.filter("open").select("file", F.lit(None).cast("int").alias("record_no"),
                                          F.lit(None).cast("string").alias("line")).distinct()
    return records.withColumn("line", line).unionByName(failed)


def sheet_tables(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sheet_columns, sheet_rows) of CSV lines that carry ``sheet_id`` and ``record_no``.

    Line 0 is the header; data lines are numbered from 0 after it.
    """
    cells = records.select("sheet_id", "record_no", csv_fields(F.col("line")).alias("cells"))
    columns = (cells.filter(F.col("record_no") == 0)
               .select("sheet_id", F.posexplode("cells").alias("col_no", "header"))
               .select("sheet_id", F.col("col_no").cast("int"), "header"))
    rows = cells.filter(F.col("record_no") > 0).select(
        "sheet_id", (F.col("record_no") - 1).alias("row_no"), "cells")
    return columns, rows


def scan_wide_csv(spark: SparkSession, path: str, sheet_ids: DataFrame | None = None):
    """Read wide CSV files into (sheet_columns, sheet_rows).

    ``sheet_ids`` maps ``file_path`` to ``sheet_id``; without it the id is a
    64-bit hash of the file path.  Files that end inside quotes give no rows.
    """
    records = csv_records(text_lines(spark, path)).withColumnRenamed("file", "file_path")
    if sheet_ids is None:
        records = records.withColumn("sheet_id", F.xxhash64("file_path"))
    else:
        records = records.join(sheet_ids.select("file_path", "sheet_id"), "file_path")
    return sheet_tables(records)
