"""Delivered data folders: raw files in a table, one row per file.

A complete folder holds a wide CSV file and a boundary shapefile set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeatlas.sources.wide_csv import csv_records

PARTS = ("csv", "shp", "dbf", "cpg")


def extension() -> F.Column:
    """The file name's extension in lower case."""
    return F.lower(F.regexp_extract("file_name", r"\.([^.]+)$", 1))


def incomplete_folders(data_files: DataFrame) -> DataFrame:
    """(folder_id, missing): folders lacking a part, and the extensions they lack."""
    missing = F.array_except(F.array(*map(F.lit, PARTS)), F.collect_set(extension()))
    return (data_files.select("folder_id", "file_name").groupBy("folder_id").agg(missing.alias("missing"))
            .filter(F.size("missing") > 0))


def delivered_csv_lines(data_files: DataFrame) -> DataFrame:
    """(folder_id, file_name, record_no, line, problem): the lines of every CSV file.

    A file that is not UTF-8 or ends inside quotes gives one row with only its
    ``problem``; the others are read all the same.
    """
    files = data_files.filter(extension() == "csv").select(
        "folder_id", "file_name", F.col("content").cast("string").alias("text"))
    readable = F.is_valid_utf8("text")
    file = F.struct("folder_id", "file_name").alias("file")
    lines = files.filter(readable).select(file, F.posexplode(F.split("text", "\n")).alias("place", "line")).select(
        "file", F.lit(0).alias("split"), "place", "line")
    read = csv_records(lines).withColumn("problem", F.when(F.col("record_no").isNull(), "ends inside quotes"))
    bad = files.filter(~readable).select(file, F.lit(None).cast("int").alias("record_no"),
                                         F.lit(None).cast("string").alias("line"), F.lit("not UTF-8").alias("problem"))
    return read.unionByName(bad).select("file.*", "record_no", "line", "problem")
