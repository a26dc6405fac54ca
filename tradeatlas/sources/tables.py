"""Declared schemas and readers for the input tables.

Every table is read with its declared schema, so a provider file with a
changed layout fails loudly instead of being silently reinterpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "country_shapes": T.StructType([
        T.StructField("feature_id", T.LongType()),
        T.StructField("admin", T.StringType()),
        T.StructField("iso_a3", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]),
    "panels": T.StructType([
        T.StructField("panel_id", T.LongType()),
        T.StructField("exporter", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("unit_label", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "sheets": T.StructType([
        T.StructField("sheet_id", T.LongType()),
        T.StructField("panel_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "sheet_columns": T.StructType([
        T.StructField("sheet_id", T.LongType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("header", T.StringType()),
    ]),
    "sheet_rows": T.StructType([
        T.StructField("sheet_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]),
    "export_records": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("panel_id", T.LongType()),
        T.StructField("exporter", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("export_type", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "view_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("panel_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("export_type", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("admin", T.StringType()),
    ]),
    "data_files": T.StructType([
        T.StructField("folder_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
