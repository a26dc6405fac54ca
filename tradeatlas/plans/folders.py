"""Jobs that start from delivered raw files: observations and maps of every data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.operators.catalog import SERIES_KEY
from tradeatlas.operators.observations import unpivot_sheets
from tradeatlas.plans.context import PanelContext, checkpointed
from tradeatlas.plans.maps import choropleth
from tradeatlas.session import fresh_path
from tradeatlas.sources.data_folders import delivered_csv_lines, incomplete_folders
from tradeatlas.sources.shapefile import delivered_boundaries
from tradeatlas.sources.wide_csv import sheet_tables

EXPORTER = "China"


def ingest_data_folders_to(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the observations of every delivered CSV file, and the files that can't be read."""
    lines = checkpointed(delivered_csv_lines(PanelContext(spark, data_dir).tables.data_files))
    paths = {name: f"{out_dir}/{name}" for name in ("observations", "unreadable_files")}
    lines.filter("problem is not null").select("folder_id", "file_name", "problem").write.parquet(
        paths["unreadable_files"])
    sheet = F.struct("folder_id", "file_name").alias("sheet_id")
    columns, rows = sheet_tables(lines.filter("problem is null").select(sheet, "record_no", "line"))
    sheets = columns.select("sheet_id", F.col("sheet_id.folder_id").alias("panel_id")).distinct()
    unpivot_sheets(sheets, columns, rows).select("sheet_id.*", *SERIES_KEY, "row_ord", "period", "value").write.parquet(
        paths["observations"])
    return paths


def ingest_data_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense long observations of every delivered raw CSV file, written and read back."""
    paths = ingest_data_folders_to(spark, data_dir, fresh_path(spark, "data_folders"))
    return spark.read.parquet(paths["observations"])


class FolderContext(PanelContext):
    """A panel context in which every complete data folder is a panel.

    Its only sheet is the folder's CSV file, and its boundaries are the folder's own.
    """

    def __init__(self, spark: SparkSession, data_dir: str, exporter: str = EXPORTER):
        super().__init__(spark, data_dir)
        self.exporter = exporter

    @cached_property
    def incomplete(self) -> DataFrame:
        return incomplete_folders(self.tables.data_files)

    @cached_property
    def files(self) -> DataFrame:
        return self.tables.data_files.join(self.incomplete, "folder_id", "left_anti")

    @cached_property
    def sheet(self) -> tuple[DataFrame, DataFrame]:
        lines = checkpointed(delivered_csv_lines(self.files))
        return sheet_tables(lines.filter("problem is null").select(
            F.col("folder_id").alias("sheet_id"), "record_no", "line"))

    @cached_property
    def current_columns(self) -> DataFrame:
        return self.sheet[0]

    @cached_property
    def current_rows(self) -> DataFrame:
        return self.sheet[1]

    @cached_property
    def current(self) -> DataFrame:
        return self.current_columns.select("sheet_id", F.col("sheet_id").alias("panel_id")).distinct()

    @cached_property
    def exporters(self) -> DataFrame:
        return self.current.select("panel_id", F.lit(self.exporter).alias("exporter"))

    @cached_property
    def features(self) -> DataFrame:
        """The folders' boundary features with their geometry."""
        return checkpointed(delivered_boundaries(self.files).select(
            F.col("folder_id").alias("panel_id"), F.col("record_no").alias("feature_id"), "admin", "geometry"))

    @cached_property
    def boundaries(self) -> DataFrame:
        return self.features.select("panel_id", "feature_id", "admin")

    @cached_property
    def names(self) -> DataFrame:
        return self.features.select("admin").filter("admin is not null").distinct()


def polygons(geometry: F.Column) -> F.Column:
    """A list of polygons, each a list of rings, from GeoJSON text."""
    rings = "array<array<array<double>>>"
    one = F.from_json(geometry, f"coordinates {rings}")["coordinates"]
    many = F.from_json(geometry, f"coordinates array<{rings}>")["coordinates"]
    return F.when(F.get_json_object(geometry, "$.type") == "Polygon", F.array(one)).otherwise(many)


def map_from_data_folder_to(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the map (Total, USD m) of every complete folder, and the incomplete folders."""
    ctx = FolderContext(spark, data_dir)
    paths = {name: f"{out_dir}/{name}" for name in ("maps", "incomplete_folders")}
    ctx.incomplete.write.parquet(paths["incomplete_folders"])
    rows = choropleth(ctx).select("panel_id", "feature_id", "map_ord", "admin", "exports", "note", "custom_color")
    shapes = ctx.features.select("panel_id", "feature_id", polygons(F.col("geometry")).alias("polygons"))
    rows.join(shapes, ["panel_id", "feature_id"]).withColumnRenamed("panel_id", "folder_id").drop(
        "feature_id").write.parquet(paths["maps"])
    return paths


def map_from_data_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coloured map of every delivered folder, from its CSV file and its shapefile."""
    paths = map_from_data_folder_to(spark, data_dir, fresh_path(spark, "folder_maps"))
    return spark.read.parquet(paths["maps"])
