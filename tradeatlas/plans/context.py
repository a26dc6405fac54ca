"""Shared intermediate tables of one job, each built once.

Jobs restrict the sheet tables to current sheets before unpivoting, so old
deliveries are never expanded.  The crosswalk (the only step with Python on
executors) is computed once per job and check-pointed to the shared
checkpoint folder, so every branch that reads it reuses the same result and
an executor loss does not recompute the scoring.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeatlas.functions.headers import DEFAULT_EXPORT_TYPE, DEFAULT_VALUE_TYPE
from tradeatlas.operators.catalog import SERIES_KEY, date_columns, decode_headers, dimension_options
from tradeatlas.operators.joins import bounded_broadcast
from tradeatlas.operators.matching import boundary_names, crosswalk_from
from tradeatlas.operators.observations import current_sheets, latest_by_row, unpivot_sheets
from tradeatlas.session import ensure_checkpoint_dir
from tradeatlas.sources.tables import Tables

# The boundary table is a fixed set of a few hundred features; this bounds it.
BOUNDARY_ROW_LIMIT = 100_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class PanelContext:
    """Lazily built tables for all panels of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)

    # -- inputs ---------------------------------------------------------
    @cached_property
    def boundaries(self) -> DataFrame:
        shapes = self.tables.country_shapes.select("feature_id", "admin")
        return bounded_broadcast(shapes, BOUNDARY_ROW_LIMIT)

    @cached_property
    def names(self) -> DataFrame:
        return boundary_names(self.tables.country_shapes)

    @cached_property
    def current(self) -> DataFrame:
        return current_sheets(self.tables.sheets)

    @cached_property
    def current_columns(self) -> DataFrame:
        return self.tables.sheet_columns.join(self.current.select("sheet_id"), "sheet_id",
                                              "left_semi")

    @cached_property
    def current_rows(self) -> DataFrame:
        return self.tables.sheet_rows.join(self.current.select("sheet_id"), "sheet_id",
                                           "left_semi")

    # -- sheet-derived ------------------------------------------------------
    @cached_property
    def current_decoded(self) -> DataFrame:
        """Decoded headers of current sheets, with panel_id (shadowed included)."""
        return decode_headers(self.current_columns).join(
            self.current.select("sheet_id", "panel_id"), "sheet_id")

    @cached_property
    def current_obs(self) -> DataFrame:
        return unpivot_sheets(self.current, self.current_columns, self.current_rows)

    @cached_property
    def has_date_column(self) -> DataFrame:
        """(panel_id, sheet_id, has_date) for current sheets."""
        d = date_columns(self.current_columns).select("sheet_id", F.lit(True).alias("has_date"))
        return (self.current.select("panel_id", "sheet_id").join(d, "sheet_id", "left")
                .select("panel_id", "sheet_id", F.coalesce("has_date", F.lit(False)).alias("has_date")))

    def last_rows_obs(self, n: int) -> DataFrame:
        """Observations of only the last ``n`` data lines of each current sheet.

        Lines are cut per sheet before the unpivot (a per-sheet top-n that
        Spark limits before its shuffle), so a snapshot or a trailing window
        never expands the rest of a sheet.  Observations are dense, so a
        series' last n rows are its sheet's last n lines.
        """
        newest = Window.partitionBy("sheet_id").orderBy(F.col("row_no").desc())
        rows = (self.current_rows.withColumn("_rn", F.row_number().over(newest))
                .filter(F.col("_rn") <= n).drop("_rn"))
        return unpivot_sheets(self.current, self.current_columns, rows)

    @cached_property
    def snapshot(self) -> DataFrame:
        """Each current series' value in the last row of its sheet."""
        return latest_by_row(self.last_rows_obs(1))

    @cached_property
    def options(self) -> DataFrame:
        return dimension_options(self.current_decoded, self.current, key="panel_id")

    @cached_property
    def selections(self) -> DataFrame:
        """(panel_id, export_type, value_type) pairs from each panel's options."""
        types = self.options.filter(F.col("dimension") == "export_type").select(
            "panel_id", F.col("value").alias("export_type"))
        vts = self.options.filter(F.col("dimension") == "value_type").select(
            "panel_id", F.col("value").alias("value_type"))
        return types.join(vts, "panel_id")

    def with_selections(self, selections: DataFrame) -> "PanelContext":
        """The same context, with other (panel_id, export_type, value_type) to compute maps for."""
        other = copy(self)
        other.__dict__["selections"] = selections
        return other

    # -- matching -------------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        return self.current_decoded.select("panel_id", "country").distinct()

    @cached_property
    def crosswalk(self) -> DataFrame:
        return checkpointed(crosswalk_from(self.candidates, self.names))

    @cached_property
    def map_features(self) -> DataFrame:
        """Matched features in file order, then the exporter's features if absent.

        Boundaries that carry ``panel_id`` belong to that panel alone.
        """
        cw = self.crosswalk
        place = [c for c in ("panel_id", "admin") if c in self.boundaries.columns]
        matched = (cw.join(self.boundaries, place)
                   .select("panel_id", "feature_id", "admin", "country",
                           F.lit(False).alias("appended")))
        panels = (self.exporters
                  .join(self.current.select("panel_id"), "panel_id", "left_semi"))
        has_exporter = (matched.join(panels, "panel_id")
                        .filter(F.col("admin") == F.col("exporter")).select("panel_id").distinct())
        appended = (panels.join(has_exporter, "panel_id", "left_anti")
                    .withColumnRenamed("exporter", "admin").join(self.boundaries, place)
                    .select("panel_id", "feature_id", "admin", F.lit(None).cast("string").alias("country"),
                            F.lit(True).alias("appended")))
        rows = matched.unionByName(appended)
        order = Window.partitionBy("panel_id").orderBy("appended", "feature_id")
        return rows.withColumn("map_ord", (F.row_number().over(order) - 1).cast("int"))

    @cached_property
    def exporters(self) -> DataFrame:
        return self.tables.panels.select("panel_id", "exporter")


def default_selection(df: DataFrame) -> DataFrame:
    return df.filter((F.col("export_type") == DEFAULT_EXPORT_TYPE)
                     & (F.col("value_type") == DEFAULT_VALUE_TYPE))


__all__ = ["PanelContext", "checkpointed", "default_selection", "SERIES_KEY"]
