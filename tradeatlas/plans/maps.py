"""Map tables: latest values, log scale, notes and colour classes per boundary.

A map table has one row per map feature of a panel (matched boundaries in
file order, then the exporter's own features when it did not match).  Jobs
here answer one selection (export type and measure) or every selection of
every panel in the same plan: the selection is just more grouping keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeatlas.functions.headers import DEFAULT_EXPORT_TYPE, DEFAULT_VALUE_TYPE
from tradeatlas.functions.scales import (MISSING_COLOR, is_finite, log_scale_positive,
                                         log_scale_raw, minmax_bin, ramp_color)
from tradeatlas.operators import feed as fd
from tradeatlas.plans.context import PanelContext, checkpointed

SELECTION = ["export_type", "value_type"]
TOP_K = 15


def _selection_frame(ctx: PanelContext, export_type: str | None, value_type: str | None):
    """(panel_id, export_type, value_type): one fixed pair, or every option pair."""
    if export_type is None:
        return ctx.selections
    return ctx.current.select("panel_id", F.lit(export_type).alias("export_type"),
                              F.lit(value_type).alias("value_type"))


def map_values(ctx: PanelContext, selections: DataFrame) -> DataFrame:
    """Map rows with the latest raw value for each selection.

    exports is the value of (crosswalk country, type, measure) in the last row
    of the current sheet; null for absent series, empty cells and appended rows.
    """
    snap = ctx.snapshot.select("panel_id", "country", *SELECTION, F.col("value").alias("exports"))
    rows = ctx.map_features.join(selections, "panel_id")
    return (rows.join(snap, ["panel_id", "country", *SELECTION], "left")
            .join(ctx.exporters, "panel_id", "left"))


def map_notes() -> F.Column:
    """Why a map row has no value; empty when it has one."""
    return (F.when(F.col("admin") == F.col("exporter"), F.lit("Exporter (no data)"))
            .when(F.col("exports").isNull(), F.lit("No Data"))
            .otherwise(F.lit("")))


def choropleth(ctx: PanelContext, export_type: str | None = DEFAULT_EXPORT_TYPE,
               value_type: str | None = DEFAULT_VALUE_TYPE) -> DataFrame:
    """Map table for one selection, or for every option pair when export_type is None."""
    sel = _selection_frame(ctx, export_type, value_type)
    rows = map_values(ctx, sel).withColumn(
        "exports_log", log_scale_positive(F.col("exports"), F.col("value_type")))
    group = Window.partitionBy("panel_id", *SELECTION)
    rows = (rows.withColumn("lo", F.min("exports_log").over(group))
            .withColumn("hi", F.max("exports_log").over(group)))
    rows = (rows.withColumn("note", map_notes())
            .withColumn("color_bin", minmax_bin(F.col("exports_log"), F.col("lo"), F.col("hi")))
            .withColumn("custom_color", ramp_color(F.col("color_bin"))))
    return rows


MAP_COLUMNS = ["panel_id", "map_ord", "feature_id", "admin", "exports", "exports_log", "note",
               "color_bin", "custom_color"]


def choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel's map for Total in USD m."""
    return choropleth(PanelContext(spark, data_dir)).select(*MAP_COLUMNS)


def choropleth_all_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tables for every panel and every export type and measure option, in one job."""
    return choropleth(PanelContext(spark, data_dir), None, None).select(*MAP_COLUMNS, *SELECTION)


def legend_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legend ends (log-scaled units) per panel and option pair."""
    rows = choropleth(PanelContext(spark, data_dir), None, None)
    return rows.groupBy("panel_id", *SELECTION).agg(F.min("exports_log").alias("lo"),
                                                    F.max("exports_log").alias("hi"))


def top_k(ctx: PanelContext, export_type: str | None = DEFAULT_EXPORT_TYPE,
          value_type: str | None = DEFAULT_VALUE_TYPE, k: int = TOP_K) -> DataFrame:
    """Rank the k largest raw values per panel and selection; colour winners over their own range.

    Ties break by admin, then feature_id.  Winners get bins from the minimum and
    maximum finite scaled value among winners (-infinity gives bin 0); all
    other rows are grey with no rank.
    """
    sel = _selection_frame(ctx, export_type, value_type)
    rows = map_values(ctx, sel).withColumn(
        "exports_log", log_scale_raw(F.col("exports"), F.col("value_type")))
    rows = rows.withColumn("is_cand", F.col("exports_log").isNotNull())
    # Candidates come first, so their ranks need no partition of their own and the
    # colour range below reuses this shuffle.
    order = (Window.partitionBy("panel_id", *SELECTION)
             .orderBy(F.desc("is_cand"), F.desc("exports"), "admin", "feature_id"))
    rows = rows.withColumn("rank", F.when(F.col("is_cand"), F.row_number().over(order)))
    rows = rows.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")).cast("int"))
    winner_log = F.when(F.col("rank").isNotNull() & is_finite(F.col("exports_log")),
                        F.col("exports_log"))
    group = Window.partitionBy("panel_id", *SELECTION)
    rows = (rows.withColumn("lo", F.min(winner_log).over(group))
            .withColumn("hi", F.max(winner_log).over(group)))
    color_bin = F.when(F.col("rank").isNotNull(),
                       minmax_bin(F.col("exports_log"), F.col("lo"), F.col("hi")))
    rows = rows.withColumn("color_bin", color_bin)
    return rows.withColumn("custom_color", ramp_color(F.col("color_bin")))


TOP_K_COLUMNS = ["panel_id", "feature_id", "admin", "exports", "exports_log", "rank",
                 "color_bin", "custom_color"]


def top_k_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel, the 15 largest destinations for Total in USD m, highlighted."""
    return top_k(PanelContext(spark, data_dir)).select(*TOP_K_COLUMNS)


def top_k_all_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-15 ranking and highlight for every panel and option pair, in one job."""
    cols = ["panel_id", *SELECTION] + TOP_K_COLUMNS[1:]
    return top_k(PanelContext(spark, data_dir), None, None).select(*cols)


def recolor(highlighted: DataFrame, by=("panel_id",)) -> DataFrame:
    """Recolour every row from its existing scaled value over the finite range of ``by``."""
    group = Window.partitionBy(*by)
    finite = F.when(is_finite(F.col("exports_log")), F.col("exports_log"))
    rows = (highlighted.withColumn("lo", F.min(finite).over(group))
            .withColumn("hi", F.max(finite).over(group)))
    rows = rows.withColumn("color_bin", minmax_bin(F.col("exports_log"), F.col("lo"), F.col("hi")))
    return rows.withColumn("custom_color", ramp_color(F.col("color_bin"))).drop("rank", "lo", "hi")


def reset_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reset button: recolour the highlighted map from its own scaled values."""
    highlighted = top_k(PanelContext(spark, data_dir)).select(*TOP_K_COLUMNS)
    return recolor(highlighted).select("panel_id", "feature_id", "admin", "exports",
                                       "exports_log", "color_bin", "custom_color")


def highlight_members(map_rows: DataFrame, members: DataFrame | list[str]) -> DataFrame:
    """Grey every row whose admin is outside ``members``; keep all rows and member colours."""
    if isinstance(members, list):
        spark = map_rows.sparkSession
        members = spark.createDataFrame([(m,) for m in members], "admin string")
    flagged = members.select("admin").distinct().withColumn("is_member", F.lit(True))
    out = map_rows.join(flagged, "admin", "left").withColumn(
        "is_member", F.coalesce(F.col("is_member"), F.lit(False)))
    return out.withColumn("custom_color", F.when(F.col("is_member"), F.col("custom_color"))
                          .otherwise(F.lit(MISSING_COLOR)))


def highlight_top_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map for Total in USD m with only the names of the panels' top-15 winners in colour."""
    ctx = PanelContext(spark, data_dir)
    maps = choropleth(ctx).select(*MAP_COLUMNS)
    winners = top_k(ctx).filter(F.col("rank").isNotNull()).select("admin")
    return highlight_members(maps, winners).select("panel_id", "feature_id", "admin",
                                                   "is_member", "custom_color")


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boundary features each panel's map shows, in map order."""
    return PanelContext(spark, data_dir).map_features.select(
        "panel_id", "map_ord", "feature_id", "admin", "country", "appended")


def exporter_self_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel: did the exporter match a series, was it appended, does it have a feature."""
    ctx = PanelContext(spark, data_dir)
    panels = ctx.exporters.join(ctx.current.select("panel_id"), "panel_id", "left_semi")
    cw = ctx.crosswalk.select("panel_id", F.col("admin").alias("exporter"),
                              F.col("country").alias("matched_country"))
    appended = (ctx.map_features.filter("appended").select("panel_id").distinct()
                .withColumn("appended", F.lit(True)))
    features = ctx.names.select(F.col("admin").alias("exporter")).withColumn("has_feature", F.lit(True))
    return (panels.join(cw, ["panel_id", "exporter"], "left")
            .join(appended, "panel_id", "left")
            .join(features, "exporter", "left")
            .select("panel_id", "exporter", "matched_country",
                    F.coalesce("appended", F.lit(False)).alias("appended"),
                    F.coalesce("has_feature", F.lit(False)).alias("has_feature")))


class FeedPanelContext(PanelContext):
    """A panel context whose candidates and latest values come from the long feed.

    Candidates are each panel's distinct feed countries (every type and
    measure); the latest month is the panel's greatest period over all its
    feed rows, chosen by date rather than by file position.
    """

    @cached_property
    def feed(self) -> DataFrame:
        records = self.tables.export_records
        return checkpointed(fd.latest_revisions(fd.valid_messages(records)))

    @cached_property
    def current(self) -> DataFrame:
        return self.feed.select("panel_id").distinct()

    @cached_property
    def candidates(self) -> DataFrame:
        return self.feed.select("panel_id", "country").distinct()

    @cached_property
    def snapshot(self) -> DataFrame:
        last = self.feed.groupBy("panel_id").agg(F.max("period").alias("period"))
        return self.feed.join(last, ["panel_id", "period"]).select(
            "panel_id", "country", *SELECTION, "value")


def feed_choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel's map (Total, USD m) built from the long feed, latest month by date."""
    return choropleth(FeedPanelContext(spark, data_dir)).select(*MAP_COLUMNS)
