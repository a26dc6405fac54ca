"""The files behind dashboard requests: the map on screen and the downloaded CSV.

Requests that showed or fetched the same thing share one file, computed and written
once; an index tells which file each request had.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.functions.headers import DEFAULT_EXPORT_TYPE, DEFAULT_VALUE_TYPE
from tradeatlas.functions.labels import csv_line
from tradeatlas.operators.observations import carried_forward
from tradeatlas.plans.context import PanelContext, checkpointed
from tradeatlas.plans.exports import HISTORY_HEADER, RANKING_HEADER
from tradeatlas.plans.maps import choropleth, map_notes, recolor, top_k
from tradeatlas.plans.requests import (SELECTION, SheetContext, answer_history_requests, answer_ranking_requests,
                                       request_sheets)
from tradeatlas.session import fresh_path
from tradeatlas.sinks.csv import number_text, write_csv_files
from tradeatlas.sinks.geojson import map_features_json, write_collections
from tradeatlas.sources.tables import Tables

MAP_ACTIONS = ("open", "type", "measure", "top15", "reset")
DOWNLOAD_ACTIONS = ("download_history", "download_ranking")
# How a map is coloured: by its own values, winners only, or again after winners were shown.
PLAIN, WINNERS, RECOLORED = "map", "top15", "reset"
MAP_ROW = ["map_ord", "feature_id", "admin", "exports", "exports_log", "note", "custom_color"]


def _named(*columns: str) -> F.Column:
    """A short name for the thing that these columns describe."""
    return F.md5(F.to_json(F.struct(*columns)))


def shown_maps(requests: DataFrame) -> DataFrame:
    """(request_id, map_id, sheet_id, colors, export_type, value_type): what each request showed.

    ``requests`` carry ``sheet_id``.  Opening a page shows the default selection.  A reset
    shows the map before it in its session and panel again, with that map's sheet; with
    none before it, it opens the page.  Missing selections are empty texts, which match
    no series.
    """
    opened = F.struct("sheet_id", F.lit(PLAIN).alias("colors"), F.lit(DEFAULT_EXPORT_TYPE).alias("export_type"),
                      F.lit(DEFAULT_VALUE_TYPE).alias("value_type"))
    chosen = F.struct("sheet_id", F.when(F.col("action") == "top15", WINNERS).otherwise(PLAIN).alias("colors"),
                      *[F.coalesce(c, F.lit("")).alias(c) for c in SELECTION])
    seen = F.when(F.col("action") == "open", opened).when(F.col("action") != "reset", chosen)
    rows = requests.filter(F.col("action").isin(*MAP_ACTIONS)).withColumns({"opened": opened, "seen": seen})
    rows = carried_forward(rows, ["session_id", "panel_id"], "requested_at", ["request_id"], "seen")
    again = (F.col("action") == "reset") & (F.col("seen.colors") == WINNERS)
    shown = rows.withColumn("again", again).select(
        "request_id", "again", F.coalesce("seen", "opened").alias("map")).select("request_id", "again", "map.*")
    shown = shown.withColumn("colors", F.when(F.col("again"), RECOLORED).otherwise(F.col("colors"))).drop("again")
    return shown.filter("sheet_id is not null").withColumn("map_id", _named("sheet_id", "colors", *SELECTION))


class DeliveryContext(PanelContext):
    """A panel context in which each of some deliveries is a panel, named by its sheet id."""

    def __init__(self, spark: SparkSession, data_dir: str, sheet_ids: DataFrame):
        super().__init__(spark, data_dir)
        self.sheets = self.tables.sheets.join(sheet_ids.select("sheet_id").distinct(), "sheet_id", "left_semi")

    @cached_property
    def current(self) -> DataFrame:
        return checkpointed(self.sheets.select("sheet_id", F.col("sheet_id").alias("panel_id")))

    @cached_property
    def exporters(self) -> DataFrame:
        return self.sheets.join(self.tables.panels, "panel_id").select(F.col("sheet_id").alias("panel_id"), "exporter")


def map_rows(ctx: DeliveryContext, maps: DataFrame) -> DataFrame:
    """The rows of each distinct map in ``maps``, with its ``map_id``."""
    def asked(*colors):
        return maps.filter(F.col("colors").isin(*colors)).select(
            F.col("sheet_id").alias("panel_id"), *SELECTION).distinct()

    plain = choropleth(ctx.with_selections(asked(PLAIN)), None, None)
    ranked = top_k(ctx.with_selections(asked(WINNERS, RECOLORED)), None, None)
    ranked = ranked.withColumn("note", map_notes())
    again = recolor(ranked, ["panel_id", *SELECTION])
    rows = [rows.select(F.col("panel_id").alias("sheet_id"), *SELECTION, F.lit(colors).alias("colors"), *MAP_ROW)
            for rows, colors in ((plain, PLAIN), (ranked, WINNERS), (again, RECOLORED))]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).join(
        maps.select("map_id", "sheet_id", "colors", *SELECTION).distinct(), ["sheet_id", "colors", *SELECTION]).select(
        "map_id", *MAP_ROW)


def view_request_maps_to(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write every distinct map on screen as GeoJSON, its rows, and which map each request saw.

    ``geojson/map_id=<id>/`` holds one FeatureCollection.
    """
    t = Tables(spark, data_dir)
    paths = {name: f"{out_dir}/{name}" for name in ("requests", "rows", "geojson")}
    shown_maps(request_sheets(t.view_requests, t.sheets)).write.parquet(paths["requests"])
    maps = spark.read.parquet(paths["requests"]).drop("request_id").distinct()
    ctx = DeliveryContext(spark, data_dir, maps)
    ctx.crosswalk  # computed once for all kinds of maps
    map_rows(ctx, maps).write.parquet(paths["rows"])
    features = map_features_json(spark.read.parquet(paths["rows"]), t.country_shapes, "map_id")
    write_collections(features, paths["geojson"], "map_id")
    return paths


def view_request_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map each user had on screen after every opening, selector change, highlight and reset."""
    paths = view_request_maps_to(spark, data_dir, fresh_path(spark, "request_maps"))
    return spark.read.parquet(paths["requests"]).select("request_id", "map_id").join(
        spark.read.parquet(paths["rows"]), "map_id").select("request_id", *MAP_ROW)


def view_request_downloads_to(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write every distinct downloaded CSV file, its lines, and which file each request fetched.

    ``files/file_id=<id>/`` holds one CSV file.
    """
    t = Tables(spark, data_dir)
    paths = {name: f"{out_dir}/{name}" for name in ("requests", "lines", "files")}
    asked = request_sheets(t.view_requests.filter(F.col("action").isin(*DOWNLOAD_ACTIONS)), t.sheets)
    ranking = F.col("action") == "download_ranking"
    asked = asked.withColumn("admin", F.when(~ranking, F.col("admin")))  # a ranking has no chosen country
    asked.select("request_id", "action", "sheet_id", "admin", *SELECTION, _named(
        "action", "sheet_id", "admin", *SELECTION).alias("file_id")).write.parquet(paths["requests"])
    files = spark.read.parquet(paths["requests"]).drop("request_id").distinct()
    asked = files.withColumnRenamed("file_id", "request_id").filter("sheet_id is not null")
    ctx = SheetContext(spark, data_dir, asked)
    history = answer_history_requests(asked.filter(~ranking), ctx).select(
        F.col("request_id").alias("file_id"), (F.col("index") + 1).alias("line_no"),
        csv_line(F.col("index").cast("string"), F.col("date"), number_text("exports")).alias("line"))
    winners = answer_ranking_requests(asked.filter(ranking), ctx).select(
        F.col("request_id").alias("file_id"), F.col("rank").alias("line_no"),
        csv_line(F.col("admin"), number_text("value")).alias("line"))
    headers = files.select("file_id", F.lit(0).alias("line_no"),
                           F.when(ranking, RANKING_HEADER).otherwise(HISTORY_HEADER).alias("line"))
    headers.unionByName(history).unionByName(winners).write.parquet(paths["lines"])
    write_csv_files(spark.read.parquet(paths["lines"]), ["file_id"], paths["files"])
    return paths


def view_request_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the CSV file behind every download request."""
    paths = view_request_downloads_to(spark, data_dir, fresh_path(spark, "request_downloads"))
    return spark.read.parquet(paths["requests"]).select("request_id", "file_id").join(
        spark.read.parquet(paths["lines"]), "file_id").select("request_id", "line_no", "line")
