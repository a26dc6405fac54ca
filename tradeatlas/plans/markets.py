"""Views across deliveries and exporters: moves in the rankings, and who supplies a country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeatlas.functions.headers import WORLD
from tradeatlas.operators.observations import monthly_values
from tradeatlas.plans.context import PanelContext, default_selection
from tradeatlas.plans.maps import TOP_K, top_k
from tradeatlas.plans.request_files import DeliveryContext
from tradeatlas.plans.sheets import previous_sheets
from tradeatlas.sources.tables import Tables


def ranking_moves(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Destinations that entered, left or moved in a panel's top ``k`` with each new delivery.

    Every delivery is ranked once.  Its winners stand on the new side of its own row and
    on the old side of the next delivery's.
    """
    sheets = Tables(spark, data_dir).sheets
    pairs = previous_sheets(sheets)
    involved = pairs.select("sheet_id").union(pairs.select("previous_sheet_id"))
    winners = top_k(DeliveryContext(spark, data_dir, involved), k=k).filter("rank is not null").select(
        F.col("panel_id").alias("ranked"), "feature_id", "admin", F.struct("rank", "exports").alias("place"))
    nothing = F.lit(None).cast(winners.schema["place"].dataType)
    new = winners.select(F.col("ranked").alias("sheet_id"), "feature_id", "admin",
                         nothing.alias("old"), F.col("place").alias("new"))
    old = winners.join(pairs.select("sheet_id", F.col("previous_sheet_id").alias("ranked")), "ranked").select(
        "sheet_id", "feature_id", "admin", F.col("place").alias("old"), nothing.alias("new"))
    both = new.unionByName(old).groupBy("sheet_id", "feature_id", "admin").agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    return both.filter(~F.col("old.rank").eqNullSafe(F.col("new.rank"))).join(pairs, "sheet_id").select(
        "sheet_id", "previous_sheet_id", "panel_id", "feature_id", "admin", F.col("old.rank").alias("old_rank"),
        F.col("new.rank").alias("new_rank"), F.col("old.exports").alias("old_value"),
        F.col("new.exports").alias("new_value"))


def newest_panel_of_exporters(ctx: PanelContext) -> DataFrame:
    """(exporter, panel_id): of an exporter's panels, the one delivered last."""
    newest = F.max(F.struct("received_at", "panel_id"))["panel_id"]
    return ctx.current.join(ctx.exporters, "panel_id").groupBy("exporter").agg(newest.alias("panel_id"))


def destination_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who exports to each country in each month, with value, share and rank (Total, USD m).

    Several boundary names may have borrowed one series country; here only the most
    similar one keeps it, so no value counts twice.
    """
    ctx = PanelContext(spark, data_dir)
    panels = newest_panel_of_exporters(ctx)
    closest = F.min(F.struct((-F.col("score")).alias("far"), "admin"))["admin"]
    owners = ctx.crosswalk.join(panels.select("panel_id"), "panel_id", "left_semi").groupBy(
        "panel_id", "country").agg(closest.alias("admin"))
    wanted = default_selection(ctx.current_obs).filter(F.col("country") != WORLD).join(
        panels.select("panel_id"), "panel_id", "left_semi")
    values = (monthly_values(wanted, ("panel_id", "country")).filter("value is not null")
              .join(owners, ["panel_id", "country"]).join(panels, "panel_id"))
    market = Window.partitionBy("admin", "month")
    total = F.sum("value").over(market)
    rank = F.row_number().over(market.orderBy(F.desc("value"), "exporter"))
    return values.select("admin", "month", "exporter", "value", F.when(total != 0, F.col("value") / total).alias("share"),
                         rank.cast("int").alias("rank"))
