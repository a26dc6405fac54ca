"""One table of the newest values from both sources, delivered sheets and the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.operators.observations import month_of
from tradeatlas.plans.context import PanelContext, checkpointed
from tradeatlas.plans.feed import feed_observations
from tradeatlas.session import fresh_path

MONTH_KEY = ["export_type", "value_type", "month"]


def newest_values(rows: DataFrame) -> DataFrame:
    """One row per series month of ``rows``, whatever spelling its country has.

    ``rows`` hold panel_id, country, export_type, value_type, month, value, source
    (``sheet`` or ``feed``), arrived_at and ``place``, the order within a source.  A row with
    a value beats one without; then the latest arrival wins, then sheets.  Countries are the
    same without outer spaces and case; the result has the spelling that most rows use.
    """
    known = F.col("value").isNotNull().alias("known")
    order = F.struct(known, "arrived_at", F.col("source") == "sheet", "place", "value", "source")
    # Both the spellings and the winners come from this smaller table.
    spelled = checkpointed(rows.groupBy("panel_id", "country", *MONTH_KEY).agg(
        F.max(order).alias("best"), F.count(F.lit(1)).alias("n_rows")).withColumn(
        "name", F.lower(F.trim("country"))))
    counts = spelled.groupBy("panel_id", "name", "country").agg(F.sum("n_rows").alias("n_rows"))
    spellings = counts.groupBy("panel_id", "name").agg(
        F.min(F.struct((-F.col("n_rows")).alias("fewest"), "country"))["country"].alias("country"))
    best = spelled.groupBy("panel_id", "name", *MONTH_KEY).agg(F.max("best").alias("best"))
    return best.join(spellings, ["panel_id", "name"]).select(
        "panel_id", "country", *MONTH_KEY, "best.value", "best.source", "best.arrived_at")


def merge_sheets_and_feed_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the merged table, clustered by panel."""
    ctx = PanelContext(spark, data_dir)
    series = ["panel_id", "country", "export_type", "value_type", month_of(F.col("period")).alias("month"), "value"]
    sheets = ctx.current_obs.filter("period is not null").join(ctx.current.select("sheet_id", "received_at"), "sheet_id")
    sheets = sheets.select(*series, F.lit("sheet").alias("source"), F.col("received_at").alias("arrived_at"),
                           F.col("row_ord").cast("bigint").alias("place"))
    feed = feed_observations(spark, data_dir).select(
        *series, F.lit("feed").alias("source"), F.col("loaded_at").alias("arrived_at"), F.col("record_id").alias("place"))
    merged = newest_values(sheets.unionByName(feed))
    merged.repartitionByRange("panel_id", "country", *MONTH_KEY).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_sheets_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest value of every series month, from whichever source delivered it last."""
    return merge_sheets_and_feed_to(spark, data_dir, fresh_path(spark, "merged"))
