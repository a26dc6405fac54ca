"""Batch jobs over the export message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeatlas.functions.headers import DEFAULT_EXPORT_TYPE, DEFAULT_VALUE_TYPE, WORLD
from tradeatlas.functions.labels import round_tenths
from tradeatlas.operators import feed as fd
from tradeatlas.operators.observations import month_of
from tradeatlas.plans.context import PanelContext
from tradeatlas.session import fresh_path
from tradeatlas.sources.tables import Tables

LATENESS_DAYS = 180


def feed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table computed in one batch pass (same result as the streamed ingest)."""
    return fd.latest_revisions(fd.valid_messages(Tables(spark, data_dir).export_records))


def feed_quarantine_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    bad = fd.dedupe_records(fd.invalid_messages(Tables(spark, data_dir).export_records))
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("record_id", "panel_id", "reason", "loaded_at")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid feed messages, each record once, with the first rule they fail."""
    return feed_quarantine_to(spark, data_dir, fresh_path(spark, "feed_quarantine"))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each series month was revised, with its first and current value."""
    valid = fd.valid_messages(Tables(spark, data_dir).export_records)
    agg = valid.groupBy(*fd.FEED_KEY).agg(
        F.count_distinct("record_id").alias("n_versions"),
        F.min(F.struct("loaded_at", "record_id", "value")).alias("first"),
        F.max(F.struct("loaded_at", "record_id", "value")).alias("last"))
    return agg.select(*fd.FEED_KEY, "n_versions",
                      F.col("first.value").alias("first_value"),
                      F.col("first.loaded_at").alias("first_loaded_at"),
                      F.col("last.value").alias("latest_value"),
                      F.col("last.loaded_at").alias("latest_loaded_at"))


def feed_value_history_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write every value of each series month with the time from and to which it was current.

    Messages are first reduced to one per series month and arrival time, which drops
    redeliveries before the shuffle.  A message that repeats the value before it adds nothing.
    """
    valid = fd.valid_messages(Tables(spark, data_dir).export_records)
    messages = valid.groupBy(*fd.FEED_KEY, "loaded_at").agg(
        F.max(F.struct("record_id", "value"))["value"].alias("value"))
    in_time = Window.partitionBy(*fd.FEED_KEY).orderBy("loaded_at")
    before = F.lag(F.struct("value")).over(in_time)
    versions = messages.withColumn("before", before).filter(
        F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value")))
    versions.select(*fd.FEED_KEY, F.col("loaded_at").alias("valid_from"),
                    F.lead("loaded_at").over(in_time).alias("valid_to"), "value").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value the feed ever gave and when it was current, to see the data as of any date."""
    return feed_value_history_to(spark, data_dir, fresh_path(spark, "feed_value_history"))


def dense_panel(feed: DataFrame) -> DataFrame:
    """Every series of a panel over every month from the panel's first to last period.

    Each series' (month, value) pairs are gathered into one map (at most one
    entry per calendar month of the panel's span, since the feed holds one row
    per series month) and joined with the small per-panel bounds; the month
    grid is then generated in place with ``sequence`` and filled by map
    lookup.  Two shuffles: one by series, one tiny one for the bounds.
    """
    bounds = feed.groupBy("panel_id").agg(F.trunc(F.min("period"), "month").alias("p0"),
                                          F.trunc(F.max("period"), "month").alias("p1"))
    series = feed.groupBy(*fd.SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct("period", "value"))).alias("vals"))
    grid = series.join(bounds, "panel_id").select(
        *fd.SERIES, "p0", "vals",
        F.explode(F.sequence("p0", "p1", F.expr("interval 1 month"))).alias("period"))
    return grid.select(*fd.SERIES,
                       F.months_between("period", "p0").cast("int").alias("row_ord"),
                       "period", F.try_element_at("vals", F.col("period")).alias("value"))


def feed_dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed observations on a dense month grid per panel, shaped like sheet observations."""
    return dense_panel(feed_observations(spark, data_dir))


def feed_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed series' value in its latest month (by date, not arrival)."""
    return fd.latest_months(feed_observations(spark, data_dir))


def feed_world_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel's World series for Total in USD m from the feed, rounded for charts."""
    feed = feed_observations(spark, data_dir)
    world = feed.filter((F.col("country") == WORLD) & (F.col("export_type") == DEFAULT_EXPORT_TYPE)
                        & (F.col("value_type") == DEFAULT_VALUE_TYPE))
    return world.select("panel_id", "period", round_tenths(F.col("value")).alias("value"))


def feed_vs_sheet_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series months where the feed and the panel's current sheet disagree."""
    ctx = PanelContext(spark, data_dir)
    sheet = (ctx.current_obs.filter(F.col("period").isNotNull())
             .withColumn("month", month_of(F.col("period")))
             .groupBy(*fd.SERIES, "month")
             .agg(F.max_by("value", "row_ord").alias("sheet_value")))
    feed = feed_observations(spark, data_dir).select(
        *fd.SERIES, F.col("period").alias("month"), F.col("value").alias("feed_value"))
    both = sheet.join(feed, [*fd.SERIES, "month"])
    return both.filter(~F.col("sheet_value").eqNullSafe(F.col("feed_value")))


def late_feed_records(spark: SparkSession, data_dir: str, lateness_days: int = LATENESS_DAYS):
    """Valid messages that arrived more than ``lateness_days`` after their month ended."""
    valid = fd.valid_messages(Tables(spark, data_dir).export_records)
    month_end = F.last_day("period").cast("timestamp_ntz")
    late = valid.withColumn("month_end", month_end).filter(
        F.col("loaded_at") > F.col("month_end") + F.expr(f"INTERVAL {int(lateness_days)} DAYS"))
    # Both are wall times (timestamp_ntz), so no time zone enters the difference.
    seconds = F.expr("timestampdiff(SECOND, month_end, loaded_at)")
    # Copies of a message are identical; remove them after the (selective) filter.
    late = late.select("record_id", "panel_id", "period", "loaded_at",
                       F.floor(seconds / 86400).cast("int").alias("days_late"))
    return fd.dedupe_records(late)


def approx_distinct_series(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct series and destinations per panel."""
    valid = fd.valid_messages(Tables(spark, data_dir).export_records)
    series = F.concat_ws("\u0001", "country", "export_type", "value_type")
    return valid.groupBy("panel_id").agg(
        F.approx_count_distinct(series, rsd).alias("n_series"),
        F.approx_count_distinct("country", rsd).alias("n_destinations"))


def feed_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations with a value per panel and month, gaps included.

    A month far below ``n_known``, the destinations the panel ever had a value for, was
    sent partially or not at all.
    """
    country = F.when(F.col("value").isNotNull(), F.col("country"))
    feed = feed_observations(spark, data_dir).select(
        "panel_id", F.trunc("period", "month").alias("period"), country.alias("country"))
    # One row per panel, month and destination: at most a few hundred a month.
    seen = feed.distinct()
    months = seen.groupBy("panel_id", "period").agg(F.count("country").alias("n_destinations"))
    spans = seen.groupBy("panel_id").agg(
        F.sequence(F.min("period"), F.max("period"), F.expr("INTERVAL 1 MONTH")).alias("months"),
        F.count_distinct("country").alias("n_known"))
    grid = spans.select("panel_id", F.explode("months").alias("period"), "n_known")
    return grid.join(months, ["panel_id", "period"], "left").select(
        "panel_id", "period", F.coalesce("n_destinations", F.lit(0)).alias("n_destinations"), "n_known")
