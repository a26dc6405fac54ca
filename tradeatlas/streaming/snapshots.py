"""Continuously maintained views of the feed: latest-month snapshot and top-k ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeatlas.functions.headers import DEFAULT_EXPORT_TYPE, DEFAULT_VALUE_TYPE, WORLD
from tradeatlas.operators import feed as fd
from tradeatlas.plans.context import checkpointed
from tradeatlas.sinks import versioned
from tradeatlas.streaming.common import read_batches, run_to_end, table_stream, write_batch

SNAPSHOT_STATE = ("period", "loaded_at", "record_id", "value")
TOP_K = 15


def start_snapshot_stream(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None):
    """Keep each series' latest-month value in streaming state; emit changed series.

    The state holds one entry per series: the greatest (period, loaded_at,
    record_id) seen with its value.  A late message for an older month cannot
    displace it; a revision of the latest month can.  No watermark is set, so
    nothing is dropped for lateness; the state grows with the number of
    series, not of messages.
    """
    valid = fd.valid_messages(table_stream(spark, source, "export_records", max_files_per_trigger))
    state = valid.groupBy(*fd.SERIES).agg(F.max(F.struct(*SNAPSHOT_STATE)).alias("s"))

    def sink(df: DataFrame, bid: int) -> None:
        write_batch(df, f"{out_dir}/updates", bid)

    return (state.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(availableNow=True).start())


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("panel_id bigint, country string, export_type string, value_type string, "
              "s struct<period:date,loaded_at:timestamp_ntz,record_id:bigint,value:double>, "
              "batch_id int")
    updates = read_batches(spark, f"{out_dir}/updates", schema)
    latest = updates.groupBy(*fd.SERIES).agg(F.max("s").alias("s"))
    return latest.select(*fd.SERIES, F.col("s.period").alias("period"),
                         F.col("s.value").alias("value"))


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-month value of every feed series, maintained from the stream."""
    from tradeatlas.session import fresh_path
    from tradeatlas.sources.tables import table_path

    out_dir = fresh_path(spark, "feed_snapshot")
    run_to_end(start_snapshot_stream(spark, table_path(data_dir, "export_records"), out_dir))
    return read_snapshot(spark, out_dir)


def rank_latest_month(values: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per panel, the k largest non-null values of its latest month with a value.

    ``values`` is (panel_id, country, period, value), one row per country month.
    """
    filled = values.filter(F.col("value").isNotNull())
    # The latest month per panel is a partial aggregate, so a panel with many
    # rows is reduced map-side; only that month's rows reach the ranking window.
    last = filled.groupBy("panel_id").agg(F.max("period").alias("period"))
    filled = filled.join(last, ["panel_id", "period"], "left_semi")
    order = Window.partitionBy("panel_id").orderBy(F.col("value").desc(), "country")
    return (filled.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("panel_id", "period", F.col("rank").cast("int").alias("rank"), "country",
                    "value"))


def _ranked_subset(valid: DataFrame) -> DataFrame:
    return valid.filter((F.col("export_type") == DEFAULT_EXPORT_TYPE)
                        & (F.col("value_type") == DEFAULT_VALUE_TYPE)
                        & (F.col("country") != WORLD))


VALUES_SCHEMA = ("panel_id bigint, country string, period date, value double, "
                 "loaded_at timestamp_ntz, record_id bigint")
RANKING_SCHEMA = "panel_id bigint, period date, rank int, country string, value double"


def topk_batch(batch: DataFrame, batch_id: int, out_dir: str, k: int = TOP_K) -> None:
    """Merge one micro-batch into the per-panel values and rank the panels of its buckets.

    ``values`` holds the current (loaded_at, record_id) winner of every (country, month)
    for Total in USD m.  A batch merges its winners with the stored rows of the buckets
    it touches and writes both parts as a new version.  The commit comes last: a batch
    that stopped before it starts again from the version before, and one that is
    replayed after it changes nothing.
    """
    spark = batch.sparkSession
    if batch_id in versioned.committed_versions(spark, out_dir).values():
        return
    cols = ["panel_id", "country", "period", "value", "loaded_at", "record_id"]
    winners = checkpointed(fd.latest_revisions(_ranked_subset(fd.valid_messages(batch)))
                           .select(*cols))
    touched = winners.select(versioned.bucket()).distinct()
    stored = versioned.read_part(spark, out_dir, "values", VALUES_SCHEMA, touched)
    merged = (winners.unionByName(stored)
              .groupBy("panel_id", "country", "period")
              .agg(F.max(F.struct("loaded_at", "record_id", "value")).alias("w"))
              .select("panel_id", "country", "period", "w.value", "w.loaded_at", "w.record_id"))
    merged = versioned.write_part(merged, out_dir, "values", batch_id)
    versioned.write_part(rank_latest_month(merged, k), out_dir, "ranking", batch_id)
    versioned.commit(touched, out_dir, batch_id)


def read_top_k(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ranking after the last committed batch."""
    return versioned.read_part(spark, out_dir, "ranking", RANKING_SCHEMA)


def stream_feed_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel, the 15 largest destinations for Total in USD m in its latest month."""
    from tradeatlas.session import fresh_path
    from tradeatlas.sources.tables import table_path

    out_dir = fresh_path(spark, "feed_top_k")
    stream = table_stream(spark, table_path(data_dir, "export_records"), "export_records")
    query = (stream.writeStream.foreachBatch(lambda df, bid: topk_batch(df, bid, out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_top_k(spark, out_dir)
