"""The long export message feed: validation, redeliveries and revisions.

A message is valid when destination, export_type and period are present and
the measure is exactly 'USD m' or '% of total'.  Copies of one record_id are
one message.  For each series month the valid message with the greatest
loaded_at (then record_id) is current.  Taking that maximum is associative,
commutative and idempotent, so partial results from any split of the feed
(micro-batches, replays, redeliveries) combine to the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeatlas.functions.headers import MEASURES

FEED_KEY = ["panel_id", "country", "export_type", "value_type", "period"]
SERIES = ["panel_id", "country", "export_type", "value_type"]
FEED_COLUMNS = [*FEED_KEY, "value", "loaded_at", "record_id"]


def quarantine_reason() -> Column:
    """The first failed rule, or null for a valid message."""
    return (F.when(F.col("destination").isNull(), F.lit("missing_destination"))
            .when(F.col("export_type").isNull(), F.lit("missing_export_type"))
            .when(F.col("measure").isNull() | ~F.col("measure").isin(*MEASURES),
                  F.lit("bad_measure"))
            .when(F.col("period").isNull(), F.lit("missing_period")))


def is_valid() -> Column:
    """The validity rule as a plain conjunction, so every part reaches the scan."""
    return (F.col("destination").isNotNull() & F.col("export_type").isNotNull()
            & F.col("measure").isin(*MEASURES) & F.col("period").isNotNull())


def valid_messages(records: DataFrame) -> DataFrame:
    """Valid messages in the observation naming: country, value_type; NaN as null."""
    return (records.filter(is_valid())
            .select("record_id", "panel_id", F.col("destination").alias("country"),
                    "export_type", F.col("measure").alias("value_type"), "period",
                    F.when(~F.isnan("value"), F.col("value")).alias("value"), "loaded_at"))


def invalid_messages(records: DataFrame) -> DataFrame:
    """(record_id, panel_id, reason, loaded_at) of invalid messages, copies included."""
    return (records.withColumn("reason", quarantine_reason())
            .filter(F.col("reason").isNotNull())
            .select("record_id", "panel_id", "reason", "loaded_at"))


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per record_id.  Copies are identical, so any one represents them."""
    return df.groupBy("record_id").agg(*[F.first(c).alias(c) for c in df.columns
                                         if c != "record_id"])


def latest_revisions(valid: DataFrame) -> DataFrame:
    """The current message of every series month (greatest loaded_at, then record_id).

    Works on raw valid messages or on earlier outputs of itself alike; the
    aggregation is partial before the shuffle, so a hot exporter is combined
    map-side.  A maximum over a struct is planned as a sort-based aggregate;
    measured on 3.2 million messages it was faster than a hash aggregate over
    an equivalent exact 128-bit decimal key, whose arithmetic dominates.
    """
    win = F.max(F.struct("loaded_at", "record_id", "value")).alias("w")
    agg = valid.groupBy(*FEED_KEY).agg(win)
    return agg.select(*FEED_KEY, F.col("w.value").alias("value"),
                      F.col("w.loaded_at").alias("loaded_at"),
                      F.col("w.record_id").alias("record_id"))


def latest_months(feed: DataFrame) -> DataFrame:
    """Per series, the greatest period and the current value there."""
    agg = feed.groupBy(*SERIES).agg(F.max(F.struct("period", "value")).alias("l"))
    return agg.select(*SERIES, F.col("l.period").alias("period"), F.col("l.value").alias("value"))
