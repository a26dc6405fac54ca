"""Streamed ingest of the export message feed into the feed observations table.

Layout of a feed table folder::

    updates/batch_id=N/      per-batch current revision of each series month
    quarantine/batch_id=N/   per-batch invalid messages, one row per record_id
    snapshots/upto=N/        current revisions after all batches up to N
    compactions/upto=N/      says that this snapshot is complete and checked
    _checkpoint/             stream progress (offsets and commits)

Each micro-batch validates its messages, reduces them to one winner per
series month, and replaces its own ``batch_id`` partitions.  The table is the
maximum over all batches of (loaded_at, record_id), so replays, redeliveries
and any arrival order give the same table.  ``compact_feed`` folds the batches into a
snapshot when the log grows; readers take the newest complete snapshot and the batches
after it.  Batches are kept, so a stopped compaction loses nothing, and the stream goes
on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.operators import feed as fd
from tradeatlas.session import fresh_path
from tradeatlas.sources.tables import read_table, table_path
from tradeatlas.streaming.common import read_batches, run_to_end, table_stream, write_batch

UPDATES_SCHEMA = ("panel_id bigint, country string, export_type string, value_type string, "
                  "period date, value double, loaded_at timestamp_ntz, record_id bigint")
QUARANTINE_SCHEMA = "record_id bigint, panel_id bigint, reason string, loaded_at timestamp_ntz"


def ingest_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Apply one micro-batch of raw feed messages to the table (idempotent).

    The batch is read twice (valid and invalid rows) rather than cached: the
    second pass is a selective filter over the batch's files, which measured
    faster than building an in-memory copy of the whole batch.  A batch seldom revises
    a month twice, so its messages are shuffled as they are, then sorted once.
    """
    winners = fd.latest_revisions(fd.valid_messages(batch).repartition(*fd.FEED_KEY))
    write_batch(winners.select(*fd.FEED_COLUMNS), f"{table_dir}/updates", batch_id)
    bad = fd.dedupe_records(fd.invalid_messages(batch))
    write_batch(bad.select("record_id", "panel_id", "reason", "loaded_at"),
                f"{table_dir}/quarantine", batch_id)


def start_feed_ingest(spark: SparkSession, source: str, table_dir: str,
                      max_files_per_trigger: int | None = None, batch_fn=None):
    """Start the ingest stream (available-now trigger) and return the running query."""
    stream = table_stream(spark, source, "export_records", max_files_per_trigger)
    fn = batch_fn or (lambda df, bid: ingest_batch(df, bid, table_dir))
    return (stream.writeStream.foreachBatch(fn)
            .option("checkpointLocation", f"{table_dir}/_checkpoint")
            .trigger(availableNow=True).start())


def run_feed_ingest(spark: SparkSession, source: str, table_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Ingest everything available in ``source``; resumes from the checkpoint if present."""
    run_to_end(start_feed_ingest(spark, source, table_dir, max_files_per_trigger))


def compacted_upto(spark: SparkSession, table_dir: str) -> int | None:
    """The last batch that the newest complete snapshot covers."""
    return read_batches(spark, f"{table_dir}/compactions", "n bigint, upto int").agg(F.max("upto")).first()[0]


def _updates(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, f"{table_dir}/updates", UPDATES_SCHEMA + ", batch_id int")


def _snapshot(spark: SparkSession, table_dir: str, upto: int) -> DataFrame:
    snapshots = read_batches(spark, f"{table_dir}/snapshots", UPDATES_SCHEMA + ", upto int")
    return snapshots.filter(F.col("upto") == upto).drop("upto")


def read_feed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The feed observations table: current revision of every series month."""
    upto, updates = compacted_upto(spark, table_dir), _updates(spark, table_dir)
    if upto is not None:
        updates = updates.filter(F.col("batch_id") > upto).drop("batch_id").unionByName(
            _snapshot(spark, table_dir, upto))
    return fd.latest_revisions(updates).select(*fd.FEED_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    bad = read_batches(spark, f"{table_dir}/quarantine", QUARANTINE_SCHEMA + ", batch_id int")
    return fd.dedupe_records(bad.drop("batch_id")).select("record_id", "panel_id", "reason",
                                                          "loaded_at")


def _digest(rows: DataFrame) -> tuple:
    """Equal for tables with the same rows, in any order."""
    row = F.xxhash64(*fd.FEED_COLUMNS).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row)).first())


def compact_feed(spark: SparkSession, table_dir: str) -> int | None:
    """Fold all batches written so far into a snapshot; returns the last batch it covers.

    The snapshot becomes visible only once it is complete and equals the table that all
    batches give.  Without batches since the last snapshot, nothing is written.
    """
    newest = _updates(spark, table_dir).agg(F.max("batch_id")).first()[0]
    if newest is None or newest == compacted_upto(spark, table_dir):
        return newest
    covered = F.col("batch_id") <= newest  # batches may arrive meanwhile
    older = compacted_upto(spark, table_dir)
    rows = _updates(spark, table_dir).filter(covered)
    if older is not None:
        rows = rows.filter(F.col("batch_id") > older).drop("batch_id").unionByName(_snapshot(spark, table_dir, older))
    _overwrite(fd.latest_revisions(rows), f"{table_dir}/snapshots", newest)
    found = _digest(_snapshot(spark, table_dir, newest))
    if found != _digest(fd.latest_revisions(_updates(spark, table_dir).filter(covered))):
        raise ValueError(f"the snapshot up to batch {newest} differs from its batches")
    _overwrite(spark.createDataFrame([(found[0],)], "n bigint"), f"{table_dir}/compactions", newest)
    return newest


def _overwrite(rows: DataFrame, path: str, upto: int) -> None:
    (rows.withColumn("upto", F.lit(upto)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(path))


def backfill_feed(records: DataFrame, table_dir: str, steps: int, after_step=None) -> None:
    """Take in a feed that has already arrived, in ``steps`` batches by arrival day.

    The batches have negative numbers, so a stream into the same table comes after them.
    ``after_step`` is called between the steps.
    """
    day = F.unix_date(F.to_date("loaded_at"))
    cuts = records.agg(F.percentile_approx(day, [i / steps for i in range(1, steps)], 1000)).first()[0] or []
    edges = [None, *cuts, None]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        part = records if low is None else records.filter(day > low)
        ingest_batch(part if high is None else part.filter(day <= high), i - steps, table_dir)
        if after_step:
            after_step()


def compact_feed_table(spark: SparkSession, data_dir: str, steps: int = 4) -> DataFrame:
    """The feed taken in by several batches and compacted after each: the last snapshot."""
    table_dir = fresh_path(spark, "compacted_feed")
    backfill_feed(read_table(spark, data_dir, "export_records"), table_dir, steps,
                  after_step=lambda: compact_feed(spark, table_dir))
    return _snapshot(spark, table_dir, compacted_upto(spark, table_dir))


def ingest_export_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a fresh table below the checkpoint folder and read it back."""
    table_dir = fresh_path(spark, "feed_table")
    run_feed_ingest(spark, table_path(data_dir, "export_records"), table_dir)
    return read_feed_table(spark, table_dir)
