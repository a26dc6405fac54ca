"""Streamed jobs reach the same tables as their batch definitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from tradeatlas.plans import feed, sheets
from tradeatlas.session import fresh_path
from tradeatlas.sources.tables import Tables
from tradeatlas.streaming import feed_ingest, snapshots
from tradeatlas.streaming import sheets as sheet_stream


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feed_ingest_equals_batch_on_odd_rows(spark, data_root):
    d = os.path.join(data_root, "odd")
    same(feed_ingest.ingest_export_feed(spark, d), feed.feed_observations(spark, d))


def test_stream_snapshot_equals_batch(spark, data_root):
    d = os.path.join(data_root, "odd")
    same(snapshots.stream_latest_snapshot(spark, d), feed.feed_latest_snapshot(spark, d))


def test_stream_top_k_equals_batch_ranking(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    f = feed.feed_observations(spark, d).filter(
        "export_type = 'Total' AND value_type = 'USD m' AND country <> 'World' AND value IS NOT NULL")
    last = f.groupBy("panel_id").agg(F.max("period").alias("period"))
    w = Window.partitionBy("panel_id").orderBy(F.col("value").desc(), "country")
    want = (f.join(last, ["panel_id", "period"]).withColumn("rank", F.row_number().over(w))
            .filter("rank <= 15").select("panel_id", "period", F.col("rank").cast("int"),
                                         "country", "value"))
    same(snapshots.stream_feed_top_k(spark, d), want)


def test_incremental_sheet_ingest_equals_current(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    same(sheet_stream.ingest_new_sheets(spark, d), sheets.current_observations(spark, d))


def test_incremental_ingest_survives_a_stop_before_commit(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "sf0.1")
    from tradeatlas.session import fresh_path

    state = fresh_path(spark, "sheet_ingest_test")
    cuts = sheet_stream.Tables(spark, d).sheets.select("received_at").orderBy("received_at").collect()
    middle = cuts[len(cuts) // 2].received_at
    assert sheet_stream.ingest_new_sheets_run(spark, d, state, until=middle) == "after-0-sheets"

    real = sheet_stream.overwrite_run
    calls = {"n": 0}

    def failing(df, path):
        if path.endswith("/processed") and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("stopped before the commit")
        real(df, path)

    monkeypatch.setattr(sheet_stream, "overwrite_run", failing)
    try:
        sheet_stream.ingest_new_sheets_run(spark, d, state)
    except RuntimeError:
        pass
    monkeypatch.setattr(sheet_stream, "overwrite_run", real)
    assert sheet_stream.ingest_new_sheets_run(spark, d, state) is not None
    assert sheet_stream.ingest_new_sheets_run(spark, d, state) is None
    same(sheet_stream.committed_observations(spark, state), sheets.ingest_wide_sheets(spark, d))
    same(sheet_stream.current_table(spark, state), sheets.current_observations(spark, d))


def test_top_k_survives_a_stop_before_its_commit(spark, data_root, monkeypatch):
    messages = Tables(spark, os.path.join(data_root, "sf0.001")).export_records
    halves = [messages.filter(f"record_id % 2 = {i}") for i in (0, 1)]
    out, whole = fresh_path(spark, "top_k_stop"), fresh_path(spark, "top_k_whole")
    snapshots.topk_batch(halves[0], 0, out)
    before = snapshots.read_top_k(spark, out).collect()

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(snapshots.versioned, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            snapshots.topk_batch(halves[1], 1, out)
    assert sorted(snapshots.read_top_k(spark, out).collect()) == sorted(before)
    snapshots.topk_batch(halves[1], 1, out)
    snapshots.topk_batch(halves[1], 1, out)  # a replay after the commit
    snapshots.topk_batch(messages, 0, whole)
    same(snapshots.read_top_k(spark, out), snapshots.read_top_k(spark, whole))


def test_newer_sheets_replace_whole_panels(spark):
    def rows(*values):
        return spark.createDataFrame(
            [(sheet, panel, country, "Total", "USD m", 1, None, 1.0) for sheet, panel, country in values],
            sheets.CURRENT_SCHEMA)

    path = fresh_path(spark, "upsert")
    sheets.upsert_current(rows((1, 1, "Chad"), (1, 1, "Peru"), *((2, p, "Peru") for p in range(2, 400))), path)
    sheets.upsert_current(rows((3, 1, "Fiji")), path)
    found = {(r.sheet_id, r.panel_id, r.country) for r in sheets.read_current(spark, path).collect()}
    assert found == {(3, 1, "Fiji"), *((2, p, "Peru") for p in range(2, 400))}


def test_compaction_between_batches_keeps_late_revisions_right(spark, data_root):
    d = os.path.join(data_root, "odd")
    want = feed.feed_observations(spark, d)
    for steps in (1, 5):
        same(feed_ingest.compact_feed_table(spark, d, steps), want)
    messages, table = Tables(spark, d).export_records, fresh_path(spark, "late")
    late = F.pmod(F.xxhash64("record_id"), F.lit(2)) == 0  # old and new revisions on both sides
    feed_ingest.backfill_feed(messages.filter(late), table, 2)
    assert feed_ingest.compact_feed(spark, table) == feed_ingest.compact_feed(spark, table) == -1
    feed_ingest.ingest_batch(messages.filter(~late), 0, table)
    assert feed_ingest.compacted_upto(spark, table) == -1
    same(feed_ingest.read_feed_table(spark, table), want)
    assert feed_ingest.compact_feed(spark, table) == 0
    same(feed_ingest.read_feed_table(spark, table), want)


def test_a_stopped_compaction_is_not_read(spark, data_root, monkeypatch):
    messages, table = Tables(spark, os.path.join(data_root, "odd")).export_records, fresh_path(spark, "stopped")
    feed_ingest.backfill_feed(messages, table, 2)
    before = feed_ingest.read_feed_table(spark, table)
    with monkeypatch.context() as patch:
        patch.setattr(feed_ingest, "_digest", lambda rows: (id(rows),))
        with pytest.raises(ValueError, match="differs"):
            feed_ingest.compact_feed(spark, table)
    assert feed_ingest.compacted_upto(spark, table) is None
    same(feed_ingest.read_feed_table(spark, table), before)
    assert feed_ingest.compact_feed(spark, fresh_path(spark, "nothing")) is None
