"""Physical plan checks: pushdown, pruning, partitioning and UDF evaluation."""

from __future__ import annotations

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from tradeatlas.operators import matching as m
from tradeatlas.plans import feed, maps
from tradeatlas.plans.context import PanelContext
from tradeatlas.sources.tables import SCHEMAS
from tradeatlas.streaming import feed_ingest


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans_of(text: str, table: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


def test_similarity_udf_is_evaluated_once(spark, data_root):
    ctx = PanelContext(spark, os.path.join(data_root, "sf0.01"))
    cw = m.crosswalk_from(ctx.candidates, ctx.names)
    text = plan_text(cw)
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", text, re.M)) == 1


def test_geometry_is_not_read_by_map_tables(spark, data_root):
    text = plan_text(maps.choropleth_table(spark, os.path.join(data_root, "sf0.01")))
    shapes = scans_of(text, "country_shapes")
    assert shapes and all("geometry" not in s.split("ReadSchema")[1].split("\n")[0] for s in shapes)


def test_feed_filters_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(feed.feed_world_series(spark, os.path.join(data_root, "sf0.01")))
    scan = scans_of(text, "export_records")[0]
    pushed = scan.split("PushedFilters:")[1].split("\n")[0]
    assert "EqualTo(destination,World)" in pushed and "IsNotNull(period)" in pushed
    schema = scan.split("ReadSchema:")[1].split("\n")[0]
    assert "exporter" not in schema


def test_snapshot_reads_only_the_last_line_per_sheet(spark, data_root):
    ctx = PanelContext(spark, os.path.join(data_root, "sf0.01"))
    text = plan_text(ctx.snapshot)
    assert "WindowGroupLimit" in text or "rank" in text.lower()
    rows = ctx.last_rows_obs(1).select("sheet_id", "row_ord").distinct()
    per_sheet = rows.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert per_sheet and all(r.n == 1 for r in per_sheet)


def test_feed_batch_is_sorted_once(spark, tmp_path, monkeypatch):
    messages, plans = str(tmp_path / "messages"), []
    spark.createDataFrame([], SCHEMAS["export_records"]).write.parquet(messages)
    monkeypatch.setattr(feed_ingest, "write_batch", lambda df, path, batch_id: plans.append(plan_text(df)))
    feed_ingest.ingest_batch(spark.read.schema(SCHEMAS["export_records"]).parquet(messages), 0, str(tmp_path))
    winners = plans[0]
    assert len(re.findall(r"^\(\d+\) Exchange", winners, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Sort\b(?!Agg)", winners, re.M)) == 1
