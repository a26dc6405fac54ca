"""Unusual deliveries: blank lines, very wide files, incomplete sets, sheets without series."""

from __future__ import annotations

import struct

import pytest
from builders import write_panel
from pyspark.sql import functions as F
from tradeatlas.operators.observations import unpivot_sheets
from tradeatlas.plans import feed, maps, matching, sheets
from tradeatlas.sources.shapefile import delivered_boundaries, scan_shapefiles
from tradeatlas.sources.wide_csv import scan_wide_csv


def test_wide_quoted_file_with_blank_lines(spark, tmp_path):
    header = ",".join(f'"Series, ""{i}"""' for i in range(10_000))
    (tmp_path / "wide.csv").write_text(f"\n{header}\n,1,\n   \n2,\"a\"\n\n")
    columns, rows = scan_wide_csv(spark, str(tmp_path))
    names = [r.header for r in columns.orderBy("col_no").collect()]
    assert names == [f'Series, "{i}"' for i in range(10_000)]
    assert [(r.row_no, list(r.cells)) for r in rows.orderBy("row_no").collect()] == [
        (0, ["", "1", ""]), (1, ["2", "a"])]


def write_set(folder, name, records, upper=False):
    """A shapefile set of null shapes; ``records`` are (name, deleted)."""
    folder.mkdir(exist_ok=True)
    shapes = b"".join(struct.pack(">ii", i + 1, 2) + struct.pack("<i", 0) for i in range(len(records)))
    size = (100 + len(shapes)) // 2
    shp = struct.pack(">i20xi", 9994, size) + struct.pack("<ii64x", 1000, 5) + shapes
    field = b"ADMIN".ljust(11, b"\0") + b"C" + b"\0" * 4 + bytes([8, 0]) + b"\0" * 14
    dbf = struct.pack("<BBBBIHH20x", 3, 126, 1, 1, len(records), 65, 9) + field + b"\r" + b"".join(
        (b"*" if deleted else b" ") + admin.encode().ljust(8) for admin, deleted in records)
    for ext, content in (("shp", shp), ("dbf", dbf)):
        (folder / f"{name}.{ext.upper() if upper else ext}").write_bytes(content)


def test_boundary_sets_by_path_without_deleted_records(spark, tmp_path):
    write_set(tmp_path / "a", "same", [("Kelm", False), ("Gone", True), ("Orsa", False)], upper=True)
    write_set(tmp_path / "b", "same", [("Vell", False)])
    found = scan_shapefiles(spark, str(tmp_path)).orderBy("feature_id").collect()
    assert [(r.feature_id, r.admin) for r in found] == [(0, "Kelm"), (1, "Orsa"), (2, "Vell")]


def test_incomplete_boundary_set_stops_the_scan(spark, tmp_path):
    write_set(tmp_path / "a", "part", [("Kelm", False)])
    (tmp_path / "a" / "part.dbf").unlink()
    with pytest.raises(Exception, match="has no .dbf file"):
        scan_shapefiles(spark, str(tmp_path)).collect()


def test_delivered_folders_are_decoded_and_incomplete_ones_reported(spark, tmp_path):
    write_set(tmp_path / "a", "Set", [("Kelm", False), ("Gone", True), ("Orsa", False)], upper=True)
    write_set(tmp_path / "b", "set", [("Vell", False)])
    files = [(n, f.name, f.read_bytes()) for n, d in ((1, "a"), (2, "b"), (3, "b")) for f in (tmp_path / d).iterdir()
             if (n, f.suffix) != (3, ".dbf")] + [(4, "total.csv", b"Date")]
    table = spark.createDataFrame(files, "folder_id long, file_name string, content binary")
    found = delivered_boundaries(table).orderBy("folder_id", "record_no").collect()
    assert [(r.folder_id, r.source_file, r.record_no, r.admin, r.missing) for r in found] == [
        (1, "Set.SHP", 0, "Kelm", None), (1, "Set.SHP", 1, "Orsa", None), (2, "set.shp", 0, "Vell", None),
        (3, None, None, None, "dbf"), (4, None, None, None, "shp, dbf")]


def test_sheet_without_series_has_default_options_and_no_matches(spark, tmp_path):
    d = write_panel(str(tmp_path), {"Notes": ["x"]}, dates=["2024-01-31"], shapes=["China", "Kelm"])
    options = sheets.dimension_options(spark, d).collect()
    assert {(r.dimension, r.value) for r in options} == {("export_type", "Total"), ("value_type", "USD m")}
    unmatched = matching.unmatched_boundaries(spark, d).collect()
    assert {tuple(r) for r in unmatched} == {(7, "China", None, None), (7, "Kelm", None, None)}
    assert maps.legend_range(spark, d).count() == 1
    assert {r.panel_id for r in maps.choropleth_all_selections(spark, d).collect()} == {7}


def test_feed_coverage_has_every_month_and_counts_like_the_feed(spark, data_root):
    d = f"{data_root}/odd"
    found = {(r.panel_id, r.period): (r.n_destinations, r.n_known)
             for r in feed.feed_coverage_by_month(spark, d).collect()}
    seen, known, months = {}, {}, {}
    for r in feed.feed_observations(spark, d).collect():
        month = r.period.replace(day=1)
        months.setdefault(r.panel_id, set()).add(month)
        if r.value is not None:
            seen.setdefault((r.panel_id, month), set()).add(r.country)
            known.setdefault(r.panel_id, set()).add(r.country)
    want = {}
    for panel, dates in months.items():
        at = min(dates)
        while at <= max(dates):
            want[panel, at] = len(seen.get((panel, at), ())), len(known.get(panel, ()))
            at = at.replace(year=at.year + at.month // 12, month=at.month % 12 + 1)
    assert found == want


def test_tasks_share_the_rows_of_many_small_sheets(spark):
    """Few bytes of sheets become many observations, which one task must not make alone."""
    ids = spark.range(0, 40, 1, 1).select(F.col("id").alias("sheet_id"))
    sheets = ids.withColumn("panel_id", F.col("sheet_id"))
    columns = ids.select("sheet_id", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("col_no")).withColumn(
        "header", F.format_string("Exports, Autos, Total, Land%s, USD m", F.char(F.lit(65) + F.col("col_no"))))
    rows = ids.select("sheet_id", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("row_no")).withColumn(
        "cells", F.array_repeat(F.col("row_no").cast("string"), 5))
    made = [r["count"] for r in unpivot_sheets(sheets, columns, rows).groupBy(
        F.spark_partition_id().alias("task")).count().collect()]
    assert sum(made) == 40 * 5 * 10
    assert max(made) <= sum(made) / 2
