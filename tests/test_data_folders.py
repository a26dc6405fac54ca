"""Raw CSV files and maps of delivered folders, against Python's csv module and the plain reading."""

from __future__ import annotations

import csv
import io
import struct

import pandas as pd
import pyarrow.parquet as pq
import pytest
import rule_reading as ref

from tradeatlas.plans import folders
from tradeatlas.sources.data_folders import delivered_csv_lines, incomplete_folders
from tradeatlas.sources.shapefile import delivered_boundaries
from tradeatlas.sources.wide_csv import csv_fields, csv_records, scan_wide_csv, text_lines

# An invented file: line breaks, commas and quotes in cells, blank lines inside and outside quotes.
FILE = ('Date,"Exports, Autos, Total, Kelm, North, USD m",Notes\r\n\r\n2024-01-31,"1","a ""b""\r\n\r\n , c"\r\n  \r\n'
        '2024-02-29,2\r\n2024-03-31,"3",""\r\n2024-04-30,"","x\r\n"\r\n\r\n')


def read_csv(text):
    rows = csv.reader(io.StringIO(text, newline=""))
    return [row for row in rows if len(row) > 1 or (row and row[0].strip())]


def data_files(spark, files):
    return spark.createDataFrame([(i, name, bytearray(data)) for i, name, data in files],
                                 "folder_id bigint, file_name string, content binary")


@pytest.mark.parametrize("split_bytes", ["128m", "7"])
def test_quoted_line_breaks_in_any_splits(spark, tmp_path, split_bytes):
    for i in range(3):
        (tmp_path / f"{i}.csv").write_bytes(("﻿" * (i == 1) + FILE.replace("Kelm", f"Kelm{i}")).encode())
    (tmp_path / "open.csv").write_bytes((FILE + '"no end\n\n').encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = csv_records(text_lines(spark, str(tmp_path))).select("file", "record_no", csv_fields("line"))
        found = {(f.rsplit("/", 1)[-1], n): cells for f, n, cells in lines.collect()}
        columns, rows = (t.collect() for t in scan_wide_csv(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = {(f"{i}.csv", n): row for i in range(3) for n, row in enumerate(read_csv(FILE.replace("Kelm", f"Kelm{i}")))}
    assert found == want | {("open.csv", None): None}
    assert len(columns) == 9 and len(rows) == 12


def test_delivered_files_equal_the_csv_module(spark, data_root):
    files = pq.read_table(f"{data_root}/sf0.1/data_files.parquet").to_pylist()
    table = spark.read.parquet(f"{data_root}/sf0.1/data_files.parquet")
    got = {(r.folder_id, r.record_no): r.cells for r in delivered_csv_lines(table).select(
        "folder_id", "record_no", csv_fields("line").alias("cells")).collect()}
    want = {(f["folder_id"], n): row for f in files if f["file_name"].lower().endswith(".csv")
            for n, row in enumerate(read_csv(f["content"].decode()))}
    assert got == want


def test_unreadable_files_are_reported(spark, tmp_path):
    files = [(1, "a.CSV", FILE.encode()), (2, "b.csv", b"Date,x\n1,\xff\n"), (3, "c.csv", b'Date,"x\n1,2\n'),
             (4, "d.txt", b"Date"), (5, "e.csv", b"")]
    data_files(spark, files).write.parquet(str(tmp_path / "data_files.parquet"))
    paths = folders.ingest_data_folders_to(spark, str(tmp_path), str(tmp_path / "out"))
    bad = {r.folder_id: r.problem for r in spark.read.parquet(paths["unreadable_files"]).collect()}
    assert bad == {2: "not UTF-8", 3: "ends inside quotes"}
    rows = spark.read.parquet(paths["observations"]).orderBy("row_ord").collect()
    assert [(r.folder_id, r.country, r.value) for r in rows] == [(1, "Kelm, North", v) for v in (1.0, 2.0, 3.0, None)]


def test_maps_equal_the_plain_reading(spark, data_root):
    folder = f"{data_root}/sf0.1"
    files = pq.read_table(f"{folder}/data_files.parquet").to_pylist()
    table = spark.read.parquet(f"{folder}/data_files.parquet")
    features = delivered_boundaries(table).filter("missing is null").toPandas()
    got = {}
    for r in folders.map_from_data_folder(spark, folder).collect():
        got.setdefault(r.folder_id, {})[r.map_ord] = r
    incomplete = {r.folder_id for r in incomplete_folders(table).collect()}
    kinds = {f["folder_id"]: set() for f in files}
    for f in files:
        kinds[f["folder_id"]].add(f["file_name"].rsplit(".", 1)[-1].lower())
    assert incomplete == {i for i, k in kinds.items() if not k >= {"csv", "shp", "dbf", "cpg"}} and set(got) == set(kinds) - incomplete
    for i in got:
        (text,) = (f["content"].decode() for f in files
                   if f["folder_id"] == i and f["file_name"].lower().endswith(".csv"))
        header, *rows = read_csv(text)
        own = features[features.folder_id == i]
        tables = {"sheets": pd.DataFrame({"sheet_id": [i], "panel_id": i, "received_at": 0}),
                  "panels": pd.DataFrame({"panel_id": [i], "exporter": "China"}),
                  "sheet_columns": pd.DataFrame({"sheet_id": i, "col_no": range(len(header)), "header": header}),
                  "sheet_rows": pd.DataFrame({"sheet_id": i, "row_no": range(len(rows)), "cells": rows}),
                  "country_shapes": own.rename(columns={"record_no": "feature_id"})}
        want = ref.choropleth(tables, i)
        assert [(r["map_ord"], r["admin"], r["exports"], r["note"], r["custom_color"]) for r in want] == [
            tuple(got[i][n])[1:6] for n in sorted(got[i])]
        shapes = dict(zip(own.record_no, own.geometry))
        assert all((got[i][r["map_ord"]].polygons is None) == (shapes[r["feature_id"]] is None) for r in want)


def test_holes_belong_to_the_smallest_ring_around_them(spark, tmp_path):
    def square(low, high, hole=False):
        ring = [(low, low), (low, high), (high, high), (high, low), (low, low)]
        return ring[::-1] if hole else ring

    rings = [square(0., 9.), square(3., 6.), square(20., 21.), square(2., 7., True), square(4., 5., True)]
    points = [p for ring in rings for p in ring]
    body = struct.pack("<i4d2i5i", 5, 0, 0, 21, 21, 5, len(points), 0, 5, 10, 15, 20)
    body += b"".join(struct.pack("<2d", *p) for p in points)
    shp = bytes(100) + struct.pack(">2i", 1, len(body) // 2) + body + struct.pack(">2i", 2, 2) + struct.pack("<i", 0)
    field = b"ADMIN".ljust(11, b"\0") + b"C" + bytes(4) + bytes([12]) + bytes(15)
    names = [b" " + n.encode("latin-1").ljust(12) for n in ("Kélm", "China")]
    dbf = bytes(4) + struct.pack("<IHH", 2, 65, 13) + bytes(20) + field + b"\r" + b"".join(names)
    text = "Date,\"Exports, Autos, Total, Kélm, USD m\"\n2024-01-31,5\n"
    files = [(1, "a.csv", text.encode()), (1, "b.SHP", shp), (1, "b.dbf", dbf), (1, "b.cpg", b"ISO-8859-1"),
             (2, "a.csv", text.encode()), (2, "b.shp", shp), (2, "b.cpg", b"")]
    data_files(spark, files).write.parquet(str(tmp_path / "data_files.parquet"))
    paths = folders.map_from_data_folder_to(spark, str(tmp_path), str(tmp_path / "out"))
    assert [tuple(r) for r in spark.read.parquet(paths["incomplete_folders"]).collect()] == [(2, ["dbf"])]
    first, second = spark.read.parquet(paths["maps"]).orderBy("map_ord").collect()
    plain = [[[list(p) for p in ring] for ring in polygon] for polygon in
             ([rings[0], rings[3]], [rings[1], rings[4]], [rings[2]])]
    assert (first.admin, first.exports, first.polygons) == ("Kélm", 5.0, plain)
    assert (second.admin, second.note, second.polygons) == ("China", "Exporter (no data)", None)
