"""Small input folders built by tests (all names and numbers are made up)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

SQUARE = '{"type":"Polygon","coordinates":[[[-10,10],[-10,-10],[10,-10],[10,10],[-10,10]]]}'


def write_panel(folder: str, series: dict, dates=None, exporter: str = "China",
                shapes=None, extra_headers=(), panel_id: int = 7, sheet_id: int = 70,
                date_header: str = "Date") -> str:
    """One panel with one sheet.  ``series`` maps header -> list of cell texts."""
    os.makedirs(folder, exist_ok=True)
    headers = ([date_header] if dates is not None else []) + list(series) + list(extra_headers)
    n_rows = max(len(v) for v in series.values())
    rows = []
    for i in range(n_rows):
        cells = [dates[i]] if dates is not None else []
        cells += [v[i] if i < len(v) else "" for v in series.values()]
        rows.append(cells)
    names = shapes if shapes is not None else sorted(
        {h.split(", ")[3] for h in series} | {exporter})
    tables = {
        "panels": pa.table({"panel_id": [panel_id], "exporter": [exporter], "title": ["t"],
                            "unit_label": ["USD m"],
                            "created_at": [dt.datetime(2020, 1, 1)]}),
        "sheets": pa.table({"sheet_id": [sheet_id], "panel_id": [panel_id], "file_name": ["f.csv"],
                            "received_at": [dt.datetime(2024, 1, 1)]}),
        "sheet_columns": pa.table({"sheet_id": [sheet_id] * len(headers),
                                   "col_no": pa.array(range(len(headers)), pa.int32()),
                                   "header": headers}),
        "sheet_rows": pa.table({"sheet_id": [sheet_id] * len(rows),
                                "row_no": pa.array(range(len(rows)), pa.int32()),
                                "cells": rows}),
        "country_shapes": pa.table({"feature_id": list(range(len(names))), "admin": names,
                                    "iso_a3": [None] * len(names), "continent": ["x"] * len(names),
                                    "source_file": ["a.shp"] * len(names),
                                    "geometry": [SQUARE] * len(names)}),
    }
    for name, table in tables.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
