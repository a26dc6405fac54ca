"""Maps on screen and downloaded files of every request, against the plain reading of the rules."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import pytest
import rule_reading as ref
from test_against_reading import check_rows

from tradeatlas.operators.observations import carried_forward
from tradeatlas.plans import request_files
from tradeatlas.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(data_root):
    return ref.load(f"{data_root}/sf0.01")


def test_values_are_carried_over_ties_and_empty_days(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("a", day, 2, None), ("a", day, 1, "x"), ("a", day + dt.timedelta(days=3), 0, None),
            ("a", day + dt.timedelta(days=9), 0, "y"), ("a", day + dt.timedelta(days=9, hours=1), 0, None),
            ("b", day + dt.timedelta(days=9), 0, None)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, o int, v string")
    got = {(r.k, r.t, r.o): r.v for r in carried_forward(df, ["k"], "t", ["o"], "v").collect()}
    assert [got[r[:3]] for r in rows] == ["x", "x", "x", "y", "y", None]


def shown(t, request):
    """The rows of the map that a request showed."""
    if request.action == "reset":
        r = t["view_requests"]
        earlier = r[(r.session_id == request.session_id) & (r.panel_id == request.panel_id)
                    & r.action.isin(["open", "type", "measure", "top15"])]
        earlier = [e for e in earlier.itertuples()
                   if (e.requested_at, e.request_id) < (request.requested_at, request.request_id)]
        if earlier:
            last = max(earlier, key=lambda e: (e.requested_at, e.request_id))
            rows = shown(t, last)
            if last.action == "top15":
                logs = [r["exports_log"] for r in rows if r["exports_log"] not in (None, -math.inf)]
                for r in rows:
                    place = ref.bin_of(r["exports_log"], min(logs, default=0), max(logs, default=0))
                    r["custom_color"] = ref.GREY if place is None else ref.COLOR_RAMP[place]
            return rows
    default = request.action in ("open", "reset")
    selection = ("Total", "USD m") if default else (request.export_type, request.value_type)
    rows = ref.choropleth(t, request.panel_id, *selection, at=request.requested_at)
    if request.action == "top15":
        ranked = {r["feature_id"]: r for r in ref.top_k(t, request.panel_id, *selection, at=request.requested_at)}
        rows = [r | {c: ranked[r["feature_id"]][c] for c in ("exports_log", "custom_color")} for r in rows]
    return rows


def test_maps_on_screen(spark, data_root, tables, tmp_path):
    got = [r.asDict() for r in request_files.view_request_maps(spark, f"{data_root}/sf0.01").collect()]
    requests = [r for r in tables["view_requests"].itertuples() if r.action in request_files.MAP_ACTIONS]
    want = [row | {"request_id": r.request_id} for r in requests for row in shown(tables, r)]
    assert {r.action for r in requests} == set(request_files.MAP_ACTIONS)
    check_rows(got, want, ["request_id", "feature_id"],
               ["map_ord", "admin", "exports", "exports_log", "note", "custom_color"])
    paths = request_files.view_request_maps_to(spark, f"{data_root}/sf0.01", str(tmp_path))
    files = {r.map_id: json.loads(r.value) for r in spark.read.text(paths["geojson"]).collect()}
    seen = {r.request_id: r.map_id for r in spark.read.parquet(paths["requests"]).collect()}
    rows = {}
    for r in want:
        rows.setdefault(r["request_id"], []).append((r["map_ord"], r["admin"]))
    for request_id, some in rows.items():
        features = files[seen[request_id]]["features"]
        assert [(int(f["id"]), f["properties"]["ADMIN"]) for f in features] == sorted(some)


def field(value):
    if value is None:
        return ""
    if isinstance(value, float):
        value = format(Decimal(repr(value)), "f")
        value = value.removesuffix(".0")
    return '"' + str(value).replace('"', '""') + '"'


def test_downloaded_files(spark, data_root, tables, tmp_path):
    paths = request_files.view_request_downloads_to(spark, f"{data_root}/sf0.01", str(tmp_path))
    rows = request_files.view_request_downloads(spark, f"{data_root}/sf0.01").collect()
    got, files = {}, {r.request_id: r.file_id for r in spark.read.parquet(paths["requests"]).collect()}
    for r in sorted(rows, key=lambda r: r.line_no):
        got.setdefault(r.request_id, []).append((r.line_no, r.line))
    want = {}
    for r in tables["view_requests"].itertuples():
        sheet = ref.current_sheet(tables, r.panel_id, r.requested_at)
        if r.action == "download_history":
            found = ref.history(tables, sheet, r.admin, r.export_type, r.value_type) if sheet else []
            lines = ["index,date,exports", *(",".join(map(field, (x["index"], x["date"], x["exports"]))) for x in found)]
        elif r.action == "download_ranking":
            found = ref.top_k(tables, r.panel_id, r.export_type, r.value_type, at=r.requested_at)
            found = sorted((x for x in found if x["rank"]), key=lambda x: x["rank"])
            lines = ["country,value", *(f"{field(x['admin'])},{field(x['exports'])}" for x in found)]
        else:
            continue
        want[r.request_id] = list(enumerate(lines))
    assert got == want
    request = max(want, key=lambda i: len(want[i]))
    (file,) = (tmp_path / "files" / f"file_id={files[request]}").glob("*.txt")
    assert file.read_text() == "".join(f"{line}\n" for _, line in want[request])
