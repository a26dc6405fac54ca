"""Maps published after each delivery, against the plain reading, with stops and repeats."""

from __future__ import annotations

import os

import pytest
import rule_reading as ref
from test_against_reading import check_rows

from tradeatlas.plans.maps import choropleth_all_selections
from tradeatlas.session import fresh_path
from tradeatlas.streaming import publishing

KEY = ["sheet_id", "export_type", "value_type", "feature_id"]
SHOWN = ["exports", "note", "custom_color"]


def plain_changes(t):
    for panel, sheets in t["sheets"].groupby("panel_id"):
        old = {}
        for sheet_id in sheets.sort_values(["received_at", "sheet_id"]).sheet_id:
            only = t | {"sheets": t["sheets"][t["sheets"].sheet_id == sheet_id]}
            types, measures = ref.options(ref.Sheet(t, sheet_id))
            new = {(et, vt, r["feature_id"]): r for et in types for vt in measures
                   for r in ref.choropleth(only, panel, et, vt)}
            for key in old.keys() | new.keys():
                a, b = old.get(key), new.get(key)
                change = "added" if not a else "removed" if not b else "changed"
                if change != "changed" or any(a[c] != b[c] for c in SHOWN):
                    yield {"sheet_id": sheet_id, "export_type": key[0], "value_type": key[1], "feature_id": key[2],
                           "panel_id": panel, "admin": (b or a)["admin"], "change": change,
                           **{c: b and b[c] for c in SHOWN}}
            old = new


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def files_below(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_equal_the_plain_reading(spark, data_root, folder):
    got = rows_of(publishing.publish_new_deliveries(spark, f"{data_root}/{folder}"))
    want = list(plain_changes(ref.load(f"{data_root}/{folder}")))
    assert len(got) == len(want)
    check_rows(got, want, KEY, ["panel_id", "admin", "change", *SHOWN])


def test_runs_and_stops_do_not_matter(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    whole, cut = fresh_path(spark, "whole"), fresh_path(spark, "cut")
    assert publishing.publish_new_deliveries_run(spark, folder, whole)
    sheets = publishing.Tables(spark, folder).sheets
    assert publishing.delivery_cuts(sheets, 1) == [None]
    first = publishing.delivery_cuts(sheets, 2)[0]
    assert publishing.publish_new_deliveries_run(spark, folder, cut, first)
    seen = publishing.published_maps(spark, cut).collect()
    write = publishing.overwrite_run

    def stop_before_commit(rows, path):
        if path.endswith("processed"):
            raise RuntimeError("stopped before the commit")
        write(rows, path)

    with monkeypatch.context() as patch:
        patch.setattr(publishing, "overwrite_run", stop_before_commit)
        with pytest.raises(RuntimeError, match="stopped"):
            publishing.publish_new_deliveries_run(spark, folder, cut)
    assert sorted(publishing.published_maps(spark, cut).collect(), key=repr) == sorted(seen, key=repr)
    before = files_below(f"{cut}/maps/run=after-0-sheets")
    assert publishing.publish_new_deliveries_run(spark, folder, cut)
    assert files_below(f"{cut}/maps/run=after-0-sheets") == before

    for table in (publishing.published_changes, publishing.published_maps):
        assert sorted(table(spark, cut).collect(), key=repr) == sorted(table(spark, whole).collect(), key=repr)
    maps = publishing.published_maps(spark, whole)
    expected = choropleth_all_selections(spark, folder).select(*maps.columns)
    assert sorted(maps.collect(), key=repr) == sorted(expected.collect(), key=repr)

    written = files_below(cut)
    assert publishing.publish_new_deliveries_run(spark, folder, cut) is None
    assert files_below(cut) == written
