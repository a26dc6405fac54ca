"""Ranking moves and suppliers, against the plain reading and small made-up tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
import rule_reading as ref
from test_against_reading import check_rows

from tradeatlas.plans import markets


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_ranking_moves(spark, folder):
    t = ref.load(folder)
    want = []
    for panel, sheets in t["sheets"].groupby("panel_id"):
        old = None
        for s in sheets.sort_values(["received_at", "sheet_id"]).itertuples():
            only = t | {"sheets": t["sheets"][t["sheets"].sheet_id == s.sheet_id]}
            new = s.sheet_id, {r["feature_id"]: r for r in ref.top_k(only, panel) if r["rank"]}
            for f in sorted(old[1].keys() | new[1].keys()) if old else ():
                a, b = old[1].get(f, {}), new[1].get(f, {})
                if a.get("rank") != b.get("rank"):
                    want.append({"sheet_id": s.sheet_id, "previous_sheet_id": old[0], "panel_id": panel, "feature_id": f,
                                 "admin": (a or b)["admin"], "old_rank": a.get("rank"), "new_rank": b.get("rank"),
                                 "old_value": a.get("exports"), "new_value": b.get("exports")})
            old = new
    got = [r.asDict() for r in markets.ranking_moves(spark, folder).collect()]
    check_rows(got, want, ["sheet_id", "feature_id"], list(got[0]) if got else [])


def plain_suppliers(t):
    names = sorted(set(t["country_shapes"].admin))
    newest = {}
    for p in t["panels"].itertuples():
        sheet = ref.current_sheet(t, p.panel_id)
        if sheet is not None:
            at = t["sheets"][t["sheets"].sheet_id == sheet].received_at.iloc[0]
            newest[p.exporter] = max(newest.get(p.exporter, (at, -1, None)), (at, p.panel_id, sheet))
    values = defaultdict(dict)
    for exporter, (_, _, sheet_id) in newest.items():
        sheet = ref.Sheet(t, sheet_id)
        crosswalk, owner = ref.crosswalk(sheet, names), {}
        for admin, country in crosswalk.items():
            owner[country] = min(owner.get(country, (9, "")), (-ref.score(country, admin), admin))
        for country, (_, admin) in owner.items():
            if country != "World" and (country, "Total", "USD m") in sheet.catalog:
                months = {dt.date(p.year, p.month, 1): v for p, v in
                          zip(sheet.periods(), sheet.series((country, "Total", "USD m"))) if p}
                for month, value in months.items():
                    if value is not None:
                        values[admin, month][exporter] = value
    for (admin, month), found in values.items():
        total = sum(found.values())
        for rank, (exporter, value) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0])), 1):
            yield {"admin": admin, "month": month, "exporter": exporter, "value": value, "rank": rank,
                   "share": value / total if total else None}


def test_suppliers(spark, folder):
    got = [r.asDict() for r in markets.destination_suppliers(spark, folder).collect()]
    check_rows(got, list(plain_suppliers(ref.load(folder))), ["admin", "month", "exporter"], ["value", "share", "rank"])
