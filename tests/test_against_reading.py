"""Map, ranking, history and request jobs against a plain-Python reading of the rules."""

from __future__ import annotations

import math
from decimal import Decimal
import os

import pytest

import rule_reading as ref
from tradeatlas.plans import maps


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def check_rows(got, want, key, cols):
    g = {tuple(r[k] for k in key): r for r in got}
    w = {tuple(r[k] for k in key): r for r in want}
    assert set(g) == set(w)
    for k in w:
        for c in cols:
            assert close(g[k][c], w[k][c]), (k, c, g[k][c], w[k][c])


@pytest.fixture(scope="module")
def tables(data_root):
    return {f: ref.load(os.path.join(data_root, f)) for f in ("sf0.01", "sf0.1")}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_choropleth(spark, data_root, tables, folder):
    t = tables[folder]
    got = [r.asDict() for r in maps.choropleth_table(spark, os.path.join(data_root, folder)).collect()]
    want = []
    for p in sorted(set(t["sheets"].panel_id)):
        want += [dict(r, panel_id=p) for r in ref.choropleth(t, p)]
    check_rows(got, want, ["panel_id", "feature_id"],
               ["map_ord", "admin", "exports", "exports_log", "note", "color_bin", "custom_color"])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_top_k(spark, data_root, tables, folder):
    t = tables[folder]
    got = [r.asDict() for r in maps.top_k_highlight(spark, os.path.join(data_root, folder)).collect()]
    want = []
    for p in sorted(set(t["sheets"].panel_id)):
        want += [dict(r, panel_id=p) for r in ref.top_k(t, p)]
    check_rows(got, want, ["panel_id", "feature_id"],
               ["admin", "exports", "exports_log", "rank", "color_bin", "custom_color"])


def csv_number(x):
    if x is None:
        return None
    text = format(Decimal(repr(x)), "f")
    return text[:-2] if text.endswith(".0") else text


def csv_line(*fields):
    return ",".join("" if f is None else '"' + str(f).replace('"', '""') + '"' for f in fields)


def panels_of(t):
    return sorted(set(t["sheets"].panel_id))


def test_matching_views(spark, data_root, tables):
    from tradeatlas.plans import matching

    t = tables["sf0.1"]
    d = os.path.join(data_root, "sf0.1")
    names = sorted(set(t["country_shapes"].admin))
    cws = {p: ref.crosswalk(ref.Sheet(t, ref.current_sheet(t, p)), names) for p in panels_of(t)}
    got = {(r.panel_id, r.position): r.admin for r in matching.matched_names(spark, d).collect()}
    want = {(p, i): a for p, cw in cws.items() for i, a in enumerate(sorted(cw))}
    assert got == want
    got = {(r.panel_id, r.country): (r.n_admins, list(r.admins))
           for r in matching.many_to_one_matches(spark, d).collect()}
    want = {}
    for p, cw in cws.items():
        by = {}
        for a, c in cw.items():
            by.setdefault(c, []).append(a)
        want.update({(p, c): (len(v), sorted(v)) for c, v in by.items() if len(v) >= 2})
    assert got == want
    got = {(r.panel_id, r.map_ord): (r.feature_id, r.admin, r.country, r.appended)
           for r in maps.map_features(spark, d).collect()}
    want = {}
    for p, cw in cws.items():
        rows, _ = ref.map_rows(t, p, None, cw)
        want.update({(p, i): (f, a, c, ap) for i, (f, a, c, ap) in enumerate(rows)})
    assert got == want
    got = {r.panel_id: (r.exporter, r.matched_country, r.appended, r.has_feature)
           for r in maps.exporter_self_series(spark, d).collect()}
    want = {}
    for p, cw in cws.items():
        exporter = t["panels"][t["panels"].panel_id == p].exporter.iloc[0]
        rows, _ = ref.map_rows(t, p, None, cw)
        want[p] = (exporter, cw.get(exporter), any(ap for *_, ap in rows), exporter in names)
    assert got == want
    # connected components with a plain union-find
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for cw in cws.values():
        for a, c in cw.items():
            parent[find(("admin", a))] = find(("country", c))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        label = min(n for k, n in members if k == "admin")
        for k, n in members:
            want[(k, n)] = (label, len(members))
    got = {(r.kind, r.name): (r.group_admin, r.group_size)
           for r in matching.destination_spelling_groups(spark, d).collect()}
    assert got == want


def test_all_selections_legend_and_reset(spark, data_root, tables):
    t = tables["sf0.01"]
    d = os.path.join(data_root, "sf0.01")
    want_map, want_top, want_legend, want_reset = [], [], {}, []
    for p in panels_of(t):
        types, measures = ref.options(ref.Sheet(t, ref.current_sheet(t, p)))
        for et in types:
            for vt in measures:
                rows = ref.choropleth(t, p, et, vt)
                want_map += [dict(r, panel_id=p, export_type=et, value_type=vt) for r in rows]
                logs = [r["exports_log"] for r in rows if r["exports_log"] is not None]
                if rows:
                    want_legend[(p, et, vt)] = (min(logs), max(logs)) if logs else (None, None)
                want_top += [dict(r, panel_id=p, export_type=et, value_type=vt)
                             for r in ref.top_k(t, p, et, vt)]
        top = ref.top_k(t, p)
        fin = [r["exports_log"] for r in top if r["exports_log"] is not None and math.isfinite(r["exports_log"])]
        lo, hi = (min(fin), max(fin)) if fin else (None, None)
        for r in top:
            b = ref.bin_of(r["exports_log"], lo, hi)
            want_reset.append({"panel_id": p, "feature_id": r["feature_id"], "color_bin": b,
                               "custom_color": ref.GREY if b is None else ref.COLOR_RAMP[b]})
    key = ["panel_id", "export_type", "value_type", "feature_id"]
    check_rows([r.asDict() for r in maps.choropleth_all_selections(spark, d).collect()], want_map,
               key, ["map_ord", "exports", "exports_log", "note", "color_bin", "custom_color"])
    check_rows([r.asDict() for r in maps.top_k_all_selections(spark, d).collect()], want_top,
               key, ["exports", "exports_log", "rank", "color_bin", "custom_color"])
    got = {(r.panel_id, r.export_type, r.value_type): (r.lo, r.hi)
           for r in maps.legend_range(spark, d).collect()}
    assert set(got) == set(want_legend)
    for k, (lo, hi) in want_legend.items():
        assert close(got[k][0], lo) and close(got[k][1], hi)
    check_rows([r.asDict() for r in maps.reset_colors(spark, d).collect()], want_reset,
               ["panel_id", "feature_id"], ["color_bin", "custom_color"])


def test_feed_choropleth(spark, data_root, tables):
    d = os.path.join(data_root, "sf0.01")
    t = tables["sf0.01"]
    f = ref.feed_table(d)
    want = []
    for p in sorted(set(f.panel_id)):
        want += [dict(r, panel_id=p) for r in ref.feed_choropleth(t, f, p)]
    check_rows([r.asDict() for r in maps.feed_choropleth_table(spark, d).collect()], want,
               ["panel_id", "feature_id"],
               ["map_ord", "admin", "exports", "exports_log", "note", "color_bin", "custom_color"])
