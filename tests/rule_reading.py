"""A plain-Python reading of the dashboard rules, used as a brute-force check.

It works on whole small tables in memory, one panel at a time, exactly as the
rules are worded, with no concern for scale.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from difflib import SequenceMatcher

import duckdb
import numpy as np

from tradeatlas.functions.scales import COLOR_RAMP

PATTERNS = [(re.compile(r"Exports, Autos, (\w+), (.*?), USD m"), "USD m"),
            (re.compile(r"Exports, Autos, (\w+), (.*?), % of total"), "% of total")]
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
GREY = "#dddddd"


def load(data_dir):
    con = duckdb.connect()
    t = {n: con.sql(f"select * from '{data_dir}/{n}.parquet'").df() for n in
         ["sheets", "sheet_columns", "sheet_rows", "country_shapes", "panels", "view_requests"]}
    return t


def decode(header):
    for pat, vt in PATTERNS:
        m = pat.match(header)
        if m:
            return m.group(2), m.group(1), vt
    return None


def number(cell):
    if cell is None:
        return None
    text = cell.strip()
    if not NUMBER.fullmatch(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def period(cell):
    if cell is None:
        return None
    text = cell.strip()
    for pat, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
                                                             "%Y-%m-%d %H:%M:%S"),
                     (r"\d{4}-\d{2}", "%Y-%m")):
        if re.fullmatch(pat, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


_SHEETS: dict = {}


def Sheet(t, sheet_id):
    key = (id(t), sheet_id)
    if key not in _SHEETS:
        _SHEETS[key] = _Sheet(t, sheet_id)
    return _SHEETS[key]


class _Sheet:
    def __init__(self, t, sheet_id):
        cols = t["sheet_columns"][t["sheet_columns"].sheet_id == sheet_id].sort_values("col_no")
        rows = t["sheet_rows"][t["sheet_rows"].sheet_id == sheet_id].sort_values("row_no")
        self.catalog, self.countries = {}, set()
        self.date_col = None
        for c, h in zip(cols.col_no, cols.header):
            d = decode(h)
            if d:
                self.catalog[d] = c
                self.countries.add(d[0])
            elif self.date_col is None and re.search("date", h, re.I):
                self.date_col = c
        for c, h in zip(cols.col_no, cols.header):
            if re.search("date", h, re.I):
                self.date_col = c
                break
        self.rows = [list(cells) for cells in rows.cells]

    def cell(self, row, col):
        return self.rows[row][col] if col < len(self.rows[row]) else None

    def series(self, key):
        col = self.catalog[key]
        return [number(self.cell(i, col)) for i in range(len(self.rows))]

    def periods(self):
        if self.date_col is None:
            return [None] * len(self.rows)
        return [period(self.cell(i, self.date_col)) for i in range(len(self.rows))]


def score(c, a):
    return SequenceMatcher(None, c, a, autojunk=False).ratio()


_CROSSWALKS: dict = {}


def crosswalk(sheet, names):
    key = (frozenset(sheet.countries), tuple(names))
    if key in _CROSSWALKS:
        return _CROSSWALKS[key]
    out = _CROSSWALKS[key] = {}
    for a in names:
        best = max(((score(c, a), c) for c in sheet.countries), default=None)
        if best and best[0] >= 0.7:
            out[a] = best[1]
    return out


def current_sheet(t, panel_id, at=None):
    s = t["sheets"][t["sheets"].panel_id == panel_id]
    if at is not None:
        s = s[s.received_at <= at]
    if len(s) == 0:
        return None
    return int(s.sort_values(["received_at", "sheet_id"]).sheet_id.iloc[-1])


def map_rows(t, panel_id, sheet, cw):
    shapes = t["country_shapes"].sort_values("feature_id")
    exporter = t["panels"][t["panels"].panel_id == panel_id].exporter.iloc[0]
    rows = [(f, a, cw[a], False) for f, a in zip(shapes.feature_id, shapes.admin) if a in cw]
    if not any(a == exporter for _, a, _, _ in rows):
        rows += [(f, a, None, True) for f, a in zip(shapes.feature_id, shapes.admin) if a == exporter]
    return rows, exporter


def bin_of(v, lo, hi):
    if v is None:
        return None
    if v == -math.inf or hi == lo:
        return 0
    norm = min(max((v - lo) / (hi - lo), 0.0), 1.0)
    return int(np.round(norm * 49))


def choropleth(t, panel_id, et="Total", vt="USD m", at=None):
    sheet_id = current_sheet(t, panel_id, at)
    if sheet_id is None:
        return []
    sheet = Sheet(t, sheet_id)
    cw = crosswalk(sheet, sorted(set(t["country_shapes"].admin)))
    rows, exporter = map_rows(t, panel_id, sheet, cw)
    out = []
    for ord_, (f, a, c, appended) in enumerate(rows):
        key = (c, et, vt)
        x = sheet.series(key)[-1] if (c is not None and key in sheet.catalog and sheet.rows) else None
        log = (math.log1p(x) if x is not None and x > 0 else None) if vt == "USD m" else x
        note = "Exporter (no data)" if a == exporter else ("No Data" if x is None else "")
        out.append({"map_ord": ord_, "feature_id": f, "admin": a, "exports": x,
                    "exports_log": log, "note": note})
    logs = [r["exports_log"] for r in out if r["exports_log"] is not None]
    lo, hi = (min(logs), max(logs)) if logs else (None, None)
    for r in out:
        r["color_bin"] = bin_of(r["exports_log"], lo, hi)
        r["custom_color"] = GREY if r["color_bin"] is None else COLOR_RAMP[r["color_bin"]]
    return out


def top_k(t, panel_id, et="Total", vt="USD m", k=15, at=None):
    sheet_id = current_sheet(t, panel_id, at)
    if sheet_id is None:
        return []
    sheet = Sheet(t, sheet_id)
    cw = crosswalk(sheet, sorted(set(t["country_shapes"].admin)))
    rows, _ = map_rows(t, panel_id, sheet, cw)
    out = []
    for f, a, c, appended in rows:
        key = (c, et, vt)
        x = sheet.series(key)[-1] if (c is not None and key in sheet.catalog and sheet.rows) else None
        if vt == "USD m":
            log = None if x is None else (math.log1p(x) if x > -1 else (-math.inf if x == -1 else None))
        else:
            log = x
        out.append({"feature_id": f, "admin": a, "exports": x, "exports_log": log})
    cands = sorted([r for r in out if r["exports_log"] is not None],
                   key=lambda r: (-r["exports"], r["admin"], r["feature_id"]))[:k]
    for i, r in enumerate(cands):
        r["rank"] = i + 1
    fin = [r["exports_log"] for r in cands if math.isfinite(r["exports_log"])]
    lo, hi = (min(fin), max(fin)) if fin else (None, None)
    for r in out:
        r.setdefault("rank", None)
        r["color_bin"] = bin_of(r["exports_log"], lo, hi) if r["rank"] else None
        r["custom_color"] = GREY if r["color_bin"] is None else COLOR_RAMP[r["color_bin"]]
    return out


def history(t, sheet_id, admin, et="Total", vt="USD m", n=24):
    sheet = Sheet(t, sheet_id)
    cw = crosswalk(sheet, sorted(set(t["country_shapes"].admin)))
    c = cw.get(admin)
    if c is None or (c, et, vt) not in sheet.catalog:
        return []
    values, periods = sheet.series((c, et, vt)), sheet.periods()
    start = max(0, len(values) - n)
    out = []
    for i, row in enumerate(range(start, len(values))):
        if sheet.date_col is None:
            date = str(row)
        else:
            date = periods[row].strftime("%Y-%m-%d") if periods[row] else None
        v = values[row]
        out.append({"index": i, "date": date, "exports": None if v is None else round(v, 1) + 0.0})
    return out


def options(sheet):
    types = sorted({k[1] for k in sheet.catalog})
    measures = sorted({k[2] for k in sheet.catalog})
    if "Total" not in types:
        types = ["Total"] + types
    if "USD m" not in measures:
        measures = ["USD m"] + measures
    return types, measures


def feed_table(data_dir):
    con = duckdb.connect()
    return con.sql(f"""
        SELECT panel_id, destination AS country, export_type, measure AS value_type, period,
               arg_max_null(CASE WHEN isnan(value) THEN NULL ELSE value END, (loaded_at, record_id)) AS value
        FROM '{data_dir}/export_records.parquet'
        WHERE destination IS NOT NULL AND export_type IS NOT NULL AND period IS NOT NULL
          AND measure IN ('USD m', '% of total')
        GROUP BY ALL""").df()


class _FeedSheet:
    """The feed of one panel dressed as a sheet: candidates and latest-month values."""

    def __init__(self, feed, panel_id):
        f = feed[feed.panel_id == panel_id]
        self.countries = set(f.country)
        last = f.period.max()
        at = f[f.period == last]
        self.values = {(c, e, v): (None if x != x else x) for c, e, v, x in
                       zip(at.country, at.export_type, at.value_type, at.value)}


def feed_choropleth(t, feed, panel_id):
    sheet = _FeedSheet(feed, panel_id)
    cw = crosswalk(sheet, sorted(set(t["country_shapes"].admin)))
    shapes = t["country_shapes"].sort_values("feature_id")
    exporter = t["panels"][t["panels"].panel_id == panel_id].exporter.iloc[0]
    rows = [(f, a, cw[a]) for f, a in zip(shapes.feature_id, shapes.admin) if a in cw]
    if not any(a == exporter for _, a, _ in rows):
        rows += [(f, a, None) for f, a in zip(shapes.feature_id, shapes.admin) if a == exporter]
    out = []
    for ord_, (f, a, c) in enumerate(rows):
        x = sheet.values.get((c, "Total", "USD m"))
        log = math.log1p(x) if x is not None and x > 0 else None
        note = "Exporter (no data)" if a == exporter else ("No Data" if x is None else "")
        out.append({"map_ord": ord_, "feature_id": f, "admin": a, "exports": x,
                    "exports_log": log, "note": note})
    logs = [r["exports_log"] for r in out if r["exports_log"] is not None]
    lo, hi = (min(logs), max(logs)) if logs else (None, None)
    for r in out:
        r["color_bin"] = bin_of(r["exports_log"], lo, hi)
        r["custom_color"] = GREY if r["color_bin"] is None else COLOR_RAMP[r["color_bin"]]
    return out
