"""Map, ranking and history semantics on small panels built by the tests."""

from __future__ import annotations

import os

from builders import write_panel
from tradeatlas.plans import maps, sheets
from tradeatlas.functions.scales import COLOR_RAMP

GREY = "#dddddd"


def usd(country):
    return f"Exports, Autos, Total, {country}, USD m"


def five_values(folder):
    # last row holds null, 0, 1, 7, 15
    values = {"Alpha": "", "Bravo": "0", "Charlie": "1", "Delta": "7", "Echo": "15"}
    return write_panel(folder, {usd(c): ["3", v] for c, v in values.items()},
                       dates=["2024-06-30", "2024-07-31"])


def by_admin(df):
    return {r.admin: r for r in df.collect()}


def test_choropleth_bins_notes_and_exporter(spark, scratch):
    d = five_values(scratch)
    rows = by_admin(maps.choropleth_table(spark, d))
    assert set(rows) == {"Alpha", "Bravo", "Charlie", "Delta", "Echo", "China"}
    assert (rows["Alpha"].custom_color, rows["Alpha"].note) == (GREY, "No Data")
    assert (rows["Bravo"].custom_color, rows["Bravo"].note, rows["Bravo"].color_bin) == (GREY, "", None)
    assert [rows[a].color_bin for a in ("Charlie", "Delta", "Echo")] == [0, 33, 49]
    assert rows["Echo"].custom_color == COLOR_RAMP[49]
    assert rows["China"].note == "Exporter (no data)" and rows["China"].map_ord == 5


def test_top_k_and_reset(spark, scratch):
    d = five_values(scratch)
    top = by_admin(maps.top_k_highlight(spark, d))
    assert [top[a].color_bin for a in ("Bravo", "Charlie", "Delta", "Echo")] == [0, 12, 37, 49]
    assert [top[a].rank for a in ("Echo", "Delta", "Charlie", "Bravo")] == [1, 2, 3, 4]
    assert top["Alpha"].custom_color == GREY and top["Alpha"].rank is None
    reset = by_admin(maps.reset_colors(spark, d))
    assert [reset[a].color_bin for a in ("Bravo", "Charlie", "Delta", "Echo")] == [0, 12, 37, 49]


def test_top_k_minus_one_and_ties(spark, scratch):
    d = write_panel(os.path.join(scratch, "a"), {usd("Aa"): ["-1"], usd("Bb"): ["1"], usd("Cc"): ["15"]})
    top = by_admin(maps.top_k_highlight(spark, d))
    assert [top[a].color_bin for a in ("Aa", "Bb", "Cc")] == [0, 0, 49]
    names = [f"Name{chr(65 + i)}x" for i in range(16)]
    d = write_panel(os.path.join(scratch, "b"), {usd(n): ["5"] for n in names})
    top = maps.top_k_highlight(spark, d).filter("rank is not null").orderBy("rank").collect()
    assert [r.admin for r in top] == sorted(names)[:15]


def test_top_k_without_candidates(spark, scratch):
    d = write_panel(scratch, {usd("Alpha"): [""], usd("Bravo"): ["NA"]})
    rows = maps.top_k_highlight(spark, d).collect()
    assert rows and all(r.custom_color == GREY and r.rank is None for r in rows)


def test_dimension_options_defaults(spark, scratch):
    d = write_panel(os.path.join(scratch, "a"), {
        "Exports, Autos, EV, Peru, USD m": ["1"], "Exports, Autos, ICE, Peru, % of total": ["1"]})
    opts = sheets.dimension_options(spark, d).orderBy("dimension", "position").collect()
    got = {}
    for r in opts:
        got.setdefault(r.dimension, []).append(r.value)
    assert got == {"country": ["Peru"], "export_type": ["Total", "EV", "ICE"],
                   "value_type": ["% of total", "USD m"]}
    d = write_panel(os.path.join(scratch, "b"), {
        "Exports, Autos, Total, Peru, USD m": ["1"], "Exports, Autos, EV, Peru, USD m": ["1"]})
    types = [r.value for r in sheets.dimension_options(spark, d)
             .filter("dimension = 'export_type'").orderBy("position").collect()]
    assert types == ["EV", "Total"]


def test_exporter_with_own_series_is_not_appended(spark, scratch):
    d = write_panel(scratch, {usd("China"): ["4"], usd("Alpha"): ["2"]})
    rows = by_admin(maps.choropleth_table(spark, d))
    assert rows["China"].exports == 4.0 and rows["China"].note == "Exporter (no data)"
    assert len(rows) == 2
