"""Name matching against a brute-force reading of the score definition."""

from __future__ import annotations

import os
import re
from difflib import SequenceMatcher

import duckdb
import pytest

from builders import write_panel
from tradeatlas.operators import matching as operators
from tradeatlas.plans import matching

SERIES = [re.compile(r"Exports, Autos, (\w+), (.*?), USD m"),
          re.compile(r"Exports, Autos, (\w+), (.*?), % of total")]


def brute(score_c_a, cands, names):
    cw, ub = {}, {}
    for a in names:
        best = max(((score_c_a(c, a), c) for c in cands), default=None)
        if best is None:
            continue
        (cw if best[0] >= 0.7 else ub)[a] = (best[1], best[0])
    return cw, ub


def ratio(c, a):
    return SequenceMatcher(None, c, a, autojunk=False).ratio()


def expected(data_dir):
    con = duckdb.connect()
    sheets = con.sql(f"select * from '{data_dir}/sheets.parquet'").df()
    cols = con.sql(f"select * from '{data_dir}/sheet_columns.parquet'").df()
    names = sorted(set(con.sql(f"select admin from '{data_dir}/country_shapes.parquet'").df().admin))
    cur = sheets.sort_values(["received_at", "sheet_id"]).groupby("panel_id").tail(1)
    out = {}
    for s in cur.itertuples():
        cands = set()
        for h in cols[cols.sheet_id == s.sheet_id].header:
            m = SERIES[0].match(h) or SERIES[1].match(h)
            if m:
                cands.add(m.group(2))
        out[s.panel_id] = (cands, *brute(ratio, cands, names))
    return out, names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crosswalk_and_unmatched_equal_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exp, names = expected(d)
    cw = {(r.panel_id, r.admin): (r.country, r.score) for r in matching.build_crosswalk(spark, d).collect()}
    ub = {(r.panel_id, r.admin): (r.best_country, r.best_score)
          for r in matching.unmatched_boundaries(spark, d).collect()}
    want_cw = {(p, a): v for p, (_, c, _) in exp.items() for a, v in c.items()}
    want_ub = {(p, a): v for p, (_, _, u) in exp.items() for a, v in u.items()}
    assert cw == want_cw
    assert ub == want_ub
    us = {(r.panel_id, r.country): (r.best_admin, r.best_score)
          for r in matching.unmatched_series_countries(spark, d).collect()}
    want_us = {}
    for p, (cands, c, _) in exp.items():
        chosen = {v[0] for v in c.values()}
        for country in cands - chosen:
            s, a = max((ratio(country, a), a) for a in names)
            want_us[(p, country)] = (a, s)
    assert us == want_us


def test_asymmetry_ties_and_cutoff(spark, scratch):
    # made-up provider spellings and boundary names
    headers = {f"Exports, Autos, Total, {c}, USD m": ["1"] for c in
               ["Iran", "Iraq", "abcdefgxyz", "diet", "Nigeria"]}
    d = write_panel(scratch, headers, shapes=["Irak", "abcdefghij", "tide", "Niger", "China"])
    cw = {r.admin: (r.country, r.score) for r in matching.build_crosswalk(spark, d).collect()}
    assert cw["Irak"] == ("Iraq", 0.75)
    assert cw["abcdefghij"] == ("abcdefgxyz", 0.7)
    assert "tide" not in cw
    assert cw["Niger"][0] == "Nigeria"
    many = matching.many_to_one_matches(spark, d).collect()
    assert many == []
    cand = {(r.admin, r.country): r.is_best for r in matching.close_match_candidates(spark, d).collect()}
    assert cand[("Irak", "Iraq")] is True and cand[("Irak", "Iran")] is False


def test_letter_index_keeps_every_close_pair_and_few_others(spark, data_root):
    shapes = spark.read.parquet(os.path.join(data_root, "sf0.01/country_shapes.parquet"))
    names = sorted({r.admin for r in shapes.collect()} | {"", "zz", "aaaaaaaa"})
    spellings = sorted({n.upper() for n in names} | {n[1:] for n in names} | {n.replace("a", "e") for n in names})
    left = spark.createDataFrame([(n,) for n in spellings], "country string")
    right = spark.createDataFrame([(n,) for n in names], "admin string")
    pairs = {tuple(r) for r in operators.close_pairs(left, right).collect()}
    close = {(c, a) for c in spellings for a in names if ratio(c, a) >= 0.7}
    assert close <= pairs and len(pairs) < 0.1 * len(spellings) * len(names)


def test_names_without_a_common_letter_tie_at_zero(spark, scratch):
    # made-up names
    headers = {f"Exports, Autos, Total, {c}, USD m": ["1"] for c in ["abc", "qq"]}
    d = write_panel(scratch, headers, shapes=["xyz", "xyw", "China"])
    rows = {r.admin: (r.best_country, r.best_score) for r in matching.unmatched_boundaries(spark, d).collect()}
    assert rows == {"xyz": ("qq", 0.0), "xyw": ("qq", 0.0), "China": ("abc", 0.25)}
    rows = {r.country: (r.best_admin, r.best_score) for r in matching.unmatched_series_countries(spark, d).collect()}
    assert rows == {"abc": ("China", 0.25), "qq": ("xyz", 0.0)}


def test_spelling_groups_are_connected_components(spark, scratch):
    headers = {f"Exports, Autos, Total, {c}, USD m": ["1"] for c in ["Nigeria", "Iraq", "Peru"]}
    d = write_panel(scratch, headers, shapes=["Niger", "Nigeria", "Irak", "Iraq", "Peru", "Chad"])
    groups = {(r.kind, r.name): (r.group_admin, r.group_size)
              for r in matching.destination_spelling_groups(spark, d).collect()}
    assert groups[("admin", "Niger")] == ("Niger", 3)
    assert groups[("country", "Nigeria")] == ("Niger", 3)
    assert groups[("admin", "Iraq")] == ("Irak", 3)
    assert groups[("country", "Peru")] == ("Peru", 2)
    assert ("admin", "Chad") not in groups
