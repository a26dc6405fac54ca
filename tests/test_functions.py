"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from tradeatlas.functions import parsing, scales, similarity
from tradeatlas.functions.headers import decoded_header_columns, is_date_header


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_ramp_matches_known_bins():
    c = scales.COLOR_RAMP
    assert len(c) == 50
    assert [c[i] for i in (0, 1, 24, 25, 49)] == ["#08306b", "#083877", "#c6e0dd", "#c7e4d2",
                                                  "#00441b"]


def test_minmax_bin(spark):
    df = spark.createDataFrame([(0.5, 0.0, 1.0), (1.0, 1.0, 1.0), (None, 0.0, 1.0),
                                (float("-inf"), 0.0, 2.0), (2.0, 0.0, 2.0)],
                               "v double, lo double, hi double")
    got = [r[0] for r in df.select(scales.minmax_bin(F.col("v"), F.col("lo"), F.col("hi"))).collect()]
    assert got == [24, 0, None, 0, 49]


def test_log_scales(spark):
    df = spark.createDataFrame([(-2.0,), (-1.0,), (-0.5,), (0.0,), (None,)], "x double")
    raw = [r[0] for r in df.select(scales.log_scale_raw(F.col("x"), F.lit("USD m"))).collect()]
    assert raw[0] is None and raw[1] == float("-inf") and abs(raw[2] - math.log1p(-0.5)) < 1e-15
    assert raw[3] == 0.0 and raw[4] is None
    pos = [r[0] for r in df.select(scales.log_scale_positive(F.col("x"), F.lit("USD m"))).collect()]
    assert pos == [None, None, None, None, None]
    other = [r[0] for r in df.select(scales.log_scale_positive(F.col("x"), F.lit("% of total"))).collect()]
    assert other == [-2.0, -1.0, -0.5, 0.0, None]


def test_header_decoding(spark):
    # made-up sheet headers, clean and dirty
    headers = ["Exports, Autos, EV, Korea, South, USD m",
               "Exports, Autos, Plug-in, Peru, USD m",
               "Exports, Autos, Électrique, Peru, USD m",
               "Exports, Autos, EV, Peru, USD mn",
               "Exports, Autos, EV, Peru, USD m, YoY",
               " Exports, Autos, EV, Peru, USD m",
               "Exports, Autos, Total, World, % of total",
               "Imports, Autos, Total, Peru, USD m",
               "Last Update"]
    df = spark.createDataFrame([(h,) for h in headers], "header string")
    cols = decoded_header_columns(F.col("header"))
    got = [(r.export_type, r.country, r.value_type, r.d) for r in df.select(
        *[c.alias(n) for n, c in cols.items()], is_date_header(F.col("header")).alias("d")).collect()]
    assert got[0] == ("EV", "Korea, South", "USD m", False)
    assert got[1][2] is None
    assert got[2][:3] == ("Électrique", "Peru", "USD m")
    assert got[3][:3] == ("EV", "Peru", "USD m") and got[4][:3] == ("EV", "Peru", "USD m")
    assert got[5][2] is None and got[7][2] is None
    assert got[6][:3] == ("Total", "World", "% of total")
    assert got[8][3] is True


def test_cell_parsing(spark):
    # made-up cell texts, including deliberately broken numbers and dates
    cells = ["", "NA", "NaN", "n/a", " 12.5 ", "1e3", "-0.5", "1,000", "Infinity", "1e999", None, ".5"]
    got = one_col(spark, cells, "string", parsing.parse_number)
    assert got == [None, None, None, None, 12.5, 1000.0, -0.5, None, None, None, None, 0.5]
    dates = ["2024-07-31", "2024-07-31 00:00:00", "2024-07", "n.d.", "TBD", "31/13/2020", "",
             "2020-02-30", None]
    got = one_col(spark, dates, "string", parsing.parse_period)
    assert [d.isoformat() if d else None for d in got] == [
        "2024-07-31T00:00:00", "2024-07-31T00:00:00", "2024-07-01T00:00:00",
        None, None, None, None, None, None]


def test_score_cases():
    assert similarity.score("abcdefgxyz", "abcdefghij") == 0.7
    assert similarity.score("diet", "tide") == 0.5
    assert similarity.score("tide", "diet") == 0.25
    assert similarity.score("Nigeria", "Niger") > 0.83


def test_score_udf_floor_never_hides_a_passing_pair(spark):
    pairs = [("Cote d'Ivoire", "Côte d'Ivoire"), ("St. Lucia", "Saint Lucia"),
             ("United States", "United States of America"), ("MEXICO", "Mexico"),
             ("Iraq", "Irak"), ("", "")]
    df = spark.createDataFrame(pairs, "c string, a string")
    floor_udf = similarity.score_udf_at_least(0.7)
    got = df.select(similarity.score_udf(F.col("c"), F.col("a")).alias("s"),
                    floor_udf(F.col("c"), F.col("a")).alias("f")).collect()
    for (c, a), r in zip(pairs, got):
        assert r.s == similarity.score(c, a)
        assert (r.f == r.s) if r.s >= 0.7 else (r.f is None or r.f == r.s)


def test_geometry_validation(spark):
    from tradeatlas.sources.boundaries import geometry_ok

    # made-up shapes, valid and broken in one way each
    sq = "[[-10,10],[-10,-10],[10,-10],[10,10],[-10,10]]"
    cases = [
        ('{"type":"Polygon","coordinates":[' + sq + ']}', True),
        ('{"type":"Polygon","coordinates":[' + sq + ',[[1,1],[2,1],[2,2],[1,1]]]}', True),
        ('{"type":"MultiPolygon","coordinates":[[' + sq + '],[' + sq + ']]}', True),
        ('{"type":"Polygon","coordinates":[[[-10,10],[-10,-10],[10,-10],[10,10]]]}', False),
        ('{"type":"Polygon","coordinates":[[[0,0],[1,0],[0,0]]]}', False),
        ('{"type":"Polygon","coordinates":[[[0,0],[181,0],[1,1],[0,0]]]}', False),
        ('{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,91],[0,0]]]}', False),
        ('{"type":"MultiPolygon","coordinates":[[' + sq + '],[[[0,0],[1,0],[0,0]]]]}', False),
        ('{"type":"Point","coordinates":[1,2]}', False),
        ('{"type":"Polygon","coordinates":[[[0,0],[1,0]', False),
        (None, False),
    ]
    df = spark.createDataFrame([(i, g) for i, (g, _) in enumerate(cases)], "i int, g string")
    got = [r[0] for r in df.orderBy("i").select(geometry_ok(F.col("g"))).collect()]
    assert got == [ok for _, ok in cases]


def test_periods_ignore_the_session_time_zone(spark):
    # a zone whose clocks jumped at midnight: 2018-11-04 00:00 did not exist there
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = one_col(spark, ["2018-11-04", "2018-11", "2018-11-04 00:30:00"], "string",
                      parsing.parse_period)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [d.isoformat() for d in got] == ["2018-11-04T00:00:00", "2018-11-01T00:00:00",
                                            "2018-11-04T00:30:00"]
