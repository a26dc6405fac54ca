"""Spark jobs against their DuckDB statements, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest
from tradeatlas.plans import feed, sheets


def test_previous_sheet_with_many_ranges(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tradeatlas.sources.tables import read_table

    sheets_df = read_table(spark, os.path.join(data_root, "sf0.1"), "sheets")
    w = Window.partitionBy("panel_id").orderBy("received_at", "sheet_id")
    want = (sheets_df.withColumn("previous_sheet_id", F.lag("sheet_id").over(w))
            .filter("previous_sheet_id IS NOT NULL").select("sheet_id", "previous_sheet_id", "panel_id"))
    for n in (1, 3, 12):
        got = sheets.previous_sheets(sheets_df, n_ranges=n)
        assert sorted(got.collect()) == sorted(want.collect())
