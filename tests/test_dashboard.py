"""Approximate matching accuracy and dashboard publishing round trips."""

from __future__ import annotations

import os

from tradeatlas.plans import matching


def test_blocked_match_precision_and_recall(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    exact = {(r.panel_id, r.admin): (r.country, r.score)
             for r in matching.build_crosswalk(spark, d).collect()}
    approx = {(r.panel_id, r.admin): (r.country, r.score)
              for r in matching.blocked_fuzzy_match(spark, d).collect()}
    # every blocked match is the exact best match, with its exact score
    assert all(exact.get(k) == v for k, v in approx.items())
    assert len(approx) >= 0.9 * len(exact)
