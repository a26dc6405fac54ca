"""Linking provider country spellings to boundary names.

Each panel's candidates are the countries its current sheet decodes; names
are the boundary ``admin`` values.  A boundary matches the candidate with the
highest similarity score when that score reaches the cutoff (0.7, inclusive);
ties go to the greatest candidate in code-point order.  Several boundaries may
share one candidate.

Scale design
------------
* Scores are computed once per distinct (candidate, name) pair, not per panel:
  provider spellings repeat across panels, and the boundary set is fixed.
* A score can never exceed twice the common letters over both lengths.  Pairs
  that can reach the cutoff are found by an equi-join on their rarest letters,
  among which such partners must meet.  No pair that could reach it is lost.
* For lower scores, pairs are bounded by ``2 * min(la, lc) / (la + lc)`` and found by an equi-join on candidate length against the boundary names
  exploded over the lengths their bound allows, so no pair that could reach
  the cutoff is lost and no other pair is formed.  The exploded name side is
  small and bounded (the boundary set does not grow with the data); it is
  broadcast behind a size check, and candidates stream without a shuffle.
* "Best partner at any score" is answered in threshold rounds: a probe whose
  best score so far reaches the round's threshold is final (no unscored pair
  can reach it), and only unresolved probes move on to lower thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeatlas.functions.similarity import score_udf, score_udf_at_least
from tradeatlas.operators.catalog import decode_headers
from tradeatlas.operators.joins import bounded_broadcast
from tradeatlas.session import default_parallelism
from tradeatlas.operators.observations import current_sheets

CUTOFF = 0.7
ROUND_THRESHOLDS = (0.7, 0.5, 0.3, 0.0)


def boundary_names(boundaries: DataFrame) -> DataFrame:
    """Distinct boundary names, exactly as stored."""
    return boundaries.select("admin").filter(F.col("admin").isNotNull()).distinct()


def panel_candidates(sheets: DataFrame, sheet_columns: DataFrame) -> DataFrame:
    """(panel_id, sheet_id, country): distinct decoded countries of each current sheet."""
    cur = current_sheets(sheets).select("panel_id", "sheet_id")
    decoded = decode_headers(sheet_columns.join(cur.select("sheet_id"), "sheet_id", "left_semi"))
    return decoded.select("sheet_id", "country").distinct().join(cur, "sheet_id")


# Strings cannot be longer, so this bounds nothing away.
LONGEST_STRING = (1 << 31) - 1


def _length_band(names: DataFrame, lo_t: float, hi_t: float | None, max_len: int) -> DataFrame:
    """Names exploded over the partner lengths whose bound lies in [lo_t, hi_t)."""
    la = F.length("admin")
    if lo_t <= 0:
        lo_len, hi_len = F.lit(0), F.lit(max_len)
    else:
        lo_len = F.greatest(F.ceil(la * lo_t / (2.0 - lo_t) - 1e-9), F.lit(0)).cast("int")
        hi_len = F.floor(la * (2.0 - lo_t) / lo_t + 1e-9).cast("int")
        hi_len = F.least(hi_len, F.lit(max_len))
    band = (names.select("admin", la.alias("la"))
            .withColumn("lc", F.explode(F.sequence(lo_len, F.greatest(hi_len, lo_len)))))
    bound = F.when((F.col("la") + F.col("lc")) == 0, F.lit(1.0)).otherwise(
        2.0 * F.least("la", "lc") / (F.col("la") + F.col("lc")))
    keep = bound >= lo_t
    if hi_t is not None:
        keep = keep & (bound < hi_t)
    return band.filter(keep).select("admin", "lc")


def scored_pairs(candidates: DataFrame, names: DataFrame, lo_t: float = CUTOFF,
                 hi_t: float | None = None, max_len: int | None = None) -> DataFrame:
    """(country, admin, score) for distinct pairs whose length bound lies in [lo_t, hi_t).

    ``candidates`` has a ``country`` column, ``names`` an ``admin`` column.
    The pairs are spread round-robin over at least one partition per core
    before the Python scoring step, which would otherwise inherit the
    (possibly single) partition of a small candidate side.
    """
    cands = candidates.select("country").distinct().select(
        "country", F.length("country").alias("lc"))
    if max_len is None:
        max_len = (cands.agg(F.max("lc")).first()[0] or 0) if lo_t <= 0 else LONGEST_STRING
    band = bounded_broadcast(_length_band(names, lo_t, hi_t, max_len))
    pairs = cands.join(band, "lc").select("country", "admin")
    n = default_parallelism(candidates.sparkSession)
    return pairs.repartition(n).select(
        "country", "admin", score_udf(F.col("country"), F.col("admin")).alias("score"))


# Letters of names from rare to common; any others count as rarer still.
RARE_FIRST = "qxjzwvfkpbygchdmtulosrniea"


def _letters(text: Column) -> Column:
    """The letters of ``text``, rarest first, repeated ones told apart by a number.

    A text without letters has one empty entry.
    """
    ranked = F.array_sort(F.transform(
        F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)),
        lambda c: F.concat(F.char(F.instr(F.lit(RARE_FIRST), c) + 65), c)))
    numbered = F.transform(ranked, lambda c, i: F.concat(c, (i - F.array_position(ranked, c)).cast("string")))
    return F.when(F.length(text) == 0, F.array(F.lit(""))).otherwise(numbered)


def _letter_index(texts: DataFrame, name: str, cutoff: float) -> DataFrame:
    """(name, <name>_letters, letter): the letters that a partner reaching ``cutoff`` can't all lack.

    Such a partner shares at least cutoff / (2 - cutoff) of the letters.  With all
    letters in one order, two partners therefore meet among the first of the others.
    """
    size = F.size(f"{name}_letters")
    first = size - F.ceil(size * (cutoff / (2 - cutoff)) - 1e-9).cast("int") + 1
    return texts.select(name, _letters(F.col(name)).alias(f"{name}_letters")).select(
        name, f"{name}_letters", F.explode(F.slice(f"{name}_letters", F.lit(1), F.least(first, size))).alias("letter"))


def close_pairs(countries: DataFrame, names: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """(country, admin) of distinct texts with enough common letters to score ``cutoff`` (above 0).

    Pairs are found through an index of rare letters, so most others are never formed.
    """
    both = F.length("country") + F.length("admin")
    shortest = F.least(F.length("country"), F.length("admin"))
    common = F.size(F.array_intersect("country_letters", "admin_letters"))
    pairs = _letter_index(countries.select("country").distinct(), "country", cutoff).join(
        bounded_broadcast(_letter_index(names.select("admin").distinct(), "admin", cutoff)), "letter")
    # The cheap bound by length comes first.
    return (pairs.filter(2.0 * shortest >= cutoff * both - 1e-9).filter((both == 0) | (2.0 * common >= cutoff * both - 1e-9))
            .select("country", "admin").distinct())


def crosswalk_from(cands_by_panel: DataFrame, names: DataFrame, cutoff: float = CUTOFF,
                   with_candidates: bool = False, key: str = "panel_id"):
    """Best candidate per (key, admin) among scores >= cutoff.

    ``cands_by_panel`` is (key, country), the key being a panel or a sheet.
    Returns (key, admin, country, score); with ``with_candidates`` every
    passing pair instead, with ``is_best``.
    """
    close = close_pairs(cands_by_panel, names, cutoff).repartition(default_parallelism(names.sparkSession))
    pairs = close.select("country", "admin", score_udf_at_least(cutoff)("country", "admin").alias("score")).filter(
        F.col("score") >= cutoff)
    per_panel = cands_by_panel.select(key, "country").distinct().join(pairs, "country")
    best = (per_panel.groupBy(key, "admin")
            .agg(F.max(F.struct("score", "country")).alias("b"))
            .select(key, "admin", F.col("b.country").alias("country"),
                    F.col("b.score").alias("score")))
    if not with_candidates:
        return best
    flagged = (per_panel.join(best.select(key, "admin", F.col("country").alias("best_c")),
                              [key, "admin"], "left")
               .withColumn("is_best", F.coalesce(F.col("country") == F.col("best_c"), F.lit(False)))
               .select(key, "admin", "country", "score", "is_best"))
    return flagged


def build_crosswalk(sheets: DataFrame, sheet_columns: DataFrame, boundaries: DataFrame,
                    cutoff: float = CUTOFF) -> DataFrame:
    """(panel_id, admin, country, score) for every panel with a current sheet."""
    return crosswalk_from(panel_candidates(sheets, sheet_columns), boundary_names(boundaries),
                          cutoff)


def close_match_candidates(sheets: DataFrame, sheet_columns: DataFrame, boundaries: DataFrame,
                           cutoff: float = CUTOFF) -> DataFrame:
    return crosswalk_from(panel_candidates(sheets, sheet_columns), boundary_names(boundaries),
                          cutoff, with_candidates=True)


def _checkpointed(df: DataFrame) -> DataFrame:
    from tradeatlas.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def best_admin_for_countries(countries: DataFrame, names: DataFrame,
                             thresholds=ROUND_THRESHOLDS) -> DataFrame:
    """(country, best_admin, best_score): the highest score(country, admin) over all names.

    Ties go to the greatest admin.  Exact: a country is settled in the first
    round whose threshold its best score so far reaches; the rest of its pairs
    cannot reach that score.
    """
    remaining = countries.select("country").distinct()
    max_len = names.select(F.max(F.length("admin"))).first()[0] or 0
    max_len = max(max_len, remaining.select(F.max(F.length("country"))).first()[0] or 0)
    best, done_parts, prev = None, [], None
    for t in thresholds:
        pairs = scored_pairs(remaining, names, t, prev, max_len)
        round_best = pairs.groupBy("country").agg(F.max(F.struct("score", "admin")).alias("b"))
        if best is not None:
            round_best = (round_best.unionByName(best.join(remaining, "country", "left_semi"))
                          .groupBy("country").agg(F.max("b").alias("b")))
        best = _checkpointed(round_best)
        done = best.filter(F.col("b.score") >= t) if t > 0 else best
        done_parts.append(done)
        remaining = _checkpointed(remaining.join(done.select("country"), "country", "left_anti"))
        prev = t
    return _union_all(done_parts).select("country", F.col("b.admin").alias("best_admin"),
                                         F.col("b.score").alias("best_score"))


def best_country_for_admins(cands_by_panel: DataFrame, names: DataFrame, key: str = "panel_id",
                            thresholds=ROUND_THRESHOLDS) -> DataFrame:
    """(key, admin, best_country, best_score) for every group with candidates and every name.

    Ties go to the greatest candidate.  Pair scores are shared by all groups.
    After each round, a (group, admin) whose best reaches the round's
    threshold is settled; a name is dropped from later rounds once it is
    settled in every group.
    """
    cands = cands_by_panel.select(key, "country").distinct()
    n_groups = cands.select(key).distinct().count()
    max_len = cands.select(F.max(F.length("country"))).first()[0] or 0
    active = names.select("admin").distinct()
    settled, best, prev = None, None, None
    for t in thresholds:
        pairs = scored_pairs(cands, active, t, prev, max_len)
        scored = pairs.join(cands, "country")
        if settled is not None:
            scored = scored.join(settled.select(key, "admin"), [key, "admin"], "left_anti")
        round_best = scored.groupBy(key, "admin").agg(F.max(F.struct("score", "country")).alias("b"))
        if best is not None:
            round_best = (round_best.unionByName(best)
                          .groupBy(key, "admin").agg(F.max("b").alias("b")))
        merged = _checkpointed(round_best)
        done = merged.filter(F.col("b.score") >= t) if t > 0 else merged
        settled = done if settled is None else settled.unionByName(done)
        settled = _checkpointed(settled)
        best = merged.join(done.select(key, "admin"), [key, "admin"], "left_anti")
        full = (settled.groupBy("admin").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= n_groups).select("admin"))
        active = _checkpointed(active.join(full, "admin", "left_anti"))
        prev = t
    return settled.select(key, "admin", F.col("b.country").alias("best_country"),
                          F.col("b.score").alias("best_score"))
