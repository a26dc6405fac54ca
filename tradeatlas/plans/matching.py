"""Jobs that build and audit the link between provider spellings and boundary names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeatlas.operators import matching as m
from tradeatlas.operators.joins import bounded_broadcast
from tradeatlas.plans.context import PanelContext, checkpointed
from tradeatlas.session import fresh_path

CROSSWALK_COLUMNS = ["panel_id", "admin", "country", "score"]


def build_crosswalk_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Compute every panel's crosswalk, write it to ``path`` and read it back."""
    ctx = PanelContext(spark, data_dir)
    m.crosswalk_from(ctx.candidates, ctx.names).select(*CROSSWALK_COLUMNS) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best series country (score >= 0.7) of each panel's current sheet for every boundary name."""
    return build_crosswalk_to(spark, data_dir, fresh_path(spark, "crosswalk"))


def close_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (panel, boundary name, candidate) pair passing the cutoff, flagging the chosen one."""
    ctx = PanelContext(spark, data_dir)
    return m.crosswalk_from(ctx.candidates, ctx.names, with_candidates=True)


def matched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country selector options: sorted distinct matched boundary names per panel."""
    cw = PanelContext(spark, data_dir).crosswalk.select("panel_id", "admin").distinct()
    order = Window.partitionBy("panel_id").orderBy("admin")
    return cw.select("panel_id", (F.row_number().over(order) - 1).cast("int").alias("position"),
                     "admin")


def unmatched_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary names a panel's map drops, with their best (sub-cutoff) candidate.

    A panel whose current sheet has no series has no candidate: all names, with nulls.
    """
    ctx = PanelContext(spark, data_dir)
    best = m.best_country_for_admins(ctx.candidates, ctx.names)
    # Boundary names are a small fixed set.
    names = [r.admin for r in ctx.names.select("admin").distinct().collect()]
    bare = (ctx.current.select("panel_id").join(ctx.candidates, "panel_id", "left_anti")
            .select("panel_id", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("admin"),
                    F.lit(None).cast("string").alias("best_country"),
                    F.lit(None).cast("double").alias("best_score")))
    return best.filter(F.col("best_score") < m.CUTOFF).unionByName(bare)


def unmatched_series_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series countries no boundary chose, with the closest boundary name overall."""
    ctx = PanelContext(spark, data_dir)
    chosen = ctx.crosswalk.select("panel_id", "country").distinct()
    unmatched = ctx.candidates.join(chosen, ["panel_id", "country"], "left_anti")
    best = m.best_admin_for_countries(unmatched.select("country"), ctx.names)
    return unmatched.join(best, "country").select("panel_id", "country", "best_admin",
                                                  "best_score")


def many_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series countries chosen by two or more boundary names of one panel."""
    cw = PanelContext(spark, data_dir).crosswalk
    grouped = cw.groupBy("panel_id", "country").agg(
        F.count(F.lit(1)).alias("n_admins"), F.array_sort(F.collect_list("admin")).alias("admins"))
    return grouped.filter(F.col("n_admins") >= 2)


def spelling_components(edges: DataFrame) -> DataFrame:
    """Connected components of the admin-country graph by min-label propagation.

    ``edges`` is (admin, country).  Nodes are (kind, name); every node's label
    converges to the smallest admin of its component.  Each round is one join
    and one aggregation over the edge list, check-pointed to cut lineage.
    """
    e = edges.select("admin", "country").distinct()
    e = checkpointed(e)
    admin_lab = e.select(F.col("admin").alias("name"), F.col("admin").alias("label")).distinct()
    country_lab = (e.groupBy("country").agg(F.min("admin").alias("label"))
                   .withColumnRenamed("country", "name"))
    while True:
        # admins take the smallest label of their countries, and vice versa
        new_admin = (e.join(country_lab.withColumnRenamed("name", "country"), "country")
                     .groupBy("admin").agg(F.min("label").alias("l2"))
                     .join(admin_lab.withColumnRenamed("name", "admin"), "admin")
                     .select(F.col("admin").alias("name"),
                             F.least("label", "l2").alias("label")))
        new_admin = checkpointed(new_admin)
        new_country = (e.join(new_admin.withColumnRenamed("name", "admin"), "admin")
                       .groupBy("country").agg(F.min("label").alias("label"))
                       .withColumnRenamed("country", "name"))
        new_country = checkpointed(new_country)
        changed = (new_country.join(country_lab.withColumnRenamed("label", "old"), "name")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        admin_lab, country_lab = new_admin, new_country
        if changed == 0:
            break
    nodes = (admin_lab.select(F.lit("admin").alias("kind"), "name", F.col("label").alias("group_admin"))
             .unionByName(country_lab.select(F.lit("country").alias("kind"), "name",
                                             F.col("label").alias("group_admin"))))
    sizes = nodes.groupBy("group_admin").agg(F.count(F.lit(1)).alias("group_size"))
    return nodes.join(sizes, "group_admin").select("kind", "name", "group_admin", "group_size")


def destination_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of provider spellings and boundary names linked through any panel's crosswalk."""
    return spelling_components(PanelContext(spark, data_dir).crosswalk)


def block_keys(name: F.Column) -> F.Column:
    """Blocking keys of a name: first and last three letters of its lower-cased letters."""
    letters = F.regexp_replace(F.lower(name), r"[^\p{L}]", "")
    return F.array_distinct(F.array(F.concat(F.lit("^"), F.substring(letters, 1, 3)),
                                    F.concat(F.lit("$"), F.substring(F.reverse(letters), 1, 3))))


def blocked_fuzzy_match(spark: SparkSession, data_dir: str, cutoff: float = m.CUTOFF) -> DataFrame:
    """Approximate crosswalk comparing only names that share a blocking key.

    Each name gets two keys (its first and its last three letters, case
    folded).  Pairs are formed by an equi-join on the key against the
    broadcast, size-checked boundary side, so the work per candidate is
    bounded by the names sharing its keys.  Pairs that share no key are never
    scored: recall is traded for speed at very large name counts.
    """
    ctx = PanelContext(spark, data_dir)
    cands = ctx.candidates.select("country").distinct()
    ckeys = cands.select("country", F.explode(block_keys(F.col("country"))).alias("block"))
    nkeys = bounded_broadcast(ctx.names.select("admin", F.explode(block_keys(F.col("admin")))
                                              .alias("block")))
    pairs = ckeys.join(nkeys, "block").select("country", "admin").distinct()
    scored = pairs.select("country", "admin",
                          m.score_udf(F.col("country"), F.col("admin")).alias("score"))
    scored = scored.filter(F.col("score") >= cutoff)
    per_panel = ctx.candidates.select("panel_id", "country").join(scored, "country")
    best = per_panel.groupBy("panel_id", "admin").agg(F.max(F.struct("score", "country")).alias("b"))
    return best.select("panel_id", "admin", F.col("b.country").alias("country"),
                       F.col("b.score").alias("score"))
