"""Jobs over delivered wide sheets: ingest, catalog reports, revisions, date checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.operators import catalog as cat
from tradeatlas.operators.catalog import SERIES_KEY
from tradeatlas.operators.observations import (OBS_COLUMNS, current_sheets, dated_rows,
                                               monthly_values, previous_in_order,
                                               prior_running_max, unpivot_sheets)
from tradeatlas.plans.context import PanelContext, checkpointed
from tradeatlas.session import fresh_path
from tradeatlas.sinks import versioned
from tradeatlas.sources.tables import Tables

CURRENT_COLUMNS = ["panel_id", "sheet_id", "country", "export_type", "value_type", "row_ord",
                   "period", "value"]


WRITE_ORDER = ["panel_id", "sheet_id", *SERIES_KEY, "row_ord"]


def write_observations(obs: DataFrame, path: str) -> None:
    """Write an observations table clustered by panel, so per-panel reads skip files.

    Range partitioning on the full key samples the data, so a panel holding a
    large share of the rows is split over many tasks instead of one.
    """
    obs.repartitionByRange(*WRITE_ORDER).sortWithinPartitions(*WRITE_ORDER) \
        .write.mode("overwrite").parquet(path)


def ingest_wide_sheets_to(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Unpivot every delivered sheet; write observations, catalog and a no-series report.

    Returns the paths written: ``observations``, ``catalog`` and
    ``sheets_without_series`` (sheets none of whose headers decode).
    """
    t = Tables(spark, data_dir)
    catalog = cat.series_catalog(t.sheet_columns)
    paths = {name: f"{out_dir}/{name}" for name in
             ("catalog", "observations", "sheets_without_series")}
    catalog.write.mode("overwrite").parquet(paths["catalog"])
    catalog = spark.read.parquet(paths["catalog"])
    obs = unpivot_sheets(t.sheets, t.sheet_columns, t.sheet_rows, catalog)
    write_observations(obs.select(*OBS_COLUMNS), paths["observations"])
    (t.sheets.join(catalog.select("sheet_id").distinct(), "sheet_id", "left_anti")
     .select("sheet_id", "panel_id", "file_name", "received_at")
     .write.mode("overwrite").parquet(paths["sheets_without_series"]))
    return paths


def ingest_wide_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense long observations of every delivered sheet, written and read back."""
    paths = ingest_wide_sheets_to(spark, data_dir, fresh_path(spark, "ingest_wide_sheets"))
    return spark.read.parquet(paths["observations"]).select(*OBS_COLUMNS)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept series headers of every sheet (rightmost header per series key)."""
    return cat.series_catalog(Tables(spark, data_dir).sheet_columns).select(
        "sheet_id", "col_no", "header", *SERIES_KEY)


def ignored_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers that decode to no series and are not the date column, for provider feedback."""
    return cat.ignored_headers(Tables(spark, data_dir).sheet_columns)


def shadowed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded headers that lose to a later header with the same series key."""
    return cat.shadowed_headers(Tables(spark, data_dir).sheet_columns)


def current_sheet_per_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current delivery of each panel and how many deliveries it has."""
    return current_sheets(Tables(spark, data_dir).sheets)


CURRENT_SCHEMA = ("sheet_id bigint, panel_id bigint, country string, export_type string, "
                  "value_type string, row_ord int, period timestamp_ntz, value double")


def upsert_current(obs: DataFrame, path: str) -> None:
    """Replace whole panels of the current table with the rows in ``obs``, in one commit.

    A newer sheet replaces every row of its panel, including series it lacks; other
    panels keep theirs.
    """
    spark = obs.sparkSession
    version = max(versioned.committed_versions(spark, path).values(), default=-1) + 1
    panels = obs.select("panel_id").distinct()
    touched = panels.select(versioned.bucket()).distinct()
    rows = obs.select(*CURRENT_COLUMNS)
    if version:
        kept = versioned.read_part(spark, path, "observations", CURRENT_SCHEMA, touched)
        rows = rows.unionByName(kept.join(panels, "panel_id", "left_anti"))
    versioned.write_part(rows, path, "observations", version)
    versioned.commit(touched, path, version)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current observations table."""
    return versioned.read_part(spark, path, "observations", CURRENT_SCHEMA).select(*CURRENT_COLUMNS)


def current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of each panel's current sheet, upserted by panel into a table."""
    obs = checkpointed(PanelContext(spark, data_dir).current_obs)
    path = fresh_path(spark, "current_observations")
    upsert_current(obs, path)
    return read_current(spark, path)


def dimension_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selector options of each panel's current sheet."""
    return PanelContext(spark, data_dir).options


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of sheets with a date column whose date cell could not be read."""
    t = Tables(spark, data_dir)
    rows = dated_rows(t.sheet_rows, t.sheet_columns)
    return (rows.filter(F.col("date_col_no").isNotNull() & F.col("period").isNull())
            .select("sheet_id", F.col("row_no").alias("row_ord"), "date_header",
                    F.col("raw_date").alias("raw_cell")))


def out_of_order_rows(spark: SparkSession, data_dir: str, bucket_rows: int = 4096) -> DataFrame:
    """Dated rows whose period is not later than every earlier dated row of the sheet."""
    t = Tables(spark, data_dir)
    rows = (dated_rows(t.sheet_rows, t.sheet_columns).filter(F.col("period").isNotNull())
            .select("sheet_id", "row_no", "period"))
    rows = prior_running_max(rows, "sheet_id", "row_no", "period", bucket_rows)
    rows = rows.withColumnRenamed("prior_max", "prior_max_period")
    return (rows.filter(F.col("period") <= F.col("prior_max_period"))
            .select("sheet_id", F.col("row_no").alias("row_ord"), "period", "prior_max_period"))


def previous_sheets(sheets: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """(sheet_id, previous_sheet_id, panel_id) for every redelivery."""
    prev = previous_in_order(sheets.select("sheet_id", "panel_id", "received_at"), "panel_id",
                             ["received_at", "sheet_id"], "sheet_id", n_ranges)
    return (prev.withColumnRenamed("previous", "previous_sheet_id")
            .filter(F.col("previous_sheet_id").isNotNull())
            .select("sheet_id", "previous_sheet_id", "panel_id"))


def sheet_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values a redelivered sheet changed, added or removed against the panel's previous sheet."""
    t = Tables(spark, data_dir)
    pairs = previous_sheets(t.sheets)
    involved = (pairs.select("sheet_id").union(pairs.select(F.col("previous_sheet_id")))
                .distinct())
    cols = t.sheet_columns.join(involved, "sheet_id", "left_semi")
    rows = t.sheet_rows.join(involved, "sheet_id", "left_semi")
    sheets = t.sheets.join(involved, "sheet_id", "left_semi")
    monthly = monthly_values(unpivot_sheets(sheets, cols, rows))
    new = monthly.join(pairs.select("sheet_id"), "sheet_id", "left_semi") \
        .withColumnRenamed("value", "new_value")
    old = (monthly.withColumnRenamed("sheet_id", "previous_sheet_id")
           .join(pairs.select("sheet_id", "previous_sheet_id"), "previous_sheet_id")
           .drop("previous_sheet_id").withColumnRenamed("value", "old_value"))
    key = ["sheet_id", *SERIES_KEY, "month"]
    both = new.join(old, key, "full_outer").join(pairs, "sheet_id")
    return (both.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("sheet_id", "previous_sheet_id", "panel_id", *SERIES_KEY, "month",
                    "old_value", "new_value"))
