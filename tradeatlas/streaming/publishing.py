"""Maps published after each delivery, with every map row that the delivery changed.

State folder layout::

    maps/run=T/       map rows of the sheets of run T, for every selection
    changes/run=T/    rows that differ from the map of the panel's sheet before
    processed/run=T/  ledger: (sheet_id, panel_id, received_at) committed by run T

A run computes the maps of new sheets only; the maps before them are read as published.
The ledger is written last, in one file, which makes all maps of the run visible
together.  A run that stopped is repeated under the same token and replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.operators.observations import current_sheets
from tradeatlas.plans.maps import MAP_COLUMNS, SELECTION, choropleth
from tradeatlas.plans.request_files import DeliveryContext
from tradeatlas.plans.sheets import previous_sheets
from tradeatlas.session import fresh_path
from tradeatlas.sources.tables import Tables
from tradeatlas.streaming.common import read_batches
from tradeatlas.streaming.sheets import delivery_cuts, ledger, overwrite_run, waiting_sheets

MAPS_SCHEMA = ("sheet_id bigint, export_type string, value_type string, map_ord int, feature_id bigint, "
               "admin string, exports double, exports_log double, note string, color_bin int, "
               "custom_color string, run string")
CHANGES_SCHEMA = ("sheet_id bigint, panel_id bigint, export_type string, value_type string, feature_id bigint, "
                  "admin string, change string, exports double, note string, custom_color string, run string")
SHOWN = ["exports", "note", "custom_color"]


def _committed(spark: SparkSession, state_dir: str, table: str, schema: str) -> DataFrame:
    rows = read_batches(spark, f"{state_dir}/{table}", schema)
    return rows.join(ledger(spark, state_dir).select("run", "sheet_id"), ["run", "sheet_id"], "left_semi")


def published_maps(spark: SparkSession, state_dir: str) -> DataFrame:
    """The map rows of each panel's current sheet, for every selection."""
    current = current_sheets(ledger(spark, state_dir)).select("sheet_id", "panel_id")
    return _committed(spark, state_dir, "maps", MAPS_SCHEMA).join(current, "sheet_id").select(
        *MAP_COLUMNS, *SELECTION)


def published_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every map row that a delivery added, changed or removed."""
    return _committed(spark, state_dir, "changes", CHANGES_SCHEMA).drop("run")


def map_changes(maps: DataFrame, sheets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of ``sheets``' maps that differ from those of the sheet before in ``pairs``."""
    row = F.struct("admin", *SHOWN)
    nothing = F.lit(None).cast(maps.select(row.alias("row")).schema["row"].dataType)
    key = ["sheet_id", *SELECTION, "feature_id"]
    new = maps.join(sheets, "sheet_id", "left_semi").select(*key, nothing.alias("old"), row.alias("new"))
    before = pairs.select(F.col("sheet_id").alias("next_id"), F.col("previous_sheet_id").alias("sheet_id"))
    old = maps.join(before, "sheet_id").select(
        F.col("next_id").alias("sheet_id"), *key[1:], row.alias("old"), nothing.alias("new"))
    both = new.unionByName(old).groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(
        ~F.struct(*(f"old.{c}" for c in SHOWN)).eqNullSafe(F.struct(*(f"new.{c}" for c in SHOWN))), "changed")
    return both.withColumn("change", change).filter("change is not null").join(
        sheets.select("sheet_id", "panel_id"), "sheet_id").select(
        "sheet_id", "panel_id", *key[1:], F.coalesce("new.admin", "old.admin").alias("admin"), "change",
        *(f"new.{c}" for c in SHOWN))


def publish_new_deliveries_run(spark: SparkSession, data_dir: str, state_dir: str, until=None) -> str | None:
    """Publish the maps of sheets not handled yet (received up to ``until``).

    Returns the run's token, or None if no sheet was new; then nothing is written.
    """
    done = ledger(spark, state_dir)
    new = waiting_sheets(Tables(spark, data_dir).sheets, done, until).drop("file_name")
    if new.isEmpty():
        return None
    run = f"after-{done.count()}-sheets"
    rows = choropleth(DeliveryContext(spark, data_dir, new), None, None)
    rows = rows.withColumnRenamed("panel_id", "sheet_id").select("sheet_id", *SELECTION, *MAP_COLUMNS[1:])
    overwrite_run(rows.withColumn("run", F.lit(run)), f"{state_dir}/maps")

    # Of the sheets before, each panel's last one is all that the new ones follow.
    last = current_sheets(done).select("sheet_id", "panel_id", "received_at")
    pairs = previous_sheets(last.unionByName(new)).join(new, "sheet_id", "left_semi")
    runs = done.select("run", "sheet_id").unionByName(new.select(F.lit(run).alias("run"), "sheet_id"))
    needed = runs.join(new.select("sheet_id").union(pairs.select("previous_sheet_id")).distinct(), "sheet_id")
    maps = read_batches(spark, f"{state_dir}/maps", MAPS_SCHEMA).join(needed, ["run", "sheet_id"], "left_semi")
    overwrite_run(map_changes(maps, new, pairs).withColumn("run", F.lit(run)), f"{state_dir}/changes")
    overwrite_run(new.withColumn("run", F.lit(run)).coalesce(1), f"{state_dir}/processed")
    return run


def publish_new_deliveries(spark: SparkSession, data_dir: str, n_runs: int = 3) -> DataFrame:
    """Publish all deliveries in ``n_runs`` runs by arrival; returns every changed map row."""
    state_dir = fresh_path(spark, "published_maps")
    for until in delivery_cuts(Tables(spark, data_dir).sheets, n_runs):
        publish_new_deliveries_run(spark, data_dir, state_dir, until)
    return published_changes(spark, state_dir)
