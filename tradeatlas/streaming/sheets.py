"""Incremental ingest of newly delivered sheets, resumable after a stop.

State folder layout::

    observations/run=T/   observations of the sheets of run T
    processed/run=T/      ledger: (sheet_id, panel_id, received_at) committed by run T

A run takes the sheets that the ledger lacks.  Its token T counts the sheets done
before it, so a run that stopped and is rerun writes to the same partitions and
replaces any partial output.  The ledger is written last and is the commit.
Readers only trust observations of sheets in the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.operators.observations import OBS_COLUMNS, current_sheets, unpivot_sheets
from tradeatlas.plans.sheets import CURRENT_COLUMNS
from tradeatlas.sources.tables import Tables

LEDGER_SCHEMA = "sheet_id bigint, panel_id bigint, received_at timestamp_ntz, run string"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    from tradeatlas.streaming.common import read_batches
    return read_batches(spark, path, schema)


def overwrite_run(df: DataFrame, path: str) -> None:
    """Write the rows of one run; a repeated run replaces what it had written."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(path))


def ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read_or_empty(spark, f"{state_dir}/processed", LEDGER_SCHEMA)


def committed_observations(spark: SparkSession, state_dir: str) -> DataFrame:
    """The observations table: every committed sheet's rows, exactly once."""
    obs = _read_or_empty(spark, f"{state_dir}/observations",
                         "sheet_id bigint, panel_id bigint, country string, export_type string, "
                         "value_type string, row_ord int, period timestamp_ntz, value double, "
                         "run string")
    return obs.join(ledger(spark, state_dir).select("sheet_id", "run"), ["sheet_id", "run"],
                    "left_semi").select(*OBS_COLUMNS)


def current_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rows of each panel's current sheet among those committed.

    The ledger alone says which sheets count, so a commit replaces a panel's rows at
    once, also by a sheet without any series, and a stopped run changes nothing.
    """
    current = current_sheets(ledger(spark, state_dir)).select("sheet_id")
    return (committed_observations(spark, state_dir).join(current, "sheet_id", "left_semi")
            .select(*CURRENT_COLUMNS))


def waiting_sheets(sheets: DataFrame, handled: DataFrame, until=None) -> DataFrame:
    """Sheets received up to ``until`` that the ledger ``handled`` lacks."""
    new = sheets.join(handled.select("sheet_id"), "sheet_id", "left_anti")
    if until is not None:
        new = new.filter(F.col("received_at") <= F.lit(until).cast("timestamp_ntz"))
    return new.select("sheet_id", "panel_id", "file_name", "received_at")


def delivery_cuts(sheets: DataFrame, n_runs: int) -> list:
    """Times that cut the sheets into ``n_runs`` runs of about equal size; the last one is open."""
    if n_runs < 2:
        return [None]
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    micros = sheets.select(F.expr(f"timestampdiff(MICROSECOND, {epoch}, received_at)").alias("us"))
    cuts = micros.approxQuantile("us", [i / n_runs for i in range(1, n_runs)], 0.01)
    return [*(F.expr(f"timestampadd(MICROSECOND, {int(cut)}, {epoch})") for cut in cuts), None]


def ingest_new_sheets_run(spark: SparkSession, data_dir: str, state_dir: str,
                          until=None) -> str | None:
    """Process the sheets that the ledger lacks (received up to ``until``).

    Returns the run token, or None when there was nothing new.  The token counts the
    sheets done before, so a run repeated after a stop overwrites what it had written.
    """
    t = Tables(spark, data_dir)
    led = ledger(spark, state_dir)
    new = waiting_sheets(t.sheets, led, until)
    if new.limit(1).count() == 0:
        return None
    run = f"after-{led.count()}-sheets"
    cols = t.sheet_columns.join(new.select("sheet_id"), "sheet_id", "left_semi")
    rows = t.sheet_rows.join(new.select("sheet_id"), "sheet_id", "left_semi")
    obs = unpivot_sheets(new, cols, rows).select(*OBS_COLUMNS).withColumn("run", F.lit(run))
    overwrite_run(obs, f"{state_dir}/observations")
    overwrite_run(new.select("sheet_id", "panel_id", "received_at").withColumn("run", F.lit(run)),
                   f"{state_dir}/processed")
    return run


def ingest_new_sheets(spark: SparkSession, data_dir: str, n_runs: int = 4) -> DataFrame:
    """Ingest the sheets in ``n_runs`` successive runs cut at received_at quantiles.

    Returns the current observations table the runs maintain.
    """
    from tradeatlas.session import fresh_path

    state_dir = fresh_path(spark, "sheet_ingest")
    for until in delivery_cuts(Tables(spark, data_dir).sheets, n_runs):
        ingest_new_sheets_run(spark, data_dir, state_dir, until)
    return current_table(spark, state_dir)
