"""Tables whose panels are replaced at once, however often a writer stops.

A table keeps its rows in a fixed number of buckets of ``panel_id``.  An update writes
the touched buckets anew under its own version, then names them in ``commits``; nothing
written before is changed.  Readers take the newest committed version of each bucket,
so a stopped update is never seen and reads do not grow with the number of updates.
Versions that a newer one replaces can be removed when no reader uses them any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.streaming.common import read_batches

BUCKETS = 256


def bucket() -> Column:
    """The bucket of ``panel_id``."""
    return F.pmod(F.xxhash64("panel_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def committed_versions(spark: SparkSession, path: str) -> dict[int, int]:
    """Newest committed version of each bucket; at most ``BUCKETS`` entries."""
    commits = read_batches(spark, f"{path}/commits", "bucket int, version int")
    return dict(map(tuple, commits.groupBy("bucket").agg(F.max("version")).collect()))


def read_part(spark: SparkSession, path: str, part: str, schema: str,
              touched: DataFrame | None = None) -> DataFrame:
    """Current rows of one part of the table, of all buckets or those in ``touched``."""
    current = [f"{b}/{v}" for b, v in committed_versions(spark, path).items()]
    rows = read_batches(spark, f"{path}/{part}", f"{schema}, bucket int, version int")
    rows = rows.filter(F.concat_ws("/", "bucket", "version").isin(current))
    if touched is not None:
        rows = rows.join(F.broadcast(touched), "bucket", "left_semi")
    return rows.drop("bucket", "version")


def write_part(rows: DataFrame, path: str, part: str, version: int) -> DataFrame:
    """Write the touched buckets' rows under a version not committed yet; returns them."""
    spark, schema = rows.sparkSession, rows.schema
    (rows.withColumns({"bucket": bucket(), "version": F.lit(version)})
     .hint("rebalance", "bucket")  # few files a bucket, and large buckets over several tasks
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "version").parquet(f"{path}/{part}"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    written = read_batches(spark, f"{path}/{part}", f"{columns}, bucket int, version int")
    return written.filter(F.col("version") == version).drop("bucket", "version")


def commit(touched: DataFrame, path: str, version: int) -> None:
    """Make ``version`` of the buckets in ``touched`` current, all at once."""
    (touched.coalesce(1).withColumn("version", F.lit(version))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(f"{path}/commits"))
