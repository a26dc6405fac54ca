"""Session helpers: building a session and locating shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from runtime
# sizes (broadcasting only sides measured below the threshold) and splits
# skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tradeatlas",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir``
    to the cluster configuration; it must name a shared folder.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write durable intermediate tables, stream checkpoints and outputs
    below it.  It must be set by the cluster (or by the caller in tests).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder in it")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tradeatlas/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the configured shared folder."""
    root = checkpoint_root(spark)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect: the server uses spark.checkpoint.dir itself
        return root
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def default_parallelism(spark: SparkSession) -> int:
    """Cores available to the session (the shuffle partition count when unknown)."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        return max(spark.sparkContext.defaultParallelism, shuffle)
    except Exception:
        return shuffle
