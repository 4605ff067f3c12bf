"""Spark session setup and the shared folder for scratch data."""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ADAPTIVE_DEFAULTS = {
    # Split skewed join partitions even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a small cached batch produces one task and one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tramlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def apply_adaptive_defaults(spark: SparkSession) -> None:
    """Apply AQE defaults for splitting and coalescing partitions, unless already configured."""
    set_defaults(spark, ADAPTIVE_DEFAULTS)


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Set each config key that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    On a cluster, configure it with `spark.checkpoint.dir`. Only local mode falls back to a
    temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that the whole cluster shares"
            )
        folder = tempfile.mkdtemp(prefix="tramlake-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/tramlake/{prefix}-{uuid.uuid4().hex}"
