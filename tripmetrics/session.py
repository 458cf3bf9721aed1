"""Session settings the library relies on, and where jobs keep stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock for hour and day boundaries,
# adaptive execution for runtime coalescing, broadcast conversion and skew splits.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "tripmetrics", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        **SESSION_SETTINGS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Remove checkpoint files of datasets that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    for key, value in {**defaults, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment. Only a local-mode session
    without the setting gets a fresh folder of its own, as in tests.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tripmetrics-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored by a reliable checkpoint under the checkpoint root.

    Cuts the lineage (a lost executor recomputes from the stored copy, not from
    the sources) and lets a result that is read twice be computed once.
    """
    checkpoint_root(df.sparkSession)
    # Writing a checkpoint runs the plan again after the action that triggers it;
    # keeping the rows persisted meanwhile makes the plan run once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = kept.checkpoint(eager=True)
    kept.unpersist()
    return stored


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
