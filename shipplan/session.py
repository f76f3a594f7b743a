"""Session set-up and the shared working folder.

Jobs that write files or cut lineage put their data under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the planning jobs at any scale: adaptive execution
# re-plans joins (broadcast when a side turns out small) and splits skewed
# shuffle partitions at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shipplan", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the planning defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, set to a fresh local folder only when unset.

    A local folder is only used when the session runs in local mode; on a cluster
    the folder must be configured, as executors on other machines write there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shipplan-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/shipplan/{name}-{uuid.uuid4().hex[:12]}"
