"""Session helpers.

Jobs write replicas, staging batches and run logs below one shared folder. On a cluster that
folder is the one the cluster names in ``spark.checkpoint.dir``; it must be reachable from every
executor, so a machine-local temporary folder is chosen only where all work runs in one process.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "replika", **conf: str) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster configured for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession, name: str = "replika") -> str:
    """A fresh folder for one run, below the cluster's shared checkpoint folder.

    Without a configured folder, a session on a local master gets a temporary one; on a cluster
    this raises, because the caller must name a shared location.
    """
    if not checkpoint_dir(spark) and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for replicas and staging"
        )
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"
