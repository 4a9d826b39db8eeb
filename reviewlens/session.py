"""Session helpers: a configured SparkSession and a shared work folder.

Jobs that materialise intermediate results (stage hand-offs, stream sinks,
warehouse snapshots) write under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local-mode session without it gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reviewlens", extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialised results, taken from the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh private folder; any other
    session must name shared storage, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder)")
        root = tempfile.mkdtemp(prefix="reviewlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root for one run."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
