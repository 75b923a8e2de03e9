"""Session helpers: building a session and finding shared folders for jobs.

Jobs that cut lineage (dense numbering, iterative graph jobs) or publish
tables need a folder every executor can reach.  That folder is the one the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session that
has none gets a fresh temporary folder, since there the driver's disk is the
executors' disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce small shuffle outputs to the advisory partition size instead of keeping the
    # default parallelism: many tiny tasks cost more than they save.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tallyard", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the folder the session was configured with.  When none is set and
    the session runs in local mode, a fresh temporary folder is used; on a
    cluster a missing setting is an error, because a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyard-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared work area.

    The work area is ``spark.tallyard.workDir`` when set, else a folder next
    to the session's checkpoint data.  Each call returns a new, unused path.
    """
    base = spark.conf.get("spark.tallyard.workDir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "-work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
