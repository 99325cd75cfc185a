"""Session helpers: a configured SparkSession for jobs and tests, and the
shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "roadpulse", **conf: str) -> SparkSession:
    """A session with adaptive execution on and a fixed UTC zone (reading
    times are zone-less; nothing may shift them)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**_DEFAULTS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables,
    from ``spark.checkpoint.dir``. A local session that names none gets a fresh
    local folder; executors elsewhere couldn't see one, so any other session
    has to name it."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="roadpulse-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job under the shared root; never reused,
    so a run never sees files of another."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def reuse(df: DataFrame) -> DataFrame:
    """Compute a relation that several branches of one plan read exactly
    once: it is written to the shared checkpoint folder and read back, which
    also cuts its lineage. Use it where a plan forks after an expensive
    step (parsing every message, for example) so that the step does not run
    once per branch."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
