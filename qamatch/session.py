"""Session-level helpers: where jobs may write scratch data, and sane defaults."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job relies on.  They are applied only when the caller's session
# leaves them unset, so a cluster's own tuning always wins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings that the session does not set yet."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``).

    Every executor must reach this folder, so it is the only place where jobs
    write intermediate tables.  A session without one is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder that all "
            "executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/qamatch/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path segments with exactly one slash, whatever the caller supplied."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
