"""Session settings and the shared work folder the jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, ANSI casts, adaptive execution.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local test session), a fresh folder is made and set,
    so ``DataFrame.checkpoint()`` and the jobs' written tables have a home.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Spark appends a per-application folder; its parent is the configured root.
        return current.rstrip("/").rsplit("/", 1)[0]
    local = tempfile.mkdtemp(prefix="chainmart-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/chainmart-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def path_join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts if p)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for code that needs an OS path (tests only)."""
    return path[len("file:"):] if path.startswith("file:") else os.fspath(path)
