"""Session helpers: building a session, reading named tables, scratch space.

Loads that write (stage, history, change log) need a shared folder that every
executor can reach. On a cluster that folder is ``spark.checkpoint.dir``; it
is read from the session and a run gets its own fresh subfolder under it, so
nothing written by another run is ever touched.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "keeltrail") -> SparkSession:
    """A session with the settings the library expects (AQE on, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared scratch root: ``spark.checkpoint.dir`` of the session.

    When the session names none (a local session, as in tests) a fresh local
    folder is made and set, so ``DataFrame.checkpoint`` works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not root:
        root = tempfile.mkdtemp(prefix="keeltrail-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared scratch root for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
