"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# With this on, Spark 4.1 can take a union of shuffled tables for one that is
# still dealt out by their keys, and then split groups in two.
SAFE_UNIONS = {"spark.sql.unionOutputPartitioning": "false"}

# Settings the jobs are written for.  Adaptive execution coalesces the small
# post-aggregation shuffles and splits skewed join partitions at run time; UTC
# keeps timestamp arithmetic free of the session's local zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    **SAFE_UNIONS,
}


def build_session(master: str = "local[*]", app_name: str = "sewercast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (UI off)."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Uses the session's checkpoint directory (``spark.checkpoint.dir`` or one
    set on the context).  A session on this machine alone gets a fresh local
    folder if none is configured; on a cluster that is an error, as its
    machines don't see each other's folders.  Also gives a session that was
    not built here the setting its results depend on.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
            configured = tempfile.mkdtemp(prefix="sewercast-ckpt-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir() or configured
    for key, value in SAFE_UNIONS.items():
        spark.conf.set(key, value)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/sewercast-work/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Folder the jobs write their tables and exports under.

    ``spark.sewercast.output.dir`` when the session sets it, else a fixed folder
    under the checkpoint root, so reruns replace earlier output.
    """
    configured = spark.conf.get("spark.sewercast.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/sewercast-output"
