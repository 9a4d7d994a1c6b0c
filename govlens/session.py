"""Spark session helpers shared by jobs, tests and streaming queries."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "govlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume.

    Timestamps in the exports are wall-clock values without a zone, so the
    session zone is pinned to UTC; adaptive execution is on so that joins
    pick broadcast or sort-merge from runtime sizes and skewed partitions are
    split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset.

    On a cluster the folder named by ``spark.checkpoint.dir`` must be shared
    storage; it is read from the session (or from ``setCheckpointDir``) and
    never overridden. Without either, a local master gets a local folder, and
    a cluster an error.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_CONF, None) or _LOCAL_BASES.get(id(sc)) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="govlens-ckpt-")
        _LOCAL_BASES[id(sc)] = base
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


_LOCAL_BASES: dict[int, str] = {}


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, *parts, uuid.uuid4().hex)
