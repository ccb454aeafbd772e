"""Session settings the jobs rely on: the shared checkpoint folder and per-run work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, registering it with the context if needed.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``). Jobs that
    cut lineage write there, so it must be a folder every executor can reach. When neither is set, a
    local session uses ``_checkpoints`` below its warehouse folder; on a cluster the job fails, as
    that folder may be on one machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder, for one job's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/runlens-work/{name}-{uuid.uuid4().hex}"
