"""Session settings and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; they only fill in what the session leaves unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "packline") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by the cluster.

    The folder named by ``spark.checkpoint.dir`` is used as it is. Only a local
    session without one gets a fresh folder of its own under the system temp dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="packline-ckpt-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared checkpoint folder for tables a job writes."""
    base = ensure_checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "packline", *parts, uuid.uuid4().hex])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
