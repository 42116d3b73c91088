"""Session settings and the shared checkpoint folder.

Jobs read the cluster's ``spark.checkpoint.dir``; only local runs (tests, a laptop) set one,
under a fresh folder, when the session has none.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings these jobs are written for: adaptive execution re-plans joins and splits skewed
# partitions at runtime; times are kept in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``; a fresh local one if unset.

    The folder also becomes the context's checkpoint directory, so ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="consentlake-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{os.urandom(6).hex()}")


def local_session(app: str = "consentlake", cores: str = "*") -> SparkSession:
    """A local session for tests and small runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
