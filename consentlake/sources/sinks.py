"""Writing tables so that readers never see partial output.

A job writes into a staging folder beside the target and, only once every task has
committed, renames the staging folder to the published name through the cluster's file
system. A failed or killed run leaves only the staging folder, which no reader looks at.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def newest_version(spark: SparkSession, root: str, below: int = 1 << 62) -> str | None:
    """Path of the newest complete ``v=<n>`` folder under ``root`` with n less than ``below``."""
    fs, p = _fs_path(spark, root)
    if not fs.exists(p):
        return None
    folders = [st.getPath() for st in fs.listStatus(p)]
    versions = [int(f.getName()[2:]) for f in folders if f.getName().startswith("v=") and fs.exists(_fs_path(spark, f"{f}/_SUCCESS")[1])]
    best = max((v for v in versions if v < below), default=None)
    return None if best is None else os.path.join(root, f"v={best}")


def _staging(target: str) -> str:
    folder, name = os.path.split(target.rstrip("/"))
    return os.path.join(folder, f"_staging-{name}-{os.urandom(6).hex()}")


def _refuse_existing(spark: SparkSession, target: str) -> None:
    if path_exists(spark, target):
        raise FileExistsError(f"refusing to replace an existing table at {target}")


def _publish(spark: SparkSession, staging: str, target: str) -> str:
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {target}")
    return target


def publish_parquet(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``target`` atomically: stage, then rename once complete.

    ``target`` must not exist yet; publishing never replaces data it did not write.
    """
    _refuse_existing(df.sparkSession, target)
    staging = _staging(target)
    df.write.mode("errorifexists").parquet(staging, partitionBy=partition_by)
    return _publish(df.sparkSession, staging, target)


def publish_tables(tables: dict[str, DataFrame], target: str) -> str:
    """Write several tables as Parquet folders under ``target``, which appears once all are complete; it must not exist yet."""
    spark = next(iter(tables.values())).sparkSession
    _refuse_existing(spark, target)
    staging = _staging(target)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")
    fs, marker = _fs_path(spark, f"{staging}/_SUCCESS")
    fs.create(marker).close()
    return _publish(spark, staging, target)
