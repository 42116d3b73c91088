"""Reading documents, and intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.session import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents, by a checksum of the id, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


@contextmanager
def _shuffles_released(spark: SparkSession):
    """Within it, a finished write gives its shuffle files back at once, not at the next garbage collection."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


class Workspace:
    """Tables that one run of a job writes to shared storage and reads back.

    A written table cuts the lineage, so a lost executor costs a task and not the job. `drop`
    removes tables that later steps no longer read; only tables written here can be dropped.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self._paths = spark, work_dir(spark, name), []

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._paths)}"
        with _shuffles_released(self.spark):
            df.write.parquet(path)
        self._paths.append(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        out._stored_at = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            if table._stored_at in self._paths:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(table._stored_at)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
