"""A file archive that stores equal files once and grows without being rewritten.

Each call of :func:`add_files` publishes one folder ``v=<n>`` with two tables: ``names`` says which
contents a URL stands for, and ``contents`` holds every content that earlier folders lack, many
small files packed into each Parquet file. Readers see a folder whole or not at all. One writer at a
time may add files to an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.sources.sinks import newest_version, publish_tables

NAMES = "value_url string, content_type string, n_bytes bigint, sha256 string"
CONTENTS = "sha256 string, body binary"


def _read(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """A table of all folders of the archive, with the folder's number as ``v``."""
    if newest_version(spark, root) is None:
        return spark.createDataFrame([], f"{schema}, v bigint")
    return spark.read.schema(f"{schema}, v bigint").option("basePath", root).parquet(f"{root}/v=*/{table}")


def add_files(files: DataFrame, root: str) -> str:
    """Add files (value_url, content_type, n_bytes, sha256, body) and return the folder they were published in.

    Contents that the archive holds already aren't stored again. An empty table of files adds an empty folder.
    """
    spark = files.sparkSession
    newest = newest_version(spark, root)
    number = 0 if newest is None else int(newest.rsplit("=", 1)[1]) + 1
    contents = files.select("sha256", "body").join(_read(spark, root, "contents", CONTENTS), "sha256", "left_anti").dropDuplicates(["sha256"])
    names = files.select("value_url", "content_type", "n_bytes", "sha256").distinct()
    # sorted, so that a lookup skips the row groups that can't hold its digests
    return publish_tables({"names": names, "contents": contents.sortWithinPartitions("sha256")}, f"{root}/v={number}")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """What the archive holds under each URL (value_url, content_type, n_bytes, sha256).

    Of several contents the one added last counts, and of those added together the one with the largest digest.
    """
    latest = F.max(F.struct("v", "sha256", "n_bytes", "content_type"))
    names = _read(spark, root, "names", NAMES).groupBy("value_url").agg(latest.alias("f"))
    return names.select("value_url", "f.content_type", "f.n_bytes", "f.sha256")


def open_files(spark: SparkSession, root: str, urls: list[str] | None = None) -> DataFrame:
    """The files of the archive with their ``body``: those of a few URLs, or all of them."""
    files, contents = list_files(spark, root), _read(spark, root, "contents", CONTENTS).drop("v")
    if urls is not None:
        files = files.where(F.col("value_url").isin(urls))
        contents = contents.where(F.col("sha256").isin([r.sha256 for r in files.select("sha256").distinct().collect()]))
    return files.join(contents, "sha256").select("value_url", "content_type", "n_bytes", "sha256", "body")
