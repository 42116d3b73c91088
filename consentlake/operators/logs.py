"""Activity-log jobs: typing the log, daily counts per type and stable paging.

The log is append-only and keyed by ``seq``. Paging sorts by ``seq``; with a small offset
plus limit Spark keeps only that many rows per task (a top-k), so a page never needs a
full sort of the log. For deep pages, write the log once as numbered parts
(:func:`write_pages`); a page then reads only the parts that it lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from consentlake.functions.parse import parse_instant, utc_day
from consentlake.sources.sinks import publish_parquet

# Page size when a caller gives none.
DEFAULT_LOG_PAGE = 50


def log_time(at_col: str = "at", created_col: str = "created_at"):
    """Event time of a log entry: ``at`` when present, else ``created_at``, parsed to a UTC instant."""
    return parse_instant(F.coalesce(F.col(at_col), F.col(created_col)))


def load_activity_logs(logs: DataFrame) -> DataFrame:
    """Typed activity log; metadata stays text, junk included."""
    return logs.select("seq", "type", "message", "metadata", log_time().alias("time"))


def log_type_counts(logs: DataFrame) -> DataFrame:
    """Entries per UTC day and type; a null day or type is a group of its own."""
    return logs.groupBy(utc_day(log_time()).alias("day"), "type").agg(F.count(F.lit(1)).alias("n"))


def page_records(df: DataFrame, order: list[str], limit: int = 100, offset: int = 0) -> DataFrame:
    """One page in a stable order: rows ``offset+1`` to ``offset+limit``.

    A limit below 1 becomes 1 and a negative offset becomes 0.
    """
    limit = max(int(limit), 1)
    offset = max(int(offset), 0)
    return df.orderBy(*order).offset(offset).limit(limit)


def page_activity_logs(logs: DataFrame, limit: int = DEFAULT_LOG_PAGE, offset: int = 0) -> DataFrame:
    """One page of the activity log ordered by ``seq``, columns as stored."""
    return page_records(logs.select("seq", "type", "message", "at", "created_at"), ["seq"], limit, offset)


def write_pages(df: DataFrame, order: list[str], target: str) -> str:
    """Write ``df`` to the new folder ``target`` in parts that follow each other in ``order``, with each part's row count.

    ``df`` may not have a column ``part``.
    """
    spark = df.sparkSession
    rows = publish_parquet(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), f"{target}/rows", ["part"])
    counts = spark.read.parquet(rows).groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row per part
    publish_parquet(counts.withColumn("before", before), f"{target}/parts")
    return target


def read_page(spark: SparkSession, target: str, order: list[str], limit: int = 100, offset: int = 0) -> DataFrame:
    """The page that :func:`page_records` gives, from what :func:`write_pages` wrote with the same order."""
    limit, offset = max(int(limit), 1), max(int(offset), 0)
    parts = spark.read.parquet(f"{target}/parts").where((F.col("before") < offset + limit) & (F.col("before") + F.col("n") > offset))
    first, last, before = parts.agg(F.min("part"), F.max("part"), F.min("before")).first()
    rows = spark.read.parquet(f"{target}/rows").where(F.col("part").between(first, last)).drop("part")
    return page_records(rows, order, limit, offset - (before or 0))
