"""Documents that a customer received, their status kept current from the account's change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.operators import changes as ch
from consentlake.operators.issuing import open_received_documents
from consentlake.sources.sinks import path_exists, publish_parquet
from consentlake.streaming.feed import DEFAULT_MAX_FILES, read_stream
from consentlake.streaming.values import follow_newest, newest_slots


def status_events(changes: DataFrame) -> DataFrame:
    """Every feed row with the document whose status it changes, if any."""
    changed = (F.col("event") == "document_status_changed") & F.col("status").isNotNull() & F.col("document_id").isNotNull()
    return changes.select(
        ch.event_key().alias("key"), F.col("document_id").alias("owner"), F.when(changed, "status").alias("slot"), "seq", "event",
        F.when(changed, F.col("status")).alias("value"), F.lit(None).cast("string").alias("value_url"),
    )


def sync_received_documents(spark: SparkSession, documents: DataFrame, source: str, unwrap, out_dir: str, checkpoint: str, max_files: int = DEFAULT_MAX_FILES) -> None:
    """Open ``documents`` once, on the first run, and follow the account's feed for changes of their status."""
    opened = os.path.join(out_dir, "documents")
    if not path_exists(spark, opened):
        publish_parquet(open_received_documents(documents, unwrap), opened)
    follow_newest(read_stream(spark, source, "field_changes", max_files), status_events, out_dir, checkpoint)


def received_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The opened documents with their status as of the last batch."""
    documents = spark.read.parquet(os.path.join(out_dir, "documents"))
    changed = newest_slots(spark, out_dir).select(F.col("owner").alias("id"), F.col("value").alias("new_status"))
    joined = documents.join(changed, "id", "left").withColumn("status", F.coalesce("new_status", "status"))
    return joined.select(*documents.columns)
