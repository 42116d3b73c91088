"""What streams of the change feed remember, and the record that they keep of every batch.

State is kept in RocksDB under the query's checkpoint, so a stopped run resumes with it. It holds one narrow row for each
event and is worked out by Spark's own aggregation. What the events say is recorded once, in files.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.operators import changes as ch
from consentlake.sources.sinks import path_exists
from consentlake.sources.tables import SCHEMAS

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Within it, new streaming queries keep their state in RocksDB, which holds more than memory does."""
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STORE)
        else:
            spark.conf.set(_STORE, before)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Hand the backlog of ``stream`` to ``handle`` batch by batch, going on where the last run stopped."""
    query = stream.writeStream.foreachBatch(handle).outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def follow_first_arrivals(feed: DataFrame, handle: Callable[[DataFrame, DataFrame, int], None], checkpoint: str) -> None:
    """Consume the backlog of a change feed, a stream from :func:`consentlake.streaming.feed.read_stream`, without its replays.

    For each batch ``handle`` gets its landed rows that are the first arrival of their event so far, one per ``seq``; the ``key``
    and ``seq`` of those that landed after a replay of theirs, which an earlier batch took for the first; and the batch id.

    Spark's state store holds the first arrival of each event key: its ``seq`` and where it landed, not its content.
    So a batch costs what its own events cost; its files are read again for the rows that are kept.
    """
    spark = feed.sparkSession

    def split(first: DataFrame, batch_id: int) -> None:
        first = first.persist()  # read several times below, but the state must move on once
        try:
            files = [unquote(r.file) for r in first.select("file").distinct().collect()]  # at most those of one batch
            landed = spark.read.schema(SCHEMAS["field_changes"]).parquet(*files) if files else spark.createDataFrame([], SCHEMAS["field_changes"])
            kept = landed.join(first.select("seq"), "seq", "left_semi").dropDuplicates(["seq"])
            handle(kept, first.where("replaces").select("key", "seq"), batch_id)
        finally:
            first.unpersist()

    now = F.current_timestamp()  # the same for all rows of a batch, also when the batch is run again
    arrivals = feed.select(ch.event_key().alias("key"), F.struct("seq", now.alias("at"), F.col("_metadata.file_path").alias("file")).alias("arrival"))
    known = arrivals.groupBy("key").agg(F.min("arrival").alias("first"), F.min("arrival.at").alias("since"), F.max("arrival.at").alias("until"))
    fresh = known.where(F.col("first.at") == now).select("key", "first.seq", "first.file", ((F.col("since") != now) | (F.col("until") != now)).alias("replaces"))
    with rocksdb_state(spark):
        run_batches(fresh, split, checkpoint, "update")


def record_batch(tables: dict[str, DataFrame], out_dir: str, batch_id: int) -> None:
    """Write each table to ``<name>/batch_id=<n>``. A batch that is run again after a failure replaces its own rows."""
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch_id={batch_id}"))


def recorded(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """All rows that :func:`record_batch` wrote under ``name``, with their ``batch_id``; none before the first run."""
    path, stored = os.path.join(out_dir, name), f"{schema}, batch_id bigint"
    return spark.read.schema(stored).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], stored)


def record_events(feed: DataFrame, events: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str) -> None:
    """Record what ``events`` makes of each batch's first arrivals under ``changes``, with the event ``key`` and ``seq``, and what is taken back under ``displaced``."""
    follow_first_arrivals(feed, lambda kept, displaced, n: record_batch({"changes": events(kept), "displaced": displaced}, out_dir, n), checkpoint)


def displaced_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """``first_key`` and ``first_seq`` of events that landed after their replay: later rows with that key don't count."""
    return recorded(spark, out_dir, "displaced", "key string, seq bigint").select(F.col("key").alias("first_key"), F.col("seq").alias("first_seq"))


def is_displaced() -> F.Column:
    """Whether a recorded event is a replay of the one in :func:`displaced_events`."""
    return (F.col("key") == F.col("first_key")) & (F.col("seq") > F.col("first_seq"))


def standing_events(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The events recorded by :func:`record_events`, without those that turned out to be replays."""
    return recorded(spark, out_dir, "changes", schema).join(displaced_events(spark, out_dir), is_displaced(), "left_anti")
