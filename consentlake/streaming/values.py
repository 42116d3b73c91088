"""Current values kept up to date from the change feed, plain or encrypted.

Each event is read, and decrypted, once. The first arrival of each event is recorded under ``changes`` with the owner and slot
(a person and a slug, say) that it changes. A later row with the same id is a replay. If the first arrival lands after its
replay, ``displaced`` takes the replay back, and an older event of that slot may count again.

So a batch costs what its own events cost, and the order and size of batches never change the result. The newest event of a
slot gives its value; deletes are events too, so nothing restores what they removed. :func:`compact_values` merges the events
into ``base/v=<n>``, one row per slot, and readers add those that came since.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.functions.parse import change_person
from consentlake.operators import changes as ch
from consentlake.operators.protect import decrypt_wrappers
from consentlake.sources.sinks import newest_version, path_exists, publish_parquet
from consentlake.sources.tables import LISTING_POS_TYPE
from consentlake.streaming.feed import DEFAULT_MAX_FILES, read_stream
from consentlake.streaming.state import displaced_events, is_displaced, record_events, recorded, standing_events

# Slots of a person: deleted connections, values without a slug, and "s" with the slug for all others.
CUT, NO_SLUG = "cut", "none"
_EVENT = "key string, owner string, slot string, seq bigint, event string, value string, value_url string"
_CHANGE = _EVENT + ", error string"
_SNAPSHOT = f"person_id string, slug string, event string, seq bigint, ord {LISTING_POS_TYPE}, value string, value_url string"


def value_events(changes: DataFrame) -> DataFrame:
    """Every feed row with the slot it changes, null for rows that change no value."""
    person, event = change_person(), F.col("event")
    slot = F.when(person.isNotNull(), F.when(event == "connection_deleted", CUT).when(event.isin("field_updated", "field_deleted"), F.coalesce(F.concat(F.lit("s"), "slug"), F.lit(NO_SLUG))))
    touched = lambda c: F.when(slot.isNotNull() & (event == "field_updated"), F.col(c)).alias(c)
    return changes.select(ch.event_key().alias("key"), person.alias("owner"), slot.alias("slot"), "seq", "event", touched("value"), touched("value_url"))


def opened(steps: DataFrame, unwrap) -> DataFrame:
    """Decrypt the ``value`` of each row, a wrapper as JSON text. One that can't be opened stays encrypted and gets an ``error``."""
    wrapper = F.from_json("value", "k string, iv string, d string")
    plain = decrypt_wrappers(steps.withColumn("w", wrapper).select(*steps.columns, "w.*"), unwrap)
    failed = F.when(F.col("value").isNotNull(), F.col("error"))
    return plain.select(*[c for c in steps.columns if c != "value"], F.when(failed.isNull(), F.col("plaintext")).otherwise(F.col("value")).alias("value"), failed.alias("error"))


def follow_newest(feed: DataFrame, events: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str, unwrap=None) -> None:
    """Consume the backlog of the stream ``feed`` and record under ``out_dir`` the events that change a slot.

    ``events`` gives for feed rows the event ``key``, the ``owner`` and ``slot`` that it changes (no slot: nothing), ``seq``, ``event``, ``value`` and ``value_url``.

    With ``unwrap``, a pandas UDF from :func:`consentlake.functions.crypto.unwrap_key_udf`, values are decrypted after
    replays are gone. Updates that can't be decrypted become dead letters after one attempt, their value still encrypted.
    """

    def changes(kept: DataFrame) -> DataFrame:
        found = events(kept).where("slot IS NOT NULL")
        return found.withColumn("error", F.lit(None).cast("string")) if unwrap is None else opened(found, unwrap)

    record_events(feed, changes, out_dir, checkpoint)


def newest_slots(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest event of every slot: of the compacted base and the events since."""
    base = newest_version(spark, os.path.join(out_dir, "base"))
    rows = standing_events(spark, out_dir, _CHANGE).where("error IS NULL")
    if base is not None:
        merged, late = F.col("batch_id") <= int(base.rsplit("=", 1)[1]), displaced_events(spark, out_dir)
        kept = spark.read.schema(_EVENT).parquet(base)
        # where the newest event of a slot was taken back since, the older ones decide again
        reopened = kept.join(late, is_displaced(), "left_semi").select("owner", "slot").distinct()
        older = rows.where(merged).join(reopened, ["owner", "slot"], "left_semi")
        rows = rows.where(~merged).unionByName(older).drop("error", "batch_id").unionByName(kept.join(late, is_displaced(), "left_anti"))
    newest = F.max_by(F.struct("key", "seq", "event", "value", "value_url"), "seq")
    return rows.groupBy("owner", "slot").agg(newest.alias("r")).select("r.key", "owner", "slot", "r.seq", "r.event", "r.value", "r.value_url")


def compact_values(spark: SparkSession, out_dir: str) -> None:
    """Merge all recorded events into a new base, so that readers need only those after it. Run it now and then, between runs of the stream."""
    last = recorded(spark, out_dir, "changes", _CHANGE).agg(F.max("batch_id")).first()[0]
    if last is not None:
        target = os.path.join(out_dir, "base", f"v={last}")
        if not path_exists(spark, os.path.join(target, "_SUCCESS")):
            newest_slots(spark, out_dir).write.mode("overwrite").parquet(target)


def _slug() -> Column:
    return F.when(F.startswith("slot", F.lit("s")), F.expr("substring(slot, 2)")).alias("slug")


def stored_values(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current values per person and slug as of the last batch, over those of the snapshot if there is one."""
    rows = newest_slots(spark, out_dir).select(F.col("owner").alias("person_id"), _slug(), "event", "seq", "value", "value_url")
    snapshot = os.path.join(out_dir, "snapshot")
    if path_exists(spark, snapshot):
        rows = rows.unionByName(spark.read.schema(_SNAPSHOT).parquet(snapshot), allowMissingColumns=True)
    else:
        rows = rows.withColumn("ord", F.lit(None).cast("int"))
    no_hashes = {c: F.lit(None).cast("string") for c in ("verified_hash", "verified_salt")}
    return ch.fold_current_values(rows.withColumns(no_hashes)).select("person_id", "slug", "value", "value_url", "seq")


def stored_dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Updates that couldn't be decrypted: ``seq``, ``person_id``, ``slug``, the encrypted ``value``, ``error`` and ``attempts``."""
    dead = standing_events(spark, out_dir, _CHANGE).where("error IS NOT NULL")
    return dead.select("seq", F.col("owner").alias("person_id"), _slug(), "value", "value_url", "error", F.lit(1).alias("attempts"))


def maintain_current_values(spark: SparkSession, source: str, snapshot: DataFrame, out_dir: str, checkpoint: str, max_files: int = DEFAULT_MAX_FILES) -> None:
    """Keep current values up to date from the landed change feed on top of ``snapshot``, the connections listing, which the first run stores."""
    stored = os.path.join(out_dir, "snapshot")
    if not path_exists(spark, stored):
        publish_parquet(ch.snapshot_rows(snapshot).select("person_id", "slug", "event", "seq", "ord", "value", "value_url"), stored)
    follow_newest(read_stream(spark, source, "field_changes", max_files), value_events, out_dir, checkpoint)


def sync_encrypted_feed(spark: SparkSession, source: str, unwrap, out_dir: str, checkpoint: str, max_files: int = DEFAULT_MAX_FILES) -> None:
    """Keep current values up to date from the encrypted change feed, whose ``value`` holds each wrapper as JSON text."""
    follow_newest(read_stream(spark, source, "field_changes", max_files), value_events, out_dir, checkpoint, unwrap)
