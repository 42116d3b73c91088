"""Audits of what was sent and kept: documents sealed under replaced keys, and values that the change feed missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.functions.parse import change_person, parse_instant
from consentlake.operators import changes as ch
from consentlake.operators.sequence import running_max

_DAY = 86_400_000_000  # microseconds
MONTH = 30 * _DAY


def week_start(instant: Column) -> Column:
    """The last midnight between Sunday and Monday (UTC), in microseconds since 1970, which began on a Thursday."""
    return F.floor((instant + 3 * _DAY) / (7 * _DAY)) * (7 * _DAY) - 3 * _DAY


def keys_at(times: DataFrame, rotations: DataFrame) -> DataFrame:
    """Add ``key`` to ``times`` (person_id, at in microseconds, further columns): that person's latest key then, null before the first rotation.

    ``rotations``: (person_id, at, key), keys growing with time. People are divided by month, so a busy one is spread over many tasks.
    """
    changed = rotations.select("person_id", "at", F.col("key").alias("_new"))
    rows = times.withColumn("_asked", F.lit(True)).unionByName(changed, allowMissingColumns=True)
    return running_max(rows, "person_id", "at", "_new", "key", MONTH).where("_asked").drop("_asked", "_new")


def person_rotations(changes: DataFrame) -> DataFrame:
    """(person_id, at, key) for each replaced key of a person, named by the ``seq`` of its event; replays are dropped."""
    rows = ch.first_arrivals(changes.select("seq", "id", "event", "person_user_id", "person_id", "ingested_at")).where("event = 'key_rotated'")
    return rows.select(change_person().alias("person_id"), F.unix_micros("ingested_at").alias("at"), F.col("seq").alias("key")).where("person_id IS NOT NULL")


def find_unreadable_documents(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Per document with a person the key it was encrypted under, the key valid then, and whether these are the same.

    Rotations become known to the sender as each Monday (UTC) begins, so a key replaced since then was still
    used. Where ``created_at`` can't be read, all three are null.
    """
    rotations = person_rotations(changes)
    made = documents.where("person_user_id IS NOT NULL").select("id", F.col("person_user_id").alias("person_id"), F.unix_micros(parse_instant("created_at")).alias("made"))
    times = F.explode(F.array(F.struct(F.lit("valid").alias("which"), F.col("made").alias("at")), F.struct(F.lit("used").alias("which"), (week_start(F.col("made")) - 1).alias("at"))))
    found = keys_at(made.where("made IS NOT NULL").select("id", "person_id", times.alias("t")).select("id", "person_id", "t.*"), rotations)
    key = lambda which: F.max(F.when(F.col("which") == which, F.col("key"))).alias(f"{which}_key")
    keys = found.groupBy("id").agg(key("used"), key("valid"))
    readable = F.when(F.col("made").isNotNull(), F.col("used_key").eqNullSafe(F.col("valid_key")))
    return made.join(keys, "id", "left").select("id", "person_id", "used_key", "valid_key", readable.alias("readable"))


def reconcile_values(changes: DataFrame, connections: DataFrame) -> DataFrame:
    """Where the values kept from the change feed and those of a full listing disagree, one row per person and slug.

    ``difference``: 'missing' if only listed, 'extra' if only kept, 'changed' if ``value`` or ``value_url`` differs.
    """
    named = lambda rows: ch.fold_current_values(rows).where("person_id IS NOT NULL AND slug IS NOT NULL")
    side = lambda rows, name: named(rows).select("person_id", "slug", F.struct("value", "value_url").alias(name))
    both = side(ch.value_change_rows(changes), "kept").join(side(ch.snapshot_rows(connections), "listed"), ["person_id", "slug"], "full")
    difference = F.when(F.col("kept").isNull(), "missing").when(F.col("listed").isNull(), "extra").when(~F.col("kept").eqNullSafe(F.col("listed")), "changed")
    return both.withColumn("difference", difference).where("difference IS NOT NULL").select(
        "person_id", "slug", "difference", F.col("kept.value").alias("kept_value"), F.col("kept.value_url").alias("kept_url"),
        F.col("listed.value").alias("listed_value"), F.col("listed.value_url").alias("listed_url"),
    )
