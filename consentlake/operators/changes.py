"""Change-feed jobs: normalising events, removing replays and folding the feed into state.

The feed is landed in arrival order with a ``seq`` column. A row may be landed twice whole
(same ``seq``) and the service may replay an event later under the same ``id``. Every job
here first keeps the *first arrival* of each event, in one shuffle keyed by the event id,
and then folds the rest by person or by (person, slug) with partial aggregation, so that a
person holding a large share of the feed never lands in one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from consentlake.functions.parse import change_person, flag_or_null, parse_instant, utc_day
from consentlake.sources.tables import LISTING_POS, LISTING_POS_TYPE

# Event names whose payload columns survive normalisation.
STATUS_EVENTS = ("document_status_changed", "2fa_challenge_completed")
REQUEST_EVENTS = ("connection_request_accepted", "connection_request_rejected")
KEY_EVENTS = ("key_rotated",)

VALUE_EVENTS = ("field_updated", "field_deleted", "connection_deleted")
SNAPSHOT = "snapshot"


def event_key() -> Column:
    """Dedup key: the event id, or the arrival position for events sent without one."""
    return F.coalesce(
        F.concat(F.lit("i"), F.col("id")), F.concat(F.lit("s"), F.col("seq").cast("string"))
    )


def first_arrivals(changes: DataFrame) -> DataFrame:
    """Keep the first arrival of each event id; events without an id are all kept.

    A row landed twice whole (same ``seq``) counts once. One shuffle on the event key with
    map-side partial aggregation; ids are near-unique, so the key is never hot.
    """
    cols = changes.columns
    return (
        changes.groupBy(event_key().alias("_k"))
        .agg(F.min_by(F.struct(*cols), F.col("seq")).alias("_r"))
        .select("_r.*")
    )


def with_replay_flag(changes: DataFrame) -> DataFrame:
    """Distinct arrivals (one row per ``seq``) with ``is_replay``: the id also occurs at a smaller seq.

    One shuffle on the event key: the window and the copy removal share its partitioning,
    and events without an id form groups of their own instead of one hot null group.
    """
    keyed = changes.withColumn("_k", event_key()).withColumn(
        "_first", F.min("seq").over(Window.partitionBy("_k"))
    )
    return (
        keyed.dropDuplicates(["_k", "seq"])
        .withColumn("is_replay", F.col("_first") < F.col("seq"))
        .drop("_k", "_first")
    )


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Typed, normalised events, one per distinct ``seq``.

    Event-specific columns are masked on events that do not carry them; ``slug``, ``value``,
    ``value_url`` and ``document_id`` are kept on every event. Unknown event names pass
    through unchanged.
    """
    ev = F.col("event")
    return changes.dropDuplicates(["seq"]).select(
        "seq",
        "id",
        "event",
        change_person().alias("person_id"),
        "share_code",
        parse_instant("at").alias("at"),
        "slug",
        "value",
        "value_url",
        flag_or_null("live").alias("live"),
        "document_id",
        F.when(ev.isin(*STATUS_EVENTS), F.col("status")).alias("status"),
        F.when(ev.isin(*REQUEST_EVENTS), F.col("request_id")).alias("request_id"),
        F.when(ev.isin(*KEY_EVENTS), F.col("public_key_sha256")).alias("public_key_sha256"),
    )


def dedup_feed(changes: DataFrame) -> DataFrame:
    """First arrival of each feed event id, with the event's person."""
    return first_arrivals(changes.select("seq", "id", "event", "person_user_id", "person_id")).select(
        "seq", "id", "event", change_person().alias("person_id")
    )


def snapshot_rows(connections: DataFrame) -> DataFrame:
    """Snapshot entries of the connections listing as feed-shaped rows at ``seq = -1``.

    ``ord`` is the listing position (file, then row within file), so that of two snapshot
    rows for one person and slug the later listed one wins.
    """
    listed = connections.select(
        F.coalesce("user_id", "person_id", "person_user_id").alias("person_id"),
        "values",
        F.col(LISTING_POS).alias("ord"),
    )
    return listed.select(
        "person_id",
        "ord",
        F.explode("values").alias("slug", "v"),
    ).select(
        "person_id",
        "slug",
        F.lit(SNAPSHOT).alias("event"),
        F.lit(-1).cast("bigint").alias("seq"),
        "ord",
        F.col("v.value").alias("value"),
        F.col("v.value_url").alias("value_url"),
        F.col("v.verified_hash").alias("verified_hash"),
        F.col("v.verified_salt").alias("verified_salt"),
    )


def value_change_rows(changes: DataFrame) -> DataFrame:
    """First-arrival value events (updates, field deletes, connection deletes) that name a person."""
    picked = changes.where(F.col("event").isin(*VALUE_EVENTS)).select(
        "seq", "id", "event", change_person().alias("person_id"), "slug", "value", "value_url",
        "verified_hash", "verified_salt",
    )
    return value_change_rows_from(picked)


def value_change_rows_from(events: DataFrame) -> DataFrame:
    """Fold-shaped rows from value events that already carry ``person_id``; replays are dropped."""
    return (
        first_arrivals(events)
        .where(F.col("person_id").isNotNull())
        .select(
            "person_id",
            "slug",
            "event",
            "seq",
            F.lit(None).cast(LISTING_POS_TYPE).alias("ord"),
            "value",
            "value_url",
            "verified_hash",
            "verified_salt",
        )
    )


def fold_current_values(rows: DataFrame) -> DataFrame:
    """Fold snapshot and change rows into the current value per (person, slug).

    One aggregation reduces every (person, slot) to its newest row, where a slot is a slug
    or, for ``connection_deleted`` rows, the person's cut. Because the cut is a threshold on
    ``seq``, the newest row of a slug survives exactly when it lies above the cut; the cut
    is then applied with a window over the reduced rows (a few per person), so the feed is
    scanned and shuffled once.
    """
    is_cut = F.col("event") == "connection_deleted"
    reduced = rows.groupBy("person_id", is_cut.alias("_is_cut"), F.when(~is_cut, F.col("slug")).alias("slug")).agg(
        F.max_by(
            F.struct("event", "seq", "value", "value_url", "verified_hash", "verified_salt"),
            F.struct("seq", "ord"),
        ).alias("w")
    )
    cut = F.max(F.when(F.col("_is_cut"), F.col("w.seq"))).over(Window.partitionBy("person_id"))
    return (
        reduced.withColumn("cut", cut)
        .where(~F.col("_is_cut"))
        .where(F.col("cut").isNull() | (F.col("w.seq") > F.col("cut")))
        .where(F.col("w.event") != "field_deleted")
        .select(
            "person_id",
            "slug",
            F.col("w.value").alias("value"),
            F.col("w.value_url").alias("value_url"),
            F.col("w.seq").alias("seq"),
            F.col("w.verified_hash").alias("verified_hash"),
            F.col("w.verified_salt").alias("verified_salt"),
        )
    )


def current_values(changes: DataFrame, connections: DataFrame, with_hashes: bool = False) -> DataFrame:
    """Latest value each person currently shares per slug: the snapshot plus the feed."""
    rows = snapshot_rows(connections).unionByName(value_change_rows(changes))
    out = fold_current_values(rows)
    if not with_hashes:
        out = out.drop("verified_hash", "verified_salt")
    return out


def current_values_as_of(changes: DataFrame, connections: DataFrame, cutoff: int) -> DataFrame:
    """Current values as they stood after feed position ``cutoff`` (inclusive)."""
    return current_values(changes.where(F.col("seq") <= F.lit(cutoff)), connections)


def current_profile_columns(current: DataFrame, slugs: list[str]) -> DataFrame:
    """One row per person with one column per requested slug (exact slug match)."""
    picked = current.where(F.col("slug").isin(*slugs))
    return (
        picked.groupBy("person_id")
        .pivot("slug", slugs)
        .agg(F.first("value"))
        .select("person_id", *[F.col(f"`{s}`").alias(s) for s in slugs])
    )


def _person_events(changes: DataFrame, events: tuple[str, ...], extra: list[str]) -> DataFrame:
    picked = changes.where(F.col("event").isin(*events)).select(
        "seq", "id", "event", "person_user_id", "person_id", *extra
    )
    return first_arrivals(picked).withColumn("person_id", change_person())


def connected_persons(changes: DataFrame) -> DataFrame:
    """Whether each person is connected, by the last connection lifecycle event."""
    rows = _person_events(changes, ("connection_created", "connection_deleted"), []).where(
        F.col("person_id").isNotNull()
    )
    return rows.groupBy("person_id").agg(
        (F.max_by("event", "seq") == "connection_created").alias("connected"),
        F.max("seq").alias("last_seq"),
        F.count(F.when(F.col("event") == "connection_deleted", F.col("seq"))).alias("n_deletes"),
    )


def consent_state(changes: DataFrame) -> DataFrame:
    """Current consent decision per (person, slug) after the person's last connection delete."""
    rows = _person_events(
        changes, ("consent_accepted", "consent_declined", "connection_deleted"), ["slug"]
    ).where(F.col("person_id").isNotNull())
    cuts = (
        rows.where(F.col("event") == "connection_deleted")
        .groupBy("person_id")
        .agg(F.max("seq").alias("cut"))
    )
    consents = rows.where(F.col("event") != "connection_deleted")
    # Each (person, slug) is reduced with the cut applied, so the join sees one cut per person.
    return (
        consents.join(cuts, on="person_id", how="left")
        .where(F.col("cut").isNull() | (F.col("seq") > F.col("cut")))
        .groupBy("person_id", "slug")
        .agg(
            F.max_by("event", "seq").alias("_ev"),
            F.max("seq").alias("decided_seq"),
            F.count("seq").alias("n_events"),
        )
        .select(
            "person_id",
            "slug",
            F.when(F.col("_ev") == "consent_accepted", "accepted").otherwise("declined").alias("decision"),
            "decided_seq",
            "n_events",
        )
    )


def _rotation_owners(changes: DataFrame) -> DataFrame:
    rows = first_arrivals(
        changes.where(F.col("event").isin("key_rotated", "service_key_rotated")).select(
            "seq", "id", "event", "person_user_id", "person_id", "share_code",
            "public_key_sha256", "company_share_code", "service_share_code",
        )
    )
    is_person = F.col("event") == "key_rotated"
    return rows.select(
        "seq",
        F.when(is_person, "person").otherwise("service").alias("owner_kind"),
        F.when(is_person, F.coalesce("person_user_id", "person_id", "share_code"))
        .otherwise(F.concat(F.col("company_share_code"), F.lit("/"), F.col("service_share_code")))
        .alias("owner_id"),
        F.when(is_person, F.col("public_key_sha256")).alias("public_key_sha256"),
    ).where(F.col("owner_id").isNotNull())


def key_rotation_history(changes: DataFrame) -> DataFrame:
    """Every rotation of every key owner as a cached-key entry fetched at that position."""
    return _rotation_owners(changes).select(
        "owner_kind", "owner_id", F.col("seq").alias("fetched_seq"), "public_key_sha256"
    )


def key_rotations(changes: DataFrame) -> DataFrame:
    """Latest key rotation per key owner: persons by id or share code, services by company/service pair."""
    owned = _rotation_owners(changes)
    return owned.groupBy("owner_kind", "owner_id").agg(
        F.max("seq").alias("last_seq"),
        F.max_by("public_key_sha256", "seq").alias("public_key_sha256"),
    )


def stale_keys(cached_keys: DataFrame, rotations: DataFrame) -> DataFrame:
    """Flag cached keys (owner_kind, owner_id, fetched_seq) fetched before the owner's latest rotation."""
    return cached_keys.join(
        rotations.select("owner_kind", "owner_id", "last_seq"), on=["owner_kind", "owner_id"], how="left"
    ).withColumn("stale", F.coalesce(F.col("fetched_seq") < F.col("last_seq"), F.lit(False)))


def match_request_outcomes(changes: DataFrame) -> DataFrame:
    """Pair connection requests with their outcome events; the earliest outcome decides."""
    rows = first_arrivals(
        changes.where(F.col("event").isin(*REQUEST_EVENTS) & F.col("request_id").isNotNull()).select(
            "seq", "id", "event", "request_id"
        )
    )
    return rows.groupBy("request_id").agg(
        F.when(F.min_by("event", "seq") == "connection_request_accepted", "accepted")
        .otherwise("rejected")
        .alias("outcome"),
        F.min("seq").alias("first_seq"),
        F.count("seq").alias("n_events"),
        (F.countDistinct("event") > 1).alias("conflicting"),
    )


def match_challenge_outcomes(changes: DataFrame) -> DataFrame:
    """Pair two-factor challenges with their completion events; the earliest event decides."""
    rows = first_arrivals(
        changes.where(
            (F.col("event") == "2fa_challenge_completed") & F.col("challenge_id").isNotNull()
        ).select("seq", "id", "event", "challenge_id", "status", "completed_at", "person_user_id", "person_id")
    )
    return (
        rows.groupBy("challenge_id")
        .agg(
            F.min_by(
                F.struct("status", "completed_at", change_person().alias("person_id")), "seq"
            ).alias("f"),
            F.min("seq").alias("first_seq"),
            F.count("seq").alias("n_events"),
        )
        .select(
            "challenge_id",
            F.col("f.status").alias("status"),
            parse_instant(F.col("f.completed_at")).alias("completed_at"),
            F.col("f.person_id").alias("person_id"),
            "first_seq",
            "n_events",
        )
    )


def daily_feed_volume(changes: DataFrame) -> DataFrame:
    """Daily feed volume per event type, with replays and distinct persons."""
    flagged = with_replay_flag(
        changes.select("seq", "id", "event", "ingested_at", "person_user_id", "person_id")
    )
    return flagged.groupBy(utc_day(F.col("ingested_at")).alias("day"), "event").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_replay"), 1)).alias("n_replays"),
        F.countDistinct(change_person()).alias("n_persons"),
    )
