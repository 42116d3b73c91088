"""Document jobs: typing the documents table, its signature trail, payload access, status
folding, recipient lookup and attached files.

Documents are keyed by id and each row carries its own trail, so most jobs here are
narrow projections with no shuffle. Folding status events from the feed groups the events
by document (partial aggregation) before one join back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.functions.parse import (
    connection_key,
    connection_person,
    flag,
    parse_instant,
)
from consentlake.operators.changes import first_arrivals
from consentlake.sources.tables import LISTING_POS

# Payload kinds a document may carry.
PAYLOAD_KINDS = ("json", "file")


def enc_marker_is_one(enc: Column) -> Column:
    """The ``_enc`` member (a variant) marks a wrapper: a number whose integer part is 1, or the text "1"."""
    kind = F.schema_of_variant(enc)
    num = F.try_variant_get(enc, "$", "double")
    numeric = ~kind.isin("STRING", "BOOLEAN", "NULL") & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")
    as_text = F.try_variant_get(enc, "$", "string")
    return F.coalesce(
        (numeric & (num >= 1) & (num < 2)) | ((kind == "STRING") & (as_text == "1")), F.lit(False)
    )


def is_wrapper_json(text: Column) -> Column:
    """Whether JSON text is an object with ``_enc`` equal to 1 and members ``k``, ``iv`` and ``d``."""
    v = F.try_parse_json(text)
    obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    members = v.try_cast("map<string,variant>")
    has = [F.coalesce(F.map_contains_key(members, F.lit(k)), F.lit(False)) for k in ("k", "iv", "d")]
    enc = F.try_variant_get(v, "$._enc", "variant")
    return obj & enc_marker_is_one(enc) & has[0] & has[1] & has[2]


def load_company_documents(docs: DataFrame) -> DataFrame:
    """Typed documents: flags and times parsed, kinds kept as sent, the signature trail counted."""
    return docs.select(
        "id",
        "person_user_id",
        "kind",
        "status",
        "payload_kind",
        flag("is_private").alias("is_private"),
        flag("requires_signature").alias("requires_signature"),
        flag("requires_acceptance").alias("requires_acceptance"),
        parse_instant("created_at").alias("created_at"),
        parse_instant("updated_at").alias("updated_at"),
        F.coalesce(F.size("signatures"), F.lit(0)).cast("int").alias("n_signatures"),
    )


def signature_trail(docs: DataFrame) -> DataFrame:
    """One row per recorded signature or acceptance, with its 0-based position in the trail."""
    return docs.select("id", F.posexplode("signatures").alias("pos", "s")).select(
        "id", F.col("pos").cast("int").alias("pos"), F.col("s.action").alias("action"), F.col("s.method").alias("method")
    )


def open_documents(docs: DataFrame) -> DataFrame:
    """Company view of each payload: plain JSON is returned; wrappers, files, empty and unsupported are marked.

    No private key is involved: a per-person JSON payload is an encryption wrapper whatever
    ``is_private`` says, and stays closed.
    """
    pk = F.col("payload_kind")
    state = (
        F.when(pk == "file", "file")
        .when(~pk.isin(*PAYLOAD_KINDS) | pk.isNull(), "unsupported")
        .when(F.col("value").isNull(), "empty")
        .when(is_wrapper_json(F.col("value")), "encrypted")
        .otherwise("plain")
    )
    return docs.select("id", state.alias("state"), "value").select(
        "id", "state", F.when(F.col("state") == "plain", F.col("value")).alias("payload")
    )


def select_documents(docs: DataFrame, person: str, status: str | None = None) -> DataFrame:
    """Documents of one person, optionally of one status (exact matches; null persons never match)."""
    cond = F.col("person_user_id") == F.lit(person)
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    return docs.where(cond).select("id", "person_user_id", "kind", "status")


def busiest_person(docs: DataFrame) -> str | None:
    """The person with the most documents (smallest id on ties); one row comes back to the driver."""
    row = (
        docs.where(F.col("person_user_id").isNotNull())
        .groupBy("person_user_id")
        .count()
        .orderBy(F.desc("count"), F.asc("person_user_id"))
        .first()
    )
    return row["person_user_id"] if row else None


def current_documents(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Each document's status after the feed's status events; the newest first-arrival event wins."""
    events = first_arrivals(
        changes.where(
            (F.col("event") == "document_status_changed")
            & F.col("document_id").isNotNull()
            & F.col("status").isNotNull()
        ).select("seq", "id", "document_id", "status")
    )
    folded = events.groupBy("document_id").agg(
        F.max_by("status", "seq").alias("ev_status"),
        F.max("seq").alias("status_seq"),
        F.count("seq").alias("n_events"),
    )
    return docs.select("id", "status").join(
        folded, docs["id"] == folded["document_id"], "left"
    ).select(
        "id",
        F.coalesce("ev_status", "status").alias("status"),
        "status_seq",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
    )


def document_edit_problems(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Every logged edit with ``reject``: why it can't apply, or null."""
    deleted = edits.where("action = 'delete'").groupBy("document_id").agg(F.min("seq").alias("deleted_at"))
    known = docs.select(F.col("id").alias("document_id"), F.lit(True).alias("known"))
    reject = (
        F.when(F.col("known").isNull(), "unknown_document")
        .when(F.col("seq") > F.col("deleted_at"), "deleted_document")
        .when(~F.coalesce(F.col("action").isin("status", "update", "delete"), F.lit(False)), "unknown_action")
        .when((F.col("action") == "status") & F.col("status").isNull(), "no_status")
        .when((F.col("action") == "update") & F.coalesce("name", "description", "metadata").isNull(), "nothing_to_update")
    )
    return edits.join(known, "document_id", "left").join(deleted, "document_id", "left").select(*edits.columns, reject.alias("reject"))


def apply_document_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Documents with their latest status, name, description and metadata; deleted ones are gone.

    ``edits`` are those that can apply (see :func:`document_edit_problems`). A null leaves a column as it was.
    """
    latest = lambda column, action: F.max_by(column, F.when((F.col("action") == action) & F.col(column).isNotNull(), F.col("seq"))).alias(f"new_{column}")
    folded = edits.groupBy(F.col("document_id").alias("id")).agg(
        latest("status", "status"), latest("name", "update"), latest("description", "update"), latest("metadata", "update"),
        F.bool_or(F.col("action") == "delete").alias("deleted"), F.count("*").alias("n_edits"),
    )
    current = [F.coalesce(f"new_{c}", c).alias(c) for c in ("status", "name", "description", "metadata")]
    return docs.join(folded, "id", "left").where(~F.coalesce("deleted", F.lit(False))).select("id", *current, F.coalesce("n_edits", F.lit(0)).alias("n_edits"))


def first_share_codes(connections: DataFrame) -> DataFrame:
    """Per person, the first listed connection whose share code is neither null nor empty."""
    coded = connections.where(F.col("share_code").isNotNull() & (F.col("share_code") != "")).select(
        connection_person().alias("person"),
        F.col(LISTING_POS).alias("ord"),
        "share_code",
        connection_key().alias("connection_id"),
    )
    return coded.groupBy("person").agg(
        F.min_by(F.struct("share_code", "connection_id"), "ord").alias("first")
    ).select("person", F.col("first.share_code").alias("share_code"), F.col("first.connection_id").alias("connection_id"))


def resolve_share_codes(docs: DataFrame, connections: DataFrame) -> DataFrame:
    """The share code each person's documents are sent to, with the connection it came from."""
    firsts = first_share_codes(connections)
    return (
        docs.where(F.col("person_user_id").isNotNull())
        .select("id", "person_user_id")
        .join(firsts, F.col("person_user_id") == F.col("person"), "left")
        .select(
            "id",
            "person_user_id",
            "share_code",
            "connection_id",
            F.col("share_code").isNotNull().alias("resolved"),
        )
    )


def is_file_response(status: Column, content_type: Column) -> Column:
    """A 200 response whose body is the file itself: a non-empty content type naming neither JSON nor XML."""
    ct = F.lower(content_type)
    return F.coalesce(
        (status == 200) & (content_type != "") & ~ct.contains("json") & ~ct.contains("xml"), F.lit(False)
    )


def referenced_urls(changes: DataFrame, connections: DataFrame) -> DataFrame:
    """Distinct file URLs named by the feed or by a snapshot value."""
    from_feed = changes.where(F.col("value_url").isNotNull()).select("value_url")
    from_snapshot = (
        connections.select(F.explode("values").alias("slug", "v"))
        .select(F.col("v.value_url").alias("value_url"))
        .where(F.col("value_url").isNotNull())
    )
    return from_feed.unionByName(from_snapshot).distinct()


def extract_attachments(urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve each URL to its fetched response: file bytes, content type, digest check and expiry.

    The body is the file only when the content type says so; it is never sniffed.
    """
    r = responses.select(
        "value_url", "status", "content_type", "expired_at", F.lit(True).alias("_hit"),
        F.octet_length("body").cast("bigint").alias("_size"), (F.sha2("body", 256) == F.col("content_sha256")).alias("_same"),
    )
    j = urls.join(r, "value_url", "left")
    is_file = is_file_response(F.col("status"), F.col("content_type"))
    expired = F.coalesce(F.col("status") == 410, F.lit(False))
    return j.select(
        "value_url",
        F.col("_hit").isNotNull().alias("fetched"),
        "status",
        "content_type",
        is_file.alias("is_file"),
        F.when(is_file, F.col("_size")).alias("n_bytes"),
        F.when(is_file, F.coalesce(F.col("_same"), F.lit(False))).alias("digest_ok"),
        expired.alias("expired"),
        F.when(expired, parse_instant("expired_at", allow_date=False)).alias("expired_at"),
    )


def archivable_files(responses: DataFrame) -> DataFrame:
    """Fetched raw files with their byte count and digest, ready to be archived."""
    return responses.where(is_file_response(F.col("status"), F.col("content_type"))).select(
        "value_url",
        "content_type",
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        F.sha2("body", 256).alias("sha256"),
        "body",
    )

