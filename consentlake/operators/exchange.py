"""Jobs that prepare what goes out to people and services, and match what comes back.

Identity enrichment, recipient and key resolution, sign-in values and claim attestation,
run binding, answer overlay and per-party fan-out, consent answers, document issuing and
the customer-side documents. All joins are by key; Spark chooses by bytes which sides to
broadcast. Encryption goes through :mod:`consentlake.functions.crypto`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.functions.parse import connection_key, connection_person, first_non_empty, flag
from consentlake.functions.validation import is_valid
from consentlake.operators.documents import first_share_codes
from consentlake.operators.flows import FLOW_KEY, distinct_definitions, flow_node_fields, resolve_flow_ids
from consentlake.operators.protect import encrypt_column
from consentlake.operators.values import slug_types
from consentlake.sources.tables import LISTING_POS

IDENTITY_COLUMNS = ("user_id", "person_id", "person_user_id", "display_name", "connected_at", "customer_type", "share_code")
DOCUMENT_KINDS = ("document", "agreement", "subscription")
CONTRACT_KINDS = ("agreement", "subscription")
PAYLOAD_KINDS = ("json", "file")


def is_one_of(column: str, values: tuple[str, ...]) -> Column:
    """True or false, never null: null is none of the values."""
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def enrich_identity(details: DataFrame, listing: DataFrame, columns=IDENTITY_COLUMNS) -> DataFrame:
    """Fill missing identity columns of detail rows from their listing row; the detail wins."""
    lst = listing.select(connection_key().alias("_cid"), *[F.col(c).alias(f"_l_{c}") for c in columns]).dropDuplicates(["_cid"])
    d = details.withColumn("_cid", connection_key())
    j = d.join(lst, "_cid", "left")
    filled = [F.coalesce(F.col(c), F.col(f"_l_{c}")).alias(c) if c in columns else F.col(c) for c in details.columns]
    return j.select(F.col("_cid").alias("connection_key"), *filled)


def resolve_recipients(targets: DataFrame, connections: DataFrame, public_keys: DataFrame) -> DataFrame:
    """Share code and public key for each outgoing item.

    ``targets``: (item_id, share_code, connection_id, person_id), any may be null. The code is
    the explicit one when non-empty, else the connection's, else the first listed connection
    of the person with a code. ``public_keys``: (share_code, public_key). Adds ``share_code``,
    ``public_key`` and ``reject`` (null when resolved).
    """
    by_conn = connections.select(
        connection_key().alias("_conn"), F.nullif(F.col("share_code"), F.lit("")).alias("_conn_code")
    ).dropDuplicates(["_conn"])
    by_person = first_share_codes(connections).select(F.col("person").alias("_person"), F.col("share_code").alias("_person_code"))
    t = targets.withColumnRenamed("share_code", "_given")
    t = t.join(by_conn, t["connection_id"] == by_conn["_conn"], "left").join(
        by_person, t["person_id"] == by_person["_person"], "left"
    )
    code = F.coalesce(F.nullif(F.col("_given"), F.lit("")), F.col("_conn_code"), F.col("_person_code"))
    t = t.withColumn("share_code", code)
    keys = public_keys.select(F.col("share_code").alias("_kcode"), "public_key").dropDuplicates(["_kcode"])
    t = t.join(keys, t["share_code"] == keys["_kcode"], "left")
    reject = F.when(F.col("share_code").isNull(), "no_share_code").when(F.col("public_key").isNull(), "no_public_key")
    return t.withColumn("reject", reject).drop("_given", "_conn", "_conn_code", "_person", "_person_code", "_kcode")


def signin_values(signins: DataFrame, connections: DataFrame, values: DataFrame) -> DataFrame:
    """Values of the first listed connection whose share code equals the sign-in's exactly.

    ``signins``: (signin_id, mode, share_code); only mode 'connect' is matched. An empty or
    unmatched code keeps the sign-in with no values. ``values``: (connection_id, slug, value, live).
    """
    firsts = (
        connections.where(F.col("share_code").isNotNull() & (F.col("share_code") != ""))
        .groupBy("share_code")
        .agg(F.min_by(connection_key(), F.col(LISTING_POS)).alias("connection_id"))
    )
    s = signins.where(F.col("mode") == "connect").join(firsts, "share_code", "left")
    return s.join(values, "connection_id", "left").select("signin_id", "share_code", "connection_id", "slug", "value", "live")


def attest_claims(claims: DataFrame, attestations: DataFrame) -> DataFrame:
    """Label each claim verified, mismatch or not_attested; mismatched values are withheld.

    ``claims``: (signin_id, claim, value); ``attestations``: (signin_id, claim, salt, hash), a
    salted SHA-256 of the attested value in lower-case hex. A claim whose salt or hash is missing or
    empty is not_attested; any other hash than the value's own is a mismatch, whatever it looks like.
    Every claim row is judged by its own value, also where a sign-in sends one claim twice.
    """
    a = attestations.dropDuplicates(["signin_id", "claim"])
    j = claims.join(a, ["signin_id", "claim"], "left")
    complete = F.coalesce((F.col("salt") != "") & (F.col("hash") != ""), F.lit(False))
    match = F.sha2(F.concat(F.col("salt"), F.col("value")), 256) == F.col("hash")
    status = F.when(~complete | F.col("value").isNull(), "not_attested").when(match, "verified").otherwise("mismatch")
    return j.select("signin_id", "claim", status.alias("status"), F.when(status != "mismatch", F.col("value")).alias("value"))


def bind_flow_runs(requests: DataFrame, definitions: DataFrame, connections: DataFrame) -> DataFrame:
    """Run-start rows: the flow id, the customer's connection and the party bindings.

    ``requests``: (request_id, flow_name, flow_version, share_code, company_user_id). The
    flow must resolve to exactly one id; the connection is the first listed one whose share
    code matches ignoring case. Bindings map the company party to the company user and the
    first other party to the customer. Adds ``reject`` (null when bound).
    """
    ids = resolve_flow_ids(definitions).select("flow_name", "flow_version", "usable", "flow_id")
    parties = distinct_definitions(definitions).select(*FLOW_KEY, "parties")
    conns = (
        connections.where(F.col("share_code").isNotNull() & (F.col("share_code") != ""))
        .groupBy(F.upper("share_code").alias("_code"))
        .agg(F.min_by(F.struct(connection_key().alias("connection_id"), connection_person().alias("customer_id")), F.col(LISTING_POS)).alias("c"))
    )
    r = requests.join(ids, ["flow_name", "flow_version"], "left").join(parties, FLOW_KEY, "left")
    r = r.join(conns, F.upper(r["share_code"]) == conns["_code"], "left")
    company_party = F.when(F.array_contains("parties", "company"), F.lit("company")).otherwise(F.get(F.col("parties"), 0))
    customer_party = F.get(F.filter("parties", lambda p: p != company_party), 0)
    bindings = F.map_from_arrays(
        F.array(company_party, customer_party), F.array(F.col("company_user_id"), F.col("c.customer_id"))
    )
    reject = (
        F.when(~F.coalesce(F.col("usable"), F.lit(False)), "flow_not_unique")
        .when(F.col("c").isNull(), "no_connection")
        .when(customer_party.isNull(), "no_customer_party")
    )
    return r.select(
        "request_id", "flow_id", "flow_version", F.col("c.connection_id").alias("connection_id"),
        F.when(reject.isNull(), bindings).alias("bindings"), reject.alias("reject"),
    )


def overlay_answers(stored: DataFrame, fill: DataFrame) -> DataFrame:
    """Stored (id, slug, value) overlaid by a new fill, the fill winning per (id, slug)."""
    return stored.join(fill.select("id", "slug"), ["id", "slug"], "left_anti").unionByName(fill.select("id", "slug", "value"))


def validate_fill(fill: DataFrame, runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Fill rows (id, slug, value) with ``valid`` by the field type its flow declares; unknown types pass."""
    types = (
        flow_node_fields(definitions).groupBy(*FLOW_KEY, "slug").agg(F.min_by("field_type", F.struct("node_pos", "pos")).alias("field_type"))
    )
    f = fill.join(runs.select("id", *FLOW_KEY), "id").join(types, [*FLOW_KEY, "slug"], "left")
    return f.withColumn(
        "valid", F.when(F.col("field_type").isNull(), F.lit(True)).otherwise(is_valid(F.col("field_type"), F.col("value")))
    )


def fan_out_answers(fill: DataFrame, runs: DataFrame, definitions: DataFrame, public_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One encrypted copy of each fill answer per bound party; a run with any invalid answer is rejected whole.

    ``public_keys``: (user_id, public_key), the key each bound user's copy is sealed to.
    A run with a party that has no key is rejected too: its copy could not be opened by anyone.
    Returns (copies: id, slug, party, for_user_id, k, iv, d) and (rejects: id, slug, field_type, reject),
    where ``reject`` is 'invalid_answer' or 'no_public_key' (with no slug).
    """
    checked = validate_fill(fill, runs, definitions)
    bad = checked.where(~F.col("valid")).select("id", "slug", "field_type", F.lit("invalid_answer").alias("reject"))
    parties = runs.select("id", F.explode("bindings").alias("party", "for_user_id")).join(
        public_keys.withColumnRenamed("user_id", "for_user_id"), "for_user_id", "left"
    )
    keyless = parties.where(F.col("public_key").isNull()).join(fill.select("id").distinct(), "id", "left_semi").select("id").distinct()
    rejects = bad.unionByName(keyless.select("id", F.lit("no_public_key").alias("reject")), allowMissingColumns=True)
    good = checked.join(rejects.select("id").distinct(), "id", "left_anti")
    copies = good.select("id", "slug", "value").join(parties, "id")
    sealed = encrypt_column(copies, "value", "public_key").select("id", "slug", "party", "for_user_id", "k", "iv", "d")
    return sealed, rejects


def prepare_consent_answers(answers: DataFrame, catalog: DataFrame, service_key: Column) -> DataFrame:
    """Validate answers by request field and encrypt them to the service, all or nothing per submission.

    ``answers``: (submission_id, pos, slug, value, kind). ``kind`` defaults to 'typed'. Returns one row
    per submission: ``ok``, ``rejects`` (slugs that failed) and ``answers`` (encrypted, in order)
    when every answer is valid.
    """
    types = slug_types(catalog).select("slug", "catalog_type")
    a = answers.join(types, "slug", "left").withColumn("kind", F.coalesce(F.col("kind"), F.lit("typed")))
    a = a.withColumn("valid", F.when(F.col("catalog_type").isNull(), F.lit(True)).otherwise(is_valid(F.col("catalog_type"), F.col("value"))))
    checked = a.groupBy("submission_id").agg(
        F.bool_and("valid").alias("ok"), F.array_sort(F.collect_list(F.when(~F.col("valid"), F.col("slug")))).alias("rejects")
    )
    good = a.join(checked.where("ok").select("submission_id"), "submission_id", "left_semi").withColumn("service_key", service_key)
    sealed = encrypt_column(good, "value", "service_key").groupBy("submission_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "slug", "kind", "k", "iv", "d"))).alias("answers")
    )
    return checked.join(sealed, "submission_id", "left").select("submission_id", "ok", "rejects", "answers")


def prepare_documents(requests: DataFrame, recipients: DataFrame) -> DataFrame:
    """Check each document request and build its outbox payload, or its reject reason.

    ``requests`` carry kind, payload_kind, is_private, requires_signature, requires_acceptance,
    value and a target; ``recipients`` is :func:`resolve_recipients` output for the same ids.
    Checks run in order: payload kind, kind, contract target, private target, key, payload.
    Whatever has a target is encrypted to its recipient, private or not; only a document for
    everyone stays plain. A request without a payload is rejected.
    """
    r = requests.join(recipients.select("item_id", "share_code", "public_key", F.col("reject").alias("_rr")), requests["id"] == F.col("item_id"), "left")
    has_target = F.coalesce(F.col("person_user_id").isNotNull(), F.lit(False))
    contract = is_one_of("kind", CONTRACT_KINDS) | flag("requires_signature") | flag("requires_acceptance")
    private = flag("is_private")
    reject = (
        F.when(~is_one_of("payload_kind", PAYLOAD_KINDS), "unsupported_payload_kind")
        .when(~is_one_of("kind", DOCUMENT_KINDS), "unsupported_kind")
        .when(contract & ~has_target, "contract_needs_target")
        .when(private & ~has_target, "private_needs_target")
        .when(has_target & F.col("_rr").isNotNull(), F.col("_rr"))
        .when(has_target & F.col("public_key").isNull(), "no_public_key")
        .when(F.coalesce(F.col("value"), F.lit("")) == "", "missing_payload")
    )
    r = r.withColumn("reject", reject)
    ready = r.where(F.col("reject").isNull())
    to_seal = ready.where(has_target).withColumn("_plain", F.col("value"))
    sealed = encrypt_column(to_seal, "_plain", "public_key").select(
        "id", "share_code", F.lit(True).alias("encrypted"),
        F.to_json(F.struct(F.lit(1).alias("_enc"), "k", "iv", "d")).alias("payload"),
    )
    plain = ready.where(~has_target).select("id", "share_code", F.lit(False).alias("encrypted"), F.col("value").alias("payload"))
    outbox = sealed.unionByName(plain).withColumn("reject", F.lit(None).cast("string"))
    rejects = r.where(F.col("reject").isNotNull()).select(
        "id", "share_code", F.lit(None).cast("boolean").alias("encrypted"), F.lit(None).cast("string").alias("payload"), "reject"
    )
    return outbox.unionByName(rejects)


def customer_documents(items: DataFrame) -> DataFrame:
    """Service-level documents, then connection-level documents, duplicates kept, in that order."""
    cid = first_non_empty("connection_id", "id")
    service_docs = items.select(cid.alias("connection_id"), F.posexplode("services").alias("spos", "s")).select(
        "connection_id", F.lit(0).alias("level"), "spos", F.posexplode("s.documents").alias("dpos", "document_id"),
        first_non_empty(F.col("s.service_id"), F.col("s.id")).alias("service_id"),
    )
    conn_docs = items.select(
        cid.alias("connection_id"), F.lit(1).alias("level"), F.lit(0).alias("spos"),
        F.posexplode("documents").alias("dpos", "document_id"), F.lit(None).cast("string").alias("service_id"),
    )
    return service_docs.unionByName(conn_docs).select(
        "connection_id", "level", "spos", "dpos", "service_id", "document_id"
    )
