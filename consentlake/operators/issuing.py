"""Issuing documents, JSON or files, and opening files that people shared, plain or encrypted.

File bytes are large, so requests are judged on their other columns first and each body moves once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.functions.parse import first_non_empty
from consentlake.operators.exchange import CONTRACT_KINDS, DOCUMENT_KINDS, PAYLOAD_KINDS, is_one_of, resolve_recipients
from consentlake.operators.protect import decrypt_wrappers, encrypt_column

# Extension of each media type that a document for everyone may have.
EXTENSIONS = {
    "application/pdf": "pdf",
    "application/msword": "doc",
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document": "docx",
    "application/vnd.ms-excel": "xls",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet": "xlsx",
    "image/png": "png",
    "image/jpeg": "jpg",
}


def data_uri(body: Column, media_type: Column) -> Column:
    text = F.regexp_replace(F.base64(body), r"[\r\n]", "")
    return F.concat(F.lit("data:"), F.coalesce(media_type, F.lit("application/octet-stream")), F.lit(";base64,"), text)


def public_file_name() -> Column:
    """The given file name, else the document's name with the extension of its media type unless it has one."""
    known = F.create_map(*[F.lit(x) for pair in EXTENSIONS.items() for x in pair])
    extension = F.try_element_at(known, F.lower(F.coalesce("file_mime", F.lit(""))))
    named = F.lower("name").rlike(r"\.(" + "|".join([*EXTENSIONS.values(), "jpeg"]) + r")\z")
    return first_non_empty("file_name", F.when(named | extension.isNull(), F.col("name")).otherwise(F.concat("name", F.lit("."), extension)))


def judge_requests(requests: DataFrame, connections: DataFrame, public_keys: DataFrame) -> DataFrame:
    """(seq, targeted, share_code, public_key, reject) for each request; ``reject`` is null when it can be issued.

    A request with a connection, a person or a share code goes to that recipient; any other goes to everyone,
    which only a plain document may.
    """
    is_file = F.col("payload_kind") == "file"
    narrow = requests.select(
        "seq", "kind", "payload_kind", "connection_id", "share_code", F.col("person_user_id").alias("person_id"),
        (F.col("connection_id").isNotNull() | F.col("person_user_id").isNotNull() | F.coalesce(F.col("share_code") != "", F.lit(False))).alias("targeted"),
        F.coalesce(F.greatest("is_private", "requires_signature", "requires_acceptance"), F.lit(False)).alias("personal"),
        F.when(is_file, F.col("file_bytes").isNotNull()).otherwise(F.col("json_value").isNotNull()).alias("has_payload"),
    )
    reject = (
        F.when(~is_one_of("kind", DOCUMENT_KINDS), "unsupported_kind")
        .when(~is_one_of("payload_kind", PAYLOAD_KINDS), "unsupported_payload_kind")
        .when(~F.col("has_payload"), "missing_payload")
        .when(F.col("targeted"), F.col("reject"))
        .when(F.col("personal") | is_one_of("kind", CONTRACT_KINDS), "needs_recipient")
    )
    return resolve_recipients(narrow, connections, public_keys).select("seq", "targeted", "share_code", "public_key", reject.alias("reject"))


def issue_documents(requests: DataFrame, judged: DataFrame) -> DataFrame:
    """Outbox of the requests that passed: (seq, encrypted, share_code, original_name, payload).

    Whatever has a recipient is encrypted to them, private or not. ``judged`` comes from :func:`judge_requests`.
    """
    passed = judged.where("reject IS NULL").select("seq", "targeted", F.col("share_code").alias("to_code"), "public_key")
    is_file = F.col("payload_kind") == "file"
    uri = data_uri(F.col("file_bytes"), F.col("file_mime"))
    ready = requests.join(passed, "seq")
    plain = ready.where("NOT targeted").select(
        "seq", F.lit(False).alias("encrypted"), F.lit(None).cast("string").alias("share_code"),
        F.when(is_file, public_file_name()).alias("original_name"), F.when(is_file, uri).otherwise(F.col("json_value")).alias("payload"),
    )
    content = F.when(is_file, F.to_json(F.struct(uri.alias("file")))).otherwise(F.col("json_value"))
    sealed = encrypt_column(ready.where("targeted").select("seq", "to_code", "public_key", content.alias("content")), "content", "public_key")
    return plain.unionByName(
        sealed.select(
            "seq", F.lit(True).alias("encrypted"), F.col("to_code").alias("share_code"), F.lit(None).cast("string").alias("original_name"),
            F.to_json(F.struct(F.lit(1).alias("_enc"), "k", "iv", "d")).alias("payload"),
        )
    )


def is_sealed(content_type: Column) -> Column:
    """A response that names no type, or JSON or XML, holds an encrypted envelope instead of the file itself."""
    kind = F.lower(F.coalesce(content_type, F.lit("")))
    return (kind == "") | kind.contains("json") | kind.contains("xml")


def open_wrappers(sealed: DataFrame, unwrap) -> DataFrame:
    """Replace ``wrapper``, JSON text with ``k``, ``iv`` and ``d``, by its ``plaintext`` or an ``error``."""
    others = [c for c in sealed.columns if c != "wrapper"]
    members = F.from_json("wrapper", "k string, iv string, d string").alias("w")
    return decrypt_wrappers(sealed.select(*others, members).select(*others, "w.*"), unwrap).drop("k", "iv", "d")


def file_in_envelope(envelope: Column) -> Column:
    """The bytes of the file that a decrypted envelope holds as a data URI under ``full``, else ``file``; null without one."""
    members = F.from_json(envelope, "full string, file string")
    uri = first_non_empty(members["full"], members["file"])
    return F.when(uri.rlike(r"\Adata:[^,]*;base64,"), F.try_to_binary(F.substr(uri, F.instr(uri, ",") + 1), F.lit("base64")))


def open_flow_contracts(runs: DataFrame, copies: DataFrame, unwrap) -> DataFrame:
    """(id, document_id, state, n_bytes, sha256, body) of the generated contract of every completed run.

    ``copies``: (id, wrapper), the company's encrypted copy for each run. 'missing' is a run without a document, 'unreadable'
    one whose copy is absent or can't be opened; neither has a body.
    """
    done = runs.where("status = 'completed'").select("id", "document_id")
    wanted = copies.join(done.where("document_id IS NOT NULL").select("id"), "id", "left_semi").select("id", "wrapper")
    files = open_wrappers(wanted, unwrap).select("id", file_in_envelope(F.col("plaintext")).alias("body"))
    state = F.when(F.col("document_id").isNull(), "missing").when(F.col("body").isNull(), "unreadable").otherwise("archived")
    return done.join(files, "id", "left").select(
        "id", "document_id", state.alias("state"), F.octet_length("body").cast("bigint").alias("n_bytes"), F.sha2("body", 256).alias("sha256"), "body"
    )


def open_received_documents(documents: DataFrame, unwrap) -> DataFrame:
    """What a customer received, opened with the account key: (id, person_id, status, content, file, error).

    ``documents``: (id, person_id, status, payload_kind, wrapper). JSON documents give their text as ``content``, file documents
    their bytes as ``file``. Without a payload, of another kind, or unreadable, a document has an ``error`` instead.
    """
    opened = open_wrappers(documents, unwrap)
    kind = F.col("payload_kind")
    content, file = F.when(kind == "json", F.col("plaintext")), F.when(kind == "file", file_in_envelope(F.col("plaintext")))
    error = F.when(~is_one_of("payload_kind", PAYLOAD_KINDS), "unsupported_payload_kind").when(
        content.isNull() & file.isNull(), F.coalesce("error", F.when(kind == "file", "no_file").otherwise("missing_payload"))
    )
    return opened.select("id", "person_id", "status", content.alias("content"), file.alias("file"), error.alias("error"))


def open_shared_files(responses: DataFrame, unwrap) -> DataFrame:
    """(value_url, encrypted, n_bytes, sha256, error, body) of every successful response.

    An envelope decrypts to JSON with the file as a data URI under ``full``, else ``file``. One that cannot be opened
    gets an ``error`` and no body. ``unwrap`` is a pandas UDF from :func:`consentlake.functions.crypto.unwrap_key_udf`.
    """
    fetched = responses.where("status = 200").select("value_url", is_sealed(F.col("content_type")).alias("encrypted"), F.coalesce("body", F.lit(b"")).alias("body"))
    sealed = fetched.where("encrypted").select("value_url", "encrypted", F.col("body").cast("string").alias("wrapper"))
    opened = open_wrappers(sealed, unwrap).withColumn("body", file_in_envelope(F.col("plaintext")))
    opened = opened.select("value_url", "encrypted", F.when(F.col("body").isNull(), F.coalesce("error", F.lit("no_file"))).alias("error"), "body")
    files = fetched.where("NOT encrypted").withColumn("error", F.lit(None).cast("string")).unionByName(opened)
    return files.select("value_url", "encrypted", F.octet_length("body").cast("bigint").alias("n_bytes"), F.sha2("body", 256).alias("sha256"), "error", "body")
