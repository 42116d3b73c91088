"""Bulk protection jobs: decrypting and encrypting values, sealing run answers.

Decryption filters first and touches each wrapper once: base64 and length checks are
Spark expressions, the RSA unwrap is one Arrow-batched Python call per batch, and the
AES-GCM step is Spark's ``try_aes_decrypt``. A row that fails gets an error reason instead
of a plaintext and never a wrong plaintext: GCM rejects any changed byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.functions.crypto import IV_BYTES, KEY_BYTES, b64, fresh_key, fresh_wrapped_key, gcm_open, gcm_seal, strict_unbase64
from consentlake.operators.flows import company_answers


def decrypt_wrappers(df: DataFrame, unwrap, k: str = "k", iv: str = "iv", d: str = "d") -> DataFrame:
    """Add ``plaintext`` and ``error`` from the base64 wrapper columns ``k``, ``iv``, ``d``.

    ``unwrap`` is a pandas UDF from :func:`consentlake.functions.crypto.unwrap_key_udf`.
    Errors: bad_base64, bad_iv, key_unwrap_failed, auth_failed, not_utf8.
    """
    kb, ivb, db = strict_unbase64(F.col(k)), strict_unbase64(F.col(iv)), strict_unbase64(F.col(d))
    staged = df.withColumn("_kb", kb).withColumn("_ivb", ivb).withColumn("_db", db)
    shape_error = (
        F.when(F.col("_kb").isNull() | F.col("_ivb").isNull() | F.col("_db").isNull(), "bad_base64")
        .when(F.octet_length("_ivb") != IV_BYTES, "bad_iv")
        .when(F.octet_length("_db") < 16, "bad_ciphertext")
    )
    # a private-key operation costs the same for any row, so rows are dealt out evenly, not by their bytes
    staged = staged.withColumn("_shape", shape_error).repartition(max(df.sparkSession.sparkContext.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    staged = staged.withColumn("_key", F.when(F.col("_shape").isNull(), unwrap(F.col("_kb"))))
    key_ok = F.col("_key").isNotNull() & (F.octet_length("_key") == KEY_BYTES)
    staged = staged.withColumn("_plain", F.when(F.col("_shape").isNull() & key_ok, gcm_open(F.col("_ivb"), F.col("_db"), F.col("_key"))))
    text = F.col("_plain").cast("string")
    error = (
        F.when(F.col("_shape").isNotNull(), F.col("_shape"))
        .when(~key_ok, "key_unwrap_failed")
        .when(F.col("_plain").isNull(), "auth_failed")
        .when(~F.is_valid_utf8(text), "not_utf8")
    )
    return staged.withColumn("error", error).withColumn(
        "plaintext", F.when(F.col("error").isNull(), text)
    ).drop("_kb", "_ivb", "_db", "_shape", "_key", "_plain")


def encrypt_column(df: DataFrame, value_col: str, public_pem_col: str) -> DataFrame:
    """Add ``k``, ``iv``, ``d``: ``value_col`` (UTF-8) encrypted to each row's recipient.

    Every row gets its own fresh AES key and IV; the AES key leaves the row only wrapped.
    """
    keyed = df.withColumn("_fk", fresh_wrapped_key(F.col(public_pem_col)))
    sealed = keyed.withColumn("_sealed", gcm_seal(F.encode(F.col(value_col), "UTF-8"), F.col("_fk.key")))
    return sealed.select(
        *df.columns,
        b64(F.col("_fk.k")).alias("k"),
        b64(F.substring("_sealed", 1, IV_BYTES)).alias("iv"),
        b64(F.expr(f"substring(_sealed, {IV_BYTES + 1})")).alias("d"),
    )


def answers_json(answers: Column) -> Column:
    """A JSON object mapping each slug to its value."""
    return F.to_json(F.map_from_entries(F.transform(answers, lambda a: F.struct(a["slug"], a["value"]))))


def seal_run_answers(runs: DataFrame) -> DataFrame:
    """Each run's company answers as one JSON object under a fresh one-time AES-256-GCM key.

    ``otk`` is the base64 key; ``values`` is base64 of IV, ciphertext and tag.
    """
    own = runs.select("id", company_answers(F.col("answers"), F.col("company_user_id")).alias("a")).where(
        F.size("a") > 0
    )
    keyed = own.withColumn("_otk", fresh_key())
    return keyed.select(
        "id",
        b64(F.col("_otk")).alias("otk"),
        b64(gcm_seal(F.encode(answers_json(F.col("a")), "UTF-8"), F.col("_otk"))).alias("values"),
    )


def open_sealed(sealed: DataFrame) -> DataFrame:
    """Decrypt sealed answers back to their JSON text (for audits and checks)."""
    blob = F.unbase64("values")
    return sealed.select(
        "id",
        gcm_open(F.substring(blob, 1, IV_BYTES), F.expr(f"substring(unbase64(`values`), {IV_BYTES + 1})"), F.unbase64("otk"))
        .cast("string")
        .alias("json"),
    )
