"""Value encryption: RSA-OAEP key wrapping through the system OpenSSL, AES-256-GCM in Spark.

A wrapper is ``{k, iv, d}`` in standard base64: ``k`` is a fresh 32-byte AES key encrypted
under the recipient's RSA key with OAEP (SHA-256 as digest and MGF1 digest), ``iv`` is a
12-byte nonce and ``d`` is the AES-256-GCM ciphertext followed by its 16-byte tag.

Spark has AES-GCM built in (``aes_encrypt`` / ``try_aes_decrypt`` take ``iv || ciphertext
|| tag``), so only the RSA step crosses to Python: an Arrow-batched pandas UDF that calls
``libcrypto`` through ``ctypes``, loading the key once per batch. Keys reach executors as
broadcast variables, never as literals in a plan.
"""

from __future__ import annotations

import ctypes
import ctypes.util
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StructField, StructType

_RSA_PKCS1_OAEP_PADDING = 4
_LIB = None

# Standard base64 with padding, as the wrappers carry it.
STRICT_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
IV_BYTES = 12
KEY_BYTES = 32


def _libcrypto():
    global _LIB
    if _LIB is not None:
        return _LIB
    name = ctypes.util.find_library("crypto") or "libcrypto.so.3"
    lib = ctypes.CDLL(name)
    vp, sz = ctypes.c_void_p, ctypes.c_size_t
    sigs = {
        "BIO_new_mem_buf": (vp, [ctypes.c_char_p, ctypes.c_int]),
        "BIO_free": (ctypes.c_int, [vp]),
        "PEM_read_bio_PrivateKey": (vp, [vp, vp, vp, ctypes.c_char_p]),
        "PEM_read_bio_PUBKEY": (vp, [vp, vp, vp, vp]),
        "EVP_PKEY_free": (None, [vp]),
        "EVP_PKEY_CTX_new": (vp, [vp, vp]),
        "EVP_PKEY_CTX_free": (None, [vp]),
        "EVP_PKEY_decrypt_init": (ctypes.c_int, [vp]),
        "EVP_PKEY_encrypt_init": (ctypes.c_int, [vp]),
        "EVP_PKEY_CTX_set_rsa_padding": (ctypes.c_int, [vp, ctypes.c_int]),
        "EVP_PKEY_CTX_set_rsa_oaep_md": (ctypes.c_int, [vp, vp]),
        "EVP_PKEY_CTX_set_rsa_mgf1_md": (ctypes.c_int, [vp, vp]),
        "EVP_PKEY_decrypt": (ctypes.c_int, [vp, ctypes.c_char_p, ctypes.POINTER(sz), ctypes.c_char_p, sz]),
        "EVP_PKEY_encrypt": (ctypes.c_int, [vp, ctypes.c_char_p, ctypes.POINTER(sz), ctypes.c_char_p, sz]),
        "EVP_sha256": (vp, []),
        "EVP_sha1": (vp, []),
    }
    for fname, (res, args) in sigs.items():
        fn = getattr(lib, fname)
        fn.restype = res
        fn.argtypes = args
    _LIB = lib
    return lib


def _load_key(pem: bytes, private: bool, passphrase: bytes | None = None):
    lib = _libcrypto()
    bio = lib.BIO_new_mem_buf(pem, len(pem))
    try:
        if private:
            key = lib.PEM_read_bio_PrivateKey(bio, None, None, passphrase)
        else:
            key = lib.PEM_read_bio_PUBKEY(bio, None, None, None)
    finally:
        lib.BIO_free(bio)
    if not key:
        raise ValueError("could not load the RSA key")
    return key


def _oaep_ctx(key, decrypt: bool, digest: str):
    lib = _libcrypto()
    ctx = lib.EVP_PKEY_CTX_new(key, None)
    md = lib.EVP_sha256() if digest == "sha256" else lib.EVP_sha1()
    init = lib.EVP_PKEY_decrypt_init if decrypt else lib.EVP_PKEY_encrypt_init
    if (
        not ctx
        or init(ctx) <= 0
        or lib.EVP_PKEY_CTX_set_rsa_padding(ctx, _RSA_PKCS1_OAEP_PADDING) <= 0
        or lib.EVP_PKEY_CTX_set_rsa_oaep_md(ctx, md) <= 0
        or lib.EVP_PKEY_CTX_set_rsa_mgf1_md(ctx, md) <= 0
    ):
        if ctx:
            lib.EVP_PKEY_CTX_free(ctx)
        raise ValueError("could not set up RSA-OAEP")
    return ctx


def _apply(ctx, data: bytes, decrypt: bool) -> bytes | None:
    lib = _libcrypto()
    fn = lib.EVP_PKEY_decrypt if decrypt else lib.EVP_PKEY_encrypt
    n = ctypes.c_size_t(0)
    if fn(ctx, None, ctypes.byref(n), data, len(data)) <= 0:
        return None
    out = ctypes.create_string_buffer(n.value)
    if fn(ctx, out, ctypes.byref(n), data, len(data)) <= 0:
        return None
    return out.raw[: n.value]


def rsa_oaep_decrypt_many(private_pem: bytes, items: list, digest: str = "sha256", passphrase: bytes | None = None) -> list:
    """Unwrap each ciphertext (bytes or None); None where it does not decrypt."""
    lib = _libcrypto()
    key = _load_key(private_pem, True, passphrase)
    ctx = _oaep_ctx(key, True, digest)
    try:
        return [None if b is None else _apply(ctx, bytes(b), True) for b in items]
    finally:
        lib.EVP_PKEY_CTX_free(ctx)
        lib.EVP_PKEY_free(key)


def rsa_oaep_encrypt_many(public_pem: bytes, items: list, digest: str = "sha256") -> list:
    """Wrap each plaintext (bytes) under the public key."""
    lib = _libcrypto()
    key = _load_key(public_pem, False)
    ctx = _oaep_ctx(key, False, digest)
    try:
        return [None if b is None else _apply(ctx, bytes(b), False) for b in items]
    finally:
        lib.EVP_PKEY_CTX_free(ctx)
        lib.EVP_PKEY_free(key)


def unwrap_key_udf(spark: SparkSession, private_pem: bytes, digest: str = "sha256", passphrase: bytes | None = None):
    """A pandas UDF (binary -> binary) unwrapping RSA-OAEP key ciphertexts with the broadcast private key."""
    key_bc = spark.sparkContext.broadcast((private_pem, passphrase))

    @pandas_udf(BinaryType())
    def unwrap(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pem, pw = key_bc.value
        for s in batches:
            yield pd.Series(rsa_oaep_decrypt_many(pem, s.tolist(), digest, pw))

    return unwrap


@pandas_udf(BinaryType())
def _random_bytes_32(n: pd.Series) -> pd.Series:
    return pd.Series([os.urandom(KEY_BYTES) for _ in range(len(n))])


def fresh_key() -> Column:
    """A fresh random 32-byte key per row, from the operating system's random source."""
    return _random_bytes_32.asNondeterministic()(F.lit(0))


def _wrap_keys(pem: pd.Series, digest: str) -> pd.DataFrame:
    keys = [os.urandom(KEY_BYTES) for _ in range(len(pem))]
    wrapped: list = [None] * len(pem)
    by_key: dict[bytes, list[int]] = {}
    for i, p in enumerate(pem.tolist()):
        if p is not None:
            by_key.setdefault(bytes(p), []).append(i)
    for p, idx in by_key.items():
        try:
            out = rsa_oaep_encrypt_many(p, [keys[i] for i in idx], digest)
        except ValueError:
            out = [None] * len(idx)
        for i, w in zip(idx, out):
            wrapped[i] = w
    return pd.DataFrame({"key": keys, "k": wrapped})


_KEY_PAIR = StructType([StructField("key", BinaryType()), StructField("k", BinaryType())])


@pandas_udf(_KEY_PAIR)
def _fresh_wrapped_key_sha256(pem: pd.Series) -> pd.DataFrame:
    return _wrap_keys(pem, "sha256")


@pandas_udf(_KEY_PAIR)
def _fresh_wrapped_key_sha1(pem: pd.Series) -> pd.DataFrame:
    return _wrap_keys(pem, "sha1")


def fresh_wrapped_key(public_pem: Column, digest: str = "sha256") -> Column:
    """struct(key, k): a fresh AES key per row and that key wrapped under the row's public key (PEM).

    OAEP uses SHA-256 for values; account-key envelopes use SHA-1.
    """
    fn = _fresh_wrapped_key_sha1 if digest == "sha1" else _fresh_wrapped_key_sha256
    return fn.asNondeterministic()(public_pem)


def b64(c: Column) -> Column:
    """Standard base64 without line breaks."""
    return F.regexp_replace(F.base64(c), r"[\r\n]", "")


def strict_unbase64(c: Column) -> Column:
    """Decode standard base64, null unless the text is well-formed."""
    return F.when(c.rlike(STRICT_BASE64), F.try_to_binary(c, F.lit("base64")))


def gcm_seal(plaintext: Column, key: Column) -> Column:
    """AES-256-GCM with a fresh random IV per row: ``iv || ciphertext || tag``."""
    return F.aes_encrypt(plaintext, key, F.lit("GCM"), F.lit("DEFAULT"))


def gcm_open(iv: Column, data: Column, key: Column) -> Column:
    """AES-256-GCM decryption of ``data`` (ciphertext || tag); null when the tag does not verify."""
    return F.try_aes_decrypt(F.concat(iv, data), key, F.lit("GCM"), F.lit("DEFAULT"))
