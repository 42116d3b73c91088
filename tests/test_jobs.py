"""Jobs on small tables built here, checked against brute-force versions, plus stream restarts."""

import hashlib
import hmac
import os
import random
import subprocess
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from consentlake.functions.crypto import unwrap_key_udf
from consentlake.operators import changes as ch
from consentlake.operators.protect import decrypt_wrappers, encrypt_column
from consentlake.sources.tables import read_table, with_listing_pos


def brute_current(rows):
    """Sequential replay of (seq, person, slug, event, value) rows, snapshot rows at seq -1 first."""
    state = {}
    for seq, person, slug, event, value in sorted(rows, key=lambda r: r[0]):
        if event == "connection_deleted":
            state = {k: v for k, v in state.items() if k[0] != person}
        elif event == "field_deleted":
            state.pop((person, slug), None)
        else:
            state[(person, slug)] = (value, seq)
    return state


def test_current_values_small(spark):
    # Made-up feed: replays, a row landed twice, deletes, a person only in person_id, case-variant slugs.
    feed = [
        (1, "e1", "field_updated", "p1", None, "email", "a@x.io"),
        (2, "e2", "field_updated", "p1", None, "Email", "b@x.io"),
        (3, "e3", "field_deleted", "p1", None, "email", None),
        (4, "e1", "field_updated", "p1", None, "email", "a@x.io"),
        (5, "e5", "connection_deleted", None, "p2", None, None),
        (6, "e6", "field_updated", None, "p2", "phone", "123"),
        (6, "e6", "field_updated", None, "p2", "phone", "123"),
        (7, None, "field_updated", "p3", None, "x", "v7"),
        (8, None, "field_updated", "p3", None, "x", "v8"),
        (9, "e9", "consent_accepted", "p3", None, "x", None),
    ]
    cols = "seq bigint, id string, event string, person_user_id string, person_id string, slug string, value string"
    changes = spark.createDataFrame(feed, cols)
    for c in ("value_url", "verified_hash", "verified_salt"):
        changes = changes.withColumn(c, F.lit(None).cast("string"))
    snap = spark.createDataFrame(
        [(0, "p1", {"email": ("s@x.io", None)}), (1, "p2", {"phone": ("999", None), "name": ("N", None)}), (2, "p1", {"email": ("t@x.io", None)})],
        "ord int, user_id string, values map<string,struct<value:string,value_url:string>>",
    ).withColumn("person_id", F.lit(None).cast("string")).withColumn("person_user_id", F.lit(None).cast("string"))
    snap = snap.withColumn("values", F.transform_values("values", lambda k, v: F.struct(
        v["value"].alias("value"), v["value_url"].alias("value_url"),
        F.lit(None).cast("string").alias("verified_hash"), F.lit(None).cast("string").alias("verified_salt"))))
    got = {(r["person_id"], r["slug"]): (r["value"], r["seq"]) for r in ch.current_values(changes, with_listing_pos(snap, "ord")).collect()}
    rows = [(-1, "p1", "email", "snapshot", "t@x.io"), (-1, "p2", "phone", "snapshot", "999"), (-1, "p2", "name", "snapshot", "N")]
    seen = set()
    for seq, i, ev, pu, pi, slug, val in sorted(set(feed)):
        if i is not None and i in seen:
            continue
        seen.add(i)
        if ev in ("field_updated", "field_deleted", "connection_deleted"):
            rows.append((seq, pu or pi, slug, ev, val))
    assert got == brute_current(rows)


def test_encrypt_then_decrypt_with_openssl_key(spark):
    # A throwaway RSA key made up for the test.
    private = subprocess.run(["openssl", "genpkey", "-algorithm", "RSA", "-pkeyopt", "rsa_keygen_bits:2048"], check=True, capture_output=True).stdout
    public = subprocess.run(["openssl", "pkey", "-pubout"], input=private, check=True, capture_output=True).stdout
    values = ["plain", "", "ünïcödé ✓", "x" * 5000]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq int, value string").withColumn("pk", F.lit(public))
    enc = encrypt_column(df, "value", "pk").select("seq", "value", "k", "iv", "d").collect()
    assert len({r["k"] for r in enc}) == len(values) and len({r["iv"] for r in enc}) == len(values)
    with tempfile.TemporaryDirectory() as tmp:
        key_file = os.path.join(tmp, "k.pem")
        with open(key_file, "wb") as f:
            f.write(private)
        import base64

        raw = subprocess.run(
            ["openssl", "pkeyutl", "-decrypt", "-inkey", key_file, "-pkeyopt", "rsa_padding_mode:oaep",
             "-pkeyopt", "rsa_oaep_md:sha256", "-pkeyopt", "rsa_mgf1_md:sha256"],
            input=base64.b64decode(enc[0]["k"]), check=True, capture_output=True,
        ).stdout
        assert len(raw) == 32
    wrappers = spark.createDataFrame([(r["seq"], r["k"], r["iv"], r["d"]) for r in enc] + [(9, "bad base64!", "AAAA", "AAAA")], "seq int, k string, iv string, d string")
    out = {r["seq"]: (r["plaintext"], r["error"]) for r in decrypt_wrappers(wrappers, unwrap_key_udf(spark, private)).collect()}
    assert [out[i][0] for i in range(len(values))] == values
    assert out[9] == (None, "bad_base64")


def _split_feed(spark, src_dir, n_files):
    """Land the feed as several files, as a landing zone would, in a fresh scratch folder."""
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = read_table(spark, src_dir, "field_changes")
    feed.repartitionByRange(n_files, "seq").write.parquet(os.path.join(target, "feed"))
    return target
