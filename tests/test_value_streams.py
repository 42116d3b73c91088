"""Current values from streams that land in any order, stop and resume, on a feed made up for the tests."""

import os
import subprocess
import tempfile

import pytest
from pyspark.sql import functions as F

from consentlake.functions.crypto import unwrap_key_udf
from consentlake.operators.protect import encrypt_column
from consentlake.sources.tables import SCHEMAS, with_listing_pos
from consentlake.streaming import values as vs

U, D, C = "field_updated", "field_deleted", "connection_deleted"
# seq, id, event, person, slug, value; "!" marks values that get damaged on their way
FEED = [
    (1, "a", U, "p", "email", "old"), (2, "b", U, "p", "email", "new"), (3, None, U, "p", "phone", "1"), (3, None, U, "p", "phone", "1"),
    (4, "c", U, "q", "email", "q1"), (5, "d", C, "q", None, None), (6, "e", U, "q", "phone", "q2"), (7, "a", U, "p", "email", "old"),
    (8, "f", U, "p", "phone", "!bad"), (9, "f", U, "p", "phone", "!bad"), (10, "g", D, "q", "phone", None), (11, "h", U, "r", "email", "r1"),
    (12, "b", C, "r", None, None), (13, None, U, None, "email", "nobody"), (14, None, U, "p", None, "no slug"), (15, "x", "consent_accepted", "p", "email", None),
    (16, "x", U, "p", "email", "replay of another event"), (17, "i", U, "p", "photo", None),
]  # made up, as are the keys below
EXPECTED = {("p", "email", "new", 2), ("p", "phone", "1", 3), ("r", "email", "r1", 11), ("p", None, "no slug", 14), ("p", "photo", None, 17)}


@pytest.fixture(scope="module")
def keys():
    private = subprocess.run(["openssl", "genpkey", "-algorithm", "RSA", "-pkeyopt", "rsa_keygen_bits:2048"], check=True, capture_output=True).stdout
    return private, subprocess.run(["openssl", "pkey", "-pubout"], input=private, check=True, capture_output=True).stdout


@pytest.fixture(scope="module")
def encrypted(spark, keys):
    rows = spark.createDataFrame(FEED, "seq long, id string, event string, person_id string, slug string, value string")
    sealed = encrypt_column(rows.withColumn("key", F.lit(keys[1])), "value", "key")
    sealed = sealed.withColumn("iv", F.when(F.startswith("value", F.lit("!")), F.lit("AAAAAAAAAAAAAAAA")).otherwise(F.col("iv")))
    wrapper = F.when(F.col("value").isNotNull(), F.to_json(F.struct(F.lit(1).alias("_enc"), "k", "iv", "d")))
    return sealed.select("seq", "id", "event", "person_id", "slug", wrapper.alias("value")).toPandas()


@pytest.mark.parametrize("order", [[(1, 20)], [(12, 20), (7, 11), (1, 6)]])
def test_order_and_restarts_change_nothing(spark, keys, encrypted, order):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, checkpoint = (os.path.join(root, name) for name in ("landing", "out", "checkpoint"))
    columns = [f.split(" ", 1) for f in SCHEMAS["field_changes"].split(", ")]
    for first, last in order:
        rows = spark.createDataFrame(encrypted[encrypted.seq.between(first, last)], "seq long, id string, event string, person_id string, slug string, value string")
        rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in columns]).coalesce(1).write.mode("append").parquet(landing)
        vs.sync_encrypted_feed(spark, landing, unwrap_key_udf(spark, keys[0]), out, checkpoint)
        if first == 7:
            vs.compact_values(spark, out)
    current = lambda: {(r.person_id, r.slug, r.value, r.seq) for r in vs.stored_values(spark, out).collect()}
    assert current() == EXPECTED
    dead = vs.stored_dead_letters(spark, out).collect()
    ciphertext = encrypted.set_index("seq").value
    assert [(r.seq, r.person_id, r.slug, r.value, r.error, r.attempts) for r in dead] == [(8, "p", "phone", ciphertext[8], "auth_failed", 1)]
    vs.compact_values(spark, out)
    assert current() == EXPECTED


def test_a_compacted_value_gives_way_when_it_was_a_replay(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, checkpoint = (os.path.join(root, name) for name in ("landing", "out", "checkpoint"))
    snapshot = with_listing_pos(spark.createDataFrame([], SCHEMAS["connections"] + ", pos bigint"), "pos")
    columns = [f.split(" ", 1) for f in SCHEMAS["field_changes"].split(", ")]
    found = []
    for batch in ([(5, "b", U, "p", "email", "older"), (7, "a", U, "p", "email", "replay")], [(2, "a", U, "q", "phone", "first")]):  # made up
        rows = spark.createDataFrame(batch, "seq long, id string, event string, person_id string, slug string, value string")
        rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in columns]).coalesce(1).write.mode("append").parquet(landing)
        vs.maintain_current_values(spark, landing, snapshot, out, checkpoint)
        found.append({(r.person_id, r.slug, r.value, r.seq) for r in vs.stored_values(spark, out).collect()})
        vs.compact_values(spark, out)
    assert found == [{("p", "email", "replay", 7)}, {("p", "email", "older", 5), ("q", "phone", "first", 2)}]
    # an event passes through one keyed state, not through a second one for each person and slug
    assert os.listdir(os.path.join(checkpoint, "state")) == ["0"]
