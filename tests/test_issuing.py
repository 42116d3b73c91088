"""Issued documents and shared files, opened again with the recipient's key."""

import base64
import hashlib
import json
import subprocess

import pytest
from pyspark.sql import functions as F

from consentlake.functions.crypto import unwrap_key_udf
from consentlake.operators import issuing
from consentlake.operators.protect import decrypt_wrappers
from consentlake.sources.tables import SCHEMAS, with_listing_pos


@pytest.fixture(scope="module")
def key_pair():
    # A throwaway RSA key made up for the test.
    private = subprocess.run(["openssl", "genpkey", "-algorithm", "RSA", "-pkeyopt", "rsa_keygen_bits:2048"], check=True, capture_output=True).stdout
    return private, subprocess.run(["openssl", "pkey", "-pubout"], input=private, check=True, capture_output=True).stdout


def request(seq, kind="document", payload="json", value='{"a": 1}', body=None, file_name=None, mime=None, private=False, connection=None, person=None, code=None):
    return (seq, kind, f"Terms {seq}", None, payload, value, body, file_name, mime, private, False, False, connection, person, code)


def test_requests_are_issued_or_rejected(spark, key_pair):
    # Made-up requests, one for each way to name a recipient and each reason to reject.
    rows = [
        request(1), request(2, code="K1"), request(3, connection="c1", private=True), request(4, person="p1", payload="file", body=b"\x00\xff", mime="image/png"),
        request(5, payload="file", body=b"", mime="IMAGE/JPEG"), request(6, payload="file", body=b"x", file_name="own"),
        request(7, kind="poem"), request(8, payload="xml"), request(9, value=None), request(10, connection="gone"), request(11, private=True), request(12, kind="agreement"),
        request(13, code=""), request(14, code="K9"),
    ]
    requests = spark.createDataFrame(rows, SCHEMAS["document_requests"])
    listing = spark.createDataFrame([("c1", "p1", "K1", 0)], "connection_id string, user_id string, share_code string, ord int")
    listing = with_listing_pos(listing.withColumns({c: F.lit(None).cast("string") for c in ("id", "person_id", "person_user_id")}), "ord")
    keys = spark.createDataFrame([("K1", key_pair[1])], "share_code string, public_key binary")
    judged = issuing.judge_requests(requests, listing, keys)
    assert {r["seq"]: r["reject"] for r in judged.collect() if r["reject"]} == {
        7: "unsupported_kind", 8: "unsupported_payload_kind", 9: "missing_payload", 10: "no_share_code", 11: "needs_recipient", 12: "needs_recipient", 14: "no_public_key",
    }
    outbox = {r["seq"]: r for r in issuing.issue_documents(requests, judged).collect()}
    assert [outbox[i]["payload"] for i in (1, 5, 6, 13)] == ['{"a": 1}', "data:IMAGE/JPEG;base64,", "data:application/octet-stream;base64,eA==", '{"a": 1}']
    assert [outbox[i]["original_name"] for i in (1, 5, 6)] == [None, "Terms 5.jpg", "own"]
    wrappers = [(i, *(json.loads(outbox[i]["payload"])[k] for k in ("k", "iv", "d"))) for i in (2, 3, 4)]
    opened = decrypt_wrappers(spark.createDataFrame(wrappers, "seq int, k string, iv string, d string"), unwrap_key_udf(spark, key_pair[0]))
    assert {r["seq"]: json.loads(r["plaintext"]) for r in opened.collect()} == {2: {"a": 1}, 3: {"a": 1}, 4: {"file": "data:image/png;base64,AP8="}}


def test_shared_files_open_or_name_an_error(spark, key_pair):
    # Made-up file bodies; envelopes are sealed by issuing them as documents to one recipient.
    bodies = [json.dumps({"file": "data:;base64," + base64.b64encode(b"small").decode(), "full": "data:;base64," + base64.b64encode(b"large").decode()}), '{"file": "nothing"}']
    requests = spark.createDataFrame([request(i, value=b, code="K") for i, b in enumerate(bodies)], SCHEMAS["document_requests"])
    judged = spark.createDataFrame([(i, True, "K", key_pair[1], None) for i in range(2)], "seq bigint, targeted boolean, share_code string, public_key binary, reject string")
    sealed = [(f"u{r['seq']}", 200, "application/json", r["payload"].encode()) for r in issuing.issue_documents(requests, judged).collect()]
    rows = [*sealed, ("u2", 200, "image/png", b"plain"), ("u3", 200, "image/png", None), ("u4", 404, "image/png", b"gone"), ("u5", 200, None, b"no json")]
    responses = spark.createDataFrame(rows, "value_url string, status int, content_type string, body binary")
    got = {r["value_url"]: (r["encrypted"], r["body"], r["error"]) for r in issuing.open_shared_files(responses, unwrap_key_udf(spark, key_pair[0])).collect()}
    assert got == {
        "u0": (True, b"large", None), "u1": (True, None, "no_file"), "u2": (False, b"plain", None), "u3": (False, b"", None), "u5": (True, None, "bad_base64"),
    }
    digest = issuing.open_shared_files(responses.where("value_url = 'u2'"), unwrap_key_udf(spark, key_pair[0])).first()["sha256"]
    assert digest == hashlib.sha256(b"plain").hexdigest()
