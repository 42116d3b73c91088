"""What goes out to people and services, and what they claim, on rows made up for the tests."""

import hashlib

from consentlake.operators import exchange as ex


def test_each_claim_is_judged_by_its_own_value(spark):
    digest = hashlib.sha256(b"sright").hexdigest()
    claims = [("a", "email", "right"), ("a", "email", "wrong"), ("a", None, "x"), (None, "email", "y"), ("b", "email", "right"), ("a", "phone", None)]
    attested = [("a", "email", "s", digest), ("b", "email", "", digest), ("a", "phone", "s", digest)]
    got = ex.attest_claims(
        spark.createDataFrame(claims, "signin_id string, claim string, value string"),
        spark.createDataFrame(attested, "signin_id string, claim string, salt string, hash string"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [
            ("a", "email", "verified", "right"), ("a", "email", "mismatch", None), ("a", None, "not_attested", "x"),
            (None, "email", "not_attested", "y"), ("b", "email", "not_attested", "right"), ("a", "phone", "not_attested", None),
        ],
        key=repr,
    )


def test_documents_without_a_kind_are_not_issued(spark):
    rows = [("1", None, "json"), ("2", "document", None), ("3", "document", "json"), ("4", "agreement", "json")]
    requests = spark.createDataFrame(
        [(i, kind, payload, None, "false", None, None, "{}") for i, kind, payload in rows],
        "id string, kind string, payload_kind string, person_user_id string, is_private string, requires_signature string, requires_acceptance string, value string",
    )
    recipients = spark.createDataFrame([], "item_id string, share_code string, public_key binary, reject string")
    got = {r["id"]: (r["reject"], r["payload"]) for r in ex.prepare_documents(requests, recipients).collect()}
    assert got == {"1": ("unsupported_kind", None), "2": ("unsupported_payload_kind", None), "3": (None, "{}"), "4": ("contract_needs_target", None)}
