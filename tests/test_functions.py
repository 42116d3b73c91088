"""Column functions on small, hand-made rows, odd values included."""

import datetime as dt
import json

from pyspark.sql import functions as F

from consentlake.functions.parse import flag, flag_or_null, parse_date_prefix, parse_instant
from consentlake.operators.flows import java_double


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_instant(spark):
    vals = ["2025-01-02T03:04:05Z", " 2025-01-02T03:04+02:00 ", "2025-01-02", "2025-01-02T03:04:05",
            "2025-02-30", "2025-01-02 03:04:05Z", "junk", None, "2025-01-02T03:04:05.1234567-05:00"]
    got = one_col(spark, vals, parse_instant)
    utc = dt.timezone.utc
    assert got[0].astimezone(utc) == dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=utc)
    assert got[1].astimezone(utc) == dt.datetime(2025, 1, 2, 1, 4, tzinfo=utc)
    assert got[2].astimezone(utc) == dt.datetime(2025, 1, 2, tzinfo=utc)
    assert got[3:8] == [None] * 5
    assert got[8].astimezone(utc) == dt.datetime(2025, 1, 2, 8, 4, 5, 123456, tzinfo=utc)


def test_flags(spark):
    vals = ["true", " TRUE ", "1", "0", "false", "yes", None]
    assert one_col(spark, vals, flag) == [True, True, True, False, False, False, False]
    assert one_col(spark, vals, flag_or_null) == [True, True, True, False, False, False, None]


def test_date_prefix(spark):
    vals = ["2024-02-29T10:00", " 2023-02-29", "2024-13-01", "\t2024-01-05 ", None]
    assert one_col(spark, vals, parse_date_prefix) == [dt.date(2024, 2, 29), None, None, dt.date(2024, 1, 5), None]


def test_java_double(spark):
    vals = ["1", " 2.5 ", "1e3", "1d", "2F", "NaN", "-Infinity", "0x1p3", "abc", "", None, "1.2.3"]
    got = one_col(spark, vals, java_double)
    assert got[:5] == [1.0, 2.5, 1000.0, 1.0, 2.0]
    assert got[5] != got[5]
    assert got[6] == float("-inf") and got[7] == 8.0
    assert got[8:] == [None] * 4


VALIDATION_CASES = [
        ("email", "a@b.co", True), ("email", "a@b", False), ("email", "a b@c.de", False), ("email", "a@b.co\n", False),
        ("phone", "+45 12 34-56 (78)", True), ("phone", "123", False), ("phone", "+1234567890123456", False),
        ("url", "example.com", True), ("url", "HTTP://x.org/a", True), ("url", "https://.bad.com", False), ("url", "a b.com", False),
        ("date", "2024-02-29", True), ("date", "2023-02-29", False), ("date", " 2024-01-01", False),
        ("gender", "Non-binary", True), ("gender", "male", False),
        ("number", " 12.5 ", True), ("number", "1d", False), ("number", "NaN", False), ("number", "0x1p3", True), ("number", "1e400", False),
        ("boolean", "true", True), ("boolean", "True", False),
        ("country", "DK", True), ("country", "dk", False), ("nationality", " SE", False),
        ("creditcard", json.dumps({"number": "4111 1111 1111 1111", "expiry": "12/29", "cvc": "123"}), True),
        ("creditcard", json.dumps({"number": "4111 1111 1111 1112"}), False),
        ("creditcard", json.dumps({"number": None}), False),
        ("address", json.dumps({"postal_code": "2100", "country": "DK", "state": "CA", "city": ""}), True),
        ("address", json.dumps({"postal_code": "-2100"}), False),
        ("address", json.dumps({"planet": "Mars"}), False),
        ("address", "[1, 2]", False),
        ("bank", json.dumps({"swift": "DEUTDEFF500", "routing_number": "123456789", "account_number": "12 34"}), True),
        ("bank", json.dumps({"swift": "DEUTDE"}), False),
        ("document", json.dumps({"size": 10, "mime_type": "application/pdf"}), True),
        ("document", json.dumps({"size": 1.5}), False), ("document", json.dumps({"size": True}), False),
        ("email", "", True), ("email", None, True), ("signature", "anything", True), ("EMAIL", "nope", True),
]


# Condition cases: (condition, answers, expected), following the rule semantics.
CONDITIONS = [
    (None, {}, True),
    ({"op": "and", "children": []}, {}, True),
    ({"op": "or", "children": []}, {}, False),
    ({"op": "not", "children": []}, {}, False),
    ({"field": "a", "op": "answered"}, {"a": " "}, True),
    ({"field": "a", "op": "answered"}, {"a": ""}, False),
    ({"field": "a", "op": "empty"}, {}, True),
    ({"field": "a", "op": "eq", "value": 2}, {"a": "2.0"}, True),
    ({"field": "a", "op": "eq", "value": "x"}, {}, False),
    ({"field": "a", "op": "ne", "value": "x"}, {}, False),
    ({"field": "a", "op": "eq", "value": True}, {"a": "false"}, True),
    ({"field": "a", "op": "in", "value": ["yes", True, 1]}, {"a": "1.0"}, True),
    ({"field": "a", "op": "in", "value": [""]}, {}, True),
    ({"field": "a", "op": "nin", "value": "notalist"}, {"a": "x"}, True),
    ({"field": "a", "op": "contains", "value": ""}, {"a": "abc"}, True),
    ({"field": "a", "op": "not_contains", "value": "fraud"}, {}, True),
    ({"field": "a", "op": "gt", "value": 2}, {"a": "10"}, True),
    ({"field": "a", "op": "gt", "value": "2"}, {"a": "10"}, True),
    ({"field": "a", "op": "gt", "value": "b"}, {"a": "c"}, True),
    ({"field": "a", "op": "lt", "value": 5}, {"a": "abc"}, False),
    ({"field": "a", "op": "ge", "value": "25000"}, {"a": "3.00"}, False),
    ({"field": "a", "op": "bogus", "value": 1}, {"a": "1"}, False),
]
