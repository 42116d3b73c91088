"""Workflow rules, document requests, attestations and user handlers, on rows made up for the tests."""

import json
import math

import pytest
from pyspark.sql import functions as F
from consentlake.operators.exchange import attest_claims
from consentlake.operators.handlers import dead_letter_changes, redrive_dead_letters
from consentlake.operators.routing import derive_constants, evaluate_edge_conditions, route_runs, route_runs_to_leaf
from consentlake.sources.tables import SCHEMAS


def _flow(spark, edges, constants=None, flow="f1"):
    """A workflow whose edges are (from, to, condition), and one run at node 'a' that answered color = red."""
    nodes = [{"key": k, "party": "company", "elements": []} for k in "ab"]
    edge = [{"from": a, "to": b, "sort": None, "condition": json.dumps(c) if c else None} for a, b, c in edges]
    row = {"flow_id": flow, "flow_version": 1, "flow_name": "n", "output_mode": "none", "parties": ["company"], "nodes": nodes, "edges": edge, "constants": json.dumps(constants) if constants else None}
    run = {"id": f"run-{flow}", "flow_id": flow, "flow_version": 1, "company_user_id": "c", "current_node": "a", "status": "awaiting_company", "bindings": {"company": "c"}, "reference_date": "2025-01-31", "answers": [{"slug": "color", "for_user_id": "c", "value": "red"}]}
    return row, run


def _tables(spark, *flows):
    def frame(rows, name):
        schema = SCHEMAS[name] if not isinstance(SCHEMAS[name], str) else spark.createDataFrame([], SCHEMAS[name]).schema
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    return frame([r for _, r in flows], "flow_runs"), frame([d for d, _ in flows], "flow_definitions")


RED = {"op": "eq", "field": "color", "value": "red"}
BLUE = {"op": "eq", "field": "color", "value": "blue"}


def test_routing(spark):
    flows = [
        _flow(spark, [("a", "b", BLUE), ("a", "x", RED), ("x", "y", None), ("y", "z", None)], flow="walk"),  # x, y and z are not declared
        _flow(spark, [("a", "b", RED), ("b", "a", None)], flow="circle"),
        _flow(spark, [("b", "a", RED)], flow="end"),
    ]
    runs, definitions = _tables(spark, *flows)
    assert {r.flow_id: r.next_node for r in route_runs(runs, definitions).collect()} == {"walk": "x", "circle": "b", "end": None}
    leaf = {r.flow_id: (r.leaf_node, r.cyclic) for r in route_runs_to_leaf(runs, definitions).collect()}
    assert leaf == {"walk": ("z", False), "circle": (None, True), "end": ("a", False)}
    edges = {(r.flow_id, r["from"], r.to): r.holds for r in evaluate_edge_conditions(runs, definitions).collect()}
    assert len(edges) == 7 and not edges["walk", "a", "b"] and edges["end", "b", "a"]


def test_constants_compute_like_doubles(spark):
    lit = lambda v: {"type": "lit", "value": v}
    math_ = lambda op, *a: {"type": "math", "op": op, "args": [lit(x) for x in a]}
    wanted = {"mod": (math_("mod", 1, 0.1), "0.09999999999999995"), "round": (math_("round", 0.49999999999999994), "0"), "large": (math_("mul", 1e19, 1), "9223372036854775807")}
    runs, definitions = _tables(spark, _flow(spark, [], [{"key": k, "expr": e} for k, (e, _) in wanted.items()]))
    found = {r.key: r.value for r in derive_constants(runs, definitions).where("computed").collect()}
    assert found == {k: v for k, (_, v) in wanted.items()}


def test_attested_values(spark):
    right = spark.range(1).select(F.sha2(F.lit("saltv"), 256)).first()[0]
    hashes = {"verified": ("salt", right), "upper": ("salt", right.upper()), "junk": ("salt", "zz"), "empty": ("salt", ""), "none": (None, right)}
    claims = spark.createDataFrame([("s", k, "v") for k in hashes], "signin_id string, claim string, value string")
    given = spark.createDataFrame([("s", k, *v) for k, v in hashes.items()], "signin_id string, claim string, salt string, hash string")
    found = {r.claim: (r.status, r.value) for r in attest_claims(claims, given).collect()}
    assert found == {"verified": ("verified", "v"), "upper": ("mismatch", None), "junk": ("mismatch", None), "empty": ("not_attested", "v"), "none": ("not_attested", "v")}


def test_handlers_see_each_change_once(spark, tmp_path):
    changes = spark.createDataFrame([(i, "e", None if i % 2 else "p", "v") for i in range(20)], "seq long, event string, person_id string, value string")
    calls = tmp_path / "calls"

    def handler(change):
        with open(calls, "a") as file:
            file.write(f"{change['seq']}\n")
        if change["seq"] % 5 == 0:
            raise ValueError("no")

    outcomes, dead = dead_letter_changes(changes, handler, max_retries=0)
    assert (outcomes.count(), dead.count(), dead.count()) == (20, 4, 4)
    assert len(calls.read_text().split()) == 20
    left, counts = redrive_dead_letters(dead, handler, max_retries=0)
    assert (left.count(), counts.count()) == (4, 1)
    assert len(calls.read_text().split()) == 24
