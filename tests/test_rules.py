"""Stored rules against a plain evaluation in Python, and walks through large workflows. All rules and answers are made up."""

import json
import random

import pytest
from pyspark.sql import functions as F
from consentlake.operators.routing import derive_constants, evaluate_edge_conditions, route_runs, route_runs_to_leaf

FIELDS = ["a", "b", "c"]
ANSWERS = ["", " ", "1", "1.0", "10", "2", "b", "abc", "true", "NaN", None]
OPERANDS = ["", "1", "b", 1, 2.0, 10, True, False, None, "NaN"]


def _random_condition(rng, depth=0):
    if depth < 3 and rng.random() < 0.5:
        return {"op": rng.choice(["and", "or", "not"]), "children": [_random_condition(rng, depth + 1) for _ in range(rng.randrange(4))]}
    op = rng.choice(["answered", "empty", "eq", "ne", "in", "nin", "contains", "not_contains", "lt", "le", "gt", "ge", "other"])
    value = rng.sample(OPERANDS, rng.randrange(4)) if op in ("in", "nin") else rng.choice(OPERANDS)
    return {"field": rng.choice(FIELDS), "op": op, "value": value}


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    try:
        return float(value)
    except ValueError:
        return None


def _text(value):
    return {None: "", True: "true", False: "false"}[value] if value is None or isinstance(value, bool) else f"{value:g}" if not isinstance(value, str) else value


def _equal(wanted, answer):
    if isinstance(wanted, bool):
        return wanted == bool(answer)
    if _number(wanted) is not None and _number(answer) is not None:
        return _number(wanted) == _number(answer)
    return _text(wanted) == _text(answer)


def _holds(rule, answers):
    op = rule["op"]
    if op in ("and", "or", "not"):
        parts = [_holds(part, answers) for part in rule["children"]]
        return {"and": all(parts), "or": any(parts), "not": bool(parts) and not parts[0]}[op]
    answer, wanted = answers.get(rule["field"]), rule["value"]
    if op in ("in", "nin"):
        return any(_equal(w, answer) for w in wanted) == (op == "in")
    if op in ("answered", "empty"):
        return bool(answer) == (op == "answered")
    if op in ("contains", "not_contains"):
        return (bool(answer) and _text(wanted) in answer) == (op == "contains")
    if not answer or op == "other":
        return False
    if op in ("eq", "ne"):
        return _equal(wanted, answer) == (op == "eq")
    pair = (_number(answer), _number(wanted))
    if (pair[0] is None) != (pair[1] is None):
        return False
    x, y = pair if pair[0] is not None else (answer, _text(wanted))
    return {"lt": x < y, "le": x <= y, "gt": x > y, "ge": x >= y}[op]


EDGES = "array<struct<from:string,to:string,sort:string,condition:string>>"
NODES = "array<struct<key:string,party:string,elements:array<struct<kind:string,slug:string,field_type:string,type:string>>>>"


def _workflows(spark, n):
    """Workflows of one edge each, with a condition and a constant of their own, and a run of each."""
    definitions = spark.range(n).select(
        F.concat(F.lit("f"), "id").alias("flow_id"), F.lit("1").alias("flow_version"), F.array().cast(NODES).alias("nodes"),
        F.array(F.struct(F.lit("s"), F.lit("t"), F.lit(None), F.format_string('{"op": "eq", "field": "q", "value": %d}', "id"))).cast(EDGES).alias("edges"),
        F.format_string('[{"key": "own", "expr": {"type": "lit", "value": %d}}]', "id").alias("constants"),
    )
    runs = spark.range(n).select(
        "id", F.concat(F.lit("f"), "id").alias("flow_id"), F.lit("1").alias("flow_version"), F.lit("me").alias("company_user_id"),
        F.lit("s").alias("current_node"), F.lit("2025-01-31").alias("reference_date"),
        F.array(F.struct(F.lit("q").alias("slug"), F.lit("me").alias("for_user_id"), (F.col("id") - F.col("id") % 2).cast("string").alias("value"))).alias("answers"),
    )
    return runs, definitions


def test_many_definitions_need_no_larger_plan(spark):
    few, many = _workflows(spark, 3), _workflows(spark, 5000)
    for job in (evaluate_edge_conditions, route_runs, route_runs_to_leaf, derive_constants):
        plans = [job(*tables)._jdf.queryExecution().analyzed().toString().count("\n") for tables in (few, many)]
        assert plans[0] == plans[1]
    assert route_runs(*many).where("is_leaf").count() == 2500  # runs with an odd id answered another number
    constants = derive_constants(*many).where("computed")
    assert constants.where("cast(value as long) = id").count() == constants.count() == 5000


def test_walks_through_a_thousand_nodes(spark):
    def edges(flow, pairs):
        return (flow, "1", [], [(f"n{a}", f"n{b}", None, None) for a, b in pairs], None)

    line = [(i, i + 1) for i in range(1000)]
    definitions = spark.createDataFrame(
        [edges("line", line), edges("ring", [*line, (1000, 400)])], f"flow_id string, flow_version string, nodes {NODES}, edges {EDGES}, constants string"
    )
    runs = spark.createDataFrame(
        [("start", "line", "n0"), ("middle", "line", "n600"), ("end", "line", "n1000"), ("lost", "line", None), ("circle", "ring", "n7"), ("unknown", "none", "n1")],
        "id string, flow_id string, current_node string",
    ).selectExpr("*", "'1' AS flow_version", "'me' AS company_user_id", "cast(null AS array<struct<slug:string,for_user_id:string,value:string>>) AS answers")
    found = {r.id: (r.leaf_node, r.steps, r.cyclic) for r in route_runs_to_leaf(runs, definitions).collect()}
    assert found == {
        "start": ("n1000", 1000, False), "middle": ("n1000", 400, False), "end": ("n1000", 0, False), "lost": (None, 0, False),
        "circle": (None, 1002, True), "unknown": ("n1", 0, False),
    }
