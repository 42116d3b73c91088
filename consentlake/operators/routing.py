"""Routing workflow runs and deriving computed constants.

Rules are rows of data (see ``functions.rules``): each definition's edges and constants are laid
out once, runs are joined to those of their own definition, and everything after that happens
within a run's row. The plan doesn't depend on how many definitions there are or how large they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.functions.rules import RESULTS, answer_values, condition_steps, constant_steps, holds, once, work_out
from consentlake.operators.flows import FLOW_KEY, company_answers, distinct_definitions, flow_edges, flow_nodes


def run_answer_maps(runs: DataFrame) -> DataFrame:
    """Runs with ``answer_map``: slug to value from the company's own copies, the latest winning."""
    own = company_answers(F.col("answers"), F.col("company_user_id"))
    return runs.withColumn(
        "answer_map", F.map_from_entries(F.transform(own, lambda a: F.struct(a["slug"], a["value"])))
    )


def _runs_to_route(runs: DataFrame) -> DataFrame:
    return run_answer_maps(runs).select("id", *FLOW_KEY, "current_node", answer_values(F.col("answer_map")).alias("values"))


def evaluate_edge_conditions(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Every edge of each run's definition with whether the edge's condition holds for the run's answers."""
    edges = flow_edges(definitions).withColumn("steps", condition_steps("condition"))
    return _runs_to_route(runs).join(edges, FLOW_KEY).select(
        "id", *FLOW_KEY, "from", "to", "pos", "rank", "condition", holds(F.col("steps"), F.col("values")).alias("holds")
    )


def outgoing_edge_lists(definitions: DataFrame) -> DataFrame:
    """(flow_id, flow_version, node, edges): each node's outgoing edges in routing order."""
    return (
        flow_edges(definitions)
        .withColumn("steps", condition_steps("condition"))
        .groupBy(*FLOW_KEY, F.col("from").alias("node"))
        .agg(F.array_sort(F.collect_list(F.struct("rank", "to", "steps"))).alias("edges"))
    )


def node_parties(definitions: DataFrame) -> DataFrame:
    return flow_nodes(definitions).groupBy(*FLOW_KEY, "node").agg(F.min_by("party", "node_pos").alias("party"))


def first_holding(edges: Column, values: Column) -> Column:
    """The first edge, in routing order, whose condition holds; null when none does."""
    return F.get(F.filter(edges, lambda e: holds(e["steps"], values)), 0)


def route_runs(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Next node and its party per run; a run with no matching edge is at a leaf."""
    lists = outgoing_edge_lists(definitions).withColumnRenamed("node", "current_node")
    parties = node_parties(definitions).select(*FLOW_KEY, F.col("node").alias("next_node"), F.col("party").alias("next_party"))
    routed = _runs_to_route(runs).join(lists, [*FLOW_KEY, "current_node"], "left").select(
        "id", *FLOW_KEY, "current_node", first_holding(F.col("edges"), F.col("values"))["to"].alias("next_node")
    )
    return routed.join(parties, [*FLOW_KEY, "next_node"], "left").select(
        "id", *FLOW_KEY, "current_node", "next_node", "next_party", F.col("next_node").isNull().alias("is_leaf")
    )


def flow_graphs(definitions: DataFrame) -> DataFrame:
    """(flow_id, flow_version, graph): the nodes that have edges; each edge says where in the array its target is."""
    graph = F.array_sort(F.collect_list(F.struct("node", "edges")))
    placed = once(
        F.transform("graph", lambda n: n["node"]),
        lambda names: F.transform("graph", lambda n: F.struct(
            n["node"].alias("node"),
            F.transform(n["edges"], lambda e: e.withField("at", F.array_position(names, e["to"]).cast("int") - 1)).alias("edges"),
        )),
    )
    return outgoing_edge_lists(definitions).groupBy(*FLOW_KEY).agg(graph.alias("graph")).select(*FLOW_KEY, placed.alias("graph"))


def route_runs_to_leaf(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Follow routing from each run's current node until no edge matches.

    A walk that doesn't repeat a node takes at most one step from each node that has edges, declared
    or not. One that still moves after that many steps is in a cycle: it has no leaf, and ``steps`` is
    one more than the number of such nodes.
    """
    graph, values = F.col("graph"), F.col("values")

    def step(walk: Column, _: Column) -> Column:
        edge = F.when(walk["moving"], first_holding(F.get(graph, walk["at"])["edges"], values))
        return once(edge, lambda e: F.when(e["to"].isNull(), walk.withField("moving", F.lit(False))).otherwise(
            F.struct(e["at"].alias("at"), e["to"].alias("node"), (walk["steps"] + 1).alias("steps"), F.lit(True).alias("moving"))
        ))

    here = F.array_position(F.transform(graph, lambda n: n["node"]), F.col("current_node")).cast("int") - 1
    start = F.struct(here.alias("at"), F.col("current_node").alias("node"), F.lit(0).alias("steps"), F.lit(True).alias("moving"))
    turns = F.sequence(F.lit(0), F.coalesce(F.array_size(graph), F.lit(0)))
    walked = _runs_to_route(runs).join(flow_graphs(definitions), FLOW_KEY, "left").select(
        "id", *FLOW_KEY, F.col("current_node").alias("start_node"), F.aggregate(turns, start, step).alias("walk")
    )
    return walked.select(
        "id", *FLOW_KEY, "start_node", F.when(~F.col("walk.moving"), F.col("walk.node")).alias("leaf_node"),
        F.col("walk.steps").alias("steps"), F.col("walk.moving").alias("cyclic"),
    )


def derive_constants(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Each run's answers plus the computed constants of its definition, in long form.

    (id, key, kind, value, computed): a constant replaces an answer with the same key;
    ``today`` is the run's reference date.
    """
    rules = distinct_definitions(definitions).select(*FLOW_KEY, constant_steps("constants").alias("rules"))
    r = run_answer_maps(runs).select("id", *FLOW_KEY, "reference_date", "answer_map", answer_values(F.col("answer_map")).alias("values"))
    r = r.join(rules, FLOW_KEY, "left")

    def entry(key: Column, kind: Column, value: Column, computed: bool) -> Column:
        return F.struct(key.alias("key"), kind.alias("kind"), value.alias("value"), F.lit(computed).alias("computed"))

    results = F.coalesce(F.col("rules.results"), F.array().cast(RESULTS))
    keys = F.transform(results, lambda c: c["key"])
    answers = F.filter(F.map_entries("answer_map"), lambda a: ~F.array_contains(keys, a["key"]))
    constants = once(
        work_out(F.col("rules.steps"), F.col("values"), F.col("reference_date")),
        lambda done: F.transform(results, lambda c: once(
            F.get(done, c["step"]), lambda v: entry(c["key"], v["kind"], F.when(v["kind"] != "null", v["text"]), True)
        )),
    )
    return r.select("id", F.inline(F.concat(F.transform(answers, lambda a: entry(a["key"], F.lit("str"), a["value"], False)), constants)))
