"""Workflow-run jobs: typing runs, exploding pinned definitions, selecting runs whose turn
it is, and collecting the company's own answers.

Definitions are a small dimension keyed by (flow_id, flow_version); they are deduplicated
and broadcast after a size check. Runs carry their bindings and answers inline, so the
per-run work (company party, last-wins answers) is done with higher-order functions inside
each row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from consentlake.functions.parse import first_non_empty, java_trim, parse_instant

FLOW_KEY = ["flow_id", "flow_version"]
DEFAULT_RUN_STATUS = "awaiting_company"

# Java's Double.parseDouble: decimal with optional exponent and d/f suffix, or NaN / Infinity.
_JAVA_DECIMAL = r"\A[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[fFdD]?)\z"
_JAVA_HEX = r"\A([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?\d+)[fFdD]?\z"


def java_double(c: Column) -> Column:
    """Text parsed as Java's ``Double.parseDouble`` does after trimming; null when it would throw."""
    t = java_trim(c)
    dec = F.regexp_replace(t, r"[fFdD]\z", "")
    dec_val = (
        F.when(dec.endswith("NaN"), F.lit(float("nan")))
        .when(dec.startswith("-") & dec.endswith("Infinity"), F.lit(float("-inf")))
        .when(dec.endswith("Infinity"), F.lit(float("inf")))
        .otherwise(dec.try_cast("double"))
    )
    sign = F.when(F.regexp_extract(t, _JAVA_HEX, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    int_hex = F.regexp_extract(t, _JAVA_HEX, 2)
    frac_hex = F.regexp_extract(t, _JAVA_HEX, 3)
    exp = F.regexp_extract(t, _JAVA_HEX, 4).try_cast("int")
    mant = F.conv(F.concat(F.lit("0"), int_hex, frac_hex), 16, 10).try_cast("double")
    hex_val = sign * mant * F.pow(F.lit(2.0), exp - F.length(frac_hex) * 4)
    hex_ok = t.rlike(_JAVA_HEX) & ((F.length(int_hex) + F.length(frac_hex)) > 0)
    return F.when(t.rlike(_JAVA_DECIMAL), dec_val).when(hex_ok, hex_val)


def distinct_definitions(definitions: DataFrame) -> DataFrame:
    """One definition row per (flow_id, flow_version); landed copies are dropped."""
    return definitions.dropDuplicates(FLOW_KEY)


def load_flow_runs(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Typed runs with the effective output mode from the run, else its pinned definition."""
    defs = (
        distinct_definitions(definitions).select(
            *FLOW_KEY, F.col("output_mode").alias("def_output_mode"), F.lit(True).alias("has_definition")
        )
    )
    return runs.join(defs, FLOW_KEY, "left").select(
        "id",
        "flow_id",
        "flow_version",
        "status",
        "current_node",
        first_non_empty("output_mode", "def_output_mode").alias("output_mode"),
        F.coalesce("has_definition", F.lit(False)).alias("has_definition"),
        "reference_date",
        parse_instant("created_at").alias("created_at"),
        parse_instant("updated_at").alias("updated_at"),
        F.coalesce(F.size("answers"), F.lit(0)).cast("int").alias("n_answers"),
    )


def flow_edges(definitions: DataFrame) -> DataFrame:
    """Edges in routing order: declaration position, resolved sort key and rank among siblings.

    A null, empty or unparseable sort text counts as 0; siblings are ranked by sort key,
    then declaration order.
    """
    e = distinct_definitions(definitions).select(*FLOW_KEY, F.posexplode("edges").alias("pos", "e"))
    sort_key = F.coalesce(java_double(F.col("e.sort")), F.lit(0.0))
    w = Window.partitionBy(*FLOW_KEY, "from").orderBy("sort_key", "pos")
    return (
        e.select(
            *FLOW_KEY,
            F.col("pos").cast("int").alias("pos"),
            F.col("e.from").alias("from"),
            F.col("e.to").alias("to"),
            sort_key.alias("sort_key"),
            F.col("e.condition").alias("condition"),
        )
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select(*FLOW_KEY, "pos", "from", "to", "sort_key", "rank", "condition")
    )


def flow_nodes(definitions: DataFrame) -> DataFrame:
    """(flow_id, flow_version, node, party, node_pos): the nodes of each definition."""
    return distinct_definitions(definitions).select(
        *FLOW_KEY, F.posexplode("nodes").alias("node_pos", "n")
    ).select(*FLOW_KEY, F.col("n.key").alias("node"), F.col("n.party").alias("party"), "node_pos", F.col("n.elements").alias("elements"))


def flow_node_fields(definitions: DataFrame) -> DataFrame:
    """Field elements of each node, with the node's party and the field type used for validation."""
    fields = flow_nodes(definitions).select(
        *FLOW_KEY, "node", "node_pos", "party", F.posexplode("elements").alias("pos", "el")
    )
    return fields.where((F.col("el.kind") == "field") & F.col("el.slug").isNotNull()).select(
        *FLOW_KEY,
        "node",
        "node_pos",
        "party",
        F.col("pos").cast("int").alias("pos"),
        F.col("el.slug").alias("slug"),
        F.coalesce(F.nullif(F.col("el.field_type"), F.lit("")), F.col("el.type")).alias("field_type"),
    )


def select_runs(runs: DataFrame, status: str | None = DEFAULT_RUN_STATUS) -> DataFrame:
    """Runs with exactly this status; a null, empty or '*' status selects every run."""
    picked = runs if status in (None, "", "*") else runs.where(F.col("status") == F.lit(status))
    return picked.select("id", "flow_id", "status", "current_node")


def company_party(bindings: Column, company_user_id: Column) -> Column:
    """First party key, in the bindings map's stored order, bound to the company user."""
    hits = F.filter(F.map_entries(bindings), lambda e: e["value"] == company_user_id)
    return F.get(hits, 0)["key"]


def actionable_runs(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Runs awaiting the company's party whose current node exists in the pinned definition."""
    nodes = (
        flow_nodes(definitions)
        .groupBy(*FLOW_KEY, "node")
        .agg(F.min_by("party", "node_pos").alias("node_party"))
    )
    with_party = runs.select(
        "id", *FLOW_KEY, "status", "current_node",
        company_party(F.col("bindings"), F.col("company_user_id")).alias("company_party"),
    ).where(
        F.col("company_party").isNotNull()
        & (F.col("status") == F.concat(F.lit("awaiting_"), F.col("company_party")))
    )
    return with_party.join(
        nodes, (with_party["flow_id"] == nodes["flow_id"]) & (with_party["flow_version"] == nodes["flow_version"])
        & (with_party["current_node"] == nodes["node"]), "inner"
    ).select("id", "company_party", "current_node", "node_party")


def last_wins(entries: Column, key: str = "slug") -> Column:
    """Array entries with a repeated key reduced to the latest one, in key order.

    Entries are sorted by (key, position) and an entry is kept when the next one has
    another key: O(n log n) per row and no shuffle.
    """
    indexed = F.transform(entries, lambda x, i: F.struct(x[key].alias("k"), i.alias("i"), x.alias("x")))
    s = F.array_sort(indexed)
    n = F.size(s)
    kept = F.filter(s, lambda x, i: (i == n - 1) | (F.get(s, i + 1)["k"] != x["k"]))
    return F.transform(kept, lambda x: x["x"])


def company_answers(answers: Column, company_user_id: Column) -> Column:
    """The company's own answer copies with slug and value present, the latest duplicate winning."""
    own = F.filter(
        answers,
        lambda a: (a["for_user_id"] == company_user_id) & a["slug"].isNotNull() & a["value"].isNotNull(),
    )
    return last_wins(own)


def collect_run_answers(runs: DataFrame) -> DataFrame:
    """(id, slug, value) for each run's own answers; copies for other parties never contribute."""
    return runs.select(
        "id", F.explode(company_answers(F.col("answers"), F.col("company_user_id"))).alias("a")
    ).select("id", F.col("a.slug").alias("slug"), F.col("a.value").alias("value"))


def resolve_flow_ids(definitions: DataFrame) -> DataFrame:
    """Distinct flow ids per (name, version); a pair is usable when exactly one id has it."""
    g = definitions.groupBy("flow_name", "flow_version").agg(
        F.array_sort(F.collect_set("flow_id")).alias("flow_ids")
    )
    n = F.size("flow_ids").cast("int")
    return g.select(
        "flow_name", "flow_version", "flow_ids", n.alias("n"), (n == 1).alias("usable"),
        F.when(n == 1, F.get(F.col("flow_ids"), 0)).alias("flow_id"),
    )


def run_status_summary(runs: DataFrame) -> DataFrame:
    """Runs per (flow, version, status, current node), and how many have a document."""
    return runs.groupBy("flow_id", "flow_version", "status", "current_node").agg(
        F.count(F.lit(1)).alias("n"), F.count("document_id").alias("n_with_document")
    )
