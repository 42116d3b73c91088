"""Exchange queries that need nothing beyond the landed tables, and the example fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.functions.parse import connection_key
from consentlake.operators import exchange as ex
from consentlake.operators import flows as fl
from consentlake.sources.tables import read_table

# Answers the example company fill gives to the fields of its own nodes.
EXAMPLE_FILL = {"decision": "approve", "notes": "checked", "score": "700"}


def attest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shared value, as a sign-in claim, attested by its stored salted hash."""
    entries = read_table(spark, data_dir, "connections").select(
        connection_key().alias("signin_id"), F.explode("values").alias("claim", "v")
    )
    claims = entries.select("signin_id", "claim", F.col("v.value").alias("value"))
    attestations = entries.select(
        "signin_id", "claim", F.col("v.verified_salt").alias("salt"), F.col("v.verified_hash").alias("hash")
    )
    return ex.attest_claims(claims, attestations)


def company_fill(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Example user fill: answers for the fields of each actionable run's current node."""
    act = fl.actionable_runs(runs, definitions)
    fields = fl.flow_node_fields(definitions).select(*fl.FLOW_KEY, F.col("node").alias("current_node"), "slug")
    answers = F.create_map(*[x for k, v in EXAMPLE_FILL.items() for x in (F.lit(k), F.lit(v))])
    return (
        act.join(runs.select("id", *fl.FLOW_KEY), "id")
        .join(fields, [*fl.FLOW_KEY, "current_node"])
        .select("id", "slug", F.coalesce(F.try_element_at(answers, F.col("slug")), F.lit("n/a")).alias("value"))
    )


def overlay_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each actionable run's own stored answers overlaid by the example company fill."""
    runs = read_table(spark, data_dir, "flow_runs")
    defs = read_table(spark, data_dir, "flow_definitions")
    return ex.overlay_answers(fl.collect_run_answers(runs), company_fill(runs, defs))
