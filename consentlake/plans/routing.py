"""Rule and routing queries over a data folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consentlake.operators import routing as rt
from consentlake.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "flow_runs"), read_table(spark, data_dir, "flow_definitions")


def evaluate_edge_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's outgoing edges with whether their stored condition holds."""
    return rt.evaluate_edge_conditions(*_inputs(spark, data_dir))


def route_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next node and party per run."""
    return rt.route_runs(*_inputs(spark, data_dir))


def route_runs_to_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaf each run's routing would end at."""
    return rt.route_runs_to_leaf(*_inputs(spark, data_dir))


def derive_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's answers with its definition's computed constants."""
    return rt.derive_constants(*_inputs(spark, data_dir))
