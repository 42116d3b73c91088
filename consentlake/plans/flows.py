"""Workflow queries over a data folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consentlake.operators import flows as fl
from consentlake.sources.tables import read_table


def load_flow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed workflow runs with their effective output mode."""
    return fl.load_flow_runs(read_table(spark, data_dir, "flow_runs"), read_table(spark, data_dir, "flow_definitions"))


def explode_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workflow edges in routing order."""
    return fl.flow_edges(read_table(spark, data_dir, "flow_definitions"))


def explode_flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workflow node fields with their owning party and validation type."""
    return fl.flow_node_fields(read_table(spark, data_dir, "flow_definitions")).drop("node_pos")


def select_runs_by_status(spark: SparkSession, data_dir: str, status: str | None = fl.DEFAULT_RUN_STATUS) -> DataFrame:
    """Runs with one status, by default those awaiting the company."""
    return fl.select_runs(read_table(spark, data_dir, "flow_runs"), status)


def actionable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose turn is the company's."""
    return fl.actionable_runs(read_table(spark, data_dir, "flow_runs"), read_table(spark, data_dir, "flow_definitions"))


def collect_run_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's own answers as (id, slug, value)."""
    return fl.collect_run_answers(read_table(spark, data_dir, "flow_runs"))


def resolve_flow_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flow ids per flow name and version."""
    return fl.resolve_flow_ids(read_table(spark, data_dir, "flow_definitions"))


def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs counted per flow, version, status and node."""
    return fl.run_status_summary(read_table(spark, data_dir, "flow_runs"))
