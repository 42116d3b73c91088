"""Audit queries over a data folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consentlake.operators import audits as au
from consentlake.sources.tables import read_table


def find_unreadable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encrypted under a key that their reader had already replaced, among all with a reader."""
    return au.find_unreadable_documents(read_table(spark, data_dir, "company_documents"), read_table(spark, data_dir, "field_changes"))


def reconcile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that the change feed missed or kept wrongly, found in a full listing of connections."""
    return au.reconcile_values(read_table(spark, data_dir, "field_changes"), read_table(spark, data_dir, "connections"))
