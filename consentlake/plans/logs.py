"""Activity-log queries over a data folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consentlake.operators import logs as lg
from consentlake.sources.tables import read_table


def load_activity_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity log."""
    return lg.load_activity_logs(read_table(spark, data_dir, "activity_logs"))


def log_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily entries per log type."""
    return lg.log_type_counts(read_table(spark, data_dir, "activity_logs"))


def page_activity_logs(
    spark: SparkSession, data_dir: str, limit: int = lg.DEFAULT_LOG_PAGE, offset: int = 0
) -> DataFrame:
    """One page of the activity log."""
    return lg.page_activity_logs(read_table(spark, data_dir, "activity_logs"), limit, offset)
