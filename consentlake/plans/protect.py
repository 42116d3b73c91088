"""Protection queries over a data folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consentlake.operators import protect as pr
from consentlake.sources.tables import read_table


def seal_run_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's company answers sealed under a fresh one-time key."""
    return pr.seal_run_answers(read_table(spark, data_dir, "flow_runs"))
