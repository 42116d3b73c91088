"""Running user code on each change, with retries, dead letters and redrives.

A handler is a Python callable taking one change as a dict; raising means the change
failed. Changes are hash-partitioned by person and sorted by ``seq`` within each task, so
one person's changes are handed over in feed order while different persons run in
parallel. Handlers run in Arrow batches through ``mapInPandas``; only the outcome of each
change (seq, outcome, attempts, error) comes back.

The per-person order is what handlers rely on, so a person's changes are never split over
tasks; a person with a very large share of the feed bounds the job's wall time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.functions.parse import change_person
from consentlake.session import work_dir

# Retries after the first attempt, as the change pump defaults to.
DEFAULT_MAX_RETRIES = 3
OUTCOME_SCHEMA = "seq bigint, outcome string, attempts int, error string"
DEAD_LETTER_SCHEMA = "seq bigint, event string, person_id string, raw string, error string, attempts int"


def _attempt(handler: Callable[[dict], None], row: dict, max_retries: int, backoff: float) -> tuple[str, int, str | None]:
    error = None
    for attempt in range(1, max_retries + 2):
        try:
            handler(row)
            return "ok", attempt, None
        except Exception as exc:  # any failure of user code is recorded, not raised
            error = f"{type(exc).__name__}: {exc}"
            if backoff > 0 and attempt <= max_retries:
                time.sleep(min(backoff * (2 ** (attempt - 1)), 30.0))
    return "failed", max_retries + 1, error


def run_handler(
    changes: DataFrame,
    handler: Callable[[dict], None],
    max_retries: int = DEFAULT_MAX_RETRIES,
    backoff: float = 0.0,
) -> DataFrame:
    """Hand each change to ``handler`` in per-person ``seq`` order; return (seq, outcome, attempts, error)."""
    cols = changes.columns

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf[cols].to_dict("records"):
                clean = {k: (None if isinstance(v, float) and pd.isna(v) else v) for k, v in row.items()}
                outcome, attempts, error = _attempt(handler, clean, max_retries, backoff)
                out.append((int(clean["seq"]), outcome, attempts, error))
            yield pd.DataFrame(out, columns=["seq", "outcome", "attempts", "error"])

    person = change_person() if "person_user_id" in cols else F.col("person_id")
    ordered = (
        changes.withColumn("_person", F.coalesce(person, F.concat(F.lit("seq "), F.col("seq"))))  # no person, no order to keep
        .repartition("_person")
        .sortWithinPartitions("_person", "seq")
        .drop("_person")
    )
    return ordered.mapInPandas(fn, OUTCOME_SCHEMA)


def stored_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcomes written once and read back, so that no later action runs user code again."""
    path = work_dir(outcomes.sparkSession, "outcomes")
    outcomes.write.parquet(path)
    return outcomes.sparkSession.read.schema(OUTCOME_SCHEMA).parquet(path)


def raw_event(changes: DataFrame) -> F.Column:
    """The whole change as JSON text, kept with its dead letter so it can be redriven."""
    return F.to_json(F.struct(*[F.col(c) for c in changes.columns]))


def dead_letter_changes(
    changes: DataFrame,
    handler: Callable[[dict], None],
    max_retries: int = DEFAULT_MAX_RETRIES,
    on_error: str = "dead_letter",
) -> tuple[DataFrame, DataFrame]:
    """Run the handler; return (outcomes, dead letters). With ``on_error='halt'`` any failure raises.

    Dead letters keep the raw event, the last error and the attempts made.
    """
    outcomes = stored_outcomes(run_handler(changes, handler, max_retries))
    person = change_person() if "person_user_id" in changes.columns else F.col("person_id")
    raw = changes.select("seq", "event", person.alias("person_id"), raw_event(changes).alias("raw"))
    dead = outcomes.where(F.col("outcome") != "ok").join(raw, "seq").select(
        "seq", "event", "person_id", "raw", "error", "attempts"
    )
    if on_error == "halt":
        first = dead.orderBy("seq").first()
        if first is not None:
            raise RuntimeError(f"change {first['seq']} failed after {first['attempts']} attempts: {first['error']}")
    return outcomes, dead


def redrive_dead_letters(
    dead_letters: DataFrame,
    handler: Callable[[dict], None],
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> tuple[DataFrame, DataFrame]:
    """Reprocess dead letters from their raw events; return (remaining dead letters, counts).

    Successes are removed. Failures stay with the new error and the larger of the old and
    new attempt counts. Redriven changes never rejoin the feed.
    """
    replay = dead_letters.select("seq", "person_id", "raw")

    def from_raw(row: dict) -> None:
        handler(json.loads(row["raw"]))

    outcomes = stored_outcomes(run_handler(replay, from_raw, max_retries))
    joined = dead_letters.join(
        outcomes.withColumnRenamed("attempts", "new_attempts").withColumnRenamed("error", "new_error"), "seq"
    )
    remaining = joined.where(F.col("outcome") != "ok").select(
        "seq",
        "event",
        "person_id",
        "raw",
        F.col("new_error").alias("error"),
        F.greatest(F.col("attempts"), F.col("new_attempts")).alias("attempts"),
    )
    counts = joined.groupBy().agg(
        F.count(F.when(F.col("outcome") == "ok", 1)).alias("n_redriven"),
        F.count(F.when(F.col("outcome") != "ok", 1)).alias("n_still_failing"),
    )
    return remaining, counts
