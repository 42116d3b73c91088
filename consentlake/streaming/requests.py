"""Outcomes of connection requests and login challenges, followed as two streams: what was sent and what came back.

Both are recorded as they land and meet when the table is read, so either may land first. A challenge that isn't answered
in time gets no event, so its state follows from the time of reading.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.operators import changes as ch
from consentlake.streaming.state import record_batch, record_events, recorded, run_batches, standing_events

CONNECTION, CHALLENGE = "connection", "challenge"
CHALLENGE_SECONDS = 600

_OUTCOME = "key string, owner string, slot string, seq bigint, outcome string, at timestamp"
_SENT = "request string, request_id string, sent_at timestamp"


def outcome_events(changes: DataFrame) -> DataFrame:
    """Every feed row with the request that it answers; its kind as ``owner`` and its id as ``slot``, which is null for rows that answer none."""
    event = F.col("event")
    answer, done = event.isin(*ch.REQUEST_EVENTS), event == "2fa_challenge_completed"
    return changes.select(
        ch.event_key().alias("key"), F.when(answer, CONNECTION).when(done, CHALLENGE).alias("owner"),
        F.when(answer, F.col("request_id")).when(done, F.col("challenge_id")).alias("slot"), "seq",
        F.when(answer, F.element_at(F.split("event", "_"), -1)).when(done, F.col("status")).alias("outcome"), F.col("ingested_at").alias("at"),
    )


def follow_requests(sent: DataFrame, feed: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Consume the backlog of both streams: ``sent`` (request, request_id, sent_at) and the change feed.

    ``request`` is 'connection' or 'challenge'. Of several outcomes the first by ``seq`` counts, replays apart; of several rows for one request the earliest.
    """
    record_events(feed, lambda kept: outcome_events(kept).where("slot IS NOT NULL"), out_dir, os.path.join(checkpoint, "feed"))
    run_batches(sent.select("request", "request_id", "sent_at"), lambda rows, n: record_batch({"sent": rows}, out_dir, n), os.path.join(checkpoint, "sent"))


def request_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """(request, request_id, sent_at, answered_at, outcome) of every request sent, the last two null where no outcome came."""
    asked = recorded(spark, out_dir, "sent", _SENT).select("request", "request_id", "sent_at")
    came = standing_events(spark, out_dir, _OUTCOME).select(F.col("owner").alias("request"), F.col("slot").alias("request_id"), F.struct("seq", "at", "outcome").alias("came"))
    pairs = asked.unionByName(came, allowMissingColumns=True).groupBy("request", "request_id").agg(F.min("sent_at").alias("sent_at"), F.min_by("came", "came.seq").alias("first"))
    return pairs.where("sent_at IS NOT NULL").select("request", "request_id", "sent_at", F.col("first.at").alias("answered_at"), "first.outcome")


def request_states(spark: SparkSession, out_dir: str, as_of: datetime | Column | None = None) -> DataFrame:
    """(request, request_id, state, outcome) of every request sent, as it stands at ``as_of`` (now, unless given).

    'answered'; 'expired' for a challenge without an outcome in its ten minutes, a later one being ignored; else 'open'.
    """
    now = F.current_timestamp() if as_of is None else as_of if isinstance(as_of, Column) else F.lit(as_of)
    ends = F.col("sent_at") + F.make_interval(secs=F.lit(CHALLENGE_SECONDS))
    challenge = F.col("request") == CHALLENGE
    answered = F.col("answered_at").isNotNull() & (~challenge | (F.col("answered_at") <= ends))
    state = F.when(answered, "answered").when(challenge & (ends < now), "expired").otherwise("open")
    return request_pairs(spark, out_dir).select("request", "request_id", state.alias("state"), F.when(answered, F.col("outcome")).alias("outcome"))
