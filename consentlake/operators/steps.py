"""Advancing workflow runs by one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.operators.exchange import fan_out_answers, overlay_answers
from consentlake.operators.flows import actionable_runs, collect_run_answers, load_flow_runs
from consentlake.operators.protect import seal_run_answers
from consentlake.operators.routing import route_runs
from consentlake.session import checkpoint_root

ANSWERS = "array<struct<slug:string,for_user_id:string,value:string>>"


def advance_runs(runs: DataFrame, definitions: DataFrame, fill: DataFrame, public_keys: DataFrame) -> DataFrame:
    """Apply the company's fill (id, slug, value) to every run that awaits it, one row per run.

    A run whose fill is rejected stays where it is (``outcome`` 'rejected', everything else null). The others
    are 'advanced': ``copies`` has each new answer encrypted to every bound party, ``next_node`` and
    ``next_party`` follow from the merged answers, and a run that ends in a document has all its answers
    ``sealed`` under a one-time key.
    """
    waiting = runs.join(actionable_runs(runs, definitions).select("id"), "id", "left_semi")
    copies, rejects = fan_out_answers(fill.join(waiting.select("id"), "id", "left_semi"), waiting, definitions, public_keys)
    checkpoint_root(runs.sparkSession)
    rejects = rejects.select("id").distinct().checkpoint()  # the validation behind it is read three times below
    good = waiting.join(rejects, "id", "left_anti")
    outbox = copies.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("slug", "party", "for_user_id", "k", "iv", "d"))).alias("copies"))
    # the merged answers stand in for the stored ones, as the company's own copies
    merged = overlay_answers(collect_run_answers(good), fill).groupBy("id").agg(F.collect_list(F.struct("slug", "value")).alias("merged"))
    after = good.join(merged, "id", "left").withColumn(
        "answers",
        F.coalesce(
            F.transform("merged", lambda a: F.struct(a["slug"].alias("slug"), F.col("company_user_id").alias("for_user_id"), a["value"].alias("value"))),
            F.array().cast(ANSWERS),
        ),
    ).drop("merged")
    routed = route_runs(after, definitions).join(load_flow_runs(after, definitions).select("id", "output_mode"), "id")
    ends = routed.where(F.col("is_leaf") & (F.col("output_mode") == "document")).select("id")
    sealed = seal_run_answers(after.join(ends, "id", "left_semi"))
    sealed = sealed.select("id", F.struct(*[c for c in sealed.columns if c != "id"]).alias("sealed"))
    step = routed.select("id", F.lit("advanced").alias("outcome"), "next_node", "next_party").join(outbox, "id", "left").join(sealed, "id", "left")
    refused = waiting.join(rejects, "id", "left_semi").select("id", F.lit("rejected").alias("outcome"))
    return step.unionByName(refused, allowMissingColumns=True)
