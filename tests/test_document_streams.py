"""Received documents whose status changes land late, on rows made up for the test."""

import os
import tempfile

from pyspark.sql import functions as F

from consentlake.sources.tables import SCHEMAS
from consentlake.streaming import documents as received

CHANGED = "document_status_changed"


def test_a_late_first_arrival_takes_a_status_back(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, checkpoint = (os.path.join(root, name) for name in ("landing", "out", "checkpoint"))
    documents = spark.createDataFrame([("d", "p", "new", "other", None), ("e", "p", "new", "other", None)], "id string, person_id string, status string, payload_kind string, wrapper string")
    columns = [f.split(" ", 1) for f in SCHEMAS["field_changes"].split(", ")]
    found = []
    for batch in ([(5, "b", CHANGED, "d", "seen"), (7, "a", CHANGED, "d", "signed"), (8, "c", CHANGED, "e", None)], [(2, "a", CHANGED, "e", "read")]):
        rows = spark.createDataFrame(batch, "seq long, id string, event string, document_id string, status string")
        rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in columns]).coalesce(1).write.mode("append").parquet(landing)
        received.sync_received_documents(spark, documents, landing, lambda key: key, out, checkpoint)
        found.append({r.id: r.status for r in received.received_documents(spark, out).collect()})
    assert found == [{"d": "signed", "e": "new"}, {"d": "seen", "e": "read"}]
    # an event passes through one keyed state, not through a second one for each document
    assert os.listdir(os.path.join(checkpoint, "state")) == ["0"]
