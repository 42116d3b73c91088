"""Remove groups of lines that repeat across documents.

A window of two lines moves over every text, and equal windows are found over all documents. A
repeated block of two lines or more consists of such windows, so it goes as a whole wherever it
stands, whatever is around it. The first stays, in order of document id and place.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.text import text_slices


def text_lines(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of each line (a last entry closes), each text's first line, and each line's text."""
    starts = np.union1d(np.flatnonzero(data == 10) + 1, at[:-1])
    starts = starts[starts < len(data)]
    return np.append(starts, len(data)), np.searchsorted(starts, at), np.searchsorted(at, starts, "right") - 1


def _windows(rolling: int):
    def run(batches):
        for rows, data, at in text_slices(batches):
            starts, first_line, text = text_lines(data, at)
            first = np.flatnonzero(text[rolling - 1 :] == text[: max(0, len(text) - rolling + 1)])
            if not len(first):
                continue
            begin, end = starts[first], starts[first + rolling]
            end = end - (data[end - 1] == 10)
            raw, own = data.tobytes(), rows.select(["doc_id", "text_key"]).take(pa.array(text[first]))
            digest = [blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(begin.tolist(), end.tolist())]
            line = (first - first_line[text[first]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(line), pa.array(digest, pa.binary())], ["doc_id", "text_key", "line", "digest"])

    return run


def remove_repeated_lines(docs: DataFrame, rolling: int = 2) -> DataFrame:
    """Take out every block of `rolling` lines or more that stands earlier in the same or another document.

    Gives `doc_id`, `n_lines`, `n_removed` (lines) and `kept` (text). A null text has no lines; an empty one neither.
    Windows are equal if their 128-bit digests are. One that overlaps its own first occurrence stays. Rows without
    `doc_id` stay whole; rows equal in `doc_id` and text keep or lose the same lines. Other columns are left out.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    work, place = tables.Workspace(docs.sparkSession, "lines"), F.struct("doc_id", "text_key", "line")
    windows = keyed.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_windows(rolling), "doc_id long, text_key long, line int, digest binary")
    repeated = work.store(windows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    overlaps = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")) & (F.col("line") < F.col("first.line") + rolling)
    gone = work.store(windows.join(repeated, "digest").where(~overlaps).groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines")))

    def cut(batches):
        for rows, data, at in text_slices(batches):
            starts, first_line, _ = text_lines(data, at)
            raw, kept, removed = data.tobytes(), [], []
            for i, lines in enumerate(rows.column("lines").to_pylist()):
                out = {first_line[i] + line + k for line in lines or () for k in range(rolling)}
                left = [raw[starts[k] : starts[k + 1]] for k in range(first_line[i], first_line[i + 1]) if k not in out] if out else [raw[at[i] : at[i + 1]]]
                kept.append(b"".join(left).decode())
                removed.append(len(out))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(first_line)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_removed", "kept"])

    return keyed.join(gone.hint("shuffle_hash"), ["doc_id", "text_key"], "left").mapInArrow(cut, "doc_id long, n_lines long, n_removed long, kept string")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated blocks of lines removed from all documents: counts and a digest of what is kept."""
    kept = remove_repeated_lines(tables.documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
