"""Cut marked ranges out of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from consentlake.llm.repeats import Units, covered
from consentlake.llm.text import text_slices


def without_repeats(marked: DataFrame, words: bool) -> DataFrame:
    """The units outside each row's `repeats`: bytes as they are, or words joined by one space (binary UTF-8)."""

    def run(batches):
        for rows, data, at in text_slices(batches):
            units = Units(data, at, words)
            gone = covered(rows.column("repeats"), units.at)
            cut = np.zeros(len(gone) + 1, bool)
            cut[units.at] = True
            spans = gone & np.concatenate([[True], ~gone[:-1]]) | gone & cut[:-1]
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[units.at])
            stay = np.flatnonzero(~gone)
            size = units.last[stay] - units.first[stay] + words  # a word takes the character after it along
            to = np.concatenate([[0], np.cumsum(size)])
            source = np.arange(to[-1]) + np.repeat(units.first[stay] - to[:-1], size)
            kept = np.append(data, np.uint8(32))[source]
            if words:
                kept[to[1:] - 1] = 32
            ends = to[np.searchsorted(stay, units.at)]
            pieces = [kept[a : max(a, b - words)].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(units.at)), pa.array(total(gone)), pa.array(total(spans)), pa.array(pieces, pa.binary())],
                ["doc_id", "n_units", "n_removed", "n_spans", "kept"],
            )

    return marked.mapInArrow(run, "doc_id long, n_units long, n_removed long, n_spans long, kept binary")
