"""Remove repeated byte strings, found by a column-wise Burrows-Wheeler construction.

The stretches of text that may repeat (see `repeats`) are lined up on their anchors. Going
from the last column to the first, each round inserts one symbol of every stretch: a stable
sort by that symbol turns the order of the shorter suffixes into that of the longer ones, and
the common prefixes of neighbours grow by one or start again. The symbols stand in a file,
column after column, and each round reads the next one; memory holds the order and the common
prefixes only. Neighbours with a common prefix of a whole window are equal strings.
"""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.removal import without_repeats
from consentlake.llm.repeats import Windows, mark_repeats

NONE = np.iinfo(np.int64).max


def _write_columns(file, data: np.ndarray, at: np.ndarray, column: np.ndarray, width: int) -> None:
    """The stretches as columns of symbols, a stretch's first byte in its given column; 0 where it has none."""
    n, size = len(at) - 1, np.diff(at)
    table = np.zeros((width, n), np.uint8)
    row = np.repeat(np.arange(n), size)
    table[np.arange(at[-1]) + np.repeat(column - at[:-1], size), row] = data
    file.write(table.tobytes())


def insert_column(symbols: np.ndarray, order: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put one symbol before every suffix; the new order and the common prefix of each with its predecessor."""
    preceding = symbols[order]  # this column of the transform
    moved = np.argsort(preceding, kind="stable")
    same = preceding[moved[1:]] == preceding[moved[:-1]]
    least = np.zeros(len(moved), prefix.dtype)
    pairs = np.flatnonzero(same)
    if len(pairs):  # with one symbol before both, they share the least prefix between their former places, and the symbol
        bounds = np.stack([moved[pairs] + 1, moved[pairs + 1] + 1], 1).ravel()
        least[pairs + 1] = np.minimum.reduceat(np.append(prefix, 0), bounds)[::2] + 1
    return order[moved], least


def matcher(spec: Windows):
    """For stretches aligned on their anchors: the ranges of windows by the first document that has them."""

    def run(data, at, lead, first_doc, last_doc):
        n, size = len(at) - 1, np.diff(at)
        column, width = spec.reach - 1 - lead, spec.reach - 1 + spec.size
        first = np.full((spec.reach, n), NONE)
        order, prefix = np.arange(n), np.zeros(n, np.uint8)
        with tempfile.TemporaryFile() as file:
            _write_columns(file, data, at, column, width)
            for k in range(width - 1, -1, -1):
                file.seek(k * n)
                order, prefix = insert_column(np.frombuffer(file.read(n), np.uint8), order, prefix)
                if k < spec.reach:
                    inside = (column <= k) & (k + spec.size <= column + size)
                    group = np.flatnonzero(prefix < spec.size)
                    least = np.minimum.reduceat(np.where(inside, first_doc, NONE)[order], group)
                    first[k, order] = np.repeat(least, np.diff(np.append(group, n)))
                    first[k, ~inside] = NONE
        return _ranges(first.T, column, last_doc, spec.size)

    return run


def _ranges(first: np.ndarray, column: np.ndarray, last_doc: np.ndarray, size: int):
    """Runs of windows with one first document, leaving out those that no later document has."""
    n, reach = first.shape
    flat = np.where(first < last_doc[:, None], first, NONE).ravel()
    new = np.empty(n * reach, bool)
    new[0], new[1:] = True, flat[1:] != flat[:-1]
    new[::reach] = True
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], n * reach)
    keep = flat[begin] != NONE
    begin, end = begin[keep], end[keep]
    row = begin // reach
    offsets = np.searchsorted(row, np.arange(n + 1))
    shift = row * reach + column[row]
    return offsets, {"from": (begin - shift).astype(np.int32), "to": (end - 1 - shift + size).astype(np.int32), "doc": flat[begin]}


def remove_repeated_strings(docs: DataFrame, size: int = 50) -> DataFrame:
    """Take out every byte covered by a string of `size` bytes that also starts in a document with a smaller id.

    Strings are judged on the input. Gives `doc_id`, `n_units` (bytes), `n_removed`, `n_spans` (maximal
    removed runs) and `kept` (binary: a cut may fall inside a character). A null text counts as empty;
    rows without `doc_id` stay whole; rows that repeat one `doc_id` are one document; other columns are
    left out.
    """
    spec = Windows(size, gram=max(1, size // 3))
    return without_repeats(mark_repeats(docs, spec, matcher(spec), passes=2), words=False)


def dedup_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated 50-byte strings removed from all documents: counts and a digest of what is kept."""
    kept = remove_repeated_strings(tables.documents(spark, data_dir))
    return kept.select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
