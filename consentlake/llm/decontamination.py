"""Find documents that contain test items, by size-partitioned MinHash containment.

Items are divided by the number of their word shingles, and a document is compared only with
partitions whose items it is long enough to contain. An item is a candidate if the document has
enough of its minimum shingles, together or apart; exact shingle containment decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.text import Words, mix, shingles, text_slices

SIGNATURE = 64  # minimum hashes of an item; small items have fewer different ones
BLOCK = 2_000_000  # shingles of test items that one pass over the documents carries (16 MB)


def _item_shingles(batches):
    for rows, data, at in text_slices(batches):
        found, to = shingles(Words(data, at, lower=True))
        sets = [np.unique(found[a:b]).view(np.int64) for a, b in zip(to[:-1], to[1:])]
        yield pa.RecordBatch.from_arrays([rows.column("item_id"), pa.array(sets, pa.list_(pa.int64()))], ["item_id", "shingles"])


@dataclass
class Items:
    """Test items of one pass: their shingle sets, and a sorted table of the minimum shingles with their items."""

    ids: np.ndarray
    sets: list[np.ndarray]

    def __post_init__(self):
        # partitions by size: up to 16, 32, 64, ... shingles
        self.least_size = np.array([1 if len(s) <= 16 else (1 << (len(s) - 1).bit_length() - 1) + 1 for s in self.sets])
        seeds = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64))
        least = [s[np.argmin(mix(s[:, None] ^ seeds), 0)] for s in self.sets]
        signature, item = np.array(least).ravel(), np.repeat(np.arange(len(least)), SIGNATURE)
        order = np.argsort(signature, kind="stable")
        self.signature, self.item = signature[order], item[order]
        self.present = np.zeros(1 << 20, bool)
        self.present[self.signature >> np.uint64(44)] = True

    def candidates(self, found: np.ndarray, similarity: float) -> np.ndarray:
        """Items of which a document's shingles may hold a share of `similarity`, by their minimum hashes."""
        own = np.unique(found[self.present[found >> np.uint64(44)]])
        first, last = (np.searchsorted(self.signature, own, side) for side in ("left", "right"))
        n = last - first
        # an entry is one hash of one item, and each shingle is looked up once: no hash counts twice
        item = self.item[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)]
        items, hits = np.unique(item[self.least_size[item] * similarity <= len(found)], return_counts=True)
        # far below the similarity asked for, so that chance in the signature hides no item
        return items[hits >= similarity / 2 * SIGNATURE]


def find_contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Pairs of a document and a test item (`item_id`, `text`) of which it has at least `similarity` of the shingles.

    Shingles are five words, with ASCII letters in lower case. Gives `doc_id`, `item_id`, `n_shingles` (of the item),
    `n_found` and `containment`. Null and empty texts match nothing; an item under five words is one shingle, found only
    in a document that is no more than that. Rows that repeat an id can repeat a pair. Any number of items is
    searched, in passes of bounded size. Other columns are left out.
    """
    signed = tables.Workspace(docs.sparkSession, "items").store(
        items.where("text IS NOT NULL").select("item_id", "text").mapInArrow(_item_shingles, "item_id long, shingles array<long>").where("size(shingles) > 0")
    )
    passes = -(-(signed.agg(F.sum(F.size("shingles"))).first()[0] or 0) // BLOCK)
    out = None
    for k in range(max(1, passes)):
        rows = signed.where(F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes))) == k).collect()
        block = docs.sparkSession.sparkContext.broadcast(Items(np.array([r.item_id for r in rows], object), [np.array(r.shingles, np.int64).view(np.uint64) for r in rows]) if rows else None)
        pairs = docs.where("text IS NOT NULL").select("doc_id", "text").mapInArrow(_search(block, similarity), "doc_id long, item_id long, n_shingles int, n_found int, containment double")
        out = pairs if out is None else out.unionAll(pairs)
    return out


def _search(block, similarity: float):
    def run(batches):
        items = block.value
        for rows, data, at in text_slices(batches) if items else ():
            found, to = shingles(Words(data, at, lower=True))
            hit = items.present[found >> np.uint64(44)]
            some = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit)])[to]))
            out = []
            for i in some.tolist():
                own = found[to[i] : to[i + 1]]
                for item in items.candidates(own, similarity).tolist():
                    n = len(items.sets[item])
                    shared = int(np.isin(items.sets[item], own).sum())
                    if shared >= similarity * n:
                        out.append((rows.column("doc_id")[i].as_py(), items.ids[item], n, shared, shared / n))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()))], ["doc_id", "item_id", "n_shingles", "n_found", "containment"])

    return run


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    return find_contaminated(tables.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
