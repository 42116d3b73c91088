"""Exact duplicate removal with a cuckoo-filter index of text digests.

The index is divided by digest. Each part has a cuckoo filter of 16-bit fingerprints and the
full digests it stands for. Most texts are new and cost one probe of the filter; only hits are
compared with the stored digests. A full filter is doubled and filled again from them. Digests
can be inserted and deleted, so an index can follow a corpus that changes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.text import mix

SLOTS = 4
DIGESTS_PER_PART = 100_000
BATCH = 4_096  # digests probed at once; the filter answers for all before them


class CuckooFilter:
    """Fingerprints in buckets of four slots; each has two buckets to live in."""

    def __init__(self, digests: int = 0):
        self.slots = np.zeros((1 << max(2, int(digests / SLOTS / 0.8).bit_length()), SLOTS), np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and first bucket of 64-bit keys."""
        mark = (keys >> np.uint64(48)).astype(np.uint16)
        return np.maximum(mark, 1), (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, a = self._places(keys)
        return ((self.slots[a] == mark[:, None]) | (self.slots[self._other(mark, a)] == mark[:, None])).any(1)

    def _settle(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Put fingerprints into free slots of their buckets; the indices of those that found none."""
        order = np.argsort(bucket, kind="stable")
        b = bucket[order]
        rank = np.arange(len(b)) - np.searchsorted(b, b)  # how many before it want the same bucket
        taken = self.slots[b] != 0
        fits = rank < SLOTS - taken.sum(1)
        free = np.argsort(taken, 1, kind="stable")
        own = np.flatnonzero(fits)
        self.slots[b[own], free[own, rank[own]]] = mark[order[own]]
        return order[~fits]

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False if the filter is too full, which leaves it unusable until it is rebuilt."""
        mark, bucket = self._places(keys)
        for turn in range(500):
            left = self._settle(mark, bucket)
            mark, bucket = mark[left], self._other(mark[left], bucket[left])
            if not len(mark):
                return True
            if turn:  # both buckets are full: move one fingerprint out of each
                once = np.unique(bucket, return_index=True)[1]
                slot = (once + turn) % SLOTS
                out = self.slots[bucket[once], slot].copy()
                self.slots[bucket[once], slot] = mark[once]
                moved = out != 0
                mark[once], bucket[once] = out, self._other(out, bucket[once])
                rest = np.ones(len(mark), bool)
                rest[once[~moved]] = False
                mark, bucket = mark[rest], bucket[rest]
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted, once each."""
        mark, first = self._places(keys)
        for m, a, b in zip(mark, first, self._other(mark, first)):
            for bucket in (a, b):
                at = np.flatnonzero(self.slots[bucket] == m)
                if len(at):
                    self.slots[bucket, at[0]] = 0
                    break


class DigestIndex:
    """One part of the index: the filter and the live digests (bytes) in buckets of the same 64-bit key."""

    def __init__(self, digests: int = 0):
        self.filter, self.stored = CuckooFilter(digests), {}

    @staticmethod
    def keys(digests) -> np.ndarray:
        return mix(np.frombuffer(b"".join(d[:8] for d in digests), np.uint64))

    def insert(self, digests: list[bytes]) -> np.ndarray:
        """Add digests in order; True where an equal one was live before it."""
        return np.concatenate([np.zeros(0, bool), *(self._insert(digests[k : k + BATCH]) for k in range(0, len(digests), BATCH))])

    def _insert(self, digests: list[bytes]) -> np.ndarray:
        keys = self.keys(digests)
        first = np.zeros(len(keys), bool)
        first[np.unique(keys, return_index=True)[1]] = True
        probe = self.filter.contains(keys) | ~first
        known, new = np.zeros(len(keys), bool), []
        for i, key in enumerate(keys.tolist()):
            bucket = self.stored.setdefault(key, [])
            if probe[i] and digests[i] in bucket:
                known[i] = True
            else:
                bucket.append(digests[i])
                new.append(i)
        if not self.filter.insert(keys[new]):
            self.grow()
        return known

    def grow(self) -> None:
        """Double the filter, as often as needed, and fill it from the stored digests."""
        keys = np.repeat(np.array(list(self.stored), np.uint64), [len(x) for x in self.stored.values()])
        size = len(self.filter.slots) * SLOTS
        while True:
            self.filter, size = CuckooFilter(max(size, len(keys))), size * 2
            if self.filter.insert(keys):
                return

    def delete(self, digests: list[bytes]) -> None:
        for digest in digests:
            key = self.keys([digest])
            bucket = self.stored.get(int(key[0]), [])
            if digest in bucket:
                bucket.remove(digest)
                if not bucket:
                    del self.stored[int(key[0])]
                self.filter.delete(key)

    def contains(self, digests: list[bytes]) -> np.ndarray:
        if not digests:
            return np.zeros(0, bool)
        keys = self.keys(digests)
        hit = self.filter.contains(keys)
        hit[hit] = [digests[i] in self.stored.get(int(keys[i]), ()) for i in np.flatnonzero(hit)]
        return hit


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def find_copies(docs: DataFrame) -> DataFrame:
    """Group texts that are equal but for ASCII white space; one row per row of `docs`.

    Gives `doc_id`, `keep_id` (of the longest text in code points, then the smallest id), `group_size`, `kept` and
    `text_sha256`. A null text counts as empty. A row without `doc_id` stays only if its whole group has none. Rows
    that repeat one `doc_id` count each and are kept together. Other columns are left out.
    """
    work = tables.Workspace(docs.sparkSession, "copies")
    keyed = work.store(docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("length")))
    parts = max(1, -(-keyed.count() // DIGESTS_PER_PART))

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        known = DigestIndex(len(rows)).insert(rows["digest"].tolist())
        again = rows[(known | (rows["n"] > 1)) | rows["digest"].isin(set(rows["digest"][known]))]
        groups = again.sort_values(["named", "length", "doc_id"], ascending=[False, False, True]).groupby("digest", sort=False)
        return groups.agg(keep_id=("doc_id", "first"), named=("named", "first"), group_size=("n", "sum")).reset_index()

    # each task first merges its own copies, so that even a text with a third of all rows is few rows here;
    # ~id sorts ids backwards, and no column is null, since pandas would turn the ids into inexact floats
    best = F.struct(F.col("doc_id").isNotNull().alias("named"), "length", F.bitwise_not(F.coalesce("doc_id", F.lit(0))).alias("back"))
    merged = (
        keyed.groupBy("digest", F.spark_partition_id().alias("task"))
        .agg(F.count("*").alias("n"), F.max(best).alias("best"))
        .select((F.xxhash64("digest") % parts).alias("part"), "digest", "n", "best.named", "best.length", F.bitwise_not("best.back").alias("doc_id"))
    )
    groups = merged.groupBy("part").applyInPandas(repeated, "digest binary, keep_id long, named boolean, group_size long")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).when(F.col("named"), F.col("keep_id"))
    return keyed.join(groups, "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_copies(tables.documents(spark, data_dir))
