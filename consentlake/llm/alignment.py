"""Align the tokens of two tokenizers that cut the same bytes, and count which ids stand for each other.

The ends of A's and B's tokens are two sorted lists over the same bytes. Merging them gives every pair
of overlapping tokens, and the places where both end part the text into groups. A merge path divides
the merge into pieces of equal work: a binary search on each diagonal finds where a piece begins in
both lists, so that all pieces advance independently and side by side. A group that reaches over a
piece's edge is put together from the ends found in all pieces.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.stretches import Encoder, Ragged, Remembered, json_encoder
from consentlake.llm.text import text_slices

SLICE = 1 << 20
PIECE = 64  # ends that each piece of the merge takes


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first `diagonals` ends of both lists in sorted order are A's, which come first among equals."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens of two cuts of the same bytes, given where the tokens end: places in `a`, places in `b`, and
    whether a group ends there. Both lists ascend and end alike."""
    total = len(a) + len(b)
    if not total:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    diagonals = np.arange(0, total, piece)
    i = merge_path(a, b, diagonals)
    j = diagonals - i
    found = np.full((3, len(diagonals), piece), -1, np.int64)
    last = (len(a) - 1, len(b) - 1)
    for step in range(piece):
        live = i + j < total
        x, y = a[np.minimum(i, last[0])], b[np.minimum(j, last[1])]
        from_a = live & (i <= last[0]) & ((x <= y) | (j > last[1]))
        # the second of two equal ends closes a group that the first one has already linked
        again = ~from_a & (i > 0) & (a[np.maximum(i - 1, 0)] == y)
        link = live & ~again
        found[:, link, step] = i[link], j[link], (x == y)[link]
        i, j = i + from_a, j + (live & ~from_a)
    found = found.reshape(3, -1)
    found = found[:, found[0] >= 0]
    return found[0], found[1], found[2].astype(bool)


def byte_lengths_of_json(content: str) -> np.ndarray:
    """Bytes of every token of a byte-level tokenizer, whose entries have one character for each byte."""
    tokenizer = json.loads(content)
    entries = tokenizer["model"]["vocab"] | {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    size = np.zeros(max(entries.values()) + 1, np.int64)
    size[list(entries.values())] = [len(entry) for entry in entries]
    return size


def piece_bytes(model: bytes) -> list[bytes]:
    """What every piece of a SentencePiece model stands for."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [
        bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    ]


def piece_encoder(model: bytes) -> Encoder:
    """The encoder of a SentencePiece model for texts that begin with the space which the model puts before them."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = pieces.encode([t[1:] for t in texts], num_threads=1)
        count = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(count.sum())), count

    return encode


class Aligned(Remembered):
    """Groups and links of stretches. Tokens of neither tokenizer reach over the edge of a stretch, so both end there."""

    def __init__(self, a_json: str, b_model: bytes, most: int = 500_000, most_bytes: int = 20_000_000):
        self.made_from, self.ready = (a_json, b_model), False
        super().__init__(most, most_bytes)

    def __reduce__(self):
        return Aligned, self.made_from

    def forget(self) -> None:
        super().forget()
        self.links = Ragged(np.int64)  # A's id in the upper half, B's in the lower
        self.sizes = np.empty((3, 0), np.int64)  # tokens of A, tokens of B, groups; none where the bytes differ
        self.groups = np.empty(0, object)

    def _load(self) -> None:
        a_json, b_model = self.made_from
        self.encode_a, self.bytes_a = json_encoder(a_json, plain_specials=True), byte_lengths_of_json(a_json)
        self.encode_b, self.text_b = piece_encoder(b_model), piece_bytes(b_model)
        self.bytes_b, self.ready = np.array([len(x) for x in self.text_b]), True

    def learn(self, texts: list[bytes]) -> None:
        if not self.ready:
            self._load()
        strings = [t.decode() for t in texts]
        (a, n_a), (b, n_b) = self.encode_a(strings), self.encode_b(strings)
        # A's tokens always give the bytes back; B's lose a U+2581 that stands in the text
        b_of, to = b.tolist(), np.concatenate([[0], np.cumsum(n_b)]).tolist()
        same = np.array([b"".join([self.text_b[i] for i in b_of[p:q]]) == t for p, q, t in zip(to[:-1], to[1:], texts)], bool)
        a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
        n_a, n_b = np.where(same, n_a, 0), np.where(same, n_b, 0)
        i, j, closes = overlaps(np.cumsum(self.bytes_a[a]), np.cumsum(self.bytes_b[b]))
        text_of = np.searchsorted(np.cumsum(n_a), i, "right")
        count = np.bincount(text_of, minlength=len(texts))
        self.links.append(a[i].astype(np.int64) << 32 | b[j], count)
        self.sizes = np.concatenate([self.sizes, [np.where(same, n_a, -1), n_b, np.bincount(text_of[closes], minlength=len(texts))]], 1)
        self.groups = np.append(self.groups, _written(a, b, i[closes], j[closes], text_of[closes], len(texts)))


def _written(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, text_of: np.ndarray, n: int) -> np.ndarray:
    """The groups of each text as bytes, given the last token of every group: `a1,a2|b1;a3|b2,b3`."""
    a, b, groups, p, q = list(map(str, a.tolist())), list(map(str, b.tolist())), [], 0, 0
    for x, y in zip((last_a + 1).tolist(), (last_b + 1).tolist()):
        groups.append(f"{a[p] if x == p + 1 else ','.join(a[p:x])}|{b[q] if y == q + 1 else ','.join(b[q:y])}")
        p, q = x, y
    to = np.searchsorted(text_of, np.arange(n + 1)).tolist()
    out = np.empty(n, object)
    out[:] = [";".join(groups[p:q]).encode() for p, q in zip(to[:-1], to[1:])]
    return out


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups binary, links array<struct<a:int,b:int,n:int>>"


def align(docs: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """Tokens, groups and links of every text, to which both tokenizers put a space in front.

    A is the JSON of a byte-level tokenizer, B a SentencePiece model. `groups` has the ids of each group as
    `a1,a2|b1;a3|b2,b3`, `links` every pair of ids that overlap and how often. A text that is null, empty, or which B doesn't
    give back byte for byte has no tokens. One row per row of `docs`; other columns are left out.
    """
    known = docs.sparkSession.sparkContext.broadcast(Aligned(a_json, b_model))

    def run(batches):
        for rows, data, at in text_slices(batches, size=SLICE):
            aligned = known.value
            stretch, texts = aligned.rows(data, at)
            n = len(texts) - 1
            text_of = np.repeat(np.arange(n), np.diff(texts))
            sizes = aligned.sizes[:, stretch]
            whole = np.bincount(text_of, sizes[0] < 0, minlength=n) == 0
            stretch, text_of, sizes = stretch[whole[text_of]], text_of[whole[text_of]], sizes[:, whole[text_of]]
            links, count = aligned.links.take(stretch)
            link_text = np.repeat(text_of, count)
            order = np.lexsort((links, link_text))
            links, link_text = links[order], link_text[order]
            first = np.flatnonzero(np.concatenate([[True], (links[1:] != links[:-1]) | (link_text[1:] != link_text[:-1])])[: len(links)])
            times = np.diff(np.append(first, len(links)))
            to = np.searchsorted(link_text[first], np.arange(n + 1)).astype(np.int32)
            pairs = [pa.array((links[first] >> 32).astype(np.int32)), pa.array((links[first] & 0xFFFFFFFF).astype(np.int32)), pa.array(times.astype(np.int32))]
            groups, ends = aligned.groups[stretch].tolist(), np.searchsorted(text_of, np.arange(n + 1)).tolist()
            totals = [pa.array(np.bincount(text_of, x, minlength=n).astype(np.int64)) for x in (*sizes, count)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"), *totals, pa.array([b";".join(groups[p:q]) for p, q in zip(ends[:-1], ends[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(to), pa.StructArray.from_arrays(pairs, ["a", "b", "n"])),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
            )

    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text")
    return docs.select("doc_id", spaced).mapInArrow(run, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """`a`, `b`, `documents` (rows in which the two ids are linked) and `best` (no other partner of `a` has more)."""
    counted = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("documents"))
    most = counted.groupBy("a").agg(F.max("documents").alias("most"))
    return counted.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def default_tokenizers() -> tuple[str, bytes]:
    """The byte-level tokenizer and the SentencePiece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of both tokenizers correspond in every document, and how common its links are in the corpus."""
    work = tables.Workspace(spark, "alignment")
    found = align(tables.documents(spark, data_dir), *default_tokenizers())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = work.store(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"))
    pairs = work.store(count_pairs(found))
    linked = found.select("row", F.explode("links").alias("l")).select("row", "l.*").join(pairs, ["a", "b"])
    sums = linked.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return found.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
