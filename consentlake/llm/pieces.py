"""Encode texts with a SentencePiece vocabulary by a batched Viterbi search, and decode them.

Distinct words of a batch are searched together: words of equal length advance one character at
a time, every substring's hash is looked up in the sorted keys of the pieces, and a maximum over
piece lengths leaves a back pointer. A piece never reaches over the start of a word, so word by
word gives the best segmentation of the whole text. Characters without a piece become bytes, and
decoding gives back every text exactly.

A model of merges gives no piece a probability of its own. Its segmentation is the one in which every
two neighbours stay apart when they are merged alone, so a pair that would not costs a point.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.text import RangeHash, mix, text_slices

MARK = 0x2581  # stands for a space in pieces
LITERAL = 0x110000  # a MARK in the text itself; no piece has it, so it becomes bytes
SLICE = 1 << 20  # bytes of text encoded at a time; words recur, so larger slices mean less to search
LONG = 24  # characters of a word that is looked at for places to cut
DECODED = 250_000  # ids decoded at a time
_FACTOR = 0x5851F42D4C957F2D


class KnownWords:
    """Words already searched by this worker, so that a common word is searched once and not in every batch."""

    def __init__(self, most: int = 500_000):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.keys, self.pieces = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.begin, self.count = np.empty((2, 0), np.int64)

    def find(self, keys: np.ndarray, search: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of each word (by sorted distinct hash) stand in `pieces`, and how many; `search` gives those of new words."""
        if len(self.keys) > self.most:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            pieces, count = search(new)
            begin = len(self.pieces) + np.cumsum(count) - count
            self.pieces = np.append(self.pieces, pieces)
            self.keys, self.begin, self.count = (np.insert(x, at[new], y) for x, y in ((self.keys, keys[new]), (self.begin, begin), (self.count, count)))
            at = np.searchsorted(self.keys, keys)
        return self.begin[at], self.count[at]


class Neighbours:
    """Which pieces of a merge model stay apart side by side: those that the model cuts in the same way when it sees only the two.

    Answers are kept in a table with one place for each hash; a pair that finds another in its place is asked again.
    """

    def __init__(self, model: bytes, places: int = 1 << 21):
        self.model, self.places, self.ready = model, places, False

    def __reduce__(self):
        return Neighbours, (self.model, self.places)

    def _load(self) -> None:
        import sentencepiece

        self.cut, self.ready = sentencepiece.SentencePieceProcessor(model_proto=self.model), True
        self.text = ["", *map(self.cut.id_to_piece, range(self.cut.get_piece_size()))]  # the first stands for the start of a word
        self.pairs, self.apart = np.zeros(self.places, np.int64), np.zeros(self.places, bool)

    def stay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For ids side by side; a negative `left` is no piece, so only `right` itself has to be one."""
        if not self.ready:
            self._load()
        pairs = (np.maximum(left, -1).astype(np.int64) + 1) << 32 | (right.astype(np.int64) + 1)
        place = (mix(pairs.astype(np.uint64)) & np.uint64(self.places - 1)).astype(np.int64)
        out, new = self.apart[place], self.pairs[place] != pairs
        if new.any():
            asked, same = np.unique(pairs[new], return_inverse=True)
            a, b = (asked >> 32).tolist(), (asked & 0xFFFFFFFF).tolist()
            found = self.cut.encode([self.text[i] + self.text[j] for i, j in zip(a, b)], num_threads=1)
            answer = np.array([ids == ([i - 1, j - 1] if i else [j - 1]) for ids, i, j in zip(found, a, b)], bool)
            out[new], self.pairs[place[new]], self.apart[place[new]] = answer[same], pairs[new], answer[same]
        return out


@dataclass
class Vocabulary:
    """Pieces by sorted hash, with log probabilities or the rule for neighbours, and the bytes that each id stands for."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    data: np.ndarray
    at: np.ndarray
    joints: np.ndarray  # pairs of characters side by side in some piece
    neighbours: Neighbours | None

    def __post_init__(self):
        self.known = KnownWords()
        self.present = np.zeros(1 << 20, bool)  # by the keys' first 20 bits, so that most absent substrings cost one look
        self.present[self.keys >> np.uint64(44)] = True

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file, with probabilities or merges."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        merges = model.trainer_spec.model_type == model.trainer_spec.BPE
        pieces = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type in (p.NORMAL, p.USER_DEFINED)]
        keys = np.array([_hash_text(piece) for _, piece, _ in pieces], np.uint64)
        scores = np.array([score for *_, score in pieces], float)
        joints = {ord(a) << 32 | ord(b) for _, piece, _ in pieces for a, b in zip(piece, piece[1:])}
        order = np.argsort(keys)
        text = [b""] * len(model.pieces)
        byte_ids = np.zeros(256, np.int32)
        for i, piece in enumerate(model.pieces):
            if piece.type == piece.BYTE:
                byte_ids[int(piece.piece[3:5], 16)] = i
                text[i] = bytes([int(piece.piece[3:5], 16)])
            elif piece.type in (piece.NORMAL, piece.USER_DEFINED):
                text[i] = piece.piece.replace(chr(MARK), " ").encode()
        return cls(
            keys[order], np.array([i for i, *_ in pieces], np.int32)[order], scores[order],
            max(len(piece) for _, piece, _ in pieces), byte_ids, np.frombuffer(b"".join(text), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in text])]),
            np.array(sorted(joints), np.int64), Neighbours(_without_prefix(model)) if merges else None,
        )

    def weigh(self, left: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the piece at place `at` of the keys adds to a segmentation after the piece `left`."""
        return self.scores[at] if self.neighbours is None else self.neighbours.stay(left, self.ids[at]) - 1.0


def _without_prefix(model) -> bytes:
    """The model for texts that already have their leading space."""
    model.normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()


def _hash_text(piece: str) -> int:
    h = 0
    for c in piece:
        h = (h * _FACTOR + ord(c) + 1) % 2**64
    return int(mix(np.array([h], np.uint64))[0])


def viterbi(chars: np.ndarray, size: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best segmentation of words, given as rows of code points padded with LITERAL, all at once.

    Returns the pieces of all words one after another and how many each has. A character without
    a piece is given as minus its code point, minus one.
    """
    n, width = chars.shape
    best = np.full((width + 1, n), -np.inf)
    best[0] = 0
    back, piece = np.ones((width + 1, n), np.int32), np.empty((width + 1, n), np.int32)
    values = chars.T.astype(np.uint64) + np.uint64(1)
    unknown = vocabulary.scores.min() - 10
    for end in range(1, width + 1):
        best[end], piece[end] = best[end - 1] + unknown, -chars[:, end - 1] - 1
        hashed, power, words, places = np.zeros(n, np.uint64), 1, [], []
        for length in range(1, min(end, vocabulary.longest) + 1):
            hashed = hashed + np.uint64(power) * values[end - length]
            power = power * _FACTOR % 2**64
            key = mix(hashed)
            maybe = np.flatnonzero(vocabulary.present[key >> np.uint64(44)])
            at = np.searchsorted(vocabulary.keys, key[maybe])
            hit = vocabulary.keys[np.minimum(at, len(vocabulary.keys) - 1)] == key[maybe]
            words.append(maybe[hit])
            places.append(at[hit])
        sizes = np.repeat(np.arange(1, len(words) + 1), [len(w) for w in words])
        word, at = np.concatenate(words), np.concatenate(places)
        left = np.where(sizes == end, -1, piece[end - sizes, word])
        score = best[end - sizes, word] + vocabulary.weigh(left, at)
        np.maximum.at(best[end], word, score)
        won = score == best[end, word]  # of equal scores the longer last piece wins, as it comes last
        back[end, word[won]], piece[end, word[won]] = sizes[won], vocabulary.ids[at[won]]
    found, count = np.empty((n, width), np.int32), np.zeros(n, np.int64)
    at, live = size.copy(), np.arange(n)
    while len(live := live[at[live] > 0]):
        count[live] += 1
        found[live, width - count[live]] = piece[at[live], live]
        at[live] -= back[at[live], live]
    return found[np.arange(width) >= width - count[:, None]], count


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All indices of the ranges, one range after another."""
    to = np.cumsum(size)
    return np.arange(to[-1] if len(to) else 0) + np.repeat(first - to + size, size)


def _as_bytes(pieces: np.ndarray, count: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the ids of their bytes."""
    odd = np.flatnonzero(pieces < 0)
    if not len(odd):
        return pieces, count
    encoded = [chr(MARK if c == LITERAL else c).encode() for c in (-pieces[odd] - 1).tolist()]
    size = np.ones(len(pieces), np.int64)
    size[odd] = [len(x) for x in encoded]
    out = np.repeat(pieces, size)
    out[out < 0] = vocabulary.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
    sums = np.concatenate([[0], np.cumsum(size)])
    to = np.concatenate([[0], np.cumsum(count)])
    return out, sums[to[1:]] - sums[to[:-1]]


def encode(data: np.ndarray, at: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and where each text's begin. A text gets a leading space."""
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int32)
    # in characters, with one space put before every text that isn't empty
    text_at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    full = np.diff(text_at) > 0
    chars = np.where(chars == MARK, LITERAL, np.where(chars == 32, MARK, chars))
    chars = np.insert(chars, text_at[:-1][full], MARK)
    text_at = text_at + np.concatenate([[0], np.cumsum(full)])
    if not len(chars):
        return np.empty(0, np.int32), np.zeros(len(at), np.int64)
    space = chars == MARK
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[text_at[:-1][full]] = True
    first = np.flatnonzero(begins)
    size = np.diff(np.append(first, len(chars)))
    long = _ranges(first[size > LONG] + 1, size[size > LONG] - 1)
    if len(long):  # cut long words where no piece reaches across; most texts without spaces fall apart into characters
        pairs = chars[long - 1].astype(np.int64) << 32 | chars[long]
        at = np.minimum(np.searchsorted(vocabulary.joints, pairs), len(vocabulary.joints) - 1)
        begins[long[vocabulary.joints[at] != pairs]] = True
        first = np.flatnonzero(begins)
        size = np.diff(np.append(first, len(chars)))
    keys, sample, same = np.unique(RangeHash(mix(chars.astype(np.uint64)))(first, first + size), return_index=True, return_inverse=True)
    begin, n = vocabulary.known.find(keys, lambda new: _search(chars, first[sample[new]], size[sample[new]], vocabulary))
    ids = vocabulary.known.pieces[_ranges(begin[same], n[same])]
    words = np.searchsorted(np.flatnonzero(begins), text_at)
    return ids, np.concatenate([[0], np.cumsum(n[same])])[words]


def _search(chars: np.ndarray, first: np.ndarray, size: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of the given words one after another, and how many each has."""
    # equal lengths together; the few long ones share the next power of two
    width = np.where(size <= 24, size, 1 << np.ceil(np.log2(size)).astype(np.int64))
    order = np.argsort(width, kind="stable")
    bounds = np.flatnonzero(np.diff(width[order], prepend=0, append=0))
    found, count = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        w = int(width[order[a]])
        for part in np.array_split(order[a:b], (b - a) * w // 300_000 + 1):
            place = np.minimum(first[part][:, None] + np.arange(w), len(chars) - 1)
            pieces, n = viterbi(np.where(np.arange(w) < size[part][:, None], chars[place], LITERAL), size[part], vocabulary)
            found.append(pieces)
            count.append(n)
    pieces, n = _as_bytes(np.concatenate(found), np.concatenate(count), vocabulary)
    begin, own = np.empty((2, len(order)), np.int64)
    begin[order], own[order] = np.cumsum(n) - n, n
    return pieces[_ranges(begin, own)], own


def decode(ids: np.ndarray, at: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and where each begins: the pieces joined, less the leading space."""
    size = np.diff(vocabulary.at)[ids]
    first = vocabulary.at[ids]
    lead = at[:-1][np.diff(at) > 0]
    first[lead] += 1
    size[lead] -= 1
    return vocabulary.data[_ranges(first, size)], np.concatenate([[0], np.cumsum(size)])[at]


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """`doc_id` and `ids` for every row; a null or empty text has no ids.

    `model_path` is read on the driver; the vocabulary (a few MB) goes out with the tasks. Other columns
    are left out; repeated rows are encoded alike.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def run(batches):
        for rows, data, at in text_slices(batches, size=SLICE):
            ids, to = encode(data, at, vocabulary.value)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(to.astype(np.int32)), pa.array(ids))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """`doc_id`, `n_tokens`, `ids` and `decoded` (the text the ids stand for) for every row with `doc_id` and `ids`; null ids give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def run(batches):
        for batch in batches:
            n = np.asarray(batch.column("ids").value_lengths().fill_null(0)).astype(np.int64)
            at, first = np.concatenate([[0], np.cumsum(n)]), 0
            while first < len(batch):  # rows of about DECODED ids together, one row at least
                last = max(first + 1, int(np.searchsorted(at, at[first] + DECODED, "right")) - 1)
                rows = batch.slice(first, last - first)
                ids = rows.column("ids")
                data, to = decode(np.asarray(ids.flatten()), at[first : last + 1] - at[first], vocabulary.value)
                text = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(to), pa.py_buffer(data)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n[first:last]), ids, text], ["doc_id", "n_tokens", "ids", "decoded"])
                first = last

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, decoded string")


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """`doc_id`, `n_tokens`, `ids` and `text_sha256`, the digest of the text decoded from the ids, for every row of `docs`."""
    path = model_path or default_model()
    decoded = decode_ids(encode_texts(docs, path), path)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("text_sha256"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, with a digest of the text they decode to."""
    return tokenize(tables.documents(spark, data_dir))
