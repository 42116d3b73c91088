"""Cut texts where no token reaches across, so that a tokenizer sees each distinct stretch once.

A stretch begins at a space that follows a character which surely is no white space and precedes
another. Words recur all the time, so a worker that remembers its stretches hands few to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from consentlake.llm.text import LOWER, RangeHash, byte_values

_ENDS_WORD = np.zeros(256, bool)
_ENDS_WORD[33:127] = True
_LETTER = LOWER != np.arange(256)
_LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[list(b""".,;:!?"()[]""")] = True  # not ' and none of <|>, which contractions and special tokens contain


def _after_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """True where the character before position `at` is surely no white space; Unicode has some that begin with C2, E1, E2 or E3."""
    back = lambda n: data[np.maximum(at - n, 0)]
    one, two, three = back(1), back(2), back(3)
    long = (two >= 0xC0) & (two != 0xC2) | (two < 0xC0) & ((three >= 0xE4) | (three < 0xC0))
    return np.where(one < 0x80, _ENDS_WORD[one], long)


def _stops(data: np.ndarray) -> np.ndarray:
    """Where punctuation follows a letter of ASCII or Latin-1."""
    at = np.flatnonzero(_STOP[data])
    one, two = data[np.maximum(at - 1, 0)], data[np.maximum(at - 2, 0)]
    return at[_LETTER[one] | (two == 0xC3) & (one != 0x97) & (one != 0xB7)]


def stretches(data: np.ndarray, at: np.ndarray, stops: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of every stretch of the texts, and which stretch each text begins with. With `stops` punctuation after a letter begins one too."""
    begins = np.zeros(len(data) + 1, bool)
    if stops:
        begins[_stops(data)] = True
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[(spaces > 0) & (spaces < len(data) - 1)]
    begins[spaces[_after_word(data, spaces) & (data[np.minimum(spaces + 1, len(data) - 1)] > 32)]] = True
    ends = at[1:-1]
    begins[ends[ends > 0] - 1] &= data[ends[ends > 0] - 1] != 32  # a text's last space has nothing after it
    begins[at] = True
    first = np.flatnonzero(begins[:-1])
    return first, np.append(first[1:], len(data)) if len(first) else first, np.searchsorted(first, at)


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All indices of the ranges, one range after another."""
    to = np.cumsum(size)
    return np.arange(to[-1] if len(to) else 0) + np.repeat(first - to + size, size)


class Ragged:
    """Rows of different lengths that are appended and looked up many at a time."""

    def __init__(self, dtype):
        self.values, self.begin, self.count = np.empty(0, dtype), np.empty(0, np.int64), np.empty(0, np.int64)

    def append(self, values: np.ndarray, count: np.ndarray) -> None:
        self.begin = np.append(self.begin, len(self.values) + np.cumsum(count) - count)
        self.count = np.append(self.count, count)
        self.values = np.append(self.values, values.astype(self.values.dtype))

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of these rows one after another, and how many each has."""
        return self.values[ranges(self.begin[rows], self.count[rows])], self.count[rows]


class Numbered:
    """Row numbers of distinct hashes, in the order in which they first came."""

    def __init__(self):
        self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of sorted distinct keys, and the indices of those that are new; their rows follow the earlier ones."""
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        new = np.flatnonzero(new)
        rows = len(self.rows) + np.arange(len(new))
        self.keys, self.rows = np.insert(self.keys, at[new], keys[new]), np.insert(self.rows, at[new], rows)
        return self.rows[np.searchsorted(self.keys, keys)], new


class Remembered:
    """What a worker knows about stretches it has seen. Subclasses fill their tables in `learn`.

    `folds` says that the tokenizer ignores case and never joins letters with punctuation, so that fewer stretches differ.

    It starts anew once it holds `most` stretches or `most_bytes` of text, so its memory is bounded.
    """

    def __init__(self, most: int = 2_000_000, most_bytes: int = 60_000_000, folds: bool = False):
        self.most, self.most_bytes, self.folds = most, most_bytes, folds
        self.forget()

    def forget(self) -> None:
        self.numbered, self.held = Numbered(), 0

    def learn(self, texts: list[bytes]) -> None:
        raise NotImplementedError

    def rows(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of every stretch of the texts, and which stretch each text begins with."""
        if len(self.numbered.keys) > self.most or self.held > self.most_bytes:
            self.forget()
        if self.folds and b"<|" not in data.tobytes():  # the names of special tokens are lower case
            data = LOWER[data]
        first, last, texts = stretches(data, at, self.folds)
        keys, sample, same = np.unique(RangeHash(byte_values(data))(first, last), return_index=True, return_inverse=True)
        rows, new = self.numbered.find(keys)
        if len(new):
            raw, a, b = data.tobytes(), first[sample[new]], last[sample[new]]
            self.held += int((b - a).sum())
            self.learn([raw[i:j] for i, j in zip(a.tolist(), b.tolist())])
        return rows[same], texts


Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]  # texts to their ids one after another, and how many each has


class TokenIds(Remembered):
    """Token ids of whole texts. `load` makes the encoder; each process calls it once."""

    def __init__(self, load: Callable[[], Encoder], **bounds: int):
        self.load, self.encode, self.bounds = load, None, bounds
        super().__init__(**bounds)

    def __reduce__(self):
        return _token_ids, (self.load, self.bounds)

    def forget(self) -> None:
        super().forget()
        self.ids = Ragged(np.int32)

    def learn(self, texts: list[bytes]) -> None:
        if self.encode is None:
            self.encode = self.load()
        self.ids.append(*self.encode([t.decode() for t in texts]))

    def __call__(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin."""
        rows, texts = self.rows(data, at)
        ids, count = self.ids.take(rows)
        return ids, np.concatenate([[0], np.cumsum(count)])[texts]


def _token_ids(load, bounds) -> TokenIds:
    return TokenIds(load, **bounds)


def json_encoder(content: str, plain_specials: bool = False) -> Encoder:
    """The encoder of a tokenizer's JSON. With `plain_specials` the names of special tokens in texts are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = plain_specials

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, count = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for k in range(0, len(texts), 1000):
            part = texts[k : k + 1000]
            found = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.int32))
            count.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(count)

    return encode
