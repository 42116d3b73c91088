"""Find every window of a fixed length that also starts in an earlier document.

Windows are grouped by content, not compared in pairs. In each window the leftmost gram with
the smallest hash is its anchor; equal windows have equal anchors, and neighbouring windows
mostly share one. So:

1. one aggregation finds the anchors that occur in more than one document;
2. only the stretches of text around those are cut out, copies are merged, and the distinct
   stretches of an anchor meet in one task, where a `matcher` finds which windows repeat and
   the first document of each;
3. the repeated ranges are gathered for each text.

An anchor with very many different surroundings (a common phrase within varying text) is
divided by what stands before or after it, so that no task gathers all of them. Nothing is
sampled or capped; memory depends on the longest text and on one group of stretches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.llm.tables import Workspace
from consentlake.llm.text import RangeHash, Words, byte_values, mix, text_slices, utf8

RANGES = "array<struct<from:int,to:int>>"


@dataclass(frozen=True)
class Windows:
    """Windows of `size` units (bytes or words), anchored by grams of `gram` units.

    `crowded`: an anchor at more places than one task should hold is divided by its surroundings.
    """

    size: int = 50
    gram: int = 16
    words: bool = False
    crowded: int = 500_000

    @property
    def reach(self) -> int:
        """The most windows that one anchor can have."""
        return self.size - self.gram + 1


class Units:
    """The texts as units: the byte range of each, the first of each text, and 64-bit values that tell units apart."""

    def __init__(self, data: np.ndarray, at: np.ndarray, words: bool):
        self._data = None if words else data
        if words:
            w = Words(data, at)
            self.values, self.at, self.first, self.last = w.hash, w.at, w.first, w.last
            self.codes = w.hash.astype(np.uint32)
        else:
            self.at, self.codes = at, _CODES[data]

    @cached_property
    def values(self) -> np.ndarray:
        return byte_values(self._data)

    @cached_property
    def first(self) -> np.ndarray:
        return np.arange(len(self._data))

    @cached_property
    def last(self) -> np.ndarray:
        return self.first + 1

    def grams(self, first: np.ndarray, size: int) -> np.ndarray:
        """64-bit hashes of the `size` units from the given ones on."""
        out = np.zeros(len(first), np.uint64)
        for k in range(size):
            value = self.values[first + k] if self._data is None else byte_values(self._data[first + k])
            out = out * np.uint64(0xD6E8FEB86659FD93) + value
        return mix(out)


_CODES = byte_values(np.arange(256)).astype(np.uint32)


def _ranks(codes: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit hash of the `size` codes from each position on, by doubling; it decides which gram is the anchor."""
    power, factor, out, width, done, shift = codes, 0xD665FD93, None, 1, 0, 1
    while True:
        if size & width:
            if out is None:
                out, done, shift = power, width, factor
            else:
                n = len(codes) - done - width + 1
                out = out[:n] + np.uint32(shift) * power[done : done + n]
                done, shift = done + width, shift * factor % 2**32
        if 2 * width > size:
            out = (out ^ (out >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            return out ^ (out >> np.uint32(13))
        power = power[:-width] + np.uint32(factor) * power[width:]
        factor, width = factor * factor % 2**32, 2 * width


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


@dataclass
class Stretches:
    """Runs of windows with one anchor: text index, first unit in the slice, windows, anchor and its hash."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray

    def pick(self, which: np.ndarray) -> Stretches:
        return Stretches(self.text[which], self.first[which], self.windows[which], self.anchor[which], self.hash[which])


def stretches(units: Units, spec: Windows) -> Stretches:
    n = units.at[-1] - spec.size + 1
    if n <= 0:
        return Stretches(*np.zeros((4, 0), np.int64), np.zeros(0, np.uint64))
    ranks = _ranks(units.codes, spec.gram)
    least = _sliding_min(ranks, spec.reach)
    # the anchor changes with the least rank, or when the window leaves it behind
    new = np.ones(n + 1, bool)
    np.not_equal(least[1:], least[:-1], out=new[1:-1])
    new[1:-1] |= ranks[: n - 1] == least[:-1]
    new[np.minimum(units.at, n)] = True
    new[np.clip(units.at[1:] - spec.size + 1, 0, n)] = True
    start = np.flatnonzero(new)
    windows = np.diff(start)
    start = start[:-1]
    text = np.searchsorted(units.at, start, "right") - 1
    within = np.flatnonzero(start + spec.size <= units.at[text + 1])
    text, start, windows = text[within], start[within], windows[within]
    anchor = start + np.argmax(ranks[start[:, None] + np.arange(spec.reach)] == least[start][:, None], 1)
    return Stretches(text, start, windows, anchor, units.grams(anchor, spec.gram))


def _arrow(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()], list(columns))


def _lists(offsets: np.ndarray, **columns) -> pa.Array:
    """A list of structs for each row; row i has the entries from offsets[i] to offsets[i + 1]."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns)))


def _anchors(spec: Windows, places: bool) -> Callable:
    def run(batches):
        for rows, data, at in text_slices(batches):
            units = Units(data, at, spec.words)
            found = stretches(units, spec)
            if len(found.text):
                row = pa.array(found.text)
                out = {"hash": found.hash.view(np.int64), "doc_id": rows.column("doc_id").take(row)}
                if places:
                    out |= {"text_key": rows.column("text_key").take(row), "first": (found.first - units.at[found.text]).astype(np.int32)}
                yield _arrow(**out)

    return run


KEY = ["hash", "lead", "stretch"]
PLACE = ["doc_id", "text_key", "first"]


def _merged(cut: Callable, places: bool, rows: int = 100_000) -> Callable:
    """Equal stretches of neighbouring rows become one before they are sent: its first and last document and, if asked for, every place."""

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in _and_end(cut(batches)):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(map(len, held)) >= rows):
                table = pa.Table.from_batches(held)
                merged = table.group_by(KEY).aggregate([("doc_id", "min"), ("doc_id", "max"), *((c, "list") for c in PLACE * places)])
                names = {"doc_id_min": "first_doc", "doc_id_max": "last_doc"} | {f"{c}_list": c for c in PLACE}
                merged = merged.rename_columns([names.get(c, c) for c in merged.column_names])
                yield from merged.select([*KEY, "first_doc", "last_doc", *PLACE * places]).to_batches()
                held = []

    return run


def _and_end(batches):
    yield from batches
    yield None


def _cut(spec: Windows, text: bool, crowd: bool, part: tuple[int, int] = (0, 1)) -> Callable:
    """The stretches listed in each row's `places`, of crowded anchors or of the others.

    Crowded anchors give two stretches, keyed by what is before or after.

    `part` (k, n): only those whose key leaves k when divided by n.
    """

    def run(batches):
        for rows, data, at in text_slices(batches):
            units = Units(data, at, spec.words)
            found = stretches(units, spec)
            places = rows.column("places")
            n = np.diff(np.asarray(places.offsets))
            flat = places.flatten()
            listed = np.repeat(np.arange(len(n)), n) << 32 | np.asarray(flat.field("first")).astype(np.int64)
            order = np.argsort(listed)
            have = found.text << 32 | (found.first - units.at[found.text])
            where = np.searchsorted(listed, have, sorter=order)
            hit = np.append(listed[order], -1)[np.minimum(where, len(listed))] == have
            crowded = np.asarray(flat.field("crowded").to_numpy(zero_copy_only=False), bool)[order[where[hit]]]
            found = found.pick(np.flatnonzero(hit)[crowded == crowd])
            if not len(found.text):
                continue
            hashed = RangeHash(units.values) if crowd or not text else None
            found = _divide(found, hashed, spec) if crowd else found
            if part[1] > 1:
                found = found.pick(np.flatnonzero(found.hash % np.uint64(part[1]) == part[0]))
            last = found.first + found.windows + spec.size - 1
            row = pa.array(found.text)
            out = {"hash": found.hash.view(np.int64)}
            out |= {"doc_id": rows.column("doc_id").take(row), "text_key": rows.column("text_key").take(row), "first": (found.first - units.at[found.text]).astype(np.int32)}
            if text:
                begin, end = units.first[found.first], units.last[last - 1]
                size = end - begin
                to = np.concatenate([[0], np.cumsum(size)])
                source = np.arange(to[-1]) + np.repeat(begin - to[:-1], size)
                stretch = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(to.astype(np.int32)), pa.py_buffer(data[source])])
                out |= {"lead": (found.anchor - found.first).astype(np.int32), "stretch": stretch}
            else:
                out |= {"content": hashed(found.first, last).view(np.int64)}
            yield _arrow(**out)

    return run


def _divide(many: Stretches, hashed: RangeHash, spec: Windows) -> Stretches:
    """Windows that begin early hold the units before the anchor, the others those after it."""
    side = spec.reach // 2
    early = np.clip(many.anchor - side - many.first + 1, 0, many.windows)  # windows that begin at most `side` before the anchor are late
    parts = []
    for first, n, before in ((many.first, early, True), (many.first + early, many.windows - early, False)):
        own = np.flatnonzero(n > 0)
        part = Stretches(many.text[own], first[own], n[own], many.anchor[own], many.hash[own])
        a = part.anchor - side if before else part.anchor + spec.gram
        b = part.anchor if before else part.anchor + spec.size - side + 1
        part.hash = mix(part.hash ^ hashed(a, b) ^ np.uint64(before))
        parts.append(part)
    return Stretches(*(np.concatenate([getattr(p, k) for p in parts]) for k in ("text", "first", "windows", "anchor", "hash")))


Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, dict[str, np.ndarray]]]


def _match(spec: Windows, matcher: Matcher, group: int, places: bool) -> Callable:
    """Run the matcher over whole anchors, about `group` stretches at a time; rows arrive sorted by anchor.

    With `places`, gives the repeated ranges at each place; without, those of each stretch, by its content.
    """

    def answer(table: pa.Table) -> pa.RecordBatch:
        units = Units(*utf8(table.column("stretch")), spec.words)
        content = RangeHash(units.values)(units.at[:-1], units.at[1:])
        key = table.column("hash").to_numpy().view(np.uint64)
        _, once, same = np.unique(mix(key) + content, return_index=True, return_inverse=True)
        order = np.argsort(same, kind="stable")
        bounds = np.searchsorted(same[order], np.arange(len(once)))
        docs = [least.reduceat(table.column(c).to_numpy()[order], bounds) for c, least in (("first_doc", np.minimum), ("last_doc", np.maximum))]
        distinct = table.select(KEY).take(pa.array(once))
        offsets, found = matcher(*utf8(distinct.column("stretch")), distinct.column("lead").to_numpy(), *docs)
        if not places:
            out = _arrow(hash=key[once].view(np.int64), content=content[once].view(np.int64), repeats=_lists(offsets, **found))
            return out.filter(pa.array(np.diff(offsets) > 0))
        doc, text_key, first = (table.column(c).combine_chunks() for c in PLACE)
        stretch = np.repeat(same, np.asarray(doc.value_lengths()))
        n = np.diff(offsets)[stretch]
        place = np.repeat(np.arange(len(stretch)), n)
        entry = np.arange(len(place)) - np.repeat(np.cumsum(n) - n - offsets[stretch], n)
        doc, text_key, first = (np.asarray(x.flatten())[place] for x in (doc, text_key, first))
        later = np.flatnonzero(found["doc"][entry] < doc)
        return _arrow(**{"doc_id": doc[later], "text_key": text_key[later], "from": (first + found["from"][entry])[later], "to": (first + found["to"][entry])[later]})

    def run(batches) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= group:
                table = pa.Table.from_batches(held)
                key = table.column("hash").to_numpy()
                whole = int(np.searchsorted(key, key[-1]))  # the last anchor may go on in the next batch
                if whole:
                    yield answer(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                rows = len(table) - whole
        if rows:
            yield answer(pa.Table.from_batches(held))

    return run


def mark_repeats(docs: DataFrame, spec: Windows, matcher: Matcher, group: int = 50_000, passes: int = 1) -> DataFrame:
    """`doc_id`, `text` and `repeats`: the unit ranges covered by a window that also starts in a document with a smaller id.

    Ranges may overlap; null means none. A null text has no windows. Rows without `doc_id` have no
    place in the order and get none. Rows that repeat one `doc_id` are one document. With more `passes` the
    stretches are cut out and compared in so many parts, which needs less disk and reads the texts again for each.
    """
    work = Workspace(docs.sparkSession, "repeats")
    keyed = docs.select("doc_id", "text", F.hash("text").alias("text_key"))
    numbered = keyed.where("doc_id IS NOT NULL AND text IS NOT NULL")

    shared = work.store(
        numbered.select("doc_id", "text").mapInArrow(_anchors(spec, False), "hash long, doc_id long")
        .groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
        .where("a < b").select("hash", (F.col("n") > spec.crowded).alias("crowded"))
    )
    places = work.store(
        numbered.mapInArrow(_anchors(spec, True), "hash long, doc_id long, text_key int, first int")
        .join(shared.hint("shuffle_hash"), "hash")
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "crowded")).alias("places"))
    )
    crowds = not shared.where("crowded").isEmpty()
    work.drop(shared)

    def compare(docs: DataFrame, crowd: bool, part: tuple[int, int], schema: str) -> DataFrame:
        lists = "" if crowd else ", doc_id array<long>, text_key array<int>, first array<int>"
        cut = docs.mapInArrow(_merged(_cut(spec, True, crowd, part), not crowd), f"hash long, lead int, stretch binary, first_doc long, last_doc long{lists}")
        return work.store(cut.repartition("hash").sortWithinPartitions("hash").mapInArrow(_match(spec, matcher, group, not crowd), schema))

    listed = numbered.join(places, ["doc_id", "text_key"])
    found = [compare(listed, False, (k, passes), "doc_id long, text_key int, from int, to int") for k in range(passes)]
    if crowds:
        # a crowded anchor's places are too many to meet in its task: the answers are joined to them, where hot ones are split
        listed = numbered.join(places.where("exists(places, p -> p.crowded)"), ["doc_id", "text_key"])
        answers = compare(listed, True, (0, 1), "hash long, content long, repeats array<struct<from:int,to:int,doc:long>>")
        found.append(
            listed.mapInArrow(_cut(spec, False, True), "hash long, doc_id long, text_key int, first int, content long")
            .join(answers, ["hash", "content"]).withColumn("r", F.explode("repeats")).where("r.doc < doc_id")
            .selectExpr("doc_id", "text_key", "first + r.from AS from", "first + r.to AS to")
        )
    ranges = work.store(reduce(DataFrame.unionAll, found).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("from", "to")).alias("repeats")))
    work.drop(places)
    return keyed.join(ranges, ["doc_id", "text_key"], "left").select("doc_id", "text", "repeats")


def covered(ranges: pa.Array, at: np.ndarray) -> np.ndarray:
    """For all units of the texts, whether one of the text's ranges covers it."""
    n = np.diff(np.asarray(ranges.offsets)) if not ranges.null_count else np.asarray(ranges.value_lengths().fill_null(0))
    flat, base = ranges.flatten(), np.repeat(at[:-1], n)
    change = np.zeros(at[-1] + 1, np.int64)
    np.add.at(change, base + np.asarray(flat.field("from")), 1)
    np.subtract.at(change, base + np.asarray(flat.field("to")), 1)
    return np.cumsum(change[:-1]) > 0
