"""Exact similarity join of documents by the Jaccard distance of their word shingles.

Documents with equal shingle sets are one point. Minimum hashes first tell which points have any
other near them; most have none and drop out. Points that are near each other, directly or over
others, form a region. Everything after that is exact. A region too large for one task is divided
around pivots: each document goes to the cell of its nearest pivot (a Voronoi region) and, where
the triangle inequality lets it have a partner across the border, to that cell too. Cells are
divided again until each fits a task, which joins it by the same inequality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.components import components
from consentlake.llm.text import Words, mix, shingles, text_slices

HASHES = 64
BANDS = [(j % 64, (j * 7 + 3) % 64, (j * 19 + 29) % 64) for j in range(48)]  # each pair of near documents agrees on many of these
NEAR = 0.4  # share of equal minimum hashes from which two points are of one region; far below any similarity joined
REGION = 4_000_000  # shingles that one task joins at once
PIVOTS = 8  # cells that a region is divided into at a time
_ODD = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _sign(batches):
    """Size, digest and minimum hashes of each text's shingle set; `text_key` tells texts with one `doc_id` apart."""
    for rows, data, at in text_slices(batches):
        found, to = shingles(Words(data, at, lower=True))
        n, digest = np.zeros(len(rows), np.int32), np.zeros((len(rows), 2), np.uint64)
        marks = np.zeros((len(rows), HASHES), np.uint16)
        some = np.flatnonzero(np.diff(to))
        if len(some):
            for k, odd in enumerate(_ODD):
                marks[some, k] = mix(np.minimum.reduceat(found * odd, to[some])).astype(np.uint16)
            for i in some.tolist():
                own = np.unique(found[to[i] : to[i + 1]])
                n[i], digest[i] = len(own), (own.sum(), mix(own ^ np.uint64(0xA5A5A5A5)).sum())
        digest = digest.view(np.int64)
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_key"), pa.array(n), pa.array(digest[:, 0]), pa.array(digest[:, 1]), pa.array([m.tobytes() for m in marks], pa.binary())], ["doc_id", "text_key", "n", "set_a", "set_b", "marks"])


def _bands(batches):
    for batch in batches:
        marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint16).reshape(-1, HASHES).astype(np.uint64)
        bands = np.stack([mix(marks[:, a] | marks[:, b] << np.uint64(16) | marks[:, c] << np.uint64(32) | np.uint64(k << 48)) for k, (a, b, c) in enumerate(BANDS)], 1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(batch)), len(BANDS)))), pa.array(bands.ravel().view(np.int64))], ["doc_id", "band"])


def _whole_groups(batches, key: str, least: int):
    """Batches joined so that rows of one key, which arrive together, are never divided."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= least:
            table = pa.Table.from_batches(held)
            keys = table.column(key).to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield table.slice(0, whole)
            held, rows = table.slice(whole).to_batches(), len(table) - whole
    if rows:
        yield pa.Table.from_batches(held)


def _near_in_bands(batches):
    """Links between points of one band that are near, directly or over others of the band."""
    for table in _whole_groups(batches, "band", 20_000):
        band, doc = table.column("band").to_numpy(), table.column("doc_id").to_numpy()
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint16).reshape(-1, HASHES)
        first = np.flatnonzero(np.diff(band, prepend=band[0] - 1))
        lead = np.repeat(first, np.diff(np.append(first, len(band))))
        near = (marks == marks[lead]).mean(1) >= NEAR
        a, b = [doc[near]], [doc[lead][near]]
        for k in np.unique(lead[~near]).tolist():  # more than one region in the band
            last = int(np.searchsorted(lead, k, "right"))
            far, done = np.flatnonzero(~near[k:last]) + k, np.flatnonzero(near[k:last]) + k
            while len(far):
                if not len(done):
                    done, far = far[:1], far[1:]
                pivot, done = done[0], done[1:]
                hit = (marks[far] == marks[pivot]).mean(1) >= NEAR
                a.append(doc[far[hit]])
                b.append(np.full(hit.sum(), doc[pivot]))
                done, far = np.append(done, far[hit]), far[~hit]
        a, b = np.concatenate(a), np.concatenate(b)
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], 1)[a != b], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


class Points:
    """Shingle sets one after another, to measure many against one."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        self.all, self.at = np.concatenate(sets), np.concatenate([[0], np.cumsum(self.size)])

    def similar(self, pivot: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Size of the intersection and of the union with `pivot`, for the points `which`."""
        n = self.size[which]
        to = np.cumsum(n)
        items = self.all[np.arange(to[-1]) + np.repeat(self.at[which] - to + n, n)]
        hit = pivot[np.minimum(np.searchsorted(pivot, items), len(pivot) - 1)] == items
        both = np.add.reduceat(hit.astype(np.int64), to - n)
        return both, n + len(pivot) - both

    def shared(self) -> np.ndarray:
        """How many shingles of each point are in any other."""
        _, same, n = np.unique(self.all, return_inverse=True, return_counts=True)
        return np.add.reduceat((n[same] > 1).astype(np.int64), self.at[:-1])


def join_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first in its component, where sets link at `percent` similarity; exact."""
    points, root = Points(sets), np.arange(len(sets))
    reach = 1 - percent / 100
    open_ = np.flatnonzero(points.shared() * 100 >= percent * points.size)  # may have a link, and in no component so far
    from_pivot = None
    while len(open_):
        first, open_ = open_[0], open_[1:]
        todo = [first]
        while todo and len(open_):
            pivot = todo.pop()
            near = np.flatnonzero(np.minimum(points.size[open_], len(sets[pivot])) * 100 >= percent * np.maximum(points.size[open_], len(sets[pivot])))
            if from_pivot is not None:  # the triangle inequality, by the distances to the first pivot
                near = near[np.abs(from_pivot[open_[near]] - from_pivot[pivot]) <= reach + 1e-9]
            if not len(near):
                continue
            both, union = points.similar(sets[pivot], open_[near])
            if from_pivot is None:
                b, u = points.similar(sets[pivot], np.arange(len(sets)))
                from_pivot = 1 - b / u
            linked = near[100 * both >= percent * union]
            root[open_[linked]] = first
            todo.extend(open_[linked].tolist())
            open_ = np.delete(open_, linked)
    return root


def _sets(table: pa.Table) -> list[np.ndarray]:
    out = []
    for _, data, at in text_slices(table.to_batches()):
        found, to = shingles(Words(data, at, lower=True))
        out += [np.unique(found[a:b]) for a, b in zip(to[:-1], to[1:])]
    return out


def _join(percent: int):
    def run(batches):
        for table in _whole_groups(batches, "region", 2_000):
            region, doc, sets = table.column("region").to_numpy(), table.column("doc_id").to_numpy(), _sets(table)
            bounds = np.flatnonzero(np.diff(region, prepend=region[0] - 1, append=region[-1] + 1))
            root = np.concatenate([a + join_region(sets[a:b], percent) for a, b in zip(bounds[:-1], bounds[1:])])
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(doc[root])], ["a", "b"])

    return run


def _measure(percent: int):
    """Each document's distances from the pivots of its region, which arrive before it, and those pivots that it links to."""

    def run(batches):
        now, pivots = None, []
        for batch in batches:
            sets, doc = _sets(pa.Table.from_batches([batch])), batch.column("doc_id").to_numpy()
            region, part = batch.column("region").to_numpy(), batch.column("part").to_numpy()
            is_pivot = batch.column("is_pivot").to_numpy(zero_copy_only=False)
            change = np.flatnonzero((region[1:] != region[:-1]) | (part[1:] != part[:-1])) + 1
            rows, away, links = [], [], []
            for a, b in zip([0, *change.tolist()], [*change.tolist(), len(batch)]):
                if (region[a], part[a]) != now:
                    now, pivots = (region[a], part[a]), []
                own = np.arange(a, b)
                pivots += [(doc[i], sets[i]) for i in own[is_pivot[a:b]]]
                own = own[~is_pivot[a:b]]
                if len(own):
                    points = Points([sets[i] for i in own])
                    both, union = np.array([points.similar(pivot, np.arange(len(own))) for _, pivot in pivots]).transpose(1, 2, 0)
                    ids = np.array([i for i, _ in pivots])
                    rows += own.tolist()
                    away += (1 - both / union).tolist()
                    links += [ids[near].tolist() for near in 100 * both >= percent * union]
            if rows:
                own = batch.select(["region", "doc_id", "text_key", "n"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(away, pa.list_(pa.float64())), pa.array(links, pa.list_(pa.int64()))], [*own.schema.names, "away", "links"])

    return run


def _cells(reach: float) -> Column:
    """The cell of the nearest pivot, and each one before it that may hold a partner: no pivot there is over twice the reach farther."""
    home = (F.array_position("away", F.array_min("away")) - 1).cast("int")
    return F.filter(F.sequence(F.lit(0), home), lambda k: (k == home) | (F.get("away", k) <= F.array_min("away") + 2 * reach))


def _divide(members: DataFrame, percent: int, limit: int, work: tables.Workspace) -> tuple[DataFrame, DataFrame | None]:
    """Divide regions of more than `limit` shingles until each fits a task; the new members, and the links found on the way.

    Where pivots can't part a region (its documents are about equally far from each other), it is cut into
    blocks, and every two blocks meet in a region of their own. That takes many tasks, but no large one.
    """
    reach, key, links = 1 - percent / 100 + 1e-9, ["region", "doc_id", "text_key"], None
    turn = F.xxhash64("doc_id", "text_key")
    # any pivots do: the first by hash of each eighth, which is found without gathering a region
    pivots = F.array_compact(F.array(*(F.min(F.when(F.pmod(turn, F.lit(PIVOTS)) == k, F.struct(turn.alias("turn"), "doc_id", "text_key"))) for k in range(PIVOTS))))
    members = members.withColumn("whole", F.lit(False))
    while True:
        large = work.store(
            members.where("NOT whole").groupBy("region").agg(F.sum("n").alias("total"), F.count("*").alias("docs"), pivots.alias("pivots"))
            .where((F.col("total") > limit) & (F.col("docs") > 2)).withColumn("parts", F.ceil(F.col("total") / limit).cast("int"))
        )
        if large.isEmpty():
            return members, links
        rows = members.where("NOT whole").join(large.select("region", "parts"), "region")
        chosen = large.select("region", F.explode("pivots").alias("p")).select("region", "p.doc_id", "p.text_key")
        everywhere = rows.join(chosen, key).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("is_pivot", F.lit(True))
        measured = work.store(
            rows.withColumn("part", F.pmod(turn, F.col("parts")).cast("int")).withColumn("is_pivot", F.lit(False)).unionByName(everywhere)
            .repartition("region", "part").sortWithinPartitions("region", "part", F.desc("is_pivot"), "doc_id", "text_key")
            .select(*key, "n", "text", "part", "is_pivot")
            .mapInArrow(_measure(percent), "region long, doc_id long, text_key long, n int, away array<double>, links array<long>")
        )
        found = measured.select(F.col("doc_id").alias("a"), F.explode("links").alias("b")).where("a != b")
        links = found if links is None else links.unionAll(found)

        # a document goes on unless it is a pivot, or all that may be near it link to one pivot, as it does
        beyond = F.array(*(F.min(F.when(F.get("away", F.lit(k)) > reach, F.get("away", F.lit(k)))) for k in range(PIVOTS)))
        enclosed = F.exists(F.arrays_zip("away", "beyond"), lambda p: F.coalesce((p["away"] <= reach) & (p["beyond"].isNull() | (p["away"] + reach < p["beyond"])), F.lit(False)))
        onward = work.store(
            measured.join(measured.groupBy("region").agg(beyond.alias("beyond")), "region")
            .where((F.array_min("away") > 0) & ~enclosed).select(*key, "n", _cells(reach).alias("cells"))
        )
        size = onward.select("region", "n", F.explode("cells").alias("cell")).groupBy("region", "cell").agg(F.sum("n").alias("n"))
        size = size.groupBy("region").agg(F.max("n").alias("largest"), F.sum("n").alias("all"))
        plan = onward.groupBy("region").agg(F.sum("n").alias("left")).join(size, "region").join(large.select("region", "total"), "region").select(
            "region", ((F.col("largest") * 2 <= F.col("total")) & (F.col("all") <= F.col("total"))).alias("parted"), F.ceil(F.col("left") * 2 / limit).cast("int").alias("blocks")
        )
        block = F.pmod(turn, F.col("blocks")).cast("int")
        others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != block) | (F.col("blocks") == 1))
        meetings = F.transform(others, lambda k: F.least(k, block).cast("long") * F.col("blocks") + F.greatest(k, block))
        placed = onward.join(plan, "region").select(*key, (~F.col("parted")).alias("cut"), F.explode(F.when(F.col("parted"), F.col("cells").cast("array<long>")).otherwise(meetings)).alias("cell"))
        again = members.where("NOT whole").join(placed, key).withColumn("region", F.xxhash64("region", "cell")).withColumn("whole", F.col("cut")).drop("cut", "cell")
        members = work.store(members.join(large.select("region", F.lit(True).alias("divided")), "region", "left").where(F.col("whole") | F.col("divided").isNull()).drop("divided").unionByName(again))


def near_copy_groups(docs: DataFrame, percent: int = 75, region: int = REGION) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` (smallest id reachable over links) for every row of `docs`.

    Shingles are five words, ASCII letters in lower case; a text of fewer words is one shingle, and one without words
    (null too) is linked with nothing. Two documents link at `percent` Jaccard similarity or more. Rows without `doc_id`
    get no component; rows that repeat one `doc_id` with different texts link through it. Other columns are left out.
    """
    work = tables.Workspace(docs.sparkSession, "near-copies")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = work.store(keyed.mapInArrow(_sign, "doc_id long, text_key long, n int, set_a long, set_b long, marks binary"))
    one = work.store(
        signed.where("doc_id IS NOT NULL AND n > 0").groupBy("set_a", "set_b", "n", "marks").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
        .select("set_a", "set_b", "n", "marks", "first.*")
    )
    bands = one.select("doc_id", "marks").mapInArrow(_bands, "doc_id long, band long")
    shared = work.store(bands.groupBy("band").agg(F.count("*").alias("docs")).where("docs > 1").select("band"))
    near = (
        bands.join(shared, "band").join(one.select("doc_id", "marks"), "doc_id")
        .repartition("band").sortWithinPartitions("band", "doc_id").select("band", "doc_id", "marks")
        .mapInArrow(_near_in_bands, "a long, b long")
    )
    regions = components(near, work).select(F.col("a").alias("doc_id"), F.col("b").alias("region"))
    points = regions.join(one.select("doc_id", "text_key", "n"), "doc_id")
    members = work.store(keyed.join(points.hint("shuffle_hash"), ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]))
    members, links = _divide(members, percent, region, work)
    exact = members.repartition("region").sortWithinPartitions("region", "doc_id").select("region", "doc_id", "text").mapInArrow(_join(percent), "a long, b long")
    exact = components(exact if links is None else exact.unionAll(links), work)
    return (
        signed.join(one.select("set_a", "set_b", "n", F.col("doc_id").alias("point")), ["set_a", "set_b", "n"], "left")
        .join(exact.select(F.col("a").alias("point"), "b"), "point", "left")
        .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("b", "point", "doc_id").alias("component_id"))
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copy_groups(tables.documents(spark, data_dir))
