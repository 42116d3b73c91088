"""Find toxic passages as maximum-scoring segments of word log-odds.

Words are weighed by how much oftener toxic texts use them, with a Dirichlet prior taken from
words that begin alike, so rare forms of a known stem count too. A linear scan over a text finds
every maximal segment of positive total. How surprising its best segments are, for a text of that
length, comes from the extreme-value law of such scores in clean texts; a logistic curve turns
this into the chance that the text is toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.text import LOWER, Words, text_slices

STEMS = (None, 6, 4)  # whole word, then its first bytes; each level is the prior of the one before
PRIOR = 8.0  # how many occurrences the prior is worth
DRIFT = 0.7  # taken off every word's log odds, so that segments end


def word_keys(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word, in lower case and without marks at its ends, a key per level; and each text's first word."""
    data = LOWER[data]
    plain = np.where((data >= 48) & (data < 58) | (data >= 97) & (data < 123) | (data >= 128), data, np.uint8(32))
    words = Words(plain, at)
    cuts = [words.last if n is None else np.minimum(words.first + n, words.last) for n in STEMS]
    return np.stack([words.ranges(words.first, cut) ^ np.uint64(level) for level, cut in enumerate(cuts)]).view(np.int64), words.at


@dataclass
class ToxicityModel:
    keys: list[np.ndarray]  # by level, sorted
    odds: list[np.ndarray]
    decay: float = 1.0  # of the extreme-value law: chance of a segment over s is 1 - exp(-size * n * exp(-decay * s))
    size: float = 0.1
    slope: float = 1.0
    shift: float = 0.0

    def weigh(self, keys: np.ndarray) -> np.ndarray:
        """Each word's log odds at the most exact level that is known, less the drift."""
        out, open_ = np.zeros(keys.shape[1]), np.arange(keys.shape[1])
        for level, (known, odds) in enumerate(zip(self.keys, self.odds)):
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[level, open_]), len(known) - 1)
                hit = known[at] == keys[level, open_]
                out[open_[hit]] = odds[at[hit]]
                open_ = open_[~hit]
        return out - DRIFT

    def surprise(self, score: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the log of the chance that a clean text of so many words has such a segment."""
        return np.maximum(self.decay * score - np.log(self.size * np.maximum(words, 1)), 0)

    def chance(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * evidence + self.shift)))


def segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, last, score), in linear time; `last` is exclusive.

    Only words of positive weight can begin or end one, so the scan steps from one to the next.
    """
    total = np.concatenate([[0.0], np.cumsum(weights)])
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, and the next to try
    for k in np.flatnonzero(weights > 0).tolist():
        first, left, right = k, float(total[k]), float(total[k + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:  # the nearest segment that begins lower; links skip those that can't
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            first, left = found[j][0], found[j][2]
            del found[j:]
        found.append((first, k + 1, left, right, j))
    return [(a, b, right - left) for a, b, left, right, _ in found]


def _evidence(model: ToxicityModel, data: np.ndarray, at: np.ndarray, significant: float):
    """By text: words, best score, summed surprise of its significant segments, and these as (first word, last word, score)."""
    keys, first = word_keys(data, at)
    weights = model.weigh(keys)
    for a, b in zip(first[:-1], first[1:]):
        found = segments(weights[a:b])
        scores = np.array([s for *_, s in found])
        surprise = model.surprise(scores, np.full(len(found), b - a))
        yield b - a, scores.max(initial=0.0), surprise[surprise >= significant].sum(), [x for x, y in zip(found, surprise) if y >= significant]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 50_000, max_words: int = 200_000) -> ToxicityModel:
    """Learn from `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`).

    At most `max_labels` labelled documents, chosen by a hash of their id, and per level the `max_words`
    most telling words are used; both bound what is broadcast.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    train = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches):
        for rows, data, at in text_slices(batches):
            keys, first = word_keys(data, at)
            toxic = np.repeat(rows.column("toxic").to_numpy(), np.diff(first))
            for level, key in enumerate(keys):
                once, same = np.unique(key, return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "level": np.full(len(once), level, np.int32), "key": once, "parent": keys[min(level + 1, len(STEMS) - 1)][np.unique(key, return_index=True)[1]],
                    "toxic": np.bincount(same, toxic, len(once)).astype(np.int64), "n": np.bincount(same, minlength=len(once)),
                })

    counts = train.mapInArrow(count, "level int, key long, parent long, toxic long, n long").groupBy("level", "key").agg(F.first("parent").alias("parent"), F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    counts = tables.Workspace(docs.sparkSession, "toxicity").store(counts)
    base = counts.where("level = 0").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).first()
    if not base.n or not 0 < base.toxic < base.n:
        return ToxicityModel([np.zeros(0, np.int64)] * len(STEMS), [np.zeros(0)] * len(STEMS), shift=-3.0)
    usual = base.toxic / base.n
    rate = counts.where(F.col("level") == len(STEMS) - 1).withColumn("rate", (F.col("toxic") + PRIOR * usual) / (F.col("n") + PRIOR))
    levels = [rate]
    for level in reversed(range(len(STEMS) - 1)):
        above = levels[0].select(F.col("key").alias("parent"), F.col("rate").alias("prior"))
        levels.insert(0, counts.where(F.col("level") == level).join(above, "parent").withColumn("rate", (F.col("toxic") + PRIOR * F.col("prior")) / (F.col("n") + PRIOR)))
    odds = F.log(F.col("rate") / (1 - F.col("rate"))) - float(np.log(usual / (1 - usual)))
    keys, weights = [], []
    for rates in levels:
        # rarer words follow their stem; a word is known once it was seen as often as the prior counts
        top = rates.where(F.col("n") >= PRIOR).select("key", odds.alias("odds")).orderBy(F.abs("odds").desc(), "key").limit(max_words).toPandas().sort_values("key")
        keys.append(top["key"].to_numpy(np.int64))
        weights.append(top["odds"].to_numpy(float))
    model = ToxicityModel(keys, weights)
    _calibrate(model, train)
    return model


def _calibrate(model: ToxicityModel, train: DataFrame) -> None:
    """Fit the extreme-value law to the best scores of clean texts, then the logistic curve to the evidence."""

    def best(batches):
        for rows, data, at in text_slices(batches):
            n, top, *_ = zip(*_evidence(model, data, at, 0.0))
            yield pa.RecordBatch.from_pydict({"toxic": rows.column("toxic").to_numpy(), "n": np.array(n, float), "top": np.array(top, float)})

    clean = train.mapInArrow(best, "toxic int, n double, top double").where("toxic = 0 AND n > 0")
    # the law's excess over a level is exponential: its mean gives the decay, the share of words over it the size
    level = max(clean.approxQuantile("top", [0.5], 0.01) or [0.0])
    tail = clean.agg(F.sum("n").alias("words"), F.sum((F.col("top") > level).cast("long")).alias("over"), F.avg(F.when(F.col("top") > level, F.col("top") - level)).alias("excess")).first()
    if tail.over:
        model.decay = 1 / max(tail.excess, 0.05)
        model.size = tail.over / tail.words * float(np.exp(min(model.decay * level, 50)))

    def evidence(batches):
        for rows, data, at in text_slices(batches):
            total = [x[2] for x in _evidence(model, data, at, SIGNIFICANT)]
            yield pa.RecordBatch.from_pydict({"toxic": rows.column("toxic").to_numpy(), "x": np.minimum(np.round(total, 1), 100.0)})

    seen = train.mapInArrow(evidence, "toxic int, x double").groupBy("x").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()
    x, toxic, n = (seen[c].to_numpy(float) for c in ("x", "toxic", "n"))
    theta, design = np.zeros(2), np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):  # Newton's method, with a slight pull to zero
        p = 1 / (1 + np.exp(-design @ theta))
        slope = design.T @ (toxic - n * p) - 0.01 * theta
        theta = theta + np.clip(np.linalg.solve((design.T * (n * p * (1 - p))) @ design + 0.01 * np.eye(2), slope), -2, 2)
    model.slope, model.shift = theta.tolist()


SIGNIFICANT = 2.0  # surprise from which a segment counts as a toxic passage


def score_toxicity(docs: DataFrame, model: ToxicityModel, significant: float = SIGNIFICANT) -> DataFrame:
    """`doc_id`, `score` (0 to 1) and `passages` (word range and score of each toxic passage) for every row.

    A null or empty text has no passage and the score of a text without evidence. Other columns are neither
    read nor returned; repeated rows score alike.
    """

    def score(batches):
        for rows, data, at in text_slices(batches):
            _, _, evidence, found = zip(*_evidence(model, data, at, significant))
            spans = [[{"first_word": a, "last_word": b, "score": s} for a, b, s in x] for x in found]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(model.chance(np.array(evidence, float))), pa.array(spans, pa.list_(pa.struct({"first_word": pa.int32(), "last_word": pa.int32(), "score": pa.float64()})))],
                ["doc_id", "score", "passages"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, passages array<struct<first_word:int,last_word:int,score:double>>")


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = tables.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~tables.held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", tables.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
