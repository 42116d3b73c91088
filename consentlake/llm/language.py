"""Label the language of each text with error-correcting output codes.

Every language has a codeword. One binary classifier per bit, over hashed byte trigrams, tells
the languages with a 1 there from those with a 0. A text gets the language whose codeword loses
least against all classifiers, each weighted by how well it parts the languages; if the next
codeword is nearly as close, the label is flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.text import LOWER, text_slices

BUCKETS = 1 << 14
UNKNOWN = "und"
FOREIGN_TRIGRAMS = 50  # shorter texts say too little to be called foreign

_LETTER = LOWER.copy()
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 32  # digits, marks and space look alike


def trigrams(data: np.ndarray) -> np.ndarray:
    """A bucket for every three bytes in a row."""
    x = _LETTER[data].astype(np.uint32)
    if len(x) < 3:
        return np.empty(0, np.int64)
    h = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1]) * np.uint32(0x85EBCA6B) + x[2:]
    return ((h * np.uint32(0xC2B2AE35)) >> np.uint32(18)).astype(np.int64)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """An n-row matrix of +1 and -1, its rows far apart: all splits for up to 7 languages, else the best of many draws."""
    if n <= 7:
        columns = [(1, *rest) for rest in itertools.product((1, -1), repeat=max(n - 1, 0)) if -1 in rest]
        return np.array(columns or [(1,) * max(n, 1)]).T[:n]
    rng, bits = np.random.default_rng(seed), 10 * int(np.ceil(np.log2(n)))
    draws = (rng.choice([1, -1], (n, bits)) for _ in range(200))
    return max(draws, key=lambda m: ((m @ m.T) - 2 * bits * np.eye(n)).max() * -1)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x buckets: log odds of a trigram
    middle: np.ndarray  # mean log odds that parts the two sides of a bit
    scale: np.ndarray
    trust: np.ndarray  # share of each bit in the loss
    rarity: np.ndarray  # minus the log share of each trigram in the language that has most of it

    def decode(self, mean_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language index of each row, and the chance of every language, from mean log odds per bit."""
        margin = (mean_odds - self.middle) * self.scale
        loss = np.logaddexp(0, -margin[:, None, :] * self.codes) @ self.trust
        chance = np.exp(4 * (loss.min(1, keepdims=True) - loss))
        return loss.argmin(1), chance / chance.sum(1, keepdims=True)


def fit_languages(docs: DataFrame, buckets: int = BUCKETS) -> LanguageModel:
    """Learn from all rows of `docs` with a `lang`; one count per language and bucket comes to the driver."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for rows, data, at in text_slices(batches):
            grams = trigrams(data)
            for lang, a, b in zip(rows.column("lang").to_pylist(), at[:-1], at[1:] - 2):
                if b > a:
                    if lang not in totals:
                        totals[lang] = np.zeros(buckets, np.int64)
                    totals[lang] += np.bincount(grams[a:b], minlength=buckets)
        for lang, n in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "n": [n]})

    counted = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(count, "lang string, n array<long>")
        .select("lang", F.posexplode("n").alias("bucket", "n")).groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("bucket", "n"))).alias("n"))
        .select("lang", "n.n").orderBy("lang").collect()
    )
    languages = [r.lang for r in counted]
    share = np.array([r.n for r in counted], float).reshape(len(languages), buckets) + 0.5
    share /= share.sum(1, keepdims=True)
    codes = codewords(len(languages))
    plus, minus = (np.maximum(sign * codes, 0).T @ share for sign in (1, -1))
    weights = np.log(np.maximum(plus, 1e-9)) - np.log(np.maximum(minus, 1e-9))
    mean = share @ weights.T  # what a text of each language has on average
    lowest = np.where(codes > 0, mean, np.inf).min(0, initial=np.inf)
    highest = np.where(codes < 0, mean, -np.inf).max(0, initial=-np.inf)
    known = np.isfinite(lowest) & np.isfinite(highest)
    lowest, highest = np.where(known, (lowest, highest), 0)
    gap = np.where(known, np.maximum(lowest - highest, 1e-3), 1)
    middle = (lowest + highest) / 2
    trust = gap / gap.sum() if len(gap) else gap
    return LanguageModel(languages, codes, weights.astype(np.float32), middle, 6 / gap, trust, -np.log(share.max(0, initial=1 / buckets / 2**20)).astype(np.float32))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def label_languages(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.6) -> DataFrame:
    """`doc_id`, `lang_pred`, `score` (0 to 1), `ambiguous` and `foreign` for every row of `docs`.

    `foreign` marks texts whose trigrams are rarer in every learned language than if all were equally common; a
    text that mixes learned languages isn't foreign.

    A null text, a text without a letter, or a model of no language gives `und` with score 0.
    A text under three bytes has no trigram and is judged as one between all languages. Other columns are neither
    read nor returned; repeated rows are labelled alike.
    """

    def label(batches):
        for rows, data, at in text_slices(batches):
            n = np.maximum(np.diff(at) - 2, 0)
            odds, rarity = np.tile(model.middle, (len(n), 1)), np.zeros(len(n))
            some = np.flatnonzero(n)
            if len(some):
                grams = trigrams(data)
                bounds = np.stack([at[some], at[some] + n[some]], 1).ravel()
                for bit, weights in enumerate(model.weights):
                    odds[some, bit] = np.add.reduceat(np.append(weights[grams], np.float32(0)), bounds)[::2] / n[some]
                rarity[some] = np.add.reduceat(np.append(model.rarity[grams], np.float32(0)), bounds)[::2] / n[some]
            best, chance = model.decode(odds)
            score = chance[np.arange(len(n)), best]
            letters = rows.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.where(letters, np.array(model.languages, object)[best], UNKNOWN), pa.string()),
                    pa.array(np.where(letters, score, 0.0)),
                    pa.array(letters & (score < ambiguous_below)),
                    pa.array(letters & (n >= FOREIGN_TRIGRAMS) & (rarity > np.log(len(model.rarity)))),
                ],
                ["doc_id", "lang_pred", "score", "ambiguous", "foreign"],
            )

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean, foreign boolean"
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"), F.lit(False).alias("foreign"))
    return docs.select("doc_id", "text", has_letter(F.col("text")).alias("letters")).mapInArrow(label, schema)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = tables.documents(spark, data_dir)
    model = fit_languages(docs.where(~tables.held_out(F.col("doc_id"))))
    return label_languages(docs, model).select("doc_id", tables.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
