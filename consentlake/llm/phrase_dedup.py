"""Remove repeated passages of words, located by phrase automata.

Stretches of text around anchors that several documents have (see `repeats`) are first tested
for passages that really recur. Those become the phrases of an Aho-Corasick automaton, one for
each group of anchors, and all stretches of these anchors are streamed through it.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables
from consentlake.llm.removal import without_repeats
from consentlake.llm.repeats import Windows, mark_repeats
from consentlake.llm.text import RangeHash, Words


def _recurring(words: Words, first_doc: np.ndarray, last_doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases begin and the first document of each.

    Of neighbouring windows with one first document only the outer two are phrases: an anchor's
    windows overlap, so these cover the words of all between them.
    """
    n = np.maximum(np.diff(words.at) - size + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n - words.at[:-1], n)
    _, same = np.unique(RangeHash(words.hash)(start, start + size), return_inverse=True)
    first = np.full(len(text), np.iinfo(np.int64).max)
    last = np.full(len(text), np.iinfo(np.int64).min)
    np.minimum.at(first, same, first_doc[text])
    np.maximum.at(last, same, last_doc[text])
    first, last = first[same], last[same]
    edge = np.ones(len(text) + 1, bool)
    edge[1:-1] = (first[1:] != first[:-1]) | (text[1:] != text[:-1]) | ((first < last)[1:] != (first < last)[:-1])
    phrase = np.flatnonzero((first < last) & (edge[:-1] | edge[1:]))
    return start[phrase], first[phrase]


def matcher(spec: Windows):
    """Compile the recurring passages of some anchors and find them in all stretches of these anchors."""

    def run(data, at, lead, first_doc, last_doc):
        words = Words(data, at)
        ids = np.unique(words.hash, return_inverse=True)[1].tolist()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for start, doc in zip(*(x.tolist() for x in _recurring(words, first_doc, last_doc, spec.size))):
            automaton.add_word(tuple(ids[start : start + spec.size]), doc)
        offsets, end, doc = [0], [], []
        if len(automaton):
            automaton.make_automaton()
        for a, b in zip(words.at[:-1].tolist(), words.at[1:].tolist()):
            if len(automaton):
                for k, first in automaton.iter(tuple(ids[a:b])):
                    end.append(k + 1)
                    doc.append(first)
            offsets.append(len(end))
        end = np.array(end, np.int32)
        return np.array(offsets), {"from": end - np.int32(spec.size), "to": end, "doc": np.array(doc, np.int64)}

    return run


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Take out every word covered by `size` consecutive words that also start in a document with a smaller id.

    Words are runs of characters other than ASCII white space, compared unchanged; windows are judged
    on the input. Gives `doc_id`, `n_units` (words), `n_removed`, `n_spans` and `kept` (the other words
    joined by one space, as UTF-8 bytes). A null text has no words; rows without `doc_id` stay whole;
    rows that repeat one `doc_id` are one document; other columns are left out.
    """
    spec = Windows(size, gram=max(1, size * 4 // 25), words=True)
    return without_repeats(mark_repeats(docs, spec, matcher(spec), group=10_000), words=True)


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of 50 words removed from all documents: counts and a digest of what is kept."""
    kept = remove_repeated_passages(tables.documents(spark, data_dir))
    return kept.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
