"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from consentlake.llm import spelling


def _one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[k:] == b[k + 1 :] if len(a) < len(b) else a[k + 1 :] == b[k + 1 :]


def _expected(words):
    near = {w: [v for v in words if _one_edit_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[w]:
            form[w] = best
    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("letters", ["ab", "abcdé"])
def test_variants_match_all_pairs(spark, letters):
    rng = random.Random(3)
    words = {"".join(rng.choices(letters, k=rng.choice([5, 6, 7, 9]))): rng.randint(3, 40) for _ in range(150)}
    long = "".join(rng.choices(letters, k=70))
    words |= {long: 50, long[:33] + long[34:]: 5, long + "a": 20, long[:16] + "ø" + long[17:]: 3, "x" * 3000: 9, "x" * 2999: 4}
    rows = [(w, "other") for w, n in words.items() for _ in range(n)] + [(None, ""), ("", ""), ("abcd", ""), ("abcd", ""), ("abcd", ""), ("rarely", "")]
    runs = spark.createDataFrame(rows, "run string, word string").repartition(3)
    assert Counter(map(tuple, spelling.group_spellings(runs).collect())) == Counter(_expected(words))


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été ÀB1don't ıß-", "x"), (2, None, "x"), (None, "", "x"), (None, "Q", "x")], "doc_id long, text string, run string")
    assert Counter(map(tuple, spelling.letter_runs(docs).collect())) == Counter([(1, "Été"), (1, "Àb"), (1, "don"), (1, "t"), (1, "ß"), (None, "q")])


def test_no_words(spark):
    runs = spelling.letter_runs(spark.createDataFrame([], "doc_id long, text string"))
    assert spelling.group_spellings(runs).isEmpty() and spelling.group_spellings(runs.unionAll(runs.sparkSession.range(1).select("id", F.lit("single")))).isEmpty()
