"""Group words with their spelling variants: words that differ by one inserted, deleted or replaced letter.

Words are cut into blocks of up to 16 letters, two at least. Two words one edit apart are equal
before and after the block that holds the edit, so all words with the same letters around a block
form one trie of what stands in it. A frontier of (word, position, node, edits) states walks down
these tries, one join with the edge table for each level. A state that reaches a node with a single
word below it is settled there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.llm.tables import Workspace

BLOCK = 16
RUNS = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame) -> DataFrame:
    """`doc_id`, `run`: every maximal run of Latin letters, A-Z in lower case. A null text has none; other columns are left out."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", _UPPER, _UPPER.lower()), F.lit(RUNS), F.lit(0))).alias("run"))


def count_words(runs: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """`word`, `n`: the distinct values of `run` with at least `shortest` code points and `rarest` rows."""
    return runs.where(F.length("run") >= shortest).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


def _blocks(word: Column, length: Column, inserts: bool, added: int = 0) -> Column:
    """The blocks of words of `length` letters, cut out of `word`, where one has `added` letters more. The letters around a block name its trie."""
    count = F.greatest(F.lit(2), F.ceil(length / BLOCK)).cast("int")

    def block(k: Column) -> Column:
        first, last = F.floor(k * length / count).cast("int"), F.floor((k + 1) * length / count).cast("int") + added
        trie = F.xxhash64(F.lit(inserts), length, k, F.substring(word, F.lit(1), first), F.substring(word, last + 1, F.length(word)))
        return F.struct(trie.alias("trie"), first.alias("position"), F.substring(word, first + 1, last - first).alias("letters"), F.lit(inserts).alias("inserts"))

    return F.transform(F.sequence(F.lit(0), count - 1), block)


def _tries(words: DataFrame) -> DataFrame:
    """The edges of all tries: `level`, `node`, `letter`, `child`, and `only`, the word below `child` if there is just one.

    Each word stands in the tries of words of its own length, for replaced letters, and in those of
    words one letter shorter, for inserted ones.
    """
    length = F.length("word")
    blocks = F.concat(_blocks(F.col("word"), length, False), _blocks(F.col("word"), length - 1, True, added=1))
    node = lambda letters: F.xxhash64("b.trie", F.substring("b.letters", F.lit(1), letters))
    steps = words.select(F.struct("word", "n").alias("w"), F.explode(blocks).alias("b")).select("w", "b", F.explode(F.sequence(F.lit(1), F.length("b.letters"))).alias("level"))
    return (
        steps.select("w", "level", node(F.col("level") - 1).alias("node"), F.substring("b.letters", F.col("level"), F.lit(1)).alias("letter"), node(F.col("level")).alias("child"))
        .groupBy("level", "node", "letter", "child").agg(F.min("w").alias("least"), F.max("w").alias("most"))
        .select("level", "node", "letter", "child", F.when(F.col("least") == F.col("most"), F.col("least")).alias("only"))
    )


def near_words(words: DataFrame, work: Workspace) -> DataFrame:
    """`a`, `b`: structs of `word` and `n` for all pairs of words one edit apart, each pair once. `words` has distinct `word`s and `n`."""
    edges = work.store(_tries(words))
    blocks = F.concat(*(_blocks(F.col("word"), F.length("word"), inserts) for inserts in (False, True)))
    states = words.select(F.struct("word", "n").alias("w"), F.explode(blocks).alias("b")).select(
        "w", "b.position", "b.inserts", F.xxhash64("b.trie", F.lit("")).alias("node"), F.lit(0).alias("edits")
    )
    walked, level = [], 0
    while True:
        level += 1
        here = F.substring("w.word", F.col("position") + 1, F.lit(1))
        same = F.col("letter") == here
        # a replaced letter is found from the word with the smaller one, an inserted letter behind all equal ones
        edit = (F.col("edits") == 0) & F.when(F.col("inserts"), ~same).otherwise(F.col("letter") > here)
        moved = states.join(edges.where(F.col("level") == level), "node").where(same | edit).select(
            "w",
            (F.col("position") + F.when(same | ~F.col("inserts"), 1).otherwise(0)).alias("position"),
            "inserts",
            F.col("child").alias("node"),
            (F.col("edits") + F.when(same, 0).otherwise(1)).alias("edits"),
            "only",
        )
        # after its edit a word must end like the only one left
        ends_alike = F.endswith(F.col("only.word"), F.substring("w.word", F.col("position") + 1, F.length("w.word")))
        settled = (F.col("only.word") != F.col("w.word")) & ((F.col("edits") == 0) | ends_alike)
        after = work.store(moved.where(F.col("only").isNull() | settled))
        walked.append(after.where("only IS NOT NULL").select(F.col("w").alias("a"), F.col("only").alias("b")))
        states = after.where("only IS NULL").drop("only")
        if states.isEmpty():
            break
    pairs = reduce(DataFrame.unionAll, walked).where(F.levenshtein("a.word", "b.word", 1) == 1)
    return pairs.distinct()


def follow_to_last(links: DataFrame, work: Workspace) -> DataFrame:
    """`word`, `root`: the end of the chain of `form`s that starts at each `word`. Chains must not be circular; every round halves them."""
    now = work.store(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not now.where("moved").isEmpty():
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = work.store(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        work.drop(now)
        now = after
    return now.drop("moved")


def group_spellings(runs: DataFrame, shortest: int = 5, rarest: int = 3, times: int = 2) -> DataFrame:
    """Every word in the column `run` with the more common word that it is a variant of.

    Gives `word`, `form` (of the words one edit away the most common, of equal ones the first in code-point order,
    if it is at least `times` as common as the word; else null), `root` (where following forms ends; the word
    itself without a form), `n` (its rows), `n_near` (how many words are one edit away) and `form_n`. Null runs,
    shorter and rarer ones are no words. Other columns are left out; an empty table gives no rows.
    """
    work = Workspace(runs.sparkSession, "spelling")
    words = work.store(count_words(runs, shortest, rarest))
    pairs = near_words(words, work)
    both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = F.min(F.struct((-F.col("b.n")).alias("less"), F.col("b.word").alias("word")))
    near = both.groupBy("a.word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form_n >= times * F.col("n"), F.struct(F.col("best.word").alias("form"), form_n.alias("n"))).alias("f")
    )
    known = work.store(known.select("word", "n", "n_near", "f.form", F.col("f.n").alias("form_n")))
    roots = follow_to_last(known.where("form IS NOT NULL"), work)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
