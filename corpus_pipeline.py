"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes what the one before kept. All but the last return the columns of `documents`.
They decide about every row by itself, also where rows have no `doc_id` or share one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import decontamination, exact_dedup, language, near_copies, pieces, tables


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`docs` without the rows whose `doc_id` is in what `find` returns; it gets them with an id for each row."""
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    if not docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        # numbered in the order of their ids, those without one last; the place read from only parts equal rows
        order = F.col("doc_id").asc_nulls_last(), F.xxhash64("row.text"), F.col("place")
        numbered = rows.withColumn("place", F.monotonically_increasing_id()).orderBy(*order).select(F.monotonically_increasing_id().alias("doc_id"), "row")
        rows = tables.Workspace(docs.sparkSession, "rows").store(numbered)
    gone = find(rows.select("doc_id", *(F.col("row")[c].alias(c) for c in docs.columns if c != "doc_id")))
    return rows.join(gone.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select("row.*")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a single letter, and those in none of the languages that the corpus has labels for.

    A corpus without labels keeps every document with a letter.
    """
    model = language.fit_languages(docs.where(~tables.held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    return _without(docs, lambda rows: language.label_languages(rows, model).where((F.col("lang_pred") == language.UNKNOWN) | F.col("foreign")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are equal but for white space, the longest stays."""
    return _without(docs, lambda rows: exact_dedup.find_copies(rows).where(~F.col("kept")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return _without(docs, lambda rows: near_copies.near_copy_groups(rows).where(F.col("doc_id") != F.col("component_id")))


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, lambda rows: decontamination.find_contaminated(rows, items))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as piece ids, with a digest of the text that these decode to."""
    return pieces.tokenize(docs)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("test items", without_test_items),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to shared storage and read back."""
    docs, work = tables.documents(spark, sf_dir), tables.Workspace(spark, "corpus")
    for _, stage in STAGES[:-1]:
        docs = work.store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
