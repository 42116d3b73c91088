"""Archives of files and logs written for deep pages, on made-up rows."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F
from consentlake.operators.logs import page_records, read_page, write_pages
from consentlake.sources.archive import add_files, list_files, open_files


def _files(spark, files):
    rows = [(url, "image/png", len(body), hashlib.sha256(body).hexdigest(), body) for url, body in files]
    return spark.createDataFrame(rows, "value_url string, content_type string, n_bytes long, sha256 string, body binary")


def _stored(spark, root):
    return spark.read.parquet(f"{root}/v=*/contents").count()


def test_equal_files_are_stored_once(spark, tmp_path):
    root = str(tmp_path / "archive")
    assert list_files(spark, root).count() == 0
    add_files(_files(spark, [("a", b"one"), ("b", b"one"), ("b", b"one"), ("c", b""), ("d", b"two")]), root)
    assert _stored(spark, root) == 3
    add_files(_files(spark, [("d", b"one"), ("e", b"three"), (None, b"four")]), root)  # d has changed
    add_files(_files(spark, []), root)
    assert _stored(spark, root) == 5
    bodies = {r.value_url: bytes(r.body) for r in open_files(spark, root).collect()}
    assert bodies == {"a": b"one", "b": b"one", "c": b"", "d": b"one", "e": b"three", None: b"four"}
    found = open_files(spark, root, ["d", "e", "unknown"]).collect()
    assert {(r.value_url, bytes(r.body), r.n_bytes) for r in found} == {("d", b"one", 3), ("e", b"three", 5)}


def test_failed_additions_leave_the_archive_as_it_was(spark, tmp_path):
    root = str(tmp_path / "archive")
    add_files(_files(spark, [("a", b"one")]), root)
    broken = _files(spark, [("b", b"two")]).withColumn("body", F.when(F.col("value_url") == "b", F.raise_error(F.lit("lost"))).otherwise(F.col("body")))
    with pytest.raises(Exception, match="lost"):
        add_files(broken, root)
    assert [r.value_url for r in list_files(spark, root).collect()] == ["a"]
    add_files(_files(spark, [("b", b"two")]), root)
    assert {r.value_url for r in open_files(spark, root).collect()} == {"a", "b"}


@pytest.mark.parametrize("offset, limit", [(0, 5), (-3, 0), (499, 300), (995, 50), (1000, 5), (10**9, 5)])
def test_pages_read_only_their_parts(spark, tmp_path_factory, offset, limit):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("seq"), F.lit("x").alias("type"))
    target = os.path.join(tmp_path_factory.getbasetemp(), "pages")
    if not os.path.exists(target):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep several parts in spite of so few rows
        write_pages(rows, ["seq"], target)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    page = read_page(spark, target, ["seq"], limit, offset)
    assert page.collect() == page_records(rows, ["seq"], limit, offset).collect()
    assert len(os.listdir(f"{target}/rows")) > 8
    if offset < 1000:
        assert "PartitionFilters: [isnotnull(part" in page._jdf.queryExecution().executedPlan().toString()
    if limit == 5:
        assert spark.read.parquet(f"{target}/parts").where(f"before < {offset + limit} and before + n > {offset}").count() <= 1
