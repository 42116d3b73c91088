"""Landed API response pages: JSON and XML bodies turned into one row per item.

A page body is a bare list, or an object wrapping the list in one of the known members
(``items``, ``changes``, ``request_fields``, ``runs``, ``connections``). Blank bodies give no
rows and items that are not objects are skipped. Each item keeps its position in its page
and stays JSON text, so entity loaders can read it with the schema they need.

XML pages hold the same items as repeated child elements of the root; a body with a
DOCTYPE is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.operators.deliveries import java_strip

# Members that may wrap a page's item list, tried in this order.
WRAPPERS = ("items", "changes", "request_fields", "runs", "connections")
_DOCTYPE = r"(?i)<!DOCTYPE"


def parse_json_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """(page columns..., pos, item): one row per object item of each JSON page, ``item`` as JSON text."""
    text = java_strip(F.col(body))
    as_list = F.from_json(text, "array<string>")
    wrapped = F.coalesce(*[F.get_json_object(text, f"$.{w}") for w in WRAPPERS])
    items = F.when(text.startswith("["), as_list).when(
        text.startswith("{"), F.from_json(wrapped, "array<string>")
    )
    keep = [c for c in pages.columns if c != body]
    exploded = pages.select(*keep, F.posexplode(F.coalesce(items, F.array())).alias("pos", "item"))
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("item")).startswith("OBJECT"), F.lit(False))
    return exploded.where(is_object).select(*keep, F.col("pos").cast("int").alias("pos"), "item")


def parse_xml_pages(pages: DataFrame, item_schema: str, item_tag: str = "item", body: str = "body") -> DataFrame:
    """(page columns..., pos, item struct): the repeated ``item_tag`` children of each XML page.

    Leaves are read as text, as sent; a repeated tag inside an item collapses into a list
    when ``item_schema`` declares it as an array. Bodies with a DOCTYPE, or that are not XML,
    give no rows.
    """
    text = java_strip(F.col(body))
    page_schema = f"struct<{item_tag}:array<{item_schema}>>"
    parsed = F.from_xml(text, page_schema, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "attributePrefix": "@"})
    ok = text.startswith("<") & ~text.rlike(_DOCTYPE)
    keep = [c for c in pages.columns if c != body]
    return pages.select(
        *keep, F.posexplode(F.when(ok, parsed[item_tag])).alias("pos", "item")
    ).select(*keep, F.col("pos").cast("int").alias("pos"), "item")
