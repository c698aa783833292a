"""Stored RSS search responses as article rows.

Only well-formed documents are read, with Spark's ``from_xml`` against a
declared schema; others (for example those cut off mid-way) give no items.  Items keep their
position in the document, so one incomplete item is dropped alone.
"""

from __future__ import annotations

import sys
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import ship_by_value

RSS_SCHEMA = (
    "channel struct<item array<struct<title string, link string, pubDate string, "
    "source struct<_VALUE string, _url string>>>>, _corrupt_record string"
)
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false"}
DEFAULT_SOURCE = "Google News"


def _well_formed(documents: pd.Series) -> pd.Series:
    def check(document: str | None) -> bool:
        try:
            expat.ParserCreate().Parse(document or "", True)
        except expat.ExpatError:
            return False
        return True
    return documents.map(check).astype(bool)


ship_by_value(sys.modules[__name__])


def is_well_formed(xml: str) -> Column:
    """True for exactly one well-formed XML document.  Spark's own reader also
    takes text after the root element, a second root and repeated attributes."""
    return F.pandas_udf(_well_formed, "boolean")(F.col(xml))


def rss_date(text: Column) -> Column:
    """RFC 822 dates ('Sun, 03 Mar 2024 08:06:34 GMT') as timestamps; the
    weekday is dropped before parsing, unreadable text gives null."""
    no_weekday = F.regexp_replace(text, r"^\s*[A-Za-z]{3},\s*", "")
    return F.try_to_timestamp(no_weekday, F.lit("dd MMM yyyy HH:mm:ss z"))


def _present(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def feed_items(feeds: DataFrame, max_items: int, keep: list[str]) -> DataFrame:
    """The first ``max_items`` item elements of each readable feed.

    A feed is readable when its HTTP status is 200 and its XML is well
    formed.  ``item_no`` is the item's 1-based place in the document; an
    item lacking title, link or pubDate text is dropped on its own.
    Returns ``keep`` columns plus ``item_no, title, description, source,
    url, published_at``.
    """
    parsed = (feeds.where((F.col("http_status") == 200) & F.col("xml").isNotNull()).where(is_well_formed("xml"))
              .select(*keep, F.from_xml("xml", RSS_SCHEMA, XML_OPTIONS).alias("_doc"))
              .where(F.col("_doc._corrupt_record").isNull()))
    items = parsed.select(*keep, F.posexplode(F.slice(F.col("_doc.channel.item"), 1, max_items))
                          .alias("_pos", "_item"))
    it = F.col("_item")
    return (items.where(_present(it["title"]) & _present(it["link"]) & _present(it["pubDate"]))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("item_no"),
                    it["title"].alias("title"), it["title"].alias("description"),
                    F.coalesce(it["source"]["_VALUE"], F.lit(DEFAULT_SOURCE)).alias("source"),
                    it["link"].alias("url"), rss_date(it["pubDate"]).alias("published_at")))
