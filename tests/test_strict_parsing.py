"""Replies and feeds with faults, made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from tillsight.sources.rss import feed_items

REPLY = "reply_id long, run_id long, kind string, reply string, error string"


def test_only_well_formed_feeds_give_articles(spark):
    item = "<item><title>T</title><link>L</link><pubDate>Sun, 03 Mar 2024 08:06:34 GMT</pubDate></item>"
    good = f"<rss><channel>{item}</channel></rss>"
    documents = [good, f'<?xml version="1.0" encoding="ISO-8859-1"?>\n{good}\n', f"{good} more", good + good, good.replace("<rss>", '<rss a="1" a="2">'), good[:-3], ""]
    feeds = spark.createDataFrame([(n, 200, xml) for n, xml in enumerate(documents)], "feed_id long, http_status int, xml string")
    assert [r.feed_id for r in feed_items(feeds, 3, ["feed_id"]).orderBy(F.col("feed_id")).collect()] == [0, 1]
