"""News feeds of analysis runs: articles, fallback search and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.rss import feed_items

GENERAL_TERM = "business market"
GENERAL_LABEL = "General Market"
NO_NEWS = "No recent news available."
ARTICLE_COLUMNS = ["run_id", "feed_id", "term", "item_no", "title", "description", "source",
                   "url", "published_at"]


def feed_articles(feeds: DataFrame, per_feed: int = 3) -> DataFrame:
    """Articles of the term searches (``position >= 0``): the first
    ``per_feed`` items of each readable feed."""
    term_feeds = feeds.where(F.col("position") >= 0)
    return feed_items(term_feeds, per_feed,
                      ["feed_id", "run_id", "term", "position", "fetched_at"])


def general_feeds(feeds: DataFrame) -> DataFrame:
    """Each run's stored general market search: the latest one when there
    are several."""
    gen = feeds.where((F.col("term") == GENERAL_TERM) & (F.col("position") == -1))
    latest = Window.partitionBy("run_id").orderBy(F.col("fetched_at").desc(), F.col("feed_id").desc())
    return gen.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")


def feed_fallback(feeds: DataFrame, articles: DataFrame | None = None,
                  per_feed: int = 5) -> DataFrame:
    """Up to ``per_feed`` general-search items for runs whose term searches
    found no article, tagged 'General Market', with the run's count."""
    articles = articles if articles is not None else feed_articles(feeds)
    bare_runs = feeds.select("run_id").distinct().join(
        articles.select("run_id").distinct(), "run_id", "left_anti")
    gen = general_feeds(feeds).join(bare_runs, "run_id", "left_semi")
    items = feed_items(gen, per_feed, ["feed_id", "run_id", "fetched_at"])
    per_run = Window.partitionBy("run_id")
    return items.select("feed_id", "run_id", F.lit(GENERAL_LABEL).alias("term"), "item_no",
                        "title", "description", "source", "url", "published_at",
                        F.count(F.lit(1)).over(per_run).cast("int").alias("n_articles"),
                        F.lit(-1).alias("position"), "fetched_at")


def market_news(feeds: DataFrame, keep_position: bool = False) -> DataFrame:
    """Each run's article list: term-search articles, or the general search
    only when the term searches gave none."""
    articles = feed_articles(feeds)
    fallback = feed_fallback(feeds, articles)
    extra = ["position"] if keep_position else []
    return (articles.select(*ARTICLE_COLUMNS, *extra)
            .unionByName(fallback.select(*ARTICLE_COLUMNS, *extra)))


def news_digest(feeds: DataFrame, limit: int = 15, news: DataFrame | None = None) -> DataFrame:
    """One text block per run listing its first ``limit`` articles.

    Articles are numbered per run by feed position then item; only the
    first ``limit`` reach the collect, so a run's list is bounded.
    """
    news = news if news is not None else market_news(feeds, keep_position=True)
    order = Window.partitionBy("run_id").orderBy("position", "feed_id", "item_no")
    line = F.concat(F.lit("- ["), F.col("term"), F.lit("] "), F.col("title"), F.lit(": "),
                    F.col("description"), F.lit("\n"))
    first = (news.select("run_id", line.alias("line"), F.row_number().over(order).alias("_n"))
             .where(F.col("_n") <= limit))
    digests = first.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("_n", "line"))).alias("_lines"))
    runs = feeds.select("run_id").distinct()
    joined = runs.join(digests, "run_id", "left")
    n = F.coalesce(F.size("_lines"), F.lit(0))
    return joined.select(
        "run_id",
        F.when(F.col("_lines").isNull(), F.lit(NO_NEWS))
        .otherwise(F.array_join(F.transform("_lines", lambda x: x["line"]), "")).alias("digest"),
        F.when(F.col("_lines").isNull(), F.lit(0)).otherwise(n).cast("int").alias("n_articles"))


def feed_article_dedupe(feeds: DataFrame) -> DataFrame:
    """One row per article link across all runs and terms."""
    a = feed_articles(feeds)
    first = F.struct("fetched_at", "feed_id", "item_no")
    return a.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("term").alias("n_terms"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.min_by("title", first).alias("title"),
        F.min_by("published_at", first).alias("published_at"))
