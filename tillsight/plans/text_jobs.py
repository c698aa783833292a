"""Jobs over the stored documents of analysis runs: news feeds, model
replies and report e-mails, plus JSON export of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import sinks
from tillsight.operators import documents as D
from tillsight.operators import news as N
from tillsight.operators import replies as R
from tillsight.session import work_dir
from tillsight.sources.tables import Tables

PRODUCT_STRUCT = ("array<struct<product:string,trend:string,confidence:double,"
                  "predicted_change_percent:double,action:string>>")


# ---------------------------------------------------------------- news

def feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles of the stored term searches: the first three items of each readable feed."""
    a = N.feed_articles(Tables(spark, data_dir).news_feeds)
    return a.select("feed_id", "run_id", "term", "position", "item_no", "title", "description",
                    "source", "url", "published_at")


def feed_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """General-search items for runs whose term searches found no article."""
    f = N.feed_fallback(Tables(spark, data_dir).news_feeds)
    return f.select("feed_id", "run_id", "term", "item_no", "title", "description", "source",
                    "url", "published_at", "n_articles")


def market_news(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's article list, written to the article table."""
    news = N.market_news(Tables(spark, data_dir).news_feeds)
    path = sinks.write_table(news, out_dir or work_dir(spark, "market_news"))
    return spark.read.parquet(path)


def news_digest(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Per run, the text block of its first articles sent with a prediction request."""
    return N.news_digest(Tables(spark, data_dir).news_feeds, limit)


def feed_article_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article link across all runs and terms."""
    return N.feed_article_dedupe(Tables(spark, data_dir).news_feeds)


# -------------------------------------------------------------- replies

def latest_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and reply kind, the reply that counts and the number of attempts."""
    return R.latest_model_replies(Tables(spark, data_dir).model_replies)


def parse_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prediction replies as outlook plus one row per product."""
    return R.parse_predictions(Tables(spark, data_dir).model_replies)


def parse_scenario_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored what-if replies as one row per product impact."""
    return R.parse_scenario_impacts(Tables(spark, data_dir).model_replies)


def parse_strategy_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored strategy replies as rows for their advice lists and health summary."""
    return R.parse_strategy_advice(Tables(spark, data_dir).model_replies)


def supplier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier alert records for predicted stock increases and reductions."""
    return R.supplier_alerts(R.parse_predictions(Tables(spark, data_dir).model_replies))


def product_lists(predictions: DataFrame) -> DataFrame:
    """Per reply, its product rows in reply order as an array."""
    rows = predictions.where(F.col("product_no") >= 1)
    lists = rows.groupBy("reply_id").agg(F.array_sort(F.collect_list(F.struct(
        "product_no", "product", "trend", F.col("product_confidence").alias("confidence"),
        "predicted_change_percent", "action"))).alias("_p"))
    return lists.select("reply_id", F.transform("_p", lambda x: F.struct(
        x["product"].alias("product"), x["trend"].alias("trend"),
        x["confidence"].alias("confidence"),
        x["predicted_change_percent"].alias("predicted_change_percent"),
        x["action"].alias("action"))).alias("products"))


def run_predictions(replies: DataFrame) -> DataFrame:
    """Per run: its latest prediction reply's run-level values and products."""
    return predictions_of_runs(R.parse_predictions(R.latest_replies(replies, "prediction")))


def predictions_of_runs(parsed: DataFrame) -> DataFrame:
    """As :func:`run_predictions`, from the rows of each run's latest reply."""
    head = parsed.where(F.col("product_no") <= 1).groupBy("reply_id", "run_id").agg(
        F.first("status").alias("status"), F.first("outlook").alias("outlook"),
        F.first("confidence").alias("confidence"), F.first("summary").alias("summary"),
        F.first("n_insights").alias("n_insights"),
        F.first("n_recommendations").alias("n_recommendations"))
    return (head.join(product_lists(parsed), "reply_id", "left")
            .select("run_id", "reply_id", "status", "outlook", "confidence", "summary",
                    "n_insights", "n_recommendations",
                    F.coalesce("products", F.array().cast(PRODUCT_STRUCT)).alias("products")))


def market_prediction(spark: SparkSession, data_dir: str, limit: int = 15,
                      out_dir: str | None = None) -> DataFrame:
    """Digest sent with each run's prediction request and the parsed reply."""
    t = Tables(spark, data_dir)
    preds = run_predictions(t.model_replies)
    digest = N.news_digest(t.news_feeds, limit)
    out = (preds.join(digest, "run_id", "left")
           .select("run_id",
                   F.coalesce("digest", F.lit(N.NO_NEWS)).alias("digest"),
                   F.coalesce("n_articles", F.lit(0)).cast("int").alias("n_articles"),
                   "outlook", "confidence", "summary", "products"))
    path = sinks.write_table(out, out_dir or work_dir(spark, "market_prediction"))
    return spark.read.parquet(path)


def what_if_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product impact rows of each run's latest what-if reply, tagged with
    the run's own scenario question."""
    t = Tables(spark, data_dir)
    runs = t.analysis_runs.where(F.col("scenario").isNotNull()).select("run_id", "scenario")
    latest = R.latest_replies(t.model_replies, "scenario")
    impacts = R.parse_scenario_impacts(latest)
    return runs.join(impacts, "run_id").select(
        "run_id", "scenario", "product_no", "product", "sales_change_percent",
        "profit_change_percent", "explanation", "overall_risk", "recommendation", "status")


def strategic_advice(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's latest strategy reply as flat advice rows, written to a table."""
    latest = R.latest_replies(Tables(spark, data_dir).model_replies, "advice")
    out = R.parse_strategy_advice(latest).select(
        "run_id", "reply_id", "section", "position", "label", "category", "detail", "value",
        "status")
    path = sinks.write_table(out, out_dir or work_dir(spark, "strategic_advice"))
    return spark.read.parquet(path)


# ------------------------------------------------------------ documents

def alert_html(a: DataFrame) -> F.Column:
    """HTML body of a supplier alert."""
    return F.concat(
        F.lit("<html><head><style>body{font-family:Arial,sans-serif}</style></head><body>"),
        F.lit("<h1>"), F.col("action_label"), F.lit(" Alert</h1>"),
        F.lit("<h3>Product: "), F.col("product"), F.lit("</h3><ul>"),
        F.lit("<li>Trend: "), F.coalesce(F.col("trend"), F.lit("n/a")), F.lit("</li>"),
        F.lit("<li>Predicted change: "), F.col("change_text"), F.lit("</li>"),
        F.lit("<li>Confidence: "), F.col("confidence").cast("string"), F.lit("%</li>"),
        F.lit("<li>Action: "), F.col("action_label"), F.lit(" ("), F.col("action"), F.lit(")</li>"),
        F.lit("</ul><p>"), F.col("message"), F.lit("</p></body></html>"))


def supplier_alert_mailing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert documents from each run's latest prediction, stored by file
    name with the latest reply winning."""
    t = Tables(spark, data_dir)
    latest = R.latest_replies(t.model_replies, "prediction")
    alerts = R.supplier_alerts(R.parse_predictions(latest)).join(
        latest.select("reply_id", "received_at"), "reply_id")
    docs = alerts.withColumn("body", alert_html(alerts))
    keep = ["subject", "run_id", "reply_id", "product", "action", "change", "confidence", "body"]
    store = D.latest_documents(docs, ["received_at", "reply_id", "product_no"], keep)
    base = out_dir or work_dir(spark, "supplier_alert_mailing")
    sinks.write_documents(D.with_mail_text(store.select("file_name", "subject", "body")), f"{base}/documents")
    table = store.drop("body")
    sinks.write_table(table, f"{base}/alerts")
    return spark.read.parquet(f"{base}/alerts")


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored HTML document as the plain-text mail body."""
    return D.html_to_text(Tables(spark, data_dir).report_docs)


def document_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store report documents by file name, the latest write winning."""
    store = D.latest_documents(Tables(spark, data_dir).report_docs)
    path = sinks.write_documents(store, out_dir or work_dir(spark, "document_sink"))
    return spark.read.parquet(path)


def json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores as JSON records: written as JSON lines, returned as text."""
    stores = Tables(spark, data_dir).stores
    sinks.write_json_lines(stores, out_dir or work_dir(spark, "json_export"))
    return D.json_records(stores, "store_id")
