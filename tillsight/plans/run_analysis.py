"""Analysis runs: every requested run analyses the data known at its
request time, then uses the run's stored news and model replies.

Running the whole model suite once per run over all purchases would scan
the fact table once per run.  Instead the job computes, for every run, the
sales cells as of its request time from one pass over the line versions:

1. Each distinct version of a purchase is current from its ``loaded_at``
   until the next version's ``loaded_at``; it becomes an *add* event and,
   if replaced, a *withdraw* event.
2. The request times of a segment's runs cut time into that segment's
   epochs, numbered from 1.  Each event is assigned the first epoch it is
   visible in, using a calendar table (one row per segment and day, so its
   size is bounded by the time span, not by the data) that carries the
   day's cuts and the next later cut.
3. Events are summed per (segment, category, month, epoch).  A cell's
   running sum holds from its epoch until the cell next changes, so each
   sum is given to the runs of those epochs: only cells that a run really
   has are ever made.

Segments are the store of a store run, or the whole chain for a run
without a store.  The run's cells then feed the same models as the store
reports, with ``run_id`` as the segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight import sinks
from tillsight.functions import MICROS_PER_DAY, document_file_name, fixed, money, utc_month
from tillsight.operators import cells as C
from tillsight.operators import documents as D
from tillsight.operators import models as M
from tillsight.operators import news as N
from tillsight.operators import replies as R
from tillsight.plans.store_reports import chart_datasets_from_sums, decision_support_from_cells, run_summary_from_cells
from tillsight.plans.text_jobs import alert_html, predictions_of_runs
from tillsight.session import checkpointed, work_dir
from tillsight.sources.purchases import versions_with_validity
from tillsight.sources.tables import Tables

RUN = ("run_id",)
CHAIN = -1
MOMENTS = ["n_lines", "amt_n", "amt_sum", "amt_sq", "qty_n", "qty_sum", "qty_sq"]


def numbered_cuts(runs: DataFrame) -> DataFrame:
    """Request times per segment, numbered from 1 in time order, with the
    segment's number of cuts: ``(seg, cut, epoch, n_epochs)``."""
    cuts = runs.select(F.coalesce("store_id", F.lit(CHAIN)).alias("seg"),
                       F.unix_micros("requested_at").alias("cut")).distinct()
    segment = Window.partitionBy("seg")
    return cuts.select("seg", "cut", F.row_number().over(segment.orderBy("cut")).alias("epoch"),
                       F.count(F.lit(1)).over(segment).cast("int").alias("n_epochs"))


def cut_calendar(cuts: DataFrame, purchases: DataFrame, bucket_us: int = MICROS_PER_DAY) -> DataFrame:
    """Time buckets of each segment with the cuts that fall in them.

    One row per segment and bucket (a day by default) from the first load to
    the segment's last request: the bucket's cuts in order, and the first
    epoch of any later bucket."""
    per_bucket = cuts.groupBy("seg", F.floor(F.col("cut") / F.lit(bucket_us)).alias("bucket")).agg(
        F.array_sort(F.collect_list(F.struct("cut", "epoch"))).alias("cuts"), F.min("epoch").alias("first_epoch"))
    first = purchases.agg(F.floor(F.min(F.unix_micros("loaded_at")) / F.lit(bucket_us)).alias("lo"))
    last = cuts.groupBy("seg").agg(F.floor(F.max("cut") / F.lit(bucket_us)).alias("hi"),
                                   F.first("n_epochs").alias("n_epochs"))
    buckets = last.crossJoin(first).where("lo <= hi").select(
        "seg", "n_epochs", F.explode(F.sequence("lo", "hi")).alias("bucket"))
    later = Window.partitionBy("seg").orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (buckets.join(per_bucket, ["seg", "bucket"], "left")
            .select("seg", "bucket", "n_epochs", "cuts", F.min("first_epoch").over(later).alias("next_epoch")))


def epoch_of(t_us: F.Column) -> F.Column:
    """The epoch of the first cut at or after ``t_us``: in the event's own
    bucket if one is late enough, else in a later bucket (null if none)."""
    same = F.filter(F.col("cuts"), lambda c: c["cut"] >= t_us)
    return F.coalesce(F.try_element_at(same, F.lit(1))["epoch"], F.col("next_epoch"))


def epoch_changes(purchases: DataFrame, runs: DataFrame, dims: tuple[str, ...] = ("category",)) -> DataFrame:
    """What each epoch adds to the cells of its segment:
    ``(seg, *dims, period, epoch, n_epochs, moments)``."""
    versions = versions_with_validity(
        purchases, ["store_id", *dims, "quantity", "total_amount", "sold_at"])
    events = versions.select(
        "store_id", *dims, utc_month("sold_at").alias("period"), "quantity",
        money("total_amount").alias("total_amount"),
        F.explode(F.array(
            F.struct(F.unix_micros("loaded_at").alias("t"), F.lit(1).alias("sign")),
            F.struct(F.unix_micros("valid_until").alias("t"), F.lit(-1).alias("sign")))).alias("e")
    ).where(F.col("e.t").isNotNull())
    # A line counts for its store's runs and for those of the whole chain.
    events = events.select(
        F.explode(F.array("store_id", F.lit(CHAIN).cast("bigint"))).alias("seg"), *dims, "period", "quantity",
        "total_amount", F.col("e.sign").alias("sign"), F.col("e.t").alias("t"),
        F.floor(F.col("e.t") / F.lit(MICROS_PER_DAY)).alias("bucket"))
    # Adaptive execution broadcasts the calendar when its measured size is
    # small and joins it by shuffle otherwise.
    dated = events.join(cut_calendar(numbered_cuts(runs), purchases), ["seg", "bucket"])
    return (dated.withColumn("epoch", epoch_of(F.col("t"))).where(F.col("epoch").isNotNull())
            .groupBy("seg", *dims, "period", "epoch", "n_epochs").agg(*C.cell_moments(sign=F.col("sign"))))


def cells_of_runs(changes: DataFrame, runs: DataFrame, keys: tuple[str, ...] = ("category", "period")) -> DataFrame:
    """Sales cells ``(run_id, *keys, moments)`` of every run from the changes
    of its segment's epochs, with the cells of a run stored side by side."""
    deltas = C.rollup(changes, ["seg", *keys, "epoch", "n_epochs"])
    in_time = Window.partitionBy("seg", *keys).orderBy("epoch")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("epoch").over(in_time) - 1, F.col("n_epochs"))
    summed = deltas.select("seg", *keys, "epoch", until.alias("until"),
                           *[F.sum(m).over(so_far).alias(m) for m in MOMENTS]).where(F.col("n_lines") > 0)
    held = summed.withColumn("epoch", F.explode(F.sequence("epoch", "until")))
    asked = runs.select("run_id", F.coalesce("store_id", F.lit(CHAIN)).alias("seg"),
                        F.unix_micros("requested_at").alias("cut"))
    asked = asked.join(numbered_cuts(runs), ["seg", "cut"]).select("run_id", "seg", "epoch")
    # The held cells are the long side, whatever their size before the epochs
    # were listed; the shuffle also puts all cells of a run into one partition.
    return held.join(asked.hint("shuffle_hash"), ["seg", "epoch"]).select(
        "run_id", *keys, "n_lines", "amt_n", F.col("amt_sum").cast("decimal(30,2)").alias("amt_sum"), "amt_sq",
        "qty_n", "qty_sum", "qty_sq")


def run_cells(purchases: DataFrame, runs: DataFrame) -> DataFrame:
    """Sales cells ``(run_id, category, period, moments)`` of every run, over
    the lines loaded by its request time (its store's, or all for a chain
    run)."""
    return cells_of_runs(epoch_changes(purchases, runs), runs)


def _run_articles(feeds: DataFrame) -> DataFrame:
    news = N.market_news(feeds)
    return news.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_articles"))


def full_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      title: str = "Sales Report") -> DataFrame:
    """Summary of every run: its data as of request time, anomalies, risks,
    concentration, articles, outlook and alerts.

    Writes the run's chart datasets (``charts``), the scores of the seven
    decision models (``models``), its report and alert documents, and the
    summary table."""
    t = Tables(spark, data_dir)
    runs = t.analysis_runs
    base = out_dir or work_dir(spark, "full_analysis_run")
    changes = sinks.materialize(epoch_changes(t.purchases, runs, ("category", "payment_mode")), f"{base}/epoch_changes")
    cells = sinks.materialize(cells_of_runs(changes, runs), f"{base}/run_cells")
    modes = sinks.materialize(cells_of_runs(changes, runs, ("payment_mode", "period")), f"{base}/run_modes")
    pairs = sinks.materialize(cells_of_runs(changes, runs, ("category", "payment_mode")), f"{base}/run_pairs")
    # Every model starts from these three; none goes back to the months' cells for what they hold.
    totals = sinks.materialize(C.rollup(cells, ["run_id", "category"]), f"{base}/run_totals")
    months = sinks.materialize(C.monthly_sums(cells, RUN), f"{base}/run_months")
    growth = sinks.materialize(C.growth_rates(months.withColumnRenamed("amt_value", "value"), RUN), f"{base}/run_growth")
    charts = chart_datasets_from_sums(*[d.withColumnRenamed("run_id", "store_id")
                                        for d in (cells, modes, pairs, totals, months, growth)])
    sinks.write_table(charts.withColumnRenamed("store_id", "run_id"), f"{base}/charts")
    sinks.write_table(decision_support_from_cells(cells, RUN, totals, growth), f"{base}/models")
    summary = run_summary_from_cells(totals, RUN, growth)
    # Predictions and article counts feed both the reports and the summary.
    latest = R.latest_replies(t.model_replies, "prediction")
    read = sinks.materialize(R.read_predictions(latest), f"{base}/predictions")
    parsed = R.prediction_rows(read)
    preds = predictions_of_runs(parsed)
    articles = checkpointed(_run_articles(t.news_feeds))
    alerts = R.supplier_alerts(parsed)
    n_alerts = alerts.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_alerts"))

    reports = sinks.materialize(manager_reports(spark, t, totals, title, read, articles, growth),
                                f"{base}/report_content")
    report_docs = reports.select("run_id", "requested_at", "subject", "body")
    sinks.write_documents(D.latest_documents(report_docs, ["requested_at", "run_id"],
                                             ["subject", "body", "run_id"]),
                          f"{base}/report_documents")
    alert_docs = alerts.join(latest.select("reply_id", "received_at"), "reply_id")
    alert_docs = alert_docs.withColumn("body", alert_html(alert_docs))
    sinks.write_documents(D.latest_documents(alert_docs, ["received_at", "reply_id", "product_no"],
                                             ["subject", "body", "run_id", "reply_id"]),
                          f"{base}/alert_documents")

    out = (runs.select("run_id").join(summary, "run_id", "left")
           .join(articles, "run_id", "left")
           .join(preds.select("run_id", "outlook"), "run_id", "left")
           .join(n_alerts, "run_id", "left")
           .select("run_id",
                   F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                   F.coalesce("n_categories", F.lit(0)).cast("bigint").alias("n_categories"),
                   F.coalesce("n_anomalies", F.lit(0)).cast("bigint").alias("n_anomalies"),
                   F.coalesce("n_risks", F.lit(0)).cast("bigint").alias("n_risks"),
                   F.coalesce("hhi", F.lit(0.0)).alias("hhi"),
                   F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"),
                   "outlook",
                   F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts")))
    sinks.write_table(out, f"{base}/run_summary")
    return spark.read.parquet(f"{base}/run_summary")


# --------------------------------------------------------------- reports

def manager_reports(spark: SparkSession, t: Tables, cells: DataFrame,
                    title: str = "Sales Report", read: DataFrame | None = None,
                    articles: DataFrame | None = None, growth: DataFrame | None = None) -> DataFrame:
    """Content of each run's manager report, with its HTML body.  ``read``
    are the runs' latest predictions; with ``growth``, ``cells`` may be totals
    without months."""
    runs = t.analysis_runs
    if read is None:
        read = R.read_predictions(R.latest_replies(t.model_replies, "prediction"))
    preds = predictions_of_runs(R.prediction_rows(read))
    lists = R.prediction_lists(read)
    kpi = M.kpi_totals(cells, RUN)
    hhi = M.concentration_hhi(cells, RUN).select("run_id", "n_categories")
    if growth is None:
        growth = C.growth_rates(C.monthly_series(cells, RUN, overall_when_no_category=False), RUN)
    feed = M.anomaly_feed(M.growth_anomalies(growth, RUN), M.variance_anomalies(cells, RUN), RUN)
    first5 = (feed.where(F.col("seq") <= 5).groupBy("run_id")
              .agg(F.array_sort(F.collect_list(F.struct("seq", "message"))).alias("_a")))
    n_feed = feed.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n_feed"))
    articles = articles if articles is not None else _run_articles(t.news_feeds)
    outlook_txt = F.coalesce(F.upper("outlook"), F.lit("N/A"))
    subject = F.concat(F.lit("📊 " + title + " — "), F.date_format("as_of", "MMM dd, yyyy"),
                       F.lit(" | "), outlook_txt)
    j = (preds.join(runs.select("run_id", "as_of", "requested_at"), "run_id")
         .join(lists, "reply_id", "left").join(kpi, "run_id", "left").join(hhi, "run_id", "left")
         .join(first5, "run_id", "left").join(n_feed, "run_id", "left")
         .join(articles, "run_id", "left"))
    rep = j.select(
        "run_id", "requested_at", subject.alias("subject"), "outlook", "confidence", "summary",
        F.coalesce("total_1", F.lit(0.0)).alias("total_1"),
        F.coalesce("total_2", F.lit(0.0)).alias("total_2"),
        F.coalesce("ratio", F.lit(0.0)).alias("ratio"), "products",
        F.coalesce(F.transform("_a", lambda x: x["message"]), F.array().cast("array<string>"))
        .alias("anomalies"),
        F.coalesce("insights", F.array().cast("array<string>")).alias("insights"),
        F.coalesce("recommendations", F.array().cast("array<string>")).alias("recommendations"),
        F.coalesce("n_categories", F.lit(0)).cast("bigint").alias("n_categories"),
        F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"),
        F.coalesce("_n_feed", F.lit(0)).alias("_n_feed"))
    return rep.withColumn("body", report_html(rep))


def _items(arr: F.Column) -> F.Column:
    return F.array_join(F.transform(arr, lambda x: F.concat(F.lit("<li>"), x, F.lit("</li>"))), "")


def report_html(r: DataFrame) -> F.Column:
    """HTML body of a manager report."""
    prod = F.array_join(F.transform("products", lambda p: F.concat(
        F.lit("<tr><td>"), F.coalesce(p["product"], F.lit("")), F.lit("</td><td>"),
        F.coalesce(p["trend"], F.lit("")), F.lit("</td><td>"),
        F.concat(fixed(F.coalesce(p["predicted_change_percent"], F.lit(0.0)), 1, plus=True), F.lit("%")),
        F.lit("</td></tr>"))), "")
    return F.concat(
        F.lit("<html><head><style>body{font-family:Arial,sans-serif}</style></head><body><h1>"),
        F.col("subject"), F.lit("</h1><h3>Outlook: "), F.coalesce(F.upper("outlook"), F.lit("N/A")),
        F.lit("</h3><p>"), F.coalesce("summary", F.lit("")), F.lit("</p><ul>"),
        F.lit("<li>Total total_amount: "), F.format_number("total_1", 2), F.lit("</li>"),
        F.lit("<li>Total quantity: "), F.format_number("total_2", 0), F.lit("</li>"),
        F.lit("<li>quantity/total_amount %: "), F.format_number("ratio", 2), F.lit("</li></ul>"),
        F.lit("<table>"), prod, F.lit("</table><h3>Anomalies</h3><ul>"), _items(F.col("anomalies")),
        F.lit("</ul><h3>Insights</h3><ul>"), _items(F.col("insights")),
        F.lit("</ul><h3>Recommendations</h3><ul>"), _items(F.col("recommendations")),
        F.lit("</ul><p>Categories: "), F.col("n_categories").cast("string"),
        F.lit(" | Articles: "), F.col("n_articles").cast("string"), F.lit("</p></body></html>"))


def manager_report(spark: SparkSession, data_dir: str, title: str = "Sales Report") -> DataFrame:
    """Per run with a prediction, the content record of its manager report."""
    t = Tables(spark, data_dir)
    cells = sinks.materialize(run_cells(t.purchases, t.analysis_runs),
                              f"{work_dir(spark, 'manager_report')}/run_cells")
    rep = manager_reports(spark, t, cells, title)
    return rep.select("run_id", "subject", "outlook", "confidence", "summary", "total_1",
                      "total_2", "ratio", "products", "anomalies", "insights", "recommendations",
                      "n_categories", "n_articles")


def manager_report_mailing(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           title: str = "Sales Report") -> DataFrame:
    """Write each run's manager report under its dated file name; the run
    with the latest request time wins a shared name."""
    t = Tables(spark, data_dir)
    base = out_dir or work_dir(spark, "manager_report_mailing")
    cells = sinks.materialize(run_cells(t.purchases, t.analysis_runs), f"{base}/run_cells")
    rep = sinks.materialize(manager_reports(spark, t, cells, title), f"{base}/report_content")
    docs = D.latest_documents(rep, ["requested_at", "run_id"], ["subject", "body", "run_id"])
    sinks.write_documents(D.with_mail_text(docs), f"{base}/documents")
    out = rep.select(
        "run_id", "subject", document_file_name(F.col("subject")).alias("file_name"), "outlook",
        "total_1", "total_2", "ratio", F.size("products").cast("int").alias("n_products"),
        F.least(F.lit(5), F.col("_n_feed")).cast("int").alias("n_anomalies_shown"),
        F.size("insights").cast("int").alias("n_insights"),
        F.size("recommendations").cast("int").alias("n_recommendations"),
        "n_articles", "n_categories")
    sinks.write_table(out, f"{base}/reports")
    return spark.read.parquet(f"{base}/reports")



# ---------------------------------------------------------------- briefs

def f2(c: str) -> F.Column:
    return F.format_number(F.col(c), 2)


def _joined(df: DataFrame, order: list, text: F.Column) -> DataFrame:
    """One text block per run: rows ordered by ``order``, one per line.
    Rows per run are bounded by the run's categories or months."""
    return df.groupBy("run_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, text.alias("_t")))),
                                 lambda x: x["_t"]), "\n").alias("text"))


def analysis_brief(spark: SparkSession, data_dir: str, limit_prediction: int = 15,
                   limit_scenario: int = 10) -> DataFrame:
    """The ordered text sections of the prediction, scenario and strategy
    briefs of every run, built from the run's data as of request time."""
    t = Tables(spark, data_dir)
    runs = t.analysis_runs
    cells = sinks.materialize(run_cells(t.purchases, runs),
                              f"{work_dir(spark, 'analysis_brief')}/run_cells")
    kpi = M.kpi_totals(cells, RUN)
    axis = C.period_axis(cells, RUN)
    overview = (C.rollup(cells, ["run_id"]).join(
        axis.groupBy("run_id").agg(F.min("period").alias("p0"), F.max("period").alias("p1"),
                                   F.count(F.lit(1)).alias("n_p")), "run_id", "left")
        .join(M.concentration_hhi(cells, RUN).select("run_id", "n_categories"), "run_id", "left")
        .select("run_id", F.format_string(
            "Rows: %d | Categories: %d | Months: %d (%s to %s) | Primary measure: total_amount | "
            "Primary category: category", F.col("n_lines"), F.coalesce("n_categories", F.lit(0)),
            F.coalesce("n_p", F.lit(0)), F.coalesce("p0", F.lit("n/a")), F.coalesce("p1", F.lit("n/a")))
            .alias("text")))
    kpis = kpi.select("run_id", F.concat_ws(" | ", F.concat(F.col("label_1"), F.lit(": "), f2("total_1")),
                                            F.concat(F.col("label_2"), F.lit(": "), f2("total_2")),
                                            F.concat(F.col("label_ratio"), F.lit(": "), f2("ratio")))
                      .alias("text"))
    cats = C.category_cells(cells, RUN)
    cat_stats = _joined(cats, ["category"], F.format_string(
        "%s: sum %s, mean %s, std %s", F.col("category"), f2("amt_value"),
        F.format_number(F.coalesce("amt_mean", F.lit(0.0)), 2), f2("amt_std")))
    growth = C.growth_rates(C.monthly_series(cells, RUN, overall_when_no_category=False), RUN)
    growth_txt = _joined(growth, ["category", "period_idx"], F.format_string(
        "%s %s: %s%%", F.col("category"), F.col("step"), f2("growth_pct")))
    seg = C.rollup(cells, ["run_id"])
    seg = seg.select("run_id", *C.measure_stats(seg, "amt"), *C.measure_stats(seg, "qty"))
    summary = seg.select("run_id", F.format_string(
        "total_amount: mean %s, std %s | quantity: mean %s, std %s",
        F.format_number(F.coalesce("amt_mean", F.lit(0.0)), 2), f2("amt_std"),
        F.format_number(F.coalesce("qty_mean", F.lit(0.0)), 2), f2("qty_std")).alias("text"))
    news = N.market_news(t.news_feeds, keep_position=True)
    digest_p = N.news_digest(t.news_feeds, limit_prediction, news).select("run_id", F.col("digest").alias("text"))
    digest_s = N.news_digest(t.news_feeds, limit_scenario, news).select("run_id", F.col("digest").alias("text"))
    scenario = runs.select("run_id", F.coalesce("scenario", F.lit("")).alias("text"))
    pareto = _joined(M.pareto_abc(cells, RUN), ["rank"], F.format_string(
        "%d. %s: %s (%s%%, cumulative %s%%) tier %s", F.col("rank"), F.col("category"), f2("value"),
        f2("pct"), f2("cumulative_pct"), F.col("tier")))
    matrix = _joined(M.decision_matrix(cells, RUN), ["rank"], F.format_string(
        "%d. %s: %s (%s)", F.col("rank"), F.col("category"), f2("weighted_total"), F.col("band")))
    risk = _joined(M.risk_scores(cells, RUN, growth), ["category"], F.format_string(
        "%s: %s %s", F.col("category"), f2("risk_score"), F.col("risk_level")))
    hhi = M.concentration_hhi(cells, RUN).select("run_id", F.format_string(
        "HHI %s: %s", f2("hhi"), F.col("band")).alias("text"))
    comp = _joined(M.period_comparison(cells, RUN), ["category"], F.format_string(
        "%s: %s -> %s (%s%%) %s", F.col("category"), f2("period_1"), f2("period_2"),
        f2("change_pct"), F.col("momentum")))
    fit = M.trend_fit(cells, RUN)
    fc = _joined(M.trend_forecast(fit, RUN), ["step"], F.format_string(
        "%s: %s (%s to %s)", F.col("period"), f2("value"), f2("lower"), f2("upper")))
    trend = fit.select("run_id", F.concat(F.lit("Trend: "), F.col("trend"), F.lit(" | slope "),
                                         F.format_number(F.coalesce("slope", F.lit(0.0)), 4))
                       .alias("_trend")).join(fc, "run_id", "left").select(
        "run_id", F.concat_ws("\n", "_trend", "text").alias("text"))
    sens = _joined(M.sensitivity(cells, RUN), ["rank"], F.format_string(
        "%d. %s: score %s, share %s%%, cv %s%%", F.col("rank"), F.col("category"), f2("score"),
        f2("share_pct"), f2("cv")))
    layout = [
        ("prediction", [("overview", overview), ("kpis", kpis), ("category_stats", cat_stats),
                        ("growth", growth_txt), ("numeric_summary", summary), ("news", digest_p)]),
        ("scenario", [("category_stats", cat_stats), ("news", digest_s), ("scenario", scenario)]),
        ("strategy", [("overview", overview), ("pareto", pareto), ("decision_matrix", matrix),
                      ("risk", risk), ("concentration", hhi), ("period_comparison", comp),
                      ("trend_forecast", trend), ("sensitivity", sens)]),
    ]
    parts = []
    for brief, sections in layout:
        for no, (name, df) in enumerate(sections, start=1):
            parts.append(runs.select("run_id").join(df, "run_id", "left").select(
                "run_id", F.lit(brief).alias("brief"), F.lit(no).alias("section_no"),
                F.lit(name).alias("section"), F.coalesce("text", F.lit("")).alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
