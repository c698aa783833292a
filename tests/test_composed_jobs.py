"""Composed jobs agree with the parts they are built from, on the tables
with nulls, copies and corrections."""

from __future__ import annotations

import pandas as pd

from tests.conftest import data_root
from tests.test_jobs import latest, pdf
from tillsight.plans import inventory_plans, run_analysis, store_reports, text_jobs


def odd():
    return f"{data_root()}/odd"


def test_anomaly_feed_order_and_counts(spark):
    feed = store_reports.anomaly_feed(spark, odd()).toPandas()
    g = store_reports.growth_anomalies(spark, odd()).toPandas()
    v = store_reports.variance_anomalies(spark, odd()).toPandas()
    assert len(feed) == len(g) + len(v)
    for store, part in feed.groupby("store_id"):
        part = part.sort_values("seq")
        assert part.seq.tolist() == list(range(1, len(part) + 1))
        kinds = (part.type == "high_variance").tolist()
        assert kinds == sorted(kinds)
        growth = part[part.type != "high_variance"]
        keys = list(zip(growth.category.map(lambda s: s.encode()), growth.period_idx))
        assert keys == sorted(keys)
    summary = store_reports.run_summary(spark, odd()).toPandas().set_index("store_id")
    assert (summary.n_anomalies == feed.groupby("store_id").size().reindex(summary.index).fillna(0)).all()


def test_decision_support_joins_the_models(spark):
    ds = store_reports.decision_support(spark, odd()).toPandas().set_index(["store_id", "category"])
    pareto = store_reports.pareto_abc(spark, odd()).toPandas().set_index(["store_id", "category"])
    risk = store_reports.risk_scores(spark, odd()).toPandas().set_index(["store_id", "category"])
    fit = store_reports.trend_fit(spark, odd()).toPandas().set_index("store_id")
    j = ds.join(pareto[["tier"]], rsuffix="_p").join(risk[["risk_level"]], rsuffix="_r")
    assert (j.tier.fillna("-") == j.tier_p.fillna("-")).all()
    assert (j.risk_level == j.risk_level_r).all()
    trend = ds.reset_index().set_index("store_id").trend
    assert (trend == fit.trend.reindex(trend.index)).all()


def test_chart_points(spark):
    charts = store_reports.chart_datasets(spark, odd()).toPandas()
    bar = charts[charts.chart_no == 0].set_index(["store_id", "label"]).value
    pie = charts[charts.chart_no == 2].set_index(["store_id", "label"]).value
    assert bar.equals(pie)
    breakdown = store_reports.category_breakdown(spark, odd()).toPandas()
    sums = breakdown[(breakdown.dimension == "category") & (breakdown["agg"] == "sum")] \
        .set_index(["store_id", "category"]).value
    assert (bar.sort_index().values == sums.sort_index().values).all()
    assert set(charts.chart_no) == set(range(10))
    assert charts.groupby(["store_id", "chart_no", "series", "label"]).size().max() == 1


def test_replenishment_plan_uses_observed_demand(spark):
    plan = inventory_plans.item_replenishment_plan(spark, odd()).toPandas().set_index("item_id")
    demand = inventory_plans.item_daily_demand(spark, odd()).toPandas().set_index("item_id")
    rop = inventory_plans.reorder_point(spark, odd()).toPandas().set_index("item_id")
    assert ((plan.observed_annual - demand.daily_demand * 365).abs() < 1e-9).all()
    same = plan.reorder_point.fillna(-1) - rop.reorder_point.fillna(-1)
    assert (same.abs() < 1e-9).all()


def test_run_reports_and_mailings(spark):
    d = odd()
    full = run_analysis.full_analysis_run(spark, d).toPandas().set_index("run_id")
    report = run_analysis.manager_report(spark, d).toPandas().set_index("run_id")
    mailing = run_analysis.manager_report_mailing(spark, d).toPandas().set_index("run_id")
    runs = pdf(d, "analysis_runs")
    assert set(full.index) == set(runs.run_id)
    common = report.index
    assert (full.loc[common, "n_categories"] == report.n_categories).all()
    assert (mailing.loc[common, "n_anomalies_shown"] == full.loc[common, "n_anomalies"].clip(upper=5)).all()
    assert (report.anomalies.map(len) == mailing.loc[common, "n_anomalies_shown"]).all()
    assert mailing.file_name.str.match(r"^email_[A-Za-z0-9_\-]+\.html$").all()
    for rid, r in report.iterrows():
        run = runs[runs.run_id == rid].iloc[0]
        seen = pdf(d, "purchases")
        cur = latest(seen[seen.loaded_at <= run.requested_at])
        if not pd.isna(run.store_id):
            cur = cur[cur.store_id == run.store_id]
        assert abs(r.total_1 - cur.total_amount.sum()) < 1e-6


def test_alert_mailing_winners(spark, tmp_path):
    d = odd()
    out = text_jobs.supplier_alert_mailing(spark, d, str(tmp_path)).toPandas()
    stored = {r.file_name: r for r in spark.read.parquet(f"{tmp_path}/documents").collect()}
    assert set(stored) == set(out.file_name)
    for r in out.itertuples():
        text = stored[r.file_name].text
        assert r.product in text and r.action in text and f"{r.change:+.1f}%" in text and "<" not in text
        assert r.file_name in stored[r.file_name].body_text or stored[r.file_name].truncated
    alerts = text_jobs.supplier_alerts(spark, d).toPandas()
    replies = pdf(d, "model_replies")
    newest = (replies[replies.kind == "prediction"].sort_values(["received_at", "reply_id"])
              .groupby("run_id").tail(1))
    kept = alerts[alerts.reply_id.isin(newest.reply_id)]
    assert out.writes.sum() == len(kept)
    assert out.file_name.is_unique
