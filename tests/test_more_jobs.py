"""More jobs against pandas versions on the tables with nulls, copies and
corrections, and round trips of what they write."""

from __future__ import annotations

import json
import math
from urllib.parse import quote

import pandas as pd

from tests.conftest import data_root
from tests.test_jobs import latest, pdf
from tillsight.plans import store_reports, text_jobs
from tillsight.plans.forecast_quality import prediction_backtest


def odd():
    return f"{data_root()}/odd"


def test_json_export_round_trip(spark):
    got = {r.store_id: json.loads(r.json) for r in text_jobs.json_export(spark, odd()).collect()}
    stores = pdf(odd(), "stores")
    assert len(got) == len(stores)
    for row in stores.itertuples(index=False):
        rec = got[row.store_id]
        assert list(rec) == list(stores.columns)
        for c in stores.columns:
            v = getattr(row, c)
            if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
                assert rec[c] is None
            elif hasattr(v, "isoformat"):
                assert rec[c] == v.isoformat()[:10]
            else:
                assert rec[c] == v


def test_approximate_views_are_within_bounds(spark):
    cur = latest(pdf(odd(), "purchases"))
    cur = cur[cur.sold_at.notna()].assign(period=lambda x: x.sold_at.dt.strftime("%Y-%m"))
    exact = cur.groupby(["store_id", "period"]).agg(lines=("purchase_id", "size"),
                                                    customers=("customer_id", "nunique"))
    got = store_reports.approx_customer_counts(spark, odd()).toPandas().set_index(["store_id", "period"])
    j = got.join(exact, rsuffix="_x")
    assert (j.lines == j.lines_x).all()
    assert ((j.customers - j.customers_x).abs() <= 0.05 * j.customers_x).all()
    q = store_reports.approx_numeric_summary(spark, odd()).toPandas()
    allc = latest(pdf(odd(), "purchases"))
    for r in q.itertuples():
        vals = allc[allc.store_id == r.store_id][r.measure].dropna().astype(float).sort_values().to_numpy()
        assert r.n == len(vals)
        for p, qv in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == qv]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


def test_search_terms_and_article_dedupe(spark):
    cur = latest(pdf(odd(), "purchases"))
    terms = {(r.store_id, r.position): r for r in store_reports.news_search_terms(spark, odd()).collect()}
    for store, g in cur.groupby("store_id"):
        cats = sorted(g.category.dropna().unique(), key=lambda s: s.encode("utf-8"))[:5]
        for i, c in enumerate(cats):
            assert terms[(store, i)].term == c
            assert terms[(store, i)].query == quote(c + " business market", safe="/_.-~")
    ded = text_jobs.feed_article_dedupe(spark, odd()).toPandas()
    arts = text_jobs.feed_articles(spark, odd()).toPandas()
    assert ded.n_rows.sum() == len(arts) and set(ded.url) == set(arts.url)


UPLOADS = [
    # Made-up uploads: month names with a category, dated lines with a
    # boolean column and a bad line, and a file with only a header.
    (1, "Category,Quantity,Total_Amount,Payment_Mode,Month\n"
        + "".join(f"{c},{q},{a},{p},{m}\n" for c, q, a, p, m in [
            ("Toys", 1, 10, "Card", "Jan"), ("Toys", 2, 30, "Cash", "Feb"),
            ("Books", 5, 5, "Card", "Jan"), ("Books", 1, 7, "Cash", "Mar"),
            ("Toys", 1, 12, "Card", "Mar"), ("Books", 2, 9, "Card", "Feb")] * 2)),
    (2, "Order Date,Units,Revenue,Returned\r\n2024-01-02,3,10.5,True\r\n2024-01-03,NA,2.5,false\r\n"
        "bad,line\r\n2024-01-02,1,1.0,TRUE\r\n"),
    (3, "A,B\n"),
]


def test_prediction_backtest_brute_force(spark):
    d = f"{data_root()}/sf0.01"
    got = {(r.run_id, r.product_no): r for r in prediction_backtest(spark, d).collect()}
    cur = latest(pdf(d, "purchases"))
    cur = cur[cur.sold_at.notna()].assign(period=lambda x: x.sold_at.dt.strftime("%Y-%m"))
    sums = cur.groupby(["store_id", "category", "period"]).total_amount.sum()
    parsed = text_jobs.parse_predictions(spark, d).toPandas()
    replies = pdf(d, "model_replies")
    runs = pdf(d, "analysis_runs")
    n = 0
    for run in runs[runs.store_id.notna()].itertuples():
        rep = replies[(replies.run_id == run.run_id) & (replies.kind == "prediction")]
        if rep.empty:
            continue
        rid = rep.sort_values(["received_at", "reply_id"]).reply_id.iloc[-1]
        rows = parsed[(parsed.reply_id == rid) & (parsed.status == "ok") & (parsed.product_no >= 1)
                      & parsed.predicted_change_percent.notna()]
        base = pd.Timestamp(run.as_of).strftime("%Y-%m")
        nxt = (pd.Timestamp(run.as_of).to_period("M") + 1).strftime("%Y-%m")
        for p in rows.itertuples():
            b = sums.get((run.store_id, p.product, base), 0.0)
            if b <= 0:
                assert (run.run_id, p.product_no) not in got
                continue
            x = sums.get((run.store_id, p.product, nxt), 0.0)
            g = got[(run.run_id, p.product_no)]
            assert abs(g.actual_change_pct - (x - b) / b * 100) < 1e-6
            n += 1
    assert n == len(got)
