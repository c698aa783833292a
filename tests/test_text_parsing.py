"""Feeds, replies, CSV uploads and HTML bodies built by hand, with the
awkward cases each parser must survive.  All text here is made up for the
tests."""

from __future__ import annotations

import datetime as dt

from tillsight.operators import documents as D
from tillsight.operators import news as N

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def item(title=None, link=None, date=None, source=None):
    parts = ["<item>"]
    if title is not None:
        parts.append(f"<title>{title}</title>")
    if link is not None:
        parts.append(f"<link>{link}</link>")
    if date is not None:
        parts.append(f"<pubDate>{date}</pubDate>")
    if source is not None:
        parts.append(f'<source url="https://s.example.invalid">{source}</source>')
    parts.append("</item>")
    return "".join(parts)


def rss(*items):
    return ('<?xml version="1.0" encoding="UTF-8"?><rss version="2.0"><channel><title>t</title>'
            + "".join(items) + "</channel></rss>")


FEEDS = [
    # run 1: first feed has an item without a link (dropped alone), entities, a default source
    (1, 1, "Toys", 0, 200, rss(item("A &amp; B", "u1", "Sun, 03 Mar 2024 08:06:34 GMT", "Daily"),
                               item("No link", None, "Sun, 03 Mar 2024 08:06:34 GMT"),
                               item("Café", "u3", "not a date"),
                               item("Fourth", "u4", "Sun, 03 Mar 2024 08:06:34 GMT"))),
    (2, 1, "Books", 1, 429, "<html><body>Too many requests</body></html>"),
    # run 2: term feeds give nothing (cut off, empty), so the general search is used
    (3, 2, "Toys", 0, 200, rss(item("x", "u", "Sun, 03 Mar 2024 08:06:34 GMT"))[:60]),
    (4, 2, "Books", 1, 200, rss()),
    (5, 2, "business market", -1, 200, rss(*[item(f"G{i}", f"g{i}", "Mon, 04 Mar 2024 10:00:00 GMT")
                                             for i in range(7)])),
    # run 3: nothing usable at all
    (6, 3, "Toys", 0, 503, None),
]


def feeds_df(spark):
    rows = [(fid, rid, term, pos, T0 + dt.timedelta(minutes=fid), st, xml)
            for fid, rid, term, pos, st, xml in FEEDS]
    return spark.createDataFrame(rows, "feed_id long, run_id long, term string, position int, "
                                       "fetched_at timestamp, http_status int, xml string")


def test_feed_articles(spark):
    a = {(r.feed_id, r.item_no): r for r in N.feed_articles(feeds_df(spark)).collect()}
    assert set(a) == {(1, 1), (1, 3)}
    assert a[(1, 1)].title == "A & B" and a[(1, 1)].description == "A & B"
    assert a[(1, 1)].source == "Daily" and a[(1, 3)].source == "Google News"
    assert a[(1, 1)].published_at == dt.datetime(2024, 3, 3, 8, 6, 34)
    assert a[(1, 3)].published_at is None


def test_fallback_and_digest(spark):
    f = feeds_df(spark)
    fb = N.feed_fallback(f).collect()
    assert sorted(r.item_no for r in fb) == [1, 2, 3, 4, 5]
    assert {r.run_id for r in fb} == {2} and {r.n_articles for r in fb} == {5}
    assert {r.term for r in fb} == {"General Market"}
    news = N.market_news(f).collect()
    assert {r.run_id for r in news} == {1, 2}
    dg = {r.run_id: r for r in N.news_digest(f).collect()}
    assert dg[1].n_articles == 2 and dg[1].digest.startswith("- [Toys] A & B: A & B\n")
    assert dg[2].n_articles == 5
    assert dg[3].digest == "No recent news available." and dg[3].n_articles == 0
    assert N.news_digest(f, limit=3).where("run_id = 2").first().n_articles == 3


PRED_OK = ('{"overall_outlook": "Bullish", "confidence": "85%", "summary": "s", '
           '"product_predictions": [{"product": "Toys", "trend": "increasing", "confidence": 80, '
           '"predicted_change_percent": 10, "action": "increase_stock"}, '
           '{"product": null, "action": "decrease_stock", "reasoning": "why"}, '
           '{"product": "Books", "action": "maintain"}], "key_insights": ["a", "b"]}')


def replies_df(spark):
    rows = [
        (1, 10, "prediction", PRED_OK, None, T0),
        (2, 11, "prediction", "```json\n{\"overall_outlook\": \"bearish\"}\n```", None, T0),
        (3, 12, "prediction", '{"overall_outlook": "bearish", "confidence": 4', None, T0),
        (4, 13, "prediction", None, "timeout", T0),
        (5, 14, "prediction", "  {\"overall_outlook\": \"neutral\"}  ", None, T0),
        (6, 10, "scenario", '{"overall_risk": "low", "recommendation": "r", "product_impacts": '
                            '[{"product": "Toys", "sales_change_percent": -5}]}', None, T0),
        (7, 11, "scenario", "Sorry, I cannot help.", None, T0),
        (8, 10, "advice", '{"immediate_actions": [{"action": "act", "category": "Toys"}], '
                          '"sales_growth_strategies": [{"strategy": "s", "target_categories": ["A", "B"], '
                          '"estimated_impact_pct": 3.5}]}', None, T0),
        (9, 11, "advice", None, "boom", T0),
        (10, 10, "prediction", PRED_OK, None, T0 + dt.timedelta(seconds=1)),
    ]
    return spark.createDataFrame(rows, "reply_id long, run_id long, kind string, reply string, "
                                       "error string, received_at timestamp")


CSV_TEXT = ("\ufeffName,Qty,Price,Flag,Note\r\n"
            "Alpha,1,2.5,True,\"a, quoted\"\r\n"
            "Beta,NA,3,false,\"two\nlines with \"\"quote\"\"\"\r\n"
            "\r\n"
            "Gamma,3,N/A,TRUE,plain\r\n"
            "short,line\r\n")


def test_html_to_text(spark):
    body = ("<html><head><style>p{color:red}</style></head><body><h1>Title</h1>"
            "<table><tr><td>a</td><td>b</td></tr></table><ul><li>one</li><li>two &amp; more</li></ul>"
            "<script>var x = 1;</script></body></html>")
    docs = spark.createDataFrame([(1, "Hello — World", body), (2, "Long", "<p>" + "x" * 3000 + "</p>")],
                                 "doc_id long, subject string, body string")
    out = {r.doc_id: r for r in D.html_to_text(docs).collect()}
    assert out[1].text == "Title\na b\none\ntwo &amp; more\nvar x = 1;"
    assert out[1].body_text.endswith("(Rich HTML version safely compiled to: email_Hello__World.html)")
    assert not out[1].truncated
    assert out[2].truncated and out[2].body_text.endswith("...[REPORT TRUNCATED DUE TO URL LENGTH LIMITS]...")
    assert len(out[2].body_text) == 1700 + 2 + len("...[REPORT TRUNCATED DUE TO URL LENGTH LIMITS]...")


def test_latest_documents(spark):
    docs = spark.createDataFrame(
        [(1, "Report: A", "old", 1), (2, "Report A", "new", 5), (3, "Other", "x", 2)],
        "doc_id long, subject string, body string, seq long")
    got = {r.file_name: r for r in D.latest_documents(docs).collect()}
    assert got["email_Report_A.html"].body == "new" and got["email_Report_A.html"].writes == 2
    assert got["email_Other.html"].writes == 1
