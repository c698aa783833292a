"""Store dashboards hold the same rows as the reports they are made of."""

from __future__ import annotations

from collections import defaultdict

from tests.conftest import data_root
from tillsight.plans import store_reports as S
from tillsight.plans.dashboards import nested_charts, store_dashboards


def test_charts_keep_gaps_and_order(spark):
    points = spark.createDataFrame(
        [(1, 2, "line", "b", "Feb", 1, 4.0), (1, 2, "line", "a", "Jan", 0, 1.0), (1, 2, "line", "a", "Feb", 1, 2.0), (1, 1, "pie", "all", "x", 0, 9.0)],
        "store_id long, chart_no int, chart_type string, series string, label string, label_idx int, value double")
    first, second = nested_charts(points).first()["charts"]
    assert (first["chart_no"], first["labels"]) == (1, ["x"])
    assert second["labels"] == ["Jan", "Feb"]
    assert [(d["label"], d["data"]) for d in second["datasets"]] == [("a", [1.0, 2.0]), ("b", [None, 4.0])]


def test_parts_equal_their_reports(spark):
    folder = f"{data_root()}/odd"
    found = {r["store_id"]: r for r in store_dashboards(spark, folder).collect()}
    assert {i: tuple(r["kpis"]) for i, r in found.items()} == {r["store_id"]: (r["total_1"], r["total_2"], r["ratio"]) for r in S.kpi_totals(spark, folder).collect()}
    messages = defaultdict(list)
    for r in S.anomaly_feed(spark, folder).orderBy("store_id", "seq").collect():
        messages[r["store_id"]].append(r["message"])
    assert {i: [a["message"] for a in r["anomalies"]] for i, r in found.items()} == {i: messages[i] for i in found}
    values = sum(x is not None for r in found.values() for c in r["charts"] for d in c["datasets"] for x in d["data"])
    assert values == S.chart_datasets(spark, folder).where("value is not null").count()
