"""Studies of past sales on small worked examples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillsight.plans import sales_studies as S
from tillsight.plans.run_analysis import full_analysis_run


def test_forecasts_use_earlier_months_only(spark):
    sales = [100.0, 130.0, 90.0, 170.0, 160.0, 210.0, 205.0, 190.0]
    months = spark.createDataFrame([(7, i, y) for i, y in enumerate(sales)], "store_id long, period_idx int, actual double")
    got = {(r.k, r.step): (r.forecast, r.margin, r.actual) for r in S.forecast_errors(months, ["store_id"]).collect()}
    expected = {}
    for k in range(3, 8):
        slope, start = np.polyfit(range(k), sales[:k], 1)
        error = np.sqrt(sum((y - start - slope * i) ** 2 for i, y in enumerate(sales[:k])) / max(k - 2, 1))
        for step in range(1, min(3, k // 3) + 1):
            if k - 1 + step < 8:
                expected[k, step] = (start + slope * (k - 1 + step), 1.96 * error, sales[k - 1 + step])
    assert got.keys() == expected.keys()
    assert all(np.allclose(got[x], expected[x]) for x in expected)


def test_changed_anomalies(spark):
    runs = spark.createDataFrame([(1, None), (2, 1), (3, 2)], "run_id long, previous_run_id long")
    found = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (2, "c"), (2, "d")], "run_id long, what string")
    got = {r.run_id: (r.new_anomalies, r.resolved_anomalies) for r in S.anomaly_changes(found, runs).collect()}
    assert got == {2: (2, 1), 3: (0, 3)}


def test_labels_find_the_usual_spelling(spark):
    labels = spark.createDataFrame([("café ",), ("CAFÉ",), ("Tea",), ("tea ",), ("Soap",)], "label string")
    master = spark.createDataFrame([("Café",), ("Tea",), ("tea",), ("tea",), ("Toys",), (None,)], "category string")
    got = {r.label: r.category for r in S.label_categories(labels, master).collect()}
    assert got == {"café ": "Café", "CAFÉ": "Café", "Tea": "tea", "tea ": "tea", "Soap": None}


def test_one_return_among_few_lines_is_usual(spark):
    rows = [("few", 2, 1), ("many", 400, 40), ("as always", 400, 8), ("none", 10, 0), ("rest", 9_000, 130)]
    got = S.flag_unusual_returns(spark.createDataFrame(rows, "item string, n_lines long, n_returns long")).collect()
    assert {r.item for r in got if r.unusual} == {"many"}


def test_new_stores_beside_mature_ones(spark):
    rows = [(1, "n", "2024-05", 3, 50), (2, "n", "2024-05", 12, 80), (3, "n", "2024-05", 40, 120), (4, "s", "2024-05", 0, 9), (5, "n", "2024-06", 11, 10), (6, "n", "2024-06", 30, -5)]
    months = spark.createDataFrame(rows, "store_id long, region string, period string, age int, amount long").withColumn("amount", F.col("amount").cast("decimal(20,2)"))
    got = {r.store_id: (r.n_mature, r.mature_amount, r.effect_pct) for r in S.opening_effect(months).collect()}
    assert got == {1: (2, 100.0, 50.0), 4: (0, None, None), 5: (1, -5.0, 0.0)}


def test_studies_of_a_data_folder(spark):
    folder = f"{data_root()}/sf0.001"
    labels = S.category_label_map(spark, folder).collect()
    assert labels and len({r.label for r in labels}) == len(labels)
    returns = S.item_return_rates(spark, folder)
    assert returns.where("unusual is null or (unusual and n_returns = 0) or n_returns > n_lines").count() == 0
    accuracy = S.trend_forecast_accuracy(spark, folder)
    assert accuracy.where("step not between 1 and 3 or n_forecasts < 1 or abs(mean_error) > mean_abs_error + 0.001").count() == 0
    assert S.store_opening_effect(spark, folder).where("age not between 0 and 11").count() == 0
    changes = S.run_changes(spark, folder)
    assert changes.where("previous_run_id is null and new_anomalies is not null or previous_run_id is not null and new_anomalies is null").count() == 0


def test_full_run_writes_charts_and_models(spark, tmp_path):
    folder = f"{data_root()}/sf0.001"
    summary = full_analysis_run(spark, folder, str(tmp_path))
    charts, models = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("charts", "models"))
    scored = {r.run_id: r["count"] for r in models.groupBy("run_id").count().collect()}
    assert scored == {r.run_id: r.n_categories for r in summary.where("n_categories > 0").collect()}
    bars = charts.where("chart_no = 0").groupBy("run_id").agg(F.sum("value").alias("value"), F.count("*").alias("n"))
    assert {r.run_id: r.n for r in bars.collect()} == scored
    by_mode = charts.where("chart_no = 7").select("run_id").distinct()
    assert by_mode.count() == len(scored)
