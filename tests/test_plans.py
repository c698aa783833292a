"""Physical plans stay on the JVM and read only what they use."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from tillsight.plans import inventory_plans, store_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(text: str) -> set[str]:
    """Column names listed by the plan's Parquet scans."""
    cols = set()
    for line in text.split("\n"):
        if "FileScan parquet [" in line:
            inner = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
            cols |= {c.split("#")[0] for c in inner.split(",")}
    return cols


@pytest.mark.parametrize("job", [store_reports.pareto_abc, store_reports.category_stats,
                                 store_reports.store_cells,
                                 store_reports.sensitivity, inventory_plans.item_daily_demand])
def test_no_python_and_pruned_scan(spark, job):
    text = plan_text(job(spark, f"{data_root()}/sf0.001"))
    cols = scanned_columns(text)
    assert "purchase_id" in cols and "loaded_at" in cols
    assert not cols & {"note", "customer_id", "month"}
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_dedupe_keeps_one_row_per_key_before_the_shuffle(spark):
    text = plan_text(store_reports.pareto_abc(spark, f"{data_root()}/sf0.001"))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [
    store_reports.period_totals, store_reports.category_period_series, store_reports.category_crosstab,
    store_reports.category_breakdown, store_reports.concentration_hhi, store_reports.dimension_concentration,
    store_reports.growth_rates, store_reports.growth_anomalies, store_reports.moving_average,
    store_reports.trend_fit, store_reports.trend_fitted, store_reports.trend_forecast,
    store_reports.period_comparison, store_reports.period_comparison_overall,
    store_reports.region_risk_scores, store_reports.store_concentration_ranking])
def test_branches_start_from_stored_cells(spark, job):
    """The one scan of the lines is over when the cells are stored."""
    text = plan_text(job(spark, f"{data_root()}/sf0.001"))
    assert "purchase_id" not in scanned_columns(text)
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
