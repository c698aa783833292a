"""Models on a hand-built monthly series: the sample sales of five
categories over six months (quantities), checked against worked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillsight.operators import cells as C
from tillsight.operators import models as M

MONTHS = ["2024-01", "2024-02", "2024-03", "2024-04", "2024-05", "2024-06"]
SERIES = {
    "Clothing": [33, 22, 28, 41, 43, 28],
    "Electronics": [23, 4, 28, 4, 21, 10],
    "Groceries": [62, 76, 88, 74, 125, 74],
    "Home": [44, 24, 31, 14, 47, 17],
    "Personal Care": [11, 8, 25, 20, 26, 15],
}


@pytest.fixture(scope="module")
def cells(spark):
    rows = [(1, cat, m, 1, 1, float(v)) for cat, vals in SERIES.items() for m, v in zip(MONTHS, vals)]
    df = spark.createDataFrame(rows, "store_id long, category string, period string, n_lines long, "
                                     "amt_n long, v double")
    return df.select("store_id", "category", "period", "n_lines", "amt_n",
                     F.col("v").cast("decimal(20,2)").alias("amt_sum"),
                     (F.col("v") * F.col("v")).cast("decimal(38,4)").alias("amt_sq"),
                     F.lit(1).alias("qty_n"), F.lit(1).cast("decimal(38,0)").alias("qty_sum"),
                     F.lit(1).cast("decimal(38,0)").alias("qty_sq"))


def test_growth_rates(spark, cells):
    g = C.growth_rates(C.monthly_series(cells, ["store_id"], overall_when_no_category=False), ["store_id"])
    got = {(r.category, r.period_idx): round(r.growth_pct, 2) for r in g.collect()}
    assert [got[("Clothing", i)] for i in range(1, 6)] == [-33.33, 27.27, 46.43, 4.88, -34.88]
    assert [got[("Electronics", i)] for i in range(1, 6)] == [-82.61, 600.0, -85.71, 425.0, -52.38]


def test_growth_anomalies(spark, cells):
    g = C.growth_rates(C.monthly_series(cells, ["store_id"], overall_when_no_category=False), ["store_id"])
    a = M.growth_anomalies(g, ["store_id"]).collect()
    assert len(a) == 20 and sum(r.severity == "high" for r in a) == 14
    first = sorted(a, key=lambda r: (r.category, r.period_idx))[0]
    assert first.message == "Clothing showed a drop of -33.3% growth in total_amount"


def test_period_comparison(spark, cells):
    pc = {r.category: r for r in M.period_comparison(cells, ["store_id"]).collect()}
    assert (pc["Clothing"].period_1, pc["Clothing"].period_2) == (83.0, 112.0)
    assert round(pc["Clothing"].change_pct, 2) == 34.94 and pc["Clothing"].momentum == "Accelerating"
    assert round(pc["Home"].change_pct, 2) == -21.21 and pc["Home"].label_1 == "2024-01–2024-03"


def test_pareto_and_hhi(spark, cells):
    p = {r.category: r for r in M.pareto_abc(cells, ["store_id"]).collect()}
    assert p["Groceries"].rank == 1 and p["Groceries"].tier == "A"
    assert p["Electronics"].tier == "C"
    h = M.concentration_hhi(cells, ["store_id"]).first()
    assert h.band.startswith("Highly Concentrated")


def test_trend_and_forecast(spark, cells):
    chain = C.rollup(cells, ["period"]).withColumn("store_id", F.lit(1))
    fit = M.trend_fit(chain, ["store_id"]).first()
    assert round(fit.slope, 4) == 5.4857 and round(fit.intercept, 2) == 163.95
    assert round(fit.std_error, 2) == 51.85 and fit.trend == "growing"
    fc = sorted(M.trend_forecast(M.trend_fit(chain, ["store_id"]), ["store_id"]).collect(),
                key=lambda r: r.step)
    assert [round(r.value, 2) for r in fc] == [196.87, 202.35]
    assert round(fc[0].lower, 2) == 95.24 and round(fc[0].upper, 2) == 298.5
    ma = sorted(M.moving_average(chain, ["store_id"]).collect(), key=lambda r: r.period_idx)
    assert [round(r.moving_avg, 2) for r in ma] == [173.0, 153.5, 169.0, 162.33, 205.0, 186.33]


def test_straight_line_is_exact(spark):
    rows = [(1, "A", m, 1, 1, 100.0 * (i + 1)) for i, m in enumerate(MONTHS)]
    df = spark.createDataFrame(rows, "store_id long, category string, period string, n_lines long, "
                                     "amt_n long, v double") \
        .select("store_id", "category", "period", "n_lines", "amt_n",
                F.col("v").cast("decimal(20,2)").alias("amt_sum"),
                (F.col("v") * F.col("v")).cast("decimal(38,4)").alias("amt_sq"),
                F.lit(1).alias("qty_n"), F.lit(1).cast("decimal(38,0)").alias("qty_sum"),
                F.lit(1).cast("decimal(38,0)").alias("qty_sq"))
    fit = M.trend_fit(df, ["store_id"]).first()
    assert fit.slope == 100.0 and abs(fit.std_error) < 1e-9 and fit.trend == "growing"
    flat = df.withColumn("amt_sum", F.lit(5).cast("decimal(20,2)"))
    assert M.trend_fit(flat, ["store_id"]).first().trend == "flat"
