"""Analysing an arbitrary table through detected or given roles: a small
made-up sales sheet with month names, like a typical till export."""

from __future__ import annotations

from tillsight.operators import cells as C
from tillsight.operators import models as M
from tillsight.operators.roles import Roles, analysis_cells, detect_roles

ROWS = [("CU%03d" % i, cat, q, amt, pay, mon)
        for i, (cat, q, amt, pay, mon) in enumerate([
            ("Clothing", 2, 120, "Card", "Jan"), ("Clothing", 1, 80, "Cash", "Feb"),
            ("Groceries", 5, 40, "UPI", "Jan"), ("Groceries", 3, 30, "Card", "Mar"),
            ("Home", 1, 300, "Cash", "Feb"), ("Home", 2, 250, "UPI", "Mar"),
            ("Clothing", 4, 200, "Card", "Mar"), ("Groceries", 6, 55, "Cash", "Feb"),
        ] * 3)]


def sheet(spark):
    return spark.createDataFrame(ROWS, "Customer_ID string, Category string, Quantity long, "
                                       "Total_Amount long, Payment_Mode string, Month string")


def test_detect_roles(spark):
    r = detect_roles(sheet(spark))
    assert r == Roles(m1="Quantity", m2="Total_Amount", c1="Category", c2="Payment_Mode", t="Month")


def test_models_on_detected_roles(spark):
    df = sheet(spark)
    cells = analysis_cells(df, Roles(m1="Total_Amount", m2="Quantity", c1="Category", t="Month"))
    seg = ["segment"]
    pareto = {r.category: r for r in M.pareto_abc(cells, seg).collect()}
    assert pareto["Home"].rank == 1 and pareto["Home"].value == 1650.0
    assert pareto["Groceries"].tier == "C"
    series = C.monthly_series(cells, seg, overall_when_no_category=False)
    growth = {(r.category, r.period): round(r.growth_pct, 2)
              for r in C.growth_rates(series, seg).collect()}
    assert growth[("Clothing", "02")] == -33.33 and growth[("Home", "02")] == 0.0
    assert M.kpi_totals(cells, seg).first().total_1 == 3225.0
