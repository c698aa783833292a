"""Analysis of uploaded files on a small file, made up for the test."""

from __future__ import annotations

import statistics

import pytest
from tillsight.operators.cells import category_cells
from tillsight.operators.roles import Roles, analysis_cells

SALES = [("Jan", "Tea", "True", 10, 4.0), ("Jan", "Soap", "False", 5, 1.0), ("Feb", "Tea", "TRUE", 30, 2.0), ("Feb", "Soap", "False", None, 8.0),
         ("Mar", "Tea", "False", 20, 0.5), ("Mar", "Soap", "True", 5, 0.5), ("Mar", "Soap", "True", 5, 0.5)]


def test_small_measures_keep_their_deviation(spark):
    table = spark.createDataFrame([("a", 0.004), ("a", 0.005), ("a", 0.006), ("b", 0.3), ("b", 0.3)], "kind string, size double")
    got = {r.category: r.amt_std for r in category_cells(analysis_cells(table, Roles(m1="size", c1="kind")), ["segment"]).collect()}
    assert got == {"a": pytest.approx(0.001), "b": 0}
