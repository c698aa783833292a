"""Inputs that look almost right, made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillsight.operators.roles import Roles, analysis_cells


def test_fractions_survive_in_both_measures(spark):
    sheet = spark.createDataFrame([("a", 0.004, 0.4), ("a", 0.006, 0.4), ("a", 0.005, 0.4)], "kind string, cost double, share double")
    row = analysis_cells(sheet.withColumn("month", F.lit("May")), Roles(m1="cost", m2="share", c1="kind", t="month")).first()
    assert float(row.amt_sum) == 0.015 and abs(float(row.amt_sq) - 7.7e-5) < 1e-12 and float(row.qty_sum) == 1.2
