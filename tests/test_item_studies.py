"""Item planning studies against plain calculations."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillsight.plans import item_studies as S
from tillsight.plans.inventory_plans import item_replenishment_plan


def test_elasticity_equals_a_fit_with_all_constants(spark):
    draw = random.Random(5)
    rows = [(category, item, month, draw.gauss(item % 3, 0.3), draw.gauss(2, 1))
            for category in ("tea", "toys") for item in range(12) for month in range(9) if draw.random() < 0.6]
    # one item a month apart from all others, and a category with fixed prices
    rows += [("tea", 99, 40, 1.0, 2.0)] + [("soap", item, month, 1.0 + item, draw.random()) for item in range(3) for month in range(4)]
    table = spark.createDataFrame(rows, "category string, item_id long, month int, ln_p double, ln_q double")
    got = {r.category: r for r in S.elasticities(table).collect()}
    for category, own in pd.DataFrame(rows, columns=["category", "item", "month", "p", "q"]).groupby("category"):
        constants = pd.get_dummies(own[["item", "month"]].astype(str), dtype=float).to_numpy()
        p, q = (own[c] - constants @ np.linalg.lstsq(constants, own[c], rcond=None)[0] for c in ("p", "q"))
        assert (got[category].n_items, got[category].n_item_months) == (own["item"].nunique(), len(own))
        if category == "soap":
            assert got[category].elasticity is None and got[category].amount_effect_pct is None
        else:
            slope = p @ q / (p @ p)
            assert math.isclose(got[category].elasticity, slope, rel_tol=1e-9)
            assert math.isclose(got[category].amount_effect_pct, (1.1 ** (1 + slope) - 1) * 100, rel_tol=1e-9)


def test_price_elasticity_does_not_depend_on_currency(spark, tmp_path):
    folder = f"{data_root()}/odd"
    before = {r.category: r for r in S.price_elasticity(spark, folder).collect()}
    factor = F.when(F.col("item_id") % 2 == 0, 3.7).otherwise(1.0)
    for name, column in (("purchases", "total_amount"), ("stock_items", "price")):
        spark.read.parquet(f"{folder}/{name}.parquet").withColumn(column, F.col(column) * factor).write.parquet(f"{tmp_path}/{name}.parquet")
    after = {r.category: r for r in S.price_elasticity(spark, str(tmp_path)).collect()}
    assert before and before.keys() == after.keys()
    for category, row in before.items():
        assert row.n_item_months == after[category].n_item_months
        assert row.elasticity == pytest.approx(after[category].elasticity, rel=1e-6)


def played_by_hand(size, point, lead, sold):
    stock, due, orders, short, lost, served, held = point + size, [], 0, 0, 0, 0, 0
    for day, quantity in enumerate(sold):
        stock += size * due.count(day)
        due = [d for d in due if d > day]
        met = min(stock, quantity)
        stock -= met
        lost += quantity - met
        short += quantity > met
        served += max(met, 0)
        held += stock
        if stock + size * len(due) <= point:
            orders += 1
            due.append(day + lead)
    return orders, short, lost, served, held


def test_replay_day_by_day(spark):
    draw = random.Random(3)
    plans = [(1, 1, 0, 1), (2, 5, 3, 2), (3, 40, 20, 9), (4, 3, 10, 200), (5, 7, 0, 60)]
    sold = {item: [draw.choice([0, 0, 1, 2, 9, -3]) for _ in range(60)] for item, *_ in plans}
    sold[1][0] = sold[2][59] = 4                 # the first and last day of all sales
    first = dt.date(2024, 2, 1)
    daily = [(item, first + dt.timedelta(day), q) for item, row in sold.items() for day, q in enumerate(row) if q]
    got = S.replay_stock(spark.createDataFrame(plans, "item_id long, order_size long, order_point long, lead long"),
                         spark.createDataFrame(daily, "item_id long, day date, q long")).collect()
    assert {r.item_id: (r.n_orders, r.short_days, r.lost_units, r.served_units, r.stock_days) for r in got} == {
        item: played_by_hand(size, point, lead, sold[item]) for item, size, point, lead in plans}
    assert {r.n_days for r in got} == {60}


def test_replay_covers_every_item_with_a_plan(spark):
    folder = f"{data_root()}/sf0.001"
    got = S.replenishment_replay(spark, folder)
    planned = item_replenishment_plan(spark, folder).where("eoq_valid and reorder_point is not null")
    assert sorted(r.item_id for r in got.collect()) == sorted(r.item_id for r in planned.collect())
    assert got.where("served_pct is null or served_pct not between 0 and 100 or mean_stock < 0 or cost < 0").count() == 0


def test_forecast_beats_last_years_mean_and_ignores_later_sales(spark, tmp_path):
    folder = f"{data_root()}/sf0.01"
    before = S.item_demand_forecast(spark, folder).toPandas()
    items = spark.read.parquet(f"{folder}/stock_items.parquet")
    assert len(before) == 3 * items.count() and before["forecast"].min() >= 0
    lines = S.current_lines(spark.read.parquet(f"{folder}/purchases.parquet"))
    past = lines.where("sold_at >= '2024-10-01' and sold_at < '2025-10-01'").groupBy("item_id").agg(F.sum("quantity").alias("year")).toPandas()
    plain = before.merge(past, "left", on="item_id").fillna({"year": 0})
    assert (before["forecast"] - before["actual"]).abs().sum() <= 1.02 * (plain["year"].clip(lower=0) / 12 - plain["actual"]).abs().sum()

    items.write.parquet(f"{tmp_path}/stock_items.parquet")
    later = F.when(F.col("sold_at") >= "2025-10-01", F.col("quantity") * 5 + 1).otherwise(F.col("quantity"))
    spark.read.parquet(f"{folder}/purchases.parquet").withColumn("quantity", later).write.parquet(f"{tmp_path}/purchases.parquet")
    after = S.item_demand_forecast(spark, str(tmp_path)).toPandas()
    both = before.merge(after, on=["item_id", "period"])
    assert (both["forecast_x"] == both["forecast_y"]).all() and (both["actual_x"] != both["actual_y"]).any()


def test_forecast_without_sales(spark):
    items = spark.createDataFrame([(1,), (2,)], "item_id long")
    nothing = spark.createDataFrame([], "item_id long, ago int, q long")
    assert {(r.item_id, r.step, r.forecast) for r in S.demand_forecast(items, nothing).collect()} == {(i, s, 0.0) for i in (1, 2) for s in range(3)}
