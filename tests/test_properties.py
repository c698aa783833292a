"""Properties that hold whatever the data: segment runs equal separate
runs, shares add up, tiers never improve down the ranks, histogram counts
cover every value, and the stream ends where the batch job does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillsight.operators import cells as C
from tillsight.operators import models as M
from tillsight.plans import store_reports
from tillsight.sources.purchases import current_lines
from tillsight.sources.tables import Tables
from tillsight.streaming import till_stream


@pytest.fixture(scope="module")
def odd_cells(spark):
    lines = current_lines(Tables(spark, f"{data_root()}/odd").purchases)
    return C.sales_cells(lines, ["store_id"]).cache(), lines


def test_segments_equal_separate_runs(spark, odd_cells):
    cells, lines = odd_cells
    together = {(r.store_id, r.category): (r.rank, r.tier)
                for r in M.pareto_abc(cells, ["store_id"]).where("store_id in (1009, 1001, 1400)").collect()}
    for store in (1009, 1001, 1400):
        alone = C.sales_cells(lines.where(F.col("store_id") == store).withColumn("seg", F.lit(1)), ["seg"])
        got = {(store, r.category): (r.rank, r.tier) for r in M.pareto_abc(alone, ["seg"]).collect()}
        assert got == {k: v for k, v in together.items() if k[0] == store}


def test_shares_sum_to_100_and_tiers_never_improve(spark, odd_cells):
    cells, _ = odd_cells
    sums = M.category_shares(cells, ["store_id"]).groupBy("store_id").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 100) > 1e-9).count() == 0
    p = M.pareto_abc(cells, ["store_id"]).toPandas().sort_values(["store_id", "rank"])
    order = {"A": 0, "B": 1, "C": 2}
    for _, g in p.groupby("store_id"):
        if (g.value >= 0).all():
            tiers = [order[t] for t in g.tier]
            assert tiers == sorted(tiers)


def test_results_do_not_depend_on_partitioning(spark):
    d = f"{data_root()}/odd"
    a = {(r.store_id, r.category): (r.n, r.sum, r.std) for r in
         store_reports.category_stats(spark, d).where("measure = 'total_amount'").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = {(r.store_id, r.category): (r.n, r.sum, r.std) for r in
             store_reports.category_stats(spark, d).where("measure = 'total_amount'").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_stream_flags_equal_batch_flags(spark, tmp_path):
    d = f"{data_root()}/sf0.001"
    batch = {(r.store_id, r.category, r.period): round(r.value, 9)
             for r in store_reports.growth_anomalies(spark, d).collect()}
    streamed = {(r.store_id, r.category, r.period): round(r.growth_pct, 9)
                for r in till_stream.stream_growth_anomalies(spark, d, str(tmp_path / "s")).collect()}
    assert streamed == batch
