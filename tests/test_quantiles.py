"""The bucketed exact median against numpy on made-up groups: a hot value
holding a third of the rows, ties, a single value, even and odd counts."""

from __future__ import annotations

import numpy as np

from tillsight.operators.quantiles import exact_median


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        "hot": np.concatenate([np.full(3000, 7.0), rng.normal(0, 50, 6000).round(2)]),
        "ties": rng.integers(0, 5, 1001).astype(float),
        "one": np.array([42.0]),
        "even": rng.exponential(10, 2000).round(3),
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", buckets=16).collect()}
    for g, vals in groups.items():
        assert got[g] == float(np.median(vals)), g


def test_ranked_running_sum_matches_a_full_sort(spark):
    from tillsight.operators.quantiles import ranked_running_sum
    rng = np.random.default_rng(5)
    rows = [("g1", i, float(v)) for i, v in enumerate(np.concatenate(
        [np.full(500, 3.0), rng.integers(0, 100, 1500).astype(float)]))]
    rows += [("g2", i, float(v)) for i, v in enumerate(rng.normal(50, 20, 800).round(1))]
    df = spark.createDataFrame(rows, "g string, k long, v double").repartition(5)
    got = ranked_running_sum(df, ["g"], "v", "k", buckets=8).toPandas()
    for g, part in got.groupby("g"):
        want = part.sort_values(["v", "k"], ascending=[False, True]).reset_index(drop=True)
        want["r"] = range(1, len(want) + 1)
        want["cum"] = want.v.cumsum()
        got_sorted = part.sort_values("rank").reset_index(drop=True)
        assert got_sorted["rank"].tolist() == want.r.tolist()
        assert got_sorted.k.tolist() == want.k.tolist()
        assert np.allclose(got_sorted.running.to_numpy(), want.cum.to_numpy())
