"""Fixed-decimal printing agrees with C/Python formatting, ties included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillsight.functions import fixed


def test_fixed_matches_python(spark):
    rnd = random.Random(11)
    values = [1681.25, 0.25, -0.25, 0.15, 0.35, 2.675, -33.333, 46.45, -0.04, 0.0, -0.0, 600.0,
              1e-9, -1e-9, 99.95, 12345.65, 0.05, -0.05]
    values += [round(rnd.uniform(-5000, 5000), rnd.randint(0, 4)) for _ in range(3000)]
    values += [rnd.uniform(-100, 100) for _ in range(2000)]
    values += [k / 20 for k in range(-400, 400)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", fixed("v", 1).alias("a"), fixed("v", 2).alias("b"),
                     fixed("v", 1, plus=True).alias("c")).collect()
    for r in rows:
        assert r.a == f"{r.v:.1f}", (r.v, r.a)
        assert r.b == f"{r.v:.2f}", (r.v, r.b)
        assert r.c == f"{r.v:+.1f}", (r.v, r.c)
    assert df.select(fixed(F.lit(None).cast("double"))).first()[0] is None
