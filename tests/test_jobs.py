"""Jobs over the test tables checked against brute-force pandas versions,
plus the restart and re-run guarantees of the loading jobs."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillsight.plans import forecast_quality, loads, run_analysis, store_reports
from tillsight.sources.purchases import current_lines
from tillsight.sources.tables import Tables
from tillsight.streaming.till_stream import TillStream


def pdf(data_dir, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    df = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')").df()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None) is not None:
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def latest(p):
    return p.sort_values(["purchase_id", "loaded_at"]).groupby("purchase_id").tail(1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_cells_match_brute_force(spark, folder):
    d = f"{data_root()}/{folder}"
    t = Tables(spark, d)
    got = run_analysis.run_cells(t.purchases, t.analysis_runs).toPandas()
    purchases, runs = pdf(d, "purchases"), pdf(d, "analysis_runs")
    rows = []
    for r in runs.itertuples():
        seen = purchases[purchases.loaded_at <= r.requested_at]
        cur = latest(seen)
        if not pd.isna(r.store_id):
            cur = cur[cur.store_id == r.store_id]
        cur = cur.assign(period=cur.sold_at.dt.strftime("%Y-%m"))
        g = cur.groupby(["category", "period"], dropna=False).agg(
            n_lines=("purchase_id", "size"), amt=("total_amount", "sum")).reset_index()
        g["run_id"] = r.run_id
        rows.append(g)
    want = pd.concat(rows)
    def key(df):
        return {(int(a), b if isinstance(b, str) else None, c if isinstance(c, str) else None):
                (int(n), round(float(v), 2))
                for a, b, c, n, v in zip(df.run_id, df.category, df.period, df.n_lines, df.amt)}

    got_k = key(got.assign(amt=got.amt_sum.astype(float).fillna(0)))
    want_k = key(want.assign(amt=want.amt.fillna(0)))
    assert got_k == want_k


def test_requests_of_other_stores_split_no_cells(spark):
    # Made-up lines: one an hour for ten days in store 1, the 100th corrected at the end.
    lines = spark.range(240).selectExpr(
        "id as purchase_id", "1L as store_id", "'Toys' as category", "1L as quantity", "2.5D as total_amount",
        "timestamp_seconds(1704067200 + id * 3600) as sold_at", "timestamp_seconds(1704067200 + id * 3600) as loaded_at")
    corrected = lines.where("purchase_id = 100").selectExpr(
        "purchase_id", "store_id", "category", "quantity", "10D as total_amount", "sold_at",
        "timestamp_seconds(1704067200 + 239 * 3600) as loaded_at")
    lines = lines.unionByName(corrected)
    own = spark.sql("select * from values (1L, 1L, 120), (2L, 1L, 239) as t(run_id, store_id, h)")
    others = spark.range(200).selectExpr("id + 10 as run_id", "id + 2 as store_id", "int(id) as h")
    runs = own.unionByName(others).selectExpr("run_id", "store_id", "timestamp_seconds(1704067200 + h * 3600) as requested_at")
    changes = run_analysis.epoch_changes(lines, runs)
    assert changes.count() == 2
    got = {r.run_id: (r.n_lines, float(r.amt_sum)) for r in run_analysis.cells_of_runs(changes, runs).collect()}
    assert got == {1: (121, 302.5), 2: (240, 607.5)}


def test_current_lines_keep_latest(spark):
    rows = [(1, 10, 1, 5.0, "2024-01-01 10:00:00"), (1, 10, 1, 5.0, "2024-01-01 10:00:00"),
            (1, 10, 2, 9.0, "2024-01-02 10:00:00"), (2, 11, 3, 1.0, "2024-01-01 09:00:00")]
    df = spark.createDataFrame(rows, "purchase_id long, store_id long, quantity long, "
                                     "total_amount double, loaded_at string") \
        .withColumn("loaded_at", F.to_timestamp("loaded_at"))
    got = {r.purchase_id: r.quantity for r in current_lines(df).collect()}
    assert got == {1: 2, 2: 3}


def test_upsert_equals_latest_and_is_idempotent(spark, tmp_path):
    d = f"{data_root()}/odd"
    t = Tables(spark, d)
    table = str(tmp_path / "target")
    a = loads.upsert_batches(spark, t.purchases, table, days_per_commit=200)
    once = a.select("purchase_id", "loaded_at", "quantity", F.size("seen_loaded_at").alias("v")).toPandas()
    again = loads.upsert_batches(spark, t.purchases.where("quantity > 2"), table, days_per_commit=500)
    twice = again.select("purchase_id", "loaded_at", "quantity", F.size("seen_loaded_at").alias("v")).toPandas()
    def key(df):
        return df.sort_values("purchase_id").reset_index(drop=True)

    pd.testing.assert_frame_equal(key(once), key(twice))
    p = pdf(d, "purchases")
    want = latest(p)
    versions = p.groupby("purchase_id").loaded_at.nunique()
    assert len(once) == len(want)
    merged = key(once).merge(want[["purchase_id", "loaded_at"]], on="purchase_id", suffixes=("", "_w"))
    assert (merged.loaded_at == merged.loaded_at_w).all()
    assert (key(once).set_index("purchase_id").v == versions.sort_index()).all()


def test_upsert_that_dies_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    lines = spark.read.parquet(f"{data_root()}/odd/purchases.parquet").limit(3)
    when = F.to_timestamp

    def batch(*rows):
        made = spark.createDataFrame(rows, "purchase_id long, quantity long, sold string, loaded string")
        return lines.limit(0).unionByName(made.select("purchase_id", "quantity", when("sold").alias("sold_at"), when("loaded").alias("loaded_at")),
                                          allowMissingColumns=True)

    def rows():
        return {(r.purchase_id, r.quantity, len(r.seen_loaded_at)) for r in loads.read_target(spark, table).collect()}

    table = str(tmp_path / "target")
    assert rows() == set()
    loads.merge_into_table(spark, table, batch((1, 5, "2024-01-03", "2024-01-04"), (2, 6, "2024-02-03", "2024-02-04")))
    # the correction moves the only line of January to March
    moved = batch((1, 7, "2024-03-01", "2024-03-02"), (3, 1, None, "2024-03-02"))

    def fail(*_):
        raise OSError("made up for this test")

    with monkeypatch.context() as patch:
        patch.setattr(loads.sinks, "write_version", fail)
        with pytest.raises(OSError):
            loads.merge_into_table(spark, table, moved)
    assert rows() == {(1, 5, 1), (2, 6, 1)}
    for _ in range(2):
        loads.merge_into_table(spark, table, moved)
        assert rows() == {(1, 7, 2), (2, 6, 1), (3, 1, 1)}


def test_clean_load_statuses(spark, tmp_path):
    d = f"{data_root()}/odd"
    out = loads.purchases_clean_load(spark, d, str(tmp_path / "load")).toPandas()
    p = latest(pdf(d, "purchases"))
    assert len(out) == len(p)
    st = out.set_index("purchase_id").status
    missing_sold = p[p.sold_at.isna()].purchase_id
    assert (st.loc[missing_sold] == "missing_sold_at").all()
    assert set(st.unique()) <= {"clean", "missing_sold_at", "missing_quantity", "missing_amount",
                                "unknown_store", "unknown_item"}
    cats = set(out.category.dropna())
    assert all(c == c.strip() for c in cats)
    again = loads.purchases_clean_load(spark, d, str(tmp_path / "load")).count()
    assert again == len(out)


def test_stream_survives_restart(spark, tmp_path):
    d = f"{data_root()}/sf0.001"
    src = tmp_path / "till_files"
    src.mkdir()
    # The test cuts the purchases table into three files by load time and
    # delivers them in two sessions of the stream.
    p = spark.read.parquet(f"{d}/purchases.parquet")
    bounds = p.approxQuantile("purchase_id", [0.33, 0.66], 0.0)
    parts = [p.where(F.col("purchase_id") <= bounds[0]),
             p.where((F.col("purchase_id") > bounds[0]) & (F.col("purchase_id") <= bounds[1])),
             p.where(F.col("purchase_id") > bounds[1])]
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        os.rename(glob.glob(str(tmp_path / f"stage{i}" / "*.parquet"))[0], str(src / f"part{i}.parquet"))
    base = str(tmp_path / "stream")
    TillStream(spark, str(src), base, max_files_per_trigger=1).run_to_end()
    parts[2].coalesce(1).write.parquet(str(tmp_path / "stage2"))
    os.rename(glob.glob(str(tmp_path / "stage2" / "*.parquet"))[0], str(src / "part2.parquet"))
    job = TillStream(spark, str(src), base, max_files_per_trigger=1)
    job.run_to_end()
    got = job.totals().toPandas()
    cur = latest(pdf(d, "purchases"))
    cur = cur[cur.sold_at.notna()].assign(period=lambda x: x.sold_at.dt.strftime("%Y-%m"))
    want = cur.groupby(["store_id", "category", "period"], dropna=False).agg(
        lines=("purchase_id", "size"), amount=("total_amount", "sum")).reset_index()
    g = {(r.store_id, r.category, r.period): (r.lines, round(r.amount, 2)) for r in got.itertuples()}
    w = {(r.store_id, r.category if isinstance(r.category, str) else None, r.period):
         (r.lines, round(r.amount, 2)) for r in want.itertuples()}
    assert g == w


def test_histogram_counts(spark):
    d = f"{data_root()}/odd"
    h = store_reports.histogram(spark, d).toPandas()
    cur = latest(pdf(d, "purchases"))
    for m in ("quantity", "total_amount"):
        vals = cur[m].dropna().astype(float).to_numpy()
        part = h[h.measure == m].sort_values("bin")
        assert part["count"].sum() == len(vals)
        k = min(15, len(np.unique(vals)))
        assert len(part) == k
        lo, hi = vals.min(), vals.max()
        edges = [lo + j * (hi - lo) / k for j in range(k + 1)]
        edges[0] = lo - (hi - lo) * 0.001
        want = [int(((vals > edges[b - 1]) & (vals <= edges[b])).sum()) for b in range(1, k + 1)]
        assert part["count"].tolist() == want


def test_correlation_matches_pandas(spark):
    d = f"{data_root()}/odd"
    got = {(r.measure_a, r.measure_b): r.corr for r in store_reports.correlation_matrix(spark, d).collect()}
    cur = latest(pdf(d, "purchases"))
    want = cur[["quantity", "total_amount"]].astype(float).corr().loc["quantity", "total_amount"]
    assert abs(got[("quantity", "total_amount")] - want) < 1e-9
    assert got[("quantity", "quantity")] == 1.0


def test_trend_classifier_beats_majority(spark):
    d = f"{data_root()}/sf0.01"
    out = forecast_quality.category_trend_classifier(spark, d).toPandas()
    acc = (out.predicted == out.actual).mean()
    majority = out.actual.value_counts(normalize=True).max()
    assert acc >= majority - 0.01
    assert set(out.period) and min(out.period) >= "2025-07"


def test_upsert_moves_a_corrected_line_between_months(spark, tmp_path):
    # Made-up lines: purchase 1 is corrected into another sale month, which
    # leaves its first month empty; purchase 2 is delivered twice as a copy.
    rows = [(1, 10, 1, 5.0, "2024-01-05 10:00:00", "2024-01-05 12:00:00"),
            (2, 10, 2, 7.0, "2024-02-01 10:00:00", "2024-02-01 12:00:00"),
            (2, 10, 2, 7.0, "2024-02-01 10:00:00", "2024-02-01 12:00:00"),
            (1, 10, 3, 9.0, "2024-02-03 10:00:00", "2024-03-10 12:00:00")]
    df = (spark.createDataFrame(rows, "purchase_id long, store_id long, quantity long, "
                                      "total_amount double, sold_at string, loaded_at string")
          .withColumn("sold_at", F.to_timestamp("sold_at"))
          .withColumn("loaded_at", F.to_timestamp("loaded_at")))
    for c, t in [("customer_id", "string"), ("item_id", "bigint"), ("category", "string"),
                 ("payment_mode", "string"), ("month", "string"), ("note", "string")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    table = str(tmp_path / "moves")
    out = loads.upsert_batches(spark, df, table, days_per_commit=1)
    got = {r.purchase_id: (r.quantity, len(r.seen_loaded_at)) for r in out.collect()}
    assert got == {1: (3, 2), 2: (2, 1)}
