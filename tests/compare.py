"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["purchases", "stores", "reporting_plans", "stock_items", "analysis_runs", "news_feeds", "model_replies",
          "report_docs", "csv_uploads"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6) -> list[str]:
    """Differences between the two results as messages (empty when equal)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    if sorted(cols) != sorted(expected.columns):
        return [f"columns differ: {cols} vs {list(expected.columns)}"]
    expected = expected[cols]
    if len(got) != len(expected):
        return [f"row count {len(got)} vs {len(expected)}"]
    key = [c for c in cols if got[c].dtype == object or str(got[c].dtype).startswith(("int", "bool"))]

    def sort(df):
        tmp = df.copy()
        for c in key:
            tmp[c] = tmp[c].map(lambda x: (x is None or (isinstance(x, float) and math.isnan(x)), str(x)))
        order = tmp.sort_values(key).index if key else tmp.index
        return df.loc[order].reset_index(drop=True)

    a, b = sort(got), sort(expected)
    problems = []
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                if (x is None) != (y is None):
                    problems.append(f"{c}[{i}]: {x!r} vs {y!r}")
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    problems.append(f"{c}[{i}]: {x!r} vs {y!r}")
            elif hasattr(x, "timestamp") and hasattr(y, "timestamp"):
                if pd.Timestamp(x).tz_localize(None) != pd.Timestamp(y).tz_localize(None):
                    problems.append(f"{c}[{i}]: {x!r} vs {y!r}")
            elif x != y:
                problems.append(f"{c}[{i}]: {x!r} vs {y!r}")
            if len(problems) > 5:
                return problems
    return problems
