"""Each store's whole dashboard as one nested document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import sinks
from tillsight.operators import cells as C
from tillsight.operators import models as M
from tillsight.plans.store_reports import STORE, chart_datasets_from_cells, decision_support_from_cells, store_cells
from tillsight.session import checkpointed, work_dir


def listed(rows: DataFrame, name: str, order: str, fields: list[str]) -> DataFrame:
    """A list of each store's rows, in the order of one column."""
    row = F.struct(F.col(order).alias("place"), F.struct(*fields).alias("row"))
    return rows.groupBy("store_id").agg(F.transform(F.array_sort(F.collect_list(row)), lambda x: x["row"]).alias(name))


def nested_charts(points: DataFrame) -> DataFrame:
    """Chart points as charts with labels and one list of values for each series,
    null where a series has no value at a label."""
    chart = ["store_id", "chart_no", "chart_type"]
    series = points.groupBy(*chart, "series").agg(F.collect_list(F.struct("label_idx", "label", "value")).alias("points"))
    charts = series.groupBy(*chart).agg(F.array_sort(F.collect_list(F.struct("series", "points"))).alias("all"))
    in_order = F.array_sort(F.flatten(F.transform("all", lambda s: F.transform(s["points"], lambda p: F.struct(p["label_idx"], p["label"])))))
    charts = charts.withColumn("labels", F.array_distinct(F.transform(in_order, lambda p: p["label"])))

    def values(of: Column) -> Column:
        return F.transform("labels", lambda label: F.get(F.filter(of, lambda p: p["label"] == label), 0)["value"])

    datasets = F.transform("all", lambda s: F.struct(s["series"].alias("label"), values(s["points"]).alias("data")))
    return listed(charts.withColumn("datasets", datasets), "charts", "chart_no", ["chart_no", "chart_type", "labels", "datasets"])


def store_dashboards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headline totals, charts, anomalies, scores and forecast of every store,
    written as one JSON document (a line) for each.

    Till lines are read once; every part comes from the same stored sales cells."""
    by_mode = store_cells(spark, data_dir, ("category", "payment_mode"), reuse=True)
    cells = checkpointed(C.rollup(by_mode, ["store_id", "category", "period"]))
    growth = C.growth_rates(C.monthly_series(cells, STORE, overall_when_no_category=False), STORE)
    anomalies = M.anomaly_feed(M.growth_anomalies(growth, STORE), M.variance_anomalies(cells, STORE), STORE)
    lists = [
        nested_charts(chart_datasets_from_cells(by_mode)),
        listed(anomalies, "anomalies", "seq", ["type", "category", "severity", "value", "message"]),
        listed(decision_support_from_cells(cells, STORE), "scorecard", "category",
               ["category", "tier", "decision_rank", "sensitivity_score", "risk_score", "risk_level", "change_pct", "momentum"]),
        listed(M.forecast_series(cells, STORE), "forecast", "period_idx", ["period", "actual", "fitted", "moving_avg", "lower", "upper"])]
    out = M.kpi_totals(cells, STORE).select("store_id", F.struct("total_1", "total_2", "ratio").alias("kpis"))
    for part in lists:
        name = part.columns[-1]
        out = out.join(part, "store_id", "left").withColumn(name, F.coalesce(name, F.array().cast(part.schema[name].dataType)))
    out = (out.join(M.concentration_hhi(cells, STORE).select("store_id", "hhi"), "store_id", "left")
           .join(M.trend_fit(cells, STORE).select("store_id", "trend"), "store_id", "left"))
    path = sinks.write_json_lines(out, out_dir or work_dir(spark, "store_dashboards"))
    return spark.read.schema(out.schema).json(path)
