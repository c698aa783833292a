"""Studies of past sales: how well forecasts held, what changed between
analysis runs, how new stores start, which items come back, and which
category a typed label means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight import sinks
from tillsight.functions import MONEY, utc_date, utc_month
from tillsight.operators import cells as C
from tillsight.operators import models as M
from tillsight.plans.loads import nfc, strip_space
from tillsight.plans.run_analysis import RUN, run_cells
from tillsight.plans.store_reports import STORE, run_summary_from_cells, store_cells, store_lines
from tillsight.session import checkpointed, work_dir
from tillsight.sources.tables import Tables

HALF_CENT = 0.005
NORMAL_95 = 1.96


def forecast_errors(months: DataFrame, by: list[str]) -> DataFrame:
    """Every forecast that a straight line through the first k months would
    have given, beside what came: ``k, step, forecast, margin, actual``.

    months: ``period_idx`` and ``actual`` of each segment.  The line of each k
    comes from running sums over the segment's months, so all lines cost one
    pass; steps reach a third of k, from one to three months."""
    so_far = Window.partitionBy(*by).orderBy("period_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = Window.partitionBy(*by).orderBy("period_idx")
    x, y = F.col("period_idx").cast("double"), F.col("actual")
    # sums around the first month keep their digits when sales are large
    from_first = y - F.first(y).over(so_far)
    sums = months.select(
        *by, "period_idx", from_first.alias("rise"), F.first(y).over(so_far).alias("first"),
        F.array(*[F.lead("actual", step).over(ahead) for step in (1, 2, 3)]).alias("later"))
    rise = F.col("rise")
    sums = sums.select("*", F.sum(rise).over(so_far).alias("sy"), F.sum(x * rise).over(so_far).alias("sxy"), F.sum(rise * rise).over(so_far).alias("syy"))
    k = F.col("k")
    mean_x = (k - 1) / 2
    sxx = k * (k * k - 1) / 12
    slope = (F.col("sxy") - mean_x * F.col("sy")) / sxx
    left = F.greatest(F.col("syy") - F.col("sy") * F.col("sy") / k - slope * slope * sxx, F.lit(0.0))
    fitted = (sums.withColumn("k", (F.col("period_idx") + 1).cast("double")).where("k >= 3")
              .select(*by, k.cast("int").alias("k"), "later", slope.alias("slope"), (F.col("first") + F.col("sy") / k - slope * mean_x).alias("start"),
                      (NORMAL_95 * F.sqrt(left / F.greatest(k - 2, F.lit(1)))).alias("margin")))
    steps = F.least(F.lit(3), F.floor(k / 3)).cast("int")
    return (fitted.select("*", F.posexplode(F.slice("later", F.lit(1), steps)).alias("at", "actual")).where("actual is not null")
            .select(*by, "k", (F.col("at") + 1).alias("step"), "actual", "margin",
                    (F.col("start") + F.col("slope") * (k + F.col("at"))).alias("forecast")))


def trend_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and step, how far monthly trend forecasts missed, and how often
    their 95% band held."""
    months = M.segment_monthly_totals(store_cells(spark, data_dir, (), reuse=True), STORE)
    off = F.col("forecast") - F.col("actual")
    return forecast_errors(months, ["store_id"]).groupBy("store_id", "step").agg(
        F.count("*").alias("n_forecasts"), F.avg(off).alias("mean_error"), F.avg(F.abs(off)).alias("mean_abs_error"),
        F.avg(F.when(F.col("actual") > 0, F.abs(off) / F.col("actual") * 100)).alias("mean_abs_pct_error"),
        F.avg(F.when(F.abs(off) <= F.col("margin") + HALF_CENT, 100.0).otherwise(0.0)).alias("band_pct"))


def anomaly_changes(found: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, new_anomalies, resolved_anomalies`` against each run's
    ``previous_run_id``.

    found: ``run_id`` and ``what``, which names an anomaly whatever its size."""
    pairs = runs.where("previous_run_id is not null").select("run_id", "previous_run_id")
    now = found.join(pairs, "run_id").select("run_id", "what", F.lit(1).alias("side"))
    before = (found.withColumnRenamed("run_id", "previous_run_id").join(pairs, "previous_run_id").select("run_id", "what", F.lit(2).alias("side")))
    sides = now.unionByName(before).distinct().groupBy("run_id", "what").agg(F.sum("side").alias("sides"))
    return sides.groupBy("run_id").agg(F.count_if(F.col("sides") == 1).alias("new_anomalies"), F.count_if(F.col("sides") == 2).alias("resolved_anomalies"))


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between each analysis run and the same store's previous
    one, each seen as it was known at its own time."""
    t = Tables(spark, data_dir)
    cells = sinks.materialize(run_cells(t.purchases, t.analysis_runs), f"{work_dir(spark, 'run_changes')}/run_cells")
    growth = checkpointed(C.growth_rates(C.monthly_series(cells, RUN, overall_when_no_category=False), RUN))
    found = (M.growth_anomalies(growth, RUN).select("run_id", F.struct("type", "category", F.col("period").alias("where")).alias("what"))
             .unionByName(M.variance_anomalies(cells, RUN).select("run_id", F.struct("type", "category", F.col("measure").alias("where")).alias("what"))))
    in_order = Window.partitionBy("store_id").orderBy("requested_at", "run_id")
    runs = checkpointed(t.analysis_runs.select("run_id", "store_id", F.lag("run_id").over(in_order).alias("previous_run_id")))
    amounts = M.kpi_totals(cells, RUN).select("run_id", F.col("total_1").alias("amount"))
    state = checkpointed(t.analysis_runs.select("run_id").join(run_summary_from_cells(cells, RUN), "run_id", "left").join(amounts, "run_id", "left")
                         .select("run_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("amount", "hhi", "n_risks")]))
    earlier = state.select(F.col("run_id").alias("previous_run_id"), *[F.col(c).alias(f"{c}_before") for c in ("amount", "hhi", "n_risks")])
    change = lambda c: F.col(c) - F.col(f"{c}_before")
    counted = lambda c: F.when(F.col("previous_run_id").isNotNull(), F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
    return (runs.join(state, "run_id").join(earlier, "previous_run_id", "left").join(anomaly_changes(found, runs), "run_id", "left")
            .select("run_id", "store_id", "previous_run_id", F.round(change("amount"), 2).alias("amount_change"), change("hhi").alias("hhi_change"),
                    change("n_risks").cast("bigint").alias("risks_change"), counted("new_anomalies"), counted("resolved_anomalies")))


def label_categories(labels: DataFrame, master: DataFrame) -> DataFrame:
    """``label, category``: the master spelling that each label means, if any.

    master: ``category``, a row for each item.  Texts are equal once composed
    (Unicode NFC), trimmed and lower-cased; of several master spellings, most
    items win, then the first in code point order.  Only distinct texts are compared."""
    key = lambda c: F.lower(strip_space(nfc(F.col(c))))
    spellings = (master.where("category is not null").groupBy("category").agg(F.count("*").alias("n_items")).withColumn("key", key("category"))
                 .groupBy("key").agg(F.min_by("category", F.struct(-F.col("n_items"), F.col("category"))).alias("category")))
    return labels.select("label").distinct().withColumn("key", key("label")).join(spellings, "key", "left").select("label", "category")


def category_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item master's spelling of every category label typed at the tills."""
    lines = store_lines(spark, data_dir, ["category", "total_amount"]).where("category is not null")
    labels = checkpointed(lines.groupBy(F.col("category").alias("label")).agg(
        F.count("*").alias("n_lines"), F.coalesce(F.sum(F.col("total_amount").try_cast(MONEY)), F.lit(0)).cast("double").alias("amount")))
    return labels.join(label_categories(labels, Tables(spark, data_dir).stock_items.select("category")), "label").select("label", "category", "n_lines", "amount")


def flag_unusual_returns(months: DataFrame, sure: float = 3.0, least: int = 2) -> DataFrame:
    """``months`` (``n_lines`` and ``n_returns``) with ``unusual``: at least
    ``least`` returns, and more than the overall rate explains.

    With few lines, one return is a high rate by chance.  So the count is
    compared with the one expected of so many lines, and must lie ``sure``
    standard deviations above it; the square roots of counts are compared, as
    their spread is the same (a half) for small and large ones."""
    overall = months.agg((F.sum("n_returns") / F.sum("n_lines")).alias("rate"))     # one row
    expected = F.col("n_lines") * F.col("rate")
    far = 2 * (F.sqrt(F.col("n_returns").cast("double")) - F.sqrt(expected)) > sure
    return months.crossJoin(F.broadcast(overall)).withColumn("unusual", (F.col("n_returns") >= least) & far).drop("rate")


def item_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and month, the share of lines that are returns and their
    amount, with unusual ones flagged."""
    lines = store_lines(spark, data_dir, ["item_id", "quantity", "total_amount", "sold_at"]).dropna(subset=["item_id", "quantity", "sold_at"])
    returned = F.col("quantity") <= 0
    months = checkpointed(lines.groupBy("item_id", utc_month("sold_at").alias("period")).agg(
        F.count("*").alias("n_lines"), F.count_if(returned).alias("n_returns"),
        F.coalesce(F.sum(F.when(returned, F.col("total_amount").try_cast(MONEY))), F.lit(0)).cast("double").alias("return_amount")))
    return flag_unusual_returns(months).select(
        "item_id", "period", "n_lines", "n_returns", (F.col("n_returns") / F.col("n_lines") * 100).alias("return_pct"), "return_amount", "unusual")


def opening_effect(months: DataFrame) -> DataFrame:
    """Stores in their first year beside mature stores of their region.

    months: ``store_id, region, period, age, amount``, one row for each store
    and month; ``age`` counts months since the store opened."""
    mature = (months.where("age >= 12").groupBy("region", "period")
              .agg(F.count("*").alias("n_mature"), (F.sum("amount").cast("double") / F.count("*")).alias("mature_amount")))
    share = F.when(F.col("mature_amount") <= 0, 0.0).otherwise(F.col("amount").cast("double") / F.col("mature_amount") * 100)
    return (months.where("age between 0 and 11").join(mature, ["region", "period"], "left")
            .select("store_id", "region", "period", "age", F.col("amount").cast("double").alias("amount"),
                    F.coalesce("n_mature", F.lit(0)).alias("n_mature"), "mature_amount", share.alias("effect_pct")))


def store_opening_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of stores in their first year, as a percentage of what
    mature stores of the same region sold."""
    days = (store_lines(spark, data_dir, ["store_id", "total_amount", "sold_at"]).where("sold_at is not null")
            .groupBy("store_id", utc_date("sold_at").alias("day")).agg(F.coalesce(F.sum(F.col("total_amount").try_cast(MONEY)), F.lit(0)).alias("amount")))
    stores = Tables(spark, data_dir).stores.select("store_id", "region", "opened_on")
    age = (F.year("day") - F.year("opened_on")) * 12 + F.month("day") - F.month("opened_on")
    months = (days.join(stores, "store_id").where("day >= opened_on")
              .groupBy("store_id", "region", F.date_format("day", "yyyy-MM").alias("period"), age.cast("int").alias("age")).agg(F.sum("amount").alias("amount")))
    return opening_effect(checkpointed(months))
