"""How good are the product calls?  Backtests of stored predictions against
the sales that followed, and a trained stand-in for the model's product
trend calls."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions import next_month_key
from tillsight.operators import cells as C
from tillsight.operators import replies as R
from tillsight.plans.store_reports import STORE, store_cells
from tillsight.session import checkpointed
from tillsight.sources.tables import Tables

def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored product prediction of a store run against the store's
    month-over-month change in that category's sales after the report date."""
    t = Tables(spark, data_dir)
    runs = t.analysis_runs.where(F.col("store_id").isNotNull()).select(
        "run_id", "store_id", F.date_format("as_of", "yyyy-MM").alias("base"))
    preds = (R.parse_predictions(R.latest_replies(t.model_replies, "prediction"))
             .where((F.col("status") == "ok") & (F.col("product_no") >= 1)
                    & F.col("predicted_change_percent").isNotNull())
             .select("run_id", "product_no", "product", "predicted_change_percent"))
    cells = C.rollup(store_cells(spark, data_dir).where(F.col("category").isNotNull()),
                     ["store_id", "category", "period"]).select(
        "store_id", "category", "period", F.col("amt_sum").cast("double").alias("v"))
    j = runs.join(preds, "run_id").withColumn("next", next_month_key(F.col("base")))
    b = cells.select("store_id", F.col("category").alias("product"), F.col("period").alias("base"),
                     F.col("v").alias("b"))
    x = cells.select("store_id", F.col("category").alias("product"), F.col("period").alias("next"),
                     F.col("v").alias("x"))
    k = (j.join(b, ["store_id", "product", "base"]).join(x, ["store_id", "product", "next"], "left")
         .where(F.col("b") > 0))
    actual = (F.coalesce(F.col("x"), F.lit(0.0)) - F.col("b")) / F.col("b") * 100.0
    p = F.col("predicted_change_percent")
    out = k.select("run_id", "product_no", "product",
                   p.alias("predicted_change_pct"), actual.alias("actual_change_pct"))
    p, a = F.col("predicted_change_pct"), F.col("actual_change_pct")
    return out.select("*", F.abs(p - a).alias("abs_error"),
                      (((p > 0) & (a > 0)) | ((p < 0) & (a < 0)) | ((p == 0) & (a == 0)))
                      .alias("direction_match"))


# ------------------------------------------------------------ classifier

def trend_label(growth: F.Column, band: float = 2.0) -> F.Column:
    return (F.when(growth > band, "increasing").when(growth < -band, "decreasing")
            .otherwise("stable"))


def trend_examples(cells: DataFrame) -> DataFrame:
    """One example per store, category and month that has a next month:
    features known at the end of the month and the next month's label."""
    series = C.monthly_series(cells, STORE, overall_when_no_category=False)
    growth = C.growth_rates(series, STORE).select("store_id", "category", "period_idx", "growth_pct")
    s = series.join(growth, ["store_id", "category", "period_idx"], "left") \
        .withColumn("growth_pct", F.coalesce("growth_pct", F.lit(0.0)))
    store_tot = series.groupBy("store_id", "period_idx").agg(F.sum("value").alias("store_v"))
    s = s.join(store_tot, ["store_id", "period_idx"])
    w = Window.partitionBy("store_id", "category").orderBy("period_idx")
    hist = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trail = w.rowsBetween(-2, Window.currentRow)
    feats = s.select(
        "store_id", "category", "period", "period_idx",
        F.col("value").alias("v0"), F.col("growth_pct").alias("g0"),
        F.coalesce(F.lag("growth_pct", 1).over(w), F.lit(0.0)).alias("g1"),
        F.coalesce(F.lag("growth_pct", 2).over(w), F.lit(0.0)).alias("g2"),
        (F.col("value") / F.greatest(F.avg("value").over(hist), F.lit(0.01))).alias("rel_hist"),
        (F.col("value") / F.greatest(F.avg("value").over(trail), F.lit(0.01))).alias("rel_trail"),
        F.when(F.col("value") > 0, 1.0).otherwise(0.0).alias("sold"),
        F.when(F.col("store_v") > 0, F.col("value") / F.col("store_v")).otherwise(0.0).alias("share"),
        F.log1p(F.greatest(F.col("value"), F.lit(0.0))).alias("log_v"),
        F.lead("growth_pct").over(w).alias("next_growth"))
    return feats.where(F.col("next_growth").isNotNull()) \
        .withColumn("actual", trend_label(F.col("next_growth")))


FEATURES = ["v0", "g0", "g1", "g2", "rel_hist", "rel_trail", "sold", "share", "log_v"]


def category_trend_classifier(spark: SparkSession, data_dir: str, split: str = "2025-07",
                              seed: int = 7) -> DataFrame:
    """Random-forest trend calls for months from ``split`` on, trained on
    earlier months; without earlier months every call is 'stable'."""
    examples = checkpointed(trend_examples(store_cells(spark, data_dir)))
    train = examples.where(F.col("period") < split)
    test = examples.where(F.col("period") >= split)
    if train.isEmpty():
        scored = test.withColumn("predicted", F.lit("stable"))
    else:
        index = StringIndexer(inputCol="actual", outputCol="label", stringOrderType="alphabetAsc")
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
        forest = RandomForestClassifier(numTrees=60, maxDepth=6, seed=seed, labelCol="label")
        model = Pipeline(stages=[index, vector, forest]).fit(train)
        labels = F.array(*[F.lit(x) for x in model.stages[0].labels])
        # Labels of the test months may be new to the indexer, so it is left out.
        scored = model.stages[2].transform(model.stages[1].transform(test)).withColumn(
            "predicted", F.element_at(labels, F.col("prediction").cast("int") + 1))
    return scored.select("store_id", "category", "period", "predicted", "actual")
