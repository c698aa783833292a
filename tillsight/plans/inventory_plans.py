"""Item-level planning jobs: demand observed on the tills feeds the models.

Daily demand is computed without materialising an item x day grid: the
mean and sample variance over every day of the sales period (zero days
included) follow from the sum and sum of squares over the days that did
sell, plus the global number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions import COUNT_DEC, utc_date
from tillsight.operators import inventory as I
from tillsight.operators.quantiles import ranked_running_sum
from tillsight.sources.purchases import current_lines
from tillsight.sources.tables import Tables


def daily_quantities(purchases: DataFrame) -> DataFrame:
    """Quantity of each item on each UTC day with current lines: ``item_id, day, q``."""
    lines = (current_lines(purchases, ["item_id", "quantity", "sold_at"])
             .where(F.col("sold_at").isNotNull() & F.col("item_id").isNotNull()
                    & F.col("quantity").isNotNull()))
    return lines.groupBy("item_id", utc_date("sold_at").alias("day")).agg(F.sum("quantity").alias("q"))


def sales_span(daily: DataFrame) -> DataFrame:
    """One row with the first day of all sales and the number of days up to the last."""
    return daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")) \
        .select("first_day", (F.datediff("last_day", "first_day") + 1).cast("int").alias("n_days"))


def demand_of_days(daily: DataFrame, items: DataFrame) -> DataFrame:
    """Per item: days in the period, selling days, total quantity, mean and
    sample std of daily quantity over every day of the period."""
    span = sales_span(daily).select("n_days")
    per_item = daily.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("selling_days"),
        F.sum("q").alias("total_quantity"),
        F.sum(F.col("q").cast(COUNT_DEC) * F.col("q")).alias("sq"))
    # One global row: broadcasting it is bounded by construction.
    joined = (items.select("item_id").join(per_item, "item_id", "left")
              .crossJoin(F.broadcast(span)))
    n = F.col("n_days")
    s = F.coalesce(F.col("total_quantity"), F.lit(0)).cast(COUNT_DEC)
    sq = F.coalesce(F.col("sq"), F.lit(0)).cast(COUNT_DEC)
    nd = n.cast(COUNT_DEC)
    var = ((nd * sq - s * s).cast("double") / (nd * (nd - 1)).cast("double"))
    has_days = n.isNotNull() & (n > 0)
    return joined.select(
        "item_id",
        F.when(has_days, n).otherwise(0).cast("int").alias("n_days"),
        F.coalesce(F.col("selling_days"), F.lit(0)).cast("int").alias("selling_days"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.when(has_days, s.cast("double") / n).otherwise(0.0).alias("daily_demand"),
        F.when(has_days & (n >= 2), F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(0.0)
        .alias("demand_std"))


def item_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the mean and spread of daily quantity sold, zero days included."""
    t = Tables(spark, data_dir)
    return demand_of_days(daily_quantities(t.purchases), t.stock_items)


def economic_order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the economic order quantity and yearly ordering plus holding cost."""
    return I.economic_order_quantity(Tables(spark, data_dir).stock_items)


def break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the break-even volume and revenue."""
    return I.break_even(Tables(spark, data_dir).stock_items)


def make_or_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the cost of making against buying the yearly volume."""
    return I.make_or_buy(Tables(spark, data_dir).stock_items)


def reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, safety stock and reorder point from observed daily demand."""
    t = Tables(spark, data_dir)
    demand = demand_of_days(daily_quantities(t.purchases), t.stock_items)
    items = t.stock_items.select("item_id", "lead_days", "service_pct").join(demand, "item_id", "left")
    return I.reorder_point(items)


def replenishment_plan(daily: DataFrame, stock_items: DataFrame, days_per_year: int = 365) -> DataFrame:
    """Order quantity and reorder point from observed demand, and the gap
    between observed and planned yearly demand."""
    items = stock_items.join(demand_of_days(daily, stock_items), "item_id", "left")
    observed = F.col("daily_demand") * days_per_year
    e = I.eoq_columns(observed, F.col("order_cost"), F.col("holding_cost"))
    r = I.reorder_columns(F.col("daily_demand"), F.col("demand_std"), F.col("lead_days"),
                          F.col("service_pct"))
    plan = F.col("annual_demand")
    return items.select(
        "item_id", "category", observed.alias("observed_annual"),
        e["valid"].alias("eoq_valid"), e["eoq"].alias("eoq"),
        e["orders_per_year"].alias("orders_per_year"), e["total_cost"].alias("total_cost"),
        r["safety_stock"].alias("safety_stock"), r["reorder_point"].alias("reorder_point"),
        F.when(plan > 0, (observed - plan) / plan * 100.0).alias("demand_gap_pct"))


def item_replenishment_plan(spark: SparkSession, data_dir: str, days_per_year: int = 365) -> DataFrame:
    """Per item, the order quantity and reorder point that its observed demand asks for."""
    t = Tables(spark, data_dir)
    return replenishment_plan(daily_quantities(t.purchases), t.stock_items, days_per_year)


def item_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of items by sales amount within each item category.

    Lines are summed per item first; the item master (canonical category
    spelling) is joined to those sums, not to the lines.  Items are then
    ranked within their category exactly as categories are in a store's
    Pareto table: A up to 80% of cumulative amount, B up to 95%, else C.
    Categories whose total is 0 give no rows; items without sales are
    left out."""
    t = Tables(spark, data_dir)
    lines = current_lines(t.purchases, ["item_id", "total_amount"]).where(F.col("item_id").isNotNull())
    per_item = lines.groupBy("item_id").agg(
        F.coalesce(F.sum(F.col("total_amount").try_cast("decimal(20,2)")), F.lit(0)).alias("v"))
    items = per_item.join(t.stock_items.select("item_id", "category"), "item_id")
    totals = items.groupBy("category").agg(F.sum("v").alias("_t")).where(F.col("_t") != 0)
    # Items per category grow with the data, so ranks and running sums come
    # from value buckets rather than one window over a whole category.
    ranked = ranked_running_sum(items.join(totals, "category"), ["category"], "v", "item_id")
    t_d = F.col("_t").cast("double")
    out = ranked.select("category", "item_id", "rank", F.col("v").cast("double").alias("value"),
                        (F.col("v").cast("double") / t_d * 100.0).alias("pct"),
                        (F.col("running").cast("double") / t_d * 100.0).alias("cumulative_pct"))
    return out.withColumn("tier", F.when(F.col("cumulative_pct") <= 80, "A")
                          .when(F.col("cumulative_pct") <= 95, "B").otherwise("C"))
