"""Item planning from past sales: demand in the coming months, how quantity
answers to price, and how a stock plan would have worked."""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions import utc_month
from tillsight.plans.inventory_plans import daily_quantities, replenishment_plan, sales_span
from tillsight.session import checkpointed, ship_by_value
from tillsight.sources.purchases import current_lines
from tillsight.sources.tables import Tables

ship_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- demand

STEPS = 3                                   # months to forecast
YEAR = 12
ORIGINS = (3, 6, 9)                         # months before the cutoff from which rules are tried out
HISTORY = max(ORIGINS) + YEAR
FACTORS = (0.6, 0.7, 0.8, 0.9, 1.0, 1.1)


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    return total / F.greatest(F.size(values), F.lit(1))


def forecast_rules(past: Column, season: Column) -> Column:
    """What each rule expects of a month, from the twelve months before the
    forecast (latest first): levels of 3, 6 and 12 months and the median,
    each with and without the season, scaled by each factor."""
    ranked = F.array_sort(past)
    levels = [_mean(F.slice(past, 1, n)) for n in (3, 6, YEAR)] + [(ranked[YEAR // 2 - 1] + ranked[YEAR // 2]) / 2]
    return F.array(*[F.greatest(level * lift * factor, F.lit(0.0))
                     for factor in FACTORS for level in levels for lift in (F.lit(1.0), season)])


def demand_forecast(items: DataFrame, monthly: DataFrame) -> DataFrame:
    """``item_id, step, forecast`` for the months from the cutoff on (step 0 to 2).

    monthly: ``item_id, ago, q`` with the quantity sold ``ago`` months before
    the cutoff (1: the month before it).  The same rules are tried on earlier
    months with a year of sales before them; items of like size then use the rule with
    the smallest sum of absolute errors on them.  The season is the chain's
    quantity in the same month of the year before, over its mean of that year."""
    months = F.sequence(F.lit(1), F.lit(HISTORY))
    by_month = F.map_from_entries(F.collect_list(F.struct("ago", F.col("q").cast("double"))))

    def in_order(found: str) -> Column:
        return F.transform(months, lambda m: F.coalesce(F.try_element_at(found, m), F.lit(0.0)))

    monthly = monthly.where(F.col("ago").between(1, HISTORY))
    chain = monthly.groupBy("ago").agg(F.sum("q").alias("q")).agg(by_month.alias("found"), F.max("ago").alias("oldest"))
    chain = chain.select(in_order("found").alias("chain"), "oldest")
    series = (items.select("item_id").distinct().join(monthly.groupBy("item_id").agg(by_month.alias("found")), "item_id", "left")
              .select("item_id", in_order("found").alias("sold")).crossJoin(F.broadcast(chain)))    # one row of a few numbers
    tries = (series.withColumn("origin", F.explode(F.array(*[F.lit(o) for o in (0, *ORIGINS)])))
             .where(f"origin = 0 or origin + {YEAR} <= oldest")
             .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1)))))
    past, year = (F.slice(c, F.col("origin") + 1, F.lit(YEAR)) for c in ("sold", "chain"))
    usual = _mean(year)
    season = F.when(usual > 0, F.greatest(F.get(year, YEAR - 1 - F.col("step")), F.lit(0.0)) / usual).otherwise(F.lit(1.0))
    size = F.floor(F.log2(1 + F.greatest(_mean(past), F.lit(0.0)) * 2)).cast("int")
    tries = tries.select("item_id", "origin", "step", size.alias("size"), forecast_rules(past, season).alias("expected"),
                         F.get("sold", F.col("origin") - 1 - F.col("step")).alias("came"))
    errors = (tries.where("origin > 0").select("size", "came", F.posexplode("expected").alias("rule", "expected"))
              .groupBy("size", "rule").agg(F.sum(F.abs(F.col("expected") - F.col("came"))).alias("error")))
    best = errors.groupBy("size").agg(F.min(F.struct("error", "rule"))["rule"].alias("rule"))
    plain = F.lit(FACTORS.index(1.0) * 8 + 4)        # the mean of twelve months
    return (tries.where("origin = 0").join(best, "size", "left")
            .select("item_id", "step", F.get("expected", F.coalesce("rule", plain)).alias("forecast")))


def item_demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Every item's expected quantity in each of the three months from ``cutoff``
    (the first of a month) on, learned from earlier sales only, beside the
    quantity that was sold."""
    if cutoff.day != 1:
        raise ValueError("cutoff must be the first day of a month")
    t = Tables(spark, data_dir)
    sold = (current_lines(t.purchases, ["item_id", "quantity", "sold_at"])
            .where("item_id is not null and quantity is not null and sold_at is not null"))
    month = F.to_date(utc_month("sold_at"), "yyyy-MM")
    ago = F.months_between(F.lit(cutoff), month).cast("int")
    monthly = checkpointed(sold.groupBy("item_id", ago.alias("ago")).agg(F.sum("quantity").alias("q"))
                           .where(F.col("ago").between(1 - STEPS, HISTORY)))
    later = monthly.where("ago <= 0").select("item_id", (-F.col("ago")).alias("step"), F.col("q").alias("actual"))
    return (demand_forecast(t.stock_items, monthly).join(later, ["item_id", "step"], "left")
            .select("item_id", F.date_format(F.add_months(F.lit(cutoff), F.col("step")), "yyyy-MM").alias("period"),
                    "forecast", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")))


# ---------------------------------------------------------------- prices

PRICE_RISE = 1.1
NO_SPREAD = 1e-9        # squares of ln p below this leave nothing to learn from


def _normal_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over items for the fit of each category, after taking each item's
    means off: entry (i, j) for months i and j, -1 for ln p and -2 for ln q."""
    for items in batches:
        for category, group in items.groupby("category"):
            n = group["months"].map(len).to_numpy()
            row, month = np.repeat(np.arange(len(n)), n), np.concatenate(group["months"].to_list())
            used, place = np.unique(month, return_inverse=True)
            seen = np.zeros((len(n), len(used)))
            seen[row, place] = 1
            logs = []
            for name in ("ln_p", "ln_q"):
                value = np.concatenate(group[name].to_list())
                logs.append(value - (np.bincount(row, value) / n)[row])
            between = np.diag(seen.sum(axis=0)) - seen.T @ (seen / n[:, None])
            with_month = [np.bincount(place, value, len(used)) for value in logs]
            i, j = np.meshgrid(used, used, indexing="ij")
            yield pd.DataFrame({
                "category": category,
                "i": np.concatenate([i.ravel(), used, used, [-1, -1]]),
                "j": np.concatenate([j.ravel(), np.full(len(used), -1), np.full(len(used), -2), [-1, -2]]),
                "total": np.concatenate([between.ravel(), *with_month, [logs[0] @ logs[0], logs[0] @ logs[1]]])})


def _slope(sums: pd.DataFrame) -> pd.DataFrame:
    """The coefficient of ln p of one category, from its summed entries."""
    table = sums.pivot(index="i", columns="j", values="total").fillna(0.0)
    months = [m for m in table.index if m >= 0]
    between = table.loc[months, months].to_numpy()
    p, q = table.loc[months, -1].to_numpy(), table.loc[months, -2].to_numpy()
    explained = np.linalg.pinv(between, rcond=1e-10, hermitian=True) @ p
    spread, joint = table.loc[-1, -1] - explained @ p, table.loc[-1, -2] - explained @ q
    slope = joint / spread if spread >= NO_SPREAD else None
    return pd.DataFrame({"category": [sums["category"].iloc[0]], "elasticity": pd.Series([slope], dtype="Float64")})


def elasticities(item_months: DataFrame) -> DataFrame:
    """Per category, the least-squares coefficient of ln p for ln q with one
    constant for each item and each month.

    item_months: ``category, item_id, month`` (a number from 0), ``ln_p, ln_q``.
    Items' constants go by taking means off; what the fit needs then are sums
    for each pair of months, so its size doesn't grow with the items."""
    cell = F.array_sort(F.collect_list(F.struct("month", "ln_p", "ln_q")))
    items = item_months.groupBy("category", "item_id").agg(cell.alias("cells"), F.count("*").alias("n"))
    sums = (items.select("category", F.col("cells.month").alias("months"), "cells.ln_p", "cells.ln_q")
            .mapInPandas(_normal_sums, "category string, i int, j int, total double")
            .groupBy("category", "i", "j").agg(F.sum("total").alias("total")))
    slopes = sums.groupBy("category").applyInPandas(_slope, "category string, elasticity double")
    counts = items.groupBy("category").agg(F.count("*").alias("n_items"), F.sum("n").alias("n_item_months"))
    return counts.join(slopes, "category", "left").select(
        "category", "n_items", "n_item_months", "elasticity",
        ((F.pow(F.lit(PRICE_RISE), 1 + F.col("elasticity")) - 1) * 100).alias("amount_effect_pct"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, by how many percent the quantity sold changes when the price
    rises by one, and what a price rise of 10% would do to the amount sold.

    Lines of more than ten times the list price are typing errors and left out."""
    t = Tables(spark, data_dir)
    lines = (current_lines(t.purchases, ["item_id", "quantity", "total_amount", "sold_at"])
             .where("sold_at is not null and quantity > 0 and total_amount > 0")
             .join(t.stock_items.select("item_id", "category", "price").where("category is not null"), "item_id")
             .where("not coalesce(total_amount > 10 * quantity * price, false)"))
    day = F.to_date(utc_month("sold_at"), "yyyy-MM")
    month = (F.year(day) * 12 + F.month(day)).cast("int")
    sold = lines.groupBy("category", "item_id", month.alias("month")).agg(F.sum("quantity").alias("q"), F.sum("total_amount").alias("amount"))
    return elasticities(checkpointed(sold.select("category", "item_id", "month", F.ln(F.col("amount") / F.col("q")).alias("ln_p"),
                                                 F.ln("q").alias("ln_q"))))


# ---------------------------------------------------------------- stock

REPLAYED = "item_id long, n_orders long, short_days long, lost_units long, served_units long, stock_days long"


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Play all items of a batch through the days together."""
    for items in batches:
        if items.empty:
            continue
        n, n_days = len(items), int(items["n_days"].iloc[0])
        size, point, lead = (items[c].to_numpy(np.int64) for c in ("order_size", "order_point", "lead"))
        sold = np.zeros((n_days, n), dtype=np.int64)
        counts = items["days"].map(len).to_numpy()
        sold[np.concatenate(items["days"].to_list()), np.repeat(np.arange(n), counts)] = np.concatenate(items["quantities"].to_list())
        arriving = np.zeros((n_days, n), dtype=np.int64)
        stock, ordered = point + size, np.zeros(n, dtype=np.int64)
        orders, short, lost, served, held = (np.zeros(n, dtype=np.int64) for _ in range(5))
        for day in range(n_days):
            stock, ordered = stock + arriving[day], ordered - arriving[day]
            met = np.minimum(sold[day], stock)      # returns are negative and add to stock
            missed = sold[day] - met
            stock = stock - met
            lost, short, served, held = lost + missed, short + (missed > 0), served + np.maximum(met, 0), held + stock
            due = stock + ordered <= point
            orders, ordered = orders + due, ordered + due * size
            in_time = np.flatnonzero(due & (lead < n_days - day))
            arriving[day + lead[in_time], in_time] += size[in_time]
        yield pd.DataFrame({"item_id": items["item_id"].to_numpy(), "n_orders": orders, "short_days": short, "lost_units": lost,
                            "served_units": served, "stock_days": held})


def replay_stock(plans: DataFrame, daily: DataFrame) -> DataFrame:
    """How stock would have moved under each item's order size and order point.

    plans: ``item_id, order_size, order_point, lead`` (days); daily: ``item_id,
    day, q``.  Stock starts one order above the order point.  Each day, orders due
    arrive, sales leave (what is missing is lost), and one order goes out if stock
    and open orders together are at or below the order point."""
    span = F.broadcast(sales_span(daily))      # one row
    at = F.datediff("day", "first_day").alias("day")
    days = (daily.crossJoin(span).groupBy("item_id", "n_days").agg(F.collect_list(F.struct(at, "q")).alias("sold")))
    return (plans.join(days, "item_id").select(*plans.columns, "n_days", F.col("sold.day").alias("days"), F.col("sold.q").alias("quantities"))
            .mapInPandas(_replay, REPLAYED).crossJoin(span.select("n_days")))


def replenishment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item with a stock plan, how often past daily demand would have run it
    short, and what orders and storage would have cost."""
    t = Tables(spark, data_dir)
    daily = checkpointed(daily_quantities(t.purchases))
    lead = t.stock_items.select("item_id", "order_cost", "holding_cost", F.greatest(F.ceil("lead_days"), F.lit(1)).alias("lead"))
    plans = (replenishment_plan(daily, t.stock_items).where("eoq_valid and reorder_point is not null").join(lead, "item_id")
             .select("item_id", F.greatest(F.floor(F.col("eoq") + 0.5), F.lit(1)).alias("order_size"),
                     F.floor(F.col("reorder_point") + 0.5).alias("order_point"), "lead"))
    played = replay_stock(plans, daily).join(lead.drop("lead"), "item_id")
    mean_stock = F.col("stock_days") / F.col("n_days")
    return played.select(
        "item_id", "n_orders", "short_days", "lost_units",
        (F.try_divide(F.col("served_units"), F.col("served_units") + F.col("lost_units")) * 100).alias("served_pct"),
        mean_stock.alias("mean_stock"),
        (F.col("n_orders") * F.col("order_cost") + mean_stock * F.col("holding_cost") * F.col("n_days") / 365).alias("cost"))
