"""Inventory and cost models applied to whole item tables.

Each model is a column-wise formula over one row per item, so it runs as a
single narrow projection.  A row that fails a model's guard gets
``valid = false`` and null results instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import col


def eoq_columns(demand: Column, order_cost: Column, holding_cost: Column) -> dict[str, Column]:
    """Economic order quantity ``sqrt(2DS/H)``, orders per year and yearly
    ordering plus holding cost; valid when D, S and H are all above 0."""
    valid = (demand.isNotNull() & order_cost.isNotNull() & holding_cost.isNotNull()
             & (demand > 0) & (order_cost > 0) & (holding_cost > 0))
    q = F.sqrt(F.lit(2.0) * demand * order_cost / holding_cost)
    return {
        "valid": valid,
        "eoq": F.when(valid, q),
        "orders_per_year": F.when(valid, demand / q),
        "total_cost": F.when(valid, q / 2 * holding_cost + demand / q * order_cost),
    }


def economic_order_quantity(items: DataFrame, demand: str = "annual_demand",
                            order_cost: str = "order_cost",
                            holding_cost: str = "holding_cost") -> DataFrame:
    c = eoq_columns(col(demand), col(order_cost), col(holding_cost))
    return items.select("item_id", c["valid"].alias("valid"), c["eoq"].alias("eoq"),
                        c["orders_per_year"].alias("orders_per_year"),
                        c["total_cost"].alias("total_cost"))


def service_z(service_pct: Column) -> Column:
    """Normal quantile for a service level in percent, interpolated between
    the points 90 -> 1.28, 95 -> 1.645 and 99 -> 2.33 and flat outside."""
    p = service_pct
    return (F.when(p <= 90, F.lit(1.28))
            .when(p <= 95, 1.28 + (1.645 - 1.28) * (p - 90) / 5)
            .when(p <= 99, 1.645 + (2.33 - 1.645) * (p - 95) / 4)
            .otherwise(F.lit(2.33)))


def reorder_columns(daily: Column, std: Column, lead_days: Column,
                    service_pct: Column) -> dict[str, Column]:
    valid = lead_days.isNotNull() & service_pct.isNotNull() & (lead_days >= 0)
    z = service_z(service_pct)
    safety = z * std * F.sqrt(lead_days)
    return {
        "valid": valid,
        "z": F.when(valid, z),
        "safety_stock": F.when(valid, safety),
        "reorder_point": F.when(valid, daily * lead_days + safety),
    }


def reorder_point(items_with_demand: DataFrame) -> DataFrame:
    """Safety stock ``z * s * sqrt(L)`` and reorder point ``d * L + safety``
    from ``daily_demand``, ``demand_std``, ``lead_days`` and ``service_pct``."""
    d = F.coalesce(F.col("daily_demand"), F.lit(0.0))
    s = F.coalesce(F.col("demand_std"), F.lit(0.0))
    c = reorder_columns(d, s, F.col("lead_days"), F.col("service_pct"))
    return items_with_demand.select(
        "item_id", c["valid"].alias("valid"), d.alias("daily_demand"), s.alias("demand_std"),
        c["z"].alias("z"), c["safety_stock"].alias("safety_stock"),
        c["reorder_point"].alias("reorder_point"))


def break_even(items: DataFrame) -> DataFrame:
    """Units and revenue at which price covers fixed plus unit cost."""
    f, v, p = F.col("fixed_cost"), F.col("unit_cost"), F.col("price")
    valid = f.isNotNull() & v.isNotNull() & p.isNotNull() & (p > v)
    units = f / (p - v)
    return items.select("item_id", valid.alias("valid"), F.when(valid, units).alias("units"),
                        F.when(valid, units * p).alias("revenue"))


def make_or_buy(items: DataFrame) -> DataFrame:
    """Cost of making the yearly volume against buying it in."""
    f, v, b, q = F.col("fixed_cost"), F.col("unit_cost"), F.col("buy_price"), F.col("volume")
    valid = f.isNotNull() & v.isNotNull() & b.isNotNull() & q.isNotNull()
    make, buy = f + v * q, b * q
    decision = (F.when(make < buy, "MAKE").when(buy < make, "BUY").otherwise("INDIFFERENT"))
    return items.select("item_id", valid.alias("valid"), F.when(valid, make).alias("make_cost"),
                        F.when(valid, buy).alias("buy_cost"),
                        F.when(valid, decision).alias("decision"))
