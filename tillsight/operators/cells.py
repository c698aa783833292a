"""The shared sales aggregate and the period axis.

Nearly every analysis of till lines rolls up from one small table, the
*cells*: one row per segment, category and month with the line count and,
for each measure, the count of non-null values, their exact sum and their
exact sum of squares.  Building it is the only step that touches the fact
table; everything after it works on rows whose number is bounded by
segments x categories x months, however many lines there are.

Segments are the ``by`` columns: ``store_id`` for store reports, ``region``
for regional ones, ``run_id`` when each analysis run sees its own data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import COUNT_DEC, MONEY_SQ, money, sample_std_from_moments, std_of_fine_moments, utc_month

FINE_SQ = "decimal(38,11)"     # squares of six decimals


def cell_moments(amount: str = "total_amount", quantity: str = "quantity", sign=None,
                 amount_type: str | None = None):
    """Aggregate expressions for the moments kept in the cells.

    With ``sign`` (a +1/-1 column) the rows are added or withdrawn, which is
    how change events roll up into the same moments.  Both measures are summed as
    ``amount_type`` (default: money in cents and whole quantities).
    """
    s = sign if sign is not None else F.lit(1)
    amt = money(amount) if amount_type is None else F.col(amount).try_cast(amount_type)
    qty = F.col(quantity).cast(COUNT_DEC) if amount_type is None else F.col(quantity).try_cast(amount_type)
    squares = MONEY_SQ if amount_type is None else FINE_SQ

    def present(c):
        return F.when(c.isNotNull(), s).otherwise(0)

    def signed(c):
        return c * s if sign is None else F.when(s > 0, c).otherwise(-c)

    return [
        F.sum(s).alias("n_lines"),
        F.sum(present(amt)).alias("amt_n"),
        F.sum(signed(amt)).alias("amt_sum"),
        F.sum(signed((amt * amt).cast(squares))).alias("amt_sq"),
        F.sum(present(qty)).alias("qty_n"),
        F.sum(signed(qty)).alias("qty_sum"),
        F.sum(signed(qty * qty)).alias("qty_sq"),
    ]


def sales_cells(lines: DataFrame, by: Sequence[str] = ("store_id",),
                dims: Sequence[str] = ("category",), period=None,
                amount_type: str | None = None) -> DataFrame:
    """Roll current lines up to ``(by, dims, period)`` cells.

    ``period`` defaults to the UTC month of ``sold_at`` ('yyyy-MM'); lines
    without a sale time keep a null period so that they still count in
    category and segment totals.  Null category values form their own cell.
    Period keys must sort in time order.
    """
    keyed = lines.withColumn("period", utc_month("sold_at") if period is None else period)
    return keyed.groupBy(*by, *dims, "period").agg(*cell_moments(amount_type=amount_type))


def measure_stats(df: DataFrame, prefix: str) -> list:
    """value (exact sum as double, 0 when none), mean and sample std of one
    measure from summed moments in ``df``."""
    n, s, sq = F.col(f"{prefix}_n"), F.col(f"{prefix}_sum"), F.coalesce(F.col(f"{prefix}_sq"), F.lit(0))
    fine = getattr(df.schema[f"{prefix}_sq"].dataType, "scale", 0) > 4     # squares of more than cents
    std = std_of_fine_moments if fine else sample_std_from_moments
    return [
        F.coalesce(s.cast("double"), F.lit(0.0)).alias(f"{prefix}_value"),
        F.when(n > 0, s.cast("double") / n.cast("double")).alias(f"{prefix}_mean"),
        std(n, F.coalesce(s, F.lit(0)), sq).alias(f"{prefix}_std"),
    ]


def rollup(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the cell moments up to ``keys``."""
    return cells.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("n_lines", "amt_n", "amt_sum", "amt_sq",
                                        "qty_n", "qty_sum", "qty_sq")])


def period_axis(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each segment's months with at least one line, indexed in time order.

    Returns ``(by, period, period_idx, n_periods)``.
    """
    months = (cells.where(F.col("period").isNotNull() & (F.col("n_lines") > 0))
              .select(*by, "period").distinct())
    in_time = Window.partitionBy(*by).orderBy("period")
    whole = Window.partitionBy(*by)
    return (months
            .withColumn("period_idx", (F.row_number().over(in_time) - 1).cast("int"))
            .withColumn("n_periods", F.count(F.lit(1)).over(whole).cast("int")))


def category_cells(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per segment and non-null category: moments and the derived
    ``amt_value, amt_mean, amt_std, qty_value, qty_mean, qty_std``."""
    per_cat = rollup(cells.where(F.col("category").isNotNull()), [*by, "category"])
    return per_cat.select("*", *measure_stats(per_cat, "amt"), *measure_stats(per_cat, "qty"))


def monthly_sums(cells: DataFrame, by: Sequence[str], axis: DataFrame | None = None) -> DataFrame:
    """Zero-filled monthly sums of both measures per segment and non-null
    category: ``(by, category, period, period_idx, amt_value, qty_value)``,
    one row per month of the segment's axis."""
    axis = axis if axis is not None else period_axis(cells, by)
    # Categories of lines with a sale time: lines without one are not on
    # any month, so they do not make a series.
    dated = cells.where(F.col("category").isNotNull() & F.col("period").isNotNull())
    sums = rollup(dated, [*by, "category", "period"])
    grid = dated.select(*by, "category").distinct().join(axis.select(*by, "period", "period_idx"), list(by))
    return (grid.join(sums, [*by, "category", "period"], "left")
            .select(*by, "category", "period", "period_idx",
                    *[F.coalesce(F.col(f"{m}_sum").cast("double"), F.lit(0.0)).alias(f"{m}_value")
                      for m in ("amt", "qty")]))


def monthly_series(cells: DataFrame, by: Sequence[str], prefix: str = "amt",
                   overall_when_no_category: bool = True,
                   axis: DataFrame | None = None, sums: DataFrame | None = None) -> DataFrame:
    """Zero-filled monthly sums of one measure per segment and category.

    Every non-null category of a segment gets one row per month of the
    segment's axis; a segment without any category gets one series named
    'Overall'.  Returns ``(by, category, period, period_idx, value)``.
    ``sums`` are the segments' :func:`monthly_sums`, if they are at hand.
    """
    axis = axis if axis is not None else period_axis(cells, by)
    sums = sums if sums is not None else monthly_sums(cells, by, axis)
    series = sums.select(*by, "category", "period", "period_idx", F.col(f"{prefix}_value").alias("value"))
    if not overall_when_no_category:
        return series
    overall = (rollup(cells.where(F.col("period").isNotNull()), [*by, "period"])
               .join(cells.where(F.col("category").isNotNull() & F.col("period").isNotNull()).select(*by).distinct(),
                     list(by), "left_anti")
               .join(axis.select(*by, "period", "period_idx"), [*by, "period"])
               .select(*by, F.lit("Overall").alias("category"), "period", "period_idx",
                       F.coalesce(F.col(f"{prefix}_sum").cast("double"), F.lit(0.0)).alias("value")))
    return series.unionByName(overall)


def growth_rates(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Month-over-month growth on zero-filled series.

    ``growth_pct = (v_i - v_(i-1)) / v_(i-1) * 100`` when ``v_(i-1) > 0``,
    else 0; one row per category and axis index ``i >= 1``.
    """
    w = Window.partitionBy(*by, "category").orderBy("period_idx")
    prev_v = F.lag("value").over(w)
    prev_p = F.lag("period").over(w)
    return (series
            .select(*by, "category", "period_idx", "period", "value",
                    prev_v.alias("_prev"), prev_p.alias("_prev_period"))
            .where(F.col("period_idx") >= 1)
            .select(*by, "category", "period_idx", "period",
                    F.concat(F.col("_prev_period"), F.lit("→"), F.col("period")).alias("step"),
                    F.when(F.col("_prev") > 0,
                           (F.col("value") - F.col("_prev")) / F.col("_prev") * F.lit(100.0))
                    .otherwise(F.lit(0.0)).alias("growth_pct")))
