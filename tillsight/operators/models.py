"""Decision models over the shared sales cells.

Each function takes cells from :func:`tillsight.operators.cells.sales_cells`
and the segment columns ``by``; m1 is ``total_amount`` (``amt_*`` moments)
and m2 is ``quantity`` (``qty_*``).  All windows are partitioned by segment
and run over aggregated rows (categories or months), never over lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import COUNT_DEC, change_pct, fixed1, pct_of
from tillsight.operators.cells import (category_cells, growth_rates, monthly_series,
                                       period_axis, rollup)

HHI_HIGH = "Highly Concentrated — significant dependency risk"
HHI_MODERATE = "Moderately Concentrated — some dependency risk"
HHI_LOW = "Well Diversified — low concentration risk"


def _by(by: Sequence[str]) -> list[str]:
    return list(by)


# ---------------------------------------------------------------- KPIs

def kpi_totals(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Headline totals: Σm1, Σm2 and Σm2 / Σm1 in percent."""
    seg = rollup(cells, _by(by))
    t1 = F.coalesce(F.col("amt_sum").cast("double"), F.lit(0.0))
    t2 = F.coalesce(F.col("qty_sum").cast("double"), F.lit(0.0))
    return seg.select(
        *by, t1.alias("total_1"), t2.alias("total_2"),
        pct_of(t2, t1).alias("ratio"),
        F.lit("Total total_amount").alias("label_1"),
        F.lit("Total quantity").alias("label_2"),
        F.lit("quantity/total_amount %").alias("label_ratio"))


def top_bottom_category(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Categories with the largest and smallest Σm1; ties to the first in
    code point order."""
    cats = rollup(cells.where(F.col("category").isNotNull()), [*by, "category"]) \
        .select(*by, "category", F.coalesce(F.col("amt_sum"), F.lit(0)).alias("v"))
    return cats.groupBy(*by).agg(
        F.min_by("category", F.struct(-F.col("v"), F.col("category"))).alias("top"),
        F.min_by("category", F.struct(F.col("v"), F.col("category"))).alias("bottom"))


# ------------------------------------------------------- concentration

def category_values(cells: DataFrame, by: Sequence[str], dim: str = "category") -> DataFrame:
    """Exact Σm1 per segment and non-null value of ``dim`` with the segment
    total over those values (decimals).  The total is a window over the
    segment's values, so no second aggregate branch or join is needed."""
    vals = rollup(cells.where(F.col(dim).isNotNull()), [*by, dim]) \
        .select(*by, dim, F.coalesce(F.col("amt_sum"), F.lit(0)).alias("v"))
    seg = Window.partitionBy(*by)
    return vals.select("*", F.sum("v").over(seg).alias("total"),
                       F.count(F.lit(1)).over(seg).alias("n_values"))


def category_shares(cells: DataFrame, by: Sequence[str], dim: str = "category") -> DataFrame:
    """Each value's share of the segment's Σm1 in percent; segments whose
    total is exactly 0 give no rows."""
    v = category_values(cells, by, dim)
    return (v.where(F.col("total") != 0)
            .select(*by, F.col(dim).alias("category"), F.col("v").cast("double").alias("value"),
                    (F.col("v").cast("double") / F.col("total").cast("double") * 100.0).alias("share")))


def hhi_band(hhi: F.Column, zero_total: F.Column) -> F.Column:
    return (F.when(zero_total, F.lit("N/A"))
            .when(hhi > 2500, F.lit(HHI_HIGH))
            .when(hhi > 1500, F.lit(HHI_MODERATE))
            .otherwise(F.lit(HHI_LOW)))


def concentration_hhi(cells: DataFrame, by: Sequence[str], dim: str = "category") -> DataFrame:
    """Herfindahl-Hirschman index of value shares, one row per segment that
    has a line.  A zero total (or no value at all) gives 0 and 'N/A'."""
    segments = cells.select(*by).distinct()
    shares = category_shares(cells, by, dim)
    # Σ share² = 10000 · Σ v² / total², with Σ v² summed exactly: the
    # index is then the same whatever order the values are added in.
    vals = category_values(cells, by, dim).where(F.col("total") != 0)
    sq = vals.groupBy(*by).agg(
        F.sum((F.col("v") * F.col("v")).cast("decimal(38,4)")).alias("_sq"),
        F.first("total").alias("_t"))
    hhi_exact = sq.select(*by, (F.col("_sq").cast("double") * 10000.0
                               / (F.col("_t").cast("double") * F.col("_t").cast("double")))
                          .alias("_hhi"))
    tops = shares.groupBy(*by).agg(
        F.min_by(F.col("category"), F.struct(-F.col("share"), F.col("category"))).alias("top_value"),
        F.max("share").alias("top_share"))
    per_seg = hhi_exact.join(tops, _by(by)) if by else hhi_exact.crossJoin(tops)
    counts = (cells.where(F.col(dim).isNotNull()).select(*by, dim).distinct()
              .groupBy(*by).agg(F.count(F.lit(1)).alias("n_categories")))
    joined = (segments.join(counts, _by(by), "left").join(per_seg, _by(by), "left")
              if by else segments.crossJoin(counts).crossJoin(per_seg))
    zero = F.col("_hhi").isNull()
    hhi = F.coalesce(F.col("_hhi"), F.lit(0.0))
    return joined.select(
        *by, F.coalesce(F.col("n_categories"), F.lit(0)).cast("bigint").alias("n_categories"),
        hhi.alias("hhi"), hhi_band(hhi, zero).alias("band"),
        F.least(hhi / 100.0, F.lit(100.0)).alias("gauge_pct"),
        "top_value", "top_share")


def pareto_abc(cells: DataFrame, by: Sequence[str], dim: str = "category") -> DataFrame:
    """Rank values by Σm1 and give ABC tiers by cumulative share (the row
    itself included): A up to 80, B up to 95, else C."""
    v = category_values(cells, by, dim).where(F.col("total") != 0)
    order = Window.partitionBy(*by).orderBy(F.col("v").desc(), F.col(dim))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("total").cast("double")
    pct = F.col("v").cast("double") / total * 100.0
    # The running sum is taken on the exact values, so the cumulative share
    # (and the tier) does not depend on the order floating sums are added.
    ranked = v.select(*by, F.col(dim).alias("category"), F.col("v").cast("double").alias("value"),
                      pct.alias("pct"), F.row_number().over(order).cast("int").alias("rank"),
                      (F.sum("v").over(running).cast("double") / total * 100.0).alias("cumulative_pct"))
    return ranked.select(
        *by, "category", "rank", "value", "pct", "cumulative_pct",
        F.when(F.col("cumulative_pct") <= 80, "A").when(F.col("cumulative_pct") <= 95, "B")
        .otherwise("C").alias("tier"))


# ---------------------------------------------------------- scorecards

def metric_scorecard(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each category's sum of each measure as a percentage of the best
    category's (a best of 0 or less is replaced by 1)."""
    cats = rollup(cells.where(F.col("category").isNotNull()), [*by, "category"])
    long = cats.select(*by, "category", F.inline(F.array(
        F.struct(F.lit("total_amount").alias("measure"), F.lit(0).alias("measure_idx"),
                 F.coalesce(F.col("amt_sum").cast("double"), F.lit(0.0)).alias("raw")),
        F.struct(F.lit("quantity").alias("measure"), F.lit(1).alias("measure_idx"),
                 F.coalesce(F.col("qty_sum").cast("double"), F.lit(0.0)).alias("raw")))))
    best = F.max("raw").over(Window.partitionBy(*by, "measure"))
    best = F.when(best <= 0, F.lit(1.0)).otherwise(best)
    return long.select(*by, "category", "measure", "measure_idx", "raw",
                       (F.col("raw") / best * 100.0).alias("normalized"))


def decision_matrix(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Equal-weight total of the scorecard, ranked without shared ranks."""
    score = metric_scorecard(cells, by)
    totals = score.groupBy(*by, "category").agg(
        F.sum(F.col("normalized") * F.lit(0.5)).alias("weighted_total"))
    order = Window.partitionBy(*by).orderBy(F.col("weighted_total").desc(), F.col("category"))
    return totals.select(
        *by, "category", "weighted_total", F.row_number().over(order).cast("int").alias("rank"),
        F.lit(50.0).alias("weight_pct"),
        F.when(F.col("weighted_total") > 70, "green").when(F.col("weighted_total") > 40, "amber")
        .otherwise("red").alias("band"))


def _segment_total(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Σm1 over all of a segment's lines, null-category lines included."""
    return cells.groupBy(*by).agg(F.coalesce(F.sum("amt_sum"), F.lit(0)).alias("_seg_total"))


def sensitivity(cells: DataFrame, by: Sequence[str], shock: float = 0.1) -> DataFrame:
    """How strongly each category moves Σm1, from its share and volatility."""
    cats = category_cells(cells, by)
    t = _segment_total(cells, by)
    joined = cats.join(t, _by(by)) if by else cats.crossJoin(t)
    share = pct_of(F.col("amt_value"), F.col("_seg_total").cast("double"))
    cv = F.when(F.col("amt_mean") > 0, F.col("amt_std") / F.col("amt_mean") * 100.0).otherwise(0.0)
    base = joined.select(*by, "category", F.col("amt_value").alias("value"),
                         share.alias("share_pct"), cv.alias("cv"))
    scored = base.select("*", (F.col("value") * F.lit(shock)).alias("impact"),
                         (F.col("share_pct") * (1 + F.col("cv") / 100.0)).alias("score"))
    top = F.max("score").over(Window.partitionBy(*by))
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col("category"))
    return scored.select(
        *by, "category", "value", "share_pct", "cv", "impact", "score",
        F.when(top > 0, F.col("score") / top * 100.0).otherwise(0.0).alias("relative_pct"),
        F.when(F.col("cv") > 30, "red").when(F.col("cv") > 15, "amber").otherwise("green")
        .alias("cv_band"),
        F.row_number().over(order).cast("int").alias("rank"))


def risk_scores(cells: DataFrame, by: Sequence[str], growth: DataFrame | None = None) -> DataFrame:
    """Composite risk of volatility, share and growth instability."""
    sens = sensitivity(cells, by)
    if growth is None:
        growth = growth_rates(monthly_series(cells, by, overall_when_no_category=False), by)
    g = growth.groupBy(*by, "category").agg(F.stddev_pop("growth_pct").alias("_g"))
    joined = sens.join(g, [*by, "category"], "left")
    vol = F.least(F.col("cv") / 50 * 40, F.lit(40.0))
    conc = F.least(F.col("share_pct") / 30 * 30, F.lit(30.0))
    gro = F.least(F.coalesce(F.col("_g"), F.lit(0.0)) / 20 * 30, F.lit(30.0))
    scored = joined.select(*by, "category", vol.alias("volatility_score"),
                           conc.alias("concentration_score"), gro.alias("growth_score"),
                           F.col("cv").alias("cv_pct"), "share_pct")
    total = F.col("volatility_score") + F.col("concentration_score") + F.col("growth_score")
    return scored.select(
        *by, "category", total.alias("risk_score"),
        F.when(total > 60, "HIGH").when(total > 30, "MEDIUM").otherwise("LOW").alias("risk_level"),
        "volatility_score", "concentration_score", "growth_score", "cv_pct", "share_pct")


# --------------------------------------------------------- period models

def period_comparison(cells: DataFrame, by: Sequence[str], overall: bool = False) -> DataFrame:
    """Σm1 in the first and second half of each segment's months.

    The axis is split at ``n // 2`` so an odd extra month goes to the
    second half; segments with fewer than two months give no rows.  With
    ``overall`` the whole segment is one row named 'Overall'.
    """
    axis = period_axis(cells, by).where(F.col("n_periods") >= 2)
    mid = F.floor(F.col("n_periods") / 2)
    # 'yyyy-MM' keys sort in time order, so the half bounds are min and max.
    labels = axis.groupBy(*by).agg(
        F.min("period").alias("_first"),
        F.max(F.when(F.col("period_idx") < mid, F.col("period"))).alias("_h1_last"),
        F.min(F.when(F.col("period_idx") >= mid, F.col("period"))).alias("_h2_first"),
        F.max("period").alias("_last"))
    keyed = cells.where(F.col("period").isNotNull())
    if not overall:
        keyed = keyed.where(F.col("category").isNotNull())
    else:
        keyed = keyed.withColumn("category", F.lit("Overall"))
    halves = (keyed.join(axis, [*by, "period"])
              .groupBy(*by, "category")
              .agg(F.sum(F.when(F.col("period_idx") < mid, F.col("amt_sum"))).alias("_h1"),
                   F.sum(F.when(F.col("period_idx") >= mid, F.col("amt_sum"))).alias("_h2")))
    if not overall:
        dated = cells.where(F.col("category").isNotNull() & F.col("period").isNotNull())
        cats = (dated.select(*by, "category").distinct().join(axis.select(*by).distinct(), _by(by))
                if by else dated.select("category").distinct())
        halves = cats.join(halves, [*by, "category"], "left")
    p1 = F.coalesce(F.col("_h1").cast("double"), F.lit(0.0))
    p2 = F.coalesce(F.col("_h2").cast("double"), F.lit(0.0))
    ch = change_pct(p2, p1)
    out = halves.join(labels, _by(by)) if by else halves.crossJoin(labels)
    return out.select(
        *by, "category", p1.alias("period_1"), p2.alias("period_2"), ch.alias("change_pct"),
        F.when(ch > 10, "Accelerating").when(ch < -10, "Decelerating").otherwise("Stable")
        .alias("momentum"),
        F.concat(F.col("_first"), F.lit("–"), F.col("_h1_last")).alias("label_1"),
        F.concat(F.col("_h2_first"), F.lit("–"), F.col("_last")).alias("label_2"))


def segment_monthly_totals(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Σm1 per segment and axis month: ``(by, period, period_idx, n_periods, actual, actual_dec)``."""
    axis = period_axis(cells, by)
    sums = rollup(cells.where(F.col("period").isNotNull()), [*by, "period"])
    return (axis.join(sums, [*by, "period"], "left")
            .select(*by, "period", "period_idx", "n_periods",
                    F.coalesce(F.col("amt_sum"), F.lit(0)).alias("actual_dec"),
                    F.coalesce(F.col("amt_sum").cast("double"), F.lit(0.0)).alias("actual")))


def moving_average(cells: DataFrame, by: Sequence[str], window: int = 3) -> DataFrame:
    """Trailing mean of the last ``window`` monthly totals (fewer at the start)."""
    m = segment_monthly_totals(cells, by)
    w = Window.partitionBy(*by).orderBy("period_idx").rowsBetween(-(window - 1), Window.currentRow)
    return m.select(*by, "period", "period_idx", "actual",
                    F.avg("actual").over(w).alias("moving_avg"))


def trend_fit(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Least-squares line of monthly Σm1 on the month index.

    The slope's sign comes from the exact decimal ``Σ (2i - (n-1)) * y_i``
    so that 'flat' is reachable; fewer than three months give
    'insufficient_data' and null coefficients.
    """
    m = segment_monthly_totals(cells, by)
    n = F.col("n_periods")
    centred = ((F.col("period_idx") * 2 - (n - 1)).cast(COUNT_DEC) * F.col("actual_dec"))
    coef = m.groupBy(*by).agg(
        F.first("n_periods").alias("n"),
        F.sum(centred).alias("_sxy2"),
        F.sum("actual_dec").alias("_sy"))
    nn = F.col("n").cast("double")
    sxx = nn * (nn * nn - 1) / 12.0
    slope = F.when(F.col("n") >= 3, F.col("_sxy2").cast("double") / 2.0 / sxx)
    intercept = F.when(F.col("n") >= 3, F.col("_sy").cast("double") / nn - slope * (nn - 1) / 2.0)
    fit = coef.select(*by, F.col("n").cast("int").alias("n"), slope.alias("slope"),
                      intercept.alias("intercept"),
                      F.when(F.col("n") < 3, "insufficient_data")
                      .when(F.col("_sxy2") > 0, "growing").when(F.col("_sxy2") < 0, "declining")
                      .otherwise("flat").alias("trend"))
    # Squared residuals are added in month order (a segment has one row per
    # month of its axis), so the error does not depend on partitioning.
    sq_res = F.pow(F.col("actual") - F.col("intercept") - F.col("slope") * F.col("period_idx"), 2)
    resid = ((m.join(fit, _by(by)) if by else m.crossJoin(fit)).where(F.col("n") >= 3)
             .groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("period_idx", sq_res.alias("r"))))
                               .alias("_rs"))
             .select(*by, F.aggregate("_rs", F.lit(0.0), lambda acc, x: acc + x["r"]).alias("_ss")))
    out = fit.join(resid, _by(by), "left") if by else fit.crossJoin(resid)
    return out.select(*by, "n", "slope", "intercept",
                      F.when(F.col("n") >= 3, F.sqrt(F.col("_ss") / F.greatest(F.col("n") - 2, F.lit(1))))
                      .alias("std_error"), "trend")


def trend_fitted(cells: DataFrame, by: Sequence[str], fit: DataFrame | None = None) -> DataFrame:
    fit = fit if fit is not None else trend_fit(cells, by)
    m = segment_monthly_totals(cells, by)
    fitted = F.col("intercept") + F.col("slope") * F.col("period_idx")
    joined = m.join(fit.where(F.col("n") >= 3), _by(by)) if by else m.crossJoin(fit.where(F.col("n") >= 3))
    return joined.select(*by, "period", "period_idx", "actual", fitted.alias("fitted"),
                         (F.col("actual") - fitted).alias("residual"))


def trend_forecast(fit: DataFrame, by: Sequence[str], z: float = 1.96) -> DataFrame:
    """Extend the line ``min(3, max(1, n // 3))`` months with a constant band."""
    ok = fit.where(F.col("n") >= 3)
    h = F.least(F.lit(3), F.greatest(F.lit(1), F.floor(F.col("n") / 3).cast("int")))
    steps = ok.select("*", F.explode(F.sequence(F.lit(1), h)).alias("step"))
    value = F.col("intercept") + F.col("slope") * (F.col("n") - 1 + F.col("step"))
    return steps.select(*by, F.concat(F.lit("F+"), F.col("step").cast("string")).alias("period"),
                        F.col("step").cast("int").alias("step"), value.alias("value"),
                        (value - z * F.col("std_error")).alias("lower"),
                        (value + z * F.col("std_error")).alias("upper"),
                        F.col("n"))


def forecast_series(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """History (actual, fitted, moving average) followed by forecast rows."""
    fit = trend_fit(cells, by)
    hist = trend_fitted(cells, by, fit).join(
        moving_average(cells, by).select(*by, "period_idx", "moving_avg"), [*by, "period_idx"])
    hist = hist.select(*by, "period", "period_idx", "actual", "fitted", "moving_avg",
                       F.lit(None).cast("double").alias("lower"),
                       F.lit(None).cast("double").alias("upper"))
    fut = trend_forecast(fit, by).select(
        *by, "period", (F.col("n") - 1 + F.col("step")).cast("int").alias("period_idx"),
        F.lit(None).cast("double").alias("actual"), F.col("value").alias("fitted"),
        F.lit(None).cast("double").alias("moving_avg"), "lower", "upper")
    return hist.unionByName(fut)


# ------------------------------------------------------------ anomalies

def growth_anomalies(growth: DataFrame, by: Sequence[str], threshold: float = 25.0,
                     high: float = 40.0, measure: str | F.Column = "total_amount") -> DataFrame:
    """Growth rates beyond ``threshold`` percent as spikes or drops; ``measure``
    is its name, or the column that holds it."""
    measure = F.lit(measure) if isinstance(measure, str) else measure
    flagged = growth.where(F.abs("growth_pct") > threshold)
    spike = F.col("growth_pct") > 0
    word = F.when(spike, "spike").otherwise("drop")
    return flagged.select(
        *by, F.when(spike, "growth_spike").otherwise("growth_drop").alias("type"),
        "category", "period_idx", "period",
        F.when(F.abs("growth_pct") > high, "high").otherwise("medium").alias("severity"),
        F.col("growth_pct").alias("value"),
        F.concat(F.col("category"), F.lit(" showed a "), word, F.lit(" of "),
                 fixed1("growth_pct"), F.lit("% growth in "), measure).alias("message"))


def variance_anomalies(cells: DataFrame, by: Sequence[str], threshold: float = 30.0) -> DataFrame:
    """Category and measure pairs whose coefficient of variation exceeds
    ``threshold`` percent."""
    cats = category_cells(cells, by)
    long = cats.select(*by, "category", F.inline(F.array(
        F.struct(F.lit("quantity").alias("measure"), F.lit(0).alias("measure_idx"),
                 F.col("qty_mean").alias("mean"), F.col("qty_std").alias("std")),
        F.struct(F.lit("total_amount").alias("measure"), F.lit(1).alias("measure_idx"),
                 F.col("amt_mean").alias("mean"), F.col("amt_std").alias("std")))))
    cv = F.when(F.col("mean") > 0, F.col("std") / F.col("mean") * 100.0).otherwise(0.0)
    return (long.select("*", cv.alias("cv")).where(F.col("cv") > threshold)
            .select(*by, F.lit("high_variance").alias("type"), "category", "measure",
                    "measure_idx", F.lit("low").alias("severity"), F.col("cv").alias("value"),
                    F.concat(F.col("category"), F.lit(" has high "), F.col("measure"),
                             F.lit(" variability (CV: "), fixed1("cv"), F.lit("%)")).alias("message")))


def anomaly_feed(growth_flags: DataFrame, variance_flags: DataFrame, by: Sequence[str]) -> DataFrame:
    """Growth anomalies (by category, month) then variance anomalies (by
    category, measure), numbered 1.. per segment in that order."""
    g = growth_flags.select(*by, F.lit(0).alias("_kind"), "type", "category",
                            F.lit(None).cast("string").alias("measure"),
                            F.col("period_idx").cast("int").alias("period_idx"),
                            F.col("period_idx").alias("_o2"), "severity", "value", "message")
    v = variance_flags.select(*by, F.lit(1).alias("_kind"), "type", "category", "measure",
                              F.lit(None).cast("int").alias("period_idx"),
                              F.col("measure_idx").alias("_o2"), "severity", "value", "message")
    order = Window.partitionBy(*by).orderBy("_kind", "category", "_o2")
    return g.unionByName(v).select(
        *by, F.row_number().over(order).cast("int").alias("seq"), "type", "category", "measure",
        "period_idx", "severity", "value", "message")

