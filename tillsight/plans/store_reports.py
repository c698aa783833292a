"""Store-level sales reports read from a data folder.

Every job here takes ``(spark, data_dir)``, reads the till lines it needs,
keeps each purchase's current version and answers per store (the segment
``store_id``), using ``total_amount`` as the primary measure m1 and
``quantity`` as m2, ``category`` as the primary category c1 and
``payment_mode`` as c2, and the UTC month of ``sold_at`` as the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight import sinks
from tillsight.functions import fixed, percent_encode, sample_std_from_moments
from tillsight.operators import cells as C
from tillsight.operators import models as M
from tillsight.operators.quantiles import exact_median, value_counts
from tillsight.sources.purchases import current_lines, with_period
from tillsight.session import checkpointed, work_dir
from tillsight.sources.tables import Tables

STORE = ("store_id",)
LINE_COLUMNS = ["store_id", "category", "payment_mode", "quantity", "total_amount", "sold_at"]


def store_lines(spark: SparkSession, data_dir: str, columns=LINE_COLUMNS) -> DataFrame:
    """Current lines of the purchases table with the given columns."""
    return current_lines(Tables(spark, data_dir).purchases, columns)


def store_cells(spark: SparkSession, data_dir: str, dims=("category",), reuse: bool = False) -> DataFrame:
    """Per-store sales cells.  With ``reuse`` the cells are checkpointed to
    the shared checkpoint folder, for jobs that feed them to several models:
    the fact table is then deduplicated and aggregated once."""
    lines = store_lines(spark, data_dir, ["store_id", *dims, "quantity", "total_amount", "sold_at"])
    cells = C.sales_cells(lines, STORE, dims)
    return checkpointed(cells) if reuse else cells


# ------------------------------------------------------------ profiles

def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each category column, in code point order, with
    the number of current lines holding each."""
    lines = store_lines(spark, data_dir, ["category", "payment_mode"])
    long = lines.select(F.inline(F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("category")),
        F.struct(F.lit("payment_mode").alias("dimension"), F.col("payment_mode").alias("category")))))
    counts = long.where(F.col("category").isNotNull()).groupBy("dimension", "category") \
        .agg(F.count(F.lit(1)).alias("n_lines"))
    order = Window.partitionBy("dimension").orderBy("category")
    return counts.select("dimension", "category",
                         (F.row_number().over(order) - 1).cast("int").alias("position"), "n_lines")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, exact median, sample std, min, max and sum per measure.

    Lines are reduced once to (value, count) pairs per measure; every
    statistic comes from the pairs, the sums and squares exactly in
    decimals, and the median from :func:`exact_median`, which never holds
    all distinct values of a measure in one task."""
    lines = store_lines(spark, data_dir, ["quantity", "total_amount"])
    long = lines.select(F.inline(F.array(
        F.struct(F.lit("quantity").alias("measure"), F.col("quantity").cast("decimal(20,2)").alias("v")),
        F.struct(F.lit("total_amount").alias("measure"),
                 F.col("total_amount").try_cast("decimal(20,2)").alias("v")))))
    pairs = value_counts(long, ["measure"], "v")
    c = F.col("c").cast("decimal(38,0)")
    stats = pairs.groupBy("measure").agg(
        F.sum("c").alias("n"), F.sum(F.col("v") * c).alias("_s"),
        F.sum((F.col("v") * F.col("v")).cast("decimal(38,4)") * c).alias("_sq"),
        F.min("v").cast("double").alias("min"), F.max("v").cast("double").alias("max"))
    measures = spark.createDataFrame([("quantity",), ("total_amount",)], "measure string")
    n = F.coalesce(F.col("n"), F.lit(0))
    median = exact_median(pairs, ["measure"], "v", counted=True)
    return (measures.join(stats, "measure", "left").join(median, "measure", "left")
            .select("measure", n.cast("bigint").alias("n"),
                    F.when(n > 0, F.col("_s").cast("double") / n).alias("mean"),
                    "median",
                    F.when(n == 0, F.lit(None).cast("double"))
                    .otherwise(sample_std_from_moments(n, F.col("_s"), F.col("_sq"))).alias("std"),
                    "min", "max", F.col("_s").cast("double").alias("sum")))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, category column, value and measure: lines, sum, mean and
    sample standard deviation."""
    lines = store_lines(spark, data_dir,
                        ["store_id", "category", "payment_mode", "quantity", "total_amount"])
    long = lines.select("store_id", "quantity", "total_amount", F.inline(F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        F.struct(F.lit("payment_mode").alias("dimension"), F.col("payment_mode").alias("value")))))
    cells = (long.where(F.col("value").isNotNull())
             .withColumnRenamed("value", "category")
             .groupBy("store_id", "dimension", "category").agg(*C.cell_moments()))
    stats = cells.select("*", *C.measure_stats(cells, "amt"), *C.measure_stats(cells, "qty"))
    return stats.select("store_id", "dimension", "category", F.inline(F.array(
        F.struct(F.lit("quantity").alias("measure"), F.col("n_lines").alias("n"),
                 F.col("qty_value").alias("sum"), F.col("qty_mean").alias("mean"),
                 F.col("qty_std").alias("std")),
        F.struct(F.lit("total_amount").alias("measure"), F.col("n_lines").alias("n"),
                 F.col("amt_value").alias("sum"), F.col("amt_mean").alias("mean"),
                 F.col("amt_std").alias("std")))))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month with sales, the sum of each measure."""
    cells = store_cells(spark, data_dir, (), reuse=True)
    axis = C.period_axis(cells, STORE)
    sums = C.rollup(cells.where(F.col("period").isNotNull()), ["store_id", "period"])
    j = axis.join(sums, ["store_id", "period"])
    return j.select("store_id", "period", "period_idx", F.inline(F.array(
        F.struct(F.lit("quantity").alias("measure"),
                 F.coalesce(F.col("qty_sum").cast("double"), F.lit(0.0)).alias("value")),
        F.struct(F.lit("total_amount").alias("measure"),
                 F.coalesce(F.col("amt_sum").cast("double"), F.lit(0.0)).alias("value")))))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measures, diagonal
    included; null under two pairs or with a constant side.

    Computed from exact decimal moments as
    ``(nΣxy - ΣxΣy) / sqrt((nΣx² - (Σx)²)(nΣy² - (Σy)²))``, so the result
    does not depend on the order rows are added in."""
    lines = store_lines(spark, data_dir, ["quantity", "total_amount"])
    q = F.col("quantity").cast("decimal(20,0)")
    a = F.col("total_amount").try_cast("decimal(20,2)")
    both = q.isNotNull() & a.isNotNull()
    d = "decimal(38,4)"
    s = lines.agg(
        F.count_if(both).alias("n"),
        F.sum(F.when(both, q)).alias("sx"), F.sum(F.when(both, a)).alias("sy"),
        F.sum(F.when(both, (q * a).cast(d))).alias("sxy"),
        F.sum(F.when(both, (q * q).cast(d))).alias("sxx"),
        F.sum(F.when(both, (a * a).cast(d))).alias("syy"),
        F.count(q).alias("n_q"), (F.min(q) < F.max(q)).alias("v_q"),
        F.count(a).alias("n_a"), (F.min(a) < F.max(a)).alias("v_a"))
    n = F.col("n").cast("decimal(38,0)")
    cov = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    vx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    vy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    cross = F.when((F.col("n") >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    # A measure has variance exactly when its values are not all equal.
    diag_q = F.when((F.col("n_q") >= 2) & F.col("v_q"), F.lit(1.0))
    diag_a = F.when((F.col("n_a") >= 2) & F.col("v_a"), F.lit(1.0))

    def r(a_, b_, cnt, c):
        return F.struct(F.lit(a_).alias("measure_a"), F.lit(b_).alias("measure_b"),
                        cnt.cast("bigint").alias("n"), c.cast("double").alias("corr"))

    return s.select(F.inline(F.array(
        r("quantity", "quantity", F.col("n_q"), diag_q),
        r("quantity", "total_amount", F.col("n"), cross),
        r("total_amount", "quantity", F.col("n"), cross),
        r("total_amount", "total_amount", F.col("n_a"), diag_a))))


# ---------------------------------------------------------- chart data

def category_period_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, the zero-filled monthly total amount of every category (or one Overall series)."""
    cells = store_cells(spark, data_dir, reuse=True)
    return C.monthly_series(cells, STORE)


def category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled Σm1 for every category and payment mode of a store."""
    cells = store_cells(spark, data_dir, ("category", "payment_mode"), reuse=True)
    sums = C.rollup(cells.where(F.col("category").isNotNull() & F.col("payment_mode").isNotNull()),
                    ["store_id", "category", "payment_mode"])
    cats = cells.where(F.col("category").isNotNull()).select("store_id", "category").distinct()
    modes = cells.where(F.col("payment_mode").isNotNull()).select("store_id", "payment_mode").distinct()
    return (cats.join(modes, "store_id")
            .join(sums, ["store_id", "category", "payment_mode"], "left")
            .select("store_id", "category", "payment_mode",
                    F.coalesce(F.col("amt_sum").cast("double"), F.lit(0.0)).alias("value")))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean of Σm1 by category and by payment mode."""
    cells = store_cells(spark, data_dir, ("category", "payment_mode"), reuse=True)
    parts = []
    for dim in ("category", "payment_mode"):
        r = C.rollup(cells.where(F.col(dim).isNotNull()), ["store_id", dim])
        r = r.select("store_id", F.lit(dim).alias("dimension"), F.col(dim).alias("category"),
                     *C.measure_stats(r, "amt"))
        parts.append(r)
    both = parts[0].unionByName(parts[1])
    return both.select("store_id", "dimension", "category", F.inline(F.array(
        F.struct(F.lit("sum").alias("agg"), F.col("amt_value").alias("value")),
        F.struct(F.lit("mean").alias("agg"), F.col("amt_mean").alias("value")))))


def histogram(spark: SparkSession, data_dir: str, max_bins: int = 15) -> DataFrame:
    """Equal-width, right-closed histogram of each measure, empty bins kept."""
    lines = store_lines(spark, data_dir, ["quantity", "total_amount"])
    long = lines.select(F.inline(F.array(
        F.struct(F.lit("quantity").alias("measure"), F.col("quantity").cast("double").alias("v")),
        F.struct(F.lit("total_amount").alias("measure"), F.col("total_amount").alias("v"))))) \
        .where(F.col("v").isNotNull())
    stats = long.groupBy("measure").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count_distinct("v").alias("d"))
    stats = stats.select("measure", "lo", "hi",
                         F.least(F.lit(max_bins), F.col("d")).cast("int").alias("k")) \
        .where(F.col("k") >= 2)
    width = F.col("hi") - F.col("lo")

    def edge(j):
        return F.col("lo") + j * width / F.col("k")

    # Bin = 1 + number of inner edges strictly below the value (right-closed).
    binned = long.join(F.broadcast(stats), "measure").select(
        "measure",
        (F.aggregate(F.sequence(F.lit(1), F.col("k") - 1), F.lit(0),
                     lambda acc, j: acc + F.when(edge(j) < F.col("v"), 1).otherwise(0)) + 1)
        .alias("bin"))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    bins = stats.select("*", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    lower = F.when(F.col("bin") == 1, F.col("lo") - width * 0.001).otherwise(edge(F.col("bin") - 1))
    upper = edge(F.col("bin"))
    out = bins.select("measure", F.col("bin").cast("int").alias("bin"),
                      lower.alias("lower"), upper.alias("upper"))
    return (out.join(counts, ["measure", "bin"], "left")
            .select("measure", "bin", "lower", "upper",
                    F.concat(fixed("lower", 1), F.lit("-"), fixed("upper", 1)).alias("label"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


# ------------------------------------------------------- decision models

def kpi_totals(spark, data_dir):
    """Per store, total amount, total quantity and quantity per amount in percent."""
    return M.kpi_totals(store_cells(spark, data_dir, ()), STORE)


def top_bottom_category(spark, data_dir):
    """Per store, the categories with the largest and the smallest total amount."""
    return M.top_bottom_category(store_cells(spark, data_dir), STORE)


def category_shares(spark, data_dir):
    """Per store, each category's share of the total amount in percent."""
    return M.category_shares(store_cells(spark, data_dir), STORE)


def concentration_hhi(spark, data_dir):
    """Per store, the Herfindahl-Hirschman index of category shares and its band."""
    return M.concentration_hhi(store_cells(spark, data_dir, reuse=True), STORE).drop("top_value", "top_share")


def dimension_concentration(spark, data_dir):
    """Concentration of Σm1 across categories and across payment modes."""
    cells = store_cells(spark, data_dir, ("category", "payment_mode"), reuse=True)
    parts = [M.concentration_hhi(cells, STORE, dim)
             .select("store_id", F.lit(dim).alias("dimension"),
                     F.col("n_categories").alias("n_values"), "hhi", "band", "top_value",
                     "top_share")
             for dim in ("category", "payment_mode")]
    return parts[0].unionByName(parts[1])


def pareto_abc(spark, data_dir):
    """Per store, categories ranked by total amount with ABC tiers by cumulative share."""
    return M.pareto_abc(store_cells(spark, data_dir), STORE)


def metric_scorecard(spark, data_dir):
    """Per store, each category's sum of each measure as a percentage of the best category's."""
    return M.metric_scorecard(store_cells(spark, data_dir), STORE).drop("measure_idx")


def decision_matrix(spark, data_dir):
    """Per store, the equal-weight scorecard total per category, ranked and banded."""
    return M.decision_matrix(store_cells(spark, data_dir), STORE)


def sensitivity(spark, data_dir):
    """Per store, how strongly each category moves total amount, from share and volatility."""
    return M.sensitivity(store_cells(spark, data_dir), STORE)


def risk_scores(spark, data_dir):
    """Per store and category, the composite risk of volatility, share and growth instability."""
    return M.risk_scores(store_cells(spark, data_dir, reuse=True), STORE)


def growth_rates(spark, data_dir):
    """Per store and category, month-over-month growth on the zero-filled monthly series."""
    cells = store_cells(spark, data_dir, reuse=True)
    return C.growth_rates(C.monthly_series(cells, STORE, overall_when_no_category=False), STORE)


def growth_anomalies(spark, data_dir):
    """Per store, category months whose growth is a spike or drop beyond 25%."""
    return M.growth_anomalies(growth_rates(spark, data_dir), STORE)


def variance_anomalies(spark, data_dir):
    """Per store, category and measure pairs whose coefficient of variation exceeds 30%."""
    return M.variance_anomalies(store_cells(spark, data_dir), STORE).drop("measure_idx")


def anomaly_feed(spark, data_dir):
    """Per store, growth then variance anomalies numbered in the order reports take them."""
    cells = store_cells(spark, data_dir, reuse=True)
    growth = C.growth_rates(C.monthly_series(cells, STORE, overall_when_no_category=False), STORE)
    return M.anomaly_feed(M.growth_anomalies(growth, STORE),
                          M.variance_anomalies(cells, STORE), STORE)


def moving_average(spark, data_dir):
    """Per store, the trailing three-month mean of monthly total amount."""
    return M.moving_average(store_cells(spark, data_dir, (), reuse=True), STORE)


def trend_fit(spark, data_dir):
    """Per store, the least-squares line of monthly total amount and its trend label."""
    return M.trend_fit(store_cells(spark, data_dir, (), reuse=True), STORE)


def trend_fitted(spark, data_dir):
    """Per store and month, the fitted trend value and residual."""
    return M.trend_fitted(store_cells(spark, data_dir, (), reuse=True), STORE)


def trend_forecast(spark, data_dir):
    """Per store, the trend extended a few months with a constant-width 95% band."""
    return M.trend_forecast(M.trend_fit(store_cells(spark, data_dir, (), reuse=True), STORE), STORE).drop("n")


def forecast_series(spark, data_dir):
    """Per store, history and forecast of monthly total amount in one series."""
    return M.forecast_series(store_cells(spark, data_dir, (), reuse=True), STORE)


def period_comparison(spark, data_dir):
    """Per store and category, total amount in the first and second half of its months."""
    return M.period_comparison(store_cells(spark, data_dir, reuse=True), STORE)


def period_comparison_overall(spark, data_dir):
    """Chain-wide total amount in the first and second half of all months."""
    cells = store_cells(spark, data_dir, (), reuse=True)
    chain = C.rollup(cells, ["period"])
    return M.period_comparison(chain, (), overall=True)


def run_summary_from_cells(cells: DataFrame, by, growth: DataFrame | None = None) -> DataFrame:
    """Headline counts per segment: lines, categories, anomalies, risks that
    are not LOW, and the HHI.  With ``growth``, ``cells`` may be totals
    without months."""
    by = list(by)
    if growth is None:
        growth = C.growth_rates(C.monthly_series(cells, by, overall_when_no_category=False), by)
    feed = M.anomaly_feed(M.growth_anomalies(growth, by), M.variance_anomalies(cells, by), by)
    risks = M.risk_scores(cells, by, growth)
    hhi = M.concentration_hhi(cells, by)
    seg = C.rollup(cells, by).select(*by, F.col("n_lines").cast("bigint").alias("n_rows"))
    n_anom = feed.groupBy(*by).agg(F.count(F.lit(1)).alias("n_anomalies"))
    n_risk = risks.where(F.col("risk_level") != "LOW").groupBy(*by) \
        .agg(F.count(F.lit(1)).alias("n_risks"))
    return (seg.join(hhi.select(*by, "n_categories", "hhi"), by, "left")
            .join(n_anom, by, "left").join(n_risk, by, "left")
            .select(*by, "n_rows", F.coalesce("n_categories", F.lit(0)).cast("bigint").alias("n_categories"),
                    F.coalesce("n_anomalies", F.lit(0)).cast("bigint").alias("n_anomalies"),
                    F.coalesce("n_risks", F.lit(0)).cast("bigint").alias("n_risks"),
                    F.coalesce("hhi", F.lit(0.0)).alias("hhi")))


def run_summary(spark, data_dir):
    """Per store, the headline counts of a full analysis."""
    return run_summary_from_cells(store_cells(spark, data_dir, reuse=True), STORE)


def decision_support_from_cells(cells: DataFrame, by, totals: DataFrame | None = None,
                                growth: DataFrame | None = None) -> DataFrame:
    """One scorecard row per segment and category joining the seven models.
    ``totals`` (the cells summed over their months) and ``growth`` are used
    if they are at hand."""
    by = list(by)
    keys = [*by, "category"]
    totals = totals if totals is not None else cells
    if growth is None:
        growth = C.growth_rates(C.monthly_series(cells, by, overall_when_no_category=False), by)
    cats = totals.where(F.col("category").isNotNull()).select(*keys).distinct()
    pareto = M.pareto_abc(totals, by).select(*keys, "tier", "cumulative_pct")
    matrix = M.decision_matrix(totals, by).select(*keys, F.col("rank").alias("decision_rank"))
    sens = M.sensitivity(totals, by).select(*keys, F.col("score").alias("sensitivity_score"))
    risk = M.risk_scores(totals, by, growth).select(*keys, "risk_score", "risk_level")
    comp = M.period_comparison(cells, by).select(*keys, "change_pct", "momentum")
    hhi = M.concentration_hhi(totals, by).select(*by, "hhi", F.col("band").alias("hhi_band"))
    trend = M.trend_fit(cells, by).select(*by, "trend")
    out = cats
    for part in (pareto, matrix, sens, risk, comp):
        out = out.join(part, keys, "left")
    return out.join(hhi, by, "left").join(trend, by, "left").select(
        *keys, "tier", "cumulative_pct", "decision_rank", "sensitivity_score", "risk_score",
        "risk_level", "change_pct", "momentum", "hhi", "hhi_band", "trend")


# ----------------------------------------------------- store dimension

def store_concentration_ranking(spark, data_dir):
    """Stores ranked by category concentration, overall and in their region.

    The store dimension is joined after aggregation, so the join sees one
    row per store on each side.  The overall rank runs over stores, a
    dimension, not over lines.
    """
    t = Tables(spark, data_dir)
    hhi = M.concentration_hhi(store_cells(spark, data_dir, reuse=True), STORE)
    stores = t.stores.select("store_id", "store_name", "region")
    j = hhi.join(stores, "store_id", "left")
    overall = Window.orderBy(F.col("hhi").desc(), F.col("store_id"))
    regional = Window.partitionBy("region").orderBy(F.col("hhi").desc(), F.col("store_id"))
    top = F.max("hhi").over(Window.partitionBy("region"))
    return j.select("store_id", "store_name", "region", "hhi", "band",
                    F.row_number().over(overall).cast("int").alias("rank_overall"),
                    F.row_number().over(regional).cast("int").alias("rank_in_region"),
                    F.when(top > 0, F.col("hhi") / top * 100.0).otherwise(0.0)
                    .alias("share_of_region_top"))


def region_pareto(spark, data_dir):
    """Pareto tiers of categories per region over all its stores."""
    t = Tables(spark, data_dir)
    cells = store_cells(spark, data_dir)
    regional = cells.join(t.stores.select("store_id", "region"), "store_id") \
        .drop("store_id")
    rcells = C.rollup(regional, ["region", "category", "period"])
    return M.pareto_abc(rcells, ("region",))


def region_risk_scores(spark, data_dir):
    """Risk of each category per region over all its stores: the store
    model with the region as the segment (stores not in the store table
    are left out)."""
    t = Tables(spark, data_dir)
    regional = store_cells(spark, data_dir, reuse=True).join(t.stores.select("store_id", "region"), "store_id")
    rcells = C.rollup(regional.drop("store_id"), ["region", "category", "period"])
    return M.risk_scores(rcells, ("region",))


# ---------------------------------------------------- approximate views

def approx_numeric_summary(spark, data_dir, accuracy: int = 10000):
    """Per store and measure: exact count and mean, approximate median and
    90th percentile (rank error within n / ``accuracy``)."""
    lines = store_lines(spark, data_dir, ["store_id", "quantity", "total_amount"])
    long = lines.select("store_id", F.inline(F.array(
        F.struct(F.lit("quantity").alias("measure"), F.col("quantity").cast("double").alias("v"),
                 F.col("quantity").cast("decimal(20,2)").alias("dv")),
        F.struct(F.lit("total_amount").alias("measure"), F.col("total_amount").alias("v"),
                 F.col("total_amount").try_cast("decimal(20,2)").alias("dv")))))
    agg = long.groupBy("store_id", "measure").agg(
        F.count("v").alias("n"), F.sum("dv").alias("_s"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("store_id", "measure", "n",
                      F.when(F.col("n") > 0, F.col("_s").cast("double") / F.col("n")).alias("mean"),
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_customer_counts(spark, data_dir, log2_size: int = 14):
    """Per store and month: exact lines and the estimated number of distinct
    customers.

    A sketch of ``2 ** log2_size`` cells has a standard error under 1% and
    keeps the hashes themselves while they are few, so small groups come out
    exact.  Sketches are built before the shuffle and merged after it."""
    lines = with_period(store_lines(spark, data_dir, ["store_id", "customer_id", "sold_at"])) \
        .where(F.col("period").isNotNull())
    found = lines.groupBy("store_id", "period").agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("customer_id", log2_size).alias("_sketch"))
    return found.select("store_id", "period", "lines",
                        F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("bigint").alias("customers"))


def news_search_terms(spark, data_dir, k: int = 5, fallback: str = "business market"):
    """A store's first ``k`` categories in code point order as search terms,
    with the encoded query text."""
    lines = store_lines(spark, data_dir, ["store_id", "category"])
    cats = lines.groupBy("store_id", "category").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("store_id").orderBy("category")
    ranked = (cats.where(F.col("category").isNotNull())
              .select("store_id", F.col("category").alias("term"),
                      (F.row_number().over(order) - 1).cast("int").alias("position"))
              .where(F.col("position") < k))
    bare = (cats.select("store_id").distinct()
            .join(ranked.select("store_id").distinct(), "store_id", "left_anti")
            .select("store_id", F.lit(fallback).alias("term"), F.lit(0).alias("position")))
    terms = ranked.unionByName(bare)
    return terms.select("store_id", "position", "term",
                        percent_encode(F.concat(F.col("term"), F.lit(" business market")))
                        .alias("query"))


# ----------------------------------------------------- chart datasets

def _points(df: DataFrame, chart_no: int, chart_type: str, series, label, label_idx, value) -> DataFrame:
    return df.select("store_id", F.lit(chart_no).cast("int").alias("chart_no"),
                     F.lit(chart_type).alias("chart_type"), series.cast("string").alias("series"),
                     label.cast("string").alias("label"), label_idx.cast("int").alias("label_idx"),
                     value.cast("double").alias("value"))


def chart_datasets_from_cells(cells: DataFrame) -> DataFrame:
    """The dashboard's ten datasets as long rows, from cells keyed by
    store, category, payment mode and month."""
    return chart_datasets_from_sums(C.rollup(cells, ["store_id", "category", "period"]),
                                    C.rollup(cells, ["store_id", "payment_mode", "period"]),
                                    C.rollup(cells, ["store_id", "category", "payment_mode"]))


def chart_datasets_from_sums(cat_cells: DataFrame, mode_cells: DataFrame, pairs: DataFrame,
                             totals: DataFrame | None = None, months: DataFrame | None = None,
                             growth: DataFrame | None = None) -> DataFrame:
    """The ten datasets from sums by category and month, by payment mode and
    month, and by category and payment mode.  The totals of categories, their
    zero-filled months and their growth are used if they are at hand."""
    by = ["store_id"]
    totals = totals if totals is not None else cat_cells
    cats = C.rollup(totals.where(F.col("category").isNotNull()), ["store_id", "category"])
    cats = cats.select("store_id", "category", *C.measure_stats(cats, "amt"),
                       F.row_number().over(Window.partitionBy("store_id").orderBy("category"))
                       .alias("_ci"))
    cat_idx = cats.select("store_id", "category", (F.col("_ci") - 1).alias("cat_idx"))
    modes = C.rollup(mode_cells.where(F.col("payment_mode").isNotNull()), ["store_id", "payment_mode"])
    modes = modes.select("store_id", "payment_mode", *C.measure_stats(modes, "amt"),
                         (F.row_number().over(Window.partitionBy("store_id").orderBy("payment_mode")) - 1)
                         .alias("mode_idx"))
    axis = C.period_axis(cat_cells, by)
    line_amt = C.monthly_series(cat_cells, by, "amt", axis=axis, sums=months)
    line_qty = C.monthly_series(cat_cells, by, "qty", axis=axis, sums=months)
    mode_line = C.monthly_series(mode_cells.withColumnRenamed("payment_mode", "category"), by, "amt",
                                 overall_when_no_category=False, axis=axis)
    cross = (cat_idx.join(modes.select("store_id", "payment_mode"), "store_id")
             .join(pairs, ["store_id", "category", "payment_mode"], "left"))
    score = M.metric_scorecard(totals, by)
    if growth is None:
        growth = C.growth_rates(C.monthly_series(cat_cells, by, overall_when_no_category=False, axis=axis), by)
    parts = [
        _points(cats, 0, "bar", F.lit("total_amount"), F.col("category"), F.col("_ci") - 1,
                F.col("amt_value")),
        _points(line_amt, 1, "line", F.col("category"), F.col("period"), F.col("period_idx"),
                F.col("value")),
        _points(cats, 2, "pie", F.lit("total_amount"), F.col("category"), F.col("_ci") - 1,
                F.col("amt_value")),
        _points(cross, 3, "bar", F.col("payment_mode"), F.col("category"), F.col("cat_idx"),
                F.coalesce(F.col("amt_sum").cast("double"), F.lit(0.0))),
        _points(line_qty, 4, "line", F.col("category"), F.col("period"), F.col("period_idx"),
                F.col("value")),
        _points(cats, 5, "bar", F.lit("total_amount"), F.col("category"), F.col("_ci") - 1,
                F.col("amt_mean")),
        _points(mode_line, 6, "bar", F.col("category"), F.col("period"), F.col("period_idx"),
                F.col("value")),
        _points(modes, 7, "doughnut", F.lit("total_amount"), F.col("payment_mode"),
                F.col("mode_idx"), F.col("amt_value")),
        _points(score, 8, "radar", F.col("category"), F.col("measure"), F.col("measure_idx"),
                F.col("normalized")),
        _points(growth, 9, "line", F.col("category"), F.col("step"), F.col("period_idx") - 1,
                F.col("growth_pct")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_datasets(spark, data_dir):
    """Per store, the dashboard's ten chart datasets as long rows."""
    return chart_datasets_from_cells(store_cells(spark, data_dir, ("category", "payment_mode"), reuse=True))


def decision_support(spark, data_dir, out_dir: str | None = None):
    """All seven decision models per store in one job, as one scorecard
    row per store and category, written to a table."""
    cells = store_cells(spark, data_dir, reuse=True)
    path = sinks.write_table(decision_support_from_cells(cells, STORE),
                             out_dir or work_dir(spark, "decision_support"))
    return spark.read.parquet(path)
