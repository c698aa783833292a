"""Exact order statistics without gathering a group's values in one task.

The values of each group are first reduced to (value, count) pairs, then
split into buckets at approximate quantiles.  Bucket totals give each
bucket's starting rank, so only the bucket that holds a wanted rank is
sorted, and that bucket holds about 1/``buckets`` of the distinct values.
A value repeated on a third of all rows is still one pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import checkpointed


def value_counts(long: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``(by, value, c)``: each distinct non-null value with its count,
    saved to the checkpoint folder (it is read several times)."""
    present = long.where(F.col(value).isNotNull())
    return checkpointed(present.groupBy(*by, value).agg(F.count(F.lit(1)).alias("c")))


def exact_median(long: DataFrame, by: Sequence[str], value: str, buckets: int = 64,
                 accuracy: int = 1000, counted: bool = False) -> DataFrame:
    """Exact median of ``value`` per ``by`` group (mean of the two middle
    values when the count is even); groups without values are absent.
    With ``counted`` the input already holds :func:`value_counts` rows."""
    by = list(by)
    pairs = long if counted else value_counts(long, by, value)
    probs = [i / buckets for i in range(1, buckets)]
    # Bounds are quantiles of the distinct values, so each bucket holds a
    # similar number of pairs to sort, however the rows are spread.
    bounds = pairs.groupBy(*by).agg(
        F.percentile_approx(value, probs, accuracy).alias("bounds"), F.sum("c").alias("n"))
    keyed = (pairs.join(bounds, by) if by else pairs.crossJoin(bounds)).select(
        *by, value, "c", "n",
        F.size(F.filter("bounds", lambda b: b < F.col(value))).alias("bucket"))
    in_group = Window.partitionBy(*by).orderBy("bucket")
    per_bucket = keyed.groupBy(*by, "bucket").agg(F.sum("c").alias("bc"), F.first("n").alias("n"))
    starts = per_bucket.select(
        *by, "bucket", "bc", "n",
        F.coalesce(F.sum("bc").over(in_group.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("start"))
    targets = starts.select(*by, "bucket", "start", F.inline(F.array(
        F.struct(F.lit(0).alias("which"), ((F.col("n") + 1) / 2).cast("long").alias("r")),
        F.struct(F.lit(1).alias("which"), (F.floor(F.col("n") / 2) + 1).cast("long").alias("r"))))) \
        .where((F.col("r") > F.col("start")) & (F.col("r") <= F.col("start") + F.col("bc")))
    wanted = keyed.join(targets.select(*by, "bucket").distinct(), [*by, "bucket"], "left_semi")
    in_bucket = Window.partitionBy(*by, "bucket").orderBy(value)
    ranked = wanted.select(*by, "bucket", value, F.sum("c").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        "c")
    hit = ranked.join(targets, [*by, "bucket"]).where(
        (F.col("r") > F.col("start") + F.col("upto") - F.col("c"))
        & (F.col("r") <= F.col("start") + F.col("upto")))
    return hit.groupBy(*by).agg(F.avg(F.col(value).cast("double")).alias("median"))


def ranked_running_sum(df: DataFrame, by: Sequence[str], value: str, tiebreak: str,
                       buckets: int = 256, accuracy: int = 1000) -> DataFrame:
    """Rank rows by ``value`` descending (ties by ``tiebreak`` ascending)
    within each ``by`` group and add the running sum of ``value`` up to and
    including each row, without a window over a whole group.

    Rows are split into buckets at approximate quantiles of ``value``;
    bucket sizes and sums give each bucket's starting rank and sum, and the
    window runs within (group, bucket) only.  Equal values share a bucket,
    so the order inside a bucket is the full order.  Adds ``rank`` and
    ``running``."""
    by = list(by)
    probs = [i / buckets for i in range(1, buckets)]
    v = F.col(value).cast("double")
    bounds = df.groupBy(*by).agg(F.percentile_approx(v, probs, accuracy).alias("_bounds"))
    keyed = (df.join(bounds, by) if by else df.crossJoin(bounds))
    # Bucket 0 holds the largest values: count the bounds at or above v.
    keyed = keyed.withColumn("_b", F.size(F.filter("_bounds", lambda b: b >= v))).drop("_bounds")
    totals = keyed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_r0"),
                            F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s0"))
    inside = Window.partitionBy(*by, "_b").orderBy(F.col(value).desc(), F.col(tiebreak))
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (keyed.join(offsets, [*by, "_b"])
            .withColumn("rank", (F.col("_r0") + F.row_number().over(inside)).cast("int"))
            .withColumn("running", F.col("_s0") + F.sum(value).over(upto))
            .drop("_b", "_r0", "_s0"))
