"""Loading till lines: validation with quarantine, and batch upserts.

Both jobs write their tables under a folder the caller names (by default a
fresh folder under the cluster's checkpoint root) and overwrite whole
outputs, so running them again on the same input gives the same tables.
"""

from __future__ import annotations

import sys

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import sinks
from tillsight.functions import utc_date, utc_month
from tillsight.session import checkpointed, ship_by_value, work_dir
from tillsight.sources.purchases import current_lines
from tillsight.sources.tables import SCHEMAS, Tables

OUTPUT_COLUMNS = ["purchase_id", "status", "store_id", "item_id", "customer_id", "category",
                  "payment_mode", "quantity", "total_amount", "period", "sold_at", "loaded_at"]


def _nfc_values(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(c) -> F.Column:
    """Unicode NFC form of a string column (Arrow-batched pandas UDF)."""
    return F.pandas_udf(_nfc_values, "string")(c)


ship_by_value(sys.modules[__name__])


def strip_space(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalized_categories(lines: DataFrame, col: str = "category") -> DataFrame:
    """Map each distinct raw value to its trimmed NFC form.

    Only the distinct values (a few dozen) go through Python; the fact rows
    pick their clean value up with a join, so they stay in the JVM.
    """
    raw = lines.select(F.col(col).alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
    return raw.select("_raw", nfc(strip_space(F.col("_raw"))).alias("_clean"))


def validate_lines(purchases: DataFrame, stores: DataFrame, items: DataFrame) -> DataFrame:
    """Every current line with its status: 'clean' or the first failed rule."""
    lines = current_lines(purchases)
    store_ids = stores.select("store_id", F.lit(True).alias("_store_ok")).distinct()
    item_ids = items.select("item_id", F.lit(True).alias("_item_ok")).distinct()
    cats = normalized_categories(lines)
    j = (lines.join(store_ids, "store_id", "left").join(item_ids, "item_id", "left")
         .join(cats, F.col("category") == F.col("_raw"), "left"))
    status = (F.when(F.col("sold_at").isNull(), "missing_sold_at")
              .when(F.col("quantity").isNull(), "missing_quantity")
              .when(F.col("total_amount").isNull(), "missing_amount")
              .when(F.col("_store_ok").isNull(), "unknown_store")
              .when(F.col("item_id").isNotNull() & F.col("_item_ok").isNull(), "unknown_item")
              .otherwise("clean"))
    return j.select("purchase_id", status.alias("status"), "store_id", "item_id", "customer_id",
                    F.col("_clean").alias("category"),
                    strip_space(F.col("payment_mode")).alias("payment_mode"), "quantity",
                    "total_amount", utc_month("sold_at").alias("period"), "sold_at", "loaded_at")


def purchases_clean_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean current lines and a quarantine table of failed lines.

    The lines are checked once and stored (``checked_lines``); both tables
    are written from there.  The clean table is partitioned by sale month so
    that later reads of a period prune files; its lines are grouped by month
    first, large months in several parts, so a month has few files.  Returns
    every kept line with its status.
    """
    t = Tables(spark, data_dir)
    base = out_dir or work_dir(spark, "purchases_clean_load")
    checked = sinks.materialize(validate_lines(t.purchases, t.stores, t.stock_items), f"{base}/checked_lines")
    sinks.write_table(checked.where(F.col("status") == "clean").hint("rebalance", "period"),
                      f"{base}/current_lines", partition_by=["period"])
    sinks.write_table(checked.where(F.col("status") != "clean"), f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/current_lines")
    bad = spark.read.parquet(f"{base}/quarantine")
    return clean.select(*OUTPUT_COLUMNS).unionByName(bad.select(*OUTPUT_COLUMNS))


# ------------------------------------------------------------- upserts

TARGET_SCHEMA = SCHEMAS["purchases"] + ", seen_loaded_at array<timestamp>"
PARTITION = "sold_period"
NO_PERIOD = "none"
MONTHS_SCHEMA = "period string, merge int"


def newest_in_batch(batch: DataFrame) -> DataFrame:
    """Per purchase in a batch: its newest row and the set of ``loaded_at``
    values seen.  An aggregate rather than a window, so copies of one
    purchase are combined on the map side before the shuffle."""
    cols = list(batch.columns)
    b = batch.groupBy("purchase_id").agg(
        F.max_by(F.struct(*cols), F.col("loaded_at")).alias("_row"),
        F.collect_set("loaded_at").alias("seen_loaded_at"))
    return b.select(*[F.col("_row")[c].alias(c) for c in cols], "seen_loaded_at")


def merge_prepared(target: DataFrame | None, b: DataFrame) -> DataFrame:
    """Merge a prepared batch (see :func:`newest_in_batch`) into target rows.

    A batch row replaces the target row with the same ``purchase_id`` when
    its ``loaded_at`` is not older, or is inserted; the sets of ``loaded_at``
    values are united, so merging the same batch again changes nothing."""
    cols = [c for c in b.columns if c != "seen_loaded_at"]
    if target is None:
        return b
    t, bb = target.alias("t"), b.alias("b")
    j = t.join(bb, F.col("t.purchase_id") == F.col("b.purchase_id"), "full_outer")
    take_b = F.col("t.purchase_id").isNull() | (
        F.col("b.purchase_id").isNotNull() & (F.col("b.loaded_at") >= F.col("t.loaded_at")))
    picked = [F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    empty = F.array().cast("array<timestamp>")
    merged_seen = F.array_sort(F.array_union(F.coalesce(F.col("t.seen_loaded_at"), empty),
                                             F.coalesce(F.col("b.seen_loaded_at"), empty)))
    return j.select(*picked, merged_seen.alias("seen_loaded_at"))


def merge_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge one raw batch of till lines into target rows."""
    return merge_prepared(target, newest_in_batch(batch))


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.coalesce(utc_month("sold_at"), F.lit(NO_PERIOD)))


def _periods(df: DataFrame) -> set[str]:
    """The distinct sale months of a frame: a calendar-sized list."""
    return {r[0] for r in df.select(PARTITION).distinct().collect()}


def _places(spark: SparkSession, table: str) -> dict[str, int]:
    """Each sale month of the table with the merge that last wrote it."""
    months = sinks.read_latest(spark, f"{table}/months", MONTHS_SCHEMA)
    return {} if months is None else {r.period: r.merge for r in months.collect()}


def _merge_path(table: str, merge: int) -> str:
    return f"{table}/data/merge={merge:08d}"


def read_months(spark: SparkSession, table: str, places: dict[str, int]) -> DataFrame:
    """The rows of some sale months, from where their last merge wrote them."""
    if not places:
        return spark.createDataFrame([], f"{TARGET_SCHEMA}, {PARTITION} string")
    paths = [f"{_merge_path(table, merge)}/{PARTITION}={period}" for period, merge in sorted(places.items())]
    rows = spark.read.schema(f"{TARGET_SCHEMA}, {PARTITION} string").option("basePath", f"{table}/data").parquet(*paths)
    return rows.drop("merge")


def read_target(spark: SparkSession, table: str) -> DataFrame:
    """The current lines as the last finished merge left them."""
    return read_months(spark, table, _places(spark, table)).drop(PARTITION)


def merge_into_table(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge one batch into the current-lines table at ``table``.

    Only the sale months that the batch touches (those of its own lines, and
    those where earlier versions of its purchases sit) are read and written
    anew, under ``data``; the rest of the table is scanned for two columns.
    The list of months under ``months`` then switches to the new rows in one
    step, so readers see the table before or after a merge, also if the job
    dies in between.  Merging a batch twice changes nothing.  Month folders
    that the list no longer names stay for readers that have begun on them.
    """
    b = checkpointed(_with_partition(newest_in_batch(batch)))
    places = _places(spark, table)
    merge = max(sinks.committed_versions(spark, f"{table}/months"), default=0) + 1
    earlier = (read_months(spark, table, places).select("purchase_id", PARTITION)
               .join(b.select("purchase_id"), "purchase_id", "left_semi"))
    touched = _periods(b) | _periods(earlier)
    part = read_months(spark, table, {p: places[p] for p in touched if p in places})
    merged = _with_partition(merge_prepared(part.drop(PARTITION), b.drop(PARTITION)))
    path = sinks.write_table(merged, _merge_path(table, merge), partition_by=[PARTITION])
    written = _periods(spark.read.schema(f"{TARGET_SCHEMA}, {PARTITION} string").parquet(path))
    places = {p: m for p, m in places.items() if p not in touched} | dict.fromkeys(written, merge)
    sinks.write_version(spark.createDataFrame(sorted(places.items()), MONTHS_SCHEMA).coalesce(1), f"{table}/months", merge)


def upsert_batches(spark: SparkSession, purchases: DataFrame, table: str,
                   days_per_commit: int = 183) -> DataFrame:
    """Apply the day batches of ``purchases`` (by UTC day of ``loaded_at``)
    in day order to the current-lines table at ``table``.

    Consecutive day batches are merged and committed together,
    ``days_per_commit`` days at a time; since the merge rule keeps the
    newest version, the result is the same for any grouping.
    """
    keyed = purchases.withColumn("_day", utc_date("loaded_at"))
    # The load days present: a calendar-sized list, so it is read to plan
    # the commits and skip days without lines.
    days = sorted(r[0] for r in keyed.select("_day").distinct().collect())
    while days:
        end = days[0] + dt.timedelta(days=days_per_commit - 1)
        batch = keyed.where((F.col("_day") >= F.lit(days[0])) & (F.col("_day") <= F.lit(end)))
        merge_into_table(spark, table, batch.drop("_day"))
        days = [d for d in days if d > end]
    return read_target(spark, table)


def purchases_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     days_per_commit: int = 183) -> DataFrame:
    """Current-lines table built by merging daily batches; ``versions``
    counts the distinct deliveries seen per purchase."""
    purchases = Tables(spark, data_dir).purchases
    table = out_dir or work_dir(spark, "purchases_upsert")
    target = upsert_batches(spark, purchases, table, days_per_commit)
    return target.withColumn("versions", F.size("seen_loaded_at").cast("bigint")).drop("seen_loaded_at")
