"""Monthly sales totals and growth flags kept up to date from a stream of
till lines.

Design:

* The stream reads till lines as files arrive.  Each micro-batch is merged
  into the table of current lines, which keeps the newest version of every
  purchase: a newer version replaces the older one, a copy or an older
  version changes nothing.  Late lines simply count in the month they were
  sold.
* The totals are summed from the current lines, so when a correction moves
  the newest line out of a group, the group's last load time falls back to
  that of its remaining lines.  All tables are written as a new version
  numbered by the batch id.  Re-running a batch after a failure rewrites the
  same version from the same previous one, and the stream's checkpoint holds
  the offsets, so a restart neither loses nor double counts a line.
* Growth flags are recomputed from the totals table after each merge.
  The totals are small (stores x categories x months), so this costs the
  same however many lines have streamed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import sinks
from tillsight.functions import utc_month
from tillsight.operators.cells import growth_rates, monthly_series, period_axis
from tillsight.session import work_dir
from tillsight.sources.purchases import current_lines
from tillsight.sources.tables import SCHEMAS, table_path

LINES_SCHEMA = ("purchase_id bigint, loaded_at timestamp, store_id bigint, category string, "
                "period string, quantity bigint, amount_cents bigint")
TOTALS_SCHEMA = ("store_id bigint, category string, period string, lines bigint, "
                 "quantity bigint, amount_cents bigint, last_loaded_us bigint")


def counted_columns(lines: DataFrame) -> DataFrame:
    """What the totals need of each till line."""
    return lines.select(
        "purchase_id", "loaded_at", "store_id", "category", utc_month("sold_at").alias("period"), "quantity",
        F.round(F.col("total_amount") * 100).cast("long").alias("amount_cents"))


def totals_of_lines(lines: DataFrame) -> DataFrame:
    """Monthly totals per store and category of current lines."""
    return lines.where(F.col("period").isNotNull()).groupBy("store_id", "category", "period").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quantity", "amount_cents")],
        F.unix_micros(F.max("loaded_at")).alias("last_loaded_us"))


def growth_flags(totals: DataFrame, threshold: float = 25.0, high: float = 40.0) -> DataFrame:
    """Growth spikes and drops per store and category from monthly totals."""
    cells = totals.select("store_id", "category", "period",
                          F.col("lines").alias("n_lines"),
                          (F.col("amount_cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)")
                          .alias("amt_sum"),
                          F.lit(0).alias("amt_n"), F.lit(0).alias("amt_sq"),
                          F.lit(0).alias("qty_n"), F.lit(0).alias("qty_sum"),
                          F.lit(0).alias("qty_sq"))
    by = ["store_id"]
    series = monthly_series(cells, by, overall_when_no_category=False, axis=period_axis(cells, by))
    g = growth_rates(series, by).where(F.abs("growth_pct") > threshold)
    return g.select("store_id", "category", "period",
                    F.when(F.col("growth_pct") > 0, "growth_spike").otherwise("growth_drop").alias("type"),
                    F.when(F.abs("growth_pct") > high, "high").otherwise("medium").alias("severity"),
                    "growth_pct")


class TillStream:
    """A restartable streaming job over the till line files in the folder
    ``source`` whose names match ``file_glob``.

    ``base`` holds the stream checkpoint, the table of current ``lines`` and the
    two output tables (``totals`` and ``flags``), each a folder of versions numbered by batch.
    """

    def __init__(self, spark: SparkSession, source: str, base: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None):
        self.spark, self.source, self.base = spark, source, base.rstrip("/")
        self.file_glob = file_glob
        self.max_files = max_files_per_trigger

    @property
    def lines_table(self) -> str:
        return f"{self.base}/lines"

    @property
    def totals_table(self) -> str:
        return f"{self.base}/totals"

    @property
    def flags_table(self) -> str:
        return f"{self.base}/flags"

    def _batch(self, arrived: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        previous = sinks.read_latest(self.spark, self.lines_table, LINES_SCHEMA, below=version)
        known = arrived if previous is None else previous.unionByName(arrived)
        sinks.write_version(current_lines(known), self.lines_table, version)
        lines = self.spark.read.schema(LINES_SCHEMA).parquet(sinks.version_path(self.lines_table, version))
        sinks.write_version(totals_of_lines(lines), self.totals_table, version)
        totals = self.spark.read.schema(TOTALS_SCHEMA).parquet(sinks.version_path(self.totals_table, version))
        sinks.write_version(growth_flags(totals), self.flags_table, version)

    def start(self, available_now: bool = True):
        reader = (self.spark.readStream.schema(SCHEMAS["purchases"])
                  .option("pathGlobFilter", self.file_glob))
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        lines = reader.parquet(self.source)
        writer = (counted_columns(lines).writeStream
                  .option("checkpointLocation", f"{self.base}/checkpoint")
                  .foreachBatch(self._batch))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run_to_end(self) -> None:
        q = self.start(available_now=True)
        q.awaitTermination()

    def totals(self) -> DataFrame:
        t = sinks.read_latest(self.spark, self.totals_table, TOTALS_SCHEMA)
        if t is None:
            t = self.spark.createDataFrame([], TOTALS_SCHEMA)
        return t.select("store_id", "category", "period", "lines", "quantity",
                        (F.col("amount_cents").cast("decimal(20,0)") / 100).cast("double").alias("amount"),
                        F.timestamp_micros("last_loaded_us").alias("last_loaded_at"))

    def flags(self) -> DataFrame:
        f = sinks.read_latest(self.spark, self.flags_table)
        if f is None:
            return self.spark.createDataFrame(
                [], "store_id bigint, category string, period string, type string, "
                    "severity string, growth_pct double")
        return f


def _job(spark: SparkSession, data_dir: str, out_dir: str | None) -> TillStream:
    """The stream over the purchases table of a data folder, which is a file
    or a folder of part files."""
    table, base = table_path(data_dir, "purchases"), out_dir or work_dir(spark, "till_stream")
    if sinks.is_folder(spark, table):
        return TillStream(spark, table, base, file_glob="*.parquet")
    folder, name = table.rsplit("/", 1)
    return TillStream(spark, folder, base, file_glob=name)


def stream_period_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the till stream over the purchases table to its end and return
    the monthly totals per store and category."""
    job = _job(spark, data_dir, out_dir)
    job.run_to_end()
    return job.totals()


def stream_growth_anomalies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the till stream to its end and return the growth flags per store."""
    job = _job(spark, data_dir, out_dir)
    job.run_to_end()
    return job.flags()

