"""Declared schemas and readers for the tables under a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  The
readers pass the declared schema, so no file footers are sampled to infer
types, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "purchases": (
        "purchase_id bigint, customer_id string, store_id bigint, item_id bigint, "
        "category string, payment_mode string, quantity bigint, total_amount double, "
        "month string, sold_at timestamp, loaded_at timestamp, note string"
    ),
    "stores": (
        "store_id bigint, store_code string, store_name string, region string, "
        "city string, opened_on date, closed_on date, manager_email string"
    ),
    "reporting_plans": "store_id bigint, frequency string",
    "stock_items": (
        "item_id bigint, sku string, item_name string, category string, unit_cost double, "
        "price double, buy_price double, order_cost double, holding_cost double, "
        "lead_days double, service_pct double, fixed_cost double, volume double, "
        "annual_demand double, updated_at timestamp"
    ),
    "analysis_runs": (
        "run_id bigint, store_id bigint, requested_at timestamp, as_of date, "
        "scenario string, recipient string"
    ),
    "news_feeds": (
        "feed_id bigint, run_id bigint, term string, position int, fetched_at timestamp, "
        "http_status int, xml string"
    ),
    "model_replies": (
        "reply_id bigint, run_id bigint, kind string, reply string, error string, "
        "received_at timestamp"
    ),
    "report_docs": (
        "doc_id bigint, run_id bigint, subject string, body string, seq bigint, "
        "written_at timestamp"
    ),
    "csv_uploads": (
        "upload_id bigint, file_name string, uploaded_at timestamp, content string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Readers bound to one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
