"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC calendar arithmetic; adaptive
# execution (broadcast decisions from measured sizes, skewed partitions
# split, small shuffle partitions coalesced to about 128 MB); scan splits of
# 256 MB so a task reads a bounded slice of the fact table; Arrow for the
# few pandas steps.  On a large cluster raise spark.sql.shuffle.partitions
# so that the dedupe shuffle of the facts lands near the advisory size.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillsight",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate and output tables under it so that any executor
    can read them after a restart.  Raises when the session of a cluster names
    none; a session on one machine then gets a scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # pragma: no cover - older py4j bridges
            root = None
    if not root and spark.sparkContext.master.startswith("local["):
        root = tempfile.mkdtemp(prefix="tillsight-")    # one machine shares its own disk
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tillsight/{job}/{uuid.uuid4().hex}"


def ship_by_value(module) -> None:
    """Pickle the Python functions of ``module`` by value, so executors run
    them without needing this package installed on their Python path."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)


def checkpointed(df):
    """``df.checkpoint()`` into the shared checkpoint folder (set on the
    context from ``spark.checkpoint.dir`` first if needed): the rows are
    saved reliably and the lineage is cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
