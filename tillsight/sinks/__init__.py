"""Writers for result tables and documents.

Outputs go to folders under the cluster's shared checkpoint root (or a
path the caller names).  Each write replaces its target folder as a whole,
so re-running a job gives the same files rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    """Rows as JSON lines, nulls written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def write_documents(docs: DataFrame, path: str) -> str:
    """The document store: one row per file name with its HTML body."""
    return write_table(docs, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result that several outputs reuse and read it
    back: each output then starts from the stored rows instead of
    recomputing the lineage, and a lost executor does not send the job back
    to the fact table."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------- versioned tables
#
# A table "updated in place" is a folder of numbered versions
# (``<table>/v=<n>``).  A version is committed once its ``_SUCCESS`` marker
# exists; readers take the highest committed version.  Writing version n
# again overwrites it, so a retried step gives the same table.

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version:08d}"


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    vs = [v for v in committed_versions(spark, table) if below is None or v < below]
    return vs[-1] if vs else None


def read_latest(spark: SparkSession, table: str, schema: str | None = None,
                below: int | None = None) -> DataFrame | None:
    v = latest_version(spark, table, below)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(table, v))


def write_version(df: DataFrame, table: str, version: int,
                  partition_by: list[str] | None = None) -> str:
    return write_table(df, version_path(table, version), partition_by)


def drop_version(spark: SparkSession, table: str, version: int) -> None:
    """Remove one version; callers pass only versions they wrote themselves
    in the same run, once a newer one is committed."""
    fs, p = _fs(spark, version_path(table, version))
    fs.delete(p, True)
