"""The till stream over part files and over deliveries that correct earlier ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import duck, same_rows
from tests.conftest import data_root
from tillsight.plans import sql
from tillsight.streaming import till_stream


def test_folder_and_file_give_the_same_totals(spark, tmp_path):
    data = f"{data_root()}/sf0.001"
    spark.read.parquet(f"{data}/purchases.parquet").repartition(3).write.parquet(f"{tmp_path}/data/purchases.parquet")
    one = till_stream.stream_period_totals(spark, data, f"{tmp_path}/one").collect()
    parts = till_stream.stream_period_totals(spark, f"{tmp_path}/data", f"{tmp_path}/parts").collect()
    assert one and sorted(map(str, one)) == sorted(map(str, parts))


def test_moved_lines_leave_no_load_time_behind(spark, tmp_path):
    """Deliveries by load time with a restart after each; on these tables some
    corrections move the newest line of a group to another one."""
    lines = spark.read.parquet(f"{data_root()}/odd/purchases.parquet").cache()
    cuts = [None, *lines.selectExpr("percentile_approx(loaded_at, array(0.3, 0.7)) as c").first().c, None]
    job = till_stream.TillStream(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        part = lines if low is None else lines.where(F.col("loaded_at") > F.lit(low))
        part = part if high is None else part.where(F.col("loaded_at") <= F.lit(high))
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        job.run_to_end()
    expected = duck(f"{data_root()}/odd", sql.load("stream_period_totals"))
    assert not same_rows(job.totals(), expected)


def test_batches_run_without_python_workers(spark, tmp_path):
    """A call into Python for each purchase would take longer than all else."""
    lines = spark.read.parquet(f"{data_root()}/sf0.001/purchases.parquet")
    lines.coalesce(1).write.parquet(f"{tmp_path}/in")
    query = till_stream.TillStream(spark, f"{tmp_path}/in", f"{tmp_path}/out").start()
    query.awaitTermination()
    plan = query._jsq.explainInternal(True)
    assert "Scan" in plan and "InPandas" not in plan and "Python" not in plan


def test_flags_equal_those_of_current_lines(spark, tmp_path):
    """Deliveries in falling order of load time, so that older versions come last."""
    lines = spark.read.parquet(f"{data_root()}/odd/purchases.parquet").cache()
    middle = lines.selectExpr("percentile_approx(loaded_at, 0.5) as c").first().c
    job = till_stream.TillStream(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    for part in (lines.where(F.col("loaded_at") > F.lit(middle)), lines.where(F.col("loaded_at") <= F.lit(middle))):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        job.run_to_end()
    assert not same_rows(job.flags(), duck(f"{data_root()}/odd", sql.load("stream_growth_anomalies")))
