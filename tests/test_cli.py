from lodgemart.__main__ import jobs, main
from tests.conftest import data_dir


def test_every_job_is_listed():
    names = set(jobs())
    assert {"booking_report", "stock_on_hand", "stream_stock", "ingest_order_feed"} <= names


def test_run_writes_the_result(spark, scratch_dir):
    out = f"{scratch_dir}/report"
    assert main(["run", "customer_age", "--base", data_dir("sf0.001"), "--out", out,
                 "--param", "as_of=2024-01-01 00:00:00"], spark=spark) == 0
    rows = spark.read.parquet(out)
    assert rows.count() == spark.read.parquet(f"{data_dir('sf0.001')}/customers.parquet").count()


def test_existing_output_is_refused_unless_asked(spark, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException

    from lodgemart.sources.sinks import write_snapshot

    out = f"{scratch_dir}/once"
    write_snapshot(spark.range(3), out)
    with pytest.raises(AnalysisException):
        write_snapshot(spark.range(5), out)
    assert spark.read.parquet(out).count() == 3
    args = ["run", "room_day_price", "--base", data_dir("sf0.001"), "--out", out]
    with pytest.raises(AnalysisException):
        main(args, spark=spark)
    assert main(args + ["--overwrite"], spark=spark) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir('sf0.001')}/rooms.parquet").count()
