"""Writing jobs: reruns and replays leave the same tables, and streams equal their batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import assert_same
from weatherloom.plans import cleaning as C
from weatherloom.plans import storage as ST
from weatherloom.sources.tables import read_table
from weatherloom.streaming import jobs as J


def test_append_weather_is_idempotent(spark, small_dir, tmp_path):
    raw, weather = read_table(spark, small_dir, "raw_reads"), read_table(spark, small_dir, "weather")
    clean = C.clean_runs(raw)
    target = str(tmp_path / "appended")
    added = ST.append_weather(spark, clean, weather, target).toPandas()
    top = weather.select(F.max("id")).first()[0]
    assert len(added) == clean.count()
    ordered = added.sort_values(["created_at", "run_id"])
    assert list(ordered["id"]) == list(range(top + 1, top + 1 + len(added)))
    again = ST.append_weather(spark, clean, weather, target)
    assert again.count() == 0
    assert spark.read.parquet(target).count() == len(added)


def test_ingest_submissions_rerun(spark, small_dir, tmp_path):
    subs, weather = read_table(spark, small_dir, "submissions"), read_table(spark, small_dir, "weather")
    target, quarantine = str(tmp_path / "w"), str(tmp_path / "q")
    first = ST.ingest_submissions(spark, subs, weather, target, quarantine)
    n1 = first.count()
    second = ST.ingest_submissions(spark, subs, weather, target, quarantine)
    assert second.count() == n1
    ids = second.select("id").toPandas()["id"]
    assert ids.is_unique


def test_stream_restart_equals_batch(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "raw_reads")
    landing = str(tmp_path / "landing")
    parts = raw.repartitionByRange(4, "received_at").withColumn("_p", F.spark_partition_id()).checkpoint()
    for p in range(4):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(landing)
        if p == 1:
            J.stream_clean_runs(spark, landing, str(tmp_path / "root"), files_per_batch=1)
    # a repeated file of rows already streamed must change nothing
    parts.where(F.col("_p") == 3).drop("_p").coalesce(1).write.mode("append").parquet(landing)
    J.stream_clean_runs(spark, landing, str(tmp_path / "root"), files_per_batch=1)
    got = J.read_clean_runs(spark, str(tmp_path / "root")).toPandas()
    assert_same(got, C.clean_runs(raw).toPandas())
    assert os.path.isdir(str(tmp_path / "root" / "_checkpoint"))


def test_stream_counters_on_odd_rows(spark, odd_dir, tmp_path):
    from weatherloom.operators import reports as R
    from weatherloom.operators.attempts import attempt_table

    raw = read_table(spark, odd_dir, "raw_reads")
    landing = str(tmp_path / "landing")
    raw.repartitionByRange(4, "received_at").write.parquet(landing)
    root = str(tmp_path / "counters")
    J.stream_log_counters(spark, landing, root, files_per_batch=1)
    assert_same(J.read_sensor_failures_hourly(spark, root).toPandas(),
                R.sensor_failure_hourly(attempt_table(raw)).toPandas())
    assert_same(J.read_station_last_seen(spark, root).toPandas(), R.station_last_seen(raw).toPandas())
    assert_same(J.read_outlier_share_hourly(spark, root).toPandas(),
                R.outlier_share_hourly(C.clean_runs(raw)).toPandas())


def test_weather_round_trip_is_lossless(spark, odd_dir, tmp_path):
    from weatherloom.sources.tables import scan_weather

    weather = read_table(spark, odd_dir, "weather")
    path = str(tmp_path / "weather")
    C.write_time_partitioned(weather, path)
    back = scan_weather(spark, path)
    assert back.schema == weather.schema
    assert back.exceptAll(weather).count() == 0 and weather.exceptAll(back).count() == 0
