"""Streams stopped and started again, with repeated files, give what one batch job gives."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from weatherloom import schemas
from weatherloom.operators import reports as R
from weatherloom.operators import summaries as S
from weatherloom.operators.attempts import attempt_table
from weatherloom.operators.deliveries import delivery_outcomes
from weatherloom.operators.submissions import enforce_schema, parse_submissions
from weatherloom.plans.cleaning import clean_runs
from weatherloom.sources.tables import read_table
from weatherloom.streaming import jobs as J
from weatherloom.streaming.store import ArrivalStore, BatchStore


def drained_in_two(table, order, landing, drain, repeat=True):
    """Let ``drain`` run over the first half of ``table``, then over the rest; with ``repeat``, the first half lands twice."""
    halves = table.repartitionByRange(2, order).withColumn("_half", F.spark_partition_id()).checkpoint()
    for half in (0, 1, 0) if repeat else (0, 1):
        halves.where(F.col("_half") == half).drop("_half").coalesce(1).write.mode("append").parquet(landing)
        drain()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_weather_rollups(spark, request, tmp_path, folder):
    folder, landing, root = request.getfixturevalue(folder), str(tmp_path / "landing"), str(tmp_path / "root")
    raw, weather = read_table(spark, folder, "raw_reads"), read_table(spark, folder, "weather")
    drained_in_two(raw, "received_at", landing, lambda: J.stream_weather_rollups(spark, landing, weather, root))
    grown = weather.unionByName(clean_runs(raw).withColumn("id", F.lit(0).cast("long")).select(*weather.columns))
    assert_same(J.read_weather_hourly(spark, root).toPandas(), S.weather_hourly(grown).toPandas())
    assert_same(J.read_weather_daily(spark, root).toPandas(), S.weather_daily_by_station(grown).toPandas())
    ids = J.StreamPaths(root).arrivals("appended").read(spark).toPandas()["id"]
    assert ids.is_unique and ids.min() > weather.agg(F.max("id")).first()[0]


def test_submissions(spark, small_dir, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    sent, weather = read_table(spark, small_dir, "submissions"), read_table(spark, small_dir, "weather")
    drained_in_two(sent, "received_at", landing, lambda: J.stream_ingest_submissions(spark, landing, weather, root))
    got = J.read_ingested(spark, root).toPandas()
    assert got["id"].is_unique and got["id"].min() > weather.agg(F.max("id")).first()[0]
    expected = enforce_schema(parse_submissions(sent)).where("reject_reason is null").select(
        "submission_id", "station_id", *schemas.MEASURES, F.col("received_at").alias("created_at"))
    assert_same(got.drop(columns="id"), expected.toPandas())


def test_counters(spark, small_dir, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    raw = read_table(spark, small_dir, "raw_reads")
    drained_in_two(raw, "received_at", landing, lambda: J.stream_log_counters(spark, landing, root))
    assert_same(J.read_sensor_failures_hourly(spark, root).toPandas(), R.sensor_failure_hourly(attempt_table(raw)).toPandas())
    assert_same(J.read_station_last_seen(spark, root).toPandas(), R.station_last_seen(raw).toPandas())
    assert_same(J.read_outlier_share_hourly(spark, root).toPandas(), R.outlier_share_hourly(clean_runs(raw)).toPandas())


def test_delivery_alerts(spark, small_dir, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    posts = read_table(spark, small_dir, "deliveries")
    drained_in_two(posts, "sent_at", landing, lambda: J.stream_delivery_alerts(spark, landing, root), repeat=False)
    got = J.read_delivery_alerts(spark, root, threshold=0.05).toPandas().set_index("hour").sort_index()
    rows = delivery_outcomes(posts).select(F.date_trunc("hour", "sent_at").alias("hour"), (F.col("outcome") != "ok").alias("failed")).toPandas()
    expected = rows.groupby("hour")["failed"].agg(["size", "sum"])
    assert got["total"].tolist() == expected["size"].tolist() and got["failed"].tolist() == expected["sum"].tolist()
    assert (got["alert"] == (got["failed"] / got["total"] > 0.05)).all()


def attempts_at(spark, *times):
    """One made-up attempt per time of arrival, in a run of its own."""
    return spark.createDataFrame([(n, "t=21437", t) for n, t in enumerate(times)], "run_id long, payload string, received_at timestamp")


def test_a_batch_reads_only_its_own_hour(spark, tmp_path):
    store, start = ArrivalStore(str(tmp_path / "attempts")), datetime(2024, 5, 1)
    for hour in range(6):
        store.write(attempts_at(spark, start + timedelta(hours=hour)), hour)
    new = attempts_at(spark, start + timedelta(hours=2))
    assert len(store.beside(new).inputFiles()) == 1
    store.write(new, 6)
    assert {r.batch for r in store.beside(new).collect()} == {2, 6}
    assert store.beside(new.where("false")) is None
    # Another week shares the folder, but not the rows.
    assert store.beside(attempts_at(spark, start + timedelta(days=7, hours=2))).count() == 0


def test_rows_without_a_time_of_arrival(spark, tmp_path):
    store = ArrivalStore(str(tmp_path / "attempts"))
    rows = attempts_at(spark, None, datetime(2024, 5, 1))
    assert store.beside(rows) is None
    store.write(rows, 0)
    store.write(rows, 0)  # a replay
    assert store.beside(rows.where("received_at is null")).count() == 1
    assert store.beside(rows).count() == store.read(spark).count() == 2


def files_in(folder):
    return len(list(folder.rglob("*.parquet")))


def test_files_follow_hours_and_dates_not_tasks(spark, tmp_path):
    start = datetime(2024, 5, 1)
    rows = attempts_at(spark, *[start + timedelta(hours=n % 3, seconds=n) for n in range(300)]).repartition(8)
    store = ArrivalStore(str(tmp_path / "attempts"))
    store.write(rows, 0)
    assert files_in(tmp_path / "attempts") == 3 and store.read(spark).count() == 300
    dated = rows.withColumn("created_date", F.expr("date_add(date'2024-05-01', cast(run_id % 4 as int))"))
    BatchStore(str(tmp_path / "clean")).write(dated, 0, partition_by="created_date")
    assert files_in(tmp_path / "clean") == 4


def test_history_names_the_batch_that_brought_a_row(spark, tmp_path):
    """Made-up attempts: run 1 gets a repeated row and a late one; run 2 isn't in the second batch."""
    at = datetime(2024, 5, 1)

    def log(*attempts):
        return spark.createDataFrame([(run, 7, sensor, 1, attempt, at, at, "crc=1f YES t=21437") for run, sensor, attempt in attempts],
                                     schemas.RAW_READS)
    store = ArrivalStore(str(tmp_path / "attempts"))
    J.register_attempts(log((1, "DS1820", 1), (1, "DS1820", 1), (2, "DS1820", 1)), 0, store)
    for _ in range(2):  # the second time is a replay
        history = J.register_attempts(log((1, "DS1820", 1), (1, "DS1820", 2), (1, "other", 1)), 1, store)
        assert {(r.run_id, r.sensor, r.attempt, r.first_batch, r.temperature) for r in history.collect()} == {
            (1, "DS1820", 1, 0, 21.437), (1, "DS1820", 2, 1, 21.437), (1, "other", 1, 1, None)}
        assert history.count() == 3
