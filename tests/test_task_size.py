"""A longer attempt log is shared by more tasks, whatever the session's number of shuffle partitions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from weatherloom import schemas
from weatherloom.operators import attempts as A
from weatherloom.plans import attempt_store
from weatherloom.streaming import jobs as J
from weatherloom.streaming.jobs import register_attempts
from weatherloom.streaming.store import ArrivalStore

RUNS, MOST = 400, 40


@pytest.fixture
def log(spark, monkeypatch):
    """Runs of one made-up reading, each logged twice, with room for few rows in a task."""
    monkeypatch.setattr(A, "ROWS_PER_TASK", MOST)
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [(n, 1, "AM2302", 1, 1, start + timedelta(seconds=n), start + timedelta(seconds=n + 9), "Humidity = 52.10 % Temperature = 18.30 *C")
            for n in range(RUNS)]
    return spark.createDataFrame(rows * 2, schemas.RAW_READS)


def rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("table", [A.attempt_table, lambda log: A.attempt_table(log, by_run=True), A.dedupe_raw_reads])
def test_copies_are_removed_by_many_small_tasks(log, table):
    sizes = rows_by_task(table(log))
    assert sum(sizes) == RUNS and len(sizes) > 2 * RUNS / MOST * 0.8 and max(sizes) < MOST


def test_a_stream_batch_is_shared_by_many_small_tasks(log, tmp_path):
    sizes = rows_by_task(register_attempts(log, 0, ArrivalStore(str(tmp_path / "attempts"))))
    assert sum(sizes) == RUNS and len(sizes) > 2 * RUNS / MOST * 0.8 and max(sizes) < MOST


def test_new_runs_are_found_and_numbered_by_many_small_tasks(spark, log, tmp_path, monkeypatch):
    for sensor, payload in (("DS1820", "aa : crc=5c YES\naa t=18250\n"), ("BMP180", '{"temp": 18.4, "pressure": 1000}')):  # made up
        log = log.unionByName(log.where("sensor = 'AM2302'").withColumns({"sensor": F.lit(sensor), "payload": F.lit(payload)}))
    log.write.parquet(str(tmp_path / "log"))
    kept, keep = [], J.cut_lineage
    monkeypatch.setattr(J, "cut_lineage", lambda df: kept.append(keep(df)) or kept[-1])
    J.stream_weather_rollups(spark, str(tmp_path / "log"), spark.createDataFrame([], schemas.WEATHER), str(tmp_path / "root"))
    of_runs = [rows_by_task(df) for df in kept if "created_at" in df.columns]
    assert len(of_runs) == 2 and all(sum(sizes) == RUNS and max(sizes) < MOST for sizes in of_runs)


def test_a_load_is_sorted_by_many_small_tasks(spark, log, tmp_path):
    log.write.parquet(str(tmp_path / "log"))
    loaded = attempt_store.ingest_raw_reads(spark, str(tmp_path / "log"), str(tmp_path / "store"))
    assert len(loaded.inputFiles()) > 2 * RUNS / MOST * 0.8
    assert_same(loaded.drop("read_date").toPandas(), A.attempt_table(log).toPandas())
