"""Physical plans: filters reach the scan, ordered work is not funnelled into one task, no Python in summaries."""

from __future__ import annotations

import re

import pytest

from weatherloom import queries
from weatherloom.operators import summaries as S
from weatherloom.operators.submissions import enforce_schema, parse_submissions
from weatherloom.plans import cleaning as C
from weatherloom.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_prunes_date_folders(spark, small_dir, tmp_path):
    weather = read_table(spark, small_dir, "weather")
    path = str(tmp_path / "w")
    C.write_time_partitioned(weather, path)
    stored = spark.read.parquet(path)
    plan = _plan(S.time_range(stored, "2024-06-01T00:00:00Z", "2024-06-03T00:00:00Z"))
    assert re.search(r"PartitionFilters: \[[^\]]*created_date", plan)
    assert "PushedFilters: [" in plan and "created_at" in plan


def test_summaries_stay_on_the_jvm(spark, small_dir):
    weather = read_table(spark, small_dir, "weather")
    for df in (S.weather_daily(weather), S.weather_hourly(weather), S.weather_quantiles(weather, 24)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_bucket_numbering_is_chunked(spark, small_dir):
    weather = read_table(spark, small_dir, "weather")
    plan = S.assign_buckets(weather, 24)._jdf.queryExecution().sparkPlan().toString()
    row_windows = [line for line in plan.splitlines() if "Window [" in line and "created_at" in line]
    assert row_windows and all(re.search(r"\], \[_chunk#\d+L\], \[created_at", line) for line in row_windows)


def test_cleaning_shuffles_once_on_run_id(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_reads")
    plan = _plan(C.run_stages(raw).wide)
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "run_id" in exchanges[0]


def test_views_answer_sql(spark, small_dir):
    weather = read_table(spark, small_dir, "weather")
    S.register_views(weather, prefix="t_")
    got = spark.sql("SELECT count(*) AS n FROM t_weather_daily").first().n
    assert got == S.weather_daily(weather).count()


def test_daily_summary_reads_only_its_columns(spark, small_dir):
    plan = _plan(S.weather_daily(read_table(spark, small_dir, "weather")))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    names = {column.split("#")[0] for column in columns.split(",")}
    assert names == {"ds1820_temp", "am2302_humidity", "bmp180_pressure", "created_at"}


@pytest.mark.parametrize("name", ["extract_bmp180", "normalize_reads", "quarantine_raw_reads", "run_consensus", "failure_report",
                                  "aborted_runs", "delivery_outcomes", "declared_sensor_readings", "audit_run_logs"])
def test_collector_plans_start_no_python(spark, small_dir, name):
    plan = getattr(queries, name)(spark, small_dir)._jdf.queryExecution().toString()
    assert "FileScan" in plan and not any(node in plan for node in ("Python", "Arrow", "Pandas"))


def test_a_filter_does_not_decode_bodies_again(spark, small_dir):
    accepted = enforce_schema(parse_submissions(read_table(spark, small_dir, "submissions"))).where("reject_reason is null")
    assert _plan(accepted).count("split(body") == 1
