"""Queries with an exact SQL statement, compared with DuckDB over the same Parquet files."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import assert_same
from weatherloom import queries as q
from weatherloom.operators import quality as Q
from weatherloom.operators import reports as R
from weatherloom.operators import summaries as S

TABLES = ["weather", "stations", "raw_reads", "deliveries", "submissions"]

CASES = {
    "weather_daily": (q.weather_daily, S.WEATHER_DAILY_SQL),
    "weather_hourly": (q.weather_hourly, S.WEATHER_HOURLY_SQL),
    "weather_daily_by_station": (q.weather_daily_by_station, S.WEATHER_DAILY_BY_STATION_SQL),
    "weather_hourly_by_station": (q.weather_hourly_by_station, S.WEATHER_HOURLY_BY_STATION_SQL),
    "weather_daily_local": (q.weather_daily_local, S.WEATHER_DAILY_LOCAL_SQL),
    "time_range": (q.time_range, S.TIME_RANGE_SQL),
    "assign_buckets": (q.assign_buckets, S.ASSIGN_BUCKETS_SQL.format(quantiles=q.DEFAULT_QUANTILES)),
    "weather_quantiles": (q.weather_quantiles, S.WEATHER_QUANTILES_SQL.format(quantiles=q.DEFAULT_QUANTILES)),
    "weather_quantiles_by_station": (q.weather_quantiles_by_station,
                                     S.WEATHER_QUANTILES_BY_STATION_SQL.format(quantiles=q.DEFAULT_QUANTILES)),
    "monthly_station_summary": (q.monthly_station_summary, S.MONTHLY_STATION_SUMMARY_SQL),
    "daily_extremes": (q.daily_extremes, S.DAILY_EXTREMES_SQL),
    "station_completeness_daily": (q.station_completeness_daily, Q.STATION_COMPLETENESS_DAILY_SQL),
    "reset_value_report": (q.reset_value_report, Q.RESET_VALUE_REPORT_SQL),
    "sensor_drift_daily": (q.sensor_drift_daily, Q.SENSOR_DRIFT_DAILY_SQL),
    "silent_stations": (q.silent_stations, Q.SILENT_STATIONS_SQL),
    "gap_report": (q.gap_report, Q.GAP_REPORT_SQL),
    "stuck_values": (q.stuck_values, Q.STUCK_VALUES_SQL),
    "dedupe_weather": (q.dedupe_weather, Q.DEDUPE_WEATHER_SQL),
    "rolling_24h_stats": (q.rolling_24h_stats, Q.ROLLING_24H_STATS_SQL),
    "late_runs": (q.late_runs, R.LATE_RUNS_SQL),
    "clock_fault_runs": (q.clock_fault_runs, R.CLOCK_FAULT_RUNS_SQL),
    "top_stations_by_attempts": (q.top_stations_by_attempts, R.TOP_STATIONS_BY_ATTEMPTS_SQL),
}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, folder, name):
    run, sql = CASES[name]
    got = run(spark, folder).toPandas()
    expected = _duck(folder).execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    assert_same(got, expected)
