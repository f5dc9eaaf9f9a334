"""The SQL names over the stored table: same results as the functions, and always the current rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from weatherloom.operators import sql_names
from weatherloom.operators import summaries as S
from weatherloom.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_views_and_function_equal_other_sql(spark, scale):
    path = os.path.join(data_dir(scale), "weather.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW weather AS SELECT * FROM read_parquet('{path}')")
    sql_names.register(spark, sql_names.files(path), chunk_rows=100)
    assert_same(spark.table("weather_daily").toPandas(), con.execute(S.WEATHER_DAILY_SQL).df())
    assert_same(spark.table("weather_hourly").toPandas(), con.execute(S.WEATHER_HOURLY_SQL).df())
    for quantiles in (7, 100):
        assert_same(spark.sql(f"SELECT * FROM weather_quantiles({quantiles})").toPandas(),
                    con.execute(S.WEATHER_QUANTILES_SQL.format(quantiles=quantiles)).df())


def test_time_range_and_odd_arguments(spark, small_dir):
    sql_names.register(spark, sql_names.files(os.path.join(small_dir, "weather.parquet")))
    weather = read_table(spark, small_dir, "weather")
    start, end = "2024-05-01T00:00:00Z", "2025-02-01T12:00:00Z"
    for arguments, bounds in ((f"9, '{start}'", (9, start)), (f"9, end_time => '{end}'", (9, None, end)),
                              (f"1, '{start}', '{end}'", (1, start, end)), (f"100000, '{start}', '{end}'", (100000, start, end))):
        assert_same(spark.sql(f"SELECT * FROM weather_quantiles({arguments})").toPandas(), S.weather_quantiles(weather, *bounds).toPandas())
    assert spark.sql(f"SELECT * FROM weather_quantiles(5, '{end}', '{start}')").count() == 0
    busiest = spark.sql("SELECT max(temp_avg) FROM weather_quantiles(quantiles => 20) WHERE time < '2025-01-01'").first()[0]
    assert busiest is not None  # the function stands wherever a table can


def test_rows_stored_later_appear(spark, small_dir, tmp_path):
    path, weather = str(tmp_path / "weather"), read_table(spark, small_dir, "weather")
    weather.where("created_at < '2025-01-01'").write.parquet(path)
    sql_names.register(spark, sql_names.files(path))
    before = [spark.sql(f"SELECT * FROM {name}").count() for name in ("weather_daily", "weather_hourly")]
    weather.where("created_at >= '2025-01-01'").write.mode("append").parquet(path)
    assert [spark.sql(f"SELECT * FROM {name}").count() for name in ("weather_daily", "weather_hourly")] > before
    assert_same(spark.table("weather_daily").toPandas(), S.weather_daily(weather).toPandas())
    assert_same(spark.sql("SELECT * FROM weather_quantiles(50)").toPandas(), S.weather_quantiles(weather, 50).toPandas())
