"""Single odd inputs must not stop a job or make results vanish."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from weatherloom import schemas
from weatherloom.functions.forms import strict_number
from weatherloom.functions.payloads import BMP180
from weatherloom.operators.approx import approx_weather_quantiles
from weatherloom.plans.storage import append_weather
from weatherloom.sources.tables import check_schema

NOON = datetime.datetime(2025, 3, 1, 12)


def weather(spark, rows):
    """Stored rows from (id, station, ds1820, humidity, created_at)."""
    return spark.createDataFrame([(i, s, None if t is None else Decimal(t), None, None if h is None else Decimal(h), None, None, at)
                                  for i, s, t, h, at in rows], schemas.WEATHER)


def test_number_before_a_unicode_line_end_is_no_number(spark):
    ok, value = strict_number(F.col("v"))
    rows = spark.createDataFrame([("21\u0085",), ("21.5",), ("21 x",)], "v string").select(ok, value).collect()
    assert [tuple(r) for r in rows] == [(False, None), (True, 21.5), (False, None)]


def test_huge_and_deep_json_payloads(spark):
    payloads = ['{"temp": ' + "9" * 400 + ', "pressure": 1000}', "[" * 100_000, '{"temp": 21}']
    rows = spark.createDataFrame([(p,) for p in payloads], "p string").coalesce(1).select(BMP180.payload.read(F.col("p")).alias("v")).select("v.*").collect()
    assert [r.parsed for r in rows] == [True, False, True]
    assert rows[0].temperature == float("inf") and rows[2].temperature == 21.0


def test_empty_range_keeps_its_columns(spark):
    assert len(approx_weather_quantiles(weather(spark, []), 10).columns) == 9


def test_first_append_without_rows(spark, tmp_path):
    clean = weather(spark, []).drop("id").withColumn("run_id", F.lit(1).cast("long"))
    assert append_weather(spark, clean, weather(spark, []), str(tmp_path / "t")).count() == 0


def test_every_file_is_checked(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.createDataFrame([], schemas.RAW_READS).write.parquet(path)
    check_schema(spark, path, schemas.RAW_READS)
    spark.createDataFrame([], schemas.RAW_READS).drop("received_at").write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="received_at"):
        check_schema(spark, path, schemas.RAW_READS)
