"""Literal edge cases for the recognisers, checks, retry and consensus rules, buckets and decoding.

All payloads, responses and form bodies below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from weatherloom import schemas
from weatherloom.operators import deliveries as D
from weatherloom.operators import extract as X
from weatherloom.operators import resolve as V
from weatherloom.operators import submissions as U
from weatherloom.operators import summaries as S
from weatherloom.operators import validate as VA
from weatherloom.plans import cleaning as C

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def raw(spark, rows):
    """rows: (run_id, sensor, call_seq, attempt, payload)."""
    data = [(r, 1, s, c, a, T0 + timedelta(seconds=i), T0 + timedelta(hours=1), p)
            for i, (r, s, c, a, p) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.RAW_READS)


@pytest.mark.parametrize("payload,parsed,temp", [
    ("aa : crc=5c YES\naa t=21437\n", True, 21.437),
    ("aa : crc=5c NO\naa t=21437\n", False, None),
    ("aa : crc=5c YES\naa t=-1250\n", False, None),
    ("aa : crc=5c YES\naa t=85000\n", True, 85.0),
    ("aa : crc=5c YES\naa t=21437\n\n", False, None),
    ("aa : crc=5c YES\naa t=21437", True, 21.437),
    ("aa : crc=5c yes\naa t=21437\n", False, None),
    ("", False, None),
    (None, False, None),
])
def test_ds1820(spark, payload, parsed, temp):
    row = X.extract_ds1820(raw(spark, [(1, " ds1820", 1, 1, payload)])).first()
    assert row.parsed is parsed
    assert row.temperature == (pytest.approx(temp) if temp is not None else None)


def test_ds1820_signed(spark):
    row = X.extract_ds1820(raw(spark, [(1, "DS1820", 1, 1, "aa : crc=5c YES\naa t=-1250\n")]), signed=True).first()
    assert row.parsed and row.temperature == pytest.approx(-1.25)


@pytest.mark.parametrize("payload,parsed,hum,temp", [
    ("H = 45.60 % T = 21.30", True, 45.6, 21.3),
    ("H = 45.60 % T = -12.30", True, 45.6, 12.3),
    ("H = 45.60 % T = 5.30", False, None, None),
    ("H = 100.00 % T = 21.30", True, 0.0, 21.3),
    ("H = 45.60 % T = 21.30 / 70.34", True, 45.6, 70.34),
    ("H = 45.60\nT = 21.30", False, None, None),
    ("Humidity = 45.60 %\tTemperature = 21.30 °C", True, 45.6, 21.3),
])
def test_am2302(spark, payload, parsed, hum, temp):
    row = X.extract_am2302(raw(spark, [(1, "AM2302", 1, 1, payload)])).first()
    assert row.parsed is parsed
    assert row.humidity == (pytest.approx(hum) if hum is not None else None)
    assert row.temperature == (pytest.approx(temp) if temp is not None else None)


@pytest.mark.parametrize("payload,parsed,temp,pres", [
    ('{"temp": 21.4, "pressure": 1013.25}', True, 21.4, 1013.25),
    ("{}", True, None, None),
    (" {} ", True, None, None),
    ("null", False, None, None),
    ("oops", False, None, None),
    ("", False, None, None),
    ('{"temp": NaN, "pressure": 1000}', False, None, None),
    ('{"temp": 21.4} trailing', False, None, None),
    ('{"temp": "21.4", "pressure": true}', True, None, None),
    ("[1, 2]", True, None, None),
    ('{"temp": 21, "pressure": 101325}', True, 21.0, 101325.0),
])
def test_bmp180(spark, payload, parsed, temp, pres):
    row = X.extract_bmp180(raw(spark, [(1, "BMP180", 1, 1, payload)])).first()
    assert row.parsed is parsed
    assert row.temperature == temp
    assert row.pressure == pres


def test_unknown_sensor_dropped(spark):
    assert X.normalize_reads(raw(spark, [(1, "SHT31", 1, 1, "x")])).count() == 0


@pytest.mark.parametrize("temp,pres,sane", [
    (-19.999, None, True), (0.0, None, True), (59.999, None, True), (None, None, True),
    (-20.0, None, False), (60.0, None, False),
    (None, 800.01, True), (None, 1199.99, True), (None, 0.0, True), (None, 800.0, False), (None, 1200.0, False),
])
def test_sanity_bounds(spark, temp, pres, sane):
    df = spark.createDataFrame([(True, temp, 150.0, pres)],
                               "parsed boolean, temperature double, humidity double, pressure double")
    assert VA.flag_sane(df).first().sane is sane


def _ds(t):
    return "aa : crc=5c YES\naa t=%d\n" % round(t * 1000) if t is not None else "garbage"


def _resolved(spark, calls):
    """calls: list of lists of DS1820 temperatures per call (None = failed parse); other sensors sane."""
    rows = []
    for c, temps in enumerate(calls, start=1):
        rows += [(1, "DS1820", c, a, _ds(t)) for a, t in enumerate(temps, start=1)]
    rows += [(1, "AM2302", 1, 1, "H = 45.60 % T = 21.30"), (1, "BMP180", 1, 1, '{"temp": 21.4, "pressure": 1000}')]
    return C.run_stages(raw(spark, rows))


@pytest.mark.parametrize("calls,value,resolution", [
    ([[21, 22]], 21.0, "sane"),
    ([[None, 85, 22]], 22.0, "sane"),
    ([[85, 70, None]], 70.0, "fallback"),
    ([[21], [None, None, None]], 21.0, "sane"),
    ([[21], [85, None, None]], 85.0, "fallback"),
])
def test_attempt_resolution(spark, calls, value, resolution):
    stages = _resolved(spark, calls)
    row = V.latest_readings(stages.resolved).where(F.col("sensor") == "DS1820").first()
    assert row.temperature == value and row.resolution == resolution


def test_failed_first_call_drops_run(spark):
    stages = _resolved(spark, [[None, None, None], [21]])
    assert V.complete_runs(stages.resolved).count() == 0


@pytest.mark.parametrize("temps,median,count,first", [
    ((20, 21, 22), 21, 0, None),
    ((20, 21, 26), 21, 0, None),
    ((20, 21, 26.1), 21, 1, "BMP180"),
    ((30, 20, 10), 20, 2, "DS1820"),
    ((3.3, 3.3, 8.3), 3.3, 1, "BMP180"),
])
def test_consensus(spark, temps, median, count, first):
    rows = [(1, s, "x", 1, T0, float(t), None, None) for s, t in zip(["DS1820", "AM2302", "BMP180"], temps)]
    latest = spark.createDataFrame(rows, "run_id long, sensor string, resolution string, call_seq int, "
                                         "read_at timestamp, temperature double, humidity double, pressure double")
    got = V.run_consensus(V.flag_outliers_of(latest.withColumn("station_id", F.lit(1)))).first()
    assert got.median_temp == pytest.approx(median)
    assert got.outlier_count == count and got.first_outlier == first
    assert got.status == ("agreed" if count == 0 else "outlier_kept")


def _weather(spark, n):
    rows = [(i + 1, 7, 20.0, 20.0, 50.0, 20.0, 1000.0, T0 + timedelta(minutes=10 * i)) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, station_id long, ds1820_temp double, am2302_temp double, "
                                     "am2302_humidity double, bmp180_temp double, bmp180_pressure double, "
                                     "created_at timestamp")
    return df


@pytest.mark.parametrize("n,quantiles,sizes", [
    (10, 4, [2, 3, 3, 2]), (12, 4, [3, 4, 4, 1]), (11, 5, [1, 2, 2, 2, 2, 2]), (19, 11, [1] * 19),
    (10, 1, [9, 1]), (10, 2, [9, 1]), (10, None, [9, 1]), (2, 5, [1, 1]), (0, 3, []),
])
def test_bucket_sizes(spark, n, quantiles, sizes):
    got = S.assign_buckets(_weather(spark, n), quantiles).groupBy("bucket").count().orderBy("bucket")
    assert [r["count"] for r in got.collect()] == sizes


def test_bucket_sizes_large(spark):
    got = S.assign_buckets(_weather(spark, 10000), 24).groupBy("bucket").count().orderBy("bucket").collect()
    sizes = [r["count"] for r in got]
    assert sizes[0] == 433 and sizes[-1] == 19 and set(sizes[1:-1]) == {434} and len(sizes) == 24


def test_time_range_bounds(spark):
    w = _weather(spark, 5)
    got = S.time_range(w, T0, T0 + timedelta(minutes=20)).orderBy("id").collect()
    assert [r.id for r in got] == [2, 3]


def test_stored_precision(spark):
    df = spark.createDataFrame([(1, 1, None, 21.25, 99.94, -21.25, None, T0, None, 0, None, "agreed"),
                                (2, 1, None, None, 99.95, None, None, T0, None, 0, None, "agreed")],
                               "run_id long, station_id long, ds1820_temp double, am2302_temp double, "
                               "am2302_humidity double, bmp180_temp double, bmp180_pressure double, "
                               "created_at timestamp, median_temp double, outlier_count int, "
                               "first_outlier string, status string")
    accepted, rejected = C.split_clean(df)
    row = accepted.first()
    assert float(row.am2302_temp) == 21.3 and float(row.bmp180_temp) == -21.3
    assert float(row.am2302_humidity) == 99.9
    assert [r.run_id for r in rejected.collect()] == [2]


@pytest.mark.parametrize("response,outcome", [
    (None, "transport_failed"), ("", "undecodable"), ("oops", "undecodable"), ("null", "undecodable"),
    ("﻿{\"error\": null}", "undecodable"), ("<html><body>502</body></html>", "undecodable"),
    ('{"error": "denied"}', "api_error"), ('{"error": false}', "api_error"), ('{"error": {"code": 1}}', "api_error"),
    ('{"error": null}', "ok"), ("{}", "ok"), ('{"error": null}\n', "ok"), ("[1]", "ok"),
])
def test_delivery_outcomes(spark, response, outcome):
    df = spark.createDataFrame([(1, 1, T0, response)], schemas.DELIVERIES)
    assert D.delivery_outcomes(df).first().outcome == outcome


@pytest.mark.parametrize("body,temp,hum,bad", [
    ("secret=&ds1820_temp=21.437&am2302_humidity=45.6", 21.437, 45.6, False),
    ("ds1820_temp=1&ds1820_temp=2", 2.0, None, False),
    ("ds1820_temp=%2021.5&am2302_humidity=1.2E%2B1", 21.5, 12.0, False),
    ("ds1820_temp=21,437", None, None, True),
    ("ds1820_temp=NAN", None, None, True),
    ("ds1820_temp=", None, None, True),
    ("ds1820_temp", None, None, True),
    ("DS1820_TEMP=5&fw=1.0&debug=x%zz", None, None, False),
    ("secret=", None, None, False),
    ("ds1820_temp=+4&am2302_humidity=-4", 4.0, -4.0, False),
])
def test_form_decoding(spark, body, temp, hum, bad):
    df = spark.createDataFrame([(1, 1, T0, body)], schemas.SUBMISSIONS)
    row = U.parse_submissions(df).first()
    assert row.ds1820_temp == temp and row.am2302_humidity == hum and row.bad_value is bad


def test_enforce_schema_reasons(spark):
    rows = [(1, None, T0, "ds1820_temp=1"), (2, 1, T0, "ds1820_temp=x&am2302_humidity=99.95"),
            (3, 1, T0, "am2302_humidity=99.95"), (4, 1, T0, "ds1820_temp=85&bmp180_pressure=0")]
    got = {r.submission_id: r for r in U.enforce_schema(U.parse_submissions(
        spark.createDataFrame(rows, schemas.SUBMISSIONS))).collect()}
    assert got[1].reject_reason == "unknown_station"
    assert got[2].reject_reason == "bad_value"
    assert got[3].reject_reason == "overflow" and got[3].am2302_humidity is None
    assert got[4].reject_reason is None and float(got[4].ds1820_temp) == 85.0


def test_enforce_stored_types_rejects_null_time_and_overflow(spark):
    df = spark.createDataFrame([(1, 1, 21.0, None, 99.95, None, None, T0), (2, 1, 21.0, None, 50.0, None, None, None),
                                (3, 1, 21.0, None, 50.0, None, None, T0)],
                               "id long, station_id long, ds1820_temp double, am2302_temp double, "
                               "am2302_humidity double, bmp180_temp double, bmp180_pressure double, "
                               "created_at timestamp")
    got = {r.id: r.rejected for r in C.enforce_stored_types(df).collect()}
    assert got == {1: True, 2: True, 3: False}


def test_assign_defaults_fills_missing_time(spark):
    later = T0 + timedelta(days=1)
    rows = [(5, 1, None, "ds1820_temp=1"), (6, 1, T0, "ds1820_temp=2")]
    enforced = U.enforce_schema(U.parse_submissions(spark.createDataFrame(
        rows, "submission_id long, station_id long, received_at timestamp, body string")))
    got = {r.submission_id: r for r in U.assign_defaults(enforced, 100, now=later).collect()}
    assert got[5].created_at.replace(tzinfo=timezone.utc) == later
    assert sorted(r.id for r in got.values()) == [101, 102]
