"""Declared sensors, the settings report and the audit of run logs against plain Python."""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
import pytest

from tests import brute
from tests.compare import assert_same
from tests.conftest import data_dir
from weatherloom import schemas
from weatherloom.functions.payloads import COLLECTOR_SENSORS, JsonFormat, Sensor, TextFormat
from weatherloom.operators.attempts import attempt_table
from weatherloom.operators.declared import declared_sensor_readings
from weatherloom.operators.run_audit import audit_run_logs, collector_settings_report
from weatherloom.sources.tables import read_table

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(spark, request):
    return read_table(spark, data_dir(request.param), "raw_reads").where("run_id % 7 < 3")  # plain Python is slow


def log(spark, rows):
    """Attempts from (run, sensor, call, attempt, payload)."""
    return spark.createDataFrame([(run, 5, sensor, call, attempt, NOON, NOON, payload) for run, sensor, call, attempt, payload in rows],
                                 schemas.RAW_READS)


def test_collector_sensors_read_as_before(raw):
    got = declared_sensor_readings(raw).where("sensor != 'SHT31'").toPandas()
    columns = ["run_id", "station_id", "sensor", "call_seq", "read_at", "temperature", "humidity", "pressure", "resolution"]
    assert_same(got, brute.latest(brute.resolve(raw.toPandas())), columns)
    assert dict(zip(got["sensor"], got["sensor_pos"])) == {"DS1820": 0, "AM2302": 1, "BMP180": 2}


def test_a_declaration_adds_a_sensor(spark):
    # Made-up output of two sensors that the collector doesn't have.
    rows = [(1, " sht31 ", 1, 1, "\n T=-3.5 RH=80.25 \t"), (2, "SHT31", 1, 1, "T=21.5  RH=40.0"), (2, "SHT31", 1, 2, "T=99.0 RH=40.0"),
            (3, "SHT31", 1, 1, "T=1 RH=40.0"), (4, "BME280", 1, 1, '{"t": 4.5, "p": 990}'), (5, "DS1820", 1, 1, None)]
    got = {r.run_id: r for r in declared_sensor_readings(log(spark, rows)).collect()}
    assert set(got) == {1, 2} and (got[1].temperature, got[1].humidity, got[1].pressure, got[1].sensor_pos) == (-3.5, 80.25, None, 3)
    assert (got[2].temperature, got[2].resolution) == (99.0, "fallback")
    own = [Sensor("BME280", JsonFormat({"temperature": "t", "pressure": "p"})), Sensor("SHT31", TextFormat(r"T=(\S+)", {"temperature": 1}))]
    got = {r.run_id: tuple(r)[2:4] + (r.temperature,) for r in declared_sensor_readings(log(spark, rows), own).collect()}
    assert got == {1: ("SHT31", 1, -3.5), 2: ("SHT31", 1, 21.5), 3: ("SHT31", 1, 1.0), 4: ("BME280", 0, 4.5)}


def test_settings_report(raw):
    pdf, expected = raw.toPandas(), []
    for tries in (1, 2, 3):
        part = pdf[pdf["attempt"] <= tries]
        finals = brute.finals(brute.resolve(part))
        for limit in (1, 5, 10):
            far = finals[(finals["temperature"] - finals["median_temp"]).abs() > limit]
            expected.append((tries, limit, len(brute.usable(part)), finals["run_id"].nunique(),
                             finals[finals["resolution"] == "fallback"]["run_id"].nunique(), far["run_id"].nunique()))
    got = collector_settings_report(attempt_table(raw, by_run=True), limits=(1, 5, 10))
    assert [tuple(r) for r in got.collect()] == expected
    assert expected[0][3] > 0 and expected[-3][5] > 0


def test_settings_without_runs(spark):
    got = collector_settings_report(attempt_table(log(spark, []), by_run=True)).collect()
    assert len(got) == 30 and all(tuple(r)[2:] == (0, 0, 0, 0) for r in got)


def problems(pdf):
    """Run, problem and number of calls, call by call."""
    tries, found = brute.attempts(pdf), {}
    aborted = {r.run_id: r.abort_sensor for r in brute.aborted_runs(pdf).itertuples()}
    calls = {key: g for key, g in tries.groupby(["run_id", "sensor", "call_seq"])}
    for (run, sensor, call), g in calls.items():
        numbers, sane = set(g["attempt"]), list(g[g["sane"]]["attempt"])
        signs = {
            "gap": not set(range(1, max(numbers) + 1)) <= numbers or call >= 2 and (run, sensor, call - 1) not in calls,
            "after_sane": bool(sane) and max(numbers) > min(sane), "beyond_tries": max(numbers) > 3,
            "stopped_early": not sane and max(numbers) < 3,
            "after_abort": run in aborted and (call > 1 or brute.SENSORS.index(sensor) > brute.SENSORS.index(aborted[run]))}
        for problem, shown in signs.items():
            found[run, problem] = found.get((run, problem), 0) + shown
    return {key: n for key, n in found.items() if n}


def test_audit_of_run_logs(spark, raw):
    got = {(r.run_id, r.problem): r.calls for r in audit_run_logs(attempt_table(raw, by_run=True)).collect()}
    assert got == problems(raw.toPandas())
    good, bad = "crc=ab YES t=21000", "crc=ab NO t=21000"
    lost = log(spark, [(1, "DS1820", 1, 2, good.replace("=ab", "=ab ")), (1, "DS1820", 3, 1, bad), (1, "DS1820", 3, 4, bad), (2, "ds1820 ", 1, 1, None)])
    got = {(r.run_id, r.problem): r.calls for r in audit_run_logs(attempt_table(lost, by_run=True)).collect()}
    assert got == problems(lost.toPandas()) and (1, "gap") in got and (1, "beyond_tries") in got


def test_collector_sensors_are_the_known_ones():
    assert [s.name for s in COLLECTOR_SENSORS] == schemas.SENSORS and pd.Series(schemas.SENSORS).is_unique
