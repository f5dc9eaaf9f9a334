"""Options of the sensor readers: signs of the humidity sensor's temperature, and pressure written in Pa."""

import pytest

from weatherloom.operators.extract import extract_am2302, extract_bmp180

COLUMNS = "run_id long, sensor string, call_seq int, attempt int, read_at timestamp, payload string"


def log(spark, sensor, payloads):
    return spark.createDataFrame([(i, sensor, 1, 1, None, p) for i, p in enumerate(payloads)], COLUMNS)


def test_signed_humidity_sensor(spark):
    rows = log(spark, "AM2302", [
        "Humidity = 45.60 % Temperature = -21.30 *C", "Humidity = 45.60 % Temperature = 21.30 *C",
        "45.60-21.30", "Humidity = 45.60 %\tTemperature =-10.00", "Humidity = 45.60 %", "", None])
    plain = [r.temperature for r in extract_am2302(rows).orderBy("run_id").collect()]
    signed = [r.temperature for r in extract_am2302(rows, signed=True).orderBy("run_id").collect()]
    assert plain == [21.3, 21.3, 21.3, 10.0, None, None, None]
    assert signed == [-21.3, 21.3, 21.3, -10.0, None, None, None]


def test_pressure_unit(spark):
    rows = log(spark, "BMP180", ['{"temp": 21.4, "pressure": 101325}', '{"temp": 21.4}', "null", None])
    assert [r.pressure for r in extract_bmp180(rows).orderBy("run_id").collect()] == [101325.0, None, None, None]
    assert [r.pressure for r in extract_bmp180(rows, unit="Pa").orderBy("run_id").collect()] == [1013.25, None, None, None]
    with pytest.raises(KeyError):
        extract_bmp180(rows, unit="bar")
