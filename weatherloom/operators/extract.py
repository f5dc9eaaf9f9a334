"""Extraction of typed readings from the raw attempt log.

Each extractor keeps one row per matching log row (repeats stay repeated)
and never fails on bad text: an unreadable payload gives ``parsed = false``
and null measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.payloads import (AM2302, AM2302_BETWEEN_PATTERN, BMP180, COLLECTOR_SENSORS, DS1820, MEASURES,
                                            SIGNED_DS1820, Sensor, canonical_sensor)

KEY_COLUMNS = ["run_id", "sensor", "call_seq", "attempt", "read_at"]


def _of_sensor(raw_reads: DataFrame, sensor: Sensor) -> DataFrame:
    """The attempts of one sensor, with what its format reads as struct ``reading``."""
    return raw_reads.withColumn("sensor", canonical_sensor(F.col("sensor"))).where(F.col("sensor") == sensor.name) \
        .withColumn("reading", sensor.payload.read(F.col("payload")))


def extract_ds1820(raw_reads: DataFrame, signed: bool = False) -> DataFrame:
    """DS1820 attempts: CRC ``YES`` then trailing ``t=`` digits divided by 1000."""
    return _of_sensor(raw_reads, SIGNED_DS1820 if signed else DS1820).select(*KEY_COLUMNS, "reading.parsed", "reading.temperature")


def extract_am2302(raw_reads: DataFrame, signed: bool = False) -> DataFrame:
    """AM2302 attempts: humidity then temperature from two ``dd.dd`` groups on one line; below zero only if ``signed``."""
    temperature = F.col("reading.temperature")
    if signed:
        below_zero = F.regexp_extract("payload", AM2302_BETWEEN_PATTERN, 1).rlike(r"[\s=]-\z")
        temperature = F.when(below_zero, -temperature).otherwise(temperature)
    return _of_sensor(raw_reads, AM2302).select(*KEY_COLUMNS, "reading.parsed", "reading.humidity", temperature.alias("temperature"))


#: What a written pressure is divided by to give hPa.
PRESSURE_UNITS = {"hPa": 1, "Pa": 100}


def extract_bmp180(raw_reads: DataFrame, unit: str = "hPa") -> DataFrame:
    """BMP180 attempts: strict JSON; numbers under ``temp`` and ``pressure``, the latter written in ``unit``, given in hPa."""
    return _of_sensor(raw_reads, BMP180).select(
        *KEY_COLUMNS, "reading.parsed", "reading.temperature", (F.col("reading.pressure") / PRESSURE_UNITS[unit]).alias("pressure"))


def with_readings(raw_reads: DataFrame, canonical: str = "_canon", sensors: Sequence[Sensor] = COLLECTOR_SENSORS) -> DataFrame:
    """Add parsed, temperature, humidity and pressure, choosing the format by canonical sensor.

    Expects the canonical sensor name in column ``canonical``.  Each format reads
    only its own sensor's rows, and fields a sensor does not measure are null.
    All four are null for a sensor that ``sensors`` doesn't list.
    """
    chosen = F.lit(None)
    for sensor in sensors:
        chosen = F.when(F.col(canonical) == sensor.name, sensor.payload.read(F.col("payload"))).otherwise(chosen)
    return raw_reads.withColumn("_reading", chosen).withColumns(
        {name: F.col(f"_reading.{name}") for name in ("parsed", *MEASURES)}).drop("_reading")


def normalize_reads(raw_reads: DataFrame) -> DataFrame:
    """One typed reading per attempt of a known sensor, the sensor name made canonical."""
    df = raw_reads.withColumn("sensor", canonical_sensor(F.col("sensor"))).where(
        F.col("sensor").isin(*(s.name for s in COLLECTOR_SENSORS)))
    df = with_readings(df, canonical="sensor")
    return df.select("run_id", "station_id", "sensor", "call_seq", "attempt", "read_at", "received_at",
                     "payload", "parsed", "temperature", "humidity", "pressure")
