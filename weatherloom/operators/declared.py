"""Final readings of any declared list of sensors, not only the collector's three."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.payloads import COLLECTOR_SENSORS, SHT31, Sensor
from weatherloom.operators.attempts import attempt_table, pick_usable
from weatherloom.operators.resolve import latest_readings, resolve_attempts


def declared_sensor_readings(raw_reads: DataFrame, sensors: Sequence[Sensor] = (*COLLECTOR_SENSORS, SHT31)) -> DataFrame:
    """The final reading of each run and listed sensor that has one, complete run or not.

    A new sensor model takes one ``Sensor`` in ``sensors``: its name and how its
    output is written.  Tries, sanity and the choice of the reading are those of the
    collector.  ``sensor_pos`` is the sensor's place in the list, from 0.  The log is
    shuffled once, by run.
    """
    latest = latest_readings(resolve_attempts(pick_usable(attempt_table(raw_reads, by_run=True, sensors=sensors))))
    place = F.array_position(F.array(*(F.lit(s.name) for s in sensors)), F.col("sensor")) - 1
    return latest.select("run_id", "station_id", "sensor", place.cast("int").alias("sensor_pos"), "call_seq", "read_at",
                         "temperature", "humidity", "pressure", "resolution")
