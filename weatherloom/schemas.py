"""Declared schemas of the tables the jobs read and write.

Reading with these schemas (never by inference) keeps types stable across
files and makes a mismatching file fail the job instead of silently changing
column types.
"""

from pyspark.sql import types as T

SENSORS = ["DS1820", "AM2302", "BMP180"]
"""The collector's sensors in its fixed order; the order decides which outlier is reported first."""

RAW_READS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("station_id", T.LongType(), False),
    T.StructField("sensor", T.StringType(), False),
    T.StructField("call_seq", T.IntegerType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("read_at", T.TimestampType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), True),
])

WEATHER = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("station_id", T.LongType(), True),
    T.StructField("ds1820_temp", T.DecimalType(6, 3), True),
    T.StructField("am2302_temp", T.DecimalType(4, 1), True),
    T.StructField("am2302_humidity", T.DecimalType(3, 1), True),
    T.StructField("bmp180_temp", T.DecimalType(4, 1), True),
    T.StructField("bmp180_pressure", T.DecimalType(6, 2), True),
    T.StructField("created_at", T.TimestampType(), False),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("run_id", T.LongType(), False),
    T.StructField("sent_at", T.TimestampType(), False),
    T.StructField("response", T.StringType(), True),
])

SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType(), False),
    T.StructField("station_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType(), False),
    T.StructField("station_code", T.StringType(), False),
    T.StructField("station_name", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
    T.StructField("elevation_m", T.DoubleType(), True),
    T.StructField("time_zone", T.StringType(), True),
    T.StructField("installed_at", T.TimestampType(), False),
    T.StructField("retired_at", T.TimestampType(), True),
])

TABLES = {
    "raw_reads": RAW_READS,
    "weather": WEATHER,
    "deliveries": DELIVERIES,
    "submissions": SUBMISSIONS,
    "stations": STATIONS,
}

MEASURE_TYPES = {
    "ds1820_temp": T.DecimalType(6, 3),
    "am2302_temp": T.DecimalType(4, 1),
    "am2302_humidity": T.DecimalType(3, 1),
    "bmp180_temp": T.DecimalType(4, 1),
    "bmp180_pressure": T.DecimalType(6, 2),
}
"""The five stored measures and their declared precision and scale, in column order."""

MEASURES = list(MEASURE_TYPES)
