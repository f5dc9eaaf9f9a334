"""The summaries of the stored table under fixed SQL names.

The statements name the table as a relation (a catalog table, or files as
``parquet.`<path>```), which every query over them looks up again.  So rows that
are stored later appear without registering anything anew.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from weatherloom.operators.sequence import CHUNK_ROWS

SIX_STATISTICS = """
  CAST(sum(ds1820_temp) AS DOUBLE) / count(ds1820_temp) AS temp_avg, stddev_pop(CAST(ds1820_temp AS DOUBLE)) AS temp_{dev},
  CAST(sum(am2302_humidity) AS DOUBLE) / count(am2302_humidity) AS humidity_avg,
  stddev_pop(CAST(am2302_humidity AS DOUBLE)) AS humidity_{dev},
  CAST(sum(bmp180_pressure) AS DOUBLE) / count(bmp180_pressure) AS pressure_avg,
  stddev_pop(CAST(bmp180_pressure AS DOUBLE)) AS pressure_{dev}"""

PERIOD_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW {name} AS
SELECT timestamp_seconds(floor(unix_seconds(created_at) / {seconds}) * {seconds}) AS {period},""" + SIX_STATISTICS.format(dev="dev") + """
FROM {relation} GROUP BY 1 ORDER BY 1
"""

#: Rows are numbered within chunks of time that hold about ``chunk_rows`` rows each; one row per chunk says how many
#: rows come before it.  So no task sorts the whole range.
WEATHER_QUANTILES_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION weather_quantiles(
  quantiles BIGINT COMMENT 'number of buckets asked for', start_time TIMESTAMP DEFAULT NULL COMMENT 'excluded; null is open',
  end_time TIMESTAMP DEFAULT NULL COMMENT 'included; null is open')
RETURNS TABLE (time TIMESTAMP, temp_avg DOUBLE, temp_stddev DOUBLE, humidity_avg DOUBLE, humidity_stddev DOUBLE,
               pressure_avg DOUBLE, pressure_stddev DOUBLE)
RETURN
WITH picked AS (
  SELECT id, created_at, ds1820_temp, am2302_humidity, bmp180_pressure FROM {relation}
  WHERE (start_time IS NULL OR created_at > start_time) AND (end_time IS NULL OR created_at <= end_time)),
pace AS (
  SELECT greatest((unix_seconds(max(created_at)) - unix_seconds(min(created_at))) * {chunk_rows} div count(*), 1) AS seconds FROM picked),
chunked AS (SELECT *, unix_seconds(created_at) div (SELECT seconds FROM pace) AS chunk FROM picked),
counts AS (SELECT chunk, count(*) AS held FROM chunked GROUP BY chunk),
places AS (SELECT chunk, sum(held) OVER (ORDER BY chunk) - held AS before, sum(held) OVER () AS total FROM counts),
numbered AS (
  SELECT r.*, total, before + row_number() OVER (PARTITION BY r.chunk ORDER BY created_at, id) AS n,
         greatest(total div greatest(coalesce(quantiles, 2) - 1, 1), 1) AS width
  FROM chunked r JOIN places p ON r.chunk = p.chunk),
placed AS (
  SELECT *, n div width AS bucket, greatest(n div width * width, 1) AS first, least((n div width + 1) * width - 1, total) AS last
  FROM numbered)
SELECT max(CASE WHEN n = first + (last - first) div 2 THEN created_at END) AS time,""" + SIX_STATISTICS.format(dev="stddev") + """
FROM placed GROUP BY bucket ORDER BY time
"""

WEATHER_VIEWS_SQL = """
SELECT 'weather_daily' AS source, day AS time, temp_avg, temp_dev, humidity_avg, humidity_dev, pressure_avg, pressure_dev
FROM weather_daily
UNION ALL SELECT 'weather_hourly', * FROM weather_hourly
UNION ALL SELECT 'weather_quantiles', * FROM weather_quantiles({quantiles})
"""


def files(path: str) -> str:
    """The Parquet files at ``path`` as an SQL relation."""
    return f"parquet.`{path.replace('`', '``')}`"


def register(spark: SparkSession, relation: str, chunk_rows: int = CHUNK_ROWS) -> None:
    """Give the session the views ``weather_daily`` and ``weather_hourly`` and the table function ``weather_quantiles``.

    ``weather_quantiles(quantiles, start_time, end_time)`` downsamples a time range into
    buckets of equal count; both times may be left out.
    """
    for name, period, seconds in (("weather_daily", "day", 86400), ("weather_hourly", "hour", 3600)):
        spark.sql(PERIOD_VIEW_SQL.format(name=name, period=period, seconds=seconds, relation=relation))
    spark.sql(WEATHER_QUANTILES_FUNCTION_SQL.format(relation=relation, chunk_rows=chunk_rows))
