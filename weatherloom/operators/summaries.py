"""Time-series summaries of the stored weather table.

The daily and hourly views, their per-station and local-time variants, and
equal-count downsampling of a time range.  Each query is a pruned scan, a
partial aggregate, one shuffle on the group key and a final aggregate; the
bucket queries add the chunked numbering of ``operators.sequence`` instead of
one global window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.stats import SUMMARY_MEASURES, six_stats
from weatherloom.functions.timecols import local_date, utc_date, utc_day_start, utc_hour
from weatherloom.operators.sequence import even_chunk_seconds, running_count

WEATHER_DAILY_SQL = """
SELECT date_trunc('day', created_at AT TIME ZONE 'UTC') AS day,
       avg(ds1820_temp) AS temp_avg, stddev_pop(ds1820_temp) AS temp_dev,
       avg(am2302_humidity) AS humidity_avg, stddev_pop(am2302_humidity) AS humidity_dev,
       avg(bmp180_pressure) AS pressure_avg, stddev_pop(bmp180_pressure) AS pressure_dev
FROM weather GROUP BY 1 ORDER BY 1
"""

WEATHER_HOURLY_SQL = WEATHER_DAILY_SQL.replace("'day'", "'hour'").replace("AS day", "AS hour")

WEATHER_DAILY_BY_STATION_SQL = """
SELECT station_id, date_trunc('day', created_at AT TIME ZONE 'UTC') AS day,
       avg(ds1820_temp) AS temp_avg, stddev_pop(ds1820_temp) AS temp_dev,
       avg(am2302_humidity) AS humidity_avg, stddev_pop(am2302_humidity) AS humidity_dev,
       avg(bmp180_pressure) AS pressure_avg, stddev_pop(bmp180_pressure) AS pressure_dev
FROM weather GROUP BY 1, 2 ORDER BY 1, 2
"""

WEATHER_HOURLY_BY_STATION_SQL = WEATHER_DAILY_BY_STATION_SQL.replace("'day'", "'hour'").replace("AS day", "AS hour")

WEATHER_DAILY_LOCAL_SQL = """
SELECT w.station_id,
       CAST(timezone(coalesce(s.time_zone, 'UTC'), w.created_at) AS DATE) AS local_day,
       avg(ds1820_temp) AS temp_avg, stddev_pop(ds1820_temp) AS temp_dev,
       avg(am2302_humidity) AS humidity_avg, stddev_pop(am2302_humidity) AS humidity_dev,
       avg(bmp180_pressure) AS pressure_avg, stddev_pop(bmp180_pressure) AS pressure_dev
FROM weather w LEFT JOIN stations s ON w.station_id = s.station_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_STATION_SUMMARY_SQL = """
SELECT station_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       avg(ds1820_temp) AS temp_avg, avg(am2302_humidity) AS humidity_avg,
       avg(bmp180_pressure) AS pressure_avg, count(*) AS n_rows,
       CAST(count(DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS n_days
FROM weather GROUP BY 1, 2 ORDER BY 1, 2
"""

DAILY_EXTREMES_SQL = """
SELECT station_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       min(ds1820_temp) AS temp_min,
       arg_min(created_at, (ds1820_temp, epoch_us(created_at), id)) AS min_at,
       max(ds1820_temp) AS temp_max,
       arg_min(created_at, (-ds1820_temp, epoch_us(created_at), id)) AS max_at,
       count(ds1820_temp) AS n
FROM weather WHERE ds1820_temp IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

TIME_RANGE_SQL = """
SELECT id, station_id, created_at, ds1820_temp AS temp, am2302_humidity AS humidity,
       bmp180_pressure AS pressure
FROM weather ORDER BY id
"""

ASSIGN_BUCKETS_SQL = """
WITH r AS (SELECT id, created_at, row_number() OVER (ORDER BY created_at, id) AS n,
                  count(*) OVER () AS total FROM weather)
SELECT id, created_at, n, n // greatest(total // greatest({quantiles} - 1, 1), 1) AS bucket, total
FROM r ORDER BY n
"""

WEATHER_QUANTILES_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY created_at, id) AS n,
                  count(*) OVER () AS total FROM weather),
b AS (SELECT *, n // greatest(total // greatest({quantiles} - 1, 1), 1) AS bucket FROM r)
SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY created_at) AS time,
       avg(ds1820_temp) AS temp_avg, stddev_pop(ds1820_temp) AS temp_stddev,
       avg(am2302_humidity) AS humidity_avg, stddev_pop(am2302_humidity) AS humidity_stddev,
       avg(bmp180_pressure) AS pressure_avg, stddev_pop(bmp180_pressure) AS pressure_stddev
FROM b GROUP BY bucket ORDER BY time
"""

WEATHER_QUANTILES_BY_STATION_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY created_at, id) AS n,
                  count(*) OVER (PARTITION BY station_id) AS total FROM weather),
b AS (SELECT *, n // greatest(total // greatest({quantiles} - 1, 1), 1) AS bucket FROM r)
SELECT station_id, bucket, percentile_disc(0.5) WITHIN GROUP (ORDER BY created_at) AS time,
       avg(ds1820_temp) AS temp_avg, stddev_pop(ds1820_temp) AS temp_stddev,
       avg(am2302_humidity) AS humidity_avg, stddev_pop(am2302_humidity) AS humidity_stddev,
       avg(bmp180_pressure) AS pressure_avg, stddev_pop(bmp180_pressure) AS pressure_stddev
FROM b GROUP BY station_id, bucket ORDER BY station_id, time
"""


def _ts(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, datetime) and value.tzinfo is None:
        raise ValueError("time bounds must carry a time zone")
    return F.lit(value).cast("timestamp")


def time_range(weather: DataFrame, start=None, end=None, keep: list[str] | None = None) -> DataFrame:
    """Rows with ``start < created_at <= end`` (a missing bound is open), measures renamed.

    On a table partitioned by ``created_date`` the bounds are also applied to
    that column, so whole date folders outside the range are never listed.
    """
    lo, hi = _ts(start), _ts(end)
    df = weather
    partitioned = "created_date" in weather.columns
    if lo is not None:
        df = df.where(F.col("created_at") > lo)
        if partitioned:
            df = df.where(F.col("created_date") >= utc_date(lo))
    if hi is not None:
        df = df.where(F.col("created_at") <= hi)
        if partitioned:
            df = df.where(F.col("created_date") <= utc_date(hi))
    cols = [F.col("id"), F.col("station_id"), F.col("created_at"),
            F.col("ds1820_temp").alias("temp"), F.col("am2302_humidity").alias("humidity"),
            F.col("bmp180_pressure").alias("pressure")]
    names = {"id", "station_id", "created_at", "temp", "humidity", "pressure"}
    return df.select(*cols, *[F.col(c) for c in keep or [] if c not in names])


def _summary(weather: DataFrame, key_name: str, key: Column, by: tuple[str, ...]) -> DataFrame:
    out = weather.groupBy(*[F.col(c) for c in by], key.alias(key_name)).agg(*six_stats("dev"))
    return out.orderBy(*by, key_name)


def weather_daily(weather: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Six statistics per UTC day (``day`` is its midnight), ascending; ``by`` adds group keys."""
    return _summary(weather, "day", utc_day_start("created_at"), tuple(by))


def weather_hourly(weather: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Six statistics per UTC hour, ascending; empty hours give no row."""
    return _summary(weather, "hour", utc_hour("created_at"), tuple(by))


def weather_daily_by_station(weather: DataFrame) -> DataFrame:
    """Six statistics per station and UTC day; rows without a station form one group."""
    return weather_daily(weather, by=("station_id",))


def weather_hourly_by_station(weather: DataFrame) -> DataFrame:
    """Six statistics per station and UTC hour."""
    return weather_hourly(weather, by=("station_id",))


def weather_daily_local(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Six statistics per station and local calendar day in the station's time zone.

    Rows of unknown stations, or stations without a zone, use UTC days.  The
    station table is one row per station; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    zones = stations.select("station_id", "time_zone")
    df = weather.join(zones, on="station_id", how="left")
    day = local_date("created_at", F.coalesce(F.col("time_zone"), F.lit("UTC")))
    out = df.groupBy("station_id", day.alias("local_day")).agg(*six_stats("dev"))
    return out.orderBy("station_id", "local_day")


def monthly_station_summary(weather: DataFrame) -> DataFrame:
    """Per station and UTC month: mean measures, stored rows and days with data.

    Rolls up in two steps, first per station-day and then per month, so the
    distinct-day count needs no distinct aggregate over raw rows.
    """
    days = weather.groupBy("station_id", utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[agg for name, col in SUMMARY_MEASURES
          for agg in (F.sum(col).alias(f"{name}_sum"), F.count(col).alias(f"{name}_cnt"))])
    out = days.groupBy("station_id", F.trunc("day", "month").alias("month")).agg(
        *[(F.sum(f"{name}_sum").cast("double") / F.sum(f"{name}_cnt")).alias(f"{name}_avg")
          for name, _ in SUMMARY_MEASURES],
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_days"))
    return out.orderBy("station_id", "month")


def daily_extremes(weather: DataFrame) -> DataFrame:
    """Per station and UTC day: lowest and highest temperature and when each first occurred."""
    t = F.col("ds1820_temp")
    when = F.unix_micros("created_at")
    df = weather.where(t.isNotNull())
    out = df.groupBy("station_id", utc_date("created_at").alias("day")).agg(
        F.min(F.struct(t.alias("v"), when.alias("w"), F.col("id").alias("i"),
                       F.col("created_at").alias("at"))).alias("lo"),
        F.max(F.struct(t.alias("v"), (-when).alias("w"), (-F.col("id")).alias("i"),
                       F.col("created_at").alias("at"))).alias("hi"),
        F.count(t).alias("n"))
    return out.select("station_id", "day", F.col("lo.v").alias("temp_min"), F.col("lo.at").alias("min_at"),
                      F.col("hi.v").alias("temp_max"), F.col("hi.at").alias("max_at"), "n"
                      ).orderBy("station_id", "day")


def _width(quantiles, total: Column) -> Column:
    d = F.greatest(F.coalesce(F.lit(quantiles).cast("long") - 1, F.lit(1).cast("long")), F.lit(1).cast("long"))
    return F.greatest(F.floor(total.cast("long") / d).cast("long"), F.lit(1).cast("long"))


def assign_buckets(weather: DataFrame, quantiles, start=None, end=None, by: tuple[str, ...] = (),
                   keep: list[str] | None = None) -> DataFrame:
    """Number rows of a time range by ``(created_at, id)`` and give each an equal-count bucket.

    ``n`` runs from 1 to ``total`` within each ``by`` group, the width is
    ``w = max(total div max(quantiles - 1, 1), 1)`` and ``bucket = n div w``.
    Numbering is done in chunks of time with about equal numbers of rows, so no task
    holds a whole group.
    """
    rows = time_range(weather, start, end, keep=keep)
    keys = list(by)
    numbered = running_count(rows, keys, "created_at", [F.col("created_at"), F.col("id")],
                             name="n", total="total", chunk_seconds=even_chunk_seconds(rows, "created_at"))
    w = _width(quantiles, F.col("total"))
    return numbered.withColumn("width", w).withColumn("bucket", F.floor(F.col("n") / F.col("width")).cast("long"))


def _bucket_stats(numbered: DataFrame, by: list[str]) -> DataFrame:
    b, w, total, n = F.col("bucket"), F.col("width"), F.col("total"), F.col("n")
    lo = F.greatest(F.lit(1).cast("long"), b * w)
    hi = F.least(total, (b + 1) * w - 1)
    mid = lo + F.floor((hi - lo) / 2).cast("long")
    return numbered.groupBy(*by, "bucket").agg(
        F.max(F.when(n == mid, F.col("created_at"))).alias("time"),
        *six_stats("stddev", [("temp", "temp"), ("humidity", "humidity"), ("pressure", "pressure")]))


def weather_quantiles(weather: DataFrame, quantiles, start=None, end=None) -> DataFrame:
    """Equal-count downsampling of a time range: lower-median time and six statistics per bucket."""
    numbered = assign_buckets(weather, quantiles, start, end)
    out = _bucket_stats(numbered, [])
    return out.orderBy("time").drop("bucket")


def weather_quantiles_by_station(weather: DataFrame, quantiles, start=None, end=None) -> DataFrame:
    """``weather_quantiles`` done separately for every station, each with its own count and width."""
    numbered = assign_buckets(weather, quantiles, start, end, by=("station_id",))
    return _bucket_stats(numbered, ["station_id"]).orderBy("station_id", "time")


def register_views(weather: DataFrame, prefix: str = "") -> None:
    """Register the daily and hourly summaries of ``weather`` as temporary views for SQL users.

    The views stay lazy: each query over them re-reads ``weather``, so they
    always reflect its current rows.
    """
    weather_daily(weather).createOrReplaceTempView(f"{prefix}weather_daily")
    weather_hourly(weather).createOrReplaceTempView(f"{prefix}weather_hourly")
    weather_daily_by_station(weather).createOrReplaceTempView(f"{prefix}weather_daily_by_station")
    weather_hourly_by_station(weather).createOrReplaceTempView(f"{prefix}weather_hourly_by_station")
