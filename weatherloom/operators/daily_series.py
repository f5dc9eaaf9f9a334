"""Daily series per station without holes, ready for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.stats import mean
from weatherloom.functions.timecols import utc_date
from weatherloom.operators.quality import DEDUPE_WEATHER_SQL, dedupe_weather

STATION_DAILY_SERIES_SQL = f"""
WITH kept AS ({DEDUPE_WEATHER_SQL}),
days AS (
  SELECT coalesce(station_id, -1) AS station, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         avg(ds1820_temp) FILTER (ds1820_temp > -20 AND ds1820_temp < 60) AS t,
         count(*) FILTER (ds1820_temp > -20 AND ds1820_temp < 60) AS n_t,
         avg(am2302_humidity) FILTER (am2302_humidity <> 0) AS h, count(*) FILTER (am2302_humidity <> 0) AS n_h,
         avg(bmp180_pressure) FILTER (bmp180_pressure > 800 AND bmp180_pressure < 1200) AS p,
         count(*) FILTER (bmp180_pressure > 800 AND bmp180_pressure < 1200) AS n_p
  FROM kept GROUP BY 1, 2),
calendar AS (
  SELECT station, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days GROUP BY station),
known AS (
  SELECT station, day, 'temp' AS measure, t AS value FROM days WHERE n_t > 0
  UNION ALL SELECT station, day, 'humidity', h FROM days WHERE n_h > 0
  UNION ALL SELECT station, day, 'pressure', p FROM days WHERE n_p > 0),
filled AS (
  SELECT c.station, c.day, m.measure,
         CASE WHEN a.day = c.day THEN a.value
              ELSE a.value + (b.value - a.value) * date_diff('day', a.day, c.day) / date_diff('day', a.day, b.day) END AS value
  FROM calendar c CROSS JOIN (VALUES ('temp'), ('humidity'), ('pressure')) m(measure)
  ASOF LEFT JOIN known a ON a.station = c.station AND a.measure = m.measure AND a.day <= c.day
  ASOF LEFT JOIN known b ON b.station = c.station AND b.measure = m.measure AND b.day >= c.day)
SELECT nullif(f.station, -1) AS station_id, f.day,
       max(value) FILTER (measure = 'temp') AS temp, coalesce(max(n_t), 0) AS n_temp,
       max(value) FILTER (measure = 'humidity') AS humidity, coalesce(max(n_h), 0) AS n_humidity,
       max(value) FILTER (measure = 'pressure') AS pressure, coalesce(max(n_p), 0) AS n_pressure
FROM filled f LEFT JOIN days d ON d.station = f.station AND d.day = f.day
GROUP BY f.station, f.day ORDER BY 1, 2
"""


def _between(column: str, low: float, high: float) -> Column:
    return F.when((F.col(column) > low) & (F.col(column) < high), F.col(column))


def station_daily_series(weather: DataFrame) -> DataFrame:
    """Mean temperature, humidity and pressure for every day from a station's first to its last row.

    Repeated posts, reset values and implausible values are left out; ``n_temp``,
    ``n_humidity`` and ``n_pressure`` count the values behind each mean.  A day without
    any takes the value on the straight line between the nearest days that have some,
    or null at either end of the series.  Rows without a station are one station.

    The means are combined before the shuffle.  From then on a station has one row for
    each day of its life, a few thousand in all, so the windows that look for the nearest
    known days stay small however many rows a station stores.
    """
    used = {"temp": _between("ds1820_temp", -20, 60),
            "humidity": F.when(F.col("am2302_humidity") != 0, F.col("am2302_humidity")),
            "pressure": _between("bmp180_pressure", 800, 1200)}
    days = dedupe_weather(weather).groupBy("station_id", utc_date("created_at").alias("day")).agg(
        *(column for name, value in used.items() for column in (mean(value).alias(name), F.count(value).alias(f"n_{name}"))))
    station = Window.partitionBy("station_id")
    earlier = station.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    later = station.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    for name in used:
        known = F.when(F.col(f"n_{name}") > 0, F.struct("day", F.col(name).alias("value")))
        days = days.withColumn(f"{name}_before", F.last(known, ignorenulls=True).over(earlier)) \
            .withColumn(f"{name}_after", F.last(known, ignorenulls=True).over(later))
    # A day with rows also stands for the days without any up to the next one.
    days = days.withColumn("next", F.lead("day").over(station.orderBy("day"))).withColumn(
        "date", F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), "day"))))
    columns = []
    for name in used:
        own, before, after = F.col("date") == F.col("day"), F.col(f"{name}_before"), F.col(f"{name}_after")
        line = before["value"] + (after["value"] - before["value"]) * F.datediff("date", before["day"]) / F.datediff(after["day"], before["day"])
        count = F.when(own, F.col(f"n_{name}")).otherwise(F.lit(0))
        columns += [F.when(count > 0, F.col(name)).otherwise(line).alias(name), count.cast("long").alias(f"n_{name}")]
    return days.select("station_id", F.col("date").alias("day"), *columns).orderBy("station_id", "day")
