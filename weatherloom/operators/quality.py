"""Data-quality reports over the stored weather table.

Per-day reports are plain grouped aggregates.  Reports that follow a
station's rows in time order (gaps, stuck values, copy chains, trailing
windows) use the chunked helpers of ``operators.sequence`` so that a busy
station is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.timecols import SECONDS_PER_DAY, chunk_of, epoch_floor, utc_date
from weatherloom.operators.sequence import group_columns, previous_row, running_count
from weatherloom.schemas import MEASURES

SLOTS_PER_DAY = 144
RESET_VALUE = 85.0
"""The DS1820's power-on reset reading in degC, stored when the sensor has not converted yet."""


def station_completeness_daily(weather: DataFrame) -> DataFrame:
    """Per station and UTC day: stored rows, ten-minute slots with a row, and slot coverage.

    Slots are counted by first grouping on (station, slot), which also
    combines repeated posts map-side.
    """
    slots = weather.groupBy("station_id", epoch_floor("created_at", 600).alias("_slot")).agg(
        F.count(F.lit(1)).alias("_rows"))
    day = F.date_from_unix_date(F.floor(F.col("_slot") / SECONDS_PER_DAY).cast("int"))
    g = slots.groupBy("station_id", day.alias("day")).agg(F.sum("_rows").alias("n_rows"),
                                                          F.count(F.lit(1)).cast("int").alias("slots"))
    return g.withColumn("coverage", F.col("slots") / F.lit(float(SLOTS_PER_DAY)))


def reset_value_report(weather: DataFrame) -> DataFrame:
    """Per station: stored rows, rows holding the 85.000 reset value, their share and the latest one."""
    is_reset = F.col("ds1820_temp") == F.lit(RESET_VALUE).cast("decimal(6,3)")
    g = weather.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_reset).alias("n_reset"),
                                          F.max(F.when(is_reset, F.col("created_at"))).alias("last_reset_at"))
    return g.select("station_id", "n_rows", "n_reset", (F.col("n_reset") / F.col("n_rows")).alias("share"),
                    "last_reset_at")


def sensor_drift_daily(weather: DataFrame) -> DataFrame:
    """Per station and UTC day: mean DS1820 minus BMP180 and minus AM2302 temperature, over paired rows."""
    ds = F.col("ds1820_temp")
    bmp = F.when(ds.isNotNull() & F.col("bmp180_temp").isNotNull(), ds - F.col("bmp180_temp"))
    am = F.when(ds.isNotNull() & F.col("am2302_temp").isNotNull(), ds - F.col("am2302_temp"))
    g = weather.where(F.col("station_id").isNotNull()).groupBy("station_id", utc_date("created_at").alias("day")).agg(
        (F.sum(bmp).cast("double") / F.count(bmp)).alias("bmp_gap"), F.count(bmp).alias("n_bmp"),
        (F.sum(am).cast("double") / F.count(am)).alias("am_gap"), F.count(am).alias("n_am"))
    return g.where((F.col("n_bmp") > 0) | (F.col("n_am") > 0))


def silent_stations(stations: DataFrame, weather: DataFrame, as_of) -> DataFrame:
    """Active stations with no stored row in the 24 hours up to ``as_of``, with their last row before it."""
    t = as_of.cast("timestamp") if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    active = stations.where((F.col("installed_at") <= t) & (F.col("retired_at").isNull() | (F.col("retired_at") > t)))
    seen = weather.where(F.col("station_id").isNotNull() & (F.col("created_at") <= t)).groupBy("station_id").agg(
        F.max("created_at").alias("last_seen"))
    df = active.join(seen, "station_id", "left")
    recent = F.col("last_seen") > t - F.expr("INTERVAL 24 HOURS")
    return df.where(F.col("last_seen").isNull() | ~recent).select("station_id", "station_code", "last_seen")


def gap_report(weather: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Consecutive stored rows of a station more than ``minutes`` apart, ordered by (created_at, id)."""
    df = weather.where(F.col("station_id").isNotNull()).select("station_id", "created_at", "id")
    df = previous_row(df, ["station_id"], "created_at", ["created_at", "id"], ["created_at"])
    gap = (F.unix_micros("created_at") - F.unix_micros("prev_created_at")) / F.lit(60e6)
    return (df.where(F.col("has_prev")).withColumn("gap_minutes", gap).where(F.col("gap_minutes") > minutes)
            .select("station_id", F.col("prev_created_at").alias("gap_start"), F.col("created_at").alias("gap_end"),
                    "gap_minutes"))


def stuck_values(weather: DataFrame, min_length: int = 6) -> DataFrame:
    """Maximal stretches of at least ``min_length`` consecutive equal, non-null DS1820 values per station.

    A stretch starts where the value differs from the previous row's (or the
    previous is null or absent); a running count of starts numbers the
    stretches, and each stretch is then one algebraic aggregate.
    """
    df = weather.where(F.col("station_id").isNotNull()).select("station_id", "created_at", "id", "ds1820_temp")
    df = previous_row(df, ["station_id"], "created_at", ["created_at", "id"], ["ds1820_temp"])
    v, p = F.col("ds1820_temp"), F.col("prev_ds1820_temp")
    starts = ~F.col("has_prev") | p.isNull() | (p != v)
    df = df.where(v.isNotNull()).withColumn("_start", starts)
    df = running_count(df.drop("prev_ds1820_temp", "has_prev"), ["station_id"], "created_at",
                       [F.col("created_at"), F.col("id")], name="_stretch", flag=F.col("_start"))
    g = df.groupBy("station_id", "_stretch").agg(
        F.min(F.struct("created_at", "id")).alias("_first"), F.max(F.struct("created_at", "id")).alias("_last"),
        F.max("ds1820_temp").alias("value"), F.count(F.lit(1)).alias("length"))
    return g.where(F.col("length") >= min_length).select(
        "station_id", F.col("_first.created_at").alias("first_at"), F.col("_last.created_at").alias("last_at"),
        "value", "length")


def dedupe_weather(weather: DataFrame, seconds: int = 60) -> DataFrame:
    """Drop doubly stored posts: keep the smallest id of each chain of equal rows at most ``seconds`` apart.

    Rows are copies when station and all five measures are equal (null equal
    to null).  Only rows whose content occurs more than once can be copies, so
    a first aggregation picks those groups; within them rows are ordered by
    time, split into chains where consecutive rows are more than ``seconds``
    apart, and every row but each chain's smallest id is dropped.
    """
    content = ["station_id", *MEASURES]
    df, g = group_columns(weather.select("id", *content, "created_at"), content, prefix="_c")
    repeated = df.groupBy(*g).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).drop("_rows")
    candidates = df.join(repeated, g, "left_semi").drop(*g)
    chained = previous_row(candidates, content, "created_at", ["created_at", "id"], ["created_at"])
    step = F.unix_micros("created_at") - F.unix_micros("prev_created_at")
    chained = chained.withColumn("_start", ~F.col("has_prev") | (step > F.lit(seconds * 1_000_000)))
    chained = running_count(chained.drop("prev_created_at", "has_prev"), content, "created_at",
                            [F.col("created_at"), F.col("id")], name="_chain", flag=F.col("_start"))
    chained, cg = group_columns(chained, content, prefix="_c")
    chained = chained.withColumn("_first", F.min("id").over(Window.partitionBy(*cg, "_chain")))
    dropped = chained.where(F.col("id") != F.col("_first")).select("id")
    return weather.join(dropped, "id", "left_anti")


def rolling_24h_stats(weather: DataFrame, hours: int = 24) -> DataFrame:
    """For every row, the station's mean temperature and row count over ``(t - hours, t]``.

    Works on UTC-hour chunks so no task holds more than one station-hour.
    The trailing period of a row at ``t`` in hour ``H`` splits into three parts:

    * the whole hours ``H - hours + 1 .. H - 1``, summed from a per-hour
      table whose window runs over hours only;
    * hour ``H`` up to ``t`` (ties included), a running window inside the chunk;
    * hour ``H - hours`` after ``t - hours``: that hour's total minus a running
      sum at a probe row placed in that chunk at exactly ``t - hours``.

    Each row is thus present twice (itself and its probe), and every part is exact.
    """
    span = hours * 3600 * 1_000_000
    base, g = group_columns(weather.select("id", "station_id", "created_at", "ds1820_temp"), ["station_id"])
    base = base.withColumn("_t", F.unix_micros("created_at")).withColumn("_h", chunk_of("created_at", 3600))
    x = F.col("ds1820_temp")
    data = base.select("id", *g, "_t", F.col("_h").alias("_chunk"), F.lit(False).alias("_probe"),
                       x.alias("_x"), F.lit(1).cast("long").alias("_one"), "station_id", "created_at")
    probes = base.select("id", *g, (F.col("_t") - span).alias("_t"), (F.col("_h") - hours).alias("_chunk"),
                         F.lit(True).alias("_probe"), F.lit(None).cast("decimal(6,3)").alias("_x"),
                         F.lit(0).cast("long").alias("_one"), F.lit(None).cast("long").alias("station_id"),
                         F.lit(None).cast("timestamp").alias("created_at"))
    inside = Window.partitionBy(*g, "_chunk").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    running = data.unionByName(probes).select(
        "id", *g, "_chunk", "_probe", "station_id", "created_at", F.sum("_x").over(inside).alias("_s"),
        F.count("_x").over(inside).alias("_n"), F.sum("_one").over(inside).alias("_r"))
    own = running.where(~F.col("_probe")).withColumnRenamed("_chunk", "_h")
    back = running.where(F.col("_probe")).select("id", F.col("_s").alias("_ps"), F.col("_n").alias("_pn"),
                                                 F.col("_r").alias("_pr"))
    per_hour = base.groupBy(*g, "_h").agg(F.sum(x).alias("_hs"), F.count(x).alias("_hn"),
                                          F.count(F.lit(1)).alias("_hr"))
    by_hour = Window.partitionBy(*g).orderBy("_h")
    full = by_hour.rangeBetween(-(hours - 1), -1)
    edge = by_hour.rangeBetween(-hours, -hours)
    per_hour = per_hour.select(
        *g, "_h",
        F.sum("_hs").over(full).alias("_fs"), F.sum("_hn").over(full).alias("_fn"), F.sum("_hr").over(full).alias("_fr"),
        F.sum("_hs").over(edge).alias("_es"), F.sum("_hn").over(edge).alias("_en"), F.sum("_hr").over(edge).alias("_er"))
    out = own.join(back, "id").join(per_hour, [*g, "_h"])

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0))
    total_s = zero("_s") + zero("_fs") + zero("_es") - zero("_ps")
    total_n = zero("_n") + zero("_fn") + zero("_en") - zero("_pn")
    total_r = zero("_r") + zero("_fr") + zero("_er") - zero("_pr")
    return out.select("id", "station_id", "created_at",
                      F.when(total_n > 0, total_s.cast("double") / total_n).alias("temp_mean_24h"),
                      total_r.cast("long").alias("rows_24h"))


STATION_COMPLETENESS_DAILY_SQL = """
SELECT station_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       CAST(count(DISTINCT epoch_us(created_at) // 600000000) AS INTEGER) AS slots,
       count(DISTINCT epoch_us(created_at) // 600000000) / 144.0 AS coverage
FROM weather GROUP BY 1, 2
"""

RESET_VALUE_REPORT_SQL = """
SELECT station_id, count(*) AS n_rows, count(*) FILTER (WHERE ds1820_temp = 85.000) AS n_reset,
       count(*) FILTER (WHERE ds1820_temp = 85.000) / count(*) AS share,
       max(created_at) FILTER (WHERE ds1820_temp = 85.000) AS last_reset_at
FROM weather GROUP BY 1
"""

SENSOR_DRIFT_DAILY_SQL = """
SELECT station_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       avg(ds1820_temp - bmp180_temp) AS bmp_gap, count(ds1820_temp - bmp180_temp) AS n_bmp,
       avg(ds1820_temp - am2302_temp) AS am_gap, count(ds1820_temp - am2302_temp) AS n_am
FROM weather WHERE station_id IS NOT NULL GROUP BY 1, 2
HAVING count(ds1820_temp - bmp180_temp) > 0 OR count(ds1820_temp - am2302_temp) > 0
"""

SILENT_STATIONS_SQL = """
WITH t AS (SELECT max(created_at) AS as_of FROM weather)
SELECT s.station_id, s.station_code,
       (SELECT max(w.created_at) FROM weather w WHERE w.station_id = s.station_id AND w.created_at <= t.as_of)
       AS last_seen
FROM stations s, t
WHERE s.installed_at <= t.as_of AND (s.retired_at IS NULL OR s.retired_at > t.as_of)
  AND NOT EXISTS (SELECT 1 FROM weather w WHERE w.station_id = s.station_id
                  AND w.created_at > t.as_of - INTERVAL 24 HOUR AND w.created_at <= t.as_of)
"""

GAP_REPORT_SQL = """
SELECT station_id, prev AS gap_start, created_at AS gap_end,
       (epoch_us(created_at) - epoch_us(prev)) / 60e6 AS gap_minutes
FROM (SELECT station_id, created_at,
             lag(created_at) OVER (PARTITION BY station_id ORDER BY created_at, id) AS prev
      FROM weather WHERE station_id IS NOT NULL)
WHERE prev IS NOT NULL AND epoch_us(created_at) - epoch_us(prev) > 30 * 60e6
"""

STUCK_VALUES_SQL = """
WITH o AS (SELECT station_id, created_at, id, ds1820_temp,
                  lag(ds1820_temp) OVER w AS prev, row_number() OVER w AS rn
           FROM weather WHERE station_id IS NOT NULL
           WINDOW w AS (PARTITION BY station_id ORDER BY created_at, id)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS NULL OR prev <> ds1820_temp THEN 1 ELSE 0 END)
                OVER (PARTITION BY station_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS grp
      FROM o WHERE ds1820_temp IS NOT NULL)
SELECT station_id, min(created_at) AS first_at, max(created_at) AS last_at, max(ds1820_temp) AS value,
       count(*) AS length
FROM s GROUP BY station_id, grp HAVING count(*) >= 6
"""

DEDUPE_WEATHER_SQL = """
WITH o AS (SELECT *, lag(created_at) OVER (PARTITION BY station_id, ds1820_temp, am2302_temp, am2302_humidity,
                                           bmp180_temp, bmp180_pressure ORDER BY created_at, id) AS prev
           FROM weather),
c AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY station_id, ds1820_temp, am2302_temp, am2302_humidity, bmp180_temp,
                      bmp180_pressure ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS chain
      FROM o)
SELECT id, station_id, ds1820_temp, am2302_temp, am2302_humidity, bmp180_temp, bmp180_pressure, created_at
FROM c
QUALIFY id = min(id) OVER (PARTITION BY station_id, ds1820_temp, am2302_temp, am2302_humidity, bmp180_temp,
                           bmp180_pressure, chain)
"""

ROLLING_24H_STATS_SQL = """
SELECT id, station_id, created_at, avg(ds1820_temp) OVER w AS temp_mean_24h, count(*) OVER w AS rows_24h
FROM weather
WINDOW w AS (PARTITION BY station_id ORDER BY created_at
             RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""
