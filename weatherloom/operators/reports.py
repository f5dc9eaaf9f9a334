"""Operational reports over the attempt log and the cleaned runs.

All are grouped aggregates.  Per-station and per-day groups use algebraic
aggregates (counts, sums, min/max), so Spark combines them map-side before the
shuffle and a busy station costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.stored import overflow_expr
from weatherloom.functions.timecols import utc_date, utc_hour
from weatherloom.operators.attempts import MAX_TRIES

HOUR = 3600.0
DAY = 86400.0


def _hours_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(HOUR * 1e6)


def late_runs(raw_reads: DataFrame, min_hours: float = 1.0, max_days: float = 7.0) -> DataFrame:
    """Runs whose logs arrived more than ``min_hours`` (and at most ``max_days``) after their last read."""
    g = raw_reads.groupBy("run_id").agg(F.max("station_id").alias("station_id"),
                                        F.max("read_at").alias("last_read_at"),
                                        F.max("received_at").alias("received_at"))
    delay = _hours_between(F.col("received_at"), F.col("last_read_at"))
    return (g.withColumn("delay_hours", delay)
            .where((F.col("delay_hours") > min_hours) & (F.col("delay_hours") <= max_days * 24)))


def clock_fault_runs(raw_reads: DataFrame, ahead_minutes: float = 5.0, behind_days: float = 7.0) -> DataFrame:
    """Runs with a read time ahead of arrival by over ``ahead_minutes`` or behind by over ``behind_days``."""
    ahead = F.col("read_at") > F.col("received_at") + F.expr(f"make_dt_interval(0, 0, {int(ahead_minutes)}, 0)")
    behind = F.col("read_at") < F.col("received_at") - F.expr(f"make_dt_interval({int(behind_days)}, 0, 0, 0)")
    g = raw_reads.groupBy("run_id").agg(
        F.max("station_id").alias("station_id"), F.min("read_at").alias("min_read_at"),
        F.max("read_at").alias("max_read_at"), F.max("received_at").alias("received_at"),
        F.max((ahead | behind).cast("int")).alias("_fault"))
    offset = (F.unix_micros("received_at") - F.unix_micros("max_read_at")) / F.lit(DAY * 1e6)
    return g.where(F.col("_fault") == 1).select("run_id", "station_id", "min_read_at", "max_read_at",
                                                "received_at", offset.alias("offset_days"))


def _failure_counts(attempts: DataFrame, period_name: str, period) -> DataFrame:
    a = attempts.where(F.col("attempt") <= MAX_TRIES)
    g = a.groupBy("station_id", "sensor", period.alias(period_name)).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("parsed")).alias("unparsed"),
        F.count_if(F.col("parsed") & ~F.col("sane")).alias("insane"))
    return g.withColumn("fail_rate", (F.col("unparsed") + F.col("insane")) / F.col("attempts"))


def sensor_failure_daily(flagged_attempts: DataFrame) -> DataFrame:
    """Per station, sensor and UTC day of read: attempts, unparsed, insane, fail rate.

    ``flagged_attempts`` is ``attempt_table`` output (distinct rows, known sensors).
    """
    return _failure_counts(flagged_attempts, "day", utc_date("read_at"))


def sensor_failure_hourly(flagged_attempts: DataFrame) -> DataFrame:
    """As ``sensor_failure_daily`` per UTC hour of read."""
    return _failure_counts(flagged_attempts, "hour", utc_hour("read_at"))


def sensor_disagreement_daily(clean: DataFrame) -> DataFrame:
    """Per station and UTC day of clean runs: runs, disagreeing runs, share, and the first outlier's sensor."""
    g = clean.groupBy("station_id", utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("outlier_count") > 0).alias("outlier_runs"),
        *[F.count_if(F.col("first_outlier") == s).alias(f"{s.lower()}_first")
          for s in ("DS1820", "AM2302", "BMP180")])
    return g.select("station_id", "day", "runs", "outlier_runs", (F.col("outlier_runs") / F.col("runs")).alias("share"),
                    "ds1820_first", "am2302_first", "bmp180_first")


def outlier_share_hourly(clean: DataFrame) -> DataFrame:
    """Per station and UTC hour of clean runs: runs, disagreeing runs and their share."""
    g = clean.groupBy("station_id", utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("outlier_count") > 0).alias("outlier_runs"))
    return g.withColumn("share", F.col("outlier_runs") / F.col("runs"))


def top_stations_by_attempts(raw_reads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most logged attempts (repeats included), ties to the smaller id.

    Counts are combined map-side, so only one row per station reaches the
    final sort; the total is a scalar subquery over the same scan.
    """
    counts = raw_reads.groupBy("station_id").agg(F.count(F.lit(1)).alias("attempts"))
    total = raw_reads.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("attempts").desc(), F.col("station_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("attempts").desc(), F.col("station_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "station_id", "attempts",
                      (F.col("attempts") / total).alias("share"))


def station_last_seen(raw_reads: DataFrame) -> DataFrame:
    """Per station: latest read, latest arrival, run of the latest read (ties to larger run) and run count."""
    g = raw_reads.groupBy("station_id").agg(
        F.max("read_at").alias("last_read_at"), F.max("received_at").alias("last_received_at"),
        F.max(F.struct("read_at", "run_id")).alias("_last"), F.count_distinct("run_id").alias("runs"))
    return g.select("station_id", "last_read_at", "last_received_at", F.col("_last.run_id").alias("last_run_id"),
                    "runs")


def station_health_daily(raw_reads: DataFrame, known_attempts: DataFrame, wide: DataFrame,
                         outcomes: DataFrame) -> DataFrame:
    """Per station and UTC day of each run's first read: runs, complete, aborted, disagreeing,
    delivered and attempts, joined on ``run_id`` from per-run facts.

    ``wide`` holds one row per complete run (before fitting to stored types),
    so completeness and disagreement come from one read of it; a run counts
    as disagreeing when it is stored (its values fit) and has an outlier.
    """
    runs = raw_reads.groupBy("run_id").agg(F.max("station_id").alias("station_id"),
                                           F.min("read_at").alias("_first"))
    facts = wide.select("run_id", F.lit(1).alias("_complete"),
                        F.when((F.col("outlier_count") > 0) & ~overflow_expr(), F.lit(1)).alias("_outlier"))
    delivered = outcomes.where(F.col("outcome") == "ok").select("run_id").distinct().withColumn("_delivered",
                                                                                              F.lit(1))
    attempts = known_attempts.groupBy("run_id").agg(F.count(F.lit(1)).alias("_attempts"))
    df = (runs.join(facts, "run_id", "left").join(delivered, "run_id", "left").join(attempts, "run_id", "left"))
    g = df.groupBy("station_id", utc_date("_first").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count("_complete").alias("complete"),
        F.count("_outlier").alias("outlier_runs"), F.count("_delivered").alias("delivered"),
        F.coalesce(F.sum("_attempts"), F.lit(0)).cast("long").alias("attempts"))
    return g.select("station_id", "day", "runs", "complete", (F.col("runs") - F.col("complete")).alias("aborted"),
                    "outlier_runs", "delivered", "attempts")


LATE_RUNS_SQL = """
SELECT run_id, max(station_id) AS station_id, max(read_at) AS last_read_at, max(received_at) AS received_at,
       (epoch_us(max(received_at)) - epoch_us(max(read_at))) / 3600e6 AS delay_hours
FROM raw_reads GROUP BY run_id HAVING delay_hours > 1 AND delay_hours <= 168
"""

CLOCK_FAULT_RUNS_SQL = """
SELECT run_id, max(station_id) AS station_id, min(read_at) AS min_read_at, max(read_at) AS max_read_at,
       max(received_at) AS received_at,
       (epoch_us(max(received_at)) - epoch_us(max(read_at))) / 86400e6 AS offset_days
FROM raw_reads GROUP BY run_id
HAVING bool_or(read_at > received_at + INTERVAL 5 MINUTE OR read_at < received_at - INTERVAL 7 DAY)
"""

TOP_STATIONS_BY_ATTEMPTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, station_id) AS INTEGER) AS rank, station_id,
       count(*) AS attempts, count(*) / (SELECT count(*) FROM raw_reads) AS share
FROM raw_reads GROUP BY station_id ORDER BY rank LIMIT 10
"""

STATION_LAST_SEEN_SQL = """
SELECT station_id, max(read_at) AS last_read_at, max(received_at) AS last_received_at,
       arg_max(run_id, (read_at, run_id)) AS last_run_id, count(DISTINCT run_id) AS runs
FROM raw_reads GROUP BY station_id
"""
