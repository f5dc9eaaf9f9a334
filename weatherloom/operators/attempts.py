"""Attempt-level cleaning of the raw log: exact-copy removal and quarantine.

Logs are shipped in batches and about one row in a hundred arrives twice.
Copies are identical in every column, so a full-row ``distinct`` removes
them; rows differing in any column (sensor spelling included) stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.payloads import COLLECTOR_SENSORS, Sensor, canonical_sensor
from weatherloom.operators.extract import with_readings
from weatherloom.operators.validate import flag_sane
from weatherloom.schemas import RAW_READS, SENSORS

RAW_COLUMNS = RAW_READS.fieldNames()
MAX_TRIES = 3
#: Log rows dealt to one task.  A task keeps its rows in memory to remove copies and to sort them.
ROWS_PER_TASK = 200_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks should share ``rows``, so that a longer log makes more tasks and not larger ones; counts the rows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def dedupe_raw_reads(raw_reads: DataFrame) -> DataFrame:
    """Distinct raw rows, all columns unchanged (null equals null)."""
    return raw_reads.select(*RAW_COLUMNS).repartition(tasks_for(raw_reads), *RAW_COLUMNS).distinct()


def attempt_table(raw_reads: DataFrame, by_run: bool = False, sensors: Sequence[Sensor] = COLLECTOR_SENSORS) -> DataFrame:
    """Flagged readings of the distinct raw rows of ``sensors``, every attempt kept.

    Readings are recognised on the scan itself (a narrow step), before any
    shuffle.  The rows are then hash-partitioned once, before copies are removed:
    few rows have copies, so a task that looked for them while it scans would only
    hold its whole share of the log.  With ``by_run=True`` they are partitioned by
    ``run_id``, and copy removal and every per-run step reuse that.
    Readings depend only on raw columns, so removing copies after recognising
    them equals recognising the distinct rows.
    """
    df = raw_reads.select(*RAW_COLUMNS).withColumn("_canon", canonical_sensor(F.col("sensor")))
    df = with_readings(df.where(F.col("_canon").isin(*(s.name for s in sensors))), sensors=sensors)
    df = df.repartition(tasks_for(raw_reads), *(["run_id"] if by_run else RAW_COLUMNS))
    return flag_attempts(df.distinct())


def flag_attempts(readings: DataFrame) -> DataFrame:
    """The attempt table of distinct rows whose payloads ``with_readings`` has read."""
    df = readings.withColumn("sensor", F.col("_canon")).drop("_canon")
    return flag_sane(df).select("run_id", "station_id", "sensor", "call_seq", "attempt", "read_at", "received_at",
                                "payload", "parsed", "temperature", "humidity", "pressure", "sane")


def pick_usable(attempts: DataFrame, tries: int = MAX_TRIES) -> DataFrame:
    """From an attempt table, tries ``1..tries`` with one row per (run_id, sensor, call_seq, attempt).

    Rows repeating a key with different content count once: the one with
    the smallest non-null payload (then earliest read) wins.
    """
    a = attempts.where(F.col("attempt").between(1, tries))
    fields = ["payload", "read_at", "received_at", "station_id", "parsed", "sane",
              "temperature", "humidity", "pressure"]
    pick = F.min(F.struct(F.col("payload").isNull().alias("_no_payload"), *[F.col(c) for c in fields]))
    out = a.groupBy("run_id", "sensor", "call_seq", "attempt").agg(pick.alias("_r"))
    return out.select("run_id", F.col("_r.station_id").alias("station_id"), "sensor", "call_seq", "attempt",
                      F.col("_r.read_at").alias("read_at"), F.col("_r.received_at").alias("received_at"),
                      F.col("_r.payload").alias("payload"), F.col("_r.parsed").alias("parsed"),
                      F.col("_r.temperature").alias("temperature"), F.col("_r.humidity").alias("humidity"),
                      F.col("_r.pressure").alias("pressure"), F.col("_r.sane").alias("sane"))


def quarantine_raw_reads(raw_reads: DataFrame) -> DataFrame:
    """Distinct raw rows that cannot contribute a reading, with the first reason that applies.

    Reasons in order: ``unknown_sensor``, ``no_payload``, ``unparsed``, ``beyond_tries``.
    The sensor column keeps its logged spelling.
    """
    df = dedupe_raw_reads(raw_reads).withColumn("_canon", canonical_sensor(F.col("sensor")))
    df = with_readings(df, canonical="_canon")
    reason = (F.when(~F.col("_canon").isin(*SENSORS), F.lit("unknown_sensor"))
              .when(F.col("payload").isNull(), F.lit("no_payload"))
              .when(~F.col("parsed"), F.lit("unparsed"))
              .when(F.col("attempt") > MAX_TRIES, F.lit("beyond_tries")))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
