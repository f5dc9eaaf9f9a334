"""Cleaning the attempt log again with corrected readers, and what that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherloom.functions.payloads import COLLECTOR_SENSORS, CORRECTED_SENSORS, MEASURES, canonical_sensor
from weatherloom.operators.attempts import RAW_COLUMNS, pick_usable, tasks_for
from weatherloom.operators.extract import with_readings
from weatherloom.operators.resolve import final_readings, resolve_attempts, runs_wide
from weatherloom.operators.validate import flag_sane
from weatherloom.plans.cleaning import split_clean, write_time_partitioned
from weatherloom.schemas import MEASURES as STORED_MEASURES
from weatherloom.session import cut_lineage

READING = ("parsed", *MEASURES)


def read_twice(raw_reads: DataFrame) -> DataFrame:
    """Distinct attempts, by run, with two readings of each payload as structs ``logged`` and ``corrected``.

    ``differs`` is true for all attempts of a run if the two readings differ in any of them.
    """
    rows = raw_reads.select(*RAW_COLUMNS).withColumn("canon", canonical_sensor(F.col("sensor"))) \
        .where(F.col("canon").isin(*(s.name for s in COLLECTOR_SENSORS)))
    for name, sensors in (("logged", COLLECTOR_SENSORS), ("corrected", CORRECTED_SENSORS)):
        rows = with_readings(rows, "canon", sensors).withColumn(name, F.struct(*READING)).drop(*READING)
    rows = rows.repartition(tasks_for(raw_reads), "run_id").distinct().withColumn("sensor", F.col("canon")).drop("canon")
    return rows.withColumn("differs", F.max(~F.col("logged").eqNullSafe(F.col("corrected"))).over(Window.partitionBy("run_id")))


def _wide(attempts: DataFrame, reading: str) -> DataFrame:
    """The wide row of each complete run by one of the two readings."""
    read = attempts.select(*RAW_COLUMNS, f"{reading}.*")
    return runs_wide(final_readings(resolve_attempts(pick_usable(flag_sane(read)))))


def backfill_corrected_runs(spark: SparkSession, raw_reads: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write all runs as corrected readers see them, and return those that this adds, removes or changes.

    The corrected readers keep minus signs and one-digit values, and give pressures in
    Pa in hPa.  ``table`` gets the corrected runs by UTC date, ``quarantine`` those that
    don't fit the stored types.  Both are written anew, so a rerun gives the same.

    The log is scanned and shuffled once for both readings.  Only runs with a payload
    that the readers see differently are cleaned the old way too.
    """
    attempts = cut_lineage(read_twice(raw_reads))
    corrected, misfits = split_clean(cut_lineage(_wide(attempts, "corrected")))
    write_time_partitioned(corrected, table)
    misfits.write.mode("overwrite").parquet(quarantine)
    suspects = attempts.where("differs")
    logged, _ = split_clean(_wide(suspects, "logged"))
    values = [*STORED_MEASURES, "created_at"]
    new = corrected.join(suspects.select("run_id"), "run_id", "left_semi").select("run_id", F.struct("station_id", *values).alias("new"))
    both = new.join(logged.select("run_id", F.struct("station_id", *values).alias("old")), "run_id", "full")
    change = (F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed")
              .when(~F.struct(*(F.col("new")[v] for v in values)).eqNullSafe(F.struct(*(F.col("old")[v] for v in values))), "changed"))
    return both.withColumn("change", change).where("change is not null").select(
        "run_id", F.coalesce("new.station_id", "old.station_id").alias("station_id"), "change", *(F.col("new")[v].alias(v) for v in values))
