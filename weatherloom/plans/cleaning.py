"""The collector as a batch job: raw attempt logs to one typed row per complete run.

Plan: one shuffle of the log on ``run_id``; then exact-copy removal,
recognisers and range checks (narrow), attempt resolution, completeness,
final readings, median and consensus, and the wide row all run inside that
partitioning (each run's rows sit in one task, and a run holds at most a few
dozen rows).  Values are then fitted to the stored decimal types; a run whose
value does not fit is quarantined instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.stored import overflow_expr
from weatherloom.functions.timecols import utc_date
from weatherloom.operators.attempts import attempt_table, pick_usable
from weatherloom.operators.resolve import final_readings, resolve_attempts, runs_wide
from weatherloom.schemas import MEASURE_TYPES
from weatherloom.session import cut_lineage

CLEAN_COLUMNS = ["run_id", "station_id", *MEASURE_TYPES, "created_at", "median_temp", "outlier_count",
                 "first_outlier", "status"]


@dataclass
class RunStages:
    """Intermediate tables of the collector job, all partitioned by ``run_id``."""

    all_attempts: DataFrame
    attempts: DataFrame
    resolved: DataFrame
    finals: DataFrame
    wide: DataFrame


def run_stages(raw_reads: DataFrame, materialize: bool = False) -> RunStages:
    """Build the per-run stages after a single shuffle on ``run_id``.

    With ``materialize=True`` the attempt table (every distinct attempt of a
    known sensor, recognised and flagged) is checkpointed once to the shared
    checkpoint folder.  Queries that branch into several aggregates then read
    it instead of scanning and recognising the log once per branch; the
    checkpoint keeps the ``run_id`` partitioning, so no branch shuffles again.
    """
    all_attempts = attempt_table(raw_reads, by_run=True)
    if materialize:
        all_attempts = cut_lineage(all_attempts)
    return stages_of(all_attempts)


def stages_of(all_attempts: DataFrame) -> RunStages:
    """The per-run stages of an attempt table that is partitioned by ``run_id``."""
    attempts = pick_usable(all_attempts)
    resolved = resolve_attempts(attempts)
    finals = final_readings(resolved)
    return RunStages(all_attempts, attempts, resolved, finals, runs_wide(finals))


def fit_stored_types(df: DataFrame) -> DataFrame:
    """Round measures half away from zero to their stored scale; add ``overflow``."""
    df = df.withColumn("overflow", overflow_expr())
    for c, t in MEASURE_TYPES.items():
        df = df.withColumn(c, F.col(c).try_cast(t))
    return df


def enforce_stored_types(df: DataFrame) -> DataFrame:
    """Fit rows of the stored table's shape to its types and mark the ones it would refuse.

    Adds ``rejected``: true when a measure overflows its type after rounding
    or ``created_at`` is null (the stored column is never null).  Rejected rows
    keep null in overflowing columns, so one bad row never fails a batch.
    """
    fitted = fit_stored_types(df)
    return fitted.withColumn("rejected", F.col("overflow") | F.col("created_at").isNull()).drop("overflow")


def split_clean(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in stored types, quarantined runs with their unrounded values)."""
    flagged = wide.withColumn("overflow", overflow_expr())
    rejected = flagged.where(F.col("overflow")).drop("overflow").withColumn("reason", F.lit("overflow"))
    accepted = fit_stored_types(flagged.where(~F.col("overflow")).drop("overflow")).drop("overflow")
    return accepted.select(*CLEAN_COLUMNS), rejected


def clean_runs(raw_reads: DataFrame) -> DataFrame:
    """One typed, validated wide row per complete run whose values fit the stored types."""
    return split_clean(run_stages(raw_reads).wide)[0]


def write_time_partitioned(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows partitioned by UTC date of ``created_at``, sorted by time inside each file.

    Range partitioning on ``created_at`` gives balanced tasks that each cover a
    short time span, so no single busy date lands in one task and row-group
    statistics stay tight for time-range scans.  Sorting by date first meets
    the writer's own ordering on the partition column, so it adds no sort.
    """
    (df.withColumn("created_date", utc_date("created_at"))
     .repartitionByRange("created_at").sortWithinPartitions("created_date", "created_at")
     .write.mode(mode).partitionBy("created_date").parquet(path))


def write_clean_runs(raw_reads: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Write clean runs partitioned by UTC date of ``created_at`` and quarantine overflowing runs.

    Both writes overwrite their folders, so rerunning the job gives the same
    tables.  The per-run result is checkpointed once to the shared checkpoint
    folder so both outputs, and the returned accepted rows, read it without
    recomputing the log.
    """
    wide = cut_lineage(run_stages(raw_reads).wide)
    accepted, rejected = split_clean(wide)
    write_time_partitioned(accepted, out_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return accepted
