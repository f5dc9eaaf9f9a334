"""Idempotent table-writing jobs over plain Parquet folders.

* ``append_weather`` and ``ingest_submissions`` append new rows to a stored
  table with ids after its largest id.  The appended table keeps the natural
  key (``run_id`` or ``submission_id``), which is both the record of what was
  appended and the guard that keeps a rerun from adding a row twice.

All appends are partitioned by the UTC date of their time column and sorted
by time within files, so time-range queries prune folders and row groups.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom import schemas
from weatherloom.functions.timecols import utc_date
from weatherloom.operators.sequence import running_count
from weatherloom.operators.submissions import assign_defaults, enforce_schema, parse_submissions
from weatherloom.session import cut_lineage

WEATHER_COLUMNS = schemas.WEATHER.fieldNames()


def try_read(spark: SparkSession, path: str, table: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    If ``path`` names only some folders of a partitioned table, ``table`` is the table's own folder.
    """
    try:
        return spark.read.option("basePath", table or path).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _next_load(existing: DataFrame | None) -> int:
    if existing is None:
        return 1
    value = existing.select(F.max("load_id")).first()[0]
    return (value or 0) + 1


def _append(spark: SparkSession, new_rows: DataFrame, target: str, key: str, last_id, order: list[str],
            ts: str) -> DataFrame:
    """Number ``new_rows`` after ``last_id`` in ``order`` and append them to ``target`` as one load."""
    existing = try_read(spark, target)
    if existing is not None:
        new_rows = new_rows.join(existing.select(key), key, "left_anti")
        stored = existing.select(F.max("id")).scalar()
        last_id = F.greatest(F.coalesce(last_id, F.lit(0)), F.coalesce(stored, F.lit(0)))
    load = _next_load(existing)
    numbered = running_count(new_rows, [], ts, [F.col(c) for c in order], name="_n")
    out = numbered.withColumn("id", F.coalesce(last_id, F.lit(0)).cast("long") + F.col("_n")).drop("_n")
    out = out.withColumn("load_id", F.lit(load)).withColumn("created_date", utc_date("created_at"))
    (out.repartitionByRange("created_at").sortWithinPartitions("created_date", "created_at")
     .write.mode("append").partitionBy("created_date").parquet(target))
    return spark.read.schema(out.schema).parquet(target).where(F.col("load_id") == load)


def append_weather(spark: SparkSession, clean: DataFrame, weather: DataFrame, target: str) -> DataFrame:
    """Append clean runs not appended before to ``target`` with ids after the stored maximum.

    Returns the rows this call added (weather columns plus ``run_id``); a
    second call on the same input adds and returns nothing.
    """
    rows = clean.select("run_id", "station_id", *schemas.MEASURES, "created_at")
    last_id = weather.select(F.max("id")).scalar()
    added = _append(spark, rows, target, "run_id", last_id, ["created_at", "run_id"], "created_at")
    return added.select(*WEATHER_COLUMNS, "run_id")


def ingest_submissions(spark: SparkSession, submissions: DataFrame, weather: DataFrame, target: str,
                       quarantine: str) -> DataFrame:
    """The insert endpoint as a batch job: accepted bodies appended after the stored ids.

    Returns the stored table after the job: the existing rows unchanged plus
    every appended row.  Rejected bodies are added to ``quarantine`` with
    their reason, once each.  Submissions already appended are skipped, so a rerun adds
    nothing.
    """
    enforced = cut_lineage(enforce_schema(parse_submissions(submissions.repartition("submission_id"))))
    rejected = enforced.where(F.col("reject_reason").isNotNull()).join(
        submissions.select("submission_id", "body"), "submission_id")
    known = try_read(spark, quarantine)
    if known is not None:
        rejected = rejected.join(known.select("submission_id"), "submission_id", "left_anti")
    rejected.write.mode("append").parquet(quarantine)
    accepted = enforced.where(F.col("reject_reason").isNull())
    last_id = weather.select(F.max("id")).scalar()
    existing = try_read(spark, target)
    if existing is not None:
        accepted = accepted.join(existing.select("submission_id"), "submission_id", "left_anti")
        last_id = F.greatest(F.coalesce(last_id, F.lit(0)),
                             F.coalesce(existing.select(F.max("id")).scalar(), F.lit(0)))
    rows = assign_defaults(accepted, last_id).withColumn("load_id", F.lit(_next_load(existing)))
    rows = rows.withColumn("created_date", utc_date("created_at"))
    (rows.repartitionByRange("created_at")
     .sortWithinPartitions("created_date", "created_at").write.mode("append").partitionBy("created_date")
     .parquet(target))
    appended = spark.read.schema(rows.schema).parquet(target).select(*WEATHER_COLUMNS)
    return weather.select(*WEATHER_COLUMNS).unionByName(appended)
