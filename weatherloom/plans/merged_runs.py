"""The merged run table: batches of cleaned runs, upserted by ``run_id`` and compacted into one table by date.

A store is a folder:

* ``parts/part=<name>``: the runs of one merge;
* ``merges``: one row for each merge, added when its part is whole;
* ``days/folder=<name>/created_date=<day>``: compacted runs;
* ``versions``: for each compaction, the folder that holds each day, and the last merge that it took in.

Readers take the latest version and the merges after it, so they never see half a
merge or half a compaction, and a stopped job is simply run again.  A compaction
writes only the days that new runs touch and takes over the other days' folders.
One job at a time may write to a store.  Folders that no version names any more
stay until a clean-up of the storage removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom import schemas
from weatherloom.functions.timecols import utc_date
from weatherloom.plans.cleaning import CLEAN_COLUMNS, clean_runs, write_time_partitioned
from weatherloom.plans.storage import try_read
from weatherloom.session import cut_lineage

RUNS = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("station_id", T.LongType()),
    *(T.StructField(name, kind) for name, kind in schemas.MEASURE_TYPES.items()),
    T.StructField("created_at", T.TimestampType()), T.StructField("median_temp", T.DoubleType()),
    T.StructField("outlier_count", T.IntegerType()), T.StructField("first_outlier", T.StringType()),
    T.StructField("status", T.StringType())])
VERSIONS = "version long, merged long, created_date date, folder string"


def _append(rows: DataFrame, path: str) -> None:
    """Add ``rows`` as one file, which readers see at once or not at all."""
    rows.coalesce(1).write.mode("append").parquet(path)


def _version(spark: SparkSession, store: str) -> tuple[int, int, dict]:
    """Number of the latest version, the last merge that it holds, and the folder of each day: a row for each day at most."""
    versions = try_read(spark, f"{store}/versions")
    if versions is None:
        return 0, 0, {}
    rows = versions.join(versions.agg(F.max("version").alias("version")), "version").collect()
    return rows[0].version, rows[0].merged, {r.created_date: r.folder for r in rows if r.created_date is not None}


def _days(spark: SparkSession, store: str, days: dict) -> DataFrame:
    """The compacted runs of ``days``; no other folder is listed or read."""
    if not days:
        return spark.createDataFrame([], RUNS).withColumn("created_date", F.lit(None).cast("date"))
    paths = [f"{store}/days/folder={folder}/created_date={day}" for day, folder in days.items()]
    layout = T.StructType([*RUNS, T.StructField("folder", T.StringType()), T.StructField("created_date", T.DateType())])
    return spark.read.schema(layout).option("basePath", f"{store}/days").parquet(*paths).drop("folder")


def _fresh(spark: SparkSession, store: str, merged: int) -> tuple[DataFrame | None, int]:
    """The runs of all merges after ``merged``, each as merged last, and the number of the last merge."""
    merges = try_read(spark, f"{store}/merges")
    waiting = [] if merges is None else merges.where(F.col("merge") > merged).collect()
    if not waiting:
        return None, merged
    layout = T.StructType([*RUNS, T.StructField("part", T.StringType())])
    parts = spark.read.schema(layout).option("basePath", f"{store}/parts").parquet(*(f"{store}/parts/part={m.part}" for m in waiting))
    rest = [c for c in CLEAN_COLUMNS if c != "run_id"]
    last = parts.join(merges, "part").groupBy("run_id").agg(F.max(F.struct("merge", *rest)).alias("run"))
    return last.select("run_id", *(F.col("run")[c].alias(c) for c in rest)), max(m.merge for m in waiting)


def merge_runs(spark: SparkSession, clean: DataFrame, store: str) -> None:
    """Upsert cleaned runs into ``store``; a run replaces the row that it had before."""
    merges, part = try_read(spark, f"{store}/merges"), uuid.uuid4().hex
    last = 0 if merges is None else merges.agg(F.max("merge")).first()[0]
    clean.select(*CLEAN_COLUMNS).write.parquet(f"{store}/parts/part={part}")
    _append(spark.createDataFrame([(last + 1, part)], "merge long, part string"), f"{store}/merges")


def read_runs(spark: SparkSession, store: str) -> DataFrame:
    """The merged table: each run once, as merged last."""
    _, merged, days = _version(spark, store)
    fresh, _ = _fresh(spark, store, merged)
    compacted = _days(spark, store, days).select(*CLEAN_COLUMNS)
    return compacted if fresh is None else compacted.join(fresh.select("run_id"), "run_id", "left_anti").unionByName(fresh)


def compact_runs(spark: SparkSession, store: str) -> None:
    """Take all merges since the last compaction into the table by date; without any, nothing is written."""
    version, merged, days = _version(spark, store)
    fresh, last = _fresh(spark, store, merged)
    if fresh is None:
        return
    fresh = cut_lineage(fresh)
    moved = _days(spark, store, days).select("run_id", "created_date").join(fresh.select("run_id"), "run_id", "left_semi")
    touched = {r[0] for r in moved.select("created_date").union(fresh.select(utc_date("created_at"))).distinct().collect()}
    old = _days(spark, store, {day: folder for day, folder in days.items() if day in touched}).select(*CLEAN_COLUMNS)
    rows, folder = old.join(fresh.select("run_id"), "run_id", "left_anti").unionByName(fresh), uuid.uuid4().hex
    write_time_partitioned(rows, f"{store}/days/folder={folder}")
    written = try_read(spark, f"{store}/days/folder={folder}")
    held = {} if written is None else {r[0]: folder for r in written.select("created_date").distinct().collect()}
    current = {day: where for day, where in days.items() if day not in touched} | held
    _append(spark.createDataFrame([(version + 1, last, day, where) for day, where in current.items()]
                                  or [(version + 1, last, None, None)], VERSIONS), f"{store}/versions")


def merge_batches(spark: SparkSession, raw_reads: DataFrame, store: str, bounds: Sequence,
                  after_batch: Callable[[int], None] = lambda number: None) -> DataFrame:
    """Clean the log batch by batch, split by ``received_at`` at ``bounds``, and merge each into ``store``.

    A run's rows arrive together, so the merged table equals the cleaned log whatever
    the split.  ``after_batch`` is called with the number of each batch merged.
    """
    for number, (lo, hi) in enumerate(zip([None, *bounds], [*bounds, None])):
        batch = raw_reads
        if lo is not None:
            batch = batch.where(F.col("received_at") >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            batch = batch.where(F.col("received_at") < F.lit(hi).cast("timestamp"))
        merge_runs(spark, clean_runs(batch), store)
        after_batch(number)
    return read_runs(spark, store)
