"""Streaming versions of the collector and endpoint jobs.

Each job reads a landing folder of Parquet files as a stream with the
declared schema and processes micro-batches with ``foreachBatch`` into
:class:`BatchStore` tables, so a restart from the checkpoint replays at most
the unfinished batch and rewrites the same folders.  ``drain`` runs a job
with ``availableNow`` and returns when everything landed so far is processed;
``start`` runs it on a processing-time trigger (ten minutes by default, the
collector's cadence).

Attempt history is kept by hour of arrival.  A run's rows share one arrival
time, so its earlier rows (and the originals of repeated rows) are found by
reading only the hours in which the rows of the current batch arrived.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherloom import schemas
from weatherloom.functions.payloads import canonical_sensor
from weatherloom.functions.stats import SUMMARY_MEASURES
from weatherloom.functions.timecols import utc_date, utc_day_start, utc_hour
from weatherloom.operators.attempts import MAX_TRIES, flag_attempts, tasks_for
from weatherloom.operators.deliveries import delivery_outcomes
from weatherloom.operators.extract import with_readings
from weatherloom.operators.submissions import enforce_schema, parse_submissions
from weatherloom.plans.cleaning import CLEAN_COLUMNS, split_clean, stages_of
from weatherloom.streaming.store import ArrivalStore, BatchStore
from weatherloom.session import cut_lineage

COLLECTOR_TRIGGER = "10 minutes"
#: Ids set aside for each micro-batch, so that none has to look up the last id of those before.
IDS_PER_BATCH = 2 ** 32


@dataclass
class StreamPaths:
    """Folders of one streaming job: its checkpoint and its output tables."""

    root: str

    def __post_init__(self):
        self.checkpoint = os.path.join(self.root, "_checkpoint")

    def store(self, name: str) -> BatchStore:
        return BatchStore(os.path.join(self.root, name))

    def arrivals(self, name: str) -> ArrivalStore:
        return ArrivalStore(os.path.join(self.root, name))


def read_landing(spark: SparkSession, landing: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder of table ``name`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run(stream: DataFrame, process, paths: StreamPaths, available_now: bool = True,
        trigger: str = COLLECTOR_TRIGGER, mode: str = "append"):
    """Start ``process`` over ``stream``; with ``available_now`` wait until the landed data is done."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint).outputMode(mode)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()


# Attempt history ---------------------------------------------------------------------------------

def register_attempts(batch: DataFrame, batch_id: int, store: ArrivalStore) -> DataFrame:
    """Store a micro-batch's raw rows; return the history of its runs.

    The history holds every distinct stored row of the runs in this batch, with
    its readings and ``first_batch``, the batch that brought it first.  It is
    written once, so a job shuffles the log and reads its payloads once per batch.
    A larger batch is shared by more tasks, here and in all later steps over its runs.
    """
    raw_cols = schemas.RAW_READS.fieldNames()
    rows = batch.select(*raw_cols)
    store.write(rows, batch_id)
    stored = store.beside(rows)
    tasks = tasks_for(rows if stored is None else stored)
    if stored is None:
        history = rows.withColumn("batch", F.lit(batch_id))  # empty
    else:
        current = stored.where(F.col("batch") == batch_id)
        runs = current.select("run_id").repartition(tasks, "run_id").distinct()
        earlier = stored.where(F.col("batch") < batch_id).repartition(tasks, "run_id").join(runs, "run_id", "left_semi")
        history = current.unionByName(earlier)
    history = history.repartition(tasks, "run_id").groupBy(*raw_cols).agg(F.min("batch").alias("first_batch"))
    return cut_lineage(with_readings(history.withColumn("_canon", canonical_sensor(F.col("sensor")))))


def _attempts_of(history: DataFrame) -> DataFrame:
    """The attempt table of a history; rows of unknown sensors have no readings."""
    return flag_attempts(history.where(F.col("parsed").isNotNull()))


def _by_run(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` dealt out by run to as many tasks as ``history`` has.

    A stored history no longer says that it is partitioned by run, so each step over
    runs would have a shuffle of its own, into tasks that grow with the batch.  Tables
    dealt out like this are grouped and joined by run where they are.
    """
    return rows.repartition(history.rdd.getNumPartitions(), "run_id")


def _not_yet(rows: DataFrame, key: str, batch: DataFrame, batch_id: int, store: ArrivalStore, tasks: int) -> DataFrame:
    """``rows`` made from ``batch``, and dealt out by ``key`` to ``tasks``, whose ``key`` no earlier batch has put into ``store``."""
    stored = store.beside(batch)
    if stored is None:
        return rows
    return rows.join(stored.where(F.col("batch") < batch_id).select(key).repartition(tasks, key), key, "left_anti")


def _numbered(rows: DataFrame, last_id: int, batch_id: int, time: str, key: str, tasks: int) -> DataFrame:
    """``rows`` with ``id`` in order of ``time`` and ``key``, after ``last_id`` and all ids of earlier batches.

    Each of ``tasks`` sorts a range of the rows and counts them; ids start after the rows of the ranges before.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2 ** 33 - 1))  # without the partition's number
    rows = cut_lineage(rows.repartitionByRange(tasks, time, key).sortWithinPartitions(time, key)
                       .withColumns({"_range": F.spark_partition_id(), "_place": place}))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(before, F.lit(0)).alias("_before"))
    first = F.lit(last_id + batch_id * IDS_PER_BATCH + 1).cast("long")
    return rows.join(F.broadcast(ranges), "_range").withColumn("id", first + F.col("_before") + F.col("_place")).drop(
        "_range", "_place", "_before")


def _wide_of(history: DataFrame) -> DataFrame:
    """The wide rows of a history's runs, by as many tasks as the history has."""
    return stages_of(_by_run(_attempts_of(history), history)).wide


def _clean_of(history: DataFrame):
    return split_clean(_wide_of(history))


# Jobs --------------------------------------------------------------------------------------------

def stream_clean_runs(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Keep the cleaned run table current as attempt logs land.

    For each micro-batch the runs it touches are cleaned again from their
    whole stored history, and their rows replace earlier ones; a run that no
    longer qualifies gets a tombstone.  Overflowing runs go to a quarantine.
    """
    paths = StreamPaths(root)
    attempts, clean, quarantine = paths.arrivals("attempts"), paths.store("clean"), paths.store("quarantine")

    def process(batch: DataFrame, batch_id: int):
        history = register_attempts(batch, batch_id, attempts)
        accepted, rejected = split_clean(cut_lineage(_wide_of(history)))
        runs = _by_run(history.select("run_id"), history).distinct()
        rows = runs.join(_by_run(accepted, history).withColumn("present", F.lit(True)), "run_id", "left")
        rows = rows.withColumn("present", F.coalesce("present", F.lit(False)))
        clean.write(rows.withColumn("created_date", utc_date("created_at")), batch_id, partition_by="created_date")
        quarantine.write(rejected, batch_id)

    return run(read_landing(spark, landing, "raw_reads", files_per_batch), process, paths, available_now)


def read_clean_runs(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned run table kept by ``stream_clean_runs``."""
    latest = StreamPaths(root).store("clean").latest(spark, ["run_id"], [*CLEAN_COLUMNS[1:], "present"])
    return latest.where(F.col("present")).select(*CLEAN_COLUMNS)


def _moment_partials(df: DataFrame, keys) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, col in SUMMARY_MEASURES:
        x = F.col(col)
        aggs += [F.count(x).alias(f"{name}_n"), F.sum(x).alias(f"{name}_s"), F.sum(x * x).alias(f"{name}_q")]
    return df.groupBy(*keys).agg(*aggs)


def _moments_to_stats(partials: DataFrame, keys: list[str], dev: str = "dev") -> DataFrame:
    """Six statistics from summed counts, sums and sums of squares (exact in decimal until the root)."""
    aggs = []
    for name, _ in SUMMARY_MEASURES:
        aggs += [F.sum(f"{name}_n").alias(f"{name}_n"), F.sum(f"{name}_s").alias(f"{name}_s"),
                 F.sum(f"{name}_q").alias(f"{name}_q")]
    g = partials.groupBy(*keys).agg(*aggs)
    cols = []
    for name, _ in SUMMARY_MEASURES:
        n, s, q = F.col(f"{name}_n"), F.col(f"{name}_s"), F.col(f"{name}_q")
        spread = (n.cast("decimal(20,0)") * q - s * s).cast("double")
        cols += [F.when(n > 0, s.cast("double") / n).alias(f"{name}_avg"),
                 F.when(n > 0, F.sqrt(F.greatest(spread, F.lit(0.0))) / n).alias(f"{name}_{dev}")]
    return g.select(*keys, *cols)


def stream_weather_rollups(spark: SparkSession, landing: str, weather: DataFrame, root: str,
                           files_per_batch: int | None = None, available_now: bool = True):
    """Clean landing runs, append new ones to the stored table, and keep hourly and daily partials.

    The stored table's own partials are written once as batch ``-1``; each
    micro-batch appends runs not appended before (ids after every earlier id)
    and adds their partial sums per UTC hour and per station and UTC day, so
    late runs land in their own period whatever their arrival.
    """
    paths = StreamPaths(root)
    attempts, appended = paths.arrivals("attempts"), paths.arrivals("appended")
    hourly, daily = paths.store("hourly_partials"), paths.store("daily_partials")
    if hourly.read(spark) is None:
        hourly.write(_moment_partials(weather, [utc_hour("created_at").alias("hour")]), -1)
    if daily.read(spark) is None:
        daily.write(_moment_partials(weather, ["station_id", utc_day_start("created_at").alias("day")]), -1)
    base_max = weather.select(F.max("id")).first()[0] or 0

    def process(batch: DataFrame, batch_id: int):
        history = register_attempts(batch, batch_id, attempts)
        tasks = history.rdd.getNumPartitions()
        arrived = _by_run(history.select("run_id", "received_at"), history).groupBy("run_id").agg(
            F.min("received_at").alias("received_at"))
        accepted = _clean_of(history)[0].select("run_id", "station_id", *schemas.MEASURES, "created_at")
        new = cut_lineage(_not_yet(accepted, "run_id", history, batch_id, appended, tasks).join(arrived, "run_id"))
        added = _numbered(new, base_max, batch_id, "created_at", "run_id", tasks)
        appended.write(added, batch_id)
        hourly.write(_moment_partials(added, [utc_hour("created_at").alias("hour")]), batch_id)
        daily.write(_moment_partials(added, ["station_id", utc_day_start("created_at").alias("day")]), batch_id)

    return run(read_landing(spark, landing, "raw_reads", files_per_batch), process, paths, available_now)


def read_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    partials = StreamPaths(root).store("hourly_partials").read(spark)
    return _moments_to_stats(partials, ["hour"]).orderBy("hour")


def read_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    partials = StreamPaths(root).store("daily_partials").read(spark)
    return _moments_to_stats(partials, ["station_id", "day"]).orderBy("station_id", "day")


def stream_ingest_submissions(spark: SparkSession, landing: str, weather: DataFrame, root: str,
                              files_per_batch: int | None = None, available_now: bool = True):
    """The insert endpoint as a stream: typed rows appended with ids after every earlier id.

    Each batch has ids of its own, so a replay gives the same ones, and
    submissions already appended are skipped.
    """
    paths = StreamPaths(root)
    appended, quarantine = paths.arrivals("appended"), paths.store("quarantine")
    base_max = weather.select(F.max("id")).first()[0] or 0

    def process(batch: DataFrame, batch_id: int):
        enforced = cut_lineage(enforce_schema(parse_submissions(batch.repartition("submission_id"))))
        quarantine.write(enforced.where(F.col("reject_reason").isNotNull()).join(
            batch.select("submission_id", "body"), "submission_id"), batch_id)
        tasks = tasks_for(batch)
        ok = enforced.where(F.col("reject_reason").isNull()).repartition(tasks, "submission_id")
        ok = _not_yet(ok, "submission_id", batch, batch_id, appended, tasks)
        appended.write(_numbered(ok, base_max, batch_id, "received_at", "submission_id", tasks).select(
            "id", "submission_id", "station_id", *schemas.MEASURES, "received_at",
            F.coalesce("received_at", F.current_timestamp()).alias("created_at")), batch_id)

    return run(read_landing(spark, landing, "submissions", files_per_batch), process, paths, available_now)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The rows that ``stream_ingest_submissions`` appended."""
    df = StreamPaths(root).arrivals("appended").read(spark)
    if df is None:  # nothing was accepted so far
        df = spark.createDataFrame([], schemas.WEATHER).withColumn("submission_id", F.lit(None).cast("long"))
    return df.select("id", "submission_id", "station_id", *schemas.MEASURES, "created_at")


def stream_delivery_alerts(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None,
                           available_now: bool = True):
    """Per-hour delivery counts and failures from the delivery log stream, as summable partials."""
    paths = StreamPaths(root)
    partials = paths.store("partials")

    def process(batch: DataFrame, batch_id: int):
        outcomes = delivery_outcomes(batch)
        partials.write(outcomes.groupBy(utc_hour("sent_at").alias("hour")).agg(
            F.count(F.lit(1)).alias("total"), F.count_if(F.col("outcome") != "ok").alias("failed")), batch_id)

    return run(read_landing(spark, landing, "deliveries", files_per_batch), process, paths, available_now)


def read_delivery_alerts(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    df = StreamPaths(root).store("partials").read(spark)
    g = df.groupBy("hour").agg(F.sum("total").alias("total"), F.sum("failed").alias("failed"))
    rate = F.col("failed") / F.col("total")
    return g.select("hour", "total", "failed", rate.alias("failure_rate"), (rate > threshold).alias("alert"))


def stream_log_counters(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None,
                        available_now: bool = True):
    """Counters over newly logged attempts: hourly sensor failures, station last-seen, outlier shares.

    Repeated rows are counted once, however late they come.  Outlier shares
    add the change of each touched run's clean row (new minus previous
    version), so they always equal the batch result over the cleaned runs.
    """
    paths = StreamPaths(root)
    attempts = paths.arrivals("attempts")
    failures, seen, shares = paths.store("failures"), paths.store("last_seen"), paths.store("outlier_shares")

    def process(batch: DataFrame, batch_id: int):
        history = register_attempts(batch, batch_id, attempts)
        new_rows, older = history.where(F.col("first_batch") == batch_id), history.where(F.col("first_batch") < batch_id)
        flagged = _attempts_of(new_rows).where(F.col("attempt") <= MAX_TRIES)
        failures.write(flagged.groupBy("station_id", "sensor", utc_hour("read_at").alias("hour")).agg(
            F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("parsed")).alias("unparsed"),
            F.count_if(F.col("parsed") & ~F.col("sane")).alias("insane")), batch_id)
        known_runs = _by_run(older.select("run_id"), history).distinct()
        fresh_runs = _by_run(new_rows.select("station_id", "run_id"), history).distinct().join(known_runs, "run_id", "left_anti")
        per_station = new_rows.groupBy("station_id").agg(
            F.max("read_at").alias("last_read_at"), F.max("received_at").alias("last_received_at"),
            F.max(F.struct("read_at", "run_id")).alias("last"))
        run_counts = fresh_runs.groupBy("station_id").agg(F.count(F.lit(1)).alias("runs"))
        seen.write(per_station.join(run_counts, "station_id", "left"), batch_id)
        new_clean, old_clean = _clean_of(history)[0], _clean_of(older)[0]

        def contrib(df, sign):
            return df.select("station_id", utc_hour("created_at").alias("hour"), F.lit(sign).alias("runs"),
                             (F.when(F.col("outlier_count") > 0, 1).otherwise(0) * sign).alias("outlier_runs"))
        delta = contrib(new_clean, 1).unionByName(contrib(old_clean, -1))
        shares.write(delta.groupBy("station_id", "hour").agg(F.sum("runs").alias("runs"),
                                                             F.sum("outlier_runs").alias("outlier_runs")), batch_id)

    return run(read_landing(spark, landing, "raw_reads", files_per_batch), process, paths, available_now)


def read_sensor_failures_hourly(spark: SparkSession, root: str) -> DataFrame:
    df = StreamPaths(root).store("failures").read(spark)
    g = df.groupBy("station_id", "sensor", "hour").agg(*[F.sum(c).alias(c) for c in ("attempts", "unparsed", "insane")])
    return g.withColumn("fail_rate", (F.col("unparsed") + F.col("insane")) / F.col("attempts"))


def read_station_last_seen(spark: SparkSession, root: str) -> DataFrame:
    df = StreamPaths(root).store("last_seen").read(spark)
    g = df.groupBy("station_id").agg(F.max("last_read_at").alias("last_read_at"),
                                     F.max("last_received_at").alias("last_received_at"),
                                     F.max("last").alias("last"), F.sum(F.coalesce("runs", F.lit(0))).alias("runs"))
    return g.select("station_id", "last_read_at", "last_received_at", F.col("last.run_id").alias("last_run_id"),
                    F.col("runs").cast("long").alias("runs"))


def read_outlier_share_hourly(spark: SparkSession, root: str) -> DataFrame:
    df = StreamPaths(root).store("outlier_shares").read(spark)
    g = df.groupBy("station_id", "hour").agg(F.sum("runs").cast("long").alias("runs"),
                                             F.sum("outlier_runs").cast("long").alias("outlier_runs"))
    g = g.where(F.col("runs") > 0)
    return g.withColumn("share", F.col("outlier_runs") / F.col("runs"))


__all__ = ["stream_clean_runs", "stream_weather_rollups", "stream_ingest_submissions", "stream_delivery_alerts",
           "stream_log_counters", "read_clean_runs", "read_weather_hourly", "read_weather_daily",
           "read_ingested", "read_delivery_alerts", "read_sensor_failures_hourly", "read_station_last_seen",
           "read_outlier_share_hourly"]
