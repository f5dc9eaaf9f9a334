"""The collector's retry, cross-check and row-building logic as grouped queries.

The collector reads each sensor up to three times per call, keeps the first
sane reading (else the last parsed one), re-reads sensors whose temperature
disagrees with the run median, and sends one wide row per run.  Here those
loops become aggregations over logged attempts, keyed by ``run_id``.  A run
holds at most a few dozen attempts, so grouping by run never concentrates
work; every step after the first shuffle on ``run_id`` reuses that
partitioning.

A reading is always carried as one struct, so temperature, humidity,
pressure and read time come from the same attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherloom.functions.payloads import SENSOR_ORDER
from weatherloom.schemas import SENSORS

OUTLIER_THRESHOLD = 5.0
"""Degrees a sensor may differ from its run's median before it counts as an outlier."""

READING = ["read_at", "temperature", "humidity", "pressure"]


def _reading():
    return F.struct(*[F.col(c) for c in READING])


def _sensor_pos():
    expr = F.lit(None).cast("int")
    for name, pos in reversed(list(SENSOR_ORDER.items())):
        expr = F.when(F.col("sensor") == name, F.lit(pos)).otherwise(expr)
    return expr


def resolve_attempts(attempts: DataFrame) -> DataFrame:
    """One row per (run_id, sensor, call_seq): first sane attempt, else last parsed, else none.

    ``attempts`` is ``pick_usable`` output.  ``resolution`` is ``sane``,
    ``fallback`` or ``failed``.
    """
    g = attempts.groupBy("run_id", "sensor", "call_seq").agg(
        F.max("station_id").alias("station_id"),
        F.min(F.when(F.col("sane"), F.struct(F.col("attempt"), _reading().alias("r")))).alias("_sane"),
        F.max(F.when(F.col("parsed"), F.struct(F.col("attempt"), _reading().alias("r")))).alias("_parsed"))
    resolution = (F.when(F.col("_sane").isNotNull(), F.lit("sane"))
                  .when(F.col("_parsed").isNotNull(), F.lit("fallback")).otherwise(F.lit("failed")))
    chosen = F.coalesce(F.col("_sane.r"), F.col("_parsed.r"))
    return g.select("run_id", "station_id", "sensor", "call_seq",
                    *[chosen[c].alias(c) for c in READING], resolution.alias("resolution"))


def latest_readings(resolved: DataFrame) -> DataFrame:
    """Per (run_id, sensor), the reading of the latest call that produced one.

    A failed re-read keeps the earlier reading; a fallback re-read replaces a
    sane one.  Sensors whose calls all failed give no row.
    """
    pick = F.max(F.when(F.col("resolution") != "failed",
                        F.struct("call_seq", *READING, "resolution")))
    g = resolved.groupBy("run_id", "sensor").agg(F.max("station_id").alias("station_id"), pick.alias("_r"))
    return g.where(F.col("_r").isNotNull()).select(
        "run_id", "station_id", "sensor", F.col("_r.call_seq").alias("call_seq"),
        *[F.col(f"_r.{c}").alias(c) for c in READING], F.col("_r.resolution").alias("resolution"))


def complete_runs(resolved: DataFrame) -> DataFrame:
    """Runs whose three sensors all gave a reading on their first call."""
    first_ok = (F.col("call_seq") == 1) & (F.col("resolution") != "failed")
    g = resolved.groupBy("run_id").agg(
        F.max("station_id").alias("station_id"),
        F.count_distinct(F.when(first_ok, F.col("sensor"))).cast("int").alias("first_call_ok_sensors"),
        F.count(F.lit(1)).cast("int").alias("n_calls"))
    return g.where(F.col("first_call_ok_sensors") == len(SENSORS))


def complete_flag(resolved: DataFrame) -> DataFrame:
    """Add ``complete`` to resolved calls with a window per run (no shuffle after one by run_id)."""
    first_ok = (F.col("call_seq") == 1) & (F.col("resolution") != "failed")
    run = Window.partitionBy("run_id")
    ok = F.size(F.collect_set(F.when(first_ok, F.col("sensor"))).over(run))
    return resolved.withColumn("complete", ok == len(SENSORS))


def final_readings(resolved: DataFrame) -> DataFrame:
    """Latest readings of complete runs, with the run median and outlier flags."""
    latest = latest_readings(complete_flag(resolved).where(F.col("complete")).drop("complete"))
    return flag_outliers_of(latest)


def flag_outliers_of(latest: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Add ``median_temp``, ``n_temps``, ``deviation`` and ``outlier`` to a run's latest readings.

    The lower median of the run's non-null temperatures: element ``ceil(n/2 - 1)``
    of the sorted list.  A run has one row per sensor, so the list is bounded.
    """
    run = Window.partitionBy("run_id")
    temps = F.array_sort(F.collect_list("temperature").over(run))
    df = latest.withColumn("_temps", temps).withColumn("n_temps", F.size("_temps").cast("int"))
    idx = F.ceil(F.col("n_temps") / 2.0 - 1).cast("int")
    df = df.withColumn("median_temp", F.when(F.col("n_temps") > 0, F.element_at("_temps", idx + 1)))
    deviation = F.abs(F.col("temperature") - F.col("median_temp"))
    return (df.withColumn("deviation", deviation)
            .withColumn("outlier", F.coalesce(deviation > F.lit(threshold), F.lit(False))).drop("_temps"))


def sensor_median(finals: DataFrame) -> DataFrame:
    """Lower median of each complete run's final temperatures, with their count."""
    return finals.groupBy("run_id").agg(F.max("median_temp").alias("median_temp"),
                                        F.max("n_temps").alias("n_temps"))


def flag_outliers(finals: DataFrame) -> DataFrame:
    """Each final reading of a complete run with its deviation from the run median."""
    return finals.select("run_id", "sensor", "temperature", "median_temp", "deviation", "outlier")


def _consensus_aggs():
    first = F.min(F.when(F.col("outlier"), F.struct(_sensor_pos().alias("p"), F.col("sensor").alias("s"))))
    count = F.sum(F.col("outlier").cast("int")).cast("int")
    return [F.max("median_temp").alias("median_temp"), count.alias("outlier_count"),
            first["s"].alias("first_outlier")]


def _status():
    return F.when(F.col("outlier_count") == 0, F.lit("agreed")).otherwise(F.lit("outlier_kept"))


def run_consensus(finals: DataFrame) -> DataFrame:
    """One row per complete run: median, outlier count, first outlier in sensor order, status."""
    g = finals.groupBy("run_id").agg(*_consensus_aggs())
    return g.withColumn("status", _status())


def _pivot_aggs():
    def of(sensor, c):
        return F.max(F.when(F.col("sensor") == sensor, F.col(c)))
    return [F.max("station_id").alias("station_id"),
            of("DS1820", "temperature").alias("ds1820_temp"),
            of("AM2302", "temperature").alias("am2302_temp"),
            of("AM2302", "humidity").alias("am2302_humidity"),
            of("BMP180", "temperature").alias("bmp180_temp"),
            of("BMP180", "pressure").alias("bmp180_pressure"),
            F.max("read_at").alias("created_at")]


def pivot_runs(finals: DataFrame) -> DataFrame:
    """One wide row of five unrounded measures per complete run; created_at is the latest read."""
    return finals.groupBy("run_id").agg(*_pivot_aggs())


def runs_wide(finals: DataFrame) -> DataFrame:
    """Pivot and consensus of each complete run in a single aggregation."""
    g = finals.groupBy("run_id").agg(*_pivot_aggs(), *_consensus_aggs())
    return g.withColumn("status", _status())


def sensor_table(spark: SparkSession) -> DataFrame:
    """The three known sensors with their position; a fixed three-row dimension."""
    return spark.createDataFrame([(s, p) for s, p in SENSOR_ORDER.items()], "sensor string, sensor_pos int")


def failure_report(attempts: DataFrame, tries: int = 3) -> DataFrame:
    """Per sensor: failed reads, failed sanity checks, fallbacks, aborts and outliers.

    One pass over the usable attempts (``pick_usable`` output, partitioned by
    run): the call aggregate that resolves each call also counts its failed
    and insane attempts up to the first sane one (the collector stops trying
    there), the per-sensor aggregate of each run keeps the final reading and
    the abort flag, a window per run gives completeness and the median, and
    one small aggregate per sensor adds everything up.
    """
    def at(k, cond):
        return F.max(F.when(F.col("attempt") == k, cond.cast("int")))
    calls = attempts.groupBy("run_id", "sensor", "call_seq").agg(
        F.min(F.when(F.col("sane"), F.struct(F.col("attempt"), _reading().alias("r")))).alias("_sane"),
        F.max(F.when(F.col("parsed"), F.struct(F.col("attempt"), _reading().alias("r")))).alias("_parsed"),
        *[at(k, ~F.col("parsed")).alias(f"_fr{k}") for k in range(1, tries + 1)],
        *[at(k, F.col("parsed") & ~F.col("sane")).alias(f"_fs{k}") for k in range(1, tries + 1)])
    stop = F.col("_sane.attempt")

    def counted(prefix):
        total = F.lit(0)
        for k in range(1, tries + 1):
            total = total + F.when(stop.isNull() | (F.lit(k) <= stop), F.coalesce(F.col(f"{prefix}{k}"), F.lit(0))
                                   ).otherwise(F.lit(0))
        return total
    resolution = (F.when(F.col("_sane").isNotNull(), F.lit("sane"))
                  .when(F.col("_parsed").isNotNull(), F.lit("fallback")).otherwise(F.lit("failed")))
    calls = calls.select("run_id", "sensor", "call_seq", resolution.alias("resolution"),
                         F.coalesce(F.col("_sane.r"), F.col("_parsed.r")).alias("r"),
                         counted("_fr").alias("failed_reads"), counted("_fs").alias("failed_sanity"))
    ok = F.col("resolution") != "failed"
    per_sensor = calls.groupBy("run_id", "sensor").agg(
        F.max(F.when(ok, F.struct("call_seq", F.col("r.temperature").alias("temperature")))).alias("_last"),
        F.max(((F.col("call_seq") == 1) & ok).cast("int")).alias("_first_ok"),
        F.max(((F.col("call_seq") == 1) & ~ok).cast("int")).alias("_abort"),
        F.sum((F.col("resolution") == "fallback").cast("int")).alias("_fallbacks"),
        F.sum("failed_reads").alias("_failed_reads"), F.sum("failed_sanity").alias("_failed_sanity"))
    run = Window.partitionBy("run_id")
    complete = F.sum("_first_ok").over(run) == len(SENSORS)
    temp = F.when(F.col("_complete") & F.col("_last").isNotNull(), F.col("_last.temperature"))
    df = per_sensor.withColumn("_complete", complete).withColumn("temperature", temp)
    temps = F.array_sort(F.collect_list("temperature").over(run))
    n = F.size(temps)
    median = F.when(n > 0, F.element_at(temps, F.ceil(n / 2.0 - 1).cast("int") + 1))
    df = df.withColumn("_median", median)
    outlier = F.coalesce(F.abs(F.col("temperature") - F.col("_median")) > F.lit(OUTLIER_THRESHOLD), F.lit(False))
    df = df.withColumn("_outlier", F.col("_complete") & F.col("_last").isNotNull() & outlier)
    counts = df.groupBy("sensor").agg(
        F.sum("_failed_reads").alias("failed_reads"), F.sum("_failed_sanity").alias("failed_sanity"),
        F.sum("_fallbacks").alias("fallbacks"), F.sum("_abort").alias("aborts"),
        F.sum(F.col("_outlier").cast("int")).alias("outliers"))
    base = sensor_table(attempts.sparkSession)
    out = base.join(counts, "sensor", "left")
    names = ["failed_reads", "failed_sanity", "fallbacks", "aborts", "outliers"]
    return out.orderBy("sensor_pos").select("sensor", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                        for c in names])


def aborted_runs(known_attempts: DataFrame, raw_runs: DataFrame, tries: int = 3) -> DataFrame:
    """Runs the collector abandoned, with the first sensor whose first call gave nothing.

    ``known_attempts`` is the attempt table (distinct rows of known sensors,
    every attempt number, partitioned by run) and ``raw_runs`` one row per
    logged run with its station.  One chain of aggregations on the run
    partitioning: per attempt key (keeping the row count, latest read and the
    row that counts for the key), per call, then per run.
    """
    pick = F.min(F.struct(F.col("payload").isNull().alias("_no_payload"), F.col("payload"), F.col("read_at"),
                          F.col("parsed")))
    keys = known_attempts.groupBy("run_id", "sensor", "call_seq", "attempt").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("read_at").alias("_last"), pick.alias("_pick"))
    usable = F.col("attempt").between(1, tries)
    calls = keys.groupBy("run_id", "sensor", "call_seq").agg(
        F.sum("_rows").alias("_rows"), F.max("_last").alias("_last"),
        F.max((usable & F.col("_pick.parsed")).cast("int")).alias("_ok"))
    first_ok = (F.col("call_seq") == 1) & (F.col("_ok") == 1)
    runs = calls.groupBy("run_id").agg(
        F.sum("_rows").alias("n_attempts"), F.max("_last").alias("last_read_at"),
        *[F.max(F.when(first_ok & (F.col("sensor") == s), F.lit(True))).alias(f"_ok{i}")
          for i, s in enumerate(SENSORS)])
    df = raw_runs.join(runs, "run_id", "left")
    abort = F.lit(None).cast("string")
    for i, s in reversed(list(enumerate(SENSORS))):
        abort = F.when(F.col(f"_ok{i}").isNull(), F.lit(s)).otherwise(abort)
    return df.select("run_id", "station_id", abort.alias("abort_sensor"),
                     F.coalesce(F.col("n_attempts"), F.lit(0)).cast("long").alias("n_attempts"),
                     "last_read_at").where(F.col("abort_sensor").isNotNull())
