"""What the attempt log tells about the collector itself: its settings, and logs that break its reading order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.payloads import SENSOR_ORDER
from weatherloom.operators.attempts import MAX_TRIES, pick_usable
from weatherloom.schemas import SENSORS


def collector_settings_report(attempts: DataFrame, tries: Sequence[int] = (1, 2, 3),
                              limits: Sequence[int] = tuple(range(1, 11))) -> DataFrame:
    """For each number of ``tries`` and each deviation limit in degrees: reads spent, and complete, fallback and disagreeing runs.

    ``attempts`` is the attempt table, partitioned by run.  One pass answers the whole
    grid: an attempt counts for every setting with as many tries or more, and each run
    keeps its largest deviation from the median, which all limits are compared with.
    A pair of settings without any run has a row of zeros.
    """
    keyed = pick_usable(attempts, max(tries)).withColumn(
        "tries", F.explode(F.filter(F.array(*map(F.lit, tries)), lambda t: t >= F.col("attempt"))))
    calls = keyed.groupBy("run_id", "sensor", "call_seq", "tries").agg(
        F.min(F.when(F.col("sane"), F.struct("attempt", "temperature"))).alias("sane"),
        F.max(F.when(F.col("parsed"), F.struct("attempt", "temperature"))).alias("parsed"), F.count("*").alias("reads"))
    found = F.coalesce("sane", "parsed")
    final = F.max(F.when(found.isNotNull(), F.struct(
        "call_seq", F.isnull("sane").alias("fallback"), found["temperature"].alias("temperature"))))
    sensors = calls.groupBy("run_id", "sensor", "tries").agg(
        final.alias("final"), F.max((F.col("call_seq") == 1) & found.isNotNull()).alias("first_ok"), F.sum("reads").alias("reads"))
    temps = F.array_sort(F.collect_list("final.temperature"))
    runs = sensors.groupBy("run_id", "tries").agg(
        F.sum("reads").alias("reads"), (F.count_if("first_ok") == len(SENSORS)).alias("complete"),
        F.max("final.fallback").alias("fallback"), temps.alias("temps"))
    median = F.get("temps", F.ceil(F.size("temps") / 2 - 1).cast("int"))
    widest = F.greatest(F.element_at("temps", -1) - median, median - F.get("temps", F.lit(0)))
    runs = runs.withColumn("widest", F.when(F.size("temps") > 0, widest))
    counts = runs.groupBy("tries").agg(
        F.sum("reads").alias("reads"), F.count_if("complete").alias("complete"),
        F.count_if(F.col("complete") & F.col("fallback")).alias("fallback"),
        F.array(*(F.count_if(F.col("complete") & (F.col("widest") > limit)) for limit in limits)).alias("disagreeing"))
    grid = attempts.sparkSession.createDataFrame(
        [(t, limit, place) for t in tries for place, limit in enumerate(limits)], "tries int, max_deviation int, place int")
    return grid.join(counts, "tries", "left").select(
        "tries", "max_deviation", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("reads", "complete", "fallback")),
        F.coalesce(F.get("disagreeing", F.col("place")), F.lit(0)).cast("long").alias("disagreeing")).orderBy("tries", "max_deviation")


def audit_run_logs(attempts: DataFrame) -> DataFrame:
    """Runs whose log breaks the collector's reading order, with the number of calls that show each problem.

    ``attempts`` is the attempt table, partitioned by run.  The collector numbers calls and
    tries from 1, stops a call at the first sane reading or the third try, and stops
    the run when a first call gives nothing.  So these are signs of lost log rows, or of
    payloads that the readers can't read:

    * ``gap``: a try or the sensor's call before is missing;
    * ``after_sane``: a try after a sane one;
    * ``beyond_tries``: a fourth try;
    * ``stopped_early``: no sane reading, yet fewer than three tries;
    * ``after_abort``: a call that the collector should not have made any more.

    All steps run within the partitioning by run.
    """
    row = F.struct(F.isnull("payload").alias("none"), "payload", "read_at", "parsed")
    tries = attempts.groupBy("run_id", "sensor", "call_seq", "attempt").agg(
        F.max("station_id").alias("station_id"), F.max("sane").alias("sane"), F.min(row).alias("row"))
    attempt = F.col("attempt")
    calls = tries.groupBy("run_id", "sensor", "call_seq").agg(
        F.max("station_id").alias("station_id"), F.max("attempt").alias("last"), F.count_if(attempt >= 1).alias("tries"),
        F.min(F.when(F.col("sane"), attempt)).alias("first_sane"),
        F.max(attempt.between(1, MAX_TRIES) & F.col("row.parsed")).alias("ok"))
    run = Window.partitionBy("run_id")
    before = F.lag("call_seq").over(Window.partitionBy("run_id", "sensor").orderBy("call_seq"))
    position = F.element_at(F.create_map(*(F.lit(x) for pair in SENSOR_ORDER.items() for x in pair)), F.col("sensor"))
    answered = F.collect_set(F.when((F.col("call_seq") == 1) & F.col("ok"), position)).over(run)
    calls = calls.withColumns({"before": before, "position": position, "answered": answered}).withColumn(
        "abort", F.array_min(F.array_except(F.array(*map(F.lit, SENSOR_ORDER.values())), "answered")))

    def when(problem: str, condition: Column) -> Column:
        return F.when(condition, problem)

    last, call = F.col("last"), F.col("call_seq")
    problems = F.array(
        when("gap", (last > F.col("tries")) | ((call >= 2) & ~F.col("before").eqNullSafe(call - 1))),
        when("after_sane", last > F.col("first_sane")),
        when("beyond_tries", last > MAX_TRIES),
        when("stopped_early", F.isnull("first_sane") & (last < MAX_TRIES)),
        when("after_abort", (F.col("abort") >= 0) & ((call > 1) | (F.col("position") > F.col("abort")))))
    return calls.select("run_id", "station_id", F.explode(F.array_compact(problems)).alias("problem")) \
        .groupBy("run_id", "problem").agg(F.max("station_id").alias("station_id"), F.count("*").alias("calls")) \
        .select("run_id", "station_id", "problem", "calls")
