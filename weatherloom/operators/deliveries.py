"""Reconciliation of the station's delivery log with its runs.

The collector posts each run's row to the insert endpoint and logs the
response body; these operators classify the responses and match them back to
the runs in the attempt log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.payloads import response_outcome
from weatherloom.functions.timecols import utc_date, utc_hour


def delivery_outcomes(deliveries: DataFrame) -> DataFrame:
    """Classify each response: transport_failed, undecodable, api_error or ok."""
    return deliveries.select("delivery_id", "run_id", "sent_at", response_outcome(F.col("response")).alias("outcome"))


def delivery_audit(complete: DataFrame, run_stations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per complete run or delivered run_id: deliveries, ok deliveries and a status.

    ``orphan`` when the run has no logged attempts, else ``delivered``,
    ``failed`` or ``not_sent``.  ``run_stations`` is one row per logged run.
    """
    per_run = outcomes.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_deliveries"),
                                             F.count_if(F.col("outcome") == "ok").alias("n_ok"))
    ids = complete.select("run_id").unionByName(per_run.select("run_id")).distinct()
    df = ids.join(per_run, "run_id", "left").join(run_stations.withColumn("_logged", F.lit(True)), "run_id", "left")
    n, ok = F.coalesce(F.col("n_deliveries"), F.lit(0)), F.coalesce(F.col("n_ok"), F.lit(0))
    status = (F.when(F.col("_logged").isNull(), F.lit("orphan")).when(ok > 0, F.lit("delivered"))
              .when(n > 0, F.lit("failed")).otherwise(F.lit("not_sent")))
    return df.select("run_id", "station_id", n.cast("long").alias("n_deliveries"), ok.cast("long").alias("n_ok"),
                     status.alias("status"))


def delivery_failures_daily(outcomes: DataFrame, run_stations: DataFrame) -> DataFrame:
    """Deliveries per station, UTC day of sending and outcome, with the share of that station-day."""
    df = outcomes.join(run_stations, "run_id", "left")
    g = df.groupBy("station_id", utc_date("sent_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("deliveries"))
    day_total = F.sum("deliveries").over(Window.partitionBy("station_id", "day"))
    return g.withColumn("share", F.col("deliveries") / day_total)


def delivery_alerts_hourly(outcomes: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Per UTC hour of sending: deliveries, failures (anything but ok), failure rate, alert flag."""
    g = outcomes.groupBy(utc_hour("sent_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("outcome") != "ok").alias("failed"))
    rate = F.col("failed") / F.col("total")
    return g.select("hour", "total", "failed", rate.alias("failure_rate"), (rate > threshold).alias("alert"))
