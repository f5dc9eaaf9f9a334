"""Ready-to-run queries over a folder of tables: each takes ``(spark, folder)``.

``folder`` holds one ``<table>.parquet`` per table (``weather``, ``raw_reads``,
``deliveries``, ``submissions``, ``stations``).  Each function reads what it
needs with the declared schemas and returns a DataFrame without collecting
it.  Jobs that must write (ingestion, appends, merges) write under a fresh
folder of the session's shared checkpoint directory and return the written
table read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.operators import approx as AP
from weatherloom.operators import attempts as A
from weatherloom.operators import daily_series, declared, run_audit, sql_names
from weatherloom.operators import deliveries as D
from weatherloom.operators import extract as X
from weatherloom.operators import quality as Q
from weatherloom.operators import reports as R
from weatherloom.operators import resolve as V
from weatherloom.operators import submissions as U
from weatherloom.operators import summaries as S
from weatherloom.operators import validate as F2
from weatherloom.plans import attempt_store, backfill, merged_runs
from weatherloom.plans import cleaning as C
from weatherloom.plans import storage as ST
from weatherloom.plans import weather_store as WS
from weatherloom.session import work_dir
from weatherloom.sources.tables import read_table, table_path

DEFAULT_QUANTILES = 100
"""Bucket count asked of the downsampling queries when run over whole tables."""


def _weather(spark, folder):
    return read_table(spark, folder, "weather")


def _raw(spark, folder):
    return read_table(spark, folder, "raw_reads")


def _run_stations(raw: DataFrame) -> DataFrame:
    return raw.groupBy("run_id").agg(F.max("station_id").alias("station_id"))


# Weather summaries ------------------------------------------------------------------------------

def weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    return S.weather_daily(_weather(spark, folder))


def weather_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return S.weather_hourly(_weather(spark, folder))


def weather_daily_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return S.weather_daily_by_station(_weather(spark, folder))


def weather_hourly_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return S.weather_hourly_by_station(_weather(spark, folder))


def weather_daily_local(spark: SparkSession, folder: str) -> DataFrame:
    return S.weather_daily_local(_weather(spark, folder), read_table(spark, folder, "stations"))


def time_range(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return S.time_range(_weather(spark, folder), start, end)


def assign_buckets(spark: SparkSession, folder: str, quantiles=DEFAULT_QUANTILES, start=None, end=None) -> DataFrame:
    return S.assign_buckets(_weather(spark, folder), quantiles, start, end).select(
        "id", "created_at", "n", "bucket", "total")


def weather_quantiles(spark: SparkSession, folder: str, quantiles=DEFAULT_QUANTILES, start=None,
                      end=None) -> DataFrame:
    return S.weather_quantiles(_weather(spark, folder), quantiles, start, end)


def weather_quantiles_by_station(spark: SparkSession, folder: str, quantiles=DEFAULT_QUANTILES, start=None,
                                 end=None) -> DataFrame:
    return S.weather_quantiles_by_station(_weather(spark, folder), quantiles, start, end)


def monthly_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_station_summary(_weather(spark, folder))


def daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_extremes(_weather(spark, folder))


def weather_views(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that SQL users read under the three fixed names, with 100 buckets over all time."""
    sql_names.register(spark, sql_names.files(table_path(folder, "weather")))
    return spark.sql(sql_names.WEATHER_VIEWS_SQL.format(quantiles=DEFAULT_QUANTILES))


def station_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return daily_series.station_daily_series(_weather(spark, folder))


# Weather quality --------------------------------------------------------------------------------

def station_completeness_daily(spark: SparkSession, folder: str) -> DataFrame:
    return Q.station_completeness_daily(_weather(spark, folder))


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.gap_report(_weather(spark, folder))


def stuck_values(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stuck_values(_weather(spark, folder))


def reset_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reset_value_report(_weather(spark, folder))


def sensor_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    return Q.sensor_drift_daily(_weather(spark, folder))


def silent_stations(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Stations silent in the day before ``as_of``; by default the latest stored time."""
    weather = _weather(spark, folder)
    t = as_of if as_of is not None else weather.select(F.max("created_at")).scalar()
    return Q.silent_stations(read_table(spark, folder, "stations"), weather, t)


def dedupe_weather(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dedupe_weather(_weather(spark, folder))


def rolling_24h_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Q.rolling_24h_stats(_weather(spark, folder))


# Attempt log ------------------------------------------------------------------------------------

def extract_ds1820(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_ds1820(_raw(spark, folder))


def extract_am2302(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_am2302(_raw(spark, folder))


def extract_bmp180(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_bmp180(_raw(spark, folder))


def normalize_reads(spark: SparkSession, folder: str) -> DataFrame:
    return X.normalize_reads(_raw(spark, folder))


def flag_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return F2.flag_ranges(X.normalize_reads(_raw(spark, folder)))


def flag_sane(spark: SparkSession, folder: str) -> DataFrame:
    return F2.flag_sane(X.normalize_reads(_raw(spark, folder)))


def dedupe_raw_reads(spark: SparkSession, folder: str) -> DataFrame:
    return A.dedupe_raw_reads(_raw(spark, folder))


def quarantine_raw_reads(spark: SparkSession, folder: str) -> DataFrame:
    return A.quarantine_raw_reads(_raw(spark, folder))


def resolve_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return C.run_stages(_raw(spark, folder)).resolved


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return V.latest_readings(C.run_stages(_raw(spark, folder)).resolved)


def complete_runs(spark: SparkSession, folder: str) -> DataFrame:
    return V.complete_runs(C.run_stages(_raw(spark, folder)).resolved)


def sensor_median(spark: SparkSession, folder: str) -> DataFrame:
    return V.sensor_median(C.run_stages(_raw(spark, folder)).finals)


def flag_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return V.flag_outliers(C.run_stages(_raw(spark, folder)).finals)


def run_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return V.run_consensus(C.run_stages(_raw(spark, folder)).finals)


def pivot_runs(spark: SparkSession, folder: str) -> DataFrame:
    return V.pivot_runs(C.run_stages(_raw(spark, folder)).finals)


def clean_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The collector job: writes clean runs by UTC date and a quarantine, returns the written table."""
    out, quarantine = work_dir(spark, "clean_runs"), work_dir(spark, "clean_runs_quarantine")
    return C.write_clean_runs(_raw(spark, folder), out, quarantine)


def failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.failure_report(C.run_stages(_raw(spark, folder)).attempts)


def aborted_runs(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return V.aborted_runs(A.attempt_table(raw, by_run=True), _run_stations(raw))


def declared_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return declared.declared_sensor_readings(_raw(spark, folder))


def collector_settings_report(spark: SparkSession, folder: str) -> DataFrame:
    return run_audit.collector_settings_report(A.attempt_table(_raw(spark, folder), by_run=True))


def audit_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    return run_audit.audit_run_logs(A.attempt_table(_raw(spark, folder), by_run=True))


def ingest_raw_reads(spark: SparkSession, folder: str) -> DataFrame:
    """The typed attempt table, loaded from the log's files by read date; unusable rows go to a quarantine."""
    return attempt_store.ingest_raw_reads(spark, table_path(folder, "raw_reads"), work_dir(spark, "attempts"))


def load_attempt_batches(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's arrivals brought, after loading the older half of the log and then all of it."""
    raw, store = _raw(spark, folder), work_dir(spark, "attempt_batches")
    for bound in _arrival_bounds(raw, 2):
        midnight = bound.replace(hour=0, minute=0, second=0, microsecond=0)
        attempt_store.load_attempt_batches(spark, raw.where(F.col("received_at") < F.lit(midnight)), store)
    return attempt_store.load_attempt_batches(spark, raw, store)


# Run reports ------------------------------------------------------------------------------------

def late_runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_runs(_raw(spark, folder)).select("run_id", "station_id", "last_read_at", "received_at",
                                                   "delay_hours")


def clock_fault_runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.clock_fault_runs(_raw(spark, folder))


def sensor_failure_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.sensor_failure_daily(A.attempt_table(_raw(spark, folder)))


def sensor_disagreement_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.sensor_disagreement_daily(C.clean_runs(_raw(spark, folder)))


def top_stations_by_attempts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.top_stations_by_attempts(_raw(spark, folder), k)


def station_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    stages = C.run_stages(raw)
    outcomes = D.delivery_outcomes(read_table(spark, folder, "deliveries"))
    return R.station_health_daily(raw, stages.all_attempts, stages.wide, outcomes)


# Deliveries -------------------------------------------------------------------------------------

def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return D.delivery_outcomes(read_table(spark, folder, "deliveries"))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    complete = V.complete_runs(C.run_stages(raw).resolved)
    outcomes = D.delivery_outcomes(read_table(spark, folder, "deliveries"))
    return D.delivery_audit(complete, _run_stations(raw), outcomes)


def delivery_failures_daily(spark: SparkSession, folder: str) -> DataFrame:
    outcomes = D.delivery_outcomes(read_table(spark, folder, "deliveries"))
    return D.delivery_failures_daily(outcomes, _run_stations(_raw(spark, folder)))


# Submissions and appends ------------------------------------------------------------------------

def parse_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return U.parse_submissions(read_table(spark, folder, "submissions"))


def enforce_schema(spark: SparkSession, folder: str) -> DataFrame:
    return U.enforce_schema(U.parse_submissions(read_table(spark, folder, "submissions")))


def assign_defaults(spark: SparkSession, folder: str) -> DataFrame:
    enforced = U.enforce_schema(U.parse_submissions(read_table(spark, folder, "submissions")))
    return U.assign_defaults(enforced, _weather(spark, folder).select(F.max("id")).scalar())


def ingest_submissions(spark: SparkSession, folder: str) -> DataFrame:
    target, quarantine = work_dir(spark, "submitted_weather"), work_dir(spark, "submission_quarantine")
    return ST.ingest_submissions(spark, read_table(spark, folder, "submissions", strict=True),
                                 _weather(spark, folder), target, quarantine)


def append_weather(spark: SparkSession, folder: str) -> DataFrame:
    clean = C.clean_runs(_raw(spark, folder))
    return ST.append_weather(spark, clean, _weather(spark, folder), work_dir(spark, "appended_weather"))


def update_weather_store(spark: SparkSession, folder: str) -> DataFrame:
    """One table of the stored rows, the clean runs and the accepted posts."""
    return WS.update_weather_store(spark, _raw(spark, folder), read_table(spark, folder, "submissions", strict=True),
                                   _weather(spark, folder), work_dir(spark, "weather_store"), work_dir(spark, "store_quarantine"))


def _arrival_bounds(raw: DataFrame, batches: int) -> list[datetime]:
    """Arrival times that split the log into ``batches`` of about equal size."""
    shares = [n / batches for n in range(1, batches)]
    found = raw.agg(F.percentile_approx(F.unix_micros("received_at"), shares)).first()[0]
    return [datetime.fromtimestamp(t / 1_000_000, timezone.utc) for t in sorted(set(found or []))]


def merge_clean_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log batch by batch, as it arrived, into a table with one row per run."""
    raw = _raw(spark, folder)
    return merged_runs.merge_batches(spark, raw, work_dir(spark, "merged_runs"), _arrival_bounds(raw, 4))


def compact_merged_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The same, with the merged parts rewritten into one table by date after every second batch."""
    raw, store = _raw(spark, folder), work_dir(spark, "compacted_runs")
    return merged_runs.merge_batches(spark, raw, store, _arrival_bounds(raw, 4),
                                     lambda number: merged_runs.compact_runs(spark, store) if number % 2 else None)


def backfill_corrected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that corrected readers add, remove or change; all corrected runs are written as a table by date."""
    return backfill.backfill_corrected_runs(spark, _raw(spark, folder), work_dir(spark, "corrected_runs"),
                                            work_dir(spark, "corrected_runs_quarantine"))


# Approximate summaries --------------------------------------------------------------------------

def approx_daily_temp_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_daily_temp_quantiles(_weather(spark, folder))


def approx_distinct_runs_daily(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_distinct_runs_daily(_raw(spark, folder))


def approx_heavy_stations(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_heavy_stations(_raw(spark, folder))


def approx_weather_quantiles(spark: SparkSession, folder: str, quantiles=DEFAULT_QUANTILES, start=None,
                             end=None) -> DataFrame:
    return AP.approx_weather_quantiles(_weather(spark, folder), quantiles, start, end)


# Models -----------------------------------------------------------------------------------------
