"""Approximate summaries for tables too large for exact ordering.

Percentiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
distinct counts HyperLogLog sketches (``hll_sketch_agg``); both merge
partial sketches map-side, so a busy station or day costs one sketch per
task, never a sort of its rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.stats import six_stats
from weatherloom.functions.timecols import utc_date
from weatherloom.operators.summaries import time_range

PERCENTILES = [0.05, 0.5, 0.95]


def approx_daily_temp_quantiles(weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th DS1820 percentiles per station and UTC day, with exact counts.

    With the default accuracy the rank error is at most n / 10000, and groups
    of up to 10000 values are answered exactly.
    """
    t = F.col("ds1820_temp").cast("double")
    g = weather.where(t.isNotNull()).groupBy("station_id", utc_date("created_at").alias("day")).agg(
        F.percentile_approx(t, PERCENTILES, accuracy).alias("_p"), F.count(t).alias("n"))
    return g.select("station_id", "day", F.col("_p")[0].alias("p05"), F.col("_p")[1].alias("p50"),
                    F.col("_p")[2].alias("p95"), "n")


def approx_distinct_runs_daily(raw_reads: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate distinct runs per station and UTC day of read; the sketch is exact for small counts."""
    return raw_reads.groupBy("station_id", utc_date("read_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("run_id", log_size)).alias("runs"))


def approx_heavy_stations(raw_reads: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations logging at least ``share`` of all attempts, with their attempt counts.

    Per-station counts combine map-side into one row per station and task,
    which is smaller than any sketch would be, so the counts reported are
    exact; the threshold is compared with the total from a scalar subquery.
    """
    counts = raw_reads.groupBy("station_id").agg(F.count(F.lit(1)).alias("attempts"))
    total = raw_reads.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("attempts") >= F.lit(share) * total)


def approx_weather_quantiles(weather: DataFrame, quantiles: int, start=None, end=None,
                             relative_error: float | None = None) -> DataFrame:
    """Approximate equal-count downsampling of a time range.

    Bucket edges are approximate quantiles of the timestamps (one sketch
    pass; the ``quantiles + 1`` edges are the only values brought to the
    driver), and rows are placed by binary search on the JVM.  Each bucket
    reports its row count, approximate median time and the six statistics.  The
    rank error is a twentieth of a bucket unless ``relative_error`` sets it.
    """
    rows = time_range(weather, start, end).withColumn("_t", F.unix_micros("created_at").cast("double"))
    n = max(int(quantiles or 1), 1)
    probs = [i / n for i in range(n + 1)]
    error = min(0.001, 1 / (20 * n)) if relative_error is None else relative_error
    edges = sorted(set(rows.approxQuantile("_t", probs, error)))
    splits = [float("-inf"), *(edges[1:-1] or edges[:1] or [0.0]), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_t", outputCol="_b").transform(rows)
    g = bucketed.groupBy(F.col("_b").cast("long").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.timestamp_micros(F.percentile_approx("_t", 0.5, 10000).cast("long")).alias("time"),
        *six_stats("stddev", [("temp", "temp"), ("humidity", "humidity"), ("pressure", "pressure")]))
    return g.orderBy("time")
