"""Approximate queries checked against exact answers computed in pandas."""

from __future__ import annotations

import math

import pandas as pd

from weatherloom import queries as q
from weatherloom.sources.tables import read_table


def test_daily_quantiles_within_rank_error(spark, small_dir):
    got = q.approx_daily_temp_quantiles(spark, small_dir).toPandas()
    w = read_table(spark, small_dir, "weather").toPandas()
    w = w[w["ds1820_temp"].notna()]
    w["day"] = pd.to_datetime(w["created_at"]).dt.date
    groups = {k: sorted(float(v) for v in g["ds1820_temp"]) for k, g in w.groupby([w["station_id"].fillna(-1), "day"])}
    assert len(got) == len(groups)
    for _, row in got.iterrows():
        vals = groups[(-1 if pd.isna(row["station_id"]) else row["station_id"], row["day"])]
        n = len(vals)
        assert row["n"] == n
        for col, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks, (col, row[col])
            tolerance = 0 if n <= 100 else 0.01 * n
            assert min(abs(r - exact) for r in ranks) <= tolerance


def test_distinct_runs_within_five_percent(spark, small_dir):
    got = q.approx_distinct_runs_daily(spark, small_dir).toPandas()
    raw = read_table(spark, small_dir, "raw_reads").toPandas()
    raw["day"] = pd.to_datetime(raw["read_at"]).dt.date
    exact = raw.groupby(["station_id", "day"])["run_id"].nunique()
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        e = exact[(row["station_id"], row["day"])]
        assert abs(row["runs"] - e) <= 0.05 * e


def test_heavy_stations(spark, small_dir):
    got = q.approx_heavy_stations(spark, small_dir).toPandas()
    raw = read_table(spark, small_dir, "raw_reads").toPandas()
    counts = raw.groupby("station_id").size()
    total = len(raw)
    must = set(counts[counts >= 0.01 * total].index)
    never = set(counts[counts < 0.009 * total].index)
    listed = set(got["station_id"])
    assert must <= listed and not (listed & never)


def test_approx_buckets_cover_all_rows(spark, small_dir):
    got = q.approx_weather_quantiles(spark, small_dir, quantiles=20).toPandas()
    n = read_table(spark, small_dir, "weather").count()
    assert got["rows"].sum() == n
    assert got["rows"].max() <= 2 * n / 20
