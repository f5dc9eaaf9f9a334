"""The one stored table: complete, numbered in order, and unchanged by reruns and stopped loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from weatherloom import schemas
from weatherloom.operators import submissions as U
from weatherloom.operators import summaries as S
from weatherloom.plans import cleaning as C
from weatherloom.plans import weather_store as W
from weatherloom.sources.tables import read_table


@pytest.mark.parametrize("first", ["full", "empty"])
def test_update_weather_store(spark, odd_dir, tmp_path, first):
    raw, posts, weather = (read_table(spark, odd_dir, table).where(F.col(time) < "2024-02-01") for table, time in (
        ("raw_reads", "read_at"), ("submissions", "received_at"), ("weather", "created_at")))  # few dates, so few files
    if first == "empty":
        weather = weather.limit(0)
    places = str(tmp_path / "store"), str(tmp_path / "quarantine")
    if first == "full":  # the first run brings nothing but the earlier rows
        assert W.update_weather_store(spark, raw.limit(0), posts.limit(0), weather, *places).count() == weather.count()
        # Rows of a load that stopped before it was listed.
        lost = W.read_store(spark, places[0]).limit(5).drop("created_date").withColumn("load", F.lit("stopped"))
        C.write_time_partitioned(lost, f"{places[0]}/rows", mode="append")
    stored = W.update_weather_store(spark, raw, posts, weather, *places)
    got = stored.toPandas()

    runs = C.clean_runs(raw).toPandas()
    parsed = U.enforce_schema(U.parse_submissions(posts)).toPandas()
    accepted = parsed[parsed["reject_reason"].isna()]
    assert len(runs) and len(accepted)
    order = sorted([(t, 0, k) for t, k in zip(runs["created_at"], runs["run_id"])]
                   + [(t, 1, k) for t, k in zip(accepted["received_at"], accepted["submission_id"])])
    top = 0 if first == "empty" else int(weather.select(F.max("id")).first()[0])
    new = got[got["run_id"].notna() | got["submission_id"].notna()].sort_values("id")
    assert list(new["id"]) == list(range(top + 1, top + 1 + len(order)))
    assert [int(k) for k in new["run_id"].fillna(new["submission_id"])] == [k for _, _, k in order]
    assert list(new["run_id"].isna()) == [bool(kind) for _, kind, _ in order]
    columns = schemas.WEATHER.fieldNames()
    assert_same(stored.where("run_id is null and submission_id is null").select(*columns).toPandas(),
                weather.select(*columns).toPandas())

    assert_same(W.update_weather_store(spark, raw, posts, weather, *places).toPandas(), got)
    refused = spark.read.parquet(places[1]).toPandas()
    assert (refused["source"] == "post").sum() == len(parsed) - len(accepted)
    assert refused["reason"].notna().all() and not refused.duplicated(["source", "record_id"]).any()
    for name, summary in (("weather_daily", S.weather_daily), ("weather_hourly", S.weather_hourly)):
        assert_same(spark.table(name).toPandas(), summary(stored).toPandas())
    assert set(spark.table("weather_daily").toPandas()["day"].dt.date) == set(got["created_at"].dt.date)
