"""The daily series without holes, against SQL and on a few known days."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from weatherloom import schemas
from weatherloom.operators.daily_series import STATION_DAILY_SERIES_SQL, station_daily_series
from weatherloom.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_sql(spark, scale):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW weather AS SELECT * FROM read_parquet('{os.path.join(data_dir(scale), 'weather.parquet')}')")
    assert_same(station_daily_series(read_table(spark, data_dir(scale), "weather")).toPandas(), con.execute(STATION_DAILY_SERIES_SQL).df())


def stored(spark, rows):
    """Stored rows from (station, day of March, temperature, pressure)."""
    return spark.createDataFrame([
        (i, station, None if t is None else Decimal(t), None, None, None, None if p is None else Decimal(p),
         datetime(2025, 3, day, 12, tzinfo=timezone.utc)) for i, (station, day, t, p) in enumerate(rows)], schemas.WEATHER)


def test_missing_days_lie_on_the_line_between_known_ones(spark):
    rows = [(1, 1, "10.000", None), (1, 4, "85.000", "1000.00"), (1, 5, "14.000", None), (1, 7, None, "0.00"), (None, 3, "0.000", None)]
    got = {(r.station_id, r.day): tuple(r)[2:] for r in station_daily_series(stored(spark, rows)).collect()}
    temps = [got[1, date(2025, 3, day)][:2] for day in range(1, 8)]
    assert temps == [(10.0, 1), (11.0, 0), (12.0, 0), (13.0, 0), (14.0, 1), (None, 0), (None, 0)]
    pressures = [got[1, date(2025, 3, day)][4:] for day in range(1, 8)]
    assert pressures == [(None, 0)] * 3 + [(1000.0, 1)] + [(None, 0)] * 3
    assert got[None, date(2025, 3, 3)] == (0.0, 1, None, 0, None, 0) and len(got) == 8
    assert station_daily_series(stored(spark, [])).count() == 0
