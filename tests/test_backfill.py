"""Runs that corrected readers change, against plain Python."""

from __future__ import annotations

import re

import pytest

from tests import brute
from tests.compare import assert_same
from tests.conftest import data_dir
from weatherloom.plans.backfill import backfill_corrected_runs
from weatherloom.plans.cleaning import split_clean
from weatherloom.sources.tables import read_table

NUMBERS = re.compile(r"[0-9.]+")


def corrected(sensor, payload):
    """(parsed, temperature, humidity, pressure) with minus signs, one-digit values and pressures in Pa."""
    if not isinstance(payload, str):
        return False, None, None, None
    if sensor == "DS1820":
        found = re.search(r"crc=.{3}YES.*t=(-?[0-9]+)\n?\Z", payload, re.S)
        return (True, int(found.group(1)) / 1000, None, None) if found else (False, None, None, None)
    if sensor == "AM2302":
        for line in payload.split("\n"):
            values = [float(("-" if line[:m.start()].endswith("-") else "") + m.group()) for m in NUMBERS.finditer(line)
                      if re.fullmatch(r"[0-9]+\.[0-9]+", m.group())]
            if len(values) >= 2:
                return True, values[-1], values[0], None
        return False, None, None, None
    parsed, temperature, humidity, pressure = PLAIN(sensor, payload)
    return parsed, temperature, humidity, pressure / 100 if pressure is not None and 80_000 < pressure < 120_000 else pressure


PLAIN = brute.parse


def stored(spark, pdf):
    """Wide rows as the stored table would hold them."""
    pdf["created_at"] = pdf["created_at"].dt.tz_localize("UTC")
    wide = spark.createDataFrame(
        pdf, "run_id long, station_id long, ds1820_temp double, am2302_temp double, "
        "am2302_humidity double, bmp180_temp double, bmp180_pressure double, created_at timestamp, median_temp double, "
        "outlier_count int, first_outlier string, status string")
    return split_clean(wide.replace(float("nan"), None))[0].toPandas().set_index("run_id")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_equals_plain_python(spark, scale, tmp_path, monkeypatch):
    raw = read_table(spark, data_dir(scale), "raw_reads").where("run_id % 5 < 2")
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    got = backfill_corrected_runs(spark, raw, table, quarantine).toPandas()
    pdf = raw.toPandas()
    old = stored(spark, brute.wide(brute.resolve(pdf)))
    monkeypatch.setattr(brute, "parse", corrected)
    new = stored(spark, brute.wide(brute.resolve(pdf)))
    values = ["ds1820_temp", "am2302_temp", "am2302_humidity", "bmp180_temp", "bmp180_pressure", "created_at"]
    expected = {}
    for run in {*old.index, *new.index}:
        if run not in old.index or run not in new.index:
            expected[run] = "added" if run in new.index else "removed"
        elif any(a != b and not (a is None and b is None) for a, b in zip(old.loc[run, values], new.loc[run, values])):
            expected[run] = "changed"
    assert dict(zip(got["run_id"], got["change"])) == expected and {"added", "changed"} <= set(expected.values())
    present = got[got["change"] != "removed"].set_index("run_id")
    assert_same(present[values].reset_index(), new.loc[present.index, values].reset_index())
    written = spark.read.parquet(table)
    assert "created_date" in written.columns and sorted(r.run_id for r in written.select("run_id").collect()) == sorted(new.index)
    again = backfill_corrected_runs(spark, raw, table, quarantine).toPandas()
    assert_same(again, got)
