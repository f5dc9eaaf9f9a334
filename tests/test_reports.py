"""Reports and decoding on the dirty tables, against the plain-Python versions in ``brute``."""

from __future__ import annotations

import pandas as pd
import pytest

from tests import brute
from tests.compare import assert_same
from weatherloom import queries as q
from weatherloom.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_dir
    return data_dir(request.param)


def test_failure_report(spark, folder):
    raw = read_table(spark, folder, "raw_reads").toPandas()
    assert_same(q.failure_report(spark, folder).toPandas(), brute.failure_report(raw))


def test_aborted_runs(spark, folder):
    raw = read_table(spark, folder, "raw_reads").toPandas()
    assert_same(q.aborted_runs(spark, folder).toPandas(), brute.aborted_runs(raw))


def test_sensor_failure_daily(spark, folder):
    raw = read_table(spark, folder, "raw_reads").toPandas()
    a = brute.attempts(raw)
    a = a[a["attempt"] <= 3].copy()
    a["day"] = pd.to_datetime(a["read_at"]).dt.date
    g = a.groupby(["station_id", "sensor", "day"])
    expected = pd.DataFrame({"attempts": g.size(), "unparsed": g["parsed"].apply(lambda s: int((~s).sum())),
                             "insane": g.apply(lambda d: int((d["parsed"] & ~d["sane"]).sum()))}).reset_index()
    expected["fail_rate"] = (expected["unparsed"] + expected["insane"]) / expected["attempts"]
    assert_same(q.sensor_failure_daily(spark, folder).toPandas(), expected)


def test_parse_submissions(spark, folder):
    subs = read_table(spark, folder, "submissions").toPandas()
    rows = []
    for sid, body in zip(subs["submission_id"], subs["body"]):
        values, bad = brute.parse_form(body)
        rows.append(dict(submission_id=sid, **values, bad_value=bad))
    got = q.parse_submissions(spark, folder).toPandas()
    cols = ["submission_id", *brute.FORM_MEASURES, "bad_value"]
    assert_same(got[cols], pd.DataFrame(rows)[cols])


def test_station_health_daily(spark, folder):
    import json

    raw = read_table(spark, folder, "raw_reads").toPandas()
    deliveries = read_table(spark, folder, "deliveries").toPandas()
    resolved = brute.resolve(raw)
    done = brute.complete(resolved)
    wide = brute.wide(resolved)
    limits = {"ds1820_temp": (3, 1000), "am2302_temp": (1, 1000), "am2302_humidity": (1, 100),
              "bmp180_temp": (1, 1000), "bmp180_pressure": (2, 10000)}

    def fits(row):
        for c, (scale, bound) in limits.items():
            v = row[c]
            if v is not None and not pd.isna(v) and round(abs(v) * 10 ** scale + 1e-9) / 10 ** scale >= bound:
                return False
        return True
    outlier_runs = set(wide[(wide["outlier_count"] > 0) & wide.apply(fits, axis=1)]["run_id"])

    def ok(text):
        if text is None:
            return False
        try:
            value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            return False
        return value is not None and not (isinstance(value, dict) and value.get("error") is not None)
    delivered = set(deliveries[[ok(t) for t in deliveries["response"]]]["run_id"])
    known = brute.attempts(raw).groupby("run_id").size()
    runs = raw.groupby("run_id").agg(station_id=("station_id", "max"), first=("read_at", "min")).reset_index()
    runs["day"] = pd.to_datetime(runs["first"]).dt.date
    runs["complete"] = runs["run_id"].isin(done).astype(int)
    runs["outlier"] = runs["run_id"].isin(outlier_runs).astype(int)
    runs["delivered"] = runs["run_id"].isin(delivered).astype(int)
    runs["attempts"] = runs["run_id"].map(known).fillna(0).astype(int)
    g = runs.groupby(["station_id", "day"]).agg(runs=("run_id", "size"), complete=("complete", "sum"),
                                                outlier_runs=("outlier", "sum"), delivered=("delivered", "sum"),
                                                attempts=("attempts", "sum")).reset_index()
    g["aborted"] = g["runs"] - g["complete"]
    cols = ["station_id", "day", "runs", "complete", "aborted", "outlier_runs", "delivered", "attempts"]
    assert_same(q.station_health_daily(spark, folder).toPandas()[cols], g[cols])
