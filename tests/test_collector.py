"""The collector operators against the plain-Python versions in ``brute``, on real and odd tables."""

from __future__ import annotations

import pandas as pd
import pytest

from tests import brute
from tests.compare import assert_same
from weatherloom.operators import attempts as A
from weatherloom.operators import resolve as V
from weatherloom.plans import cleaning as C
from weatherloom.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    raw = read_table(spark, folder, "raw_reads")
    pdf = raw.toPandas()
    resolved = brute.resolve(pdf)
    return raw, pdf, resolved


def test_attempt_table_matches(tables):
    raw, pdf, _ = tables
    cols = ["run_id", "sensor", "call_seq", "attempt", "payload", "parsed", "temperature", "humidity", "pressure",
            "sane"]
    assert_same(A.attempt_table(raw).toPandas(), brute.attempts(pdf), cols)


def test_resolve_matches(tables):
    raw, _, resolved = tables
    assert_same(C.run_stages(raw).resolved.toPandas(), resolved)


def test_latest_matches(tables):
    raw, _, resolved = tables
    got = V.latest_readings(C.run_stages(raw).resolved).toPandas()
    assert_same(got, brute.latest(resolved), [c for c in got.columns])


def test_complete_runs_match(tables):
    raw, _, resolved = tables
    got = V.complete_runs(C.run_stages(raw).resolved).toPandas()
    assert set(got["run_id"]) == brute.complete(resolved)
    assert (got["first_call_ok_sensors"] == 3).all()


def test_wide_matches(tables):
    raw, _, resolved = tables
    got = C.run_stages(raw).wide.toPandas()
    assert_same(got, brute.wide(resolved), list(brute.wide(resolved).columns))


def test_clean_runs_fit_stored_types(tables):
    raw, _, resolved = tables
    got = C.clean_runs(raw).toPandas()
    exp = brute.wide(resolved)
    limits = {"ds1820_temp": (3, 1000), "am2302_temp": (1, 1000), "am2302_humidity": (1, 100),
              "bmp180_temp": (1, 1000), "bmp180_pressure": (2, 10000)}

    def fits(row):
        for c, (scale, bound) in limits.items():
            v = row[c]
            if v is not None and not pd.isna(v):
                q = round(abs(v) * 10 ** scale + 1e-9) / 10 ** scale
                if q >= bound:
                    return False
        return True
    kept = exp[exp.apply(fits, axis=1)]
    assert set(got["run_id"]) == set(kept["run_id"])
