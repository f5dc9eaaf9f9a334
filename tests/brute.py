"""Plain-Python versions of the collector logic, written straight from its rules.

They loop over runs and attempts one by one on small pandas frames and serve
as an independent check of the Spark operators; they are far too slow for
real tables.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd

SENSORS = ["DS1820", "AM2302", "BMP180"]
DS = re.compile(r"crc=.{3}YES.*t=([0-9]+)\n?\Z", re.S)
AM = re.compile(r"([0-9]{2}\.[0-9]{2})[^\n]+([0-9]{2}\.[0-9]{2})")


def _json(text):
    def bad(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=bad)


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def parse(sensor, payload):
    """(parsed, temperature, humidity, pressure) for one attempt."""
    if payload is None or (isinstance(payload, float) and math.isnan(payload)):
        return False, None, None, None
    if sensor == "DS1820":
        m = DS.search(payload)
        return (True, int(m.group(1)) / 1000.0, None, None) if m else (False, None, None, None)
    if sensor == "AM2302":
        m = AM.search(payload)
        return (True, float(m.group(2)), float(m.group(1)), None) if m else (False, None, None, None)
    try:
        v = _json(payload)
    except (ValueError, RecursionError):
        return False, None, None, None
    if v is None:
        return False, None, None, None
    if isinstance(v, dict):
        return True, _num(v.get("temp")), None, _num(v.get("pressure"))
    return True, None, None, None


def sane(parsed, t, h, p):
    if not parsed:
        return False
    ok_t = t is None or t == 0 or (-20 < t < 60)
    ok_p = p is None or p == 0 or (800 < p < 1200)
    return ok_t and ok_p


def attempts(raw: pd.DataFrame) -> pd.DataFrame:
    """Distinct raw rows of known sensors with readings and sanity."""
    df = raw.drop_duplicates().copy()
    df["sensor"] = df["sensor"].str.strip(" ").str.upper()
    df = df[df["sensor"].isin(SENSORS)].copy()
    vals = [parse(s, p) for s, p in zip(df["sensor"], df["payload"].where(df["payload"].notna(), None))]
    df["parsed"] = [v[0] for v in vals]
    df["temperature"] = [v[1] for v in vals]
    df["humidity"] = [v[2] for v in vals]
    df["pressure"] = [v[3] for v in vals]
    df["sane"] = [sane(*v) for v in vals]
    return df


def usable(raw):
    a = attempts(raw)
    a = a[(a["attempt"] >= 1) & (a["attempt"] <= 3)].copy()
    a["_pn"] = a["payload"].isna()
    a = a.sort_values(["run_id", "sensor", "call_seq", "attempt", "_pn", "payload", "read_at"])
    return a.drop_duplicates(["run_id", "sensor", "call_seq", "attempt"]).drop(columns="_pn")


def resolve(raw):
    rows = []
    for (run, sensor, call), g in usable(raw).groupby(["run_id", "sensor", "call_seq"]):
        g = g.sort_values("attempt")
        s = g[g["sane"]]
        p = g[g["parsed"]]
        if len(s):
            r, res = s.iloc[0], "sane"
        elif len(p):
            r, res = p.iloc[-1], "fallback"
        else:
            r, res = None, "failed"
        rows.append(dict(run_id=run, station_id=g["station_id"].max(), sensor=sensor, call_seq=call,
                         read_at=None if r is None else r["read_at"],
                         temperature=None if r is None else r["temperature"],
                         humidity=None if r is None else r["humidity"],
                         pressure=None if r is None else r["pressure"], resolution=res))
    return pd.DataFrame(rows)


def latest(resolved):
    ok = resolved[resolved["resolution"] != "failed"].sort_values("call_seq")
    return ok.groupby(["run_id", "sensor"], as_index=False).tail(1)


def complete(resolved):
    first = resolved[(resolved["call_seq"] == 1) & (resolved["resolution"] != "failed")]
    n = first.groupby("run_id")["sensor"].nunique()
    return set(n[n == 3].index)


def finals(resolved):
    lt = latest(resolved)
    lt = lt[lt["run_id"].isin(complete(resolved))].copy()
    med = {}
    for run, g in lt.groupby("run_id"):
        ts = sorted(t for t in g["temperature"] if t is not None and not pd.isna(t))
        med[run] = ts[math.ceil(len(ts) / 2 - 1)] if ts else None
    lt["median_temp"] = lt["run_id"].map(med)
    out = []
    for t, m in zip(lt["temperature"], lt["median_temp"]):
        out.append(t is not None and not pd.isna(t) and m is not None and not pd.isna(m) and abs(t - m) > 5)
    lt["outlier"] = out
    return lt


def wide(resolved):
    f = finals(resolved)
    rows = []
    for run, g in f.groupby("run_id"):
        by = {r["sensor"]: r for _, r in g.iterrows()}
        outl = [s for s in SENSORS if s in by and by[s]["outlier"]]
        rows.append(dict(run_id=run, station_id=g["station_id"].max(),
                         ds1820_temp=by["DS1820"]["temperature"], am2302_temp=by["AM2302"]["temperature"],
                         am2302_humidity=by["AM2302"]["humidity"], bmp180_temp=by["BMP180"]["temperature"],
                         bmp180_pressure=by["BMP180"]["pressure"], created_at=g["read_at"].max(),
                         median_temp=g["median_temp"].iloc[0], outlier_count=len(outl),
                         first_outlier=outl[0] if outl else None,
                         status="agreed" if not outl else "outlier_kept"))
    return pd.DataFrame(rows)


def failure_report(raw):
    u = usable(raw)
    first_sane = u[u["sane"]].groupby(["run_id", "sensor", "call_seq"])["attempt"].min()
    key = list(zip(u["run_id"], u["sensor"], u["call_seq"]))
    stop = [first_sane.get(k) for k in key]
    tried = u[[s is None or pd.isna(s) or a <= s for s, a in zip(stop, u["attempt"])]]
    res = resolve(raw)
    fin = finals(res)
    rows = []
    for s in SENSORS:
        t = tried[tried["sensor"] == s]
        r = res[res["sensor"] == s]
        rows.append(dict(sensor=s, failed_reads=int((~t["parsed"]).sum()),
                         failed_sanity=int((t["parsed"] & ~t["sane"]).sum()),
                         fallbacks=int((r["resolution"] == "fallback").sum()),
                         aborts=int(((r["call_seq"] == 1) & (r["resolution"] == "failed")).sum()),
                         outliers=int(fin[(fin["sensor"] == s) & fin["outlier"]].shape[0])))
    return pd.DataFrame(rows)


def aborted_runs(raw):
    res = resolve(raw)
    done = complete(res)
    known = attempts(raw)
    ok = res[(res["call_seq"] == 1) & (res["resolution"] != "failed")]
    rows = []
    for run, g in raw.groupby("run_id"):
        if run in done:
            continue
        k = known[known["run_id"] == run]
        oks = set(ok[ok["run_id"] == run]["sensor"])
        rows.append(dict(run_id=run, station_id=g["station_id"].max(),
                         abort_sensor=next(s for s in SENSORS if s not in oks), n_attempts=len(k),
                         last_read_at=k["read_at"].max() if len(k) else None))
    return pd.DataFrame(rows)


FORM_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
FORM_MEASURES = ["ds1820_temp", "am2302_temp", "am2302_humidity", "bmp180_temp", "bmp180_pressure"]


def parse_form(body):
    """(values by measure, bad_value) for one form body."""
    from urllib.parse import parse_qsl
    fields = {}
    for name, value in parse_qsl(body, keep_blank_values=True):
        fields[name] = value
    values, bad = {}, False
    for m in FORM_MEASURES:
        if m not in fields:
            values[m] = None
            continue
        text = fields[m].strip(" \t\n\r\x0b\x0c")
        if FORM_NUMBER.fullmatch(text):
            values[m] = float(text)
        else:
            values[m], bad = None, True
    return values, bad
