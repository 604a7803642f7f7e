"""Payload validation, unnesting and the payload-built weather table, checked
against a plain-Python reading of the same bodies."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from fieldcast import jobs
from fieldcast.plans import weather as wx
from tests.compare import assert_frames_match, spark_to_pandas
from tests.conftest import tables_dir

DAILY = wx.DAILY_MEASURES
HOURLY = wx.HOURLY_MEASURES


def _status(row) -> tuple[str, object, object, object]:
    body = None
    try:
        body = json.loads(row.body)
        valid = isinstance(body, dict)
    except (TypeError, ValueError):
        valid = False
    n_days = n_hours = None
    if valid:
        d, h = body.get("daily"), body.get("hourly")
        if isinstance(d, dict) and isinstance(d.get("time"), list):
            n_days = len(d["time"])
        if isinstance(h, dict) and isinstance(h.get("time"), list):
            n_hours = len(h["time"])
    if row.http_status != 200:
        return "http_error", n_days, n_hours, None
    if not valid:
        return "bad_json", None, None, None
    d, h = body.get("daily"), body.get("hourly")
    if not isinstance(d, dict) or not isinstance(h, dict) or d.get("time") is None or h.get("time") is None:
        return "missing_object", n_days, n_hours, None
    for obj, names in ((d, DAILY), (h, HOURLY)):
        for m in names:
            if isinstance(obj.get(m), list) and len(obj[m]) != len(obj["time"]):
                return "ragged_arrays", n_days, n_hours, None
    nulls = sum(1 for obj, names in ((d, DAILY), (h, HOURLY)) for m in names for v in (obj.get(m) or []) if v is None)
    return "ok", n_days, n_hours, nulls


def _payloads(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir(folder)}/weather_payloads.parquet")


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_validation_matches_python(spark, folder):
    raw = _payloads(folder)
    rows = []
    for r in raw.itertuples():
        s, nd, nh, nn = _status(r)
        rows.append({"payload_id": r.payload_id, "status": s, "n_days": nd, "n_hours": nh, "n_null_values": nn})
    want = pd.DataFrame(rows)
    got = spark_to_pandas(jobs.weather_payload_validation(spark, tables_dir(folder)))
    assert_frames_match(got, want, ["payload_id"])


def _winners(raw: pd.DataFrame):
    """Daily and hourly rows of ok payloads, the newest payload per key winning."""
    daily, hourly = [], []
    for r in raw.itertuples():
        if _status(r)[0] != "ok":
            continue
        b = json.loads(r.body)
        rank = (r.fetched_at, r.payload_id)
        for i, t in enumerate(b["daily"]["time"]):
            daily.append({"site_id": r.site_id, "date": pd.Timestamp(t).date(), "rank": rank,
                          **{m: b["daily"].get(m, [None] * (i + 1))[i] for m in DAILY}})
        for i, t in enumerate(b["hourly"]["time"]):
            hourly.append({"site_id": r.site_id, "time": pd.Timestamp(t), "rank": rank,
                           **{m: b["hourly"].get(m, [None] * (i + 1))[i] for m in HOURLY}})
    d = pd.DataFrame(daily).sort_values("rank").drop_duplicates(["site_id", "date"], keep="last")
    h = pd.DataFrame(hourly).sort_values("rank").drop_duplicates(["site_id", "time"], keep="last")
    return d, h


def test_daily_unnest_counts(spark):
    raw = _payloads("sf0.1")
    expected = sum(_status(r)[1] for r in raw.itertuples() if _status(r)[0] == "ok")
    got = jobs.weather_daily_unnest(spark, tables_dir("sf0.1"))
    assert got.count() == expected
    assert got.columns == ["payload_id", "date", "site_id", "max_temp_f", "min_temp_f", "mean_temp_f",
                           "precip_in", "max_wind_mph", "et0_in"]


def test_table_from_payloads_matches_python(spark):
    import duckdb

    raw = _payloads("sf0.1")
    d, h = _winners(raw)
    # Only the winning payload of a key stays, so any fetch time works for the feed statement.
    d["fetched_at"] = pd.Timestamp("2020-01-01", tz="UTC")
    h["fetched_at"] = pd.Timestamp("2020-01-01", tz="UTC")
    con = duckdb.connect()
    daily_weather = d.drop(columns=["rank"]).assign(farm_id=0)
    hourly_weather = h.drop(columns=["rank"]).assign(farm_id=0)
    for frame in (daily_weather, hourly_weather):
        for c in frame.columns:
            if frame[c].dtype == object and c not in ("date",):
                frame[c] = frame[c].astype("float64")
    con.register("daily_weather", daily_weather)
    con.register("hourly_weather", hourly_weather)
    want = con.execute(wx.WEATHER_TABLE_FROM_FEEDS_SQL).df()
    got = spark_to_pandas(jobs.weather_table_from_payloads(spark, tables_dir("sf0.1")))
    assert_frames_match(got, want, ["site_id", "date"], rel=0, abs_tol=1.0001e-3)


def test_fetch_then_plan_is_empty(spark, scratch):
    import datetime as dt

    from fieldcast.sources import fetch

    sites = spark.createDataFrame(
        [(1, "a", 10, "f", 45.0, -117.0, None, " America/Boise ", dt.date(2024, 5, 1), dt.date(2024, 5, 2)),
         (2, "b", 10, "f", 46.0, -118.0, None, None, dt.date(2024, 5, 1), dt.date(2024, 5, 1)),
         (3, "c", 11, "g", 47.0, -119.0, None, "", dt.date(2024, 5, 3), dt.date(2024, 5, 1))],
        "site_id long, site_code string, farm_id long, farm_name string, latitude double, longitude double, "
        "elevation_ft double, timezone string, start_date date, end_date date")
    empty = spark.read.parquet(f"{tables_dir('sf0.001')}/weather_payloads.parquet").limit(0)
    plan, invalid = fetch.weather_fetch_plan(sites, empty)
    got = {r.site_id: r.timezone for r in plan.collect()}
    assert got == {1: "America/Boise", 2: fetch.DEFAULT_TIMEZONE}
    assert [r.site_id for r in invalid.collect()] == [3]

    calls = []

    def fake(params):
        # A made-up archive response for the test.
        calls.append(params)
        if params["latitude"] == 46.0:
            raise TimeoutError("no answer")
        body = {"daily": {"time": [params["start_date"]], **{m: [1.0] for m in DAILY}},
                "hourly": {"time": [params["start_date"] + "T00:00"], **{m: [2.0] for m in HOURLY}}}
        return 200, json.dumps(body)

    fetched = fetch.fetch_weather(plan, fake, partitions=2).collect()
    assert sorted((r.site_id, r.http_status, r.error is None) for r in fetched) == [(1, 200, True), (2, None, False)]
    table = f"{scratch}/payloads"
    empty.write.parquet(table)
    fetch.append_payloads(spark.createDataFrame(fetched, fetch.FETCH_SCHEMA), table)
    plan2, _ = fetch.weather_fetch_plan(sites, spark.read.parquet(table))
    assert [r.site_id for r in plan2.collect()] == [2]


def test_http_fetcher_retries_rate_limits(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    from fieldcast.sources import fetch

    answers = [429, 503, 200]

    class Response(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        # Made-up answers for the test: two transient failures, then a body.
        code = answers.pop(0)
        if code != 200:
            raise urllib.error.HTTPError(url, code, "busy", {}, io.BytesIO(b'{"error":true}'))
        return Response(b'{"daily":{}}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    status, body = fetch.http_fetcher(retries=3, backoff_seconds=0.0)({"latitude": 1})
    assert (status, body) == (200, '{"daily":{}}') and not answers
    answers.extend([400])
    assert fetch.http_fetcher(retries=3, backoff_seconds=0.0)({"latitude": 1})[0] == 400
