"""Fetching weather archives and photos on executors, with injected fetchers.

The network call is a plain Python function passed in by the caller, so jobs
run the same with a real HTTP client, a cache or a test double. Requests are
spread over executors with ``mapInPandas``; a failed request is recorded with
its error and the run continues.
"""

from __future__ import annotations

import logging
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.functions.text import strip_ws
from fieldcast.plans.weather import DAILY_MEASURES, HOURLY_MEASURES
from fieldcast.session import ship_package

log = logging.getLogger(__name__)

# Zone used when a site registers none.
DEFAULT_TIMEZONE = "America/Los_Angeles"
# Public weather-archive endpoint and the units every request asks for.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
REQUEST_UNITS = {"temperature_unit": "fahrenheit", "wind_speed_unit": "mph", "precipitation_unit": "inch"}

Fetcher = Callable[[dict], tuple[int | None, str | None]]


def weather_fetch_plan(sites: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests still to make, sites whose range is invalid).

    One request per registered site with start_date <= end_date, unless a
    payload with status 200 and a valid JSON body already answers exactly
    that site and range, so a restarted fetch repeats nothing.
    """
    from fieldcast.sources.payloads import parse_bodies

    answered = (parse_bodies(payloads.where(F.col("http_status") == 200))
                .where(F.col("valid_json"))
                .select("site_id", F.col("requested_start").alias("start_date"),
                        F.col("requested_end").alias("end_date")))
    valid = sites.where(F.col("start_date") <= F.col("end_date"))
    invalid = sites.where(~(F.col("start_date") <= F.col("end_date")))
    tz = strip_ws(F.col("timezone"))
    plan = (valid.join(answered, ["site_id", "start_date", "end_date"], "left_anti")
            .select("site_id", "latitude", "longitude",
                    F.when(tz.isNull() | (tz == ""), F.lit(DEFAULT_TIMEZONE)).otherwise(tz).alias("timezone"),
                    "start_date", "end_date"))
    return plan, invalid


def archive_request(row: dict) -> dict:
    """Query parameters of one archive request."""
    return {"latitude": row["latitude"], "longitude": row["longitude"],
            "start_date": str(row["start_date"]), "end_date": str(row["end_date"]),
            "daily": ",".join(DAILY_MEASURES), "hourly": ",".join(HOURLY_MEASURES),
            "timezone": row["timezone"], **REQUEST_UNITS}


# HTTP statuses worth retrying: rate limiting and transient server errors.
RETRY_STATUSES = (429, 500, 502, 503, 504)


def http_fetcher(url: str = ARCHIVE_URL, timeout: float = 60.0, retries: int = 3,
                 backoff_seconds: float = 2.0) -> Fetcher:
    """A fetcher doing an HTTP GET per request; returns (status, body).

    Rate-limited and transient server answers are retried ``retries`` times
    with exponential backoff; the last answer is returned either way.
    """
    import time

    def fetch(params: dict) -> tuple[int | None, str | None]:
        full = f"{url}?{urllib.parse.urlencode(params)}"
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(full, timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as e:
                status, body = e.code, e.read().decode("utf-8", errors="replace")
                if status not in RETRY_STATUSES or attempt == retries:
                    return status, body
            time.sleep(backoff_seconds * (2 ** attempt))
        return None, None
    return fetch


FETCH_SCHEMA = ("site_id long, requested_start date, requested_end date, fetched_at timestamp, "
                "http_status int, body string, error string")


def fetch_weather(plan: DataFrame, fetcher: Fetcher | None = None, partitions: int | None = None) -> DataFrame:
    """Run every planned request on the executors; one result row per request.

    Rows of the plan are spread over ``partitions`` tasks (default: the
    session's default parallelism). A request that raises is kept with NULL
    status and its error text.
    """
    fetch = fetcher or http_fetcher()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                status, body, error = None, None, None
                try:
                    status, body = fetch(archive_request(row))
                except Exception as e:  # a failed request is recorded and the run continues
                    error = f"{type(e).__name__}: {e}"
                out.append({"site_id": row["site_id"], "requested_start": row["start_date"],
                            "requested_end": row["end_date"], "fetched_at": pd.Timestamp.now(tz="UTC"),
                            "http_status": status, "body": body, "error": error})
            yield pd.DataFrame(out, columns=["site_id", "requested_start", "requested_end", "fetched_at",
                                             "http_status", "body", "error"])

    n = partitions or plan.sparkSession.sparkContext.defaultParallelism
    ship_package(plan.sparkSession)
    return plan.repartition(n, "site_id").mapInPandas(run, FETCH_SCHEMA)


def as_payload_rows(fetched: DataFrame) -> DataFrame:
    """Fetch results in payload-table shape; failed requests are left out.

    payload_id is a 63-bit hash of the site, range and fetch time, so appends
    from reruns never collide with earlier rows.
    """
    pid = F.abs(F.xxhash64("site_id", "requested_start", "requested_end", "fetched_at"))
    return (fetched.where(F.col("http_status").isNotNull())
            .select(pid.alias("payload_id"), "site_id", "requested_start", "requested_end",
                    "fetched_at", "http_status", "body"))


def append_payloads(fetched: DataFrame, payload_table: str) -> None:
    """Append the successful fetches to a Parquet payload table."""
    as_payload_rows(fetched).write.mode("append").parquet(payload_table)


# Requests that one task makes before all answers so far are stored.
REQUESTS_PER_TASK = 8


def fetch_in_waves(plan: DataFrame, payload_table: str, results: str, fetcher: Fetcher | None = None,
                   wave: int | None = None) -> DataFrame:
    """Fetch a stored plan in waves and append the answers of each wave to the payload table.

    A run that is stopped loses the answers of one wave at most. A wave has
    about ``wave`` requests (default: eight for each task that can run at
    once). Returns all results, failed requests included, from the new folder
    ``results``.
    """
    spark = plan.sparkSession
    wave = wave or REQUESTS_PER_TASK * spark.sparkContext.defaultParallelism
    waves = max(1, -(-plan.count() // wave))
    dealt = F.pmod(F.xxhash64("site_id", "start_date", "end_date"), F.lit(waves))
    for number in range(waves):
        path = f"{results}/wave={number}"
        fetch_weather(plan.where(dealt == number), fetcher).write.parquet(path)
        append_payloads(spark.read.schema(FETCH_SCHEMA).parquet(path), payload_table)
    return spark.read.schema(FETCH_SCHEMA).parquet(*[f"{results}/wave={number}" for number in range(waves)])



# Check statement of the fetch plan in DuckDB SQL.
WEATHER_FETCH_PLAN_SQL = f"""
SELECT s.site_id, s.latitude, s.longitude,
  CASE WHEN s.timezone IS NULL OR regexp_replace(s.timezone, '^\\s+|\\s+$', '', 'g') = ''
       THEN '{DEFAULT_TIMEZONE}' ELSE regexp_replace(s.timezone, '^\\s+|\\s+$', '', 'g') END AS timezone,
  s.start_date, s.end_date
FROM weather_sites s
WHERE s.start_date <= s.end_date AND NOT EXISTS (
  SELECT 1 FROM weather_payloads p
  WHERE p.site_id = s.site_id AND p.requested_start = s.start_date AND p.requested_end = s.end_date
    AND p.http_status = 200 AND json_valid(p.body))
"""
