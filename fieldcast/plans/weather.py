"""The daily weather table per site, from feeds or from archive payloads.

Steps: keep the newest fetch of each daily row and each hourly reading, roll
hours up to daily means per local date, left-join them to the daily rows, then
add trailing windows, the rain counter and calendar parts, and round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.functions.numeric import exact_mean, nan_to_null, round_doubles
from fieldcast.operators.dedup import latest_per_key
from fieldcast.operators.windows import rolling_mean, rolling_sum, rows_since, series_window

# Archive variable names of the daily feed and the names of the weather table.
DAILY_RENAMES = {
    "temperature_2m_max": "max_temp_f",
    "temperature_2m_min": "min_temp_f",
    "temperature_2m_mean": "mean_temp_f",
    "precipitation_sum": "precip_in",
    "wind_speed_10m_max": "max_wind_mph",
    "et0_fao_evapotranspiration": "et0_in",
}
DAILY_MEASURES = list(DAILY_RENAMES)
HOURLY_MEASURES = ["relative_humidity_2m", "wind_speed_10m"]

# Eight basic measures of a daily row, in table order.
BASIC_COLUMNS = ["max_temp_f", "min_temp_f", "mean_temp_f", "mean_humidity_pct",
                 "precip_in", "avg_wind_mph", "max_wind_mph", "et0_in"]

# Column order of the daily weather table (after the site key).
WEATHER_COLUMNS = ["date", *BASIC_COLUMNS,
                   "temp_3day_avg_f", "temp_5day_avg_f", "precip_3day_sum_in",
                   "precip_5day_sum_in", "wind_3day_avg_mph", "et0_3day_sum_in",
                   "days_since_rain", "day_of_year", "month"]

RAIN_THRESHOLD_IN = 0.01
WEATHER_ROUND_PLACES = 3


def current_daily(daily: DataFrame) -> DataFrame:
    """Newest fetch per (site_id, date) of the daily feed, NaN turned to NULL."""
    cols = ["site_id", "farm_id", "date", *DAILY_MEASURES, "fetched_at"]
    latest = latest_per_key(daily.select(*cols), ["site_id", "date"], ["fetched_at"])
    return latest.withColumns({c: nan_to_null(F.col(c)) for c in DAILY_MEASURES})


def current_hourly(hourly: DataFrame) -> DataFrame:
    """Newest fetch per (site_id, time) of the hourly feed, NaN turned to NULL."""
    cols = ["site_id", "time", *HOURLY_MEASURES, "fetched_at"]
    latest = latest_per_key(hourly.select(*cols), ["site_id", "time"], ["fetched_at"])
    return latest.withColumns({c: nan_to_null(F.col(c)) for c in HOURLY_MEASURES})


def hourly_daily_means(hours: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Mean humidity and wind of the non-NULL hourly values per local date.

    ``hours`` has ``time`` as a local wall-clock timestamp without zone, so its
    date part is the site's local date. Partial aggregation collapses the 24
    hours of a day before the shuffle.
    """
    return (hours
            .withColumn("date", F.to_date(F.col("time")))
            .groupBy(*keys, "date")
            .agg(exact_mean(F.col("relative_humidity_2m")).alias("mean_humidity_pct"),
                 exact_mean(F.col("wind_speed_10m")).alias("avg_wind_mph")))


def rename_daily(daily: DataFrame) -> DataFrame:
    return daily.withColumnsRenamed(DAILY_RENAMES)


def add_weather_features(df: DataFrame, keys: Sequence[str] = ("site_id",),
                         order_by: Sequence[str] = ("date",)) -> DataFrame:
    """Trailing windows, the nullable rain counter and calendar parts."""
    w = series_window(list(keys), list(order_by))
    return df.withColumns({
        "temp_3day_avg_f": rolling_mean(F.col("mean_temp_f"), w, 3),
        "temp_5day_avg_f": rolling_mean(F.col("mean_temp_f"), w, 5),
        "precip_3day_sum_in": rolling_sum(F.col("precip_in"), w, 3),
        "precip_5day_sum_in": rolling_sum(F.col("precip_in"), w, 5),
        "wind_3day_avg_mph": rolling_mean(F.col("avg_wind_mph"), w, 3),
        "et0_3day_sum_in": rolling_sum(F.col("et0_in"), w, 3),
        "days_since_rain": rows_since(F.col("precip_in") >= RAIN_THRESHOLD_IN, w, before_first="null"),
        "day_of_year": F.dayofyear("date"),
        "month": F.month("date"),
    })


def assemble_weather_table(daily_rows: DataFrame, day_means: DataFrame) -> DataFrame:
    """Join renamed daily rows to hourly day means and add the features.

    ``daily_rows``: site_id, date and the six renamed daily measures, one row
    per (site_id, date). ``day_means``: site_id, date, mean_humidity_pct,
    avg_wind_mph. Days without hours keep NULL humidity and wind.
    """
    base = daily_rows.join(day_means, ["site_id", "date"], "left")
    table = add_weather_features(base).select("site_id", *WEATHER_COLUMNS)
    return round_doubles(table, WEATHER_ROUND_PLACES)


def weather_table_from_feeds(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """The 18-column daily weather table per site from the daily and hourly feeds."""
    days = rename_daily(current_daily(daily).drop("farm_id", "fetched_at"))
    means = hourly_daily_means(current_hourly(hourly))
    return assemble_weather_table(days, means)


def site_farms(daily: DataFrame) -> DataFrame:
    """site_id -> farm_id as found in the daily feed (one farm per site)."""
    return daily.groupBy("site_id").agg(F.max("farm_id").alias("farm_id"))


# Check statement of the daily weather table, in DuckDB SQL over the
# views daily_weather and hourly_weather; tests compare the job with it.
WEATHER_TABLE_FROM_FEEDS_SQL = """
WITH d_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY fetched_at DESC) AS rk
  FROM daily_weather
), d AS (
  SELECT site_id, date,
    CASE WHEN isnan(temperature_2m_max) THEN NULL ELSE temperature_2m_max END AS max_temp_f,
    CASE WHEN isnan(temperature_2m_min) THEN NULL ELSE temperature_2m_min END AS min_temp_f,
    CASE WHEN isnan(temperature_2m_mean) THEN NULL ELSE temperature_2m_mean END AS mean_temp_f,
    CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END AS precip_in,
    CASE WHEN isnan(wind_speed_10m_max) THEN NULL ELSE wind_speed_10m_max END AS max_wind_mph,
    CASE WHEN isnan(et0_fao_evapotranspiration) THEN NULL ELSE et0_fao_evapotranspiration END AS et0_in
  FROM d_ranked WHERE rk = 1
), h_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, "time" ORDER BY fetched_at DESC) AS rk
  FROM hourly_weather
), h AS (
  SELECT site_id, CAST("time" AS DATE) AS date,
    CAST(avg(CAST(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS DECIMAL(24,6))) AS DOUBLE) AS mean_humidity_pct,
    CAST(avg(CAST(CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS DECIMAL(24,6))) AS DOUBLE) AS avg_wind_mph
  FROM h_ranked WHERE rk = 1 GROUP BY 1, 2
), j AS (
  SELECT d.*, h.mean_humidity_pct, h.avg_wind_mph,
    row_number() OVER (PARTITION BY d.site_id ORDER BY d.date) AS rn
  FROM d LEFT JOIN h ON d.site_id = h.site_id AND d.date = h.date
), f AS (
  SELECT *,
    avg(mean_temp_f) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS temp_3day_avg_f,
    avg(mean_temp_f) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS temp_5day_avg_f,
    sum(precip_in) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS precip_3day_sum_in,
    sum(precip_in) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS precip_5day_sum_in,
    avg(avg_wind_mph) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS wind_3day_avg_mph,
    sum(et0_in) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS et0_3day_sum_in,
    rn - max(CASE WHEN precip_in >= 0.01 THEN rn END) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dsr
  FROM j
)
SELECT site_id, date,
  round_even(max_temp_f * 1000, 0) / 1000 AS max_temp_f,
  round_even(min_temp_f * 1000, 0) / 1000 AS min_temp_f,
  round_even(mean_temp_f * 1000, 0) / 1000 AS mean_temp_f,
  round_even(mean_humidity_pct * 1000, 0) / 1000 AS mean_humidity_pct,
  round_even(precip_in * 1000, 0) / 1000 AS precip_in,
  round_even(avg_wind_mph * 1000, 0) / 1000 AS avg_wind_mph,
  round_even(max_wind_mph * 1000, 0) / 1000 AS max_wind_mph,
  round_even(et0_in * 1000, 0) / 1000 AS et0_in,
  round_even(temp_3day_avg_f * 1000, 0) / 1000 AS temp_3day_avg_f,
  round_even(temp_5day_avg_f * 1000, 0) / 1000 AS temp_5day_avg_f,
  round_even(precip_3day_sum_in * 1000, 0) / 1000 AS precip_3day_sum_in,
  round_even(precip_5day_sum_in * 1000, 0) / 1000 AS precip_5day_sum_in,
  round_even(wind_3day_avg_mph * 1000, 0) / 1000 AS wind_3day_avg_mph,
  round_even(et0_3day_sum_in * 1000, 0) / 1000 AS et0_3day_sum_in,
  CAST(dsr AS INTEGER) AS days_since_rain,
  CAST(dayofyear(date) AS INTEGER) AS day_of_year,
  CAST(month(date) AS INTEGER) AS month
FROM f
"""


def weather_table_from_payloads(payloads: DataFrame) -> DataFrame:
    """The 18-column daily weather table per site from raw archive payloads.

    Only payloads that pass validation count. Each daily date and each hour
    takes the values of the newest counting payload (latest fetch, then the
    larger payload id); JSON null and NaN become NULL.
    """
    from fieldcast.session import work_dir
    from fieldcast.sources import payloads as pl

    # Bodies are parsed once: the parsed valid payloads feed both the daily
    # and the hourly branch, so they are checkpointed to the shared folder.
    work_dir(payloads.sparkSession)
    ok = pl.ok_payloads(payloads).checkpoint(eager=True)
    ranks = pl.payload_order(ok)
    value_cols = list(DAILY_RENAMES.values())
    daily = pl.unnest_daily(ok).join(ranks, "payload_id")
    days = latest_per_key(daily.select("site_id", "date", *value_cols, "payload_rank"),
                          ["site_id", "date"], ["payload_rank"]).drop("payload_rank")
    days = days.withColumns({c: nan_to_null(F.col(c)) for c in value_cols})
    hourly = pl.unnest_hourly(ok).join(ranks, "payload_id")
    hours = latest_per_key(hourly.select("site_id", "time", *HOURLY_MEASURES, "payload_rank"),
                           ["site_id", "time"], ["payload_rank"]).drop("payload_rank")
    hours = hours.withColumns({c: nan_to_null(F.col(c)) for c in HOURLY_MEASURES})
    return assemble_weather_table(days, hourly_daily_means(hours))


def hourly_to_daily(hourly: DataFrame) -> DataFrame:
    """Daily mean humidity and wind per site from the newest reading of each hour,
    with the number of distinct hours behind each day; doubles rounded to 3 places."""
    return day_means(current_hourly(hourly))


def day_means(hours: DataFrame) -> DataFrame:
    """The daily roll-up of hours that are distinct per site."""
    means = (hours.withColumn("date", F.to_date(F.col("time")))
             .groupBy("site_id", "date")
             .agg(exact_mean(F.col("relative_humidity_2m")).alias("mean_humidity_pct"),
                  exact_mean(F.col("wind_speed_10m")).alias("avg_wind_mph"),
                  F.count(F.lit(1)).cast("int").alias("n_hours")))
    return round_doubles(means, WEATHER_ROUND_PLACES)


# Check statement of the hourly roll-up in DuckDB SQL.
HOURLY_TO_DAILY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, "time" ORDER BY fetched_at DESC) AS rk FROM hourly_weather
)
SELECT site_id, CAST("time" AS DATE) AS date,
  round_even(CAST(avg(CAST(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS DECIMAL(24,6))) AS DOUBLE) * 1000, 0) / 1000 AS mean_humidity_pct,
  round_even(CAST(avg(CAST(CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS DECIMAL(24,6))) AS DOUBLE) * 1000, 0) / 1000 AS avg_wind_mph,
  CAST(count(*) AS INTEGER) AS n_hours
FROM r WHERE rk = 1 GROUP BY 1, 2
"""
