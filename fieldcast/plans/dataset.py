"""The model-ready irrigation dataset, with a proxy or a measured target.

Proxy target: with no farmer log, the need is estimated as
``max(et0_in - precip_in, 0)`` (water lost to evapotranspiration minus water
added by rain). Measured target: the farmer-logged amount, each log row joined
to its site's weather of that date. In both modes the trailing windows and
counters are recomputed over the rows of the dataset itself, ordered by date.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcast.functions.numeric import round_doubles
from fieldcast.functions.text import strip_ws
from fieldcast.operators.windows import (previous_value, rolling_mean, rolling_sum,
                                         rows_since, series_window)
from fieldcast.plans.weather import BASIC_COLUMNS, RAIN_THRESHOLD_IN, WEATHER_TABLE_FROM_FEEDS_SQL

log = logging.getLogger(__name__)

TARGET_COL = "irrigation_amount"
PROXY_TARGET_TYPE = "proxy_et0_minus_precip"
PROXY_UNIT = "proxy_inches"
MEASURED_TARGET_TYPE = "real_farmer_irrigation"
IRRIGATION_THRESHOLD = 0.001
DATASET_ROUND_PLACES = 4

# The 17 candidate features, in the order models and searches use them.
FEATURE_COLUMNS = [
    "max_temp_f", "min_temp_f", "mean_temp_f", "mean_humidity_pct", "precip_in",
    "avg_wind_mph", "max_wind_mph", "temp_3day_avg_f", "temp_5day_avg_f",
    "precip_3day_sum_in", "precip_5day_sum_in", "wind_3day_avg_mph", "days_since_rain",
    "previous_irrigation_amount", "days_since_irrigation", "day_of_year", "month",
]
# Extra features allowed when the target is not derived from ET0.
MEASURED_EXTRA_FEATURES = ["et0_in", "et0_3day_sum_in"]
# Descriptive log columns carried into the measured dataset when present.
OPTIONAL_LOG_COLUMNS = ["field_name", "notes", "pivot_runtime_hours", "pivot_speed_pct"]

PROXY_COLUMNS = ["site_id", "date", "target_type", TARGET_COL, "irrigation_unit",
                 "estimated_irrigation_need_in", *FEATURE_COLUMNS]


class MissingColumnError(ValueError):
    """A required input column is absent."""


def conform_columns(df: DataFrame, columns: Sequence[str] = BASIC_COLUMNS,
                    mean_from_extremes: bool = False) -> tuple[DataFrame, list[str]]:
    """Add each absent basic weather column as 0.0 and warn once per column.

    Present columns keep their values, NULLs included. With
    ``mean_from_extremes`` an absent ``mean_temp_f`` is the midpoint of the
    extremes instead of 0.0. Returns the table and the warnings issued.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    messages = []
    added = {}
    for c in missing:
        if c == "mean_temp_f" and mean_from_extremes and {"max_temp_f", "min_temp_f"} <= present:
            added[c] = ((F.col("max_temp_f") + F.col("min_temp_f")) / 2).cast("double")
            msg = "missing mean_temp_f: filled with the midpoint of max_temp_f and min_temp_f"
        else:
            added[c] = F.lit(0.0).cast("double")
            msg = f"missing {c}: filled with 0.0"
        messages.append(msg)
        warnings.warn(msg, stacklevel=2)
        log.warning(msg)
    return (df.withColumns(added) if added else df), messages


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} must contain column(s) {', '.join(missing)}; found {', '.join(df.columns)}")


def add_proxy_target(df: DataFrame) -> DataFrame:
    """irrigation_amount = estimated need = max(et0_in - precip_in, 0), NULL inputs as 0."""
    require_columns(df, ["et0_in", "precip_in"], "weather for the proxy target")
    need = F.greatest(F.coalesce(F.col("et0_in"), F.lit(0.0)) - F.coalesce(F.col("precip_in"), F.lit(0.0)),
                      F.lit(0.0))
    return df.withColumns({
        "estimated_irrigation_need_in": need,
        TARGET_COL: need,
        "irrigation_unit": F.lit(PROXY_UNIT),
        "target_type": F.lit(PROXY_TARGET_TYPE),
    })


def add_model_features(df: DataFrame, keys: Sequence[str], order_by: Sequence,
                       with_et0_sum: bool = False) -> DataFrame:
    """Recompute windows and counters over the dataset's own rows.

    days_since_rain counts 1, 2, 3... before the first rain;
    previous_irrigation_amount is the previous target (0 when absent or NULL);
    days_since_irrigation counts rows since the target exceeded 0.001, the
    current row included.
    """
    w = series_window(list(keys), list(order_by))
    target = F.col(TARGET_COL)
    cols = {
        "temp_3day_avg_f": rolling_mean(F.col("mean_temp_f"), w, 3),
        "temp_5day_avg_f": rolling_mean(F.col("mean_temp_f"), w, 5),
        "precip_3day_sum_in": rolling_sum(F.col("precip_in"), w, 3),
        "precip_5day_sum_in": rolling_sum(F.col("precip_in"), w, 5),
        "wind_3day_avg_mph": rolling_mean(F.col("avg_wind_mph"), w, 3),
        "days_since_rain": rows_since(F.col("precip_in") >= RAIN_THRESHOLD_IN, w),
        "previous_irrigation_amount": previous_value(target, w, 0.0),
        "days_since_irrigation": rows_since(target > IRRIGATION_THRESHOLD, w),
        "day_of_year": F.dayofyear("date"),
        "month": F.month("date"),
    }
    if with_et0_sum:
        cols["et0_3day_sum_in"] = rolling_sum(F.col("et0_in"), w, 3)
    return df.withColumns(cols)


def proxy_rows(weather: DataFrame) -> DataFrame:
    """Weather rows with the proxy target, before windows and counters."""
    df, _ = conform_columns(add_proxy_target(weather))
    return df


def proxy_result(featured: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """The proxy dataset's columns of rows that have all features, rounded."""
    out = featured.select(*keys, *[c for c in PROXY_COLUMNS if c not in keys])
    return round_doubles(out.where(F.col(TARGET_COL).isNotNull()), DATASET_ROUND_PLACES)


def model_dataset_proxy(weather: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Model-ready rows per site with the proxy target and the 17 features.

    ``weather`` is the rounded daily weather table. Rows are never dropped: the
    proxy target is never NULL.
    """
    return proxy_result(add_model_features(proxy_rows(weather), keys, ["date"]), keys)


def prepare_irrigation_log(log_df: DataFrame) -> DataFrame:
    """Log rows usable as targets: a date is required, field names normalised.

    Rows with a NULL date cannot be placed and are dropped (see
    :func:`split_irrigation_log` to keep them aside). NULL amounts stay: they
    take part in the windows and are dropped afterwards.
    """
    require_columns(log_df, ["date", TARGET_COL], "the irrigation log")
    out = log_df.where(F.col("date").isNotNull())
    if "field_name" in out.columns:
        out = out.withColumn("field_name", strip_ws(F.lower(F.col("field_name"))))
    return out


def split_irrigation_log(log_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a date, rows without one for quarantine); text is left as logged."""
    require_columns(log_df, ["date", TARGET_COL], "the irrigation log")
    return log_df.where(F.col("date").isNotNull()), log_df.where(F.col("date").isNull())


MEASURED_COLUMNS = ["site_id", "field_name", "date", "target_type", TARGET_COL, "irrigation_unit",
                    "notes", "pivot_runtime_hours", "pivot_speed_pct",
                    *[c for c in FEATURE_COLUMNS], *MEASURED_EXTRA_FEATURES]


def measured_order() -> list[Column]:
    """Order of a field's log rows: date, entry time and amount.

    The other logged columns only break remaining ties, so repeated entries always order the same way.
    """
    return [F.col("date"), F.col("entered_at"), F.col(TARGET_COL).asc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in ("irrigation_unit", "notes", "pivot_runtime_hours", "pivot_speed_pct")]]


def measured_rows(weather: DataFrame, log_df: DataFrame) -> DataFrame:
    """Log rows (repeats included) with the weather of their site and date, before windows and counters."""
    logged = prepare_irrigation_log(log_df)
    if "irrigation_unit" not in logged.columns:
        logged = logged.withColumn("irrigation_unit", F.lit("unknown"))
    if "field_name" not in logged.columns:
        logged = logged.withColumn("field_name", F.lit(None).cast("string"))
    for c in ("notes",):
        if c not in logged.columns:
            logged = logged.withColumn(c, F.lit(None).cast("string"))
    for c in ("pivot_runtime_hours", "pivot_speed_pct"):
        if c not in logged.columns:
            logged = logged.withColumn(c, F.lit(None).cast("double"))
    if "entered_at" not in logged.columns:
        logged = logged.withColumn("entered_at", F.lit(None).cast(T.TimestampType()))
    clash = set(logged.columns) & (set(weather.columns) - {"site_id", "date"})
    if clash:
        raise ValueError(f"log and weather share column(s) {sorted(clash)}")
    log_cols = ["site_id", "field_name", "date", TARGET_COL, "irrigation_unit", "notes",
                "pivot_runtime_hours", "pivot_speed_pct", "entered_at"]
    weather_cols = ["site_id", "date", *BASIC_COLUMNS]
    joined = logged.select(*log_cols).join(weather.select(*weather_cols), ["site_id", "date"], "inner")
    joined, _ = conform_columns(joined.withColumn("target_type", F.lit(MEASURED_TARGET_TYPE)))
    return joined


def measured_result(featured: DataFrame) -> DataFrame:
    """The measured dataset's columns of rows that have all features; rows without an amount go."""
    return round_doubles(featured.where(F.col(TARGET_COL).isNotNull()).select(*MEASURED_COLUMNS), DATASET_ROUND_PLACES)


def model_dataset_measured(weather: DataFrame, log_df: DataFrame) -> DataFrame:
    """Model-ready rows per site and field with the logged amount as target.

    Each log row (repeats included) joins the weather row of its site and date;
    windows run per (site_id, field_name) over the joined rows ordered by date,
    entry time and amount, so "3-day" means three logged rows. Rows whose
    amount is NULL are dropped only after the windows.
    """
    rows = measured_rows(weather, log_df)
    return measured_result(add_model_features(rows, ["site_id", "field_name"], measured_order(), with_et0_sum=True))


def dataset_metadata(dataset: DataFrame, keys: Sequence[str] = ("site_id",),
                     using_proxy_target: bool = True) -> DataFrame:
    """One metadata record per series: target, features, row count, date range."""
    features = FEATURE_COLUMNS if using_proxy_target else FEATURE_COLUMNS + MEASURED_EXTRA_FEATURES
    target_type = PROXY_TARGET_TYPE if using_proxy_target else MEASURED_TARGET_TYPE
    agg = dataset.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                     F.min("date").alias("_dmin"), F.max("date").alias("_dmax"))
    return agg.select(
        *keys,
        F.lit(TARGET_COL).alias("target_col"),
        F.lit(target_type).alias("target_type"),
        F.array(*[F.lit(c) for c in features]).alias("feature_cols"),
        F.lit(using_proxy_target).alias("using_proxy_target"),
        F.col("rows").cast("bigint").alias("rows"),
        F.date_format("_dmin", "yyyy-MM-dd").alias("date_min"),
        F.date_format("_dmax", "yyyy-MM-dd").alias("date_max"),
    )


def _r4(c: str) -> str:
    return f"round_even({c} * 10000, 0) / 10000"


# Check statement of the proxy model dataset in DuckDB SQL, built on the
# check statement of the weather table; tests compare the job with it.
MODEL_DATASET_PROXY_SQL = f"""
WITH w AS ({WEATHER_TABLE_FROM_FEEDS_SQL}
), p AS (
  SELECT *, greatest(coalesce(et0_in, 0) - coalesce(precip_in, 0), 0.0) AS need,
    row_number() OVER (PARTITION BY site_id ORDER BY date) AS rn
  FROM w
), f AS (
  SELECT *,
    avg(mean_temp_f) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS t3,
    avg(mean_temp_f) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS t5,
    sum(precip_in) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS p3,
    sum(precip_in) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS p5,
    avg(avg_wind_mph) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS w3,
    rn - coalesce(max(CASE WHEN precip_in >= 0.01 THEN rn END) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS dsr,
    coalesce(lag(need) OVER (PARTITION BY site_id ORDER BY date), 0) AS prev,
    rn - coalesce(max(CASE WHEN need > 0.001 THEN rn END) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS dsi
  FROM p
)
SELECT site_id, date, 'proxy_et0_minus_precip' AS target_type,
  {_r4('need')} AS irrigation_amount, 'proxy_inches' AS irrigation_unit,
  {_r4('need')} AS estimated_irrigation_need_in,
  {_r4('max_temp_f')} AS max_temp_f, {_r4('min_temp_f')} AS min_temp_f, {_r4('mean_temp_f')} AS mean_temp_f,
  {_r4('mean_humidity_pct')} AS mean_humidity_pct, {_r4('precip_in')} AS precip_in,
  {_r4('avg_wind_mph')} AS avg_wind_mph, {_r4('max_wind_mph')} AS max_wind_mph,
  {_r4('t3')} AS temp_3day_avg_f, {_r4('t5')} AS temp_5day_avg_f,
  {_r4('p3')} AS precip_3day_sum_in, {_r4('p5')} AS precip_5day_sum_in, {_r4('w3')} AS wind_3day_avg_mph,
  CAST(dsr AS INTEGER) AS days_since_rain, {_r4('prev')} AS previous_irrigation_amount,
  CAST(dsi AS INTEGER) AS days_since_irrigation, day_of_year, month
FROM f
"""


# Check statement of the measured-target dataset in DuckDB SQL.
MODEL_DATASET_MEASURED_SQL = f"""
WITH w AS ({WEATHER_TABLE_FROM_FEEDS_SQL}
), l AS (
  SELECT site_id, lower(regexp_replace(field_name, '^\\s+|\\s+$', '', 'g')) AS field_name, date, irrigation_amount,
    irrigation_unit, notes, pivot_runtime_hours, pivot_speed_pct, entered_at
  FROM irrigation_log WHERE date IS NOT NULL
), j AS (
  SELECT l.*, w.max_temp_f, w.min_temp_f, w.mean_temp_f, w.mean_humidity_pct, w.precip_in, w.avg_wind_mph,
    w.max_wind_mph, w.et0_in,
    row_number() OVER (PARTITION BY l.site_id, l.field_name ORDER BY l.date, l.entered_at,
                       l.irrigation_amount NULLS LAST, l.irrigation_unit NULLS FIRST, l.notes NULLS FIRST,
                       l.pivot_runtime_hours NULLS FIRST, l.pivot_speed_pct NULLS FIRST) AS rn
  FROM l JOIN w ON l.site_id = w.site_id AND l.date = w.date
), f AS (
  SELECT *,
    avg(mean_temp_f) OVER (PARTITION BY site_id, field_name ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS t3,
    avg(mean_temp_f) OVER (PARTITION BY site_id, field_name ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS t5,
    sum(precip_in) OVER (PARTITION BY site_id, field_name ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS p3,
    sum(precip_in) OVER (PARTITION BY site_id, field_name ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS p5,
    avg(avg_wind_mph) OVER (PARTITION BY site_id, field_name ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS w3,
    sum(et0_in) OVER (PARTITION BY site_id, field_name ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS e3,
    rn - coalesce(max(CASE WHEN precip_in >= 0.01 THEN rn END) OVER (PARTITION BY site_id, field_name ORDER BY rn
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS dsr,
    coalesce(lag(irrigation_amount) OVER (PARTITION BY site_id, field_name ORDER BY rn), 0) AS prev,
    rn - coalesce(max(CASE WHEN irrigation_amount > 0.001 THEN rn END) OVER (PARTITION BY site_id, field_name
         ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS dsi
  FROM j
)
SELECT site_id, field_name, date, 'real_farmer_irrigation' AS target_type, {_r4('irrigation_amount')} AS irrigation_amount,
  irrigation_unit, notes, {_r4('pivot_runtime_hours')} AS pivot_runtime_hours, {_r4('pivot_speed_pct')} AS pivot_speed_pct,
  {_r4('max_temp_f')} AS max_temp_f, {_r4('min_temp_f')} AS min_temp_f, {_r4('mean_temp_f')} AS mean_temp_f,
  {_r4('mean_humidity_pct')} AS mean_humidity_pct, {_r4('precip_in')} AS precip_in, {_r4('avg_wind_mph')} AS avg_wind_mph,
  {_r4('max_wind_mph')} AS max_wind_mph, {_r4('t3')} AS temp_3day_avg_f, {_r4('t5')} AS temp_5day_avg_f,
  {_r4('p3')} AS precip_3day_sum_in, {_r4('p5')} AS precip_5day_sum_in, {_r4('w3')} AS wind_3day_avg_mph,
  CAST(dsr AS INTEGER) AS days_since_rain, {_r4('prev')} AS previous_irrigation_amount,
  CAST(dsi AS INTEGER) AS days_since_irrigation, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
  CAST(month(date) AS INTEGER) AS month, {_r4('et0_in')} AS et0_in, {_r4('e3')} AS et0_3day_sum_in
FROM f WHERE irrigation_amount IS NOT NULL
"""


# Check statements in DuckDB SQL for the log load and the metadata records.
IRRIGATION_LOG_LOAD_SQL = "SELECT * FROM irrigation_log WHERE date IS NOT NULL"

DATASET_METADATA_SQL = f"""
WITH m AS ({MODEL_DATASET_PROXY_SQL}
)
SELECT site_id, '{TARGET_COL}' AS target_col, '{PROXY_TARGET_TYPE}' AS target_type,
  [{", ".join(f"'{c}'" for c in FEATURE_COLUMNS)}] AS feature_cols, true AS using_proxy_target,
  count(*) AS rows, strftime(min(date), '%Y-%m-%d') AS date_min, strftime(max(date), '%Y-%m-%d') AS date_max
FROM m GROUP BY site_id
"""

MODEL_DATASET_MEASURED_INCREMENTAL_SQL = f"""
SELECT site_id, field_name, date, target_type, irrigation_amount, irrigation_unit, previous_irrigation_amount,
  days_since_irrigation, days_since_rain, temp_3day_avg_f, precip_3day_sum_in, et0_3day_sum_in
FROM ({MODEL_DATASET_MEASURED_SQL})
"""
