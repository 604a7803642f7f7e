"""Newest-fetch-wins and missing-value rules on small hand-built feeds."""

from __future__ import annotations

import datetime as dt

from fieldcast.plans import weather as wx

NAN = float("nan")
T0 = dt.datetime(2024, 5, 2, 6, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 5, 3, 6, 0, tzinfo=dt.timezone.utc)


def _daily(spark, rows):
    return spark.createDataFrame(rows, "site_id long, farm_id long, date date, temperature_2m_max double, "
                                       "temperature_2m_min double, temperature_2m_mean double, precipitation_sum double, "
                                       "wind_speed_10m_max double, et0_fao_evapotranspiration double, fetched_at timestamp")


def _hourly(spark, rows):
    return spark.createDataFrame(rows, "site_id long, farm_id long, time timestamp_ntz, relative_humidity_2m double, "
                                       "wind_speed_10m double, fetched_at timestamp")


def test_newest_fetch_wins_even_when_null(spark):
    d1 = dt.date(2024, 5, 1)
    daily = _daily(spark, [
        (1, 9, d1, 70.0, 50.0, 60.0, 0.2, 10.0, 0.15, T0),
        (1, 9, d1, 70.0, 50.0, 60.0, 0.2, 10.0, 0.15, T0),        # exact copy
        (1, 9, d1, None, 51.0, NAN, 0.0, 11.0, 0.16, T1),          # revision with a NULL and a NaN
        (1, 9, dt.date(2024, 5, 2), 72.0, 52.0, 62.0, NAN, 12.0, 0.2, T0),
    ])
    h = dt.datetime(2024, 5, 1, 0, 0)
    hourly = _hourly(spark, [
        (1, 9, h, 40.0, 5.0, T0),
        (1, 9, h, 60.0, NAN, T1),                                  # revision of the same hour
        (1, 9, h + dt.timedelta(hours=1), NAN, 7.0, T0),
        (1, 9, h + dt.timedelta(hours=1), NAN, 7.0, T0),           # exact copy
    ])
    got = {r.date: r for r in wx.weather_table_from_feeds(daily, hourly).collect()}
    first, second = got[d1], got[dt.date(2024, 5, 2)]
    assert first.max_temp_f is None and first.mean_temp_f is None and first.min_temp_f == 51.0
    assert first.precip_in == 0.0 and first.et0_in == 0.16
    assert first.mean_humidity_pct == 60.0          # hour 0 revised to 60, hour 1 NaN skipped
    assert first.avg_wind_mph == 7.0                # hour 0 wind NaN after revision, hour 1 is 7
    assert second.mean_humidity_pct is None and second.avg_wind_mph is None
    assert second.precip_in is None and second.precip_3day_sum_in == 0.0
    assert first.days_since_rain is None and second.days_since_rain is None
    assert second.temp_3day_avg_f == 62.0           # NULL mean on the first day is skipped
