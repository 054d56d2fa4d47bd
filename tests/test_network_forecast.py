"""The week ahead of the city-wide series: no look-ahead, and features of coming days built as for real days."""

from __future__ import annotations

import datetime as dt

from bedcast.operators import network_forecast as nf
from bedcast.plans.network import network_window_split


def test_coming_days_have_the_features_of_real_days(spark):
    """With forecasts equal to what then happens, the built features equal the real ones."""
    start = dt.date(2020, 1, 1)
    daily = spark.createDataFrame([(start + dt.timedelta(days=i), 40, 4, 10.0) for i in range(40)], "date date, total_occupancy long, shelter_count long, avg_occupancy_per_shelter double")
    hourly = spark.createDataFrame([], "station_id string, date_time string, year int, month int, day int, temp_c string, precip_mm double, rel_humidity int, source_file string")
    holiday = [start + dt.timedelta(days=30)]
    windows = nf.origins(nf.feature_rows(daily, hourly, holiday)).cache()
    state = nf.forecast_days(windows, nf.WindowModel([0.0] * 7 * len(nf.NETWORK_FEATURES), 10.0), holiday)
    real = {r["k"]: r["steps"] for r in windows.collect()}
    for r in state.where("label is not null").collect():
        if r["k"] + 6 in real:
            assert r["steps"] == real[r["k"] + 6]
