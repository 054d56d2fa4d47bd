"""Forecasts of reported shelter-nights: their number, their quality, and no look-ahead."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from bedcast.functions.dates import reading_date
from bedcast.operators.dated_model import HALF_LIFE, PENALTY, models_by_day
from bedcast.plans.accuracy import REPORTED_NIGHTS_BY_AREA, facility_forecast_accuracy, reported_forecasts
from bedcast.sources.tables import read_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_counts_and_quality(spark, folder, request):
    tables = request.getfixturevalue(folder)
    found = facility_forecast_accuracy(spark, tables).cache()
    assert_same_rows(found.select("area", "shelter_nights", "mean_occupancy"), tables, REPORTED_NIGHTS_BY_AREA)
    assert found.where("rmse < mae or mae is null").count() == 0
    ratio = duckdb.sql(f"SELECT sum(occupancy) / sum(capacity) FROM '{tables}/occupancy_extracts.parquet' WHERE occupancy IS NOT NULL AND capacity IS NOT NULL").fetchall()[0][0]
    plain = reported_forecasts(spark, tables).agg(F.avg(F.abs(F.col("people") - ratio * F.col("max_capacity")))).first()[0]
    assert found.where("area = 'all'").first()["mae"] < plain


def test_later_reports_change_no_forecast(spark, small_dir):
    readings, cut = read_table(spark, small_dir, "shelter_readings"), F.lit(dt.date(2021, 2, 1))
    changed = readings.withColumn("occupancy", F.when(reading_date(F.col("reading_date")) >= cut, F.lit("1")).otherwise(F.col("occupancy")))
    a, b = (reported_forecasts(spark, small_dir, r).where(F.col("date") <= cut).select("shelter_name", "date", "forecast") for r in (readings, changed))
    assert a.count() > 100 and a.exceptAll(b).isEmpty()


def test_models_equal_direct_fits(spark):
    draw, start = np.random.default_rng(2), dt.date(2021, 1, 1)
    rows = [(start + dt.timedelta(days=int(i) // 3), [1.0, *draw.normal(size=2).tolist()], float(draw.normal()), float(1 + i % 2)) for i in range(60)]
    days = [start, start + dt.timedelta(days=9), start + dt.timedelta(days=400)]
    found = models_by_day(spark.createDataFrame(rows, "date date, x array<double>, y double, w double"), spark.createDataFrame([(d,) for d in days] * 2, "date date"), 3)
    found = {r["date"]: r["weights"] for r in found.collect()}
    assert found[start] == [0.0, 0.0, 0.0] and len(found) == 3
    for day in days[1:]:
        used = [r for r in rows if r[0] < day]
        x, y = np.array([r[1] for r in used]), np.array([r[2] for r in used])
        w = np.array([r[3] * 0.5 ** ((day - r[0]).days / HALF_LIFE) for r in used])
        assert np.allclose(found[day], np.linalg.solve(x.T @ (x * w[:, None]) + np.diag([1e-6, PENALTY, PENALTY]), x.T @ (w * y)))
