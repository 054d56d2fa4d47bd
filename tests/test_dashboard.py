"""Forecasts of the owner dashboard: learnt from earlier nights only, and close to what is read later."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from bedcast.operators.readings import nightly_first
from bedcast.plans.operations import DEFAULT_AS_OF, _accepted, night_forecasts, owner_dashboard
from bedcast.sources.tables import read_table

AS_OF = dt.date(2025, 6, 30)


def test_forecasts_use_earlier_nights_only(spark):
    rng = random.Random(5)
    registry = spark.createDataFrame([(i, 100 * (i + 1)) for i in range(8)] + [(8, 0), (9, None), (10, 50)], "facility_id long, max_capacity int")
    rows = [(i, AS_OF - dt.timedelta(days=d), (i + 1) * (10.0 * i + rng.uniform(0, 5)), d) for i in range(8) for d in range(-3, 60)]
    readings = spark.createDataFrame(rows, "facility_id long, date date, occupancy double, seq long").repartition(4)
    found = {r["facility_id"]: r["forecast"] for r in night_forecasts(readings, registry, AS_OF).collect()}
    assert set(found) == {*range(8), 10} and 0 <= found[10] <= 50
    assert all(abs(found[i] - (i + 1) * (10 * i + 2.5)) < 4 * (i + 1) for i in range(8))
    earlier = night_forecasts(readings.where(F.col("date") < F.lit(AS_OF)), registry, AS_OF).collect()
    assert all(abs(r["forecast"] - found[r["facility_id"]]) < 1e-6 for r in earlier)
    assert night_forecasts(readings.limit(0), registry, AS_OF).where("forecast <> 0").isEmpty()


def test_forecasts_beat_the_mean(spark, mid_dir):
    registry = read_table(spark, mid_dir, "facility_registry")
    accepted = _accepted(spark, mid_dir)
    errors = [0.0, 0.0]
    for back in (0, 20, 40):
        day = DEFAULT_AS_OF - dt.timedelta(days=back)
        actual = nightly_first(accepted.where(F.col("date") == F.lit(day)))
        mean = accepted.where(F.col("date") < F.lit(day)).join(registry.select("facility_id", "max_capacity"), "facility_id").agg(
            F.avg(F.least(F.lit(1.0), F.col("occupancy") / F.col("max_capacity")))).first()[0]
        row = actual.join(night_forecasts(accepted, registry, day), "facility_id").join(registry.select("facility_id", "max_capacity"), "facility_id").agg(
            F.sum(F.abs(F.col("forecast") - F.col("occupancy"))), F.sum(F.abs(F.col("max_capacity") * mean - F.col("occupancy")))).first()
        errors = [a + (b or 0) for a, b in zip(errors, row)]
    assert 0 < errors[0] < errors[1], errors


def test_dashboard_sums_the_forecasts(spark, mid_dir):
    total = owner_dashboard(spark, mid_dir).agg(F.sum("total_predicted"), F.sum("facilities")).first()
    registry = read_table(spark, mid_dir, "facility_registry")
    forecast = night_forecasts(_accepted(spark, mid_dir), registry, DEFAULT_AS_OF).agg(F.sum("forecast")).first()[0]
    assert abs(total[0] - forecast) < 1e-3 and total[1] == registry.where("owner_id is not null").count()
