"""Forecasters: repeatability, beating a constant, and the laws of their outputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from bedcast.operators import forest
from bedcast.operators.forest import fit_forest, predict_forest
from bedcast.plans import facility, forecasting, models, network, operations, recommendations, sequences
from bedcast.plans.common import occupancy_lines
from bedcast.sources.tables import read_table


def test_forest_is_seeded_and_beats_the_mean():
    rng = np.random.default_rng(1)
    t = np.arange(600)
    X = np.column_stack([np.sin(2 * np.pi * t / 7), np.cos(2 * np.pi * t / 365), t % 7])
    y = 50 + 10 * X[:, 0] + 20 * X[:, 1] + rng.normal(size=600)
    a = fit_forest(X[:500], y[:500], n_trees=20, max_depth=6, seed=42)
    b = fit_forest(X[:500], y[:500], n_trees=20, max_depth=6, seed=42)
    pa, pb = predict_forest(a, X[500:]), predict_forest(b, X[500:])
    assert np.array_equal(pa, pb)
    assert np.abs(pa - y[500:]).mean() < np.abs(y[:500].mean() - y[500:]).mean()


def test_series_forest_quality(spark, mid_dir):
    fc = forecasting.series_forest_forecasts(spark, mid_dir)
    assert fc.where(F.col("forecast").isNull() | (F.col("forecast") < 0)).isEmpty()
    lines = occupancy_lines(spark, mid_dir)
    means = lines.where(F.col("date") < "2019-01-01").groupBy("shelter_name", "program_name").agg(
        F.avg("occupancy").alias("m"))
    row = fc.join(means, ["shelter_name", "program_name"]).where(F.col("occupancy").isNotNull()).agg(
        F.avg(F.abs(F.col("occupancy") - F.col("forecast"))).alias("forest"),
        F.avg(F.abs(F.col("occupancy") - F.col("m"))).alias("mean")).first()
    assert row["forest"] < row["mean"]


def test_forest_recommendation_laws(spark, small_dir):
    recs = forecasting.forest_recommendations(spark, small_dir)
    assert recs.where(F.col("excess") < 0).isEmpty()
    bad_grade = ~(((F.col("excess") <= 2) & (F.col("severity") == "LOW"))
                  | ((F.col("excess") > 2) & (F.col("excess") <= 5) & (F.col("severity") == "MEDIUM"))
                  | ((F.col("excess") > 5) & (F.col("severity") == "HIGH")))
    assert recs.where(bad_grade).isEmpty()


def test_network_model_laws(spark, small_dir):
    m = models.network_model_training(spark, small_dir)
    rows = {r["split"]: r for r in m.collect()}
    split = network.network_window_split(spark, small_dir)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert {k: v["windows"] for k, v in rows.items()} == counts
    for r in rows.values():
        assert abs(r["rmse"] - r["mse"] ** 0.5) < 1e-9
    fit_mean = split.where(F.col("split") == "fit").agg(F.avg("label")).first()[0]
    base = split.where(F.col("split") == "test").agg(F.avg(F.abs(F.col("label") - F.lit(fit_mean)))).first()[0]
    assert rows["test"]["mae"] < base


def test_compare_models_laws(spark, small_dir):
    rows = models.compare_models(spark, small_dir).collect()
    assert {r["model"] for r in rows} >= {"linear", "forest", "boosted"}
    assert len({r["test_windows"] for r in rows}) == 1
    for r in rows:
        if r["status"] == "ok":
            assert r["rmse"] >= r["mae"]


def test_shelter_model_quality(spark, small_dir):
    rows = {r["split"]: r for r in models.shelter_model_training(spark, small_dir).collect()}
    windows = models.shelter_windows(spark, small_dir)
    assert rows["train"]["windows"] + rows["test"]["windows"] == windows.count()
    train_mean = windows.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    base = windows.where(F.col("split") == "test").agg(F.avg(F.abs(F.col("label") - F.lit(train_mean)))).first()[0]
    assert rows["test"]["mae"] < base


def test_random_split_is_stable(spark, mid_dir):
    a = sequences.random_window_split(spark, mid_dir)
    b = sequences.random_window_split(spark, mid_dir).repartition(3)
    assert a.exceptAll(b).isEmpty()
    n = a.count()
    share = a.where(F.col("split") == "test").count() / n
    assert abs(share - 0.2) <= (0.01 if n >= 10_000 else 0.05)
    c = sequences.random_window_split(spark, mid_dir, seed=7)
    assert not a.exceptAll(c).isEmpty()


def test_facility_forecast_laws(spark, small_dir):
    f = facility.facility_forecasts(spark, small_dir)
    grid = operations.forecast_request_grid(spark, small_dir)
    assert f.count() == grid.count()
    capped = f.where(F.col("max_capacity").isNotNull())
    assert capped.where((F.col("predicted_occupancy") < 0)
                        | (F.col("predicted_occupancy") > F.col("max_capacity"))).isEmpty()
    gap = F.abs(F.col("utilization_rate") - 100 * F.col("predicted_occupancy") / F.col("max_capacity"))
    assert capped.where(gap > 50 / F.col("max_capacity") + 0.05).isEmpty()


def test_reporting_facilities_within_tolerance(spark, mid_dir):
    approx = operations.reporting_facilities_approx(spark, mid_dir)
    accepted = operations._accepted(spark, mid_dir)
    exact = accepted.groupBy("date").agg(F.count_distinct("facility_id").alias("exact"))
    bad = approx.join(exact, "date").where(
        F.abs(F.col("facilities") - F.col("exact")) > F.greatest(F.lit(1.0), 0.05 * F.col("exact")))
    assert bad.isEmpty()


def test_json_export_round_trip(spark, small_dir):
    back = recommendations.recommendations_json_export(spark, small_dir)
    written = recommendations._recs_with_messages(spark, small_dir).select(*recommendations.EXPORT_COLUMNS)
    assert back.exceptAll(written).isEmpty() and written.exceptAll(back).isEmpty()


def test_enrichment_keeps_every_row(spark, small_dir):
    def generator(prompt):
        if "HIGH" in prompt:
            raise RuntimeError("made-up failure for the test")
        return "advice"

    out = recommendations.enrich_recommendations(spark, small_dir, generator=generator, max_concurrent_calls=2)
    recs = recommendations._recs_with_messages(spark, small_dir)
    assert out.count() == recs.count()
    assert out.where((F.col("severity") == "HIGH") & F.col("feedback_error").isNull()).isEmpty()
    assert out.where((F.col("severity") != "HIGH") & (F.col("llm_feedback") != "advice")).isEmpty()
    default = recommendations.enrich_recommendations(spark, small_dir)
    assert default.where(F.col("llm_feedback").isNull() | F.col("feedback_error").isNotNull()).isEmpty()


def test_registry_reads(spark, small_dir):
    assert read_table(spark, small_dir, "facility_registry").count() > 0


def test_trees_do_not_depend_on_their_group(monkeypatch):
    rng = np.random.default_rng(3)
    X, y = rng.normal(size=(300, 4)), rng.normal(size=300)
    whole = predict_forest(fit_forest(X, y, n_trees=9, max_depth=5), X)
    monkeypatch.setattr(forest, "GROUP_ROWS", 700)
    assert np.array_equal(whole, predict_forest(fit_forest(X, y, n_trees=9, max_depth=5), X))


def test_request_windows_are_those_that_forecasts_score(spark, mid_dir):
    windows = facility.request_feature_windows(spark, mid_dir)
    key = ["request_id", "target_date", "area", "area_code"]
    forecasts = facility.facility_forecasts(spark, mid_dir).select(key)
    assert windows.count() == forecasts.count() > 0
    assert windows.select(key).exceptAll(forecasts).isEmpty() and windows.where("features is null").isEmpty()
