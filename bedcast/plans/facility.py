"""Facility forecasting: feature windows for requests, a trained area-day forecaster, scaled forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.functions.numbers import round_even, truncated_count
from bedcast.operators import forecast_features as ff
from bedcast.operators import geo
from bedcast.operators import requests as rq
from bedcast.plans.common import occupancy_lines
from bedcast.plans.geo import area_model
from bedcast.session import fresh_folder
from bedcast.sources.files import save_table, write_json
from bedcast.sources.tables import read_table


def _sites_and_windows(spark: SparkSession, tables_dir: str, model: geo.AreaModel) -> tuple[DataFrame, DataFrame]:
    """Grid rows of valid requests with the site's area, and the feature windows of their areas and dates.

    The area comes from the request's own postal code and address, as a request can be for a new site.
    """
    grid = rq.request_grid(rq.validate_requests(read_table(spark, tables_dir, "forecast_requests")))
    sites = geo.assign_areas(grid, model, "postal_code", "address")
    return sites, ff.feature_windows(sites, read_table(spark, tables_dir, "weather_hourly"),
                                     read_table(spark, tables_dir, "holiday_calendar"), model)


def request_feature_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid request and date: the seven-step calendar, weather and area window the forecaster scores.

    These are the windows that ``facility_forecasts`` scores. ``facility_name`` is the registered name of the facility
    that a request is bound to, if any.
    """
    sites, windows = _sites_and_windows(spark, tables_dir, area_model(spark, tables_dir))
    registered = read_table(spark, tables_dir, "facility_registry").groupBy("facility_id").agg(F.min("name").alias("facility_name"))
    return sites.join(windows, ["area_code", "target_date"], "left").join(registered, "facility_id", "left").select(
        "request_id", "target_date", "facility_id", "facility_name", "area", "area_code", "features")


def train_area_forecaster(spark: SparkSession, tables_dir: str,
                          model_areas: geo.AreaModel | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit the area-day forecaster: seven-step window features to the area's mean utilization percent.

    Returns the fitted pipeline and its (saved) training table.

    Training rows are the distinct (area, date) pairs of the extract lines with capacity, so
    the training table has one row per area and day however many lines there are.
    """
    model_areas = model_areas or area_model(spark, tables_dir)
    lines = geo.assign_areas(occupancy_lines(spark, tables_dir), model_areas).where(
        (F.col("capacity") > 0) & F.col("occupancy").isNotNull())
    target = lines.groupBy("area_code", F.col("date").alias("target_date")).agg(
        (F.avg(F.col("occupancy") / F.col("capacity")) * 100).alias("label"))
    windows = ff.feature_windows(target, read_table(spark, tables_dir, "weather_hourly"),
                                 read_table(spark, tables_dir, "holiday_calendar"), model_areas)
    train = save_table(spark, target.join(windows, ["area_code", "target_date"]).select(
        "area_code", "target_date", "label", array_to_vector("flat").alias("raw_features")), "area-forecaster-train")
    pipe = Pipeline(stages=[
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
    ])
    return pipe.fit(train), train


def scaled_forecast(raw: Column, cap: Column) -> tuple[Column, Column]:
    """People and utilization percent from a forecast utilization and a site's spaces (null when not known)."""
    s = F.greatest(F.lit(0.0), F.least(raw * cap / 100.0, cap.cast("double")))
    predicted = F.when(cap.isNotNull(), round_even(s, 0)).otherwise(round_even(F.greatest(F.lit(0.0), raw), 0))
    return predicted, F.when(cap.isNotNull(), round_even(s * 100.0 / cap, 1))


def facility_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every valid request for each requested date, scaled to the site's capacity.

    raw = the area-day forecaster's utilization percent; with capacity c: s = clamp(raw * c / 100,
    0, c), predicted_occupancy = s rounded half to even, utilization_rate = 100 s / c to one
    decimal. Written as a table and as JSON records with nested area information.
    """
    areas = area_model(spark, tables_dir)
    model, _ = train_area_forecaster(spark, tables_dir, areas)
    sites, windows = _sites_and_windows(spark, tables_dir, areas)
    raw = model.transform(windows.select("area_code", "target_date", array_to_vector("flat").alias("raw_features")))
    scored = sites.join(raw.select("area_code", "target_date", F.col("prediction").alias("raw")),
                        ["area_code", "target_date"], "left")
    cap = truncated_count(F.col("max_capacity"))
    cap = F.when(cap > 0, cap)
    predicted, util = scaled_forecast(F.col("raw"), cap)
    prof = read_table(spark, tables_dir, "area_profile").select(F.col("area").alias("__pa"), "display_name",
                                                                "description")
    out = scored.join(F.broadcast(prof), F.col("area") == F.col("__pa"), "left").select(
        "request_id", "target_date", F.col("name").alias("shelter_name"), cap.cast("bigint").alias("max_capacity"),
        predicted.alias("predicted_occupancy"), util.alias("utilization_rate"), "area", "area_code",
        F.coalesce(F.col("display_name"), F.lit(geo.UNKNOWN_DISPLAY_NAME)).alias("area_name"),
        F.coalesce(F.col("description"), F.lit("")).alias("area_description"))
    saved = save_table(spark, out, "facility-forecasts")
    nested = saved.select(
        "request_id", F.date_format("target_date", "yyyy-MM-dd").alias("target_date"), "shelter_name",
        "predicted_occupancy", "max_capacity", "utilization_rate",
        F.struct(F.col("area").alias("id"), F.col("area_name").alias("name"),
                 F.col("area_description").alias("description"), "area_code").alias("sector_info"))
    write_json(nested, fresh_folder(spark, "facility-forecasts-json"))
    return saved.drop("area_description")
