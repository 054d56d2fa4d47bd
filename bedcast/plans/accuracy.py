"""Checks of the facility forecaster against the counts that shelters report later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.functions.dates import reading_date
from bedcast.functions.numbers import decimal_value, truncated_count
from bedcast.operators import dated_model as dm
from bedcast.operators.forecast_features import AREA_FEATURES, area_context
from bedcast.operators.geo import AreaModel, assign_areas
from bedcast.plans.common import occupancy_lines
from bedcast.plans.facility import scaled_forecast
from bedcast.plans.geo import GEO_CTE, area_model
from bedcast.plans.training_sets import holiday_dates
from bedcast.sources.files import save_table
from bedcast.sources.tables import read_table

#: A night that an area's shelters reported counts as much as this many nights of the extracts, as it is measured
#: against the registered spaces that forecasts are scaled to.
REPORTED_WEIGHT = 5.0
FEATURES = 6 + len(AREA_FEATURES)


def reported_counts(readings: DataFrame) -> DataFrame:
    """Per shelter and night the count entered first, with the site and its registered spaces."""
    valid = readings.dropDuplicates(["reading_id"]).withColumns({"date": reading_date(F.col("reading_date")), "people": truncated_count(F.col("occupancy"))})
    valid = valid.where((F.col("max_capacity") > 0) & F.col("date").isNotNull() & decimal_value(F.col("occupancy")).isNotNull())
    first = F.min_by(F.struct("people", "max_capacity", "shelter_address", "shelter_postal_code"), F.struct("seq", "reading_id"))
    return valid.groupBy("shelter_name", "date").agg(first.alias("first")).select("shelter_name", "date", "first.*")


def area_day_features(spark: SparkSession, tables_dir: str, pairs: DataFrame, areas: AreaModel) -> DataFrame:
    """Adds ``x``, the features of an area on a day as known the day before; ``pairs`` has ``area_code`` and ``date``."""
    temperature = dm.known_temperature(pairs, read_table(spark, tables_dir, "weather_hourly"))
    holiday = F.col("date").isin(holiday_dates(spark, tables_dir)).cast("double")
    place = [F.col("f_area_code") if c == "area_code" else F.col(c) for c in AREA_FEATURES]
    features = F.array(F.lit(1.0), *dm.season_values(F.col("date")), holiday, F.col("temperature") / 10, *place)
    return pairs.join(temperature, "date").join(F.broadcast(area_context(areas)), "area_code").select(*pairs.columns, features.alias("x"))


def reported_forecasts(spark: SparkSession, tables_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Every reported shelter-night with its forecast, made from data of earlier days only."""
    areas = area_model(spark, tables_dir)
    readings = read_table(spark, tables_dir, "shelter_readings") if readings is None else readings
    actual = save_table(spark, assign_areas(reported_counts(readings), areas), "reported-counts")
    lines = assign_areas(occupancy_lines(spark, tables_dir), areas).where((F.col("capacity") > 0) & F.col("occupancy").isNotNull())

    def utilization(table: DataFrame, people: str, spaces: str, weight: float) -> DataFrame:
        return table.groupBy("area_code", "date").agg((100 * F.sum(people) / F.sum(spaces)).alias("y")).withColumn("w", F.lit(weight))

    known = utilization(lines, "occupancy", "capacity", 1.0).unionByName(utilization(actual, "people", "max_capacity", REPORTED_WEIGHT))
    models = dm.models_by_day(area_day_features(spark, tables_dir, known, areas), actual, FEATURES)
    asked = area_day_features(spark, tables_dir, actual.select("area_code", "date").distinct(), areas)
    raw = asked.join(models, "date").select("area_code", "date", dm.dot(F.col("x"), F.col("weights")).alias("raw"))
    return save_table(spark, actual.join(raw, ["area_code", "date"]).withColumn("forecast", scaled_forecast(F.col("raw"), F.col("max_capacity"))[0]), "reported-forecasts")


def facility_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, and for all: errors of the forecasts in people per shelter-night, and of the area's utilization per day."""
    rows = reported_forecasts(spark, tables_dir).withColumn("area", F.explode(F.array("area", F.lit("all"))))
    error = F.col("forecast") - F.col("people")

    def total(value: Column | str) -> Column:
        return F.sum(value)

    days = rows.groupBy("area", "date").agg(
        F.count("*").alias("n"), total("people").alias("people"), total(F.abs(error)).alias("absolute"), total(error * error).alias("squared"),
        F.abs(100 * total(error) / total("max_capacity")).alias("utilization"))
    nights = total("n")
    return days.groupBy("area").agg(
        nights.alias("shelter_nights"), (total("people") / nights).alias("mean_occupancy"), (total("absolute") / nights).alias("mae"),
        F.sqrt(total("squared") / nights).alias("rmse"), F.avg("utilization").alias("utilization_mae"))


#: Per area, and for all: reported shelter-nights and their mean count.
REPORTED_NIGHTS_BY_AREA = "WITH geo_in AS (" + r"""
  SELECT shelter_name, d, arg_min(n, {'s': seq, 'r': reading_id}) AS people, arg_min({'a': shelter_address}, {'s': seq, 'r': reading_id}).a AS shelter_address,
    arg_min({'a': shelter_postal_code}, {'s': seq, 'r': reading_id}).a AS shelter_postal_code
  FROM (SELECT DISTINCT *, trunc(try_cast(trim(occupancy) AS DOUBLE)) AS n,
          CASE WHEN regexp_matches(trim(reading_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_cast(trim(reading_date) AS DATE) END AS d FROM shelter_readings)
  WHERE d IS NOT NULL AND max_capacity > 0 AND regexp_matches(trim(occupancy), '^-?[0-9]+(\.[0-9]+)?$') GROUP BY shelter_name, d
),""" + GEO_CTE + r"""
SELECT coalesce(area, 'all') AS area, count(*) AS shelter_nights, avg(people) AS mean_occupancy FROM geo_out GROUP BY GROUPING SETS ((area), ()) HAVING count(*) > 0
"""
