"""Calendar, weather and area feature windows for forecasting a site on a date.

A forecast for (site, target date) looks at the seven days before the target. The features
of a day depend only on the date (calendar, holiday, weather) and of a site only on its area,
so windows are built for distinct (area, target date) pairs and joined back to requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedcast.functions.calendar import season, weekday
from bedcast.operators.dimensions import bounded_broadcast
from bedcast.operators.geo import EMBEDDING_SCALES, INDICATORS, AreaModel
from bedcast.operators.weather import daily_weather, severity

STEPS = 7
# Per-day features, in order.
DAY_FEATURES = ["year", "month", "weekday", "day", "iso_week", "quarter", "season", "is_weekend", "is_month_end",
                "is_month_start", "is_holiday", "temp_mean", "rain_mm", "weather_severity"]
# Per-area features, in order (the area code, then scaled indicators).
AREA_FEATURES = ["area_code", "income_scaled", "density_scaled", "transit_score", "crime_index",
                 "homelessness_index"]
FEATURES = DAY_FEATURES + AREA_FEATURES


def calendar_values(d: Column) -> dict[str, Column]:
    """The calendar features of a day, in the order of ``DAY_FEATURES``."""
    return {
        "year": F.year(d), "month": F.month(d), "weekday": weekday(d), "day": F.dayofmonth(d),
        "iso_week": F.weekofyear(d), "quarter": F.quarter(d), "season": season(d),
        "is_weekend": (weekday(d) >= 5).cast("int"), "is_month_end": (d == F.last_day(d)).cast("int"),
        "is_month_start": (F.dayofmonth(d) == 1).cast("int"),
    }


def day_context(dates: DataFrame, hourly: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per distinct date: calendar and holiday flags, temperature (observed, else the month's
    climatology), observed rain (0 when absent) and weather severity."""
    daily = daily_weather(hourly)
    clim = daily.where(F.col("temp_mean").isNotNull()).groupBy(F.month("date").alias("__m")).agg(
        F.avg("temp_mean").alias("__clim"))
    obs = daily.select(F.col("date").alias("__d"), F.col("temp_mean").alias("__t"), F.col("rain_mm").alias("__r"))
    hol = bounded_broadcast(holidays.select(F.col("holiday_date").alias("__h")).distinct())
    d = F.col("date")
    base = dates.select("date").distinct()
    joined = (base.join(obs, base["date"] == obs["__d"], "left")
              .join(F.broadcast(clim), F.month(base["date"]) == F.col("__m"), "left")
              .join(hol, base["date"] == F.col("__h"), "left"))
    temp = F.coalesce(F.col("__t"), F.col("__clim"))
    rain = F.coalesce(F.col("__r"), F.lit(0.0))
    cols: dict[str, Column] = {
        **calendar_values(d), "is_holiday": F.col("__h").isNotNull().cast("int"),
        "temp_mean": temp, "rain_mm": rain, "weather_severity": severity(temp, rain),
    }
    return joined.select("date", *[c.cast("double").alias(n) for n, c in cols.items()])


def area_context(model: AreaModel) -> DataFrame:
    """Per area code (unknown included, with zeros): the area features."""
    prof = model.profile.select("area_code", *[F.col(c).cast("double").alias(c) for c in INDICATORS])
    spark = model.profile.sparkSession
    unknown = spark.createDataFrame([(model.unknown_code, 0.0, 0.0, 0.0, 0.0, 0.0)],
                                    "area_code int, " + ", ".join(f"{c} double" for c in INDICATORS))
    both = prof.unionByName(unknown)
    return both.select(
        "area_code",
        F.col("area_code").cast("double").alias("f_area_code"),
        (F.col("median_income") / EMBEDDING_SCALES[0]).alias("income_scaled"),
        (F.col("pop_density") / EMBEDDING_SCALES[1]).alias("density_scaled"),
        "transit_score", "crime_index", "homelessness_index",
    )


def feature_windows(pairs: DataFrame, hourly: DataFrame, holidays: DataFrame, model: AreaModel,
                    steps: int = STEPS) -> DataFrame:
    """For distinct (area_code, target_date) pairs: ``features``, ``steps`` rows (target - steps .. target - 1,
    oldest first) of the ``FEATURES`` values, and ``flat`` (the same, flattened)."""
    p = pairs.select("area_code", "target_date").distinct()
    stepped = p.select("area_code", "target_date",
                       F.posexplode(F.sequence(F.date_sub("target_date", steps), F.date_sub("target_date", 1)))
                       .alias("pos", "date"))
    ctx = day_context(stepped.select("date"), hourly, holidays)
    areas = area_context(model)
    joined = stepped.join(ctx, "date", "left").join(F.broadcast(areas), "area_code", "left")
    row = F.array(*[F.col(c) for c in DAY_FEATURES],
                  *[F.col("f_area_code") if c == "area_code" else F.col(c) for c in AREA_FEATURES])
    grouped = joined.groupBy("area_code", "target_date").agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), row.alias("v")))).alias("s"))
    feats = F.transform("s", lambda x: x.getField("v"))
    return grouped.select("area_code", "target_date", feats.alias("features"), F.flatten(feats).alias("flat"))
