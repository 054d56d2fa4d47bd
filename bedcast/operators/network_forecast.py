"""City-wide forecasts for the coming days from windows of daily features.

A day's features use only what is known on that day. A forecast for several days ahead builds the features of each
coming day from the forecasts before it, so no step sees a later actual value. All days of the series are
forecast from at once: each step is one projection over a table with one row for each day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedcast.functions.calendar import weekday
from bedcast.operators.forecast_features import calendar_values
from bedcast.operators.network import growing_baselines, trend_features
from bedcast.operators.weather import daily_weather, severity

#: The 26 daily features of the network forecaster, in order.
NETWORK_FEATURES = [
    "avg", "total_occupancy", "shelter_count", "year", "month", "weekday", "day", "iso_week", "quarter", "season",
    "is_weekend", "is_month_end", "is_month_start", "is_holiday", "temp_mean", "rain_mm", "weather_severity",
    "lag_1", "lag_2", "lag_3", "lag_7", "rolling_mean_7", "rolling_std_7", "trend_7", "weekday_mean", "month_mean",
]
STEPS = 7
#: Strengths of regularisation, of which the validation windows choose one.
PENALTIES = (0.01, 0.1, 1.0, 10.0)


def feature_rows(daily: DataFrame, hourly: DataFrame, holidays: list[dt.date]) -> DataFrame:
    """Per day the ``NETWORK_FEATURES``, and the baselines of all weekdays and months so far.

    A day without a temperature has that of the last day before it that has one (0 at the start). The first seven
    days are left out, as their lags are not defined.
    """
    weather = daily_weather(hourly).select(F.col("date").alias("__d"), F.col("temp_mean").alias("__t"), F.coalesce("rain_mm", F.lit(0.0)).alias("__r"))
    d, by_date = F.col("date"), Window.orderBy("date")
    temp = F.coalesce(F.last("__t", ignorenulls=True).over(by_date), F.lit(0.0))
    rows = (daily.join(trend_features(daily).select("date", "avg", "lag_1", "lag_2", "lag_3", "lag_7", "rolling_mean_7", "rolling_std_7", "trend_7"), "date")
            .join(growing_baselines(daily), "date").join(weather, F.col("date") == F.col("__d"), "left")
            .withColumns({**calendar_values(d), "is_holiday": d.isin(holidays).cast("int"), "temp_mean": temp, "rain_mm": F.coalesce("__r", F.lit(0.0))}))
    return rows.where(F.col("lag_7").isNotNull()).select(
        "date", "weekday_means", "month_means", *[c for c in NETWORK_FEATURES if c not in ("weather_severity", "weekday_mean", "month_mean")],
        severity(F.col("temp_mean"), F.col("rain_mm")).alias("weather_severity"),
        F.get("weekday_means", F.col("weekday").cast("int")).alias("weekday_mean"), F.get("month_means", F.month(d) - 1).alias("month_mean"))


def origins(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Per day with ``steps`` days of features: its place ``k``, ``steps`` (features, oldest first), recent values, and the next day's value and split.

    The windows and splits are those of ``network.window_split``; the last day has no label.
    """
    by_date = Window.orderBy("date")
    feature = F.array(*[F.col(c).cast("double") for c in NETWORK_FEATURES])
    framed = rows.select(
        "date", "avg", "weekday_means", "month_means", (F.row_number().over(by_date) - 1).alias("k"), F.count("*").over(Window.partitionBy()).alias("m"),
        F.collect_list(feature).over(by_date.rowsBetween(1 - steps, 0)).alias("steps"),
        F.lead("avg").over(by_date).alias("label"), F.lead("date").over(by_date).alias("target_date")).where(F.size("steps") == steps)
    window, train = F.col("k") - steps + 1, F.floor((F.col("m") - steps) * 0.8)
    split = F.when(window < F.floor(train * 0.8), "fit").when(window < train, "validate").otherwise("test")
    # The oldest window starts with the value seven days before its last day, and that day's lag is one more.
    lag = NETWORK_FEATURES.index("lag_7")
    recent = F.concat(F.array(F.element_at("steps", -1)[lag]), F.transform("steps", lambda x: x[0]))
    return framed.select("date", "k", "avg", "weekday_means", "month_means", "steps", recent.alias("recent"), "target_date", "label", F.when(F.col("label").isNotNull(), split).alias("split"))


@dataclass(frozen=True)
class WindowModel:
    """Linear weights of a flattened window of features."""

    weights: list[float]
    bias: float

    def predict(self, steps: Column) -> Column:
        products = F.zip_with(F.flatten(steps), F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return F.aggregate(products, F.lit(self.bias), lambda total, x: total + x)


def fit_windows(windows: DataFrame) -> WindowModel | None:
    """Ridge regression on the fit and validation windows, with the penalty that does best on validation; None without windows."""
    table = windows.where("split <> 'test'").select("split", "label", array_to_vector(F.flatten("steps")).alias("features")).cache()
    fit, validate = table.where("split = 'fit'"), table.where("split = 'validate'")
    if table.isEmpty():
        return None
    penalty = PENALTIES[-1]
    if not fit.isEmpty() and not validate.isEmpty():
        errors = {p: ridge(p).fit(fit).evaluate(validate).meanAbsoluteError for p in PENALTIES}
        penalty = min(errors, key=lambda p: (errors[p], -p))
    model = ridge(penalty).fit(table)
    table.unpersist()
    return WindowModel(model.coefficients.toArray().tolist(), float(model.intercept))


def ridge(penalty: float) -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol="label", regParam=penalty, elasticNetParam=0.0, solver="normal")


def forecast_days(state: DataFrame, model: WindowModel, holidays: list[dt.date], steps: int = STEPS) -> DataFrame:
    """The rows of ``origins`` with ``forecasts``, those of the ``steps`` days after each.

    The coming days have the weather, the number of shelters and the baselines of the day forecast from.
    """
    place = {name: i for i, name in enumerate(NETWORK_FEATURES)}
    for step in range(1, steps + 1):
        state = state.withColumn(f"p{step}", model.predict(F.col("steps")))
        if step == steps:
            break
        p, d = F.col(f"p{step}"), F.date_add("date", step)
        state = state.withColumn("recent", F.concat(F.slice("recent", 2, 7), F.array(p)))
        before, known = F.col("recent"), F.element_at("steps", -1)
        week = F.slice(before, 2, 7)
        mean = F.aggregate(week, F.lit(0.0), lambda a, x: a + x) / 7
        spread = F.sqrt(F.aggregate(F.transform(week, lambda x: (x - mean) * (x - mean)), F.lit(0.0), lambda a, x: a + x) / 6)
        values = {
            **{name: known[place[name]] for name in ("shelter_count", "temp_mean", "rain_mm", "weather_severity")},
            **calendar_values(d), "avg": p, "total_occupancy": p * known[place["shelter_count"]], "is_holiday": d.isin(holidays),
            "lag_1": before[6], "lag_2": before[5], "lag_3": before[4], "lag_7": before[0], "rolling_mean_7": mean, "rolling_std_7": spread, "trend_7": p - before[0],
            "weekday_mean": F.get("weekday_means", weekday(d).cast("int")), "month_mean": F.get("month_means", F.month(d) - 1)}
        row = F.array(*[values[name].cast("double") for name in NETWORK_FEATURES])
        state = state.withColumn("steps", F.concat(F.slice("steps", 2, STEPS - 1), F.array(row)))
    return state.withColumn("forecasts", F.array(*[F.col(f"p{s}") for s in range(1, steps + 1)])).drop(*[f"p{s}" for s in range(1, steps + 1)])


def backtested_forecast(forecasts: DataFrame) -> DataFrame:
    """Per step: the forecast after the last day, and the errors of that step's forecasts for all test days.

    The forecast of a test day is the one made as many rows earlier; the naive one repeats the value of that row.
    """
    steps = forecasts.select("date", "k", "avg", F.posexplode("forecasts").alias("i", "forecast")).withColumn("step", F.col("i") + 1)
    tests = forecasts.where("split = 'test'").select((F.col("k") + 1).alias("target"), "label")
    made = steps.select((F.col("k") + F.col("step")).alias("target"), "step", "forecast", F.col("avg").alias("naive"))
    error, naive = F.col("forecast") - F.col("label"), F.col("naive") - F.col("label")
    errors = tests.join(made, "target").groupBy("step").agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(naive)).alias("naive_mae"))
    last = steps.join(forecasts.agg(F.max("k").alias("k"), F.count_if(F.col("split") == "test").alias("test_days")), "k").where("test_days > 0")
    return last.join(errors, "step", "left").select(
        F.col("step").cast("int"), F.date_add("date", F.col("step").cast("int")).alias("target_date"), "forecast", "test_days", "mae", "rmse", "naive_mae")
