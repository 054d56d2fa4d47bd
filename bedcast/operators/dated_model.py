"""Linear models for any day, each fitted to the days before it.

The sums that a least-squares fit needs are added up per day and then run along the days, so a model for a day takes
one small system of equations and never another look at the data. Older days count less and less.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedcast.functions.calendar import weekday
from bedcast.operators.weather import daily_weather

#: Days after which a row counts half.
HALF_LIFE = 365.0
PENALTY = 0.1
_EPOCH = dt.date(2020, 1, 1)


def _age(date: Column) -> Column:
    """Half-lives since a fixed day, within what a double can weigh."""
    return F.greatest(F.lit(-400.0), F.least(F.lit(400.0), F.date_diff(date, F.lit(_EPOCH)) / HALF_LIFE))


def models_by_day(rows: DataFrame, days: DataFrame, features: int) -> DataFrame:
    """``date`` and ``weights`` for every date of ``days``, fitted to ``rows`` (``date``, ``x``, ``y``, ``w``) of earlier dates only.

    ``x`` has ``features`` values, the first of which is 1. A day without earlier rows has weights of zero. The running
    sums have one row for each day, however many rows there are.
    """
    x, weight = [F.col("x")[i] for i in range(features)], F.col("w") * F.pow(F.lit(2.0), _age(F.col("date")))
    pairs = [(i, j) for i in range(features) for j in range(i, features)]
    sums = [F.sum(weight * x[i] * x[j]) for i, j in pairs] + [F.sum(weight * x[i] * F.col("y")) for i in range(features)]
    names = [f"s{i}" for i in range(len(sums))]
    asked = days.select("date").where("date is not null").distinct().withColumn("asked", F.lit(True))
    per_day = rows.where("y is not null").groupBy("date").agg(*[s.alias(n) for s, n in zip(sums, names)]).join(asked, "date", "full_outer")
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    running = per_day.select("date", "asked", F.array(*[F.coalesce(F.sum(n).over(before), F.lit(0.0)) for n in names]).alias("sums"))

    @F.pandas_udf("array<double>")
    def solved(sums: pd.Series, age: pd.Series) -> pd.Series:
        out = []
        for values, power in zip(sums, age):
            values, left = values / 2.0**power, np.zeros((features, features))
            for (i, j), value in zip(pairs, values):
                left[i, j] = left[j, i] = value
            out.append(np.linalg.solve(left + np.diag([1e-6] + [PENALTY] * (features - 1)), values[len(pairs):]))
        return pd.Series(out)

    return running.where("asked").select("date", solved("sums", _age(F.col("date"))).alias("weights"))


def dot(x: Column, weights: Column) -> Column:
    return F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)


def season_values(date: Column) -> list[Column]:
    """Place in the year on a circle, and whether the day is on a weekend."""
    turn = F.dayofyear(date) * (2 * np.pi / 365.25)
    return [F.sin(turn), F.cos(turn), (weekday(date) >= 5).cast("double")]


def known_temperature(days: DataFrame, hourly: DataFrame) -> DataFrame:
    """``date`` and ``temperature`` as known the day before: the mean of the last week, else of that month so far, else 0."""
    observed = daily_weather(hourly).select("date", "temp_mean")
    spine = days.select("date").distinct().withColumn("asked", F.lit(True)).join(observed, "date", "full_outer")
    day = F.date_diff("date", F.lit(_EPOCH))
    week = F.avg("temp_mean").over(Window.orderBy(day).rangeBetween(-7, -1))
    month = F.avg("temp_mean").over(Window.partitionBy(F.month("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    return spine.withColumn("temperature", F.coalesce(week, month, F.lit(0.0))).where("asked").select("date", "temperature")
