"""Per-series time-series features over occupancy lines.

A series is one (shelter_name, program_name) pair. Steps are rows, not days: rows are ordered
by date, then source_file, then row_id, and "seven back" means seven rows back. All the
window columns of one job share a single partitioning on the series key, so the lines are
shuffled once and sorted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedcast.operators.ordered import MAX_ROWS_PER_KEY, look_back_auto
from bedcast.schemas import MASTER_COLUMNS

SERIES_KEY = ["shelter_name", "program_name"]
SERIES_ORDER = ["date", "source_file", "row_id"]
# First day of the test period; earlier lines train the forecasters.
TEST_START = dt.date(2019, 1, 1)
MIN_TRAIN_ROWS = 10
MIN_TEST_ROWS = 5


def series_window(key: list[str] | None = None, order: list[str] | None = None):
    return Window.partitionBy(*(key or SERIES_KEY)).orderBy(*(order or SERIES_ORDER))


def whole_series(key: list[str] | None = None):
    return Window.partitionBy(*(key or SERIES_KEY))


def occupancy_ratio(occupancy: Column, capacity: Column) -> Column:
    """occupancy / capacity; 0 when capacity is 0 or either side is missing."""
    return F.coalesce(F.try_divide(occupancy.cast("double"), capacity.cast("double")), F.lit(0.0))


def _prev_values(col: str = "prev", field: str = "occupancy") -> Column:
    return F.transform(col, lambda x: x.getField(field))


def mean_present(values: Column) -> Column:
    """Mean of the non-null doubles of an array; NULL when none is present."""
    present = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.try_divide(total, F.size(present).cast("double"))


def series_look_back(lines: DataFrame, back: int = 7,
                     max_rows_per_key: int | None = MAX_ROWS_PER_KEY) -> tuple[DataFrame, bool]:
    """Lines with ``position`` and ``prev`` (previous ``back`` occupancies of the series, oldest first)."""
    return look_back_auto(lines, SERIES_KEY, SERIES_ORDER, ["occupancy"], back, max_rows_per_key)


def master_table(lines: DataFrame, max_rows_per_key: int | None = MAX_ROWS_PER_KEY) -> DataFrame:
    """Typed master table: the kept lines plus ratio, lag 1, lag 7 and the seven-row rolling mean."""
    base = lines.select(*[c for c in MASTER_COLUMNS if c in lines.columns and c != "year"])
    framed, _ = series_look_back(base, 7, max_rows_per_key)
    prev = _prev_values()
    last6 = F.filter(prev, lambda x, i: i >= F.size(prev) - 6)
    occ = F.col("occupancy")
    return framed.select(
        "row_id", "source_file", "date", F.year("date").alias("year"), "organization_name",
        "shelter_name", "shelter_address", "shelter_city", "shelter_province", "shelter_postal_code",
        "facility_name", "program_name", "sector", "occupancy", "capacity",
        occupancy_ratio(occ, F.col("capacity")).alias("occupancy_ratio"),
        F.coalesce(F.try_element_at(prev, F.lit(-1)), F.lit(0)).alias("occupancy_lag_1"),
        F.when(F.size(prev) >= 7, F.coalesce(F.try_element_at(prev, F.lit(-7)), F.lit(0)))
        .otherwise(F.lit(0)).cast("bigint").alias("occupancy_lag_7"),
        mean_present(F.concat(last6, F.array(occ))).alias("occupancy_rolling_7"),
    ).select(*MASTER_COLUMNS)


def seven_row_forecast(prev: Column | None = None) -> Column:
    """Mean of the non-null occupancies of the previous seven rows of the series (the baseline forecast)."""
    return mean_present(prev if prev is not None else _prev_values())


SERIES_STATS = ["eligible", "ref_capacity", "s_rows", "s_mean", "s_max", "s_std", "s_influx_mean", "s_influx_max"]


def _series_aggregates(is_test: Column) -> dict[str, Column]:
    return {
        "s_train": F.count_if(~is_test),
        "s_test": F.count_if(is_test),
        "s_first_test": F.min(F.when(is_test, F.struct(*[F.col(c) for c in SERIES_ORDER],
                                                        F.col("capacity").alias("cap")))),
        "s_rows": F.count(F.lit(1)),
        "s_mean": F.avg("occupancy"),
        "s_max": F.max("occupancy"),
        "s_std": F.stddev_samp("occupancy"),
        "s_influx_mean": F.avg("influx"),
        "s_influx_max": F.max("influx"),
    }


def scored_lines(lines: DataFrame, test_start: dt.date = TEST_START,
                 min_train: int = MIN_TRAIN_ROWS, min_test: int = MIN_TEST_ROWS,
                 forecast: Column | None = None, max_rows_per_key: int | None = MAX_ROWS_PER_KEY) -> DataFrame:
    """Lines with the baseline forecast, the test flag, series eligibility and series statistics.

    Added columns: ``forecast``, ``is_test``, ``eligible``, ``ref_capacity`` (capacity of the
    series' first test row), ``influx`` (change from the previous row) and the series profile
    ``s_mean``, ``s_max``, ``s_std``, ``s_influx_mean``, ``s_influx_max``, ``s_rows``.

    With ordinary series everything is computed on one window partitioning of the series key
    (one shuffle). When a series is too large for one task, the look-back runs on range slices
    and the series statistics are a partial-then-final aggregate joined back.
    """
    framed, sliced = series_look_back(lines, 7, max_rows_per_key)
    prev = _prev_values()
    is_test = F.col("date") >= F.lit(test_start)
    staged = framed.select(
        *[c for c in lines.columns if c != "forecast"],
        (forecast if forecast is not None else seven_row_forecast(prev)).alias("forecast"),
        is_test.alias("is_test"),
        (F.col("occupancy") - F.try_element_at(prev, F.lit(-1))).alias("influx"),
    )
    aggs = _series_aggregates(F.col("is_test"))
    if not sliced:
        whole = whole_series()
        with_stats = staged.select("*", *[c.over(whole).alias(n) for n, c in aggs.items()])
    else:
        stats = staged.groupBy(*SERIES_KEY).agg(*[c.alias(n) for n, c in aggs.items()])
        with_stats = staged.join(stats, SERIES_KEY, "left")
    return with_stats.select(
        "*", ((F.col("s_train") >= min_train) & (F.col("s_test") >= min_test)).alias("eligible"),
        F.col("s_first_test").getField("cap").alias("ref_capacity"),
    ).drop("s_train", "s_test", "s_first_test")


def peak_factor(s_max: Column, s_mean: Column) -> Column:
    """max / mean when the mean is positive, else 1.0."""
    return F.when(s_mean > 0, s_max / s_mean).otherwise(F.lit(1.0))


def series_profiles(lines: DataFrame) -> DataFrame:
    """One row per series: line count, mean, max, volatility, day-to-day influx and peak factor (unrounded).

    The influx needs the previous row (a one-row look-back on the series); the profile itself is
    a partial-then-final aggregate on the series key.
    """
    framed, _ = series_look_back(lines.select(*SERIES_KEY, *SERIES_ORDER, "occupancy"), 1)
    with_influx = framed.select(*SERIES_KEY, "occupancy",
                                (F.col("occupancy") - F.try_element_at(_prev_values(), F.lit(-1))).alias("influx"))
    prof = with_influx.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("occupancy").alias("avg_occupancy"),
        F.max("occupancy").alias("max_occupancy"),
        F.stddev_samp("occupancy").alias("occupancy_volatility"),
        F.avg("influx").alias("avg_daily_influx"),
        F.max("influx").alias("max_daily_influx"),
    )
    return prof.withColumn("seasonal_peak_factor", peak_factor(F.col("max_occupancy"), F.col("avg_occupancy")))


def distinct_series(lines: DataFrame) -> DataFrame:
    """Every series with its line count, first and last date and number of distinct facilities."""
    return lines.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("facility_name").alias("facilities"),
    )
