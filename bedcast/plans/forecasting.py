"""Forecasting jobs: per-series forests and the recommendations they drive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.operators import recursive
from bedcast.operators.recommend import over_capacity, recommendation_table
from bedcast.operators.series import scored_lines
from bedcast.operators.series_models import series_forests
from bedcast.plans.common import occupancy_lines
from bedcast.plans.sql import LINES_CTE
from bedcast.sources.files import save_table


def _forest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of eligible series with forest forecasts on test lines, written once and read back."""
    forecasts = series_forests(occupancy_lines(spark, tables_dir))
    return save_table(spark, forecasts.withColumn("year", F.year("date")), "series-forest-forecasts",
                      partition_by=["year"])


def series_forest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of every test-period line from a forest (100 trees, depth 10, seed 42) fitted per series.

    The forecasts are written partitioned by year.
    """
    return _forest_lines(spark, tables_dir).where(F.col("forecast").isNotNull()).select(
        "shelter_name", "program_name", "date", "source_file", "row_id", "occupancy", "forecast")


def forest_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-capacity recommendations driven by the per-series forest forecasts; written as a table."""
    lines = _forest_lines(spark, tables_dir)
    scored = scored_lines(lines, forecast=F.col("forecast"))
    return save_table(spark, recommendation_table(over_capacity(scored)), "forest-recommendations")


def recursive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven daily forecasts past each series' last date, each step fed back into the next window."""
    return recursive.recursive_forecast(occupancy_lines(spark, tables_dir))


def _recursive_sql(steps: int = 7) -> str:
    parts = ["WITH " + LINES_CTE + r""",
cnt AS (SELECT shelter_name, program_name, count(*) AS n, max(date) AS last_date,
          list_reverse(list(occupancy::DOUBLE ORDER BY date DESC, source_file DESC, row_id DESC)[1:7]) AS w0
        FROM lines GROUP BY shelter_name, program_name HAVING count(*) >= 7)"""]
    prev = "cnt"
    for s in range(1, steps + 1):
        parts.append(f""",
s{s} AS (SELECT *, list_avg(w{s - 1}) AS p{s},
          list_concat(w{s - 1}[2:7], [list_avg(w{s - 1})]) AS w{s} FROM {prev})""")
        prev = f"s{s}"
    union = "\nUNION ALL ".join(
        f"SELECT shelter_name, program_name, CAST({s} AS INTEGER) AS step, CAST(last_date + INTERVAL {s} DAY AS DATE) AS target_date,"
        f" p{s} AS forecast FROM s{steps}" for s in range(1, steps + 1))
    return "".join(parts) + "\n" + union + "\n"


RECURSIVE_FORECAST_SQL = _recursive_sql()
