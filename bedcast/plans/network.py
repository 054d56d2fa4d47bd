"""Jobs over the city-wide daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedcast.operators import network as net
from bedcast.plans.common import occupancy_lines
from bedcast.plans.sql import LINES_CTE


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net.network_daily(occupancy_lines(spark, tables_dir))


def network_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One city-wide row per date: total occupancy, shelters reporting and occupancy per shelter."""
    return daily_series(spark, tables_dir)


def network_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lags 1, 2, 3, 7, 14, trends and rolling statistics of city-wide occupancy per shelter."""
    return net.trend_features(daily_series(spark, tables_dir))


def network_seasonal_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's city-wide occupancy per shelter with its weekday mean and month mean."""
    return net.seasonal_baselines(daily_series(spark, tables_dir))


def network_window_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-step windows of the daily series, labelled with the next value, split fit / validate / test."""
    return net.window_split(daily_series(spark, tables_dir))


DAILY_CTE = r"""
daily AS (
  SELECT date, CAST(coalesce(sum(occupancy), 0) AS BIGINT) AS total_occupancy,
    count(DISTINCT shelter_name) AS shelter_count,
    CAST(coalesce(sum(occupancy), 0) AS DOUBLE) / count(DISTINCT shelter_name) AS avg_occupancy_per_shelter
  FROM lines GROUP BY date
)
"""

NETWORK_DAILY_SQL = "WITH " + LINES_CTE + "," + DAILY_CTE + "SELECT * FROM daily"

NETWORK_TREND_FEATURES_SQL = "WITH " + LINES_CTE + "," + DAILY_CTE + r"""
SELECT date, avg_occupancy_per_shelter AS avg,
  lag(avg_occupancy_per_shelter, 1) OVER w AS lag_1, lag(avg_occupancy_per_shelter, 2) OVER w AS lag_2,
  lag(avg_occupancy_per_shelter, 3) OVER w AS lag_3, lag(avg_occupancy_per_shelter, 7) OVER w AS lag_7,
  lag(avg_occupancy_per_shelter, 14) OVER w AS lag_14,
  avg_occupancy_per_shelter - lag(avg_occupancy_per_shelter, 7) OVER w AS trend_7,
  avg_occupancy_per_shelter - lag(avg_occupancy_per_shelter, 14) OVER w AS trend_14,
  avg(avg_occupancy_per_shelter) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean_3,
  stddev_samp(avg_occupancy_per_shelter) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_std_3,
  avg(avg_occupancy_per_shelter) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean_7,
  stddev_samp(avg_occupancy_per_shelter) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_std_7,
  avg(avg_occupancy_per_shelter) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rolling_mean_14,
  stddev_samp(avg_occupancy_per_shelter) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rolling_std_14,
  avg(avg_occupancy_per_shelter) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_mean_30,
  stddev_samp(avg_occupancy_per_shelter) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_std_30
FROM daily WINDOW w AS (ORDER BY date)
"""

NETWORK_SEASONAL_BASELINES_SQL = "WITH " + LINES_CTE + "," + DAILY_CTE + r""",
b AS (SELECT date, CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(month(date) AS INTEGER) AS month,
        avg_occupancy_per_shelter AS avg FROM daily)
SELECT date, weekday, month, avg, avg(avg) OVER (PARTITION BY weekday) AS weekday_mean,
  avg(avg) OVER (PARTITION BY month) AS month_mean
FROM b
"""

NETWORK_WINDOW_SPLIT_SQL = "WITH " + LINES_CTE + "," + DAILY_CTE + r""",
r AS (SELECT date, avg_occupancy_per_shelter AS x, row_number() OVER (ORDER BY date) - 8 AS k FROM daily),
kept AS (SELECT * FROM r WHERE k >= 0),
f AS (SELECT date, x, k, list(x) OVER (ORDER BY k ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS inputs FROM kept),
win AS (SELECT *, k - 7 AS j, count(*) OVER () AS n FROM f WHERE k >= 7)
SELECT CAST(j AS INTEGER) AS window_index, date AS target_date, inputs, x AS label,
  CASE WHEN j < floor(floor(n * 0.8) * 0.8) THEN 'fit' WHEN j < floor(n * 0.8) THEN 'validate' ELSE 'test' END
    AS split
FROM win
"""
