"""Jobs for the coming week: capacity outlook by area, and a plan that moves beds between shelters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.operators import outlook
from bedcast.operators.geo import assign_areas
from bedcast.operators.series import SERIES_KEY, SERIES_ORDER
from bedcast.plans.common import occupancy_lines
from bedcast.plans.geo import GEO_CTE, area_model
from bedcast.plans.sql import LINES_CTE
from bedcast.sources.files import save_table


def _week_ahead(spark: SparkSession, tables_dir: str, as_of: dt.date | None) -> DataFrame:
    """Forecasts of the seven nights after ``as_of``, by default the latest date of the extracts."""
    used = [*SERIES_KEY, *SERIES_ORDER, "occupancy", "capacity", "sector", "shelter_address", "shelter_postal_code"]
    lines = save_table(spark, occupancy_lines(spark, tables_dir).select(*used), "program-lines")  # dates are parsed once
    as_of = as_of or lines.agg(F.max("date")).first()[0] or dt.date.today()
    return outlook.week_ahead(lines, as_of)


def weekly_capacity_outlook(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per area and night of the coming week: programs forecast over capacity and beds short.

    The programs over capacity are also written, each with its area, forecast and capacity.
    """
    forecasts = assign_areas(_week_ahead(spark, tables_dir, as_of), area_model(spark, tables_dir))
    forecasts = save_table(spark, forecasts.select("area", "night", "shelter_name", "program_name", "forecast", "capacity"), "week-ahead")
    save_table(spark, forecasts.where("forecast > capacity"), "programs-over-capacity", partition_by=["night"])
    return outlook.capacity_outlook(forecasts)


def bed_reallocation_plan(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per night of the coming week: free beds moved to programs of the same clientele forecast over capacity."""
    return outlook.reallocation_plan(save_table(spark, _week_ahead(spark, tables_dir, as_of), "week-ahead"))


def _week_ahead_sql(steps: int = 13) -> str:
    """Every step extends the list of inputs by the mean of its last seven."""
    parts, before = [], "last_seven"
    for s in range(1, steps + 1):
        parts.append(f"s{s} AS (SELECT * REPLACE (list_append(w, list_avg(w[-7:])) AS w) FROM {before}),")
        before = f"s{s}"
    return "WITH " + LINES_CTE + r""",
latest AS (SELECT max(date) AS as_of FROM lines),
programs AS (
  SELECT shelter_name, program_name, max(date) AS last_date,
    list_reverse(list(occupancy::DOUBLE ORDER BY date DESC, source_file DESC, row_id DESC)[1:7]) AS w,
    last(capacity ORDER BY date, source_file, row_id) FILTER (WHERE capacity > 0) AS capacity,
    arg_max({'sector': sector, 'address': shelter_address, 'postal': shelter_postal_code}, {'d': date, 's': source_file, 'r': row_id}) AS site
  FROM lines GROUP BY ALL HAVING count(*) >= 7
),
last_seven AS (SELECT programs.*, as_of FROM programs, latest WHERE last_date > as_of - 7 AND capacity > 0),
""" + "\n".join(parts) + f"""
week AS (
  SELECT shelter_name, program_name, capacity, site.sector AS sector, site.address AS shelter_address, site.postal AS shelter_postal_code,
    CAST(as_of + n AS DATE) AS night, w[7 + (as_of - last_date) + n] AS forecast
  FROM {before}, (SELECT unnest(range(1, 8))::INTEGER AS n)
)
"""


WEEKLY_CAPACITY_OUTLOOK_SQL = _week_ahead_sql() + ", geo_in AS (SELECT * FROM week WHERE forecast IS NOT NULL)," + GEO_CTE + r"""
SELECT area, night, count(*) AS programs, count_if(forecast > capacity) AS over_capacity, sum(forecast) AS expected_occupancy,
  CAST(sum(capacity) AS BIGINT) AS total_capacity, sum(CASE WHEN forecast > capacity THEN forecast - capacity ELSE 0 END) AS excess
FROM geo_out GROUP BY area, night
"""

#: Beds that move per night and clientele: the smaller of all needs and all offers.
BEDS_MOVED_BY_NIGHT = _week_ahead_sql() + r"""
SELECT night, lower(regexp_replace(sector, '^\s+|\s+$', '', 'g')) AS sector,
  CAST(least(sum(CASE WHEN forecast > capacity THEN floor(forecast - capacity) END), sum(CASE WHEN forecast <= capacity THEN floor(capacity - forecast) END)) AS BIGINT) AS beds
FROM week WHERE forecast IS NOT NULL GROUP BY ALL HAVING beds > 0
"""
