"""Jobs over the raw yearly extracts: master table, load report, calendar, labels, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.functions.calendar import calendar_columns
from bedcast.operators.dimensions import bounded_broadcast
from bedcast.operators.encoding import fit_label_codes, fit_standardization
from bedcast.operators.extracts import load_report, rejected_lines
from bedcast.operators.holidays import holiday_flags
from bedcast.operators.series import distinct_series as series_list
from bedcast.operators.series import master_table, series_profiles as profiles
from bedcast.plans.common import occupancy_lines
from bedcast.plans.sql import LINES_CTE, MASTER_CTE
from bedcast.session import fresh_folder
from bedcast.sources.extract_files import read_extract_files, write_extract_files
from bedcast.sources.files import save_table, write_csv, write_parquet
from bedcast.sources.tables import read_table


def master_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw extracts to the typed master table (ratio, lag 1, lag 7, seven-row rolling mean per series).

    Side outputs, each in a fresh folder under the checkpoint root: rejected lines with their
    raw date, the per-file load report, the master table partitioned by year, and a headed CSV
    export sorted by date, shelter and program. The master is computed once; the export reads
    the written table.
    """
    raw = read_table(spark, tables_dir, "occupancy_extracts")
    write_parquet(rejected_lines(raw), fresh_folder(spark, "rejected-lines"))
    write_parquet(load_report(raw), fresh_folder(spark, "load-report"))
    master = save_table(spark, master_table(occupancy_lines(spark, tables_dir)), "master", partition_by=["year"])
    write_csv(master.orderBy("date", "shelter_name", "program_name", "source_file", "row_id"),
              fresh_folder(spark, "master-export"))
    return master


def extract_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: lines read, kept, rejected for a bad date, repeats, missing counts, date range.

    Rejected lines are quarantined; the run fails when not a single line is kept.
    """
    raw = read_table(spark, tables_dir, "occupancy_extracts")
    write_parquet(rejected_lines(raw), fresh_folder(spark, "rejected-lines"))
    report = save_table(spark, load_report(raw), "load-report")
    if report.where(F.col("kept") > 0).isEmpty():
        raise RuntimeError("no extract line has a parseable occupancy date")
    return report


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar, season and cyclical encodings of every distinct occupancy date."""
    dates = occupancy_lines(spark, tables_dir).select("date").distinct()
    cols = calendar_columns(F.col("date"))
    return dates.select("date", *[c.alias(n) for n, c in cols.items()])


def holiday_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday flag, name and six major-holiday flags of every distinct occupancy date."""
    dates = occupancy_lines(spark, tables_dir).select("date").distinct()
    calendar = bounded_broadcast(read_table(spark, tables_dir, "holiday_calendar"))
    return holiday_flags(dates, calendar)


def distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (shelter, program) series with its line count, date range and distinct facilities."""
    return series_list(occupancy_lines(spark, tables_dir))


def series_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: mean, maximum, volatility, day-to-day influx and seasonal peak factor (unrounded)."""
    return profiles(occupancy_lines(spark, tables_dir)).select(
        "shelter_name", "program_name", "rows", "avg_occupancy", "max_occupancy", "occupancy_volatility",
        "avg_daily_influx", "max_daily_influx", "seasonal_peak_factor")


def label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based codes for organization, shelter, clientele and program names, in binary sort order.

    The code tables are saved for scoring (see ``operators.encoding.apply_label_codes``).
    """
    codes = save_table(spark, fit_label_codes(occupancy_lines(spark, tables_dir)), "label-codes")
    return codes.select("column_name", "label", "code", "rows")


def feature_standardization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of the master-table features over training rows (before 2019).

    The parameters are saved with each feature's position in the ordered feature list.
    """
    master = master_table(occupancy_lines(spark, tables_dir))
    train = master.where(F.col("date") < F.lit("2019-01-01").cast("date"))
    params = save_table(spark, fit_standardization(train), "standardization")
    return params.select("feature", "rows", "mean", "std", "scale")


MASTER_TABLE_BUILD_SQL = "WITH " + LINES_CTE + "," + MASTER_CTE + "SELECT * FROM master"

EXTRACT_LOAD_REPORT_SQL = "WITH " + LINES_CTE + r"""
SELECT source_file, count(*) AS lines, count(date) AS kept, count(*) - count(date) AS rejected,
  count(*) - count(DISTINCT row_id) AS repeated_lines,
  count_if(date IS NOT NULL AND occupancy IS NULL) AS null_occupancy,
  count_if(date IS NOT NULL AND capacity = 0) AS zero_capacity,
  min(date) AS first_date, max(date) AS last_date
FROM parsed_lines GROUP BY source_file
"""

CALENDAR_FEATURES_SQL = "WITH " + LINES_CTE + r""", d AS (SELECT DISTINCT date FROM lines),
c AS (
  SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
    CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(weekofyear(date) AS INTEGER) AS iso_week,
    CAST(quarter(date) AS INTEGER) AS quarter,
    CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
    CAST(day(date) = 1 AS INTEGER) AS is_month_start,
    CAST(date = last_day(date) AS INTEGER) AS is_month_end,
    CAST((month(date) % 12) // 3 + 1 AS INTEGER) AS season
  FROM d
)
SELECT date, year, month, day, weekday, day_of_year, iso_week, quarter, is_weekend, is_month_start,
  is_month_end, season, ['Winter', 'Spring', 'Summer', 'Fall'][season] AS season_name,
  CAST(season = 1 AS INTEGER) AS is_winter, CAST(season = 3 AS INTEGER) AS is_summer,
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
  sin(2 * pi() * day / 31) AS day_sin, cos(2 * pi() * day / 31) AS day_cos,
  sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
  sin(2 * pi() * season / 4) AS season_sin, cos(2 * pi() * season / 4) AS season_cos
FROM c
"""

HOLIDAY_FEATURES_SQL = "WITH " + LINES_CTE + r""", d AS (SELECT DISTINCT date FROM lines),
h AS (SELECT d.date, coalesce(hc.holiday_name, '') AS holiday_name, hc.holiday_date IS NOT NULL AS hit
      FROM d LEFT JOIN holiday_calendar hc ON hc.holiday_date = d.date)
SELECT date, CAST(hit AS INTEGER) AS is_holiday, holiday_name,
  CAST(contains(lower(holiday_name), 'new year''s day') AS INTEGER) AS is_new_years_day,
  CAST(contains(lower(holiday_name), 'canada day') AS INTEGER) AS is_canada_day,
  CAST(contains(lower(holiday_name), 'labour day') AS INTEGER) AS is_labour_day,
  CAST(contains(lower(holiday_name), 'thanksgiving day') AS INTEGER) AS is_thanksgiving_day,
  CAST(contains(lower(holiday_name), 'christmas day') AS INTEGER) AS is_christmas_day,
  CAST(contains(lower(holiday_name), 'boxing day') AS INTEGER) AS is_boxing_day
FROM h
"""

DISTINCT_SERIES_SQL = "WITH " + LINES_CTE + r"""
SELECT shelter_name, program_name, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT facility_name) AS facilities
FROM lines GROUP BY shelter_name, program_name
"""

SERIES_PROFILES_SQL = "WITH " + LINES_CTE + r""",
i AS (SELECT *, occupancy - lag(occupancy) OVER (PARTITION BY shelter_name, program_name
                                              ORDER BY date, source_file, row_id) AS influx FROM lines)
SELECT shelter_name, program_name, count(*) AS rows, avg(occupancy) AS avg_occupancy,
  max(occupancy) AS max_occupancy, stddev_samp(occupancy) AS occupancy_volatility,
  avg(influx) AS avg_daily_influx, max(influx) AS max_daily_influx,
  CASE WHEN avg(occupancy) > 0 THEN max(occupancy) / avg(occupancy) ELSE 1.0 END AS seasonal_peak_factor
FROM i GROUP BY shelter_name, program_name
"""

LABEL_ENCODING_SQL = "WITH " + LINES_CTE + r""",
l AS (
  SELECT 'organization_name' AS column_name, coalesce(organization_name, 'nan') AS label FROM lines
  UNION ALL SELECT 'shelter_name', coalesce(shelter_name, 'nan') FROM lines
  UNION ALL SELECT 'sector', coalesce(sector, 'nan') FROM lines
  UNION ALL SELECT 'program_name', coalesce(program_name, 'nan') FROM lines
),
g AS (SELECT column_name, label, count(*) AS rows FROM l GROUP BY ALL)
SELECT column_name, label,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER) AS code, rows
FROM g
"""

FEATURE_STANDARDIZATION_SQL = "WITH " + LINES_CTE + "," + MASTER_CTE + r""",
m AS (SELECT * FROM master WHERE date < DATE '2019-01-01'),
l AS (
  SELECT 0 AS pos, 'occupancy_lag_1' AS feature, occupancy_lag_1::DOUBLE AS v FROM m
  UNION ALL SELECT 1, 'occupancy_lag_7', occupancy_lag_7::DOUBLE FROM m
  UNION ALL SELECT 2, 'occupancy_rolling_7', occupancy_rolling_7 FROM m
  UNION ALL SELECT 3, 'occupancy_ratio', occupancy_ratio FROM m
  UNION ALL SELECT 4, 'capacity', capacity::DOUBLE FROM m
)
SELECT feature, count(v) AS rows, avg(v) AS mean, stddev_pop(v) AS std,
  CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM l GROUP BY pos, feature
"""


def extract_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the extracts as yearly headed CSV files and read them back into the typed table.

    Checks the CSV path of the pipeline: text with commas, quotes, tabs and line breaks, padded
    codes, empty versus missing values and long names must survive unchanged.
    """
    raw = read_table(spark, tables_dir, "occupancy_extracts")
    folders = write_extract_files(raw, fresh_folder(spark, "extract-csv"))
    return read_extract_files(spark, folders, strict=True)


EXTRACT_CSV_ROUNDTRIP_SQL = r"""
SELECT row_id, occupancy_date, organization_name, shelter_name, shelter_address, shelter_city, shelter_province,
  shelter_postal_code, facility_name, program_name, sector, occupancy, capacity, source_file
FROM occupancy_extracts
"""
