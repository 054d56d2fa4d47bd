"""Declared schemas of the input tables, read by name so that column order never matters."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

OCCUPANCY_EXTRACTS = _schema(
    ("row_id", L), ("occupancy_date", S), ("organization_name", S), ("shelter_name", S),
    ("shelter_address", S), ("shelter_city", S), ("shelter_province", S), ("shelter_postal_code", S),
    ("facility_name", S), ("program_name", S), ("sector", S), ("occupancy", L), ("capacity", L),
    ("source_file", S),
)

WEATHER_HOURLY = _schema(
    ("station_id", S), ("date_time", S), ("year", I), ("month", I), ("day", I), ("temp_c", S),
    ("precip_mm", D), ("rel_humidity", I), ("source_file", S),
)

HOLIDAY_CALENDAR = _schema(("holiday_date", DateType()), ("holiday_name", S), ("jurisdiction", S))

AREA_PROFILE = _schema(
    ("area_code", I), ("area", S), ("display_name", S), ("description", S), ("median_income", L),
    ("pop_density", D), ("transit_score", D), ("crime_index", D), ("homelessness_index", D),
    ("keywords", ArrayType(S)),
)

AREA_FSA = _schema(("fsa", S), ("area", S))

FACILITY_REGISTRY = _schema(
    ("facility_id", S), ("owner_id", L), ("name", S), ("address", S), ("postal_code", S), ("phone", S),
    ("email", S), ("description", S), ("max_capacity", L), ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

FACILITY_CHANGES = _schema(
    ("change_id", L), ("facility_id", S), ("owner_id", L), ("op", S), ("changed_at", TimestampType()),
    ("name", S), ("address", S), ("max_capacity", S), ("phone", S), ("email", S), ("description", S),
    ("postal_code", S),
)

OCCUPANCY_READINGS = _schema(
    ("reading_id", L), ("facility_id", S), ("owner_id", L), ("reading_date", S), ("occupancy", S),
    ("notes", S), ("submitted_at", TimestampType()), ("seq", L),
)

SHELTER_READINGS = _schema(
    ("reading_id", L), ("shelter_name", S), ("shelter_address", S), ("shelter_postal_code", S), ("max_capacity", L),
    ("reading_date", S), ("occupancy", S), ("submitted_at", TimestampType()), ("seq", L),
)
ALERT_ACKS = _schema(("ack_id", L), ("owner_id", L), ("reading_id", L), ("acked_at", TimestampType()))

FORECAST_REQUESTS = _schema(
    ("request_id", L), ("owner_id", L), ("facility_id", S), ("name", S), ("address", S), ("postal_code", S),
    ("max_capacity", S), ("target_date", S), ("start_date", S), ("end_date", S),
    ("requested_at", TimestampType()),
)

TABLES: dict[str, StructType] = {
    "occupancy_extracts": OCCUPANCY_EXTRACTS,
    "weather_hourly": WEATHER_HOURLY,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "area_profile": AREA_PROFILE,
    "area_fsa": AREA_FSA,
    "facility_registry": FACILITY_REGISTRY,
    "facility_changes": FACILITY_CHANGES,
    "occupancy_readings": OCCUPANCY_READINGS,
    "shelter_readings": SHELTER_READINGS,
    "alert_acks": ALERT_ACKS,
    "forecast_requests": FORECAST_REQUESTS,
}

# Output schema of the master table (the cleaned, lag-featured occupancy lines).
MASTER_COLUMNS = [
    "row_id", "source_file", "date", "year", "organization_name", "shelter_name", "shelter_address",
    "shelter_city", "shelter_province", "shelter_postal_code", "facility_name", "program_name", "sector",
    "occupancy", "capacity", "occupancy_ratio", "occupancy_lag_1", "occupancy_lag_7", "occupancy_rolling_7",
]
