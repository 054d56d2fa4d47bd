"""Operations jobs: readings, alerts, dashboards, ownership, the registry and forecast requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcast.functions.numbers import round_half_up
from bedcast.operators import readings as rd
from bedcast.operators import registry as reg
from bedcast.operators import requests as rq
from bedcast.operators.dated_model import dot, models_by_day, season_values
from bedcast.session import fresh_folder
from bedcast.sources.files import save_table, write_parquet
from bedcast.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 6, 30)


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.accepted_readings(read_table(spark, tables_dir, "occupancy_readings"),
                                read_table(spark, tables_dir, "facility_registry"))


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.alerts(_accepted(spark, tables_dir), read_table(spark, tables_dir, "facility_registry"))


def readings_in_range(spark: SparkSession, tables_dir: str, start: dt.date | None = dt.date(2025, 3, 1),
                      end: dt.date | None = dt.date(2025, 3, 31)) -> DataFrame:
    """Accepted readings whose night lies in [start, end] (no filter unless both are given)."""
    return rd.in_range(_accepted(spark, tables_dir), start, end).select(
        "reading_id", "facility_id", "date", "occupancy", "notes", "seq")


def recent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most recent accepted readings per facility, same-night ties in arrival order."""
    return rd.most_recent(_accepted(spark, tables_dir))


def facility_current_status(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per registered facility on ``as_of``: first reading's occupancy, whole-percent utilization, band."""
    return rd.current_status(read_table(spark, tables_dir, "facility_registry"), _accepted(spark, tables_dir), as_of)


def night_forecasts(accepted: DataFrame, registry: DataFrame, as_of: dt.date) -> DataFrame:
    """``facility_id`` and ``forecast``, the people expected on ``as_of``, for every facility with spaces.

    A linear model learns from the first readings of all facilities and nights before ``as_of`` how full a night is, given the
    week before, the last night read in it, all earlier nights and the season. A facility without readings gets what the
    model expects of such facilities.
    """
    spaces = registry.where("max_capacity > 0").select("facility_id", "max_capacity")
    past = rd.nightly_first(accepted.where(F.col("date") < F.lit(as_of))).select("facility_id", "date", "occupancy")
    night = spaces.select("facility_id", F.lit(as_of).alias("date"), F.lit(None).cast("double").alias("occupancy"))
    full = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("occupancy") / F.col("max_capacity")))
    nights = past.unionByName(night).join(spaces, "facility_id").withColumn("y", full)
    own = Window.partitionBy("facility_id").orderBy(F.date_diff("date", F.lit(dt.date(2020, 1, 1))))
    week, ever = own.rangeBetween(-7, -1), own.rangeBetween(Window.unboundedPreceding, -1)
    usual = F.coalesce(F.avg("y").over(ever), F.lit(0.0))
    recent = F.coalesce(F.avg("y").over(week), usual)
    x = [F.lit(1.0), usual, recent, F.coalesce(F.last("y").over(week), recent), F.count("y").over(ever).cast("boolean").cast("double"), *season_values(F.col("date"))]
    rows = nights.select("facility_id", "date", "max_capacity", "y", F.lit(1.0).alias("w"), F.array(*x).alias("x"))
    asked = rows.where(F.col("date") == F.lit(as_of))
    model = models_by_day(rows, asked, len(x))
    expected = F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(F.col("x"), F.col("weights"))))
    return asked.join(model, "date").select("facility_id", (expected * F.col("max_capacity")).alias("forecast"))


def owner_dashboard(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    forecasts: DataFrame | None = None) -> DataFrame:
    """Per owner: facilities, capacity, current occupancy, utilization, unread alerts, total forecast.

    Facilities and alerts are aggregated per owner separately and then joined, so neither
    side is multiplied by the other. ``forecasts`` (facility_id, forecast) defaults to ``night_forecasts``.
    """
    registry = read_table(spark, tables_dir, "facility_registry")
    accepted = _accepted(spark, tables_dir)
    status = rd.current_status(registry, accepted, as_of)
    fc = forecasts if forecasts is not None else night_forecasts(accepted, registry, as_of)
    fac = status.join(fc.select(F.col("facility_id").alias("__ff"), "forecast"),
                      F.col("facility_id") == F.col("__ff"), "left")
    per_owner = fac.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.sum("max_capacity").cast("bigint").alias("total_capacity"),
        F.sum("current_occupancy").cast("bigint").alias("total_current"),
        F.coalesce(F.sum("forecast"), F.lit(0.0)).alias("total_predicted"))
    acked = rd.acknowledged(rd.alerts(accepted, registry), read_table(spark, tables_dir, "alert_acks"))
    unread = acked.groupBy(F.col("owner_id").alias("__ao")).agg(F.count_if(~F.col("read")).alias("unread_alerts"))
    joined = per_owner.join(unread, per_owner["owner_id"] == unread["__ao"], "full_outer")
    owner = F.coalesce(F.col("owner_id"), F.col("__ao"))
    cap = F.coalesce(F.col("total_capacity"), F.lit(0)).cast("bigint")
    cur = F.coalesce(F.col("total_current"), F.lit(0)).cast("bigint")
    pct = F.when(cap > 0, round_half_up(cur * 100.0 / cap)).otherwise(F.lit(0)).cast("bigint")
    return joined.select(
        owner.alias("owner_id"), F.coalesce(F.col("facilities"), F.lit(0)).cast("bigint").alias("facilities"),
        cap.alias("total_capacity"), cur.alias("total_current"), pct.alias("utilization_pct"),
        F.coalesce(F.col("unread_alerts"), F.lit(0)).cast("bigint").alias("unread_alerts"),
        F.coalesce(F.col("total_predicted"), F.lit(0.0)).alias("total_predicted"))


def acknowledge_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each high-occupancy alert with its read flag, acknowledgement count and first time; saved as a table."""
    state = rd.acknowledged(_alerts(spark, tables_dir), read_table(spark, tables_dir, "alert_acks"))
    return save_table(spark, state, "alert-acknowledgements")


def owned_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and facility-bound requests checked against facility ownership."""
    return rd.ownership(read_table(spark, tables_dir, "occupancy_readings"),
                        read_table(spark, tables_dir, "forecast_requests"),
                        read_table(spark, tables_dir, "facility_registry"))


def reporting_facilities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per night: exact accepted readings and an approximate distinct count of reporting facilities."""
    return rd.reporting_facilities(_accepted(spark, tables_dir))


def registry_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current registry after applying the change log to the snapshot.

    Writes the registry table and the quarantine of changes not applied, and removes the
    readings of deleted facilities from a copy of the readings table (their alerts stay).
    """
    registry = read_table(spark, tables_dir, "facility_registry")
    folded = save_table(spark, reg.fold_changes(registry, read_table(spark, tables_dir, "facility_changes")),
                        "registry-fold")
    current = save_table(spark, reg.current_registry(folded), "registry")
    write_parquet(reg.rejected_changes(folded), fresh_folder(spark, "registry-rejected-changes"))
    readings = read_table(spark, tables_dir, "occupancy_readings")
    write_parquet(reg.without_deleted(readings, folded), fresh_folder(spark, "readings-after-deletes"))
    return current


def forecast_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast request with its reject reason or parsed date range; rejected ones are quarantined."""
    v = rq.validate_requests(read_table(spark, tables_dir, "forecast_requests"))
    out = v.select("request_id", "kind", "reject_reason", F.col("start").alias("start_date"),
                   F.col("end").alias("end_date"), "days")
    saved = save_table(spark, out, "request-validation")
    write_parquet(saved.where(F.col("reject_reason").isNotNull()), fresh_folder(spark, "rejected-requests"))
    return saved


def forecast_request_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (valid forecast request, requested date)."""
    g = rq.request_grid(rq.validate_requests(read_table(spark, tables_dir, "forecast_requests")))
    return g.select("request_id", "target_date", "day_index", "owner_id", "facility_id", "name", "max_capacity")


ACCEPTED_CTE = r"""
rd0 AS (SELECT DISTINCT ON (reading_id) * FROM occupancy_readings),
rd1 AS (
  SELECT r.*, regexp_replace(r.reading_date, '^\s+|\s+$', '', 'g') AS dtxt,
    regexp_replace(r.occupancy, '^\s+|\s+$', '', 'g') AS otxt, f.facility_id IS NOT NULL AS known
  FROM rd0 r LEFT JOIN facility_registry f ON f.facility_id = r.facility_id AND f.owner_id = r.owner_id
),
rd2 AS (
  SELECT *, CASE WHEN regexp_matches(dtxt, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                 THEN CAST(try_strptime(dtxt, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_matches(otxt, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(otxt AS DOUBLE) END AS value,
    CASE WHEN regexp_matches(otxt, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trunc(CAST(otxt AS DECIMAL(38, 10))) AS BIGINT)
    END AS occ
  FROM rd1
),
accepted AS (
  SELECT reading_id, facility_id, owner_id, date, value, occ AS occupancy, coalesce(notes, '') AS notes,
    submitted_at, seq FROM rd2 WHERE known AND date IS NOT NULL AND value IS NOT NULL
)
"""

READINGS_IN_RANGE_SQL = "WITH " + ACCEPTED_CTE + r"""
SELECT reading_id, facility_id, date, occupancy, notes, seq FROM accepted
WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
"""

RECENT_READINGS_SQL = "WITH " + ACCEPTED_CTE + r""",
r AS (SELECT facility_id, row_number() OVER (PARTITION BY facility_id ORDER BY date DESC, seq) AS rank, reading_id,
        date, occupancy FROM accepted)
SELECT facility_id, CAST(rank AS INTEGER) AS rank, reading_id, date, occupancy FROM r WHERE rank <= 10
"""

_STATUS_CTE = r""",
night AS (SELECT facility_id, arg_min(occupancy, seq) AS occ FROM accepted WHERE date = DATE '2025-06-30'
          GROUP BY facility_id),
status AS (
  SELECT f.facility_id, f.owner_id, f.name, f.max_capacity, coalesce(n.occ, 0) AS current_occupancy,
    CAST(floor(coalesce(n.occ, 0) * 100.0 / f.max_capacity + 0.5) AS BIGINT) AS utilization_pct
  FROM facility_registry f LEFT JOIN night n ON n.facility_id = f.facility_id
)
"""

FACILITY_CURRENT_STATUS_SQL = "WITH " + ACCEPTED_CTE + _STATUS_CTE + r"""
SELECT *, CASE WHEN utilization_pct >= 80 THEN 'high' WHEN utilization_pct >= 60 THEN 'medium' ELSE 'low' END AS band
FROM status
"""

_ALERTS_CTE = r""",
alerts AS (
  SELECT a.reading_id, a.owner_id, a.facility_id, f.name AS facility_name, a.submitted_at
  FROM accepted a JOIN facility_registry f ON f.facility_id = a.facility_id
  WHERE a.value * 100.0 / f.max_capacity >= 90
)
"""

ACKNOWLEDGE_ALERTS_SQL = "WITH " + ACCEPTED_CTE + _ALERTS_CTE + r""",
k AS (SELECT reading_id, owner_id, count(*) AS acks, min(acked_at) AS first_acked_at FROM alert_acks GROUP BY ALL)
SELECT a.reading_id, a.owner_id, a.facility_id, coalesce(k.acks, 0) > 0 AS read, coalesce(k.acks, 0) AS acks,
  k.first_acked_at
FROM alerts a LEFT JOIN k ON k.reading_id = a.reading_id AND k.owner_id = a.owner_id
"""

OWNED_RECORDS_SQL = r"""
WITH recs AS (
  SELECT DISTINCT 'reading' AS record_type, reading_id AS record_id, owner_id, facility_id FROM occupancy_readings
  UNION ALL
  SELECT 'request', request_id, owner_id, facility_id FROM forecast_requests WHERE facility_id IS NOT NULL
)
SELECT r.record_type, r.record_id, r.owner_id, r.facility_id, f.facility_id IS NOT NULL AS facility_known,
  coalesce(f.owner_id = r.owner_id, false) AS owned
FROM recs r LEFT JOIN facility_registry f ON f.facility_id = r.facility_id
"""

FORECAST_REQUEST_VALIDATION_SQL = r"""
WITH t AS (
  SELECT request_id,
    nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') AS nm,
    nullif(regexp_replace(target_date, '^\s+|\s+$', '', 'g'), '') AS td,
    nullif(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '') AS sd,
    nullif(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '') AS ed
  FROM forecast_requests
),
p AS (
  SELECT *, CASE WHEN td IS NOT NULL THEN 'single' ELSE 'range' END AS kind,
    CASE WHEN regexp_matches(coalesce(td, sd), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN CAST(try_strptime(coalesce(td, sd), '%Y-%m-%d') AS DATE) END AS s,
    CASE WHEN regexp_matches(coalesce(td, ed), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN CAST(try_strptime(coalesce(td, ed), '%Y-%m-%d') AS DATE) END AS e
  FROM t
),
r AS (
  SELECT *, CASE WHEN nm IS NULL THEN 'missing_name'
    WHEN td IS NULL AND (sd IS NULL OR ed IS NULL) THEN 'missing_date'
    WHEN s IS NULL OR e IS NULL THEN 'bad_date'
    WHEN s > e THEN 'inverted_range' END AS reject_reason FROM p
)
SELECT request_id, kind, reject_reason, CASE WHEN reject_reason IS NULL THEN s END AS start_date,
  CASE WHEN reject_reason IS NULL THEN e END AS end_date,
  CASE WHEN reject_reason IS NULL THEN CAST(e - s + 1 AS INTEGER) END AS days
FROM r
"""

FORECAST_REQUEST_GRID_SQL = FORECAST_REQUEST_VALIDATION_SQL.replace(
    "\nSELECT request_id, kind, reject_reason,", "\n, v AS (SELECT request_id, kind, reject_reason,", 1
).rstrip() + r""")
SELECT v.request_id, CAST(d AS DATE) AS target_date, CAST(datediff('day', v.start_date, CAST(d AS DATE)) AS INTEGER)
    AS day_index, q.owner_id, q.facility_id, regexp_replace(q.name, '^\s+|\s+$', '', 'g') AS name, q.max_capacity
FROM v JOIN forecast_requests q USING (request_id),
  LATERAL (SELECT unnest(generate_series(v.start_date, v.end_date, INTERVAL 1 DAY)) AS d)
WHERE v.reject_reason IS NULL
"""
