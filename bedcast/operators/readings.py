"""Operator readings: validation, current occupancy, alerts, acknowledgements and ownership checks.

Readings arrive as raw text typed by operators. A reading is accepted when its facility is
registered to the sender, its night parses as ``yyyy-M-d`` and its count is decimal text. The
same functions serve batch tables and streaming micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedcast.functions.dates import reading_date
from bedcast.functions.numbers import decimal_value, round_half_up, truncated_count

# Readings at or above this share of capacity raise an alert.
ALERT_THRESHOLD_PCT = 90.0
# Utilization bands on the whole percent.
HIGH_BAND_PCT = 80
MEDIUM_BAND_PCT = 60
RECENT_READINGS = 10


def registered_pairs(registry: DataFrame) -> DataFrame:
    return registry.select("facility_id", F.col("owner_id").alias("__reg_owner"), F.lit(True).alias("__known"))


def validate_readings(readings: DataFrame, registry: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every distinct reading with ``reject_reason`` (NULL when accepted) and typed ``date``, ``value``, ``occupancy``.

    Reasons, first that applies: unknown_facility (facility not registered to the sender),
    bad_date, bad_occupancy.
    """
    base = readings.dropDuplicates(["reading_id"]) if dedupe else readings
    reg = registry.select(F.col("facility_id").alias("__rf"), F.col("owner_id").alias("__ro"))
    joined = base.join(reg, (base["facility_id"] == reg["__rf"]) & (base["owner_id"] == reg["__ro"]), "left")
    d = reading_date(F.col("reading_date"))
    v = decimal_value(F.col("occupancy"))
    reason = (F.when(F.col("__rf").isNull(), F.lit("unknown_facility"))
              .when(d.isNull(), F.lit("bad_date"))
              .when(v.isNull(), F.lit("bad_occupancy")))
    return joined.select(
        "reading_id", "facility_id", "owner_id", "reading_date", F.col("occupancy").alias("raw_occupancy"),
        "notes", "submitted_at", "seq",
        d.alias("date"), v.alias("value"), truncated_count(F.col("occupancy")).alias("occupancy"),
        reason.alias("reject_reason"),
    )


def accepted_readings(readings: DataFrame, registry: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted readings: reading_id, facility_id, owner_id, date, value, occupancy, notes ('' for NULL), submitted_at, seq."""
    v = validate_readings(readings, registry, dedupe)
    return v.where(F.col("reject_reason").isNull()).select(
        "reading_id", "facility_id", "owner_id", "date", "value", "occupancy",
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"), "submitted_at", "seq")


def in_range(accepted: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Readings whose night is within [start, end]; no filter unless both bounds are given."""
    if start is None or end is None:
        return accepted
    return accepted.where(F.col("date").between(F.lit(start), F.lit(end)))


def most_recent(accepted: DataFrame, k: int = RECENT_READINGS) -> DataFrame:
    """The ``k`` newest readings per facility (night descending, then arrival order), ranked 1..k.

    The filter on ``row_number`` lets Spark keep only the top rows per facility before the
    shuffle (a group limit), so a facility that reports very often costs no more than ``k`` rows.
    """
    w = Window.partitionBy("facility_id").orderBy(F.col("date").desc(), F.col("seq").asc())
    ranked = accepted.select("facility_id", F.row_number().over(w).alias("rank"), "reading_id", "date", "occupancy")
    return ranked.where(F.col("rank") <= k).select("facility_id", F.col("rank").cast("int").alias("rank"),
                                                   "reading_id", "date", "occupancy")


def nightly_first(accepted: DataFrame) -> DataFrame:
    """Per (facility, night): the occupancy of the lowest-seq reading, that seq, and the number of readings."""
    return accepted.groupBy("facility_id", "date").agg(
        F.min_by("occupancy", "seq").alias("occupancy"),
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("readings"),
    )


def band(pct) -> object:
    return (F.when(pct >= HIGH_BAND_PCT, F.lit("high"))
            .when(pct >= MEDIUM_BAND_PCT, F.lit("medium"))
            .otherwise(F.lit("low")))


def current_status(registry: DataFrame, accepted: DataFrame, as_of: dt.date) -> DataFrame:
    """Per registered facility: first reading of ``as_of`` (0 if none), whole-percent utilization and band."""
    night = nightly_first(accepted.where(F.col("date") == F.lit(as_of))).select(
        F.col("facility_id").alias("__f"), F.col("occupancy").alias("__occ"))
    joined = registry.join(night, registry["facility_id"] == night["__f"], "left")
    cur = F.coalesce(F.col("__occ"), F.lit(0)).cast("bigint")
    pct = round_half_up(F.try_divide(cur * 100.0, F.col("max_capacity").cast("double"))).cast("bigint")
    return joined.select("facility_id", "owner_id", "name", "max_capacity", cur.alias("current_occupancy"),
                         pct.alias("utilization_pct"), band(pct).alias("band"))


def alerts(accepted: DataFrame, registry: DataFrame) -> DataFrame:
    """One high-occupancy alert per accepted reading at or above 90% of the facility's capacity."""
    reg = registry.select(F.col("facility_id").alias("__rf"), F.col("name").alias("facility_name"),
                          F.col("max_capacity").alias("__cap"))
    joined = accepted.join(reg, accepted["facility_id"] == reg["__rf"], "inner")
    pct = F.col("value") * 100.0 / F.col("__cap")
    # Compared as decimals, so that exactly 90% counts; values beyond their range are compared as doubles.
    exact = F.col("value").try_cast("decimal(28,10)") * 100 >= F.col("__cap") * F.lit(int(ALERT_THRESHOLD_PCT))
    hit = joined.where(F.coalesce(exact, pct >= F.lit(ALERT_THRESHOLD_PCT)))
    rounded = F.round(pct, 1)
    return hit.select(
        "reading_id", "owner_id", "facility_id", "facility_name",
        F.lit("high_occupancy").alias("alert_type"), F.lit("high").alias("severity"),
        rounded.alias("utilization_pct"),
        F.concat(F.lit("High occupancy at "), F.col("facility_name"), F.lit(": "), rounded.cast("string"),
                 F.lit("% of capacity")).alias("message"),
        F.lit(False).alias("read"),
        F.col("submitted_at").alias("alerted_at"),
    )


def acknowledged(alert_rows: DataFrame, acks: DataFrame) -> DataFrame:
    """Each alert with ``read``, the number of acknowledgements by its owner and the first time."""
    per = acks.groupBy("reading_id", "owner_id").agg(F.count(F.lit(1)).alias("acks"),
                                                     F.min("acked_at").alias("first_acked_at"))
    per = per.select(F.col("reading_id").alias("__r"), F.col("owner_id").alias("__o"), "acks", "first_acked_at")
    joined = alert_rows.join(per, (alert_rows["reading_id"] == per["__r"]) & (alert_rows["owner_id"] == per["__o"]),
                             "left")
    n = F.coalesce(F.col("acks"), F.lit(0)).cast("bigint")
    return joined.select("reading_id", "owner_id", "facility_id", (n > 0).alias("read"), n.alias("acks"),
                         "first_acked_at")


def ownership(readings: DataFrame, requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Every distinct reading and facility-bound request, with whether the facility is known and owned."""
    recs = (readings.select(F.lit("reading").alias("record_type"), F.col("reading_id").alias("record_id"),
                            "owner_id", "facility_id").dropDuplicates(["record_id"])
            .unionByName(requests.where(F.col("facility_id").isNotNull()).select(
                F.lit("request").alias("record_type"), F.col("request_id").alias("record_id"), "owner_id",
                "facility_id")))
    reg = registry.select(F.col("facility_id").alias("__rf"), F.col("owner_id").alias("__ro"))
    joined = recs.join(reg, recs["facility_id"] == reg["__rf"], "left")
    return joined.select("record_type", "record_id", "owner_id", "facility_id",
                         F.col("__rf").isNotNull().alias("facility_known"),
                         F.coalesce(F.col("__ro") == F.col("owner_id"), F.lit(False)).alias("owned"))


def reporting_facilities(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per night: exact accepted readings and an approximate count of distinct reporting facilities.

    ``approx_count_distinct`` keeps a fixed-size sketch per night (relative error ``rsd``).
    """
    return accepted.groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("facility_id", rsd).alias("facilities"))
