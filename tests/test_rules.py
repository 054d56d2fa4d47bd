"""Hand-built cases for the parsing, grading and window rules (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bedcast.functions.dates import extract_date, reading_date
from bedcast.functions.numbers import decimal_value, round_even, truncated_count
from bedcast.operators import readings as rd
from bedcast.operators.series import master_table, scored_lines
from bedcast.schemas import FACILITY_REGISTRY, OCCUPANCY_EXTRACTS, OCCUPANCY_READINGS


def _col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_extract_dates(spark):
    got = _col(spark, ["2017-01-01T00:00:00", "01/02/2020", "02/30/2020", "junk", " 3/5/2019\t", "2019-13-01",
                       "", None, "2019-3-5", "2019-03-05T12:00:00", "12/31/2019"], extract_date)
    assert got == [dt.date(2017, 1, 1), dt.date(2020, 1, 2), None, None, dt.date(2019, 3, 5), None, None, None,
                   None, None, dt.date(2019, 12, 31)]


def test_reading_dates_and_numbers(spark):
    assert _col(spark, ["2025-1-5", " 2025-01-05 ", "01/05/2025", "2025-02-30", ""], reading_date) == [
        dt.date(2025, 1, 5), dt.date(2025, 1, 5), None, None, None]
    assert _col(spark, ["45", "45.0", "45.7", " 45 ", "-2", "n/a", "", None, "45.", "1e3"], truncated_count) == [
        45, 45, 45, 45, -2, None, None, None, None, None]
    assert _col(spark, ["45.7", "-2.5"], decimal_value) == [45.7, -2.5]


def test_committed_percentages(spark):
    # capacity 160: predicted 161, 163, 164, 165 give these utilization and excess percentages
    df = spark.createDataFrame([(161.0,), (163.0,), (164.0,), (165.0,)], "p double")
    cap = F.lit(160.0)
    rows = df.select(round_even(F.col("p") * 100 / cap, 1), round_even(F.floor(F.col("p") - cap) * 100 / cap, 1)
                     ).collect()
    assert [tuple(r) for r in rows] == [(100.6, 0.6), (101.9, 1.9), (102.5, 2.5), (103.1, 3.1)]


def _lines(spark, rows):
    """Extract lines from (shelter, program, date, occupancy, capacity) tuples."""
    full = [(i + 1, d, "Org", s, "1 Main St", "Toronto", "ON", None, "Fac", p, "Men", o, c, "file_a.csv")
            for i, (s, p, d, o, c) in enumerate(rows)]
    raw = spark.createDataFrame(full, OCCUPANCY_EXTRACTS)
    return raw.withColumn("date", extract_date(F.col("occupancy_date")))


def test_lags_and_rolling_mean(spark):
    lines = _lines(spark, [("S", "P", "2018-01-01", 10, 20), ("S", "P", "2018-01-02", 20, 0),
                           ("S", "P", "2018-01-03", 30, None)])
    got = master_table(lines).orderBy("date").select("occupancy_lag_1", "occupancy_rolling_7",
                                                     "occupancy_ratio").collect()
    assert [tuple(r) for r in got] == [(0, 10.0, 0.5), (10, 15.0, 0.0), (20, 20.0, 0.0)]


def test_series_eligibility(spark):
    def series(name, n_train, n_test):
        train = [(name, "P", (dt.date(2018, 1, 1) + dt.timedelta(days=i)).isoformat(), 10, 20) for i in range(n_train)]
        test = [(name, "P", (dt.date(2019, 1, 1) + dt.timedelta(days=i)).isoformat(), 10, 20) for i in range(n_test)]
        return train + test

    lines = _lines(spark, series("A", 10, 5) + series("B", 9, 5) + series("C", 10, 4))
    got = {r[0]: r[1] for r in scored_lines(lines).select("shelter_name", "eligible").distinct().collect()}
    assert got == {"A": True, "B": False, "C": False}


def test_utilization_bands(spark):
    assert _col(spark, [59, 60, 79, 80], rd.band, "int") == ["low", "medium", "medium", "high"]


def _registry(spark):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("f1", 7, "Site", "1 Main St", "", "", "", "", 100, ts, None),
                                  ("f2", 7, "Other", "2 Main St", "", "", "", "", 50, ts, None)], FACILITY_REGISTRY)


def _readings(spark, rows):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, f, o, d, v, None, ts, seq) for i, (f, o, d, v, seq) in enumerate(rows)],
                                 OCCUPANCY_READINGS)


def test_first_reading_wins_and_alerts(spark):
    readings = _readings(spark, [("f1", 7, "2025-01-02", "40", 1), ("f1", 7, "2025-01-02", "70", 2),
                                 ("f1", 7, "2025-01-03", "89", 3), ("f1", 7, "2025-01-03", "90", 4),
                                 ("f1", 7, "2025-01-03", "90", 5), ("f1", 8, "2025-01-03", "99", 6)])
    accepted = rd.accepted_readings(readings, _registry(spark))
    status = {r["facility_id"]: r["current_occupancy"]
              for r in rd.current_status(_registry(spark), accepted, dt.date(2025, 1, 2)).collect()}
    assert status == {"f1": 40, "f2": 0}
    alerts = rd.alerts(accepted, _registry(spark)).collect()
    assert sorted(a["utilization_pct"] for a in alerts) == [90.0, 90.0]


def test_long_fractions_are_truncated(spark):
    rows = spark.createDataFrame([("45.99999999999",), ("-2.9",), ("0.5",), ("7",), ("x",)], "t string")
    assert [r[0] for r in rows.select(truncated_count(rows["t"])).collect()] == [45, -2, 0, 7, None]


def test_alert_at_exactly_ninety_percent(spark):
    registry = spark.createDataFrame([("f", "Made-up house", 21)], "facility_id string, name string, max_capacity long")
    readings = spark.createDataFrame(
        [(1, 1, "f", 18.9), (2, 1, "f", 18.8)], "reading_id long, owner_id long, facility_id string, value double")
    readings = readings.withColumn("submitted_at", F.lit(None).cast("timestamp"))
    assert [r["reading_id"] for r in rd.alerts(readings, registry).select("reading_id").collect()] == [1]
