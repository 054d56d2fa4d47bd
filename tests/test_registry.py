"""The change-log fold against hand-worked histories (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from bedcast.operators import registry as reg
from bedcast.schemas import FACILITY_CHANGES, FACILITY_REGISTRY

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def t(h):
    return T0 + dt.timedelta(hours=h)


def test_fold_rules(spark):
    snapshot = spark.createDataFrame([
        ("a", 1, "Alpha", "1 St", "M5A 1A1", "", "", "", 40, T0, None),
        ("b", 2, "Beta", "2 St", "", "", "", "", 30, T0, None),
    ], FACILITY_REGISTRY)
    # (change_id, facility, sender, op, at, name, address, capacity, phone, email, description, postal)
    changes = spark.createDataFrame([
        (1, "a", 9, "update", t(1), "Hijack", None, None, None, None, None, None),  # not the owner
        (2, "a", 1, "update", t(2), "", "3 St", " 55.9 ", None, "x@y.z", None, None),  # '' keeps the name
        (3, "a", 1, "update", t(3), None, None, "ninety", None, None, None, None),  # bad number keeps 55
        (4, "b", 2, "delete", t(1), None, None, None, None, None, None, None),
        (5, "b", 2, "update", t(2), "Late", None, None, None, None, None, None),  # after the delete
        (6, "b", 5, "create", t(3), "Beta 2", "9 St", "12", None, None, None, None),  # re-created by owner 5
        (7, "c", 3, "create", t(1), "Gamma", None, "10", None, None, None, None),  # no address
        (8, "d", 4, "create", t(1), "Delta", "4 St", "-5", None, None, None, None),  # capacity not above 0
        (9, "e", 4, "create", t(1), "Eps", "5 St", "0.5", None, None, None, None),  # truncates to 0
        (10, "f", 4, "create", t(2), "Phi", "6 St", "20", None, None, None, None),
        (10, "f", 4, "create", t(2), "Phi", "6 St", "20", None, None, None, None),  # repeated delivery
        (12, "f", 4, "update", t(4), "Phi B", None, None, None, None, None, None),
        (11, "f", 4, "update", t(4), "Phi A", None, None, None, None, None, None),  # same time, lower id first
        (13, "g", 4, "update", t(1), "Ghost", None, None, None, None, None, None),  # unknown facility
    ], FACILITY_CHANGES)
    folded = reg.fold_changes(snapshot, changes)
    current = {r["facility_id"]: r.asDict() for r in reg.current_registry(folded).collect()}
    assert set(current) == {"a", "b", "f"}
    a = current["a"]
    assert (a["owner_id"], a["name"], a["address"], a["max_capacity"], a["email"]) == (1, "Alpha", "3 St", 55, "x@y.z")
    assert a["updated_at"].replace(tzinfo=dt.timezone.utc) == t(3)
    b = current["b"]
    assert (b["owner_id"], b["name"], b["max_capacity"], b["phone"], b["updated_at"]) == (5, "Beta 2", 12, "", None)
    assert current["f"]["name"] == "Phi B"
    rejected = {r["change_id"]: r["reject_reason"] for r in reg.rejected_changes(folded).collect()}
    assert rejected == {1: "not_owner", 5: "unknown_facility", 7: "invalid_create", 8: "invalid_create",
                        9: "invalid_create", 13: "unknown_facility"}


def test_readings_of_deleted_facilities(spark):
    no_text = (None,) * 4
    snapshot = spark.createDataFrame([("kept", 1, "Alpha", "1 St", "", "", "", "", 40, T0, None)], FACILITY_REGISTRY)
    changes = spark.createDataFrame([
        (1, "brief", 2, "create", t(1), "Beta", "2 St", "10", *no_text),
        (2, "brief", 2, "delete", t(5), None, None, None, *no_text),
        (3, "again", 3, "create", t(1), "Gamma", "3 St", "10", *no_text),
        (4, "again", 3, "delete", t(5), None, None, None, *no_text),
        (5, "again", 3, "create", t(6), "Gamma", "3 St", "10", *no_text),
        (6, "kept", 9, "delete", t(5), None, None, None, *no_text),  # not the owner
    ], FACILITY_CHANGES)
    readings = spark.createDataFrame(
        [(f, t(h)) for f in ("brief", "again", "kept", "unknown") for h in (2, 8)] + [("again", None)],
        "facility_id string, submitted_at timestamp")
    left = reg.without_deleted(readings, reg.fold_changes(snapshot, changes)).groupBy("facility_id").count().collect()
    assert {r["facility_id"]: r["count"] for r in left} == {"again": 1, "kept": 2, "unknown": 2}
