"""The facility registry: apply a change log (creates, field-wise updates, deletes) to a snapshot.

Changes to one facility must be applied in order (changed_at, then change_id), and whether a
change applies depends on the state the earlier ones left (present? owned by the sender?).
That is a small state machine per facility: the snapshot rows and the changes are shuffled by
facility_id, sorted by facility and time, and each partition is folded in one sequential pass
(``mapInPandas``). Different facilities never interact, so the work spreads over all facility
keys; a large owner is spread over its many facilities.
"""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

TEXT_FIELDS = ["name", "address", "postal_code", "phone", "email", "description"]
REGISTRY_COLUMNS = ["facility_id", "owner_id", "name", "address", "postal_code", "phone", "email", "description",
                    "max_capacity", "created_at", "updated_at"]

_DECIMAL = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
_EDGE_WS = re.compile(r"^\s+|\s+$", re.ASCII)

FOLD_SCHEMA = StructType([
    StructField("kind", StringType()),  # 'facility' (final state), 'deleted' (an applied delete) or 'rejected' (a change not applied)
    StructField("facility_id", StringType()),
    StructField("owner_id", LongType()),
    *[StructField(f, StringType()) for f in TEXT_FIELDS],
    StructField("max_capacity", LongType()),
    StructField("created_at", TimestampType()),
    StructField("updated_at", TimestampType()),
    StructField("change_id", LongType()),
    StructField("op", StringType()),
    StructField("reject_reason", StringType()),
])


def valid_capacity(text) -> int | None:
    """Truncated value of decimal text when it is above zero, else None."""
    if text is None:
        return None
    t = _EDGE_WS.sub("", str(text))
    if not _DECIMAL.match(t):
        return None
    try:
        n = int(Decimal(t))
    except InvalidOperation:
        return None
    return n if n > 0 else None


def _given(v) -> bool:
    return v is not None and not (isinstance(v, float) and pd.isna(v)) and v != ""


def _apply(state: dict | None, ch: dict) -> tuple[dict | None, str | None]:
    """Apply one change to a facility's state; returns the new state and a reject reason (or None)."""
    op, sender = ch["op"], ch["owner_id"]
    if op == "create":
        cap = valid_capacity(ch["max_capacity"])
        if state is not None:
            return state, "already_present"
        if not (_given(ch["name"]) and _given(ch["address"])) or cap is None:
            return state, "invalid_create"
        new = {"facility_id": ch["facility_id"], "owner_id": sender, "max_capacity": cap,
               "created_at": ch["changed_at"], "updated_at": None}
        for f in TEXT_FIELDS:
            new[f] = ch[f] if _given(ch[f]) else ""
        return new, None
    if op in ("update", "delete"):
        if state is None:
            return state, "unknown_facility"
        if state["owner_id"] != sender:
            return state, "not_owner"
        if op == "delete":
            return None, None
        new = dict(state)
        for f in TEXT_FIELDS:
            if _given(ch[f]):
                new[f] = ch[f]
        cap = valid_capacity(ch["max_capacity"])
        if cap is not None:
            new["max_capacity"] = cap
        new["updated_at"] = ch["changed_at"]
        return new, None
    return state, "unknown_op"


_IN_COLUMNS = ["src", "facility_id", "owner_id", *TEXT_FIELDS, "max_capacity", "snap_capacity", "created_at",
               "updated_at", "change_id", "op", "changed_at"]
_OUT_COLUMNS = [f.name for f in FOLD_SCHEMA.fields]


def _frame(rows: list[dict]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=_OUT_COLUMNS)
    for f in FOLD_SCHEMA.fields:
        c = f.name
        if isinstance(f.dataType, TimestampType):
            out[c] = pd.to_datetime(out[c], utc=True)
        elif isinstance(f.dataType, LongType):
            out[c] = pd.Series([None if pd.isna(v) else int(v) for v in out[c]], dtype=object)
        else:
            out[c] = pd.Series([None if (v is None or (isinstance(v, float) and pd.isna(v))) else str(v)
                                for v in out[c]], dtype=object)
    return out


def _none(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    return v


def scan_sorted(batches):
    """Fold a partition sorted by (facility_id, snapshot first, changed_at, change_id), batch by batch.

    The state of the facility being folded carries over from one Arrow batch to the next, so a
    facility's history may span batches; memory holds one facility's state, not its history.
    """
    fid, state, last_change = None, None, None
    for pdf in batches:
        cols = [pdf[c].tolist() for c in _IN_COLUMNS]
        out: list[dict] = []
        for values in zip(*cols):
            row = {c: _none(v) for c, v in zip(_IN_COLUMNS, values)}
            if row["facility_id"] != fid:
                if state is not None:
                    out.append({"kind": "facility", **state})
                fid, state, last_change = row["facility_id"], None, None
            if row["src"] == "snapshot":
                state = {c: row[c] for c in REGISTRY_COLUMNS}
                state["max_capacity"] = int(row["snap_capacity"])
                continue
            if row["change_id"] == last_change:
                continue
            last_change = row["change_id"]
            state, reason = _apply(state, row)
            if row["op"] == "delete" and reason is None:
                out.append({"kind": "deleted", "facility_id": row["facility_id"], "owner_id": row["owner_id"],
                            "change_id": row["change_id"], "op": "delete", "updated_at": row["changed_at"]})
            if reason is not None:
                out.append({"kind": "rejected", "facility_id": row["facility_id"], "owner_id": row["owner_id"],
                            "change_id": row["change_id"], "op": row["op"], "reject_reason": reason})
        yield _frame(out)
    if state is not None:
        yield _frame([{"kind": "facility", **state}])


def fold_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Final registry rows (``kind`` = 'facility'), applied deletes ('deleted') and changes not applied ('rejected').

    Snapshot rows and changes are hash-partitioned by facility_id and sorted by facility, then
    time; each partition is folded in one sequential pass (``mapInPandas``), so the cost is one
    shuffle, one sort and a linear scan, whatever the number of facilities.
    """
    snap = registry.select(
        F.lit("snapshot").alias("src"), F.lit(0).alias("phase"), "facility_id", "owner_id", *TEXT_FIELDS,
        F.lit(None).cast("string").alias("max_capacity"), F.col("max_capacity").alias("snap_capacity"),
        "created_at", "updated_at",
        F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("string").alias("op"),
        F.lit(None).cast("timestamp").alias("changed_at"))
    ch = changes.select(
        F.lit("change").alias("src"), F.lit(1).alias("phase"), "facility_id", "owner_id", *TEXT_FIELDS,
        "max_capacity", F.lit(None).cast("long").alias("snap_capacity"),
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"),
        "change_id", "op", "changed_at")
    parts = int(registry.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = (snap.unionByName(ch).repartition(parts, "facility_id")
               .sortWithinPartitions("facility_id", "phase", "changed_at", "change_id"))
    return ordered.mapInPandas(scan_sorted, FOLD_SCHEMA)


def current_registry(folded: DataFrame) -> DataFrame:
    return folded.where(F.col("kind") == "facility").select(*REGISTRY_COLUMNS)


def rejected_changes(folded: DataFrame) -> DataFrame:
    return folded.where(F.col("kind") == "rejected").select("change_id", "facility_id", "owner_id", "op",
                                                            "reject_reason")


def without_deleted(readings: DataFrame, folded: DataFrame) -> DataFrame:
    """Readings that the deletes of facilities leave.

    A facility that is gone loses all its readings. One that was created again after its last delete keeps
    those submitted since.
    """
    gone = folded.groupBy("facility_id").agg(
        F.max(F.when(F.col("kind") == "deleted", F.col("updated_at"))).alias("__deleted_at"),
        F.bool_or(F.col("kind") == "facility").alias("__present")).where("__deleted_at is not null")
    since = F.col("__present") & (F.col("submitted_at") > F.col("__deleted_at"))
    return (readings.join(gone, "facility_id", "left").where(F.col("__deleted_at").isNull() | F.coalesce(since, F.lit(False)))
            .select(*readings.columns))
