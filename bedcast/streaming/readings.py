"""Streams over operator readings: ingest with quarantine, alerts, and live nightly occupancy."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from bedcast.operators import readings as rd
from bedcast.streaming.batches import latest_per_key, read_batches, write_batch

INGESTED_SCHEMA = StructType([
    StructField("reading_id", LongType()), StructField("facility_id", StringType()),
    StructField("owner_id", LongType()), StructField("date", DateType()), StructField("occupancy", LongType()),
    StructField("notes", StringType()), StructField("submitted_at", TimestampType()), StructField("seq", LongType()),
])
INGESTED_COLUMNS = [f.name for f in INGESTED_SCHEMA.fields]
LIVE_SCHEMA = StructType([
    StructField("facility_id", StringType()), StructField("date", DateType()), StructField("occupancy", LongType()),
    StructField("first_seq", LongType()), StructField("readings", LongType()),
])


def unique_readings(readings_stream: DataFrame, dedupe_delay: str | None = None) -> DataFrame:
    """Each reading id once across the whole stream.

    Without a delay the de-duplication state keeps every id seen (exact for any arrival
    order). With ``dedupe_delay`` (for example ``"7 days"``) repeated deliveries are matched
    only while the watermark on ``submitted_at`` has not passed them, which bounds the state;
    repeated deliveries of a reading carry the same ``submitted_at``.
    """
    if dedupe_delay is None:
        return readings_stream.dropDuplicates(["reading_id"])
    return (readings_stream.withWatermark("submitted_at", dedupe_delay)
            .dropDuplicatesWithinWatermark(["reading_id"]))


def start_ingest(readings_stream: DataFrame, registry: DataFrame, store: str, checkpoint: str, trigger: dict,
                 dedupe_delay: str | None = None):
    """Validate arriving readings; append accepted ones to ``store``/readings, rejected to ``store``/quarantine.

    A reading id is kept once across the stream (de-duplication state in the checkpoint, see
    ``unique_readings``). Each micro-batch writes its own folder, which a replay overwrites.
    """
    unique = unique_readings(readings_stream, dedupe_delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = rd.validate_readings(batch, registry, dedupe=False).persist()
        ok = checked.where(F.col("reject_reason").isNull()).select(
            "reading_id", "facility_id", "owner_id", "date", "occupancy",
            F.coalesce(F.col("notes"), F.lit("")).alias("notes"), "submitted_at", "seq")
        bad = checked.where(F.col("reject_reason").isNotNull()).select(
            "reading_id", "facility_id", "owner_id", "reading_date", "raw_occupancy", "reject_reason")
        write_batch(ok, os.path.join(store, "readings"), batch_id)
        write_batch(bad, os.path.join(store, "quarantine"), batch_id)
        checked.unpersist()

    return (unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def ingested(spark: SparkSession, store: str) -> DataFrame:
    """The readings table written by ``start_ingest``."""
    return read_batches(spark, os.path.join(store, "readings"), INGESTED_SCHEMA).select(*INGESTED_COLUMNS)


def start_alerts(readings_stream: DataFrame, registry: DataFrame, sink: str, checkpoint: str, trigger: dict,
                 dedupe_delay: str | None = None):
    """Append one alert per accepted reading at or above 90% of capacity to a Parquet file sink.

    Stateless apart from reading-id de-duplication: a stream-static join with the registry and a
    filter; the file sink's log makes the output exactly-once across restarts.
    """
    accepted = rd.accepted_readings(unique_readings(readings_stream, dedupe_delay), registry, dedupe=False)
    out = rd.alerts(accepted, registry)
    return (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**trigger).start())


def start_live_occupancy(readings_stream: DataFrame, registry: DataFrame, store: str, checkpoint: str,
                         trigger: dict, dedupe_delay: str | None = None):
    """Keep (facility, night) -> first reading current as readings arrive, in any order.

    A stateful aggregate (``min_by`` on seq) in update mode: each micro-batch emits only the
    changed (facility, night) rows, which are written to the batch's folder of an upsert log.
    No watermark: late readings for old nights are accepted however late they arrive.
    """
    accepted = rd.accepted_readings(unique_readings(readings_stream, dedupe_delay), registry, dedupe=False)
    nightly = rd.nightly_first(accepted)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)

    return (nightly.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def live_table(spark: SparkSession, store: str) -> DataFrame:
    """The current (facility, night) table: the latest emitted row per key."""
    log = read_batches(spark, store, LIVE_SCHEMA)
    return latest_per_key(log, ["facility_id", "date"]).select("facility_id", "date", "occupancy", "first_seq",
                                                              "readings")
