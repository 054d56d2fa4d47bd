"""The master table kept current from extract files arriving one by one in a watched folder.

Each arriving file is one source_file. The file stream source records which files were
applied in its checkpoint; each micro-batch quarantines its unparseable lines and merges its
files into the versioned master store, replacing any lines of a file delivered again. Files
that wait together are merged together, as every merge rewrites the series it touches; of a
file that waits in several deliveries, the last one counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.operators.extracts import kept_lines, rejected_lines
from bedcast.operators.incremental import merge_lines
from bedcast.streaming.batches import write_batch


def last_deliveries(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of each source_file's last delivery, and the source_file names.

    ``delivered_at`` and ``delivered_as`` tell the files of the batch apart; one row for each reaches the driver.
    """
    found = batch.select("source_file", "delivered_at", "delivered_as").distinct().collect()
    last = {r["source_file"]: r for r in sorted(found, key=lambda r: (r["delivered_at"], r["delivered_as"]))}
    names = batch.sparkSession.createDataFrame(list(last.values()), batch.select("source_file", "delivered_at", "delivered_as").schema)
    if len(found) > len(last):
        batch = batch.join(F.broadcast(names), ["source_file", "delivered_as"], "left_semi")
    return batch.drop("delivered_at", "delivered_as"), names.select("source_file")


def start_extract_stream(spark: SparkSession, extract_stream: DataFrame, store: str, checkpoint: str, trigger: dict):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch, files = last_deliveries(batch)
        write_batch(rejected_lines(batch), os.path.join(store, "quarantine"), batch_id)
        merge_lines(spark, os.path.join(store, "master"), kept_lines(batch),
                    files=files, read_back=False)

    delivery = {"delivered_at": F.col("_metadata.file_modification_time"), "delivered_as": F.col("_metadata.file_path")}
    return (extract_stream.withColumns(delivery).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())
