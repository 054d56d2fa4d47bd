"""Reading of the text tables and the row identity that the operators join on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.session import fresh_folder

#: Names of the two columns that identify a row by its id and text; equal rows share them.
ROW_KEY = ["__row_text", "__row_id"]
_WHILE_SAVING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Adds ``ROW_KEY``: 128 bits from text and id, never null, so that null and repeated ids are safe keys."""
    return docs.withColumns({
        ROW_KEY[0]: F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))),
        ROW_KEY[1]: F.xxhash64(F.lit(17), F.col(id_col)),
    })


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes a table into a new folder under the shared checkpoint folder and reads it back.

    The table is compressed with zstd, as a corpus takes much room. The query's shuffle files go as soon as the table
    is written, as nothing reads them again. Texts reach Python tasks in small batches, as some are very long.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    before = {name: spark.conf.get(name, None) for name in _WHILE_SAVING}
    try:
        for name, value in _WHILE_SAVING.items():
            spark.conf.set(name, value)
        df.write.parquet(path, compression="zstd")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
