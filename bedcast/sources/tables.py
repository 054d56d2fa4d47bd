"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bedcast.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame, with the declared schema so scans prune by name."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).occupancy_extracts`` and so on."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
