"""Writing result tables and reading them back.

Jobs write their results into a fresh folder under the shared checkpoint root and return
the table read back from storage: the write is the product, and the read cuts the lineage
so a lost executor never recomputes the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bedcast.session import fresh_folder


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def save_table(spark: SparkSession, df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder and return it read back, columns in the same order."""
    path = write_parquet(df, fresh_folder(spark, label), partition_by)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def write_json(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> str:
    """JSON Lines records; dates as ``yyyy-MM-dd`` text."""
    df.write.mode("overwrite").option("dateFormat", date_format).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", date_format).option("mode", "FAILFAST").json(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Headed CSV, as spreadsheets and the yearly extracts use, compressed with gzip."""
    df.write.mode("overwrite").option("header", True).option("compression", "gzip").option("dateFormat", "yyyy-MM-dd").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST").csv(path))
