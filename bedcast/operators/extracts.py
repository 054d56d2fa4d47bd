"""Raw yearly occupancy extracts: date parsing, rejection and per-file load accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.functions.dates import extract_date


def with_parsed_date(raw: DataFrame) -> DataFrame:
    """Every extract line with ``date`` parsed from ``occupancy_date`` (NULL when it does not parse)."""
    return raw.withColumn("date", extract_date(F.col("occupancy_date")))


def kept_lines(raw: DataFrame) -> DataFrame:
    """Lines whose occupancy date parses; repeated lines stay."""
    return with_parsed_date(raw).where(F.col("date").isNotNull())


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Quarantine: lines whose occupancy date does not parse, with the raw text."""
    return (
        with_parsed_date(raw)
        .where(F.col("date").isNull())
        .select("source_file", "row_id", F.col("occupancy_date").alias("raw_date"),
                F.lit("bad_date").alias("reject_reason"))
    )


def load_report(raw: DataFrame) -> DataFrame:
    """One row per extract file: lines read, kept, rejected, repeated, missing counts and date range."""
    parsed = with_parsed_date(raw)
    kept = F.col("date").isNotNull()
    return (
        parsed.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(kept).alias("kept"),
            F.count_distinct("row_id").alias("distinct_rows"),
            F.count_if(kept & F.col("occupancy").isNull()).alias("null_occupancy"),
            F.count_if(kept & (F.col("capacity") == 0)).alias("zero_capacity"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .select(
            "source_file", "lines", "kept",
            (F.col("lines") - F.col("kept")).alias("rejected"),
            (F.col("lines") - F.col("distinct_rows")).alias("repeated_lines"),
            "null_occupancy", "zero_capacity", "first_date", "last_date",
        )
    )
