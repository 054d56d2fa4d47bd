"""Inputs shared by the jobs: the parsed occupancy lines and the scored series lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedcast.operators.extracts import kept_lines
from bedcast.operators.recommend import over_capacity
from bedcast.operators.series import scored_lines
from bedcast.sources.tables import read_table


def occupancy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines whose occupancy date parses, repeats kept."""
    return kept_lines(read_table(spark, tables_dir, "occupancy_extracts"))


def recommendation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-capacity rows of the seven-row-mean forecast, with internal columns kept."""
    return over_capacity(scored_lines(occupancy_lines(spark, tables_dir)))
