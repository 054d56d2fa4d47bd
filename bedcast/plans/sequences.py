"""Jobs building per-shelter sequences for the shelter forecaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedcast.operators import sequences as seq
from bedcast.plans.common import occupancy_lines
from bedcast.plans.sql import LINES_CTE


def shelter_interleaved_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy one to seven rows back within each shelter, programs interleaved."""
    return seq.interleaved_lags(occupancy_lines(spark, tables_dir))


def occupancy_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-step occupancy windows per shelter labelled with the next row's occupancy."""
    return seq.occupancy_windows(occupancy_lines(spark, tables_dir))


def random_window_split(spark: SparkSession, tables_dir: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Seeded, repeatable 80/20 split of the occupancy windows by a hash of (seed, shelter, position)."""
    windows = seq.occupancy_windows(occupancy_lines(spark, tables_dir)).select("shelter_name", "position")
    return seq.seeded_split(windows, ["shelter_name", "position"], seed, test_fraction)


SHELTER_INTERLEAVED_LAGS_SQL = "WITH " + LINES_CTE + r"""
SELECT row_id, source_file, date, shelter_name, program_name, occupancy,
""" + ",\n".join(f"  coalesce(lag(occupancy, {k}) OVER w, 0) AS lag_{k}" for k in range(1, 8)) + r"""
FROM lines WINDOW w AS (PARTITION BY shelter_name ORDER BY date, program_name, source_file, row_id)
"""

OCCUPANCY_WINDOWS_SQL = "WITH " + LINES_CTE + r""",
f AS (
  SELECT *, row_number() OVER w - 1 AS position,
    list({'o': occupancy}) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS prev
  FROM lines WINDOW w AS (PARTITION BY shelter_name ORDER BY date, program_name, source_file, row_id)
)
SELECT shelter_name, position, date AS target_date, program_name, source_file, row_id,
  list_transform(prev, lambda s: s.o) AS window, occupancy AS label
FROM f WHERE position >= 30
"""
