"""Yearly occupancy extract files (headed CSV) written and read back as one typed table.

Each extract file carries its own header, and headers differ between years, so files are
read one by one with their header, renamed to the table's column names, and unioned by name
(absent columns become NULL). A file that cannot be read is skipped, not fatal, unless
``strict`` is set. Values are read as text and typed afterwards, so a malformed number
becomes NULL instead of failing the load.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.schemas import OCCUPANCY_EXTRACTS

# Header names of the published yearly extract files, and the table column each one fills.
EXTRACT_HEADERS = {
    "_id": "row_id",
    "OCCUPANCY_DATE": "occupancy_date",
    "ORGANIZATION_NAME": "organization_name",
    "SHELTER_NAME": "shelter_name",
    "SHELTER_ADDRESS": "shelter_address",
    "SHELTER_CITY": "shelter_city",
    "SHELTER_PROVINCE": "shelter_province",
    "SHELTER_POSTAL_CODE": "shelter_postal_code",
    "FACILITY_NAME": "facility_name",
    "PROGRAM_NAME": "program_name",
    "SECTOR": "sector",
    "OCCUPANCY": "occupancy",
    "CAPACITY": "capacity",
}
# A missing value is written as \N so that it stays distinct from an empty text ("").
_CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "encoding": "UTF-8", "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_extract_files(df: DataFrame, folder: str) -> list[str]:
    """Write extract lines as headed CSV (gzip), one folder per source_file; returns the folders written."""
    out = df.select(*[F.col(c).cast("string").alias(h) for h, c in EXTRACT_HEADERS.items()], "source_file")
    out.write.mode("overwrite").options(**_CSV_OPTIONS, compression="gzip").partitionBy("source_file").csv(folder)
    names = [r[0] for r in df.select("source_file").distinct().collect()]
    return [os.path.join(folder, f"source_file={n}") for n in sorted(names)]


def _one_file(spark: SparkSession, path: str, source_file: str) -> DataFrame:
    raw = spark.read.options(**_CSV_OPTIONS).csv(path)
    rename = {h.upper(): c for h, c in EXTRACT_HEADERS.items()}
    cols = [F.col(f"`{h}`").alias(rename[h.upper()]) for h in raw.columns if h.upper() in rename]
    return raw.select(*cols, F.lit(source_file).alias("source_file"))


def read_extract_files(spark: SparkSession, paths: list[str], strict: bool = False) -> DataFrame:
    """Read extract files (or folders of parts) into the typed ``occupancy_extracts`` layout.

    The source_file of a path is its last folder name (after ``source_file=`` when written by
    ``write_extract_files``). With ``strict`` every path must load; otherwise unreadable paths are
    skipped, and the load fails only when none loads.
    """
    frames = []
    for p in paths:
        name = os.path.basename(os.path.normpath(p)).split("source_file=", 1)[-1]
        try:
            frames.append(_one_file(spark, p, name))
        except Exception:
            if strict:
                raise
    if not frames:
        raise FileNotFoundError("no extract file could be read")
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    typed = []
    for field in OCCUPANCY_EXTRACTS.fields:
        c = F.col(field.name) if field.name in merged.columns else F.lit(None)
        typed.append(c.try_cast(field.dataType).alias(field.name) if field.dataType.typeName() != "string"
                     else c.cast("string").alias(field.name))
    return merged.select(*typed)
