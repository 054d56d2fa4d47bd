"""Hourly weather files in year / month folders (headed CSV), read back with their needed columns.

Weather is delivered as one CSV file per station and month under a folder per year. The
reader looks through the folders recursively, takes only ``*.csv`` files, keeps the columns
the jobs use, and skips files that lack them instead of failing.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.schemas import WEATHER_HOURLY

# Header names of the published hourly weather files, and the table column each one fills.
WEATHER_HEADERS = {
    "Station ID": "station_id",
    "Date/Time": "date_time",
    "Year": "year",
    "Month": "month",
    "Day": "day",
    "Temp (°C)": "temp_c",
    "Precip. Amount (mm)": "precip_mm",
    "Rel Hum (%)": "rel_humidity",
}
_CSV = {"header": "true", "encoding": "UTF-8", "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false"}


def write_weather_files(df: DataFrame, folder: str) -> str:
    """Write hourly rows as headed CSV, one folder per year and month."""
    out = df.select(*[F.col(c).cast("string").alias(h) for h, c in WEATHER_HEADERS.items()],
                    F.col("year").alias("y"), F.format_string("%02d", F.col("month")).alias("m"))
    out.write.mode("overwrite").options(**_CSV).partitionBy("y", "m").csv(folder)
    return folder


def read_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """All ``*.csv`` files under ``folder`` (any depth) as typed hourly rows with the source file name.

    Columns are found by name, in whatever order a file has them. Files with equal headers are read together.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder)
    is_header = F.lit(True)
    for name in WEATHER_HEADERS:
        is_header &= F.col("value").contains(name)
    headers = (lines.where(is_header).groupBy("value").agg(F.collect_set("_metadata.file_path").alias("paths"))
               .orderBy("value").collect())  # one row for each layout
    if not headers:
        raise ValueError(f"no weather file has the columns {list(WEATHER_HEADERS)}")
    typed = [F.col(f"`{h}`").try_cast(WEATHER_HEADERS_TYPES[c]).alias(c) for h, c in WEATHER_HEADERS.items()]
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file")
    return reduce(DataFrame.unionByName, (
        spark.read.options(**_CSV).csv([unquote(p) for p in sorted(h["paths"])]).select(*typed, name) for h in headers))


WEATHER_HEADERS_TYPES = {f.name: f.dataType for f in WEATHER_HOURLY.fields}
