"""Batch forecast requests: validation and expansion into one row per requested date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.functions.dates import iso_date
from bedcast.functions.text import blank_to_null


def validate_requests(requests: DataFrame) -> DataFrame:
    """Each request with ``kind``, ``reject_reason`` (NULL when valid) and the parsed range and day count.

    Texts are trimmed and empty counts as missing. Reasons, first that applies: missing_name,
    missing_date, bad_date, inverted_range. A target date wins over a range.
    """
    name = blank_to_null(F.col("name"))
    target, start, end = (blank_to_null(F.col(c)) for c in ("target_date", "start_date", "end_date"))
    single = target.isNotNull()
    s = F.when(single, iso_date(target)).otherwise(iso_date(start))
    e = F.when(single, iso_date(target)).otherwise(iso_date(end))
    reason = (F.when(name.isNull(), F.lit("missing_name"))
              .when(~single & (start.isNull() | end.isNull()), F.lit("missing_date"))
              .when(s.isNull() | e.isNull(), F.lit("bad_date"))
              .when(s > e, F.lit("inverted_range")))
    staged = requests.select("*", F.when(single, F.lit("single")).otherwise(F.lit("range")).alias("kind"),
                             reason.alias("reject_reason"), s.alias("__s"), e.alias("__e"), name.alias("__name"))
    ok = F.col("reject_reason").isNull()
    return staged.select(
        "*",
        F.when(ok, F.col("__s")).alias("start"),
        F.when(ok, F.col("__e")).alias("end"),
        F.when(ok, F.datediff(F.col("__e"), F.col("__s")) + 1).cast("int").alias("days"),
    )


def request_grid(validated: DataFrame) -> DataFrame:
    """One row per (valid request, date) from its start to its end inclusive, with ``day_index`` from 0."""
    ok = validated.where(F.col("reject_reason").isNull())
    return ok.select(
        "request_id",
        F.posexplode(F.sequence(F.col("start"), F.col("end"))).alias("day_index", "target_date"),
        "owner_id", "facility_id", F.col("__name").alias("name"), "max_capacity", "address", "postal_code",
    ).select("request_id", "target_date", F.col("day_index").cast("int").alias("day_index"), "owner_id",
             "facility_id", "name", "max_capacity", "address", "postal_code")
