"""Holiday features from a holiday calendar table (one row per date)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Major holidays flagged by a case-insensitive phrase in the holiday name; observed variants
# carry the flag of their holiday.
MAJOR_HOLIDAYS = {
    "is_new_years_day": "New Year's Day",
    "is_canada_day": "Canada Day",
    "is_labour_day": "Labour Day",
    "is_thanksgiving_day": "Thanksgiving Day",
    "is_christmas_day": "Christmas Day",
    "is_boxing_day": "Boxing Day",
}


def holiday_flags(dates: DataFrame, calendar: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``is_holiday``, ``holiday_name`` ('' when none) and the six major-holiday flags."""
    cal = calendar.select(F.col("holiday_date").alias("__hd"), F.col("holiday_name").alias("__hn"))
    joined = dates.join(cal, F.col(date_col) == F.col("__hd"), "left")
    name = F.coalesce(F.col("__hn"), F.lit(""))
    flags = [F.lower(name).contains(phrase.lower()).cast("int").alias(col) for col, phrase in MAJOR_HOLIDAYS.items()]
    return joined.select(
        *[F.col(c) for c in dates.columns],
        F.col("__hd").isNotNull().cast("int").alias("is_holiday"),
        name.alias("holiday_name"),
        *flags,
    )
