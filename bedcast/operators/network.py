"""The city-wide daily series and its features.

The daily table has one row per calendar day, so it is small however large the panel grows;
its ordered windows (lags, rolling statistics, chronological splits) run on one partition by
design, after the panel has been reduced with a partial-then-final aggregate.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedcast.functions.calendar import weekday

LAGS = [1, 2, 3, 7, 14]
ROLLING = [3, 7, 14, 30]
WINDOW_STEPS = 7


def network_daily(lines: DataFrame) -> DataFrame:
    """Per date: total occupancy (0 when all missing), distinct shelters, and occupancy per shelter."""
    daily = lines.groupBy("date").agg(
        F.coalesce(F.sum("occupancy"), F.lit(0)).cast("bigint").alias("total_occupancy"),
        F.count_distinct("shelter_name").alias("shelter_count"),
    )
    return daily.withColumn("avg_occupancy_per_shelter",
                            F.try_divide(F.col("total_occupancy").cast("double"), F.col("shelter_count")))


def _by_date() -> Window:
    return Window.orderBy("date")


def trend_features(daily: DataFrame, value: str = "avg_occupancy_per_shelter") -> DataFrame:
    """Lags, trends and rolling mean and sample deviation of the daily value; steps are rows."""
    w = _by_date()
    x = F.col(value)
    cols: list[Column] = [F.col("date"), x.alias("avg")]
    lags = {k: F.lag(x, k).over(w) for k in LAGS}
    cols += [lags[k].alias(f"lag_{k}") for k in LAGS]
    cols += [(x - lags[7]).alias("trend_7"), (x - lags[14]).alias("trend_14")]
    for n in ROLLING:
        frame = w.rowsBetween(1 - n, 0)
        cols += [F.avg(x).over(frame).alias(f"rolling_mean_{n}"), F.stddev_samp(x).over(frame).alias(f"rolling_std_{n}")]
    return daily.select(*cols)


def seasonal_baselines(daily: DataFrame, value: str = "avg_occupancy_per_shelter") -> DataFrame:
    """Each day with the mean daily value of its weekday and of its calendar month (years pooled).

    The baselines are tiny aggregates (7 and 12 rows) joined back by broadcast.
    """
    base = daily.select("date", weekday(F.col("date")).alias("weekday"), F.month("date").alias("month"),
                        F.col(value).alias("avg"))
    by_weekday = base.groupBy("weekday").agg(F.avg("avg").alias("weekday_mean"))
    by_month = base.groupBy("month").agg(F.avg("avg").alias("month_mean"))
    return (base.join(F.broadcast(by_weekday), "weekday", "left")
            .join(F.broadcast(by_month), "month", "left")
            .select("date", "weekday", "month", "avg", "weekday_mean", "month_mean"))


def growing_baselines(daily: DataFrame, value: str = "avg_occupancy_per_shelter") -> DataFrame:
    """Per day the mean values of all weekdays and all months so far, that day included.

    ``weekday_means`` starts with Monday and ``month_means`` with January; a weekday or month that has not come
    up yet has the mean of all days so far. A later day never changes an earlier row.
    """
    so_far = _by_date().rowsBetween(Window.unboundedPreceding, 0)
    x, d = F.col(value), F.col("date")

    def means(part: Column, numbers: range) -> Column:
        return F.array(*[F.coalesce(F.avg(F.when(part == k, x)).over(so_far), F.avg(x).over(so_far)) for k in numbers])

    return daily.select("date", means(weekday(d), range(7)).alias("weekday_means"), means(F.month(d), range(1, 13)).alias("month_means"))


def window_split(daily: DataFrame, value: str = "avg_occupancy_per_shelter", steps: int = WINDOW_STEPS,
                 skip: int = 7, train_share: float = 0.8, fit_share: float = 0.8) -> DataFrame:
    """Sliding windows of ``steps`` values labelled with the next value, split chronologically.

    The first ``skip`` rows are dropped; of the n windows the first floor(train_share * n) are
    train, and of those the first floor(fit_share * t) fit, the rest validate; the remainder test.
    """
    w = _by_date()
    ranked = daily.select("date", F.col(value).alias("x"), F.row_number().over(w).alias("rn"))
    kept = ranked.where(F.col("rn") > skip).select("date", "x", (F.col("rn") - skip - 1).alias("k"))
    wk = Window.orderBy("k")
    framed = kept.select(
        "date", "x", "k",
        F.collect_list(F.struct("x")).over(wk.rowsBetween(-steps, -1)).alias("prev"),
    ).where(F.col("k") >= steps)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    t = F.floor(n * train_share)
    j = F.col("k") - steps
    split = F.when(j < F.floor(t * fit_share), F.lit("fit")).when(j < t, F.lit("validate")).otherwise(F.lit("test"))
    return framed.select(
        j.cast("int").alias("window_index"),
        F.col("date").alias("target_date"),
        F.transform("prev", lambda s: s.getField("x")).alias("inputs"),
        F.col("x").alias("label"),
        split.alias("split"),
    )


