"""Forecast error metrics and residual histograms as Spark aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Added to the actual value in the percentage error so that a zero count does not divide by zero.
MAPE_EPSILON = 1e-8


def metric_aggregates(y: Column, yhat: Column) -> list[Column]:
    """rows, mae, mse, rmse, r2 (1 - mse / population variance of y; NULL for constant y) and mape."""
    err = y - yhat
    mse = F.avg(err * err)
    var = F.var_pop(y)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(var != 0, 1 - mse / var).alias("r2"),
        (F.avg(F.abs(err / (y + F.lit(MAPE_EPSILON)))) * 100).alias("mape"),
    ]


def regression_metrics(df: DataFrame, y: str = "y", yhat: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """Error metrics of ``yhat`` against ``y`` over rows where both are present, optionally per group."""
    rows = df.where(F.col(y).isNotNull() & F.col(yhat).isNotNull())
    aggs = metric_aggregates(F.col(y).cast("double"), F.col(yhat).cast("double"))
    return rows.groupBy(*(by or [])).agg(*aggs)


def residual_histogram(spark: SparkSession, residuals: DataFrame, col: str = "residual", bins: int = 50) -> DataFrame:
    """Equal-width histogram of ``col``: every bin 1..bins with its edges and count.

    The range is one global aggregate (two numbers read once); binning and counting are a
    partial-then-final aggregate on the bin number. A constant column puts every value in bin 1.
    """
    rng = residuals.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if rng is None or rng["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(rng["lo"]), float(rng["hi"])
    width = (hi - lo) / bins
    x = F.col(col).cast("double")
    if width > 0:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    counts = residuals.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
