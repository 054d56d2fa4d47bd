"""Multi-step forecasts by feeding each step's forecast back into the next step's input window.

All series advance together: the last ``inputs`` occupancies of every series form one array
column, and each step is one projection over all series (predict, drop the oldest input,
append the forecast). Steps depend only on earlier steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedcast.operators.ordered import dealt_by_key
from bedcast.operators.series import SERIES_KEY, SERIES_ORDER

STEPS = 7
INPUTS = 7


def window_mean(w: Column) -> Column:
    """Mean of the non-null inputs of a window; NULL when all are NULL (the one-step model)."""
    present = F.filter(w, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(present).cast("double"))


def last_inputs(lines: DataFrame, inputs: int = INPUTS) -> DataFrame:
    """Per series with at least ``inputs`` lines: its last date and its last ``inputs`` occupancies, oldest first.

    The lines are dealt by series before they are sorted. A file's lines compress so well that one input split can
    hold many millions of them, too many for one task to sort.
    """
    newest = Window.partitionBy(*SERIES_KEY).orderBy(*[F.col(c).desc() for c in SERIES_ORDER])
    dealt = dealt_by_key(lines.select(*SERIES_KEY, *SERIES_ORDER, "occupancy"), SERIES_KEY)
    ranked = dealt.withColumn("age", F.row_number().over(newest))
    rows = F.array_sort(F.collect_list(F.struct((-F.col("age")).alias("at"), F.col("occupancy").cast("double").alias("x"))))
    last = ranked.where(F.col("age") <= inputs).groupBy(*SERIES_KEY).agg(F.max("date").alias("last_date"), rows.alias("rows"))
    return last.where(F.size("rows") >= inputs).select(*SERIES_KEY, "last_date", F.col("rows.x").alias("w"))


def recursive_forecast(lines: DataFrame, model: Callable[[Column], Column] = window_mean, steps: int = STEPS,
                       inputs: int = INPUTS) -> DataFrame:
    """One row per series and step 1..``steps``: target_date = last date + step days, and the forecast."""
    return forecast_steps(last_inputs(lines, inputs), model, steps, inputs)


def forecast_steps(state: DataFrame, model: Callable[[Column], Column] = window_mean, steps: int = STEPS,
                   inputs: int = INPUTS) -> DataFrame:
    """The forecasts that follow the rows of ``last_inputs``; other columns of ``state`` are not returned."""
    for step in range(1, steps + 1):
        state = state.withColumn(f"p{step}", model(F.col("w")))
        state = state.withColumn("w", F.concat(F.slice(F.col("w"), 2, inputs - 1), F.array(F.col(f"p{step}"))))
    out = state.select(*SERIES_KEY, "last_date",
                       F.posexplode(F.array(*[F.col(f"p{i + 1}") for i in range(steps)])).alias("i", "forecast"))
    return out.select(*SERIES_KEY, (F.col("i") + 1).cast("int").alias("step"),
                      F.date_add(F.col("last_date"), (F.col("i") + 1).cast("int")).alias("target_date"), "forecast")
