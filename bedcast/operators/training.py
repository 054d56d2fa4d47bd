"""Training and scoring of window regressors with MLlib, and their error tables.

Windows are rows with an ``inputs`` array; the regressors are MLlib pipelines (assembler,
scaler, learner) fitted distributed over the window table. A fitted pipeline is saved with
its ordered feature list and reloaded to check that it scores identically.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.operators.metrics import regression_metrics

SEED = 42


def relative_inputs(windows: DataFrame, steps: int) -> DataFrame:
    """Features relative to the last input (so the learner sees changes, not levels) and the target change.

    Adds ``last``, ``features`` (vector of input - last for the earlier steps, then last) and
    ``target`` = label - last. A prediction is ``last + model output``.
    """
    last = F.element_at("inputs", steps)
    rel = [F.element_at("inputs", i) - last for i in range(1, steps)]
    return windows.select(
        "*", last.alias("last"),
        array_to_vector(F.array(*rel, last)).alias("raw_features"),
        (F.col("label") - last).alias("target"),
    )


def learner(kind: str, validation_col: str | None = None):
    if kind == "linear":
        return LinearRegression(featuresCol="features", labelCol="target", regParam=0.01, elasticNetParam=0.0)
    if kind == "forest":
        return RandomForestRegressor(featuresCol="features", labelCol="target", numTrees=100, maxDepth=8, seed=SEED)
    if kind == "boosted":
        extra = {"validationIndicatorCol": validation_col, "validationTol": 0.001} if validation_col else {}
        return GBTRegressor(featuresCol="features", labelCol="target", maxIter=40, maxDepth=4, stepSize=0.2,
                            seed=SEED, **extra)
    raise ValueError(f"unknown model type {kind}")


def pipeline(kind: str, validation_col: str | None = None) -> Pipeline:
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[scaler, learner(kind, validation_col)])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``prediction`` in label units: last input plus the model's predicted change."""
    return model.transform(rows).withColumn("prediction", F.col("last") + F.col("prediction"))


def split_metrics(scored: DataFrame, split_col: str = "split") -> DataFrame:
    """windows, mae, mse, rmse, r2 and mape per split."""
    m = regression_metrics(scored, "label", "prediction", by=[split_col])
    return m.select(F.col(split_col).alias("split"), F.col("rows").alias("windows"), "mae", "mse", "rmse", "r2",
                    "mape")


def save_model(spark: SparkSession, model: PipelineModel, folder: str, features: list[str],
               extra: dict | None = None) -> str:
    """Save the pipeline and a one-row table with the ordered feature list (and any extra metadata)."""
    model.write().overwrite().save(os.path.join(folder, "model"))
    meta = {"features": features, **(extra or {})}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(
        os.path.join(folder, "meta"))
    return folder


def load_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, dict]:
    meta = json.loads(spark.read.json(os.path.join(folder, "meta")).first()["meta"])
    return PipelineModel.load(os.path.join(folder, "model")), meta


def same_predictions(a: PipelineModel, b: PipelineModel, rows: DataFrame) -> bool:
    """True when two models give the same prediction for every row; both score a row where it lies."""
    scored = a.transform(rows).select("raw_features", F.col("prediction").alias("other"))
    return b.transform(scored).where(~F.col("prediction").eqNullSafe(F.col("other"))).isEmpty()


def loss_history(model: PipelineModel, rows: DataFrame) -> list[float] | None:
    """Squared-error loss after each boosting iteration on ``rows`` (boosted models only)."""
    last = model.stages[-1]
    if not hasattr(last, "evaluateEachIteration"):
        return None
    transformed = model.stages[0].transform(rows)
    return [float(x) for x in last.evaluateEachIteration(transformed, "squared")]
