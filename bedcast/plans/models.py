"""Model training jobs: the city-wide network forecaster, model comparison and the shelter forecaster."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.operators import network as net
from bedcast.operators import sequences as seq
from bedcast.operators import training as tr
from bedcast.operators.encoding import fit_label_codes
from bedcast.plans.common import occupancy_lines
from bedcast.session import fresh_folder
from bedcast.sources.files import save_table

NETWORK_STEPS = 7
SHELTER_STEPS = 30
MODEL_TYPES = ["linear", "forest", "boosted"]


def network_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = net.network_daily(occupancy_lines(spark, tables_dir))
    return net.window_split(daily)


def network_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees from seven-step city-wide windows to the next day, stopped on the validate windows.

    The model learns the change from the last input. Saved: the pipeline (scaler and trees),
    the ordered feature list and the loss per boosting iteration; the reloaded model must
    score the test windows identically. Returns errors per split (fit, validate, test).
    """
    windows = save_table(spark, tr.relative_inputs(network_windows(spark, tables_dir), NETWORK_STEPS)
                         .withColumn("is_validation", F.col("split") == "validate"), "network-windows")
    train = windows.where(F.col("split") != "test")
    model = tr.pipeline("boosted", "is_validation").fit(train)
    folder = fresh_folder(spark, "network-model")
    features = [f"input_{i}_minus_last" for i in range(1, NETWORK_STEPS)] + ["last_input"]
    history = {"train_loss": tr.loss_history(model, windows.where(F.col("split") == "fit")),
               "validate_loss": tr.loss_history(model, windows.where(F.col("split") == "validate"))}
    tr.save_model(spark, model, folder, features, history)
    scored = tr.predict(model, windows)
    reloaded, _ = tr.load_model(spark, folder)
    if not tr.same_predictions(model, reloaded, windows):
        raise RuntimeError("reloaded network model scores differently")
    return tr.split_metrics(scored)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear, forest and boosted regressors on the same city-wide windows; test errors per model.

    A model whose fit or scoring fails becomes a 'failed' row with its message.
    """
    windows = save_table(spark, tr.relative_inputs(network_windows(spark, tables_dir), NETWORK_STEPS)
                         .withColumn("is_validation", F.col("split") == "validate"), "compare-windows")
    train = windows.where(F.col("split") != "test")
    test = windows.where(F.col("split") == "test")
    n_test = test.count()
    rows = []
    for kind in MODEL_TYPES:
        try:
            fit_rows = train if kind == "boosted" else train.where(F.col("split") == "fit")
            model = tr.pipeline(kind, "is_validation" if kind == "boosted" else None).fit(fit_rows)
            m = tr.split_metrics(tr.predict(model, test)).first()
            rows.append((kind, "ok", None, n_test, m["mae"], m["rmse"], m["r2"]))
        except Exception as exc:  # a failed fit is reported, not raised
            rows.append((kind, "failed", f"{type(exc).__name__}: {exc}", n_test, None, None, None))
    return spark.createDataFrame(rows, "model string, status string, error string, test_windows bigint, "
                                       "mae double, rmse double, r2 double")


def shelter_windows(spark: SparkSession, tables_dir: str, seed: int = 42, lines: DataFrame | None = None) -> DataFrame:
    """Labelled thirty-step shelter windows (missing inputs 0) with the seeded train / test split."""
    w = seq.occupancy_windows(occupancy_lines(spark, tables_dir) if lines is None else lines).where(F.col("label").isNotNull())
    w = w.select("shelter_name", "position", "target_date",
                 F.transform("window", lambda x: F.coalesce(x.cast("double"), F.lit(0.0))).alias("inputs"),
                 F.col("label").cast("double").alias("label"))
    return seq.seeded_split(w, ["shelter_name", "position"], seed, 0.2)


def shelter_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear sequence regressor on thirty-step shelter windows; errors on the seeded train / test split.

    Saved: the pipeline, the ordered feature list and the label codes of the shelters; the
    reloaded model must score the test windows identically.
    """
    used = ["shelter_name", *seq.SHELTER_ORDER, "organization_name", "sector", "occupancy"]
    lines = save_table(spark, occupancy_lines(spark, tables_dir).select(*used), "shelter-lines")  # dates are parsed once
    windows = tr.relative_inputs(save_table(spark, shelter_windows(spark, tables_dir, lines=lines), "shelter-windows"), SHELTER_STEPS)
    model = tr.pipeline("linear").fit(windows.where(F.col("split") == "train"))
    folder = fresh_folder(spark, "shelter-model")
    features = [f"step_{i}_minus_last" for i in range(1, SHELTER_STEPS)] + ["last_step"]
    tr.save_model(spark, model, folder, features)
    fit_label_codes(lines).write.mode("overwrite").parquet(
        os.path.join(folder, "label_codes"))
    # Saved, so that the model scores each window once and not once for each error measure.
    scored = save_table(spark, tr.predict(model, windows).select("split", "label", "prediction"), "shelter-scores")
    test = windows.where(F.col("split") == "test")
    reloaded, meta = tr.load_model(spark, folder)
    if meta["features"] != features or not tr.same_predictions(model, reloaded, test):
        raise RuntimeError("reloaded shelter model scores differently")
    return tr.split_metrics(scored)


