"""Choosing a dense forecaster of daily returns: fit every setting, keep what validates best, score it on a later period."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.models.specs import DenseSettingsSpec, DenseSpec
from seriesflow.operators import fitting, metrics, series
from seriesflow.plans.learning import run_stamp_now
from seriesflow.session import scratch_path, stored
from seriesflow.sources.tables import read_table

SETTINGS = [(optimizer, loss) for optimizer in ("adam", "sgd") for loss in ("mae", "mse")]
SETTING = ["optimizer", "loss"]
LAGS = [f"ret_{k}" for k in range(1, 6)]
#: Examples before the first date are for training, those before the second for validation, the rest for the test.
VAL_START, TEST_START = dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Finite returns of daily bars by their latest revision, one row per asset and day at most."""
    return series.latest_bars(bars.where(F.lower("bin_size") == "1d"), ["ret"]).where(F.abs("ret") < float("inf")).select("asset", "bin_ts", "ret")


def daily_examples(bars: DataFrame) -> DataFrame:
    """Each daily return that has five before it, with those (the latest first) and its period: ``id, ret, ret_1 .. ret_5, period``.

    Only a bar's latest revision counts, and of those only finite returns. An asset has one row a day at most, so its series fits in a task.
    """
    before = Window.partitionBy("asset").orderBy("bin_ts")
    rows = daily_returns(bars).select("*", *(F.lag("ret", k).over(before).alias(name) for k, name in enumerate(LAGS, 1)))
    at = F.col("bin_ts")
    period = F.when(at < series.wall_clock(VAL_START), "train").when(at < series.wall_clock(TEST_START), "val").otherwise("test")
    return rows.dropna(subset=[LAGS[-1]]).select(F.xxhash64("asset", "bin_ts").alias("id"), "ret", *LAGS, period.alias("period"))


def _per_setting(rows: DataFrame) -> DataFrame:
    """Each row once for every setting."""
    settings = F.array(*(F.struct(F.lit(optimizer).alias("optimizer"), F.lit(loss).alias("loss")) for optimizer, loss in SETTINGS))
    return rows.withColumn("of", F.explode(settings)).select(*rows.columns, "of.*")


def _errors(examples: DataFrame, models: DataFrame, spec: DenseSpec) -> DataFrame:
    """The mean squared error of each model over the examples, in units of the return."""
    chunks = _per_setting(fitting.tabular_chunks(examples, LAGS, "ret", "id"))
    return metrics.score(fitting.evaluate(chunks, models, SETTING, ["chunk"], spec, SETTING), SETTING, lo=None, hi=None).select(*SETTING, "mse")


def select_dense_model(examples: DataFrame, folder: str, epochs: int = 50, hidden: int = 64) -> DataFrame:
    """Fit all settings on the training period, save the best in ``folder``, load it again and score it on the test period.

    Returns a row per setting: ``n_train``, ``n_val``, ``n_test``, ``val_mse``, ``chosen`` and ``test_mse`` (of the chosen one). Settings that validate
    alike are taken in order of their names. Without training or validation examples no model is chosen or saved.
    """
    spark, spec = examples.sparkSession, DenseSettingsSpec(len(LAGS), hidden)
    chunks = _per_setting(fitting.tabular_chunks(examples.where("period = 'train'"), LAGS, "ret", "id"))
    state, _ = fitting.fit(chunks, SETTING, [*SETTING, "chunk"], spec, epochs, batch_size=64)

    scores = _errors(examples.where("period = 'val'"), state, spec).withColumnRenamed("mse", "val_mse")
    best = F.row_number().over(Window.orderBy(F.isnan("val_mse"), "val_mse", *SETTING)) == 1
    scores = stored(scores.withColumn("chosen", best & ~F.isnan("val_mse")), "validation-scores")  # a row per setting
    config = F.lit(json.dumps({"n_in": spec.n_in, "hidden": hidden, "output": spec.output, "features": LAGS, "epochs": epochs}))
    chosen = fitting.weights_only(state, spec).join(scores.where("chosen"), SETTING)
    chosen.select(*SETTING, config.alias("config"), "weights").write.mode("errorifexists").parquet(folder)

    loaded = spark.read.parquet(folder).withColumnRenamed("weights", "state")
    tested = _errors(examples.where("period = 'test'"), loaded, spec).withColumnRenamed("mse", "test_mse")
    counts = examples.agg(*(F.count_if(F.col("period") == p).alias(f"n_{p}") for p in ("train", "val", "test")))
    result = _per_setting(counts).join(scores, SETTING, "left").join(tested, SETTING, "left")
    return result.select(*SETTING, *counts.columns, "val_mse", F.coalesce("chosen", F.lit(False)).alias("chosen"), "test_mse")


def dense_model_selection(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Fit the dense model on daily returns under each optimizer and loss, and test the one that validates best."""
    examples = stored(daily_examples(read_table(spark, root, "asset_returns")), "daily-examples")
    return select_dense_model(examples, folder or scratch_path(spark, run_stamp_now("dense_choice")))
