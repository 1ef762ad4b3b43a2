"""Jobs that hand prepared data to trainers: per-series functions, trainer classes,
training from record files and export-then-train."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.models.params import AdamState, to_bytes
from seriesflow.models.specs import DenseSpec
from seriesflow.operators import feeding, metrics, series, trainers
from seriesflow.plans import records as record_jobs
from seriesflow.plans.learning import run_stamp_now
from seriesflow.plans.preparation import KEYS, TEST_START, VAL_FRACTION, bars
from seriesflow.session import scratch_path, stored
from seriesflow.sources.tfrecord import datasource, payloads


def run_per_series(
    spark: SparkSession,
    root: str,
    trainer,
    time_step: int = 100,
    val_fraction: float = VAL_FRACTION,
    test_start: dt.datetime = TEST_START,
    **kwargs,
) -> DataFrame:
    """Call ``trainer`` once per series with its train, validation and test windows (see ``operators.feeding``).

    Bars before ``test_start`` are the series' train input, split into train and validation windows, the rest its test input.
    """
    period = F.col("bin_ts") >= series.wall_clock(test_start)
    values = stored(series.bar_series(bars(spark, root), {"test": period}).drop("bin_ts", "prev"), "series")
    return feeding.train_per_series(values, KEYS, trainer, time_step, val_fraction, **kwargs)


def trainer_function(spark: SparkSession, root: str) -> DataFrame:
    """Per series, a least-squares trainer function called with its train, validation and test splits."""
    return run_per_series(spark, root, trainers.least_squares_last_value, model_root="models")


class LastValueTrainer(trainers.BaseTrainer):
    """A trainer class that loads the bar table itself and scores the last-value forecaster per series."""

    def __init__(self, spark: SparkSession, tables: str, time_step: int = 100, val_fraction: float = VAL_FRACTION):
        self.spark, self.tables = spark, tables
        self.time_step, self.val_fraction = time_step, val_fraction

    def train(self) -> DataFrame:
        from seriesflow.plans.scoring import last_value_windows

        w = last_value_windows(self.spark, self.tables, self.time_step, self.val_fraction)
        s = metrics.score(w, [*KEYS, "split"])
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
        long = s.select(
            *KEYS,
            F.lit(f"models/last_value_{stamp}").alias("model_dir"),
            "split",
            F.explode(F.create_map(*[x for m in ("r2", "mape", "nrmse") for x in (F.lit(m), F.col(m))])).alias(
                "metric", "value"
            ),
        )
        return long


def trainer_class(spark: SparkSession, root: str) -> DataFrame:
    """Build a trainer object from keyword arguments and call ``train()``, which reads its own data."""
    found = trainers.call_trainer(LastValueTrainer, spark=spark, tables=root, time_step=100)
    missing = {"model_dir", "split", "metric", "value"} - set(found.columns)
    if missing:
        raise TypeError(f"a trainer's results need the columns {sorted(missing)}")
    return found


class DenseTrainer(trainers.SharedTrainer):
    """A one-layer ReLU regression, trained by Adam in every task and averaged by the number of records; saves itself in ``model_root``."""

    def __init__(self, model_root: str, hidden: int = 64, seed: int = 0):
        self.model_root, self.hidden, self.seed = model_root, hidden, seed

    def learn(self, ds):
        spec, n, loss_sum = None, 0, 0.0
        for features, labels in ds:
            x = np.stack(list(features.values()), axis=1).astype(np.float32) / 10  # logarithms
            if spec is None:
                spec = DenseSpec(x.shape[1], self.hidden)
                weights = spec.init(self.seed).astype(np.float32)
                adam = AdamState(np.zeros_like(weights), np.zeros_like(weights))
            loss, gradient = spec.loss_grad(weights, x, labels.astype(np.float32))
            adam.step(weights, gradient.astype(np.float32))
            n, loss_sum = n + len(labels), loss_sum + loss * len(labels)
        return {"n": n, "loss": loss_sum, "inputs": spec.n_in, "weights": weights * float(n)}

    def merge(self, one, other):
        return {**one, **{k: one[k] + other[k] for k in ("n", "loss", "weights")}}

    def result(self, learned):
        model_dir = f"{self.model_root}/{run_stamp_now('dense')}"
        spec = DenseSpec(learned["inputs"], self.hidden)
        datasource.write_file(f"{model_dir}/model.npz", to_bytes(spec.kind, spec.config(), learned["weights"] / learned["n"]))
        return trainers.TrainingResult(model_dir, {"train": {"loss": learned["loss"] / learned["n"], "records": learned["n"]}})


def _trainable(rows: DataFrame, label: str) -> DataFrame:
    """Records with a label, and the logarithms of close and volume as features."""
    known = F.col(label).isNotNull() & ~F.isnan(label) & F.col("close").isNotNull() & ~F.isnan("close") & F.col("volume").isNotNull()
    logs = {"close": F.log1p(F.abs(F.col("close").cast("double"))), "volume": F.log1p(F.abs(F.col("volume").cast("double")))}
    return rows.where(known).withColumns(logs)


def records_train(
    spark: SparkSession, root: str, trainer=DenseTrainer, batch_size: int = 512, epochs: int = 5, **kwargs
) -> DataFrame:
    """Train ``trainer`` on the records of the intact stored files, label Ret, in shuffled batches of 512 (see ``operators.feeding``).

    Features are the logarithms of close and volume; records whose Ret is stored empty (null) carry no label and are left out.
    Returns the trainer's checked result, one row per split and metric. Keyword arguments go to the trainer.
    """
    schema = T.StructType([T.StructField("Close", T.FloatType()), T.StructField("volume", T.LongType()), T.StructField("Ret", T.FloatType())])
    rows = payloads.read_payloads(record_jobs.shards(spark, root), schema, allow_null=True).withColumnRenamed("Close", "close")
    if trainer is DenseTrainer:
        kwargs = {"model_root": scratch_path(spark, "models"), **kwargs}
    return feeding.train_on_batches(_trainable(rows, "Ret"), "Ret", ["shard_id", "idx"], trainer, batch_size, epochs, **kwargs)


def export_then_train(
    spark: SparkSession, root: str, trainer=DenseTrainer, batch_size: int = 512, epochs: int = 5, folder: str | None = None, **kwargs
) -> DataFrame:
    """Export daily bars (close, volume, ret) as GZIP record files, then train ``trainer`` on exactly the files that the export committed.

    If the export fails, its error stops the job before any training. Batches and result are those of ``records_train``.
    """
    out = record_jobs.export_features(bars(spark, root), ["rec_id", "close", "volume", "ret"], "1d", folder or scratch_path(spark, "export"))
    files = datasource.list_files(out)
    back = record_jobs.read_records(spark, files, "rec_id bigint, close float, volume bigint, ret float", compression="gzip", allow_null="true")
    if trainer is DenseTrainer:
        kwargs = {"model_root": scratch_path(spark, "models"), **kwargs}
    return feeding.train_on_batches(_trainable(back, "ret"), "ret", ["rec_id"], trainer, batch_size, epochs, **kwargs)
