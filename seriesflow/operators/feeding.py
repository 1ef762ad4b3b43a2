"""Feeding user trainers from Spark: shuffled record batches for one model, and the windows of every series."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.scaling import minmax_scale
from seriesflow.operators import trainers, windows
from seriesflow.session import ship_package

RESULT = "model_dir string, split string, metric string, value double"


def _rows(result) -> list[tuple[str, str, str, float]]:
    checked = trainers.check_result(result)
    return [(checked["model_dir"], *row) for row in trainers.flatten_metrics(checked["metrics"])]


def _batches(stream: Iterator[pa.RecordBatch], label: str, size: int) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Batches of ``size`` rows, the last one shorter: arrays by feature name, and the labels."""
    held, rows = [], 0
    for batch in itertools.chain(stream, [None]):
        if batch is not None:
            held.append(batch)
            rows += batch.num_rows
        if rows >= size or batch is None and rows:
            table = pa.Table.from_batches(held).combine_chunks()
            whole = rows if batch is None else rows // size * size
            for first in range(0, whole, size):
                columns = {name: column.to_numpy() for name, column in zip(table.column_names, table.slice(first, min(size, whole - first)).columns)}
                labels = columns.pop(label)
                yield columns, labels
            held, rows = table.slice(whole).to_batches(), rows - whole


def train_on_batches(
    rows: DataFrame,
    label: str,
    by: Sequence[str],
    trainer,
    batch_size: int = 512,
    epochs: int = 1,
    tasks: int | None = None,
    seed: int = 0,
    **kwargs,
) -> DataFrame:
    """Train one model on rows in random order; returns its checked result, one row per split and metric.

    ``by`` names the columns that identify a row; all others but ``label`` are features. The
    rows are shuffled as a whole, anew for each of ``epochs`` passes, and reach the trainer as an iterator of batches
    ``({feature: values}, labels)``. A ``SharedTrainer`` class runs in ``tasks`` tasks (by default one
    per core), each with its share of the rows. A plain function is one call, so it runs in one task, which
    holds one batch at a time. Any other class loads its own data.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared = isinstance(trainer, type) and issubclass(trainer, trainers.SharedTrainer)
    if isinstance(trainer, type) and not shared:
        return spark.createDataFrame(_rows(trainers.call_trainer(trainer, **kwargs)), RESULT)
    tasks = (tasks or spark.sparkContext.defaultParallelism) if shared else 1
    features = [c for c in rows.columns if c not in by]
    place = F.xxhash64(F.lit(seed), "_epoch", *by)
    passes = rows.withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))).withColumn("_place", place)
    dealt = passes.repartition(tasks, "_place").sortWithinPartitions("_epoch", "_place", *by).select(*features)
    built = trainer(**kwargs) if shared else None

    def learn(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(filter(lambda batch: batch.num_rows, stream), None)
        if first is not None:
            learned = built.learn(_batches(itertools.chain([first], stream), label, batch_size))
            yield pa.record_batch([pa.array([pickle.dumps(learned)])], ["learned"])

    def result(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared:
            learned = [None]
            for part in (pickle.loads(x.as_py()) for batch in stream for x in batch.column(0)):
                learned = [part if learned[0] is None else built.merge(learned[0], part)]
            if learned[0] is None:
                return
            found = _rows(built.result(learned[0]))
        else:
            found = _rows(trainers.call_trainer(trainer, _batches(stream, label, batch_size), **kwargs))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["model_dir", "split", "metric", "value"]), preserve_index=False)

    return (dealt.mapInArrow(learn, "learned binary").repartition(1) if shared else dealt).mapInArrow(result, RESULT)


class _Parts:
    """The rows of one series, part after part; only the part at hand can be read."""

    def __init__(self, frames: Iterator[pd.DataFrame]):
        self.frames, self.part = frames, 0
        self.frame = next(frames)

    def values(self, part: int) -> Iterator[np.ndarray]:
        if part < self.part:
            raise ValueError("splits are read in order: all passes over the train windows, then validation, then test")
        self.part = part
        while self.frame is not None and part == self.part:
            now = self.frame["part"].to_numpy()
            start, end = np.searchsorted(now, [part, part + 1])
            if end > start:
                yield self.frame["z"].to_numpy()[start:end]
            if end < len(now):
                return
            self.frame = next(self.frames, None)


class Split:
    """The windows of one split as ``(x, y)`` batches. It can be read as often as it has parts."""

    def __init__(self, source: _Parts, parts: range, time_step: int):
        self.source, self.parts, self.time_step = source, iter(parts), time_step

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        part = next(self.parts, None)
        if part is None:
            raise ValueError("this split has been read as often as it was ordered (see passes)")
        before = np.zeros(0)
        for values in self.source.values(part):
            before = np.concatenate((before, values))
            if len(before) > self.time_step:
                cut = sliding_window_view(before, self.time_step + 1)
                yield cut[:, :-1], cut[:, -1]
                before = before[-self.time_step :]


def train_per_series(series: DataFrame, keys: Sequence[str], trainer: Callable, time_step: int = 100, val_fraction: float = 0.1, passes: int = 2, **kwargs) -> DataFrame:
    """Call ``trainer`` once per series with its train, validation and test windows; one row per series, split and metric.

    ``series`` has ``keys``, ``test`` (whether a value belongs to the test period), and for each period ``pos``, ``value``, ``n_values``, ``lo`` and ``hi``.
    All values are scaled by the bounds of the period before the test; the windows of that period are split into train and validation.
    Spark sorts the values and sends them as a stream, the train part ``passes`` times, so a task holds
    a batch of windows however long the series is. A split without windows is None; a series without values before the test period is left out.
    """
    ship_package(series.sparkSession)
    keys = list(keys)
    fit = F.when(~F.col("test"), F.struct("lo", "hi", "n_values"))
    totals = series.groupBy(*keys).agg(F.max(fit).alias("fit"), F.max(F.when(F.col("test"), F.col("n_values"))).alias("n_test")).where("fit is not null")
    n, _, n_tr = windows.split_sizes_cols(F.col("fit.n_values"), time_step, val_fraction)
    totals = totals.select(*keys, "fit.lo", "fit.hi", n.alias("n"), n_tr.alias("n_tr"), F.coalesce("n_test", F.lit(0)).alias("n_test"))
    train = F.when(F.col("pos") < F.col("n_tr") + time_step, F.sequence(F.lit(0), F.lit(passes - 1)))
    val = F.when(F.col("pos") >= F.col("n_tr"), F.array(F.lit(passes)))
    part = F.when(F.col("test"), F.array(F.lit(passes + 1))).otherwise(F.concat(F.coalesce(train, F.array().cast("array<int>")), F.coalesce(val, F.array().cast("array<int>"))))
    rows = series.select(*keys, "test", "pos", "value").join(totals, keys)
    rows = rows.select(*keys, "pos", minmax_scale("value", "lo", "hi").alias("z"), "n", "n_tr", "n_test", F.explode(part).alias("part"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source = _Parts(frames)
        head = source.frame.iloc[0]
        split = lambda parts, there: Split(source, parts, time_step) if there else None
        val_ds, test_ds = split(range(passes, passes + 1), head["n"] > head["n_tr"]), split(range(passes + 1, passes + 2), head["n_test"] > time_step)
        found = _rows(trainers.call_trainer(trainer, split(range(passes), True), val_ds, test_ds, **kwargs))
        out = pd.DataFrame(found, columns=["model_dir", "split", "metric", "value"])
        yield out.assign(**{k: head[k] for k in keys})[[*keys, *out.columns]]

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, "part", "pos")
    types = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys)
    return ordered.groupBy(*keys).applyInPandas(run, f"{types}, {RESULT}")
