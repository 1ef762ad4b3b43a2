"""User-supplied trainers: calling them with prepared splits and checking what they return.

Two kinds of trainer are accepted:

* a plain function ``fn(ds, val_ds=None, test_ds=None, **kwargs)``, called
  with the prepared splits (absent splits are ``None``); extra keyword
  arguments are applied last, so they win a name clash;
* anything else (a class) is built from the keyword arguments alone and
  its ``train()`` called; it loads its own data and may run Spark jobs.

A split is an iterable of ``(inputs, labels)`` batches, read as they arrive from Spark, so a trainer's task never holds the
data. A ``SharedTrainer`` is a class that many tasks can run at once (see ``operators.feeding``).

A result is a ``TrainingResult`` or a dict with a string ``model_dir`` and
JSON-serialisable ``metrics`` (``{split: {metric: number}}``); anything
else is an error.
"""

from __future__ import annotations

import datetime as dt
import inspect
import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, is_dataclass
from typing import Any

import numpy as np


@dataclass
class TrainingResult:
    model_dir: str
    metrics: dict


class BaseTrainer:
    """Base class of trainers that load their own data; ``train()`` returns results."""

    def train(self):
        raise NotImplementedError


class SharedTrainer(BaseTrainer):
    """A trainer that many tasks share: each learns from batches of its own, and what they learned is merged.

    It is built from the keyword arguments and copied to the tasks; what ``learn`` returns has to be picklable.
    """

    def learn(self, ds: Iterable) -> Any:
        raise NotImplementedError

    def merge(self, one: Any, other: Any) -> Any:
        raise NotImplementedError

    def result(self, learned: Any) -> TrainingResult | dict:
        raise NotImplementedError


def check_result(result: Any) -> dict:
    """The result as a dict with ``model_dir`` and ``metrics``; raises on a malformed result."""
    if is_dataclass(result) and not isinstance(result, type):
        result = asdict(result)
    if not isinstance(result, dict):
        raise TypeError(f"a trainer must return a dict or TrainingResult, got {type(result).__name__}")
    if not isinstance(result.get("model_dir"), str):
        raise TypeError("training result needs a string model_dir")
    if "metrics" not in result:
        raise TypeError("training result needs metrics")
    try:
        json.dumps(result["metrics"], allow_nan=False)
    except (TypeError, ValueError) as e:
        raise TypeError(f"training metrics are not JSON-serialisable: {e}") from e
    return result


def call_trainer(trainer, ds=None, val_ds=None, test_ds=None, /, **kwargs):
    """Run a trainer function with the splits, or build a trainer class and call ``train()``.

    A keyword argument named like a split reaches the trainer and replaces that
    split. Whatever is no plain function is called with the keyword arguments
    alone and has to give an object that can train.
    """
    if not inspect.isfunction(trainer):
        return trainer(**kwargs).train()
    return trainer(**{"ds": ds, "val_ds": val_ds, "test_ds": test_ds, **kwargs})


def flatten_metrics(metrics: dict) -> list[tuple[str, str, float]]:
    return [(s, m, float(v)) for s, ms in metrics.items() for m, v in ms.items()]


def _batches(split) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for x, y in [split] if isinstance(split, tuple) else split:
        yield x[:, -1].astype(np.float64), y.astype(np.float64)


def _scores(split, a: float, b: float) -> dict | None:
    """R2, MAPE and RMSE of ``a * x_last + b`` over all batches of a split; None without rows."""
    n, sse, mean, sst, share = 0, 0.0, 0.0, 0.0, 0.0
    for x, y in _batches(split):
        if len(y):
            e, m, before = y - a * x - b, y.mean(), mean
            mean += (m - before) * len(y) / (n + len(y))
            sst += ((y - m) ** 2).sum() + (m - before) * (m - mean) * len(y)
            n, sse, share = n + len(y), sse + (e * e).sum(), share + np.abs(e / (y + 1e-12)).sum()
    return {"r2": float(1 - sse / (sst + 1e-12)), "mape": float(100 * share / n), "nrmse": float(np.sqrt(sse / n))} if n else None


def least_squares_last_value(ds, val_ds=None, test_ds=None, model_root: str = "models", **_):
    """A closed-form trainer: least squares ``y = a * x_last + b`` on the train windows.

    Each split is an ``(x, y)`` pair of scaled windows or an iterable of such batches; ``ds`` is read
    twice, to fit and to score. Scores are in scaled units, where NRMSE equals RMSE.
    """
    sums = np.zeros(5)
    for x, y in _batches(ds):
        sums += len(y), x.sum(), y.sum(), (x * x).sum(), (x * y).sum()
    n, sx, sy, sxx, sxy = sums
    spread = n * sxx - sx * sx
    a = (n * sxy - sx * sy) / spread if n > 1 and spread > 1e-12 * n * sxx else 0.0
    b = (sy - a * sx) / n if n else 0.0
    splits = {"train": ds, "val": val_ds, "test": test_ds}
    scores = {name: found for name, split in splits.items() if split is not None and (found := _scores(split, a, b))}
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return TrainingResult(f"{model_root}/least_squares_{stamp}", scores)
