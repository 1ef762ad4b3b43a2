"""Calling user trainers and checking their results."""

import numpy as np
import pytest

from seriesflow.operators import trainers


def test_function_gets_splits_and_extra_arguments_win():
    seen = {}

    def fn(ds, val_ds=None, test_ds=None, **kw):
        seen.update(ds=ds, val=val_ds, test=test_ds, **kw)
        return {"model_dir": "m", "metrics": {"train": {"r2": 1.0}}}

    out = trainers.call_trainer(fn, "train", "val", None, test_ds="override", lr=0.1)
    assert out["model_dir"] == "m"
    assert seen == {"ds": "train", "val": "val", "test": "override", "lr": 0.1}


def test_class_is_built_from_keywords_and_loads_its_own_data():
    class Trainer(trainers.BaseTrainer):
        def __init__(self, path, epochs=1):
            self.path, self.epochs = path, epochs

        def train(self):
            return trainers.TrainingResult(f"{self.path}/e{self.epochs}", {"val": {"r2": 0.5}})

    res = trainers.check_result(trainers.call_trainer(Trainer, "ignored", path="p", epochs=3))
    assert res == {"model_dir": "p/e3", "metrics": {"val": {"r2": 0.5}}}


@pytest.mark.parametrize(
    "bad",
    [None, [1], {"metrics": {}}, {"model_dir": 3, "metrics": {}}, {"model_dir": "m"}, {"model_dir": "m", "metrics": {"a": float("nan")}}],
)
def test_malformed_results_are_errors(bad):
    with pytest.raises(TypeError):
        trainers.check_result(bad)


def test_least_squares_trainer_recovers_a_line():
    x = np.arange(40, dtype=float).reshape(20, 2)
    y = 2 * x[:, -1] + 1
    res = trainers.least_squares_last_value((x[:15], y[:15]), (x[15:], y[15:]))
    assert res.metrics["train"]["r2"] == pytest.approx(1.0)
    assert res.metrics["val"]["nrmse"] == pytest.approx(0.0, abs=1e-9)
    assert "test" not in res.metrics
