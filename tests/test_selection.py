"""Choosing a dense forecaster: which returns count, and that the saved model is the one that is scored."""

import datetime as dt
import json

import numpy as np
import pytest
from seriesflow.plans import selection
from seriesflow.sources.tables import ASSET_RETURNS


def delivery(rec_id, day, ret, asset="ABC", bin_size="1d", hours=1):
    at = dt.datetime(2023, 12, 20) + dt.timedelta(days=day)
    return (rec_id, asset, bin_size, at, 1.0, 1.0, 1.0, 1.0, 1, ret, "f", at + dt.timedelta(hours=hours))


def test_examples_use_the_latest_finite_returns(spark):
    rows = [delivery(k, k, k / 100) for k in range(14)]
    rows += [delivery(50, 3, 0.5, " abc", "1D", hours=9), delivery(51, 4, float("nan"), hours=9), delivery(52, 6, None, hours=9), delivery(53, 2, 9.0, bin_size="1h"), rows[7]]
    found = selection.daily_examples(spark.createDataFrame(rows, ASSET_RETURNS)).orderBy("ret").drop("id").collect()
    # days 4 and 6 have no return, day 3 was revised: days 0, 1, 2, 3 and 5 come before day 7
    assert tuple(found[0]) == (0.07, 0.05, 0.5, 0.02, 0.01, 0.0, "train")
    assert [r.period for r in found] == ["train"] * 5 + ["val"] * 2  # 27 to 31 December, 1 and 2 January


def test_without_examples_nothing_is_chosen(spark, tmp_path):
    examples = selection.daily_examples(spark.createDataFrame([delivery(1, 1, 0.1)], ASSET_RETURNS))
    rows = selection.select_dense_model(examples, str(tmp_path / "model"), epochs=1).collect()
    assert len(rows) == 4 and not any(r.chosen or r.n_train for r in rows)
