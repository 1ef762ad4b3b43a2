"""Registry upserts and search, metadata and metrics validation, run leaderboards."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from seriesflow.operators import registry, runs, trainers
from seriesflow.plans import runs as runs_plan
from seriesflow.plans import scoring

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)
REG = "model_id string, name string, framework string, bytes binary, meta string, created_at timestamp_ntz"
UPS = "upsert_id long, batch_id long, model_id string, framework string, bytes binary, meta string, requested_at timestamp_ntz"


def start_registry(spark):
    # made-up registry rows and upsert requests for the test
    return spark.createDataFrame(
        [
            ("lstm_a", None, "onnx", b"a0", '{"v": 1, "old": true}', T0),
            ("dense_b", "dense_b", "onnx", b"b0", '{"v": 1}', T0),
        ],
        REG,
    )


def test_search_is_plain_substring(spark):
    names = spark.createDataFrame(
        [("lstm_a", "lstm_a"), ("dense_b", "dense_b"), ("LSTM_c", "LSTM_c"), ("t", "tab\there 100%")],
        "model_id string, display_name string",
    )
    terms = spark.createDataFrame(
        [(1, "lstm"), (2, ""), (3, "%"), (4, "'"), (5, "_"), (6, "\t"), (7, "lstm_a_long")],
        "term_id long, term string",
    )
    got = {}
    for r in registry.substring_matches(names, "display_name", terms, "term").collect():
        got.setdefault(r.term_id, set()).add(r.model_id)
    assert got[1] == {"lstm_a"}
    assert got[2] == {"lstm_a", "dense_b", "LSTM_c", "t"}
    assert got[3] == {"t"} and 4 not in got and 7 not in got
    assert got[5] == {"lstm_a", "dense_b", "LSTM_c"}
    assert got[6] == {"t"}


def test_metrics_validation_and_leaderboard(spark):
    rows = [
        (1, "m1", "A", "1d", "t", '{"train": {"r2": 0.1}, "val": {"r2": 0.5}}', T1),
        (2, "m2", "A", "1d", "t", '{"val": {"r2": 0.5, "mape": 3}}', T0),
        (3, "m3", "A", "1d", "t", '{"val": {"r2": 0.9, "mape": "n/a"}}', T0),
        (4, None, "A", "1d", "t", '{"val": {"r2": 0.99}}', T0),
        (5, "m5", "A", "1d", "t", '{"val": {"r2": NaN}}', T0),
        (6, "m6", "B", "1h", "t", '[{"r2": 1}]', T0),
        (7, "m7", "B", "1h", "t", '{"train": {"r2": 1}}', T0),
        (8, "m2", "A", "1d", "t", '{"val": {"r2": 0.5}}', T0),
    ]
    df = spark.createDataFrame(
        rows, "result_id long, model_dir string, asset string, bin_size string, trainer string, metrics string, finished_at timestamp_ntz"
    )
    flat, rejected = runs.flatten_results(df)
    assert sorted(r.result_id for r in rejected.collect()) == [3, 4, 5, 6]
    assert flat.where("result_id = 2").count() == 2
    board = {r.asset: r for r in runs.leaderboard(df).collect()}
    assert board["A"].result_id == 2 and board["A"].runs == 3 and board["A"].val_r2 == 0.5
    assert "B" not in board


def test_snapshot_diff_classifies_every_model(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    schema = "model_id string, name string, framework string, bytes binary, meta string, created_at timestamp"
    old = spark.createDataFrame(
        [
            ("same", None, "onnx", b"\x01", "{}", t0),
            ("bytes", "b", "onnx", b"\x01", "{}", t0),
            ("gone", "g", "onnx", b"\x02", None, t0),
        ],
        schema,
    )
    new = spark.createDataFrame(
        [
            ("same", None, "onnx", b"\x01", "{}", t0),
            ("bytes", "b", "onnx", b"\x03", "{}", t0),
            ("fresh", None, "onnx", b"\x04", "{}", t1),
        ],
        schema,
    )
    got = {r.model_id: r.change for r in registry.snapshot_diff(old, new).collect()}
    assert got == {"same": "unchanged", "bytes": "replaced", "gone": "removed", "fresh": "inserted"}


def test_a_series_that_starts_in_the_test_period_is_scored(spark, tmp_path, small):
    start = dt.datetime(2024, 8, 1)
    bars = [(k, "NEW", "1d", start + dt.timedelta(days=k), 100.0 + k, start) for k in range(103)]
    made = spark.createDataFrame(bars, "rec_id long, asset string, bin_size string, bin_ts timestamp_ntz, close double, ingested_at timestamp_ntz")
    like = spark.read.parquet(f"{small}/asset_returns.parquet").schema
    columns = [F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in like]
    made.select(columns).write.parquet(f"{tmp_path}/asset_returns.parquet")
    found = {(x["split"], x["metric"]): x["value"] for x in scoring.metrics_report(spark, str(tmp_path)).collect()}
    # labels 200, 201, 202, each forecast one too low
    assert set(found) == {("test", "r2"), ("test", "mape"), ("test", "nrmse")}
    assert found["test", "nrmse"] is None and abs(found["test", "r2"] - (1 - 3 / 2)) < 1e-9
    assert abs(found["test", "mape"] - 100 * (1 / 200 + 1 / 201 + 1 / 202) / 3) < 1e-9


def test_keywords_replace_splits():
    def trainer(ds, val_ds=None, test_ds=None):
        return ds, val_ds, test_ds

    assert trainers.call_trainer(trainer, 1, 2, 3, ds=7) == (7, 2, 3)
