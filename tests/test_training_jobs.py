"""User trainers fed by Spark jobs, and the record files that they read, against values worked out by hand."""

import gzip
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seriesflow.operators import feeding, trainers
from seriesflow.plans import records, training
from seriesflow.sources.tfrecord import codec, datasource


def slope_trainer():
    """Least squares of the label on the first feature, from sums; made in a function, so that tasks get it by value."""

    class Slope(trainers.SharedTrainer):
        def __init__(self, feature):
            self.feature = feature

        def learn(self, ds):
            sums, sizes = np.zeros(5), []
            for features, y in ds:
                x = features[self.feature].astype(float)
                sums += len(y), x.sum(), y.sum(), (x * x).sum(), (x * y).sum()
                sizes.append(len(y))
            return sums, [sizes]

        def merge(self, one, other):
            return one[0] + other[0], one[1] + other[1]

        def result(self, learned):
            (n, sx, sy, sxx, sxy), tasks = learned
            full = all(size == 512 for sizes in tasks for size in sizes[:-1])
            return {"model_dir": "m", "metrics": {"train": {"slope": (n * sxy - sx * sy) / (n * sxx - sx * sx), "records": n, "tasks": len(tasks), "full": int(full)}}}

    return Slope


def found(df):
    return {r.metric: r.value for r in df.collect()}


def test_shared_trainer_gets_every_row_once_per_epoch(spark):
    rows = spark.range(5000).selectExpr("id", "double(id % 100) AS x", "3 * double(id % 100) + 1 AS y")
    got = found(feeding.train_on_batches(rows, "y", ["id"], slope_trainer(), epochs=2, tasks=3, feature="x"))
    assert got == pytest.approx({"slope": 3, "records": 10_000, "tasks": 3, "full": 1})
    assert feeding.train_on_batches(rows.limit(0), "y", ["id"], slope_trainer(), feature="x").collect() == []


def test_function_trainer_is_one_call_over_shuffled_batches(spark):
    def look(ds, val_ds=None, test_ds=None, **kw):
        batches = [features["x"] for features, _ in ds]
        x = np.concatenate(batches)
        return {"model_dir": kw["name"], "metrics": {"train": {"most": len(batches[0]), "rows": len(set(x)), "sorted": float((np.diff(x) > 0).mean())}}}

    rows = spark.range(2000).selectExpr("id", "double(id) AS x", "double(id) AS y")
    result = feeding.train_on_batches(rows, "y", ["id"], look, name="mine")
    got = found(result)
    assert got["most"] == 512 and got["rows"] == 2000 and 0.4 < got["sorted"] < 0.6 and result.first().model_dir == "mine"


def test_export_then_train_reads_what_was_exported_or_stops(spark, small, tmp_path):
    got = found(training.export_then_train(spark, small, slope_trainer(), epochs=1, feature="close", folder=str(tmp_path / "out")))
    rows = pq.read_table(f"{small}/asset_returns.parquet").to_pandas().query("bin_size == '1d'").dropna(subset=["close", "volume", "ret"])
    assert got["records"] == len(rows) and got["slope"] == pytest.approx(np.polyfit(np.log1p(rows.close), rows.ret, 1)[0], rel=1e-4)
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(Exception):
        training.export_then_train(spark, small, slope_trainer(), feature="close", folder=str(tmp_path / "file"))


def test_default_trainer_saves_its_model(spark, small):
    rows = training.records_train(spark, small).collect()
    assert {r.metric for r in rows} == {"loss", "records"} and os.path.exists(rows[0].model_dir.removeprefix("file:") + "/model.npz")


def test_series_reach_their_trainer_split_by_split(spark):
    def look(ds, val_ds=None, test_ds=None, **_):
        first = [y for _, y in ds]
        again = np.concatenate([y for _, y in ds])
        val, test = (np.concatenate([y for _, y in s]) if s is not None else np.zeros(0) for s in (val_ds, test_ds))
        with pytest.raises(ValueError):
            list(ds)
        return {"model_dir": "m", "metrics": {"n": {"train": len(again), "same": int((np.concatenate(first) == again).all()), "val": len(val), "test": len(test)}, "sum": {"train": again.sum(), "val": val.sum(), "test": test.sum()}}}

    n, tests, step = 25_000, 30, 5
    rows = spark.range(n + tests).selectExpr("'a' AS name", f"id >= {n} AS test", f"if(id < {n}, id, id - {n}) AS pos", "double(id) AS value", f"if(id < {n}, {n}L, {tests}L) AS n_values", f"if(id < {n}, 0D, {n}D) AS lo", f"if(id < {n}, {n - 1}D, {n + tests}D) AS hi")
    short = spark.createDataFrame([("b", False, 0, 1.0, 1, 1.0, 1.0), ("c", True, 0, 1.0, 1, 1.0, 1.0)], rows.schema)
    got = {(r.name, r.split, r.metric): r.value for r in feeding.train_per_series(rows.unionAll(short), ["name"], look_or_short(look), step).collect()}
    windows, n_val = n - step, round((n - step) * 0.1)
    labels = np.arange(step, n) / (n - 1)
    assert got["a", "n", "train"] == windows - n_val and got["a", "n", "same"] == 1 and got["a", "n", "val"] == n_val and got["a", "n", "test"] == tests - step
    assert got["a", "sum", "train"] == pytest.approx(labels[:-n_val].sum()) and got["a", "sum", "val"] == pytest.approx(labels[-n_val:].sum())
    assert got["a", "sum", "test"] == pytest.approx((np.arange(n + step, n + tests) / (n - 1)).sum())
    assert got["b", "n", "train"] == 0 and not any(k[0] == "c" for k in got)


def look_or_short(look):
    def call(ds, val_ds=None, test_ds=None, **kw):
        if val_ds is None and test_ds is None:
            return {"model_dir": "m", "metrics": {"n": {"train": sum(len(y) for _, y in ds)}}}
        return look(ds, val_ds, test_ds, **kw)

    return call


def test_trainer_function_scores_every_series_with_windows(spark, small):
    rows = training.trainer_function(spark, small).collect()
    by = {(r.asset, r.bin_size, r.split, r.metric): r.value for r in rows}
    assert by and all(0 <= v < 1 for (*_, metric), v in by.items() if metric == "nrmse")
    last = {(r.asset, r.bin_size) for r in training.trainer_class(spark, small).collect()}
    assert {k[:2] for k in by} <= last


def stored_files(folder):
    """Made-up record files: two intact ones around a damaged one."""
    frame = lambda values: codec.frame([codec.example([("Close", codec.float_feature([v]))]) for v in values])
    rows = [{"shard_id": 2000, "path": "b", "compression": "gzip", "payload": gzip.compress(frame([7.0, 7.0])), "written_at": None},
            {"shard_id": 3, "path": "x", "compression": "none", "payload": frame([1.0])[:-1], "written_at": None},
            {"shard_id": 5, "path": "a", "compression": "none", "payload": frame([1.0, 2.0, 3.0]), "written_at": None}]
    import pyarrow as pa

    schema = pa.schema([("shard_id", pa.int64()), ("path", pa.string()), ("compression", pa.string()), ("payload", pa.binary()), ("written_at", pa.timestamp("us"))])
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / "record_shards.parquet")
    return str(folder)


def test_positions_run_across_intact_files(spark, tmp_path):
    got = sorted(tuple(r) for r in records.concat_shards(spark, stored_files(tmp_path)).collect())
    assert got == [(0, 5, 1.0), (1, 5, 2.0), (2, 5, 3.0), (3, 2000, 7.0), (4, 2000, 7.0)]
    assert sorted((r.shard_id, r.pos, r.value) for r in records.series_scan(spark, str(tmp_path)).collect()) == [(5, 0, 1.0), (5, 1, 2.0), (5, 2, 3.0), (2000, 0, 7.0), (2000, 1, 7.0)]


def test_records_read_quarantines_damaged_files(spark, small, tmp_path):
    rows = records.records_read(spark, small, str(tmp_path / "bad"))
    bad = {r.shard_id: (r.reason, r.good) for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    want, wrong = {}, {}
    for row in pq.read_table(f"{small}/record_shards.parquet").to_pylist():
        recs, status = codec.read_file(row["payload"], row["compression"] == "gzip")
        if status == "ok":
            want[row["shard_id"]] = len(recs)
        else:
            wrong[row["shard_id"]] = (status, len(recs))
    assert bad == wrong and {r.shard_id: r["count"] for r in rows.groupBy("shard_id").count().collect()} == {k: n for k, n in want.items() if n}
    parts = records.split_label_job(spark, small)
    assert parts.columns == ["shard_id", "idx", "features", "label"] and parts.select("features.*").columns == ["asset", "bin_size", "volume"]
    assert parts.join(rows, ["shard_id", "idx"]).where((F.col("label") != F.col("close")) | (F.col("features.asset") != F.col("asset"))).count() == 0


def test_damaged_gzip_files():
    payload = codec.frame([codec.example([("Close", codec.float_feature([float(i)]))]) for i in range(200)])
    bad = bytearray(payload)
    bad[20] ^= 1
    assert codec.read_file(gzip.compress(bytes(bad)), True)[1] == "checksum"
    assert codec.read_file(gzip.compress(bytes(bad))[:-9], True) == ([], "truncated")
    packed = bytearray(gzip.compress(payload))
    packed[len(packed) * 3 // 4] ^= 0x55
    good, status = codec.read_file(bytes(packed), True)
    assert status == "truncated" and 0 < len(good) < 200


def test_a_long_record_among_short_ones():
    records_in = [b"short%d" % k for k in range(10_000)] + [os.urandom(3_000_001), b""]
    assert codec.read_file(codec.frame(records_in), False) == (records_in, "ok")


def test_readers_see_nothing_of_a_commit_that_stopped(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "out")
    rows = spark.range(10).coalesce(1)
    records.write_records(rows, folder)
    before = datasource.list_files(folder)
    assert len(before) == 1
    half = tmp_path / "out" / "_temporary-x"
    half.mkdir()
    (tmp_path / "out" / "part-00000-x").write_bytes(b"")
    assert datasource.list_files(folder) == before
    other = tmp_path / "new"
    (other / "_temporary-y").mkdir(parents=True)
    (other / "part-00000-y").write_bytes(b"")
    assert datasource.list_files(str(other)) == []
