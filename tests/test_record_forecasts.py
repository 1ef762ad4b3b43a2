"""Forecasters over record files: sequences run across file borders, and one damaged file rejects its whole series."""

import gzip

import numpy as np

from seriesflow.plans import training_files
from seriesflow.sources.tables import SERIES_FILES
from seriesflow.sources.tfrecord import codec


def file(file_id, series_id, role, seq, values, compression="none", damage=False):
    data = codec.frame([codec.example([("Close", codec.float_feature([float(v)]))]) for v in values]) if len(values) else b""
    if compression == "gzip":
        data = gzip.compress(data)
    return file_id, series_id, role, seq, f"f{file_id}", compression, data[:-3] if damage else data


def test_window_shards(spark, tmp_path):
    rows = [file(1, 1, "train", 1, range(30)), file(2, 1, "train", 2, range(30, 150), "gzip"), file(3, 1, "test", 1, [9e9] * 200), file(4, 2, "train", 1, range(500, 0, -1))]
    rows += [file(5, 3, "train", 1, range(200)), file(6, 3, "train", 2, range(200), damage=True)]  # made up for the test: cut short
    (tmp_path / "tables").mkdir()
    spark.createDataFrame(rows, SERIES_FILES).write.parquet(str(tmp_path / "tables" / "series_files.parquet"))

    def shards(name, **kw):
        found = training_files.window_shards(spark, str(tmp_path / "tables"), str(tmp_path / name), **kw).collect()
        return {(r.shard, r.idx): r for r in found}

    found = shards("a")
    assert sorted((r.series_id, r.pos) for r in found.values()) == [(1, k) for k in range(100, 150)] + [(2, k) for k in range(100, 500)]
    sizes = [sum(s == k for s, _ in found) for k in range(16)]
    assert sum(sizes) == 450 and max(sizes) - min(sizes) <= 1 and set(found) == {(k, i) for k in range(16) for i in range(sizes[k])}
    for r in found.values():
        values = np.arange(150) / 149 if r.series_id == 1 else np.arange(499, -1, -1) / 499
        np.testing.assert_allclose([*r.x, r.y], values[r.pos - 100 : r.pos + 1], atol=1e-6)
    order = lambda rows: [(rows[k].series_id, rows[k].pos) for k in sorted(rows)]
    assert order(shards("b")) == order(found) != order(shards("c", seed=8))
    assert [tuple(r)[:2] for r in spark.read.parquet(str(tmp_path / "a" / "quarantine")).collect()] == [(3, 6)]


def test_windows_are_put_in_order_without_their_values(spark, monkeypatch):
    numbered, positions = [], training_files.series.positions
    monkeypatch.setattr(training_files.series, "positions", lambda rows, *a: numbered.append(dict(rows.dtypes)) or positions(rows, *a))
    values = spark.range(300).selectExpr("id % 2 AS series_id", "'train' AS role", "id div 2 AS pos", "double(id) AS value", "150L AS n_values", "0D AS lo", "299D AS hi")
    rows = training_files.mixed_windows(values, 4, 7).collect()
    assert sorted((r.series_id, r.pos) for r in rows) == [(k, n) for k in range(2) for n in range(100, 150)]
    assert [set(found.values()) for found in numbered] == [{"bigint"}]
