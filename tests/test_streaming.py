"""The streaming bar upsert: late revisions applied whenever they arrive, restarts resume."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seriesflow.sources.tables import ASSET_RETURNS
from seriesflow.streaming import bars as bar_stream

D = dt.datetime(2024, 3, 1)


def bar(rec_id, asset, bin_size, day, close, ingested, ret=0.01):
    return {
        "rec_id": rec_id, "asset": asset, "bin_size": bin_size, "bin_ts": D + dt.timedelta(days=day),
        "open": 1.0, "high": 1.0, "low": 1.0, "close": close, "volume": 5, "ret": ret,
        "feed": "f", "ingested_at": D + dt.timedelta(days=day, hours=ingested),
    }


def write(folder, name, rows):
    schema = pa.schema([
        ("rec_id", pa.int64()), ("asset", pa.string()), ("bin_size", pa.string()), ("bin_ts", pa.timestamp("us")),
        ("open", pa.float64()), ("high", pa.float64()), ("low", pa.float64()), ("close", pa.float64()),
        ("volume", pa.int64()), ("ret", pa.float64()), ("feed", pa.string()), ("ingested_at", pa.timestamp("us")),
    ])
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")


def run(spark, src, table, ckpt):
    q = bar_stream.start_bar_upserts(spark, str(src), str(table), str(ckpt), files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None


def test_late_revisions_and_restart(spark, tmp_path):
    assert [f.name for f in ASSET_RETURNS.fields][0] == "rec_id"
    src, table, ckpt = tmp_path / "in", tmp_path / "table", tmp_path / "ckpt"
    src.mkdir()
    write(src, "a", [
        bar(1, "abc ", "1D", 0, 10.0, 1),
        bar(1, "abc ", "1D", 0, 10.0, 1),     # exact repeat
        bar(2, "ABC", "1d", 1, 11.0, 1),
        bar(3, "ABC", "1d", 2, 0.0, 1),       # bad print, dropped
        bar(4, "ABC", "7x", 3, 12.0, 1),      # unknown bin size, dropped
        bar(5, "XYZ", "1h", 0, 3.0, 1, ret=float("nan")),
    ])
    run(spark, src, table, ckpt)
    first = {(r.asset, r.bin_ts.day): r for r in bar_stream.read_bar_table(spark, str(table)).collect()}
    assert set(first) == {("ABC", 1), ("ABC", 2), ("XYZ", 1)}
    assert first[("XYZ", 1)].ret is None
    # made up for the test: a revision of day 0 arriving much later, and one older delivery
    write(src, "b", [bar(9, "ABC", "1d", 0, 10.5, 200), bar(8, "ABC", "1d", 1, 99.0, 0)])
    run(spark, src, table, ckpt)
    rows = {(r.asset, r.bin_ts.day): r for r in bar_stream.read_bar_table(spark, str(table)).collect()}
    assert rows[("ABC", 1)].rec_id == 9 and rows[("ABC", 1)].close == 10.5
    assert rows[("ABC", 2)].rec_id == 2 and rows[("ABC", 2)].close == 11.0
    assert len(rows) == 3


def test_a_stop_before_publishing_changes_nothing(spark, tmp_path, monkeypatch):
    src, table, ckpt = tmp_path / "in", tmp_path / "table", tmp_path / "ckpt"
    src.mkdir()
    write(src, "a", [bar(1, "ABC", "1d", 0, 10.0, 1), bar(2, "ABC", "1d", 1, 11.0, 1)])
    run(spark, src, table, ckpt)
    before = sorted(bar_stream.read_bar_table(spark, str(table)).collect())
    write(src, "b", [bar(3, "ABC", "1d", 2, 12.0, 1)])

    append = bar_stream._append

    def stop(rows, path):
        if path.endswith("/bars") and rows.count():
            raise RuntimeError("stopped between the report and the bars")
        append(rows, path)

    with monkeypatch.context() as patched:
        patched.setattr(bar_stream, "_append", stop)
        q = bar_stream.start_bar_upserts(spark, str(src), str(table), str(ckpt), files_per_trigger=1)
        with pytest.raises(StreamingQueryException):
            q.awaitTermination()
    assert sorted(bar_stream.read_bar_table(spark, str(table)).collect()) == before
    run(spark, src, table, ckpt)
    assert [r.rec_id for r in sorted(bar_stream.read_bar_table(spark, str(table)).collect())] == [1, 2, 3]
    report = sorted(map(tuple, bar_stream.read_late_report(spark, str(table)).collect()))
    assert report == [(dt.date(2024, 3, 1 + day), 1, 0, 0) for day in range(3)]  # the batch that ran twice counts once


def test_late_report_across_micro_batches(spark, tmp_path):
    src, table, ckpt = tmp_path / "in", tmp_path / "table", tmp_path / "ckpt"
    src.mkdir()
    write(src, "a", [bar(1, "ABC", "1d", 0, 10.0, 1), bar(1, "ABC", "1d", 0, 10.0, 1), bar(2, "ABC", "1d", 0, 10.1, 2), bar(3, "ABC", "1d", 1, -1.0, 1)])
    run(spark, src, table, ckpt)
    # made up for the test: day 0 is revised two days on, then again; day 5 comes in for the first time, but late
    write(src, "b", [bar(4, "ABC", "1d", 0, 10.2, 49), bar(5, "abc", "1D", 0, 10.2, 50), bar(6, "ABC", "1d", 5, 9.0, 100)])
    run(spark, src, table, ckpt)
    report = sorted(map(tuple, bar_stream.read_late_report(spark, str(table)).collect()))
    assert report == [(dt.date(2024, 3, 1), 2, 1, 0), (dt.date(2024, 3, 3), 2, 2, 2), (dt.date(2024, 3, 10), 1, 0, 0)]


def test_no_deliveries(spark, tmp_path):
    bar_stream.stream_deliveries(spark, spark.createDataFrame([], ASSET_RETURNS), str(tmp_path / "table"))
    assert bar_stream.read_bar_table(spark, str(tmp_path / "table")).count() == 0
    assert bar_stream.read_late_report(spark, str(tmp_path / "table")).count() == 0


def test_a_micro_batch_is_read_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [tuple(bar(n, "ABC", "1d", n % 7, 10.0, n).values()) for n in range(50)]
    table = str(tmp_path / "table")
    bar_stream._append(spark.createDataFrame([], bar_stream.BARS), f"{table}/bars")
    bar_stream.upsert_batch(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), ASSET_RETURNS), 0, table)
    assert read.value == 50
    assert bar_stream.read_bar_table(spark, table).count() == 7


def test_late_report_of_incomplete_rows(spark, tmp_path):
    src, table, ckpt = tmp_path / "in", tmp_path / "table", tmp_path / "ckpt"
    src.mkdir()
    # made up for the test: rows without an asset, a bar time or a delivery time
    undated = bar(1, "ABC", "1d", 0, 10.0, 1) | {"ingested_at": None}
    timeless = bar(2, "ABC", "1d", 0, 10.0, 1) | {"bin_ts": None}
    nameless = [bar(n, None, "1d", 0, 10.0, 60 + n) for n in (3, 4)]
    write(src, "a", [undated, undated, timeless, bar(5, "ABC", "1d", 0, 10.0, 80), *nameless])
    run(spark, src, table, ckpt)
    write(src, "b", [undated | {"rec_id": 6}, timeless | {"rec_id": 7}, bar(8, None, "1d", 0, 10.0, 90), bar(9, "XYZ", "1d", 0, 10.0, 90)])
    run(spark, src, table, ckpt)
    report = {r[0]: tuple(r)[1:] for r in bar_stream.read_late_report(spark, str(table)).collect()}
    assert report == {None: (2, 1, 0), dt.date(2024, 3, 1): (2, 0, None), dt.date(2024, 3, 3): (2, 1, 1), dt.date(2024, 3, 4): (3, 1, 1)}
