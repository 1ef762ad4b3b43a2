"""Record format: fixed bytes, checksums, damaged files, typed encoding and the Spark source and sink."""

import datetime as dt
import decimal
import gzip
import os
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.plans import records as record_jobs
from seriesflow.sources.tfrecord import codec

# One record for {"Ret": 0.5}, assembled by hand from the published format.
RET_HALF = bytes.fromhex(
    "1300000000000000" "0c91321b" "0a110a0f0a03526574120812060a040000003f" "bdfe343a"
)


def test_crc32c_check_value():
    assert codec.crc32c(b"123456789") == 0xE3069283


def test_crc_many_matches_one_by_one():
    chunks = [bytes(range(i % 256)) * (i % 3 + 1) for i in range(60)] + [b""]
    many = codec.crc32c_many(chunks)
    assert [int(c) for c in many] == [codec.crc32c(c) for c in chunks]


def test_encode_fixed_bytes():
    payload = codec.example([("Ret", codec.float_feature([0.5]))])
    assert codec.frame([payload]) == RET_HALF


def test_read_statuses():
    ok = RET_HALF * 3
    assert codec.split_records(ok)[1] == "ok" and len(codec.split_records(ok)[0]) == 3
    recs, status = codec.split_records(ok[:-3])
    assert status == "truncated" and len(recs) == 2
    recs, status = codec.split_records(ok[:5])
    assert status == "truncated" and recs == []
    bad = bytearray(ok)
    bad[len(RET_HALF) + 14] ^= 0xFF  # damaged byte in the second record's data
    recs, status = codec.split_records(bytes(bad))
    assert status == "checksum" and len(recs) == 1
    bad_len = bytearray(ok)
    bad_len[len(RET_HALF)] ^= 0x01  # damaged length of the second record
    assert codec.split_records(bytes(bad_len))[1] == "checksum"
    assert codec.read_file(gzip.compress(ok), True)[1] == "ok"
    recs, status = codec.read_file(gzip.compress(ok)[:-6], True)
    assert status == "truncated"


def test_spark_sink_and_source(spark, tmp_path):
    df = spark.createDataFrame(
        [(i, f"a{i % 3}", None if i % 4 == 0 else i / 3.0) for i in range(40)],
        "id long, asset string, v double",
    ).repartition(3)
    folder = str(tmp_path / "plain")
    record_jobs.write_records(df, folder)
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    assert len(names) == 3 and os.path.exists(os.path.join(folder, "_SUCCESS"))
    assert not any(n.startswith("_temporary") for n in os.listdir(folder))
    back = record_jobs.read_records(spark, folder, "id long, asset string, v float", allow_null="true")
    got = sorted((r.id, r.asset, r.v) for r in back.collect())
    want = sorted((i, f"a{i % 3}", None if i % 4 == 0 else struct.unpack("<f", struct.pack("<f", i / 3.0))[0]) for i in range(40))
    assert got == want
    gz = str(tmp_path / "gz")
    record_jobs.write_records(df.select("id"), gz, compression="gzip")
    assert all(not n.endswith(".gz") for n in os.listdir(gz))
    assert record_jobs.read_records(spark, gz, "id long", compression="gzip").count() == 40
    with pytest.raises(Exception):
        record_jobs.read_records(spark, gz, "id long").collect()


def test_sharded_export_keeps_global_order(spark, small):
    out = record_jobs.records_export_sharded(spark, small, parts=4)
    rows = sorted(out.collect(), key=lambda r: (r.part, r.idx))
    keys = [(r.asset, r.bin_ts) for r in rows]
    assert keys == sorted(keys)
    assert {r.part for r in rows} <= set(range(4))


def test_ordered_parts_splits_a_heavily_repeated_row(spark):
    # made-up rows: one row repeated 1,000 times among 100 distinct ones
    rows = [("HOT", 5)] * 1000 + [(f"K{i:03d}", i) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(8)
    parted = record_jobs.ordered_parts(df, 4, ["k", "v"]).withColumn("part", F.spark_partition_id())
    sizes = {r.part: r["count"] for r in parted.groupBy("part").count().collect()}
    assert sum(sizes.values()) == 1100 and max(sizes.values()) < 1000
    got = [(r.k, r.v) for r in parted.collect()]
    assert got == sorted(rows)
