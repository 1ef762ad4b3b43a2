"""Jobs over record files: verifying and parsing stored files, and write/read round trips.

Stored files come from the ``record_shards`` table (one whole file per
row). Round-trip jobs write DataFrames with the ``tfrecord`` sink into a
fresh folder under the shared checkpoint location and read them back with
the ``tfrecord`` source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.operators import features, metrics, series, windows
from seriesflow.plans.preparation import BAR_SERIES_SQL, KEYS, TIME_STEP, VAL_FRACTION, bars, positioned
from seriesflow.session import scratch_path, stored
from seriesflow.sources.tables import read_table
from seriesflow.sources.tfrecord import datasource, payloads

#: Features of the stored daily record files, as declared for reading.
SHARD_FEATURES = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("bin_size", T.StringType()),
        T.StructField("bin_ts", T.StringType()),
        T.StructField("Close", T.FloatType()),
        T.StructField("volume", T.IntegerType()),
    ]
)


def shards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "record_shards")


def record_shard_verify(spark: SparkSession, root: str) -> DataFrame:
    """Per stored file: intact records before the first problem and ``ok``/``truncated``/``checksum``."""
    return payloads.verify_payloads(shards(spark, root))


def read_shards(
    spark: SparkSession, root: str, schema: T.StructType, quarantine_folder: str | None = None
) -> DataFrame:
    """Records of the intact stored files under ``schema``; damaged files optionally written to quarantine."""
    files = shards(spark, root)
    if quarantine_folder is None:
        return payloads.read_payloads(files, schema)
    found = stored(payloads.read_payloads(files, schema, with_damaged=True), "records")
    bad = found.where(F.col("status").isNotNull())
    bad.select("shard_id", F.col("status").alias("reason"), "good").write.mode("errorifexists").parquet(quarantine_folder)
    return found.where(F.col("status").isNull()).drop("good", "status")


def records_read(spark: SparkSession, root: str, quarantine_folder: str | None = None) -> DataFrame:
    """Every record of the intact stored files with the declared features; damaged files quarantined."""
    rows = read_shards(spark, root, SHARD_FEATURES, quarantine_folder or scratch_path(spark, "record-quarantine"))
    return rows.select(
        "shard_id", "idx", "asset", "bin_size", "bin_ts", F.col("Close").alias("close"), "volume"
    )


def series_scan(spark: SparkSession, root: str) -> DataFrame:
    """The Close values of each intact stored file as an ordered float series."""
    files = shards(spark, root)
    if files.isEmpty():
        raise ValueError("series_scan needs at least one record file")
    close = T.StructType([T.StructField("Close", T.FloatType())])
    rows = payloads.read_payloads(files, close, index_col="pos")
    return rows.select("shard_id", "pos", F.col("Close").alias("value"))


def concat_shards(spark: SparkSession, root: str) -> DataFrame:
    """The intact files, in ``shard_id`` order, as one sequence with positions running across files.

    A record's position is its place in its own file plus the number of records in earlier files. Only the
    counts are summed up in order, first over runs of files and then within each run; records are never sorted.
    """
    close = T.StructType([T.StructField("Close", T.FloatType())])
    rows = stored(payloads.read_payloads(shards(spark, root), close), "records")
    sizes = rows.groupBy("shard_id").agg(F.count("*").alias("size")).withColumn("_bucket", F.floor(F.col("shard_id") / 1024))
    runs = series.bucket_offsets(sizes.groupBy("_bucket").agg(F.sum("size").alias("_cnt")), [], with_values=False)
    earlier = F.sum("size").over(Window.partitionBy("_bucket").orderBy("shard_id")) - F.col("size")
    before = sizes.join(runs.select("_bucket", "_off"), "_bucket").select("shard_id", (F.col("_off") + earlier).alias("before"))
    return rows.join(before, "shard_id").select((F.col("before") + F.col("idx")).alias("pos"), "shard_id", F.col("Close").alias("value"))


def split_label(df: DataFrame, label: str | None, keep_cols=()) -> DataFrame:
    """Move ``label`` out of the features: ``features`` struct of the rest, plus ``label``.

    When ``label`` is None or not a column, ``features`` holds every column
    and there is no label column.
    """
    keep = list(keep_cols)
    feats = [c for c in df.columns if c not in keep and c != label]
    if label is None or label not in df.columns:
        return df.select(*keep, F.struct(*feats).alias("features"))
    return df.select(*keep, F.struct(*feats).alias("features"), F.col(label).alias("label"))


def split_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Records of intact files with features (asset, bin_size, volume) and label Close."""
    schema = T.StructType(
        [
            T.StructField("asset", T.StringType()),
            T.StructField("bin_size", T.StringType()),
            T.StructField("volume", T.IntegerType()),
            T.StructField("Close", T.FloatType()),
        ]
    )
    rows = payloads.read_payloads(shards(spark, root), schema)
    return split_label(rows, "Close", ["shard_id", "idx"])


def records_forecast_last_value(
    spark: SparkSession, root: str, time_step: int = TIME_STEP, val_fraction: float = VAL_FRACTION
) -> DataFrame:
    """Last-value forecaster scores per intact stored file and split."""
    close = T.StructType([T.StructField("Close", T.FloatType())])
    rows = payloads.read_payloads(shards(spark, root), close)
    vals = rows.select("shard_id", "idx", F.col("Close").cast("double").alias("value"))
    pos = series.positions(vals, ["shard_id"], "idx", F.floor(F.col("idx") / 4096), "value")
    w = metrics.last_value_pairs(windows.with_split(pos, time_step, val_fraction))
    s = metrics.score(w, ["shard_id", "split"])
    return s.select("shard_id", "split", "n", "r2", "mape", "nrmse")


# ---- write / read round trips ----


def write_records(df: DataFrame, folder: str, **options) -> str:
    """Write ``df`` as record files into ``folder`` (committed as a whole) and return it."""
    datasource.register(df.sparkSession)
    w = df.write.format("tfrecord").mode("append")
    for k, v in options.items():
        w = w.option(k, str(v))
    w.save(folder)
    return folder


def read_records(spark: SparkSession, source: str | list[str], schema: T.StructType | str, **options) -> DataFrame:
    """The records of a folder or file, or of a list of files in that order."""
    datasource.register(spark)
    r = spark.read.format("tfrecord").schema(schema)
    for k, v in options.items():
        r = r.option(k, str(v))
    return r.load(source) if isinstance(source, str) else r.option("paths", json.dumps(source)).load()


def roundtrip(df: DataFrame, schema: T.StructType | str, name: str, **options) -> DataFrame:
    folder = write_records(df, scratch_path(df.sparkSession, name), **options)
    return read_records(df.sparkSession, folder, schema, **options)


def export_features(
    bars_df: DataFrame,
    columns,
    bin_size: str,
    folder: str,
    where=None,
    compress: bool = True,
) -> str:
    """Select feature columns of the bars at one bin size and write them as record files.

    The filters run before the projection (so they may use dropped columns)
    and reach the Parquet scan; the write is committed as a whole.
    """
    rows = features.query_features(bars_df, list(columns), bin_size, where)
    return write_records(rows, folder, compression="gzip" if compress else "none")


def encode_float(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars' rec_id, high and low through records: high and low come back as float32."""
    src = features.select_columns(bars(spark, root), ["rec_id", "high", "low"], {"bin_size": "1d"})
    return roundtrip(src, "rec_id bigint, high float, low float", "encode-float")


def encode_int_bool(spark: SparkSession, root: str) -> DataFrame:
    """Instrument lot size and a delisted flag through records as 64-bit integers."""
    inst = read_table(spark, root, "instruments")
    src = inst.select("asset", "lot_size", F.col("delisted_at").isNotNull().alias("delisted"))
    return roundtrip(src, "asset string, lot_size bigint, delisted bigint", "encode-int")


def encode_null(spark: SparkSession, root: str) -> DataFrame:
    """Nullable instrument text through records; nulls come back as empty strings."""
    src = read_table(spark, root, "instruments").select("asset", "sector", "description")
    return roundtrip(src, "asset string, sector string, description string", "encode-null")


def encode_string(spark: SparkSession, root: str) -> DataFrame:
    """Instrument name and timestamps through records as the text of their plain string form."""
    src = read_table(spark, root, "instruments").select("asset", "name", "listed_at", "delisted_at")
    return roundtrip(
        src, "asset string, name string, listed_at string, delisted_at string", "encode-string"
    )


def encode_list(spark: SparkSession, root: str) -> DataFrame:
    """Each series' last five closes through records as one multi-value float feature."""
    s = positioned(spark, root).where(
        (F.col("n_values") >= 5) & (F.col("pos") >= F.col("n_values") - 5)
    )
    last5 = s.groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("v"))
    src = last5.select(*KEYS, F.transform("v", lambda x: x["value"]).alias("last5"))
    return roundtrip(src, "asset string, bin_size string, last5 array<float>", "encode-list", arrays="native")


def narrow_int32(spark: SparkSession, root: str) -> DataFrame:
    """Volumes written as 64-bit integers and read back narrowed to wrapping 32-bit integers."""
    src = bars(spark, root).where(F.col("volume").isNotNull()).select("rec_id", "volume")
    back = roundtrip(src, "rec_id bigint, volume int", "narrow-int32")
    return back.select("rec_id", F.col("volume").alias("v32"))


def returns_export_records(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars' ret written as GZIP record files (one record per stored row) and read back."""
    src = features.query_features(bars(spark, root), ["ret"], "1d")
    return roundtrip(src, "ret float", "returns-export", compression="gzip", allow_null="true")


def ordered_parts(df: DataFrame, parts: int, order: list[str]) -> DataFrame:
    """``df`` in ``parts`` partitions, each a contiguous range of ``order``, sorted within.

    A row id is the last sort key, so equal keys can be split between
    neighbouring partitions and no run of repeated rows has to fit one task.
    """
    keyed = df.withColumn("_row", F.monotonically_increasing_id())
    by = [*order, "_row"]
    return keyed.repartitionByRange(parts, *by).sortWithinPartitions(*by).drop("_row")


def records_export_sharded(spark: SparkSession, root: str, parts: int = 8) -> DataFrame:
    """Daily bars as numbered part files, each a contiguous range in (asset, bin_ts, rec_id) order.

    A range repartition assigns contiguous key ranges to parts and a sort
    within each part fixes the record order; every part writes its own file.
    Repeated rows share their whole key, so a row id breaks ties: the range
    bounds may then fall inside a run of copies, and a heavily repeated row
    is spread over several parts instead of filling one.
    """
    daily = features.filter_bin_size(bars(spark, root), "1d")
    src = ordered_parts(daily, parts, ["asset", "bin_ts", "rec_id"]).select("asset", "bin_ts", "ret")
    back = roundtrip(
        src,
        "asset string, bin_ts string, ret float, file_index bigint, record_index bigint",
        "export-sharded",
        allow_null="true",
        positions="true",
    )
    return back.select(
        F.col("file_index").cast("int").alias("part"),
        F.col("record_index").alias("idx"),
        "asset",
        "bin_ts",
        "ret",
    )


def records_gzip_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars written GZIP-compressed with no file suffix and read back by the compression flag."""
    src = features.select_columns(bars(spark, root), ["rec_id", "asset", "close"], {"bin_size": "1h"})
    return roundtrip(src, "rec_id bigint, asset string, close float", "gzip-roundtrip",
                     compression="gzip", allow_null="true")


# Reference SQL (DuckDB dialect) for the round trips: the source rows with the casts the format applies.
ENCODE_FLOAT_SQL = """
SELECT rec_id, CAST(high AS FLOAT) AS high, CAST(low AS FLOAT) AS low FROM asset_returns WHERE bin_size = '1d'
"""
ENCODE_INT_BOOL_SQL = """
SELECT asset, CAST(lot_size AS BIGINT) AS lot_size, CAST(delisted_at IS NOT NULL AS BIGINT) AS delisted FROM instruments
"""
ENCODE_NULL_SQL = """
SELECT asset, coalesce(sector, '') AS sector, coalesce(description, '') AS description FROM instruments
"""
ENCODE_STRING_SQL = """
SELECT asset, name,
       CASE WHEN microsecond(listed_at) % 1000000 = 0 THEN strftime(listed_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(listed_at, '%Y-%m-%d %H:%M:%S.%f') END AS listed_at,
       CASE WHEN delisted_at IS NULL THEN ''
            WHEN microsecond(delisted_at) % 1000000 = 0 THEN strftime(delisted_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(delisted_at, '%Y-%m-%d %H:%M:%S.%f') END AS delisted_at
FROM instruments
"""
NARROW_INT32_SQL = """
SELECT rec_id, CAST(CASE WHEN (volume & 4294967295) >= 2147483648 THEN (volume & 4294967295) - 4294967296
                         ELSE (volume & 4294967295) END AS INTEGER) AS v32
FROM asset_returns WHERE volume IS NOT NULL
"""
RETURNS_EXPORT_RECORDS_SQL = "SELECT CAST(ret AS FLOAT) AS ret FROM asset_returns WHERE bin_size = '1d'"
RECORDS_GZIP_ROUNDTRIP_SQL = """
SELECT rec_id, asset, CAST(close AS FLOAT) AS close FROM asset_returns WHERE bin_size = '1h'
"""

ENCODE_LIST_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, list(CAST(value AS FLOAT) ORDER BY pos) AS last5
FROM ser WHERE n_values >= 5 AND pos >= n_values - 5
GROUP BY asset, bin_size
"""
