"""Declared schemas of the stored tables and a reader that applies them.

Tables are read with their schema stated up front (no inference), so a
file that drifts from it fails at the scan rather than deep in a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

ASSET_RETURNS = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("asset", T.StringType()),
        T.StructField("bin_size", T.StringType()),
        T.StructField("bin_ts", TS),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ret", T.DoubleType()),
        T.StructField("feed", T.StringType()),
        T.StructField("ingested_at", TS),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("lot_size", T.IntegerType()),
        T.StructField("listed_at", TS),
        T.StructField("delisted_at", TS),
        T.StructField("description", T.StringType()),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("framework", T.StringType()),
        T.StructField("bytes", T.BinaryType()),
        T.StructField("meta", T.StringType()),
        T.StructField("created_at", TS),
    ]
)

MODEL_UPSERTS = T.StructType(
    [
        T.StructField("upsert_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("framework", T.StringType()),
        T.StructField("bytes", T.BinaryType()),
        T.StructField("meta", T.StringType()),
        T.StructField("requested_at", TS),
    ]
)

RUN_RESULTS = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("model_dir", T.StringType()),
        T.StructField("asset", T.StringType()),
        T.StructField("bin_size", T.StringType()),
        T.StructField("trainer", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("metrics", T.StringType()),
        T.StructField("finished_at", TS),
    ]
)

RECORD_SHARDS = T.StructType(
    [
        T.StructField("shard_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("compression", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("written_at", TS),
    ]
)

SERIES_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("compression", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

SEARCH_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("submitted_at", TS),
    ]
)

SCHEMAS = {
    "asset_returns": ASSET_RETURNS,
    "instruments": INSTRUMENTS,
    "model_registry": MODEL_REGISTRY,
    "model_upserts": MODEL_UPSERTS,
    "run_results": RUN_RESULTS,
    "record_shards": RECORD_SHARDS,
    "series_files": SERIES_FILES,
    "search_terms": SEARCH_TERMS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` under its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
