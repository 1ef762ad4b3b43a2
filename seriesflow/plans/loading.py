"""Loading raw bar deliveries into the clean bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import series
from seriesflow.session import scratch_path
from seriesflow.sources.snapshots import SnapshotStore
from seriesflow.sources.tables import read_table

#: Bin sizes a clean bar may have.
BIN_SIZES = ["1d", "1h", "5m", "1s"]

CLEAN_COLUMNS = [
    "asset", "bin_size", "bin_ts", "rec_id", "open", "high", "low", "close",
    "volume", "ret", "feed", "ingested_at",
]


def invalid_reason(bars: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the normalised bar is valid)."""
    c = F.col("close")
    reason = (
        F.when(~F.col("bin_size").isin(BIN_SIZES), F.lit("bad bin_size"))
        .when(c.isNull(), F.lit("null close"))
        .when(F.isnan(c), F.lit("nan close"))
        .when(c <= 0, F.lit("non-positive close"))
    )
    return bars.withColumn("reason", reason)


def clean_bars(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` from raw deliveries.

    Keys normalised; invalid rows (unknown bin size; null, NaN, zero or
    negative close) go to quarantine with ``rec_id`` and ``reason``. Of the
    valid rows, one per (asset, bin_size, bin_ts): the latest ``ingested_at``,
    ties to the larger ``rec_id`` (so exact repeats count once). A NaN
    return becomes null.
    """
    checked = invalid_reason(series.normalize_bar_keys(raw))
    quarantine = checked.where(F.col("reason").isNotNull()).select("rec_id", "reason").distinct()
    valid = checked.where(F.col("reason").isNull())
    latest = series.latest_per_key(
        valid, [*series.BAR_KEYS, "bin_ts"], ["ingested_at", "rec_id"], CLEAN_COLUMNS
    )
    clean = latest.withColumn("ret", F.when(~F.isnan("ret"), F.col("ret")))
    return clean.select(*CLEAN_COLUMNS), quarantine


def load_bars(spark: SparkSession, raw: DataFrame, folder: str) -> int:
    """Commit the clean bar table and its quarantine together as the next snapshot; a stopped run commits neither."""
    clean, quarantine = clean_bars(raw)
    return SnapshotStore(spark, folder).write(clean, quarantine=quarantine)


def returns_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load ``asset_returns`` into a clean bar table in the shared folder and read it back."""
    out = folder or scratch_path(spark, "bars")
    load_bars(spark, read_table(spark, root, "asset_returns"), out)
    return SnapshotStore(spark, out).read().select(*CLEAN_COLUMNS)


RETURNS_LOAD_SQL = """
WITH n AS (
  SELECT upper(trim(asset)) AS asset, lower(bin_size) AS bin_size, bin_ts, rec_id, open, high, low, close,
         volume, ret, feed, ingested_at
  FROM asset_returns
),
v AS (
  SELECT * FROM n
  WHERE bin_size IN ('1d', '1h', '5m', '1s') AND close IS NOT NULL AND NOT isnan(close) AND close > 0
)
SELECT asset, bin_size, bin_ts, rec_id, open, high, low, close, volume,
       CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret, feed, ingested_at
FROM v
QUALIFY row_number() OVER (PARTITION BY asset, bin_size, bin_ts ORDER BY ingested_at DESC, rec_id DESC) = 1
"""
