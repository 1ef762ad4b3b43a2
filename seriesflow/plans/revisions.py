"""What late and corrected deliveries do to bars: returns to repair, coarser bars, outgrown scalers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions import jsontext
from seriesflow.operators import series
from seriesflow.session import scratch_path, stored
from seriesflow.sources.snapshots import SnapshotStore
from seriesflow.sources.tables import read_table

BAR = [*series.BAR_KEYS, "bin_ts"]

#: Coarser bin sizes that bars of each delivered size add up to.
COARSER = {"1s": ["5m", "1h", "1d"], "5m": ["1h", "1d"], "1h": ["1d"]}

#: A stored return that is further than this from the recomputed one is out of date.
RETURN_TOLERANCE = 1e-9


def _priced(close: Column) -> Column:
    """Whether a close is a finite number above zero."""
    return F.coalesce((close > 0) & (close < float("inf")), F.lit(False))


def repaired_returns(bars: DataFrame) -> DataFrame:
    """Every delivered bar with its latest valid close, the return that follows from it, and whether the stored return is stale.

    A return needs the close of the bar before. Bars are taken in buckets of bounded length, and each bucket
    gets the last close of the one before it from a table with one row per bucket, so
    no series has to fit in one task.
    """
    latest = F.max(F.when(_priced(F.col("close")), F.struct("ingested_at", "rec_id", "close", "ret"))).alias("latest")
    bars = series.normalize_bar_keys(bars).groupBy(*BAR).agg(latest)
    old = F.col("latest.ret")
    bars = bars.select(
        *BAR, F.col("latest.close").alias("close"), F.when(~F.isnan(old), old).alias("old_ret"),
        series.bar_bucket(F.col("bin_ts"), F.col("bin_size")).alias("bucket"),
    )
    bars = stored(bars, "latest-bars")
    bucket = [*series.BAR_KEYS, "bucket"]
    ends = bars.groupBy(*bucket).agg(F.max_by("close", "bin_ts").alias("last"))
    carried = F.lag("last").over(Window.partitionBy(*series.BAR_KEYS).orderBy("bucket")).alias("carried")
    within = Window.partitionBy(*bucket).orderBy("bin_ts")
    before = F.when(F.row_number().over(within) == 1, F.col("carried")).otherwise(F.lag("close").over(within))
    rows = bars.join(ends.select(*bucket, carried), bucket).withColumn("ret", F.col("close") / before - 1)
    apart = F.coalesce(F.abs(F.col("ret") - F.col("old_ret")) > RETURN_TOLERANCE, F.lit(False))
    stale = (F.col("ret").isNull() != F.col("old_ret").isNull()) | apart
    return rows.select(*BAR, "close", "ret", "old_ret", stale.alias("stale"))


def returns_repair(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the bar table with recomputed returns as a new snapshot and read it back."""
    store = SnapshotStore(spark, folder or scratch_path(spark, "repaired-bars"))
    store.write(repaired_returns(read_table(spark, root, "asset_returns")))
    return store.read()


def rolled_up(bars: DataFrame) -> DataFrame:
    """Bars of every coarser bin size that each delivered size adds up to, with returns.

    Only the latest valid delivery of a bar counts. Bins start at midnight UTC. The
    sums combine before the shuffle; the finest result has a few hundred bars a day, so returns can follow a series in one task.
    """
    fine = series.normalize_bar_keys(bars).where(F.col("bin_size").isin(*COARSER) & _priced(F.col("close")))
    fine = series.latest_per_key(fine, BAR, ["ingested_at", "rec_id"], ["open", "high", "low", "close", "volume"])
    sizes = F.create_map(*(x for k, v in COARSER.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    rows = fine.withColumnRenamed("bin_size", "source").withColumn("target", F.explode(sizes[F.col("source")]))
    target, minute = F.col("target"), F.minute("bin_ts")
    hours = F.when(target == "1d", 0).otherwise(F.hour("bin_ts"))
    minutes = F.when(target == "5m", minute - minute % 5).otherwise(0)
    start = F.to_date("bin_ts").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours, minutes)
    number = lambda name: F.when(~F.isnan(name), F.col(name))
    coarse = rows.groupBy("asset", "source", "target", start.alias("start")).agg(
        F.count("*").alias("bars"), F.min_by("open", "bin_ts").alias("open"), F.max(number("high")).alias("high"),
        F.min(number("low")).alias("low"), F.max_by("close", "bin_ts").alias("close"), F.sum("volume").alias("volume"),
    )
    before = F.lag("close").over(Window.partitionBy("asset", "source", "target").orderBy("start"))
    return coarse.select(
        "asset", "source", "target", F.col("start").alias("bin_ts"), "bars", "open", "high", "low", "close", "volume",
        (F.col("close") / before - 1).alias("ret"),
    )


def bars_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Bars and returns at bin sizes that no feed delivers."""
    return rolled_up(read_table(spark, root, "asset_returns"))


def scaler_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """For each registered model of returns, how many returns since its creation lie outside its scaler's bounds.

    Models without later returns are listed with no values.
    """
    registry = read_table(spark, root, "model_registry")
    meta = jsontext.parse_strict(F.col("meta"))
    texts = [jsontext.string_field(meta, name).alias(name) for name in ("asset", "bin_size", "feature_key")]
    bounds = [jsontext.number_field(meta, name).alias(name) for name in ("lo", "hi")]
    models = registry.select("model_id", "created_at", *texts, *bounds)
    models = series.normalize_bar_keys(models.where("feature_key = 'Ret'").dropna(subset=["asset", "bin_size", "lo", "hi"]))
    models = stored(models.drop("feature_key"), "scalers")

    bars = series.latest_bars(read_table(spark, root, "asset_returns"), ["ret"]).where(F.abs("ret") < float("inf"))
    since = models.join(bars.select(*BAR, "ret"), list(series.BAR_KEYS)).where("bin_ts >= created_at")
    scaled = (F.col("ret") - F.col("lo")) / ((F.col("hi") - F.col("lo")) + 1e-12)
    counts = since.groupBy("model_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("ret") < F.col("lo")).alias("below"), F.count_if(F.col("ret") > F.col("hi")).alias("above"),
        F.min(scaled).alias("min_scaled"), F.max(scaled).alias("max_scaled"),
    )
    return models.select("model_id", *series.BAR_KEYS).join(counts, "model_id", "left").fillna(0, ["n", "below", "above"])


# Reference SQL (DuckDB dialect) for the jobs above.
RETURNS_REPAIR_SQL = """
WITH n AS (
  SELECT upper(trim(asset)) AS asset, lower(bin_size) AS bin_size, bin_ts, rec_id, ingested_at,
         coalesce(close > 0 AND isfinite(close), false) AS ok, close, CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret
  FROM asset_returns
),
b AS (
  SELECT asset, bin_size, bin_ts, CASE WHEN ok THEN close END AS close, CASE WHEN ok THEN ret END AS old_ret
  FROM n QUALIFY row_number() OVER (PARTITION BY asset, bin_size, bin_ts ORDER BY ok DESC, ingested_at DESC, rec_id DESC) = 1
),
r AS (SELECT *, close / lag(close) OVER (PARTITION BY asset, bin_size ORDER BY bin_ts) - 1 AS ret FROM b)
SELECT asset, bin_size, bin_ts, close, ret, old_ret,
       (ret IS NULL) <> (old_ret IS NULL) OR coalesce(abs(ret - old_ret) > 1e-9, false) AS stale
FROM r
"""

BARS_ROLLUP_SQL = """
WITH b AS (
  SELECT upper(trim(asset)) AS asset, lower(bin_size) AS source, bin_ts, open, high, low, close, volume
  FROM asset_returns WHERE close > 0 AND isfinite(close)
  QUALIFY row_number() OVER (PARTITION BY upper(trim(asset)), lower(bin_size), bin_ts ORDER BY ingested_at DESC, rec_id DESC) = 1
),
t(source, target, width) AS (
  VALUES ('1s', '5m', INTERVAL 5 MINUTE), ('1s', '1h', INTERVAL 1 HOUR), ('1s', '1d', INTERVAL 1 DAY),
         ('5m', '1h', INTERVAL 1 HOUR), ('5m', '1d', INTERVAL 1 DAY), ('1h', '1d', INTERVAL 1 DAY)
),
g AS (
  SELECT asset, source, target, time_bucket(width, bin_ts, TIMESTAMP '2000-01-01') AS start, count(*) AS bars,
         arg_min(open, bin_ts) AS open, max(high) FILTER (NOT isnan(high)) AS high, min(low) FILTER (NOT isnan(low)) AS low,
         arg_max(close, bin_ts) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM b JOIN t USING (source) GROUP BY ALL
)
SELECT asset, source, target, start AS bin_ts, bars, open, high, low, close, volume,
       close / lag(close) OVER (PARTITION BY asset, source, target ORDER BY start) - 1 AS ret
FROM g
"""

SCALER_DRIFT_REPORT_SQL = """
WITH o AS (
  SELECT model_id, created_at, meta FROM model_registry
  WHERE CASE WHEN json_valid(meta) AND NOT regexp_matches(meta, '(^|[^"A-Za-z0-9_])-?(NaN|Infinity)([^"A-Za-z0-9_]|$)')
             THEN json_type(meta) = 'OBJECT' AND len(json_keys(meta)) = len(list_distinct(json_keys(meta))) ELSE false END
),
m AS (
  SELECT model_id, created_at, upper(trim(meta->>'$.asset')) AS asset, lower(meta->>'$.bin_size') AS bin_size,
         CAST(meta->>'$.lo' AS DOUBLE) AS lo, CAST(meta->>'$.hi' AS DOUBLE) AS hi
  FROM o
  WHERE json_type(meta, '$.asset') = 'VARCHAR' AND json_type(meta, '$.bin_size') = 'VARCHAR' AND meta->>'$.feature_key' = 'Ret'
    AND json_type(meta, '$.lo') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND json_type(meta, '$.hi') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
),
b AS (
  SELECT upper(trim(asset)) AS asset, lower(bin_size) AS bin_size, bin_ts, ret FROM asset_returns
  QUALIFY row_number() OVER (PARTITION BY upper(trim(asset)), lower(bin_size), bin_ts ORDER BY ingested_at DESC, rec_id DESC) = 1
)
SELECT model_id, m.asset, m.bin_size, count(ret) AS n, count(*) FILTER (ret < lo) AS below, count(*) FILTER (ret > hi) AS above,
       min((ret - lo) / ((hi - lo) + 1e-12)) AS min_scaled, max((ret - lo) / ((hi - lo) + 1e-12)) AS max_scaled
FROM m LEFT JOIN b ON m.asset = b.asset AND m.bin_size = b.bin_size AND bin_ts >= created_at AND isfinite(ret)
GROUP BY ALL
"""
