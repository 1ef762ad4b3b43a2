"""Scoring jobs for the last-value forecaster over the bar table.

The last-value forecaster predicts each window's label with the value
just before it, so its predictions need no model and no window arrays:
``p`` is the previous value carried by the positioned series. Scaling by
the series' bounds cancels out after unscaling, so scores are computed in
original units (``metric_mse`` and ``metric_batch_r2`` work in scaled units).
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.scaling import minmax_scale
from seriesflow.operators import metrics, series, windows
from seriesflow.plans.preparation import (
    BAR_SERIES_SQL,
    KEYS,
    TEST_START,
    TIME_STEP,
    VAL_FRACTION,
    bars,
    split_windows,
)


def last_value_windows(
    spark: SparkSession, root: str, time_step: int = TIME_STEP, val_fraction: float = VAL_FRACTION
) -> DataFrame:
    """Every window with its split, label ``y`` and last-value forecast ``p``."""
    return metrics.last_value_pairs(split_windows(spark, root, time_step, val_fraction))


def forecast_last_value(
    spark: SparkSession, root: str, time_step: int = TIME_STEP, val_fraction: float = VAL_FRACTION
) -> DataFrame:
    """Per series and split: windows, r2, MAPE and NRMSE of the last-value forecast."""
    s = metrics.score(last_value_windows(spark, root, time_step, val_fraction), [*KEYS, "split"])
    return s.select(*KEYS, "split", "n", "r2", "mape", "nrmse")


def _metric(spark: SparkSession, root: str, name: str) -> DataFrame:
    s = metrics.score(last_value_windows(spark, root), [*KEYS, "split"])
    return s.select(*KEYS, "split", "n", name)


def metric_r2(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of determination per series and split, original units."""
    return _metric(spark, root, "r2")


def metric_mape(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute percentage error per series and split, zero labels included."""
    return _metric(spark, root, "mape")


def metric_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error per series and split."""
    return _metric(spark, root, "rmse")


def metric_nrmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE over the series' full value range, per series and split."""
    return _metric(spark, root, "nrmse")


def metric_mse(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error in scaled units per series and split."""
    w = last_value_windows(spark, root)
    w = w.withColumn("y", minmax_scale("y", "lo", "hi")).withColumn("p", minmax_scale("p", "lo", "hi"))
    s = metrics.score(w, [*KEYS, "split"], lo=None, hi=None)
    return s.select(*KEYS, "split", "n", "mse")


def metric_batch_r2(spark: SparkSession, root: str, batch_size: int = 64) -> DataFrame:
    """Mean over a series' train mini-batches of the in-batch R² (epsilon 1e-7), scaled units."""
    w = last_value_windows(spark, root).where(F.col("split") == "train")
    w = w.withColumn("y", minmax_scale("y", "lo", "hi")).withColumn("p", minmax_scale("p", "lo", "hi"))
    w = windows.minibatch_ids(w, batch_size)
    per_batch = metrics.score(w, [*KEYS, "batch_id"], lo=None, hi=None, eps_r2=1e-7)
    return per_batch.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("batches"), F.avg("r2").alias("batch_r2")
    )


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each window's label next to its last-value prediction, paired by position."""
    w = last_value_windows(spark, root)
    return w.select(*KEYS, "pos", "split", "y", "p")


def forecast_by_bin_size(spark: SparkSession, root: str) -> DataFrame:
    """Per bin size: series with validation windows, their windows and mean validation r2."""
    s = metrics.score(
        last_value_windows(spark, root).where(F.col("split") == "val"), [*KEYS], lo=None, hi=None
    )
    return s.groupBy("bin_size").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("n").cast("long").alias("windows"),
        F.avg("r2").alias("mean_val_r2"),
    )


def metrics_report(
    spark: SparkSession,
    root: str,
    test_start: dt.datetime = TEST_START,
    time_step: int = TIME_STEP,
    val_fraction: float = VAL_FRACTION,
) -> DataFrame:
    """r2, MAPE and NRMSE for train, validation and a later test period, one row per metric.

    Bars before ``test_start`` are the train input (windows split into train
    and val), the rest the test input with its own positions. NRMSE uses the
    train input's range for every split; it is null for series without train
    input.
    """
    part = F.when(F.col("bin_ts") < series.wall_clock(test_start), F.lit("fit")).otherwise(
        F.lit("test")
    )
    pos = series.bar_series(bars(spark, root), {"part": part})
    fit = windows.with_split(pos.where(F.col("part") == "fit"), time_step, val_fraction)
    fit = fit.select(*KEYS, "split", "value", "prev")
    test = (
        pos.where((F.col("part") == "test") & (F.col("pos") >= time_step))
        .select(*KEYS, F.lit("test").alias("split"), "value", "prev")
    )
    # the fit part's own bounds, one row per series
    bounds = pos.where((F.col("part") == "fit") & (F.col("pos") == 0)).select(*KEYS, "lo", "hi")
    scored = metrics.score(
        metrics.last_value_pairs(fit.unionByName(test)).join(bounds, KEYS, "left"),
        [*KEYS, "split"],
    )
    stacked = scored.select(
        *KEYS,
        "split",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                    for m in ("r2", "mape", "nrmse")
                ]
            )
        ).alias("m"),
    )
    return stacked.select(*KEYS, "split", "m.metric", "m.value")


def long_series_windows(
    spark: SparkSession,
    root: str,
    asset: str = "VELQ-USD",
    bin_size: str = "1s",
    time_step: int = TIME_STEP,
    val_fraction: float = VAL_FRACTION,
) -> DataFrame:
    """Window counts and a checksum for one very long series, computed without gathering it.

    The checksum sums, over windows, the window's last value times its first
    value. Pairing position ``pos`` with ``pos - T`` is an equi-join on
    position, which hash-partitions the series across all tasks.
    """
    raw = bars(spark, root)
    # Stored bin sizes differ from the wanted one only in case, so the
    # spellings can be listed exactly; that IN filter reaches the Parquet scan.
    spellings = sorted({"".join(p) for p in itertools.product(*[(c.lower(), c.upper()) for c in bin_size])})
    raw = raw.where(F.col("bin_size").isin(spellings)).where(
        (F.upper(F.trim(F.col("asset"))) == asset) & (F.lower(F.col("bin_size")) == bin_size)
    )
    s = series.bar_series(raw).select("pos", "value")
    first = s.select((F.col("pos") + time_step).alias("pos"), F.col("value").alias("first"))
    agg = s.join(first, "pos", "left").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.coalesce(F.sum(F.col("value") * F.col("first")), F.lit(0.0)).alias("checksum"),
    )
    n, n_val, n_tr = windows.split_sizes_cols(F.col("n_values"), time_step, val_fraction)
    return agg.select("n_values", n.alias("n_windows"), n_tr, n_val, "checksum")


# Reference SQL (DuckDB dialect) for the scoring jobs; see preparation.py.

_SCORES = """
  count(*) AS n,
  1 - sum((y - p) * (y - p)) / (sum((y - ybar) * (y - ybar)) + 1e-12) AS r2,
  100 * avg(abs((y - p) / (y + 1e-12))) AS mape,
  sqrt(avg((y - p) * (y - p))) AS rmse,
  sqrt(avg((y - p) * (y - p))) / ((max(hi) - max(lo)) + 1e-12) AS nrmse
"""

_SCORED = "WITH" + BAR_SERIES_SQL + """,
scored AS (
  SELECT asset, bin_size, split, """ + _SCORES + """
  FROM (SELECT *, avg(y) OVER (PARTITION BY asset, bin_size, split) AS ybar FROM win)
  GROUP BY asset, bin_size, split
)
"""

FORECAST_LAST_VALUE_SQL = _SCORED + "SELECT asset, bin_size, split, n, r2, mape, nrmse FROM scored"
METRIC_R2_SQL = _SCORED + "SELECT asset, bin_size, split, n, r2 FROM scored"
METRIC_MAPE_SQL = _SCORED + "SELECT asset, bin_size, split, n, mape FROM scored"
METRIC_RMSE_SQL = _SCORED + "SELECT asset, bin_size, split, n, rmse FROM scored"
METRIC_NRMSE_SQL = _SCORED + "SELECT asset, bin_size, split, n, nrmse FROM scored"

METRIC_MSE_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, split, count(*) AS n, avg((zy - zp) * (zy - zp)) AS mse
FROM (SELECT *, (y - lo) / ((hi - lo) + 1e-12) AS zy, (p - lo) / ((hi - lo) + 1e-12) AS zp FROM win)
GROUP BY ALL
"""

METRIC_BATCH_R2_SQL = "WITH" + BAR_SERIES_SQL + """,
b AS (
  SELECT asset, bin_size, k // 64 AS batch_id,
         (y - lo) / ((hi - lo) + 1e-12) AS zy, (p - lo) / ((hi - lo) + 1e-12) AS zp
  FROM win WHERE split = 'train'
),
per AS (
  SELECT asset, bin_size, batch_id,
         1 - sum((zy - zp) * (zy - zp)) / (sum((zy - m) * (zy - m)) + 1e-7) AS r2
  FROM (SELECT *, avg(zy) OVER (PARTITION BY asset, bin_size, batch_id) AS m FROM b)
  GROUP BY ALL
)
SELECT asset, bin_size, count(*) AS batches, avg(r2) AS batch_r2 FROM per GROUP BY ALL
"""

ALIGN_PREDICTIONS_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, pos, split, y, p FROM win
"""

FORECAST_BY_BIN_SIZE_SQL = _SCORED + """
SELECT bin_size, count(*) AS series, CAST(sum(n) AS BIGINT) AS windows, avg(r2) AS mean_val_r2
FROM scored WHERE split = 'val' GROUP BY bin_size
"""

LONG_SERIES_WINDOWS_SQL = "WITH" + BAR_SERIES_SQL + """,
one AS (SELECT pos, value FROM ser WHERE asset = 'VELQ-USD' AND bin_size = '1s'),
agg AS (
  SELECT (SELECT count(*) FROM one) AS n_values,
         coalesce((SELECT sum(a.value * b.value) FROM one a JOIN one b ON b.pos = a.pos - 100), 0.0) AS checksum
),
sz AS (
  SELECT n_values, CAST(greatest(n_values - 100, 0) AS BIGINT) AS n_windows, checksum FROM agg
)
SELECT n_values, n_windows,
       greatest(1, n_windows - CAST(greatest(1, round_even(n_windows * CAST(0.1 AS DOUBLE), 0)) AS BIGINT)) AS n_tr,
       CAST(greatest(1, round_even(n_windows * CAST(0.1 AS DOUBLE), 0)) AS BIGINT) AS n_val,
       checksum
FROM sz
"""

METRICS_REPORT_SQL = """
WITH norm AS (
  SELECT upper(trim(asset)) AS asset, lower(bin_size) AS bin_size, bin_ts, close, ingested_at, rec_id
  FROM asset_returns
),
latest AS (
  SELECT * FROM norm
  QUALIFY row_number() OVER (PARTITION BY asset, bin_size, bin_ts ORDER BY ingested_at DESC, rec_id DESC) = 1
),
vals AS (
  SELECT asset, bin_size, bin_ts, close AS value,
         CASE WHEN bin_ts < TIMESTAMP '2024-07-01' THEN 'fit' ELSE 'test' END AS part
  FROM latest WHERE close IS NOT NULL AND NOT isnan(close)
),
ser AS (
  SELECT *, row_number() OVER w - 1 AS pos, lag(value) OVER w AS prev,
         count(*) OVER (PARTITION BY asset, bin_size, part) AS n_values
  FROM vals WINDOW w AS (PARTITION BY asset, bin_size, part ORDER BY bin_ts)
),
bounds AS (SELECT asset, bin_size, min(value) AS lo, max(value) AS hi FROM vals WHERE part = 'fit' GROUP BY ALL),
sized AS (
  SELECT *, CAST(greatest(1, round_even(n * CAST(0.1 AS DOUBLE), 0)) AS BIGINT) AS n_val
  FROM (SELECT *, CAST(greatest(n_values - 100, 0) AS BIGINT) AS n FROM ser)
),
win AS (
  SELECT asset, bin_size, value AS y, prev AS p,
         CASE WHEN part = 'test' THEN 'test'
              WHEN pos - 100 < greatest(1, n - n_val) THEN 'train' ELSE 'val' END AS split
  FROM sized WHERE pos >= 100
),
scored AS (
  SELECT asset, bin_size, split,
    1 - sum((y - p) * (y - p)) / (sum((y - ybar) * (y - ybar)) + 1e-12) AS r2,
    100 * avg(abs((y - p) / (y + 1e-12))) AS mape,
    sqrt(avg((y - p) * (y - p))) / ((max(hi) - max(lo)) + 1e-12) AS nrmse
  FROM (SELECT w.*, b.lo, b.hi, avg(y) OVER (PARTITION BY w.asset, w.bin_size, split) AS ybar
        FROM win w LEFT JOIN bounds b USING (asset, bin_size))
  GROUP BY ALL
)
SELECT asset, bin_size, split, 'r2' AS metric, r2 AS value FROM scored
UNION ALL SELECT asset, bin_size, split, 'mape', mape FROM scored
UNION ALL SELECT asset, bin_size, split, 'nrmse', nrmse FROM scored
"""
