"""Series preparation jobs over the bar table: scaling, windows, splits and batches.

Every job reads ``asset_returns`` and builds series the same way: keys
normalised (asset trimmed and upper-cased, bin_size lower-cased), the
latest revision of every bar (greatest ingested_at, then rec_id), bars
with a null or NaN close dropped, ``pos`` numbering the rest by bin_ts
and ``value`` the close.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.scaling import minmax_inverse, minmax_scale
from seriesflow.operators import scaling, series, windows
from seriesflow.sources.tables import read_table

KEYS = list(series.BAR_KEYS)
TIME_STEP = 100
VAL_FRACTION = 0.1
#: Bars before this instant form the train input, the rest the test input.
TEST_START = dt.datetime(2024, 7, 1)


def bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_returns")


def positioned(spark: SparkSession, root: str) -> DataFrame:
    return series.bar_series(bars(spark, root))


def minmax_fit(spark: SparkSession, root: str) -> DataFrame:
    """Scaler state per series: count, minimum and maximum of all values."""
    vals = series.bar_values(bars(spark, root))
    return scaling.minmax_fit(vals, KEYS)


def minmax_scale_job(spark: SparkSession, root: str) -> DataFrame:
    """Every series value scaled by its own series' minimum and maximum."""
    s = positioned(spark, root)
    return s.select(*KEYS, "pos", "value", minmax_scale("value", "lo", "hi").alias("z"))


def minmax_inverse_job(spark: SparkSession, root: str) -> DataFrame:
    """Scale, then map back to original units with the series' bounds."""
    s = positioned(spark, root)
    z = minmax_scale("value", "lo", "hi")
    return s.select(*KEYS, "pos", z.alias("z"), minmax_inverse(z, "lo", "hi").alias("restored"))


def apply_train_scaler(spark: SparkSession, root: str, test_start: dt.datetime = TEST_START) -> DataFrame:
    """Scale each series' test rows (from ``test_start`` on) with its train rows' bounds."""
    s = positioned(spark, root)
    is_train = F.col("bin_ts") < series.wall_clock(test_start)
    state = scaling.minmax_fit(s.where(is_train), KEYS)
    test = s.where(~is_train).select(*KEYS, "pos", "value")
    return scaling.apply_scaler(test, state, KEYS).select(*KEYS, "pos", "z")


def sliding_windows(spark: SparkSession, root: str, time_step: int = TIME_STEP) -> DataFrame:
    """All runs of ``T + 1`` consecutive values of every series, named by their last position."""
    return windows.sliding_windows(positioned(spark, root), KEYS, time_step)


def window_xy(spark: SparkSession, root: str, time_step: int = TIME_STEP) -> DataFrame:
    """Windows as inputs ``x`` (first ``T`` values) and one-step-ahead label ``y``."""
    w = windows.sliding_windows(positioned(spark, root), KEYS, time_step)
    return windows.window_xy(w, time_step)


def split_sizes(
    spark: SparkSession, root: str, time_step: int = TIME_STEP, val_fraction: float = VAL_FRACTION
) -> DataFrame:
    """Per series: window count and train and validation sizes."""
    vals = series.bar_values(bars(spark, root))
    counts = vals.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_values"))
    n, n_val, n_tr = windows.split_sizes_cols(F.col("n_values"), time_step, val_fraction)
    return counts.select(*KEYS, n, n_tr, n_val)


def split_windows(
    spark: SparkSession, root: str, time_step: int = TIME_STEP, val_fraction: float = VAL_FRACTION
) -> DataFrame:
    return windows.with_split(positioned(spark, root), time_step, val_fraction)


def train_val_split(
    spark: SparkSession, root: str, time_step: int = TIME_STEP, val_fraction: float = VAL_FRACTION
) -> DataFrame:
    """Each window labelled ``train`` (earliest ``n_tr``) or ``val``."""
    return split_windows(spark, root, time_step, val_fraction).select(*KEYS, "pos", "split")


def take_skip(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Each series row labelled ``take`` (first ``k``) or ``skip``."""
    return windows.take_skip(positioned(spark, root), k).select(*KEYS, "pos", "part")


def minibatch(
    spark: SparkSession,
    root: str,
    batch_size: int = 64,
    time_step: int = TIME_STEP,
    val_fraction: float = VAL_FRACTION,
) -> DataFrame:
    """Train windows grouped into consecutive batches: size and first and last label position."""
    tr = split_windows(spark, root, time_step, val_fraction).where(F.col("split") == "train")
    b = windows.minibatch_ids(tr, batch_size)
    return b.groupBy(*KEYS, "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos")
    )


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every series: first and last bar, bars present, bars expected and the longest gap.

    ``expected`` counts the bins from the first to the last bar at the
    series' bin size; ``missing = expected - bars``; ``max_gap`` is the
    largest number of empty bins between two consecutive bars. Consecutive
    bars are paired within position buckets, as everywhere else, so a long
    series is never gathered in one task.
    """
    vals = series.bar_values(bars(spark, root)).withColumn("t", series.epoch_seconds(F.col("bin_ts")))
    pos = series.positions(
        vals, KEYS, "bin_ts", series.bar_bucket(F.col("bin_ts"), F.col("bin_size")), value_col="t"
    )
    secs = series.bin_seconds(F.col("bin_size"))
    g = pos.groupBy(*KEYS).agg(
        F.min("bin_ts").alias("first_ts"),
        F.max("bin_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("bars"),
        F.max("lo").alias("_lo"),
        F.max("hi").alias("_hi"),
        F.max((F.col("t") - F.col("prev")) / secs - 1).alias("_gap"),
    )
    expected = (F.floor((F.col("_hi") - F.col("_lo")) / secs) + 1).cast("long")
    return g.select(
        *KEYS,
        "first_ts",
        "last_ts",
        "bars",
        expected.alias("expected"),
        (expected - F.col("bars")).alias("missing"),
        F.coalesce(F.col("_gap"), F.lit(0.0)).cast("long").alias("max_gap"),
    )


def epoch_shuffle(
    spark: SparkSession,
    root: str,
    seed: int = 7,
    epochs: int = 3,
    buffer: int = 10_000,
    time_step: int = TIME_STEP,
    val_fraction: float = VAL_FRACTION,
) -> DataFrame:
    """A seeded fresh order of every series' train windows for each epoch."""
    tr = split_windows(spark, root, time_step, val_fraction).where(F.col("split") == "train")
    return windows.epoch_order(tr, KEYS, range(epochs), seed, buffer)


# Reference SQL (DuckDB dialect) stating what the jobs above return. Tests
# run it over the same tables and compare. The series is written the plain
# way, with one window per whole series, which is fine for checking.
BAR_SERIES_SQL = """
norm AS (
  SELECT upper(trim(asset)) AS asset, lower(bin_size) AS bin_size, bin_ts, close, ingested_at, rec_id
  FROM asset_returns
),
latest AS (
  SELECT * FROM norm
  QUALIFY row_number() OVER (PARTITION BY asset, bin_size, bin_ts ORDER BY ingested_at DESC, rec_id DESC) = 1
),
vals AS (
  SELECT asset, bin_size, bin_ts, close AS value FROM latest
  WHERE close IS NOT NULL AND NOT isnan(close)
),
ser AS (
  SELECT asset, bin_size, bin_ts, value,
         CAST(row_number() OVER w - 1 AS BIGINT) AS pos,
         lag(value) OVER w AS prev,
         count(*) OVER (PARTITION BY asset, bin_size) AS n_values,
         min(value) OVER (PARTITION BY asset, bin_size) AS lo,
         max(value) OVER (PARTITION BY asset, bin_size) AS hi
  FROM vals
  WINDOW w AS (PARTITION BY asset, bin_size ORDER BY bin_ts)
),
sizes AS (
  SELECT asset, bin_size, n_values, n,
         CAST(greatest(1, round_even(n * CAST(0.1 AS DOUBLE), 0)) AS BIGINT) AS n_val
  FROM (SELECT DISTINCT asset, bin_size, n_values, CAST(greatest(n_values - 100, 0) AS BIGINT) AS n FROM ser)
),
win AS (
  SELECT s.*, s.pos - 100 AS k, z.n, z.n_val, greatest(1, z.n - z.n_val) AS n_tr,
         CASE WHEN s.pos - 100 < greatest(1, z.n - z.n_val) THEN 'train' ELSE 'val' END AS split,
         s.value AS y, s.prev AS p
  FROM ser s JOIN sizes z USING (asset, bin_size)
  WHERE s.pos >= 100
)
"""

MINMAX_FIT_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, count(*) AS n, min(value) AS lo, max(value) AS hi FROM vals GROUP BY ALL
"""

MINMAX_SCALE_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, pos, value, (value - lo) / ((hi - lo) + 1e-12) AS z FROM ser
"""

MINMAX_INVERSE_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, pos, z, z * (hi - lo) + lo AS restored
FROM (SELECT *, (value - lo) / ((hi - lo) + 1e-12) AS z FROM ser)
"""

APPLY_TRAIN_SCALER_SQL = "WITH" + BAR_SERIES_SQL + """,
fit AS (
  SELECT asset, bin_size, min(value) AS lo, max(value) AS hi FROM ser
  WHERE bin_ts < TIMESTAMP '2024-07-01' GROUP BY ALL
)
SELECT s.asset, s.bin_size, s.pos, (s.value - f.lo) / ((f.hi - f.lo) + 1e-12) AS z
FROM ser s JOIN fit f USING (asset, bin_size)
WHERE s.bin_ts >= TIMESTAMP '2024-07-01'
"""

SLIDING_WINDOWS_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, pos, w FROM (
  SELECT asset, bin_size, pos,
         list(value) OVER (PARTITION BY asset, bin_size ORDER BY pos ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS w
  FROM ser
) WHERE pos >= 100
"""

WINDOW_XY_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, pos, x, value AS y FROM (
  SELECT asset, bin_size, pos, value,
         list(value) OVER (PARTITION BY asset, bin_size ORDER BY pos ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS x
  FROM ser
) WHERE pos >= 100
"""

SPLIT_SIZES_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, n, greatest(1, n - n_val) AS n_tr, n_val FROM sizes
"""

TRAIN_VAL_SPLIT_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, pos, split FROM win
"""

TAKE_SKIP_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, pos, CASE WHEN pos < 50 THEN 'take' ELSE 'skip' END AS part FROM ser
"""

MINIBATCH_SQL = "WITH" + BAR_SERIES_SQL + """
SELECT asset, bin_size, CAST(k // 64 AS BIGINT) AS batch_id, count(*) AS n,
       min(pos) AS first_pos, max(pos) AS last_pos
FROM win WHERE split = 'train' GROUP BY ALL
"""

SERIES_GAPS_SQL = "WITH" + BAR_SERIES_SQL + """,
g AS (
  SELECT *, CASE bin_size WHEN '1d' THEN 86400 WHEN '1h' THEN 3600 WHEN '5m' THEN 300 WHEN '1s' THEN 1 END AS secs,
         epoch(bin_ts) - epoch(lag(bin_ts) OVER (PARTITION BY asset, bin_size ORDER BY bin_ts)) AS dt
  FROM ser
)
SELECT asset, bin_size, min(bin_ts) AS first_ts, max(bin_ts) AS last_ts, count(*) AS bars,
       CAST(floor((epoch(max(bin_ts)) - epoch(min(bin_ts))) / max(secs)) + 1 AS BIGINT) AS expected,
       CAST(floor((epoch(max(bin_ts)) - epoch(min(bin_ts))) / max(secs)) + 1 AS BIGINT) - count(*) AS missing,
       CAST(coalesce(max(dt / secs - 1), 0) AS BIGINT) AS max_gap
FROM g GROUP BY asset, bin_size
"""

EPOCH_SHUFFLE_SQL = "WITH" + BAR_SERIES_SQL + """,
ep AS (SELECT * FROM win, (SELECT CAST(range AS INTEGER) AS epoch FROM range(3)) e WHERE split = 'train')
SELECT asset, bin_size, epoch, pos,
       CAST((k // 10000) * 10000 + row_number() OVER (
         PARTITION BY asset, bin_size, epoch, k // 10000
         ORDER BY md5(concat_ws(':', '7', CAST(epoch AS VARCHAR), asset, bin_size, CAST(pos AS VARCHAR))), pos) - 1 AS BIGINT) AS "order"
FROM ep
"""
