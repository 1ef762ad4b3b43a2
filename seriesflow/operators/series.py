"""Turning bar deliveries into ordered series.

A series is identified by key columns (for bars: ``asset`` and
``bin_size``) and ordered by a unique order column (``bin_ts``). The
operators here normalise keys, keep the latest revision of every bar and
number the rows of each series from 0 (``pos``) without ever putting a
whole series into one task: rows are first grouped into order-preserving
buckets of bounded size, each bucket is numbered locally, and a running sum
over the small per-bucket count table turns local numbers into positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAR_KEYS = ("asset", "bin_size")

#: Bars per position bucket. Positions are assigned inside buckets of about
#: this many bars, so no task ever holds more than one bucket of a series.
BUCKET_BARS = 4096


def normalize_bar_keys(bars: DataFrame) -> DataFrame:
    """Trim and upper-case ``asset``; lower-case ``bin_size``."""
    return bars.withColumn("asset", F.upper(F.trim(F.col("asset")))).withColumn(
        "bin_size", F.lower(F.col("bin_size"))
    )


def bin_seconds(bin_size: Column) -> Column:
    """Length of a bin such as ``5m`` or ``1d`` in seconds; null when unknown."""
    n = F.regexp_extract(bin_size, r"^\s*(\d+)\s*[a-zA-Z]+\s*$", 1)
    unit = F.lower(F.regexp_extract(bin_size, r"^\s*\d+\s*([a-zA-Z]+)\s*$", 1))
    scale = (
        F.when(unit == "s", 1)
        .when(unit == "m", 60)
        .when(unit == "h", 3600)
        .when(unit == "d", 86400)
        .when(unit == "w", 7 * 86400)
    )
    return F.when(n != "", n.cast("long") * scale)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp, time-zone free."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.floor(F.second(ts)).cast("long")
    )


def bar_bucket(ts: Column, bin_size: Column, bars: int = BUCKET_BARS) -> Column:
    """Order-preserving bucket of a bar: ``bars`` bins of its size per bucket."""
    width = F.coalesce(bin_seconds(bin_size), F.lit(86400)) * F.lit(bars)
    return F.floor(epoch_seconds(ts) / width).cast("long")


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    rank_cols: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """One row per ``key_cols``: the row with the greatest ``rank_cols`` tuple.

    Written as a max over a struct, so map-side partial aggregation
    collapses repeated and revised rows before the shuffle; a key with a
    huge number of copies costs one row per map task, not one task.
    """
    payload = [c for c in keep_cols if c not in key_cols and c not in rank_cols]
    best = F.max(F.struct(*[F.col(c) for c in rank_cols], *[F.col(c) for c in payload]))
    out = df.groupBy(*key_cols).agg(best.alias("_best"))
    return out.select(
        *key_cols, *[F.col(f"_best.{c}").alias(c) for c in list(rank_cols) + payload]
    )


def latest_bars(bars: DataFrame, keep_cols: Sequence[str] | None = None) -> DataFrame:
    """Normalise keys and keep, per (asset, bin_size, bin_ts), the latest revision.

    Latest means greatest ``ingested_at``, ties to the larger ``rec_id``.
    """
    cols = list(keep_cols) if keep_cols is not None else bars.columns
    norm = normalize_bar_keys(bars)
    return latest_per_key(norm, [*BAR_KEYS, "bin_ts"], ["ingested_at", "rec_id"], cols)


def valid_close(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def bar_values(bars: DataFrame) -> DataFrame:
    """Series values of raw bars: ``(asset, bin_size, bin_ts, value)``.

    Keys normalised, latest revision per bar, then bars whose close is null
    or NaN dropped. Zero closes are kept as values.
    """
    latest = latest_bars(bars, ["close"])
    return latest.where(valid_close(F.col("close"))).select(
        *BAR_KEYS, "bin_ts", F.col("close").alias("value")
    )


def bucket_offsets(counts: DataFrame, keys: Sequence[str], with_values: bool = True) -> DataFrame:
    """Per-bucket offsets from a small table of bucket totals.

    ``counts`` has the series ``keys``, ``_bucket`` and ``_cnt`` (and, with
    ``with_values``, ``_min``, ``_max`` and ``_last``, the bucket's last
    value). Adds ``_off`` (values in earlier buckets of the series),
    ``n_values`` and, with values, ``_prev_last`` (the previous bucket's last
    value), ``lo`` and ``hi`` (series minimum and maximum). The table has one
    row per bucket, so its windows over whole series stay small.
    """
    keys = list(keys)
    # With no series keys the bucket table is ordered as a whole.
    w_series = (Window.partitionBy(*keys) if keys else Window).orderBy("_bucket")
    w_before = w_series.rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys) if keys else Window.partitionBy()
    info = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w_before), F.lit(0)))
    info = info.withColumn("n_values", F.sum("_cnt").over(w_all))
    if with_values:
        info = (
            info.withColumn("_prev_last", F.lag("_last").over(w_series))
            .withColumn("lo", F.min("_min").over(w_all))
            .withColumn("hi", F.max("_max").over(w_all))
        )
    return info


def positions(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str | Sequence[str],
    bucket: Column | str,
    value_col: str | None = "value",
) -> DataFrame:
    """Add ``pos``: the row number (from 0) of each row within its series.

    ``bucket`` must never decrease as ``order_col`` grows within a series;
    it is an expression, or the name of a column ``df`` already has.
    Each bucket is numbered on its own (one window per bucket, so a long
    series is spread over many tasks); a running sum over the per-bucket
    counts supplies each bucket's offset. When ``value_col`` is given, the
    previous value in the series is added as ``prev``: within a bucket by
    ``lag``, and for a bucket's first row from the previous bucket's last value.
    Series totals ``n_values``, ``lo`` and ``hi`` (minimum and maximum of
    ``value_col``) come along from the same small table.
    """
    keys = list(key_cols)
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    last_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    # Both branches below start from the same bucketed rows (null buckets
    # dropped up front), so Spark computes them once and reuses the exchange.
    if isinstance(bucket, str):
        based = df if bucket == "_bucket" else df.withColumnRenamed(bucket, "_bucket")
    else:
        based = df.withColumn("_bucket", bucket)
    based = based.where(F.col("_bucket").isNotNull())
    for k in keys:
        based = based.where(F.col(k).isNotNull())
    rows = based
    w_local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(w_local))
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if value_col is not None:
        rows = rows.withColumn("_lag", F.lag(value_col).over(w_local))
        aggs += [
            F.max_by(F.col(value_col), last_key).alias("_last"),
            F.min(value_col).alias("_min"),
            F.max(value_col).alias("_max"),
        ]
    counts = based.groupBy(*keys, "_bucket").agg(*aggs)
    info = bucket_offsets(counts, keys, with_values=value_col is not None)
    info_cols = [*keys, "_bucket", "_off", "n_values"]
    if value_col is not None:
        info_cols += ["_prev_last", "lo", "hi"]
    out = rows.join(info.select(*info_cols), [*keys, "_bucket"])
    out = out.withColumn("pos", (F.col("_off") + F.col("_rn") - 1).cast("long"))
    if value_col is not None:
        out = out.withColumn(
            "prev", F.when(F.col("_rn") == 1, F.col("_prev_last")).otherwise(F.col("_lag"))
        )
    return out.drop("_bucket", "_rn", "_off", "_lag", "_prev_last")


def bar_series(bars: DataFrame, extra_keys: Mapping[str, Column] | None = None) -> DataFrame:
    """Positioned bar series from raw deliveries, with one full shuffle.

    Columns: asset, bin_size, the ``extra_keys`` columns, bin_ts, pos, value,
    prev, n_values, lo, hi. ``extra_keys`` split each series further by
    columns computed from the raw row (for example a train or test period
    from ``bin_ts``); each part is then numbered from 0 on its own.

    Bars are grouped by series and position bucket (``BUCKET_BARS`` bins)
    into a set of ``(bin_ts, ingested_at, rec_id, close)``. The set's partial
    aggregation collapses exact copies in every map task before the shuffle,
    so a bar delivered any number of times costs one row per map task, and a
    bucket holds a bounded number of bars however long its series is. Each
    bucket's sorted array then yields the latest revision of every bar
    (greatest ``ingested_at``, ties to the larger ``rec_id``), bars with a
    null or NaN close are dropped, and array positions number the bars
    within the bucket. Only the small per-bucket table is shuffled again,
    for the running offsets.
    """
    extra = dict(extra_keys or {})
    keys = [*BAR_KEYS, *extra]
    norm = normalize_bar_keys(bars)
    for name, c in extra.items():
        norm = norm.withColumn(name, c)
    norm = norm.withColumn("_bucket", bar_bucket(F.col("bin_ts"), F.col("bin_size"))).where(
        F.col("_bucket").isNotNull() & F.col("asset").isNotNull() & F.col("bin_size").isNotNull()
    )
    rec = F.struct("bin_ts", "ingested_at", "rec_id", "close")
    g = norm.groupBy(*keys, "_bucket").agg(F.sort_array(F.collect_set(rec)).alias("_all"))
    # Sorted ascending, a bar's latest revision is its last entry.
    n_all = F.size("_all")
    latest = F.filter(
        "_all",
        lambda x, i: (i == n_all - 1) | (F.element_at("_all", i + 2)["bin_ts"] != x["bin_ts"]),
    )
    kept = F.filter(latest, lambda x: x["close"].isNotNull() & ~F.isnan(x["close"]))
    b = g.select(
        *keys,
        "_bucket",
        F.transform(kept, lambda x: F.struct(x["bin_ts"].alias("bin_ts"), x["close"].alias("value"))).alias("_v"),
    ).where(F.size("_v") > 0)
    vals = F.transform("_v", lambda x: x["value"])
    counts = b.select(
        *keys,
        "_bucket",
        F.size("_v").cast("long").alias("_cnt"),
        F.array_min(vals).alias("_min"),
        F.array_max(vals).alias("_max"),
        F.element_at("_v", -1)["value"].alias("_last"),
    )
    info = bucket_offsets(counts, keys).select(
        *keys, "_bucket", "_off", "n_values", "_prev_last", "lo", "hi"
    )
    out = b.join(info, [*keys, "_bucket"]).select(
        *keys, "_v", "_off", "n_values", "_prev_last", "lo", "hi", F.posexplode("_v").alias("_i", "_e")
    )
    prev = F.when(F.col("_i") == 0, F.col("_prev_last")).otherwise(
        F.element_at("_v", F.col("_i"))["value"]
    )
    return out.select(
        *keys,
        F.col("_e")["bin_ts"].alias("bin_ts"),
        (F.col("_off") + F.col("_i")).cast("long").alias("pos"),
        F.col("_e")["value"].alias("value"),
        prev.alias("prev"),
        "n_values",
        "lo",
        "hi",
    )


def series_stats(values: DataFrame, key_cols: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Per series: ``n`` values, ``lo`` minimum and ``hi`` maximum (partial aggregation)."""
    return values.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, time-zone free."""
    whole = (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
    ) * 1_000_000
    return whole + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def wall_clock(t) -> Column:
    """A ``timestamp_ntz`` literal of a naive or UTC datetime, independent of the session time zone."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
