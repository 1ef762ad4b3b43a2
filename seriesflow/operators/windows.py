"""Sliding windows, train/validation splits and mini-batches over positioned series.

A window of length ``T + 1`` is named by the position of its last value
(its label). A series of ``N`` values has ``max(0, N - T)`` windows, at
label positions ``T .. N-1``; window index ``k = pos - T``. The first
``n_tr`` windows are train and the rest validation, sized as

    n     = max(0, N - T)
    n_val = max(1, round_half_even(n * val_fraction))
    n_tr  = max(1, n - n_val)

All of this is arithmetic on ``pos`` and per-series totals, so it needs no
window function over a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per chunk when cutting windows that carry their values.
WINDOW_CHUNK = 4096


def split_sizes_cols(n_values: Column, time_step: int, val_fraction: float) -> list[Column]:
    """Columns ``n``, ``n_val`` and ``n_tr`` from a series length."""
    n = F.greatest(n_values - F.lit(time_step), F.lit(0)).cast("long")
    n_val = F.greatest(
        F.lit(1).cast("long"), F.bround(n.cast("double") * F.lit(float(val_fraction)), 0).cast("long")
    )
    n_tr = F.greatest(F.lit(1).cast("long"), n - n_val)
    return [n.alias("n"), n_val.alias("n_val"), n_tr.alias("n_tr")]


def with_split(
    series: DataFrame, time_step: int, val_fraction: float = 0.1, n_values_col: str = "n_values"
) -> DataFrame:
    """Keep window label rows (``pos >= T``) and label them ``train`` or ``val``.

    Adds ``widx`` (window index from 0), ``n``, ``n_val``, ``n_tr`` and ``split``.
    """
    n, n_val, n_tr = split_sizes_cols(F.col(n_values_col), time_step, val_fraction)
    out = series.where(F.col("pos") >= time_step)
    out = out.withColumn("widx", F.col("pos") - F.lit(time_step))
    out = out.withColumn("n", n).withColumn("n_val", n_val).withColumn("n_tr", n_tr)
    return out.withColumn(
        "split", F.when(F.col("widx") < F.col("n_tr"), F.lit("train")).otherwise(F.lit("val"))
    )


def sliding_windows(
    series: DataFrame,
    key_cols: Sequence[str],
    time_step: int,
    value_col: str = "value",
    chunk: int = WINDOW_CHUNK,
) -> DataFrame:
    """Every run of ``T + 1`` consecutive values as ``w`` (oldest first), named by ``pos``.

    Rows are cut into chunks of ``chunk`` positions; a row is also copied
    into the following chunks whose windows reach back to it (at most
    ``T / chunk + 1`` extra copies per row near a chunk's end). Each chunk is
    windowed on its own, so a long series spreads over many tasks.
    """
    keys = list(key_cols)
    home = F.floor(F.col("pos") / chunk).cast("long")
    last = F.floor((F.col("pos") + time_step) / chunk).cast("long")
    copies = series.select(
        *keys, "pos", value_col, F.explode(F.sequence(home, last)).alias("_chunk")
    )
    w = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("pos")
        .rowsBetween(-time_step, Window.currentRow)
    )
    out = copies.withColumn("w", F.collect_list(value_col).over(w))
    out = out.where(
        (F.col("_chunk") == F.floor(F.col("pos") / chunk).cast("long"))
        & (F.col("pos") >= time_step)
    )
    return out.select(*keys, "pos", "w")


def window_xy(windows: DataFrame, time_step: int) -> DataFrame:
    """Split each window into inputs ``x`` (first ``T`` values) and label ``y`` (last)."""
    cols = [c for c in windows.columns if c != "w"]
    return windows.select(
        *cols,
        F.slice("w", 1, time_step).alias("x"),
        F.element_at("w", time_step + 1).alias("y"),
    )


def take_skip(series: DataFrame, k: int) -> DataFrame:
    """Label each row ``take`` when among the first ``k`` of its series, else ``skip``."""
    return series.withColumn(
        "part", F.when(F.col("pos") < k, F.lit("take")).otherwise(F.lit("skip"))
    )


def minibatch_ids(train_windows: DataFrame, batch_size: int, rank_col: str = "widx") -> DataFrame:
    """Consecutive train windows share ``batch_id = rank div batch_size``; the last batch may be short."""
    return train_windows.withColumn(
        "batch_id", F.floor(F.col(rank_col) / batch_size).cast("long")
    )


def epoch_order(
    train_windows: DataFrame,
    key_cols: Sequence[str],
    epochs: Sequence[int],
    seed: int,
    buffer: int = 10_000,
    rank_col: str = "widx",
) -> DataFrame:
    """A seeded, fresh order of each series' train windows for every epoch.

    Windows fall into blocks of ``buffer`` consecutive ranks; blocks keep
    their order and windows are shuffled within a block by an MD5 hash of
    ``seed:epoch:keys:pos`` (reproducible in any engine). ``order`` runs from
    0 over the whole epoch: ``block * buffer + place in block``. Each block
    is ordered on its own, so no task sees more than ``buffer`` windows.
    """
    keys = list(key_cols)
    rows = train_windows.select(
        *keys, "pos", rank_col, F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch")
    )
    rows = rows.withColumn("_block", F.floor(F.col(rank_col) / buffer).cast("long"))
    h = F.md5(
        F.concat_ws(":", F.lit(str(seed)), F.col("epoch").cast("string"), *[F.col(k) for k in keys], F.col("pos").cast("string"))
    )
    w = Window.partitionBy(*keys, "epoch", "_block").orderBy(h, F.col("pos"))
    rows = rows.withColumn(
        "order", (F.col("_block") * buffer + F.row_number().over(w) - 1).cast("long")
    )
    return rows.select(*keys, F.col("epoch").cast("int").alias("epoch"), "pos", "order")
