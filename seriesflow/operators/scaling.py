"""Min-max scaler state as a table, and applying it to series rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.scaling import minmax_scale


def minmax_fit(values: DataFrame, key_cols: Sequence[str], value_col: str = "value") -> DataFrame:
    """Scaler state per series: ``n``, ``lo`` and ``hi`` of every value (partial aggregation)."""
    return values.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value_col).alias("lo"),
        F.max(value_col).alias("hi"),
    )


def apply_scaler(
    rows: DataFrame, state: DataFrame, key_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Scale ``rows`` with a fitted state table; rows of series without state are dropped.

    The state table has one row per series, so the join is a small-side
    join; AQE turns it into a broadcast when its measured size allows.
    """
    st = state.select(*key_cols, F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    out = rows.join(st, list(key_cols))
    return out.withColumn("z", minmax_scale(value_col, "_lo", "_hi")).drop("_lo", "_hi")
