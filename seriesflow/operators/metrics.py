"""Forecast scores per group, as one partial-then-final aggregation.

With ``e = y - p`` over the windows of a group:

    r2    = 1 - sum(e^2) / (sum((y - mean y)^2) + 1e-12)
    mape  = 100 * mean(|e / (y + 1e-12)|)      (epsilon on the signed label)
    rmse  = sqrt(mean(e^2))
    nrmse = rmse / ((hi - lo) + 1e-12)         (the series' range)
    mse   = mean(e^2)

``sum((y - mean y)^2)`` is ``var_pop(y) * n``, which Spark accumulates in
one pass; nothing needs the whole group at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-12


def _ratio_abs(e: Column, y: Column) -> Column:
    den = y + F.lit(EPS)
    return F.when(den == 0, F.lit(float("inf"))).otherwise(F.abs(e / den))


def score(
    df: DataFrame,
    group_cols: Sequence[str],
    y: str = "y",
    p: str = "p",
    lo: str | None = "lo",
    hi: str | None = "hi",
    eps_r2: float = EPS,
) -> DataFrame:
    """Per group: ``n``, ``sse``, ``r2``, ``mape``, ``rmse``, ``mse`` and (with bounds) ``nrmse``."""
    e = F.col(y) - F.col(p)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.var_pop(F.col(y)).alias("_var"),
        F.avg(_ratio_abs(e, F.col(y))).alias("_mape"),
    ]
    if lo is not None and hi is not None:
        aggs += [F.max(lo).alias("_lo"), F.max(hi).alias("_hi")]
    out = df.groupBy(*group_cols).agg(*aggs)
    out = out.withColumn("r2", 1 - F.col("sse") / (F.col("_var") * F.col("n") + F.lit(eps_r2)))
    out = out.withColumn("mape", F.col("_mape") * 100)
    out = out.withColumn("mse", F.col("sse") / F.col("n"))
    out = out.withColumn("rmse", F.sqrt(F.col("mse")))
    if lo is not None and hi is not None:
        out = out.withColumn(
            "nrmse", F.col("rmse") / ((F.col("_hi") - F.col("_lo")) + F.lit(EPS))
        )
    return out.drop("_var", "_mape", "_lo", "_hi")


def last_value_pairs(windows: DataFrame) -> DataFrame:
    """Label ``y`` and the last-value forecast ``p`` (the value before it) for each window."""
    return windows.withColumn("y", F.col("value")).withColumn("p", F.col("prev"))
