"""Training-run results: validation, flattening, naming and picking the best run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import jsontext
from seriesflow.operators.series import epoch_micros


def run_stamp(prefix: Column | str, ts: Column) -> Column:
    """``prefix + '_' + yyyyMMdd_HHmmss`` of a UTC wall-clock time (microseconds dropped)."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(p, F.lit("_"), F.date_format(ts, "yyyyMMdd_HHmmss"))


def checked_results(results: DataFrame) -> DataFrame:
    """Add ``metrics_map`` (split -> metric -> double) and ``reason`` (null when valid)."""
    valid, value = jsontext.nested_number_map(F.col("metrics"))
    reason = F.when(F.col("model_dir").isNull(), F.lit("null model_dir")).when(
        ~valid, F.lit("invalid metrics")
    )
    return results.withColumn("metrics_map", value).withColumn("reason", reason)


def flatten_results(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: one row per (result, split, metric) of valid results; invalid ones with reason."""
    c = checked_results(results)
    rejected = c.where(F.col("reason").isNotNull()).select("result_id", "reason")
    good = c.where(F.col("reason").isNull())
    by_split = good.select("result_id", "model_dir", F.explode("metrics_map").alias("split", "m"))
    rows = by_split.select(
        "result_id", "model_dir", "split", F.explode("m").alias("metric", "value")
    )
    return rows, rejected


def leaderboard(results: DataFrame) -> DataFrame:
    """Per (asset, bin_size): the valid run with the best ``val.r2`` and the count of counted runs.

    Ties go to the earlier ``finished_at``, then the smaller ``result_id``;
    the pick is a max over a struct, so it aggregates partially map-side.
    """
    c = checked_results(results)
    c = c.withColumn("val_r2", F.col("metrics_map")["val"]["r2"])
    counted = c.where(F.col("reason").isNull() & F.col("val_r2").isNotNull())
    g = counted.groupBy("asset", "bin_size").agg(
        F.max(
            F.struct(
                F.col("val_r2"),
                (-epoch_micros(F.col("finished_at"))).alias("t"),
                (-F.col("result_id")).alias("r"),
                "result_id",
                "model_dir",
                "trainer",
            )
        ).alias("b"),
        F.count(F.lit(1)).alias("runs"),
    )
    return g.select(
        "asset", "bin_size", F.col("b.result_id").alias("result_id"),
        F.col("b.model_dir").alias("model_dir"), F.col("b.trainer").alias("trainer"),
        F.col("b.val_r2").alias("val_r2"), "runs",
    )
