"""Numbers for the rows of sorted groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.session import stored


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, each row's number from 0 in its ``group`` by ``order``, and ``many``, the group's number of rows.

    One range sort deals out all rows, so a large group is spread over many tasks; running sums over the few
    rows that count each partition's share of a group join the parts. Equal rows are numbered in any order and may be spread too.
    """
    keys = [group, *order, "_row"]
    ranged = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    held = stored(ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)), "sorted")
    shares = held.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shares = shares.select(group, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("many"))
    return held.join(shares, [group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")
