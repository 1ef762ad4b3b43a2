"""Keeping a table of each bar's latest valid revision from a stream of deliveries, with a report of late revisions.

Deliveries arrive as files. Each micro-batch is cleaned (keys normalised, invalid bars dropped, latest revision
per bar within the batch) and appended to the bar table as partition ``batch_id=<n>``; reading the table takes each bar's
latest revision over all partitions. Beside it lies the report: for each day of deliveries, how many
rows revised a bar.

Late rows are never dropped: there is no watermark. The stream's checkpoint makes a restart resume where
it stopped. A micro-batch that runs again appends the same rows again, which changes neither the latest
revisions nor the report, whose repeated rows count once. Keep one checkpoint for each table, since it numbers the micro-batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.operators import series
from seriesflow.plans.loading import invalid_reason
from seriesflow.session import scratch_path
from seriesflow.sources.tables import ASSET_RETURNS, read_table

BAR = [*series.BAR_KEYS, "bin_ts"]
TABLE_COLUMNS = ["asset", "bin_size", "bin_ts", "rec_id", "close", "ret", "ingested_at"]
BATCH_ID = T.StructField("batch_id", T.LongType())
BARS = T.StructType([*(ASSET_RETURNS[c] for c in TABLE_COLUMNS), BATCH_ID])
REPORT = T.StructType([T.StructField("batch_date", T.DateType()), *(T.StructField(c, T.LongType()) for c in ("rows", "revisions", "old_revisions")), BATCH_ID])


def valid_bars(batch: DataFrame) -> DataFrame:
    """Deliveries with a known bin size and a price, with normalised keys."""
    return invalid_reason(series.normalize_bar_keys(batch)).where(F.col("reason").isNull())


def late_revisions(valid: DataFrame, earlier: DataFrame) -> DataFrame:
    """For each day of deliveries: rows, those that revise a bar, and those that revise one over a day old.

    All rows of a bar but its first are revisions, and the first is one too if ``earlier`` (bars of the micro-batches before) has the bar.
    So every row counts as a revision, less the first rows of new bars. Days are summed and first rows found before the shuffle,
    so a bar delivered any number of times costs each task one row.
    """
    end = F.col("bin_ts") + F.make_dt_interval(F.lit(1), F.lit(0), F.lit(0), series.bin_seconds(F.col("bin_size")))
    day, old = F.to_date("ingested_at").alias("batch_date"), (F.col("ingested_at") > end).cast("long")
    once = valid.select(*BAR, "ingested_at", "rec_id").distinct()
    rows = once.select(day, F.lit(1).alias("rows"), F.lit(1).alias("revisions"), old.alias("old_revisions"))

    known = earlier.dropna(subset=BAR).select(*BAR, F.lit(None).cast("timestamp_ntz").alias("ingested_at"), F.lit(True).alias("known"))
    bars = valid.select(*BAR, "ingested_at", F.lit(False).alias("known")).unionByName(known).groupBy(*BAR)
    undated = F.bool_or(~F.col("known") & F.col("ingested_at").isNull())  # such a row comes first
    firsts = bars.agg(F.when(~undated, F.min("ingested_at")).alias("ingested_at"), F.bool_or("known").alias("known"), F.bool_and("known").alias("absent"))
    less = [F.when(F.col("known"), 0).otherwise(-n).alias(name) for name, n in (("revisions", F.lit(1)), ("old_revisions", old))]
    new = firsts.where("not absent").select(day, F.lit(0).alias("rows"), *less)
    return rows.unionByName(new).groupBy("batch_date").agg(*(F.sum(c).alias(c) for c in ("rows", "revisions", "old_revisions")))


def _append(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").partitionBy("batch_id").parquet(path)


def upsert_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Add one micro-batch of raw deliveries to the bar table, and its days to the report.

    The bars come last: until they are written, readers see the table as it was.
    """
    number = F.lit(batch_id).cast("long").alias("batch_id")
    # Kept on disk, since the range, the report and the bars each go through the deliveries.
    valid = valid_bars(batch).select(*TABLE_COLUMNS).persist(StorageLevel.DISK_ONLY)
    try:
        first, last = valid.agg(F.min("bin_ts"), F.max("bin_ts")).first()
        if first is None:
            return
        # Most deliveries are recent bars, so this range spares most files of the table.
        span = F.col("bin_ts").between(series.wall_clock(first), series.wall_clock(last))
        earlier = batch.sparkSession.read.schema(BARS).parquet(f"{table_path}/bars").where((F.col("batch_id") < batch_id) & span)
        _append(late_revisions(valid, earlier).select("*", number), f"{table_path}/report")
        latest = series.latest_per_key(valid, BAR, ["ingested_at", "rec_id"], TABLE_COLUMNS)
        _append(latest.withColumn("ret", F.when(~F.isnan("ret"), F.col("ret"))).select(*TABLE_COLUMNS, number), f"{table_path}/bars")
    finally:
        valid.unpersist()


def start_bar_upserts(
    spark: SparkSession,
    source_folder: str,
    table_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``source_folder`` into ``table_path``; returns the StreamingQuery."""
    for name, columns in (("bars", BARS), ("report", REPORT)):  # so that both can be read before the first delivery
        _append(spark.createDataFrame([], columns), f"{table_path}/{name}")
    reader = spark.readStream.schema(ASSET_RETURNS).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    deliveries = reader.parquet(source_folder).select(*TABLE_COLUMNS)  # here, since Spark reads a micro-batch with all its columns
    writer = deliveries.writeStream.foreachBatch(lambda df, n: upsert_batch(df, n, table_path))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_bar_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Each bar's latest revision among the micro-batches so far."""
    bars = spark.read.schema(BARS).parquet(f"{table_path}/bars")
    return series.latest_per_key(bars, BAR, ["ingested_at", "rec_id"], TABLE_COLUMNS).select(*TABLE_COLUMNS)


def read_late_report(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows, revisions and revisions of bars over a day old, for each day of deliveries."""
    days = spark.read.schema(REPORT).parquet(f"{table_path}/report").distinct()
    return days.groupBy("batch_date").agg(*(F.sum(c).alias(c) for c in ("rows", "revisions", "old_revisions")))


def stream_deliveries(spark: SparkSession, deliveries: DataFrame, table_path: str, period: str = "quarter") -> None:
    """Stream stored deliveries into a bar table in the order in which they came in.

    The deliveries of one ``period`` (``day``, ``week``, ``month``, ``quarter`` or ``year``) after another land in a folder, and the stream is
    started anew from its checkpoint for each, as a scheduled job would. Rows without ``ingested_at`` count as the oldest.
    """
    day = F.to_date("ingested_at")
    starts = [row[0] for row in deliveries.select(day if period == "day" else F.trunc(day, period)).distinct().collect()]
    dates = sorted(x for x in starts if x is not None)
    came = F.col("ingested_at")
    slices = [came.isNull()] if None in starts else []
    for start, end in zip(dates, [*dates, None][1:], strict=True):
        since = came >= F.lit(start).cast("timestamp_ntz")
        slices.append(since if end is None else since & (came < F.lit(end).cast("timestamp_ntz")))
    folder = scratch_path(spark, "deliveries")
    for rows in slices or [F.lit(False)]:
        deliveries.where(rows).write.mode("append").parquet(folder)
        query = start_bar_upserts(spark, folder, table_path, f"{folder}-checkpoint")
        query.awaitTermination()


def returns_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored deliveries into a fresh bar table and return the table."""
    table = scratch_path(spark, "streamed-bars")
    stream_deliveries(spark, read_table(spark, root, "asset_returns"), table)
    return read_bar_table(spark, table)


def stream_late_report(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored deliveries into a fresh bar table and return its report of late revisions by day."""
    table = scratch_path(spark, "streamed-bars")
    stream_deliveries(spark, read_table(spark, root, "asset_returns"), table)
    return read_late_report(spark, table)


# Reference SQL (DuckDB dialect) for the jobs above.
RETURNS_STREAM_UPSERT_SQL = """
WITH n AS (
  SELECT upper(trim(asset)) AS asset, lower(bin_size) AS bin_size, bin_ts, rec_id, close, ret, ingested_at
  FROM asset_returns
),
v AS (
  SELECT * FROM n
  WHERE bin_size IN ('1d', '1h', '5m', '1s') AND close IS NOT NULL AND NOT isnan(close) AND close > 0
)
SELECT asset, bin_size, bin_ts, rec_id, close, CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret, ingested_at
FROM v
QUALIFY row_number() OVER (PARTITION BY asset, bin_size, bin_ts ORDER BY ingested_at DESC, rec_id DESC) = 1
"""

STREAM_LATE_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT upper(trim(asset)) AS asset, lower(bin_size) AS bin_size, bin_ts, rec_id, ingested_at
  FROM asset_returns
  WHERE lower(bin_size) IN ('1d', '1h', '5m', '1s') AND close > 0 AND NOT isnan(close)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY asset, bin_size, bin_ts ORDER BY ingested_at, rec_id) > 1 AS revises,
         ingested_at > bin_ts + INTERVAL 1 DAY + CASE bin_size WHEN '1d' THEN INTERVAL 1 DAY WHEN '1h' THEN INTERVAL 1 HOUR
           WHEN '5m' THEN INTERVAL 5 MINUTE ELSE INTERVAL 1 SECOND END AS old
  FROM d
)
SELECT CAST(ingested_at AS DATE) AS batch_date, count(*) AS rows, count(*) FILTER (revises) AS revisions,
       count(*) FILTER (revises AND old) AS old_revisions
FROM r GROUP BY ALL
"""
