"""Record files to train on: labelled daily examples for tabular models, and mixed windows of many series for a shared forecaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.operators import fitting, series
from seriesflow.plans.record_forecasts import SEQUENCE, file_sequences
from seriesflow.plans.records import read_records, write_records
from seriesflow.plans.selection import daily_returns
from seriesflow.session import scratch_path, stored
from seriesflow.sources.tables import read_table


def known_features(bars: DataFrame, instruments: DataFrame, days: int = 20) -> DataFrame:
    """Each daily return with what was known before it: ``asset, bin_ts, ret_1, abs_20, market_1, sector_1, Ret``.

    ``ret_1`` is the asset's return before, ``abs_20`` the mean size of its last ``days`` returns, ``market_1`` the mean return of all assets on the last earlier
    day that any asset has, and ``sector_1`` that of the asset's sector on the same day (null without a sector, or if none of it traded). Bars with
    fewer than ``days`` earlier ones are left out. Assets have one row a day at most, and the market one row in all, so each window fits in a task.
    """
    daily = stored(daily_returns(bars), "daily-returns")
    own = Window.partitionBy("asset").orderBy("bin_ts")
    last = own.rowsBetween(-days, -1)
    rows = daily.select("asset", "bin_ts", "ret", F.lag("ret").over(own).alias("ret_1"), F.avg(F.abs("ret")).over(last).alias("abs_20"), F.count("*").over(last).alias("earlier"))
    through = Window.orderBy("bin_ts")
    market = daily.groupBy("bin_ts").agg(F.avg("ret").alias("mean"))
    market = market.select("bin_ts", F.lag("bin_ts").over(through).alias("day_before"), F.lag("mean").over(through).alias("market_1"))
    sectors = instruments.groupBy("asset").agg(F.max("sector").alias("sector")).where("sector is not null")
    in_sector = daily.join(sectors, "asset").groupBy(F.col("bin_ts").alias("day_before"), "sector").agg(F.avg("ret").alias("sector_1"))
    found = rows.where(F.col("earlier") == days).join(market, "bin_ts").join(sectors, "asset", "left").join(in_sector, ["day_before", "sector"], "left")
    return found.select("asset", "bin_ts", "ret_1", "abs_20", "market_1", "sector_1", F.col("ret").alias("Ret"))


def feature_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write daily examples of all assets as GZIP record files and read them back."""
    rows = known_features(read_table(spark, root, "asset_returns"), read_table(spark, root, "instruments"))
    written = write_records(rows, folder or scratch_path(spark, "daily-examples"), compression="gzip")
    schema = "asset string, bin_ts string, ret_1 float, abs_20 float, market_1 float, sector_1 float, Ret float"
    return read_records(spark, written, schema, compression="gzip", allow_null="true")


def mixed_windows(sequences: DataFrame, shards: int, seed: int, time_step: int = 100) -> DataFrame:
    """Every window of every sequence, scaled by the sequence's bounds, with its place in one random order of all: ``shard, idx, series_id, pos, x, y``.

    Places are dealt out to the shards in turn, so their sizes differ by one at most. The order follows a hash of seed, series and position: windows are
    numbered within ranges of that hash, and a running sum over the ranges' counts joins them. Only the windows' labels are numbered. Their values, a hundred times as
    much, stay in the chunks that they are cut from until every window has its place.
    """
    cut = fitting.series_chunks(sequences, SEQUENCE, time_step).select("series_id", "start", F.col("values").cast("array<float>").alias("values"), "first_label", "last_label")
    chunks = stored(cut.withColumn("chunk_id", F.monotonically_increasing_id()), "window-chunks")
    labels = chunks.select("chunk_id", "series_id", F.explode(F.sequence("first_label", "last_label")).alias("label"))
    labels = labels.withColumn("at", F.xxhash64(F.lit(seed), "series_id", "label"))
    placed = series.positions(labels, [], ["at", "series_id", "label"], F.shiftright("at", 52), None)
    places = placed.groupBy("chunk_id").agg(F.sort_array(F.collect_list(F.struct("label", "pos"))).alias("places"))
    # Both sides have one row for each chunk, and the chunks' values take 4 bytes a window, so each task can hash its share of them.
    # Neighbouring windows then leave together; as they share most values, they compress well.
    held = places.join(chunks.select("chunk_id", "series_id", "start", "values").hint("shuffle_hash"), "chunk_id")
    windows = held.select("series_id", "start", "values", F.inline("places"))
    first = (F.col("label") - time_step - F.col("start") + 1).cast("int")
    x, y = F.slice("values", first, F.lit(time_step)), F.element_at("values", first + time_step)
    shard, idx = (F.col("pos") % shards).cast("int"), F.floor(F.col("pos") / shards).cast("long")
    return windows.select(shard.alias("shard"), idx.alias("idx"), "series_id", F.col("label").alias("pos"), x.alias("x"), y.alias("y"))


def window_shards(spark: SparkSession, root: str, folder: str | None = None, shards: int = 16, seed: int = 7) -> DataFrame:
    """Write the windows of all series' train files, mixed at random, as equally large GZIP record files and read them back.

    A series with a damaged train file has no windows; the file is listed in ``<folder>/quarantine``.
    """
    out = folder or scratch_path(spark, "window-shards")
    train = read_table(spark, root, "series_files").where("role = 'train'")
    windows = mixed_windows(file_sequences(train, f"{out}/quarantine"), shards, seed)
    dealt = windows.repartitionById(shards, F.col("shard")).sortWithinPartitions("idx").select("series_id", "pos", "x", "y")
    written = write_records(dealt, f"{out}/records", compression="gzip", arrays="native")
    schema = "file_index bigint, record_index bigint, series_id bigint, pos bigint, x array<float>, y float"
    back = read_records(spark, written, schema, compression="gzip", positions="true")
    return back.select(F.col("file_index").cast("int").alias("shard"), F.col("record_index").alias("idx"), "series_id", "pos", "x", "y")


# Reference SQL (DuckDB dialect) for the exported examples.
FEATURE_EXPORT_SQL = """
WITH b AS (
  SELECT upper(trim(asset)) AS asset, bin_ts, ret FROM asset_returns WHERE lower(bin_size) = '1d'
  QUALIFY row_number() OVER (PARTITION BY upper(trim(asset)), bin_ts ORDER BY ingested_at DESC, rec_id DESC) = 1
),
d AS (SELECT * FROM b WHERE ret IS NOT NULL AND isfinite(ret)),
r AS (
  SELECT *, lag(ret) OVER w AS ret_1, avg(abs(ret)) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS abs_20, row_number() OVER w AS k
  FROM d WINDOW w AS (PARTITION BY asset ORDER BY bin_ts)
),
m AS (SELECT bin_ts, avg(ret) AS mean FROM d GROUP BY bin_ts),
p AS (SELECT bin_ts, lag(bin_ts) OVER (ORDER BY bin_ts) AS day_before, lag(mean) OVER (ORDER BY bin_ts) AS market_1 FROM m),
i AS (SELECT asset, max(sector) AS sector FROM instruments GROUP BY asset),
s AS (SELECT bin_ts AS day_before, sector, avg(ret) AS sector_1 FROM d JOIN i USING (asset) WHERE sector IS NOT NULL GROUP BY ALL)
SELECT asset, CASE WHEN microsecond(bin_ts) % 1000000 = 0 THEN strftime(bin_ts, '%Y-%m-%d %H:%M:%S') ELSE strftime(bin_ts, '%Y-%m-%d %H:%M:%S.%f') END AS bin_ts,
       CAST(ret_1 AS FLOAT) AS ret_1, CAST(abs_20 AS FLOAT) AS abs_20, CAST(market_1 AS FLOAT) AS market_1, CAST(sector_1 AS FLOAT) AS sector_1, CAST(ret AS FLOAT) AS "Ret"
FROM r JOIN p USING (bin_ts) LEFT JOIN i USING (asset) LEFT JOIN s USING (day_before, sector)
WHERE k > 20
"""
