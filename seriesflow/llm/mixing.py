"""Mix sources to target weights: entropy balancing gives document rates, which are rounded to whole copies."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.session import stored

#: Documents of one source and size are dealt to so many cells, so that no cell is as large as a group of copies.
CELLS = 64
NEWTON_STEPS = 60


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Share out ``share`` times all words by weight, at most ``most`` times a source's own; what is over goes to the others.

    ``sources`` has ``source`` and ``source_size``, one row each. They take the
    ``weights`` in turn, ordered by code point, null last. The full sources are those that reach their limit
    at the lowest level of words per weight, so one sorted pass finds the level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double")).withColumn("full", most * F.col("source_size"))
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rest = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = rest / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighed.withColumn("level", level).withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct(F.col("full") / F.col("weight"), "level"))).over(everything)["level"])
    return leveled.select("source", "source_size", F.least(F.col("full"), F.coalesce(F.col("level") * F.col("weight"), F.col("full"))).alias("target"))


def rates(sources: DataFrame) -> DataFrame:
    """Add ``rate``, how often a source's words are taken.

    Among all document rates that meet the targets, these are closest to 1 in
    entropy, each word counted. They are exp(multiplier) of the document's constraint; the dual is a sum over sources, so that
    Newton's method runs for every source by itself, where its row lies.
    """
    step = lambda x, _: x - 1 + F.col("target") / (F.col("source_size") * F.exp(x))
    multiplier = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    return sources.withColumn("rate", F.when(F.col("target") > 0, F.exp(multiplier)).otherwise(0.0))


def _extra(cells: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each cell are taken once more; what one cell's rounding misses goes to the next, shorter texts."""
    cells = cells.sort_values(["size", "cell"], ascending=[False, True])
    missing, extra = 0.0, np.zeros(len(cells), np.int64)
    for k, (size, n, part) in enumerate(zip(cells["size"], cells["n"], cells["part"], strict=True)):
        missing += size * n * part
        extra[k] = min(n, max(0, round(missing / size)))
        missing -= extra[k] * size
    return cells.assign(extra=extra)[["source", "size", "cell", "extra"]]


def mixed_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many copies of each document make the sources' words meet their targets.

    Returns for every row ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats counted). No
    document is taken more than ``most`` times. A null or wordless text has size 0
    and is taken as its source's rate rounds. Rows without a source are a source of their own.
    Which documents get the extra copy depends only on doc_id, so reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), cell.alias("cell")), "sizes")
    sources = rates(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most))
    sources = stored(sources.withColumn("rate", F.least("rate", F.lit(float(most)))).withColumn("whole", F.floor(F.col("rate") + 1e-9)).withColumn("part", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))), "sources")

    named = sources.withColumnRenamed("source", "name")
    cells = sized.where("size > 0").groupBy("source", "size", "cell").agg(F.count("*").alias("n"))
    extra = cells.join(named, F.col("source").eqNullSafe(F.col("name"))).select("source", "size", "cell", "n", "part").groupBy("source").applyInPandas(_extra, "source string, size long, cell int, extra long")
    extra = stored(extra, "extra").select(F.col("source").alias("of"), F.col("size").alias("of_size"), F.col("cell").alias("of_cell"), "extra")
    rank = F.row_number().over(Window.partitionBy("source", "size", "cell").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    ranked = sized.withColumn("rank", rank).join(named, F.col("source").eqNullSafe(F.col("name")))
    dealt = ranked.join(extra, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")) & (F.col("cell") == F.col("of_cell")), "left")
    copies = (F.col("whole") + (F.col("rank") <= F.coalesce("extra", F.lit(0))).cast("long")).alias("copies")
    return dealt.select("doc_id", "size", "source_size", "target", copies).withColumn("taken", F.col("size") * F.col("copies"))
