"""Approximate nearest neighbours: vectors sorted along several shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.order import numbered
from seriesflow.session import ship_package, stored

#: Curves, and the projected axes and bits an axis of each.
CURVES, AXES, BITS = 8, 8, 6
#: Vectors that are compared at once.
BLOCK = 2048
#: Queries that are solved exactly to measure how far apart neighbours lie on the curves, and the share of their neighbours that the windows have to hold.
SAMPLE, RECALL = 256, 0.95


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (a row of whole numbers under 2**bits) on the Hilbert curve through all cells; axes times bits may be 63."""
    x, one = cells.T.astype(np.uint64), np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        half = np.uint64(1 << bit)
        for axis in range(len(x)):
            upper = x[axis] & half != 0
            turned = np.where(upper, half - one, (x[0] ^ x[axis]) & (half - one))
            x[axis] ^= np.where(upper, np.uint64(0), turned)
            x[0] ^= turned if axis else np.where(upper, turned, np.uint64(0))
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & np.uint64(1 << bit) != 0, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << one | (axis >> np.uint64(bit) & one)
    return place.astype(np.int64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _nearest(asked: np.ndarray, names: np.ndarray, held: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest ``held`` vectors of each ``asked`` one but itself, ties to smaller ids: their names, ids and exact distances."""
    rough = (asked**2).sum(1)[:, None] + (held**2).sum(1) - 2 * asked @ held.T
    rough[names[:, None] == ids[None, :]] = np.inf
    most = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    slack = 1e-9 * ((asked**2).sum(1) + (held**2).sum(1).max())
    query, row = np.nonzero((rough <= (most + slack)[:, None]) & np.isfinite(rough))
    away = np.sqrt(((asked[query] - held[row]) ** 2).sum(1))
    order = np.lexsort((ids[row], away, query))
    query, row, away = query[order], row[order], away[order]
    good = np.arange(len(query)) - np.searchsorted(query, query) < k
    return names[query[good]], ids[row[good]], away[good]


FOUND = "query_id long, id long, score double"


def _found(result: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x) for x in result], ["query_id", "id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _on_curves(vectors: DataFrame, width: int) -> DataFrame:
    """The place of every vector on each curve: ``curve``, ``at`` and ``id``. A curve has random axes and a random shift of its grid."""
    sample = np.array([x["vector"] for x in vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(4096).collect()], np.float64)
    pick, axes = np.random.default_rng(7), min(AXES, width)
    turns = [np.linalg.qr(pick.normal(size=(width, width)))[0][:, :axes] for _ in range(CURVES)]
    spread = [(sample @ turn).mean(0) for turn in turns], [(sample @ turn).std(0) * 6 + 1e-300 for turn in turns]
    shifts = pick.uniform(0, 0.5, (CURVES, axes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"))
            for curve, (turn, middle, wide, shift) in enumerate(zip(turns, *spread, shifts, strict=True)):
                cells = np.clip(((rows @ turn - middle) / wide + 0.5 + shift) / 1.5, 0, 1 - 2**-BITS)
                at = hilbert((cells * 2**BITS).astype(np.int64), BITS)
                yield pa.record_batch([pa.array(np.full(len(rows), curve, np.int32)), pa.array(at), batch.column("id")], ["curve", "at", "id"])

    return vectors.select("id", "vector").mapInArrow(run, "curve int, at long, id long")


def _window(vectors: DataFrame, queries: DataFrame, places: DataFrame, k: int) -> int:
    """How far from a query its window has to reach on either side, measured on SAMPLE queries that are compared with every vector."""
    asked = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    names, some = np.array([x["id"] for x in asked], np.int64), np.array([x["vector"] for x in asked], np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                yield _found(_nearest(some, names, _matrix(part.column("vector")), part.column("id").to_numpy(), k))

    true = stored(_best(vectors.select("id", "vector").mapInArrow(run, FOUND), k).select("query_id", "id"), "true-neighbours")
    near, far = places.select("curve", "id", "place"), places.select("curve", F.col("id").alias("query_id"), F.col("place").alias("from"))
    gaps = true.join(near, "id").join(far, ["query_id", "curve"]).groupBy("query_id", "id").agg(F.min(F.abs(F.col("place") - F.col("from"))).alias("gap"))
    return int(gaps.agg(F.expr(f"percentile_disc({RECALL}) WITHIN GROUP (ORDER BY gap)")).first()[0] or 0)


def _packed(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("curve", "block").agg(F.collect_list(F.struct("id", "vector")).alias(name))


def _solved(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(batch.column("asked"), batch.column("held"), strict=True):
                asked, held = asked.values, held.values
                yield _found(_nearest(_matrix(asked.field("vector")), asked.field("id").to_numpy(), _matrix(held.field("vector")), held.field("id").to_numpy(), k))

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each row of ``vectors`` (``id``, ``vector``) that ``is_query`` marks, about the k others at the smallest Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the exact distance; ties go to the smaller id, and rows that share the query's id are no candidates.
    Null ids or vectors, zero vectors, and vectors with null or non-finite components or another number of them than most, take no part.

    Every vector has a place on each of CURVES Hilbert curves through its projections. On each curve, the windows around the queries are searched, and
    the best of all curves are ranked by their exact distances. How wide the windows are is measured: they hold RECALL of the true neighbours of
    a sample of queries. So they stay narrow for vectors that lie in clusters or near a surface, and hold a large part of all rows if the vectors are random ones of many
    dimensions. Equal vectors are searched as one, and all of their rows can be found.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & sound)
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.col("count").desc(), "width").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    usable = usable.where(F.size("vector") == width["width"]).select(F.col("id").alias("row_id"), F.transform("vector", lambda x: x + 0).alias("vector"), is_query.alias("asks"))

    same = Window.partitionBy("vector").orderBy("row_id")
    distinct = stored(usable.groupBy("vector").agg(F.min("row_id").alias("id"), F.max("asks").alias("asks")), "distinct-vectors")
    members = usable.select("row_id", "vector").distinct().withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
    members = stored(members.join(distinct.select("vector", "id"), "vector").select("id", "row_id"), "members")
    asking = stored(usable.where("asks").select(F.col("row_id").alias("of"), "vector").distinct().join(distinct.select("vector", "id"), "vector").select("of", F.col("id").alias("query_id")), "asking")

    places = stored(numbered(_on_curves(distinct, width["width"]), "curve", "at", "id").select("curve", "place", "id"), "curves")
    queries = distinct.where("asks").select("id", "vector")
    if queries.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    reach = -(-_window(distinct, queries, places, k) // BLOCK)
    blocks = places.select("curve", "id", F.floor(F.col("place") / BLOCK).alias("block"))
    held = _packed(blocks.join(distinct.select("id", "vector"), "id"), "held")
    asked = _packed(blocks.join(queries, "id"), "asked").withColumn("block", F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach)))
    found = asked.join(held, ["curve", "block"]).select("asked", "held").mapInArrow(_solved(k), FOUND)
    found = stored(_best(found.distinct(), k).select("query_id", "id", "score"), "near-vectors")

    own = asking.select("query_id").distinct().select("query_id", F.col("query_id").alias("id"), F.lit(0.0).alias("score"))
    rows = found.unionAll(own).join(members, "id").select("query_id", F.col("row_id").alias("id"), "score")
    rows = stored(_best(rows, k + 1).select("query_id", "id", "score"), "near-rows")
    ranked = asking.join(rows, "query_id").where(F.col("id") != F.col("of")).select(F.col("of").alias("query_id"), "id", "score")
    return _best(ranked, k).select("query_id", "rank", "id", "score")
