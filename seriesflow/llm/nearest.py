"""Exact top-k search by inner product: a Voronoi join of queries and vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.session import ship_package, stored

#: At most so many pivots; vectors and queries meet in blocks of at most so many rows.
PIVOTS, BLOCK = 256, 4096


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, width)


def _packed(vectors: DataFrame) -> DataFrame:
    """Rows of one cell together in blocks of bounded size; a large cell is dealt out by id before it is packed."""
    size = vectors.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")
    groups = vectors.join(F.broadcast(size), "cell").groupBy("cell", part)
    return groups.agg(F.collect_list(F.struct("id", "vector")).alias("rows"))


def _dealt(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``cell``, the number of its nearest pivot, and its distance ``away``."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        for batch in batches:
            rows = _matrix(batch.column("vector"), centres.shape[1])
            square = (centres**2).sum(1)
            cell = (square - 2 * rows @ centres.T).argmin(1)
            away = np.sqrt(((rows - centres[cell]) ** 2).sum(1))
            yield pa.record_batch([batch.column("id"), batch.column("vector"), pa.array(cell.astype(np.int32)), pa.array(away)], ["id", "vector", "cell", "away"])

    return vectors.mapInArrow(run, "id long, vector array<double>, cell int, away double")


def _solved(pairs: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each block for each of its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(batch.num_rows):
                queries, rows = batch.column("queries")[place].values, batch.column("rows")[place].values
                ids, of = rows.field("id").to_numpy(), queries.field("id").to_numpy()
                order = np.argsort(ids, kind="stable")
                wanted, held = (_matrix(x.field("vector"), len(x.field("vector")[0])) for x in (queries, rows))
                scores = wanted @ held[order].T
                ids = ids[order]
                scores[of[:, None] == ids[None, :]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, best, 1)
                good = np.isfinite(found)
                yield pa.record_batch([pa.array(np.repeat(of, good.sum(1))), pa.array(ids[best][good]), pa.array(found[good].astype(np.int64))], ["query_id", "id", "score"])

    return pairs.select("queries", "rows").mapInArrow(run, "query_id long, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` that ``is_query`` marks, the k others with the highest inner product.

    ``vectors`` has ``id`` and ``vector``, whole numbers as doubles. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller
    id, and rows that share the query's id are no candidates. Null ids or vectors, and vectors with null or non-finite components or another
    number of them than most, take no part. Scores are exact while they stay below 2**53.

    Vectors fall into the cells of a few pivots. A query is first solved in its own cell, which gives it a
    score to beat. No vector of a cell can score more than query * pivot + |query| * radius, so the query is sent only to the cells where that bound reaches its score.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.col("count").desc(), "width").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    if width is None or width["width"] == 0:
        return empty
    usable = usable.where(F.size("vector") == width["width"]).select("id", "vector", is_query.alias("asks"))
    pivots = np.array([x["vector"] for x in usable.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()])
    dealt = stored(_dealt(usable.select("id", "vector"), np.unique(pivots, axis=0)), "cells")
    pivots = np.unique(pivots, axis=0)
    asks = usable.where("asks").select(F.col("id").alias("asked")).distinct()
    queries = stored(dealt.join(asks, F.col("id") == F.col("asked")).select("id", "vector", "cell"), "queries")
    blocks = stored(_packed(dealt), "blocks")
    radius = {x["cell"]: x["away"] for x in dealt.groupBy("cell").agg(F.max("away").alias("away")).collect()}

    asking = lambda some: _packed(some).select(F.col("cell").alias("to"), F.col("rows").alias("queries"))
    meet = lambda some: asking(some).join(blocks, F.col("to") == F.col("cell"))
    own = stored(_best(_solved(meet(queries), k), k), "own-cell")
    beat = own.where(F.col("rank") == k).select(F.col("query_id").alias("of"), F.col("score").alias("least"))
    shared = vectors.sparkSession.sparkContext.broadcast((pivots, np.array([radius.get(c, -1.0) for c in range(len(pivots))])))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, radii = shared.value
        for batch in batches:
            rows = _matrix(batch.column("vector"), centres.shape[1])
            most = rows @ centres.T + np.sqrt((rows**2).sum(1))[:, None] * radii
            least = batch.column("least").to_numpy(zero_copy_only=False).astype(float)
            least = np.where(np.isnan(least), -np.inf, least)
            reached = (most * (1 + 1e-9 * np.sign(most)) + 1e-6 >= least[:, None]) & (radii >= 0)
            reached[np.arange(len(rows)), batch.column("cell").to_numpy()] = False
            query, cell = np.nonzero(reached)
            yield pa.record_batch([batch.column("id").take(pa.array(query)), batch.column("vector").take(pa.array(query)), pa.array(cell.astype(np.int32))], ["id", "vector", "cell"])

    further = queries.join(beat, F.col("id") == F.col("of"), "left").select("id", "vector", "cell", "least").mapInArrow(reach, "id long, vector array<double>, cell int")
    found = own.select("query_id", "id", "score").unionAll(_solved(meet(stored(further, "sent")), k))
    return _best(found, k).select("query_id", "rank", "id", "score")
