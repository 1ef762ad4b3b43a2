"""A Merkle manifest of a corpus: one digest for all documents, and for each document the proof that it belongs to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.order import numbered
from seriesflow.session import stored

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*fields: Column) -> Column:
    """The digest of a document's fields, each with its length in bytes, so that no two documents read alike; ``-`` stands for null."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*(F.when(x.isNull(), "-").otherwise(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x)) for x in texts)), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to. It is the manifest's root only if the document is unchanged."""
    return F.aggregate(proof, node, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _grown(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (tree, place, many, node, row) and every tree's top node.

    On each level a parent's children are spread into ``fanout`` columns, one for each slot; the columns
    together give the parent's digest. Each level has a ``fanout``-th of the rows below.
    """
    levels, tops = [], [nodes.where("many = 1").select("tree", "node")]
    most = nodes.agg(F.max("many")).first()[0] or 0
    while most > 1:
        slot, child = F.col("place") % fanout, F.struct("node", *(["row"] if "row" in nodes.columns else []))
        parents = nodes.where("many > 1").groupBy("tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("many") / fanout).alias("many"))
        spread = parents.agg(*(F.max(F.when(slot == k, child)).alias(f"slot{k}") for k in range(fanout)))
        digest = F.sha2(F.concat_ws("", *(F.col(f"slot{k}.node") for k in range(fanout))), 256)
        levels.append(stored(spread.withColumn("node", digest), "manifest-level"))
        nodes = levels[-1].select("tree", "place", "many", "node")
        tops.append(nodes.where("many = 1").select("tree", "node"))
        most = -(-most // fanout)
    return levels, reduce(DataFrame.unionAll, tops)


def _proved(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The ``node``, ``row``, ``proof`` and ``top`` of each of the lowest ``nodes``; ``tops`` gives each tree's top and the proof from there on.

    Walks down the levels. A child's siblings are the slot columns of its parent without its own one.
    """
    above = None
    for parents in reversed(levels):
        known = parents.where("many = 1").join(tops, "tree")
        if above is not None:
            known = known.unionByName(parents.where("many > 1").join(above, ["tree", "place"]))
        slots = F.array(*(F.col(f"slot{k}") for k in range(fanout)))
        every = known.select("tree", "place", "top", "proof", F.transform(slots, lambda x: x["node"]).alias("nodes"), F.posexplode(slots).alias("slot", "child")).where("child is not null")
        beside = F.struct(F.array_join(F.slice("nodes", F.lit(1), F.col("slot")), "").alias("left"), F.array_join(F.slice("nodes", F.col("slot") + 2, F.lit(fanout)), "").alias("right"))
        proof = F.concat(F.array(beside), "proof").alias("proof")
        if parents is levels[0]:
            above = every.select("tree", "child.node", "child.row", "top", proof)
        else:
            above = every.select("tree", (F.col("place") * fanout + F.col("slot")).alias("place"), "top", proof)
    alone = nodes.where("many = 1").join(tops, "tree").select("tree", "node", "row", "top", "proof")
    return alone if above is None else alone.unionAll(above)


def manifest(docs: DataFrame, *carried: str, fanout: int = FANOUT) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf`` (its digest), ``subroot`` (its source's), ``root`` (the corpus's), ``proof``, and the ``carried`` columns.

    The documents of a source, by doc_id, are the leaves of its tree: each ``fanout`` nodes in a row have a
    parent, until one node is left. The trees of all sources, by name, hang under one root in the same way. ``proof`` holds, level by level,
    the digests on the ``left`` and ``right`` of the way up; with ``folded`` it shows later whether a document is still the same, without reading
    any other. Null fields have a sign of their own, null sources are one source, and come first like null doc_ids. Rows that repeat a document are leaves
    of their own. An empty table has no rows and no root. ``carried`` columns should be small.
    """
    rows = docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", leaf(*map(F.col, FIELDS)).alias("node"), F.struct(*carried).alias("carried") if carried else F.lit(None).cast("string").alias("carried"))
    leaves = numbered(rows, "tree", "doc_id", "node").select("tree", "place", "many", "node", F.struct("doc_id", "carried").alias("row"))
    levels, subroots = _grown(leaves, fanout)
    sources = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "node"), "tree", "row")
    upper, roots = _grown(sources, fanout)
    none = F.array().cast("array<struct<left:string,right:string>>").alias("proof")
    under = _proved(sources, upper, roots.select("tree", F.col("node").alias("top"), none), fanout)
    under = stored(under.select(F.col("row").alias("tree"), F.struct(F.col("node").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof"), "subroots")
    return _proved(leaves, levels, under, fanout).select("row.doc_id", F.col("node").alias("leaf"), "top.subroot", "top.root", "proof", *(F.col(f"row.carried.{x}").alias(x) for x in carried))
