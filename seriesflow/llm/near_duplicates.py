"""Near-duplicate documents: an LSH forest over MinHash signatures finds candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.components import components
from seriesflow.llm.text import SegmentHashes, ascii_lower, blocks, mixed, utf8, word_spans
from seriesflow.session import ship_package, stored

#: One sorted order for every STEP hashes of the signature; order t starts at hash t * STEP.
HASHES, STEP = 96, 6
#: Neighbours on either side that a text is compared with in each order.
REACH = 24
#: Bands of the signature for the search between groups. Texts that share 0.8 of their shingles share no band with a chance of 1e-10.
BANDS = 32
#: Texts with one band in common, and their shingles, that a task compares with as many others; more are dealt out in parts.
PART, PART_SHINGLES = 2048, 1 << 21
#: Texts of two groups are compared if their signatures agree in this much less than the similarity; 0.8 of shared shingles give less with a chance of 1e-7.
MARGIN = 0.22
#: Longer words get a hash of their own: sums of powers are the same for some pairs of long regular words.
LONG_WORD = 512
#: Size of the filter that keeps texts without candidates out of the second reading: 2 MB of bits.
FILTER_BITS = 24
_FACTORS = np.random.default_rng(2).integers(1 << 31, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all rows, and each row's offsets in them."""
    data, offsets = utf8(texts)
    data = ascii_lower(data)
    starts, ends, words = word_spans(data, offsets)
    hashes = SegmentHashes(data).of(starts, ends)
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[k] = int.from_bytes(blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest(), "little")
    counts = np.diff(words)
    each = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(each)))
    row = np.repeat(np.arange(len(counts)), each)
    start = np.arange(first[-1]) - first[row] + words[row]
    length = np.minimum(counts, width)[row]
    shingles = np.zeros(len(start), np.uint64)
    for k in range(width):
        used = k < length
        shingles[used] = mixed(shingles[used] * np.uint64(3) + hashes[start[used] + k])
    for a, b in zip(first[:-1], first[1:], strict=True):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.concatenate(([0], np.cumsum(new)))[first]


def _signed(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            sets, offsets = shingle_sets(batch.column("text"), width)
            sizes = np.diff(offsets)
            some = np.flatnonzero(sizes)
            node, signature = np.zeros(len(sizes), np.uint64), np.zeros((len(sizes), HASHES), np.uint8)
            if len(some):
                node[some] = mixed(np.add.reduceat(mixed(sets), offsets[some]))
                low = sets.astype(np.uint32)
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(low * factor, offsets[some])
                    signature[some, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
            packed = pa.Array.from_buffers(pa.binary(HASHES), len(sizes), [None, pa.py_buffer(signature.tobytes())]).cast(pa.binary())
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(node.view(np.int64)), packed], ["doc_id", "n_shingles", "node", "signature"])

    return run


def _neighbours(least: int, edges: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each row's likeliest partner among its neighbours in a sorted partition, if their signatures agree in ``least`` hashes.

    With ``edges``, also the first and last rows of the partition (without ``b``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows, first = np.zeros((0, HASHES + 1), np.uint8), np.zeros(0, np.int64), True

        def ends(k: np.ndarray, of: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(of), pa.nulls(len(k), pa.int64()), pa.nulls(len(k), pa.int32()), pa.array([x.tobytes() for x in k], pa.binary())], ["a", "b", "agree", "key"])

        for batch in batches:
            flat, offsets = utf8_bytes(batch.column("key"))
            new, more = flat.reshape(len(offsets) - 1, HASHES + 1), batch.column("node").to_numpy()
            if edges and first and len(new):
                yield ends(new[:REACH], more[:REACH])
                first = False
            old = len(keys)
            keys, rows = np.concatenate((keys, new)), np.concatenate((rows, more))
            found = [np.zeros((3, 0), np.int64)]
            for step in range(1, min(REACH + 1, len(keys))):
                start = max(old - step, 0)
                equal = keys[start : len(keys) - step] == keys[start + step :]
                agree = equal[:, 1:].sum(1, dtype=np.int64)
                near = start + np.flatnonzero(equal[:, 0] & (agree >= least))
                found.append(np.array([near, near + step, agree[near - start]]))
            one, two, agree = np.concatenate(found, axis=1)
            row, pair = np.concatenate((one, two)), np.tile(np.arange(len(one)), 2)
            order = np.lexsort((-agree[pair], row))
            chosen = np.unique(pair[order][np.unique(row[order], return_index=True)[1]])
            one, two, agree = one[chosen], two[chosen], agree[chosen]
            a, b = rows[one], rows[two]
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(agree.astype(np.int32)), pa.nulls(len(a), pa.binary())], ["a", "b", "agree", "key"])
            keys, rows = keys[-REACH:], rows[-REACH:]
        if edges and len(keys):
            yield ends(keys, rows)

    return run


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def candidates(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts (``a`` < ``b``): in each of the sorted signature orders, every text with its likeliest partner nearby.

    ``texts`` has ``node`` and ``signature``. In a crowded region the neighbours of a text share long prefixes with it, in
    an empty one short ones: the depth adapts to the region. A range sort deals
    out each order, so no region has to fit in one task; rows at the edges of the partitions
    are compared in a second, small pass.
    """
    least = int(HASHES * (similarity - 0.15))
    tree = F.explode(F.sequence(F.lit(0), F.lit(HASHES // STEP - 1))).alias("tree")
    key = F.expr(f"unhex(lpad(hex(tree), 2, '0')) || substring(signature, tree * {STEP} + 1) || substring(signature, 1, tree * {STEP})").alias("key")
    rows = texts.select("node", "signature", tree).select("node", key)
    schema = "a long, b long, agree int, key binary"
    pairs = stored(rows.repartitionByRange("key", "node").sortWithinPartitions("key", "node").mapInArrow(_neighbours(least, True), schema), "neighbours")
    edges = pairs.where("key is not null").select(F.col("a").alias("node"), "key").distinct()
    across = edges.repartition(F.substring("key", 1, 1)).sortWithinPartitions("key", "node").mapInArrow(_neighbours(least, False), schema)
    return stored(pairs.where("key is null").unionAll(across).where("a != b").groupBy("a", "b").agg(F.max("agree").alias("agree")), "candidates")


class _Cells:
    """The rows of one cell after the other, sorted by group, with the pairs of different groups that sizes and signatures allow."""

    NUMBERS = ("cell", "group", "node", "n_shingles", "band", "part", "inner")

    def __init__(self, batches: Iterator[pa.RecordBatch], similarity: float):
        self.batches, self.percent, self.least = batches, round(100 * similarity), int(HASHES * (similarity - MARGIN))

    def __iter__(self) -> Iterator[tuple[pa.Table, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]]:
        held: list[pa.RecordBatch] = []
        for batch in self.batches:
            if batch.num_rows:
                cells = batch.column("cell").to_numpy()
                for part in np.split(np.arange(len(cells)), np.flatnonzero(np.diff(cells)) + 1):
                    if held and held[-1].column("cell")[0].as_py() != cells[part[0]]:
                        yield self._cell(held)
                        held = []
                    held.append(batch.slice(part[0], len(part)))
        if held:
            yield self._cell(held)

    def _cell(self, held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        table = pa.Table.from_batches(held).combine_chunks()
        rows = np.array([table.column(c).to_numpy() for c in self.NUMBERS])
        return table, rows, self._pairs(rows, utf8_bytes(table.column("signature").combine_chunks())[0].reshape(-1, HASHES))

    def _pairs(self, rows: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each pair comes in the first band that its texts share."""
        _, group, _, size, band, part, inner = rows
        new = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
        two = new[np.searchsorted(new, np.arange(len(group)), side="right").clip(max=len(new) - 1)]  # the next group's first row
        one = np.flatnonzero(two < len(group))
        two = two[one]
        while len(one):
            near = 100 * np.minimum(size[one], size[two]) >= self.percent * np.maximum(size[one], size[two])
            near &= (inner[one] == 1) | (part[one] != part[two])
            x, y = one[near], two[near]
            equal = keys[x] == keys[y]
            enough = np.flatnonzero(equal.sum(1, dtype=np.int64) >= self.least)
            first = equal[enough].reshape(len(enough), BANDS, HASHES // BANDS).all(2).argmax(1)
            enough = enough[first == band[x[enough]]]
            if len(enough):
                yield x[enough], y[enough]
            two = two + 1
            on = two < len(group)
            one, two = one[on], two[on]


def _crowded(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows of each cell that have a possible partner in another group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, rows, pairs in _Cells(batches, similarity):
            some = np.zeros(rows.shape[1], bool)
            for x, y in pairs:
                some[x] = some[y] = True
            if some.any():
                yield from table.filter(pa.array(some)).combine_chunks().to_batches()

    return run


def _joining(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the groups of each cell, confirmed on the full sets: enough of them to join the groups, so fewer than there are groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, rows, pairs in _Cells(batches, similarity):
            _, group, node, *_ = rows
            flat, offsets = utf8_bytes(table.column("shingles").combine_chunks())
            sets = [flat[a:b].view(np.uint64) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            root = {int(g): int(g) for g in group}
            links = []

            def find(g: int, root: dict[int, int] = root) -> int:
                while root[g] != g:
                    root[g] = g = root[root[g]]
                return g

            for x, y in pairs:
                for a, b in zip(x.tolist(), y.tolist(), strict=True):
                    one, two = find(int(group[a])), find(int(group[b]))
                    if one != two and _overlap(sets[a], sets[b], round(100 * similarity)):
                        root[one] = two
                        links.append((min(node[a], node[b]), max(node[a], node[b])))
            yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def between_groups(texts: DataFrame, similarity: float, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that join all groups with texts that share ``similarity`` of their shingles, however crowded their region is.

    ``texts`` has ``node``, ``group``, ``n_shingles`` and ``signature``; ``sets_of`` gives the ``shingles`` of a table of nodes. Texts meet if they have a band of the
    signature in common. A band with many texts is cut into parts, and each two parts meet in a cell of their own. Signatures first tell which texts
    have a possible partner in another group; only those come back with their full sets. The pairs themselves never leave a cell.
    """
    width = HASHES // BANDS
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    bands = texts.select("node", "group", "n_shingles", "signature", band).select("node", "group", "n_shingles", "band", F.expr(f"xxhash64(band, substring(signature, band * {width} + 1, {width}))").alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    shared = stored(shared.select("key", F.greatest(F.ceil(F.col("n") / PART), F.ceil(F.col("shingles") / PART_SHINGLES)).alias("parts")), "bands")
    rows = bands.join(shared, "key").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cell = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell")
    rows = rows.select(cell, "group", "node", "n_shingles", F.col("band").cast("long").alias("band"), "part", (F.col("part") == F.col("other")).cast("long").alias("inner"))
    rows = rows.join(texts.select("node", "signature"), "node").select(*_Cells.NUMBERS, "signature")

    together = lambda some: some.repartition("cell").sortWithinPartitions("cell", "group")
    crowded = stored(together(rows).mapInArrow(_crowded(similarity), rows.schema), "crowded")
    full = crowded.join(sets_of(crowded.select("node").distinct()), "node").select(*_Cells.NUMBERS, "signature", "shingles")
    return stored(together(full).mapInArrow(_joining(similarity), "a long, b long"), "between")


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            sets, offsets = shingle_sets(batch.column("text"), width)
            some = np.flatnonzero(np.diff(offsets))
            nodes = mixed(np.add.reduceat(mixed(sets), offsets[some])).view(np.int64) if len(some) else np.zeros(0, np.int64)
            packed = [sets[offsets[k] : offsets[k + 1]].tobytes() for k in some]
            yield pa.record_batch([pa.array(nodes), pa.array(packed, pa.binary())], ["node", "shingles"])

    return run


def likely(rows: DataFrame, wanted: DataFrame, column: str, others: bool = False) -> DataFrame:
    """The rows whose ``column`` occurs in ``wanted``, and a few others, without a shuffle of ``rows``; with ``others`` exactly the rest.

    A filter of 2**FILTER_BITS bits, sent to every task as at most 2**(FILTER_BITS - 6) numbers of 64 bits however large
    ``wanted`` is. The fuller it gets, the more other rows pass; an exact join has to follow.
    """
    place = F.xxhash64(column).bitwiseAND((1 << FILTER_BITS) - 1)
    word, bit = F.shiftright(place, 6), F.expr("shiftleft(1L, int(place & 63))")
    marks = wanted.select(place.alias("place"), word.alias("word")).groupBy("word").agg(F.bit_or(bit).alias("bits"))
    placed = rows.select(F.struct("*").alias("row")).select("row", F.xxhash64(f"row.{column}").bitwiseAND((1 << FILTER_BITS) - 1).alias("place"))
    held = (F.shiftright("place", 6) == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0)
    return placed.join(F.broadcast(marks), held, "left_anti" if others else "left_semi").select("row.*")


def _overlap(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of all their members."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    at = np.searchsorted(y, x)
    both = int((y[np.minimum(at, len(y) - 1)] == x).sum())
    return 100 * both >= percent * (len(x) + len(y) - both)


def _confirmed(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("left"), batch.column("right"), strict=True)
            keep = [_overlap(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent) for x, y in sides]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles overlap by ``similarity`` (Jaccard) or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links lead to) and ``kept`` (true for that document) for every row.
    Words are runs without ASCII white space, A-Z in lower case. A text of
    fewer words is one shingle; a null or wordless text has none, keeps itself and is linked with
    nothing. Rows that repeat a doc_id are judged by their own texts. A row without
    doc_id is kept only if its group has no doc_id at all.

    Texts with equal sets become one node first, so copies cost one row each.
    Each node's likeliest partner is checked on the full sets (as 64-bit hashes) first, which joins most
    groups; then texts of different groups are compared wherever a link could still join two groups.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_signed(width), "doc_id long, n_shingles long, node long, signature binary"), "signatures")
    texts = stored(signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature")), "texts")

    def sets_of(nodes: DataFrame) -> DataFrame:
        used = stored(nodes.join(texts.select("node", "doc_id"), "node"), "compared")
        read = likely(docs, used, "doc_id").select("text").mapInArrow(_sets(width), "node long, shingles binary")
        return stored(read.join(used.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sets")

    pairs = candidates(texts, similarity)
    ends = pairs.select("a", "b", "agree", F.explode(F.array("a", "b")).alias("end"))
    best = stored(ends.groupBy("end").agg(F.max(F.struct("agree", "a", "b")).alias("best")).select("best.a", "best.b").distinct(), "best")
    sets = sets_of(best.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    left, right = (sets.select(F.col("node").alias(end), F.col("shingles").alias(side)) for end, side in (("a", "left"), ("b", "right")))
    links = stored(best.join(left, "a").join(right, "b").mapInArrow(_confirmed(similarity), "a long, b long"), "links")
    grouped = texts.join(components(links), "node", "left").select("node", "n_shingles", "signature", F.coalesce("component", "node").alias("group"))
    groups = components(links.unionAll(between_groups(stored(grouped, "grouped"), similarity, sets_of)))

    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = nodes.join(least, "component").select("node", "component_id")
    linked = signed.where("n_shingles > 0").join(named, "node").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
