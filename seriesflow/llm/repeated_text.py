"""Remove long byte strings that the corpus has held before, found by depth-limited radix passes over sampled suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.near_duplicates import likely
from seriesflow.llm.text import SegmentHashes, blocks, utf8
from seriesflow.session import ship_package, stored

#: A string counts as repeated if it has this many bytes; the first digit of a suffix has DIGIT of them.
LENGTH, DIGIT = 100, 50
REACH = LENGTH - DIGIT + 1


def _least(values: np.ndarray) -> np.ndarray:
    """The least of each REACH values in a row."""
    width = 1
    while 2 * width <= REACH:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - REACH + width], values[REACH - width :])


def _firsts(keys: tuple[np.ndarray, ...], order: tuple[np.ndarray, ...]) -> np.ndarray:
    """Which rows are the first of their key in ``order``; rows of a repeated doc_id share their place."""
    if not len(keys[0]):
        return np.zeros(0, bool)
    by = np.lexsort((*order[::-1], *keys))
    new = np.concatenate(([True], np.any([k[by][1:] != k[by][:-1] for k in keys], axis=0)))
    start = np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))
    first = np.zeros(len(by), bool)
    first[by] = np.all([x[by] == x[by][start] for x in order], axis=0)
    return first


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of windows that share a sampled suffix.

    Every window of LENGTH bytes holds REACH suffixes that are at least DIGIT long; the one whose first
    digit has the least hash stands for it. Equal windows choose alike, wherever they are. Of equal runs in a block only the first has to be
    compared with the rest of the corpus; the others are repeats already (``known``).
    """
    for batch in (b for whole in batches for b in blocks(whole, "text")):
        data, offsets = utf8(batch.column("text"))
        if len(data) < LENGTH:
            continue
        hashes = SegmentHashes(data)
        start = np.arange(len(data) - DIGIT + 1)
        digit = hashes.of(start, start + DIGIT)
        at = (_least((digit & np.uint64(0xFFFFFFFF00000000)) | start.astype(np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        sizes = np.diff(offsets)
        some = np.flatnonzero(sizes >= LENGTH)
        inside = np.zeros(len(at) + 2, np.int8)
        inside[offsets[some]] = 1
        np.add.at(inside, offsets[some + 1] - LENGTH + 1, -1)
        inside = np.cumsum(inside, dtype=np.int8)[: len(at)].astype(bool)
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | ~inside[:-1]
        new[offsets[some]] = True
        first = np.flatnonzero(inside & new)
        last = np.flatnonzero(inside & np.concatenate((new[1:] | ~inside[1:], [True])))
        row = np.searchsorted(offsets, first, "right") - 1
        doc = batch.column("doc_id").to_numpy()[row]
        key, content = digit[at[first]].view(np.int64), hashes.of(first, last + LENGTH).view(np.int64)
        place = first - offsets[row]
        known = ~_firsts((key, content), (doc, place))
        key, content = np.where(known, content ^ doc, key), np.where(known, place, content)  # spread; they meet nothing
        yield pa.record_batch([pa.array(x) for x in (key, content, doc, (place << 8 | (last - first)) << 1 | known)], ["digit", "content", "doc_id", "place"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last pass: every window of the runs that share a first digit but not the whole text, by its hash."""
    for batch in (b for whole in batches for b in blocks(whole, "text")):
        data, offsets = utf8(batch.column("text"))
        hashes = SegmentHashes(data)
        runs = batch.column("runs")
        count = np.diff(runs.offsets.to_numpy())
        place = runs.flatten().to_numpy() >> 1
        row = np.repeat(np.arange(len(count)), count)
        each = (place & 255) + 1
        of = np.repeat(np.arange(len(each)), each)
        start = (place >> 8)[of] + np.arange(len(of)) - (np.cumsum(each) - each)[of]
        row = row[of]
        fits = start + LENGTH <= np.diff(offsets)[row]
        start, row = start[fits], row[fits]
        doc = batch.column("doc_id").to_numpy()[row]
        window = hashes.of(offsets[row] + start, offsets[row] + start + LENGTH).view(np.int64)
        known = ~_firsts((window,), (doc, start))
        of = of[fits]
        new = np.ones(len(known), bool)  # known repeats of one run travel as one row
        new[1:] = ~(known[1:] & known[:-1] & (of[1:] == of[:-1]))
        at = np.flatnonzero(new)
        more = np.diff(np.append(at, len(known))) - 1
        window, doc, start, known = window[at], doc[at], start[at], known[at]
        yield pa.record_batch([pa.array(np.where(known, window ^ doc ^ start, window)), pa.array(doc), pa.array((start << 8 | more) << 1 | known)], ["window", "doc_id", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b for whole in batches for b in blocks(whole, "text")):
        data, offsets = utf8(batch.column("text"))
        rows = []
        for k, spans in enumerate(batch.column("spans")):
            text = data[offsets[k] : offsets[k + 1]]
            gone = np.zeros(len(text) + 1, np.int32)
            if spans.is_valid:
                packed = spans.values.to_numpy()
                np.add.at(gone, np.minimum(packed >> 8, len(text)), 1)
                np.add.at(gone, np.minimum((packed >> 8) + (packed & 255) + LENGTH, len(text)), -1)
            gone = np.cumsum(gone)[: len(text)] > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
        n, removed, runs, kept = zip(*rows, strict=True)
        yield pa.record_batch([batch.column("doc_id"), pa.array(n), pa.array(removed), pa.array(runs), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """All runs of repeated windows: ``doc_id`` and ``span``, the run's start * 256 + its number of windows - 1.

    A window is repeated if the same bytes start earlier, in a smaller doc_id or before in the same text.
    Pass one deals the sampled suffixes by their first digit; one that has its digit for itself is done, and so are equal runs. Only runs
    that go on differently are taken apart into windows, which the second pass compares to their full length.
    """
    suffixes = docs.mapInArrow(_suffixes, "digit long, content long, doc_id long, place long")
    same = Window.partitionBy("digit", "content").orderBy("doc_id", "place")
    digit = Window.partitionBy("digit")
    ranked = suffixes.withColumn("again", (F.rank().over(same) > 1) | (F.col("place") % 2 == 1)).withColumn("mixed", F.min("content").over(digit) != F.max("content").over(digit))
    runs = stored(ranked.where("again or mixed").select("doc_id", "place", "again"), "runs")
    open_runs = stored(runs.where("not again").groupBy("doc_id").agg(F.collect_list("place").alias("runs")), "open-runs").withColumnRenamed("doc_id", "run_in")
    windows = likely(docs, open_runs.select(F.col("run_in").alias("doc_id")), "doc_id").join(open_runs, F.col("doc_id") == F.col("run_in")).select("doc_id", "text", "runs").mapInArrow(_windows, "window long, doc_id long, place long")
    rank = F.rank().over(Window.partitionBy("window").orderBy("doc_id", "place"))
    later = windows.withColumn("again", (rank > 1) | (F.col("place") % 2 == 1)).where("again")
    return runs.where("again").select("doc_id", F.shiftright("place", 1).alias("span")).unionAll(later.select("doc_id", F.shiftright("place", 1).alias("span")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the bytes that lie in an earlier seen string of LENGTH bytes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes, which may begin or
    end inside a character) for every row. Null texts are empty, texts under LENGTH bytes stay whole. Rows without doc_id stay whole and aren't compared. Rows that
    repeat a doc_id count as one text; if their texts differ, what is repeated in one is cut from both.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    spans = stored(repeated_spans(docs.where("doc_id is not null")).groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "spans").withColumnRenamed("doc_id", "span_in")
    touched = spans.select(F.col("span_in").alias("doc_id"))
    whole = likely(docs, touched, "doc_id", others=True).withColumn("spans", F.lit(None).cast("array<long>"))  # most texts stay where they are
    cut = likely(docs, touched, "doc_id").join(spans, F.col("doc_id") == F.col("span_in"), "left").select("doc_id", "text", "spans")
    return whole.unionAll(cut).mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
