"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.text import blocks, code_points
from seriesflow.session import ship_package

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
_letters: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or 0 for anything but a letter."""
    if not _letters:
        codes = np.zeros(0x110000, np.uint32)
        for c in range(0x110000):
            if (x := chr(c)).isalpha():
                codes[c] = ord(low) if len(low := x.lower()) == 1 else c
        _letters.append(codes)
    return _letters[0]


def ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """A hashed n-gram for each order and place of the texts (BUCKETS where there is none), the rows' offsets and letter counts."""
    codes, offsets = code_points(texts)
    codes = _letter_codes()[codes]
    count = np.concatenate(([0], np.cumsum(codes > 0)))
    places = []
    for order in ORDERS:
        hashed, letters = np.full(len(codes), order, np.uint32), np.zeros(len(codes), bool)
        last = len(codes) - order + 1
        for k in range(order) if last > 0 else ():
            part = codes[k : last + k]
            hashed[:last] = (hashed[:last] ^ part) * np.uint32(0x01000193) + (part << np.uint32(7))
            letters[:last] |= part > 0
        hashed = ((hashed * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
        hashed[~letters] = BUCKETS
        for k in range(1, order):  # no n-gram reaches into the next text
            ends = offsets[1:] - k
            hashed[ends[ends >= offsets[:-1]]] = BUCKETS
        places.append(hashed)
    return places, offsets, np.diff(count[offsets])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in (b for whole in batches for b in blocks(whole, "text")):
        places, offsets, _ = ngrams(batch.column("text"))
        names, of = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        of = np.repeat(of, np.diff(offsets))
        for k, name in enumerate(names):
            mine = of == k
            total = totals.setdefault(str(name), np.zeros(BUCKETS + 1, np.int64))
            for hashed in places:
                total += np.bincount(hashed[mine], minlength=BUCKETS + 1)
    for name, total in totals.items():
        used = np.flatnonzero(total[:BUCKETS])
        yield pa.record_batch([pa.array([name] * len(used)), pa.array(used.astype(np.int32)), pa.array(total[used])], ["lang", "bucket", "n"])


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages named in ``lang`` and log P(n-gram | language), from all rows that have a text and a language.

    What reaches the driver is one count for each language and bucket, whatever the number of documents.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(_counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names, of = np.unique(counts["lang"].to_numpy().astype(str), return_inverse=True)
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"].to_numpy(), of] += counts["n"].to_numpy()
    return [str(x) for x in names], np.log(table / table.sum(0)).astype(np.float32) if len(names) else table.astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior, all languages equally likely before) to ``docs``, which has a ``text`` and no such columns.

    Texts that are null or without letters are ``und`` with score 0, as is every text if the model knows no language.
    """
    ship_package(docs.sparkSession)
    names, shared = model[0], docs.sparkSession.sparkContext.broadcast(np.vstack([model[1], np.zeros((1, len(model[0])), np.float32)]))
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            places, offsets, letters = ngrams(batch.column("text"))
            known = (letters > 0) & bool(names)
            total = np.zeros((len(letters), max(len(names), 1)))
            for hashed in places if names else ():
                for k in range(len(names)):
                    sums = np.concatenate(([0.0], np.cumsum(table[hashed, k], dtype=np.float64)))
                    total[:, k] += np.diff(sums[offsets])
            best = total.argmax(1)
            score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            pred = [names[k] if ok else "und" for k, ok in zip(best, known, strict=True)]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(pred, pa.string()), pa.array(np.where(known, score, 0.0))], [*kept, "lang_pred", "score"])

    return docs.mapInArrow(run, docs.drop("text").schema.add("lang_pred", "string").add("score", "double"))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict the language of all.

    Returns ``doc_id``, ``held_out`` (true for the quarter that nothing is learned
    from, chosen by a checksum of doc_id), ``lang_pred`` and ``score`` for every row. A row without doc_id is held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True)).alias("held_out")
    rows = docs.select("doc_id", "text", "lang", held_out)
    return predict(rows.select("doc_id", "held_out", "text"), fit(rows.where("not held_out")))
