"""Spelling variants: words that differ by one letter, found through a reduced alphabet."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.near_duplicates import likely
from seriesflow.llm.text import BASE, INVERSE, code_points, mixed
from seriesflow.session import ship_package, stored

#: Letters are hashed to so many symbols. Fewer of them give smaller neighbourhoods and more chance pairs to verify.
SYMBOLS = 8
#: Neighbours that a task holds at once.
BLOCK = 1 << 21
WORD = r"[A-Za-zÀ-ÿ]+"


def words(docs: DataFrame, least: int = 7) -> DataFrame:
    """Every run of Latin letters of at least ``least`` letters in each whole text, A-Z in lower case: ``doc_id`` and ``word``, one row per occurrence."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return runs.where(F.char_length("word") >= least).withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The reduced words, as symbols from 1 in one array, and their offsets."""
    points, offsets = code_points(words)
    return mixed(points.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1), offsets


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each reduced word as a number whose digits are its symbols, modulo 2**64."""
    for batch in batches:
        symbols, offsets = _symbols(batch.column("near"))
        place = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        power = np.cumprod(np.full(np.diff(offsets).max(initial=0) + 1, BASE, np.uint64))
        key = np.add.reduceat(symbols * power[place], offsets[:-1]) if len(symbols) else np.zeros(0, np.uint64)
        yield pa.record_batch([*batch.columns, pa.array(key.view(np.int64))], ["near", "near_n", "key"])


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``keys`` of all reduced words that one deleted, replaced or inserted symbol makes of each word's own, and of that itself.

    An edit moves the digits after it by one place or none.
    """
    for batch in batches:
        symbols, offsets = _symbols(batch.column("word"))
        sizes = np.diff(offsets)
        for size in np.unique(sizes):
            rows, step = np.flatnonzero(sizes == size), max(1, BLOCK // int(2 * size * SYMBOLS + 1))
            power = np.cumprod(np.full(size + 2, BASE, np.uint64))
            for some in (rows[k : k + step] for k in range(0, len(rows), step)):
                digit = symbols[offsets[some][:, None] + np.arange(size)]
                worth = digit * power[:size]
                upto = np.concatenate((np.zeros((len(some), 1), np.uint64), np.cumsum(worth, axis=1)), axis=1)
                whole, every = upto[:, -1:], np.arange(1, SYMBOLS + 1, dtype=np.uint64)
                deleted = upto[:, :-1] + (whole - upto[:, 1:]) * np.uint64(INVERSE)
                replaced = (whole - worth)[:, :, None] + power[:size, None] * every
                inserted = (upto + (whole - upto) * np.uint64(BASE))[:, :, None] + power[: size + 1, None] * every
                keys = np.concatenate((deleted, replaced.reshape(len(some), -1), inserted.reshape(len(some), -1)), axis=1)
                keys.sort(axis=1)
                new = np.concatenate((np.ones((len(some), 1), bool), keys[:, 1:] != keys[:, :-1]), axis=1)
                ends = np.concatenate(([0], np.cumsum(new.sum(1)))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[new].view(np.int64)))
                yield pa.record_batch([batch.column("word").take(pa.array(some)), lists], ["word", "keys"])


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter, in both directions: ``word``, ``near``, ``near_n``.

    ``counts`` has distinct words and their ``n``. Each word's letters become a few symbols. Words one letter apart are then equal or
    one symbol apart, so the one-symbol neighbourhood of a word holds all of them; the words that it meets are compared letter by letter.
    Before the join, a filter of fixed size drops most neighbours that no word has.
    """
    ship_package(counts.sparkSession)
    held = stored(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")).mapInArrow(_keys, "near string, near_n long, key long"), "reduced-words")
    around = counts.select("word").repartition("word").mapInArrow(_neighbourhoods, "word string, keys array<long>")
    asking = likely(around.select("word", F.explode("keys").alias("key")), held, "key")
    return asking.join(held, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to (``word``, ``root``). Each round doubles the length of the way."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if ways.where("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.drop("moved")


def variants(words: DataFrame, least: int = 7, copies: int = 2, times: int = 10) -> DataFrame:
    """Group the spellings of the ``word`` column, one row per occurrence.

    Returns every word of ``least`` letters and ``copies`` occurrences or more: ``word``, ``form`` (the most frequent word
    that differs by one letter, if it occurs ``times`` as often; ties go to the first in code-point order), ``root`` (where forms of forms end, the word itself
    without any), ``n`` occurrences, ``n_near`` words one letter apart and ``form_n`` occurrences of the form. Null words are left out; a table without words gives no rows.
    """
    counts = words.where(F.char_length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= copies)
    counts = stored(counts, "word-counts")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = counts.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= times * F.col("n"), -F.col("best.less")))
    judged = stored(judged.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"), "variants")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
