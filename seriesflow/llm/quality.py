"""Quality classifier by importance resampling: how much likelier hashed n-grams make a text as target than as raw text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.text import SegmentHashes, ascii_lower, blocks, utf8, word_spans
from seriesflow.session import ship_package, stored

BUCKETS = 1 << 18
#: A text is in one language, so only part of the telling n-grams of all languages are open to each of its words.
OPEN = 0.5
_TAIL, _AGAIN = np.uint64(0x5555), 1


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, their rows, and the rows' word counts.

    Each word gives the n-gram that begins it and the one that ends it (marks
    included). A word said three times in a row gives one that is the same for all words.
    """
    data, offsets = utf8(texts)
    data = ascii_lower(data)
    starts, ends, words = word_spans(data, offsets)
    hashes, counts = SegmentHashes(data), np.diff(words)
    row = np.repeat(np.arange(len(counts)), counts)
    whole = hashes.of(starts, ends)
    again = np.flatnonzero((whole[2:] == whole[1:-1]) & (whole[1:-1] == whole[:-2]) & (row[2:] == row[:-2]))
    head, tail = hashes.of(starts, np.minimum(starts + 5, ends)), hashes.of(np.maximum(ends - 3, starts), ends) ^ _TAIL
    buckets = (np.concatenate((head, tail)) % np.uint64(BUCKETS)).astype(np.int64)
    return np.concatenate((buckets, np.full(len(again), _AGAIN))), np.concatenate((row, row, row[again])), counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For labelled target, junk and toxic texts, and for all texts: n-gram occurrences and documents that have the n-gram; bucket BUCKETS counts words and documents."""
    total = np.zeros((4, 2, BUCKETS + 1), np.int64)
    for batch in (b for whole in batches for b in blocks(whole, "text")):
        buckets, row, words = ngrams(batch.column("text"))
        once = np.unique(row * BUCKETS + buckets)
        labelled, junk, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("labelled", "junk", "toxic"))
        for k, of in enumerate((labelled & ~junk & ~toxic, junk, toxic & ~junk, np.ones(len(words), bool))):
            if not of.any():
                continue
            total[k, 0, :BUCKETS] += np.bincount(buckets[of[row]], minlength=BUCKETS)
            total[k, 1, :BUCKETS] += np.bincount((once % BUCKETS)[of[once // BUCKETS]], minlength=BUCKETS)
            total[k, :, BUCKETS] += words[of].sum(), of.sum()
    kind, bucket = np.nonzero(total[:, 1])
    yield pa.record_batch([pa.array(kind.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(total[kind, 0, bucket]), pa.array(total[kind, 1, bucket])], ["kind", "bucket", "n", "documents"])


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, certain: float = 5.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log ratios of the target's n-gram rates to those of junk, toxic and raw text, what each word adds, and how much commoner target texts are.

    Raw text is all of ``docs``, so that junk of a kind that no label shows counts too. Target texts have quality 1 and toxic 0; unwanted
    ones quality 0, or else toxic 1. These models use ``most_labels`` rows of ``labels`` at
    most, chosen by a hash of doc_id. An n-gram counts if the other texts have it more
    often than chance allows (``certain`` standard deviations); for all others the models agree. Labels
    without doc_id or with both labels null are left out.
    """
    ship_package(docs.sparkSession)
    few = labels.where("doc_id is not null and (quality is not null or toxic is not null)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    few = few.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 0, F.lit(False))).alias("junk"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(few), "doc_id", "left")
    rows = rows.select("text", F.col("junk").isNotNull().alias("labelled"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("junk", "toxic")))
    counts = rows.mapInArrow(_counted, "kind int, bucket int, n long, documents long").groupBy("kind", "bucket").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).toArrow()
    n = np.zeros((4, 2, BUCKETS + 1))
    for k, name in enumerate(("n", "documents")):
        n[counts["kind"].to_numpy(), k, counts["bucket"].to_numpy()] = counts[name].to_numpy()
    ratios, rest, prior = np.zeros((BUCKETS, 3), np.float32), np.zeros(3), np.zeros(3)
    clean, clean_words = n[0, :, :BUCKETS], max(n[0, 0, BUCKETS], 1)
    for k in (1, 2, 3):
        bad, words = n[k, :, :BUCKETS], max(n[k, 0, BUCKETS], 1)
        share = n[k, 1, BUCKETS] / max(n[0, 1, BUCKETS] + n[k, 1, BUCKETS], 1)
        expected = (clean[1] + bad[1]) * share
        spread = expected * (1 - share) if k == 3 else expected  # raw texts far outnumber target ones, whose few documents set the chance
        marks = (bad[1] - expected) / np.sqrt(spread + 0.5) > certain
        clean_rate, bad_rate = (clean[0] + 0.1) / clean_words, (bad[0] + 0.1) / words
        marks &= bad_rate > clean_rate
        ratios[marks, k - 1] = np.maximum(np.log(clean_rate / bad_rate), -6)[marks]
        prior[k - 1] = np.log((n[0, 1, BUCKETS] + 1) / (n[k, 1, BUCKETS] + 1))
        rest[k - 1] = OPEN * (bad_rate - clean_rate)[marks].sum()
    # Raw text holds the target texts too: one is likelier target than not if its weight is over 1 / (2 * their share).
    prior[2] = np.log(2 * (n[0, 1, BUCKETS] + 1) / (n[:3, 1, BUCKETS].sum() + 1))
    return ratios, rest, prior


def importance(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every row: the log ratio of target to raw text, raw text being all texts or an unwanted kind, whichever fits best.

    Null, empty and wordless texts have the weight of the classes' shares alone, as nothing speaks against them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, rest, prior = shared.value
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            buckets, row, words = ngrams(batch.column("text"))
            sums = [np.bincount(row, weights=ratios[buckets, k], minlength=len(words)) + words * rest[k] + prior[k] for k in range(3)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.min(sums, axis=0))], ["doc_id", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, log_weight double")


def largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column of finite numbers, by ever finer histograms; only counts reach the driver."""
    low, high, above = *rows.agg(F.min(column), F.max(column)).first(), 0
    while True:
        step = (high - low) / 4096
        if not low + step > low:
            return low
        bins = F.least(F.floor((F.col(column) - low) / step), F.lit(4095))
        counts = rows.where(F.col(column).between(low, high)).groupBy(bins.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for x in sorted(counts, key=lambda x: -x["bin"]):
            if above + x["n"] >= k:
                break
            above += x["n"]
        if x["low"] == x["high"]:
            return x["low"]
        low, high = x["low"], x["high"]


def drawn(weighed: DataFrame) -> DataFrame:
    """Add ``kept``: rows drawn without replacement, each next one in proportion to exp(``log_weight``).

    Those are the k largest sums of log weight and Gumbel noise; k is the number of documents likelier to be target than raw
    text. The noise depends on ``doc_id`` alone, so that reruns agree.
    """
    even = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(7)), 11) + 0.5) / float(1 << 53)
    rows = stored(weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(even))), "weights")
    k = rows.where("log_weight >= 0").count()
    least = largest(rows, "key", k) if k else float("inf")
    return rows.select("doc_id", "log_weight", (F.col("key") >= least).alias("kept"))


def resampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Draw the documents to keep, without replacement, in proportion to their importance.

    Returns ``doc_id``, ``log_weight`` and ``kept`` for every row. The noise of the draw (see ``drawn``) decides between texts of nearly equal
    importance; junk and abuse lie far below it.
    """
    return drawn(importance(docs, fit(docs, labels)))
