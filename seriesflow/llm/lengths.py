"""Token counts of a corpus for every context limit, from an exact histogram of encoded lengths."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.text import blocks
from seriesflow.session import ship_package

#: How byte-level BPE vocabularies cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in longer runs than the pattern's search has room for.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def _count(text: str, encoding, whole) -> int:
    """The number of tokens of a text. The pattern takes a run of white space, but for a last character before other text, as one piece; ``whole`` encodes such pieces."""
    tokens = at = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += len(encoding.encode_ordinary(text[at : run.start()])) + len(whole.encode_ordinary(text[run.start() : end]))
        at = end
    return tokens + len(encoding.encode_ordinary(text[at:]))


def length_histogram(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Number of ``documents`` for each encoded length ``n_tokens``.

    ``ranks`` is a .tiktoken file on the driver; by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names. Whole texts are
    encoded; null and empty ones have length 0.
    """
    import tiktoken

    ship_package(docs.sparkSession)
    lines = Path(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    shared = docs.sparkSession.sparkContext.broadcast({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        whole = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=shared.value, special_tokens={})
        lengths: Counter[int] = Counter()
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            lengths.update(_count(text, encoding, whole) if text else 0 for text in batch.column("text").to_pylist())
        yield pa.record_batch([pa.array(lengths.keys(), pa.int64()), pa.array(lengths.values(), pa.int64())], ["n_tokens", "documents"])

    return docs.select("text").mapInArrow(run, "n_tokens long, documents long").groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each encoded length means as a context limit.

    For every length that occurs: ``documents`` of it, ``longer_documents`` and their ``longer_tokens`` (suffix sums), ``total_tokens`` of the
    corpus, ``truncated_tokens`` (the total if every text is cut at this length) and ``quantile``, the share of
    documents that fit. For a limit between two lengths, add (limit - length) * longer_documents to the truncated total of the
    shorter. The windows run over one row per length, not per document.
    """
    longer = Window.orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("documents")
    sums = histogram.select("n_tokens", "documents", F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("longer_documents"), F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("longer_tokens"), F.sum(tokens).over(whole).alias("total_tokens"), F.sum("documents").over(whole).alias("all"))
    cut = F.col("total_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")
    return sums.select("n_tokens", "documents", "longer_documents", "longer_tokens", "total_tokens", cut.alias("truncated_tokens"), (1 - F.col("longer_documents") / F.col("all")).alias("quantile"))
