"""The text operators over the stored tables: each job takes the session and the folder that holds ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import decontamination, language, lengths, main_text, mixing, near_duplicates, nearest, neighbours, personal_data, quality, repeated_text


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product of components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), F.when(sound, steps).alias("vector"))
    return nearest.top_k(vectors, F.col("id") % 50 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(_table(spark, tables, "pages"))


def quality_resampling(spark: SparkSession, tables: str) -> DataFrame:
    """How much likelier each document is a good text than junk or abuse, and whether the draw keeps it."""
    return quality.resampled(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats benchmark items, in runs of 13 words."""
    return decontamination.contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus's tokens under every context limit."""
    return lengths.context_limits(lengths.length_histogram(_table(spark, tables, "documents")))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that the corpus held before."""
    kept = repeated_text.without_repeats(_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables, "documents"), width=4)


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Copies of each document that mix the sources 5 : 2 : 1 into one and a half times the corpus."""
    return mixing.mixed_sources(_table(spark, tables, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language.held_out_languages(_table(spark, tables, "documents"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_spans(_table(spark, tables, "documents"))


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For every hundredth embedding, the ten others nearest to it, found along space-filling curves."""
    vectors = _table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, F.col("id") % 100 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
