"""From raw documents to a training mixture in five stages, each written before the next one reads it.

Every stage takes (spark, docs, sf_dir), docs having the columns of the documents table, and
returns the documents it keeps; the last one adds how often each is taken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.decontamination import contamination
from seriesflow.llm.mixing import mixed_sources
from seriesflow.llm.near_duplicates import near_duplicates
from seriesflow.llm.personal_data import without_personal_data
from seriesflow.llm.quality import resampled
from seriesflow.session import stored


def _with(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], *columns: str) -> DataFrame:
    """Each document (as ``document``, so that no name clashes) with columns of its row in what ``judge`` returns, and the id that it was judged by (``of``).

    Texts without doc_id, and different texts that share one, are judged by ids of their own (a hash of both, over 2**62).
    """
    text = F.xxhash64("text")
    shared = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("shared")).agg(F.min(text).alias("low"), F.max(text).alias("high"))
    shared = stored(shared.where("low != high").select("shared"), "shared_ids")
    own = F.xxhash64("document.doc_id", "document.text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    rows = docs.select(F.struct("*").alias("document")).join(shared, F.col("document.doc_id") == F.col("shared"), "left")
    rows = rows.select("document", F.when(F.col("document.doc_id").isNull() | F.col("shared").isNotNull(), own).otherwise(F.col("document.doc_id")).alias("id"))
    results = judge(rows.select(F.col("id").alias("doc_id"), *(F.col("document")[c].alias(c) for c in docs.columns if c != "doc_id")))
    one = results.groupBy(F.col("doc_id").alias("of")).agg(*(F.max(c).alias(c) for c in columns))
    return rows.join(one, F.col("id") == F.col("of"))


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and abuse."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _with(docs, lambda rows: resampled(rows, labels), "kept").where("kept").select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document."""
    return _with(docs, near_duplicates, "kept").where("kept").dropDuplicates(["of"]).select("document.*")


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark items make up to a twentieth or more."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with(docs, lambda rows: contamination(rows, items), "contaminated").where("not contaminated").select("document.*")


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put marks in place of personal data; n_chars follows the new text."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for, and drop those taken no time."""
    return _with(docs.drop("n_copies"), mixed_sources, "copies").where("copies > 0").select("document.*", F.col("copies").alias("n_copies"))


STAGES = [
    ("quality", good_text),
    ("near_duplicates", one_of_each),
    ("decontamination", unseen_benchmarks),
    ("personal_data", no_personal_data),
    ("mixing", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
