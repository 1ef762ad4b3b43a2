"""Exact and near occurrences of benchmark phrases, found in a positional inverted index of the training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.session import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Letters and digits in runs, A-Z in lower case; every character beyond ASCII counts as a letter."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _UPPER.lower()), r"[\x00-/:-`{-\x7F]+"), "")


def windows(items: DataFrame, width: int) -> DataFrame:
    """Every run of ``width`` words of the items with the ids of its items; a shorter item is one run."""
    cut = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))).alias("first")
    runs = items.select("item_id", F.explode(F.array(words(F.col("text")))).alias("words")).where("size(words) > 0").select("item_id", "words", cut)
    phrases = runs.select("item_id", F.slice("words", F.col("first"), F.lit(width)).alias("words")).withColumn("phrase", F.array_join("words", " "))
    return phrases.groupBy("phrase").agg(F.first("words").alias("words"), F.collect_set("item_id").alias("items"))


def anchored(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add each phrase's two rarest terms in ``docs`` and their places in the phrase (once more the first, if it has one word)."""
    places = phrases.select("phrase", F.posexplode("words").alias("place", "term"))
    terms = stored(places.select("term").distinct(), "terms")
    counts = docs.select(F.explode(words(F.col("text"))).alias("term")).join(terms, "term").groupBy("term").count()
    rarest = Window.partitionBy("phrase").orderBy(F.coalesce("count", F.lit(0)), "place")
    ranked = places.join(stored(counts, "term-counts"), "term", "left").withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
    pair = ranked.groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("rank", "term", "place"))).alias("rare"))
    return phrases.join(pair.select("phrase", F.col("rare")[0].alias("one"), F.element_at("rare", -1).alias("two")), "phrase")


def candidates(docs: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """Where phrases may begin in documents: places at which their two rarest terms stand as far apart as in the phrase, give or take ``slop``."""
    terms = stored(phrases.select(F.explode(F.array("one.term", "two.term")).alias("term")).distinct(), "rare-terms")
    tokens = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))
    postings = stored(tokens.join(terms, "term"), "postings")

    def starts(which: str) -> DataFrame:
        rare = phrases.select("phrase", F.col(f"{which}.term").alias("term"), F.col(f"{which}.place").alias("place"))
        return postings.join(rare, "term").select("phrase", "doc_id", (F.col("position") - F.col("place")).alias("start"))

    one, two = starts("one").alias("one"), starts("two").alias("two")
    near = F.col("one.start") == F.col("two.start") if slop == 0 else F.abs(F.col("one.start") - F.col("two.start")) <= slop
    both = one.join(two, (F.col("one.phrase") == F.col("two.phrase")) & F.col("one.doc_id").eqNullSafe(F.col("two.doc_id")) & near, "left_semi")
    return both.distinct()


def matches(docs: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Occurrences of ``phrases`` (from ``windows``) in every document.

    Returns ``doc_id``, ``n_words`` and ``hits`` for each row of ``docs``: an array of
    (``start``, ``length``, ``items``, ``exact``). With ``slop`` over 0, places count too
    that hold all words of the phrase, in any order, within ``slop`` more words on either side.

    The index keeps postings only of the terms that are rarest in some phrase,
    by their counts over all documents. Their offset-adjusted lists are intersected, and what is
    left is compared word by word with the text. Texts that are null have no words; rows
    that repeat a doc_id are each judged by their own text.
    """
    docs = docs.select("doc_id", "text")
    phrases = stored(anchored(docs, stored(phrases, "phrases")), "anchored")
    found = candidates(docs, phrases, slop).join(phrases.select("phrase", "items", "words"), "phrase")
    found = stored(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", F.size("words").alias("length"), "items", "phrase", "words")).alias("found")), "found").withColumnRenamed("doc_id", "found_in")
    # explode keeps the optimizer from cutting the text into words anew for every candidate
    texts = docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select("doc_id", "found", F.explode(F.array(F.coalesce(words(F.col("text")), F.array().cast("array<string>")))).alias("words"))
    exact = lambda x: (x["start"] >= 0) & (F.array_join(F.slice("words", F.greatest(x["start"], F.lit(0)) + 1, x["length"]), " ") == x["phrase"])
    around = lambda x: F.slice("words", F.greatest(x["start"] - slop, F.lit(0)) + 1, x["length"] + 2 * slop)
    near = lambda x: exact(x) if slop == 0 else exact(x) | (F.size(F.array_except(x["words"], around(x))) == 0)
    hits = F.transform(F.filter(F.coalesce("found", F.array()), near), lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"), x["items"].alias("items"), exact(x).alias("exact")))
    return texts.select("doc_id", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))


def contamination(docs: DataFrame, items: DataFrame, width: int = 13, percent: int = 5) -> DataFrame:
    """How much of each document lies in ``width``-word runs of benchmark items.

    Returns for every row ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence), ``n_items``, ``items_sha256`` (of the found item ids, sorted as strings, comma-joined) and
    ``contaminated`` (hits make up ``percent`` of the words or more). Items without
    words match nothing; items without an id mark words but aren't listed; repeated ids count once.
    """
    hits = matches(docs, windows(items.select("item_id", "text"), width)).select("doc_id", "n_words", F.explode(F.array("hits")).alias("hits"))
    inside = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1))))).cast("long")
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda x: F.transform(x["items"], lambda y: y.cast("string"))))))
    found = hits.select("doc_id", "n_words", inside.alias("n_hit"), ids.alias("ids"))
    return found.select("doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"), F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"), ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"))
