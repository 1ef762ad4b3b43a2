"""Model registry operators: display names, substring search, upsert and latest models.

The registry is a table of ``model_id, name, framework, bytes, meta,
created_at``. Changes are applied in bulk: a batch of upserts becomes a
new snapshot (anti-join of the old records with the replaced ids, union
the new ones), never an in-place edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ["model_id", "name", "framework", "bytes", "meta", "created_at"]

#: Search keys are the first few characters of a term; longer terms are
#: checked against the whole text after the key join.
GRAM = 3


def display_name(name: Column, model_id: Column) -> Column:
    """The name shown for a model: ``name``, or ``model_id`` when the name is null."""
    return F.coalesce(name, model_id)


def _gram_at(text: Column, g: int):
    def at(i: Column) -> Column:
        return F.struct(F.lit(g).alias("glen"), F.substring(text, i, g).alias("gram"))

    return at


def _grams(text: Column) -> Column:
    """Distinct ``(glen, gram)`` pairs of a text: the empty string and every substring of 1..GRAM characters."""
    n = F.length(text)
    parts = [F.array(F.struct(F.lit(0).alias("glen"), F.lit("").alias("gram")))]
    for g in range(1, GRAM + 1):
        starts = F.when(n >= g, F.sequence(F.lit(1), n - g + 1)).otherwise(
            F.array().cast("array<int>")
        )
        parts.append(F.transform(starts, _gram_at(text, g)))
    return F.array_distinct(F.flatten(F.array(*parts)))


def substring_matches(
    texts: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Pairs of (text row, term row) where the term occurs in the text as a substring.

    Exact, case-sensitive, with no pattern characters. Written as an
    equi-join: every text is cut into its distinct substrings of up to
    ``GRAM`` characters, every term keyed by its first ``GRAM`` characters;
    candidates that share a key are then checked with ``contains``. The
    empty term keys on the empty string, which every text carries once.
    """
    t = texts.select("*", F.explode(_grams(F.col(text_col))).alias("_g")).select(
        "*", F.col("_g.glen").alias("_glen"), F.col("_g.gram").alias("_gram")
    ).drop("_g")
    q = terms.select(
        "*",
        F.least(F.length(F.col(term_col)), F.lit(GRAM)).alias("_glen"),
        F.substring(F.col(term_col), 1, GRAM).alias("_gram"),
    )
    joined = t.join(q, ["_glen", "_gram"])
    return joined.where(F.col(text_col).contains(F.col(term_col))).drop("_glen", "_gram")


#: Columns whose change makes a record count as replaced.
RECORD_COLUMNS = ["name", "framework", "bytes", "meta", "created_at"]


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between two registry snapshots, one row per ``model_id`` in either.

    ``change`` is ``inserted`` (only in ``new``), ``removed`` (only in
    ``old``), ``replaced`` (any record column differs, nulls compared as
    values) or ``unchanged``. Model bytes are compared by their SHA-256
    digest, so the join shuffles 32 bytes per model instead of the model.
    Columns a snapshot lacks (``name`` after an upsert) are compared as null.
    """

    def side(df: DataFrame, tag: str) -> DataFrame:
        cols = [F.col("model_id")]
        for c in RECORD_COLUMNS:
            v = F.col(c) if c in df.columns else F.lit(None)
            if c == "bytes":
                v = F.sha2(v.cast("binary"), 256)
            cols.append(v.cast("string").alias(f"{tag}_{c}") if c != "created_at" else v.alias(f"{tag}_{c}"))
        return df.select(*cols, F.lit(True).alias(f"{tag}_present"))

    j = side(old, "o").join(side(new, "n"), "model_id", "full_outer")
    same = F.lit(True)
    for c in RECORD_COLUMNS:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (
        F.when(F.col("o_present").isNull(), F.lit("inserted"))
        .when(F.col("n_present").isNull(), F.lit("removed"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    return j.select(
        "model_id",
        change.alias("change"),
        F.col("o_created_at").alias("old_created_at"),
        F.col("n_created_at").alias("new_created_at"),
    )
