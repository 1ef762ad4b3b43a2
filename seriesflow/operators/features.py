"""Selecting feature rows: equality filters and column projection.

Filters are plain Column predicates, so Catalyst pushes them into the
Parquet scan (row-group skipping) and prunes unread columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, pairs: Mapping[str, Any] | None = None) -> DataFrame:
    """Rows equal to every ``column: value`` pair, compared exactly; no pairs keeps all rows.

    A null never equals anything, so rows with a null in a filtered column drop out.
    """
    out = df
    for name, value in (pairs or {}).items():
        out = out.where(F.col(name) == F.lit(value))
    return out


def filter_bin_size(df: DataFrame, bin_size: str) -> DataFrame:
    """Rows stored at exactly ``bin_size``; no resampling."""
    return filter_equals(df, {"bin_size": bin_size})


def select_columns(
    df: DataFrame, columns: Sequence[str], where: Mapping[str, Any] | None = None
) -> DataFrame:
    """Filter by ``where`` first (it may use dropped columns), then keep ``columns``."""
    return filter_equals(df, where).select(*columns)


def query_features(
    df: DataFrame, columns: Sequence[str], bin_size: str, where: Mapping[str, Any] | None = None
) -> DataFrame:
    """The feature query: rows at one bin size matching ``where``, projected to ``columns``."""
    return select_columns(filter_bin_size(df, bin_size), columns, where)
