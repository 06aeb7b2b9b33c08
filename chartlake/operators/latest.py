"""Newest row per key under a total order.

Rows whose key holds a null never match any other row, so they all pass through
unchanged.  The remaining rows are reduced with a ``max`` aggregate over one ordered
struct instead of a ranking window: the aggregate combines map-side, so a key that
carries a large share of all rows is still reduced in parallel before the shuffle
instead of being sorted in one task.  Columns named in the order stand in the struct
once, as rank and as value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions import any_null


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with a complete key, rows with a null in some key column)."""
    has_null = any_null(*keys)
    return df.where(~has_null), df.where(has_null)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per complete key, the row that is greatest under ``order`` (compared left
    to right, nulls lowest); keep every row whose key has a null.

    Rows still tied on ``order`` are interchangeable for the caller; the greatest under their
    other columns is kept.  The column order of ``df`` is preserved.
    """
    complete, partial = split_null_keys(df, keys)
    return newest_complete(complete, keys, order).unionByName(partial)


def newest_complete(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """:func:`latest_per_key` for rows whose keys hold no null."""
    # A struct compares left to right, and null fields rank below any value.
    ranked = [c if isinstance(c, str) else c.alias(f"_o{i}") for i, c in enumerate(order)]
    named = {*keys, *(c for c in order if isinstance(c, str))}
    newest = F.max(F.struct(*ranked, *[c for c in df.columns if c not in named])).alias("_row")
    return df.groupBy(*keys).agg(newest).select(
        *[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])
