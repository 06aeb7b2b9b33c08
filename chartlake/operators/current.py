"""The current chart state: the stored bronze table with the delivery log applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.operators.latest import latest_per_key, newest_complete, split_null_keys
from chartlake.operators.merge import merge_split
from chartlake.schemas import BRONZE_COLUMNS, CHART_KEY, DELIVERY_COLUMNS, DELIVERY_SCHEMA


ORDER_COLUMNS = ("src_time", "src_file", "id")


def delivery_order(columns: Sequence[str] = DELIVERY_COLUMNS) -> list[str]:
    """Order of delivered rows: newer file time, then greater file name, then greater
    row id (as text).  Rows that tie on all three (a line delivered twice in one file,
    possibly with different values) are ordered by their remaining ``columns``, so the
    choice is the same in every run and every replay."""
    return [*ORDER_COLUMNS, *[c for c in columns if c not in ORDER_COLUMNS]]


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's JSON form: equal rows (nulls equal, NaN equal) give equal
    digests, and 32 bytes stand for a row.  Timestamps count to the
    microsecond, and -0.0 as 0.0."""
    doubles = {f.name for f in DELIVERY_SCHEMA if f.dataType == T.DoubleType()}
    value = lambda c: (F.col(c) + 0.0).alias(c) if c in doubles else F.col(c)
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.unhex(F.sha2(F.to_json(F.struct(*map(value, columns)), exact), 256))


def newest_deliveries(log: DataFrame) -> DataFrame:
    """Per complete chart-position key the newest delivered row; rows with a null key
    column all pass.  The columns of ``log`` are kept (it must hold the key and
    ``src_time``, ``src_file``, ``id``)."""
    return latest_per_key(log, CHART_KEY, delivery_order(log.columns))


def needed_columns(columns: Sequence[str] | None) -> list[str]:
    """Bronze columns a job needs plus the key and the row id, in bronze order."""
    if columns is None:
        return list(BRONZE_COLUMNS)
    want = set(columns) | set(CHART_KEY) | {"id"}
    return [c for c in BRONZE_COLUMNS if c in want]


def apply_deliveries(stored: DataFrame, log: DataFrame, with_action: bool = False,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Upsert the newest delivered row of each key into the stored bronze rows.

    Matched stored rows are replaced whole, unmatched deliveries are inserted, other
    stored rows (repeats included) stay.  Output: the 29 bronze columns (plus
    ``action`` when asked), or only the key, ``id`` and ``columns`` when given: both
    inputs are projected first, so the scans read and the shuffles move only those.
    """
    cols = needed_columns(columns)
    full, loose = split_null_keys(log.select(*cols, "src_file", "src_time"), CHART_KEY)
    newest = newest_complete(full, CHART_KEY, delivery_order(full.columns))
    return merge_split(stored.select(*cols), newest, loose, CHART_KEY, with_action=with_action)
