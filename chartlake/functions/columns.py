"""Scalar column expressions of the silver and gold layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set a JVM string trim removes from both ends.
_CONTROL_OR_SPACE = r"[\x00-\x20]"
_OUTER_SPACE = rf"\A{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def artist_list(text) -> Column:
    """Split a credit text into the ordered list of artist names.

    Text made only of commas gives an empty list.  Otherwise trailing commas are
    dropped, the text is split at every comma, and each element loses leading and
    trailing characters U+0000..U+0020.  Order, repeats and empty elements are kept;
    a null text gives a null list.
    """
    t = _col(text)
    parts = F.split(F.regexp_replace(t, r",+\z", ""), ",", -1)
    trimmed = F.transform(parts, lambda x: F.regexp_replace(x, _OUTER_SPACE, ""))
    return (F.when(t.isNull(), F.lit(None))
            .when(t.rlike(r"\A,+\z"), F.array().cast("array<string>"))
            .otherwise(trimmed))


def market_list(text) -> Column:
    """Turn list-like market text such as ``['AD', 'AE']`` into an array of codes.

    Brackets, single quotes and white space are removed, then the text is split at
    every comma keeping empty elements, so ``[]`` gives ``[""]``.
    """
    return F.split(F.regexp_replace(_col(text), r"[\[\]'\s]", ""), ",", -1)


def _narrow(x, lo: int, hi: int, typ: str) -> Column:
    # A double at or beyond a bound saturates; the bounds as doubles are exact powers
    # of two, so comparing with them is exact.
    x = _col(x)
    return (F.when(x.isNull(), F.lit(None).cast(typ))
            .when(F.isnan(x), F.lit(0).cast(typ))
            .when(x >= F.lit(float(hi)), F.lit(hi).cast(typ))
            .when(x <= F.lit(float(lo)), F.lit(lo).cast(typ))
            .otherwise(x.cast(typ)))


def narrow_to_long(x) -> Column:
    """Double to 64-bit integer: truncate toward zero, NaN to 0, saturate at the bounds."""
    return _narrow(x, -9223372036854775808, 9223372036854775807, "bigint")


def narrow_to_int(x) -> Column:
    """Double to 32-bit integer: truncate toward zero, NaN to 0, saturate at the bounds."""
    return _narrow(x, -2147483648, 2147483647, "int")


def name_uuid(name) -> Column:
    """Name-based version-5 UUID of a string, with no namespace.

    ``h`` is the lower-case hex SHA-1 of the UTF-8 bytes; the version nibble is set to
    5 and the variant bits to ``10``.  Equal strings give equal keys in every run, so
    artists and tracks share one key space.  Null gives null.
    """
    h = F.sha1(_col(name).cast("binary"))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-5"),
        F.substring(h, 14, 3), F.lit("-"),
        F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def any_null(*cols) -> Column:
    """True when any of the columns is null (such rows never match a key)."""
    return reduce(lambda a, b: a | b, [_col(c).isNull() for c in cols])


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
