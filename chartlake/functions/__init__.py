"""Column expressions used by every layer: credit lists, market lists, numeric
narrowing and name-based surrogate keys.  All are built-in Spark expressions, so they
stay inside the JVM and whole-stage code generation."""

from chartlake.functions.columns import (
    artist_list,
    market_list,
    narrow_to_int,
    narrow_to_long,
    name_uuid,
    any_null,
    utc_date,
)

__all__ = ["artist_list", "market_list", "narrow_to_int", "narrow_to_long", "name_uuid",
           "any_null", "utc_date"]
