"""Bronze to silver: one cleansed row per bronze row, nothing dropped or merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions import artist_list, market_list, narrow_to_int, narrow_to_long
from chartlake.schemas import BRONZE_COLUMNS, SILVER_INTS, SILVER_LONGS


def silver_transform(bronze: DataFrame) -> DataFrame:
    """Cleanse bronze rows in one projection.

    ``artist`` becomes the list ``artists`` (fifth column), ``available_markets`` an
    array of codes, the count columns 64-bit and the code columns 32-bit integers;
    every other column is copied unchanged.  Extra input columns are carried after
    the silver columns so that callers can keep ordering information.
    """
    def cleanse(c: str):
        if c == "artist":
            return artist_list("artist").alias("artists")
        if c == "available_markets":
            return market_list(c).alias(c)
        if c in SILVER_LONGS:
            return narrow_to_long(c).alias(c)
        if c in SILVER_INTS:
            return narrow_to_int(c).alias(c)
        return F.col(c)

    extra = [c for c in bronze.columns if c not in BRONZE_COLUMNS]
    return bronze.select(*[cleanse(c) for c in BRONZE_COLUMNS], *extra)
