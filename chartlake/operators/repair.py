"""Rows whose fields slid one column to the right, because the line was split inside the artist text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, CHART_KEY
from chartlake.sources.landing import typed_text

CHARTS = ("top200", "viral50")
#: Columns whose value stands one column further right.  The others behind ``url`` are lost, since
#: what they held did not fit the type of the column it slid into.
SHIFTED = ("url", "region", "chart", "streams", "track_id", "popularity", "release_date",
           *BRONZE_COLUMNS[BRONZE_COLUMNS.index("af_danceability"):BRONZE_COLUMNS.index("af_time_signature")])
_UNTOUCHED = ("id", "title", "rank", "date")


def is_slid() -> Column:
    """Whether a bronze row slid: a link in ``region`` and a chart's name in ``trend``."""
    return F.coalesce(F.col("region").contains("://") & F.col("trend").isin(*CHARTS), F.lit(False))


def realigned(slid: DataFrame) -> DataFrame:
    """Put slid rows right: each value back in its column and type, the halves of the artist text
    joined by their comma, and columns whose value is lost null."""
    def value(name: str) -> Column:
        kind = BRONZE_SCHEMA[name].dataType
        if name in _UNTOUCHED:
            return F.col(name)
        if name == "artist":
            return F.concat(F.coalesce("artist", F.lit("")), F.lit(","), F.coalesce("url", F.lit("")))
        if name not in SHIFTED:
            return F.lit(None).cast(kind)
        source = BRONZE_COLUMNS[BRONZE_COLUMNS.index(name) + 1]
        text = BRONZE_SCHEMA[source].dataType.typeName() == "string"
        return typed_text(F.col(source), kind.simpleString()) if text else F.col(source).cast(kind)
    return slid.select(*[value(c).alias(c) for c in BRONZE_COLUMNS])


def repaired_rows(bronze: DataFrame) -> DataFrame:
    """The slid rows of ``bronze`` put right, repeats included, with ``held``: whether a row that
    did not slide has their chart position already."""
    fixed, keys = realigned(bronze.where(is_slid())), list(CHART_KEY)
    known = (bronze.where(~is_slid()).select(*keys).join(fixed.select(*keys).distinct(), keys, "left_semi")
             .distinct().withColumn("held", F.lit(True)))
    return fixed.join(known, keys, "left").select(*BRONZE_COLUMNS, F.coalesce("held", F.lit(False)).alias("held"))


def corrected(bronze: DataFrame, repaired: DataFrame) -> DataFrame:
    """``bronze`` without its slid rows and with the repaired ones whose position is free."""
    return bronze.where(~is_slid()).unionByName(repaired.where(~F.col("held")).drop("held"))
