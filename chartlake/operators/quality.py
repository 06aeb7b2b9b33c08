"""Data-quality checks on delivered chart rows."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.functions import artist_list, utc_date
from chartlake.operators.current import row_digest
from chartlake.schemas import BRONZE_COLUMNS

CHARTS = ("top200", "viral50")
TRENDS = ("MOVE_UP", "MOVE_DOWN", "SAME_POSITION", "NEW_ENTRY")
UNIT_FEATURES = ("af_danceability", "af_energy", "af_speechiness", "af_acousticness",
                 "af_instrumentalness", "af_liveness", "af_valence")


def _outside(c: str, lo: float, hi: float) -> Column:
    """A present value that is NaN or outside [lo, hi]."""
    x = F.col(c)
    return x.isNotNull() & (F.isnan(x) | (x < lo) | (x > hi))


def validation_rules() -> list[tuple[str, Column]]:
    """(rule name, condition that breaks it), in reporting order.  Nulls pass
    except where a rule names them."""
    rank, chart = F.col("rank"), F.col("chart")
    return [
        ("bad_chart", chart.isNotNull() & ~chart.isin(*CHARTS)),
        ("bad_trend", F.col("trend").isNotNull() & ~F.col("trend").isin(*TRENDS)),
        ("bad_rank", rank.isNull() | (rank < 1) | (rank > 200)
         | ((chart == "viral50") & (rank > 50)).eqNullSafe(True)),
        ("null_date", F.col("date").isNull()),
        ("bad_track_id", F.col("track_id").isNull() | ~F.col("track_id").rlike(r"\A[A-Za-z0-9]{22}\z")),
        ("bad_region", F.col("region").isNull() | F.col("region").contains("://")),
        ("bad_popularity", _outside("popularity", 0, 100)),
        ("bad_audio", reduce(lambda a, b: a | b, [
            *[_outside(c, 0, 1) for c in UNIT_FEATURES],
            _outside("af_key", 0, 11),
            F.col("af_mode").isNotNull() & ~F.col("af_mode").isin(0.0, 1.0),
        ])),
    ]


def failed_rules(rules=None) -> Column:
    """Array of the broken rule names of a row, in rule order (empty if none)."""
    rules = rules or validation_rules()
    flags = F.array(*[F.when(cond.eqNullSafe(True), F.lit(name)) for name, cond in rules])
    return F.filter(flags, lambda x: x.isNotNull())


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, quarantined rows with a ``failed`` array)."""
    tagged = rows.withColumn("failed", failed_rules())
    good = tagged.where(F.size("failed") == 0).drop("failed")
    bad = tagged.where(F.size("failed") > 0)
    return good, bad


def column_profile(rows: DataFrame) -> DataFrame:
    """Null count and exact distinct count (NaN as one value) of every column, from a
    single aggregation pass; one output row per column."""
    cols = rows.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}, d{i}" for i, c in enumerate(cols))
    return wide.select(F.expr(f"stack({len(cols)}, {stack}) as (column_name, null_count, distinct_count)"))


def delivery_duplicates(log: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal, NaN equal) with 2+ copies.

    A row's digest stands for the columns that are not shown, so the long texts among them are
    neither held in memory nor shuffled."""
    shown = ["src_file", "id", "date", "region", "chart", "track_id"]
    return (log.select(*shown, row_digest(log.columns).alias("_digest"))
            .groupBy(*shown, "_digest").agg(F.count(F.lit(1)).alias("copies"))
            .where("copies >= 2")
            .select(*shown, "copies"))


def late_deliveries(log: DataFrame, days: int = 7) -> DataFrame:
    """Rows delivered more than ``days`` after their chart date (UTC file date)."""
    delay = F.datediff(utc_date("src_time"), F.col("date"))
    return (log.where(F.col("date").isNotNull())
            .select("src_file", "id", "date", "region", "chart", "track_id", delay.cast("int").alias("delay_days"))
            .where(F.col("delay_days") > days)
            .distinct())


def whole_row_distinct(rows: DataFrame) -> DataFrame:
    """Distinct rows over the 29 chart columns."""
    return rows.select(*BRONZE_COLUMNS).distinct()


def name_normal_form(names: Column) -> Column:
    """Unicode NFC, then full lower case, then outer white space removed.

    Spark has no Unicode normalisation built in, so this is an Arrow-batched pandas
    UDF.  It is built per call (a closure), so executors receive it by value and need
    no installed copy of this package."""
    @F.pandas_udf(T.StringType())
    def normal_form(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower().strip())
    return normal_form(names)


def artist_name_variants(rows: DataFrame) -> DataFrame:
    """Distinct credited names that share a normal form.  Names are made distinct in
    the JVM before the (vectorized) normalisation, so Python sees each name once."""
    names = rows.select(F.explode(artist_list("artist")).alias("name")).distinct()
    normal = names.select("name", name_normal_form(F.col("name")).alias("normalized"))
    return (normal.where(F.col("normalized") != "")
            .groupBy("normalized")
            .agg(F.array_sort(F.collect_list("name")).alias("variants"))
            .withColumn("variant_count", F.size("variants"))
            .where("variant_count >= 2"))
