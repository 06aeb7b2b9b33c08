"""Declared schemas and keys of the chart lakehouse layers.

The raw delivery format binds its 29 columns by position; every later layer keeps
the same column order (model order), with the silver layer replacing the artist
credit text by a list and narrowing some numbers to integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S, I, L, D, B, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.DateType())
STR_LIST = T.ArrayType(T.StringType())

# The 29 chart columns of the bronze layer, in delivery order.
BRONZE_FIELDS = [
    ("id", S), ("title", S), ("rank", I), ("date", DT), ("artist", S), ("url", S),
    ("region", S), ("chart", S), ("trend", S), ("streams", D), ("track_id", S),
    ("album", S), ("popularity", D), ("duration_ms", D), ("explicit", B),
    ("release_date", DT), ("available_markets", S), ("af_danceability", D),
    ("af_energy", D), ("af_key", D), ("af_loudness", D), ("af_mode", D),
    ("af_speechiness", D), ("af_acousticness", D), ("af_instrumentalness", D),
    ("af_liveness", D), ("af_valence", D), ("af_tempo", D), ("af_time_signature", D),
]


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRONZE_SCHEMA = struct(BRONZE_FIELDS)
BRONZE_COLUMNS = [n for n, _ in BRONZE_FIELDS]

# Delivery log rows: bronze columns plus the delivering file and its modification time.
DELIVERY_SCHEMA = struct(BRONZE_FIELDS + [("src_file", S), ("src_time", T.TimestampType())])
DELIVERY_COLUMNS = [f.name for f in DELIVERY_SCHEMA.fields]

# Silver narrows these doubles to integers (64-bit and 32-bit).
SILVER_LONGS = ("streams", "duration_ms")
SILVER_INTS = ("af_key", "af_mode", "af_time_signature")


def _silver_type(name, typ):
    if name == "artist":
        return "artists", STR_LIST
    if name == "available_markets":
        return name, STR_LIST
    if name in SILVER_LONGS:
        return name, L
    if name in SILVER_INTS:
        return name, I
    return name, typ


SILVER_FIELDS = [_silver_type(n, t) for n, t in BRONZE_FIELDS]
SILVER_SCHEMA = struct(SILVER_FIELDS)
SILVER_COLUMNS = [n for n, _ in SILVER_FIELDS]

# Track attributes that form the song dimension, in model order.
SONG_ATTRIBUTES = [
    "title", "url", "track_id", "album", "duration_ms", "explicit", "release_date",
    "available_markets", "af_danceability", "af_energy", "af_key", "af_loudness",
    "af_mode", "af_speechiness", "af_acousticness", "af_instrumentalness",
    "af_liveness", "af_valence", "af_tempo", "af_time_signature",
]
_SILVER_TYPES = dict(SILVER_FIELDS)
SONG_SCHEMA = struct([("songUUID", S)] + [(c, _SILVER_TYPES[c]) for c in SONG_ATTRIBUTES])
CHART_FACT_SCHEMA = struct([("songUUID", S)] + SILVER_FIELDS)
ARTIST_SCHEMA = struct([("artistUUID", S), ("artist", S)])
RELATIONSHIP_SCHEMA = struct([("sourceUUID", S), ("targetUUID", S), ("relationshipType", S)])

# Grain of a chart row: one position of one track on one chart edition.
CHART_KEY = ("date", "region", "chart", "track_id")
# A coarser merge key (date and track only), kept for compatibility with older tables.
COARSE_CHART_KEY = ("date", "track_id")

GOLD_KEYS = {
    "chart": ("songUUID", "date", "region", "chart"),
    "artist": ("artistUUID",),
    "song": ("songUUID",),
    "relationship": ("sourceUUID", "targetUUID", "relationshipType"),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema``, in schema order.

    Columns are matched by name.  A missing column or a column of another type is an
    error: nothing is filled with nulls and nothing is narrowed.  Extra columns are
    dropped.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[f.name for f in schema.fields])
