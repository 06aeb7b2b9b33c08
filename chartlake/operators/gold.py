"""Silver to gold: the chart fact, the artist and song dimensions and the
artist-to-song edge list.

Surrogate keys are name-based UUIDs (:func:`chartlake.functions.name_uuid`), shared
by artists and tracks.  Distinct rows are formed before hashing, so each distinct
name is hashed once per partition instead of once per chart row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions import name_uuid
from chartlake.schemas import SILVER_COLUMNS, SONG_ATTRIBUTES

SINGS = "SINGS"


def chart_fact(silver: DataFrame) -> DataFrame:
    """Every silver row, repeats included, with ``songUUID`` of its track id first."""
    return silver.select(name_uuid("track_id").alias("songUUID"), *SILVER_COLUMNS)


def artist_dimension(silver: DataFrame) -> DataFrame:
    """One row per distinct credited name (exact comparison; the empty name counts)."""
    names = silver.select(F.explode("artists").alias("artist")).distinct()
    return names.select(name_uuid("artist").alias("artistUUID"), "artist")


def song_versions(silver: DataFrame) -> DataFrame:
    """Song rows as the song dimension defines them: distinct over all 20 track
    attributes, so a track whose catalogue attributes changed has several rows."""
    songs = silver.where(F.col("track_id").isNotNull()).select(*SONG_ATTRIBUTES).distinct()
    return songs.select(name_uuid("track_id").alias("songUUID"), *SONG_ATTRIBUTES)


def artist_song_edges(silver: DataFrame) -> DataFrame:
    """One ``SINGS`` edge per distinct (credited name, track id) pair."""
    pairs = (silver.where(F.col("track_id").isNotNull())
             .select(F.explode("artists").alias("artist"), "track_id")
             .distinct())
    return pairs.select(name_uuid("artist").alias("sourceUUID"),
                        name_uuid("track_id").alias("targetUUID"),
                        F.lit(SINGS).alias("relationshipType"))


def song_latest(silver: DataFrame, order=("date", "region", "chart"), keep_order: bool = False,
                columns=SONG_ATTRIBUTES) -> DataFrame:
    """One song row per track id: the attributes of the row that is greatest under
    ``order`` (nulls lowest), with ``songUUID``.  With ``keep_order`` the ordering
    values are returned too, as ``_o_<column>``, so that a table upserted batch by
    batch can keep the greatest version across batches.  ``columns`` are the attributes wanted,
    ``track_id`` among them; no others are read.

    Reduced with a map-side-combining ``max_by`` so a very frequent track is not
    sorted in a single task.
    """
    rows = silver.where(F.col("track_id").isNotNull())
    attrs = F.struct(*[F.col(c) for c in columns], *[F.col(c).alias(f"_o_{c}") for c in order])
    rank = F.struct(*[F.col(c) for c in order])
    kept = [*columns, *([f"_o_{c}" for c in order] if keep_order else [])]
    latest = (rows.groupBy("track_id")
              .agg(F.max_by(attrs, rank).alias("_s"))
              .select(*[F.col("_s")[c].alias(c) for c in kept]))
    return latest.select(name_uuid("track_id").alias("songUUID"), *kept)
