"""Batch jobs: the layer transforms, the current chart state and reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import artist_list, market_list, name_uuid, narrow_to_int, narrow_to_long
from chartlake.operators import changes, current, gold, graph, neighbours, quality, reports, restatement
from chartlake.operators.silver import silver_transform as cleanse
from chartlake.schemas import BRONZE_SCHEMA, conform
from chartlake.session import scratch_dir
from chartlake.sources.lake import delivery_log, read_typed_parquet, stored_bronze, table_path


def current_rows(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The stored bronze table with the newest delivered row of each chart position
    applied (see :func:`chartlake.operators.current.apply_deliveries`), limited to
    the key, ``id`` and ``columns`` when given."""
    return current.apply_deliveries(stored_bronze(spark, data_dir), delivery_log(spark, data_dir), columns=columns)


def silver_of_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the stored bronze table."""
    return cleanse(stored_bronze(spark, data_dir))


# --- column functions -------------------------------------------------------------

def split_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct credit text of the delivery log with its list of names."""
    texts = delivery_log(spark, data_dir).select("artist").distinct()
    return texts.select("artist", artist_list("artist").alias("artists"))


def parse_market_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct market text of the stored table with its codes and their count."""
    texts = stored_bronze(spark, data_dir).select("available_markets").distinct()
    markets = market_list("available_markets")
    return texts.select("available_markets", markets.alias("markets"), F.size(markets).cast("int").alias("market_count"))


def narrow_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count and code columns of the stored table narrowed to integers as silver stores them."""
    b = stored_bronze(spark, data_dir)
    return b.select("id", narrow_to_long("streams").alias("streams"), narrow_to_long("duration_ms").alias("duration_ms"),
                    narrow_to_int("af_key").alias("af_key"), narrow_to_int("af_mode").alias("af_mode"),
                    narrow_to_int("af_time_signature").alias("af_time_signature"))


def surrogate_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-based keys of every credited name and track id of the delivery log."""
    log = delivery_log(spark, data_dir)
    names = (log.select(F.explode(artist_list("artist")).alias("name"))
             .unionByName(log.select(F.col("track_id").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    return names.select("name", name_uuid("name").alias("uuid"))


def explode_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per credited name per delivered row, with its 1-based position in the credit."""
    log = delivery_log(spark, data_dir)
    return log.select("id", "date", "region", "chart", "track_id",
                      F.posexplode(artist_list("artist")).alias("pos", "artist")).select(
        "id", "date", "region", "chart", "track_id", (F.col("pos") + 1).cast("int").alias("pos"), "artist")


# --- layers -----------------------------------------------------------------------

def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the stored bronze table (one per bronze row)."""
    return silver_of_store(spark, data_dir)


def gold_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart fact: every silver row with its song key."""
    return gold.chart_fact(silver_of_store(spark, data_dir))


def gold_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist dimension: one row per distinct credited name with its key."""
    return gold.artist_dimension(silver_of_store(spark, data_dir))


def gold_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct song attribute rows with the song key (a changed track has several)."""
    return gold.song_versions(silver_of_store(spark, data_dir))


def gold_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist-to-song edge list: one SINGS edge per distinct (name, track)."""
    return gold.artist_song_edges(silver_of_store(spark, data_dir))


def song_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One song row per track: attributes of its latest chart appearance."""
    return gold.song_latest(silver_of_store(spark, data_dir))


def song_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with several attribute versions, with their first and last chart dates."""
    silver = silver_of_store(spark, data_dir)
    versions = (gold.song_versions(silver).groupBy("track_id").agg(F.count(F.lit(1)).alias("versions"))
                .where("versions >= 2"))
    seen = (silver.where(F.col("track_id").isNotNull()).groupBy("track_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return versions.join(seen, "track_id", "left").select("track_id", "versions", "first_date", "last_date")


def edge_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose source is no artist row or whose target is no song row."""
    silver = silver_of_store(spark, data_dir)
    artists = gold.artist_dimension(silver).select(F.col("artistUUID").alias("sourceUUID"), F.lit(True).alias("_a"))
    songs = gold.song_latest(silver).select(F.col("songUUID").alias("targetUUID"), F.lit(True).alias("_s"))
    edges = gold.artist_song_edges(silver)
    checked = edges.join(artists, "sourceUUID", "left").join(songs, "targetUUID", "left")
    missing = (F.when(F.col("_a").isNull() & F.col("_s").isNull(), "both")
               .when(F.col("_a").isNull(), "source").when(F.col("_s").isNull(), "target"))
    return (checked.select("sourceUUID", "targetUUID", missing.alias("missing"))
            .where(F.col("missing").isNotNull()))


def artist_song_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist row: the number of songs it sings in the edge list (0 if none)."""
    silver = silver_of_store(spark, data_dir)
    degree = (gold.artist_song_edges(silver).groupBy(F.col("sourceUUID").alias("artistUUID"))
              .agg(F.count(F.lit(1)).alias("songs")))
    return (gold.artist_dimension(silver).join(degree, "artistUUID", "left")
            .select("artistUUID", "artist", F.coalesce("songs", F.lit(0)).alias("songs")))


# Names looked up by the artist lookup report (ë is one composed character).
LOOKUP_ARTISTS = ("Velmora Quist", "Orrin Daskell", "하늘빛 소리", "Zoë Marchetti")


def dimension_lookup(spark: SparkSession, data_dir: str, names=LOOKUP_ARTISTS) -> DataFrame:
    """Artist rows whose name is exactly one of ``names``, sorted by name."""
    artists = gold.artist_dimension(silver_of_store(spark, data_dir))
    return artists.where(F.col("artist").isin(*names)).orderBy("artist")


# --- the current chart state ---------------------------------------------------------

def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table merged with the newest deliveries, each row labelled updated, inserted or kept."""
    return current.apply_deliveries(stored_bronze(spark, data_dir), delivery_log(spark, data_dir), with_action=True)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest delivered row of each chart position; null-key rows all pass."""
    return current.newest_deliveries(delivery_log(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` current rows in key order (nulls first), all columns untruncated."""
    order = [F.col(c).asc_nulls_first() for c in ("date", "region", "chart", "track_id", "id")]
    return current_rows(spark, data_dir).orderBy(*order).limit(n)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three input tables."""
    def count_of(name: str) -> DataFrame:
        return (spark.read.parquet(table_path(data_dir, name))
                .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return count_of("chart_entries").unionByName(count_of("chart_store")).unionByName(count_of("landing_files"))


def parquet_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery log read with the bronze schema, bound by name."""
    return read_typed_parquet(spark, table_path(data_dir, "chart_entries"), BRONZE_SCHEMA)


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery log checked against the bronze schema and returned in its order."""
    return conform(spark.read.parquet(table_path(data_dir, "chart_entries")), BRONZE_SCHEMA)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and distinct counts of every column of the delivery log."""
    return quality.column_profile(delivery_log(spark, data_dir))


def row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered rows that break a rule of the chart schema to a quarantine table and
    the others to an accepted table; the quarantined rows with the broken rules."""
    root = scratch_dir(spark, "row-validation")
    good, bad = quality.split_valid(delivery_log(spark, data_dir))
    good.write.parquet(f"{root}/accepted")
    bad.write.parquet(f"{root}/quarantine")
    return spark.read.schema(bad.schema).parquet(f"{root}/quarantine").select("id", "src_file", "failed")


def whole_row_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery log without exact repeats over the 29 chart columns."""
    return quality.whole_row_distinct(delivery_log(spark, data_dir))


def delivery_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, identical in every column, with their copies."""
    return quality.delivery_duplicates(delivery_log(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows that arrived more than seven days after their chart date."""
    return quality.late_deliveries(delivery_log(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited names that differ only by case, outer white space or Unicode form."""
    return quality.artist_name_variants(delivery_log(spark, data_dir))


# --- reports over the current chart state -------------------------------------------

def _report(fn, columns):
    """A report over the current chart state, reading only the columns it uses."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(current_rows(spark, data_dir, columns))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


STATS_COLUMNS = ("artist", "track_id", "rank", "streams")
artist_chart_stats = _report(reports.artist_chart_stats, STATS_COLUMNS)
top_artists_by_entries = _report(reports.top_artists_by_entries, STATS_COLUMNS)
track_chart_runs = _report(reports.track_chart_runs, ("track_id", "region", "chart", "date", "rank"))
top_tracks_per_month = _report(reports.top_tracks_per_month, ("region", "chart", "date", "track_id", "streams"))
monthly_streams_by_region = _report(reports.monthly_streams_by_region,
                                    ("region", "chart", "date", "track_id", "streams"))
artist_streams_by_month = _report(reports.artist_streams_by_month, ("artist", "date", "streams"))
explicit_share_by_region = _report(reports.explicit_share_by_region, ("region", "date", "explicit"))
audio_profile_by_region = _report(reports.audio_profile_by_region,
                                  ("region", "chart", "date", "af_danceability", "af_energy", "af_valence",
                                   "af_tempo"))
trend_recheck = _report(reports.trend_recheck, ("date", "region", "chart", "track_id", "rank", "trend"))
chart_position_conflicts = _report(reports.chart_position_conflicts, ("date", "region", "chart", "rank", "track_id"))
release_to_chart_lag = _report(reports.release_to_chart_lag, ("track_id", "release_date", "date"))
approx_distinct_tracks_by_region = _report(reports.approx_distinct_tracks_by_region, ("region", "chart", "track_id"))
approx_stream_quantiles = _report(reports.approx_stream_quantiles, ("chart", "region", "streams"))
artist_region_reach = _report(reports.artist_region_reach, ("artist", "region", "chart"))
debut_counts = _report(reports.debut_counts, ("date", "region", "chart", "track_id"))
viral_to_top_conversion = _report(reports.viral_to_top_conversion, ("track_id", "region", "date", "chart"))
artist_first_chart = _report(reports.artist_first_chart, ("artist", "date", "region", "chart", "track_id"))
market_coverage = _report(reports.market_coverage, ("available_markets", "track_id"))
artist_collaborations = _report(reports.artist_collaborations, ("artist", "track_id"))
region_similarity = _report(reports.region_similarity, ("region", "track_id"))


artist_monthly_reach = _report(reports.artist_monthly_reach, ("artist", "date", "region"))


missing_chart_editions = _report(reports.missing_editions, ("region", "chart", "date"))


SOUND = ("af_danceability", "af_energy", "af_speechiness", "af_acousticness", "af_instrumentalness", "af_liveness", "af_valence")


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten songs that sound most like each song, by seven audio features."""
    finite = [F.col(c).isNotNull() & (F.abs(c) < float("inf")) for c in SOUND]
    songs = gold.song_latest(silver_of_store(spark, data_dir), columns=["track_id", *SOUND])
    for usable in finite:
        songs = songs.where(usable)
    near = neighbours.nearest(songs, "track_id", SOUND, k=10, slack=1.05)
    return near.select("track_id", "position", F.col("near").alias("similar_track_id"), "distance")


def chart_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivered file changed in the stored bronze table."""
    return changes.change_feed(stored_bronze(spark, data_dir), delivery_log(spark, data_dir))


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's rows and streams as first reported and as they are now."""
    return restatement.monthly_restatement(stored_bronze(spark, data_dir), delivery_log(spark, data_dir))


def song_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity-dated song versions over the current chart state."""
    return reports.song_attribute_history(cleanse(current_rows(spark, data_dir)))


def _collab_graph(spark: SparkSession, data_dir: str):
    """Nodes (credited names on rows with a track) and edges (collaborations) of the current state."""
    rows = current_rows(spark, data_dir, ("artist", "track_id"))
    nodes = reports.track_artists(rows).select(F.col("artist").alias("node")).distinct()
    edges = reports.artist_collaborations(rows).select(F.col("artist_a").alias("a"), F.col("artist_b").alias("b"))
    return nodes, edges


def artist_collab_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collaborating artist with the smallest name of its component and its size."""
    nodes, edges = _collab_graph(spark, data_dir)
    labels = graph.connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("artist"), "component", "component_size")


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every artist on the undirected collaboration graph."""
    nodes, edges = _collab_graph(spark, data_dir)
    return graph.pagerank_undirected(nodes, edges).select(F.col("node").alias("artist"), "score")
