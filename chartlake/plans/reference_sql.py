"""DuckDB statements that state what some jobs return, over the input tables
registered as views under their names (``chart_entries``, ``chart_store``,
``landing_files``).  Tests compare the Spark jobs with them on small data.

Shared pieces are composed into complete single statements.
"""

from __future__ import annotations

# Artist names of a credit text (an all-comma text gives none; trailing commas are
# dropped, the text is split at commas, and names lose outer U+0000..U+0020).
def artist_names(t: str) -> str:
    return (f"(CASE WHEN {t} IS NULL THEN NULL WHEN regexp_full_match({t}, ',+') THEN []::VARCHAR[] "
            f"ELSE list_transform(string_split(regexp_replace({t}, ',+$', ''), ','), "
            r"lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END)")


# NaN test that also holds for NaN bit patterns with the sign bit set.
def is_nan(c: str) -> str:
    return f"(CAST({c} AS VARCHAR) ILIKE '%nan%')"


# Market codes of a list-like text: brackets, quotes and white space removed, split at commas.
def market_codes(t: str) -> str:
    return rf"string_split(regexp_replace({t}, '[\[\]''\s]', '', 'g'), ',')"


# Name-based UUID: SHA-1 hex with version nibble 5 and variant bits 10.
def name_uuid(t: str) -> str:
    h = f"sha1({t})"
    return (f"(substr({h},1,8) || '-' || substr({h},9,4) || '-5' || substr({h},14,3) || '-' || "
            f"translate(substr({h},17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr({h},18,3) || '-' || "
            f"substr({h},21,12))")


# Rows tied on (src_time, src_file, id) are ordered by their other columns.
TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "title", "rank", "date", "artist", "url", "region", "chart", "trend", "streams", "track_id", "album",
    "popularity", "duration_ms", "explicit", "release_date", "available_markets", "af_danceability",
    "af_energy", "af_key", "af_loudness", "af_mode", "af_speechiness", "af_acousticness",
    "af_instrumentalness", "af_liveness", "af_valence", "af_tempo", "af_time_signature"))

KEY_EQ = "u.date = s.date AND u.region = s.region AND u.chart = s.chart AND u.track_id = s.track_id"
KEY_NULL = "date IS NULL OR region IS NULL OR chart IS NULL OR track_id IS NULL"

NEWEST_DELIVERIES_CTE = f"""
newest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY date, region, chart, track_id
                                     ORDER BY src_time DESC, src_file DESC, id DESC NULLS LAST,
                                     {TIE_BREAK}) AS rn
        FROM chart_entries WHERE NOT ({KEY_NULL})) WHERE rn = 1
    UNION ALL
    SELECT * FROM chart_entries WHERE {KEY_NULL}
)"""

# The stored table with the newest delivery of each chart position merged in.
CURRENT_ROWS_CTE = f"""WITH {NEWEST_DELIVERIES_CTE.strip()},
updates AS (SELECT * EXCLUDE (src_file, src_time) FROM newest),
current_rows AS (
    SELECT s.* FROM chart_store s WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE {KEY_EQ})
    UNION ALL
    SELECT u.* FROM chart_store s JOIN updates u ON {KEY_EQ}
    UNION ALL
    SELECT u.* FROM updates u WHERE NOT EXISTS (SELECT 1 FROM chart_store s WHERE {KEY_EQ})
)"""

# One row per (current row, distinct credited name); the name replaces the credit text.
CREDITS_CTE = f""",
credits AS (
    SELECT * EXCLUDE (artist), unnest(list_distinct({artist_names('artist')})) AS artist FROM current_rows
)"""

LATEST_PER_KEY = f"WITH {NEWEST_DELIVERIES_CTE.strip()} SELECT * FROM newest"

BRONZE_LOG_UPSERT = CURRENT_ROWS_CTE + " SELECT * FROM current_rows"

ARTIST_CHART_STATS = CURRENT_ROWS_CTE + CREDITS_CTE + """
SELECT artist, count(*) AS entries, count(DISTINCT track_id) AS tracks, min(rank) AS best_rank,
       sum(streams) AS total_streams
FROM credits GROUP BY artist"""

TRACK_CHART_RUNS = CURRENT_ROWS_CTE + """
SELECT track_id, region, chart, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS chart_days, min(rank) AS peak_rank
FROM current_rows
WHERE track_id IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL AND date IS NOT NULL
GROUP BY track_id, region, chart"""

TOP_TRACKS_PER_MONTH = CURRENT_ROWS_CTE + """,
sums AS (
    SELECT region, chart, CAST(date_trunc('month', date) AS DATE) AS month, track_id, sum(streams) AS streams
    FROM current_rows
    WHERE region IS NOT NULL AND chart IS NOT NULL AND date IS NOT NULL AND track_id IS NOT NULL
    GROUP BY ALL HAVING count(streams) > 0
)
SELECT * FROM (
    SELECT region, chart, month,
           CAST(row_number() OVER (PARTITION BY region, chart, month ORDER BY streams DESC, track_id) AS INTEGER) AS position,
           track_id, streams
    FROM sums) WHERE position <= 10"""

MONTHLY_STREAMS_BY_REGION = CURRENT_ROWS_CTE + """
SELECT region, chart, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS entries,
       count(DISTINCT track_id) AS tracks, sum(streams) AS streams
FROM current_rows GROUP BY ALL"""

ARTIST_STREAMS_BY_MONTH = CURRENT_ROWS_CTE + CREDITS_CTE + """
SELECT artist, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS entries, sum(streams) AS streams
FROM credits WHERE date IS NOT NULL GROUP BY ALL"""

EXPLICIT_SHARE_BY_REGION = CURRENT_ROWS_CTE + """
SELECT region, CAST(year(date) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE explicit) AS explicit_rows, count(explicit) AS known_rows,
       CASE WHEN count(explicit) > 0 THEN (count(*) FILTER (WHERE explicit)) / count(explicit) END AS share
FROM current_rows WHERE date IS NOT NULL GROUP BY ALL"""

AUDIO_PROFILE_BY_REGION = CURRENT_ROWS_CTE + f"""
SELECT region, chart, CAST(year(date) AS INTEGER) AS year, count(*) AS rows,
       avg(af_danceability) FILTER (WHERE NOT {is_nan('af_danceability')}) AS danceability,
       avg(af_energy) FILTER (WHERE NOT {is_nan('af_energy')}) AS energy,
       avg(af_valence) FILTER (WHERE NOT {is_nan('af_valence')}) AS valence,
       avg(af_tempo) FILTER (WHERE NOT {is_nan('af_tempo')}) AS tempo
FROM current_rows WHERE date IS NOT NULL GROUP BY ALL"""

CHART_POSITION_CONFLICTS = CURRENT_ROWS_CTE + """
SELECT date, region, chart, rank, count(DISTINCT track_id) AS tracks
FROM current_rows
WHERE date IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL AND rank IS NOT NULL AND track_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT track_id) >= 2"""

RELEASE_TO_CHART_LAG = CURRENT_ROWS_CTE + """
SELECT track_id, max(release_date) AS release_date, min(date) AS first_date,
       CAST(min(date) - max(release_date) AS INTEGER) AS lag_days
FROM current_rows WHERE track_id IS NOT NULL GROUP BY track_id
HAVING max(release_date) IS NOT NULL AND min(date) IS NOT NULL"""

ARTIST_REGION_REACH = CURRENT_ROWS_CTE + CREDITS_CTE + """
SELECT artist, count(DISTINCT region) AS regions,
       count(DISTINCT (region, chart)) FILTER (WHERE region IS NOT NULL AND chart IS NOT NULL) AS region_charts
FROM credits GROUP BY artist"""

DEBUT_COUNTS = CURRENT_ROWS_CTE + """,
full_rows AS (SELECT * FROM current_rows
              WHERE date IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL AND track_id IS NOT NULL)
SELECT date, region, chart, count(*) AS entries,
       count(*) FILTER (WHERE date = first_date) AS debuts
FROM (SELECT *, min(date) OVER (PARTITION BY region, chart, track_id) AS first_date FROM full_rows)
GROUP BY date, region, chart"""

VIRAL_TO_TOP_CONVERSION = CURRENT_ROWS_CTE + """
SELECT * , CAST(first_top - first_viral AS INTEGER) AS lag_days FROM (
    SELECT track_id, region, min(date) FILTER (WHERE chart = 'viral50') AS first_viral,
           min(date) FILTER (WHERE chart = 'top200') AS first_top
    FROM current_rows WHERE track_id IS NOT NULL AND region IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL) WHERE first_viral IS NOT NULL AND first_top IS NOT NULL"""

ARTIST_FIRST_CHART = CURRENT_ROWS_CTE + CREDITS_CTE + """
SELECT artist, date AS first_date, region, chart, track_id FROM (
    SELECT *, row_number() OVER (PARTITION BY artist ORDER BY date, region NULLS LAST, chart NULLS LAST,
                                 track_id NULLS LAST) AS rn
    FROM credits WHERE date IS NOT NULL) WHERE rn = 1"""

MARKET_COVERAGE = CURRENT_ROWS_CTE + f"""
SELECT market, count(DISTINCT track_id) AS tracks FROM (
    SELECT unnest({market_codes('available_markets')}) AS market, track_id
    FROM current_rows WHERE track_id IS NOT NULL) WHERE market <> '' GROUP BY market"""

REGION_SIMILARITY = CURRENT_ROWS_CTE + """,
m AS (SELECT DISTINCT region, track_id FROM current_rows WHERE region IS NOT NULL AND track_id IS NOT NULL),
sizes AS (SELECT region, count(*) AS n FROM m GROUP BY region),
pairs AS (SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared
          FROM m a JOIN m b ON a.track_id = b.track_id AND a.region < b.region GROUP BY ALL)
SELECT region_a, region_b, shared, sa.n + sb.n - shared AS combined, shared / (sa.n + sb.n - shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.region = region_a JOIN sizes sb ON sb.region = region_b"""

ARTIST_COLLABORATIONS = CURRENT_ROWS_CTE + CREDITS_CTE + """,
ta AS (SELECT DISTINCT track_id, artist FROM credits WHERE track_id IS NOT NULL)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(DISTINCT a.track_id) AS shared_tracks
FROM ta a JOIN ta b ON a.track_id = b.track_id AND a.artist < b.artist GROUP BY ALL"""

TREND_RECHECK = CURRENT_ROWS_CTE + """,
considered AS (SELECT * FROM current_rows WHERE date IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL
               AND track_id IS NOT NULL AND rank IS NOT NULL),
prev AS (
    SELECT c.*, (SELECT p.rank FROM considered p WHERE p.region = c.region AND p.chart = c.chart
                 AND p.track_id = c.track_id AND p.date < c.date ORDER BY p.date DESC LIMIT 1) AS prev_rank,
           EXISTS (SELECT 1 FROM considered p WHERE p.region = c.region AND p.chart = c.chart
                   AND p.track_id = c.track_id AND p.date < c.date) AS has_prev
    FROM considered c)
SELECT region, chart, count(*) AS checked,
       count(*) FILTER (WHERE trend IS NULL OR trend <> CASE WHEN NOT has_prev THEN 'NEW_ENTRY'
            WHEN rank < prev_rank THEN 'MOVE_UP' WHEN rank > prev_rank THEN 'MOVE_DOWN'
            ELSE 'SAME_POSITION' END) AS mismatches
FROM prev GROUP BY ALL"""

# Truncating narrowing: NaN gives 0, a value at or beyond a bound gives the bound.
def narrowed(c: str, typ: str, lo: int, hi: int) -> str:
    safe = f"least(greatest(CASE WHEN {is_nan(c)} THEN 0 ELSE {c} END, {lo / 2}), {hi / 2})"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {is_nan(c)} THEN 0 WHEN {c} >= {hi} THEN {hi} "
            f"WHEN {c} <= {lo} THEN {lo} ELSE CAST(trunc({safe}) AS {typ}) END")


def long_of(c: str) -> str:
    return narrowed(c, "BIGINT", -9223372036854775808, 9223372036854775807)


def int_of(c: str) -> str:
    return narrowed(c, "INTEGER", -2147483648, 2147483647)


SILVER_FROM_STORE = f"""SELECT id, title, rank, date, {artist_names('artist')} AS artists, url, region, chart, trend,
    {long_of('streams')} AS streams, track_id, album, popularity, {long_of('duration_ms')} AS duration_ms,
    explicit, release_date, {market_codes('available_markets')} AS available_markets,
    af_danceability, af_energy, {int_of('af_key')} AS af_key, af_loudness, {int_of('af_mode')} AS af_mode,
    af_speechiness, af_acousticness, af_instrumentalness, af_liveness, af_valence, af_tempo,
    {int_of('af_time_signature')} AS af_time_signature
FROM chart_store"""

SILVER_TRANSFORM = SILVER_FROM_STORE

GOLD_ARTIST = f"""SELECT {name_uuid('artist')} AS artistUUID, artist FROM (
    SELECT DISTINCT unnest({artist_names('artist')}) AS artist FROM chart_store)"""

GOLD_RELATIONSHIP = f"""SELECT {name_uuid('artist')} AS sourceUUID, {name_uuid('track_id')} AS targetUUID,
    'SINGS' AS relationshipType FROM (
    SELECT DISTINCT unnest({artist_names('artist')}) AS artist, track_id FROM chart_store WHERE track_id IS NOT NULL)"""

SURROGATE_UUID = f"""SELECT name, {name_uuid('name')} AS uuid FROM (
    SELECT unnest({artist_names('artist')}) AS name FROM chart_entries
    UNION SELECT track_id FROM chart_entries) WHERE name IS NOT NULL"""

SPLIT_ARTISTS = f"SELECT artist, {artist_names('artist')} AS artists FROM (SELECT DISTINCT artist FROM chart_entries)"

LATE_DELIVERIES = """SELECT DISTINCT src_file, id, date, region, chart, track_id,
    CAST(CAST(timezone('UTC', src_time) AS DATE) - date AS INTEGER) AS delay_days
FROM chart_entries WHERE date IS NOT NULL AND CAST(timezone('UTC', src_time) AS DATE) - date > 7"""

DELIVERY_DUPLICATES = """SELECT src_file, id, date, region, chart, track_id, copies FROM (
    SELECT src_file, id, date, region, chart, track_id, count(*) AS copies FROM chart_entries
    GROUP BY id, title, rank, date, artist, url, region, chart, trend, streams, track_id, album, popularity,
             duration_ms, explicit, release_date, available_markets, af_danceability, af_energy, af_key,
             af_loudness, af_mode, af_speechiness, af_acousticness, af_instrumentalness, af_liveness,
             af_valence, af_tempo, af_time_signature, src_file, src_time) WHERE copies >= 2"""

LAYER_ROW_COUNTS = """SELECT 'chart_entries' AS table_name, count(*) AS rows FROM chart_entries
UNION ALL SELECT 'chart_store', count(*) FROM chart_store
UNION ALL SELECT 'landing_files', count(*) FROM landing_files"""


BRONZE_LIST = ", ".join(BRONZE_COLUMN_NAMES := (
    "id", "title", "rank", "date", "artist", "url", "region", "chart", "trend", "streams", "track_id", "album",
    "popularity", "duration_ms", "explicit", "release_date", "available_markets", "af_danceability", "af_energy",
    "af_key", "af_loudness", "af_mode", "af_speechiness", "af_acousticness", "af_instrumentalness", "af_liveness",
    "af_valence", "af_tempo", "af_time_signature"))

SONG_LIST = ("title, url, track_id, album, duration_ms, explicit, release_date, available_markets, af_danceability, "
             "af_energy, af_key, af_loudness, af_mode, af_speechiness, af_acousticness, af_instrumentalness, "
             "af_liveness, af_valence, af_tempo, af_time_signature")

EXPLODE_ARTISTS = f"""SELECT id, date, region, chart, track_id, CAST(generate_subscripts(names, 1) AS INTEGER) AS pos,
    unnest(names) AS artist FROM (SELECT *, {artist_names('artist')} AS names FROM chart_entries)"""

PARSE_MARKET_LIST = f"""SELECT available_markets, codes AS markets, CAST(len(codes) AS INTEGER) AS market_count FROM (
    SELECT available_markets, {market_codes('available_markets')} AS codes FROM (SELECT DISTINCT available_markets FROM chart_store))"""

NARROW_NUMERICS = f"""SELECT id, {long_of('streams')} AS streams, {long_of('duration_ms')} AS duration_ms,
    {int_of('af_key')} AS af_key, {int_of('af_mode')} AS af_mode, {int_of('af_time_signature')} AS af_time_signature
FROM chart_store"""

GOLD_CHART = f"SELECT {name_uuid('track_id')} AS songUUID, * FROM ({SILVER_FROM_STORE})"

GOLD_SONG = f"""SELECT {name_uuid('track_id')} AS songUUID, * FROM (
    SELECT DISTINCT {SONG_LIST} FROM ({SILVER_FROM_STORE}) WHERE track_id IS NOT NULL)"""

SONG_LATEST_ATTRIBUTES = f"""SELECT {name_uuid('track_id')} AS songUUID, {SONG_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY date DESC NULLS LAST, region DESC NULLS LAST,
                                 chart DESC NULLS LAST) AS rn
    FROM ({SILVER_FROM_STORE}) WHERE track_id IS NOT NULL) WHERE rn = 1"""

SONG_ATTRIBUTE_VERSIONS = f"""SELECT v.track_id, v.versions, d.first_date, d.last_date FROM (
    SELECT track_id, count(*) AS versions FROM ({GOLD_SONG}) GROUP BY track_id HAVING count(*) >= 2) v
LEFT JOIN (SELECT track_id, min(date) AS first_date, max(date) AS last_date FROM chart_store
           WHERE track_id IS NOT NULL GROUP BY track_id) d ON v.track_id = d.track_id"""

ARTIST_SONG_DEGREE = f"""SELECT a.artistUUID, a.artist, count(e.sourceUUID) AS songs
FROM ({GOLD_ARTIST}) a LEFT JOIN ({GOLD_RELATIONSHIP}) e ON e.sourceUUID = a.artistUUID GROUP BY ALL"""

EDGE_INTEGRITY_CHECK = f"""SELECT sourceUUID, targetUUID, CASE WHEN a IS NULL AND s IS NULL THEN 'both'
    WHEN a IS NULL THEN 'source' ELSE 'target' END AS missing FROM (
    SELECT e.sourceUUID, e.targetUUID, a.artistUUID AS a, s.songUUID AS s FROM ({GOLD_RELATIONSHIP}) e
    LEFT JOIN ({GOLD_ARTIST}) a ON a.artistUUID = e.sourceUUID
    LEFT JOIN ({SONG_LATEST_ATTRIBUTES}) s ON s.songUUID = e.targetUUID) WHERE a IS NULL OR s IS NULL"""

DIMENSION_LOOKUP = f"""SELECT * FROM ({GOLD_ARTIST})
WHERE artist IN ('Velmora Quist', 'Orrin Daskell', '하늘빛 소리', 'Zoë Marchetti') ORDER BY artist"""

TOP_ARTISTS_BY_ENTRIES = f"""SELECT CAST(row_number() OVER (ORDER BY entries DESC, artist) AS INTEGER) AS position,
    artist, entries FROM ({ARTIST_CHART_STATS}) ORDER BY entries DESC, artist LIMIT 20"""

TABLE_PREVIEW = BRONZE_LOG_UPSERT.replace(" SELECT * FROM current_rows", "") + """
SELECT * FROM current_rows ORDER BY date NULLS FIRST, region NULLS FIRST, chart NULLS FIRST,
    track_id NULLS FIRST, id NULLS FIRST LIMIT 20"""

MERGE_UPSERT = f"""WITH {NEWEST_DELIVERIES_CTE.strip()},
updates AS (SELECT * EXCLUDE (src_file, src_time) FROM newest)
SELECT s.*, 'kept' AS action FROM chart_store s WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE {KEY_EQ})
UNION ALL
SELECT u.*, 'updated' FROM chart_store s JOIN updates u ON {KEY_EQ}
UNION ALL
SELECT u.*, 'inserted' FROM updates u WHERE NOT EXISTS (SELECT 1 FROM chart_store s WHERE {KEY_EQ})"""

WHOLE_ROW_DISTINCT = f"SELECT DISTINCT {BRONZE_LIST} FROM chart_entries"

PARQUET_TYPED_SCAN = f"SELECT {BRONZE_LIST} FROM chart_entries"

COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count "
    f"FROM chart_entries" for c in (*BRONZE_COLUMN_NAMES, "src_file", "src_time"))


def _outside(c: str, lo: int, hi: int) -> str:
    return f"({c} IS NOT NULL AND ({is_nan(c)} OR {c} < {lo} OR {c} > {hi}))"


ROW_VALIDATION = f"""SELECT id, src_file, failed FROM (
    SELECT id, src_file, list_filter([
        CASE WHEN chart IS NOT NULL AND chart NOT IN ('top200', 'viral50') THEN 'bad_chart' END,
        CASE WHEN trend IS NOT NULL AND trend NOT IN ('MOVE_UP', 'MOVE_DOWN', 'SAME_POSITION', 'NEW_ENTRY')
             THEN 'bad_trend' END,
        CASE WHEN rank IS NULL OR rank < 1 OR rank > 200 OR (chart = 'viral50' AND rank > 50) THEN 'bad_rank' END,
        CASE WHEN date IS NULL THEN 'null_date' END,
        CASE WHEN track_id IS NULL OR NOT regexp_full_match(track_id, '[A-Za-z0-9]{{22}}') THEN 'bad_track_id' END,
        CASE WHEN region IS NULL OR contains(region, '://') THEN 'bad_region' END,
        CASE WHEN {_outside('popularity', 0, 100)} THEN 'bad_popularity' END,
        CASE WHEN {' OR '.join(_outside(c, 0, 1) for c in ('af_danceability', 'af_energy', 'af_speechiness',
                                                           'af_acousticness', 'af_instrumentalness', 'af_liveness',
                                                           'af_valence'))}
             OR {_outside('af_key', 0, 11)}
             OR (af_mode IS NOT NULL AND ({is_nan('af_mode')} OR af_mode NOT IN (0, 1))) THEN 'bad_audio' END
    ], lambda x: x IS NOT NULL) AS failed FROM chart_entries) WHERE len(failed) > 0"""

REFERENCE_KEY_MERGE = f"""WITH {NEWEST_DELIVERIES_CTE.strip()},
known AS (SELECT DISTINCT date, track_id FROM chart_store WHERE date IS NOT NULL AND track_id IS NOT NULL),
replacing AS (
    SELECT * EXCLUDE (rn, src_file, src_time) FROM (
        SELECT n.*, row_number() OVER (PARTITION BY date, track_id
                                       ORDER BY src_time DESC, src_file DESC, id DESC NULLS LAST, {TIE_BREAK}) AS rn
        FROM newest n SEMI JOIN known USING (date, track_id)) WHERE rn = 1)
SELECT s.* FROM chart_store s ANTI JOIN replacing USING (date, track_id)
UNION ALL SELECT r.* FROM chart_store s JOIN replacing r ON r.date = s.date AND r.track_id = s.track_id
UNION ALL SELECT n.* EXCLUDE (src_file, src_time) FROM newest n ANTI JOIN known USING (date, track_id)"""

STREAM_DEDUP_DELIVERIES = "SELECT DISTINCT * FROM chart_entries"

ARTIST_DIMENSION_OF_LOG = f"""SELECT {name_uuid('artist')} AS artistUUID, artist FROM (
    SELECT DISTINCT unnest({artist_names('artist')}) AS artist FROM chart_entries)"""

REGION_TOTALS_OF_LOG = f"""WITH {NEWEST_DELIVERIES_CTE.strip()}
SELECT region, chart, count(*) AS positions, sum(streams) AS streams FROM newest GROUP BY ALL"""

SONG_DIMENSION_OF_LOG = f"""SELECT {name_uuid('track_id')} AS songUUID, {SONG_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY src_time DESC, date DESC NULLS LAST,
                                 region DESC NULLS LAST, chart DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM ({SILVER_FROM_STORE.replace('FROM chart_store', ', src_time FROM chart_entries')})
    WHERE track_id IS NOT NULL) WHERE rn = 1"""


ARTIST_MONTHLY_REACH = CURRENT_ROWS_CTE + CREDITS_CTE + """
SELECT artist, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS entries,
       count(DISTINCT region) AS regions
FROM credits WHERE date IS NOT NULL GROUP BY ALL"""


MISSING_CHART_EDITIONS = CURRENT_ROWS_CTE + """,
held AS (SELECT DISTINCT region, chart, date FROM current_rows
         WHERE region IS NOT NULL AND date IS NOT NULL AND chart IN ('top200', 'viral50')),
published AS (SELECT chart, date, row_number() OVER (PARTITION BY chart ORDER BY date) AS edition
              FROM (SELECT DISTINCT chart, date FROM held)),
missed AS (SELECT f.region, p.chart, p.date,
                  p.edition - row_number() OVER (PARTITION BY f.region, p.chart ORDER BY p.date) AS run
           FROM published p
           JOIN (SELECT region, chart, min(date) AS first_date FROM held GROUP BY region, chart) f
             ON f.chart = p.chart AND p.date > f.first_date
           WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.region = f.region AND h.chart = p.chart AND h.date = p.date))
SELECT region, chart, min(date) AS first_missing, max(date) AS last_missing, count(*) AS editions
FROM missed GROUP BY region, chart, run"""


def by_query() -> dict[str, str]:
    """Statements keyed by the job they state."""
    return {
        "latest_per_key": LATEST_PER_KEY,
        "bronze_log_upsert": BRONZE_LOG_UPSERT,
        "artist_chart_stats": ARTIST_CHART_STATS,
        "track_chart_runs": TRACK_CHART_RUNS,
        "top_tracks_per_month": TOP_TRACKS_PER_MONTH,
        "monthly_streams_by_region": MONTHLY_STREAMS_BY_REGION,
        "artist_streams_by_month": ARTIST_STREAMS_BY_MONTH,
        "explicit_share_by_region": EXPLICIT_SHARE_BY_REGION,
        "audio_profile_by_region": AUDIO_PROFILE_BY_REGION,
        "chart_position_conflicts": CHART_POSITION_CONFLICTS,
        "release_to_chart_lag": RELEASE_TO_CHART_LAG,
        "artist_region_reach": ARTIST_REGION_REACH,
        "debut_counts": DEBUT_COUNTS,
        "viral_to_top_conversion": VIRAL_TO_TOP_CONVERSION,
        "artist_first_chart": ARTIST_FIRST_CHART,
        "market_coverage": MARKET_COVERAGE,
        "region_similarity": REGION_SIMILARITY,
        "artist_collaborations": ARTIST_COLLABORATIONS,
        "trend_recheck": TREND_RECHECK,
        "silver_transform": SILVER_TRANSFORM,
        "gold_artist": GOLD_ARTIST,
        "gold_relationship": GOLD_RELATIONSHIP,
        "surrogate_uuid": SURROGATE_UUID,
        "split_artists": SPLIT_ARTISTS,
        "late_deliveries": LATE_DELIVERIES,
        "delivery_duplicates": DELIVERY_DUPLICATES,
        "layer_row_counts": LAYER_ROW_COUNTS,
        "explode_artists": EXPLODE_ARTISTS,
        "parse_market_list": PARSE_MARKET_LIST,
        "narrow_numerics": NARROW_NUMERICS,
        "gold_chart": GOLD_CHART,
        "gold_song": GOLD_SONG,
        "song_latest_attributes": SONG_LATEST_ATTRIBUTES,
        "song_attribute_versions": SONG_ATTRIBUTE_VERSIONS,
        "artist_song_degree": ARTIST_SONG_DEGREE,
        "edge_integrity_check": EDGE_INTEGRITY_CHECK,
        "dimension_lookup": DIMENSION_LOOKUP,
        "top_artists_by_entries": TOP_ARTISTS_BY_ENTRIES,
        "table_preview": TABLE_PREVIEW,
        "merge_upsert": MERGE_UPSERT,
        "whole_row_distinct": WHOLE_ROW_DISTINCT,
        "parquet_typed_scan": PARQUET_TYPED_SCAN,
        "schema_conform": PARQUET_TYPED_SCAN,
        "column_profile": COLUMN_PROFILE,
        "row_validation": ROW_VALIDATION,
        "reference_key_merge": REFERENCE_KEY_MERGE,
        "silver_refresh": SILVER_TRANSFORM,
        "table_current_scan": BRONZE_LOG_UPSERT,
        "table_compaction": BRONZE_LOG_UPSERT,
        "table_clustered_write": BRONZE_LOG_UPSERT,
        "upsert_sink_keyed": LATEST_PER_KEY,
        "stream_dedup_deliveries": STREAM_DEDUP_DELIVERIES,
        "streaming_artist_dimension": ARTIST_DIMENSION_OF_LOG,
        "streaming_region_totals": REGION_TOTALS_OF_LOG,
        "streaming_song_dimension": SONG_DIMENSION_OF_LOG,
        "artist_monthly_reach": ARTIST_MONTHLY_REACH,
        "missing_chart_editions": MISSING_CHART_EDITIONS,
    }
