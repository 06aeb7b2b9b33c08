"""Chart reports over a set of chart rows (normally the current chart state).

All reports are grouped aggregations with map-side partial aggregation, so a very
frequent artist, region or track is pre-aggregated on every partition before the
shuffle.  Windows are only used where the partition is bounded by the chart's
structure (one track on one chart of one region, or one chart month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions import artist_list, market_list, name_uuid
from chartlake.schemas import SONG_ATTRIBUTES


def credited(rows: DataFrame, *cols: str) -> DataFrame:
    """One row per (chart row, distinct credited name) with the requested columns.

    A name repeated in one credit list counts once for that row."""
    return rows.select(F.explode(F.array_distinct(artist_list("artist"))).alias("artist"), *cols)


def month_of(c: str = "date"):
    """First day of the month of a date column."""
    return F.trunc(F.col(c), "month")


def artist_chart_stats(rows: DataFrame) -> DataFrame:
    """Per credited name: rows crediting it, distinct tracks, best rank and total streams."""
    return (credited(rows, "track_id", "rank", "streams")
            .groupBy("artist")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("track_id").alias("tracks"),
                 F.min("rank").alias("best_rank"),
                 F.sum("streams").alias("total_streams")))


def top_artists_by_entries(rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` artists on the most rows.  ``orderBy().limit()`` plans as a per-
    partition top-k merged once, so only ``n`` rows per partition move."""
    top = (artist_chart_stats(rows).select("artist", "entries")
           .orderBy(F.col("entries").desc(), F.col("artist").asc()).limit(n))
    pos = F.row_number().over(Window.orderBy(F.col("entries").desc(), F.col("artist").asc()))
    return top.select(pos.cast("int").alias("position"), "artist", "entries")


def track_chart_runs(rows: DataFrame) -> DataFrame:
    """Per (track, region, chart): first and last chart date, distinct chart days and peak rank."""
    return (rows.where(F.col("track_id").isNotNull() & F.col("region").isNotNull()
                       & F.col("chart").isNotNull() & F.col("date").isNotNull())
            .groupBy("track_id", "region", "chart")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_distinct("date").alias("chart_days"),
                 F.min("rank").alias("peak_rank")))


def top_tracks_per_month(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-streamed tracks per (region, chart, month); ties by track id."""
    sums = (rows.where(F.col("region").isNotNull() & F.col("chart").isNotNull()
                       & F.col("date").isNotNull() & F.col("track_id").isNotNull())
            .groupBy("region", "chart", month_of().alias("month"), "track_id")
            .agg(F.sum("streams").alias("streams"), F.count("streams").alias("_n"))
            .where("_n > 0"))
    w = Window.partitionBy("region", "chart", "month").orderBy(F.col("streams").desc(), F.col("track_id").asc())
    return (sums.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= n)
            .select("region", "chart", "month", "position", "track_id", "streams"))


def monthly_streams_by_region(rows: DataFrame) -> DataFrame:
    """Rows, distinct tracks and streams per (region, chart, month); nulls form groups."""
    return (rows.groupBy("region", "chart", month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("track_id").alias("tracks"),
                 F.sum("streams").alias("streams")))


def artist_streams_by_month(rows: DataFrame) -> DataFrame:
    """Rows and streams per (credited name, month); every credited artist gets the full streams."""
    return (credited(rows.where(F.col("date").isNotNull()), "date", "streams")
            .groupBy("artist", month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("streams").alias("streams")))


def explicit_share_by_region(rows: DataFrame) -> DataFrame:
    """Per (region, year): rows, explicit rows, rows with a known flag and the explicit share."""
    agg = (rows.where(F.col("date").isNotNull())
           .groupBy("region", F.year("date").alias("year"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("explicit"), 1)).alias("explicit_rows"),
                F.count("explicit").alias("known_rows")))
    share = F.when(F.col("known_rows") > 0, F.col("explicit_rows") / F.col("known_rows"))
    return agg.withColumn("share", share.cast("double"))


def _finite_mean(c: str):
    """Mean over values that are neither null nor NaN."""
    return F.avg(F.when(~F.isnan(F.col(c)), F.col(c)))


def audio_profile_by_region(rows: DataFrame) -> DataFrame:
    """Per (region, chart, year): rows and the mean of four audio features (NaN ignored)."""
    return (rows.where(F.col("date").isNotNull())
            .groupBy("region", "chart", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 _finite_mean("af_danceability").alias("danceability"),
                 _finite_mean("af_energy").alias("energy"),
                 _finite_mean("af_valence").alias("valence"),
                 _finite_mean("af_tempo").alias("tempo")))


def trend_recheck(rows: DataFrame) -> DataFrame:
    """Recompute each row's trend label from the track's previous appearance on the
    same chart and region (the latest strictly earlier date) and count mismatches."""
    considered = rows.where(F.col("date").isNotNull() & F.col("region").isNotNull()
                            & F.col("chart").isNotNull() & F.col("track_id").isNotNull()
                            & F.col("rank").isNotNull())
    day = F.unix_date("date")
    earlier = (Window.partitionBy("region", "chart", "track_id").orderBy(day)
               .rangeBetween(Window.unboundedPreceding, -1))
    prev = F.last("rank").over(earlier)
    expected = (F.when(prev.isNull(), F.lit("NEW_ENTRY"))
                .when(F.col("rank") < prev, F.lit("MOVE_UP"))
                .when(F.col("rank") > prev, F.lit("MOVE_DOWN"))
                .otherwise(F.lit("SAME_POSITION")))
    checked = considered.select("region", "chart", "trend", expected.alias("_expected"))
    mismatch = F.col("trend").isNull() | (F.col("trend") != F.col("_expected"))
    return (checked.groupBy("region", "chart")
            .agg(F.count(F.lit(1)).alias("checked"),
                 F.count(F.when(mismatch, 1)).alias("mismatches")))


def chart_position_conflicts(rows: DataFrame) -> DataFrame:
    """Chart positions (date, region, chart, rank) held by two or more distinct tracks."""
    return (rows.where(F.col("date").isNotNull() & F.col("region").isNotNull()
                       & F.col("chart").isNotNull() & F.col("rank").isNotNull()
                       & F.col("track_id").isNotNull())
            .groupBy("date", "region", "chart", "rank")
            .agg(F.count_distinct("track_id").alias("tracks"))
            .where("tracks >= 2"))


def release_to_chart_lag(rows: DataFrame) -> DataFrame:
    """Per track: latest release date, first chart date and the days between them."""
    per_track = (rows.where(F.col("track_id").isNotNull())
                 .groupBy("track_id")
                 .agg(F.max("release_date").alias("release_date"), F.min("date").alias("first_date"))
                 .where(F.col("release_date").isNotNull() & F.col("first_date").isNotNull()))
    return per_track.withColumn("lag_days", F.datediff("first_date", "release_date").cast("int"))


def approx_distinct_tracks_by_region(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate with relative standard deviation ``rsd``; the sketch is
    merged across partitions, so memory stays fixed however large a group is."""
    return (rows.groupBy("region", "chart")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("track_id", rsd).cast("double").alias("tracks_estimate")))


def approx_stream_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of top-chart streams per region from a
    mergeable quantile summary; rank error is at most n / ``accuracy``."""
    vals = rows.where((F.col("chart") == "top200") & F.col("region").isNotNull()
                      & F.col("streams").isNotNull() & ~F.isnan("streams"))
    q = F.percentile_approx("streams", [0.5, 0.9, 0.99], accuracy)
    return (vals.groupBy("region")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def artist_region_reach(rows: DataFrame) -> DataFrame:
    """Per credited name: distinct regions and distinct (region, chart) pairs it charted in."""
    return (credited(rows, "region", "chart")
            .groupBy("artist")
            .agg(F.count_distinct("region").alias("regions"),
                 F.count_distinct("region", "chart").alias("region_charts")))


def debut_counts(rows: DataFrame) -> DataFrame:
    """Entries per chart edition and how many of them are the track's first day on
    that region's chart.  The first date comes from a grouped minimum joined back on
    (region, chart, track_id), a bounded per-track key."""
    full = rows.where(F.col("date").isNotNull() & F.col("region").isNotNull()
                      & F.col("chart").isNotNull() & F.col("track_id").isNotNull())
    first = full.groupBy("region", "chart", "track_id").agg(F.min("date").alias("_first"))
    flagged = full.join(first, ["region", "chart", "track_id"])
    return (flagged.groupBy("date", "region", "chart")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count(F.when(F.col("date") == F.col("_first"), 1)).alias("debuts")))


def viral_to_top_conversion(rows: DataFrame) -> DataFrame:
    """Tracks that reached both charts of a region, with first dates and the lag in days."""
    firsts = (rows.where(F.col("track_id").isNotNull() & F.col("region").isNotNull()
                         & F.col("date").isNotNull())
              .groupBy("track_id", "region")
              .agg(F.min(F.when(F.col("chart") == "viral50", F.col("date"))).alias("first_viral"),
                   F.min(F.when(F.col("chart") == "top200", F.col("date"))).alias("first_top"))
              .where(F.col("first_viral").isNotNull() & F.col("first_top").isNotNull()))
    return firsts.withColumn("lag_days", F.datediff("first_top", "first_viral").cast("int"))


def artist_first_chart(rows: DataFrame) -> DataFrame:
    """Earliest appearance per artist: a ``min`` over a struct that sorts by date,
    then region, chart and track id with nulls last; combined map-side."""
    first = F.min(F.struct(
        F.col("date"),
        F.col("region").isNull(), F.col("region"),
        F.col("chart").isNull(), F.col("chart"),
        F.col("track_id").isNull(), F.col("track_id"),
    ))
    return (credited(rows.where(F.col("date").isNotNull()), "date", "region", "chart", "track_id")
            .groupBy("artist").agg(first.alias("_f"))
            .select("artist", F.col("_f.date").alias("first_date"), F.col("_f.region").alias("region"),
                    F.col("_f.chart").alias("chart"), F.col("_f.track_id").alias("track_id")))


def market_coverage(rows: DataFrame) -> DataFrame:
    """Per market code: distinct tracks whose rows list the market.

    A track's markets are gathered from its few different texts, so what is shuffled are
    those texts and not a row for each of a track's markets."""
    texts = rows.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.collect_set("available_markets").alias("texts"))
    markets = F.array_distinct(F.flatten(F.transform("texts", market_list)))
    return (texts.select(F.explode(markets).alias("market")).where(F.col("market") != "")
            .groupBy("market").agg(F.count(F.lit(1)).alias("tracks")))


def _pairs_of_sorted_set(arr: str):
    """All (a, b) with a before b in a sorted, distinct array, as structs."""
    return F.expr(
        f"flatten(transform(sequence(0, size({arr}) - 2), i -> "
        f"transform(sequence(i + 1, size({arr}) - 1), j -> named_struct('a', {arr}[i], 'b', {arr}[j]))))"
    )


def co_membership(members: DataFrame, group: str, item: str) -> DataFrame:
    """For every unordered pair of items that share a group, the number of groups
    holding both: columns ``a`` < ``b`` and ``shared``.

    Groups with the same item set are counted together first, so pairs are formed
    once per distinct set (weighted by how many groups share it), not once per group.
    """
    sets = (members.select(group, item).distinct()
            .groupBy(group).agg(F.array_sort(F.collect_list(item)).alias("_set"))
            .where(F.size("_set") >= 2)
            .groupBy("_set").agg(F.count(F.lit(1)).alias("_w")))
    pairs = sets.select(F.explode(_pairs_of_sorted_set("_set")).alias("_p"), "_w")
    return pairs.groupBy(F.col("_p.a").alias("a"), F.col("_p.b").alias("b")).agg(F.sum("_w").alias("shared"))


def track_artists(rows: DataFrame) -> DataFrame:
    """Distinct (track_id, artist) over rows with a track id."""
    return credited(rows.where(F.col("track_id").isNotNull()), "track_id").distinct()


def artist_collaborations(rows: DataFrame) -> DataFrame:
    """Unordered pairs of names credited on a common track, with the number of shared tracks."""
    pairs = co_membership(track_artists(rows), "track_id", "artist")
    return pairs.select(F.col("a").alias("artist_a"), F.col("b").alias("artist_b"),
                        F.col("shared").alias("shared_tracks"))


def region_similarity(rows: DataFrame) -> DataFrame:
    """Jaccard similarity of the track sets of every pair of regions sharing a track."""
    members = rows.where(F.col("region").isNotNull() & F.col("track_id").isNotNull()).select("region", "track_id")
    sizes = members.distinct().groupBy("region").agg(F.count(F.lit(1)).alias("_n"))
    pairs = co_membership(members, "track_id", "region")
    sa = sizes.select(F.col("region").alias("a"), F.col("_n").alias("_na"))
    sb = sizes.select(F.col("region").alias("b"), F.col("_n").alias("_nb"))
    out = pairs.join(sa, "a").join(sb, "b")
    combined = F.col("_na") + F.col("_nb") - F.col("shared")
    return out.select(F.col("a").alias("region_a"), F.col("b").alias("region_b"), "shared",
                      combined.alias("combined"), (F.col("shared") / combined).alias("jaccard"))


def artist_monthly_reach(rows: DataFrame) -> DataFrame:
    """Per (credited name, month): chart rows and the distinct regions it charted in,
    to follow how an artist spreads across markets."""
    return (credited(rows.where(F.col("date").isNotNull()), "date", "region")
            .groupBy("artist", month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("region").alias("regions")))


def song_attribute_history(silver: DataFrame) -> DataFrame:
    """Song versions with validity dates (a slowly changing dimension of Type 2).

    A version is a run of chart dates on which a track has the same 20 attributes; values that
    return after others are a new version.  On a date with several combinations, the one on
    most chart rows counts (then the greatest).  ``valid_from`` is the first chart date of the
    version, ``valid_to`` that of the track's next one (exclusive; null for the newest),
    ``version`` counts from 1.  The windows hold one row per track and date.

    Rows are dealt out by track and date before they are grouped, so that counting combinations
    and choosing one of them take a single shuffle.
    """
    others = [c for c in SONG_ATTRIBUTES if c != "track_id"]
    days = (silver.where(F.col("track_id").isNotNull() & F.col("date").isNotNull())
            .select("track_id", "date", F.struct(*others).alias("song")).repartition("track_id", "date")
            .groupBy("track_id", "date", "song").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("track_id", "date").agg(F.max(F.struct("rows", "song")).alias("top"))
            .select("track_id", "date", "top.song"))
    by_date = Window.partitionBy("track_id").orderBy("date")
    starts = F.when(F.lag("song").over(by_date).eqNullSafe(F.col("song")), 0).otherwise(1)
    seen = (days.withColumn("_starts", starts).withColumn("version", F.sum("_starts").over(by_date).cast("int"))
            .groupBy("track_id", "version")
            .agg(F.min("date").alias("valid_from"), F.max("date").alias("last_seen"), F.first("song").alias("song"))
            .select("track_id", "version", "valid_from", "last_seen", "song.*"))
    by_track = Window.partitionBy("track_id").orderBy("version")
    return (seen.withColumn("valid_to", F.lead("valid_from").over(by_track))
            .select(name_uuid("track_id").alias("songUUID"), "track_id", "version", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "last_seen",
                    *[c for c in SONG_ATTRIBUTES if c != "track_id"]))


def missing_editions(rows: DataFrame) -> DataFrame:
    """Runs of chart editions that a region misses, as date ranges.

    A chart was published on every date on which some region has it.  Counted from a region's
    first edition, each published date without a row is missed, those after its last one too.
    Neighbouring missed editions make one run, whatever the days between them.
    """
    held = (rows.where(F.col("region").isNotNull() & F.col("date").isNotNull() & F.col("chart").isin("top200", "viral50"))
            .select("region", "chart", "date").distinct())
    # One row for each date of a chart, numbered in order.
    published = (held.select("chart", "date").distinct()
                 .withColumn("edition", F.row_number().over(Window.partitionBy("chart").orderBy("date"))))
    last = published.groupBy("chart").agg(F.max("edition").alias("last"))
    following = F.lead("edition").over(Window.partitionBy("region", "chart").orderBy("edition"))
    gaps = (held.join(published, ["chart", "date"]).join(last, "chart")
            .withColumn("next", F.coalesce(following, F.col("last") + 1)).where("next > edition + 1")
            .select("region", "chart", (F.col("edition") + 1).alias("from"), (F.col("next") - 1).alias("to")))
    begin, end = (published.select("chart", F.col("edition").alias(n), F.col("date").alias(d)) for n, d in (("from", "first_missing"), ("to", "last_missing")))
    return (gaps.join(begin, ["chart", "from"]).join(end, ["chart", "to"])
            .select("region", "chart", "first_missing", "last_missing", (F.col("to") - F.col("from") + 1).cast("long").alias("editions")))
