"""Column functions on small hand-made values, odd ones included."""

import math

import pytest
from pyspark.sql import functions as F

from chartlake.functions import artist_list, market_list, name_uuid, narrow_to_int, narrow_to_long

UUIDS = [
    ("BTS", "24c4c647-549c-53ac-a922-0100a26fa595"),
    ("Lil Wayne", "170d97d3-39c7-565e-9199-cf72dc40e1b3"),
    ("Major Lazer", "cbcc39b7-6017-576c-98f7-0e68d34e8015"),
    ("2r9homVqy3ntb7iOoROL88", "4c5017aa-ceb3-5cdf-a01e-65353ac45fe6"),
    ("2xNZeeqmwMPVKnD7FSQfgt", "600ed63d-d84c-5578-be21-ea4f380d6997"),
    ("5N8nNuTmIzkZOfcxXlygUw", "fb5c23ea-ef1e-5c1e-9616-843a9fefe43a"),
    ("Señor 1", "f3b101a9-7285-51e1-89e4-b69ac604dcc8"),
    ("", "da39a3ee-5e6b-5b0d-b255-bfef95601890"),
    (None, None),
]


def test_name_uuid(spark):
    df = spark.createDataFrame(UUIDS, "name string, want string")
    got = df.select("want", name_uuid("name").alias("got")).collect()
    assert all(r.got == r.want for r in got)


ARTISTS = [
    ("A, B", ["A", "B"]), ("A, A", ["A", "A"]), ("A,", ["A"]), ("A,,", ["A"]),
    ("A, ", ["A", ""]), ("A,\n", ["A", ""]), (",A", ["", "A"]), ("A,,B", ["A", "", "B"]),
    (",", []), (",,,", []), ("", [""]), (" ", [""]), ("\tA\n,B", ["A", "B"]),
    ("Zoë, Zoë", ["Zoë", "Zoë"]), ('MC "Big", Bo', ['MC "Big"', "Bo"]),
    ("A\x00", ["A"]), (" A", [" A"]), (None, None),
]


def test_artist_list(spark):
    df = spark.createDataFrame(ARTISTS, "artist string, want array<string>")
    for r in df.select("want", artist_list("artist").alias("got")).collect():
        assert r.got == r.want


MARKETS = [
    ("['AD', 'AE']", ["AD", "AE"]), ("[]", [""]), ("", [""]), ("['A B']", ["AB"]),
    ('["US"]', ['"US"']), ("2021-05-01", ["2021-05-01"]), ("['AD',\t'AE'\r\n]", ["AD", "AE"]),
    ("[,]", ["", ""]), (None, None),
]


def test_market_list(spark):
    df = spark.createDataFrame(MARKETS, "m string, want array<string>")
    for r in df.select("want", market_list("m").alias("got")).collect():
        assert r.got == r.want


NUMBERS = [
    (175.873, 175, 175), (-10.425, -10, -10), (0.208, 0, 0), (math.nan, 0, 0),
    (3e9, 2147483647, 3000000000), (math.inf, 2147483647, 9223372036854775807),
    (-math.inf, -2147483648, -9223372036854775808), (-1e30, -2147483648, -9223372036854775808),
    (2147483647.0, 2147483647, 2147483647), (-2147483648.9, -2147483648, -2147483648),
    (9.3e18, 2147483647, 9223372036854775807), (-0.0, 0, 0), (None, None, None),
]


@pytest.mark.parametrize("x,as_int,as_long", NUMBERS)
def test_narrowing(spark, x, as_int, as_long):
    df = spark.createDataFrame([(x,)], "x double")
    r = df.select(narrow_to_int("x").alias("i"), narrow_to_long("x").alias("l")).first()
    assert (r.i, r.l) == (as_int, as_long)
    assert dict(df.select(narrow_to_int("x").alias("i")).dtypes)["i"] == "int"
    assert dict(df.select(narrow_to_long("x").alias("l")).dtypes)["l"] == "bigint"


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("A, B", "['X']", 1.5)], "a string, m string, x double")
    plan = df.select(artist_list("a"), market_list("m"), narrow_to_int("x"), name_uuid(F.col("a")))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Python" not in plan


PLAN_JOBS = ["artist_chart_stats", "merge_upsert", "latest_per_key", "silver_transform", "gold_song",
             "gold_relationship", "trend_recheck", "debut_counts", "region_similarity", "artist_collaborations",
             "row_validation", "top_tracks_per_month", "song_latest_attributes"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_without_nested_loops(spark, sf001, name):
    from chartlake.plans import batch
    plan = getattr(batch, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
