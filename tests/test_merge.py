"""Merge rules on small hand-made tables (schema k int, v string)."""

import pytest

from chartlake.operators.latest import latest_per_key
from chartlake.operators.merge import AmbiguousMerge, merge_by_key, merge_on_condition

SCHEMA = "k int, v string"
COND = "existing.k = updates.k"


def rows(df):
    return sorted((r.k if r.k is not None else -999, r.v or "") for r in df.collect())


CASES = [
    ("keep, update, insert", [(1, "a"), (2, "b")], [(2, "x"), (3, "y")], [(1, "a"), (2, "x"), (3, "y")]),
    ("empty batch", [(1, "a")], [], [(1, "a")]),
    ("null value", [(1, "a")], [(1, None)], [(1, None)]),
    ("null key", [(None, "a")], [(None, "x")], [(None, "a"), (None, "x")]),
    ("repeated stored key", [(1, "a"), (1, "b"), (1, "b")], [(1, "x")], [(1, "x"), (1, "x"), (1, "x")]),
]


@pytest.mark.parametrize("name,existing,updates,want", CASES, ids=[c[0] for c in CASES])
def test_merge_cases(spark, name, existing, updates, want):
    e = spark.createDataFrame(existing, SCHEMA)
    u = spark.createDataFrame(updates, SCHEMA)
    expected = sorted((k if k is not None else -999, v or "") for k, v in want)
    assert rows(merge_by_key(e, u, ["k"])) == expected
    assert rows(merge_on_condition(e, u, COND)) == expected


def test_repeated_new_key_is_inserted_twice_by_a_condition(spark):
    e = spark.createDataFrame([], SCHEMA)
    u = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    assert rows(merge_on_condition(e, u, COND)) == [(1, "x"), (1, "y")]


def test_ambiguous_match_fails(spark):
    e = spark.createDataFrame([(1, "a")], SCHEMA)
    u = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    with pytest.raises(AmbiguousMerge):
        merge_on_condition(e, u, COND)


def test_actions(spark):
    e = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], SCHEMA)
    u = spark.createDataFrame([(2, "x"), (3, "y"), (None, "m")], SCHEMA)
    got = sorted((r.k if r.k is not None else -1, r.v, r.action) for r in merge_by_key(e, u, ["k"], True).collect())
    assert got == [(-1, "m", "inserted"), (-1, "n", "kept"), (1, "a", "kept"), (2, "x", "updated"),
                   (3, "y", "inserted")]


def test_latest_per_key_keeps_null_keys_and_newest(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (None, "n", 1), (None, "n", 1), (2, None, 5)],
                               "k int, v string, t int")
    got = sorted((r.k if r.k is not None else -1, r.v, r.t) for r in latest_per_key(df, ["k"], ["t"]).collect())
    assert got == [(-1, "n", 1), (-1, "n", 1), (1, "b", 2), (2, None, 5)]
