"""Graph jobs, estimates and name variants against plain-Python computations."""

import os
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from chartlake.operators.graph import next_scores
from chartlake.plans import batch
from chartlake.plans.reference_sql import ARTIST_COLLABORATIONS, CURRENT_ROWS_CTE, CREDITS_CTE
from tests.oracle import duck


@pytest.fixture(scope="module")
def lake(data_root):
    path = os.path.join(data_root, "sf0.01")
    return path, duck(path)


def graph(con):
    edges = con.sql(ARTIST_COLLABORATIONS).fetchall()
    nodes = {r[0] for r in con.sql(CURRENT_ROWS_CTE + CREDITS_CTE +
                                   " SELECT DISTINCT artist FROM credits WHERE track_id IS NOT NULL").fetchall()}
    return nodes, [(a, b) for a, b, _ in edges]


def test_components(spark, lake):
    path, con = lake
    nodes, edges = graph(con)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(m, key=lambda s: s.encode()), len(m)) for m in members.values() for n in m}
    got = {r.artist: (r.component, r.component_size) for r in batch.artist_collab_components(spark, path).collect()}
    assert got == want


def test_pagerank_solves_the_equations(spark, lake):
    path, con = lake
    nodes, edges = graph(con)
    names = sorted(nodes)
    at = {n: i for i, n in enumerate(names)}
    n = len(names)
    adj = np.zeros((n, n))
    for a, b in edges:
        adj[at[a], at[b]] = adj[at[b], at[a]] = 1
    deg = adj.sum(axis=0)
    walk = np.where(deg > 0, adj / np.where(deg > 0, deg, 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    got = {r.artist: r.score for r in batch.artist_influence_rank(spark, path).collect()}
    assert set(got) == set(names)
    assert max(abs(got[v] - exact[at[v]]) / exact[at[v]] for v in names) < 1e-6


def test_distinct_estimate_within_five_percent(spark, lake):
    path, con = lake
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.sql(
        CURRENT_ROWS_CTE + " SELECT region, chart, count(*), count(DISTINCT track_id) FROM current_rows GROUP BY ALL"
    ).fetchall()}
    got = batch.approx_distinct_tracks_by_region(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, tracks = exact[(r.region, r.chart)]
        assert r.rows == rows
        assert abs(r.tracks_estimate - tracks) <= 0.05 * tracks


def test_quantiles_within_rank_bounds(spark, lake):
    path, con = lake
    values = defaultdict(list)
    for region, s in con.sql(CURRENT_ROWS_CTE + " SELECT region, streams FROM current_rows WHERE chart = 'top200' "
                             "AND region IS NOT NULL AND streams IS NOT NULL AND NOT isnan(streams)").fetchall():
        values[region].append(s)
    got = batch.approx_stream_quantiles(spark, path).collect()
    assert {r.region for r in got} == set(values)
    for r in got:
        v = sorted(values[r.region])
        n = len(v)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            slack = max(0.01 * n, 1)
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and any(abs(k - q * n) <= slack for k in ranks)


def test_name_variants(spark, data_root):
    path = os.path.join(data_root, "odd")
    from chartlake.plans.batch import split_artists
    names = set()
    for r in split_artists(spark, path).collect():
        names.update(r.artists or [])
    forms = defaultdict(set)
    for n in names:
        f = unicodedata.normalize("NFC", n).lower().strip()
        if f:
            forms[f].add(n)
    want = {f: sorted(v, key=lambda s: s.encode()) for f, v in forms.items() if len(v) >= 2}
    got = {r.normalized: r.variants for r in batch.artist_name_variants(spark, path).collect()}
    assert got == want


def test_song_history_versions_chain(spark, lake):
    path, _ = lake
    hist = batch.song_dimension_history(spark, path)
    rows = hist.collect()
    by_track = defaultdict(list)
    for r in rows:
        by_track[r.track_id].append(r)
    versions = batch.gold_song(spark, path)
    assert len(by_track) >= versions.select("track_id").distinct().count() * 0.9
    for track, vs in by_track.items():
        vs.sort(key=lambda r: r.version)
        assert [r.version for r in vs] == list(range(1, len(vs) + 1))
        assert [r.is_current for r in vs] == [False] * (len(vs) - 1) + [True]
        for a, b in zip(vs, vs[1:]):
            assert a.valid_to == b.valid_from and a.valid_from <= b.valid_from


def test_scores_do_not_pass_through_the_driver(spark):
    weighted = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 0.5), ("b", "c", 0.5), ("c", "b", 1.0)], "src string, dst string, w double")
    state = spark.createDataFrame([(v, 1.0, 1.0) for v in "abc"], "node string, score double, before double")
    after = next_scores(weighted, state, 0.05, 0.85, 1.0)
    assert {r.node: (round(r.score, 9), r.before) for r in after.collect()} == {"a": (0.475, 1.0), "b": (1.75, 1.0), "c": (0.475, 1.0)}
    assert "Broadcast" not in after._jdf.queryExecution().executedPlan().toString()
