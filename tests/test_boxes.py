"""Clustering by several columns and nearest neighbours, both built on nested cuts."""

import os
import re

import numpy as np
import pytest
from chartlake.plans import batch


def test_similar_songs_are_as_close_as_promised(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    found = batch.similar_songs(spark, path).toPandas()
    songs = batch.song_latest_attributes(spark, path).select("track_id", *batch.SOUND).toPandas().dropna()
    x = songs[list(batch.SOUND)].to_numpy()
    exact = np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] + (x**2).sum(1) - 2 * x @ x.T))
    np.fill_diagonal(exact, np.inf)
    exact = np.sort(np.partition(exact, 10, axis=1)[:, :10], axis=1)
    rank = dict(zip(songs.track_id, range(len(songs)), strict=True))
    wanted = exact[found.track_id.map(rank), found.position - 1]
    assert len(found) == 10 * len(songs)
    assert (found.distance <= 1.05 * wanted + 1e-6).all()
