"""The change feed, the repair of slid rows and merges on date ranges against plain-Python versions."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartlake.operators import changes, current, repair
from chartlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, CHART_KEY
from chartlake.sources.lake import delivery_log, stored_bronze
from tests.oracle import spark_rows

same = lambda row: tuple("NaN" if x != x else x for x in row)


def replayed(stored, log):
    """Apply the files one after the other and note what each does."""
    at = [BRONZE_COLUMNS.index(c) for c in CHART_KEY]
    rank, streams = BRONZE_COLUMNS.index("rank"), BRONZE_COLUMNS.index("streams")
    table, files, feed = defaultdict(list), defaultdict(dict), Counter()
    for row in stored:
        table[tuple(row[i] for i in at)].append(row)
    for row in log:
        *own, file, time = row
        key = tuple(own[i] for i in at)
        if None in key:
            feed[file, time, *key, "insert", None, own[rank], None, own[streams]] += 1
        elif key not in files[time, file] or own[0] > files[time, file][key][0]:
            files[time, file][key] = own
    for (time, file), rows in sorted(files.items()):
        for key, new in rows.items():
            if key not in table:
                feed[file, time, *key, "insert", None, new[rank], None, new[streams]] += 1
            for old in table[key]:
                if tuple(old) != tuple(new):
                    feed[file, time, *key, "update", old[rank], new[rank], old[streams], new[streams]] += 1
            table[key] = [new] * max(1, len(table[key]))
    return feed


def test_change_feed_equals_replaying_the_files(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    stored, log = stored_bronze(spark, path), delivery_log(spark, path)
    stored = stored.unionByName(stored.where("hash(id) % 20 = 0")).withColumn("popularity", F.expr("if(hash(id) % 9 = 0, 'NaN', popularity)"))
    feed = changes.change_feed(stored, log).persist()
    assert Counter(map(same, spark_rows(feed))) == replayed(map(same, spark_rows(stored)), map(same, spark_rows(log)))
    assert stored.count() + feed.where("change = 'insert'").count() == current.apply_deliveries(stored, log).count()
    # In two runs: the second one starts from the table that the first one left.
    cut = F.col("src_time") < F.lit("2021-01-01").cast("timestamp")
    first, rest = log.where(cut), log.where(~cut)
    again = changes.change_feed(stored, first).unionByName(changes.change_feed(current.apply_deliveries(stored, first), rest))
    assert Counter(map(same, spark_rows(again))) == Counter(map(same, spark_rows(feed)))
    assert first.count() and rest.count()


def test_change_feed_meets_each_position_once_without_whole_rows(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    feed = changes.change_feed(stored_bronze(spark, path), delivery_log(spark, path))
    windows = [line for line in feed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert windows and len(windows) <= 2
    assert not any("available_markets" in line for line in windows)


def test_slid_rows_come_back_as_they_were(spark):
    # Made-up rows; the second and third line were split inside the artist text.
    right = {"id": "1", "title": "T", "rank": 3, "date": dt.date(2020, 1, 1), "artist": "A", "url": "https://x/t1", "region": "Peru",
             "chart": "top200", "trend": "MOVE_UP", "streams": 5.0, "track_id": "t1", "album": "L", "popularity": 50.0}
    slid = {"id": "2", "title": "T", "rank": 4, "date": dt.date(2020, 1, 1), "artist": '"B', "url": ' C"', "region": "https://x/t1",
            "chart": "Peru", "trend": "top200", "track_id": "12.5", "album": "t1", "duration_ms": 61.0,
            "available_markets": "2019-05", "af_danceability": 9.0, "af_energy": 0.5, "af_tempo": 7.0, "af_time_signature": 120.0}
    lone = {**slid, "id": "3", "album": "t9", "url": None, "track_id": "x"}
    bronze = spark.createDataFrame([tuple(r.get(c) for c in BRONZE_COLUMNS) for r in (right, slid, lone, lone)], BRONZE_SCHEMA)
    repaired = repair.repaired_rows(bronze)
    rows = {r.id: r.asDict() for r in repaired.collect()}
    wanted = {"title": "T", "rank": 4, "date": dt.date(2020, 1, 1), "artist": '"B, C"', "url": "https://x/t1", "region": "Peru", "chart": "top200",
              "streams": 12.5, "track_id": "t1", "popularity": 61.0, "release_date": dt.date(2019, 5, 1), "af_danceability": 0.5, "af_tempo": 120.0}
    assert rows["2"] == {**dict.fromkeys(BRONZE_COLUMNS), "id": "2", **wanted, "af_valence": 7.0, "held": True}
    assert rows["3"]["artist"] == '"B,' and rows["3"]["streams"] is None and rows["3"]["held"] is False
    assert sorted(r.id for r in repair.corrected(bronze, repaired).collect()) == ["1", "3", "3"]
