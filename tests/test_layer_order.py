"""The layers give the same tables however landing files are cut into batches and runs, with the
usual merge key and with one of the caller's."""

import os

import pytest
from pyspark.sql import functions as F
from chartlake.operators.silver import silver_transform
from chartlake.schemas import BRONZE_COLUMNS
from chartlake.sources import tables

SLOT = ("date", "region", "chart", "rank")
# Made-up files in the order of their times; the last two have one time.
FILES = {
    "c.csv": (1000, [("1", "t1", 1, "old"), ("2", "t2", 2, "old"), ("3", "", 3, "no track")]),
    "b.csv": (2000, [("4", "t1", 2, "moved"), ("5", "t3", 1, "new"), ("6", "t3", 1, "twice"), ("3", "", 3, "no track")]),
    "d.csv": (3000, [("7", "t4", "", "no rank"), ("8", "t2", 3, "d"), ("9", "t1", 4, "d")]),
    "a.csv": (3000, [("10", "t2", 4, "a"), ("11", "t5", 1, "a")]),
}


def land(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        time, rows = FILES[name]
        lines = [",".join(BRONZE_COLUMNS)]
        lines += [f"{i},{title},{rank},2021-01-01,X,u,Global,top200,NEW_ENTRY,5.0,{track}" for i, track, rank, title in rows]
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
        os.utime(path, (time, time))


def expected(key):
    rows = {}
    for name, (_, records) in sorted(FILES.items(), key=lambda f: (f[1][0], f[0])):
        for i, track, rank, title in records:
            own = rank if key else track
            rows[own if own else len(rows) + 100] = int(i), track or None, rank or None, title
    return sorted(rows.values())


def test_a_table_keeps_its_key_and_clustering(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = spark.range(20_000).select((F.col("id") % 501).alias("k"), F.hash("id").alias("c"))
    tables.create_if_absent(spark, path, rows.schema, keys=["k"], cluster_by=["c"])
    assert tables.merge_key(spark, path, None, ["other"]) == ["k"]
    with pytest.raises(ValueError):
        tables.merge_key(spark, path, ["c"], ["k"])
    with pytest.raises(ValueError):
        tables.create_if_absent(spark, path + "2", rows.schema, cluster_by=["nowhere"])
    # Also where later writers say nothing about clustering, and in compacted copies.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.write_batch(rows.where("id % 501 = id"), path, 0, ["k"])
        tables.write_batch(rows, path, 1, ["k"], order=["c"])
        compacted = tables.compact(spark, path, rows.schema, ["k"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for folder in (tables.batch_path(path, 0), tables.batch_path(path, 1), compacted):
        files = spark.read.schema(rows.schema).parquet(folder).groupBy(F.input_file_name()).agg(F.min("c"), F.max("c")).collect()
        ranges = sorted((r[1], r[2]) for r in files)
        assert len(ranges) > 3 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:], strict=False))
