"""Upserted Parquet tables: creation, two-batch upsert, replay, compaction, clustering."""

import os

import pytest
from pyspark.sql import functions as F

from chartlake.schemas import SILVER_SCHEMA, SchemaMismatch, conform
from chartlake.sources import tables

SCHEMA_DDL = "A int, B int, C string"


def schema(spark):
    return spark.createDataFrame([], SCHEMA_DDL).schema


def test_create_if_absent(spark, scratch):
    path = os.path.join(scratch, "t")
    assert tables.create_if_absent(spark, path, SILVER_SCHEMA)
    assert not tables.create_if_absent(spark, path, SILVER_SCHEMA)
    df = tables.read_current(spark, path, SILVER_SCHEMA, ["date", "region", "chart", "track_id"])
    assert df.count() == 0 and df.schema == SILVER_SCHEMA


def test_create_refuses_a_path_with_other_files(spark, scratch):
    path = os.path.join(scratch, "other")
    os.makedirs(path)
    with open(os.path.join(path, "notes.txt"), "w") as fh:
        fh.write("not a table")
    with pytest.raises(tables.NotATable):
        tables.create_if_absent(spark, path, SILVER_SCHEMA)


def test_empty_folder_becomes_a_table(spark, scratch):
    path = os.path.join(scratch, "empty")
    os.makedirs(path)
    assert tables.create_if_absent(spark, path, SILVER_SCHEMA)


def test_two_batch_upsert_with_values(spark, scratch):
    path = os.path.join(scratch, "t")
    s = schema(spark)
    tables.create_if_absent(spark, path, s)
    assert tables.read_current(spark, path, s, ["A"]).count() == 0
    first = spark.createDataFrame([(1, 2, "baz"), (4, 5, "bar"), (7, 8, "foo")], SCHEMA_DDL)
    tables.write_batch(first, path, 0, ["A"])
    assert tables.read_current(spark, path, s, ["A"]).count() == 3
    second = spark.createDataFrame([(1, 2, "aaa"), (4, 5, "eee"), (7, 8, "ooo"), (10, 11, "uuu"), (13, 14, "iii")],
                                   SCHEMA_DDL)
    tables.write_batch(second, path, 1, ["A"])
    got = sorted(tuple(r) for r in tables.read_current(spark, path, s, ["A"]).collect())
    assert got == sorted(tuple(r) for r in second.collect())
    # A replayed batch whose folder is complete is kept as it is.
    assert not tables.write_batch(first, path, 1, ["A"])
    assert sorted(tuple(r) for r in tables.read_current(spark, path, s, ["A"]).collect()) == got


def test_compaction_switches_readers(spark, scratch):
    path = os.path.join(scratch, "t")
    s = schema(spark)
    tables.create_if_absent(spark, path, s, seed=spark.createDataFrame([(1, 1, "a"), (None, 0, "n")], SCHEMA_DDL))
    tables.write_batch(spark.createDataFrame([(1, 2, "b"), (2, 2, "c")], SCHEMA_DDL), path, 0, ["A"])
    before = sorted(map(str, tables.read_current(spark, path, s, ["A"]).collect()))
    tables.compact(spark, path, s, ["A"])
    assert sorted(map(str, tables.read_current(spark, path, s, ["A"]).collect())) == before
    tables.write_batch(spark.createDataFrame([(2, 3, "d")], SCHEMA_DDL), path, 1, ["A"])
    got = sorted((r.A if r.A is not None else -1, r.C) for r in tables.read_current(spark, path, s, ["A"]).collect())
    assert got == [(-1, "n"), (1, "b"), (2, "d")]


def test_clustered_copy_has_disjoint_ranges(spark, scratch):
    path = os.path.join(scratch, "c")
    df = spark.range(0, 5000).select((F.col("id") % 37).cast("string").alias("region"),
                                     F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 400).cast("int")).alias("date"))
    tables.write_clustered(df, path, ["region", "date"], partitions=6)
    files = (spark.read.parquet(path).withColumn("f", F.input_file_name())
             .groupBy("f").agg(F.min(F.struct("region", "date")).alias("lo"), F.max(F.struct("region", "date")).alias("hi"))
             .orderBy("lo").collect())
    for a, b in zip(files, files[1:]):
        assert a.hi <= b.lo
    assert spark.read.parquet(path).count() == 5000


def test_ranges_of_a_clustered_copy_do_not_depend_on_cores(spark, scratch):
    path = os.path.join(scratch, "c")
    parts = 3 * spark.sparkContext.defaultParallelism
    changed = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        tables.write_clustered(spark.range(5000), path, ["id"])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("lo").collect()
    assert len(files) > 2 * spark.sparkContext.defaultParallelism
    assert all(a.hi < b.lo for a, b in zip(files, files[1:]))


def test_conform_fails_on_missing_or_mistyped(spark):
    df = spark.createDataFrame([(1, "x")], "id int, title string")
    with pytest.raises(SchemaMismatch):
        conform(df, SILVER_SCHEMA)


def test_repeated_stored_keys_stay_repeated_after_compaction(spark, scratch):
    path = os.path.join(scratch, "t")
    s = schema(spark)
    seed = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (2, 0, "c")], SCHEMA_DDL)
    tables.create_if_absent(spark, path, s, seed=seed)
    tables.write_batch(spark.createDataFrame([(1, 2, "x")], SCHEMA_DDL), path, 0, ["A"])
    want = [(1, "x"), (1, "x"), (2, "c")]
    assert sorted((r.A, r.C) for r in tables.read_current(spark, path, s, ["A"]).collect()) == want
    tables.compact(spark, path, s, ["A"])
    tables.write_batch(spark.createDataFrame([(1, 3, "y")], SCHEMA_DDL), path, 1, ["A"])
    got = sorted((r.A, r.C) for r in tables.read_current(spark, path, s, ["A"]).collect())
    assert got == [(1, "y"), (1, "y"), (2, "c")]


def test_command_line_arguments():
    from chartlake.__main__ import parse
    a = parse(["gold", "--input", "s", "--chart-data-output", "c", "--artist-data-output", "a",
               "--song-data-output", "g", "--relationship-data-output", "r"])
    assert (a.layer, a.chart_data_output, a.relationship_data_output, a.checkpoint) == ("gold", "c", "r", None)
    with pytest.raises(SystemExit):
        parse(["silver", "--input", "x"])
